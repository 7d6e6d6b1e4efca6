"""Row numbers and running aggregates for datasets too large to sort in a single task.

Rows are range-partitioned into slices of roughly equal size. Each slice is sorted independently,
then adjusted using a one-row summary of each preceding slice. A row's slice depends only on its
value, so task retries are deterministic.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from theftmart.operators.sizing import get_max_slices, get_min_slice_rows

SLICE_COLUMN = "_slice"

# Aggregate type -> (aggregate function, function that merges two partial results).
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def assign_range_slices(rows: DataFrame, column: str, slices: int) -> Column:
    """Return a 0-based slice ID that splits an integer column into balanced, ascending ranges."""
    probabilities = [index / slices for index in range(1, slices)]
    quantiles = (
        rows.approxQuantile(column, probabilities, 0.05 / slices)
        if probabilities
        else []
    )
    bounds = _long_array(sorted({min(int(value), 2**63 - 1) for value in quantiles}))
    strides = array(*(lit(1 << bit) for bit in reversed(range(slices.bit_length()))))

    def binary_search_step(position: Column, stride: Column) -> Column:
        reaches_bound = col(column) >= get(bounds, position + stride - 1)
        return when(reaches_bound, position + stride).otherwise(position)

    return F.aggregate(strides, lit(0), binary_search_step)


def assign_auto_slices(rows: DataFrame, column: str) -> Column:
    """Call :func:`assign_range_slices` with a slice count derived from the row count."""
    return assign_range_slices(rows, column, _compute_slice_count(rows, rows.count()))


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, count: int | None = None
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers starting at 1, and return the result with its row count.

    Pass ``count`` if it is already known. ``order`` must be unique and start with an integer
    column. The input is read more than once, so cache or materialize it if it is expensive.
    """
    count = rows.count() if count is None else count
    num_slices = _compute_slice_count(rows, count)
    sliced_df = rows.withColumn(
        SLICE_COLUMN, assign_range_slices(rows, order[0], num_slices)
    )
    slice_sizes = (
        dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
        if num_slices > 1
        else {}
    )
    offsets = [0]
    for index in range(num_slices - 1):
        offsets.append(offsets[-1] + slice_sizes.get(index, 0))
    local_row_number = row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*order)
    )
    global_row_number = get(_long_array(offsets), col(SLICE_COLUMN)) + local_row_number
    return sliced_df.withColumn(name, global_row_number).drop(SLICE_COLUMN), count


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_type: Literal["sum", "min", "max"],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slices: Column,
) -> DataFrame:
    """Add the sum, min or max of ``value`` over preceding rows with the same non-null keys.

    With no preceding rows, the sum is 0 and min and max are null. ``slices`` must be non-decreasing
    along ``order``; see :func:`assign_auto_slices`. The result retains ``SLICE_COLUMN``, so
    grouping by it and the keys needs no additional shuffle.
    """
    aggregate, combine = _RUNNING_AGGREGATES[agg_type]
    group_cols = [*keys, SLICE_COLUMN]
    frame = (Window.unboundedPreceding, -1)
    row_window = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(*frame)
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*frame)

    sliced_df = rows.withColumn(SLICE_COLUMN, slices)
    totals_df = sliced_df.groupBy(*group_cols).agg(aggregate(value).alias("_total"))
    prefix_df = totals_df.select(
        *group_cols, aggregate("_total").over(slice_window).alias("_carried")
    )
    # The window already partitions and sorts the rows as the sort-merge join requires.
    return (
        sliced_df.withColumn("_within", aggregate(value).over(row_window))
        .join(prefix_df.hint("merge"), group_cols, "left")
        .withColumn(name, combine(col("_carried"), col("_within")))
        .drop("_carried", "_within")
    )


def _compute_slice_count(rows: DataFrame, count: int) -> int:
    spark = rows.sparkSession
    return max(
        1, min(get_max_slices(spark), math.ceil(count / get_min_slice_rows(spark)))
    )


def _long_array(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<bigint>"
    )
