"""Range-join timestamps to half-open intervals, using an equi-join on time bins."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    explode,
    greatest,
    lit,
    sequence,
)

from theftmart.functions.dates import DAY
from theftmart.functions.periods import Period
from theftmart.operators.joins import lookup_join
from theftmart.operators.ordered import assign_auto_slices, with_preceding_aggregate

# Bins are sized so that the average interval spans at most about this many.
_CELLS_PER_INTERVAL = 16


def join_intervals(
    df: DataFrame, time_col: str, intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each row to every interval where ``start_col <= time_col < end_col``."""
    intervals = intervals.filter(col(start_col) < col(end_col))
    length = col(end_col).cast("double") - col(start_col)
    min_start, max_end, mean_length = intervals.agg(
        F.min(start_col), F.max(end_col), avg(length)
    ).first()
    bin_width = max(DAY, math.ceil((mean_length or 0) / _CELLS_PER_INTERVAL))

    def to_bin(seconds: Column) -> Column:
        return call_function("div", seconds, lit(bin_width))

    bins = explode(sequence(to_bin(col(start_col)), to_bin(col(end_col) - 1)))
    candidates = lookup_join(
        df.filter(Period(min_start, max_end).holds(time_col)).withColumn(
            "_cell", to_bin(col(time_col))
        ),
        intervals.withColumn("_cell", bins),
        ["_cell"],
        spread_by=df.columns,
        how="inner",
        fanout=_CELLS_PER_INTERVAL + 2,
    )
    return candidates.filter(
        (col(start_col) <= col(time_col)) & (col(time_col) < col(end_col))
    ).drop("_cell")


def make_disjoint_intervals(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return non-overlapping intervals with the same coverage as the input."""
    with_max_end = _with_preceding_max_end(intervals, start_col, end_col)
    trimmed = with_max_end.select(
        greatest(start_col, "reach").alias(start_col), end_col
    )
    return trimmed.filter(col(start_col) < col(end_col))


def find_gaps(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return the gaps ``[gap_from, gap_until)`` between the covered time ranges."""
    after_gap = _with_preceding_max_end(intervals, start_col, end_col).filter(
        col("reach") < col(start_col)
    )
    return after_gap.select(
        col("reach").alias("gap_from"), col(start_col).alias("gap_until")
    )


def _with_preceding_max_end(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return the non-empty intervals with ``reach``, the maximum end of all preceding ones."""
    intervals = intervals.filter(col(start_col) < col(end_col)).select(
        start_col, end_col
    )
    slices = assign_auto_slices(intervals, start_col)
    return with_preceding_aggregate(
        intervals,
        "reach",
        "max",
        col(end_col),
        keys=[],
        order=[start_col, end_col],
        slices=slices,
    )
