"""Exact quantiles of groups that may be too large for one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from theftmart.operators.joins import lookup_join
from theftmart.operators.ordered import assign_auto_slices, with_preceding_aggregate
from theftmart.sources.scratch import materialize


def exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value at ascending rank ``ceil(p * n)`` for each key and named probability ``p``.

    ``histogram_df`` holds the count of each integer value per key and is read several times.
    Spark's built-in exact percentile would hold all of a key's values in one task.
    """
    sizes_df = materialize(
        histogram_df.groupBy(*keys).agg(F.sum(count_col).alias("n")), "group-sizes"
    )
    slice_id = assign_auto_slices(histogram_df, value_col)
    ranked_df = with_preceding_aggregate(
        histogram_df,
        "below",
        "sum",
        col(count_col),
        keys=keys,
        order=[value_col],
        slices=slice_id,
    )

    def build_quantile_expr(p: Fraction) -> Column:
        rank = col("below") + col(count_col)
        return F.min(
            when(rank * p.denominator >= col("n") * p.numerator, col(value_col))
        )

    joined_df = lookup_join(ranked_df, sizes_df, keys, spread_by=[value_col])
    quantiles = (
        build_quantile_expr(p).alias(name) for name, p in probabilities.items()
    )
    return joined_df.groupBy(*keys).agg(*quantiles)
