"""Deduplicate to one complete row per key.

These functions use aggregations rather than windows, so duplicates are reduced map-side before the
shuffle. Unlike ``dropDuplicates``, they are deterministic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, when
from pyspark.sql.types import NumericType

from theftmart.schemas import THEFT_KEY


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. ``order_by`` must be unique and non-null."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. ``order_by`` must be unique and non-null."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def theft_identity() -> list[Column]:
    """Return the grouping columns that identify facts of the same theft.

    A fact with a null title or timestamp can't be matched, so it counts as a distinct theft.
    """
    has_null_key = col("title").isNull() | col("occurred_at").isNull()
    return [*map(col, THEFT_KEY), when(has_null_key, col("id")).alias("own_id")]


def deduplicate_facts(facts: DataFrame, *columns: str) -> DataFrame:
    """Keep the fact with the lowest id per theft, and select ``columns``."""
    value_columns = [name for name in columns if name not in THEFT_KEY]
    keyed = facts.select(*theft_identity(), "id", *value_columns)
    return first_per_key(keyed, [*THEFT_KEY, "own_id"], ["id"]).select(*columns)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    value_fields = [field for field in df.schema if field.name not in keys]
    names = [field.name for field in value_fields]
    grouped = df.groupBy(*keys)
    if all(isinstance(field.dataType, NumericType) for field in value_fields):
        # Aggregating numeric columns separately allows a hash aggregate; a struct forces a sort.
        return grouped.agg(*(agg_func(name, sort_key).alias(name) for name in names))
    return grouped.agg(agg_func(struct(*names), sort_key).alias("row")).select(
        *keys, "row.*"
    )
