"""Sizing heuristics for broadcasting tables and splitting large groups.

Two Spark settings tune these heuristics. Neither affects query results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, lit, xxhash64

BROADCAST_BYTES_SETTING = "spark.theftmart.broadcastBytes"
MIN_SLICE_ROWS_SETTING = "spark.theftmart.minSliceRows"
_DEFAULTS = {BROADCAST_BYTES_SETTING: 10 * 1024 * 1024, MIN_SLICE_ROWS_SETTING: 50_000}

# Slices are hash-partitioned, so several per partition are needed to balance the load.
_SLICES_PER_PARTITION = 4


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's file-based size estimate, which ignores filtering and aggregation."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    return _get_int_setting(spark, BROADCAST_BYTES_SETTING)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast."""
    return estimated_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small table so that expensive per-row work doesn't run in a single task."""
    if not is_broadcastable(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting a group costs more than it saves."""
    return _get_int_setting(spark, MIN_SLICE_ROWS_SETTING)


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum number of slices per table, which scales with cluster size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _SLICES_PER_PARTITION * max(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )


@dataclass(frozen=True)
class KeyProfile:
    """Key cardinality (``distinct``) and the number of splits needed for hot keys (``pieces``).

    ``is_hot`` matches rows whose key is too frequent for one task, or is ``None`` if no key is hot.
    """

    distinct: int
    is_hot: Column | None
    pieces: int


def profile_keys(rows: DataFrame, keys: Sequence[str]) -> KeyProfile:
    """Count distinct keys and detect hot keys, whose row count exceeds the target slice size.

    Only key hashes and counts are shuffled. Fewer than :func:`get_max_slices` keys can be hot,
    which bounds the data collected to the driver.
    """
    spark = rows.sparkSession
    key_hash = xxhash64(*keys)
    counts_df = rows.groupBy(key_hash.alias("key_hash")).count()
    slice_size = counts_df.agg(F.sum("count") / get_max_slices(spark)).scalar()
    num_slices = ceil(
        col("count") / greatest(slice_size, lit(get_min_slice_rows(spark)))
    )
    grouped = counts_df.withColumn("slices", num_slices).groupBy(
        expr("if(slices > 1, key_hash, NULL)")
    )
    key_stats = grouped.agg(F.count("*"), F.max("slices")).collect()
    hot_hashes = [
        hash_value for hash_value, _, _ in key_stats if hash_value is not None
    ]
    return KeyProfile(
        distinct=sum(count for _, count, _ in key_stats),
        is_hot=key_hash.isin(hot_hashes) if hot_hashes else None,
        pieces=max((required_slices for _, _, required_slices in key_stats), default=1),
    )


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
