"""Sessionize each key's events using an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, pmod, try_subtract, when


def time_bucket(time_col: str, gap: int) -> Column:
    """Round a time down to the start of its bucket of width ``gap``."""
    return (col(time_col) - pmod(time_col, lit(gap))).alias("bucket")


def sessionize_buckets(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Return one row per key and :func:`time_bucket`, with the ``started_at`` of its session.

    A session ends after inactivity longer than ``gap``. That cannot happen within a bucket, so
    events are pre-aggregated to each bucket's ``first_at``, ``last_at`` and ``events`` count. The
    window then processes one row per bucket, regardless of how many events a key has.
    """
    buckets_df = events_df.groupBy(*keys, time_bucket(time_col, gap)).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        count("*").alias("events"),
    )
    window = Window.partitionBy(*keys).orderBy("bucket")
    idle_time = try_subtract("first_at", lag("last_at").over(window))
    session_start = when(idle_time <= gap, None).otherwise(col("first_at"))
    with_starts_df = buckets_df.withColumn("started_at", session_start)
    return with_starts_df.withColumn("started_at", F.max("started_at").over(window))
