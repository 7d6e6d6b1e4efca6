"""Compute load windows and derive the high-water mark from the load ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from theftmart.functions.dates import DAY
from theftmart.functions.periods import WINDOW_SECONDS, Period, run_seconds, to_epoch

# High-water mark used until the first successful load.
INITIAL_HIGH_WATER_MARK = 1


def high_water_mark(ledger_df: DataFrame) -> int:
    """Return the latest end of a successful load. Landed rows from then on await publication."""
    max_loaded_until = coalesce(F.max("loaded_until"), lit(INITIAL_HIGH_WATER_MARK))
    return ledger_df.filter("success").agg(max_loaded_until).first()[0]


def with_load_window(runs_df: DataFrame) -> DataFrame:
    """Add each run's ``loaded_from`` and ``loaded_until``.

    Both are null if ``execution_date`` can't be parsed, or ``days_back`` or ``time_delta`` is null.
    """
    days_back, time_delta = (
        col(name).cast("long") for name in ("days_back", "time_delta")
    )
    start = when(
        time_delta.isNotNull(), run_seconds(col("execution_date")) - days_back * DAY
    )
    with_start_df = runs_df.withColumn("loaded_from", start)
    return with_start_df.withColumn(
        "loaded_until", col("loaded_from") + time_delta * DAY
    )


def scheduled_period(first_run: datetime, last_run: datetime) -> Period:
    """Return the period loaded by runs every five days from ``first_run`` through ``last_run``."""
    num_runs = max(0, (to_epoch(last_run) - to_epoch(first_run)) // WINDOW_SECONDS + 1)
    start = Period.of_run(first_run).since
    return Period(start, start + num_runs * WINDOW_SECONDS)


def scheduled_windows(spark: SparkSession, period: Period) -> DataFrame:
    """Split a :func:`scheduled_period` into consecutive five-day windows."""
    starts_df = spark.range(period.since, period.until, WINDOW_SECONDS, numPartitions=1)
    return starts_df.select(
        col("id").alias("loaded_from"),
        (col("id") + WINDOW_SECONDS).alias("loaded_until"),
    )
