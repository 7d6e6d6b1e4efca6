"""Audit the load schedule for gaps, overlaps and late-arriving reports."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    explode,
    expr,
    lit,
    lower,
    map_from_arrays,
    percentile_approx,
)

from theftmart import sql_rules as rules
from theftmart.functions.dates import epoch_seconds
from theftmart.functions.periods import CALENDAR_YEARS, WINDOW_SECONDS, window_start
from theftmart.operators.intervals import find_gaps, join_intervals
from theftmart.operators.quantiles import exact_quantiles
from theftmart.operators.schedule import with_load_window
from theftmart.operators.scope import first_reports, filter_in_scope
from theftmart.schemas import THEFT_KEY
from theftmart.sources.scratch import materialize
from theftmart.sources.tables import read_table, read_tables

# A window's run starts one full interval after the window ends.
RUN_START_OFFSET_SECONDS = 2 * WINDOW_SECONDS
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def find_unloaded_periods(
    ledger: DataFrame, landed: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the gaps between successful loads, with landed and unpublished row counts.

    Only the rows that fall in a gap are shuffled.
    """
    gap_cols = ["gap_from", "gap_until"]
    gaps = materialize(
        find_gaps(ledger.filter("success"), "loaded_from", "loaded_until"), "gaps"
    )
    combined = landed.select(*THEFT_KEY, lit(True).alias("is_landed")).union(
        facts.select(*THEFT_KEY, lit(False))
    )
    rows_in_gaps = join_intervals(combined, "occurred_at", gaps, *gap_cols)
    per_theft = rows_in_gaps.groupBy(*gap_cols, *THEFT_KEY).agg(
        count_if("is_landed").alias("rows"), every("is_landed").alias("has_no_fact")
    )
    per_gap = per_theft.groupBy(gap_cols).agg(
        F.sum("rows").alias("landed"),
        expr("sum(if(has_no_fact, rows, 0)) AS unpublished"),
    )
    return gaps.join(per_gap, gap_cols, "left").fillna(0)


def ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods before the high-water mark that no successful load covers."""
    table_names = ("load_ledger", "landed_bikes", "fact_bike")
    return find_unloaded_periods(*read_tables(spark, data_dir, *table_names))


UNLOADED_PERIODS_SQL = f"""
WITH {rules.LOAD_GAPS_CTE}
SELECT gap_from, gap_until, count(id) AS landed,
       count(id) FILTER (id NOT IN (SELECT id FROM landed_bikes
                                    SEMI JOIN fact_bike USING (title, occurred_at))) AS unpublished
FROM gaps LEFT JOIN landed_bikes ON occurred_at >= gap_from AND occurred_at < gap_until
GROUP BY ALL"""


def count_fetches_per_run(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Count the theft reports in each run's window, and those not fetched by an earlier run."""
    bounds = ["loaded_from", "loaded_until"]
    windows = with_load_window(runs).select("run_id", *bounds).dropna()
    per_second = filter_in_scope(reports).groupBy("occurred_at").count()
    first_run = F.min("run_id").over(Window.partitionBy("occurred_at"))
    fetched = join_intervals(per_second, "occurred_at", windows, *bounds)
    per_run = (
        fetched.withColumn("first_run", first_run)
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("reports"),
            expr("sum(if(run_id = first_run, count, 0)) AS first_fetches"),
        )
    )
    return windows.join(per_run, "run_id", "left").fillna(0)


def run_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each requested run's reports an overlapping run already fetched."""
    return count_fetches_per_run(
        *read_tables(spark, data_dir, "load_runs", "incidents")
    )


FETCHES_PER_RUN_SQL = f"""
WITH {rules.RUN_WINDOWS_CTE}, fetched AS (
    SELECT w.*, arrival_no, min(run_id) OVER (PARTITION BY arrival_no) AS first_run
    FROM run_windows w
    LEFT JOIN (FROM incidents WHERE {rules.IN_SCOPE})
         ON occurred_at >= loaded_from AND occurred_at < loaded_until)
SELECT run_id, loaded_from, loaded_until, count(arrival_no) AS reports,
       count(arrival_no) FILTER (run_id = first_run) AS first_fetches
FROM fetched WHERE loaded_until IS NOT NULL GROUP BY ALL"""


def summarise_arrival_delays(reports: DataFrame) -> DataFrame:
    """Return each load window's theft count, late arrival count and exact delay quantiles."""
    in_scope = filter_in_scope(reports, CALENDAR_YEARS).withColumn(
        "fetched", epoch_seconds("fetched_at")
    )
    start_time = window_start(col("occurred_at"))
    fetch_time = col("fetched")
    by_delay = first_reports(in_scope, "fetched").groupBy(
        start_time.alias("window_start"),
        (fetch_time - col("occurred_at")).alias("delay"),
    )
    missed_count = count_if(fetch_time >= start_time + RUN_START_OFFSET_SECONDS).alias(
        "missed"
    )
    histogram = materialize(
        by_delay.agg(count("*").alias("thefts"), missed_count), "delays"
    )

    probabilities = {"median_delay": Fraction(1, 2), "p90_delay": Fraction(9, 10)}
    quantiles = exact_quantiles(
        histogram, ["window_start"], "delay", "thefts", probabilities
    )
    totals = (F.sum(name).alias(name) for name in ("thefts", "missed"))
    return (
        histogram.groupBy("window_start").agg(*totals).join(quantiles, "window_start")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late thefts reach the feed, and how many the schedule would miss."""
    return summarise_arrival_delays(read_table(spark, data_dir, "incidents"))


ARRIVAL_DELAYS_SQL = f"""
WITH {rules.first_reports()}, timed AS (
    SELECT {rules.WINDOW_START} AS window_start, floor(epoch(fetched_at))::BIGINT AS fetched,
           fetched - occurred_at AS delay
    FROM first_reports WHERE {rules.IN_CALENDAR})
SELECT window_start, count(*) AS thefts,
       count(*) FILTER (fetched >= window_start + 864000) AS missed,
       list_sort(list(delay))[(thefts + 1) // 2] AS median_delay,
       list_sort(list(delay))[(9 * thefts + 9) // 10] AS p90_delay
FROM timed GROUP BY 1"""


def estimate_update_delays(
    reports: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the seconds from occurrence to last update, per incident type."""
    delays = reports.filter("occurred_at >= 0 AND occurred_at <= updated_at").select(
        lower("type").alias("type"),
        (col("updated_at") - col("occurred_at")).alias("delay"),
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    per_type = delays.groupBy("type").agg(
        count("*").alias("reports"),
        percentile_approx("delay", probabilities, _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    percentile_entries = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    exploded = per_type.select(
        "type", "reports", percentile_entries.alias("percent", "delay_seconds")
    )
    return exploded.select("type", "percent", "reports", "delay_seconds")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long reports keep changing, to help size the load's lookback window."""
    return estimate_update_delays(read_table(spark, data_dir, "incidents"))
