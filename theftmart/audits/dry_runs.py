"""Dry runs that preview each load step without writing to the warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, expr, lit, struct, when

from theftmart import sql_rules as rules
from theftmart.functions.dates import date_key, utc_day
from theftmart.functions.geo import TRACKED_BBOX
from theftmart.functions.periods import (
    CALENDAR_YEARS,
    SCHEDULE_START,
    Period,
    window_start,
)
from theftmart.operators.constraints import with_violation
from theftmart.operators.dimensions import (
    LOCATION,
    MANUFACTURER,
    TEXT_LIMITS,
    with_foreign_key,
)
from theftmart.operators.enrich import ARRIVAL_COLUMNS, REJECT_REASONS, screen_reports
from theftmart.operators.joins import lookup_join
from theftmart.operators.schedule import (
    high_water_mark,
    scheduled_period,
    scheduled_windows,
)
from theftmart.operators.scope import filter_in_scope, has_incident_type
from theftmart.schemas import LANDING, THEFT_KEY
from theftmart.sources.lookups import Lookups
from theftmart.sources.scratch import materialize
from theftmart.sources.tables import read_table, read_tables

_OUT_OF_SCOPE_REASONS = ("other_type", "outside_square")


def incident_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each in-scope theft report into a landing row with its reject ``reason``, if any."""
    reports = filter_in_scope(read_table(spark, data_dir, "incidents"))
    landing_cols = [name for name in LANDING.names if name not in ("id", "time_added")]
    validated = screen_reports(reports, Lookups.read(spark, data_dir))
    return validated.select("arrival_no", *landing_cols, "reason")


FLATTENED_REPORTS_SQL = f"""
WITH {rules.VALIDATED_REPORTS_CTE} SELECT arrival_no, {rules.LANDING_COLUMNS}, reason FROM screened"""


def count_outcomes_by_window(
    reports: DataFrame, lookups: Lookups, landed: DataFrame
) -> DataFrame:
    """Count reports per load window that are ``accepted`` or dropped by each filter and check.

    A valid report is a ``duplicate`` if its theft is in ``landed`` or has an earlier valid report.
    """
    other_type, outside_bbox = _OUT_OF_SCOPE_REASONS
    bbox_reason = when(TRACKED_BBOX.holds(), None).otherwise(outside_bbox)
    scope_reason = (
        when(has_incident_type(), bbox_reason).otherwise(other_type).alias("reason")
    )
    out_of_scope = reports.select(*THEFT_KEY, scope_reason).filter("reason IS NOT NULL")
    in_scope = screen_reports(filter_in_scope(reports), lookups).select(
        *THEFT_KEY, "reason"
    )
    combined = out_of_scope.union(in_scope).withColumn("is_report", lit(True))
    combined = combined.union(landed.select(*THEFT_KEY, lit(None), lit(False)))

    # Group valid reports with landed rows by theft key to find duplicates; just count the rest.
    window_col = window_start(col("occurred_at")).alias("window_start")
    dedup_keys = (expr(f"if(reason IS NULL, {name}, NULL)") for name in THEFT_KEY)
    counts = combined.groupBy(window_col, "reason", *dedup_keys).agg(
        count_if("is_report").alias("n"),
        expr("bigint(reason IS NULL AND every(is_report)) AS wins"),
    )
    reasons = (*_OUT_OF_SCOPE_REASONS, *REJECT_REASONS)
    reason_counts = (
        expr(f"sum(if(reason = '{reason}', n, 0)) AS {reason}") for reason in reasons
    )
    return (
        counts.filter("n > 0")
        .groupBy("window_start")
        .agg(
            F.sum("n").alias("reports"),
            *reason_counts,
            expr("sum(if(reason IS NULL, n - wins, 0)) AS duplicate"),
            F.sum("wins").alias("accepted"),
        )
    )


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports dropped at each step from feed to landing, to help detect upstream changes."""
    reports, landed = read_tables(spark, data_dir, "incidents", "landed_bikes")
    return count_outcomes_by_window(reports, Lookups.read(spark, data_dir), landed)


OUTCOMES_BY_WINDOW_SQL = f"""
WITH {rules.build_landing_query("true")}, outcomes AS (
    SELECT arrival_no, coalesce(reason, if(arrival_no IN (SELECT arrival_no FROM newly_landed),
                                           'accepted', 'duplicate')) AS outcome
    FROM screened)
SELECT {rules.WINDOW_START} AS window_start, count(*) AS reports,
       count(*) FILTER (({rules.IS_THEFT}) IS NOT TRUE) AS other_type,
       count(*) FILTER ({rules.IS_THEFT} AND outcome IS NULL) AS outside_square,
       {", ".join(
           f"count(*) FILTER (outcome = '{outcome}') AS {outcome}"
           for outcome in (*REJECT_REASONS, "duplicate", "accepted")
       )}
FROM incidents LEFT JOIN outcomes USING (arrival_no)
GROUP BY 1"""


def find_dropped_duplicates(valid_reports: DataFrame, landed: DataFrame) -> DataFrame:
    """Return valid reports that duplicate a landed row or an earlier report of the same theft.

    Exactly one of ``landed_id`` and ``kept_arrival_no`` identifies the retained row. ``is_newer``
    flags a duplicate updated after the retained row, meaning its changes are lost.
    """
    candidates = landed.select(
        *THEFT_KEY, lit(False).alias("is_report"), "id", "updated_at"
    ).union(valid_reports.select(*THEFT_KEY, lit(True), "arrival_no", "updated_at"))
    per_theft = candidates.groupBy(THEFT_KEY).agg(
        F.min(struct("is_report", "id", "updated_at")).alias("winner"),
        count("*").alias("claims"),
    )
    duplicate_groups = per_theft.filter("claims > 1")
    matched = lookup_join(
        valid_reports,
        duplicate_groups,
        THEFT_KEY,
        spread_by=ARRIVAL_COLUMNS,
        how="inner",
    )
    return matched.filter(
        "NOT (winner.is_report AND winner.id = arrival_no)"
    ).selectExpr(
        "arrival_no",
        *THEFT_KEY,
        "if(winner.is_report, NULL, winner.id) AS landed_id",
        "if(winner.is_report, winner.id, NULL) AS kept_arrival_no",
        "updated_at > winner.updated_at AS is_newer",
    )


def incident_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports dropped as duplicates during landing, each with the retained row's ID."""
    reports, landed = read_tables(spark, data_dir, "incidents", "landed_bikes")
    valid_reports = screen_reports(
        filter_in_scope(reports), Lookups.read(spark, data_dir)
    ).filter("reason IS NULL")
    projected = materialize(
        valid_reports.select("arrival_no", *THEFT_KEY, "updated_at"), "valid-reports"
    )
    return find_dropped_duplicates(projected, landed)


DROPPED_DUPLICATES_SQL = f"""
WITH {rules.accepted()}
SELECT s.arrival_no, title, occurred_at, l.id AS landed_id,
       if(l.id IS NULL, a.arrival_no, NULL) AS kept_arrival_no,
       s.updated_at > coalesce(l.updated_at, a.updated_at) AS is_newer
FROM screened s JOIN accepted a USING (title, occurred_at)
LEFT JOIN (FROM landed_bikes QUALIFY id = min(id) OVER (PARTITION BY title, occurred_at)) l
     USING (title, occurred_at)
WHERE s.reason IS NULL AND (l.id IS NOT NULL OR a.arrival_no < s.arrival_no)"""


def watermark_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows pending for the next load, with any constraint ``violation``."""
    landed, ledger = read_tables(spark, data_dir, "landed_bikes", "load_ledger")
    pending = landed.filter(Period(since=high_water_mark(ledger)).holds())
    return with_violation(pending, CALENDAR_YEARS).select("id", *THEFT_KEY, "violation")


PENDING_ROWS_SQL = f"""
SELECT id, title, occurred_at,
       CASE {" ".join(
           f"WHEN length(rtrim({name}, ' ')) > {limit} THEN '{name}_too_long'"
           for name, limit in TEXT_LIMITS.items()
       )} WHEN NOT ({rules.IN_CALENDAR}) THEN 'date_not_in_calendar' END AS violation
FROM ({rules.PENDING})"""


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each landed row's foreign keys in the current dimensions; null if unmatched."""
    table_names = ("landed_bikes", "dim_manufacturer", "dim_location")
    landed, manufacturers, locations = read_tables(spark, data_dir, *table_names)
    with_keys = with_foreign_key(
        with_foreign_key(landed, MANUFACTURER, manufacturers), LOCATION, locations
    )
    date_key_col = date_key(utc_day(col("occurred_at"))).alias("date_key")
    return with_keys.select(
        "id", *THEFT_KEY, "manufacturer_key", "location_key", date_key_col
    )


LANDED_ROW_KEYS_SQL = f"""
SELECT b.id, title, occurred_at, min(m.id) AS manufacturer_key, min(l.id) AS location_key,
       CASE WHEN year({rules.OCCURRED_TIMESTAMP}) BETWEEN 1 AND 9999 THEN {rules.DATE_KEY} END AS date_key
FROM landed_bikes b
LEFT JOIN dim_manufacturer m USING (manufacturer_name)
LEFT JOIN dim_location l ON postal = address_postal
GROUP BY ALL"""


def backfill_windows(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = SCHEDULE_START,
    last_run: datetime = datetime(2022, 1, 5, tzinfo=UTC),
) -> DataFrame:
    """Estimate backfill size by counting total and not-yet-landed theft reports per load window."""
    reports, landed = read_tables(spark, data_dir, "incidents", "landed_bikes")
    period = scheduled_period(first_run, last_run)
    combined = filter_in_scope(reports, period).select(
        *THEFT_KEY, lit(True).alias("is_report")
    )
    combined = combined.union(
        landed.filter(period.holds()).select(*THEFT_KEY, lit(False))
    )
    per_theft = combined.groupBy(THEFT_KEY).agg(
        count_if("is_report").alias("reports"), every("is_report").alias("is_unlanded")
    )
    window_col = window_start(col("occurred_at"), origin=period.since).alias(
        "loaded_from"
    )
    per_window = per_theft.groupBy(window_col).agg(
        F.sum("reports").alias("reports"),
        expr("sum(if(is_unlanded, reports, 0)) AS unlanded"),
    )
    return (
        scheduled_windows(spark, period)
        .join(per_window, "loaded_from", "left")
        .fillna(0)
    )


REPORTS_PER_WINDOW_SQL = f"""
SELECT loaded_from, loaded_from + 432000 AS loaded_until, count(arrival_no) AS reports,
       count(arrival_no) - count(has_landed) AS unlanded
FROM range(1514332800, 1641340800, 432000) AS runs(loaded_from)
LEFT JOIN (SELECT * FROM incidents
           LEFT JOIN (SELECT DISTINCT title, occurred_at, true AS has_landed FROM landed_bikes)
                USING (title, occurred_at)
           WHERE {rules.IN_SCOPE})
     ON occurred_at >= loaded_from AND occurred_at < loaded_from + 432000
GROUP BY loaded_from"""
