"""Audit raw feed pages for contents, parse status and missing required keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    lit,
    sha2,
    transform,
    unhex,
    when,
)

from theftmart import sql_rules as rules
from theftmart.functions.documents import cast_variant_strict
from theftmart.functions.geo import TRACKED_BBOX, BoundingBox
from theftmart.functions.periods import Period
from theftmart.operators.joins import lookup_join
from theftmart.operators.scope import THEFT, filter_in_scope
from theftmart.schemas import LONG
from theftmart.sources.feed import REQUIRED_KEYS, page_reports, parse_pages
from theftmart.sources.scratch import materialize
from theftmart.sources.tables import read_table


def feed_window_scan(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period.of_years(2021, 2021),
    bbox: BoundingBox = TRACKED_BBOX,
    incident_type: str = THEFT,
) -> DataFrame:
    """Filter feed reports by incident type, bounding box and period, which may be open-ended."""
    reports = page_reports(read_table(spark, data_dir, "feed_pages"))
    fields = ["id", "title", "description", "address", "occurred_at", "updated_at"]
    in_scope = filter_in_scope(reports, period, bbox, incident_type)
    return in_scope.select("page_id", "position", *fields, "source.api_url")


REPORTS_IN_WINDOW_SQL = f"""
WITH {rules.PAGE_REPORTS_CTE}
SELECT page_id, position, id, title, description, address, occurred_at, updated_at, api_url
FROM page_reports
WHERE {rules.IN_SCOPE} AND occurred_at >= 1609459200 AND occurred_at < 1640995200"""


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return each page's status, report count, time range and any earlier page it duplicates.

    Bodies are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    event_times = transform(
        "elements", lambda report: cast_variant_strict(report.occurred_at, LONG)
    )
    report_count = coalesce(array_size(array_compact("elements")), lit(0))
    summary_cols = [
        report_count.cast("long").alias("reports"),
        array_min("times").alias("first_occurred_at"),
        array_max("times").alias("last_occurred_at"),
        when(col("status") == "ok", unhex(sha2("body", 256))).alias("digest"),
    ]
    parsed = parse_pages(pages).withColumn("times", event_times)
    audited = materialize(
        parsed.select("page_id", "status", *summary_cols), "audited-pages"
    )

    by_digest = audited.filter("digest IS NOT NULL").groupBy("digest")
    digest_counts = by_digest.agg(
        F.min("page_id").alias("original"), count("*").alias("deliveries")
    )
    duplicates = digest_counts.filter("deliveries > 1")
    joined = lookup_join(audited, duplicates, ["digest"], spread_by=["page_id"])
    repeat_of = when(col("original") < col("page_id"), col("original"))
    return joined.withColumn("repeat_of", repeat_of).drop(
        "digest", "original", "deliveries"
    )


def feed_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every page to detect unparsed data before the high-water mark advances past it."""
    return audit_pages(read_table(spark, data_dir, "feed_pages"))


PAGE_STATUS_SQL = f"""
WITH {rules.PAGE_REPORTS_CTE}
SELECT page_id,
       CASE WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document, '$.incidents') IS DISTINCT FROM 'ARRAY' THEN 'no_incidents'
            WHEN json_array_length(document, '$.incidents') = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       coalesce(found, 0) AS reports, first_occurred_at, last_occurred_at,
       CASE WHEN status = 'ok' THEN nullif(min(page_id) OVER (PARTITION BY body), page_id) END
           AS repeat_of
FROM documents
LEFT JOIN (SELECT page_id, count(*) AS found, min(occurred_at) AS first_occurred_at,
                  max(occurred_at) AS last_occurred_at
           FROM page_reports GROUP BY 1) USING (page_id)"""


def feed_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's missing and null required keys. Only missing keys make a load skip it."""
    reports = page_reports(read_table(spark, data_dir, "feed_pages"))
    skipped = (col("absent_keys") != "").alias("skipped")
    return reports.select("page_id", "position", "absent_keys", "null_keys", skipped)


ABSENT_AND_NULL_KEYS_SQL = f"""
WITH {rules.PAGE_REPORTS_CTE}, examined AS (
    SELECT page_id, position, key, json_type(report, '$.' || key) AS found
    FROM page_reports, unnest({list(REQUIRED_KEYS)}) AS required(key)
    WHERE key <> 'source.api_url' OR json_type(report, '$.source') = 'OBJECT')
SELECT page_id, position,
       coalesce(string_agg(key, ',' ORDER BY key) FILTER (found IS NULL), '') AS absent_keys,
       coalesce(string_agg(key, ',' ORDER BY key) FILTER (found = 'NULL'), '') AS null_keys,
       bool_or(found IS NULL) AS skipped
FROM examined GROUP BY ALL"""
