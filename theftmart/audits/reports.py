"""Audit report duplicates, revisions and collisions on the (title, occurred_at) natural key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, min_by

from theftmart import sql_rules as rules
from theftmart.operators.components import connected_components, relabel
from theftmart.operators.joins import filter_new_rows, lookup_join
from theftmart.operators.ordered import number_rows
from theftmart.operators.scope import first_reports, filter_in_scope
from theftmart.operators.versions import build_version_history
from theftmart.schemas import THEFT_KEY
from theftmart.sources.scratch import materialize, new_scratch_path, write_result
from theftmart.sources.tables import read_table, read_tables

# A change to any of these columns creates a new report version.
EDITABLE_COLUMNS = ("address", "description", "occurred_at", "title")


def assign_theft_ids(reports: DataFrame, landed: DataFrame) -> DataFrame:
    """Assign one ``id`` per theft, reusing landed ids and numbering new thefts in arrival order."""
    existing_ids = landed.groupBy(THEFT_KEY).agg(F.min("id").alias("id"))
    new_thefts = materialize(
        filter_new_rows(first_reports(reports), landed, THEFT_KEY), "new-thefts"
    )
    numbered, _ = number_rows(new_thefts, ["arrival_no"], "number")
    max_id = coalesce(landed.agg(F.max("id")).scalar(), lit(0))
    new_ids = numbered.select(*THEFT_KEY, max_id + col("number"), lit(True))
    return existing_ids.withColumn("is_new", lit(False)).union(new_ids)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable surrogate key to each (title, occurred_at) in the feed or landing table."""
    return assign_theft_ids(*read_tables(spark, data_dir, "incidents", "landed_bikes"))


THEFT_IDS_SQL = f"""
WITH {rules.first_reports("true")}
SELECT title, occurred_at, min(id) AS id, false AS is_new FROM landed_bikes GROUP BY ALL
UNION ALL
SELECT title, occurred_at,
       row_number() OVER (ORDER BY arrival_no) + (SELECT coalesce(max(id), 0) FROM landed_bikes),
       true
FROM first_reports ANTI JOIN landed_bikes USING (title, occurred_at)"""


def build_edit_history(reports: DataFrame) -> DataFrame:
    """Return one row per report version, with its values and changed columns."""
    history = build_version_history(
        reports.filter("id IS NOT NULL"), "id", "arrival_no", EDITABLE_COLUMNS
    )
    arrival_cols = [
        col(bound).alias(f"{bound}_arrival_no") for bound in ("first", "next")
    ]
    return history.select(
        "id", "version", *arrival_cols, "deliveries", "changed", "values.*"
    )


def report_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the edit history, which landing discards, and return it without the value columns."""
    history = build_edit_history(read_table(spark, data_dir, "incidents"))
    return write_result(history, target or new_scratch_path(spark, "revisions")).drop(
        *EDITABLE_COLUMNS
    )


_CHANGED_COLUMNS_SQL = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER w, '{name}', NULL)"
    for name in EDITABLE_COLUMNS
)
REPORT_VERSIONS_SQL = f"""
WITH compared AS (
    SELECT id, arrival_no, row_number() OVER w = 1 AS is_first,
           concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS differing
    FROM incidents WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY arrival_no)
), numbered AS (
    SELECT *, (count(*) FILTER (is_first OR differing <> '')
               OVER (PARTITION BY id ORDER BY arrival_no))::INT AS version
    FROM compared)
SELECT id, version, min(arrival_no) AS first_arrival_no,
       lead(min(arrival_no)) OVER (PARTITION BY id ORDER BY version) AS next_arrival_no,
       count(*) AS deliveries, if(version = 1, '', max(differing)) AS changed
FROM numbered GROUP BY id, version"""


def find_theft_key_collisions(reports: DataFrame) -> DataFrame:
    """Return the (title, occurred_at) keys shared by more than one stolen bike."""
    report_keys = (
        filter_in_scope(reports)
        .select(*THEFT_KEY, "source.api_url", "arrival_no")
        .dropna()
    )
    per_bike = report_keys.groupBy(*THEFT_KEY, "api_url").agg(
        count("*").alias("reports"), F.min("arrival_no").alias("arrival_no")
    )
    per_theft = per_bike.groupBy(THEFT_KEY).agg(
        F.sum("reports").alias("reports"),
        count("*").alias("bikes"),
        F.min("arrival_no").alias("kept_arrival_no"),
        min_by("api_url", "arrival_no").alias("kept_api_url"),
        (F.sum("reports") - min_by("reports", "arrival_no")).alias("lost_reports"),
    )
    return per_theft.filter("bikes > 1")


def dedup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct bikes that the landing step would deduplicate into one theft."""
    return find_theft_key_collisions(read_table(spark, data_dir, "incidents"))


THEFT_KEY_COLLISIONS_SQL = f"""
SELECT title, occurred_at, count(*) AS reports, count(DISTINCT source.api_url) AS bikes,
       min(arrival_no) AS kept_arrival_no, kept_api_url,
       count(*) FILTER (source.api_url <> kept_api_url) AS lost_reports
FROM (SELECT *, arg_min(source.api_url, arrival_no) OVER (PARTITION BY title, occurred_at)
                AS kept_api_url
      FROM incidents
      WHERE {rules.IN_SCOPE} AND title IS NOT NULL AND occurred_at IS NOT NULL
        AND source.api_url IS NOT NULL)
GROUP BY title, occurred_at, kept_api_url HAVING bikes > 1"""


def resolve_cases(reports: DataFrame) -> DataFrame:
    """Group reports into connected components by shared id or (title, occurred_at, api_url).

    To avoid a pairwise self-join, each report links to the first report with the same id and the
    first with the same content. An edge only needs to be traversed when those two differ.
    """
    report_keys = reports.select("arrival_no", "id", *THEFT_KEY, "source.api_url")
    linked = report_keys
    for endpoint, join_keys in (("b", [*THEFT_KEY, "api_url"]), ("a", ["id"])):
        by_key = report_keys.dropna(subset=join_keys).groupBy(join_keys)
        duplicates = by_key.agg(
            F.min("arrival_no").alias(endpoint), count("*").alias("rows")
        )
        duplicates = duplicates.filter("rows > 1").drop("rows")
        linked = lookup_join(linked, duplicates, join_keys, spread_by=["arrival_no"])
    endpoint_cols = (
        coalesce(endpoint, other, "arrival_no").alias(endpoint)
        for endpoint, other in ("ab", "ba")
    )
    edges = materialize(
        linked.select("arrival_no", "id", *endpoint_cols), "report-links"
    )

    labelled = relabel(edges, "a", connected_components(edges), spread_by="arrival_no")
    cases = labelled.groupBy("a").agg(
        F.min("arrival_no").alias("case_no"),
        count("*").alias("case_size"),
        count_distinct("id").alias("case_ids"),
    )
    resolved = lookup_join(
        labelled, cases.filter("case_size > 1"), ["a"], spread_by=["arrival_no"]
    )
    return resolved.selectExpr(
        "arrival_no",
        "coalesce(case_no, arrival_no) AS case_no",
        "coalesce(case_size, 1) AS case_size",
        "coalesce(case_ids, int(id IS NOT NULL)) AS case_ids",
    )


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report to a case, so that an edited and resubmitted theft is counted once."""
    return resolve_cases(read_table(spark, data_dir, "incidents"))


REPORT_CASES_SQL = """
WITH RECURSIVE anchors AS (
    SELECT arrival_no AS a, min(arrival_no) OVER (PARTITION BY id) AS b
    FROM incidents WHERE id IS NOT NULL
    UNION
    SELECT arrival_no, min(arrival_no) OVER (PARTITION BY title, occurred_at, source.api_url)
    FROM incidents
    WHERE title IS NOT NULL AND occurred_at IS NOT NULL AND source.api_url IS NOT NULL
), links AS (FROM anchors UNION SELECT b, a FROM anchors
), reached(arrival_no, origin) AS (
    SELECT arrival_no, arrival_no FROM incidents ANTI JOIN anchors ON a = arrival_no AND b < a
    UNION SELECT b, origin FROM reached JOIN links ON a = arrival_no WHERE origin < b
), cases AS (SELECT arrival_no, min(origin) AS case_no FROM reached GROUP BY 1)
SELECT arrival_no, case_no, count(*) OVER (PARTITION BY case_no) AS case_size,
       count(DISTINCT id) OVER (PARTITION BY case_no) AS case_ids
FROM incidents JOIN cases USING (arrival_no)"""
