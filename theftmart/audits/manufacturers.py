"""Audit how well manufacturer names in bike details and report titles match the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from theftmart import sql_rules as rules
from theftmart.functions.text import normalise
from theftmart.operators.enrich import with_detail
from theftmart.operators.joins import lookup_join, lookup_anti_join
from theftmart.operators.spelling import closest_spellings
from theftmart.operators.titles import with_title_match
from theftmart.sources.lookups import (
    deduplicate_catalog,
    deduplicate_details,
    get_bike_manufacturers,
)
from theftmart.sources.scratch import materialize
from theftmart.sources.tables import read_tables

MAX_EDIT_DISTANCE = 2


def compute_catalog_coverage(
    details: DataFrame, catalog: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count bikes and reports per raw manufacturer name, and flag names found in the catalog."""
    per_bike = reports.groupBy("source.api_url").count()
    bike_manufacturers = get_bike_manufacturers(details).dropna()
    report_counts = bike_manufacturers.join(per_bike, "api_url", "left").fillna(
        {"count": 0}
    )
    per_name = report_counts.groupBy("manufacturer_name").agg(
        count("*").alias("bikes"), F.sum("count").alias("reports")
    )
    joined = lookup_join(
        per_name.withColumn("lookup_key", normalise("manufacturer_name")),
        deduplicate_catalog(catalog),
        ["lookup_key"],
        spread_by=["manufacturer_name"],
    )
    in_catalog = col("lookup_name").isNotNull().alias("found")
    return joined.select("manufacturer_name", in_catalog, "bikes", "reports")


def manufacturer_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each manufacturer in the details against the catalog, with bike and report counts."""
    table_names = ("bike_details", "manufacturer_catalog", "incidents")
    return compute_catalog_coverage(*read_tables(spark, data_dir, *table_names))


CATALOG_COVERAGE_SQL = f"""
WITH {rules.MANUFACTURERS_CTE}, named AS (SELECT DISTINCT api_url, bikes.manufacturer_name FROM bike_details)
SELECT manufacturer_name,
       {rules.normalise_text("manufacturer_name")} IN (SELECT lookup_key FROM makers) AS found,
       count(DISTINCT api_url) AS bikes, count(arrival_no) AS reports
FROM named LEFT JOIN incidents ON source.api_url = api_url
WHERE manufacturer_name IS NOT NULL GROUP BY manufacturer_name"""


def manufacturer_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each report's manufacturer from its title alone, or null if no token prefix matches."""
    reports, catalog = read_tables(spark, data_dir, "incidents", "manufacturer_catalog")
    matched = with_title_match(reports, deduplicate_catalog(catalog))
    fields = ("lookup_name", "manufacturer_name", "tokens_used")
    return matched.select("arrival_no", *(f"title_match.{name}" for name in fields))


_TITLE_MATCHES = rf"""{rules.MANUFACTURERS_CTE}, titles AS (
    SELECT arrival_no, string_split(title, ' ') AS pieces,
           if(regexp_full_match(pieces[1], '\p{{Nd}}+'), pieces[2:], pieces) AS tokens
    FROM incidents
), candidates AS (
    SELECT arrival_no, tokens, generate_subscripts(tokens, 1)::INT AS tokens_used FROM titles
), shortest AS (
    SELECT * FROM candidates
    JOIN makers ON lookup_key = {rules.normalise_text("array_to_string(tokens[:tokens_used], ' ')")}
    QUALIFY tokens_used = min(tokens_used) OVER (PARTITION BY arrival_no))"""

TITLE_MANUFACTURERS_SQL = f"""
WITH {_TITLE_MATCHES}
SELECT arrival_no, lookup_name, manufacturer.name AS manufacturer_name, tokens_used
FROM incidents LEFT JOIN shortest USING (arrival_no)"""


def compute_title_agreement(
    reports: DataFrame, details: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count matching, mismatched and unresolved titles for each manufacturer in ``details``."""
    manufacturers = deduplicate_catalog(catalog)
    title_matches = with_title_match(reports, manufacturers).select(
        "arrival_no", "source", col("title_match.manufacturer_name").alias("from_title")
    )
    enriched = with_detail(title_matches, deduplicate_details(details))
    by_name_pair = enriched.groupBy(
        normalise("given_manufacturer").alias("lookup_key"), "from_title"
    )
    canonical_names = manufacturers.selectExpr(
        "lookup_key", "manufacturer.name AS manufacturer_name"
    ).dropna()
    resolved = lookup_join(
        by_name_pair.count(),
        canonical_names,
        ["lookup_key"],
        spread_by=["from_title"],
        how="inner",
    )
    return resolved.groupBy("manufacturer_name").agg(
        F.sum("count").alias("reports"),
        expr("sum(if(from_title = manufacturer_name, count, 0)) AS agree"),
        expr("sum(if(from_title <> manufacturer_name, count, 0)) AS differ"),
        expr("sum(if(from_title IS NULL, count, 0)) AS unresolved"),
    )


def manufacturer_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether title matching could replace the detail lookup."""
    table_names = ("incidents", "bike_details", "manufacturer_catalog")
    return compute_title_agreement(*read_tables(spark, data_dir, *table_names))


TITLE_AGREEMENT_SQL = f"""
WITH {rules.DETAILS_CTE}, {_TITLE_MATCHES}
SELECT m.manufacturer.name AS manufacturer_name, count(*) AS reports,
       count(*) FILTER (t.manufacturer.name = m.manufacturer.name) AS agree,
       count(*) FILTER (t.manufacturer.name <> m.manufacturer.name) AS differ,
       count(*) FILTER (t.manufacturer.name IS NULL) AS unresolved
FROM incidents i
JOIN details d ON d.api_url = i.source.api_url
JOIN makers m ON m.lookup_key = {rules.normalise_text("d.bikes.manufacturer_name")}
LEFT JOIN shortest t USING (arrival_no)
WHERE m.manufacturer.name IS NOT NULL GROUP BY 1"""


def suggest_spellings(
    details: DataFrame, catalog: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return normalised names missing from the catalog, with bike counts and closest matches."""
    catalog_names = catalog.select(normalise("lookup_name").alias("name")).distinct()
    detail_names = details.select(
        "api_url", normalise("bikes.manufacturer_name").alias("name")
    )
    unmatched = lookup_anti_join(
        detail_names.filter("name <> ''"),
        catalog_names,
        ["name"],
        spread_by=["api_url"],
    )
    unknown_names = unmatched.groupBy("name").agg(
        count_distinct("api_url").alias("bikes")
    )
    unknown_names = materialize(unknown_names, "unknown-names")
    suggestions = closest_spellings(
        unknown_names.select("name"), catalog_names, max_edits
    )
    return unknown_names.join(suggestions, "name", "left").withColumnRenamed(
        "name", "unknown_name"
    )


def manufacturer_spelling_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog aliases for misspelt names that cause loads to drop reports."""
    details, catalog = read_tables(
        spark, data_dir, "bike_details", "manufacturer_catalog"
    )
    return suggest_spellings(details, catalog)
