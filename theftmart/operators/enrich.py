"""Enrich reports with bike, manufacturer and postal area data, and validate them for landing.

``arrival`` names the columns that identify a delivered report and define the arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from theftmart.functions.addresses import split_address, city, country, postal_prefix
from theftmart.functions.text import join_colours, normalise
from theftmart.operators.joins import lookup_join
from theftmart.schemas import MANUFACTURER
from theftmart.sources.lookups import Lookups

ARRIVAL_COLUMNS = ("arrival_no",)

# Reject reasons and their SQL predicates over the enriched columns. The first match is reported.
REJECT_REASONS = {
    "missing_key": """lacks_key OR manufacturer_problem IS NOT NULL
                      OR api_url IS NOT NULL AND has_detail IS NULL""",
    "null_value": "given_manufacturer IS NULL OR model_color IS NULL",
    "unknown_manufacturer": "manufacturer_name IS NULL",
    "bad_address": "address_postal IS NULL",
    "null_required": "title IS NULL OR occurred_at IS NULL OR updated_at IS NULL",
}
# These reasons depend only on the report. The others depend on the data looked up by its URL.
_REPORT_LEVEL_REASONS = ("bad_address", "null_required")


def with_detail(
    reports: DataFrame, details: DataFrame, arrival: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Add ``has_detail``, ``given_manufacturer``, ``model``, ``model_year`` and ``model_color``."""
    keyed = reports.withColumn("api_url", col("source.api_url"))
    return lookup_join(
        keyed, _flatten_bike_details(details), ["api_url"], spread_by=arrival
    )


def _flatten_bike_details(details: DataFrame) -> DataFrame:
    return details.select(
        "api_url",
        lit(True).alias("has_detail"),
        col("bikes.manufacturer_name").alias("given_manufacturer"),
        col("bikes.frame_model").alias("model"),
        col("bikes.year").alias("model_year"),
        join_colours("bikes.frame_colors").alias("model_color"),
    )


def with_manufacturer(
    reports: DataFrame, lookups: Lookups, arrival: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Look up ``given_manufacturer`` and add its six ``manufacturer_`` columns."""
    manufacturers = lookups.makers.selectExpr(
        "lookup_key",
        "problem AS manufacturer_problem",
        *(f"manufacturer.{name} AS manufacturer_{name}" for name in MANUFACTURER.names),
    )
    raw_name = col("given_manufacturer")
    keyed = reports.withColumn(
        "lookup_key", raw_name if lookups.exact_names else normalise(raw_name)
    )
    return lookup_join(keyed, manufacturers, ["lookup_key"], spread_by=arrival).drop(
        "lookup_key"
    )


def with_address(reports: DataFrame) -> DataFrame:
    """Add ``address_city``, ``address_postal`` and ``address_country``; null if unparseable."""
    split = reports.withColumn("_parts", split_address("address"))
    return split.withColumns(
        {
            "address_city": city("_parts"),
            "address_postal": postal_prefix("_parts"),
            "address_country": country("_parts"),
        }
    ).drop("_parts")


def with_centre(
    reports: DataFrame, areas: DataFrame, arrival: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Add the centre of ``address_postal``, ignoring the country; null for an unknown prefix."""
    centres = areas.selectExpr(
        "postal AS address_postal",
        "latitude AS address_lat",
        "longitude AS address_lon",
    )
    return lookup_join(reports, centres, ["address_postal"], spread_by=arrival)


def screen_reports(
    reports: DataFrame,
    lookups: Lookups,
    arrival: Sequence[str] = ARRIVAL_COLUMNS,
    lacks_key: Column | None = None,
) -> DataFrame:
    """Add the landing table's columns and the first matching reject ``reason`` to each report.

    No report is dropped or duplicated; ``reason`` is null for valid ones. ``lacks_key`` flags the
    raw reports that were missing a required key.
    """
    enriched = with_detail(reports, lookups.details, arrival)
    enriched = with_manufacturer(enriched, lookups, arrival)
    enriched = with_centre(with_address(enriched), lookups.areas, arrival)
    enriched = enriched.withColumn(
        "lacks_key", lit(False) if lacks_key is None else lacks_key
    )

    cases = " ".join(
        f"WHEN {predicate} THEN '{reason}'"
        for reason, predicate in REJECT_REASONS.items()
    )
    temp_columns = (
        "lacks_key",
        "api_url",
        "has_detail",
        "given_manufacturer",
        "manufacturer_problem",
    )
    return enriched.withColumn("reason", expr(f"CASE {cases} END")).drop(*temp_columns)


def find_rejected_arrivals(reports: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the arrival columns of each report that :func:`screen_reports` rejects.

    Reports and bikes are validated before the join, so only URLs and arrival columns are shuffled.
    """

    def matches_any(reasons: Sequence[str]) -> Column:
        return expr(" OR ".join(REJECT_REASONS[reason] for reason in reasons))

    bikes = with_manufacturer(
        _flatten_bike_details(lookups.given_details), lookups, ["api_url"]
    )
    is_invalid_bike = matches_any(
        [reason for reason in REJECT_REASONS if reason not in _REPORT_LEVEL_REASONS]
    )
    valid_urls = (
        bikes.withColumn("lacks_key", lit(False))
        .filter(~is_invalid_bike)
        .select("api_url")
    )
    keyed = with_address(reports).withColumn("api_url", col("source.api_url"))
    is_invalid_report = matches_any(_REPORT_LEVEL_REASONS) | col("api_url").isNull()
    unmatched = keyed.filter(~is_invalid_report).join(
        valid_urls, "api_url", "left_anti"
    )
    return (
        keyed.filter(is_invalid_report)
        .select(*ARRIVAL_COLUMNS)
        .union(unmatched.select(*ARRIVAL_COLUMNS))
    )
