"""Decode feed pages: JSON documents of the form ``{"incidents": [report, ...]}``.

The functions work on batch and streaming DataFrames alike.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    is_variant_null,
    isnull,
    lit,
    posexplode_outer,
    raise_error,
    regexp_extract,
    size,
    when,
)

from theftmart.functions.dates import to_utc_timestamp_ntz
from theftmart.functions.documents import (
    prevent_inlining,
    extract_object,
    extract_object_array,
    parse_json_with_sentinel,
    extract_typed_fields,
    extract_validated_json,
)
from theftmart.schemas import FEED_PAGES, REPORT

# The keys that a load reads from every report. Reports missing any of them are skipped.
REQUIRED_KEYS = (
    "address",
    "description",
    "occurred_at",
    "source",
    "source.api_url",
    "title",
    "updated_at",
)
UNREADABLE_STATUSES = ["not_json", "no_incidents"]


def read_page_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from JSON Lines, where each line has ``page_id``, ``fetched_at`` and ``body``."""
    return spark.read.schema(FEED_PAGES).json(path, mode="FAILFAST")


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Pages kept one response to a file, named by their number, like ``page-17.json``."""
    files = spark.read.text(path, wholetext=True)
    file_name = col("_metadata.file_name")
    page_id = regexp_extract(file_name, r"(\d+)\D*$", 1).try_cast("long")
    missing_id_error = raise_error(
        concat(lit("no page number in the file name "), file_name)
    )
    return files.select(
        coalesce(page_id, missing_id_error).alias("page_id"),
        to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
            "fetched_at"
        ),
        col("value").alias("body"),
    )


def with_parsed_json(df: DataFrame) -> DataFrame:
    """Parse ``body`` into the variant column ``document``, which is null for invalid JSON.

    Duplicate keys are valid, and the last value is used. Spark only allows them through a
    session setting, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.withColumn(
        "document", prevent_inlining(parse_json_with_sentinel(col("body")))
    )
    return parsed.withColumn(
        "document", extract_validated_json(col("document"), col("body"))
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``status`` and ``elements`` array, in which non-object entries are null."""
    elements = extract_object_array(col("document"), "$.incidents", REPORT)
    status = (
        when(col("document").isNull(), "not_json")
        .when(col("elements").isNull(), "no_incidents")
        .when(size("elements") == 0, "empty")
        .otherwise("ok")
    )
    parsed = with_parsed_json(pages).withColumn("elements", elements)
    return parsed.withColumn("status", status).drop("document")


def decode_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once, returning one row per report and one row per unreadable page.

    Report rows have status ``ok``, their typed fields, and the required keys that are absent or
    null. Rows for unreadable pages keep their raw ``body``.
    """
    is_unreadable = col("status").isin(UNREADABLE_STATUSES)
    parsed = parse_pages(pages).withColumn("body", when(is_unreadable, col("body")))
    page_columns = ["page_id", "fetched_at", "status", "body"]
    exploded = parsed.select(
        *page_columns, posexplode_outer("elements").alias("position", "report")
    )
    return exploded.filter(is_unreadable | col("report").isNotNull()).select(
        *page_columns,
        "position",
        *extract_typed_fields(col("report"), REPORT),
        _required_keys_where(isnull).alias("absent_keys"),
        _required_keys_where(is_variant_null).alias("null_keys"),
    )


def page_reports(pages: DataFrame) -> DataFrame:
    """Return the reports from all readable pages, decoded by :func:`decode_pages`."""
    return decode_pages(pages).filter("position IS NOT NULL").drop("status", "body")


def _required_keys_where(predicate: Callable[[Column], Column]) -> Column:
    """Return the comma-separated required keys whose raw value satisfies ``predicate``."""
    matches = []
    for path in REQUIRED_KEYS:
        parent_key, _, key = path.rpartition(".")
        parent = col("report")
        if parent_key:
            parent = extract_object(
                parent[parent_key], "$", REPORT[parent_key].dataType
            )
        matches.append(when(parent.isNotNull() & predicate(parent[key]), path))
    return concat_ws(",", *matches)
