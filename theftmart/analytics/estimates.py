"""Approximate aggregations that use bounded-size sketches to avoid shuffling every value."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    to_json,
    trunc,
    xxhash64,
)

from theftmart.functions.dates import utc_day
from theftmart.functions.periods import CALENDAR_YEARS
from theftmart.functions.text import normalise
from theftmart.operators.scope import has_incident_type
from theftmart.sources.scratch import new_scratch_path, write_result
from theftmart.sources.tables import read_table

# 2^15 HyperLogLog registers give a standard error of 0.6% in at most 32 KiB.
_HLL_LG_CONFIG_K = 15
# Tracking this many items keeps the error of each count below 0.05% of the total row count.
_MAX_ITEMS_TRACKED = 6_000
_MERGE_GROUPS = 512


def build_monthly_bike_sketches(reports: DataFrame) -> DataFrame:
    """Return the theft report count and a HyperLogLog ``sketch`` of bike URLs for each month."""
    thefts = reports.filter(
        has_incident_type() & CALENDAR_YEARS.holds() & isnotnull("source.api_url")
    )
    month = trunc(utc_day(col("occurred_at")), "month").alias("month")
    # Hash the URL first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("source.api_url"), _HLL_LG_CONFIG_K)
    return thefts.groupBy(month).agg(
        count("*").alias("reports"), sketch.alias("sketch")
    )


def estimate_bikes_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into monthly, yearly and all-time distinct bike estimates."""
    month = date_format("month", "yyyy-MM")
    year = date_format("month", "yyyy")
    periods = array(month, year, lit("all"))
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("bikes_estimate")
    grouped_by_period = sketches.withColumn("period", explode(periods)).groupBy(
        "period"
    )
    return grouped_by_period.agg(F.sum("reports").alias("reports"), estimate)


def approx_distinct_bikes(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate the number of distinct stolen bikes."""
    sketches = build_monthly_bike_sketches(read_table(spark, data_dir, "incidents"))
    return estimate_bikes_per_period(
        write_result(sketches, output_path or new_scratch_path(spark, "bike-sketches"))
    )


def estimate_frequent_models(landed_df: DataFrame, min_share: float) -> DataFrame:
    """Return bike models estimated to make up at least ``min_share`` of thefts with a known model.

    Each task builds one frequent-items sketch. The sketches are merged in two stages so that no
    single task has to merge them all.
    """
    models = landed_df.select("manufacturer_name", normalise("model").alias("model"))
    items = models.filter("model <> ''").select(
        to_json(array(*models.columns)).alias("item"),
        (spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    sketches = items.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(item, {_MAX_ITEMS_TRACKED}) AS sketch"),
        count("*").alias("rows"),
    )
    combine_expr = f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})"
    # Group by a constant so that empty input yields no rows; Spark fails to combine zero sketches.
    summary = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate({combine_expr}, {math.ceil(2 / min_share)}) AS leaders"
        ),
        F.sum("rows").alias("total"),
    )
    top_items = summary.select(inline("leaders"), "total")
    item_fields = from_json("item", "array<string>")
    return top_items.filter(col("count") >= min_share * col("total")).select(
        *(item_fields[index].alias(name) for index, name in enumerate(models.columns)),
        col("count").alias("thefts_estimate"),
        "total",
    )


def approx_frequent_models(
    spark: SparkSession, data_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Estimate the most frequent models in ``landed_bikes`` in one pass with bounded memory."""
    return estimate_frequent_models(
        read_table(spark, data_dir, "landed_bikes"), min_share
    )
