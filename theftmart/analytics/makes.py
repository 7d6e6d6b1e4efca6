"""Theft analytics by bike manufacturer, model, colour and age."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    month,
    percentile,
    posexplode,
    row_number,
    try_divide,
    when,
)

from theftmart import sql_rules as rules
from theftmart.functions.dates import calendar_day, utc_day
from theftmart.functions.periods import CALENDAR_YEARS
from theftmart.functions.text import normalise, split_colours
from theftmart.operators.dedup import deduplicate_facts
from theftmart.operators.dimensions import LOCATION, MANUFACTURER, with_attributes
from theftmart.operators.joins import lookup_join
from theftmart.sources.scratch import materialize
from theftmart.sources.tables import read_table, read_tables

_STAR_SCHEMA_TABLES = ("fact_bike", "dim_manufacturer", "dim_location")
_DIMENSION_KEYS = ["manufacturer_key", "location_key"]

# Allow -1 because next year's models go on sale early; ages above the maximum are treated as typos.
PLAUSIBLE_AGE_RANGE = (-1, 60)


def count_monthly_thefts(
    facts: DataFrame, manufacturers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count thefts per manufacturer, postal area and month. Unmatched keys give null attributes."""
    day = calendar_day(col("date_key"))
    month_cols = [F.year(day).alias("num_year"), month(day).alias("num_month_in_year")]
    counts = (
        deduplicate_facts(facts, *_DIMENSION_KEYS, "date_key")
        .groupBy(*_DIMENSION_KEYS, *month_cols)
        .count()
    )
    enriched = with_attributes(
        with_attributes(counts, MANUFACTURER, manufacturers), LOCATION, locations
    )
    grouped = enriched.groupBy(
        "manufacturer_name", "postal", "num_year", "num_month_in_year"
    )
    return grouped.agg(F.sum("count").alias("thefts"))


def thefts_by_maker_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated thefts by manufacturer, area and month (the star schema's main query)."""
    return count_monthly_thefts(*read_tables(spark, data_dir, *_STAR_SCHEMA_TABLES))


MONTHLY_THEFTS_SQL = f"""
WITH {rules.THEFTS_CTE}, {rules.CALENDAR_CTE}
SELECT manufacturer_name, postal, num_year, num_month_in_year, count(*) AS thefts
FROM thefts
LEFT JOIN dim_manufacturer m ON m.id = manufacturer_key
LEFT JOIN dim_location l ON l.id = location_key
LEFT JOIN calendar USING (date_key)
GROUP BY ALL"""


def get_top_manufacturers(
    facts: DataFrame, manufacturers: DataFrame, locations: DataFrame, top: int
) -> DataFrame:
    """Return each area's ``top`` manufacturers with their area share and lift over overall share.

    Window functions run on one row per area and manufacturer, regardless of the number of thefts.
    """
    counts_by_key = (
        deduplicate_facts(facts, *_DIMENSION_KEYS).groupBy(_DIMENSION_KEYS).count()
    )
    enriched = with_attributes(counts_by_key, MANUFACTURER, manufacturers, how="inner")
    enriched = with_attributes(enriched, LOCATION, locations, how="inner")
    counts = enriched.groupBy("postal", "manufacturer_name").agg(
        F.sum("count").alias("thefts")
    )

    thefts = col("thefts")
    area_window = Window.partitionBy("postal")
    total_thefts = counts.agg(F.sum(thefts)).scalar()
    area_share = thefts / F.sum(thefts).over(area_window)
    overall_share = (
        F.sum(thefts).over(Window.partitionBy("manufacturer_name")) / total_thefts
    )
    ranked = counts.select(
        "postal",
        row_number()
        .over(area_window.orderBy(thefts.desc(), "manufacturer_name"))
        .alias("rank"),
        "manufacturer_name",
        thefts,
        area_share.alias("area_share"),
        (area_share / overall_share).alias("lift"),
    )
    return ranked.filter(col("rank") <= top)


def top_makers_per_area(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """List each postal area's top manufacturers by theft count, with their share and lift."""
    return get_top_manufacturers(
        *read_tables(spark, data_dir, *_STAR_SCHEMA_TABLES), top
    )


TOP_MANUFACTURERS_SQL = f"""
WITH {rules.THEFTS_CTE}, counts AS (
    SELECT postal, manufacturer_name, count(*) AS n FROM thefts
    JOIN dim_manufacturer m ON m.id = manufacturer_key JOIN dim_location l ON l.id = location_key
    GROUP BY ALL)
SELECT postal,
       row_number() OVER (PARTITION BY postal ORDER BY n DESC, manufacturer_name)::INT AS rank,
       manufacturer_name, n AS thefts, n / sum(n) OVER (PARTITION BY postal) AS area_share,
       area_share / (sum(n) OVER (PARTITION BY manufacturer_name) / sum(n) OVER ()) AS lift
FROM counts QUALIFY rank <= 3"""


def get_top_models(facts: DataFrame, manufacturers: DataFrame, top: int) -> DataFrame:
    """Return each year's models ranked ``top`` or better, with their previous year's rank.

    Models are free text, so a year can have too many to sort in one task. Ranks are computed over
    the distinct theft counts instead, since n thefts produce at most sqrt(2n) distinct counts.
    """
    thefts = deduplicate_facts(facts, "manufacturer_key", "date_key", "model")
    enriched = with_attributes(thefts, MANUFACTURER, manufacturers, how="inner").select(
        F.year(calendar_day(col("date_key"))).alias("num_year"),
        "manufacturer_name",
        normalise("model").alias("model"),
    )
    model_keys = ["manufacturer_name", "model"]
    grouped = enriched.filter("num_year IS NOT NULL AND model <> ''").groupBy(
        "num_year", *model_keys
    )
    counts = materialize(grouped.agg(count("*").alias("thefts")), "model-counts")

    rank_keys = ["num_year", "thefts"]
    running_count = F.sum("count").over(
        Window.partitionBy("num_year").orderBy(desc("thefts"))
    )
    rank = (running_count - col("count") + 1).cast("int").alias("rank")
    ranks = counts.groupBy(rank_keys).count().select(*rank_keys, rank)
    ranked = lookup_join(counts, ranks, rank_keys, spread_by=model_keys, how="inner")
    previous_ranks = ranked.selectExpr(
        "num_year + 1 AS num_year", *model_keys, "rank AS previous_rank"
    )
    top_models = ranked.filter(col("rank") <= top).join(
        previous_ranks, ["num_year", *model_keys], "left"
    )
    return top_models.select("num_year", *model_keys, "thefts", "rank", "previous_rank")


def most_stolen_models(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Rank each year's most stolen models. Ties share a rank."""
    return get_top_models(
        *read_tables(spark, data_dir, "fact_bike", "dim_manufacturer"), top
    )


TOP_MODELS_SQL = f"""
WITH {rules.THEFTS_CTE}, {rules.CALENDAR_CTE}, ranked AS (
    SELECT num_year, manufacturer_name, {rules.normalise_text("model")} AS model, count(*) AS thefts,
           rank() OVER (PARTITION BY num_year ORDER BY count(*) DESC)::INT AS rank
    FROM thefts JOIN calendar USING (date_key) JOIN dim_manufacturer m ON m.id = manufacturer_key
    WHERE trim(model, ' ') <> '' GROUP BY 1, 2, 3)
SELECT a.*, b.rank AS previous_rank
FROM ranked a LEFT JOIN ranked b
     ON b.num_year = a.num_year - 1 AND b.manufacturer_name = a.manufacturer_name
     AND b.model = a.model
WHERE a.rank <= 20"""


def count_yearly_colours(landed: DataFrame) -> DataFrame:
    """Count bikes and single-colour bikes per year and colour.

    ``share`` is relative to that year's bikes with at least one colour.
    """
    year = F.year(utc_day(col("occurred_at"))).alias("num_year")
    raw_counts = (
        landed.filter(CALENDAR_YEARS.holds()).groupBy(year, "model_color").count()
    )
    parsed = raw_counts.withColumn("colours", split_colours("model_color"))
    exploded = parsed.select("*", posexplode("colours").alias("place", "colour"))
    counts = exploded.groupBy("num_year", "colour").agg(
        F.sum("count").alias("bikes"),
        expr("sum(if(size(colours) = 1, count, 0)) AS sole_colour"),
        expr("sum(if(place = 0, count, 0)) AS first_colour"),
    )
    # Summing first colours counts each coloured bike once. One row per year is safe to broadcast.
    totals = broadcast(
        counts.groupBy("num_year").agg(F.sum("first_colour").alias("total"))
    )
    shares = counts.join(totals, "num_year").withColumn(
        "share", col("bikes") / col("total")
    )
    return shares.drop("first_colour", "total")


def colour_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly distribution of stolen bikes' frame colours."""
    return count_yearly_colours(read_table(spark, data_dir, "landed_bikes"))


YEARLY_COLOURS_SQL = f"""
WITH coloured AS (
    SELECT DISTINCT id, year({rules.OCCURRED_TIMESTAMP})::INT AS num_year,
           {rules.normalise_text("piece")} AS colour
    FROM landed_bikes, unnest(string_split(model_color, ',')) AS pieces(piece)
    WHERE {rules.IN_CALENDAR} AND colour <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS colours,
           count(DISTINCT id) OVER (PARTITION BY num_year) AS total
    FROM coloured)
SELECT num_year, colour, count(*) AS bikes, count(*) FILTER (colours = 1) AS sole_colour,
       count(*) / max(total) AS share
FROM counted GROUP BY ALL"""


def summarise_ages_by_manufacturer(landed: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of plausible bike ages per manufacturer.

    Exact percentiles are cheap here: Spark keeps one count per value, and only 62 ages are valid.
    """
    age_years = F.year(utc_day(col("occurred_at"))) - col("model_year").cast("long")
    bike_ages = landed.withColumn(
        "age", when(age_years.between(*PLAUSIBLE_AGE_RANGE), age_years)
    )
    histogram = bike_ages.groupBy("manufacturer_name", "age").count()
    valid_age_count = expr("sum(if(age IS NULL, 0, count))")
    return histogram.groupBy("manufacturer_name").agg(
        F.sum("count").alias("thefts"),
        valid_age_count.alias("with_age"),
        try_divide(F.sum(col("age") * col("count")), valid_age_count).alias("mean_age"),
        percentile("age", 0.5, col("count")).alias("median_age"),
        percentile("age", 0.9, col("count")).alias("p90_age"),
    )


def bike_age_at_theft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise bike age at the time of theft for each manufacturer."""
    return summarise_ages_by_manufacturer(read_table(spark, data_dir, "landed_bikes"))


AGES_BY_MANUFACTURER_SQL = f"""
SELECT manufacturer_name, count(*) AS thefts, count(age) AS with_age, avg(age) AS mean_age,
       quantile_cont(age, 0.5) AS median_age, quantile_cont(age, 0.9) AS p90_age
FROM (SELECT manufacturer_name, year({rules.OCCURRED_TIMESTAMP}) - model_year AS years,
             CASE WHEN years BETWEEN -1 AND 60 THEN years END AS age
      FROM landed_bikes)
GROUP BY ALL"""
