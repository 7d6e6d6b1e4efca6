"""Denormalised extracts of the star schema for tools that don't support joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from theftmart import sql_rules as rules
from theftmart.functions.dates import date_key, utc_day
from theftmart.functions.periods import CALENDAR_YEARS
from theftmart.operators.calendar import build_calendar
from theftmart.operators.dimensions import (
    LOCATION,
    MANUFACTURER,
    with_attributes,
    with_calendar_attributes,
)
from theftmart.sources.tables import read_table, read_tables


def fact_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts, including duplicates, with manufacturer, location and date attributes."""
    table_names = ("fact_bike", "dim_manufacturer", "dim_location")
    facts, manufacturers, locations = read_tables(spark, data_dir, *table_names)
    manufacturer_cols = ["manufacturer_name", "manufacturer_slug"]
    location_cols = ["postal", "city", "country", "lat", "long"]
    date_cols = ["date_iso_format", "name_day_en"]
    facts = with_attributes(facts, MANUFACTURER, manufacturers, *manufacturer_cols)
    facts = with_attributes(facts, LOCATION, locations, *location_cols)
    facts = with_calendar_attributes(facts, build_calendar(spark), *date_cols)
    return facts.select(
        "id",
        "title",
        "model",
        "occurred_at",
        *manufacturer_cols,
        *location_cols,
        *date_cols,
    )


FLAT_FACTS_SQL = f"""
WITH {rules.CALENDAR_CTE}
SELECT f.id, title, model, occurred_at, manufacturer_name, manufacturer_slug, postal, city, country,
       lat, long, day::VARCHAR AS date_iso_format, dayname(day) AS name_day_en
FROM fact_bike f
LEFT JOIN dim_manufacturer m ON m.id = manufacturer_key
LEFT JOIN dim_location l ON l.id = location_key
LEFT JOIN calendar USING (date_key)"""


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sixteen date dimension columns plus the daily count of landed ``thefts``."""
    landed_df = read_table(spark, data_dir, "landed_bikes").filter(
        CALENDAR_YEARS.holds()
    )
    date_key_col = date_key(utc_day(col("occurred_at"))).alias("id")
    daily_counts = landed_df.groupBy(date_key_col).agg(count("*").alias("thefts"))
    return build_calendar(spark).join(daily_counts, "id", "left").fillna({"thefts": 0})


CALENDAR_WITH_THEFTS_SQL = f"""
WITH {rules.CALENDAR_CTE}
SELECT date_key AS id, day::TIMESTAMP AS date, strftime(day, '%m/%d/%Y') AS date_us_format,
       strftime(day, '%-m/%-d/%Y') AS date_us_short_format, day::VARCHAR AS date_iso_format,
       num_year, num_month_in_year, week(day)::INT AS num_week_in_year, num_week_in_month,
       dayofyear(day)::INT AS num_day_in_year, dayofmonth(day)::INT AS num_day_in_month,
       isodow(day)::INT AS num_day_in_week, monthname(day) AS name_month_en,
       monthname(day)[:3] AS name_month_abbreviated_en, dayname(day) AS name_day_en,
       dayname(day)[:2] AS name_day_abbreviated_en, count(occurred_at) AS thefts
FROM calendar LEFT JOIN landed_bikes ON {rules.OCCURRED_TIMESTAMP}::DATE = day GROUP BY ALL"""
