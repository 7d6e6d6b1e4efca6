"""The calendar dimension: one row per day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit

from theftmart.functions.dates import (
    CALENDAR_FIRST_DAY,
    CALENDAR_LAST_DAY,
    DAY,
    epoch_seconds,
)
from theftmart.functions.periods import EMPTY_PERIOD, Period

# Calendar columns derived from a DATE column named ``day``. They are SQL strings so that the stored
# calendar and the SQL table function share one definition. The week of the month is negative
# where ISO week numbers reset within a month, around New Year.
CALENDAR_COLUMNS = {
    "id": "year(day) * 10000 + month(day) * 100 + dayofmonth(day)",
    "date": "CAST(day AS TIMESTAMP_NTZ)",
    "date_us_format": "date_format(day, 'MM/dd/yyyy')",
    "date_us_short_format": "date_format(day, 'M/d/yyyy')",
    "date_iso_format": "date_format(day, 'yyyy-MM-dd')",
    "num_year": "year(day)",
    "num_month_in_year": "month(day)",
    "num_week_in_year": "weekofyear(day)",
    "num_week_in_month": "weekofyear(day) - weekofyear(trunc(day, 'month')) + 1",
    "num_day_in_year": "dayofyear(day)",
    "num_day_in_month": "dayofmonth(day)",
    "num_day_in_week": "weekday(day) + 1",
    "name_month_en": "date_format(day, 'MMMM')",
    "name_month_abbreviated_en": "date_format(day, 'MMM')",
    "name_day_en": "date_format(day, 'EEEE')",
    "name_day_abbreviated_en": "left(date_format(day, 'EEEE'), 2)",
}


def calendar_columns() -> list[Column]:
    """Return the sixteen calendar columns derived from the ``day`` column."""
    return [expr(sql).alias(name) for name, sql in CALENDAR_COLUMNS.items()]


def build_date_series(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one ``day`` row per date from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(max(0, (end_date - start_date).days + 1), numPartitions=1)
    return offsets.select(date_add(lit(start_date), col("id").cast("int")).alias("day"))


def build_calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_FIRST_DAY,
    end_date: date = CALENDAR_LAST_DAY,
) -> DataFrame:
    return build_date_series(spark, start_date, end_date).select(calendar_columns())


def get_calendar_period(calendar: DataFrame) -> Period:
    """Return the period from the start of the calendar's first day to the end of its last."""
    first_day, last_day = calendar.agg(
        epoch_seconds(F.min("date")), epoch_seconds(F.max("date"))
    ).first()
    return EMPTY_PERIOD if first_day is None else Period(first_day, last_day + DAY)
