"""UDFs for SQL users. They are defined in SQL, so Spark inlines and optimises them."""

from pyspark.sql import DataFrame, SparkSession

from theftmart import sql_rules as rules
from theftmart.functions.dates import (
    CALENDAR_FIRST_DAY,
    CALENDAR_LAST_DAY,
    DAY,
    MICROS_PER_SECOND,
)
from theftmart.functions.periods import Period
from theftmart.operators.calendar import CALENDAR_COLUMNS
from theftmart.operators.schedule import INITIAL_HIGH_WATER_MARK
from theftmart.schemas import DIM_DATE
from theftmart.sources.tables import read_table


def register_date_key(spark: SparkSession) -> None:
    """Register ``date_key(time)``: the UTC date key of a date, either timestamp type or epoch seconds.

    The parameter is a ``VARIANT`` to preserve the argument's type. With a ``DATE`` parameter, a
    time-zone-aware timestamp would be implicitly cast using the session time zone.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION day_key(day DATE) RETURNS INT
        RETURN CASE WHEN year(day) BETWEEN 1 AND 9999 THEN {CALENDAR_COLUMNS["id"]} END"""
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION date_key(moment VARIANT) RETURNS INT
        RETURN day_key(CASE schema_of_variant(moment)
            WHEN 'TIMESTAMP' THEN date_from_unix_date(int(floor(
                unix_micros(moment::TIMESTAMP)::DECIMAL(19, 0) / {DAY * MICROS_PER_SECOND})))
            WHEN 'BIGINT' THEN date_from_unix_date(try_cast(floor(moment::BIGINT / {DAY}) AS INT))
            ELSE try_cast(moment AS DATE) END)""")


def register_calendar(spark: SparkSession) -> None:
    """Register the table function ``calendar_days(first_day, last_day)``, with inclusive bounds."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION calendar_days(first_day DATE, last_day DATE)
        RETURNS TABLE ({DIM_DATE.toDDL()})
        RETURN SELECT {", ".join(CALENDAR_COLUMNS.values())}
        FROM (SELECT explode(CASE WHEN first_day <= last_day
                             THEN sequence(first_day, last_day) END) AS day)""")


def register_high_water_mark(
    spark: SparkSession, ledger_table: str = "source.transactions"
) -> None:
    """Register ``high_water_mark()`` over a catalog table, which every statement re-reads."""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION high_water_mark() RETURNS BIGINT
        RETURN SELECT coalesce(max(loaded_until), {INITIAL_HIGH_WATER_MARK}) FROM {ledger_table} WHERE success"""
    )


def get_backlog(landed_df: DataFrame) -> DataFrame:
    """Return one row with the registered high-water ``mark`` and the count of ``pending`` landed rows."""
    return landed_df.sparkSession.sql(
        """
        SELECT high_water_mark() AS mark, pending
        FROM (SELECT count(*) AS pending FROM {landed} WHERE occurred_at >= high_water_mark())""",
        landed=landed_df,
    )


def sql_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the thefts that occurred and that landed on each day since 1900, using Spark SQL."""
    register_date_key(spark)
    valid_period = Period(
        Period.of_years(1900, 1900).since, Period.of_years(9998, 9998).until + 365 * DAY
    )
    return spark.sql(
        """
        WITH keyed AS (
            SELECT date_key(timestamp_seconds(CASE WHEN occurred_at >= {since}
                       AND occurred_at < {until} THEN occurred_at END)) AS occurred_key,
                   date_key(time_added) AS added_key
            FROM {landed}
        ), events AS (
            SELECT posexplode(array(occurred_key, added_key)) AS (event, date_key), thefts
            FROM (SELECT *, count(*) AS thefts FROM keyed GROUP BY ALL))
        SELECT date_key, sum(if(event = 0, thefts, 0)) AS occurred,
               sum(if(event = 1, thefts, 0)) AS added
        FROM events WHERE date_key >= 19000101 GROUP BY date_key""",
        landed=read_table(spark, data_dir, "landed_bikes"),
        since=valid_period.since,
        until=valid_period.until,
    )


THEFTS_PER_DATE_KEY_SQL = f"""
SELECT strftime(moment, '%Y%m%d')::INT AS date_key, count(*) FILTER (NOT is_added) AS occurred,
       count(*) FILTER (is_added) AS added
FROM (SELECT {rules.OCCURRED_TIMESTAMP} AS moment, false AS is_added FROM landed_bikes
      UNION ALL SELECT time_added, true FROM landed_bikes)
WHERE year(moment) BETWEEN 1900 AND 9999 GROUP BY 1"""


def sql_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days and facts in each week of each calendar month, using Spark SQL."""
    register_calendar(spark)
    return spark.sql(
        """
        SELECT num_year, num_month_in_year, num_week_in_month, int(count(*)) AS days,
               coalesce(sum(facts), 0) AS facts
        FROM calendar_days(DATE {first}, DATE {last})
        LEFT JOIN (SELECT date_key, count(*) AS facts FROM {facts} GROUP BY date_key)
             ON date_key = id
        GROUP BY ALL""",
        facts=read_table(spark, data_dir, "fact_bike"),
        first=CALENDAR_FIRST_DAY.isoformat(),
        last=CALENDAR_LAST_DAY.isoformat(),
    )


FACTS_PER_WEEK_OF_MONTH_SQL = f"""
WITH {rules.CALENDAR_CTE}
SELECT num_year, num_month_in_year, num_week_in_month, count(DISTINCT day)::INT AS days,
       count(id) AS facts
FROM calendar LEFT JOIN fact_bike USING (date_key) GROUP BY ALL"""
