"""Initialise the warehouse and maintain its control tables: the calendar and the load ledger."""

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, year

from theftmart import sql_rules as rules
from theftmart.functions.dates import CALENDAR_LAST_DAY, date_key, utc_day
from theftmart.functions.periods import Period
from theftmart.operators.calendar import build_calendar
from theftmart.operators.months import MONTH_COLUMN
from theftmart.operators.ordered import assign_auto_slices, with_preceding_aggregate
from theftmart.operators.schedule import INITIAL_HIGH_WATER_MARK, with_load_window
from theftmart.plans import star
from theftmart.sources.tables import read_table
from theftmart.sources.warehouse import Warehouse, read_export

# Timestamps after this year are treated as data entry errors and don't extend the calendar.
LAST_PLAUSIBLE_YEAR = 2099


def build_table_inventory(warehouse: Warehouse, prefix: str = "") -> DataFrame:
    """Return column and row counts for each registered warehouse table, as seen from SQL."""

    def get_table_stats(name: str) -> DataFrame:
        df = warehouse.spark.table(prefix + name).drop(MONTH_COLUMN)
        layer, table_name = name.split(".")
        return df.select(
            lit(layer).alias("layer"),
            lit(table_name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    return reduce(DataFrame.union, map(get_table_stats, warehouse.tables))


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, copy the export into it, and return the size of each table.

    The warehouse is initialised a second time, as it will be before every load.
    """
    warehouse = Warehouse.empty(spark).initialise()
    warehouse.take_over(read_export(spark, data_dir))
    prefix = f"w{uuid.uuid4().hex}_"
    warehouse.initialise().register(prefix)
    return build_table_inventory(warehouse, prefix)


TABLE_INVENTORY_SQL = """
SELECT 'source' AS layer, 'bikes' AS table_name, 20 AS column_count, count(*) AS row_count
FROM landed_bikes
UNION ALL SELECT 'source', 'transactions', 4, count(*) FROM load_ledger
UNION ALL SELECT 'staging', 'fact_bike', 7, 0
UNION ALL SELECT 'prod', 'dim_manufacturer', 7, count(*) FROM dim_manufacturer
UNION ALL SELECT 'prod', 'dim_location', 6, count(*) FROM dim_location
UNION ALL SELECT 'prod', 'dim_date', 16, 5114
UNION ALL SELECT 'prod', 'fact_bike', 7, count(*) FROM fact_bike"""


def extend_calendar(
    warehouse: Warehouse, max_year: int = LAST_PLAUSIBLE_YEAR
) -> DataFrame:
    """Extend the calendar through the latest year with a landed theft, up to ``max_year``.

    Returns the dates after the initial calendar, each with its ``waiting_reports`` count.
    """
    first_year = CALENDAR_LAST_DAY.year + 1
    out_of_range = warehouse.landing.read(Period.of_years(first_year, max_year))
    latest_year = out_of_range.agg(year(utc_day(F.max("occurred_at")))).first()[0]
    if latest_year is not None:
        days = build_calendar(
            warehouse.spark, date(first_year, 1, 1), date(latest_year, 12, 31)
        )
        warehouse.calendar.append_missing(days, ["id"])

    date_id = date_key(utc_day(col("occurred_at"))).alias("id")
    report_counts = out_of_range.groupBy(date_id).agg(
        count("*").alias("waiting_reports")
    )
    added_days = warehouse.calendar.read().filter(col("num_year") >= first_year)
    return added_days.join(report_counts, "id", "left").fillna({"waiting_reports": 0})


def calendar_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the calendar to cover the landed thefts, and return the added dates."""
    days = extend_calendar(
        Warehouse.branch(spark, data_dir, "landed_bikes").initialise()
    )
    return days.select(
        "id",
        "num_week_in_year",
        "num_week_in_month",
        "num_day_in_week",
        "waiting_reports",
    )


ADDED_DAYS_SQL = f"""
WITH waiting AS (
    SELECT {rules.OCCURRED_TIMESTAMP}::DATE AS day, count(*) AS reports FROM landed_bikes
    WHERE occurred_at >= 1640995200 AND occurred_at < 4102444800 GROUP BY 1)
SELECT strftime(day, '%Y%m%d')::INT AS id, week(day)::INT AS num_week_in_year,
       (week(day) - week(date_trunc('month', day)) + 1)::INT AS num_week_in_month,
       isodow(day)::INT AS num_day_in_week, coalesce(reports, 0) AS waiting_reports
FROM generate_series(DATE '2022-01-01', DATE '2099-12-31', INTERVAL 1 DAY) AS days(day)
LEFT JOIN waiting USING (day)
WHERE year(day) <= (SELECT max(year(day)) FROM waiting)"""


def record_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Record runs with a load window in the ledger; return the high-water mark after every run."""
    windows = with_load_window(runs)
    has_window = col("loaded_until").isNotNull()
    mark_before = (
        warehouse.ledger.read().filter("success").agg(F.max("loaded_until")).scalar()
    )
    star.record_loads(warehouse, windows.filter(has_window), order="run_id")

    with_prior_max = with_preceding_aggregate(
        windows,
        "reach",
        "max",
        col("loaded_until"),
        keys=[],
        order=["run_id"],
        slices=assign_auto_slices(runs, "run_id"),
    )
    mark_after = coalesce(
        greatest(mark_before, "reach", "loaded_until"), lit(INITIAL_HIGH_WATER_MARK)
    )
    bounds = ["loaded_from", "loaded_until"]
    return with_prior_max.select(
        "run_id", has_window.alias("recorded"), *bounds, mark_after.alias("mark_after")
    )


def ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requested runs to the exported ledger; return the high-water mark after each."""
    warehouse = Warehouse.branch(spark, data_dir, "load_ledger")
    return record_runs(warehouse, read_table(spark, data_dir, "load_runs"))


HIGH_WATER_MARK_PER_RUN_SQL = f"""
WITH {rules.RUN_WINDOWS_CTE}
SELECT run_id, loaded_until IS NOT NULL AS recorded, loaded_from, loaded_until,
       coalesce(greatest(max(loaded_until) OVER (ORDER BY run_id),
                         (SELECT max(loaded_until) FROM load_ledger WHERE success)), 1)
           AS mark_after
FROM run_windows"""
