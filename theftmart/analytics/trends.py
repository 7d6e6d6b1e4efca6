"""Time series theft analytics: daily, monthly and hourly trends, spikes and sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    floor,
    from_utc_timestamp,
    lead,
    lit,
    month,
    pmod,
    posexplode,
    sequence,
    sqrt,
    timestamp_seconds,
    trunc,
    try_divide,
    unix_seconds,
    year,
)

from theftmart import sql_rules as rules
from theftmart.functions.dates import DAY, calendar_day, date_key
from theftmart.functions.periods import CALENDAR_YEARS, WINDOW_SECONDS, window_start
from theftmart.operators.dedup import deduplicate_facts
from theftmart.operators.dimensions import LOCATION, with_attributes
from theftmart.operators.joins import lookup_join
from theftmart.operators.scope import has_incident_type
from theftmart.operators.sessions import sessionize_buckets, time_bucket
from theftmart.sources.lookups import get_bike_manufacturers
from theftmart.sources.scratch import materialize
from theftmart.sources.tables import read_table, read_tables

HOUR = 3_600
LOCAL_ZONE = "America/Toronto"


def _get_dated_thefts(
    facts: DataFrame, locations: DataFrame, location_col: str
) -> DataFrame:
    """Return each theft's ``location_col`` and calendar ``day``, dropping rows with nulls."""
    thefts = deduplicate_facts(facts, "location_key", "date_key")
    enriched = with_attributes(thefts, LOCATION, locations, location_col, how="inner")
    return enriched.select(
        location_col, calendar_day(col("date_key")).alias("day")
    ).dropna()


def build_daily_series(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per city, with moving averages and a running total.

    Each series spans the city's first to last theft. Window functions run on daily counts, so a
    city's partition has at most one row per calendar day.
    """
    counts = _get_dated_thefts(facts, locations, "city").groupBy("city", "day").count()
    next_day = lead("day").over(Window.partitionBy("city").orderBy("day"))
    date_ranges = counts.withColumn("last_day", coalesce(date_sub(next_day, 1), "day"))
    gap_filled = date_ranges.select(
        "city",
        "count",
        posexplode(sequence("day", "last_day")).alias("quiet_days", "day"),
    ).withColumn("thefts", expr("if(quiet_days = 0, count, 0)"))

    city_window = Window.partitionBy("city").orderBy("day")

    def moving_average(days: int) -> Column:
        return (
            F.sum("thefts").over(city_window.rowsBetween(1 - days, 0)) / days
        ).alias(f"mean_{days}")

    return gap_filled.select(
        "city",
        date_key(col("day")).alias("date_key"),
        "thefts",
        moving_average(7),
        moving_average(28),
        F.sum("thefts").over(city_window).alias("running_total"),
    )


def daily_theft_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily theft series for each city."""
    return build_daily_series(
        *read_tables(spark, data_dir, "fact_bike", "dim_location")
    )


DAILY_SERIES_SQL = f"""
WITH {rules.THEFTS_CTE}, {rules.CALENDAR_CTE}, counts AS (
    SELECT city, date_key, count(*) AS n
    FROM thefts JOIN calendar USING (date_key) JOIN dim_location l ON l.id = location_key
    WHERE city IS NOT NULL GROUP BY ALL
), spans AS (SELECT city, min(date_key) AS earliest, max(date_key) AS latest FROM counts GROUP BY 1)
SELECT city, date_key, coalesce(n, 0) AS thefts,
       coalesce(sum(n) OVER (w ROWS 6 PRECEDING), 0) / 7 AS mean_7,
       coalesce(sum(n) OVER (w ROWS 27 PRECEDING), 0) / 28 AS mean_28,
       (sum(n) OVER w)::BIGINT AS running_total
FROM spans JOIN calendar ON date_key BETWEEN earliest AND latest
LEFT JOIN counts USING (city, date_key)
WINDOW w AS (PARTITION BY city ORDER BY date_key)"""


def compute_yearly_growth(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute year-over-year growth in monthly thefts per area, up to the latest month of data."""
    dated_thefts = _get_dated_thefts(facts, locations, "postal")
    counts = dated_thefts.groupBy(
        "postal", trunc("day", "month").alias("month")
    ).count()
    latest_month = counts.agg(F.max("month")).scalar()
    # Emit each count twice: for its own month, and as the baseline for that month a year later.
    target_months = posexplode(array("month", add_months("month", 12))).alias(
        "years_on", "month"
    )
    exploded = counts.select("postal", "count", target_months).filter(
        col("month") <= latest_month
    )
    month_cols = [
        year("month").alias("num_year"),
        month("month").alias("num_month_in_year"),
    ]
    yoy_counts = exploded.groupBy("postal", *month_cols).agg(
        expr("sum(if(years_on = 0, count, 0)) AS thefts"),
        expr("sum(if(years_on = 1, count, 0)) AS previous_thefts"),
    )
    growth = try_divide(col("thefts") - col("previous_thefts"), "previous_thefts")
    return yoy_counts.withColumn("growth", growth)


def area_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each postal area's monthly thefts with the same month a year before."""
    return compute_yearly_growth(
        *read_tables(spark, data_dir, "fact_bike", "dim_location")
    )


YEARLY_GROWTH_SQL = f"""
WITH {rules.THEFTS_CTE}, {rules.CALENDAR_CTE}, counts AS (
    SELECT postal, num_year, num_month_in_year, count(*) AS n
    FROM thefts JOIN calendar USING (date_key) JOIN dim_location l ON l.id = location_key
    GROUP BY ALL)
SELECT postal, num_year, num_month_in_year, coalesce(a.n, 0) AS thefts,
       coalesce(b.n, 0) AS previous_thefts, (coalesce(a.n, 0) - b.n) / b.n AS growth
FROM counts a FULL JOIN (SELECT * REPLACE (num_year + 1 AS num_year) FROM counts) b
     USING (postal, num_year, num_month_in_year)
WHERE num_year * 12 + num_month_in_year
      <= (SELECT max(num_year * 12 + num_month_in_year) FROM counts)"""


def count_thefts_by_hour_of_week(facts: DataFrame, zone: str) -> DataFrame:
    """Count thefts for all 168 hours of the local week, with each hour's share of its weekday."""
    thefts = deduplicate_facts(facts.filter(CALENDAR_YEARS.holds()), "occurred_at")
    local_seconds = unix_seconds(
        from_utc_timestamp(timestamp_seconds("occurred_at"), zone)
    )
    # The Unix epoch falls on a Thursday, so shift by three days to start weeks on Monday.
    hour_of_week = pmod(floor((local_seconds + 3 * DAY) / HOUR), 7 * 24)
    all_hours = facts.sparkSession.range(7 * 24, numPartitions=1).withColumn(
        "thefts", lit(0)
    )
    per_hour = all_hours.union(thefts.select(hour_of_week, lit(1))).groupBy(
        expr("int(id div 24 + 1) AS weekday"), expr("int(id % 24) AS hour")
    )
    share = try_divide("thefts", F.sum("thefts").over(Window.partitionBy("weekday")))
    return per_hour.agg(F.sum("thefts").alias("thefts")).withColumn(
        "share_of_day", share
    )


def weekday_hour_profile(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the distribution of thefts by local weekday and hour."""
    return count_thefts_by_hour_of_week(read_table(spark, data_dir, "fact_bike"), zone)


THEFTS_BY_HOUR_OF_WEEK_SQL = f"""
WITH {rules.THEFTS_CTE}, times AS (
    SELECT timezone('America/Toronto', to_timestamp(occurred_at)) AS moment
    FROM thefts WHERE {rules.IN_CALENDAR})
SELECT d::INT AS weekday, h::INT AS hour, count(moment) AS thefts,
       count(moment) / nullif(sum(count(moment)) OVER (PARTITION BY d), 0) AS share_of_day
FROM (SELECT slot // 24 + 1 AS d, slot % 24 AS h FROM range(168) AS slots(slot))
LEFT JOIN times ON isodow(moment) = d AND hour(moment) = h
GROUP BY d, h"""


def detect_spikes(
    landed: DataFrame, lookback: int = 12, factor: int = 3, min_thefts: int = 2
) -> DataFrame:
    """Find load windows where an area's theft count exceeds ``factor`` times its trailing mean.

    The mean covers the previous ``lookback`` windows, including empty ones. ``score`` is the excess
    in Poisson standard deviations, adding 1 to the variance so low-volume areas don't dominate.
    """
    window_col = window_start(col("occurred_at")).alias("window_start")
    counts = landed.groupBy("address_postal", window_col).agg(
        count("*").alias("thefts")
    )
    area_window = Window.partitionBy("address_postal").orderBy("window_start")
    trailing_window = area_window.rangeBetween(-lookback * WINDOW_SECONDS, -1)
    thefts = col("thefts")
    previous_thefts = col("previous_thefts")
    trailing_total = coalesce(F.sum(thefts).over(trailing_window), lit(0))
    with_baseline = counts.withColumn("previous_thefts", trailing_total)
    alerts = with_baseline.filter(
        (thefts >= min_thefts) & (thefts * lookback > previous_thefts * factor)
    )
    mean = previous_thefts / lookback
    return alerts.withColumn("score", (thefts - mean) / sqrt(mean + 1))


def area_theft_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for postal areas whose theft counts spike above their recent baseline."""
    return detect_spikes(read_table(spark, data_dir, "landed_bikes"))


SPIKES_SQL = f"""
WITH counts AS (
    SELECT address_postal, {rules.WINDOW_START} AS window_start, count(*) AS thefts
    FROM landed_bikes GROUP BY ALL)
SELECT a.*, coalesce(sum(b.thefts), 0)::BIGINT AS previous_thefts,
       (a.thefts - previous_thefts / 12) / sqrt(previous_thefts / 12 + 1) AS score
FROM counts a LEFT JOIN counts b
     ON b.address_postal = a.address_postal
     AND a.window_start - b.window_start BETWEEN 1 AND 12 * 432000
GROUP BY a.address_postal, a.window_start, a.thefts
HAVING a.thefts >= 2 AND 4 * a.thefts > previous_thefts"""


def sessionise_thefts(landed: DataFrame, max_pause: int) -> DataFrame:
    """Return per-area sessions of two or more thefts with gaps of at most ``max_pause`` seconds."""
    session_buckets = sessionize_buckets(
        landed, ["address_postal"], "occurred_at", max_pause
    )
    bucket = time_bucket("occurred_at", max_pause)
    manufacturer_counts = landed.groupBy(
        "address_postal", bucket, "manufacturer_name"
    ).count()
    joined = manufacturer_counts.join(session_buckets, ["address_postal", "bucket"])
    sessions = joined.groupBy("address_postal", "started_at").agg(
        F.max("last_at").alias("ended_at"),
        F.sum("count").alias("thefts"),
        count_distinct("manufacturer_name").alias("manufacturers"),
    )
    return sessions.filter("thefts > 1")


def theft_sprees(
    spark: SparkSession, data_dir: str, max_pause: int = 6 * HOUR
) -> DataFrame:
    """Group thefts that occur in quick succession in the same postal area into sessions."""
    return sessionise_thefts(read_table(spark, data_dir, "landed_bikes"), max_pause)


THEFT_SESSIONS_SQL = """
WITH paused AS (
    SELECT *, occurred_at - lag(occurred_at) OVER (PARTITION BY address_postal ORDER BY occurred_at)
              AS pause
    FROM landed_bikes
), numbered AS (
    SELECT *, count(*) FILTER (pause > 21600)
              OVER (PARTITION BY address_postal ORDER BY occurred_at) AS spree
    FROM paused)
SELECT address_postal, min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
       count(*) AS thefts, count(DISTINCT manufacturer_name) AS manufacturers
FROM numbered GROUP BY address_postal, spree HAVING thefts > 1"""


def repeat_victims(reports: DataFrame, details: DataFrame, min_pause: int) -> DataFrame:
    """Return bikes with multiple theft episodes, split on gaps of over ``min_pause`` seconds."""
    thefts = reports.filter(has_incident_type() & CALENDAR_YEARS.holds())
    events = thefts.select("source.api_url", "occurred_at").dropna()
    per_bike = sessionize_buckets(
        events, ["api_url"], "occurred_at", min_pause
    ).groupBy("api_url")
    totals = per_bike.agg(
        count_if(col("first_at") == col("started_at")).alias("episodes"),
        F.sum("events").alias("reports"),
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
    )
    repeat_bikes = materialize(totals.filter("episodes > 1"), "repeat-victims")
    enriched = lookup_join(
        repeat_bikes,
        get_bike_manufacturers(details),
        ["api_url"],
        spread_by=["api_url"],
    )
    return enriched.select(
        "api_url", "manufacturer_name", "episodes", "reports", "first_at", "last_at"
    )


def repeatedly_stolen_bikes(
    spark: SparkSession, data_dir: str, min_pause: int = 30 * DAY
) -> DataFrame:
    """Find the bikes stolen more than once. Reports close in time count as one theft."""
    return repeat_victims(
        *read_tables(spark, data_dir, "incidents", "bike_details"), min_pause
    )


REPEAT_VICTIMS_SQL = f"""
WITH {rules.DETAILS_CTE}, marked AS (
    SELECT source.api_url, CASE WHEN occurred_at - lag(occurred_at, 1, 0)
               OVER (PARTITION BY source.api_url ORDER BY occurred_at) > 2592000
               THEN occurred_at END AS start
    FROM incidents WHERE {rules.IS_THEFT} AND {rules.IN_CALENDAR} AND source.api_url IS NOT NULL)
SELECT api_url, bikes.manufacturer_name, count(start) AS episodes, count(*) AS reports,
       min(start) AS first_at, max(start) AS last_at
FROM marked LEFT JOIN details USING (api_url) GROUP BY ALL HAVING episodes > 1"""
