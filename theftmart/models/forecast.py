"""Forecast monthly thefts per postal area.

Most areas have too few thefts to estimate their own seasonality, so only the level is estimated
per area. Seasonality and trend are pooled across all areas.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from theftmart.functions.dates import utc_day
from theftmart.functions.periods import Period
from theftmart.sources.scratch import materialize
from theftmart.sources.tables import read_table

# Pseudocount added to each training month to shrink sparse data towards no seasonality or trend.
_PRIOR_THEFTS = 5
# Trend damping: the fraction of the growth between the two training years expected to continue.
_DAMPING = 0.6


def compute_seasonal_factors(
    first_year: list[int], second_year: list[int]
) -> list[float]:
    """Return next year's monthly factors, relative to the mean of two years of monthly totals."""
    first_smoothed, second_smoothed = (
        [n + _PRIOR_THEFTS for n in year] for year in (first_year, second_year)
    )
    monthly_mean = (sum(first_smoothed) + sum(second_smoothed)) / 24
    # The midpoint of the forecast year is 1.5 years after the midpoint of the training period.
    growth = (sum(second_smoothed) / sum(first_smoothed)) ** (1.5 * _DAMPING)
    return [
        growth * (a + b) / 2 / monthly_mean
        for a, b in zip(first_smoothed, second_smoothed)
    ]


def forecast_areas(landed_bikes: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` from the previous two years, alongside the actual counts.

    ``baseline`` is the area's unadjusted monthly mean, which a useful forecast has to beat.
    """
    day = utc_day(col("occurred_at"))
    month_index = ((F.year(day) - (year - 2)) * 12 + F.month(day) - 1).alias("index")
    monthly_groups = landed_bikes.filter(
        Period.of_years(year - 2, year).holds()
    ).groupBy("address_postal", month_index)
    monthly_counts = materialize(monthly_groups.count(), "monthly-counts")

    training_counts = monthly_counts.filter("index < 24")
    monthly_totals = dict(training_counts.groupBy("index").sum("count").collect())
    history = [monthly_totals.get(month, 0) for month in range(24)]
    factors = compute_seasonal_factors(history[:12], history[12:])

    baselines = training_counts.groupBy("address_postal").agg(
        (F.sum("count") / 24).alias("baseline")
    )
    area_months = baselines.select(
        "*", posexplode(lit(factors)).alias("offset", "factor")
    )
    actuals = monthly_counts.selectExpr(
        "address_postal", "index - 24 AS offset", "count"
    )
    return area_months.join(actuals, ["address_postal", "offset"], "left").selectExpr(
        "address_postal",
        "offset + 1 AS month",
        "coalesce(count, 0) AS actual",
        "baseline",
        "baseline * factor AS forecast",
    )


def area_theft_forecast(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Forecast monthly thefts per postal area for backtesting against ``year``."""
    return forecast_areas(read_table(spark, data_dir, "landed_bikes"), year)
