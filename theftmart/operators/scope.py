"""Filter reports to the tracked incident type, bounding box and period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower

from theftmart.functions.geo import TRACKED_BBOX, BoundingBox
from theftmart.functions.periods import ALL_TIME, Period
from theftmart.operators.dedup import first_per_key
from theftmart.schemas import THEFT_KEY

THEFT = "theft"


def has_incident_type(incident_type: str = THEFT) -> Column:
    """Return a case-insensitive predicate on the report type; null if the type is null."""
    return lower("type") == incident_type.lower()


def filter_in_scope(
    reports_df: DataFrame,
    period: Period = ALL_TIME,
    square: BoundingBox = TRACKED_BBOX,
    incident_type: str = THEFT,
) -> DataFrame:
    """Return reports of the given type that occurred within the period and bounding box."""
    return reports_df.filter(
        period.holds() & square.holds() & has_incident_type(incident_type)
    )


def first_reports(reports_df: DataFrame, *columns: str) -> DataFrame:
    """Return the key, ``arrival_no`` and ``columns`` of the first report received per theft."""
    valid_df = reports_df.filter("title IS NOT NULL AND occurred_at IS NOT NULL")
    projected_df = valid_df.select(*THEFT_KEY, "arrival_no", *columns)
    return first_per_key(projected_df, THEFT_KEY, ["arrival_no"])


def theft_points(
    reports_df: DataFrame, square: BoundingBox = TRACKED_BBOX
) -> DataFrame:
    """Return the time and coordinates of each theft in the bounding box, from its first report."""
    return first_reports(filter_in_scope(reports_df, square=square), "lat", "lon").drop(
        "title"
    )
