"""The star schema's two insert-only dimensions, and their joins to the fact table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from theftmart.operators.dedup import first_per_key
from theftmart.operators.joins import filter_new_rows, lookup_join

# Maximum length in characters that the dimensions store for each landing column.
TEXT_LIMITS = {
    "manufacturer_name": 50,
    "manufacturer_company_url": 255,
    "manufacturer_short_name": 50,
    "manufacturer_slug": 50,
    "address_postal": 3,
    "address_city": 255,
    "address_country": 255,
}


@dataclass(frozen=True)
class Dimension:
    """A dimension's load definition. ``sources`` maps each of its columns to a landing column."""

    name: str
    natural_key: str
    foreign_key: str
    sources: Mapping[str, str]

    @property
    def landing_key(self) -> str:
        return self.sources[self.natural_key]


MANUFACTURER = Dimension(
    name="manufacturer",
    natural_key="manufacturer_name",
    foreign_key="manufacturer_key",
    sources={
        "manufacturer_name": "manufacturer_name",
        "manufacturer_company_url": "manufacturer_company_url",
        "manufacturer_frame_maker": "manufacturer_frame_maker",
        "manufacturer_description": "manufacturer_description",
        "manufacturer_short_name": "manufacturer_short_name",
        "manufacturer_slug": "manufacturer_slug",
    },
)
LOCATION = Dimension(
    name="location",
    natural_key="postal",
    foreign_key="location_key",
    sources={
        "postal": "address_postal",
        "city": "address_city",
        "country": "address_country",
        "lat": "address_lat",
        "long": "address_lon",
    },
)


def find_missing_members(
    landed: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Return one dimension row for each natural key missing from ``members``.

    All attributes come from the key's earliest landed row, whose id is kept as ``landing_id``.
    Trailing spaces beyond a length limit are truncated from attributes. The key is never
    truncated, because facts are joined to their member by exact match.
    """
    variants = landed.groupBy(*dimension.sources.values()).agg(
        F.min("id").alias("landing_id")
    )
    earliest = first_per_key(variants, [dimension.landing_key], ["landing_id"])

    def truncate(source: str) -> Column:
        if source in TEXT_LIMITS and source != dimension.landing_key:
            return substring(source, 1, TEXT_LIMITS[source])
        return col(source)

    candidates = earliest.select(
        "landing_id",
        *(truncate(source).alias(name) for name, source in dimension.sources.items())
    )
    return filter_new_rows(candidates, members, [dimension.natural_key])


def with_foreign_key(
    landed: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Add the dimension's surrogate key to each landed row; null if there is no match."""
    ids = members.groupBy(col(dimension.natural_key).alias(dimension.landing_key)).agg(
        F.min("id").alias(dimension.foreign_key)
    )
    return lookup_join(landed, ids, [dimension.landing_key], spread_by=["id"])


def with_attributes(
    facts: DataFrame,
    dimension: Dimension,
    members: DataFrame,
    *columns: str,
    how: str = "left"
) -> DataFrame:
    """Add dimension ``columns`` to facts, defaulting to the natural key.

    ``how="inner"`` drops facts whose foreign key is null or orphaned.
    """
    attributes = members.select(
        col("id").alias(dimension.foreign_key), *(columns or [dimension.natural_key])
    )
    return lookup_join(
        facts, attributes, [dimension.foreign_key], spread_by=facts.columns, how=how
    )


def with_calendar_attributes(
    facts: DataFrame, calendar: DataFrame, *columns: str
) -> DataFrame:
    """Add calendar ``columns`` to facts; null if the date key is not in the calendar."""
    days = calendar.select(col("id").alias("date_key"), *columns)
    return lookup_join(facts, days, ["date_key"], spread_by=["id"])
