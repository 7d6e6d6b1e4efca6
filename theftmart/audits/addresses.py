"""Map reports to postal areas by address parsing, postal code extraction or nearest centre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from theftmart import sql_rules as rules
from theftmart.functions.addresses import (
    split_address,
    embedded_postal_prefix,
    postal_prefix,
)
from theftmart.functions.geo import WORLD_BBOX, coordinate_text
from theftmart.operators.enrich import ARRIVAL_COLUMNS, with_address, with_centre
from theftmart.operators.joins import lookup_join
from theftmart.operators.spatial import with_nearest_area
from theftmart.sources.tables import read_tables


def geocode(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Parse each report's address and add its area's centre coordinates as numbers and text."""
    is_parsed = col("address_postal").isNotNull()
    lat = col("address_lat")
    lon = col("address_lon")
    status = when(~is_parsed, "bad_address").when(
        lat.isNull() | lon.isNull(), "no_coordinates"
    )
    return with_centre(with_address(reports), areas).select(
        "arrival_no",
        status.otherwise("located").alias("status"),
        *(col(f"address_{part}").alias(part) for part in ("city", "postal", "country")),
        lat.alias("latitude"),
        lon.alias("longitude"),
        when(is_parsed, coordinate_text(lat)).alias("lat_text"),
        when(is_parsed, coordinate_text(lon)).alias("lon_text"),
    )


def address_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode every report using the same address parsing rule as the load."""
    return geocode(*read_tables(spark, data_dir, "incidents", "postal_areas"))


GEOCODED_ADDRESSES_SQL = f"""
SELECT arrival_no, coalesce(found, 'bad_address') AS status, parsed.* EXCLUDE (arrival_no, found)
FROM incidents LEFT JOIN (
    SELECT arrival_no, if(latitude + longitude IS NULL, 'no_coordinates', 'located') AS found,
           {rules.extract_address_part(1)} AS city, {rules.POSTAL_PREFIX} AS postal,
           {rules.extract_address_part(3)} AS country, latitude, longitude,
           coalesce(latitude::VARCHAR, 'NaN') AS lat_text,
           coalesce(longitude::VARCHAR, 'NaN') AS lon_text
    FROM incidents LEFT JOIN postal_areas p ON p.postal = {rules.POSTAL_PREFIX}
    WHERE {rules.HAS_THREE_ADDRESS_PARTS}) parsed USING (arrival_no)"""


def recover_postal_areas(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Extract the prefix of an embedded full postal code from addresses matching no known area."""

    def with_known_flag(df: DataFrame, postal_col: str) -> DataFrame:
        known_areas = areas.select(
            col("postal").alias(postal_col), lit(True).alias("known")
        )
        return lookup_join(
            df, known_areas, [postal_col], spread_by=ARRIVAL_COLUMNS
        ).fillna({"known": False})

    reports_with_address = reports.filter("address IS NOT NULL")
    parsed = reports_with_address.withColumn(
        "parsed_postal", postal_prefix(split_address("address"))
    )
    unmatched = (
        with_known_flag(parsed, "parsed_postal").filter("NOT known").drop("known")
    )
    recovered = unmatched.withColumn(
        "recovered_postal", embedded_postal_prefix("address")
    )
    flagged = with_known_flag(recovered, "recovered_postal")
    return flagged.select("arrival_no", "parsed_postal", "recovered_postal", "known")


def postal_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover postal areas for addresses that the three-part rule rejects or parses incorrectly."""
    return recover_postal_areas(
        *read_tables(spark, data_dir, "incidents", "postal_areas")
    )


RECOVERED_POSTAL_AREAS_SQL = f"""
WITH searched AS (
    SELECT arrival_no, CASE WHEN {rules.HAS_THREE_ADDRESS_PARTS} THEN {rules.POSTAL_PREFIX} END AS parsed_postal,
           nullif(upper(regexp_extract(address,
               '(^|[^A-Za-z0-9])([A-Za-z][0-9][A-Za-z]) ?[0-9][A-Za-z][0-9]($|[^A-Za-z0-9])',
               2)), '') AS recovered_postal
    FROM incidents WHERE address IS NOT NULL)
SELECT *, coalesce(recovered_postal IN (SELECT postal FROM postal_areas), false) AS known
FROM searched ANTI JOIN postal_areas ON postal = parsed_postal"""


def nearest_postal_area(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Assign each report with valid coordinates to the nearest area, ignoring its address."""
    reports, areas = read_tables(spark, data_dir, "incidents", "postal_areas")
    points = reports.filter(WORLD_BBOX.holds()).select("arrival_no", "lat", "lon")
    return with_nearest_area(points, areas, radius_km).drop("lat", "lon")


NEAREST_AREAS_SQL = f"""
WITH points AS (FROM incidents WHERE abs(lat) <= 90 AND abs(lon) <= 180), near AS (
    SELECT arrival_no, postal,
           {rules.haversine_km("lat", "lon", "latitude", "longitude")} AS distance_km
    FROM points JOIN (FROM postal_areas WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
         ON latitude BETWEEN lat - 0.1 AND lat + 0.1
    WHERE distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY arrival_no ORDER BY distance_km, postal) = 1)
SELECT arrival_no, postal, distance_km FROM points LEFT JOIN near USING (arrival_no)"""
