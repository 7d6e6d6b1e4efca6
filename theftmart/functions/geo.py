"""Geospatial helpers for bounding boxes, distances and map tiles. Coordinates are in degrees."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    coalesce,
    col,
    cos,
    floor,
    lit,
    nanvl,
    radians,
    rtrim,
    sin,
    sqrt,
    tan,
    when,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def holds(self, lat: str = "lat", lon: str = "lon") -> Column:
        return col(lat).between(self.south, self.north) & col(lon).between(
            self.west, self.east
        )


WORLD_BBOX = BoundingBox(south=-90.0, north=90.0, west=-180.0, east=180.0)
TRACKED_BBOX = BoundingBox(south=43.0, north=44.0, west=-80.0, east=-79.0)


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine of the central angle, a cheaper monotonic distance proxy in [0, 1]."""
    sin_lat = sin(radians(lat2 - lat1) / 2)
    sin_lon = sin(radians(lon2 - lon1) / 2)
    return sin_lat * sin_lat + cos(radians(lat1)) * cos(radians(lat2)) * (
        sin_lon * sin_lon
    )


def haversine_to_km(value: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(value)), lit(math.pi / 2))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in kilometres, which is exactly 0 for identical points."""
    return haversine_to_km(haversine(lat1, lon1, lat2, lon2))


def tile_x(lon: Column, zoom: int) -> Column:
    """Return the Web Mercator tile column."""
    return floor(2**zoom * (lon + 180) / 360).cast("int")


def tile_y(lat: Column, zoom: int) -> Column:
    """Return the Web Mercator tile row, counted from the north."""
    return floor(2**zoom * (1 - asinh(tan(radians(lat))) / math.pi) / 2).cast("int")


def coordinate_text(coordinate: Column) -> Column:
    """Format a coordinate as its shortest decimal string, like ``-79.0``, or ``NaN`` if null."""
    # Spark uses scientific notation below 0.001; casting through decimal forces plain notation.
    fixed_point = rtrim(
        coordinate.try_cast("decimal(38,37)").try_cast("string"), lit("0")
    )
    is_near_zero = (coordinate != 0) & (F.abs(coordinate) < 0.001)
    return coalesce(
        when(is_near_zero, fixed_point), coordinate.cast("string"), lit("NaN")
    )
