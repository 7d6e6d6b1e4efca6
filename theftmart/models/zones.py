"""Cluster thefts in the tracked bounding box into zones using k-means.

Most iterations run on a grid of bounded size. Only the final refinement, usually a single
convergence check, scans the individual thefts.
"""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    floor,
    max_by,
    struct,
)

from theftmart.operators.scope import theft_points
from theftmart.sources.scratch import materialize, materialized
from theftmart.sources.tables import read_table

# The bounding box is small enough for a planar approximation.
KM_PER_LAT = 111.0
KM_PER_LON = 80.0

_GRID_KM = 0.25
_CONVERGENCE_TOLERANCE_KM = 0.05
_MAX_ITERATIONS = 300


class Point(NamedTuple):
    lat: float
    lon: float

    def km_to(self, other: "Point") -> float:
        return math.hypot(
            (self.lat - other.lat) * KM_PER_LAT, (self.lon - other.lon) * KM_PER_LON
        )


_PLACEHOLDER_CENTRE = Point(0.0, 0.0)


def with_nearest_zone(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add the nearest ``zone`` (1-based), its ``centre_lat``, ``centre_lon`` and ``square_km``."""

    def build_candidate(zone: int, centre: Point) -> Column:
        north = f"(lat - ({centre.lat!r}D)) * {KM_PER_LAT}D"
        east = f"(lon - ({centre.lon!r}D)) * {KM_PER_LON}D"
        return expr(f"""(
            ({north}) * ({north}) + ({east}) * ({east}) AS square_km, {zone} AS zone,
            {centre.lat!r}D AS centre_lat, {centre.lon!r}D AS centre_lon)""")

    candidates = [
        build_candidate(zone, centre)
        for zone, centre in enumerate(centres or [_PLACEHOLDER_CENTRE], 1)
    ]
    assigned = points.withColumn("nearest", array_min(array(candidates)))
    return assigned.select(*points.columns, "nearest.*")


def fit_centres(points: DataFrame, zones: int, seed: int = 1) -> list[Point]:
    """Return converged k-means centres; fewer than ``zones`` if too few points are distinct."""
    centres = _fit_initial_centres(points, zones, seed)
    for _ in range(_MAX_ITERATIONS):
        zone_stats = (
            with_nearest_zone(points, centres)
            .groupBy("zone")
            .agg(
                struct(avg("lat"), avg("lon")).alias("mean"),
                struct(max_by("lat", "square_km"), max_by("lon", "square_km")).alias(
                    "farthest"
                ),
                F.sum("square_km").alias("spread"),
                expr("min(lat) < max(lat) OR min(lon) < max(lon) AS divisible"),
            )
        )
        clusters = sorted(zone_stats.collect())
        means = [Point(*zone.mean) for zone in clusters]
        splittable = [zone for zone in clusters if zone.divisible]
        if len(clusters) < zones and splittable:
            centres = [
                *means,
                Point(*max(splittable, key=lambda zone: zone.spread).farthest),
            ]
            continue
        active_centres = [centres[zone.zone - 1] for zone in clusters]
        if all(
            centre.km_to(mean) <= _CONVERGENCE_TOLERANCE_KM
            for centre, mean in zip(active_centres, means)
        ):
            return active_centres
        centres = means
    raise RuntimeError(f"the zones did not settle in {_MAX_ITERATIONS} corrections")


def _fit_initial_centres(points: DataFrame, zones: int, seed: int) -> list[Point]:
    coords_km = [col("lat") * KM_PER_LAT, col("lon") * KM_PER_LON]
    grid = points.groupBy(*(floor(axis / _GRID_KM) for axis in coords_km)).agg(
        array_to_vector(array(*map(avg, coords_km))).alias("features"),
        count("*").alias("thefts"),
    )
    with materialized(grid.select("features", "thefts"), "theft-grid") as cells:
        if min(zones, cells.count()) < 2:
            return [_PLACEHOLDER_CENTRE]
        k_means = KMeans(
            k=zones,
            weightCol="thefts",
            seed=seed,
            maxIter=100,
            tol=0.8 * _CONVERGENCE_TOLERANCE_KM,
        )
        centres = [centre.tolist() for centre in k_means.fit(cells).clusterCenters()]
    return sorted(
        Point(north / KM_PER_LAT, east / KM_PER_LON) for north, east in centres
    )


def theft_zone_centres(
    spark: SparkSession, data_dir: str, zones: int = 12
) -> DataFrame:
    """Assign each theft a zone and its centre, for planning patrols or secure parking."""
    thefts = theft_points(read_table(spark, data_dir, "incidents"))
    points = materialize(thefts.select("arrival_no", "lat", "lon"), "theft-points")
    return with_nearest_zone(points, fit_centres(points, zones)).drop("square_km")
