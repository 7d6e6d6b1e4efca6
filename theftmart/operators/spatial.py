"""Proximity searches that equi-join on grid cells to find candidates for an exact distance check."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asin,
    broadcast,
    col,
    collect_list,
    cos,
    degrees,
    desc,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    least,
    lit,
    max_by,
    pmod,
    radians,
    sequence,
    sin,
    struct,
    transform,
    try_subtract,
    when,
)

from theftmart.functions.geo import (
    WORLD_BBOX,
    KM_PER_DEGREE,
    BoundingBox,
    great_circle_km,
    haversine,
    haversine_to_km,
)
from theftmart.operators.joins import lookup_join
from theftmart.operators.ordered import (
    SLICE_COLUMN,
    assign_auto_slices,
    with_preceding_aggregate,
)
from theftmart.operators.sizing import is_broadcastable, repartition_if_small
from theftmart.sources.scratch import materialize

_CELL_COLUMNS = ["row", "column"]
# Search area padding in degrees, so that floating-point error can't exclude a boundary cell.
_MARGIN = 1e-7
_CELLS_PER_RADIUS = 7
_CELLS_PER_SIDE = 4
# Slightly less than 1 / sqrt(2).
_SIDE_OF_UNIT_DIAGONAL = 0.7


def grid_cell_id(row: Column | int, column: Column | int) -> Column | int:
    """Encode a grid cell as a single ID that sorts by row, then by column."""
    return row * 2**32 + column


def filter_valid_centres(areas_df: DataFrame) -> DataFrame:
    """Return the postal areas whose centre has a valid latitude and longitude."""
    return areas_df.filter(WORLD_BBOX.holds("latitude", "longitude"))


def join_squares(
    points_df: DataFrame, areas_df: DataFrame, half_side: float
) -> DataFrame:
    """Join each point to the areas whose centre is within ``half_side`` degrees on both axes."""
    cell_size = 2 * half_side / _CELLS_PER_SIDE
    area_cells_df = filter_valid_centres(areas_df).withColumn(
        "row", _explode_cell_indices("latitude", half_side, cell_size)
    )
    area_cells_df = area_cells_df.withColumn(
        "column", _explode_cell_indices("longitude", half_side, cell_size)
    )
    in_bounds = (F.abs("lat") <= 90 + 2 * half_side) & (
        F.abs("lon") <= 180 + 2 * half_side
    )
    cell_exprs = {
        "row": floor(col("lat") / cell_size),
        "column": floor(col("lon") / cell_size),
    }
    pairs_df = lookup_join(
        points_df.filter(in_bounds).withColumns(cell_exprs),
        area_cells_df,
        _CELL_COLUMNS,
        spread_by=points_df.columns,
        how="inner",
        fanout=(_CELLS_PER_SIDE + 2) ** 2,
    )
    chebyshev_distance = expr("greatest(abs(lat - latitude), abs(lon - longitude))")
    return pairs_df.filter(chebyshev_distance <= half_side).drop(*_CELL_COLUMNS)


def with_nearest_area(
    points_df: DataFrame, areas_df: DataFrame, radius_km: float
) -> DataFrame:
    """Add ``postal`` and ``distance_km`` of the nearest centre within ``radius_km`` to valid points.

    For each grid cell, precompute the candidate centres that could be nearest to any point in it.
    Each point then selects from its cell's candidates, so points are never exploded or grouped.
    """
    cell_size = radius_km / KM_PER_DEGREE / _CELLS_PER_RADIUS
    indexed_df = _with_ring(
        points_df.withColumn("row", floor(col("lat") / cell_size)), cell_size
    )
    indexed_df = indexed_df.withColumn(
        "column", expr("pmod(floor(lon / width), columns)")
    )
    candidates_df = _find_candidate_centres(
        filter_valid_centres(areas_df), radius_km, cell_size
    )
    fanout = (2 * _CELLS_PER_RADIUS + 1) ** 2
    joined_df = lookup_join(
        indexed_df,
        candidates_df,
        _CELL_COLUMNS,
        spread_by=points_df.columns,
        fanout=fanout,
    )

    def build_sort_key(area: Column) -> Column:
        haversine_value = haversine(
            col("lat"), col("lon"), area.latitude, area.longitude
        )
        return struct(haversine_value.alias("away"), area.postal.alias("postal"))

    nearest_df = joined_df.withColumn(
        "nearest", array_min(transform("shortlist", build_sort_key))
    )
    distances_df = nearest_df.withColumn("km", haversine_to_km(col("nearest.away")))
    within_radius = col("km") <= radius_km
    return distances_df.select(
        *points_df.columns,
        when(within_radius, col("nearest.postal")).alias("postal"),
        when(within_radius, col("km")).alias("distance_km"),
    )


def _with_ring(df: DataFrame, cell_size: float) -> DataFrame:
    """Add each grid row's mid-latitude, cell count and cell width, with fewer cells near the poles."""
    mid_lat = greatest(lit(-90.0), least(lit(90.0), (col("row") + 0.5) * cell_size))
    num_columns = greatest(lit(1), floor(360 / cell_size * cos(radians("middle_lat"))))
    rings_df = df.withColumn("middle_lat", mid_lat).withColumn("columns", num_columns)
    return rings_df.withColumn("width", 360 / col("columns"))


def _find_candidate_centres(
    centres_df: DataFrame, radius_km: float, cell_size: float
) -> DataFrame:
    """For each cell, collect the centres at most one cell diameter further than its nearest one."""
    radius_deg = radius_km / KM_PER_DEGREE
    lon_delta = degrees(
        asin(math.sin(math.radians(radius_deg)) / cos(radians("latitude")))
    )
    lon_delta = when(
        F.abs("latitude") + radius_deg + _MARGIN < 90, lon_delta
    ).otherwise(180)
    rings_df = _with_ring(
        centres_df.withColumn(
            "row", _explode_cell_indices("latitude", radius_deg, cell_size)
        ),
        cell_size,
    )
    cells_df = rings_df.withColumn(
        "column", _explode_cell_indices("longitude", lon_delta, col("width"))
    )
    cells_df = cells_df.withColumn("column", pmod("column", "columns"))

    midpoint = (col("middle_lat"), expr("(column + 0.5D) * width"))
    corners = (
        ((col("row") + side) * cell_size, expr("column * width")) for side in (0, 1)
    )
    cell_radius = haversine_to_km(
        greatest(*(haversine(*midpoint, *corner) for corner in corners))
    )
    distances_df = cells_df.select(
        *_CELL_COLUMNS,
        struct("postal", "latitude", "longitude").alias("area"),
        great_circle_km(*midpoint, col("latitude"), col("longitude")).alias("away"),
        (cell_radius + _MARGIN * KM_PER_DEGREE).alias("radius"),
    ).withColumn("least_away", F.min("away").over(Window.partitionBy(_CELL_COLUMNS)))
    candidates_df = distances_df.filter(
        f"away - radius <= least(least_away + radius, {radius_km})"
    )
    return candidates_df.groupBy(_CELL_COLUMNS).agg(
        collect_list("area").alias("shortlist")
    )


def link_latest_nearby(
    thefts_df: DataFrame, bbox: BoundingBox, radius_m: float, max_gap_seconds: int
) -> DataFrame:
    """Link each theft to the latest prior theft within ``max_gap_seconds`` and ``radius_m`` metres.

    ``thefts_df`` must have ``arrival_no``, ``occurred_at``, and ``lat`` and ``lon`` inside
    ``bbox``. It is read several times. Ties are broken by the lowest ``arrival_no``.

    Cells are sized so that any two thefts in a cell are within the radius. A theft can therefore
    only be the match for the next thefts in each cell in range, since those are a more recent match
    for all later ones. This leaves about 13 candidate pairs per theft, regardless of density.
    """
    radius_deg = radius_m / 1000 / KM_PER_DEGREE
    max_abs_lat = max(abs(bbox.south), abs(bbox.north))
    min_abs_lat = max(bbox.south, -bbox.north, 0)
    lon_delta = math.degrees(
        math.asin(
            math.sin(math.radians(radius_deg)) / math.cos(math.radians(max_abs_lat))
        )
    )
    cell_height = _SIDE_OF_UNIT_DIAGONAL * radius_deg
    cell_width = cell_height / math.cos(math.radians(min_abs_lat))
    theft_cell = grid_cell_id(
        floor(col("lat") / cell_height), floor(col("lon") / cell_width)
    )

    deduplicated_df = thefts_df.groupBy("lat", "lon", "occurred_at").agg(
        F.min("arrival_no").alias("arrival_no")
    )
    reverse_slice_id = -assign_auto_slices(thefts_df, "occurred_at")
    sliced_df = repartition_if_small(deduplicated_df, "arrival_no").withColumn(
        SLICE_COLUMN, reverse_slice_id
    )
    exploded_df = sliced_df.withColumn(
        "row", _explode_cell_indices("lat", radius_deg, cell_height)
    )
    exploded_df = exploded_df.withColumn(
        "column", _explode_cell_indices("lon", lon_delta, cell_width)
    )
    lon_half_chord = math.cos(math.radians(max_abs_lat)) * _half_chord(
        "lon", "column", cell_width
    )
    min_half_chord = hypot(_half_chord("lat", "row", cell_height), lon_half_chord)
    exploded_df = exploded_df.filter(
        min_half_chord <= math.sin(math.radians(radius_deg) / 2)
    )
    exploded_df = exploded_df.withColumn(
        "cell", grid_cell_id(col("row"), col("column"))
    )
    # Empty cells can't produce a match. The cell count scales with the bbox, not the theft count.
    occupied_cells_df = materialize(
        thefts_df.select(theft_cell.alias("cell")).distinct(), "occupied-cells"
    )
    if is_broadcastable(occupied_cells_df):
        exploded_df = exploded_df.join(
            broadcast(occupied_cells_df), "cell", "left_semi"
        )
    exploded_df = with_preceding_aggregate(
        exploded_df,
        "next_at",
        "min",
        when(col("cell") == theft_cell, col("occurred_at")),
        keys=["cell"],
        order=[desc("occurred_at"), "arrival_no"],
        slices=col(SLICE_COLUMN),
    )
    # Among thefts with the same coordinates and the same next theft, only the latest can match.
    candidates_df = (
        exploded_df.filter(
            try_subtract("next_at", "occurred_at").between(1, max_gap_seconds)
        )
        .groupBy("cell", SLICE_COLUMN, "next_at", "lat", "lon")
        .agg(
            F.min(col("next_at") - col("occurred_at")).alias("gap_seconds"),
            max_by("arrival_no", "occurred_at").alias("prior_arrival_no"),
        )
        .withColumnsRenamed(
            {"next_at": "occurred_at", "lat": "from_lat", "lon": "from_lon"}
        )
    )

    fanout = math.ceil(2 * radius_deg / cell_height + 1) * math.ceil(
        2 * lon_delta / cell_width + 1
    )
    pairs_df = lookup_join(
        thefts_df.withColumn("cell", theft_cell),
        candidates_df,
        ["cell", "occurred_at"],
        spread_by=["arrival_no"],
        how="inner",
        fanout=fanout,
    )
    distance_m = 1000 * great_circle_km(
        *map(col, ("lat", "lon", "from_lat", "from_lon"))
    )
    candidate = struct(
        "gap_seconds", "prior_arrival_no", distance_m.alias("distance_m")
    )
    nearby_df = pairs_df.filter(distance_m <= radius_m).select(
        "arrival_no", candidate.alias("offer")
    )
    all_thefts_df = nearby_df.unionByName(
        thefts_df.select("arrival_no"), allowMissingColumns=True
    )
    linked_df = all_thefts_df.groupBy("arrival_no").agg(F.min("offer").alias("best"))
    return linked_df.select(
        "arrival_no", "best.prior_arrival_no", "best.gap_seconds", "best.distance_m"
    )


def _half_chord(coord_col: str, index_col: str, cell_size: float) -> Column:
    """Return the sine of half the angle from a coordinate to a grid row or column; 0 inside it."""
    midpoint_offset = F.abs(col(coord_col) - (col(index_col) + 0.5) * cell_size)
    return sin(
        radians(greatest(midpoint_offset - (cell_size / 2 + _MARGIN), lit(0.0))) / 2
    )


def _explode_cell_indices(
    coord_col: str, radius_deg: Column | float, cell_size: Column | float
) -> Column:
    """Explode to one row per grid index within ``radius_deg`` of a coordinate."""
    bounds = (
        floor((col(coord_col) + sign * (radius_deg + _MARGIN)) / cell_size)
        for sign in (-1, 1)
    )
    return explode(sequence(*bounds))
