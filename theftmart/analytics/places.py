"""Geospatial theft analytics: area totals, map tiles, near-repeat thefts and hotspots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    grouping,
    lit,
    min_by,
    sequence,
    when,
)

from theftmart import sql_rules as rules
from theftmart.functions.dates import DAY
from theftmart.functions.geo import TRACKED_BBOX, tile_x, tile_y
from theftmart.operators.components import connected_components, relabel
from theftmart.operators.dedup import deduplicate_facts
from theftmart.operators.dimensions import LOCATION, with_attributes
from theftmart.operators.joins import lookup_join
from theftmart.operators.scope import first_reports, has_incident_type, theft_points
from theftmart.operators.spatial import (
    grid_cell_id,
    join_squares,
    link_latest_nearby,
    filter_valid_centres,
)
from theftmart.sources.scratch import materialize, new_scratch_path, write_result
from theftmart.sources.tables import read_table, read_tables

_HIERARCHY = ["country", "city", "postal"]


def compute_geography_totals(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Count thefts and distinct manufacturers overall and per country, city and postal area."""
    keys = ["location_key", "manufacturer_key"]
    counts = deduplicate_facts(facts, *keys).groupBy(keys).count()
    enriched = with_attributes(counts, LOCATION, locations, *_HIERARCHY, how="inner")
    depth = sum(1 - grouping(name).cast("int") for name in _HIERARCHY)
    totals = enriched.rollup(_HIERARCHY).agg(
        depth.alias("depth"),
        F.sum("count").alias("thefts"),
        count_distinct("manufacturer_key").alias("manufacturers"),
    )
    depth = col("depth")
    parent_keys = (
        when(depth > col_depth, col(name))
        for col_depth, name in enumerate(_HIERARCHY, start=1)
    )
    parent_window = Window.partitionBy(depth, *parent_keys)
    share = when(depth > 0, col("thefts") / F.sum("thefts").over(parent_window))
    level = get(lit(["total", *_HIERARCHY]), depth).alias("level")
    return totals.select(
        level, *_HIERARCHY, "thefts", "manufacturers", share.alias("share_of_parent")
    )


def theft_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the theft rollup for drilling down from the grand total to a postal area."""
    return compute_geography_totals(
        *read_tables(spark, data_dir, "fact_bike", "dim_location")
    )


GEOGRAPHY_TOTALS_SQL = f"""
WITH {rules.THEFTS_CTE}, located AS (
    SELECT *, count(*) OVER () AS in_all, count(*) OVER (PARTITION BY country) AS in_country,
           count(*) OVER (PARTITION BY country, city) AS in_city
    FROM thefts JOIN dim_location l ON l.id = location_key)
SELECT CASE grouping(country, city, postal)
            WHEN 0 THEN 'postal' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, city, postal, count(*) AS thefts, count(DISTINCT manufacturer_key) AS manufacturers,
       count(*) / CASE level WHEN 'postal' THEN max(in_city) WHEN 'city' THEN max(in_country)
                             WHEN 'country' THEN max(in_all) END AS share_of_parent
FROM located GROUP BY ROLLUP (country, city, postal) HAVING count(*) > 0"""


def count_thefts_around_centres(
    reports: DataFrame, areas: DataFrame, half_side: float
) -> DataFrame:
    """Return the theft count and latest theft time in a bounding box around each area's centre."""
    geolocated = reports.filter(has_incident_type()).filter(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )
    per_point = first_reports(geolocated, "lat", "lon").groupBy("lat", "lon")
    counts = per_point.agg(
        count("*").alias("thefts"), F.max("occurred_at").alias("occurred_at")
    )
    per_area = join_squares(counts, areas, half_side).groupBy("postal")
    totals = per_area.agg(
        F.sum("thefts").alias("thefts"), F.max("occurred_at").alias("last_occurred_at")
    )
    valid_areas = filter_valid_centres(areas).select("postal")
    return valid_areas.join(totals, "postal", "left").fillna({"thefts": 0})


def area_proximity_counts(
    spark: SparkSession, data_dir: str, half_side: float = 0.046875
) -> DataFrame:
    """Count thefts in a bounding box around each area's centre; ``half_side`` is in degrees."""
    reports, areas = read_tables(spark, data_dir, "incidents", "postal_areas")
    return count_thefts_around_centres(reports, areas, half_side)


THEFTS_AROUND_CENTRES_SQL = f"""
WITH {rules.first_reports(f"{rules.IS_THEFT} AND lat IS NOT NULL AND lon IS NOT NULL")}
SELECT postal, count(arrival_no) AS thefts, max(occurred_at) AS last_occurred_at
FROM postal_areas
LEFT JOIN first_reports ON abs(lat - latitude) <= 0.046875 AND abs(lon - longitude) <= 0.046875
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY postal"""


def build_tile_pyramid(
    points: DataFrame, min_zoom: int = 8, max_zoom: int = 16
) -> DataFrame:
    """Compute the point count and mean position per map tile at every zoom level.

    Points are aggregated once at ``max_zoom``; lower zoom levels are rolled up from those tiles.
    """
    tile_cols = [
        tile_x(col("lon"), max_zoom).alias("x"),
        tile_y(col("lat"), max_zoom).alias("y"),
    ]
    base_tiles = points.groupBy(tile_cols).agg(
        count("*").alias("thefts"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon")
    )
    exploded = base_tiles.withColumn(
        "zoom", explode(sequence(lit(min_zoom), lit(max_zoom)))
    )
    ancestor_cols = (
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS {axis}") for axis in "xy"
    )
    return exploded.groupBy("zoom", *ancestor_cols).agg(
        F.sum("thefts").alias("thefts"),
        *(
            (F.sum(axis) / F.sum("thefts")).alias(f"mean_{axis}")
            for axis in ("lat", "lon")
        ),
    )


def theft_map_tiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the theft map tiles, partitioned by zoom level, and return them."""
    tiles = build_tile_pyramid(theft_points(read_table(spark, data_dir, "incidents")))
    return write_result(tiles, target or new_scratch_path(spark, "map-tiles"), "zoom")


TILE_PYRAMID_SQL = f"""
WITH {rules.first_reports()}
SELECT zoom::INT AS zoom, floor(2 ** zoom * (lon + 180) / 360)::INT AS x,
       floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS y,
       count(*) AS thefts, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM (SELECT lat, lon, unnest(range(8, 17)) AS zoom FROM first_reports) GROUP BY ALL"""


def near_repeat_thefts(
    spark: SparkSession, data_dir: str, metres: float = 200.0, seconds: int = 14 * DAY
) -> DataFrame:
    """Link each theft to the latest prior theft within ``metres`` and ``seconds`` of it."""
    thefts = materialize(
        theft_points(read_table(spark, data_dir, "incidents")), "theft-points"
    )
    return link_latest_nearby(thefts, TRACKED_BBOX, metres, seconds)


LATEST_NEARBY_THEFTS_SQL = f"""
WITH {rules.first_reports()}, links AS (
    SELECT a.arrival_no, b.arrival_no AS prior_arrival_no,
           a.occurred_at - b.occurred_at AS gap_seconds,
           1000 * {rules.haversine_km("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_m
    FROM first_reports a
    JOIN first_reports b ON b.occurred_at BETWEEN a.occurred_at - 1209600 AND a.occurred_at - 1
    WHERE distance_m <= 200
    QUALIFY row_number() OVER (PARTITION BY a.arrival_no ORDER BY gap_seconds, b.arrival_no) = 1)
SELECT arrival_no, prior_arrival_no, gap_seconds, distance_m
FROM first_reports LEFT JOIN links USING (arrival_no)"""


def find_hotspots(points: DataFrame, cells_per_degree: int) -> DataFrame:
    """Cluster grid cells that have above-average point counts and share an edge or corner."""
    cell_cols = [
        floor(col("lat") * cells_per_degree).cast("int").alias("cell_y"),
        floor(col("lon") * cells_per_degree).cast("int").alias("cell_x"),
    ]
    cells = points.groupBy(cell_cols).agg(count("*").alias("thefts"))
    above_mean = cells.filter(col("thefts") > cells.agg(avg("thefts")).scalar())
    cell_id = grid_cell_id(col("cell_y"), col("cell_x"))
    dense_cells = materialize(above_mean.withColumn("cell", cell_id), "dense-cells")

    offsets = (grid_cell_id(dy, dx) for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1)))
    neighbour_id = explode(array(*(col("cell") + offset for offset in offsets)))
    candidate_edges = dense_cells.select(
        col("cell").alias("a"), neighbour_id.alias("b")
    )
    edges = candidate_edges.join(
        dense_cells.select(col("cell").alias("b")), "b", "left_semi"
    )
    clustered = relabel(
        dense_cells.withColumn("spot", cell_id),
        "spot",
        connected_components(edges),
        "cell",
    )
    totals = clustered.groupBy("spot").agg(
        min_by("cell_y", "cell").alias("hotspot_y"),
        min_by("cell_x", "cell").alias("hotspot_x"),
        count("*").alias("hotspot_cells"),
        F.sum("thefts").alias("hotspot_thefts"),
    )
    return lookup_join(clustered, totals, ["spot"], spread_by=["cell"]).drop(
        "spot", "cell"
    )


def theft_hotspots(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 128
) -> DataFrame:
    """Merge adjacent grid cells with high theft counts into hotspots of any shape."""
    return find_hotspots(
        theft_points(read_table(spark, data_dir, "incidents")), cells_per_degree
    )


HOTSPOTS_SQL = f"""
WITH RECURSIVE {rules.first_reports()}, dense AS (
    SELECT floor(lat * 128)::INT AS cell_y, floor(lon * 128)::INT AS cell_x, count(*) AS thefts
    FROM first_reports GROUP BY 1, 2 QUALIFY count(*) > avg(count(*)) OVER ()
), reached(cell_y, cell_x, origin) AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] FROM dense
    UNION
    SELECT d.cell_y, d.cell_x, origin FROM reached r
    JOIN dense d ON abs(d.cell_y - r.cell_y) <= 1 AND abs(d.cell_x - r.cell_x) <= 1)
SELECT cell_y, cell_x, thefts, spot[1] AS hotspot_y, spot[2] AS hotspot_x,
       count(*) OVER (PARTITION BY spot) AS hotspot_cells,
       (sum(thefts) OVER (PARTITION BY spot))::BIGINT AS hotspot_thefts
FROM dense
JOIN (SELECT cell_y, cell_x, min(origin) AS spot FROM reached GROUP BY ALL)
     USING (cell_y, cell_x)"""
