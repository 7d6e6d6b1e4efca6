"""Streaming tables for the latest report versions, window counts and area status.

No watermark is set because reports can arrive years late and must not be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    max_by,
    struct,
    try_add,
)
from pyspark.sql.streaming import DataStreamWriter

from theftmart import sql_rules as rules
from theftmart.functions.geo import TRACKED_BBOX
from theftmart.functions.periods import WINDOW_SECONDS, Period, window_start
from theftmart.operators.joins import lookup_join
from theftmart.operators.ordered import assign_auto_slices, with_preceding_aggregate
from theftmart.schemas import LONG, STRING, columns
from theftmart.sources.scratch import new_scratch_path
from theftmart.sources.tables import read_table
from theftmart.streaming.running import TableReplay, run_replay
from theftmart.streaming.upserts import UpsertTable

AREA_STATUS = columns(
    address_postal=STRING,
    thefts=LONG,
    latest_at=LONG,
    latest_title=STRING,
    out_of_order=LONG,
)

LiveTable = tuple[DataStreamWriter, UpsertTable]


def _build_upsert_writer(
    agg_df: DataFrame, key_cols: list[str], path: str
) -> LiveTable:
    table = UpsertTable(agg_df.sparkSession, path, agg_df.schema, key_cols)
    return agg_df.writeStream.outputMode("update").foreachBatch(table.upsert), table


def build_latest_reports_writer(reports: DataFrame, path: str) -> LiveTable:
    """Return the stream writer and target table for the latest version of each report."""
    version = struct("updated_at", "arrival_no", "title", "address", "occurred_at")
    grouped = reports.filter("id IS NOT NULL").groupBy("id")
    latest_df = grouped.agg(
        F.max(version).alias("newest"), count("*").alias("deliveries")
    )
    fields = ("arrival_no", "updated_at", "title", "address", "occurred_at")
    flattened_df = latest_df.select(
        "id", *(f"newest.{name}" for name in fields), "deliveries"
    )
    return _build_upsert_writer(flattened_df, ["id"], path)


def stream_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed as a stream and return the latest version of each report."""
    replay = TableReplay(read_table(spark, data_dir, "incidents"), col("arrival_no"))
    writer, table = build_latest_reports_writer(
        replay.stream, new_scratch_path(spark, "latest-reports")
    )
    run_replay(writer, [replay])
    return table.read()


LATEST_REPORTS_SQL = """
SELECT id, arrival_no, updated_at, title, address, occurred_at,
       count(*) OVER (PARTITION BY id) AS deliveries
FROM incidents WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY updated_at DESC NULLS LAST, arrival_no DESC) = 1"""


def build_window_counts_writer(
    reports: DataFrame, path: str, period: Period = Period.of_years(2008, 2099)
) -> LiveTable:
    """Return the stream writer and target table for report counts by load window and type.

    Only reports within the tracked bounding box and ``period`` are counted.
    """
    grouped = reports.filter(TRACKED_BBOX.holds() & period.holds()).groupBy(
        window_start(col("occurred_at")).alias("window_start"),
        lower("type").alias("type"),
    )
    counts_df = grouped.agg(
        count("*").alias("reports"), F.max("updated_at").alias("last_updated_at")
    )
    return _build_upsert_writer(counts_df, ["window_start", "type"], path)


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed as a stream and return report counts by load window and type."""
    replay = TableReplay(read_table(spark, data_dir, "incidents"), col("arrival_no"))
    writer, table = build_window_counts_writer(
        replay.stream, new_scratch_path(spark, "window-counts")
    )
    run_replay(writer, [replay])
    return table.read()


WINDOW_COUNTS_SQL = f"""
SELECT {rules.WINDOW_START} AS window_start, lower(type) AS type, count(*) AS reports,
       max(updated_at) AS last_updated_at
FROM incidents WHERE {rules.IN_SQUARE} AND occurred_at >= 1199145600 AND occurred_at < 4102444800
GROUP BY 1, 2"""


def compute_area_status_updates(status_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compute the updated status of each area in a batch of landing table rows.

    A theft is out of order if an earlier arrival in its area occurred more than a window after it.
    Per-key state would send all of a skewed area's rows to one task, so the running maximum event
    time is computed in slices, starting from the stored status.
    """
    area_key = ["address_postal"]
    event_time = col("occurred_at")
    running_max_df = with_preceding_aggregate(
        batch_df,
        "seen",
        "max",
        event_time,
        keys=area_key,
        order=["id"],
        slices=assign_auto_slices(batch_df, "id"),
    )
    joined_df = lookup_join(
        running_max_df,
        status_df.select(*area_key, "latest_at"),
        area_key,
        spread_by=["id"],
    )
    is_out_of_order = try_add(event_time, lit(WINDOW_SECONDS)) < greatest(
        "seen", "latest_at"
    )
    batch_agg_df = joined_df.groupBy(area_key).agg(
        count("*").alias("added"),
        F.max(event_time).alias("occurred_at"),
        max_by("title", struct(event_time, bitwise_not("id"))).alias("title"),
        count_if(is_out_of_order).alias("added_behind"),
    )
    return batch_agg_df.join(status_df, area_key, "left").selectExpr(
        *area_key,
        "coalesce(thefts, 0) + added AS thefts",
        "greatest(latest_at, occurred_at) AS latest_at",
        "if(latest_at >= occurred_at, latest_title, title) AS latest_title",
        "coalesce(out_of_order, 0) + added_behind AS out_of_order",
    )


def build_area_status_writer(landing_df: DataFrame, path: str) -> LiveTable:
    """Return the stream writer and target table for the status of each postal area."""
    table = UpsertTable(landing_df.sparkSession, path, AREA_STATUS, ["address_postal"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            compute_area_status_updates(table.read(before_batch=batch_id), batch_df),
            batch_id,
        )

    projected_df = landing_df.select("id", "address_postal", "occurred_at", "title")
    return projected_df.writeStream.foreachBatch(upsert_batch), table


def stream_area_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing table and return each area's total, latest and out-of-order thefts."""
    replay = TableReplay(read_table(spark, data_dir, "landed_bikes"), col("id"))
    writer, table = build_area_status_writer(
        replay.stream, new_scratch_path(spark, "area-status")
    )
    run_replay(writer, [replay])
    return table.read()


AREA_STATUS_SQL = """
SELECT address_postal, count(*) AS thefts, max(occurred_at) AS latest_at,
       first(title ORDER BY occurred_at DESC, id) AS latest_title,
       count(*) FILTER (seen - occurred_at > 432000) AS out_of_order
FROM (SELECT *, max(occurred_at) OVER (PARTITION BY address_postal ORDER BY id) AS seen
      FROM landed_bikes)
GROUP BY address_postal"""
