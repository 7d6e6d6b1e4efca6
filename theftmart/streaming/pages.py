"""Decode streams of raw feed pages and join their reports to detail responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, floor, lit
from pyspark.sql.streaming import DataStreamWriter

from theftmart import sql_rules as rules
from theftmart.functions.dates import MICROS_PER_SECOND, epoch_micros, epoch_seconds
from theftmart.operators.joins import filter_new_rows, lookup_join
from theftmart.operators.months import BatchStats
from theftmart.schemas import FEED_PAGES, INT, LONG, PAGE_REPORTS, STRING, columns
from theftmart.session import side_by_side
from theftmart.sources.feed import UNREADABLE_STATUSES, decode_pages, page_reports
from theftmart.sources.folders import Folder
from theftmart.sources.lookups import BIKE_RESPONSE, HTTP_OK
from theftmart.sources.scratch import materialized, new_scratch_path
from theftmart.sources.stored import StoredTable
from theftmart.sources.tables import read_table, read_tables
from theftmart.streaming.running import TableReplay, estimate_num_batches, run_replay

DETAIL_JOIN_SCHEMA = columns(
    page_id=LONG, position=INT, response_id=LONG, api_url=STRING
)
_REPORT_KEY = ["page_id", "position"]


class DecodedFeedTable:
    """A table of decoded reports, with unreadable pages quarantined in separate partitions.

    Uses Spark's file sink, whose metadata log guarantees exactly-once output for each batch.
    """

    _SCHEMA = columns(PAGE_REPORTS, body=STRING, status=STRING)

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def follow(self, pages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that decodes incoming pages into the table."""
        writer = decode_pages(pages).select(self._SCHEMA.names).writeStream
        return writer.format("parquet").partitionBy("status").option("path", self._path)

    def reports(self) -> DataFrame:
        return self._read().filter("status = 'ok'").select(PAGE_REPORTS.names)

    def quarantined_pages(self) -> DataFrame:
        unreadable_df = self._read().filter(col("status").isin(UNREADABLE_STATUSES))
        return unreadable_df.select(*FEED_PAGES.names, "status")

    def _read(self) -> DataFrame:
        return self._spark.read.schema(self._SCHEMA).parquet(self._path)


def stream_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed pages through a JSON file source and return the decoded reports."""
    replay = TableReplay(
        read_table(spark, data_dir, "feed_pages"), col("page_id"), "json"
    )
    table = DecodedFeedTable(spark, new_scratch_path(spark, "decoded-feed"))
    run_replay(table.follow(replay.stream), [replay])
    fields = ["id", "title", "type", "occurred_at", "source.api_url", "lat", "lon"]
    return table.reports().select("page_id", "position", *fields)


DECODED_REPORTS_SQL = f"""
WITH {rules.PAGE_REPORTS_CTE}
SELECT page_id, position, id, title, type, occurred_at, api_url, lat, lon FROM page_reports"""


class DetailJoinTable:
    """A table that joins each report to the detail responses fetched shortly after its page.

    ``max_delay_seconds`` limits the time between a page fetch and a matching response. Each report
    and response is stored as its own row alongside the matches, and this is the query's only state.
    There is no watermark, so late rows are never dropped: after every batch, the result is the join
    of all rows received so far.
    """

    # ``occurred_at`` is the fetch time in epoch seconds, used to partition and sort the table.
    _SCHEMA = columns(
        DETAIL_JOIN_SCHEMA, occurred_at=LONG, fetched_micros=LONG, batch_id=LONG
    )
    _IS_REPORT, _IS_RESPONSE = "response_id IS NULL", "page_id IS NULL"

    def __init__(self, spark: SparkSession, path: str, max_delay_seconds: int = 3_600):
        self._table = StoredTable(
            spark, Folder(spark, path), self._SCHEMA, by_month=True
        )
        self._wait = max_delay_seconds

    def follow(self, pages: DataFrame, responses: DataFrame) -> DataStreamWriter:
        """Return a stream writer that joins the two streams. Use only one checkpoint per table."""
        reports = page_reports(pages).select(
            *_REPORT_KEY, "fetched_at", "source.api_url"
        )
        is_detail = (col("kind") == BIKE_RESPONSE.name) & (col("status") == HTTP_OK)
        detail_responses = responses.filter(is_detail).selectExpr(
            "response_id", "fetched_at", "request AS api_url"
        )
        combined_df = reports.unionByName(
            detail_responses, allowMissingColumns=True
        ).select(
            *DETAIL_JOIN_SCHEMA.names,
            epoch_seconds("fetched_at").alias("occurred_at"),
            epoch_micros("fetched_at").alias("fetched_micros"),
        )
        return combined_df.filter("api_url IS NOT NULL").writeStream.foreachBatch(
            self._take_in
        )

    def read(self) -> DataFrame:
        """Return all matches, plus a row with a null ``response_id`` for each unmatched report."""
        df = (
            self._table.read()
            .filter(f"NOT {self._IS_RESPONSE}")
            .select(DETAIL_JOIN_SCHEMA.names)
        )
        matched_df = df.filter(f"NOT {self._IS_REPORT}")
        return matched_df.unionByName(
            filter_new_rows(df.filter(self._IS_REPORT), matched_df, _REPORT_KEY)
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows and their matches, both within the batch and with earlier rows."""
        with materialized(batch_df, "arrived") as new_df:
            stored_df = self._table.read_around(
                BatchStats.of(new_df, margin=self._wait + 1)
            )
            previous_df = stored_df.filter(col("batch_id") < batch_id).drop("batch_id")
            output_df = new_df.union(
                self._pairs(new_df, previous_df.union(new_df))
            ).union(self._pairs(previous_df, new_df))
            already_written_df = stored_df.filter(col("batch_id") == batch_id).drop(
                "batch_id"
            )
            pending_df = (
                output_df
                if already_written_df.isEmpty()
                else output_df.subtract(already_written_df)
            )
            self._table.append(pending_df.withColumn("batch_id", lit(batch_id)))

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join reports in ``left_df`` to responses in ``right_df`` on URL and time bucket.

        A response can match pages in its own bucket or the previous one.
        """
        time_bucket = floor(col("occurred_at") / self._wait)
        reports = (
            left_df.filter(self._IS_REPORT)
            .drop("response_id")
            .withColumn("slot", time_bucket)
        )
        responses = right_df.filter(self._IS_RESPONSE).select(
            "api_url",
            explode(array(time_bucket, time_bucket - 1)).alias("slot"),
            "response_id",
            col("fetched_micros").alias("answered_micros"),
        )
        joined_df = lookup_join(
            reports,
            responses,
            ["api_url", "slot"],
            spread_by=_REPORT_KEY,
            how="inner",
            fanout=2,
        )
        delay_micros = col("answered_micros") - col("fetched_micros")
        return joined_df.filter(
            delay_micros.between(0, self._wait * MICROS_PER_SECOND)
        ).select(left_df.columns)


def stream_detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay pages and responses and return the reports left-joined to their detail responses."""
    pages, responses = read_tables(spark, data_dir, "feed_pages", "lookup_responses")
    fetch_time = epoch_micros("fetched_at")
    num_batches = estimate_num_batches(pages, responses)
    page_replay, response_replay = side_by_side(
        spark,
        lambda: TableReplay(pages, fetch_time, deliveries=num_batches),
        lambda: TableReplay(responses, fetch_time, deliveries=num_batches),
    )
    table = DetailJoinTable(spark, new_scratch_path(spark, "detail-answers"))
    run_replay(
        table.follow(page_replay.stream, response_replay.stream),
        [page_replay, response_replay],
    )
    return table.read()


DETAIL_JOIN_SQL = f"""
WITH {rules.PAGE_REPORTS_CTE}
SELECT page_id, position, response_id, api_url
FROM page_reports p
LEFT JOIN (FROM lookup_responses WHERE kind = 'bike' AND status = 200) r
     ON request = api_url AND r.fetched_at BETWEEN p.fetched_at AND p.fetched_at + INTERVAL 1 HOUR
WHERE api_url IS NOT NULL"""
