"""Start streaming queries and replay stored tables as streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from theftmart.operators.ordered import assign_range_slices
from theftmart.operators.sizing import estimated_bytes
from theftmart.session import changed_settings
from theftmart.sources.folders import Folder
from theftmart.sources.scratch import new_scratch_path, remove_scratch_folder

_MIN_BATCHES = 3
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BYTES_PER_PARTITION = 1024 * 1024
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    ``interval`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes
    all available data and stops. The state store is RocksDB unless the session config overrides it.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    state_store_conf = {
        key: spark.conf.get(key, default)
        for key, default in _ROCKSDB_STATE_STORE_CONF.items()
    }
    with changed_settings(spark, state_store_conf):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def estimate_num_batches(*dfs: DataFrame) -> int:
    """Estimate the number of replay batches so that batch size scales with the cluster's cores."""
    num_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    total_bytes = sum(map(estimated_bytes, dfs))
    return max(_MIN_BATCHES, total_bytes // (_BATCH_BYTES_PER_CORE * num_cores))


class TableReplay:
    """A stored table split into consecutive batches of files and replayed through ``stream``.

    ``order`` is the integer expression to split by, and ``deliveries`` is the number of batches.
    Every row appears unchanged in exactly one batch.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Column,
        file_format: str = "parquet",
        deliveries: int | None = None,
    ):
        spark = df.sparkSession
        self.deliveries = deliveries or estimate_num_batches(df)
        self.size = estimated_bytes(df)
        self.scratch_path = new_scratch_path(spark, "replay")
        folder = Folder(spark, self.scratch_path)
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"

        keyed_df = df.withColumn("delivery", order)
        batched_df = keyed_df.withColumn(
            "delivery", assign_range_slices(keyed_df, "delivery", self.deliveries)
        )
        writer = batched_df.write.option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
        writer.save(self._waiting.path, file_format, partitionBy="delivery")
        self._inbox.create()
        self.stream = spark.readStream.load(
            self._inbox.path,
            file_format,
            df.schema,
            recursiveFileLookup=True,
            mode="FAILFAST",
        )

    def deliver(self, batch_index: int) -> None:
        batch_dir = self._waiting / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(self._inbox / f"{batch_index:05d}")


def run_replay(
    writer: DataStreamWriter, replays: Sequence[TableReplay]
) -> StreamingQuery:
    """Run a streaming query once per replay batch, resuming from its checkpoint each time.

    Spark never coalesces a stream's state partitions, so small inputs start with fewer partitions.
    The replay files are deleted at the end.
    """
    spark = replays[0].stream.sparkSession
    checkpoint_path = new_scratch_path(spark, "stream-progress")
    total_bytes = sum(replay.size for replay in replays)
    num_partitions = min(
        1 + total_bytes // _BYTES_PER_PARTITION,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )
    for batch_index in range(max(replay.deliveries for replay in replays)):
        for replay in replays:
            replay.deliver(batch_index)
        with changed_settings(spark, {_SHUFFLE_PARTITIONS_KEY: num_partitions}):
            query = start(spark, writer, checkpoint_path)
        query.awaitTermination()
    for replay in replays:
        remove_scratch_folder(spark, replay.scratch_path)
    return query
