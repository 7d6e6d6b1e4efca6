"""A Parquet table that supports streaming upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from theftmart.operators.dedup import last_per_key
from theftmart.schemas import LONG, columns
from theftmart.sources.folders import Folder
from theftmart.sources.stored import StoredTable


class UpsertTable:
    """A merge-on-read table with one row per key, from the latest batch that wrote that key.

    Each batch appends only its changed rows, so its cost doesn't grow with the table. Rows hold
    full values rather than deltas, so batch retries are idempotent. Every ``compact_every``
    batches, compaction drops the superseded rows. Use only one checkpoint per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_every: int = 100,
    ):
        self._changes = StoredTable(
            spark, Folder(spark, path), columns(schema, batch_id=LONG)
        )
        self._key = list(key)
        self._columns = schema.names
        self._compact_every = compact_every

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot preceding ``before_batch``.

        The snapshot excludes any rows written by an earlier attempt at that batch.
        """
        return self._latest(before_batch).select(self._columns)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        should_compact = batch_id and batch_id % self._compact_every == 0
        if should_compact:
            self._changes.replace(self._latest(before_batch=batch_id))
        self._changes.append(updates_df.withColumn("batch_id", lit(batch_id)))
        if should_compact:
            # Delete the old files only after the append, since ``updates_df`` may read from them.
            self._changes.free_superseded()

    def _latest(self, before_batch: int | None) -> DataFrame:
        changes_df = self._changes.read()
        if before_batch is not None:
            changes_df = changes_df.filter(col("batch_id") < before_batch)
        return last_per_key(changes_df, self._key, ["batch_id"])
