"""Single-writer Parquet tables with a declared schema that support append and overwrite.

A table's data is stored in its latest committed version folder, such as ``fact_bike/v0000000002``.
An overwrite creates the next version, so a job can rewrite a table that it is reading, and a
failed rewrite changes nothing. In a table partitioned by month, single partitions are overwritten
in the same way: each is read from the latest committed revision that contains it, such as
``fact_bike/v0000000002/revision=3/event_month=202106``. Files from earlier runs are never deleted.
"""

from __future__ import annotations

import json
import math
import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from theftmart.functions.periods import ALL_TIME, Period
from theftmart.operators.joins import filter_new_rows
from theftmart.operators.months import (
    MONTH_COLUMN,
    UNDATED_MONTH,
    BatchStats,
    event_month,
    overlaps,
)
from theftmart.operators.ordered import number_rows
from theftmart.operators.sizing import is_broadcastable
from theftmart.session import side_by_side
from theftmart.sources.folders import Folder

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Written last to commit a version or revision folder. Contains the table schema as DDL.
_COMMIT_MARKER = "_SCHEMA"
# Hadoop commits all finished tasks that it finds under a write's attempt id. With the default
# id, the task output of a killed job would be committed along with the output of its retry.
_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"
_REVISION, _PORTION = "revision", "portion"


class MonotonicCounter:
    """A monotonically increasing counter, stored as a file name so that updates are atomic."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._own_file: Folder | None = None

    def value(self) -> int | None:
        return max(
            (int(name) for name in self._folder.names() if name.isdigit()), default=None
        )

    def advance(self, value: int) -> None:
        current = self.value()
        if current is not None and value <= current:
            return
        self._folder.write_text(str(value))
        if self._own_file:
            self._own_file.remove()
        self._own_file = self._folder / str(value)


class StoredTable:
    """A versioned Parquet table with a declared schema, stored under a folder.

    ``by_month`` partitions it by the month of ``occurred_at``. ``inherited`` rows are read as part
    of the table, without being copied, until it is overwritten. ``ids_in_use`` returns the ids that
    other tables reference, so that an orphaned foreign key is never assigned to a new row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        schema: StructType,
        *,
        by_month: bool = False,
        inherited: DataFrame | None = None,
        ids_in_use: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._folder = folder
        self._by_month = by_month
        self._inherited = inherited
        self._ids_in_use = ids_in_use
        self._last_id = MonotonicCounter(folder / "_last_id")
        self._made: set[str] = set()
        self._sql_name: str | None = None

    @property
    def location(self) -> str:
        """The path of the current version folder, which holds the non-inherited rows."""
        return self._version_folder(self._version() or 0).path

    def create(self) -> None:
        """Create the table if it does not exist."""
        if self._version() is None:
            self._complete(self._new(self._version_folder(0)))

    def register(self, table_name: str) -> None:
        """Register the table in the Spark catalog and keep it in sync with this instance's writes.

        A table partitioned by month has an additional ``event_month`` column in the catalog.
        """
        if self._inherits():
            raise ValueError(
                f"{table_name} would lack its inherited rows; take them over first"
            )
        self.create()
        if self.spark.catalog.tableExists(table_name):
            metadata_json = self.spark.sql(
                f"DESCRIBE EXTENDED {table_name} AS JSON"
            ).first()[0]
            existing_path = Folder(
                self.spark, unquote(json.loads(metadata_json)["location"])
            ).path
            if not existing_path.startswith(f"{self._folder.path}/"):
                raise ValueError(
                    f"{table_name} already names another table, at {existing_path}"
                )
        self._sql_name = table_name
        self._refresh_catalog()

    def read(
        self, period: Period = ALL_TIME, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of the rows in ``period``, optionally restricted to ``months``.

        Partitions are pruned before their files are listed. Later writes are not visible.
        """
        paths = [
            folder.path
            for month, folder in self._data_folders().items()
            if not self._by_month
            or overlaps(month, period)
            and (months is None or month in months)
        ]
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        df = reader.parquet(*paths) if paths else self._no_rows()
        if self._inherits():
            inherited = self._inherited
            if months is not None:
                inherited = inherited.filter(_is_in_months(months))
            if overwritten_months := self._revisions():
                inherited = inherited.filter(~_is_in_months(overwritten_months))
            df = df.unionByName(inherited, allowMissingColumns=True)
        return df if period == ALL_TIME else df.filter(period.holds())

    def read_around(self, batch_stats: BatchStats) -> DataFrame:
        """Read the rows within the batch's time range and months."""
        return self.read(batch_stats.period, batch_stats.months)

    def append(
        self,
        df: DataFrame,
        apart_by: Column | None = None,
        *,
        in_time_ranges: bool = False,
    ) -> None:
        """Append rows, writing separate files for each value of ``apart_by``.

        Set ``in_time_ranges`` to skip the shuffle when ``df`` is already range-partitioned by time.
        """
        self.create()
        self._write(
            df,
            self.location,
            self._revisions(),
            apart_by=apart_by,
            dealt=in_time_ranges,
        )
        self._refresh_catalog()

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Idempotently append the rows whose key is not yet in the table."""
        self.append(self.missing(df, key_columns).hint("rebalance"))

    def missing(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        existing_keys = self.read().select(*key_columns)
        if not is_broadcastable(existing_keys):
            # Keys increase over time, so file statistics let Spark skip nearly all of a large table.
            min_key, max_key = df.agg(
                F.min(key_columns[0]), F.max(key_columns[0])
            ).first()
            existing_keys = existing_keys.filter(
                col(key_columns[0]).between(min_key, max_key)
            )
        return filter_new_rows(df, existing_keys, key_columns)

    def append_numbered(self, df: DataFrame, order_by: Sequence[str]) -> int:
        """Append rows with new consecutive ids in the given order, and return the row count."""
        assign_row_numbers = partial(number_rows, df, order_by, "_number")
        (numbered_df, count), _ = side_by_side(
            self.spark, assign_row_numbers, self.last_id
        )
        if count:
            self.append(
                numbered_df.withColumn("id", col("_number") + self.reserve_ids(count))
            )
        return count

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        folder = self._next_version()
        self._write(df, folder.path, {})
        self._complete(folder)

    def replace_months(
        self,
        months: Collection[int],
        df: DataFrame,
        files: Mapping[int, int] | None = None,
    ) -> None:
        """Atomically overwrite the given month partitions with ``df``, leaving others unchanged.

        ``files`` optionally sets the maximum number of output files for each month.
        """
        if not months:
            return
        self.create()
        version_folder = self._version_folder(self._version())
        revision = (
            max(_list_partition_folders(version_folder, _REVISION), default=0) + 1
        )
        revision_folder = self._new(version_folder / f"{_REVISION}={revision}")
        for month in months:
            (revision_folder / f"{MONTH_COLUMN}={month}").create()
        month_error = raise_error(
            lit("a row lies outside the months that are being replaced")
        )
        df = df.filter(when(_is_in_months(months), True).otherwise(month_error))
        self._write(
            df, version_folder.path, dict.fromkeys(months, revision), files=files
        )
        self._complete(revision_folder)

    def update(self, updates_df: DataFrame) -> None:
        """Replace the rows with the same ``id`` and event time, rewriting only the affected months.

        ``updates_df`` is read several times, so materialize it if it is expensive to compute.
        """
        months = BatchStats.of(updates_df).months
        unchanged_df = filter_new_rows(self.read(months=months), updates_df, ["id"])
        self.replace_months(
            months, unchanged_df.unionByName(updates_df.select(self.schema.names))
        )

    def usage(self) -> dict[int, tuple[int, int]]:
        """Return the file count and size in bytes of each month in a partitioned table."""
        return {month: folder.usage() for month, folder in self._data_folders().items()}

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact files towards ``target_bytes`` where they average less than half that size."""
        if self._inherits():
            self.replace(self.read().hint("rebalance"))
        # Compaction reduces the total size, so another pass can sometimes merge files further.
        while files := self._crowded(target_bytes):
            if self._by_month:
                self.replace_months(files, self.read(months=files), files)
            else:
                self.replace(self.read().repartition(files[UNDATED_MONTH]))
        self.free_superseded()

    def superseded(self) -> list[Folder]:
        """Return the version and partition folders that the table no longer reads."""
        current = self._version()
        folders = [
            self._version_folder(version)
            for version in self._versions()
            if version != current
        ]
        active_paths = {folder.path for folder in self._data_folders().values()}
        for revision in _list_partition_folders(
            self._version_folder(current or 0), _REVISION
        ).values():
            folders += _list_partition_folders(revision, MONTH_COLUMN).values()
        return [folder for folder in folders if folder.path not in active_paths]

    def free_superseded(self) -> None:
        """Delete the :meth:`superseded` folders this instance created, invalidating earlier reads."""
        created_prefixes = tuple(f"{path}/" for path in self._made)
        for folder in self.superseded():
            if f"{folder.path}/".startswith(created_prefixes):
                folder.remove()
                self._made.discard(folder.path)

    def take_over(self, df: DataFrame) -> None:
        """Atomically import rows with their existing ids if the table is empty."""
        if self.read().isEmpty():
            self.replace(df)

    def clear(self) -> None:
        """Truncate the table and delete the superseded versions this instance wrote."""
        self._complete(self._next_version())
        self.free_superseded()

    def last_id(self) -> int:
        """Return the highest id allocated so far. Only a table's very first call has to scan it."""
        last_id = self._last_id.value()
        if last_id is None:
            last_id = self._greatest_id()
            self._last_id.advance(last_id)
        return last_id

    def skip_used_ids(self) -> None:
        """Advance the id counter past imported ids, so later loads need not scan for them."""
        self._last_id.advance(self._greatest_id())

    def reserve_ids(self, count: int) -> int:
        """Reserve the ``count`` ids above the returned one. A failed write leaves them unused."""
        last_id = self.last_id()
        self._last_id.advance(last_id + count)
        return last_id

    def _no_rows(self) -> DataFrame:
        """Return an empty relation that the optimiser can eliminate along with any joins on it."""
        return self.spark.createDataFrame([], self.schema).filter(lit(False))

    def _greatest_id(self) -> int:
        ids = self.read().select("id")
        if self._ids_in_use is not None:
            # Ignore invalid keys near the BIGINT limit: they are never reached and would exhaust the ids.
            ids = ids.union(self._ids_in_use().toDF("id").filter(col("id") < 2**62))
        return max(ids.agg(F.max("id")).first()[0] or 0, 0)

    def _write(
        self,
        df: DataFrame,
        path: str,
        revisions: Mapping[int, int],
        *,
        apart_by: Column | None = None,
        files: Mapping[int, int] | None = None,
        dealt: bool = False,
    ) -> None:
        df = df.selectExpr(*self.schema.names).to(self.schema)
        partition_columns = {}
        if self._by_month:
            partition_columns = {
                _REVISION: _by_month(revisions, default=0),
                MONTH_COLUMN: event_month(),
            }
        if apart_by is not None:
            partition_columns[_PORTION] = apart_by
        if partition_columns:
            df = df.withColumns(partition_columns)
            if files:
                salt = pmod(xxhash64(*self.schema.names), _by_month(files, default=1))
                df = df.repartition(MONTH_COLUMN, salt)
            elif not dealt:
                # Rebalancing splits a skewed month across tasks and keeps a small month in one task.
                df = df.hint("rebalance", *partition_columns)
            df = df.sortWithinPartitions(*partition_columns, "occurred_at")
        writer = df.write.option(_ATTEMPT_ID_SETTING, secrets.randbelow(2**31))
        writer.parquet(path, mode="append", partitionBy=list(partition_columns))

    def _inherits(self) -> bool:
        return self._inherited is not None and not self._version()

    def _complete_revisions(self) -> dict[int, Folder]:
        revisions = _list_partition_folders(
            self._version_folder(self._version() or 0), _REVISION
        )
        return {
            n: folder
            for n, folder in revisions.items()
            if n == 0 or (folder / _COMMIT_MARKER).exists()
        }

    def _revisions(self) -> dict[int, int]:
        """Return the current revision of each overwritten month."""
        overwrites = (
            (n, folder) for n, folder in self._complete_revisions().items() if n
        )
        return {
            month: n
            for n, folder in overwrites
            for month in _list_partition_folders(folder, MONTH_COLUMN)
        }

    def _data_folders(self) -> dict[int, Folder]:
        if not self._by_month:
            version_folder = self._version_folder(self._version() or 0)
            return (
                {UNDATED_MONTH: version_folder}
                if _list_data_files(version_folder)
                else {}
            )
        folders = {}
        for revision in self._complete_revisions().values():
            folders |= _list_partition_folders(revision, MONTH_COLUMN)
        return folders

    def _crowded(self, target_bytes: int) -> dict[int, int]:
        """Return the target file count for each month that needs compaction."""
        target_file_counts = {}
        for month, folder in self._data_folders().items():
            file_count, total_bytes = folder.usage()
            file_count = file_count if self._by_month else len(_list_data_files(folder))
            if file_count > max(math.ceil(2 * total_bytes / target_bytes), 1):
                target_file_counts[month] = math.ceil(total_bytes / target_bytes)
        return target_file_counts

    def _versions(self) -> list[int]:
        return [int(name[1:]) for name in self._folder.names() if name.startswith("v")]

    def _version(self) -> int | None:
        for version in reversed(self._versions()):
            if (self._version_folder(version) / _COMMIT_MARKER).exists():
                return version
        return None

    def _version_folder(self, version: int) -> Folder:
        return self._folder / f"v{version:010d}"

    def _next_version(self) -> Folder:
        return self._new(self._version_folder(max(self._versions(), default=0) + 1))

    def _new(self, folder: Folder) -> Folder:
        if not folder.exists():
            self._made.add(folder.path)
        return folder

    def _complete(self, folder: Folder) -> None:
        folder.write_text(_COMMIT_MARKER, self.schema.toDDL())
        self._refresh_catalog()

    def _refresh_catalog(self) -> None:
        if not self._sql_name:
            return
        name = self._sql_name
        sql = self.spark.sql
        params = {"folder": self.location}
        partition_clause = (
            f"PARTITIONED BY ({MONTH_COLUMN} INT)" if self._by_month else ""
        )
        definition = (
            f"({self.schema.toDDL()}) USING parquet {partition_clause} LOCATION :folder"
        )
        sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}", params)
        sql(f"ALTER TABLE {name} SET LOCATION :folder", params)
        if not self._by_month:
            return
        # The table is external, so dropping partitions removes their metadata but not their files.
        sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        if old_partitions := [
            f"PARTITION ({row[0]})" for row in sql(f"SHOW PARTITIONS {name}").collect()
        ]:
            sql(f"ALTER TABLE {name} DROP {', '.join(old_partitions)}")
        if folders := self._data_folders():
            new_partitions = " ".join(
                f"PARTITION ({MONTH_COLUMN} = {month}) LOCATION ?" for month in folders
            )
            sql(
                f"ALTER TABLE {name} ADD {new_partitions}",
                [folder.path for folder in folders.values()],
            )


def _list_partition_folders(folder: Folder, column: str) -> dict[int, Folder]:
    """Return the ``<column>=<number>`` subfolders, keyed by partition value in ascending order."""
    values = (name.removeprefix(f"{column}=") for name in folder.names())
    return {
        n: folder / f"{column}={n}"
        for n in sorted(map(int, filter(str.isdigit, values)))
    }


def _list_data_files(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def _is_in_months(months: Collection[int]) -> Column:
    month_array = expr(f"CAST(array({', '.join(map(str, months))}) AS ARRAY<INT>)")
    return array_contains(month_array, event_month())


def _by_month(values: Mapping[int, int], default: int) -> Column:
    if not values:
        return lit(default)
    entries = ", ".join(f"{month}, {value}" for month, value in values.items())
    return coalesce(expr(f"map({entries})")[event_month()], lit(default))
