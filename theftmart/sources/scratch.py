"""Materialize intermediate results to scratch storage shared by all executors.

Results are stored under ``spark.checkpoint.dir``, so they survive executor loss. The setting is
optional only in local mode, which falls back to a temporary folder.
"""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from theftmart.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_made: set[str] = set()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch folder, and track it for cleanup."""
    path = f"{_get_shared_scratch_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def write_result(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder, and return a DataFrame that reads from it."""
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and return them as a Parquet scan, truncating the lineage."""
    return write_result(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits."""
    path = new_scratch_path(rows.sparkSession, purpose)
    try:
        yield write_result(rows, path)
    finally:
        remove_scratch_folder(rows.sparkSession, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder allocated by :func:`new_scratch_path` in this process; other paths raise."""
    _made.remove(path)
    Folder(spark, path).remove()


def remove_all_scratch_folders(spark: SparkSession) -> None:
    """Remove all of this process's scratch folders. Call only once no result depends on them."""
    for path in list(_made):
        remove_scratch_folder(spark, path)


def _get_shared_scratch_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_scratch_root()


@functools.cache
def _get_local_scratch_root() -> str:
    folder = tempfile.mkdtemp(prefix="theftmart-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"
