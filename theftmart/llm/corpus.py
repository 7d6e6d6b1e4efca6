"""Read corpus tables, assign held-out folds and sample training data for classifiers."""

import pickle
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from theftmart.operators.sizing import estimated_bytes

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Spark's minimum file split size. A table with fewer bytes per core leaves cores idle.
_BYTES_PER_CORE = 4 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table of a few megabytes across all cores. Larger tables are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * _BYTES_PER_CORE
        else df
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_held_out() -> Column:
    """Check whether a document is in the third of the corpus held out from classifier training."""
    return in_fold(3, 1)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` aliased as ``label``, excluding held-out documents."""
    labels_df = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return labels_df.select("doc_id", col(label_col).alias("label"))


def labelled_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int,
    *,
    balanced: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_documents`` ids, sampled by hash.

    With ``balanced``, each class is capped at half of ``max_documents``. Labels other than 0 and 1
    are ignored. Rows are deduplicated by id, keeping the maximum label and the maximum text.
    """
    valid_labels_df = (
        labels_df.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    strata = (
        [valid_labels_df.where(col("label") == label) for label in (0, 1)]
        if balanced
        else [valid_labels_df]
    )
    sort_keys = (xxhash64("doc_id"), "doc_id")
    samples = (
        stratum.orderBy(*sort_keys).limit(max_documents // len(strata))
        for stratum in strata
    )
    return (
        docs_df.select("doc_id", "text")
        .join(broadcast(reduce(lambda a, b: a.union(b), samples)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def fit_on_executor[Weights](
    sample_df: DataFrame, fit: Callable[[pa.Table], Weights]
) -> Weights:
    """Fit a model to a bounded sample on an executor and collect only its weights to the driver.

    ``fit`` must return built-in values and NumPy arrays, and must accept an empty table.
    """

    def fit_partition(batches):
        if batch_list := list(batches):
            yield pa.record_batch(
                {"weights": [pickle.dumps(fit(pa.Table.from_batches(batch_list)))]}
            )

    weight_rows = (
        sample_df.repartition(1).mapInArrow(fit_partition, "weights BINARY").collect()
    )
    if not weight_rows:
        return fit(to_arrow_schema(sample_df.schema).empty_table())
    return pickle.loads(weight_rows[0].weights)
