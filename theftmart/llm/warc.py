"""Write web pages to WARC archives, and read archives of any size in parallel.

Record markers can also appear inside payloads, so a task that starts in the middle of a file can't
identify record boundaries. Each task therefore emits every candidate record in its split, with its
end offset. Only candidates reachable from the file's first byte are real records. Pointer jumping
finds them in a logarithmic number of steps: first within each split, then across splits with Spark
joins. Only offsets are shuffled, never payloads.

Tasks open files through Arrow, which supports local and mounted folders, HDFS, S3 and GCS.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    nullif,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from theftmart.llm.corpus import read_corpus_table
from theftmart.llm.warc_records import (
    BufferedRange,
    format_record,
    compress_record,
    parse_record,
)
from theftmart.operators.joins import lookup_join
from theftmart.sources.folders import Folder
from theftmart.sources.scratch import materialize, new_scratch_path

SPLIT_BYTES = 16 * 1024 * 1024

_CANDIDATE_SCHEMA = (
    "path STRING, split BIGINT, offset BIGINT, successor BIGINT, exit BIGINT"
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 * 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when an archive is not a contiguous sequence of valid records."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to an empty directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id gets a
    response record and the rest get revisit records. Null ids rank lowest and the URL breaks ties.
    Null html is an empty payload. Duplicate rows give duplicate records. Other columns are ignored.

    Each task writes one temporary file and renames it on completion, so task retries are safe.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    target.create()
    target_uri = quote(target.path, safe="/:@")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        fs, base_path = _resolve_file_system(target_uri)
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
        temp_path = f"{base_path}/_{file_name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            for batch in chain([first_batch], batches):
                for start in range(0, len(batch), 256):
                    for page in batch.slice(start, 256).to_pylist():
                        record = format_record(**page, date=date)
                        out.write(compress_record(record) if compress else record)
        fs.move(temp_path, f"{base_path}/{file_name}")
        yield pa.record_batch({"name": [file_name]})

    _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "name STRING"
    ).count()


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the plain or gzipped WARC files at or under ``path``, returning one row per record.

    Each row has the record's ``path``, ``offset``, stored ``length``, main header fields,
    ``payload`` and base32 SHA-1 payload digest. A corrupt file raises :class:`CorruptArchiveError`;
    with ``strict=False``, its valid records are returned up to the first break in the record chain.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            yield from _read_split(split, strict)

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    files = files.select(col("_metadata.file_path").alias("path"), "length")
    files = materialize(
        files.withColumn("splits", ceil(col("length") / split_bytes)), "files"
    )
    total_splits, max_splits = files.agg(F.sum("splits"), F.max("splits")).first()
    if not total_splits:
        return spark.createDataFrame(_RECORD_SCHEMA.empty_table())

    start = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = files.select("path", "length", start.alias("start"))
    splits = splits.withColumn("end", least(col("start") + split_bytes, "length"))
    num_tasks = _estimate_task_count(files, total_splits)
    candidates = materialize(
        splits.repartition(num_tasks).mapInArrow(_scan_candidates, _CANDIDATE_SCHEMA),
        "candidates",
    )

    entry_offsets = _find_reachable_offsets(
        files, candidates, doublings=max_splits.bit_length()
    )
    corrupt_offsets = entry_offsets.join(files, "path").where(
        "dead_end AND offset < length"
    )
    if strict and (corrupt_row := corrupt_offsets.first()):
        raise CorruptArchiveError(
            f"no record begins at byte {corrupt_row.offset} of {corrupt_row.path}"
        )
    entry_offsets = entry_offsets.where("NOT dead_end").select(
        "path",
        expr(f"offset - offset % {split_bytes} AS split"),
        expr("offset AS entry"),
    )
    links = sort_array(collect_list(struct("offset", "successor"))).alias("links")
    chains = (
        candidates.groupBy("path", "split")
        .agg(links)
        .join(entry_offsets, ["path", "split"])
    )
    chains = chains.select("path", "entry", "links.offset", "links.successor")
    return chains.repartition(num_tasks).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add each revisit's original page id as ``refers_to``, and copy ``columns`` from that page.

    Both are null for a revisit whose response is missing from ``records``. The input is scanned
    several times, so materialize the columns you need first.
    """
    join_key = "refers_to_record"
    is_revisit = col("record_type").eqNullSafe("revisit")
    original = struct("page_id", *columns).alias("original")
    responses = records.where("record_type = 'response'").withColumn(
        join_key, col("record_id")
    )
    referenced_responses = responses.join(
        records.where(is_revisit).select(join_key).distinct(), join_key, "left_semi"
    )
    originals = materialize(
        referenced_responses.select(join_key, original).dropDuplicates([join_key]),
        "revisited",
    )
    revisits = lookup_join(
        records.where(is_revisit), originals, [join_key], spread_by=["record_id"]
    )
    original_columns = {column: col("original")[column] for column in columns}
    resolved = revisits.withColumns(
        {**original_columns, "refers_to": col("original.page_id")}
    )
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(resolved.drop("original"))


def archive_round_trip(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the pages to archives, read them back, and return each page's record metadata."""
    write_archives(pages, output_dir)
    records = read_archives(pages.sparkSession, output_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to_record",
    )
    resolved = resolve_revisits(
        materialize(records, "records"), "payload_bytes", "payload_digest"
    )
    return resolved.drop("record_id", "refers_to_record")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives in the scratch folder, and list the records read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return archive_round_trip(pages, new_scratch_path(spark, "archives"))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and the ``original`` page it duplicates, if any."""
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    payloads = pages.select("page_id", "url", payload)
    payloads = payloads.withColumn("key", unhex(sha2("payload", 256)))
    page = struct("page_id", "url")
    payload_groups = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "key"
    )
    duplicates = payload_groups.agg(
        F.max(page).alias("original"), count("*").alias("n")
    ).where("n > 1")
    originals = materialize(duplicates.drop("n"), "originals")
    joined = lookup_join(payloads, originals, ["key"], spread_by=["page_id"])
    return joined.select(
        "page_id", "url", "payload", nullif("original", page).alias("original")
    )


def _estimate_task_count(files: DataFrame, num_splits: int) -> int:
    """Estimate tasks from file sizes, as Spark can't infer the workload from tiny split rows."""
    num_full_splits = files.agg(F.sum("length")).first()[0] // SPLIT_BYTES
    return min(
        num_splits,
        max(num_full_splits, 2 * files.sparkSession.sparkContext.defaultParallelism),
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", uri))
    )


def _open(uri: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(uri)
    return fs.open_input_file(path)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _scan_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate records. ``exit`` is the end offset of their in-split chain."""
    for split in _iter_rows(batches):
        with _open(split["path"]) as file:
            candidates = list(
                BufferedRange(file, split["start"], split["end"]).candidates()
            )
        if candidates:
            offsets, successors = np.array(candidates).T
            *_, tail_indices = _iter_jump_tables(offsets, successors)
            columns = {
                "path": pa.repeat(split["path"], len(candidates)),
                "split": pa.repeat(split["start"], len(candidates)),
                "offset": offsets,
                "successor": successors,
                "exit": successors[tail_indices],
            }
            yield pa.record_batch(columns)


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield tables mapping each candidate to the one 1, 2, 4, ... ahead, or to its chain's tail."""
    successor_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    jump_table = np.where(
        offsets[successor_indices] == successors,
        successor_indices,
        np.arange(len(offsets)),
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def _find_reachable_offsets(
    files: DataFrame, candidates: DataFrame, doublings: int
) -> DataFrame:
    """Return the offsets where each file's record chain from byte 0 enters a split or ends."""
    join_keys = ["path", "offset"]
    exit_offsets = candidates.select("path", col("exit").alias("offset"))
    nodes = files.select("path", lit(0).alias("offset")).union(exit_offsets).distinct()
    nodes = nodes.join(candidates, join_keys, "left").selectExpr(
        *join_keys, "exit AS jump", "exit IS NULL AS dead_end", "offset = 0 AS reached"
    )
    nodes = materialize(nodes, "chain")
    for _ in range(doublings):
        reached_targets = nodes.where("reached AND jump IS NOT NULL")
        reached_targets = reached_targets.selectExpr(
            "path", "jump AS offset", "true AS landed"
        )
        next_jumps = nodes.selectExpr("path", "offset AS jump", "jump AS further")
        joined = lookup_join(
            nodes.join(reached_targets, join_keys, "left"),
            next_jumps,
            ["path", "jump"],
            spread_by=["offset"],
        )
        updated_nodes = joined.selectExpr(
            *join_keys,
            "further AS jump",
            "dead_end",
            "reached OR landed IS NOT NULL AS reached",
        )
        nodes = materialize(updated_nodes, "chain")
    return nodes.where("reached")


def _read_split(split: dict, strict: bool) -> Iterator[pa.RecordBatch]:
    """Parse the candidate records in a split that are reachable from its ``entry`` offset."""
    offsets = np.array(split["offset"])
    successors = np.array(split["successor"])
    is_reachable = offsets == split["entry"]
    for jump_table in _iter_jump_tables(offsets, successors):
        is_reachable[jump_table[is_reachable]] = True
    offsets, lengths = (
        offsets[is_reachable].tolist(),
        (successors - offsets)[is_reachable].tolist(),
    )

    path = split["path"]
    records = []
    buffered_bytes = 0
    with _open(path) as file:
        reader = BufferedRange(file, offsets[0], offsets[-1])
        for offset, length in zip(offsets, lengths):
            try:
                record = parse_record(reader.read(offset, length))
            except (KeyError, ValueError) as error:
                if strict:
                    raise CorruptArchiveError(
                        f"the record at byte {offset} of {path}"
                    ) from error
                continue
            records.append({"path": path, "offset": offset, "length": length, **record})
            buffered_bytes += length + len(record["payload"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n:n + 4])::INT + 1]
        FOR n IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
