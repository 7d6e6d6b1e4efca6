"""Count and tokenise each distinct word in a corpus once, then join the results back to the texts.

Texts are split only once. Each chunk of texts is dictionary-encoded as a list of distinct words
and indices into that list. Spark groups the words of all chunks by hash, so a word is shuffled
once per chunk regardless of its frequency, and then regroups the lookup results by chunk. A
chunk's lookup request to one hash group is packed into a single row, as is the response.

A bounded number of the most frequent words are sent to every task and omitted from the responses.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from theftmart.llm.arrays import iter_batch_slices, counts_to_offsets, runs_of
from theftmart.llm.subwords import (
    Encode,
    WordSplitter,
    encode_words,
    dictionary_encode_words,
)
from theftmart.llm.texts import (
    CHUNK_BYTES,
    SpanHasher,
    get_string_buffers,
    to_list_array,
    to_string_array,
)
from theftmart.sources.scratch import materialized

TOKEN_ID_DTYPE = np.dtype("<u2")

_GROUPS_PER_TASK = 2
# Longer words are never treated as common, which bounds the bytes sent to every task.
_MAX_COMMON_WORD_LENGTH = 32
# A row holds either a batch of ``texts``, or one group's ``words`` with their counts in the chunk.
_SPLIT_SCHEMA = pa.schema(
    dict.fromkeys(["chunk", "part", "group"], pa.int32())
    | dict.fromkeys(["texts", "words", "uses"], pa.binary())
)
# Each group's first row has a null ``task`` and holds the group's common words and totals.
_WORD_LOOKUP_SCHEMA = pa.schema(
    dict.fromkeys(["task", "chunk", "group"], pa.int32())
    | dict.fromkeys(["common_places", "counts", "lengths", "ids"], pa.binary())
    | dict.fromkeys(["total", "distinct"], pa.int64())
)

ChunkMapper = Callable[
    [Iterator[pa.RecordBatch], pa.ListArray, np.ndarray], Iterator[pa.RecordBatch]
]


@dataclass(frozen=True)
class Lexicon:
    """Split texts and word lookups, with ``total`` and ``distinct`` word counts of counted rows."""

    total: int
    distinct: int
    chunks: DataFrame
    common: pa.Table

    def map_chunks(self, mapper: ChunkMapper, schema: str) -> DataFrame:
        """Apply ``mapper`` to each chunk in its original partition and return the resulting rows.

        ``mapper`` receives the chunk's record batches, whose ``words`` are dictionary indices,
        followed by the token ids and corpus count for each index.
        """
        common_lookup = self.common

        def map_chunk(chunk: pa.Table) -> pa.Table:
            chunk_lookup = chunk.filter(chunk["group"].is_valid()).sort_by("group")
            parts = chunk.filter(chunk["part"].is_valid()).sort_by("part")["texts"]
            batches = (
                pa.ipc.open_stream(part.as_buffer()).read_next_batch() for part in parts
            )
            return pa.Table.from_batches(
                list(mapper(batches, *_entries(chunk_lookup, common_lookup)))
            )

        return self.chunks.groupBy("task", "chunk").applyInArrow(map_chunk, schema)


@contextmanager
def lexicon_of(
    texts: DataFrame, split: WordSplitter, encode: Encode, common_words: int
) -> Iterator[Lexicon]:
    """Yield a lexicon of the ``text`` column, valid only inside the ``with`` block.

    Other columns are preserved. Only rows where ``counted`` is true contribute to word counts.
    ``split`` must return words without spaces; ``encode`` receives each word with a leading space.
    """
    num_tasks = max(texts.rdd.getNumPartitions(), 1)
    num_groups = _GROUPS_PER_TASK * num_tasks

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (batch, *encoded)
            for batch in batches
            for encoded in dictionary_encode_words(batch["text"], split)
        )
        for chunk_id, (batch, words, index_batches) in enumerate(chunks):
            yield from _split_chunk(
                chunk_id, batch.drop_columns("text"), words, index_batches, num_groups
            )

    def build_group_lookup(requests: pa.Table) -> pa.Table:
        return _build_word_lookup(
            requests,
            encode,
            (common_words + requests["group"][0].as_py()) // num_groups,
        )

    split_df = texts.mapInArrow(split_partition, from_arrow_schema(_SPLIT_SCHEMA))
    with materialized(
        split_df.withColumn("task", spark_partition_id()), "split-texts"
    ) as staged_df:
        requests_df = (
            staged_df.dropna(subset="group")
            .drop("part", "texts")
            .repartitionById(num_groups, "group")
        )
        responses_df = requests_df.groupBy("group").applyInArrow(
            build_group_lookup, from_arrow_schema(_WORD_LOOKUP_SCHEMA)
        )
        with materialized(responses_df, "spelt-words") as lookup_df:
            common_lookup = (
                lookup_df.where("task IS NULL")
                .toArrow()
                .sort_by("group")
                .combine_chunks()
            )
            text_parts_df = staged_df.dropna(subset="part").select(
                "task", "chunk", "part", "texts"
            )
            chunk_lookup_df = lookup_df.dropna(subset="task").drop("total", "distinct")
            chunks_df = text_parts_df.unionByName(
                chunk_lookup_df, allowMissingColumns=True
            )
            total, distinct = (
                sum(common_lookup[name].to_pylist()) for name in ("total", "distinct")
            )
            yield Lexicon(
                total,
                distinct,
                chunks_df.repartitionById(num_tasks, "task"),
                common_lookup,
            )


def _split_chunk(
    chunk_id: int,
    batch: pa.RecordBatch,
    words: pa.Array,
    index_batches: list[tuple[slice, pa.ListArray]],
    num_groups: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's texts and word lookup requests, with words reindexed in hash group order."""
    group_ids = (_hash_words(words) % num_groups).astype(np.min_scalar_type(num_groups))
    order = np.argsort(group_ids, kind="stable")
    new_indices = np.empty(len(words), np.int32)
    word_counts = np.zeros(len(words), np.int64)
    new_indices[order] = np.arange(len(words))
    parts = []
    for row_slice, old_indices in index_batches:
        word_indices = new_indices.take(old_indices.values.to_numpy())
        offsets = old_indices.offsets.to_numpy()
        is_counted = batch["counted"][row_slice].to_numpy(zero_copy_only=False)
        np.add.at(word_counts, word_indices[is_counted.repeat(np.diff(offsets))], 1)
        parts.append(
            _compress_rows(
                batch[row_slice].append_column(
                    "words", to_list_array(offsets, word_indices)
                )
            )
        )
    yield _make_split_batch(
        chunk_id, len(parts), part=np.arange(len(parts)), texts=parts
    )

    group_starts, group_sizes = runs_of(group_ids[order])
    offsets, data = get_string_buffers(
        pc.binary_join_element_wise("", words.take(order), " ")
    )
    group_offsets = counts_to_offsets(group_sizes)
    request_columns = {
        "words": _pack_binary(offsets[group_offsets], data),
        "uses": _pack_binary(group_offsets, word_counts.astype("<i4")),
    }
    yield _make_split_batch(
        chunk_id,
        len(group_starts),
        group=group_ids[order[group_starts]],
        **request_columns
    )


def _build_word_lookup(
    requests: pa.Table, encode: Encode, max_common_words: int
) -> pa.Table:
    """Count and tokenise one group's words, returning a common-word row and one row per chunk."""
    data = _unpack_binary(requests["words"], "u1")[1]
    words = to_string_array(
        np.append(np.flatnonzero(data == ord(" ")), len(data)), data
    )
    dict_encoded = words.dictionary_encode()
    words = dict_encoded.dictionary
    word_indices = dict_encoded.indices.to_numpy()
    request_offsets, partial_counts = _unpack_binary(requests["uses"], "<i4")
    word_counts = np.bincount(word_indices, partial_counts).astype(np.int64)

    short_indices = np.flatnonzero(
        pc.binary_length(words).to_numpy() <= 1 + _MAX_COMMON_WORD_LENGTH
    )
    common_indices = short_indices[
        np.argsort(-word_counts[short_indices], kind="stable")[:max_common_words]
    ]
    common_position_by_word = np.full(len(words), -1, "<i4")
    common_position_by_word[common_indices] = np.arange(len(common_indices))
    common_positions = common_position_by_word[word_indices]
    output_indices = np.concatenate(
        [common_indices, word_indices[common_positions < 0]]
    )
    output_offsets = np.append(
        0,
        len(common_indices) + counts_to_offsets(common_positions < 0)[request_offsets],
    )
    token_ids = encode_words(words, encode).take(output_indices)
    token_offsets = token_ids.offsets.to_numpy()
    nulls = [None] * len(requests)
    columns = {
        **{name: [None, *requests[name].to_pylist()] for name in ("task", "chunk")},
        "group": pa.repeat(requests["group"][0], len(requests) + 1),
        "common_places": _pack_binary(np.append(0, request_offsets), common_positions),
        "counts": _pack_binary(
            output_offsets, word_counts[output_indices].astype("<i8")
        ),
        "lengths": _pack_binary(output_offsets, np.diff(token_offsets).astype("<i4")),
        "ids": _pack_binary(
            token_offsets[output_offsets],
            token_ids.values.to_numpy().astype(TOKEN_ID_DTYPE),
        ),
        "total": [word_counts.sum(), *nulls],
        "distinct": [np.count_nonzero(word_counts), *nulls],
    }
    return pa.table(columns, schema=_WORD_LOOKUP_SCHEMA)


def _entries(
    chunk_lookup: pa.Table, common_lookup: pa.Table
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the token ids and count of each word in a chunk, given lookups sorted by group."""
    group_offsets, common_positions = _unpack_binary(
        chunk_lookup["common_places"], "<i4"
    )
    common_offsets = _unpack_binary(common_lookup["lengths"], "<i4")[0]
    group_indices = np.searchsorted(
        common_lookup["group"].to_numpy(), chunk_lookup["group"].to_numpy()
    )
    entry_indices = (
        common_offsets[group_indices].repeat(np.diff(group_offsets)) + common_positions
    )
    entry_indices[common_positions < 0] = common_offsets[-1] + np.arange(
        np.count_nonzero(common_positions < 0)
    )

    def concat_column(name: str, dtype: np.dtype | str) -> np.ndarray:
        return np.concatenate(
            [
                _unpack_binary(table[name], dtype)[1]
                for table in (common_lookup, chunk_lookup)
            ]
        )

    token_ids = to_list_array(
        counts_to_offsets(concat_column("lengths", "<i4")),
        concat_column("ids", TOKEN_ID_DTYPE),
    )
    return token_ids.take(entry_indices), concat_column("counts", "<i8")[entry_indices]


def _hash_words(words: pa.Array) -> np.ndarray:
    hashes = np.empty(len(words), np.uint64)
    for batch_slice in iter_batch_slices(
        pc.binary_length(words).to_numpy(), CHUNK_BYTES
    ):
        offsets, data = get_string_buffers(words[batch_slice])
        hashes[batch_slice] = SpanHasher(data)(offsets[:-1], offsets[1:])
    return hashes


def _make_split_batch(chunk: int, count: int, **columns) -> pa.RecordBatch:
    null_columns = {field.name: pa.nulls(count, field.type) for field in _SPLIT_SCHEMA}
    return pa.record_batch(
        null_columns | columns | {"chunk": np.full(count, chunk)}, schema=_SPLIT_SCHEMA
    )


def _compress_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _pack_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into one binary value for bulk Spark transfer."""
    return to_string_array(offsets * values.itemsize, values, pa.binary())


def _unpack_binary(
    packed: pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values packed by :func:`_pack_binary`."""
    offsets, data = get_string_buffers(packed.combine_chunks())
    return offsets // np.dtype(dtype).itemsize, data.view(dtype)
