"""Pack tokenised documents into as few training sequences as possible using best-two-fit.

Each sequence is filled with the longest pieces that fit. Its shortest piece is then replaced by two
unpacked pieces if they leave less unused space (Friesen and Langston, "Analysis of a compound bin
packing algorithm", 1991). Pieces of equal length are interchangeable, so the packing plan is built
from the corpus's length histogram, whose size depends only on the capacity. Spark then ranks the
pieces of each length and joins them to the plan to assign their positions.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from theftmart.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from theftmart.llm.corpus import read_corpus_table, spread
from theftmart.llm.subwords import ByteLevelEncoder, encode_by_word, get_tokenizer_path
from theftmart.llm.texts import to_list_array, sanitize_text
from theftmart.operators.ordered import with_preceding_aggregate
from theftmart.operators.sizing import get_max_slices
from theftmart.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
VOCABULARY_FILE = "byte_bpe_50k.json"

_PIECE_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "side_by_side",
    "first_sequence",
    "first_offset",
)


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_path: Path | str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    *,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_token_id`` and split into pieces of up to ``capacity``.

    Only a document's first piece can be partial. Each row has ``doc_id``, the ``piece`` index, the
    ``start`` token offset in the document, ``length``, and ``ids_crc32``, a checksum of the token
    ids as little-endian 32-bit integers. ``keep_ids`` also returns the ``ids``. A null or empty text
    yields one piece with only the EOS token. Rows with a null or duplicate ``doc_id`` are included.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or ByteLevelEncoder(tokenizer_json)
            for row_slice, ids in encode_by_word(batch["text"], encoder):
                pieces = _make_piece_batch(
                    batch["doc_id"][row_slice], ids, capacity, eos_token_id
                )
                yield pieces if keep_ids else pieces.drop_columns("ids")

    texts = spread(docs).select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        tokenise_partition, _PIECE_SCHEMA + (", ids ARRAY<INT>" if keep_ids else "")
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return a packing plan with one (piece lengths, sequence count) pair per packing pattern."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    plan = []
    while remaining_counts.any():
        lengths, free_space = [], capacity
        while len(
            candidate_lengths := np.flatnonzero(remaining_counts[: free_space + 1])
        ):
            longest = int(candidate_lengths[-1])
            num_pieces = min(int(remaining_counts[longest]), free_space // longest)
            lengths += [longest] * num_pieces
            remaining_counts[longest] -= num_pieces
            free_space -= longest * num_pieces
        pair = (
            _find_best_fit_pair(remaining_counts, lengths[-1] + free_space)
            if free_space and len(lengths) > 1
            else []
        )
        if sum(pair) > lengths[-1]:
            remaining_counts[lengths.pop()] += 1
            np.subtract.at(remaining_counts, pair, 1)
            lengths += pair
        extra_repeats = min(
            int(remaining_counts[length]) // count
            for length, count in Counter(lengths).items()
        )
        np.subtract.at(remaining_counts, lengths, extra_repeats)
        plan.append((lengths, 1 + extra_repeats))
    return plan


def pack(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from :func:`tokenise_and_split`.

    Sequences are numbered from 0 and have no gaps. Pieces of the same length are ranked across many
    slices, so a dominant length (such as the full capacity) does not cause task skew.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces, "pieces")
    plan = best_two_fit(dict(pieces.groupBy("length").count().collect()), capacity)
    slots = spark.createDataFrame(_build_slot_table(plan)).withColumnRenamed(
        "length", "slot_length"
    )

    key_columns = ["doc_id", "piece", "ids_crc32"]
    slice_id = pmod(xxhash64(*key_columns), lit(get_max_slices(spark)))
    ranked = with_preceding_aggregate(
        pieces,
        "rank",
        "sum",
        lit(1),
        keys=["length"],
        order=key_columns,
        slices=slice_id,
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    # Safe to broadcast: the plan's size is bounded by the capacity, regardless of the piece count.
    return ranked.join(broadcast(slots), join_condition).selectExpr(
        *pieces.columns,
        "first_sequence + (rank - first_rank) DIV side_by_side AS sequence_id",
        "first_offset + (rank - first_rank) % side_by_side * length AS offset",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: Path | str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    *,
    keep_ids: bool = False,
) -> DataFrame:
    """Run :func:`tokenise_and_split`, then :func:`pack`. Only ``doc_id`` and ``text`` are read."""
    path = tokenizer_path or get_tokenizer_path(VOCABULARY_FILE)
    return pack(
        tokenise_and_split(docs, path, capacity, eos_token_id, keep_ids=keep_ids),
        capacity,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and piece offsets. Requires ``keep_ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return each piece's position."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def _make_piece_batch(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(ids.values.to_numpy(), offsets[1:], eos_token_id).astype(
        "<i4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = counts_to_parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    piece_offsets = counts_to_offsets(ends - starts)
    checksums = [
        zlib.crc32(tokens[start:end])
        for start, end in zip(piece_offsets[:-1], piece_offsets[1:])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids_crc32": np.array(checksums, np.int64),
            "ids": to_list_array(piece_offsets, tokens),
        }
    )


def _find_best_fit_pair(remaining_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two available lengths with the largest sum within ``free_space``, or ``[]``.

    Ties go to the most balanced pair, which saves short pieces for gaps that only they can fill.
    """
    lengths = np.repeat(
        np.arange(free_space), np.minimum(remaining_counts[:free_space], 2)
    )
    complement_indices = np.searchsorted(lengths, free_space - lengths, "right") - 1
    shorter_indices = np.flatnonzero(complement_indices > np.arange(len(lengths)))[::-1]
    if not len(shorter_indices):
        return []
    best_index = shorter_indices[
        np.argmax(
            lengths[shorter_indices] + lengths[complement_indices[shorter_indices]]
        )
    ]
    return [int(lengths[complement_indices[best_index]]), int(lengths[best_index])]


def _build_slot_table(plan: list[tuple[list[int], int]]) -> pa.Table:
    """Build a lookup table of the piece rank range for each length in each packing pattern."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for length, pieces_per_sequence in Counter(lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += pieces_per_sequence * repeats
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    pieces_per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += pieces_per_sequence * length
        sequence_id += repeats
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )
