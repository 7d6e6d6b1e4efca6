"""SentencePiece encoding (using batched Viterbi) and decoding.

Texts are split at boundaries that no piece can span, and each distinct word is encoded once.
Substring hashes are looked up in a sorted index of the vocabulary. All words are then processed in
lockstep, one character at a time, with a vectorised argmax storing a backpointer at each position.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks, so their sum
is meaningless. Instead, the BPE encoding is the unique path in which each adjacent pair re-encodes
to the same two pieces (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Using
that constraint as the Viterbi transition score makes both model types match SentencePiece's ids.
"""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor

from theftmart.llm.arrays import (
    GOLDEN_GAMMA,
    SortedHashIndex,
    iter_batch_slices,
    combine_hashes,
    counts_to_offsets,
    concat_ranges,
)
from theftmart.llm.corpus import read_corpus_table, spread
from theftmart.llm.subwords import encode_by_word, get_tokenizer_path
from theftmart.llm.texts import (
    CHUNK_BYTES,
    SpanHasher,
    get_string_buffers,
    to_code_points,
    to_list_array,
    to_string_array,
    sanitize_text,
)

VOCABULARY_FILE = "piece_bpe_32k.model"

_SPACE_SYMBOL = "▁"
# SentencePiece scores an unknown character this much below the rarest piece.
_UNKNOWN_PENALTY = 10
_CACHE_BITS = 20


class PieceModel:
    """A SentencePiece model with identity normalization and no pieces that cross word boundaries.

    As in SentencePiece, "▁" in the input is treated as a space. Out-of-vocabulary characters
    fall back to their UTF-8 bytes, so all other text round-trips unchanged.
    """

    def __init__(self, path: Path | str | None = None):
        sp = SentencePieceProcessor(
            model_file=str(path or get_tokenizer_path(VOCABULARY_FILE))
        )
        self.size = sp.get_piece_size()
        ids = list(range(self.size))
        vocabulary = [
            piece.replace(_SPACE_SYMBOL, " ") for piece in sp.id_to_piece(ids)
        ]
        special_checks = [sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused]
        normal_ids = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        )
        pieces = [vocabulary[piece_id] for piece_id in normal_ids]
        self._byte_ids = np.array(
            sp.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        is_lossless = (
            sp.normalize("ﬁ  a ") == "▁ﬁ▁▁a▁" and len(set(self._byte_ids)) == 256
        )
        if not is_lossless or any(
            " " in piece.lstrip(" ") or "\n" in piece for piece in pieces
        ):
            raise ValueError(
                "the model must keep the text, fall back on bytes and split at spaces"
            )

        # Two internal sentinel ids used during encoding: unknown character and no matching piece.
        self._unknown, self._none = self.size, self.size + 1
        self._lengths = np.array([*map(len, vocabulary), 1, 0])
        scores = np.array(sp.get_score(ids), np.float64)
        is_bpe = np.all(scores == scores.round())
        self._merges = (
            _MergeTable(dict(zip(pieces, normal_ids.tolist())), -scores)
            if is_bpe
            else None
        )
        edge_scores = np.zeros(self.size) if is_bpe else scores
        self._gains = np.append(
            edge_scores, [edge_scores.min() - _UNKNOWN_PENALTY, -np.inf]
        )
        self._index(pieces, normal_ids)

        id_to_bytes = dict(zip(normal_ids.tolist(), map(str.encode, pieces)))
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        id_to_bytes[sp.unk_id()] = id_to_bytes[self._unknown] = " ⁇ ".encode()
        self._surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self.size + 1)]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text produces an empty array."""

        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([ids for _, ids in self.encode_texts(texts)])

        return arrow_udf(encode, "ARRAY<INT>")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array produces an empty string.

        Control ids are skipped. Unknown, null and out-of-range ids decode to " ⁇ ", and
        invalid UTF-8 is replaced with U+FFFD.
        """

        def decode(id_lists: pa.Array) -> pa.Array:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            slices = iter_batch_slices(sizes, CHUNK_BYTES)
            return pa.concat_arrays(
                [self.decode_lists(id_lists[rows]) for rows in slices]
            )

        return arrow_udf(decode, "STRING")(ids)

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield (row slice, token ids) chunks. Non-empty texts are encoded with a leading space."""
        texts = texts.cast(pa.string())
        prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
        return encode_by_word(
            pc.binary_join_element_wise(prefixes, texts, ""), self.encode_words
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return token ids per word. Words must be non-empty and include their leading space."""
        offsets = counts_to_offsets(pc.utf8_length(words).to_numpy())
        code_points = to_code_points(
            get_string_buffers(words)[1].tobytes().decode().replace(_SPACE_SYMBOL, " ")
        )
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._joints.find(
            combine_hashes(code_points[:-1], code_points[1:])
        ) == len(self._joints)
        is_boundary[offsets] = True
        ends, ids = self._best_paths(
            self._lattice(code_points, is_boundary), np.flatnonzero(is_boundary)
        )

        is_unknown = ids == self._unknown
        unknown_chars = code_points[ends[is_unknown] - 1]
        counts = np.ones(len(ids), np.intp)
        counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = ids.repeat(counts)
        fallback_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._unknown] = self._byte_ids[fallback_bytes]
        return to_list_array(
            counts_to_offsets(counts)[np.searchsorted(ends, offsets, "right")], ids
        )

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where((ids >= 0) & (ids < self.size), ids, self._unknown)
        offsets, data = get_string_buffers(self._surfaces.take(valid_ids))
        row_offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        raw_texts = to_string_array(offsets[row_offsets], data, pa.binary()).to_pylist()
        texts = [raw.decode(errors="replace").removeprefix(" ") for raw in raw_texts]
        return pa.array(texts, pa.string())

    def _index(self, pieces: list[str], ids: np.ndarray) -> None:
        """Build hash indexes of all prefixes and character bigrams of the pieces."""
        code_points = to_code_points("".join(pieces))
        lengths = self._lengths[ids]
        offsets = counts_to_offsets(lengths)
        hashes = SpanHasher(code_points)(
            offsets[:-1].repeat(lengths), np.arange(len(code_points)) + 1
        )
        self._keys = SortedHashIndex(hashes)
        self._id_of_key = np.full(len(self._keys), self._none)
        self._id_of_key[self._keys.find(hashes[offsets[1:] - 1])] = ids
        bigram_starts = concat_ranges(offsets[:-1], lengths - 1)
        self._joints = SortedHashIndex(
            combine_hashes(code_points[bigram_starts], code_points[bigram_starts + 1])
        )

    def _lattice(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Build the lattice of piece ids, indexed by end position and piece length minus one."""
        hasher = SpanHasher(code_points)
        starts = np.arange(len(code_points))
        by_length = []
        while len(starts):
            length = len(by_length) + 1
            keys = self._keys.find(hasher(starts, starts + length))
            matches = np.flatnonzero(keys < len(self._keys))
            default_id = self._none if by_length else self._unknown
            by_length.append(
                np.full(
                    len(code_points) + 1, default_id, np.min_scalar_type(self._none)
                )
            )
            starts = starts[matches]
            by_length[-1][starts + length] = self._id_of_key[keys[matches]]
            starts = starts[~is_boundary[starts + length]]
        return np.stack(by_length, axis=1)

    def _best_paths(
        self, lattice: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi between boundaries; return the selected pieces' ends and ids, in order."""
        lengths = np.diff(boundaries)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = boundaries[longest_first]
        # Each word has its own initial state, so a state index is the position plus the word index.
        initial_states = starts + longest_first
        best_scores = np.zeros(len(lattice) + len(lengths))
        backpointers = np.full(len(best_scores), self._unknown, np.int32)
        active_counts = np.bincount(lengths)[::-1].cumsum()[::-1].tolist()
        piece_lengths = np.arange(1, lattice.shape[1] + 1)
        for step, count in enumerate(active_counts[1:], 1):
            pieces = lattice[starts[:count] + step, :step].astype(np.intp)
            states = initial_states[:count] + step
            prev_states = states[:, None] - piece_lengths[:step]
            scores = best_scores[prev_states] + self._gains[pieces]
            if self._merges:
                edges = np.flatnonzero(pieces != self._none)
                compatible = self._merges.stay_apart(
                    backpointers[prev_states.ravel()[edges]], pieces.ravel()[edges]
                )
                scores.ravel()[edges[~compatible]] = -np.inf
            best = np.arange(count), scores.argmax(1)
            best_scores[states], backpointers[states] = scores[best], pieces[best]

        path_ids = np.full(len(lattice), self._none, np.int32)
        word_indices = np.arange(len(lengths))
        ends = boundaries[1:]
        while len(word_indices):
            path_ids[ends] = backpointers[ends + word_indices]
            ends = ends - self._lengths[path_ids[ends]]
            active = ends > boundaries[word_indices]
            word_indices = word_indices[active]
            ends = ends[active]
        ends = np.flatnonzero(path_ids != self._none)
        return ends, path_ids[ends]


class _MergeTable:
    """BPE merge rules: the pair that forms each piece and the rank of that merge."""

    def __init__(self, ids: dict[str, int], ranks: np.ndarray):
        self._ranks = np.full(len(ranks) + 1, -np.inf)
        self._halves = np.zeros((2, len(ranks) + 1), np.int32)
        piece_ranks = {piece: float(ranks[piece_id]) for piece, piece_id in ids.items()}
        for piece, piece_id in ids.items():
            parts = self._last_parts(piece, piece_ranks)
            if len(parts) == 2 and all(part in ids for part in parts):
                self._ranks[piece_id] = ranks[piece_id]
                self._halves[:, piece_id] = [ids[part] for part in parts]
            elif len(parts) > 1:
                self._ranks[piece_id] = np.inf
        merged_ids = np.flatnonzero(np.isfinite(self._ranks))
        pair_hashes = combine_hashes(*self._halves[:, merged_ids])
        self._pairs = SortedHashIndex(pair_hashes)
        self._rank_of_pair = np.full(len(pair_hashes) + 1, np.inf)
        self._rank_of_pair[self._pairs.find(pair_hashes)] = self._ranks[merged_ids]
        self._memo = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_memo": None}

    @staticmethod
    def _last_parts(piece: str, piece_ranks: dict[str, float]) -> list[str]:
        """Run BPE on a piece until at most two parts remain or no merge applies."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [piece_ranks.get(a + b, np.inf) for a, b in pairwise(parts)]
            best = ranks.index(min(ranks))
            if ranks[best] == np.inf:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE re-encodes each pair as the same two pieces. Results are cached."""
        if self._memo is None:
            self._memo = np.full(1 << _CACHE_BITS, -1)
        keys = right * len(self._ranks) + left
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - _CACHE_BITS)).view(
            np.int64
        )
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        if len(misses):
            entries[misses] = keys[misses] << 1 | self._never_merge(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _never_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Undo merges next to the boundary in reverse, checking that no earlier merge crosses it.

        Ties in rank go to the leftmost merge.
        """
        compatible = self._ranks[right] < np.inf
        rows = np.arange(len(left))
        rank_limit = np.full(len(left), np.inf)
        while len(rows):
            cross_rank = self._rank_of_pair[
                self._pairs.find(combine_hashes(left, right))
            ]
            compatible[rows[cross_rank < rank_limit]] = False
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            undo_left = left_rank > right_rank
            active = compatible[rows] & (np.maximum(left_rank, right_rank) > -np.inf)
            rank_limit = np.where(undo_left, left_rank, right_rank + 0.5)[active]
            left = np.where(undo_left, self._halves[1, left], left)[active]
            right = np.where(undo_left, right, self._halves[0, right])[active]
            rows = rows[active]
        return compatible


def check_round_trips(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, and whether its text round-trips (``restored``).

    Null text is treated as empty. No rows are filtered out, and other columns are ignored.
    """

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids in model.encode_texts(batch["text"]):
                restored = pc.equal(model.decode_lists(ids), batch["text"][rows])
                columns = {
                    "doc_id": batch["doc_id"][rows],
                    "ids": ids,
                    "restored": restored,
                }
                yield pa.record_batch(columns)

    texts_df = spread(docs_df).select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(
        round_trip_batches, "doc_id BIGINT, ids ARRAY<INT>, restored BOOLEAN"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and check that it round-trips."""
    encoded_df = check_round_trips(
        read_corpus_table(spark, data_dir, "documents"), PieceModel()
    )
    return encoded_df.withColumn("n_pieces", size("ids").cast("long"))
