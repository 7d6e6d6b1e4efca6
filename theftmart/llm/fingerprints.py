"""Order MinHash fingerprints, whose similarity decreases as the edit distance between texts grows.

Each k-mer of a text (k consecutive code points) is paired with its occurrence index so that
duplicates count separately. Each fingerprint slot selects the few smallest k-mers under its own
hash function and hashes them in text order. Two texts match in a slot only if they share those
k-mers in the same order (Marçais et al., "Locality-sensitive hashing for the edit
distance", 2019).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, array_size, split, zip_with

from theftmart.llm.arrays import (
    combine_hashes,
    mix64,
    count_prior_occurrences,
    hash_windows,
)
from theftmart.llm.texts import to_code_points, map_texts

_SEPARATOR = "-"
_RANKS_PER_BATCH = 1 << 16
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def fingerprint(
    text: Column | str, *, k: int = 6, kmers_per_slot: int = 2, slots: int = 64
) -> Column:
    """Return the fingerprint of the whole text as ``slots`` groups of eight hexadecimal digits.

    The result depends only on the text and is case-sensitive. Null text is treated as empty. A text
    shorter than ``k`` code points is a single k-mer, and one with fewer than ``kmers_per_slot``
    k-mers uses all of them. Increasing ``kmers_per_slot`` raises sensitivity to order and edits.
    """
    multipliers = mix64(np.arange(1, slots + 1, dtype=np.uint64)).astype(np.uint32) | 1

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        selected_kmers = np.zeros((len(texts), slots, kmers_per_slot), np.uint32)
        for doc_kmers, doc_text in zip(selected_kmers, texts.to_pylist()):
            kmer_hashes = hash_kmer_occurrences(doc_text, k)
            positions = find_min_hash_positions(
                kmer_hashes, multipliers, min(kmers_per_slot, len(kmer_hashes))
            )
            doc_kmers[:, : positions.shape[1]] = kmer_hashes[positions]
        slot_hashes = combine_hashes(
            *np.moveaxis(selected_kmers, 2, 0), np.arange(slots)
        ).astype(">u4")
        return pa.array(
            [row.tobytes().hex(_SEPARATOR, 4) for row in slot_hashes], pa.string()
        )

    return map_texts(compute_fingerprints, text, "STRING")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots (0 to 1), or null if either fingerprint is null."""
    matches = zip_with(
        split(left, _SEPARATOR), split(right, _SEPARATOR), lambda a, b: a == b
    )
    return array_size(array_remove(matches, False)) / array_size(matches)


def hash_kmer_occurrences(text: str, k: int) -> np.ndarray:
    """Return a 32-bit hash of each (k-mer, occurrence index) pair, in text order."""
    hashes = hash_windows(to_code_points(text).astype(np.uint64), k)
    sort_keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    occurrence_indices = np.empty(len(hashes), np.int64)
    occurrence_indices[(sort_keys & _LOW_32_BITS_MASK).view(np.int64)] = (
        count_prior_occurrences(sort_keys >> 32)
    )
    return mix64(hashes + occurrence_indices.view(np.uint64)).astype(np.uint32)


def find_min_hash_positions(
    kmer_hashes: np.ndarray, multipliers: np.ndarray, kmers_per_slot: int
) -> np.ndarray:
    """Return sorted positions of the ``kmers_per_slot`` smallest hash products per multiplier."""
    positions = np.empty((len(multipliers), kmers_per_slot), np.intp)
    batch_size = max(_RANKS_PER_BATCH // len(kmer_hashes), 1)
    for start in range(0, len(multipliers), batch_size):
        ranks = multipliers[start : start + batch_size, None] * kmer_hashes
        row_indices = np.arange(len(ranks))
        for i in range(kmers_per_slot):
            positions[start : start + batch_size, i] = min_positions = ranks.argmin(1)
            ranks[row_indices, min_positions] = _LOW_32_BITS_MASK
    positions.sort(1)
    return positions
