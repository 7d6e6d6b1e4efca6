"""NumPy helpers for hashing and for flattened ragged arrays."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine integer arrays or scalars element-wise into one hash per position."""
    hashes = first.astype(np.uint64, copy=False)
    for other in others:
        hashes = mix64(hashes * GOLDEN_GAMMA + np.asarray(other).astype(np.uint64))
    return hashes


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values. Shorter or empty input gives one hash."""
    num_windows = max(len(values) - window_size + 1, 1)
    hashes = np.ones(num_windows, np.uint64)
    for offset in range(min(window_size, len(values))):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


def counts_to_offsets(counts) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    values = np.repeat(starts - offsets[:-1], counts)
    values += np.arange(len(values))
    return values


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def count_prior_occurrences(sorted_values: np.ndarray) -> np.ndarray:
    """Count the equal values that precede each element of a sorted array."""
    starts, lengths = runs_of(sorted_values)
    return np.arange(len(sorted_values)) - starts.repeat(lengths)


def iter_batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = max(max_end, start + 1)
        yield slice(start, end)
        start = end


class SortedHashIndex:
    """Sorted distinct hashes, with a lookup table from each bit prefix to its first key."""

    def __init__(self, hashes: np.ndarray):
        self.keys = np.unique(hashes)
        self._directory = None

    def __len__(self) -> int:
        return len(self.keys)

    def __getstate__(self) -> dict:
        return {"keys": self.keys, "_directory": None}

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash in ``keys``, or ``len(self)`` if it is not found."""
        if self._directory is None:
            self._index()
        positions = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.intp
        )
        probed_keys = self._ended.take(positions)
        pending = np.flatnonzero(probed_keys < hashes)
        while len(pending):
            positions[pending] += 1
            probed_keys[pending] = self._ended[positions[pending]]
            pending = pending[probed_keys[pending] < hashes[pending]]
        return np.where(probed_keys == hashes, positions, len(self))

    def _index(self) -> None:
        prefix_bits = len(self).bit_length() + 3
        self._shift = 64 - prefix_bits
        self._ended = np.append(self.keys, ~np.uint64(0))
        self._directory = np.full(1 << prefix_bits, len(self), np.int32)
        prefixes, first_positions = np.unique(
            self.keys >> self._shift, return_index=True
        )
        self._directory[prefixes] = first_positions
