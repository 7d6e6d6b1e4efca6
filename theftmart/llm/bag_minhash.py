"""BagMinHash signatures and exact weighted Jaccard similarity for bags of word shingles.

Each unit of a shingle's weight is a Poisson process whose points are assigned to random signature
slots, and each slot keeps its minimum arrival time. Two bags match in a slot exactly when the unit
that generated that point is in both, which has probability sum(min weights) / sum(max weights).
The units of a weight form a tree of merged processes, so the cost is logarithmic in the weight. A
process stops once it can no longer lower any slot's minimum (Ertl, "BagMinHash", 2018).
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from theftmart.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix64,
    count_prior_occurrences,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    runs_of,
    hash_windows,
)
from theftmart.llm.texts import (
    TextBlock,
    chunks,
    to_list_array,
    map_texts,
    to_struct_array,
)

_MAX_ARRIVAL_TIME = np.iinfo(np.int64).max
# Arrival times use integer ticks so that rounding does not depend on how points are batched.
_TICKS = 2.0**44
_POINTS_PER_BATCH = 4096


def build_shingle_bags(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's ``width``-word shingles, including duplicates.

    Words are split on whitespace and compared case-insensitively. A text with fewer than ``width``
    words, including an empty text, produces a single shingle.
    """
    block = TextBlock(texts)
    words = block.words()
    word_hashes = block.caseless_hasher()(words.starts, words.ends)
    shingle_hashes = hash_windows(word_hashes, width)
    return [
        (
            np.sort(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else hash_windows(word_hashes[start:end], width)
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def compute_signatures(bags: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Return each bag's BagMinHash signature: the minimum arrival time in each slot."""
    distinct_counts, shingles, weights = _count_shingles(bags)

    # Units 1, 2, 3-4, 5-8 and so on form subtrees, each a single process with their combined rate.
    subtree_counts = np.frexp(weights - 1)[1] + 1
    depths = concat_ranges(0, subtree_counts)
    unit_offsets = (1 << depths) >> 1
    rates, unit_limits = (
        np.maximum(unit_offsets, 1),
        weights.repeat(subtree_counts) - unit_offsets,
    )
    seeds = combine_hashes(shingles.repeat(subtree_counts), depths)
    bag_ids = counts_to_parent_indices(distinct_counts).repeat(subtree_counts)

    signatures = np.full((len(bags), num_slots), _MAX_ARRIVAL_TIME)
    last_times = np.zeros(len(seeds), np.int64)
    num_sampled = 0
    while len(seeds):
        batch_size = min(_POINTS_PER_BATCH // len(seeds), num_sampled) + 1
        bits = mix64(
            np.arange(num_sampled, num_sampled + batch_size, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
            + seeds
        )
        uniform = ((bits >> 24).view(np.int64) + 0.5) * 2.0**-40
        times = (np.log(uniform) * (-_TICKS / rates)).astype(np.int64)
        times[0] += last_times
        if batch_size > 1:
            times = times.cumsum(0)
        slot_ids = (bits & 0xFFFFFF).view(np.int64) * num_slots >> 24
        # Assign each point to a uniformly random unit in its subtree; reject units past the weight.
        accepted = mix64(bits).view(np.int64) & (rates - 1) < unit_limits
        np.minimum.at(
            signatures.ravel(),
            (bag_ids * num_slots + slot_ids)[accepted],
            times[accepted],
        )

        active = np.flatnonzero(times[-1] < signatures.max(1)[bag_ids])
        seeds, bag_ids, rates, unit_limits, last_times = (
            arr[active] for arr in (seeds, bag_ids, rates, unit_limits, times[-1])
        )
        num_sampled += batch_size
    return signatures


def sketch(
    text: Column | str, width: int, num_bands: int, slots_per_band: int
) -> Column:
    """Return a struct of the bag's total ``weight`` and its signature's hashed LSH ``bands``."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts.to_pylist(), width)
        signatures = compute_signatures(bags, num_bands * slots_per_band).reshape(
            len(bags), num_bands, slots_per_band
        )
        band_hashes = combine_hashes(
            *np.moveaxis(signatures, 2, 0), np.arange(num_bands)
        ).view(np.int64)
        return to_struct_array(
            weight=np.array([len(bag) for bag in bags], np.int64),
            bands=to_list_array(
                np.arange(len(bags) + 1) * num_bands, band_hashes.ravel()
            ),
        )

    return map_texts(compute_sketches, text, "weight BIGINT, bands ARRAY<BIGINT>")


def weighted_shingles(text: Column | str, width: int) -> Column:
    """Return an array of each distinct ``shingle`` and the number of ``times`` it occurs."""

    def compute_shingle_weights(texts: pa.Array) -> pa.Array:
        distinct_counts, shingles, weights = _count_shingles(
            build_shingle_bags(texts.to_pylist(), width)
        )
        return to_list_array(
            counts_to_offsets(distinct_counts),
            to_struct_array(shingle=shingles.view(np.int64), times=weights),
        )

    return map_texts(
        compute_shingle_weights, text, "ARRAY<STRUCT<shingle: BIGINT, times: BIGINT>>"
    )


def weighted_jaccard(left: Column | str, right: Column | str, width: int) -> Column:
    """Return the exact weighted Jaccard similarity of two texts' bags. Neither text may be null."""

    def compute_similarities(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        similarities = []
        for batch_slice in chunks(left_texts):
            pairs = list(
                zip(
                    left_texts[batch_slice].to_pylist(),
                    right_texts[batch_slice].to_pylist(),
                )
            )
            distinct_texts = list({text for pair in pairs for text in pair})
            shingle_sets = dict(
                zip(
                    distinct_texts,
                    map(_expand_bag_to_set, build_shingle_bags(distinct_texts, width)),
                )
            )
            for a, b in pairs:
                merged = np.sort(
                    np.concatenate([shingle_sets[a], shingle_sets[b]]), kind="stable"
                )
                intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
                similarities.append(
                    intersection_size / (len(merged) - intersection_size)
                )
        return pa.array(similarities, pa.float64())

    return arrow_udf(compute_similarities, "DOUBLE")(left, right)


def _count_shingles(
    bags: Sequence[np.ndarray],
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return each bag's distinct shingle count, plus the concatenated shingles and weights."""
    run_starts, weights = zip(*map(runs_of, bags))
    shingles = [bag[starts] for bag, starts in zip(bags, run_starts)]
    return (
        [len(starts) for starts in run_starts],
        np.concatenate(shingles),
        np.concatenate(weights),
    )


def _expand_bag_to_set(bag: np.ndarray) -> np.ndarray:
    """Convert a bag to a set with one element per shingle occurrence."""
    return bag.view(np.int64) + count_prior_occurrences(bag)
