from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm import made_up
from tests.support import evaluate
from theftmart.llm.fingerprints import (
    fingerprint,
    find_min_hash_positions,
    fingerprint_similarity,
    hash_kmer_occurrences,
)


def compute_similarities(spark, text: str, candidates: list[str]) -> list[float]:
    pair = (fingerprint(lit(text), slots=1_024), fingerprint("value", slots=1_024))
    return evaluate(spark, "STRING", candidates, fingerprint_similarity(*pair))


def test_each_kmer_occurrence_has_a_distinct_hash():
    def list_kmer_occurrences(text: str) -> list[tuple[str, int]]:
        kmers = [text[i : i + 3] for i in range(len(text) - 2)]
        return [(kmer, Counter(kmers[:i])[kmer]) for i, kmer in enumerate(kmers)]

    texts = ["abab🚲ababab", "babab🚲ab"]
    pairs = {
        pair
        for t in texts
        for pair in zip(
            list_kmer_occurrences(t), hash_kmer_occurrences(t, 3), strict=True
        )
    }
    assert (
        len(pairs)
        == len({kmer for kmer, _ in pairs})
        == len({kmer_hash for _, kmer_hash in pairs})
    )


def test_min_hash_positions_are_in_text_order():
    kmer_hashes = hash_kmer_occurrences(made_up.prose(1, 9_000), 6)
    multipliers = np.array([1, 3, 2_654_435_761], np.uint32)
    expected = np.sort(np.argsort(multipliers[:, None] * kmer_hashes)[:, :3])
    assert np.array_equal(
        find_min_hash_positions(kmer_hashes, multipliers, 3), expected
    )


def test_similarity_decreases_with_more_edits(spark):
    words = made_up.words(1, 600)
    edited = [
        " ".join(w if i % stride else "zz" for i, w in enumerate(words))
        for stride in (60, 12, 4)
    ]
    similarities = compute_similarities(
        spark, " ".join(words), [" ".join(words), *edited, "0123456789" * 50]
    )
    assert (
        similarities[0] == 1
        and similarities[-1] == 0
        and np.all(np.diff(similarities) < -0.03)
    )


def test_similarity_is_sensitive_to_kmer_order(spark):
    first = made_up.prose(1, 500)
    second = made_up.prose(2, 500).upper()
    assert compute_similarities(spark, first + second, [second + first]) == [
        pytest.approx(0.5, abs=0.06)
    ]


def test_edge_case_fingerprints_are_distinct_and_independent_of_other_rows(spark):
    texts = made_up.EDGE_CASE_TEXTS
    actual = evaluate(spark, "STRING", texts + texts[::-1], fingerprint("value"))
    assert actual == actual[::-1] and actual[0] == actual[1]
    assert len(set(actual)) == len(texts) - 1 and {
        len(signature.split("-")) for signature in actual
    } == {64}
    assert evaluate(spark, "STRING", [], fingerprint("value")) == []
