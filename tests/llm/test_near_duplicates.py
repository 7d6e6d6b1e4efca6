import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tests.llm import made_up
from tests.support import collect_sorted_values
from theftmart.llm import near_duplicates
from theftmart.llm.arrays import mix64
from theftmart.llm.bag_minhash import compute_signatures


def cluster_by_brute_force(texts: list[str]) -> list[int]:
    tokenized = [text.lower().split() for text in texts]
    bags = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = (bags[a] & bags[b]).total()
        if 5 * intersection_size >= 4 * (
            bags[a].total() + bags[b].total() - intersection_size
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def make_bag(weights: list[int]) -> np.ndarray:
    return np.sort(
        mix64(np.arange(1, len(weights) + 1, dtype=np.uint64)).repeat(weights)
    )


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [1]),
        ([3], [7]),
        ([1, 0], [0, 1]),
        ([900, 5, 0], [600, 6, 90]),
        ([1] * 300, [1, 2] * 150),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    expected = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    a, b = compute_signatures([make_bag(first), make_bag(second)], 4_096)
    assert (a == b).mean() == pytest.approx(expected, abs=0.025)
    assert np.array_equal(compute_signatures([make_bag(first)], 4_096)[0], a)


def test_sample_document_clusters_match_sql(spark, medium_dir):
    clusters = near_duplicates.document_classes(spark, medium_dir)
    assert_matches_sql(clusters, medium_dir, near_duplicates.DOCUMENT_CLASSES_SQL)
    assert not clusters.filter("class_size > 1").isEmpty()


def test_clusters_variants_chains_and_boilerplate_without_broadcasts(
    spark, no_broadcasts
):
    def make_unique_words(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i}" for i in range(count)]

    rng = random.Random(1)
    original = make_unique_words("o", 100)
    boilerplate = make_unique_words("n", 60)
    texts = [original] * 40
    for i in range(40):
        edit_positions = rng.sample(range(100), rng.choice([1, 1, 2, 3]))
        texts.append(
            [f"e{i}" if pos in edit_positions else w for pos, w in enumerate(original)]
        )
    texts += [
        boilerplate + make_unique_words(f"u{i}x", rng.randint(4, 30)) for i in range(40)
    ]
    texts += [make_unique_words("c", 150)[i : i + 100] for i in range(0, 50, 8)]
    # Three pairs: exactly at the threshold, just below it, and differing only in shingle counts.
    texts += [
        make_unique_words("t", 44),
        make_unique_words("t", 54),
        make_unique_words("s", 43),
        make_unique_words("s", 54),
    ]
    texts += [make_unique_words("r", 5) * 3, make_unique_words("r", 5) * 9]
    texts = [" ".join(words) for words in texts]

    clusters = near_duplicates.cluster_near_duplicates(
        made_up.documents(spark, [*enumerate(texts)])
    )
    expected = cluster_by_brute_force(texts)
    assert sorted(clusters.collect()) == [
        (i, c, expected.count(c)) for i, c in enumerate(expected)
    ]
    assert len(set(expected[-6:])) == 5


def test_finds_edges_between_non_leaders_across_probe_batches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PROBES_AT_ONCE", 2)
    texts = [
        "ba de fi go hu " * repeats for repeats in (20, 24, 29, 35, 42, 51, 62, 90)
    ]
    clusters = near_duplicates.cluster_near_duplicates(
        made_up.documents(spark, [*enumerate(texts)])
    )
    assert collect_sorted_values(clusters, "doc_id", "class_id") == [
        *enumerate([0] * 7 + [7])
    ]


def test_deduplicating_edge_cases_keeps_one_unchanged_row_per_cluster(spark):
    docs = made_up.make_edge_case_documents(spark)
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    expected = {(*row, "own") for row in made_up.EDGE_CASE_ROWS if row[0] not in (1, 2)}
    assert deduplicated.columns == docs.columns
    assert collect_sorted_values(deduplicated, "doc_id", "text", "digest") == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        near_duplicates.cluster_near_duplicates(made_up.documents(spark, [])).collect()
        == []
    )
