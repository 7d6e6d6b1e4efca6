"""All names, addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from tests.llm import made_up
from tests.support import evaluate
from theftmart.llm import pii
from theftmart.llm.pii_patterns import find_pattern_spans
from theftmart.llm.semi_markov import viterbi_decode, compute_expectations


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii(
        made_up.documents(spark, [(i, made_up.prose(i)) for i in range(30)])
    )


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(char) for char in candidate if char.isdigit()]

    def is_valid_card(candidate: str) -> bool:
        luhn_terms = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(candidate)[::-1])
        ]
        return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_segmentations(
    segments: list[tuple], transitions: np.ndarray, previous=None
):
    """Yield every combination of non-overlapping segments with its score."""
    yield [], 0.0
    for segment in segments:
        _, first, label, score = segment
        if previous is None or first > previous[0]:
            score += (
                transitions[previous[2], label]
                if previous and first == previous[0] + 1
                else 0
            )
            for suffix, suffix_score in enumerate_segmentations(
                segments, transitions, segment
            ):
                yield [segment, *suffix], score + suffix_score


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    first, last = np.array(
        [(a, b) for b in range(6) for a in range(max(b - 2, 0), b + 1)]
    ).T
    scores = rng.normal(0, 2, (len(first), 2))
    transitions = rng.normal(0, 2, (2, 2))
    segments = [
        (last[i], first[i], label, score)
        for (i, label), score in np.ndenumerate(scores)
    ]
    scored_paths = list(enumerate_segmentations(segments, transitions))
    assert (
        viterbi_decode(segments, transitions)
        == max(scored_paths, key=lambda item: item[1])[0]
    )

    normaliser = sum(np.exp(score) for _, score in scored_paths)
    marginals = [
        sum(np.exp(s) for path, s in scored_paths if segment in path) / normaliser
        for segment in segments
    ]
    assert np.allclose(
        compute_expectations(0 * first, first, last, scores, transitions)[0].ravel(),
        marginals,
    )


def test_optimised_patterns_match_reference_regexes():
    fragments = [
        *"a@._- +(",
        "@b.c",
        "1.",
        "255.",
        "256",
        "0007",
        "4111111111111111",
        "+1 2345678",
    ]
    rng = random.Random(1)
    for _ in range(5_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert find_pattern_spans(text) == find_reference_spans(text)
    assert find_pattern_spans("a" * 300_000 + "@ " + "1" * 300_000 + ".1.1.1") == []


def test_crf_detects_pii_missed_by_patterns_without_false_positives(spark, model):
    expected = {
        "🚲 call (555) 010-4477, or 555-010-8899.": "🚲 call [PHONE], or [PHONE].",
        "Ask Dr. Wenna Quill at 12 Larch Street today": "Ask Dr. [PERSON] at [ADDRESS] today",
        "mine is 078-05-1120 and pat@example.org": "mine is [SSN] and [EMAIL]",
        "set password=9f86d081884c7d659a first": "set password=[SECRET] first",
        "pay 3782 822463 10005 now": "pay [CARD] now",
        "a 4111111111111112 4111111111111111 b": "a 4111111111111112 [CARD] b",
        "at 1.2.3.4@example.org now": "at [EMAIL] now",
        "Version 2.0 of 2021-07-04 cost $1,299.00 for 3 bikes": None,
    }
    actual = evaluate(spark, "STRING", list(expected), model.redacted("value"))
    assert actual == list(expected.values())


def test_detects_pii_in_sample_documents(spark, small_dir):
    texts = pd.read_parquet(f"{small_dir}/documents.parquet").set_index("doc_id").text
    actual = pii.personal_data(spark, small_dir).collect()
    extra_types = []
    for row in actual:
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        counts = [
            sum(s.startswith(k) for s in reference_spans)
            for k in ("email", "ip", "card", "phone")
        ]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(",".join(reference_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in row.spans.split(",") if span in reference_spans
        ] == reference_spans
        extra_types += [
            span.split(":")[0]
            for span in row.spans.split(",")
            if span and span not in reference_spans
        ]
    secret_count = texts.str.count('AKIA|password=|token = "').sum()
    assert len(actual) == len(texts) and extra_types == ["secret"] * secret_count


def test_preserves_edge_case_rows_and_redacts_end_of_long_text(spark, model):
    docs = made_up.make_edge_case_documents(spark)
    long_text = made_up.prose(1, 60_000)
    long_doc = made_up.documents(spark, [(30, f"{long_text} 10.0.0.1")])
    actual = pii.redact_pii(
        docs.unionByName(long_doc, allowMissingColumns=True), model
    ).collect()
    (redacted,) = (row for row in actual if row.doc_id == 30)
    assert (redacted.text, redacted.n_chars) == (
        f"{long_text} [IP]",
        len(long_text) + 5,
    )
    assert sorted(actual, key=repr) == sorted([*docs.collect(), redacted], key=repr)
    assert pii.summarise_pii(docs.limit(0), model).collect() == []
