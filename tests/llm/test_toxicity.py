from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.llm import made_up
from tests.support import evaluate
from theftmart.llm import toxicity


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up.make_labelled_rows()
    labels = spark.createDataFrame(
        [(row[0], row[-1]) for row in rows], "doc_id BIGINT, label INT"
    )
    return toxicity.fit_toxicity_from_labels(made_up.documents(spark, rows), labels)


@pytest.mark.parametrize("bonus", [-3.0, 0.0, 6.0])
def test_forward_backward_matches_brute_force(bonus):
    emissions = np.random.default_rng(1).normal(-1, 3, (40, 7))
    tag_sequences = np.array(list(product((0, 1), repeat=7)))
    adjacent = np.pad(tag_sequences[:, 1:] * tag_sequences[:, :-1], [(0, 0), (0, 1)])
    weights = np.exp(emissions @ tag_sequences.T + bonus * adjacent.sum(1))
    probs = weights / weights.sum(1, keepdims=True)

    transition_mask = np.arange(1, emissions.size) % 7 > 0
    marginals, pair_marginals, log_normaliser = toxicity.forward_backward(
        emissions.ravel(), transition_mask, bonus
    )
    assert np.allclose(marginals, (probs @ tag_sequences).ravel())
    assert np.allclose(pair_marginals, (probs @ adjacent).ravel()[:-1])
    assert log_normaliser == pytest.approx(np.log(weights.sum(1)).sum())


def test_classifies_held_out_documents_accurately(spark, data_root):
    scores = (
        toxicity.toxicity_scores(spark, f"{data_root}/sf0.1").drop("spans").toPandas()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_root}/sf0.1/labels.parquet")
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert (
        scores.score.between(0, 1).all()
        and positive_rates[0] <= 0.02
        and positive_rates[1] >= 0.9
    )


def test_detects_unseen_word_forms_at_end_of_long_text(spark, model):
    clean_text = "🚲 " + made_up.prose(1, 30_000)
    toxic_text = f"{clean_text} you Grubber, snarfiest ba de fi grubbish!"
    clean_result, toxic_result = evaluate(
        spark, "STRING", [clean_text, toxic_text], model.assess("value")
    )
    assert (
        clean_result.score < 0.3
        and clean_result.spans == []
        and toxic_result.score > 0.9
    )
    assert [toxic_text[start:end] for start, end in toxic_result.spans] == [
        "Grubber, snarfiest",
        "grubbish",
    ]


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    near_duplicates = [
        (i, f"{made_up.rude(1)} tulips in Utrecht {i}", 1, 1)
        for i in range(1_000, 1_200)
    ]
    rows = made_up.make_labelled_rows() + near_duplicates
    labels = spark.createDataFrame(
        [(row[0], row[-1]) for row in rows], "doc_id BIGINT, label INT"
    )
    tagger = toxicity.fit_toxicity_from_labels(made_up.documents(spark, rows), labels)
    texts = ["tulips in Utrecht", near_duplicates[0][1]]
    clean_result, toxic_result = evaluate(
        spark, "STRING", texts, tagger.assess("value")
    )
    assert clean_result.score < 0.3 and toxic_result.score > 0.9


def test_learns_toxic_phrase_of_benign_words_from_annotated_spans(spark):
    rows = []
    for i in range(300):
        prefix = made_up.prose(i, 10)
        phrase = ["wet sock", "wet day", "red sock"][i % 3]
        spans = None if i % 3 else [(len(prefix) + 1, len(prefix) + 9)]
        rows.append((f"{prefix} {phrase} {made_up.prose(i + 500, 5)}", spans))
    schema = "text STRING, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
    tagger = toxicity.fit_toxicity_from_spans(spark.createDataFrame(rows, schema))
    texts = ["ba wet sock de", "ba wet day de red sock"]
    actual = evaluate(spark, "STRING", texts, tagger.assess("value"))
    assert [row.spans for row in actual] == [[(3, 11)], []]


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    docs = made_up.make_edge_case_documents(spark)
    filtered = toxicity.drop_toxic(docs, model).collect()
    assert sorted(filtered, key=repr) == sorted(docs.collect(), key=repr)
    assert toxicity.with_toxicity(docs.limit(0), model).collect() == []


def test_score_defaults_to_one_half_without_labels(spark):
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id BIGINT, label INT")
    untrained = toxicity.fit_toxicity_from_labels(
        made_up.make_edge_case_documents(spark), labels
    )
    assert (
        evaluate(spark, "STRING", [None, "grubber"], untrained.assess("value"))
        == [(0.5, [])] * 2
    )
