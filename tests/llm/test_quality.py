import zlib

import numpy as np
import pandas as pd
import pytest

from tests.llm import made_up
from tests.support import evaluate, collect_sorted_values
from theftmart.llm import quality
from theftmart.llm.fitting import fit_lasso_logistic
from theftmart.llm.quality import Condition, RuleEnsemble


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    scores = quality.quality_scores(spark, medium_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    assert len(scores) == len(pd.read_parquet(f"{medium_dir}/documents.parquet"))
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    rows = made_up.make_labelled_rows(100)
    flipped = [
        (doc_id, text, q ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1), t)
        for doc_id, text, q, t in rows
    ]
    data_dirs = (
        made_up.write_corpus(tmp_path_factory.mktemp("c"), dataset)
        for dataset in (rows, flipped)
    )
    original_scores, flipped_scores = (
        sorted(quality.quality_scores(spark, path).collect()) for path in data_dirs
    )
    assert original_scores == flipped_scores
    assert [row.predicted for row in original_scores] == [
        label for _, _, label, _ in rows
    ]


def test_text_statistics_match_hand_computed_values(spark):
    stats, null_stats = evaluate(
        spark,
        "STRING",
        ["Go go | 42!\nGo go | 42!", None],
        quality.text_statistics("value"),
    )
    assert stats.asDict() == pytest.approx(
        {
            "words": 8,
            "word_length": 2,
            "words_per_line": 4,
            "upper_share": 2 / 16,
            "digit_share": 4 / 16,
            "symbol_share": 2 / 16,
            "punctuation_share": 2 / 16,
            "short_word_share": 4 / 8,
            "letterless_word_share": 4 / 8,
            "stutter_share": 2 / 8,
            "top_word_share": 4 / 8,
            "repeated_word_share": 5 / 8,
            "repeated_trigram_share": 2 / 6,
            "repeated_line_share": 1 / 2,
        }
    )
    assert set(null_stats) == {0}


def test_lasso_selects_only_the_informative_feature():
    features = np.random.default_rng(0).random((2_000, 20)) < 0.5
    _, weights = fit_lasso_logistic(features, features[:, 3], penalty=0.01)
    assert np.flatnonzero(weights).tolist() == [3] and weights[3] > 3


def test_compiled_rules_score_edge_case_rows(spark):
    rule = (Condition("words", True, 0.5), Condition("word_length", False, 4))
    model = RuleEnsemble(-1.0, {rule: 3.0})
    docs = made_up.make_edge_case_documents(spark)
    assert str(model) == "-1.00\n+3.00 if words > 0.5 and word_length <= 4"
    scored = quality.with_quality_score(docs, model).collect()
    assert len(scored) == len(made_up.EDGE_CASE_ROWS)
    for row in scored:
        words = (row.text or "").split()
        matches_rule = bool(words) and len("".join(words)) / len(words) <= 4
        assert row.score == pytest.approx(1 / (1 + np.exp(1 - 3 * matches_rule)))
    filtered = quality.filter_by_quality(docs, model)
    assert filtered.columns == docs.columns
    expected = [(row.text, "own") for row in scored if row.score > 0.5]
    assert collect_sorted_values(filtered, "text", "score") == sorted(expected)


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(3, None)], 0.5), ([(20, 1)] * 2, 2 / 3)]
)
def test_model_is_intercept_only_when_a_class_is_missing(spark, labels, expected):
    labels_df = spark.createDataFrame(labels, "doc_id BIGINT, label INT")
    model = quality.fit_quality_model(
        made_up.make_edge_case_documents(spark), labels_df
    )
    assert not model.weights and 1 / (1 + np.exp(-model.intercept)) == pytest.approx(
        expected
    )
