"""Tests for the ML models. Predictions are evaluated on held-out data."""

import random
from datetime import datetime
from itertools import islice, product

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.made_up import landed, report
from theftmart.models.forecast import area_theft_forecast
from theftmart.models.incident_types import theft_type_model
from theftmart.models.methods import theft_method_topics
from theftmart.models.titles import manufacturer_title_model
from theftmart.models.zones import theft_zone_centres

START_OF_2020 = 1_577_836_800
MODELS = [
    area_theft_forecast,
    manufacturer_title_model,
    theft_method_topics,
    theft_type_model,
    theft_zone_centres,
]


def run_model(spark, model, base_dir, **tables) -> list:
    return sorted(model(spark, made_up.write_tables(base_dir, **tables)).collect())


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, model):
    assert run_model(spark, model, tmp_path) == []


def test_title_model_is_accurate_for_frequent_manufacturers(spark, medium_dir):
    landed_pdf = pd.read_parquet(f"{medium_dir}/landed_bikes.parquet")
    train_counts = landed_pdf[
        landed_pdf.occurred_at < START_OF_2020
    ].manufacturer_name.value_counts()
    predictions = manufacturer_title_model(spark, medium_dir).toPandas()
    assert sorted(predictions.id) == sorted(
        landed_pdf.id[landed_pdf.occurred_at >= START_OF_2020]
    )
    assert predictions.predicted.isin(train_counts.index).all()
    frequent_pdf = predictions[
        predictions.actual.isin(train_counts.index[train_counts >= 20])
    ]
    assert (frequent_pdf.predicted == frequent_pdf.actual).mean() >= 0.9


def test_title_model_ignores_case_and_falls_back_to_majority_class(spark, tmp_path):
    training_examples = [("Straße One", "Straße"), ("Straße Two", "Straße")]
    training_examples += [(f"Vale {n}", "Vale") for n in range(3)]
    rows = [
        landed(n, title=title, manufacturer_name=name, occurred_at=0)
        for n, (title, name) in enumerate(training_examples)
    ]
    rows += [
        landed(10 + n, title=title)
        for n, title in enumerate(["STRASSE", "straße", "", "?"])
    ]
    predictions = run_model(
        spark, manufacturer_title_model, tmp_path, landed_bikes=rows
    )
    assert [row.predicted for row in predictions] == ["Straße"] * 2 + ["Vale"] * 2


def test_thefts_score_above_other_reports(spark, medium_dir):
    predictions = theft_type_model(spark, medium_dir).toPandas()
    assert (
        predictions.theft_probability.between(0, 1).all()
        and predictions.is_theft.isna().any()
    )
    theft_scores, other_scores = (
        predictions.theft_probability[predictions.is_theft.eq(label)]
        for label in (True, False)
    )
    assert (theft_scores.to_numpy()[:, None] > other_scores.to_numpy()).mean() >= 0.9


@pytest.mark.parametrize("trained_on", [[], ["Theft"], ["Hazard"]])
def test_type_model_handles_empty_or_single_class_training_set(
    spark, tmp_path, trained_on
):
    rows = [report(1, type=incident_type) for incident_type in trained_on]
    rows += [report(2, type=None, title=None, description=None)]
    rows += [report(3, fetched_at=datetime(2021, 9, 1), title="", description="")]
    predictions = run_model(spark, theft_type_model, tmp_path, incidents=rows)
    assert [row[:2] for row in predictions] == [(2, None), (3, True)]
    assert (
        0 <= predictions[0].theft_probability == predictions[1].theft_probability <= 1
    )


@pytest.mark.parametrize("scale, error_share", [("sf0.01", 1.0), ("sf0.1", 0.6)])
def test_forecast_outperforms_mean_baseline(spark, data_root, scale, error_share):
    forecasts = area_theft_forecast(spark, f"{data_root}/{scale}").toPandas()
    squared_errors = (
        forecasts[["forecast", "baseline"]].sub(forecasts.actual, axis=0).pow(2).sum()
    )
    assert (
        forecasts.forecast >= 0
    ).all() and squared_errors.forecast < error_share * squared_errors.baseline


def test_forecast_has_no_leakage_from_holdout_year(spark, tmp_path):
    train_rows = [landed(n, occurred_at=START_OF_2020 - 1) for n in range(6)]
    holdout_rows = [landed(10, occurred_at=START_OF_2020)]
    holdout_rows += [landed(11, occurred_at=START_OF_2020, address_postal="NEW")]
    without_holdout = run_model(
        spark, area_theft_forecast, tmp_path / "a", landed_bikes=train_rows
    )
    with_holdout = run_model(
        spark,
        area_theft_forecast,
        tmp_path / "b",
        landed_bikes=train_rows + holdout_rows,
    )
    assert [row.forecast for row in with_holdout] == [
        row.forecast for row in without_holdout
    ]
    assert [row[:4] for row in with_holdout] == [
        ("A1A", m, int(m == 1), 0.25) for m in range(1, 13)
    ]


def assert_kmeans_converged(zones: pd.DataFrame, num_clusters: int) -> float:
    """Assert that each theft is assigned to its nearest centroid and centroids are cluster means.

    Return the within-cluster sum of squares.
    """
    points = zones[["lat", "lon"]].to_numpy() * [111, 80]
    assigned_centroids = zones[["centre_lat", "centre_lon"]].to_numpy() * [111, 80]
    min_distances = np.linalg.norm(
        points[:, None] - np.unique(assigned_centroids, axis=0), axis=2
    ).min(axis=1)
    assert sorted(set(zones.zone)) == list(range(1, num_clusters + 1))
    assert np.allclose(
        np.linalg.norm(points - assigned_centroids, axis=1),
        min_distances,
        rtol=0,
        atol=1e-9,
    )
    centroid_offsets = (
        pd.DataFrame(points - assigned_centroids).groupby(zones.zone).mean()
    )
    assert np.linalg.norm(centroid_offsets, axis=1).max() <= 0.1
    return (min_distances**2).sum()


def test_twelve_zones_explain_most_variance(spark, medium_dir):
    zones = theft_zone_centres(spark, medium_dir).toPandas()
    total_sum_of_squares = (
        zones[["lat", "lon"]].var(ddof=0) * [111**2, 80**2]
    ).sum() * len(zones)
    assert assert_kmeans_converged(zones, 12) <= 0.15 * total_sum_of_squares


@pytest.mark.parametrize("points, expected", [(1, 1), (3, 3), (9, 4)])
def test_kmeans_converges_on_nearly_identical_points(spark, tmp_path, points, expected):
    rows = [report(n, lat=43.1 + n % points * 1e-5) for n in range(30)]
    data_dir = made_up.write_tables(tmp_path, incidents=rows)
    assert_kmeans_converged(
        theft_zone_centres(spark, data_dir, zones=4).toPandas(), expected
    )


def assert_topics_match_descriptions(
    spark, base_dir, topic_sentences: list[list[str]], topic_ids: list[int]
) -> None:
    boilerplate = [
        "Please call with any news.",
        "Reward offered, sentimental value.",
        "Police know.",
    ]
    rng = random.Random(1)
    descriptions = [
        " ".join([*rng.sample(topic_sentences[n], 2), rng.choice(boilerplate)])
        for n in topic_ids
    ]
    rows = [
        landed(n, description=text)
        for n, text in enumerate([*descriptions, None, "", *boilerplate])
    ]
    predictions = run_model(spark, theft_method_topics, base_dir, landed_bikes=rows)

    assert [row.method for row in predictions[len(topic_ids) :]] == [None] * 5
    labels = {
        (topic_id, row.method, row.method_words)
        for topic_id, row in zip(topic_ids, predictions)
    }
    assert sorted(method or 0 for _, method, _ in labels) == list(
        range(1, len(topic_sentences) + 1)
    )
    for topic_id, _, method_words in labels:
        assert all(
            word in " ".join(topic_sentences[topic_id]).lower()
            for word in method_words.split(", ")
        )


@pytest.mark.parametrize(
    "told", [[0, 1, 2] * 400, [0, 1] * 9_960 + [2] * 80], ids=["even", "rare"]
)
def test_topic_model_separates_methods_despite_shared_boilerplate(
    spark, tmp_path, told
):
    # Synthetic theft descriptions.
    topic_sentences = [
        [
            "Grinder sliced the shackle.",
            "Found the severed lock.",
            "Sparks flew at the rack.",
        ],
        [
            "Burglars entered our garage.",
            "The door was prised open.",
            "Shed window smashed.",
        ],
        [
            "A buyer asked for a trial.",
            "Fake payment arrived.",
            "The stranger pedalled away.",
        ],
    ]
    assert_topics_match_descriptions(spark, tmp_path, topic_sentences, told)


def test_topic_model_finds_five_methods_in_sample_data(spark, medium_dir):
    predictions = theft_method_topics(spark, medium_dir).toPandas()
    joined_pdf = predictions.merge(
        pd.read_parquet(f"{medium_dir}/landed_bikes.parquet")
    ).fillna({"method": 0})
    keywords = ["Locked to", "caretaker", "latch", "test ride", "Straps"]
    labels_per_keyword = [
        joined_pdf.method[joined_pdf.description.str.contains(keyword, na=False)]
        for keyword in keywords
    ]
    assert sorted(labels.mode()[0] for labels in labels_per_keyword) == [1, 2, 3, 4, 5]
    assert all(
        (labels == labels.mode()[0]).mean() >= 0.95 for labels in labels_per_keyword
    )


def test_topic_model_handles_large_vocabulary(spark, tmp_path):
    words = ("q" + "".join(letters) for letters in product("abcdefghijk", repeat=3))
    topic_sentences = [
        [" ".join(islice(words, 9)) + "." for _ in range(3)] for _ in range(40)
    ]
    assert_topics_match_descriptions(
        spark, tmp_path, topic_sentences, list(range(40)) * 90
    )
