import copy
import math
import pickle
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.llm import made_up
from tests.support import collect_sorted_values
from theftmart.llm import attention
from theftmart.llm.attention import AdamTrainer, Network
from theftmart.llm.language_model import document_likelihoods, train_and_score
from theftmart.llm.sentence_pieces import PieceModel
from theftmart.session import changed_settings

END = 11


@pytest.fixture
def network():
    return Network.for_counts(
        np.array([90, 0, 40, 30, 0, 20, 10, 9, 8, 7, 0, 5]), width=4
    )


@pytest.fixture
def parameters(network):
    return np.random.default_rng(1).normal(0, 0.5, len(network.initial_parameters()))


def run_network(network, parameters, *sequences: list[int], slopes=None) -> np.ndarray:
    blocks = network.blocks(
        np.concatenate(sequences), np.array([len(ids) for ids in sequences])
    )
    return network.run(
        network.parts(parameters), blocks.runs(np.array([0]), 99), slopes
    )


def compute_unigram_baselines(rows: list[tuple], is_held_out) -> list[tuple]:
    tokenized = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized
    ]


def test_next_token_probabilities_are_normalised_and_causal(network, parameters):
    prefix = np.random.default_rng(2).integers(0, END, 37).tolist()
    params_f32 = parameters.astype(np.float32)
    probs = np.array(
        [
            run_network(network, params_f32, [*prefix, next_id])
            for next_id in range(END + 1)
        ]
    )
    assert probs[:, -1] @ np.exp(network.within_row) == pytest.approx(1, abs=1e-4)
    assert np.allclose(probs[:, :-1], probs[0, :-1], rtol=1e-4)


def test_scores_are_independent_of_batching(network, parameters):
    sequences = [np.random.default_rng(n).integers(0, END, n) for n in (1, 16, 17, 150)]
    params_f32 = parameters.astype(np.float32)
    unbatched = [
        network.log_probabilities(params_f32, ids, np.array([len(ids)]))[0]
        for ids in sequences
    ]
    batched = network.log_probabilities(
        params_f32, np.concatenate(sequences), np.array([1, 16, 17, 150]), 3
    )
    assert np.allclose(batched, unbatched, rtol=1e-4)


def test_gradient_matches_finite_differences(network, parameters, monkeypatch):
    monkeypatch.setattr(attention, "fast_exp", np.exp)
    sequences = [np.random.default_rng(n).integers(0, END + 1, n) for n in (5, 40)]
    gradient = np.zeros(len(parameters))
    loss = -np.log(
        run_network(network, parameters, *sequences, slopes=network.parts(gradient))
    ).sum()
    perturbed = parameters + 1e-7 * np.eye(len(parameters))
    losses = np.array(
        [
            -np.log(run_network(network, params, *sequences)).sum()
            for params in perturbed
        ]
    )
    assert np.allclose((losses - loss) / 1e-7, gradient, atol=1e-3)


def test_attention_learns_dependencies_beyond_the_previous_token():
    # In each triple, the third token is determined by the first.
    first_ids = np.random.default_rng(1).integers(1, 5, 30_000)
    ids = np.column_stack([first_ids, 0 * first_ids, first_ids + 4]).ravel()
    network = Network.for_counts(np.bincount(ids, minlength=10), 16)
    lengths = np.full(300, 300)
    trainer = AdamTrainer(
        network, network.initial_parameters(), batch_tokens=512, rate=0.02
    )
    trainer.learn(ids, lengths)
    loss_per_triple = -network.log_probabilities(
        trainer.parameters, ids, lengths
    ).sum() / len(first_ids)
    assert trainer.tokens == len(ids) and math.log(
        4
    ) < loss_per_triple < 1.2 * math.log(4)


def test_trainer_copies_unpickled_parameters_to_canonical_numpy_dtype(network):
    unpickled = pickle.loads(pickle.dumps(network.initial_parameters()))
    params = AdamTrainer(network, unpickled, batch_tokens=512, rate=0.02).parameters
    assert params.dtype is np.dtype(np.float32) and not np.shares_memory(
        params, unpickled
    )


def test_likelihoods_on_sample_documents(spark, medium_dir):
    actual = document_likelihoods(spark, medium_dir).collect()
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    rows = list(zip(docs.doc_id, docs.text))
    expected = compute_unigram_baselines(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows([row[:6] for row in actual], expected)
    held_out = [row for row in actual if row.held_out]
    # A unigram baseline gives a log10 probability of -2.4 per subword.
    assert (
        -2
        < sum(row.score for row in held_out) / sum(row.n_subwords for row in held_out)
        < 0
    )


def test_scores_edge_case_rows_with_few_common_words(spark):
    docs = made_up.make_edge_case_documents(spark)
    model, scores = train_and_score(docs, col("doc_id") == 4, common_words=3)
    actual = scores.collect()
    assert_same_rows(
        [row[:6] for row in actual],
        compute_unigram_baselines(made_up.EDGE_CASE_ROWS, lambda doc_id: doc_id == 4),
    )
    rescored = collect_sorted_values(
        docs.withColumn("score", model.score("text")), "score"
    )
    assert (
        rescored == pytest.approx(sorted(row.score for row in actual), rel=1e-3)
        and rescored[-1] < 0
    )


def test_subword_distribution_is_uniform_without_training_data(spark):
    docs = made_up.documents(spark, [(1, "a")])
    (row,) = train_and_score(docs, lit(True))[1].collect()
    assert row[:6] == (1, True, 2, 0, 0, 0) and row.score == pytest.approx(
        -2 * math.log10(32_001)
    )
    assert train_and_score(docs.limit(0), lit(False))[1].collect() == []


@pytest.mark.parametrize("common_words", [0, 20])
def test_each_distinct_word_is_encoded_once_across_tasks(spark, common_words):
    tokenizer = PieceModel()
    encoded_count = spark.sparkContext.accumulator(0)
    encode = copy.copy(tokenizer).encode_words

    def count_and_encode(words):
        encoded_count.add(len(words))
        return encode(words)

    tokenizer.encode_words = count_and_encode
    rows = [
        (n, " ".join(f"Wörd{n * k % 53}" for k in range(n % 30))) for n in range(120)
    ]
    docs = made_up.documents(spark, rows)
    held_out = col("doc_id") % 5 == 0
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        model, scores = train_and_score(
            docs, held_out, tokenizer, common_words=common_words
        )
    actual = scores.collect()
    assert encoded_count.value == len(
        {word for _, text in rows for word in text.split()}
    )
    assert_same_rows(
        [row[:6] for row in actual],
        compute_unigram_baselines(rows, lambda doc_id: doc_id % 5 == 0),
    )
    rescored = dict(docs.select("doc_id", model.score("text")).collect())
    assert rescored == pytest.approx(
        {row.doc_id: row.score for row in actual}, rel=1e-3
    )


def test_batch_gradient_equals_sum_of_per_run_gradients(network, parameters):
    blocks = network.blocks(
        np.random.default_rng(3).integers(0, END, 100), np.array([30, 70])
    )

    def compute_gradient(*start_blocks: int) -> np.ndarray:
        gradient = np.zeros(len(parameters))
        batch = blocks.runs(np.array(start_blocks), 3)
        network.run(network.parts(parameters), batch, network.parts(gradient))
        return gradient

    # The run starting at block 6 is truncated at the end of the input.
    assert np.allclose(
        compute_gradient(3, 6, 0), sum(map(compute_gradient, (0, 3, 6))), atol=1e-3
    )
