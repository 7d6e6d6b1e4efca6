"""Score documents with a language model trained on the corpus and with a unigram baseline.

The model is the attention network of :mod:`theftmart.llm.attention`, over SentencePiece ids. It
trains for one epoch. Each task trains a model replica on its partition, and Spark averages the
parameters after each phase. The early phases are short so that the replicas converge on a shared
representation before training independently for longer.

The baseline counts every word in the training texts. :mod:`theftmart.llm.lexicon` provides the
corpus count and subword ids for each word in a text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from theftmart.llm.arrays import (
    iter_batch_slices,
    counts_to_offsets,
    counts_to_parent_indices,
)
from theftmart.llm.attention import STRIDE, AdamTrainer, Network
from theftmart.llm.corpus import in_fold, read_corpus_table, spread
from theftmart.llm.lexicon import TOKEN_ID_DTYPE, Lexicon, lexicon_of
from theftmart.llm.sentence_pieces import PieceModel
from theftmart.llm.subwords import (
    encode_words,
    dictionary_encode_words,
    gather_token_ids,
)
from theftmart.llm.texts import (
    get_string_buffers,
    to_list_array,
    to_string_array,
    sanitize_text,
)
from theftmart.sources.scratch import new_scratch_path, write_result


class TrainingPhase(NamedTuple):
    """A training phase: the cumulative ``share`` of texts seen by its end, and Adam's settings."""

    share: float
    batch_tokens: int
    rate: float


TRAINING_PHASES = (
    TrainingPhase(1 / 32, 2048, 0.02),
    TrainingPhase(1 / 4, 4096, 0.015),
    TrainingPhase(1, 8192, 0.01),
)
MAX_COMMON_WORDS = 250_000

# Averaging replicas that have each taken few optimiser steps would waste most of those steps.
_MIN_TOKENS_PER_TASK = 1_500_000
_TOKENS_PER_BATCH = 1_000_000
_ENCODED_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, phase INT, ids BINARY, n_tokens BIGINT, n_known BIGINT,"
    " log_counts DOUBLE"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its tokenizer. Can score any text, including unseen text."""

    pieces: PieceModel
    network: Network
    parameters: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the log10 probability of the text and its end token. Null is treated as empty."""

        def score_texts(texts: pa.Array) -> pa.Array:
            scores = []
            for words, index_batches in dictionary_encode_words(texts, _words):
                word_token_ids = _tokenise_words(words, self.pieces)
                serialised_batches = (
                    _serialise_token_ids(
                        gather_token_ids(indices, word_token_ids), self.pieces.size
                    )
                    for _, indices in index_batches
                )
                scores += [
                    _compute_log_likelihoods(self.network, self.parameters, batch)
                    for batch in serialised_batches
                ]
            return pa.concat_arrays(scores)

        return arrow_udf(score_texts, "DOUBLE")(sanitize_text(text))


def train_and_score(
    docs_df: DataFrame,
    held_out: Column,
    tokenizer: PieceModel | None = None,
    *,
    width: int = 16,
    common_words: int = MAX_COMMON_WORDS,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows that are not ``held_out`` and return the model and scores for all rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with one end token. Each
    output row has ``doc_id``, ``held_out``, ``n_tokens`` (of which ``n_known`` occurred among the
    ``train_tokens``) and two log10 probabilities: ``base_score`` from unigram counts with add-one
    smoothing, and the model's ``score`` over ``n_subwords`` subwords.

    A null or empty text contains only the end token. Rows with null or duplicate ids are included,
    and other columns are ignored. With no training text, ``base_score`` is 0 and the model is
    uniform over subwords. Only ``score`` depends on how the rows are partitioned.
    """
    tokenizer = tokenizer or PieceModel()
    if tokenizer.size > np.iinfo(TOKEN_ID_DTYPE).max:
        raise ValueError("the tokenizer has too many pieces")
    texts_df = spread(docs_df).select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitize_text("text").alias("text"),
    )
    hash_fraction = pmod(xxhash64("doc_id", "text"), lit(1024)) / 1024
    phase_index = sum(
        (hash_fraction >= phase.share).cast("int") for phase in TRAINING_PHASES[:-1]
    )
    is_training = ~col("held_out")
    phased_df = texts_df.withColumns(
        {"counted": is_training, "phase": when(is_training, phase_index).otherwise(-1)}
    )
    with lexicon_of(phased_df, _words, tokenizer.encode_words, common_words) as lexicon:
        encoded_df = _encode_corpus(lexicon, tokenizer.size)
    num_end_tokens = encoded_df.filter(is_training).count()
    num_train_tokens = lexicon.total + num_end_tokens
    vocab_size = lexicon.distinct + (num_end_tokens > 0)
    network, params = _train_network(encoded_df, tokenizer.size + 1, width)

    def score_ids(serialised_ids: pa.Array) -> pa.Array:
        return _compute_log_likelihoods(network, params, serialised_ids)

    log_counts = col("log_counts") + math.log10(num_end_tokens + 1)
    scores_df = encoded_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + int(num_end_tokens > 0)).alias("n_known"),
        lit(num_train_tokens).cast("long").alias("train_tokens"),
        (
            log_counts - col("n_tokens") * math.log10(num_train_tokens + vocab_size + 1)
        ).alias("base_score"),
        arrow_udf(score_ids, "DOUBLE")("ids").alias("score"),
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_subwords"),
    )
    return LanguageModel(tokenizer, network, params), scores_df


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with one of seven folds held out, then score every document."""
    return train_and_score(
        read_corpus_table(spark, data_dir, "documents"), in_fold(7, 2)
    )[1]


def _words(texts: pa.Array) -> pa.ListArray:
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    is_non_empty = pc.binary_length(words.values).to_numpy() > 0
    return to_list_array(
        counts_to_offsets(is_non_empty)[words.offsets.to_numpy()],
        words.values.filter(is_non_empty),
    )


def _tokenise_words(words: pa.Array, tokenizer: PieceModel) -> pa.ListArray:
    return encode_words(
        pc.binary_join_element_wise("", words, " "), tokenizer.encode_words
    )


def _serialise_token_ids(token_ids: pa.ListArray, end_id: int) -> pa.Array:
    """Serialise each text's token ids, followed by ``end_id``, as one binary value."""
    offsets = token_ids.offsets.to_numpy()
    terminated_ids = np.insert(
        token_ids.values.to_numpy().astype(TOKEN_ID_DTYPE), offsets[1:], end_id
    )
    return to_string_array(
        (offsets + np.arange(len(offsets))) * terminated_ids.itemsize,
        terminated_ids,
        pa.binary(),
    )


def _iter_token_batches(
    serialised_ids: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token ids and per-text token counts in bounded batches, without splitting a text."""
    offsets, data = get_string_buffers(serialised_ids)
    lengths = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
    for batch_slice in iter_batch_slices(lengths + STRIDE, _TOKENS_PER_BATCH):
        yield data[offsets[batch_slice.start] : offsets[batch_slice.stop]].view(
            TOKEN_ID_DTYPE
        ), lengths[batch_slice]


def _compute_log_likelihoods(
    network: Network, params: np.ndarray, serialised_ids: pa.Array
) -> pa.Array:
    log_probs = [
        network.log_probabilities(params, *batch)
        for batch in _iter_token_batches(serialised_ids)
    ]
    return pa.array(np.concatenate(log_probs) / math.log(10))


def _encode_corpus(lexicon: Lexicon, end_id: int) -> DataFrame:
    """Write each text's token ids and baseline word statistics, partitioned by phase."""

    def encode_chunk(
        batches: Iterator[pa.RecordBatch],
        word_token_ids: pa.ListArray,
        word_counts: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(word_counts + 1)
        for batch in batches:
            word_indices = batch["words"]
            offsets = word_indices.offsets.to_numpy()
            batch_log_counts = log_counts.take(word_indices.values.to_numpy())
            lengths = np.diff(offsets).astype(np.int64)
            oov_counts = np.diff(
                np.searchsorted(np.flatnonzero(batch_log_counts == 0), offsets)
            )
            columns = {
                **{name: batch[name] for name in ("doc_id", "held_out", "phase")},
                "ids": _serialise_token_ids(
                    gather_token_ids(word_indices, word_token_ids), end_id
                ),
                "n_tokens": lengths + 1,
                "n_known": lengths - oov_counts,
                "log_counts": np.bincount(
                    counts_to_parent_indices(lengths), batch_log_counts, len(lengths)
                ).astype(float),
            }
            yield pa.record_batch(columns)

    encoded_df = lexicon.map_chunks(encode_chunk, _ENCODED_SCHEMA)
    return write_result(
        encoded_df, new_scratch_path(encoded_df.sparkSession, "encoded-texts"), "phase"
    )


def _train_network(
    encoded_df: DataFrame, vocab_size: int, width: int
) -> tuple[Network, np.ndarray]:
    def count_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for token_ids, _ in _iter_token_batches(batch["ids"]):
                totals += np.bincount(token_ids, minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    train_df = encoded_df.filter("phase >= 0").select("ids", "phase")
    partial_counts_df = train_df.mapInArrow(count_token_ids, "id BIGINT, count BIGINT")
    counts_table = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    token_counts = np.zeros(vocab_size, np.int64)
    token_counts[counts_table["id"].to_numpy()] = counts_table["count"].to_numpy()

    network = Network.for_counts(token_counts, width)
    params = network.initial_parameters()
    prev_share = 0
    for phase_index, phase in enumerate(TRAINING_PHASES):
        num_tasks = int(
            (phase.share - prev_share) * token_counts.sum() / _MIN_TOKENS_PER_TASK
        )
        phase_df = train_df.filter(col("phase") == phase_index).coalesce(
            max(num_tasks, 1)
        )
        params = _train_phase(phase_df, network, params, phase)
        prev_share = phase.share
    return network, params


def _train_phase(
    texts: DataFrame, network: Network, initial_params: np.ndarray, phase: TrainingPhase
) -> np.ndarray:
    """Train one replica per partition and average the parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = AdamTrainer(network, initial_params, phase.batch_tokens, phase.rate)
        for batch in batches:
            for token_ids, lengths in _iter_token_batches(batch["ids"]):
                trainer.learn(token_ids, lengths)
        if trainer.tokens:
            param_indices = np.arange(len(initial_params))
            token_counts = np.full(len(initial_params), trainer.tokens)
            yield pa.record_batch(
                {
                    "place": param_indices,
                    "value": trainer.parameters,
                    "tokens": token_counts,
                }
            )

    replicas_df = texts.mapInArrow(
        train_partition, "place BIGINT, value FLOAT, tokens BIGINT"
    )
    weighted_mean = expr("sum(double(value) * tokens) / sum(tokens) AS value")
    averaged = replicas_df.groupBy("place").agg(weighted_mean).toArrow()
    params = initial_params.copy()
    params[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return params
