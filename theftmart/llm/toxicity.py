"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

Each term (a run of letters and digits) is tagged clean or toxic. The CRF uses lexical features,
neighbouring terms and tag transitions (Lafferty, McCallum and Pereira, 2001). Forward-backward
gives each term's marginal probability of being toxic: consecutive likely-toxic terms form spans,
and a logistic model over the marginals gives the document score. Scoring needs no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, xxhash64

from theftmart.llm.arrays import (
    SortedHashIndex,
    iter_batch_slices,
    combine_hashes,
    counts_to_offsets,
    counts_to_parent_indices,
    runs_of,
)
from theftmart.llm.bag_minhash import build_shingle_bags
from theftmart.llm.corpus import (
    fit_on_executor,
    is_held_out,
    labelled_sample,
    read_corpus_table,
    spread,
    training_labels,
)
from theftmart.llm.fitting import minimise_lbfgs, sigmoid
from theftmart.llm.texts import (
    CHUNK_BYTES,
    TextBlock,
    to_list_array,
    map_texts,
    to_struct_array,
    sanitize_text,
)

TOXICITY_THRESHOLD = 0.7

# A term's lexical features are its prefixes of these lengths, plus the full term.
_STEM_LENGTHS = range(3, 11)
# A cue feature must be at least this many times as frequent in toxic documents as in clean ones.
_MIN_CUE_LIFT = 15
# Score threshold for selecting a cue, and the bonus per toxic document that only it covers.
_SURE, _WORTH_OF_A_TEXT = 3, 2
_SIGNATURE_SHINGLES = 16
_PASSAGE_TERMS = 1_000
# Smoothing added to the denominator of the toxic term ratio, so a single term can't dominate it.
_SHORT_TEXT = 50
# Round scores to hide floating-point error that depends on the other texts in the batch.
_DECIMALS = 8
_L2_PENALTY = 0.05
_TRAINING_STEPS = 30
_TERMS_PER_BATCH = 100_000


@dataclass(frozen=True)
class _Terms:
    """Tokenized texts. ``spellings`` holds lexical feature hashes, a column per id in ``types``."""

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    types: np.ndarray
    spellings: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "_Terms":
        counts = []
        starts = []
        ends = []
        type_ids = []
        feature_hashes = []
        for chunk in [
            *iter_batch_slices([len(text) for text in texts], CHUNK_BYTES)
        ] or [slice(0)]:
            block = TextBlock(texts[chunk])
            terms, hasher = block.terms(), block.caseless_hasher()
            chunk_type_ids, term_hashes = pd.factorize(hasher(terms.starts, terms.ends))
            representatives = np.zeros(len(term_hashes), np.intp)
            representatives[chunk_type_ids] = np.arange(len(chunk_type_ids))
            type_starts, type_ends = (
                terms.starts[representatives],
                terms.ends[representatives],
            )
            stem_hashes = [
                hasher(type_starts, np.minimum(type_starts + length, type_ends))
                for length in _STEM_LENGTHS
            ]
            doc_offsets = block.offsets[terms.owners]
            counts.append(terms.counts)
            starts.append((terms.starts - doc_offsets).astype(np.int32))
            ends.append((terms.ends - doc_offsets).astype(np.int32))
            type_ids.append(
                chunk_type_ids + sum(previous.shape[1] for previous in feature_hashes)
            )
            feature_hashes.append(
                np.stack(
                    [
                        combine_hashes(hashes, n)
                        for n, hashes in enumerate([*stem_hashes, term_hashes])
                    ]
                )
            )
        return cls(
            *map(np.hstack, (counts, starts, ends)),
            *_merge_distinct_terms(type_ids, feature_hashes),
        )

    def linked(self) -> np.ndarray:
        """Return a mask of the adjacent term pairs that belong to the same text."""
        return np.diff(counts_to_parent_indices(self.counts)) == 0

    def contexts(self) -> list[np.ndarray]:
        """Return the context features each term type contributes to the next and previous term."""
        return [combine_hashes(self.spellings[-1], side) for side in (1, 2)]


def _merge_distinct_terms(
    type_ids: list[np.ndarray], feature_hashes: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge per-chunk type ids and feature hashes, deduplicating to one column per term."""
    if len(type_ids) == 1:
        return type_ids[0], feature_hashes[0]
    term_hashes = pd.Index(np.hstack([chunk[-1] for chunk in feature_hashes]))
    is_first = np.split(
        ~term_hashes.duplicated(),
        np.cumsum([chunk.shape[1] for chunk in feature_hashes]),
    )
    distinct_hashes = np.hstack(
        [chunk[:, mask] for chunk, mask in zip(feature_hashes, is_first)]
    )
    return term_hashes.factorize()[0][np.hstack(type_ids)], distinct_hashes


class _LinearChainCRF:
    """A linear-chain CRF over a set of terms, with their feature indices precomputed.

    The weight vector holds one weight per known feature, a zero for unknown features, a bias, and
    the toxic-to-toxic transition weight. With two tags, one transition weight is sufficient.
    """

    def __init__(self, terms: _Terms, features: SortedHashIndex):
        self.types = terms.types
        self.linked = terms.linked()
        self.own = np.stack(
            [features.find(hashes).astype(np.int32) for hashes in terms.spellings]
        )
        offsets = counts_to_offsets(terms.counts)
        self._cuts = [
            0,
            *(
                offsets[batch.stop]
                for batch in iter_batch_slices(terms.counts, _TERMS_PER_BATCH)
            ),
        ]
        self.to_next, self.to_previous = map(features.find, terms.contexts())

    def posteriors(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Run :func:`forward_backward` on batches of texts and return the combined results."""
        scores = sum((weights[feature_ids] for feature_ids in self.own), weights[-2])[
            self.types
        ]
        scores[1:] += weights[self.to_next][self.types[:-1]] * self.linked
        scores[:-1] += weights[self.to_previous][self.types[1:]] * self.linked
        pair_marginals = np.zeros(len(self.linked))
        log_normaliser = 0.0
        for start, end in pairwise(sorted(set(self._cuts))):
            term_slice = slice(start, end)
            pair_slice = slice(start, end - 1)
            result = forward_backward(
                scores[term_slice], self.linked[pair_slice], weights[-1]
            )
            scores[term_slice], pair_marginals[pair_slice], batch_log_normaliser = (
                result
            )
            log_normaliser += batch_log_normaliser
        return scores, pair_marginals, log_normaliser

    def feature_totals(
        self, marginals: np.ndarray, pair_marginals: np.ndarray, num_weights: int
    ) -> np.ndarray:
        """Return the expected feature count for each weight, given term and pairwise marginals."""

        def count_features(
            feature_ids: np.ndarray, type_ids: np.ndarray, probabilities: np.ndarray
        ) -> np.ndarray:
            type_counts = np.bincount(type_ids, probabilities, self.own.shape[1])
            return sum(
                np.bincount(row, type_counts, num_weights)
                for row in np.atleast_2d(feature_ids)
            )

        totals = count_features(self.own, self.types, marginals)
        totals += count_features(
            self.to_next, self.types[:-1], marginals[1:] * self.linked
        )
        totals += count_features(
            self.to_previous, self.types[1:], marginals[:-1] * self.linked
        )
        totals[-3:] = 0, marginals.sum(), pair_marginals.sum()
        return totals


def forward_backward(
    emissions: np.ndarray, same_doc: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the toxic marginals of each term and each adjacent pair, and the log normaliser."""
    odds = np.exp(np.minimum(emissions, 300))
    transition_factor = np.exp(min(transition_weight, 100))
    forward_odds = odds * _compute_forward_messages(odds, same_doc, transition_factor)
    posterior_odds = (
        forward_odds
        * _compute_forward_messages(
            odds[::-1].copy(), same_doc[::-1], transition_factor
        )[::-1]
    )
    marginals = posterior_odds / (1 + posterior_odds)
    conditional_odds = transition_factor * forward_odds[:-1] * same_doc
    return (
        marginals,
        marginals[1:] * conditional_odds / (1 + conditional_odds),
        float(np.log1p(forward_odds).sum()),
    )


def _compute_forward_messages(
    odds: np.ndarray, same_doc: np.ndarray, transition_factor: float
) -> np.ndarray:
    """Return each term's forward message: the factor by which preceding terms scale its odds.

    The sequence is split into blocks for vectorization. The first pass computes each block's
    transfer matrix, which gives the next block's initial message; the second propagates from there.
    """
    block_size = math.isqrt(len(odds) // 16) + 1
    block_odds = np.zeros(block_size * (len(odds) // block_size + 1))
    block_odds[: len(same_doc)] = odds[:-1] * same_doc
    block_odds = block_odds.reshape(-1, block_size).T.copy()

    toxic, clean = np.eye(2)[:, :, None]
    for row in block_odds:
        weighted_odds = row * toxic
        toxic = transition_factor * weighted_odds + clean
        clean = weighted_odds + clean
        scale = 1 / (clean[0] + clean[1])
        toxic, clean = toxic * scale, clean * scale
    initial_messages = [1.0]
    for a, b, c, d in zip(*toxic.tolist(), *clean.tolist()):
        initial_messages.append(
            (a * initial_messages[-1] + b) / (c * initial_messages[-1] + d)
        )

    messages = np.empty_like(block_odds)
    messages[0] = initial_messages[:-1]
    for step in range(1, block_size):
        weighted_odds = block_odds[step - 1] * messages[step - 1]
        messages[step] = (transition_factor * weighted_odds + 1) / (weighted_odds + 1)
    return messages.T.ravel()[: len(odds)]


@dataclass(frozen=True)
class ToxicityModel:
    """CRF ``features`` and ``weights``, plus logistic weights that calibrate the document score."""

    features: SortedHashIndex
    weights: np.ndarray
    calibration: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct column with the text's ``score`` (0 to 1) and its toxic ``spans``.

        A span has a ``start`` and an exclusive ``end`` in code points. A null or empty text, or
        one without terms, has no spans and scores the same as a text with no sign of toxicity.
        """
        return_type = "score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
        return map_texts(self._assess, text, return_type)

    def _assess(self, texts: pa.Array) -> pa.Array:
        terms = _Terms.of(texts.to_pylist())
        crf = _LinearChainCRF(terms, self.features)
        marginals = crf.posteriors(self.weights)[0]
        is_toxic = marginals > 0.5
        same_span = is_toxic[1:] & is_toxic[:-1] & crf.linked
        first_terms = np.flatnonzero(is_toxic & ~np.append(False, same_span))
        last_terms = np.flatnonzero(is_toxic & ~np.append(same_span, False))
        spans = to_struct_array(
            start=np.int64(terms.starts[first_terms]),
            end=np.int64(terms.ends[last_terms]),
        )
        return to_struct_array(
            score=sigmoid(
                _build_document_features(marginals, terms.counts) @ self.calibration
            ).round(_DECIMALS),
            spans=to_list_array(
                np.searchsorted(first_terms, counts_to_offsets(terms.counts)), spans
            ),
        )


def fit_toxicity_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 3_000,
    max_characters: int = 5_000_000,
) -> ToxicityModel:
    """Fit a model on document-level ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Samples untruncated texts within both limits, up to half from each class. Terms are weakly
    labelled using cues: lexical features that distinguish the toxic documents. Without cues, every
    text gets the same score, which tracks the fraction of toxic labels (0.5 with no labels).
    """
    sample = labelled_sample(docs, labels, max_documents, balanced=True)
    return _fit_balanced_sample(sample, max_characters, _label_terms_from_documents)


def fit_toxicity_from_spans(
    examples: DataFrame, *, max_documents: int = 20_000, max_characters: int = 5_000_000
) -> ToxicityModel:
    """Fit a model on ``text`` annotated with ``spans`` in the :meth:`ToxicityModel.assess` format.

    A term is labelled toxic if it overlaps a span. Texts with null spans are treated as clean.
    """
    label = coalesce(size("spans") > 0, lit(False)).alias("label")
    sample = examples.select(xxhash64("text").alias("doc_id"), "text", "spans", label)
    return _fit_balanced_sample(
        sample.orderBy("doc_id").limit(max_documents),
        max_characters,
        _label_terms_from_spans,
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace ``output_col`` with the toxicity score and spans of each row's ``text``."""
    return spread(docs).withColumn(output_col, model.assess("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return spread(docs).where(model.assess("text")["score"] < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the labels that are not held out, then return every document's score and spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_from_labels(docs, training_labels(spark, data_dir, "toxic"))
    return with_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxicity.spans",
    )


def _fit_balanced_sample(
    sample: DataFrame,
    max_characters: int,
    label_terms: Callable[[_Terms, pa.Table], np.ndarray],
) -> ToxicityModel:
    """Fit a model on untruncated texts, limiting each class to half of ``max_characters``."""

    def fit(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = _drop_near_duplicates(table.sort_by("doc_id"))
        terms = _Terms.of(table["text"].to_pylist())
        return _fit_and_calibrate(
            terms, label_terms(terms, table), table["label"].to_numpy() == 1
        )

    label_window = Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
    capped_sample = (
        sample.withColumn("text", sanitize_text("text"))
        .where(F.length("text") <= max_characters // 2)
        .withColumn("used", F.sum(F.length("text")).over(label_window))
        .where(col("used") <= max_characters // 2)
    )
    features, weights, calibration = fit_on_executor(capped_sample, fit)
    return ToxicityModel(SortedHashIndex(features), weights, calibration)


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Drop texts whose bottom-k shingle hashes mostly occur in earlier texts with the same label.

    Otherwise a cluster of near-duplicates would make every rare word of one toxic text look toxic.
    """
    seen, keep_mask = set(), []
    for text, label in zip(sample["text"], sample["label"].to_pylist()):
        (bag,) = build_shingle_bags([text.as_py()], width=5)
        signature = {
            (shingle, label)
            for shingle in _sorted_unique(bag)[:_SIGNATURE_SHINGLES].tolist()
        }
        keep_mask.append(2 * len(signature & seen) <= len(signature))
        seen |= signature
    return sample.filter(pa.array(keep_mask, pa.bool_()))


def _label_terms_from_spans(terms: _Terms, sample: pa.Table) -> np.ndarray:
    is_toxic = np.zeros(len(terms.types), bool)
    offsets = counts_to_offsets(terms.counts)
    for doc_index, spans in enumerate(sample["spans"].to_pylist()):
        doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
        for span in spans or ():
            is_toxic[doc_slice] |= (terms.starts[doc_slice] < span["end"]) & (
                terms.ends[doc_slice] > span["start"]
            )
    return is_toxic


def _label_terms_from_documents(terms: _Terms, sample: pa.Table) -> np.ndarray:
    """Label a term toxic if it is in a toxic document and one of its lexical features is a cue.

    A cue is far more frequent in toxic documents than in clean ones. Rare features can have high
    lift by chance, so a cue must also be significant, or cover toxic documents no better cue does.
    """
    doc_labels = sample["label"].to_numpy() == 1
    parent_indices = counts_to_parent_indices(terms.counts)
    num_docs = len(doc_labels)
    in_toxic_doc = doc_labels[parent_indices]
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return np.zeros(len(parent_indices), bool)
    # Count each (term, document) pair once, so a stem is counted once per distinct word form.
    type_ids, doc_indices = np.divmod(
        _sorted_unique(terms.types * num_docs + parent_indices), num_docs
    )
    is_toxic = doc_labels[doc_indices]
    base_rate = is_toxic.mean()
    feature_ids, num_features = np.empty(terms.spellings.shape, np.int32), 0
    for id_row, row in zip(feature_ids, terms.spellings):
        id_row[:] = pd.factorize(row)[0] + num_features
        num_features = id_row.max() + 1

    def count_features(mask: np.ndarray) -> np.ndarray:
        type_counts = np.bincount(type_ids[mask], minlength=feature_ids.shape[1])
        return sum(np.bincount(row, type_counts, num_features) for row in feature_ids)

    toxic_counts = count_features(is_toxic)
    clean_counts = count_features(~is_toxic)
    has_high_lift = (toxic_counts >= 2) & (
        toxic_counts * (1 - base_rate) >= _MIN_CUE_LIFT * clean_counts * base_rate
    )
    posting_keys = []
    for row in feature_ids:
        is_candidate = is_toxic & has_high_lift[row][type_ids]
        posting_keys.append(
            np.int64(num_docs) * row[type_ids[is_candidate]] + doc_indices[is_candidate]
        )
    postings = np.divmod(_sorted_unique(np.hstack(posting_keys)), num_docs)
    is_cue = _select_cues(
        *postings,
        has_high_lift
        * _adjusted_log_likelihood_ratio(toxic_counts, clean_counts, base_rate),
        num_docs,
    )
    return in_toxic_doc & is_cue[feature_ids].any(0)[terms.types]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return sorted unique values like ``np.unique``, but sort in place and use no hash table."""
    values.sort()
    return values[runs_of(values)[0]]


def _adjusted_log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each feature's log-likelihood ratio minus log(count of features at least as common)."""
    total = toxic_counts + clean_counts
    ratio = toxic_counts * np.log(np.maximum(toxic_counts, 1) / (total * base_rate))
    ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (total * (1 - base_rate))
    )
    return ratio - np.log(len(total) - np.searchsorted(np.sort(total), total))


def _select_cues(
    feature_ids: np.ndarray, doc_indices: np.ndarray, scores: np.ndarray, num_docs: int
) -> np.ndarray:
    """Select features above the score threshold, then greedily add those covering new documents."""
    in_multiple_docs = np.bincount(feature_ids, minlength=len(scores)) >= 2
    is_cue = in_multiple_docs & (scores > _SURE)
    is_uncovered = np.ones(num_docs, bool)
    while True:
        is_uncovered[doc_indices[is_cue[feature_ids]]] = False
        coverage_gain = np.bincount(feature_ids, is_uncovered[doc_indices], len(scores))
        adjusted_scores = np.where(
            coverage_gain > 0, scores + _WORTH_OF_A_TEXT * coverage_gain, 0
        )
        if adjusted_scores.max() <= _SURE:
            return is_cue
        is_cue[adjusted_scores.argmax()] = True


def _fit_and_calibrate(
    terms: _Terms, term_labels: np.ndarray, doc_labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit the CRF by maximum likelihood on the features of toxic terms, then calibrate scores."""
    same_doc, (to_next, to_previous) = terms.linked(), terms.contexts()
    toxic_features = [
        terms.spellings[:, terms.types[term_labels]].ravel(),
        to_next[terms.types[:-1][term_labels[1:] & same_doc]],
        to_previous[terms.types[1:][term_labels[:-1] & same_doc]],
    ]
    features = SortedHashIndex(np.concatenate(toxic_features))
    crf, weights = _LinearChainCRF(terms, features), np.zeros(len(features) + 3)

    def loss(trial_weights: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, pair_marginals, log_normaliser = crf.posteriors(trial_weights)
        l2_gradient = _L2_PENALTY * (trial_weights - weights)
        gradient = (
            crf.feature_totals(marginals, pair_marginals, len(trial_weights))
            - observed_counts
            + l2_gradient
        )
        return (
            log_normaliser
            - trial_weights @ observed_counts
            + l2_gradient @ (trial_weights - weights) / 2,
            gradient,
        )

    if term_labels.any():
        observed_counts = crf.feature_totals(
            term_labels, term_labels[1:] & term_labels[:-1] & same_doc, len(weights)
        )
        weights[-2] = np.log(term_labels.mean())
        weights = minimise_lbfgs(
            loss, weights, _TRAINING_STEPS, stiffness=observed_counts + 1
        )
    else:
        weights[-2] = -np.inf
    doc_features = _build_document_features(crf.posteriors(weights)[0], terms.counts)
    return features.keys, weights, _calibrate(doc_features, doc_labels)


def _build_document_features(
    marginals: np.ndarray, term_counts: np.ndarray
) -> np.ndarray:
    """Build document features: intercept, max marginal, and log count and percent of toxic terms.

    The count sums squared marginals, so small probabilities don't accumulate over a long clean
    text. The percentage comes from the most toxic sliding window, so clean text can't dilute it.
    """
    parent_indices = counts_to_parent_indices(term_counts)
    prefix_sums = np.append(0, np.cumsum(marginals**2))
    window_ends = np.arange(1, len(prefix_sums))
    offsets = counts_to_offsets(term_counts)
    window_sums = (
        prefix_sums[1:]
        - prefix_sums[np.maximum(window_ends - _PASSAGE_TERMS, offsets[parent_indices])]
    )
    max_marginal, max_window_sum = np.zeros((2, len(term_counts)))
    np.maximum.at(max_marginal, parent_indices, marginals)
    np.maximum.at(max_window_sum, parent_indices, window_sums)
    toxic_percent = (
        100 * max_window_sum / (np.minimum(term_counts, _PASSAGE_TERMS) + _SHORT_TEXT)
    )
    toxic_count = np.diff(prefix_sums[offsets])
    return np.column_stack(
        [
            np.ones(len(term_counts)),
            max_marginal,
            np.log1p(toxic_count),
            np.log1p(toxic_percent),
        ]
    )


def _calibrate(doc_features: np.ndarray, doc_labels: np.ndarray) -> np.ndarray:
    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = doc_features @ weights
        log_loss = np.logaddexp(0, log_odds).sum() - log_odds @ doc_labels
        gradient = (sigmoid(log_odds) - doc_labels) @ doc_features
        return (
            log_loss + _L2_PENALTY * weights @ weights / 2,
            gradient + _L2_PENALTY * weights,
        )

    return minimise_lbfgs(loss, np.zeros(doc_features.shape[1]), steps=100)
