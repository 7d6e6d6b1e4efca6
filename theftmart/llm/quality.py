"""An interpretable quality classifier built from a few weighted rules over text statistics.

The path to each node of a boosted tree is a candidate rule, and lasso regression selects a sparse
subset (Friedman and Popescu, "Predictive learning via rule ensembles", 2008). The fitted rules
compile to a single Spark expression, so scoring a corpus takes one scan with no shuffle.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, when

from theftmart.llm.arrays import counts_to_offsets, runs_of, hash_windows
from theftmart.llm.corpus import (
    fit_on_executor,
    is_held_out,
    labelled_sample,
    read_corpus_table,
    spread,
    training_labels,
)
from theftmart.llm.fitting import fit_lasso_logistic, sigmoid
from theftmart.llm.texts import (
    DIGIT,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    TextBlock,
    map_texts,
    to_struct_array,
)

QUALITY_THRESHOLD = 0.5

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "upper_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_SPLITS_PER_STATISTIC = 255


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a Spark struct column or a dict of NumPy arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Compile the rules to a probability expression over the :func:`text_statistics` struct."""
        terms = (
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def text_statistics(text: Column | str) -> Column:
    """Return a struct of :data:`STATISTICS` for the whole text; all are 0 if it is null or empty."""
    return map_texts(
        _compute_statistics, text, ", ".join(f"{name} DOUBLE" for name in STATISTICS)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit rules on at most ``max_documents`` of the ``labels`` (``doc_id``, ``label``; 1 is good).

    A higher ``penalty`` selects fewer rules. Unless both classes are present, the model has no
    rules and every text scores the smoothed positive rate, which is 0.5 if there are no labels.
    """
    sample = labelled_sample(docs, labels, max_documents)
    with_statistics = sample.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    fit = partial(_fit_rule_weights, trees=trees, depth=depth, penalty=penalty)
    intercept, rules = fit_on_executor(
        with_statistics.select("doc_id", "label", "statistics.*"), fit
    )
    return RuleEnsemble(
        intercept, {tuple(map(Condition._make, rule)): w for rule, w in rules}
    )


def with_quality_score(
    docs: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the probability that each row's ``text`` is of good quality.

    The score depends only on the text, and a null text is scored as empty. An existing column
    with the same name is replaced; all other columns are unchanged.
    """
    with_statistics = spread(docs).withColumn(output_col, text_statistics("text"))
    return with_statistics.withColumn(output_col, model.probability(col(output_col)))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return spread(docs).filter(model.probability(text_statistics("text")) >= threshold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with rules fitted on the labels that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, training_labels(spark, data_dir, "quality"))
    return with_quality_score(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _evaluate_rule(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    block = TextBlock(texts.to_pylist())
    words = block.words()
    lines = block.runs(block.points != ord("\n"))
    hasher = block.caseless_hasher()
    word_hashes = hasher(words.starts, words.ends)
    word_text_indices = words.owners
    word_lengths = words.ends - words.starts
    non_space_counts = np.bincount(word_text_indices, word_lengths, len(block))

    def compute_word_share(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(block)) / np.maximum(
            words.counts, 1
        )

    def compute_char_share(kind: int) -> np.ndarray:
        positions = np.flatnonzero(block.kinds == kind)
        return np.diff(np.searchsorted(positions, block.offsets)) / np.maximum(
            non_space_counts, 1
        )

    def count_hashes(
        hashes: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and occurrence count of each distinct (text, hash) pair."""
        keys = np.sort(text_indices.astype(np.uint64) << 48 | hashes >> 16)
        starts, counts = runs_of(keys)
        return (keys[starts] >> 48).astype(np.intp), counts

    def compute_duplicate_share(
        text_indices: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        totals = np.bincount(text_indices, counts, len(block))
        return np.bincount(text_indices, counts - 1, len(block)) / np.maximum(totals, 1)

    word_frequencies = count_hashes(word_hashes, word_text_indices)
    top_word_counts = np.zeros(len(block), np.int64)
    np.maximum.at(top_word_counts, *word_frequencies)
    trigram_starts = np.flatnonzero(word_text_indices[2:] == word_text_indices[:-2])
    letter_prefix_sums = counts_to_offsets(block.kinds >= UPPER)
    is_letterless = letter_prefix_sums[words.ends] == letter_prefix_sums[words.starts]
    is_consecutive_repeat = (word_hashes[1:] == word_hashes[:-1]) & (
        word_text_indices[1:] == word_text_indices[:-1]
    )
    trigram_hashes = hash_windows(word_hashes, 3)[trigram_starts]
    return to_struct_array(
        words=words.counts.astype(np.float64),
        word_length=non_space_counts / np.maximum(words.counts, 1),
        words_per_line=words.counts / np.maximum(lines.counts, 1),
        upper_share=compute_char_share(UPPER),
        digit_share=compute_char_share(DIGIT),
        symbol_share=compute_char_share(SYMBOL),
        punctuation_share=compute_char_share(PUNCTUATION),
        short_word_share=compute_word_share(
            word_text_indices[(word_lengths <= 3) & ~is_letterless]
        ),
        letterless_word_share=compute_word_share(word_text_indices[is_letterless]),
        stutter_share=compute_word_share(word_text_indices[1:][is_consecutive_repeat]),
        top_word_share=top_word_counts / np.maximum(words.counts, 1),
        repeated_word_share=compute_duplicate_share(*word_frequencies),
        repeated_trigram_share=compute_duplicate_share(
            *count_hashes(trigram_hashes, word_text_indices[trigram_starts])
        ),
        repeated_line_share=compute_duplicate_share(
            *count_hashes(hasher(lines.starts, lines.ends), lines.owners)
        ),
    )


def _fit_rule_weights(
    sample: pa.Table, trees: int, depth: int, penalty: float
) -> tuple[float, list[tuple]]:
    """Return the fitted intercept and a (conditions, weight) pair for each selected rule."""
    sample = sample.sort_by("doc_id")
    labels = sample["label"].to_numpy()
    statistics = {name: sample[name].to_numpy() for name in STATISTICS}
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = (
        _generate_candidate_rules(statistics, labels, prior, trees, depth)
        if len(set(labels)) > 1
        else []
    )
    if not rules:
        return prior, []
    rule_matrix = np.column_stack([_evaluate_rule(rule, statistics) for rule in rules])
    intercept, weights = fit_lasso_logistic(rule_matrix, labels, penalty)
    return intercept, [
        ([*map(tuple, rule)], w) for rule, w in zip(rules, weights.tolist()) if w
    ]


def _generate_candidate_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
) -> list[Rule]:
    """Fit boosted trees with row and feature subsampling and return their distinct paths."""
    rng = np.random.default_rng(0)
    thresholds = {name: _cuts(values) for name, values in statistics.items()}
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in statistics.items()
    }
    log_odds = np.full(len(labels), prior)

    def grow_tree(
        path: Rule, rows: np.ndarray, residuals: np.ndarray
    ) -> Iterator[Rule]:
        feature_names = rng.choice(
            STATISTICS, len(STATISTICS) // 2, replace=False
        ).tolist()
        splits = [
            (*_find_best_split(bins[name][rows], residuals[rows]), name)
            for name in feature_names
        ]
        gain, split_index, name = max(splits)
        if len(path) < depth and gain > 1e-9:
            for above in (False, True):
                condition = Condition(name, above, float(thresholds[name][split_index]))
                yield (*path, condition)
                yield from grow_tree(
                    (*path, condition),
                    rows[condition.holds(statistics)[rows]],
                    residuals,
                )
        elif path:
            log_odds[_evaluate_rule(path, statistics)] += residuals[rows].mean()

    paths = []
    for _ in range(trees):
        rows = rng.permutation(len(labels))[: len(labels) - len(labels) // 4]
        paths.extend(grow_tree((), rows, labels - sigmoid(log_odds)))
    # Deduplicate rules that split the sample identically, keeping the shortest.
    rules_by_split = {}
    for rule in sorted(paths, key=len):
        mask = _evaluate_rule(rule, statistics)
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    return list(rules_by_split.values())


def _cuts(values: np.ndarray) -> np.ndarray:
    """Return split thresholds midway between adjacent values, at quantiles and the widest gaps."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    widest_gap_indices = np.argsort(np.diff(unique_values), kind="stable")[
        -_SPLITS_PER_STATISTIC:
    ]
    return np.union1d(
        midpoints[:: len(midpoints) // _SPLITS_PER_STATISTIC + 1],
        midpoints[widest_gap_indices],
    )


def _find_best_split(bins: np.ndarray, residuals: np.ndarray) -> tuple[float, int]:
    """Return the largest squared error reduction and its split index (the middle one if tied)."""
    left_counts = np.bincount(bins).cumsum()
    left_sums = np.bincount(bins, residuals - residuals.mean()).cumsum()
    gains = (
        left_sums**2
        * len(bins)
        / np.maximum(left_counts * (len(bins) - left_counts), 1)
    )
    best_indices = np.flatnonzero(gains == gains.max())
    return float(gains.max()), int(best_indices[len(best_indices) // 2])
