"""A semi-Markov conditional random field (CRF) for named entity recognition.

The model scores whole segments of up to ``MAX_TOKENS`` tokens using segment-level features: the
shape of the span, its digits and their checksum, and the surrounding context. Dynamic programming
then jointly selects all boundaries and labels (Sarawagi and Cohen, 2004). A token is an
alphanumeric run or any other single non-whitespace character.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from theftmart.llm.arrays import (
    SortedHashIndex,
    combine_hashes,
    counts_to_offsets,
    concat_ranges,
)
from theftmart.llm.pii_patterns import Span
from theftmart.llm.texts import DIGIT, LOWER, SPACE, UPPER, SpanHasher, TextBlock

MAX_TOKENS = 16
# A segment is a candidate if it contains an anchor: a digit, an "@", a long uppercase token, or a
# token shortly after one of these words. Nothing else is scored, which keeps plain prose cheap.
CUE_WORDS = ("mr", "mrs", "ms", "dr", "name", "password", "secret", "token", "key")

_CONTEXT_TOKENS = 3
_LONG_TOKEN_LENGTH = 16
_MIN_CARD_DIGITS = 13
_TOKENS_PER_BATCH = 2048
_BATCH, _RATE = 32, 0.5


class Tokens:
    """A tokenized batch of texts, filtered to the tokens in or near a candidate segment."""

    def __init__(self, texts: Sequence[str]):
        # Pad both ends with sentinel texts so every real token has a full context window.
        block = TextBlock(
            ["\0"] * _CONTEXT_TOKENS + [*texts] + ["\0"] * _CONTEXT_TOKENS
        )
        self.origins = block.offsets[_CONTEXT_TOKENS:-_CONTEXT_TOKENS]
        same_token = (block.kinds[1:] >= DIGIT) & (block.kinds[:-1] >= DIGIT)
        non_space = block.kinds != SPACE
        starts = np.flatnonzero(non_space & ~np.append(False, same_token))
        ends = np.flatnonzero(non_space & ~np.append(same_token, False)) + 1
        hasher = block.caseless_hasher()
        hashes = hasher(starts, ends)

        is_anchor = self._anchors(block, starts, ends, hashes)
        radius = MAX_TOKENS + _CONTEXT_TOKENS
        anchor_cumsum = counts_to_offsets(np.pad(is_anchor, radius))
        nearby = np.flatnonzero(
            anchor_cumsum[2 * radius + 1 :] > anchor_cumsum[: len(is_anchor)]
        )
        self.starts = starts[nearby]
        self.ends = ends[nearby]
        self._words = hashes[nearby]
        self.owners = np.searchsorted(self.origins, self.starts, "right") - 1
        self._anchors_before = counts_to_offsets(is_anchor[nearby])
        self._lines = np.searchsorted(
            np.flatnonzero(block.points == ord("\n")), self.starts
        )
        self._spaced = ~non_space[self.starts - 1]
        self._openings = hasher(self.starts, np.minimum(self.starts + 4, self.ends))
        self._describe(block)

    def __len__(self) -> int:
        return len(self.starts)

    @staticmethod
    def _anchors(
        block: TextBlock, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ):
        is_anchor = (ends - starts >= _LONG_TOKEN_LENGTH) & (
            block.kinds[ends - 1] == UPPER
        )
        trigger_positions = np.flatnonzero(
            (block.kinds == DIGIT) | (block.points == ord("@"))
        )
        is_anchor[np.searchsorted(ends, trigger_positions, "right")] = True
        cues = TextBlock(CUE_WORDS)
        is_cue = np.isin(
            hashes, cues.caseless_hasher()(cues.offsets[:-1], cues.offsets[1:] - 1)
        )
        for distance in range(1, _CONTEXT_TOKENS + 1):
            is_anchor[distance:] |= is_cue[:-distance]
        is_anchor[-_CONTEXT_TOKENS:] = False
        return is_anchor

    def _describe(self, block: TextBlock) -> None:
        """Precompute token shape features and prefix sums for constant-time span counts."""
        lengths = self.ends - self.starts
        offsets = counts_to_offsets(lengths)
        positions = concat_ranges(self.starts, lengths)
        kinds = block.kinds[positions]
        code_points = block.points[positions].astype(np.int64)

        def prefix_sums(values: np.ndarray) -> np.ndarray:
            return counts_to_offsets(values)[offsets]

        self._digits, self._letters = prefix_sums(kinds == DIGIT), prefix_sums(
            kinds >= UPPER
        )
        has_kind = [
            np.diff(prefix_sums(kinds == kind)) > 0 for kind in (DIGIT, UPPER, LOWER)
        ]
        kind_mask = has_kind[0] + 2 * has_kind[1] + 4 * has_kind[2]
        first_char = code_points[offsets[:-1]]
        self._forms = np.where(kind_mask, kind_mask, first_char + 8)
        length_bucket = np.searchsorted([4, 5, 8, 16, 20, 21, 32], lengths, "right")
        size = np.where(
            kind_mask == 1,
            lengths,
            length_bucket * (has_kind[0] | (lengths >= _LONG_TOKEN_LENGTH)),
        )
        self._shapes = combine_hashes(self._forms, size)
        self._form_run = SpanHasher(combine_hashes(self._forms, self._spaced))
        self._shape_run = SpanHasher(combine_hashes(self._shapes, self._spaced))
        self._marks = [prefix_sums(code_points == ord(char)) for char in "@.:-"]
        self._spaces = counts_to_offsets(self._spaced)

        digits = np.where(kinds == DIGIT, code_points % 16, 0)
        even = counts_to_offsets(kinds == DIGIT)[:-1] % 2 == 0
        doubled = 2 * digits - 9 * (digits > 4)
        self._luhn = np.stack(
            [prefix_sums(np.where(mask, doubled, digits)) for mask in (even, ~even)]
        )
        leading = [digits.take(offsets[:-1] + i, mode="clip") for i in range(3)]
        exceeds_octet = (lengths > 3) | (lengths == 3) & (
            np.dot([100, 10, 1], leading) > 255
        )
        self._large = counts_to_offsets((kind_mask == 1) & exceeds_octet)

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (first, last) token indices for single-line segments with an anchor."""
        for start in range(0, len(self), _TOKENS_PER_BATCH):
            first = np.arange(start, min(start + _TOKENS_PER_BATCH, len(self))).repeat(
                MAX_TOKENS
            )
            last = first + np.arange(len(first)) % MAX_TOKENS
            first = first[last < len(self)]
            last = last[last < len(self)]
            has_anchor = self._anchors_before[last + 1] > self._anchors_before[first]
            is_candidate = has_anchor & (self._lines[first] == self._lines[last])
            yield first[is_candidate], last[is_candidate]

    def covering(
        self, spans: Sequence[Sequence[Span]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the first and last token overlapping each span of each text."""
        bounds = [
            (offset + span.start, offset + span.end)
            for offset, text_spans in zip(self.origins.tolist(), spans)
            for span in text_spans
        ]
        starts, ends = np.array(bounds, np.int64).reshape(-1, 2).T
        return (
            np.searchsorted(self.ends, starts, "right"),
            np.searchsorted(self.starts, ends) - 1,
        )

    def features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return feature hashes with one row per template and one column per segment."""

        def clipped_count(prefix_sums: np.ndarray, limit: int) -> np.ndarray:
            return np.minimum(prefix_sums[last + 1] - prefix_sums[first], limit)

        def context(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
            return values[indices] * (self._lines[indices] == self._lines[first])

        forms = self._forms
        words = self._words
        attached = ~self._spaced
        shape = combine_hashes(
            self._shapes[first], self._shape_run(first + 1, last + 1)
        )
        form = combine_hashes(forms[first], self._form_run(first + 1, last + 1))
        digits = clipped_count(self._digits, 24)
        letters = clipped_count(self._letters, 1)
        parity = self._digits[last + 1] % 2
        checksum = (self._luhn[parity, last + 1] - self._luhn[parity, first]) % 10
        luhn_valid = (checksum == 0) & (digits >= _MIN_CARD_DIGITS) & (letters == 0)
        spaces = np.minimum(self._spaces[last + 1] - self._spaces[first + 1], 6)
        punct_counts = [clipped_count(prefix_sums, 8) for prefix_sums in self._marks]
        next_attached = [context(attached, last + distance) for distance in (1, 2)]
        prev_word = context(words, first - 1)
        prev2_word = context(words, first - 2)
        templates = [
            (np.zeros_like(first),),
            (shape, luhn_valid),
            (form,),
            (form, clipped_count(self._large, 1)),
            (digits, letters, luhn_valid),
            (*punct_counts, spaces, letters, digits > 0),
            (punct_counts[0], spaces > 0, context(forms, last - 1), forms[last]),
            (context(forms, first - 1), attached[first], forms[first]),
            (forms[last], context(forms, last + 1), *next_attached),
            (attached[first], *next_attached),
            (prev2_word, prev_word, forms[first]),
            (context(words, first - 3), prev2_word, prev_word, first == last),
            (prev2_word, first == last),
            (forms[first], words[last], first == last),
            (self._openings[first], np.minimum(last - first, 3)),
        ]
        return np.stack(
            [combine_hashes(*parts, i) for i, parts in enumerate(templates)]
        )


@dataclass(frozen=True)
class SemiMarkovCRF:
    """A CRF whose ``weights`` have a row per feature, a final zero row, and a column per label.

    ``adjacent`` holds the transition scores between adjacent entities. Non-entity tokens score 0.
    """

    kinds: tuple[str, ...]
    features: SortedHashIndex
    weights: np.ndarray
    adjacent: np.ndarray

    def find(
        self, tokens: Tokens, fixed_spans: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Return each text's highest-scoring entities that do not overlap its ``fixed_spans``."""
        masked = np.zeros(len(tokens), bool)
        for first, last in zip(*tokens.covering(fixed_spans)):
            masked[first : last + 1] = True
        masked_cumsum = counts_to_offsets(masked)

        # Prune segments that cannot improve a path even with the best transition on both sides.
        threshold = -2 * max(self.adjacent.max(), 0)
        segments = []
        for first, last in tokens.candidates():
            unmasked = masked_cumsum[last + 1] == masked_cumsum[first]
            first, last = first[unmasked], last[unmasked]
            scores = self.scores(self.rows_of(tokens.features(first, last)))
            rows, labels = np.nonzero(scores > threshold)
            columns = (last[rows], first[rows], labels, scores[rows, labels])
            segments += zip(*(column.tolist() for column in columns))

        segments_by_text = [[] for _ in fixed_spans]
        for segment in sorted(segments):
            segments_by_text[tokens.owners[segment[0]]].append(segment)
        return [
            [
                Span(
                    self.kinds[label],
                    int(tokens.starts[first] - offset),
                    int(tokens.ends[last] - offset),
                )
                for last, first, label, _ in viterbi_decode(
                    text_segments, self.adjacent
                )
            ]
            for offset, text_segments in zip(tokens.origins, segments_by_text)
        ]

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        return self.features.find(hashes.ravel()).astype(np.int32).reshape(hashes.shape)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(template, axis=0) for template in rows)


def viterbi_decode(segments: list[tuple], transitions: np.ndarray) -> list[tuple]:
    """Run semi-Markov Viterbi over sorted (last token, first token, label, score) segments."""
    ends = [segment[0] for segment in segments]
    paths = []
    prefix_best = [(0.0, -1)]
    for i, (_, first, label, score) in enumerate(segments):
        lo, hi = bisect_left(ends, first - 1), bisect_left(ends, first)
        candidates = [
            (paths[j][0] + transitions[segments[j][2], label], j) for j in range(lo, hi)
        ]
        prev_score, backpointer = max([prefix_best[lo], *candidates])
        paths.append((prev_score + score, backpointer))
        prefix_best.append(
            max(prefix_best[-1], (prev_score + score, i), key=lambda path: path[0])
        )
    best_path, i = [], prefix_best[-1][1]
    while i >= 0:
        best_path.append(segments[i])
        i = paths[i][1]
    return best_path[::-1]


def compute_expectations(
    text_ids: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on short texts for segment marginals and expected transition counts."""
    steps = last.max() + 1
    shape = (text_ids.max() + 1, len(transitions) + 1)
    exp_transitions = np.exp(np.pad(transitions, (0, 1)))
    # The last state is a single token outside any entity.
    potential = np.zeros((steps, MAX_TOKENS, *shape))
    potential[:, 0, :, -1] = 1
    potential[first, last - first, text_ids, :-1] = exp_scores = np.exp(
        scores, dtype=np.float64
    )

    forward, backward = np.zeros((2, steps + MAX_TOKENS, *shape))
    incoming, outgoing = np.zeros((2, steps, *shape))
    forward[0, :, -1] = backward[steps] = 1
    for step in range(steps):
        incoming[step] = forward[step] @ exp_transitions
        forward[step + 1 : step + 1 + MAX_TOKENS] += incoming[step] * potential[step]
    for step in reversed(range(steps)):
        outgoing[step] = (
            potential[step] * backward[step + 1 : step + 1 + MAX_TOKENS]
        ).sum(0)
        backward[step] = outgoing[step] @ exp_transitions.T

    norm = forward[steps].sum(1, keepdims=True)
    marginals = (
        exp_scores
        * (incoming[first, text_ids] * backward[last + 1, text_ids] / norm[text_ids])[
            :, :-1
        ]
    )
    transition_counts = exp_transitions * np.tensordot(
        forward[:steps] / norm, outgoing, [(0, 1), (0, 1)]
    )
    return marginals, transition_counts[:-1, :-1]


def fit_crf(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    epochs: int = 3,
) -> SemiMarkovCRF:
    """Fit a CRF to short labelled snippets by maximum likelihood, using AdaGrad.

    Spans that are not candidate segments (e.g. too long) cannot be learned and are ignored.
    """
    batches = [
        _build_training_batch(examples[i : i + _BATCH], kinds)
        for i in range(0, len(examples), _BATCH)
    ]
    batches = [batch for batch in batches if batch]
    batch_hashes = [
        np.zeros(0, np.uint64),
        *(np.unique(hashes) for _, hashes, _, _ in batches),
    ]
    hashes, counts = np.unique(np.concatenate(batch_hashes), return_counts=True)
    features = SortedHashIndex(hashes[counts > (len(batches) > 1)])
    weights = np.zeros((len(features) + 1, len(kinds)), np.float32)
    model = SemiMarkovCRF(
        tuple(kinds), features, weights, np.zeros((len(kinds), len(kinds)))
    )
    batches = [
        (positions, model.rows_of(hashes), *targets)
        for positions, hashes, *targets in batches
    ]
    for _, rows, _, _ in batches[:1]:
        weights[rows[0, 0]] = -5

    accumulators = [np.full_like(param, 0.1) for param in (weights, model.adjacent)]
    for positions, rows, true_segments, true_transitions in batches * epochs:
        marginals, expected_transitions = compute_expectations(
            *positions, model.scores(rows), model.adjacent
        )
        errors = np.tile((marginals - true_segments).T, len(rows))
        weight_grad = np.column_stack(
            [np.bincount(rows.ravel(), error, len(weights)) for error in errors]
        )
        weight_grad[-1] = 0
        gradients = (
            weight_grad.astype(np.float32),
            expected_transitions - true_transitions,
        )
        for param, grad, accumulator in zip(
            (weights, model.adjacent), gradients, accumulators
        ):
            accumulator += grad**2
            param -= _RATE * grad / np.sqrt(accumulator)
    return model


def _build_training_batch(
    examples: Sequence[tuple[str, Sequence[Span]]], kinds: Sequence[str]
) -> tuple | None:
    """Return candidate positions and features with ground-truth labels and transition counts."""
    texts, spans = zip(*examples)
    tokens = Tokens(texts)
    if not len(tokens):
        return None
    first, last = map(np.concatenate, zip(*tokens.candidates()))
    labels = [kinds.index(span.kind) for text_spans in spans for span in text_spans]
    true_segments = np.zeros((len(first), len(kinds)), bool)
    for start, end, label in zip(*tokens.covering(spans), labels):
        true_segments[(first == start) & (last == end), label] = True

    text_ids = tokens.owners[first]
    true_transitions = np.zeros((len(kinds), len(kinds)))
    for (a, label_a), (b, label_b) in pairwise(np.argwhere(true_segments)):
        true_transitions[label_a, label_b] += (
            last[a] + 1 == first[b] and text_ids[a] == text_ids[b]
        )
    text_starts = np.searchsorted(tokens.owners, text_ids)
    positions = (text_ids, first - text_starts, last - text_starts)
    return positions, tokens.features(first, last), true_segments, true_transitions
