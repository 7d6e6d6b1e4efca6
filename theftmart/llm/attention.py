"""A small causal self-attention language model in NumPy, with manual backpropagation.

It has one layer: embeddings, an attention head with a learnt relative position bias, a feed-forward
network, and a hierarchical softmax that predicts a subword class and then a member of that class.

Each text is split into blocks of ``STRIDE`` tokens. A block attends to a window made of itself and
the previous block, so windows overlap by half, every token is scored exactly once, and all windows
in a batch are processed together in a few matrix multiplications.
"""

import math
from dataclasses import dataclass
from itertools import compress, pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from theftmart.llm.arrays import counts_to_offsets, concat_ranges

STRIDE = 16

_DISTANCES = STRIDE + np.arange(STRIDE)[:, None] - np.arange(2 * STRIDE)
_CAUSAL_MASK = (_DISTANCES >= 0).astype(np.float32)
_IGNORE_INDEX = -1
# The rarest subwords, which make up this fraction of the training tokens, share one weight row.
_RARE_SHARE = 0.0005


def fast_exp(values: np.ndarray) -> np.ndarray:
    """Approximate ``exp`` by linear interpolation between powers of two (Schraudolph, 1999).

    Overwrites its input. It is several times faster than the exact function, and softmax normalises
    by the sum of the same approximate values, so the model's probabilities still sum to 1.
    """
    values.clip(-30, 30, out=values)
    values *= 2**23 / math.log(2)
    values += 127 * 2**23
    return values.astype(np.int32).view(np.float32)


def raise_malloc_trim_threshold() -> None:
    """Stop malloc from releasing memory to the OS and requesting it again for every batch.

    The trim threshold is twice the largest block freed so far, counting blocks up to 32 MiB.
    """
    np.empty(31 * 1024 * 1024, np.uint8)


class Blocks(NamedTuple):
    """Input and target weight-row indices per block. ``opens`` flags each text's first block."""

    inputs: np.ndarray
    targets: np.ndarray
    opens: np.ndarray

    def runs(self, starts: np.ndarray, length: int) -> "Blocks":
        """Build a batch of runs of consecutive blocks, each preceded by a context-only block.

        Each run is one row. Runs that extend past the last block are padded with ignored targets.
        """
        indices = starts[:, None] + np.arange(
            -1, min(length, len(self.opens) - starts.min())
        )
        inputs, targets, is_text_start = (
            arr.take(indices, axis=0, mode="clip") for arr in self
        )
        targets[indices >= len(self.opens)] = _IGNORE_INDEX
        return Blocks(inputs, targets, is_text_start)


@dataclass(frozen=True)
class Network:
    """The model architecture. Parameters are one flat vector, which makes them easy to average.

    ``rows`` maps subwords to weight rows in frequency order, and ``classes`` maps rows to classes.
    Rare subwords share the last row; ``within_row`` holds each one's log probability within it.
    """

    width: int
    rows: np.ndarray
    within_row: np.ndarray
    classes: np.ndarray
    shares: np.ndarray

    @classmethod
    def for_counts(cls, counts: np.ndarray, width: int) -> "Network":
        """Build a network from subword counts. The last id is both the EOS and the BOS token."""
        by_count = np.argsort(-counts, kind="stable")
        common = by_count[
            counts_to_offsets(counts[by_count])[:-1] < (1 - _RARE_SHARE) * counts.sum()
        ]
        rows = np.full(len(counts), len(common))
        rows[common] = np.arange(len(common))
        smoothed = counts + 0.01
        row_totals = np.bincount(rows, smoothed)
        row_freqs = row_totals / row_totals.sum()
        # Classes with equal sums of sqrt(frequency) minimise the average size of the two softmaxes.
        classes = (np.sqrt(row_freqs).cumsum() - np.sqrt(row_freqs)).astype(np.int16)
        return cls(width, rows, np.log(smoothed / row_totals[rows]), classes, row_freqs)

    def parts(self, parameters: np.ndarray) -> SimpleNamespace:
        """Split a flat vector into named views. Output weights store their bias as the last column."""
        shapes = self._shapes()
        chunks = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in shapes.values()])
        )
        views = {
            name: chunk.reshape(shape)
            for (name, shape), chunk in zip(shapes.items(), chunks)
        }
        return SimpleNamespace(**views)

    def initial_parameters(self) -> np.ndarray:
        """Initialise the parameters to predict the unigram distribution, regardless of context."""
        size = sum(map(math.prod, self._shapes().values()))
        parameters = np.random.default_rng(0).normal(0, 0.1, size).astype(np.float32)
        weights = self.parts(parameters)
        class_freqs = np.bincount(self.classes, self.shares)
        weights.embedding *= 4
        weights.distance[:] = -0.5 * np.abs(np.arange(2 * STRIDE) - 1).clip(max=6)
        weights.to_class[:] = weights.to_row[:] = 0
        weights.to_class[:, -1] = np.log(class_freqs)
        weights.to_row[:, -1] = np.log(self.shares / class_freqs[self.classes])
        return parameters

    def blocks(self, ids: np.ndarray, counts: np.ndarray) -> Blocks:
        """Split each text into padded blocks. ``counts`` holds the text lengths, including EOS."""
        block_offsets = counts_to_offsets(-(-counts // STRIDE))
        targets = np.full(block_offsets[-1] * STRIDE, _IGNORE_INDEX, np.int32)
        targets[concat_ranges(block_offsets[:-1] * STRIDE, counts)] = self.rows.astype(
            np.int32
        ).take(ids)
        inputs = np.roll(targets, 1).clip(min=0).reshape(-1, STRIDE)
        inputs[block_offsets[:-1], 0] = self.rows[-1]
        is_text_start = np.zeros(len(inputs), bool)
        is_text_start[block_offsets[:-1]] = True
        return Blocks(inputs, targets.reshape(-1, STRIDE), is_text_start)

    def log_probabilities(
        self,
        parameters: np.ndarray,
        ids: np.ndarray,
        counts: np.ndarray,
        batch_blocks: int = 512,
    ) -> np.ndarray:
        """Return the natural log probability of each text."""
        raise_malloc_trim_threshold()
        blocks = self.blocks(ids, counts)
        weights = self.parts(parameters)
        starts = np.arange(0, len(blocks.opens), batch_blocks)[:, None]
        probs = np.concatenate(
            [self.run(weights, blocks.runs(start, batch_blocks)) for start in starts]
        )
        log_probs = np.log(probs) + self.within_row.take(ids)
        return np.add.reduceat(log_probs, counts_to_offsets(counts)[:-1])

    def run(
        self,
        weights: SimpleNamespace,
        batch: Blocks,
        slopes: SimpleNamespace | None = None,
    ) -> np.ndarray:
        """Return each target's probability, writing log-loss gradients to ``slopes`` if given."""
        width, targets = self.width, batch.targets[:, 1:]
        embedded = weights.embedding.take(batch.inputs, axis=0)
        windows = as_strided(
            embedded, (*targets.shape[:2], 2 * STRIDE, width), embedded.strides
        )
        current = embedded[:, 1:].reshape(-1, width)

        # With one head, the query and key projections can be fused into a single matrix.
        queries = (weights.embedding @ weights.query).take(batch.inputs[:, 1:], axis=0)
        attention = fast_exp(
            _add_in_place(queries @ windows.mT, weights.distance[_DISTANCES])
        )
        attention *= _CAUSAL_MASK
        attention[batch.opens[:, 1:], :, :STRIDE] = 0
        attention *= 1 / _row_sums(attention)
        context = (attention @ windows).reshape(-1, width)
        residual = _add_in_place(context @ weights.value, current)
        ffn_hidden = residual @ weights.widen
        ffn_hidden.clip(0, np.inf, out=ffn_hidden)
        hidden = _add_in_place(ffn_hidden @ weights.narrow, residual)

        probs, d_hidden = self._predict(weights, hidden, targets.ravel(), slopes)
        if slopes is None:
            return probs

        slopes.narrow[:] = (d_hidden.T @ ffn_hidden).T
        d_ffn_hidden = d_hidden @ weights.narrow.T
        d_ffn_hidden *= ffn_hidden > 0
        slopes.widen[:] = residual.T @ d_ffn_hidden
        d_residual = _add_in_place(d_ffn_hidden @ weights.widen.T, d_hidden)
        slopes.value[:] = context.T @ d_residual
        d_context = (d_residual @ weights.value.T).reshape(queries.shape)
        d_scores = d_context @ windows.mT
        d_scores -= _row_sums(d_context * context.reshape(d_context.shape))
        d_scores *= attention
        slopes.distance[:] = np.bincount(
            np.abs(_DISTANCES).ravel(), d_scores.sum((0, 1)).ravel()
        )
        d_queries = (d_scores @ windows).reshape(-1, width)
        slopes.query[:] = current.T @ d_queries
        d_windows = _add_in_place(attention.mT @ d_context, d_scores.mT @ queries)

        d_current = _add_in_place(d_queries @ weights.query.T, d_residual).reshape(
            queries.shape
        )
        d_embedded = np.empty_like(embedded)
        d_embedded[:, 0] = 0
        np.add(d_current, d_windows[:, :, STRIDE:], out=d_embedded[:, 1:])
        d_embedded[:, :-1] += d_windows[:, :, :STRIDE]
        flat_idx = (
            np.arange(weights.embedding.size)
            .reshape(-1, width)
            .take(batch.inputs, axis=0)
        )
        slopes.embedding[:] = 0
        np.add.at(slopes.embedding.ravel(), flat_idx.ravel(), d_embedded.ravel())
        return probs

    def _predict(
        self,
        weights: SimpleNamespace,
        hidden: np.ndarray,
        targets: np.ndarray,
        slopes: SimpleNamespace | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute the hierarchical softmax, sorting targets by class to use one matmul per class.

        The per-class logits share one flat buffer, so the remaining steps run only once.
        """
        num_classes = len(weights.to_class)
        # Ignored targets get a sentinel class beyond the last, so they sort to the end.
        classes = (
            np.append(self.classes, num_classes)
            .astype(np.min_scalar_type(num_classes))
            .take(targets)
        )
        order = np.argsort(classes, kind="stable")
        class_ids = np.arange(num_classes + 1, dtype=classes.dtype)
        target_offsets = classes.searchsorted(class_ids, sorter=order)
        row_offsets = self.classes.searchsorted(class_ids)
        valid_idx = order[: target_offsets[-1]]
        sizes = np.diff(target_offsets)
        states = np.empty((self.width + 1, len(valid_idx)), hidden.dtype)
        states[:-1], states[-1] = hidden.take(valid_idx, axis=0).T, 1

        class_exp = fast_exp(weights.to_class @ states)
        class_idx = concat_ranges(
            np.arange(num_classes) * len(valid_idx) + target_offsets[:-1], sizes
        )
        class_totals = class_exp.sum(0)
        class_probs = class_exp.take(class_idx) / class_totals

        logit_offsets = counts_to_offsets(np.diff(row_offsets) * sizes)
        class_slices = list(
            compress(
                zip(
                    *map(
                        _offsets_to_slices, (target_offsets, row_offsets, logit_offsets)
                    ),
                    sizes.tolist()
                ),
                sizes,
            )
        )
        row_exp = np.empty(logit_offsets[-1], hidden.dtype)
        totals = np.empty_like(class_totals)
        for group, rows, span, size in class_slices:
            np.matmul(
                weights.to_row[rows],
                states[:, group],
                out=row_exp[span].reshape(-1, size),
            )
        row_exp = fast_exp(row_exp)
        for group, _, span, size in class_slices:
            np.add.reduce(row_exp[span].reshape(-1, size), out=totals[group])
        target_idx = targets.take(valid_idx) * sizes.repeat(sizes)
        target_idx += concat_ranges(
            logit_offsets[:-1] - row_offsets[:-1] * sizes, sizes
        )
        target_exp = row_exp.take(target_idx)

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        sorted_probs = np.multiply(class_probs, target_exp / totals, dtype=np.float64)
        probs = sorted_probs.take(inverse_order[inverse_order < len(valid_idx)])
        if slopes is None:
            return probs, None

        class_exp *= 1 / class_totals
        class_exp.put(class_idx, class_probs - 1)
        slopes.to_class[:], slopes.to_row[:] = class_exp @ states.T, 0
        # The within-class logit gradients stay unnormalised; scale the states by 1 / totals instead.
        row_exp.put(target_idx, target_exp - totals)
        inv_totals = 1 / totals
        states *= inv_totals
        d_states = np.empty_like(states[:-1])
        for group, rows, span, size in class_slices:
            d_logits = row_exp[span].reshape(-1, size)
            np.matmul(d_logits, states[:, group].T, out=slopes.to_row[rows])
            np.matmul(weights.to_row[rows, :-1].T, d_logits, out=d_states[:, group])
        d_states *= inv_totals
        d_states += weights.to_class[:, :-1].T @ class_exp
        d_hidden_sorted = np.empty_like(hidden)
        d_hidden_sorted[: len(valid_idx)], d_hidden_sorted[len(valid_idx) :] = (
            d_states.T,
            0,
        )
        return probs, d_hidden_sorted.take(inverse_order, axis=0)

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        width, num_rows = self.width, len(self.classes)
        return {
            "embedding": (num_rows, width),
            "query": (width, width),
            "value": (width, width),
            "distance": (2 * STRIDE,),
            "widen": (width, 2 * width),
            "narrow": (2 * width, width),
            "to_class": (int(self.classes[-1]) + 1, width + 1),
            "to_row": (num_rows, width + 1),
        }


def _add_in_place(out: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Add ``other`` to ``out`` in place and return it. ``out`` must not be referenced elsewhere."""
    out += other
    return out


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matmul, which is much faster than ``sum`` for a short axis."""
    ones = np.ones(values.shape[-1], values.dtype)
    return (values.reshape(-1, len(ones)) @ ones).reshape(*values.shape[:-1], 1)


def _offsets_to_slices(offsets: np.ndarray) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(offsets.tolist())]


class AdamTrainer:
    """Incrementally trains a copy of the parameters with Adam, one chunk of texts at a time."""

    _RUN_BLOCKS = 16

    def __init__(
        self, network: Network, parameters: np.ndarray, batch_tokens: int, rate: float
    ):
        # A plain copy would keep an unpickled dtype object, which makes ``add.at`` far slower.
        self.network = network
        self.parameters = parameters.astype(np.float32)
        self.tokens = 0
        self._gradient, self._mean, self._square = np.zeros(
            (3, len(parameters)), np.float32
        )
        self._runs_per_batch = max(batch_tokens // (self._RUN_BLOCKS * STRIDE), 1)
        self._rate, self._steps = rate, 0

    def learn(self, ids: np.ndarray, counts: np.ndarray) -> None:
        """Train for one pass over the tokens, shuffling block runs so batches mix many texts."""
        raise_malloc_trim_threshold()
        blocks = self.network.blocks(ids, counts)
        weights = self.network.parts(self.parameters)
        grads = self.network.parts(self._gradient)
        starts = np.arange(0, len(blocks.opens), self._RUN_BLOCKS)
        np.random.default_rng(self._steps).shuffle(starts)
        for batch_starts in np.array_split(
            starts, max(len(starts) // self._runs_per_batch, 1)
        ):
            self.network.run(
                weights, blocks.runs(batch_starts, self._RUN_BLOCKS), grads
            )
            self._step()
        self.tokens += len(ids)

    def _step(self) -> None:
        self._steps += 1
        # The epsilon stops the moment estimates of unused rows from decaying into slow subnormals.
        gradient = self._gradient + 1e-9
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.8**self._steps)
        )
        self.parameters -= step_size * self._mean / (np.sqrt(self._square) + 0.01)
