"""Utilities for processing text as code point arrays and applying Arrow UDFs to string columns."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from theftmart.llm.arrays import (
    GOLDEN_GAMMA,
    iter_batch_slices,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
)

# Sized so that the arrays built from one chunk fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
# Per-row overhead, so that a chunk of empty texts is bounded too.
ROW_BYTES = 512

# Character classes. Values >= DIGIT are alphanumeric.
SPACE, SYMBOL, PUNCTUATION, DIGIT, UPPER, LOWER = range(6)
_PROSE_PUNCTUATION = "!\"'(),-.:;?¡¿«»–—‘’“”…、。！，？"


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase offset tables for the Basic Multilingual Plane."""
    code_points = np.arange(0x10000, dtype=np.uint32)
    characters = code_points.view("U1")
    kinds = np.full(len(code_points), SYMBOL, np.uint8)
    kinds[[ord(char) for char in _PROSE_PUNCTUATION]] = PUNCTUATION
    kinds[np.strings.isspace(characters)] = SPACE
    kinds[np.strings.isdecimal(characters)] = DIGIT
    is_letter = np.strings.isalpha(characters)
    kinds[is_letter] = np.where(np.strings.isupper(characters[is_letter]), UPPER, LOWER)
    return (
        kinds,
        np.strings.lower(characters).astype("U1").view(np.uint32) - code_points,
    )


_KINDS, _TO_LOWER = _build_character_tables()
_INVERSE_OF_GOLDEN = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span in constant time."""

    def __init__(self, values: np.ndarray):
        terms = _powers(GOLDEN_GAMMA, len(values))
        terms *= values + 1
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._rewind = _powers(_INVERSE_OF_GOLDEN, len(values) + 1)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._rewind[starts])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(base, count))


class Spans(NamedTuple):
    """Spans in a :class:`TextBlock`. Those of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return counts_to_parent_indices(self.counts)


class TextBlock:
    """A batch of texts stored as one code point array, with a newline after each text.

    Characters outside the Basic Multilingual Plane (mostly emoji) are classified as symbols.
    """

    def __init__(self, texts: Sequence[str]):
        self.points = to_code_points("\n".join([*texts, ""]))
        self.offsets = counts_to_offsets([len(text) + 1 for text in texts])
        self.kinds = _KINDS.take(self.points, mode="clip")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of true values in ``mask``, which must be false at newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Return the whitespace-delimited spans, including punctuation."""
        return self.runs(self.kinds != SPACE)

    def terms(self) -> Spans:
        """Return the spans of consecutive alphanumeric characters."""
        return self.runs(self.kinds >= DIGIT)

    def caseless_hasher(self) -> SpanHasher:
        return SpanHasher(self.points + _TO_LOWER.take(self.points, mode="clip"))


def sanitize_text(text: Column | str) -> Column:
    """Clean text for all operators: null becomes an empty string and invalid UTF-8 U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split an Arrow batch into size-limited row slices to bound per-task memory."""
    return iter_batch_slices(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, chunk_bytes
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF, producing one value per row."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in chunks(texts, chunk_bytes)]
        )

    return arrow_udf(apply, return_type)(sanitize_text(text))


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_string_array(
    offsets: np.ndarray, data, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string array from ``offsets`` and a ``data`` buffer without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data bytes. Inverse of :func:`to_string_array`."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
