"""Detect and redact personally identifiable information (PII).

Validated regex patterns detect the simple cases and always take precedence. A semi-Markov CRF adds
what they miss: national phone formats, short card numbers, IPv6, social security and bank account
numbers, secrets, names after a title, and street addresses. Both run in one scan with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from theftmart.llm.arrays import SortedHashIndex
from theftmart.llm.corpus import fit_on_executor, read_corpus_table, spread
from theftmart.llm.pii_examples import FORMATS, make_examples
from theftmart.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from theftmart.llm.semi_markov import SemiMarkovCRF, Tokens, fit_crf
from theftmart.llm.texts import map_texts, sanitize_text

_SPANS_TYPE = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, by_pattern: BOOLEAN>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class PiiModel:
    """Combines regex patterns with a CRF fitted by :func:`fit_pii` or on annotated snippets."""

    field: SemiMarkovCRF

    def spans(self, text: Column | str) -> Column:
        """Return an array of PII spans with ``kind``, ``start``, ``end`` and ``by_pattern``.

        Offsets are in code points and ``end`` is exclusive. Spans are sorted by kind (pattern kinds
        first), then by start. A null or empty text has no spans. Pattern matches of different kinds
        may overlap; CRF spans never overlap another span.
        """
        return map_texts(
            lambda texts: pa.array(self._find(texts), _ARROW_SPANS_TYPE),
            text,
            _SPANS_TYPE,
        )

    def redacted(self, text: Column | str) -> Column:
        """Replace each span with a placeholder like "[EMAIL]"; return null if no PII is found."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            texts_with_spans = zip(texts, self._find(texts))
            redacted_texts = [
                _redact_spans(value.as_py(), spans) if spans else None
                for value, spans in texts_with_spans
            ]
            return pa.array(redacted_texts, pa.string())

        return map_texts(redact_batch, text, "STRING")

    def _find(self, texts: pa.Array) -> list[list[tuple]]:
        strings = texts.to_pylist()
        tokens = Tokens(strings)
        pattern_spans_by_text = [[] for _ in strings]
        # Every pattern requires a digit or "@", so only texts with candidate segments can match.
        for text_index in np.intersect1d(tokens.owners, np.arange(len(strings))):
            pattern_spans_by_text[text_index] = find_pattern_spans(strings[text_index])
        kind_order = [*PATTERN_KINDS, *self.field.kinds]
        return [
            sorted(
                [(*span, True) for span in pattern_spans]
                + [(*span, False) for span in crf_spans],
                key=lambda span: (kind_order.index(span[0]), span[1]),
            )
            for pattern_spans, crf_spans in zip(
                pattern_spans_by_text, self.field.find(tokens, pattern_spans_by_text)
            )
        ]


def fit_pii(
    docs: DataFrame,
    *,
    max_documents: int = 300,
    max_length: int = 10_000,
    num_examples: int = 3_000,
) -> PiiModel:
    """Fit the CRF without annotations, on ``num_examples`` synthetic snippets of corpus words.

    The words come from at most ``max_documents`` texts of up to ``max_length`` code points, sampled
    by hash. For an empty corpus, only a small default English vocabulary is used.
    """

    def fit(sample: pa.Table) -> tuple[np.ndarray, ...]:
        examples = make_examples(sorted(sample["text"].to_pylist()), num_examples)
        crf = fit_crf(examples, list(FORMATS))
        return crf.features.keys, crf.weights, crf.adjacent

    texts = docs.select(sanitize_text("text").alias("text")).filter(
        F.length("text") <= max_length
    )
    # Pre-filter by hash so that each task doesn't contribute a full sample of its own.
    sample_key = pmod(xxhash64("text"), lit(docs.count() + 1))
    sampled = (
        texts.filter(sample_key < 2 * max_documents)
        .distinct()
        .orderBy(sample_key, "text")
    )
    features, *weights = fit_on_executor(sampled.limit(max_documents), fit)
    return PiiModel(SemiMarkovCRF(tuple(FORMATS), SortedHashIndex(features), *weights))


def with_pii(docs: DataFrame, model: PiiModel, output_col: str = "pii") -> DataFrame:
    """Add or replace ``output_col`` with the :meth:`PiiModel.spans` of each row's ``text``."""
    return spread(docs).withColumn(output_col, model.spans("text"))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Redact ``text`` and update ``n_chars`` if present, preserving all rows and columns.

    Rows without PII, including those with a null text, are unchanged.
    """
    rows = spread(docs).select(
        struct("*").alias("row"), model.redacted("text").alias("new")
    )
    row = col("row").withField("text", coalesce("new", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("new").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return rows.select(row.alias("row")).select("row.*")


def summarise_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's pattern match counts by kind, match digest, and all ``spans`` as text."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[f] for f in Span._fields))
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("pii", lambda span: span["by_pattern"])
    return with_pii(docs.select("doc_id", "text"), model).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of the PII detected in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return summarise_pii(docs, fit_pii(docs))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    """Replace spans with placeholders, merging overlapping spans into the one that starts first."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
