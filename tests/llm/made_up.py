"""Test data for the corpus tests. All text, including toxic language and PII, is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "Ünï  cödé  自転車 🚲\r\n　 end\x00 \x1c 's",
    "<|endoftext|> and <s> <|endoftext|>",
    "a" * 5_000,
    "very long text. " * 8_000,
]
# Also covers a null ID, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (20, "twice"),
    (20, "twice"),
    (20, "other"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "row",
    "digest",
    "node",
    "component",
    "class_id",
    "label",
    "new",
    "length",
]
TOXIC_WORDS = [
    stem + suffix
    for stem in ("grubb", "snarf")
    for suffix in ("er", "ing", "ish", "ock", "y")
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_WORDS = _SYLLABLES + [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_WORDS) + 1)]
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def words(seed: int, count: int) -> list[str]:
    return random.Random(seed).choices(_WORDS, _FREQUENCIES, k=count)


def prose(seed: int, count: int = 80) -> str:
    return " ".join(words(seed, count))


def junk(seed: int) -> str:
    tokens = words(seed, 30)
    variants = [
        " | ".join(tokens),
        " ".join(word for word in tokens for _ in range(6)),
        "!! ".join(tokens),
    ]
    return variants[seed % 3].upper() if seed % 3 == 2 else variants[seed % 3]


def rude(seed: int) -> str:
    tokens, rng = words(seed, 80), random.Random(seed)
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


def make_labelled_rows(count: int = 400) -> list[tuple[int, str, int, int]]:
    """Generate labelled rows of (doc_id, text, quality, toxic)."""
    categories = [(junk, 0, 0), (rude, 1, 1), *[(prose, 1, 0)] * 3]
    return [(i, categories[i % 5][0](i), *categories[i % 5][1:]) for i in range(count)]


def _make_documents_table(rows: list[tuple]) -> pa.Table:
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text, *_ in rows
    ]
    return pa.Table.from_pylist(records, _DOCUMENT_SCHEMA)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_make_documents_table(rows))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS}
    )


def write_corpus(
    output_dir: Path, labelled: list[tuple], unlabelled: list[tuple] = ()
) -> str:
    pq.write_table(
        _make_documents_table([*labelled, *unlabelled]),
        output_dir / "documents.parquet",
    )
    labels = [
        {"doc_id": doc_id, "quality": quality, "toxic": toxic}
        for doc_id, _, quality, toxic in labelled
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(pa.Table.from_pylist(labels, schema), output_dir / "labels.parquet")
    return str(output_dir)
