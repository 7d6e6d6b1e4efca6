"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized to the shared scratch
directory, so losing an executor only requires recomputing part of one stage. Both classifiers are
trained on the original, unfiltered labelled documents in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from theftmart.llm.corpus import read_corpus_table, training_labels
from theftmart.llm.near_duplicates import drop_near_duplicates
from theftmart.llm.packing import pack_documents
from theftmart.llm.pii import fit_pii, redact_pii
from theftmart.llm.quality import fit_quality_model, filter_by_quality
from theftmart.llm.toxicity import drop_toxic, fit_toxicity_from_labels
from theftmart.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents the rule ensemble classifies as high quality. Null text is treated as empty."""
    labelled_docs = read_corpus_table(spark, sf_dir, "documents")
    return filter_by_quality(
        docs,
        fit_quality_model(labelled_docs, training_labels(spark, sf_dir, "quality")),
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the span tagger classifies as toxic. Null and empty texts are kept."""
    labelled_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs,
        fit_toxicity_from_labels(
            labelled_docs, training_labels(spark, sf_dir, "toxic")
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    return redact_pii(docs, fit_pii(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences. Null or empty text yields only an EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return each piece's sequence and offset."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"after-{name}")
    return docs
