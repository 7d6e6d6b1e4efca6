"""Train a classifier that predicts the manufacturer from a title.

The model is a decision list (Yarowsky, ACL 1994): every unigram and bigram is a feature that maps
to one manufacturer, and a title's most reliable feature determines the prediction. The model is a
table with one row per feature, so neither the vocabulary nor the label set has to fit in memory.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    explode,
    lit,
    size,
    struct,
    upper,
    zip_with,
)

from theftmart.functions.periods import Period, to_epoch
from theftmart.functions.text import words
from theftmart.operators.joins import lookup_join
from theftmart.operators.sizing import repartition_if_small
from theftmart.sources.scratch import new_scratch_path, write_result
from theftmart.sources.tables import read_table

# Pseudocount of negative examples per feature, so rare features score lower than common ones.
_SMOOTHING = 1.0


def _explode_title_features(df: DataFrame) -> DataFrame:
    """Return one row per feature, including an empty fallback that predicts the most common label."""
    tokenized = df.withColumn("words", words(upper("title")))
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda left, right: concat(left, lit(" "), right)
    )
    features = array_distinct(concat(array(lit("")), "words", array_compact(bigrams)))
    return tokenized.withColumn("clue", explode(features)).drop("words")


def fit_title_classifier(train_df: DataFrame) -> DataFrame:
    """Return each feature (``clue``) of the landed titles with its ``label`` and ``reliability``."""
    counts = (
        _explode_title_features(train_df).groupBy("clue", "manufacturer_name").count()
    )
    return counts.groupBy("clue").agg(
        F.max(struct("count", "manufacturer_name")).manufacturer_name.alias("label"),
        (F.max("count") / (F.sum("count") + _SMOOTHING)).alias("reliability"),
    )


def predict_manufacturers(df: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``title`` with the ``predicted`` manufacturer name. ``id`` must be unique."""
    group_columns = [name for name in df.columns if name != "title"]
    scored = lookup_join(_explode_title_features(df), model, ["clue"], spread_by=["id"])
    best_rule = F.max(struct("reliability", "label"))
    return scored.groupBy(group_columns).agg(best_rule.label.alias("predicted"))


def manufacturer_title_model(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = datetime(2020, 1, 1, tzinfo=UTC),
    target: str | None = None,
) -> DataFrame:
    """Train on thefts before ``train_until``, save the model, and predict on the later ones."""
    landed = repartition_if_small(read_table(spark, data_dir, "landed_bikes"), "id")
    is_training = Period(until=to_epoch(train_until)).holds()
    rules = fit_title_classifier(landed.filter(is_training))
    model = write_result(rules, target or new_scratch_path(spark, "title-model"))
    held_out = landed.filter(~is_training).selectExpr(
        "id", "manufacturer_name AS actual", "title"
    )
    return predict_manufacturers(held_out, model)
