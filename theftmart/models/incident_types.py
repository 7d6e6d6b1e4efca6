"""Classify reports as thefts from their text, since the type filter drops reports with no type."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, timestamp_seconds, transform

from theftmart.functions.dates import to_utc_timestamp_ntz
from theftmart.functions.periods import to_epoch
from theftmart.functions.text import words
from theftmart.operators.scope import has_incident_type
from theftmart.operators.sizing import repartition_if_small
from theftmart.sources.scratch import cached, new_scratch_path
from theftmart.sources.tables import read_table

# Feature hashing keeps the model size fixed, however large the vocabulary grows.
_NUM_FEATURES = 2**15


def _with_features(reports: DataFrame) -> DataFrame:
    """Add binary bag-of-words features, treating title and description words as distinct."""
    title_tokens = transform(words("title"), lambda word: concat(lit("title:"), word))
    tokenized = reports.withColumn("words", concat(title_tokens, words("description")))
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="words", outputCol="features"
    )
    return hashing_tf.transform(tokenized)


def train_theft_classifier(typed_reports: DataFrame) -> LogisticRegressionModel:
    labelled = _with_features(typed_reports).withColumn(
        "label", has_incident_type().cast("double")
    )
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, standardization=False, maxIter=30, tol=1e-3
    )
    with cached(labelled.select("features", "label")) as examples:
        return estimator.fit(examples)


def with_theft_probability(
    reports: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    scored = model.transform(_with_features(reports))
    probability = vector_to_array(col("probability"))[1]
    return scored.select(*reports.columns, probability.alias("theft_probability"))


def theft_type_model(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = datetime(2021, 9, 1, tzinfo=UTC),
    target: str | None = None,
) -> DataFrame:
    """Train on typed reports fetched before ``train_until``, save the model, and score the rest.

    If there is no training data, every report gets a probability of 0.5.
    """
    reports = repartition_if_small(
        read_table(spark, data_dir, "incidents"), "arrival_no"
    )
    cutoff = to_utc_timestamp_ntz(timestamp_seconds(lit(to_epoch(train_until))))
    is_training = col("type").isNotNull() & (col("fetched_at") < cutoff)
    training_reports = reports.filter(is_training)
    reports_to_score = reports.filter(~is_training)
    if training_reports.isEmpty():
        scored = reports_to_score.withColumn("theft_probability", lit(0.5))
    else:
        model_path = target or new_scratch_path(spark, "theft-classifier")
        train_theft_classifier(training_reports).save(model_path)
        scored = with_theft_probability(
            reports_to_score, LogisticRegressionModel.load(model_path)
        )
    return scored.select(
        "arrival_no", has_incident_type().alias("is_theft"), "theft_probability"
    )
