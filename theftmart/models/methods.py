"""Discover theft methods from bike descriptions, and label each theft with its method.

Words that co-occur only within a sentence are boilerplate, such as an appeal for witnesses. A
method is indicated by words that co-occur across sentences far more often than expected by chance.
Two words share an edge if their lift is close to the maximum for both, so a word common to several
methods is linked to none of them. The connected components of this word graph are the methods.

All counts are DataFrames over the full vocabulary. Lift is independent of a method's frequency, so
a rare method is detected once it has a few dozen descriptions.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from theftmart.operators.components import connected_components, relabel
from theftmart.operators.joins import lookup_join
from theftmart.operators.ordered import number_rows
from theftmart.operators.sizing import get_max_slices, repartition_if_small
from theftmart.sources.scratch import materialize
from theftmart.sources.tables import read_table

# Split sentences at 32 words and pair each with only the next two, so the cost stays linear.
_SENTENCE_PATTERN = r"(?:\p{L}++[^\p{L}.!?]*+){1,32}"
_MIN_COOCCURRENCES = 2
# Standard deviations subtracted from a count to lower-bound its lift, and the minimum such bound.
_DOUBT, _MIN_LIFT = 3, 1.2
_MIN_LIFT_RATIO = 0.8
# A keyword needs at least this share of the assigned descriptions containing it in one method.
_MIN_PURITY = 0.9
_WORDS_PER_METHOD_NAME = 6


def with_sentences(texts: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``description`` as ``sentences``: arrays of distinct words."""
    stop_words = lit(StopWordsRemover.loadDefaultStopWords("english"))

    def tokenize(sentence: Column) -> Column:
        tokens = array_distinct(regexp_extract_all(sentence, lit(r"\p{L}{3,}"), 0))
        return F.filter(tokens, lambda word: ~array_contains(stop_words, word))

    sentences = regexp_extract_all(lower("description"), lit(_SENTENCE_PATTERN), 0)
    return texts.select("id", transform(sentences, tokenize).alias("sentences"))


def discover_methods(texts: DataFrame) -> DataFrame:
    """Return each keyword (``word``) and its ``method``, given :func:`with_sentences` output.

    Methods are numbered from 1 by descending frequency and named by their ``method_words``.
    Descriptions are first assigned to methods using the word graph; any word specific to one
    method's descriptions then becomes a keyword too.
    """
    occurrences = _with_groups(
        _explode_distinct_words(texts), materialize(_build_word_edges(texts), "links")
    )
    assignments = _rank_groups(occurrences).selectExpr("id", "groups[0] AS method")
    assignments = materialize(assignments, "sorted-descriptions")

    method_sizes = assignments.groupBy("method").agg(count("*").alias("size"))
    counts = (
        occurrences.join(assignments, "id")
        .groupBy("word", "linked_to", "method")
        .count()
    )
    word_stats = counts.groupBy("word", "linked_to").agg(
        F.max(struct("count", "method")).alias("best"), F.sum("count").alias("total")
    )
    candidates = word_stats.filter(
        col("best.count") >= _MIN_PURITY * col("total")
    ).select("*", "best.*")
    with_sizes = lookup_join(candidates, method_sizes, ["method"], spread_by=["word"])
    prior = col("size") / lit(max(assignments.count(), 1))
    expected = col("total") * prior
    is_significant = col("count") > expected + _DOUBT * (
        1 + sqrt(expected * (1 - prior))
    )
    keywords = with_sizes.filter(is_significant | (col("linked_to") == col("method")))
    return _number_and_name_methods(
        materialize(keywords["word", "method", "count", "size"], "words")
    )


def label_methods(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Label each ``id`` with a ``method`` by majority vote of its keywords.

    ``confidence`` is the top vote share. The method is null if the description is missing or no
    method has a majority.
    """
    methods = keywords.select("word", "method")
    votes = lookup_join(
        _explode_distinct_words(texts), methods, ["word"], spread_by=["id"], how="inner"
    )
    counts = votes.groupBy("id", "method").count()
    predictions = counts.groupBy("id").agg(
        expr("if(2 * max(count) > sum(count), max_by(method, count), NULL) AS method"),
        expr("max(count) / sum(count) AS confidence"),
    )
    method_names = keywords.select("method", "method_words").distinct()
    labels = lookup_join(predictions, method_names, ["method"], spread_by=["id"])
    return texts.join(labels, "id", "left").select(
        "id", "method", "method_words", "confidence"
    )


def theft_method_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover theft methods from the landed descriptions, and label every theft."""
    landed = repartition_if_small(read_table(spark, data_dir, "landed_bikes"), "id")
    texts = materialize(with_sentences(landed), "sentences")
    return label_methods(texts, discover_methods(texts))


def _explode_distinct_words(texts: DataFrame) -> DataFrame:
    return texts.select(
        "id", explode(array_distinct(flatten("sentences"))).alias("word")
    )


def _build_word_edges(texts: DataFrame) -> DataFrame:
    """Return word hash pairs ``a``, ``b`` whose lift is significant and near both words' maxima."""
    hashed = transform(
        "sentences", lambda words: transform(words, lambda w: xxhash64(w))
    )
    sentence_pairs = expr(
        f"""flatten(transform(sentences, (own, n) -> transform(
        slice(sentences, n + 2, {_MIN_COOCCURRENCES}),
        other -> struct(array_except(own, other) AS ours, array_except(other, own) AS theirs))))"""
    )
    # Count each pair once per description. Repartitioning by id keeps the deduplication local.
    cooccurrences = (
        texts.select("id", hashed.alias("sentences"))
        .repartition(get_max_slices(texts.sparkSession), "id")
        .select("id", inline_outer(sentence_pairs))
        .select("id", explode("ours").alias("a"), "theirs")
        .select("id", "a", explode("theirs").alias("b"))
        .selectExpr("id", "least(a, b) AS a", "greatest(a, b) AS b")
    )
    pairs = materialize(cooccurrences.distinct().groupBy("a", "b").count(), "meetings")
    total = 2 * (pairs.agg(F.sum("count")).first()[0] or 0)

    frequent_pairs = pairs.filter(col("count") > _DOUBT**2)
    expected = col("of_a") / total * col("of_b")
    lifts = _with_endpoint_aggregates(frequent_pairs, pairs, F.sum("count")).select(
        "a",
        "b",
        (col("count") / expected).alias("lift"),
        ((col("count") - _DOUBT * sqrt("count")) / expected).alias("sure_lift"),
    )
    lifts = materialize(lifts.filter(col("sure_lift") >= _MIN_LIFT), "lifts")
    with_max_lifts = _with_endpoint_aggregates(lifts, lifts, F.max("sure_lift"))
    return with_max_lifts.filter(
        col("lift") >= _MIN_LIFT_RATIO * greatest("of_a", "of_b")
    )


def _with_endpoint_aggregates(
    pairs: DataFrame, all_pairs: DataFrame, aggregate: Column
) -> DataFrame:
    """Add ``of_a`` and ``of_b``: the aggregate over each endpoint's rows in ``all_pairs``."""
    endpoints = all_pairs.withColumn("end", explode(array("a", "b")))
    word_stats = materialize(
        endpoints.groupBy("end").agg(aggregate.alias("value")), "by-word"
    )
    for endpoint, other in ("ab", "ba"):
        pairs = lookup_join(
            pairs,
            word_stats.toDF(endpoint, f"of_{endpoint}"),
            [endpoint],
            spread_by=[other],
        )
    return pairs


def _with_groups(occurrences: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each word's group (its connected component) as ``linked_to``, and its vote ``weight``.

    Two groups that occur in mostly the same descriptions represent one method and are merged.
    """
    endpoints = edges.select("a", "of_a").union(edges.select("b", "of_b")).distinct()
    groups = connected_components(edges).join(endpoints.toDF("node", "lift"), "node")
    groups = groups.selectExpr("node", "component AS linked_to", "ln(lift) AS weight")
    hashed = occurrences.withColumn("node", xxhash64("word"))
    groups = materialize(groups, "groups")
    occurrences = materialize(
        lookup_join(hashed, groups, ["node"], spread_by=["id"]), "word-uses"
    )

    top_groups = _rank_groups(occurrences).selectExpr(
        "groups[0] AS a", "get(groups, 1) AS b"
    )
    pairs = top_groups.groupBy(
        expr("if(b < a, b, a) AS a"), expr("if(b < a, a, b) AS b")
    ).count()
    pairs = materialize(pairs, "leading-groups")
    overlaps = _with_endpoint_aggregates(pairs, pairs, F.sum("count"))
    merged = connected_components(overlaps.filter("2 * count > greatest(of_a, of_b)"))
    return relabel(occurrences, "linked_to", merged, "id")


def _rank_groups(occurrences: DataFrame) -> DataFrame:
    """Return each ``id`` with its words' ``groups``, sorted by descending total weight."""
    votes = occurrences.filter("linked_to IS NOT NULL").groupBy("id", "linked_to")
    group_weights = votes.agg(F.round(F.sum("weight"), 6).alias("weight"))
    ranked = sort_array(collect_list(struct("weight", "linked_to")), asc=False)
    return group_weights.groupBy("id").agg(ranked["linked_to"].alias("groups"))


def _number_and_name_methods(keywords: DataFrame) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("method").orderBy(desc("count"), "word")
    )
    top_words = keywords.withColumn("rank", rank).filter(
        col("rank") <= _WORDS_PER_METHOD_NAME
    )
    name = array_join(sort_array(collect_list(struct("rank", "word")))["word"], ", ")
    methods = top_words.groupBy("method", expr("-size AS rarity")).agg(
        name.alias("method_words")
    )
    numbered, _ = number_rows(
        materialize(methods, "methods"), ["rarity", "method"], "number"
    )
    named = lookup_join(keywords, numbered, ["method"], spread_by=["word"])
    return materialize(
        named.selectExpr("word", "int(number) AS method", "method_words"), "words"
    )
