"""Cluster near-duplicate documents using BagMinHash LSH and exact similarity verification.

Two texts are linked if the weighted Jaccard similarity of their word shingles meets a threshold,
and each connected component is a cluster. Exact duplicates are collapsed first. Texts that match on
a whole signature band share an LSH bucket, but a bucket is never expanded into all its pairs:

1. Every member is compared with the bucket's leader, its most representative member. This resolves
   a cluster of near duplicates of any size with one comparison per member.
2. Buckets that still contain several clusters go through an exact prefix filter (Xiao et al.,
   "Efficient similarity joins for near duplicate detection", 2008). The overlap of two texts is
   bounded by each text's suffix weight from their rarest common shingle, which prunes pairs that
   share only boilerplate. A candidate is dropped only if it is provably below the threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from theftmart.llm.bag_minhash import sketch, weighted_jaccard, weighted_shingles
from theftmart.llm.corpus import read_corpus_table, spread
from theftmart.llm.texts import sanitize_text
from theftmart.operators.components import connected_components, relabel
from theftmart.operators.joins import lookup_join, salted_join
from theftmart.operators.sizing import profile_keys
from theftmart.sources.scratch import materialize

# Maximum number of texts probed per passage before the component labels are updated.
_PROBES_AT_ONCE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH banding parameters.

    With the defaults, the probability that a pair shares no band is about 3e-6 at similarity 0.8
    and 4e-13 at similarity 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 5


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's minimum id) and ``class_size``.

    Null, empty and blank texts form one cluster. A text shorter than a shingle only matches texts
    with the same words. Rows with null or duplicate ids are counted; a cluster with only null ids
    has a null ``class_id``. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    sketches = _build_sketches(docs, config)
    clusters = _find_duplicate_clusters(docs, sketches, config)
    joined = lookup_join(sketches, clusters, ["digest"], spread_by=["node"])
    return joined.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row with the minimum id per :func:`cluster_near_duplicates` cluster.

    ``docs`` is read several times, so materialize it first if it is expensive to compute.
    """
    clusters = _find_duplicate_clusters(docs, _build_sketches(docs, config), config)
    wrapped = docs.select(
        struct("*").alias("row"), "doc_id", _text_digest().alias("digest")
    )
    joined = lookup_join(wrapped, clusters, ["digest"], spread_by=["doc_id"])
    min_id_rows = joined.filter("component IS NOT NULL AND doc_id <=> class_id")
    deduplicated = min_id_rows.groupBy("component").agg(first("row").alias("row"))
    return (
        joined.filter("component IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's near-duplicate cluster, using 5-word shingles and threshold 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def _text_digest() -> Column:
    return substring(unhex(sha2(sanitize_text("text"), 256)), 1, 16)


def _build_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's digest, weight and bands, materialized to keep ``node`` ids stable."""
    sketch_col = sketch("text", config.shingle_words, config.bands, config.band_slots)
    sketches = spread(docs).select(
        "doc_id", _text_digest().alias("digest"), sketch_col.alias("sketch")
    )
    node = monotonically_increasing_id().alias("node")
    return materialize(
        sketches.select(node, "doc_id", "digest", "sketch.*"), "sketches"
    )


def _find_duplicate_clusters(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``component``, ``class_id`` and ``class_size`` for each ``digest`` with duplicates."""
    distinct_texts = sketches.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
    )
    distinct_texts = materialize(distinct_texts, "distinct-texts")
    members = _get_bucket_members(
        sketches.join(distinct_texts.select("node"), "node", "left_semi")
    )
    texts = _materialize_candidate_texts(
        distinct_texts.join(members.select("node").distinct(), "node"), docs
    )
    components, unresolved = _cluster_by_bucket_leaders(members, texts, config)
    if not unresolved.isEmpty():
        components = _merge_components(
            components, _build_prefix_index(unresolved, texts, config), texts, config
        )

    duplicates = (
        distinct_texts.join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "node"))
    )
    duplicates = materialize(duplicates, "shared-texts")
    clusters = duplicates.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    joined = lookup_join(duplicates, clusters, ["component"], spread_by=["node"])
    return materialize(
        joined.select("digest", "component", "class_id", "class_size"), "classes"
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per text and non-singleton bucket. ``ties`` sums the text's bucket sizes."""
    members = sketches.select("node", "weight", explode("bands").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    members = lookup_join(
        members, shared_buckets, ["bucket"], spread_by=["node"], how="inner"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    return materialize(
        members.select("bucket", "node", "weight", total_bucket_size.alias("ties")),
        "members",
    )


def _materialize_candidate_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Materialize the text of each candidate ``node`` so comparisons don't rescan the corpus."""
    candidate_digests = materialize(
        candidates.select("digest", "node"), "candidate-digests"
    )
    texts = docs.select(
        "doc_id", _text_digest().alias("digest"), sanitize_text("text").alias("text")
    )
    matched = lookup_join(
        texts, candidate_digests, ["digest"], spread_by=["doc_id"], how="inner"
    )
    return materialize(
        matched.groupBy("node").agg(first("text").alias("text")), "candidates"
    )


def _cluster_by_bucket_leaders(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Link members to similar leaders; return the components and members of unresolved buckets."""
    leader_sort_key = struct((-col("ties")).alias("rarity"), "weight", "node")
    leaders = members.groupBy("bucket").agg(F.min(leader_sort_key).alias("leader"))
    with_leader = lookup_join(members, leaders, ["bucket"], spread_by=["node"])
    followers = with_leader.filter("node != leader.node").withColumn(
        "component", col("node")
    )
    weight_ratio = least("weight", "leader.weight") / greatest(
        "weight", "leader.weight"
    )
    pairs = followers.filter(weight_ratio >= config.threshold).select(
        "node", "leader.node"
    )
    components = connected_components(
        _filter_similar_pairs(pairs.toDF("a", "b"), texts, config)
    )

    labelled = relabel(followers, "component", components, "bucket")
    mixed_buckets = labelled.groupBy("bucket").agg(
        expr("min(component) < max(component) AS mixed")
    )
    mixed_buckets = materialize(mixed_buckets.filter("mixed"), "mixed-buckets")
    unresolved = lookup_join(
        labelled, mixed_buckets, ["bucket"], spread_by=["node"], how="inner"
    )
    unresolved = unresolved.select("node", "component", "weight").distinct()
    return components, materialize(unresolved, "unsettled")


def _build_prefix_index(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Index each ``passage`` that could be the rarest one a text shares with a near duplicate.

    A passage groups all shingles that occur in the same set of texts. ``reach`` is the maximum
    weight a matching text can have, assuming it shares the entire suffix from that passage.
    """
    shingles_col = weighted_shingles("text", config.shingle_words)
    node_shingles = (
        texts.join(nodes, "node")
        .hint("rebalance")
        .select(*nodes.columns, inline_outer(shingles_col))
    )
    node_shingles = materialize(node_shingles, "shingles")
    shingle_stats = node_shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        bit_xor(xxhash64("node")).alias("passage"),
        expr("min(component) < max(component) AS mixed"),
    )
    common_shingles = materialize(shingle_stats.filter("mixed"), "common-shingles")
    key_profile = profile_keys(node_shingles, ["shingle"])
    passages = (
        salted_join(
            node_shingles, common_shingles, ["shingle"], key_profile, spread_by=["node"]
        )
        .groupBy(*nodes.columns, "holders", "passage")
        .agg(F.sum("times").alias("times"))
    )
    suffix_weight = F.sum("times").over(
        Window.partitionBy("node").orderBy(desc("holders"), "passage")
    )
    max_match_weight = (
        ceil(col("rest") / config.threshold) + col("rest") - col("weight")
    )
    prefixes = (
        passages.withColumn("rest", suffix_weight)
        .withColumn("reach", max_match_weight)
        .filter("reach >= rest")
    )
    return materialize(prefixes.select("passage", *nodes.columns, "reach"), "prefixes")


def _merge_components(
    components: DataFrame,
    prefixes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Merge components linked by similar texts whose prefixes share a passage.

    Only texts outside a passage's largest component are used as probes, so the members of a
    large cluster are never compared with each other.
    """
    while not (probes := _select_probes(prefixes)).isEmpty():
        probes_by_passage = probes.select("passage", struct("*").alias("probe"))
        joined = lookup_join(
            prefixes, probes_by_passage, ["passage"], spread_by=["node"], how="inner"
        )
        pairs = joined.filter(
            "component != probe.component AND weight <= probe.reach AND probe.weight <= reach"
        ).selectExpr(
            "node AS a", "probe.node AS b", "component", "probe.component AS other"
        )
        edges = _filter_similar_pairs(pairs, texts, config).select("component", "other")
        merged = connected_components(edges.toDF("a", "b"))
        relabelled = relabel(components, "component", merged, "node")
        new_nodes = merged.join(components, "node", "left_anti")
        components = materialize(relabelled.unionByName(new_nodes), "components")
        if probes.filter(col("turn") == _PROBES_AT_ONCE).isEmpty():
            break
        remaining = prefixes.join(probes, ["passage", "node"], "left_anti")
        prefixes = materialize(
            relabel(remaining, "component", merged, "node"), "prefixes"
        )
    return components


def _select_probes(prefixes: DataFrame) -> DataFrame:
    """Select each passage's next texts outside its largest component that pass the weight bound."""
    component_stats = prefixes.groupBy("passage", "component").agg(
        count("*").alias("size"), F.min("weight").alias("lightest")
    )
    passage_stats = component_stats.groupBy("passage").agg(
        F.max(struct("size", "component")).alias("largest"),
        F.min("lightest").alias("lightest"),
    )
    candidates = lookup_join(
        prefixes, passage_stats, ["passage"], spread_by=["node"]
    ).filter("component != largest.component AND reach >= lightest")
    probe_rank = row_number().over(
        Window.partitionBy("passage").orderBy(desc("reach"), "node")
    )
    # Spark also applies this limit before the shuffle, so no task receives an entire large group.
    probes = candidates.select(*prefixes.columns, probe_rank.alias("turn"))
    return materialize(probes.filter(col("turn") <= _PROBES_AT_ONCE), "probes")


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return distinct pairs that meet the similarity threshold. Join key ``b`` may be skewed."""
    pairs = materialize(pairs.distinct(), "pairs")
    key_profile = profile_keys(pairs, ["b"])
    with_text_b = salted_join(
        pairs, texts.toDF("b", "text_b"), ["b"], key_profile, spread_by=["a"]
    )
    jaccard = weighted_jaccard("text_a", "text_b", config.shingle_words)
    text_pairs = with_text_b.join(texts.toDF("a", "text_a"), "a")
    return text_pairs.filter(jaccard >= config.threshold).select(pairs.columns)


DOCUMENT_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\pZ]+') AS words
    FROM documents
), bags AS MATERIALIZED (
    SELECT doc_id, shingle, count(*) AS weight, sum(count(*)) OVER (PARTITION BY doc_id) AS total
    FROM (
        SELECT doc_id, unnest([words[n:n + 4] FOR n IN range(1, greatest(len(words) - 3, 2))])
        FROM words
    ) AS shingles(doc_id, shingle)
    GROUP BY doc_id, shingle
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner, sum(least(a.weight, b.weight)) AS shared
    FROM bags a JOIN bags b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.total, b.total
    HAVING 5 * shared >= 4 * (a.total + b.total - shared)
), reached(doc_id, partner) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
)
SELECT doc_id, min(partner) AS class_id, count(*) AS class_size FROM reached GROUP BY doc_id
"""
