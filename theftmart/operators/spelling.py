"""Fuzzy-match names to known names by edit distance, without a cross join.

If a known name is split into ``max_edits + 1`` segments, any name within ``max_edits`` must contain
one of them unchanged, near its original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
An equi-join on segments therefore finds every matching pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    struct,
    substring,
)

from theftmart.operators.joins import lookup_join

_SEGMENT_JOIN_KEYS = ["length", "part", "segment"]


def closest_spellings(
    names_df: DataFrame, known_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return each name's closest ``suggestion`` within ``max_edits``, with its edit ``distance``.

    Both inputs have the single column ``name``. Ties go to the suggestion that sorts first.
    """
    num_segments = max_edits + 1

    def extract_segment(shift: Column | int) -> Column:
        start, end = (
            expr(f"int(length * (part + {side}) div {num_segments})") for side in (0, 1)
        )
        return substring("name", start + shift + 1, end - start).alias("segment")

    exploded_df = known_df.select(
        "name",
        length("name").alias("length"),
        explode(lit(list(range(num_segments)))).alias("part"),
    )
    segments_df = exploded_df.select(
        col("name").alias("suggestion"), "length", "part", extract_segment(0)
    )

    # Prune alignments: some unchanged segment has no more edits than segments on each side of it.
    offsets = range(-max_edits, max_edits + 1)
    alignments_sql = ", ".join(
        f"({length_diff} AS growth, {segment_index} AS part, {shift} AS shift)"
        for length_diff in offsets
        for segment_index in range(num_segments)
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_edits - segment_index
    )
    alignments_df = names_df.selectExpr("name", f"inline(array({alignments_sql}))")
    alignments_df = alignments_df.withColumn("length", length("name") - col("growth"))
    probes_df = alignments_df.select(
        "name", "length", "part", extract_segment(col("shift"))
    )

    pairs_df = lookup_join(
        probes_df,
        segments_df,
        _SEGMENT_JOIN_KEYS,
        spread_by=["name"],
        how="inner",
        fanout=num_segments,
    )
    distances_df = pairs_df.withColumn("distance", levenshtein("name", "suggestion"))
    best_match = F.min(struct("distance", "suggestion")).alias("best")
    matches_df = (
        distances_df.filter(col("distance") <= max_edits)
        .groupBy("name")
        .agg(best_match)
    )
    return matches_df.select("name", "best.suggestion", "best.distance")
