"""Identify a bike's manufacturer by prefix-matching the report title against the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    get,
    length,
    lit,
    lower,
    ltrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from theftmart.functions.text import without_model_year
from theftmart.operators.joins import lookup_join


def with_title_match(reports_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add the struct ``title_match``: ``tokens_used``, ``lookup_name`` and ``manufacturer_name``.

    Strip any leading model year, then match the shortest token prefix that is a catalog name.
    Catalog names are indexed by first token, so each title has few candidates and the reports are
    neither exploded nor shuffled. ``catalog_df`` comes from ``deduplicate_catalog``.
    """
    entry = struct(
        size(split("lookup_key", " ")).alias("tokens_used"),
        "lookup_key",
        "lookup_name",
        col("manufacturer.name").alias("manufacturer_name"),
    )
    token_index_df = catalog_df.groupBy(
        _first_token(col("lookup_key")).alias("_word")
    ).agg(sort_array(collect_list(entry)).alias("_entries"))

    def with_shortest_match(df: DataFrame, text: Column, output_col: str) -> DataFrame:
        def is_prefix(candidate: Column) -> Column:
            return concat(text, lit(" ")).startswith(
                concat(candidate.lookup_key, lit(" "))
            )

        keyed_df = df.withColumn("_word", _first_token(text))
        joined_df = lookup_join(
            keyed_df, token_index_df, ["_word"], spread_by=["arrival_no"]
        )
        shortest_match = get(F.filter("_entries", is_prefix), 0)
        return joined_df.withColumn(output_col, shortest_match).drop(
            "_word", "_entries"
        )

    # Leading spaces are empty tokens. They match a blank catalog name, if there is one; otherwise
    # they are skipped, but still count towards tokens_used.
    text = col("_text")
    leading_spaces = length(text) - length(ltrim(text))
    df = reports_df.withColumn("_text", lower(without_model_year("title")))
    df = with_shortest_match(df, text, "_at_start")
    df = with_shortest_match(df, when(text.startswith(" "), ltrim(text)), "_indented")
    trimmed_match = col("_indented").withField(
        "tokens_used", col("_indented.tokens_used") + leading_spaces
    )
    matched_df = df.withColumn("title_match", coalesce("_at_start", trimmed_match))
    return matched_df.drop("_text", "_at_start", "_indented")


def _first_token(text: Column) -> Column:
    return substring_index(text, " ", 1)
