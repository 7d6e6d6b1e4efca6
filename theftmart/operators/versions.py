"""Build an SCD Type 2-style version history from the records received for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from theftmart.operators.ordered import assign_auto_slices
from theftmart.operators.sizing import profile_keys
from theftmart.sources.scratch import materialize


def build_version_history(
    df: DataFrame, key: str, order_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per run of consecutive records with the same key and ``tracked_cols`` values.

    Each row has the key, a 1-based ``version``, the ``order_col`` values at which it (``first``)
    and its successor (``next``) start, its record count (``deliveries``), the ``changed`` columns
    and its ``values``. Hot keys are processed in slices, which are then merged.
    """
    df = df.select(key, order_col, struct(*tracked_cols).alias("values"))
    is_hot = profile_keys(df, [key]).is_hot
    if is_hot is None:
        return _collapse_unchanged_rows(df, [key], order_col, tracked_cols)
    hot_df = df.filter(is_hot)
    sliced_df = hot_df.withColumn("slice", assign_auto_slices(hot_df, order_col))
    slice_versions_df = materialize(
        _collapse_unchanged_rows(sliced_df, [key, "slice"], order_col, tracked_cols),
        "version-pieces",
    )
    non_hot_versions_df = _collapse_unchanged_rows(
        df.filter(~is_hot), [key], order_col, tracked_cols
    )
    return non_hot_versions_df.unionByName(
        _merge_runs_across_slices(slice_versions_df, key, tracked_cols)
    )


def _collapse_unchanged_rows(
    df: DataFrame, group_cols: list[str], order_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts_df = df.select(
        "*",
        lag("values").over(window).alias("previous"),
        row_number().over(window).alias("position"),
        count("*").over(unbounded_window).alias("total"),
    ).filter("values IS DISTINCT FROM previous")
    end_position = coalesce(lead("position").over(window), col("total") + 1)
    return version_starts_df.select(
        *group_cols,
        row_number().over(window).alias("version"),
        col(order_col).alias("first"),
        lead(order_col).over(window).alias("next"),
        (end_position - col("position")).alias("deliveries"),
        _changed_column_names(tracked_cols).alias("changed"),
        "values",
    )


def _merge_runs_across_slices(
    slice_versions_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Renumber versions across slices and merge runs that span a slice boundary."""
    summaries_df = slice_versions_df.groupBy(key, "slice").agg(
        F.max("version").alias("runs"),
        F.min("first").alias("first_start"),
        F.min("next").alias("second_start"),
        min_by("values", "version").alias("first_values"),
        max_by("values", "version").alias("last_values"),
    )
    slice_window = Window.partitionBy(key).orderBy("slice")
    following_window = Window.partitionBy(key).orderBy(desc("slice"))
    following_window = following_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = col("first_values").eqNullSafe(col("previous"))
    last_version = F.sum(col("runs") - is_continuation.cast("int")).over(slice_window)
    new_run_start = when(is_continuation, col("second_start")).otherwise(
        col("first_start")
    )
    boundaries_df = summaries_df.withColumn(
        "previous", lag("last_values").over(slice_window)
    ).select(
        key,
        "slice",
        "previous",
        (last_version - col("runs")).cast("int").alias("offset"),
        F.min(new_run_start).over(following_window).alias("later_start"),
    )

    changed_cols = when(
        col("version") == 1, _changed_column_names(tracked_cols)
    ).otherwise(col("changed"))
    renumbered_df = slice_versions_df.join(boundaries_df, [key, "slice"]).withColumns(
        {"changed": changed_cols, "version": col("version") + col("offset")}
    )
    return renumbered_df.groupBy(key, "version").agg(
        F.min("first").alias("first"),
        F.min(coalesce("next", "later_start")).alias("next"),
        F.sum("deliveries").alias("deliveries"),
        min_by("changed", "first").alias("changed"),
        min_by("values", "first").alias("values"),
    )


def _changed_column_names(tracked_cols: Sequence[str]) -> Column:
    changed_sql = "previous IS NOT NULL AND values.{0} IS DISTINCT FROM previous.{0}"
    return concat_ws(
        ",", *(when(expr(changed_sql.format(name)), name) for name in tracked_cols)
    )
