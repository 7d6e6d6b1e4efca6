"""Checks for constraints that Parquet doesn't enforce: length limits, unique and foreign keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from theftmart.functions.periods import Period
from theftmart.operators.dimensions import TEXT_LIMITS
from theftmart.operators.joins import lookup_join


class ConstraintViolation(Exception):
    """Raised when rows violate a star schema constraint; none of the batch is published."""


def exceeds_length_limit(column: str) -> Column:
    """Return whether a landing column exceeds its length limit, ignoring trailing spaces."""
    limit = TEXT_LIMITS[column]
    # The byte length needs no scan of the string, and short-circuits the check for most rows.
    return expr(
        f"octet_length({column}) > {limit} AND length(rtrim({column})) > {limit}"
    )


def find_overlong_values(landed: DataFrame) -> DataFrame:
    """Return one row per overlong landed value, and whether a load would truncate or reject it."""
    length_checks = [
        struct(
            lit(column).alias("column_name"),
            lit(limit).alias("max_length"),
            length(column).alias("actual_length"),
            when(exceeds_length_limit(column), "reject")
            .otherwise("cut")
            .alias("action"),
        )
        for column, limit in TEXT_LIMITS.items()
    ]
    excess_bytes = greatest(
        *(octet_length(name) - limit for name, limit in TEXT_LIMITS.items())
    )
    values = landed.filter(excess_bytes > 0).select("id", inline(array(*length_checks)))
    return values.filter("actual_length > max_length")


def with_violation(landed: DataFrame, calendar_period: Period) -> DataFrame:
    """Add ``violation``: the first star schema constraint each landed row violates, or null."""
    violation = coalesce(
        *(
            when(exceeds_length_limit(column), f"{column}_too_long")
            for column in TEXT_LIMITS
        ),
        when(~calendar_period.holds(), "date_not_in_calendar"),
    )
    return landed.withColumn("violation", violation)


def filter_loadable(landed: DataFrame, calendar_period: Period) -> DataFrame:
    """Return the landed rows that violate no star schema constraint."""
    return (
        with_violation(landed, calendar_period)
        .filter("violation IS NULL")
        .drop("violation")
    )


def with_known_keys(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``known_<column>`` per foreign key: its value if found in the dimension, else null."""
    for column, members in dimensions.items():
        ids = members.select(
            col("id").alias(column), col("id").alias(f"known_{column}")
        )
        facts = lookup_join(facts, ids, [column], spread_by=["id"])
    return facts


def find_orphan_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per fact and non-null foreign key that is missing from its dimension."""
    key_checks = [
        struct(
            lit(column).alias("key_column"),
            when(isnull(f"known_{column}"), col(column).cast("long")).alias(
                "key_value"
            ),
        )
        for column in dimensions
    ]
    checked = with_known_keys(facts.select("id", *dimensions), dimensions)
    values = checked.select(col("id").alias("fact_id"), inline(array(*key_checks)))
    return values.filter("key_value IS NOT NULL")


def offending_keys(table: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return unique key violations (duplicated or containing a null) as JSON, with row counts."""
    has_null = greatest(lit(False), *(col(column).isNull() for column in key_columns))
    counts = table.groupBy(*key_columns).agg(count("*").alias("rows"))
    return counts.filter(has_null | (col("rows") > 1)).select(
        to_json(struct(*key_columns), {"ignoreNullFields": "false"}).alias("key_value"),
        has_null.alias("has_null"),
        "rows",
    )
