"""Check key and length constraints, and reconcile the star schema with the landing table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct

from theftmart import sql_rules as rules
from theftmart.functions.periods import window_start
from theftmart.functions.text import normalise
from theftmart.operators.calendar import build_calendar
from theftmart.operators.constraints import (
    find_orphan_keys,
    offending_keys,
    find_overlong_values,
)
from theftmart.operators.dimensions import (
    LOCATION,
    MANUFACTURER,
    TEXT_LIMITS,
    Dimension,
)
from theftmart.operators.joins import lookup_join
from theftmart.operators.schedule import high_water_mark
from theftmart.schemas import LANDING, STRING, THEFT_KEY
from theftmart.sources.scratch import new_scratch_path, write_result
from theftmart.sources.tables import read_table, read_tables

# The keys that should be unique in each table. ``title_time`` is a theft's composite natural key.
UNIQUE_KEYS = {
    "landed_bikes": ["id", "title_time"],
    "fact_bike": ["id", "title_time"],
    "dim_manufacturer": ["id", "manufacturer_name"],
    "dim_location": ["id", "postal"],
    "bike_details": ["api_url"],
    "manufacturer_catalog": ["lookup_name"],
    "postal_areas": ["postal"],
}


def check_unique_keys(key_dfs: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the null and duplicate values of each named key to ``target`` and return a summary.

    Each DataFrame must contain only its key columns.
    """

    def apply_and_union(transform) -> DataFrame:
        results = (
            transform(df).withColumn("key_name", lit(name))
            for name, df in key_dfs.items()
        )
        return reduce(DataFrame.union, results)

    violations = write_result(
        apply_and_union(lambda df: offending_keys(df, df.columns)), target
    )
    row_counts = apply_and_union(lambda df: df.selectExpr("count(*) AS row_count"))
    by_key = row_counts.unionByName(violations, allowMissingColumns=True).groupBy(
        "key_name"
    )
    return by_key.agg(
        F.max("row_count").alias("row_count"),
        F.expr("sum(if(has_null, rows, 0)) AS null_rows"),
        F.expr("count_if(NOT has_null) AS repeated_keys"),
        F.expr("sum(if(NOT has_null, rows - 1, 0)) AS surplus_rows"),
    ).withColumn("passed", F.expr("null_rows = 0 AND repeated_keys = 0"))


def unique_key_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check primary, natural and lookup key uniqueness, normalising catalog names as loads do."""
    key_dfs = {}
    for table, key_names in UNIQUE_KEYS.items():
        df = read_table(spark, data_dir, table)
        for name in key_names:
            key_exprs = {
                "title_time": THEFT_KEY,
                "lookup_name": normalise(name).alias(name),
            }
            key_dfs[f"{table}.{name}"] = df.select(key_exprs.get(name, name))
    return check_unique_keys(
        key_dfs, target or new_scratch_path(spark, "offending-keys")
    )


_KEY_VALUES = {
    "title_time": "occurred_at || ' ' || title",
    "lookup_name": rules.normalise_text("lookup_name"),
}
KEY_FINDINGS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}.{name}' AS key_name, count(*) AS row_count, count(*) - count(key) AS null_rows,
           count(key) FILTER (copy = 2) AS repeated_keys,
           count(key) FILTER (copy > 1) AS surplus_rows,
           null_rows + repeated_keys = 0 AS passed
    FROM (SELECT {_KEY_VALUES.get(name, name)} AS key, row_number() OVER (PARTITION BY key) AS copy
          FROM {table})"""
    for table, key_names in UNIQUE_KEYS.items()
    for name in key_names
)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned manufacturer, location and date foreign keys in the fact table."""
    table_names = ("fact_bike", "dim_manufacturer", "dim_location")
    facts, dim_manufacturer, dim_location = read_tables(spark, data_dir, *table_names)
    dim_date = build_calendar(spark)
    dimensions = {
        "manufacturer_key": dim_manufacturer,
        "location_key": dim_location,
        "date_key": dim_date,
    }
    return find_orphan_keys(facts, dimensions)


ORPHANED_KEYS_SQL = f"""
WITH {rules.CALENDAR_CTE}
SELECT id AS fact_id, 'manufacturer_key' AS key_column, manufacturer_key AS key_value
FROM fact_bike ANTI JOIN dim_manufacturer d ON d.id = manufacturer_key WHERE key_value IS NOT NULL
UNION ALL
SELECT id, 'location_key', location_key
FROM fact_bike ANTI JOIN dim_location d ON d.id = location_key WHERE location_key IS NOT NULL
UNION ALL
SELECT id, 'date_key', date_key
FROM fact_bike ANTI JOIN calendar USING (date_key) WHERE date_key IS NOT NULL"""


def dimension_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed values that exceed dimension column length limits, before they block a load."""
    return find_overlong_values(read_table(spark, data_dir, "landed_bikes"))


OVERLONG_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT id, '{column}' AS column_name, {limit} AS max_length,
           length({column})::INT AS actual_length,
           if(regexp_full_match({column}[{limit + 1}:], ' +'), 'cut', 'reject') AS action
    FROM landed_bikes WHERE length({column}) > {limit}"""
    for column, limit in TEXT_LIMITS.items()
)


def reconcile(landed: DataFrame, facts: DataFrame, watermark: int) -> DataFrame:
    """Reconcile landing and fact table row counts per five-day window.

    Both tables are counted per theft in one aggregation to avoid join fan-out on duplicate keys.
    """
    combined = landed.select(*THEFT_KEY, lit(True).alias("is_landed")).union(
        facts.select(*THEFT_KEY, lit(False))
    )
    per_theft = combined.groupBy(THEFT_KEY).agg(
        count_if("is_landed").alias("rows"), count_if(~col("is_landed")).alias("copies")
    )
    metrics = {
        "landed": "rows",
        "published": "if(copies > 0, rows, 0)",
        "late": f"if(copies = 0 AND occurred_at < {watermark}, rows, 0)",
        "pending": f"if(copies = 0 AND occurred_at >= {watermark}, rows, 0)",
        "facts": "copies",
        "orphans": "if(rows = 0, copies, 0)",
        "doubled": "if(rows > 0 AND copies > 0, copies - 1, 0)",
    }
    by_window = per_theft.groupBy(
        window_start(col("occurred_at")).alias("window_start")
    )
    return by_window.agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items())
    )


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published, late, pending, orphaned and duplicate rows in each load window."""
    landed, facts, ledger = read_tables(
        spark, data_dir, "landed_bikes", "fact_bike", "load_ledger"
    )
    return reconcile(landed, facts, high_water_mark(ledger))


RECONCILED_WINDOWS_SQL = f"""
WITH labelled AS (
    SELECT occurred_at, 'published' AS state
    FROM landed_bikes SEMI JOIN fact_bike USING (title, occurred_at)
    UNION ALL
    SELECT occurred_at, if(occurred_at < {rules.HIGH_WATER_MARK}, 'late', 'pending')
    FROM landed_bikes ANTI JOIN fact_bike USING (title, occurred_at)
    UNION ALL
    SELECT occurred_at, if(row_number() OVER (PARTITION BY title, occurred_at) = 1, 'first', 'copy')
    FROM fact_bike SEMI JOIN landed_bikes USING (title, occurred_at)
    UNION ALL
    SELECT occurred_at, 'orphan' FROM fact_bike ANTI JOIN landed_bikes USING (title, occurred_at))
SELECT {rules.WINDOW_START} AS window_start,
       count(*) FILTER (state IN ('published', 'late', 'pending')) AS landed,
       count(*) FILTER (state = 'published') AS published, count(*) FILTER (state = 'late') AS late,
       count(*) FILTER (state = 'pending') AS pending, count(*) - landed AS facts,
       count(*) FILTER (state = 'orphan') AS orphans, count(*) FILTER (state = 'copy') AS doubled
FROM labelled GROUP BY 1"""


def find_stale_attributes(
    landed: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Return dimension string attributes that differ from at least one matching landed row."""
    string_attributes = {
        name: source
        for name, source in dimension.sources.items()
        if name != dimension.natural_key and LANDING[source].dataType == STRING
    }
    variants = landed.groupBy(
        col(dimension.landing_key).alias("natural_key"), *string_attributes.values()
    )
    variants = variants.agg(count("*").alias("rows"), F.max("id").alias("last_id"))
    stored = members.select(
        col(dimension.natural_key).alias("natural_key"),
        "id",
        struct(*string_attributes).alias("stored"),
    )
    matched = lookup_join(
        variants, stored, ["natural_key"], spread_by=["last_id"], how="inner"
    )
    structs_sql = ", ".join(
        f"('{name}' AS attribute, stored.{name} AS stored_value, {source} AS value)"
        for name, source in string_attributes.items()
    )
    labelled = matched.withColumn("dimension", lit(dimension.name))
    unpivoted = labelled.selectExpr("*", f"inline(array({structs_sql}))")
    totals = unpivoted.groupBy(
        "id", "dimension", "natural_key", "attribute", "stored_value"
    ).agg(
        max_by("value", "last_id").alias("latest_value"),
        F.sum("rows").alias("landed_rows"),
        F.expr("sum(if(value <=> stored_value, 0, rows)) AS differing_rows"),
    )
    return totals.filter("differing_rows > 0").drop("id")


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes of the insert-only dimensions that have drifted from the landed reports."""
    table_names = ("landed_bikes", "dim_manufacturer", "dim_location")
    landed, dim_manufacturer, dim_location = read_tables(spark, data_dir, *table_names)
    stale_manufacturers = find_stale_attributes(landed, MANUFACTURER, dim_manufacturer)
    return stale_manufacturers.union(
        find_stale_attributes(landed, LOCATION, dim_location)
    )


STALE_ATTRIBUTES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{dimension.name}' AS dimension, d.{dimension.natural_key} AS natural_key,
           '{name}' AS attribute, d.{name} AS stored_value,
           arg_max_null(l.{source}, l.id) AS latest_value, count(*) AS landed_rows,
           count(*) FILTER (l.{source} IS DISTINCT FROM d.{name}) AS differing_rows
    FROM landed_bikes l
    JOIN dim_{dimension.name} d ON d.{dimension.natural_key} = l.{dimension.landing_key}
    GROUP BY d.id, natural_key, stored_value HAVING differing_rows > 0"""
    for dimension in (MANUFACTURER, LOCATION)
    for name, source in dimension.sources.items()
    if name.endswith(("url", "description", "short_name", "slug", "city", "country"))
)
