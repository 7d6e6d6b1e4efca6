"""Repair duplicate facts and facts with null or orphaned foreign keys.

A repair rewrites only the affected month partitions, and their previous files remain available.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from theftmart import sql_rules as rules
from theftmart.functions.dates import date_key, utc_day
from theftmart.operators.constraints import with_known_keys
from theftmart.operators.dedup import first_per_key, theft_identity
from theftmart.operators.dimensions import LOCATION, MANUFACTURER, with_foreign_key
from theftmart.operators.joins import lookup_join
from theftmart.operators.months import BatchStats
from theftmart.schemas import THEFT_KEY
from theftmart.sources.scratch import materialize
from theftmart.sources.warehouse import Warehouse


def remove_duplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Keep the fact with the lowest id for each theft, and quarantine its duplicates.

    Returns the remaining facts with a ``copies_removed`` count. Only keys are shuffled to find
    duplicates; if few thefts are affected, the facts are then filtered without a shuffle.
    """
    facts = warehouse.facts.read()
    groups = facts.groupBy(*theft_identity()).agg(
        F.min("id").alias("kept_id"), (count("*") - 1).alias("copies_removed")
    )
    duplicates = materialize(groups.filter("copies_removed > 0"), "doubled-thefts")
    if months := BatchStats.of(duplicates).months:
        affected = warehouse.facts.read(months=months)
        kept_ids = duplicates.select(*THEFT_KEY, "kept_id")
        joined = lookup_join(affected, kept_ids, THEFT_KEY, spread_by=["id"])
        warehouse.removed_facts.append_missing(joined.filter("id <> kept_id"), ["id"])
        warehouse.facts.replace_months(
            months, joined.filter("kept_id IS NULL OR id = kept_id")
        )

    removed_counts = duplicates.select(col("kept_id").alias("id"), "copies_removed")
    return (
        warehouse.facts.read()
        .join(removed_counts, "id", "left")
        .fillna({"copies_removed": 0})
    )


def fact_duplicates_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the exported facts and return the remaining rows."""
    return remove_duplicate_facts(Warehouse.branch(spark, data_dir, "fact_bike"))


DEDUPLICATED_FACTS_SQL = f"""
WITH {rules.THEFTS_CTE}
SELECT *, (SELECT count(*) FROM fact_bike f
           WHERE f.title = t.title AND f.occurred_at = t.occurred_at AND f.id > t.id)
          AS copies_removed
FROM thefts t"""


def repair_keys(warehouse: Warehouse) -> DataFrame:
    """Resolve null and orphaned foreign keys from the landed row or the theft timestamp.

    Keys that can't be resolved become null. Returns each fact's keys and ``keys_changed``.
    Only facts with invalid keys are joined to the landing table.
    """
    targets = warehouse.key_targets()
    checked = with_known_keys(warehouse.facts.read(), targets)
    has_valid_keys = expr(" AND ".join(f"known_{key} IS NOT NULL" for key in targets))
    invalid_facts = materialize(checked.filter(~has_valid_keys), "broken-facts")

    landing_keys = [MANUFACTURER.landing_key, LOCATION.landing_key]
    landed = warehouse.landing.read_around(BatchStats.of(invalid_facts))
    landed = landed.select("id", *THEFT_KEY, *landing_keys)
    source_rows = first_per_key(landed, THEFT_KEY, ["id"]).drop("id")
    resolved = invalid_facts.withColumnsRenamed({key: f"old_{key}" for key in targets})
    resolved = lookup_join(resolved, source_rows, THEFT_KEY, spread_by=["id"])
    for dimension in (MANUFACTURER, LOCATION):
        resolved = with_foreign_key(resolved, dimension, targets[dimension.foreign_key])
    date_keys = targets["date_key"].selectExpr("id AS day_key", "id AS date_key")
    resolved = resolved.withColumn("day_key", date_key(utc_day(col("occurred_at"))))
    resolved = lookup_join(resolved, date_keys, ["day_key"], spread_by=["id"])

    columns = warehouse.facts.schema.names
    num_changed = expr(
        " + ".join(f"int({key} IS DISTINCT FROM old_{key})" for key in targets)
    )
    updates = resolved.withColumns(
        {key: coalesce(f"known_{key}", key) for key in targets}
    )
    updates = materialize(
        updates.select(*columns, num_changed.alias("keys_changed")), "mended-facts"
    )
    warehouse.facts.update(updates.filter("keys_changed > 0"))

    repaired = warehouse.facts.read().select("id", *targets)
    change_counts = updates.select("id", "keys_changed")
    return repaired.join(change_counts, "id", "left").fillna({"keys_changed": 0})


def fact_keys_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the foreign keys of the exported facts, and return every fact's resulting keys."""
    table_names = ("fact_bike", "landed_bikes", "dim_manufacturer", "dim_location")
    return repair_keys(Warehouse.branch(spark, data_dir, *table_names).initialise())


REPAIRED_KEYS_SQL = f"""
WITH {rules.CALENDAR_CTE}, origins AS (
    SELECT title, occurred_at, m.id AS maker_id, d.id AS area_id
    FROM landed_bikes l
    LEFT JOIN dim_manufacturer m USING (manufacturer_name)
    LEFT JOIN dim_location d ON d.postal = address_postal
    QUALIFY row_number() OVER (PARTITION BY title, occurred_at ORDER BY l.id, m.id, d.id) = 1
), repaired AS (
    SELECT *, if(manufacturer_key IN (SELECT id FROM dim_manufacturer), manufacturer_key, maker_id)
              AS maker,
           if(location_key IN (SELECT id FROM dim_location), location_key, area_id) AS area,
           CASE WHEN date_key IN (SELECT date_key FROM calendar) THEN date_key
                WHEN {rules.IN_CALENDAR} THEN {rules.DATE_KEY} END AS day
    FROM fact_bike LEFT JOIN origins USING (title, occurred_at))
SELECT id, maker AS manufacturer_key, area AS location_key, day AS date_key,
       (maker IS DISTINCT FROM r.manufacturer_key)::INT
       + (area IS DISTINCT FROM r.location_key)::INT
       + (day IS DISTINCT FROM r.date_key)::INT AS keys_changed
FROM repaired r"""
