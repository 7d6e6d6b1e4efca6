"""Apply report edits to the warehouse, which otherwise keeps only each report's first version.

The job is idempotent. The landing table is written last and edits remain pending until then, so a
failed run can be retried, and rerunning after success is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, greatest, struct

from theftmart import sql_rules as rules
from theftmart.functions.addresses import split_address
from theftmart.operators.constraints import exceeds_length_limit
from theftmart.operators.dedup import last_per_key
from theftmart.operators.dimensions import LOCATION, TEXT_LIMITS, with_foreign_key
from theftmart.operators.enrich import with_address, with_centre
from theftmart.operators.joins import lookup_join
from theftmart.operators.months import BatchStats
from theftmart.operators.scope import filter_in_scope
from theftmart.plans import star
from theftmart.schemas import THEFT_KEY
from theftmart.sources.scratch import materialize, materialized
from theftmart.sources.tables import read_tables
from theftmart.sources.warehouse import Warehouse

_ADDRESS_COLUMNS = [
    "address_city",
    "address_postal",
    "address_lat",
    "address_lon",
    "address_country",
]
_EDITABLE_COLUMNS = ["updated_at", "description", *_ADDRESS_COLUMNS]


def newest_versions(reports_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Return each theft's last updated report with a valid address; ties go to the last arrival."""
    valid_df = filter_in_scope(reports_df).filter(split_address("address").isNotNull())
    order_cols = ["updated_at", "arrival_no"]
    versions_df = valid_df.select(*THEFT_KEY, *order_cols, "description", "address")
    latest_df = last_per_key(
        versions_df.dropna(subset=[*THEFT_KEY, *order_cols]), THEFT_KEY, order_cols
    )
    return with_centre(with_address(latest_df), areas_df).select(
        *THEFT_KEY, *_EDITABLE_COLUMNS
    )


def apply_edits(
    warehouse: Warehouse, reports_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Update the description and address of landed thefts from more recently updated reports.

    If the postal area changes, update the location key of the theft's facts, unless the new address
    exceeds the dimension's length limits. Only affected month partitions are rewritten. Return the
    ``id`` of each edited landing row with its ``facts_moved`` count.
    """
    with materialized(
        newest_versions(reports_df, areas_df), "newest-versions"
    ) as latest_df:
        landing_df = warehouse.landing.read_around(BatchStats.of(latest_df))
        existing_df = landing_df.withColumn(
            "old", struct("updated_at", "address_postal")
        ).drop(*_EDITABLE_COLUMNS)
        exceeds_limit = greatest(
            *(
                exceeds_length_limit(name)
                for name in _ADDRESS_COLUMNS
                if name in TEXT_LIMITS
            )
        )
        changed_df = existing_df.join(latest_df, THEFT_KEY).filter(
            "updated_at > old.updated_at"
        )
        needs_location_update = (
            expr("address_postal <> old.address_postal") & ~exceeds_limit
        )
        edited_df = materialize(
            changed_df.withColumn("moves", needs_location_update), "edited-rows"
        )

    updated_facts_df = _update_fact_locations(warehouse, edited_df.filter("moves"))
    warehouse.landing.update(edited_df)
    counts_df = updated_facts_df.groupBy(col("landing_id").alias("id")).agg(
        count("*").alias("facts_moved")
    )
    return edited_df.select("id").join(counts_df, "id", "left").fillna(0)


def _update_fact_locations(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Reassign facts to the postal areas of their updated landing rows, and return those facts."""
    facts_df = warehouse.facts.read_around(BatchStats.of(updates_df)).drop(
        LOCATION.foreign_key
    )
    locations_df = updates_df.select(
        *THEFT_KEY, col("id").alias("landing_id"), LOCATION.landing_key
    )
    matched_facts_df = lookup_join(
        facts_df, locations_df, THEFT_KEY, spread_by=["id"], how="inner"
    )
    matched_facts_df = materialize(matched_facts_df, "moved-facts")
    landing_ids_df = matched_facts_df.select(col("landing_id").alias("id")).distinct()
    star.insert_missing_members(
        warehouse, LOCATION, updates_df.join(landing_ids_df, "id", "left_semi")
    )
    deduplicated_df = matched_facts_df.dropDuplicates(["id"])
    warehouse.facts.update(
        with_foreign_key(deduplicated_df, LOCATION, warehouse.locations.read())
    )
    return matched_facts_df


def report_edits_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's edits to the exported warehouse, and return the edited rows as stored."""
    warehouse = Warehouse.branch(
        spark, data_dir, "landed_bikes", "dim_location", "fact_bike"
    )
    edited_df = apply_edits(
        warehouse, *read_tables(spark, data_dir, "incidents", "postal_areas")
    )
    stored_df = warehouse.landing.read().join(edited_df, "id")
    return stored_df.select("id", *THEFT_KEY, *_EDITABLE_COLUMNS, "facts_moved")


EDITED_THEFTS_SQL = f"""
WITH edits AS (
    SELECT l.id, title, occurred_at, i.updated_at, i.description,
           {rules.extract_address_part(1)} AS city, {rules.POSTAL_PREFIX} AS postal,
           {rules.extract_address_part(3)} AS country, l.address_postal AS old_postal
    FROM landed_bikes l JOIN incidents i USING (title, occurred_at)
    WHERE {rules.IN_SCOPE} AND {rules.HAS_THREE_ADDRESS_PARTS} AND i.updated_at > l.updated_at
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY i.updated_at DESC, arrival_no DESC) = 1)
SELECT id, title, occurred_at, updated_at, description, city AS address_city,
       postal AS address_postal, latitude AS address_lat, longitude AS address_lon,
       country AS address_country,
       if(postal <> old_postal AND length(postal) <= 3
          AND greatest(length(city), length(country)) <= 255, coalesce(facts, 0), 0) AS facts_moved
FROM edits LEFT JOIN postal_areas USING (postal)
LEFT JOIN (SELECT title, occurred_at, count(*) AS facts FROM fact_bike GROUP BY ALL)
     USING (title, occurred_at)"""
