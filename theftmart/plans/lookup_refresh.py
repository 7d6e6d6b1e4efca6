"""Upsert raw lookup responses into the stored bike details and manufacturer catalog."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from theftmart import sql_rules as rules
from theftmart.functions.text import normalise
from theftmart.operators.dedup import last_per_key
from theftmart.schemas import LOOKUP_RESPONSES, STRING, columns
from theftmart.session import side_by_side
from theftmart.sources.folders import Folder
from theftmart.sources.lookups import (
    BIKE_RESPONSE,
    MANUFACTURER_RESPONSE,
    Lookups,
    ResponseKind,
    deduplicate_catalog,
    decode_responses,
    deduplicate_details,
)
from theftmart.sources.scratch import materialize, materialized, new_scratch_path
from theftmart.sources.stored import StoredTable
from theftmart.sources.tables import TABLES, read_table


class StoredLookups:
    """Base lookup tables from ``data_dir``, combined with upserted responses stored under ``root``.

    Only rows derived from responses are persisted. They are merged on read with the current base
    tables, so rows added to ``data_dir`` later are also included.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self._given = partial(read_table, spark, data_dir)
        folder = Folder(spark, root)
        self._merged_details, self._merged_makers = (
            StoredTable(
                spark, folder / "lookups" / name, columns(TABLES[name], action=STRING)
            )
            for name in ("bike_details", "manufacturer_catalog")
        )
        self.unusable = StoredTable(
            spark,
            folder / "quarantine" / "responses",
            columns(LOOKUP_RESPONSES, problem=STRING),
        )

    def details(self) -> DataFrame:
        """Return one detail record per URL, with its ``action`` from the last merge."""
        return _upsert_rows(
            deduplicate_details(self._given("bike_details")),
            self._merged_details.read(),
        )

    def catalog(self) -> DataFrame:
        """Return one entry per normalised name, with its ``action`` from the last merge."""
        catalog_df = deduplicate_catalog(self._given("manufacturer_catalog"))
        base_df = catalog_df.select(
            col("lookup_key").alias("lookup_name"), "manufacturer"
        )
        return _upsert_rows(base_df, self._merged_makers.read())

    def current(self) -> Lookups:
        lookups = Lookups.from_tables(
            self.details(), self.catalog(), self._given("postal_areas")
        )
        return replace(lookups, details=self.details().drop("action"))

    def merge_details(self, responses_df: DataFrame) -> None:
        """Upsert the latest valid response for each URL into the bike details."""
        key = col("request")
        self._merge(
            self._merged_details, self.details(), responses_df, BIKE_RESPONSE, key
        )

    def merge_catalog(self, responses_df: DataFrame) -> None:
        """Upsert the latest valid response for each normalised name into the catalog."""
        key = normalise("request")
        self._merge(
            self._merged_makers,
            self.catalog(),
            responses_df,
            MANUFACTURER_RESPONSE,
            key,
        )

    def _merge(
        self,
        table: StoredTable,
        current_df: DataFrame,
        responses_df: DataFrame,
        kind: ResponseKind,
        request_key: Column,
    ) -> None:
        key = current_df.columns[0]
        is_invalid = col("problem").isNotNull()
        quarantine_body = when(is_invalid, col("body"))
        parsed_df = decode_responses(responses_df, kind).withColumn(
            "body", quarantine_body
        )
        with materialized(parsed_df, "decoded-responses") as decoded_df:
            valid_df = decoded_df.filter(~is_invalid).withColumn(key, request_key)
            latest_df = last_per_key(
                valid_df[key, "response_id", kind.payload], [key], ["response_id"]
            )
            changes_df = with_upsert_action(latest_df, current_df, key, kind.payload)
            side_by_side(
                table.spark,
                lambda: table.replace(_upsert_rows(table.read(), changes_df)),
                lambda: self.unusable.append_missing(
                    decoded_df.filter(is_invalid), ["response_id"]
                ),
            )


def with_upsert_action(
    changes_df: DataFrame, target_df: DataFrame, key: str, payload_col: str
) -> DataFrame:
    """Return each change's key, payload struct and ``action``: inserted, updated or unchanged.

    Keys must be unique in both inputs. A null struct in the target is treated as a struct of nulls.
    """
    existing_df = target_df.select(key, struct(f"{payload_col}.*").alias("old"))
    action = (
        when(isnull("old"), "inserted")
        .when(col(payload_col).eqNullSafe(col("old")), "unchanged")
        .otherwise("updated")
    )
    return changes_df.join(existing_df, key, "left").select(
        key, payload_col, action.alias("action")
    )


def _upsert_rows(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert ``changes_df``, keyed on its first column, and mark unmatched target rows unchanged."""
    unmatched_df = target_df.join(changes_df, changes_df.columns[0], "left_anti")
    return changes_df.unionByName(unmatched_df.withColumn("action", lit("unchanged")))


def bike_details_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the detail responses into the bike details, and return the merged table."""
    lookups = StoredLookups(spark, data_dir, new_scratch_path(spark, "lookups"))
    lookups.merge_details(read_table(spark, data_dir, "lookup_responses"))
    return materialize(lookups.details(), "merged-details").select(
        "api_url", "bikes.*", "action"
    )


def manufacturer_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the manufacturer responses into the catalog, and return the merged table."""
    lookups = StoredLookups(spark, data_dir, new_scratch_path(spark, "lookups"))
    lookups.merge_catalog(read_table(spark, data_dir, "lookup_responses"))
    merged_df = materialize(lookups.catalog(), "merged-catalog")
    return merged_df.select(
        col("lookup_name").alias("lookup_key"), "manufacturer.*", "action"
    )


def _build_upsert_sql(key: str) -> str:
    return f"""
    SELECT *, 'inserted' AS action FROM changes ANTI JOIN stored USING ({key})
    UNION ALL
    SELECT *, 'updated' FROM (FROM changes EXCEPT FROM stored) SEMI JOIN stored USING ({key})
    UNION ALL SELECT *, 'unchanged' FROM (FROM changes INTERSECT FROM stored)
    UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changes USING ({key})"""


MERGED_DETAILS_SQL = f"""
WITH {rules.RESPONSES_CTE}, stored AS (SELECT DISTINCT api_url, bikes.* FROM bike_details), changes AS (
    SELECT request AS api_url, manufacturer_name, frame_model, year, frame_colors
    FROM bike_responses WHERE usable
    QUALIFY response_id = max(response_id) OVER (PARTITION BY request))
{_build_upsert_sql("api_url")}"""

MERGED_CATALOG_SQL = f"""
WITH {rules.RESPONSES_CTE}, {rules.MANUFACTURERS_CTE}, stored AS (SELECT lookup_key, manufacturer.* FROM makers),
changes AS (
    SELECT {rules.normalise_text("request")} AS lookup_key, * EXCLUDE (response_id, request, usable)
    FROM maker_responses WHERE usable
    QUALIFY response_id = max(response_id) OVER (PARTITION BY lookup_key))
{_build_upsert_sql("lookup_key")}"""
