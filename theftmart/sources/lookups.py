"""Lookup tables used to enrich reports: bike details, manufacturers and postal areas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from theftmart import schemas
from theftmart.functions.documents import (
    prevent_inlining,
    has_all_keys,
    extract_object,
    extract_typed_fields,
)
from theftmart.functions.text import normalise
from theftmart.operators.dedup import first_per_key, last_per_key
from theftmart.sources.feed import with_parsed_json
from theftmart.sources.scratch import materialize
from theftmart.sources.tables import read_tables

HTTP_OK = 200


@dataclass(frozen=True)
class ResponseKind:
    """A kind of lookup response, whose body wraps one object under the key ``payload``."""

    name: str
    payload: str
    schema: StructType


BIKE_RESPONSE = ResponseKind("bike", "bikes", schemas.BIKE)
MANUFACTURER_RESPONSE = ResponseKind(
    "manufacturer", "manufacturer", schemas.MANUFACTURER
)


def decode_responses(responses: DataFrame, kind: ResponseKind) -> DataFrame:
    """Decode responses of the given kind into typed payloads, setting ``problem`` if invalid."""
    documents = with_parsed_json(responses.filter(col("kind") == kind.name))
    raw_payload = col("found")
    problem = (
        when(~col("status").eqNullSafe(HTTP_OK), "bad_status")
        .when(col("document").isNull(), "not_json")
        .when(raw_payload.isNull(), "no_object")
        .when(~has_all_keys(raw_payload, kind.schema), "missing_key")
    )
    payload_expr = extract_object(col("document"), f"$.{kind.payload}", kind.schema)
    return documents.withColumn("found", prevent_inlining(payload_expr)).select(
        *responses.columns,
        struct(*extract_typed_fields(raw_payload, kind.schema)).alias(kind.payload),
        problem.alias("problem"),
    )


def deduplicate_details(details: DataFrame) -> DataFrame:
    """Deduplicate by ``api_url``. Rows with the same URL are identical, so any one can be kept."""
    return details.select("api_url", "bikes").dropDuplicates(["api_url"])


def get_bike_manufacturers(details: DataFrame) -> DataFrame:
    """Return one row per ``api_url`` with the raw ``manufacturer_name`` from its bike details."""
    return details.select("api_url", "bikes.manufacturer_name").dropDuplicates(
        ["api_url"]
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate by normalised name (``lookup_key``), keeping the smallest ``lookup_name``."""
    key = normalise("lookup_name").alias("lookup_key")
    keyed = catalog.select(key, "lookup_name", "manufacturer")
    return first_per_key(keyed, ["lookup_key"], ["lookup_name"])


@dataclass(frozen=True)
class Lookups:
    """The three lookup tables for a load, each with unique keys to prevent join fan-out.

    ``details`` has ``api_url`` and ``bikes``. ``makers`` has ``lookup_key``, ``manufacturer`` and
    ``problem``; its key is a normalised name unless ``exact_names`` is set.
    """

    details: DataFrame
    makers: DataFrame
    areas: DataFrame
    exact_names: bool = False
    # The (deduplicated, raw) details, set when they were read from a table.
    deduplicated: tuple[DataFrame, DataFrame] | None = None

    @property
    def given_details(self) -> DataFrame:
        """The raw ``details`` if available, to avoid a shuffle where duplicates are harmless."""
        deduped, raw = self.deduplicated or (None, None)
        return raw if deduped is self.details else self.details

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Lookups:
        table_names = ("bike_details", "manufacturer_catalog", "postal_areas")
        return cls.from_tables(*read_tables(spark, data_dir, *table_names))

    @classmethod
    def from_tables(
        cls, details: DataFrame, catalog: DataFrame, areas: DataFrame
    ) -> Lookups:
        manufacturers = deduplicate_catalog(catalog).withColumn(
            "problem", lit(None).cast("string")
        )
        deduped = deduplicate_details(details)
        return cls(deduped, manufacturers, areas, deduplicated=(deduped, details))

    @classmethod
    def from_responses(cls, responses: DataFrame, areas: DataFrame) -> Lookups:
        """Build lookups from the latest successful response per exact request, even if malformed.

        The manufacturers are materialized so that Spark's size estimate reflects their small size.
        """
        successful = responses.filter(col("status") == HTTP_OK).drop("fetched_at")
        latest = last_per_key(successful, ["kind", "request"], ["response_id"])
        bikes = decode_responses(latest, BIKE_RESPONSE).filter("problem IS NULL")
        manufacturers = decode_responses(latest, MANUFACTURER_RESPONSE)
        manufacturers = manufacturers.select(
            col("request").alias("lookup_key"), "manufacturer", "problem"
        )
        return cls(
            bikes.select(col("request").alias("api_url"), "bikes"),
            materialize(manufacturers, "manufacturers"),
            areas,
            exact_names=True,
        )
