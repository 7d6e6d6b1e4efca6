"""Readers for the Parquet tables in a data folder: the feed, its lookups and a warehouse export."""

from pyspark.sql import DataFrame, SparkSession

from theftmart import schemas

TABLES = {
    "incidents": schemas.INCIDENTS,
    "bike_details": schemas.BIKE_DETAILS,
    "manufacturer_catalog": schemas.MANUFACTURER_CATALOG,
    "postal_areas": schemas.POSTAL_AREAS,
    "feed_pages": schemas.FEED_PAGES,
    "lookup_responses": schemas.LOOKUP_RESPONSES,
    "load_runs": schemas.LOAD_RUNS,
    "load_ledger": schemas.LEDGER,
    "landed_bikes": schemas.LANDING,
    "dim_manufacturer": schemas.DIM_MANUFACTURER,
    "dim_location": schemas.DIM_LOCATION,
    "fact_bike": schemas.FACTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
