"""The warehouse tables, stored under one root folder.

``source`` holds the landed reports and the load ledger, ``staging`` the facts of the load in
progress, and ``prod`` the star schema. ``quarantine`` is created when a job first rejects records.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from theftmart import schemas
from theftmart.functions.periods import Period
from theftmart.operators.calendar import build_calendar, get_calendar_period
from theftmart.operators.dimensions import (
    LOCATION,
    MANUFACTURER,
    Dimension,
    with_attributes,
)
from theftmart.schemas import STRING, columns
from theftmart.session import side_by_side
from theftmart.sources.folders import Folder
from theftmart.sources.scratch import new_scratch_path
from theftmart.sources.stored import MonotonicCounter, StoredTable
from theftmart.sources.tables import read_table

# Maps each exported table to its warehouse table name.
EXPORTED_TABLES = {
    "landed_bikes": "source.bikes",
    "load_ledger": "source.transactions",
    "dim_manufacturer": "prod.dim_manufacturer",
    "dim_location": "prod.dim_location",
    "fact_bike": "prod.fact_bike",
}


def read_export(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the given exported tables (all by default), keyed by warehouse table name."""
    return {
        EXPORTED_TABLES[name]: read_table(spark, data_dir, name)
        for name in names or EXPORTED_TABLES
    }


class Warehouse:
    """Provides access to the tables under ``root``. Only one job may write to a warehouse at a time.

    With ``inherited`` tables from :func:`read_export`, the warehouse uses that export as a read-only
    base without copying it: only new rows are written under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inherited: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.tables: dict[str, StoredTable] = {}
        self._inherited = inherited or {}
        self._covered: dict[frozenset[str], Period] = {}

        self.landing = self._table("source.bikes", schemas.LANDING, by_month=True)
        self.ledger = self._table("source.transactions", schemas.LEDGER)
        self.staging = self._table("staging.fact_bike", schemas.FACTS)
        self.facts = self._table("prod.fact_bike", schemas.FACTS, by_month=True)
        self.calendar = self._table("prod.dim_date", schemas.DIM_DATE)
        self.manufacturers = self._dimension(MANUFACTURER, schemas.DIM_MANUFACTURER)
        self.locations = self._dimension(LOCATION, schemas.DIM_LOCATION)

        self.rejected_reports = self._quarantine(
            "reports", schemas.INCIDENTS, reason=STRING
        )
        self.rejected_raw_reports = self._quarantine(
            "raw", schemas.PAGE_REPORTS, absent_keys=STRING, reason=STRING
        )
        self.unreadable_pages = self._quarantine(
            "pages", schemas.FEED_PAGES, status=STRING
        )
        self.unloadable = self._quarantine("bikes", schemas.LANDING, violation=STRING)
        self.removed_facts = self._quarantine("fact_bike", schemas.FACTS)

        # High-water mark of the landing ids published by the streaming load.
        self.streamed_up_to = MonotonicCounter(self.root / "source" / "_streamed_up_to")

    @classmethod
    def empty(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def branch(cls, spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
        """Return a new warehouse in the scratch folder, based on the export in ``data_dir``."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            read_export(spark, data_dir, *names),
        )

    def reopen(self) -> Warehouse:
        """Return a fresh instance of this warehouse, as a new process would open it."""
        return Warehouse(self.spark, self.root.path, self._inherited)

    def create_tables(self) -> None:
        for table in self.tables.values():
            table.create()

    def initialise(self) -> Warehouse:
        """Create any missing layers and tables, and seed the calendar if it is empty."""
        self.create_tables()
        if self.calendar.read().isEmpty():
            self.calendar.append(build_calendar(self.spark))
        return self

    def take_over(self, export: Mapping[str, DataFrame]) -> None:
        """Import the exported tables, skipping target tables that already have rows."""
        import_tasks = (
            partial(self.tables[name].take_over, df) for name, df in export.items()
        )
        side_by_side(self.spark, *import_tasks)
        side_by_side(
            self.spark,
            *(self.tables[name].skip_used_ids for name in EXPORTED_TABLES.values()),
        )

    def register(self, prefix: str = "") -> None:
        """Show the layers as schemas in Spark's catalog, as in ``<prefix>prod.fact_bike``."""
        for layer in dict.fromkeys(name.split(".")[0] for name in self.tables):
            statement = f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer} LOCATION :folder"
            self.spark.sql(statement, {"folder": (self.root / layer).path})
        for name, table in self.tables.items():
            table.register(prefix + name)

    def calendar_period(self) -> Period:
        """Return the period covered by the calendar, cached until its files change."""
        calendar_df = self.calendar.read()
        files = frozenset(calendar_df.inputFiles())
        if files not in self._covered:
            self._covered = {files: get_calendar_period(calendar_df)}
        return self._covered[files]

    def members(self, dimension: Dimension) -> StoredTable:
        return self.tables[f"prod.dim_{dimension.name}"]

    def key_targets(self) -> dict[str, DataFrame]:
        """Map each foreign key of the fact table to the dimension it references."""
        return {
            MANUFACTURER.foreign_key: self.manufacturers.read(),
            LOCATION.foreign_key: self.locations.read(),
            "date_key": self.calendar.read(),
        }

    def with_names(self, facts: DataFrame) -> DataFrame:
        """Add ``manufacturer_name`` and ``postal`` to facts by joining the stored dimensions."""
        for dimension in (MANUFACTURER, LOCATION):
            facts = with_attributes(facts, dimension, self.members(dimension).read())
        return facts

    def _table(self, name: str, schema, **options) -> StoredTable:
        folder = self.root / name.replace(".", "/")
        inherited = self._inherited.get(name)
        self.tables[name] = StoredTable(
            self.spark, folder, schema, inherited=inherited, **options
        )
        return self.tables[name]

    def _dimension(self, dimension: Dimension, schema) -> StoredTable:
        def get_referenced_ids() -> DataFrame:
            return self.facts.read().select(dimension.foreign_key)

        return self._table(
            f"prod.dim_{dimension.name}", schema, ids_in_use=get_referenced_ids
        )

    def _quarantine(self, name: str, schema, **reason_columns) -> StoredTable:
        return StoredTable(
            self.spark,
            self.root / "quarantine" / name,
            columns(schema, **reason_columns),
        )
