"""Load landed rows into the star schema: stage facts, publish them and record the load.

Writes to multiple Parquet tables can't share a transaction. Instead, every step is safe to retry,
and the write order keeps the star schema consistent at any point of failure: dimension rows before
the facts that reference them, and the ledger row last.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from theftmart.functions.dates import date_key, utc_day
from theftmart.functions.periods import Period
from theftmart.operators.constraints import (
    ConstraintViolation,
    find_orphan_keys,
    with_violation,
)
from theftmart.operators.dimensions import (
    LOCATION,
    MANUFACTURER,
    Dimension,
    find_missing_members,
    with_foreign_key,
)
from theftmart.operators.joins import filter_new_rows
from theftmart.operators.months import BatchStats
from theftmart.operators.ordered import number_rows
from theftmart.operators.schedule import high_water_mark
from theftmart.schemas import THEFT_KEY
from theftmart.session import side_by_side
from theftmart.sources.scratch import materialized
from theftmart.sources.warehouse import Warehouse


def get_pending_rows(warehouse: Warehouse) -> DataFrame:
    """Return the landed rows that occurred at or after the high-water mark."""
    return warehouse.landing.read(
        Period(since=high_water_mark(warehouse.ledger.read()))
    )


def insert_missing_members(
    warehouse: Warehouse, dimension: Dimension, loadable: DataFrame
) -> int:
    """Insert missing dimension members without updating existing ones; return the insert count."""
    table = warehouse.members(dimension)
    with materialized(
        find_missing_members(loadable, dimension, table.read()), "members"
    ) as members:
        return table.append_numbered(members, ["landing_id"])


def stage_facts(warehouse: Warehouse, landed: DataFrame, strict: bool = False) -> int:
    """Add missing members to both dimensions, overwrite staging, and return the staged row count.

    Rows with overlong text or a date outside the calendar are quarantined. With ``strict``, such a
    row raises :class:`ConstraintViolation` before anything is written.
    """
    return _stage_batch(warehouse, landed, strict).count


def _stage_batch(warehouse: Warehouse, landed: DataFrame, strict: bool) -> BatchStats:
    """Stage landed rows in three scans: one per dimension, and one for a narrow projection."""
    spark = warehouse.spark
    violation = col("violation")
    checked = with_violation(landed, warehouse.calendar_period())
    projected = checked.select(
        "id",
        *THEFT_KEY,
        "model",
        date_key(utc_day(col("occurred_at"))).alias("date_key"),
        MANUFACTURER.landing_key,
        LOCATION.landing_key,
        violation,
        when(violation.isNotNull(), struct(*landed.columns)).alias("whole_row"),
    )

    def materialize_and_validate() -> tuple[DataFrame, BatchStats]:
        batch = stack.enter_context(materialized(projected, "checked-rows"))
        unloadable = batch.filter(violation.isNotNull()).select(
            "whole_row.*", violation
        )
        if strict and (row := unloadable.select("id", violation).first()):
            raise ConstraintViolation(f"landed row {row.id}: {row.violation}")
        loadable = batch.filter(violation.isNull()).drop("violation", "whole_row")
        stats, orphan, _ = side_by_side(
            spark,
            lambda: BatchStats.of(loadable),
            lambda: find_orphan_keys(
                loadable, {"date_key": warehouse.calendar.read()}
            ).first(),
            lambda: unloadable.isEmpty()
            or warehouse.unloadable.append_missing(unloadable, ["id"]),
        )
        if orphan:
            warehouse.staging.clear()
            raise ConstraintViolation(
                f"date_key {orphan.key_value} is not in its dimension"
            )
        return number_rows(loadable, ["id"], "id", stats.count)[0], stats

    with ExitStack() as stack:
        prevalidated = strict and materialize_and_validate()
        (facts, stats), *_ = side_by_side(
            spark,
            lambda: prevalidated or materialize_and_validate(),
            lambda: insert_missing_members(
                warehouse, MANUFACTURER, checked.filter(violation.isNull())
            ),
            lambda: insert_missing_members(
                warehouse, LOCATION, checked.filter(violation.isNull())
            ),
        )
        for dimension in (MANUFACTURER, LOCATION):
            facts = with_foreign_key(
                facts, dimension, warehouse.members(dimension).read()
            )
        warehouse.staging.replace(facts)
    return stats


def publish_facts(warehouse: Warehouse, stats: BatchStats | None = None) -> None:
    """Append the staged facts that are not yet in the fact table, then clear staging.

    Only the matching month partitions are read; pass ``stats`` to avoid recomputing the months.
    Staged ids start at 1, so offsetting them by the last fact id avoids another sort.
    """
    staged = warehouse.staging.read()
    stats = stats or BatchStats.of(staged)
    if stats.count:
        unpublished = filter_new_rows(
            staged, warehouse.facts.read_around(stats), THEFT_KEY
        )
        fact_id = col("id") + warehouse.facts.reserve_ids(stats.count)
        warehouse.facts.append(unpublished.withColumn("id", fact_id))
    warehouse.staging.clear()


def load_star(warehouse: Warehouse, landed: DataFrame, strict: bool = False) -> None:
    """Stage and publish a batch of landed rows."""
    publish_facts(warehouse, _stage_batch(warehouse, landed, strict))


def load_unpublished(
    warehouse: Warehouse, landed: DataFrame, strict: bool = False
) -> None:
    """Load only the rows of ``landed`` that have no matching fact.

    Matching uses only the key columns, to avoid shuffling the wide rows of published thefts.
    """
    keys = landed.select("id", *THEFT_KEY)
    ids = filter_new_rows(
        keys, warehouse.facts.read_around(BatchStats.of(keys)), THEFT_KEY
    ).select("id")
    with materialized(ids, "unpublished-ids") as unpublished_ids:
        if unpublished_ids.isEmpty():
            return
        with materialized(
            landed.join(unpublished_ids, "id", "left_semi"), "unpublished"
        ) as batch:
            load_star(warehouse, batch, strict)


def load_late(warehouse: Warehouse, strict: bool = False) -> None:
    """Publish late-arriving rows: those before the high-water mark that have no matching fact."""
    before_mark = Period(until=high_water_mark(warehouse.ledger.read()))
    load_unpublished(warehouse, warehouse.landing.read(before_mark), strict)


def record_load(warehouse: Warehouse, window: Period, success: bool = True) -> None:
    """Record a load in the ledger. Only a successful load can advance the high-water mark."""
    entry = {
        "id": lit(warehouse.ledger.reserve_ids(1) + 1),
        "loaded_from": lit(window.since),
        "loaded_until": lit(window.until),
        "success": lit(success),
    }
    warehouse.ledger.append(
        warehouse.spark.range(1, numPartitions=1).withColumns(entry)
    )


def record_loads(
    warehouse: Warehouse, windows: DataFrame, order: str = "loaded_from"
) -> int:
    """Record load windows (``loaded_from``, ``loaded_until``) in the ledger; return the count."""
    return warehouse.ledger.append_numbered(
        windows.withColumn("success", lit(True)), [order]
    )
