"""Check that a job's reads and rewrites scale with batch size, not warehouse size."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import udf

from tests import made_up
from tests.compare import assert_matches_sql
from tests.made_up import DAY, T0, landed, report
from tests.support import collect_sorted_values
from theftmart.operators.enrich import find_rejected_arrivals, screen_reports
from theftmart.plans import compaction, repairs, star
from theftmart.sources.lookups import Lookups
from theftmart.sources.tables import read_table

LATE_ARRIVAL_FIELDS = {"occurred_at": T0 - 1_500 * DAY + 1}
BOTH_MONTHS = {"201705", "202106"}


@pytest.fixture
def history(spark, warehouse):
    """Return a warehouse migrated from an export with one published theft every 100 days."""
    rows = [landed(100 + n, occurred_at=T0 - 100 * n * DAY) for n in range(20)]
    export_tables = {"source.bikes": "landed_bikes", "prod.fact_bike": "fact_bike"}
    warehouse.take_over(
        {
            name: made_up.table(spark, schema_name, rows)
            for name, schema_name in export_tables.items()
        }
    )
    return warehouse


@pytest.fixture
def months_read(history, monkeypatch) -> set[str]:
    months = set()
    original_read = DataFrameReader.parquet

    def read_and_track_partitions(reader, *paths, **options):
        months.update(re.findall(r"event_month=(\d+)", " ".join(paths)))
        return original_read(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_track_partitions)
    return months


def test_staging_scans_a_large_landing_table_three_times(
    spark, warehouse, no_broadcasts
):
    rows = [landed(n, address_postal=f"A{n}") for n in range(1, 111)]
    warehouse.landing.append(made_up.table(spark, "landed_bikes", rows))
    rows_scanned = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda _: rows_scanned.add(1) is None, "BOOLEAN"
    ).asNondeterministic()
    assert (
        star.stage_facts(
            warehouse, warehouse.landing.read().filter(count_row_udf("id"))
        )
        == 99
    )
    assert (
        rows_scanned.value == 3 * len(rows)
        and warehouse.unloadable.read().count() == 11
    )


@pytest.fixture
def whole_rows_written(monkeypatch) -> list[int]:
    """Record the row count of each Parquet write that includes the ``description`` column."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path, **options):
        if "description" in writer._df.columns:
            counts.append(writer._df.count())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts


def test_key_only_validation_rejects_same_reports_as_full_screening(spark, awkward_dir):
    reports_df = read_table(spark, awkward_dir, "incidents")
    lookups = Lookups.read(spark, awkward_dir)
    expected = collect_sorted_values(
        screen_reports(reports_df, lookups).filter("reason IS NOT NULL"), "arrival_no"
    )
    assert (
        expected
        and collect_sorted_values(
            find_rejected_arrivals(reports_df, lookups), "arrival_no"
        )
        == expected
    )


def test_repair_rewrites_only_affected_partitions(spark, history):
    duplicate = landed(100, occurred_at=T0) | {"id": 500}
    history.facts.append(made_up.table(spark, "fact_bike", [duplicate]))
    file_sets = [set(history.facts.read().inputFiles())]
    for repair in (repairs.remove_duplicate_facts,) * 2 + (repairs.repair_keys,) * 2:
        repair(history)
        file_sets.append(set(history.facts.read().inputFiles()))
    assert {Path(path).parent.name for path in file_sets[0] ^ file_sets[1]} == {
        "event_month=202106"
    }
    assert file_sets[1] == file_sets[2] != file_sets[3] == file_sets[4]


def test_compaction_leaves_one_file_per_month_partition(spark, awkward_dir):
    summary_df = compaction.warehouse_compaction(spark, awkward_dir)
    contents_df = summary_df.select(summary_df.columns[:6])
    assert_matches_sql(contents_df, awkward_dir, compaction.MONTHLY_CONTENTS_SQL)
    partition_stats = summary_df.collect()
    assert all(
        row.files_before >= row.loads and row.files_after == 1
        for row in partition_stats
    )
    assert max(row.files_before for row in partition_stats) > 1
