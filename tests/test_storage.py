from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col

from tests.made_up import DAY, T0
from tests.support import failing_after, get_physical_plan, collect_sorted_values
from theftmart.functions.periods import Period
from theftmart.schemas import LONG, columns
from theftmart.session import side_by_side
from theftmart.sources import scratch
from theftmart.sources.folders import Folder
from theftmart.sources.stored import StoredTable

SCHEMA = columns(id=LONG, occurred_at=LONG)


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table on each call, simulating a new process."""
    folder = Folder(spark, tmp_path / "a table")
    return lambda **options: StoredTable(spark, folder, SCHEMA, **options)


def make_rows_at_times(spark, *timestamps):
    return spark.createDataFrame(list(enumerate(timestamps, start=1)), SCHEMA)


def list_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*") if path.is_file()}


def test_period_read_uses_partition_pruning_and_predicate_pushdown(spark, open_table):
    table = open_table(by_month=True)
    table.append(make_rows_at_times(spark, None, -(2**62), 0, T0, T0 + 40 * DAY, 2**62))
    june_df = table.read(Period(T0, T0 + 2 * DAY))
    assert [Path(path).parent.name for path in june_df.inputFiles()] == [
        "event_month=202106"
    ]
    assert "GreaterThanOrEqual(occurred_at" in get_physical_plan(june_df)
    assert collect_sorted_values(june_df, "id") == [4]
    assert collect_sorted_values(table.read(Period(until=0)), "id") == [2]
    assert collect_sorted_values(table.read(Period(since=2**50)), "id") == [6]
    assert table.read().count() == 6


def test_read_snapshot_is_isolated_from_later_writes(spark, open_table):
    table = open_table()
    table.append(make_rows_at_times(spark, 10))
    snapshot_df = table.read()
    table.append_missing(make_rows_at_times(spark, 99, 20), ["id"])
    table.replace(table.read().withColumn("occurred_at", -col("occurred_at")))
    assert collect_sorted_values(snapshot_df, "occurred_at") == [10]
    assert collect_sorted_values(open_table().read(), "occurred_at") == [-20, -10]


def test_failed_overwrite_leaves_table_unchanged(spark, open_table):
    table = open_table()
    table.append(make_rows_at_times(spark, 10))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(table.read().filter("raise_error('made-up failure') IS NULL"))
    assert collect_sorted_values(open_table().read(), "occurred_at") == [10]
    open_table().replace(make_rows_at_times(spark, 20))
    assert collect_sorted_values(table.read(), "occurred_at") == [20]


def test_task_output_from_aborted_append_is_not_committed(spark, open_table):
    table = open_table()
    table.create()
    make_rows_at_times(spark, 10).write.parquet(
        f"{table.location}/_temporary/0/task_0_0001_m_000000"
    )
    table.append(make_rows_at_times(spark, 10))
    assert table.read().count() == 1


def test_files_from_previous_runs_are_never_deleted(spark, open_table, tmp_path):
    open_table().replace(make_rows_at_times(spark, 10))
    open_table().reserve_ids(5)
    files_before = list_files(tmp_path)
    table = open_table()
    table.replace(make_rows_at_times(spark, 20))
    table.reserve_ids(5)
    table.clear()
    assert files_before <= list_files(tmp_path)
    assert not [
        path
        for path in list_files(tmp_path) - files_before
        if path.suffix == ".parquet"
    ]
    assert table.read().isEmpty() and table.read().schema == SCHEMA


def test_ids_are_never_reused(spark, open_table):
    table = open_table(inherited=make_rows_at_times(spark, 10, 20))
    assert table.reserve_ids(3) == 2
    assert (
        open_table().append_numbered(make_rows_at_times(spark, 40, 30), ["occurred_at"])
        == 2
    )
    assert collect_sorted_values(table.read(), "id", "occurred_at") == [
        (1, 10),
        (2, 20),
        (6, 30),
        (7, 40),
    ]


def test_compaction_merges_appended_and_inherited_rows(spark, open_table):
    table = open_table(by_month=True, inherited=make_rows_at_times(spark, T0))
    for ts in (T0 + 1, T0 + 2):
        table.append(make_rows_at_times(spark, ts))
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert collect_sorted_values(table.read(), "occurred_at") == [T0, T0 + 1, T0 + 2]


def test_partition_overwrite_is_atomic_and_allows_later_appends(spark, open_table):
    july_ts = T0 + 9 * DAY
    options = {"by_month": True, "inherited": make_rows_at_times(spark, T0, None, 10)}
    table = open_table(**options)
    table.append(make_rows_at_times(spark, july_ts))
    with failing_after(table, "_write"):
        table.replace_months({202106, 202107}, make_rows_at_times(spark, T0 + 1))
    with pytest.raises(Exception, match="outside the months"):
        table.replace_months({202106}, make_rows_at_times(spark, july_ts))
    assert collect_sorted_values(table.read(), "occurred_at") == [10, T0, july_ts, None]

    open_table(**options).replace_months({0, 202106}, make_rows_at_times(spark, T0 + 2))
    table.append(make_rows_at_times(spark, T0 + 3, july_ts + 3))
    assert collect_sorted_values(table.read(), "occurred_at") == [
        10,
        T0 + 2,
        T0 + 3,
        july_ts,
        july_ts + 3,
    ]


@pytest.mark.parametrize("by_month", [True, False])
def test_compaction_is_idempotent_and_deletes_only_files_from_current_run(
    spark, open_table, by_month
):
    table = open_table(by_month=by_month)
    for ts in (T0, T0 + 1):
        table.append(make_rows_at_times(spark, ts))
    table.compact()
    compacted_files = table.read().inputFiles()
    table.compact()
    assert (
        table.read().inputFiles() == compacted_files
        and len(compacted_files) == 1
        and not table.superseded()
    )

    table.append(make_rows_at_times(spark, T0 + 2))
    open_table(by_month=by_month).compact()
    assert (
        table.read().count() == 3
        and spark.read.parquet(*map(unquote, compacted_files)).count() == 2
    )


def test_append_missing_skips_existing_keys_without_broadcast(
    spark, open_table, no_broadcasts
):
    table = open_table()
    for batch_df in (
        make_rows_at_times(spark, 10),
        make_rows_at_times(spark),
        make_rows_at_times(spark, 99, 20),
        make_rows_at_times(spark, 99),
    ):
        table.append_missing(batch_df, ["id"])
    assert collect_sorted_values(table.read(), "occurred_at") == [10, 20]


def test_registered_table_reflects_appends_and_overwrites(spark, open_table):
    table = open_table(by_month=True)
    table.register("followed")
    assert spark.table("followed").isEmpty()
    table.append(make_rows_at_times(spark, 10, T0))
    assert collect_sorted_values(spark.table("followed"), "occurred_at") == [10, T0]
    june_df = spark.sql("SELECT occurred_at FROM followed WHERE event_month = 202106")
    assert june_df.collect() == [
        (T0,)
    ] and "PartitionFilters: [isnotnull(event_month" in get_physical_plan(june_df)
    table.update(make_rows_at_times(spark, 10))
    assert collect_sorted_values(spark.table("followed"), "occurred_at") == [10, T0]
    table.replace(make_rows_at_times(spark, 20))
    assert spark.table("followed").collect() == [(1, 20, 197001)]


def test_register_rejects_name_used_by_another_table(spark, open_table, tmp_path):
    open_table().append(make_rows_at_times(spark, 10))
    for _ in range(2):
        open_table().register("taken")
    with pytest.raises(ValueError, match="already names another table"):
        StoredTable(spark, Folder(spark, tmp_path / "other"), SCHEMA).register("taken")
    assert spark.table("taken").count() == 1


def test_scratch_data_is_written_to_shared_folder_and_removed_on_exit(spark):
    shared_folder = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    with scratch.materialized(spark.range(3), "trial") as df:
        (scratch_folder,) = shared_folder.glob("trial-*")
        assert df.count() == 3
    assert shared_folder.exists() and not scratch_folder.exists()


def test_remove_scratch_folder_rejects_untracked_path(spark, tmp_path):
    with pytest.raises(KeyError):
        scratch.remove_scratch_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "trial"
        )


def test_concurrent_jobs_finish_before_error_propagates(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        side_by_side(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
