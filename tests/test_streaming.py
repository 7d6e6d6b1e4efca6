"""Tests that streaming writes are idempotent when a micro-batch fails midway and is retried."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests import made_up
from tests.made_up import DAY, FETCHED_AT, T0, landed, report
from tests.support import BatchInputDirectory, failing_after, collect_sorted_values
from theftmart.schemas import LONG, STRING, columns
from theftmart.sources.folders import Folder
from theftmart.sources.stored import StoredTable
from theftmart.streaming import live_tables, pages
from theftmart.streaming.running import TableReplay, run_replay
from theftmart.streaming.upserts import UpsertTable


def test_older_version_never_overwrites_newer_version(spark, tmp_path):
    source = BatchInputDirectory(spark, tmp_path, "incidents")
    writer, table = live_tables.build_latest_reports_writer(
        source.stream, str(tmp_path / "out")
    )
    source.add(
        report(1, id=7, updated_at=5), report(2, id=7, updated_at=5, address=None)
    )
    with failing_after(StoredTable, "append"):
        source.work_off(writer)
    source.add(report(3, id=7, updated_at=4), report(4, id=7, updated_at=None))
    source.work_off(writer)
    assert collect_sorted_values(
        table.read(), "arrival_no", "address", "deliveries"
    ) == [(2, None, 4)]


def test_area_status_does_not_double_count_retried_batch(spark, tmp_path):
    source = BatchInputDirectory(spark, tmp_path, "landed_bikes")
    writer, table = live_tables.build_area_status_writer(
        source.stream, str(tmp_path / "out")
    )
    source.add(landed(1, occurred_at=T0))
    source.work_off(writer)
    timestamps = (T0, T0 - 5 * DAY, T0 - 5 * DAY - 1)
    source.add(*(landed(n, occurred_at=ts) for n, ts in enumerate(timestamps, start=2)))
    with failing_after(StoredTable, "append"):
        source.work_off(writer)
    source.work_off(writer)
    assert table.read().collect() == [("A1A", 4, T0, "Bike 1", 1)]


def test_compaction_retains_state_needed_for_batch_retry(spark, tmp_path):
    schema = columns(key=STRING, value=LONG)
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    batches = {0: [("a", 0), (None, 0)], 1: [("a", 1)], 2: [("a", 2)]}
    for batch_id in (0, 1, 2, 2):
        table.upsert(spark.createDataFrame(batches[batch_id], schema), batch_id)
    assert dict(table.read().collect()) == {"a": 2, None: 0}
    assert dict(table.read(before_batch=2).collect()) == {"a": 1, None: 0}
    assert len(list(tmp_path.glob("v*"))) == 1


@pytest.mark.parametrize("deliveries", [1, 4])
def test_malformed_pages_are_quarantined_without_failing_stream(
    spark, tmp_path, deliveries
):
    # Synthetic page with a truncated JSON body.
    malformed_page = made_up.make_page(
        2, body='{"incidents": [\n', fetched_at=FETCHED_AT.replace(microsecond=7)
    )
    rows = [
        made_up.make_page(1, report(1)),
        malformed_page,
        made_up.make_page(3, None, report(1)),
    ]
    replay = TableReplay(
        made_up.table(spark, "feed_pages", rows), col("page_id"), "json", deliveries
    )
    feed = pages.DecodedFeedTable(spark, str(tmp_path / "out"))
    run_replay(feed.follow(replay.stream), [replay])
    assert not Folder(spark, replay.scratch_path).exists()
    assert collect_sorted_values(feed.reports(), "page_id", "position") == [
        (1, 0),
        (3, 1),
    ]
    assert feed.quarantined_pages().collect() == [
        (*malformed_page.values(), "not_json")
    ]


def test_detail_join_matches_out_of_order_pages_and_responses(spark, tmp_path):
    epoch = datetime(1970, 1, 1)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)

    def make_page(n: int, fetched_at: datetime) -> dict:
        incident = report(n, source={"api_url": f"bike/{n}"})
        return made_up.make_page(n, incident, fetched_at=fetched_at)

    def make_response(n: int, fetched_at: datetime) -> dict:
        return made_up.response(n, "bike", f"bike/{n}", {}, fetched_at=fetched_at)

    page_source = BatchInputDirectory(spark, tmp_path, "feed_pages")
    response_source = BatchInputDirectory(spark, tmp_path, "lookup_responses")
    join_table = pages.DetailJoinTable(spark, str(tmp_path / "out"))
    writer = join_table.follow(page_source.stream, response_source.stream)
    page_source.add(
        make_page(1, FETCHED_AT),
        make_page(2, FETCHED_AT),
        make_page(3, epoch),
        make_page(4, epoch - microsecond),
    )
    response_source.add(
        make_response(3, epoch + microsecond),
        make_response(5, epoch),
        make_response(9, FETCHED_AT + 99 * hour),
    )
    page_source.work_off(writer)
    assert collect_sorted_values(
        join_table.read().filter("response_id IS NULL"), "page_id"
    ) == [1, 2, 4]

    page_source.add(make_page(5, epoch - hour))
    response_source.add(
        make_response(1, FETCHED_AT + hour),
        make_response(2, FETCHED_AT + hour + microsecond),
        make_response(4, epoch),
    )
    with failing_after(StoredTable, "append"):
        page_source.work_off(writer)
    page_source.work_off(writer)
    joined_ids = collect_sorted_values(join_table.read(), "page_id", "response_id")
    assert joined_ids == [(1, 1), (2, None), (3, 3), (4, 4), (5, 5)]
