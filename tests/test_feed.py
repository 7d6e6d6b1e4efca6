"""Tests for parsing raw JSON. The malformed documents are synthetic."""

import json

import pytest

from tests import made_up
from tests.support import get_physical_plan, collect_sorted_values
from theftmart.audits.feed import feed_window_scan
from theftmart.functions.periods import Period
from theftmart.sources.feed import (
    page_reports,
    parse_pages,
    read_page_files,
    read_page_lines,
)
from theftmart.sources.lookups import BIKE_RESPONSE, Lookups, decode_responses


def make_feed_pages(spark, *bodies):
    rows = [
        made_up.make_page(page_id, body=body) for page_id, body in enumerate(bodies)
    ]
    return made_up.table(spark, "feed_pages", rows)


def test_body_must_be_exactly_one_json_value(spark):
    empty = '{"incidents": []}'
    invalid_json = [
        None,
        "",
        empty[:-1],
        empty + " x",
        empty * 2,
        empty + ",0]",
        "{'incidents': []}",
    ]
    invalid_json += ['{"incidents": [NaN]}', '{"incidents": [1,]}']
    expected = dict.fromkeys(invalid_json, "not_json")
    expected |= dict.fromkeys(
        ["null", "7", f"[{empty}]", '{"incidents": "[]"}'], "no_incidents"
    )
    expected |= {f"\n {empty}\r\n": "empty", '{"incidents": [null]}': "ok"}
    actual = (
        parse_pages(make_feed_pages(spark, *expected))
        .select("body", "status")
        .collect()
    )
    assert dict(actual) == expected


def test_type_mismatches_become_null_without_coercion(spark):
    raw_report = {
        "id": "7",
        "title": 7,
        "occurred_at": 7.0,
        "updated_at": 2**63,
        "lat": 43,
        "lon": "-79",
    }
    raw_report |= {
        "source": '{"api_url": "x"}',
        "photo": {"address": "elsewhere"},
        "description": None,
    }
    body = json.dumps({"incidents": [None, "text", raw_report]})
    (row,) = page_reports(make_feed_pages(spark, body)).collect()
    assert (row.position, row.lat) == (2, 43.0)
    assert {
        row.id,
        row.title,
        row.occurred_at,
        row.updated_at,
        row.lon,
        row.source,
    } == {None}
    assert (row.absent_keys, row.null_keys) == ("address", "description")


def test_json_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    body = (
        '{"incidents": [{"id": 1, "id": 2, "Title": "x", "source": {"API_URL": "y"}}]}'
    )
    (row,) = page_reports(make_feed_pages(spark, body)).collect()
    assert (row.id, row.title) == (2, None)
    assert (
        row.absent_keys
        == "address,description,occurred_at,source.api_url,title,updated_at"
    )


def test_scan_supports_open_ended_period_and_parses_each_page_once(spark, tmp_path):
    reports = [
        made_up.report(n, occurred_at=timestamp)
        for n, timestamp in enumerate([99, 100, 2**40, None])
    ]
    data_dir = made_up.write_tables(
        tmp_path, feed_pages=[made_up.make_page(1, *reports)]
    )
    scan_df = feed_window_scan(spark, data_dir, Period(since=100))
    assert get_physical_plan(scan_df).count("parseJson") == 1
    assert collect_sorted_values(scan_df, "occurred_at") == [100, 2**40]


def test_pages_are_read_from_numbered_files_or_json_lines(spark, tmp_path):
    body = json.dumps({"incidents": [{"id": 5}]}, indent=2)
    (tmp_path / "page-17.json").write_text(body)
    (tmp_path / "latest.json").write_text(body)
    record = {"page_id": 3, "fetched_at": "2021-07-01T00:00:00", "body": body}
    (tmp_path / "pages.jsonl").write_text(json.dumps(record))

    json_df = page_reports(read_page_files(spark, str(tmp_path / "page-17.json")))
    jsonl_df = page_reports(read_page_lines(spark, str(tmp_path / "pages.jsonl")))
    assert collect_sorted_values(json_df.union(jsonl_df), "page_id", "id") == [
        (3, 5),
        (17, 5),
    ]
    with pytest.raises(Exception, match="no page number"):
        read_page_files(spark, str(tmp_path / "latest.json")).collect()


def test_non_string_colour_becomes_null_array_element(spark):
    detail = made_up.bike(frame_colors=["Red", 3, None], year=2**31)
    responses_df = made_up.table(
        spark, "lookup_responses", [made_up.response(1, "bike", "u", detail)]
    )
    (row,) = decode_responses(responses_df, BIKE_RESPONSE).collect()
    assert row.problem is None and row.bikes.year is None
    assert row.bikes.frame_colors == ["Red", None, None]


def test_malformed_response_supersedes_older_one_but_http_error_does_not(spark):
    rows = [
        made_up.response(n, "bike", url, made_up.bike()) for n, url in enumerate("abab")
    ]
    rows[2] |= {"body": "<html>"}
    rows[3] |= {"status": 503}
    responses_df = made_up.table(spark, "lookup_responses", rows)
    lookups = Lookups.from_responses(
        responses_df, made_up.table(spark, "postal_areas", [])
    )
    assert collect_sorted_values(lookups.details, "api_url") == ["b"]
