"""WARC read and write tests. All pages, embedded records and corrupt archives are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_matches_sql, assert_same_rows
from tests.support import collect_sorted_values
from theftmart.llm import warc
from theftmart.llm.warc_records import format_record, payload_digest

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_warc_record(page_id: int, payload: bytes) -> bytes:
    return format_record(
        page_id, "https://example.org/", payload, "2024-01-01T00:00:00Z", None
    )


def test_archived_pages_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        warc.archived_pages(spark, medium_dir), medium_dir, warc.ARCHIVED_PAGES_SQL
    )


@pytest.mark.parametrize(
    "store", [bytes, lambda record: gzip.compress(record, 0)], ids=["plain", "gzip"]
)
def test_ignores_records_embedded_in_payloads(spark, tmp_path, store):
    embedded = b"".join(store(make_warc_record(-n, b"x" * n)) for n in range(1, 12))
    # Without its trailing line breaks, an embedded record ends exactly where the outer record does.
    payloads = [
        embedded,
        b"",
        embedded[:-4],
        b"WARC/1.1\r\n" * 300,
        b"\x1f\x8b\x08" * 50,
        b"\xff",
    ] * 3
    records = [
        store(make_warc_record(n, payload)) for n, payload in enumerate(payloads)
    ]
    (tmp_path / "a 100% crawl.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()

    actual_df = warc.read_archives(spark, str(tmp_path), split_bytes=1_999)
    offsets = [len(b"".join(records[:n])) for n in range(len(records))]
    assert collect_sorted_values(actual_df, "page_id", "offset", "payload") == [
        *zip(range(18), offsets, payloads)
    ]


def test_truncated_archive_raises_if_strict_and_is_partially_read_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(1, b"whole")
        + make_warc_record(2, make_warc_record(3, b"inner"))[:-3]
    )
    with pytest.raises(
        warc.CorruptArchiveError, match=f"byte {len(make_warc_record(1, b'whole'))} "
    ):
        warc.read_archives(spark, str(tmp_path))
    assert collect_sorted_values(
        warc.read_archives(spark, str(tmp_path), strict=False), "page_id"
    ) == [1]


def test_duplicate_payloads_revisit_max_page_id_without_broadcast(
    spark, tmp_path, no_broadcasts
):
    long_page = "自転車 🚲\r\n\r\n" * 50_000
    rows = [(n, f"https://example.org/{n}", "hot") for n in range(60)]
    rows += [(70, None, None), (71, "a b\r\nWARC-Type: x", ""), (None, "", long_page)]
    rows += [(80, "twice", long_page)] * 2
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        {"key": lit(1), "payload": lit(2)}
    )

    def make_expected_row(page_id: int | None, html: str) -> tuple:
        original_id = {"hot": 59, "": 71, long_page: 80}[html]
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        return (
            page_id,
            len(html.encode()),
            payload_digest(html.encode()),
            *type_and_reference,
        )

    actual_df = warc.archive_round_trip(pages_df, str(tmp_path / "new folder"))
    assert_same_rows(
        actual_df.collect(), [make_expected_row(n, html or "") for n, _, html in rows]
    )
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_write_skips_dedup_for_small_payloads_and_refuses_to_overwrite(spark, tmp_path):
    rows = [
        (n, "https://example.org/", html)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=3, compress=False)
    archive_bytes = b"".join(map(Path.read_bytes, tmp_path.glob("*.warc")))
    assert [
        archive_bytes.count(b"WARC-Type: " + warc_type)
        for warc_type in (b"response", b"revisit")
    ] == [3, 1]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert (
        warc.archive_round_trip(
            spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
