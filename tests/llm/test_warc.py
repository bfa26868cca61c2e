"""Tests for WARC archives: lossless round trips, on-disk format and corrupt input."""

import gzip
import zlib
from datetime import UTC, datetime

import pytest

from meterlake.llm import queries, queries_sql, warc
from meterlake.llm.warc_format import format_record, parse_records
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import SCHEMAS, assert_matches_sql, documents, write_tables

# This payload and the second URL are synthetic values that mimic WARC syntax.
WARC_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
PAGES = [
    (1, "http://a.test/", WARC_LIKE_PAYLOAD),
    (10, "http://a.test/é \r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (2, None, WARC_LIKE_PAYLOAD),
    (3, "http://b.test/", None),
    (-4, "http://b.test/", ""),
    (5, "http://c.test/", "alone"),
    *((page_id, "http://hot.test/", "hot") for page_id in range(100, 400)),
]


def test_archived_pages_matches_reference_sql(spark, as_if_huge, small_data, tmp_path):
    for data_dir in (small_data, write_tables(tmp_path, pages=PAGES)):
        assert_matches_sql(
            queries.archived_pages(spark, data_dir),
            queries_sql.ARCHIVED_PAGES,
            data_dir,
        )


def test_payloads_round_trip_and_are_deduplicated(spark, tmp_path):
    pages = [
        *PAGES,
        (6, "http://long.test/", "x" * 2**24),
        (None, "http://d.test/", "alone"),
        PAGES[0],
    ]
    archive_dir = tmp_path / "archives"
    written_at = datetime(2024, 5, 6, tzinfo=UTC)
    warc.write_archives(
        documents(spark, pages, SCHEMAS["pages"]),
        str(archive_dir),
        written_at=written_at,
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir))
    ).collect()
    expected = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    assert sorted(((row.page_id, row.payload) for row in records), key=hash) == sorted(
        expected, key=hash
    )

    by_page = {row.page_id: row for row in records}
    assert all(
        row.refers_to_record == by_page[row.refers_to].record_id
        for row in records
        if row.refers_to
    )
    assert (by_page[2].url, by_page[10].url) == (
        "about:blank",
        "http://a.test/%C3%A9%20%0D%0AWARC-Type:%20revisit",
    )
    assert {row.date for row in records} == {"2024-05-06T00:00:00Z"} and by_page[
        None
    ].record_type == "response"

    members = []
    remaining = b"".join(
        path.read_bytes() for path in archive_dir.glob("part-*.warc.gz")
    )
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [len(list(parse_records(member))) for member in members if member] == [
        1
    ] * len(pages)
    assert sum(member.endswith(b"\r\n\r\nhot\r\n\r\n") for member in members) == 1


def test_min_payload_bytes_skips_deduplication_and_empty_input_yields_no_records(
    spark, tmp_path
):
    pages_df = documents(spark, PAGES, SCHEMAS["pages"])
    warc.write_archives(pages_df, f"{tmp_path}/some", min_payload_bytes=4)
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, f"{tmp_path}/some", payloads=False)
    )
    assert collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
    ) == [(1, 10), (2, 10)]
    warc.write_archives(pages_df.limit(0), f"{tmp_path}/none")
    assert (
        warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/none")).count()
        == 0
    )


def test_corrupt_archives_raise_errors(spark, tmp_path):
    # These archives are deliberately corrupted for the test.
    headers = {"WARC-Type": "response", "WARC-Payload-Digest": f"sha1:{'A' * 32}"}
    record = format_record(headers, b"HTTP/1.1 200\r\n\r\nx")
    for corrupted in (record[:-5], b"junk" + record, gzip.compress(record)[:-9]):
        with pytest.raises((ValueError, EOFError)):
            list(parse_records(corrupted))
    (tmp_path / "altered.warc").write_bytes(record)
    with pytest.raises(Exception, match="stated digest"):
        warc.read_archives(spark, str(tmp_path)).collect()
