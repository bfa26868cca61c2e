"""Tests for deduplicating WARC archives written by other tools."""

import gzip

from meterlake.llm import warc
from meterlake.llm.warc_format import sha1_base32, format_record
from meterlake.llm.warc_rewrite import deduplicate_archives


def http_headers(name: str) -> bytes:
    return f"HTTP/1.1 200 OK\r\nServer: {name}\r\n\r\n".encode()


def make_warc_record(
    name: str, date: str | None, payload: bytes, record_type: str = "response"
) -> bytes:
    """Build a serialized WARC record for a synthetic crawl."""
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": name,
    }
    if record_type != "revisit":
        return format_record(headers, http_headers(name) + payload)
    revisit_headers = {
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Refers-To": "<urn:elsewhere>",
    }
    return format_record(headers | revisit_headers, http_headers(name))


def test_keeps_payload_in_earliest_response_and_preserves_http_headers(
    spark, as_if_huge, tmp_path
):
    day = "2024-01-02T00:00:00Z"
    source = tmp_path / "crawl"
    first = [
        make_warc_record("undated", None, b"same"),
        make_warc_record("later", "2024-01-02T00:00:00.5Z", b"same"),
    ]
    first += [make_warc_record(f"hot{n}", day, b"crowd") for n in range(200)]
    second = [
        make_warc_record("first", day, b"same"),
        make_warc_record("seen", "2024-01-01T00:00:00Z", b"same", "revisit"),
    ]
    second += [
        make_warc_record("orphan", day, b"lost", "revisit"),
        make_warc_record("asked", day, b"same", "request"),
    ]
    second += [
        make_warc_record("empty", day, b""),
        make_warc_record("empty too", day, b""),
        second[0],
        first[1],
    ]
    source.mkdir()
    (source / "first.warc").write_bytes(b"".join(first))
    (source / "second.warc.gz").write_bytes(b"".join(map(gzip.compress, second)))

    deduplicate_archives(spark, str(source), f"{tmp_path}/once", min_payload_bytes=1)
    records = warc.read_archives(spark, f"{tmp_path}/once").collect()
    url_by_id = {row.record_id: row.url for row in records}
    assert len(url_by_id) == len(records) and all(
        row.http_headers == http_headers(row.url) for row in records
    )
    responses = {
        row.url: (row.payload, row.date)
        for row in records
        if row.record_type == "response"
    }
    assert responses == {
        "first": (b"same", day),
        "hot0": (b"crowd", day),
        "empty": (b"", day),
        "empty too": (b"", day),
    }
    revisits = {
        row.url: row.refers_to_record for row in records if row.record_type == "revisit"
    }
    assert revisits.pop("orphan") == "<urn:elsewhere>"
    expected = dict.fromkeys(("undated", "later", "seen"), "first") | {
        f"hot{n}": "hot0" for n in range(1, 200)
    }
    assert {
        url: url_by_id[original_id] for url, original_id in revisits.items()
    } == expected


def test_empty_source_directory_yields_no_records(spark, tmp_path):
    (tmp_path / "crawl").mkdir()
    deduplicate_archives(spark, f"{tmp_path}/crawl", f"{tmp_path}/once")
    assert warc.read_archives(spark, f"{tmp_path}/once").count() == 0
