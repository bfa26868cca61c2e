"""Read and write deduplicated WARC archives, where duplicate payloads become revisit records pointing to one copy.

Only headers are shuffled by payload digest, and they are aggregated to one original per digest before the join.
Payloads are shuffled once, by page, so even a payload shared by a third of all pages causes no partition skew.
"""

import gzip
import math
import string
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.llm.arrays import bounded_slices
from meterlake.llm.batches import MAX_CHUNK_BYTES, MAX_CHUNK_ROWS
from meterlake.llm.frames import stored
from meterlake.llm.warc_format import (
    BLANK_LINE,
    HTTP_RESPONSE,
    sha1_base32,
    format_record,
    parse_records,
    revisit_headers,
)
from meterlake.sources.files import Folder

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, date string, refers_to_record string,"
    "payload_digest string, payload_bytes long, http_headers binary, payload binary, archive string"
)
CONTENT_COLUMNS = ("http_headers", "payload")
NO_URL = "about:blank"
GZIP_LEVEL = 3
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    target_file_bytes: int = 2**26,
    written_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new ``folder``.

    Among pages with the same payload of at least ``min_payload_bytes``, the one with the largest ``page_id`` is
    written as a response and the rest as revisits. Each file holds up to roughly ``target_file_bytes`` of payload.
    Files are committed by Spark's built-in writer, so task retries do not leave duplicates.

    A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Characters that are invalid
    in a URI are percent-encoded. A page with a null ID is always a response and is never referenced by a revisit.
    Duplicate rows produce duplicate records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    captures = captures.withColumn("digest", F.unhex(F.sha1("payload")))
    headers = stored(
        captures.withColumn("bytes", F.octet_length("payload")).drop("payload"),
        "headers",
    )
    revisits = _find_revisits(
        headers.where(
            F.col("page_id").isNotNull() & (F.col("bytes") >= min_payload_bytes)
        )
    )

    shuffle_partitions = int(
        pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_files = max(
        math.ceil((headers.agg(F.sum("bytes")).first()[0] or 0) / target_file_bytes),
        shuffle_partitions,
    )
    original = F.when(
        F.col("revisit.digest") == F.col("digest"), F.col("revisit.original")
    )
    records = captures.repartition(num_files, "page_id").join(
        revisits, "page_id", "left"
    )
    records = records.select("page_id", "url", "payload", original.alias("original"))
    date = (
        (written_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_records(records, partial(_format_page_record, date=date), folder)


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return each duplicate page with a ``revisit`` struct holding its payload digest and the original page."""
    original = F.max(F.struct("page_id", "url"))
    originals = headers.groupBy("digest").agg(
        original.alias("original"), F.count("*").alias("pages")
    )
    duplicates = headers.join(
        stored(originals.where("pages > 1"), "originals"), "digest"
    )
    revisit = F.max(F.struct("digest", "original"))
    return (
        duplicates.where("page_id != original.page_id")
        .groupBy("page_id")
        .agg(revisit.alias("revisit"))
    )


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = sha1_base32(payload)

    def build_uri(capture: dict) -> str:
        return quote(capture["url"] or NO_URL, safe=string.punctuation)

    def build_record_id(capture: dict) -> str:
        name = f"{build_uri(capture)} {capture['page_id']} {date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": HTTP_RESPONSE,
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return format_record(headers, http_headers + payload)
    return format_record(
        headers | revisit_headers(build_record_id(original), build_uri(original), date),
        http_headers,
    )


def write_records(
    records: DataFrame, serialize_row: Callable[[dict], bytes], folder: str
) -> None:
    """Write rows with a ``payload`` as WARC records, gzipping each separately so readers can seek to any record."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["payload"]).fill_null(0).to_numpy()
            for chunk in bounded_slices(sizes, MAX_CHUNK_BYTES, MAX_CHUNK_ROWS):
                members = [
                    gzip.compress(serialize_row(row), GZIP_LEVEL, mtime=0)
                    for row in batch[chunk].to_pylist()
                ]
                yield pa.record_batch({"member": members})

    _write_gzip_members(records.mapInArrow(compress_batches, "member binary"), folder)


def _write_gzip_members(members: DataFrame, folder: str) -> None:
    """Concatenate gzip members using the text writer, which writes each row's bytes followed by a separator.

    A member ends with the most significant byte of its uncompressed size, normally zero, so that byte is stripped
    and restored by a NUL separator. For records of 16 MiB or more it is nonzero, so an empty member is appended first.
    """
    padding = F.when(F.endswith("member", F.lit(b"\0")), F.lit(b"")).otherwise(
        F.lit(EMPTY_MEMBER)
    )
    padded_members = members.select(F.concat("member", padding).alias("member"))
    rows = padded_members.select(
        F.substring("member", 1, F.length("member") - 1).cast("string")
    )
    rows.write.text(folder, compression="none", lineSep="\0")
    output_folder = Folder(members.sparkSession, folder)
    for name in output_folder.names():
        output_folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from ``folder`` as ``RECORD_SCHEMA``. Each file is read by a single task.

    A response's digest and size are computed from its payload, and a mismatch with the header digest raises an
    error. A revisit has only its declared digest. If ``payloads`` is false, ``CONTENT_COLUMNS`` are omitted.
    """
    fields = StructType.fromDDL(RECORD_SCHEMA)
    schema = StructType(
        [field for field in fields if payloads or field.name not in CONTENT_COLUMNS]
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for headers, block in parse_records(content.as_py()):
                    if headers.get("warc-type") in ("response", "revisit"):
                        rows.append(_record_to_row(headers, block) | {"archive": path})
                        buffered_bytes += len(block) + 1
                    if buffered_bytes >= MAX_CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(parse_batches, schema)


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    http_headers, blank_line, payload = block.partition(BLANK_LINE)
    row = {
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": declared_digest if algorithm == "sha1" else None,
        "http_headers": http_headers + blank_line,
    }
    if row["record_type"] == "revisit":
        return row
    digest = sha1_base32(payload)
    if row["payload_digest"] not in (None, digest):
        raise ValueError(
            f"The payload of {row['record_id']} does not have its stated digest"
        )
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit from :func:`read_archives` with its original's size, payload and page ID (``refers_to``).

    The original is the response with the same digest and the largest ``page_id``. These columns stay null if the
    original is not in ``records``.
    """
    records = stored(records, "records")
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    original = F.max(F.struct(F.col("page_id").alias("refers_to"), *payload_columns))
    originals = (
        referenced.groupBy("payload_digest")
        .agg(original.alias("original"))
        .select("payload_digest", "original.*")
    )
    resolved = revisits.drop(*payload_columns).join(
        stored(originals, "originals"), "payload_digest", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
