"""Deduplicate existing WARC archives, storing each payload only in the earliest response that contains it.

As in :mod:`warc`, only headers are shuffled by payload digest. Payloads are shuffled once, by record.
"""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.frames import stored
from meterlake.llm.warc import read_archives, write_records
from meterlake.llm.warc_format import HTTP_RESPONSE, format_record, revisit_headers
from meterlake.operators.skew import Lookup
from meterlake.sources.workspace import scratch_scope

IDENTITY_COLUMNS = (
    "record_id",
    "record_type",
    "page_id",
    "url",
    "date",
    "payload_digest",
)


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_payload_bytes: int = 0,
    target_file_bytes: int = 2**26,
) -> None:
    """Deduplicate the responses and revisits in ``source`` into a new ``target`` folder, assigning new record IDs.

    Among responses with the same payload of at least ``min_payload_bytes``, the earliest is kept and the rest become
    revisits of it. Missing dates sort last, and ties are broken by the smallest record ID. Existing revisits are
    updated to reference that response too; those whose original is not in ``source`` keep their referenced record ID.

    URLs, dates and HTTP headers are preserved, and missing values stay missing. Duplicate records are written once,
    and other record types are dropped. Empty input produces empty archives.
    """
    with scratch_scope():
        records = read_archives(spark, source).withColumn(
            "capture", F.md5(F.to_json(F.struct(*IDENTITY_COLUMNS)))
        )
        records = stored(records.drop("archive"), "captures")
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_files = max(
            math.ceil(
                (records.agg(F.sum("payload_bytes")).first()[0] or 0)
                / target_file_bytes
            ),
            shuffle_partitions,
        )
        references = _resolve_revisit_targets(
            records.select("capture", "payload_bytes", *IDENTITY_COLUMNS),
            min_payload_bytes,
        )
        deduplicated = records.repartition(num_files, "capture").dropDuplicates(
            ["capture"]
        )
        write_records(
            deduplicated.join(references, "capture", "left"), _rewrite_record, target
        )


def _resolve_revisit_targets(headers: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Map each ``capture`` that becomes or remains a revisit of a known response to its original's key, URL and date."""
    timestamp = F.try_to_timestamp("date")
    sort_key = F.struct(
        timestamp.isNull(),
        F.unix_micros(timestamp),
        "record_id",
        "capture",
        "url",
        "date",
    )
    earliest_response = F.min(F.when(F.col("record_type") == "response", sort_key))
    originals = headers.groupBy("payload_digest").agg(
        earliest_response.alias("original"), F.count("*").alias("records")
    )
    original_columns = [
        F.col("original")[name].alias(f"original_{name}")
        for name in ("capture", "url", "date")
    ]
    originals_lookup = Lookup.of(
        originals.filter("records > 1").select("payload_digest", *original_columns)
    )
    revisits = originals_lookup.join_to(headers, ["payload_digest"]).filter(
        "capture != original_capture"
    )
    revisits = revisits.filter(
        (F.col("record_type") == "revisit")
        | (F.col("payload_bytes") >= min_payload_bytes)
    )
    return stored(
        revisits.select(
            "capture", "original_capture", "original_url", "original_date"
        ).distinct(),
        "references",
    )


def _record_id(capture_hash: str) -> str:
    return f"<{uuid.UUID(capture_hash, version=3).urn}>"


def _rewrite_record(record: dict) -> bytes:
    original_capture = record["original_capture"]
    digest = record["payload_digest"]
    is_revisit = original_capture is not None or record["record_type"] == "revisit"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(record["capture"]),
        "WARC-Date": record["date"],
        "WARC-Target-URI": record["url"],
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": digest and f"sha1:{digest}",
        "Content-Type": HTTP_RESPONSE,
    }
    if not is_revisit:
        return format_record(headers, record["http_headers"] + record["payload"])
    refers_to = (
        _record_id(original_capture) if original_capture else record["refers_to_record"]
    )
    reference_headers = revisit_headers(
        refers_to, record["original_url"], record["original_date"]
    )
    return format_record(headers | reference_headers, record["http_headers"])
