"""Serialize and parse individual records in the WARC 1.1 (ISO 28500) web archive format."""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator, Mapping

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"


def sha1_base32(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as it appears after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def revisit_headers(
    record_id: str | None, url: str | None, date: str | None
) -> dict[str, str | None]:
    """Build the headers that link a revisit record to the response containing its payload."""
    return {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": url,
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length and omitting headers whose value is None."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive, with header names lowercased.

    Records are decompressed one at a time. A corrupt archive raises an error instead of silently dropping records.
    """
    stream = (
        gzip.open(io.BytesIO(archive))
        if archive.startswith(GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"The WARC record {headers.get('warc-record-id')} does not have its stated length"
            )
        yield headers, block
