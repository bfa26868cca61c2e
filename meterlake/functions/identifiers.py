"""Column expressions for normalizing and generating UUIDs and packing IDs into binary keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hyphenate(hex_digits: Column) -> Column:
    return F.regexp_replace(
        hex_digits, r"\A(.{8})(.{4})(.{4})(.{4})(.{12})\z", "$1-$2-$3-$4-$5"
    )


def canonical_uuid(text: Column | str) -> Column:
    """Normalize a UUID to lowercase 8-4-4-4-12 form, or return null if it is invalid.

    Accepts any case, braces, a ``urn:uuid:`` prefix and hyphens anywhere, but no whitespace.
    """
    unprefixed = F.replace(F.replace(text, F.lit("urn:")), F.lit("uuid:"))
    hex_digits = F.replace(F.btrim(unprefixed, F.lit("{}")), F.lit("-"))
    return F.when(
        hex_digits.rlike(r"\A[0-9a-fA-F]{32}\z"), _hyphenate(F.lower(hex_digits))
    )


def deterministic_uuid(text: Column) -> Column:
    """Generate a name-based (version 3) UUID. Unlike a random UUID, it is stable across Spark task retries."""
    versioned = F.overlay(F.md5(text), F.lit("3"), 13)
    return _hyphenate(F.overlay(versioned, F.lit("8"), 17))


def _pack_id(text: Column) -> Column:
    is_uuid = text.rlike(
        r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
    )
    packed_uuid = F.concat(F.lit(b"u"), F.unhex(F.replace(text, F.lit("-"))))
    return F.when(is_uuid, packed_uuid).otherwise(
        F.concat(F.octet_length(text), F.lit(":"), text).cast("binary")
    )


def pack_ids(*columns: str) -> Column:
    """Pack ID columns into a collision-free composite binary key, or return null if any ID is null.

    A canonical UUID is encoded as a tag byte plus its 16 bytes. Any other string is length-prefixed.
    """
    return F.concat(*(_pack_id(F.col(name)) for name in columns))


def unpack_id(column: str) -> Column:
    """Decode a single ID packed by :func:`pack_ids` back to its exact original string."""
    packed = F.col(column)
    groups = (
        F.hex(F.substring(packed, start, size))
        for start, size in ((2, 4), (6, 2), (8, 2), (10, 2), (12, 6))
    )
    uuid = F.lower(F.concat_ws("-", *groups))
    non_uuid = F.substr(packed, F.instr(packed.cast("string"), ":") + 1).cast("string")
    return F.when(F.substring(packed, 1, 1) == F.lit(b"u"), uuid).otherwise(non_uuid)
