"""Decode CDC messages into typed changes and reject those that cannot be applied.

A message value is a JSON envelope ``{"payload": {"op", "ts_ms", "before", "after"}}``. The op ``d`` deletes the
row in ``before``; every other op upserts the row in ``after``. Tombstones (null values) are skipped.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from meterlake import schemas
from meterlake.functions.strict_json import (
    allow_duplicate_json_keys,
    try_decode_utf8,
    parse_json_struct,
    strict_cast,
)
from meterlake.functions.values import with_pushdown_barrier

UPDATE, DELETE = "u", "d"
MESSAGE_KEY = ["partition", "offset"]
# Changes are applied in arrival order. Event timestamps are kept but never used for ordering.
LOG_ORDER = ["offset", "partition"]


@dataclass(frozen=True)
class CapturedTable:
    """Schema and primary key of a CDC topic's source table. Non-nullable columns are required in every upsert."""

    row_schema: StructType = field(default_factory=lambda: schemas.TASK)
    key: str = "id"

    def __post_init__(self):
        conflicting_names = {
            *MESSAGE_KEY,
            "published_at",
            *schemas.CHANGE_STAMP.names,
        } & set(self.row_schema.names)
        if conflicting_names:
            raise ValueError(
                f"These column names are reserved for the change itself: {sorted(conflicting_names)}"
            )
        if self.key not in self.row_schema.names:
            raise ValueError(f"The key {self.key} is not among {self.row_schema.names}")

    @property
    def envelope_schema(self) -> StructType:
        payload = StructType().add("op", StringType()).add("ts_ms", LongType())
        return StructType().add(
            "payload",
            payload.add("before", self.row_schema).add("after", self.row_schema),
        )

    @property
    def mirror_schema(self) -> StructType:
        return StructType(schemas.CHANGE_STAMP.fields + self.row_schema.fields)


def decode_messages(
    messages: DataFrame, table: CapturedTable = CapturedTable(), before: bool = False
) -> DataFrame:
    """Parse each non-null value once, for use by :func:`get_valid_changes` and :func:`get_rejected_messages`.

    Supports streaming input. Set ``before`` to include the before image, which is null unless it is a JSON object.
    """

    def cast_row_image(image: Column) -> Column:
        return F.struct(
            *[
                strict_cast(image[column.name], column.dataType).alias(column.name)
                for column in table.row_schema
            ]
        )

    allow_duplicate_json_keys(messages.sparkSession)
    metadata_cols = [*MESSAGE_KEY, "published_at"]
    parsed = messages.filter("value IS NOT NULL").select(
        *MESSAGE_KEY,
        F.col("timestamp").alias("published_at"),
        "value",
        parse_json_struct(F.col("value"), table.envelope_schema).alias("envelope"),
    )
    payload = F.col("envelope.payload")
    image = F.when(F.col("op") == DELETE, payload["before"]).otherwise(payload["after"])
    null_checks = [
        F.col("row")[column.name].isNull()
        for column in table.row_schema
        if not column.nullable
    ]
    reason = (
        F.when(
            F.isnull("envelope") & try_decode_utf8(F.col("value")).isNull(),
            "bad_encoding",
        )
        .when(F.isnull("envelope"), "bad_json")
        .when(F.isnull("op") | F.isnull("at"), "bad_envelope")
        .when(F.col("row")[table.key].isNull(), "bad_key")
        .when(
            (F.col("op") != DELETE)
            & F.array_contains(F.array(F.lit(False), *null_checks), True),
            "missing_field",
        )
    )
    outcome = F.struct("at", "op", "row", reason.alias("reason"))
    if before:
        outcome = outcome.withField(
            "before",
            F.when(payload["before"].isNotNull(), cast_row_image(payload["before"])),
        )
    return (
        parsed.withColumns(
            {
                "at": strict_cast(payload["ts_ms"], LongType()),
                "op": strict_cast(payload["op"], StringType()),
            }
        )
        .withColumn("row", cast_row_image(image))
        .select(
            *metadata_cols, "value", with_pushdown_barrier(outcome).alias("outcome")
        )
        .select(
            *metadata_cols,
            "outcome.*",
            F.when(F.isnotnull("outcome.reason"), F.col("value")).alias("value"),
        )
    )


def get_valid_changes(decoded: DataFrame) -> DataFrame:
    """Return valid changes, flattened to the log position, ``published_at``, ``at``, ``op`` and the row's columns."""
    image_cols = ["row.*", "before"] if "before" in decoded.columns else ["row.*"]
    return decoded.filter("reason IS NULL").select(
        *MESSAGE_KEY, "published_at", "at", "op", *image_cols
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the deduplicated invalid messages, each with its first failed check and its original bytes."""
    return (
        decoded.filter("reason IS NOT NULL")
        .select(*MESSAGE_KEY, "reason", "value")
        .distinct()
    )


def decode_distinct_changes(
    messages: DataFrame, table: CapturedTable = CapturedTable(), before: bool = False
) -> DataFrame:
    """Decode messages into valid changes and deduplicate redelivered messages."""
    return get_valid_changes(decode_messages(messages, table, before)).distinct()
