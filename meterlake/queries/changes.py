"""Batch change data capture (CDC) queries that decode, merge and audit a change log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import change_log, messages
from meterlake.operators.changes import (
    get_valid_changes,
    decode_messages,
    decode_distinct_changes,
    get_rejected_messages,
)
from meterlake.plans.mirror import Mirror
from meterlake.queries.dataset import Dataset
from meterlake.sources.parquet import save_table

QUARTER_ENDS = [
    datetime(2023, 4, 1, tzinfo=UTC),
    datetime(2023, 7, 1, tzinfo=UTC),
    datetime(2023, 10, 1, tzinfo=UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
]


def _load_valid_changes(dataset: Dataset) -> DataFrame:
    return get_valid_changes(decode_messages(dataset.messages()))


def cdc_flatten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate CDC messages and write them as a flat, typed table."""
    dataset = Dataset(spark, data_dir)
    changes_df = decode_distinct_changes(dataset.messages()).drop("published_at")
    return save_table(changes_df, dataset.output("changes"))


def cdc_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their rejection reason and raw bytes."""
    dataset = Dataset(spark, data_dir)
    return save_table(
        get_rejected_messages(decode_messages(dataset.messages())),
        dataset.output("quarantine"),
    )


def cdc_latest_change_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change per ID by arrival order, flagging any that overrode a newer change."""
    return change_log.get_latest_changes(_load_valid_changes(Dataset(spark, data_dir)))


def cdc_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full message backlog into the task mirror in one batch and return the stored result."""
    dataset = Dataset(spark, data_dir)
    mirror = Mirror(
        spark, dataset.output("mirror"), buckets=dataset.buckets("task_mirror")
    )
    mirror.seed(dataset.read("task_mirror"))
    mirror.merge(_load_valid_changes(dataset))
    return mirror.read()


def cdc_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each row with the offset range in which it was valid (SCD Type 2)."""
    dataset = Dataset(spark, data_dir)
    history_df = change_log.build_row_history(
        decode_distinct_changes(dataset.messages())
    )
    return save_table(history_df, dataset.output("history"))


def cdc_mirror_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of the task mirror at the end of each quarter."""
    dataset = Dataset(spark, data_dir)
    return change_log.mirror_as_of(
        dataset.read("task_mirror"), _load_valid_changes(dataset), QUARTER_ENDS
    )


def cdc_merge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each change as an insert, update, delete or no-op, and flag those that overwrite newer data."""
    dataset = Dataset(spark, data_dir)
    return change_log.classify_merge_effects(
        dataset.read("task_mirror"), _load_valid_changes(dataset)
    )


def cdc_lost_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates and deletes whose before image does not match the mirrored row, indicating a lost message."""
    dataset = Dataset(spark, data_dir)
    return change_log.detect_lost_changes(
        dataset.read("task_mirror"),
        decode_distinct_changes(dataset.messages(), before=True),
    )


def cdc_inferred_message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's JSON objects into nested rows, using a schema inferred from all of them."""
    return messages.inferred_table(Dataset(spark, data_dir).messages())


def cdc_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types seen in row images over time, flagging the fields in the mirror schema."""
    return messages.field_census(Dataset(spark, data_dir).messages())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for missing offsets, duplicate deliveries and keys that span multiple partitions."""
    return messages.offset_audit(Dataset(spark, data_dir).read("change_messages"))
