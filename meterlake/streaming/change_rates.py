"""Streaming CDC metrics: change count, distinct rows affected and maximum publish lag per day and operation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import DAY, floor_div, to_micros
from meterlake.operators.changes import (
    MESSAGE_KEY,
    CapturedTable,
    get_valid_changes,
    decode_messages,
)
from meterlake.sources.lake import Batch, LakeTable, PartitionSpec
from meterlake.sources.parquet import PartitionedAppendLog
from meterlake.sources.workspace import materialize
from meterlake.streaming.job import LiveTable, StreamJob

RATES_SCHEMA = "day DATE, op STRING, changes BIGINT, ids BIGINT, max_lag_ms BIGINT"
RATE_KEY_COLUMNS = ["day", "op"]


def _build_change_log_entries(messages: DataFrame, table: CapturedTable) -> DataFrame:
    day = F.date_from_unix_date(
        floor_div(F.col("at"), to_micros(DAY) // 1000).try_cast("int")
    )
    return get_valid_changes(decode_messages(messages, table)).select(
        *MESSAGE_KEY,
        day.alias("day"),
        "op",
        F.col(table.key).alias("row_key"),
        F.try_subtract(F.unix_millis("published_at"), "at").alias("lag_ms"),
    )


def live_change_rates(
    messages: DataFrame, location: str, table: CapturedTable = CapturedTable()
) -> LiveTable:
    """Maintain CDC metrics per UTC change date and operation.

    Counts cannot be summed across batches: distinct counts are not additive and messages may be redelivered. So a
    narrow change log is partitioned by day, and only the partitions that a batch affects are read and re-aggregated.
    """
    spark = messages.sparkSession
    entries = _build_change_log_entries(messages, table)
    change_log = PartitionedAppendLog(
        spark, f"{location}/ledger", entries.schema, "day"
    )
    rates_table = LakeTable(
        spark,
        f"{location}/rates",
        RATES_SCHEMA,
        RATE_KEY_COLUMNS,
        PartitionSpec.by_month("day"),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = materialize(batch_df.filter("day IS NOT NULL").distinct(), "entries")
        change_log.append(batch_df)
        changes = change_log.read(like=batch_df).distinct()
        metrics = changes.groupBy(RATE_KEY_COLUMNS).agg(
            F.count("*").alias("changes"),
            F.count_distinct("row_key").alias("ids"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
        rates_table.upsert(metrics, batch)

    return LiveTable(
        StreamJob(entries, process_batch, f"{location}/checkpoint"), rates_table
    )
