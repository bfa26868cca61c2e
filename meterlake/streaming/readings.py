"""Tables maintained from a measurement stream: deduplicated readings and each sensor's last value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake import schemas
from meterlake.functions.values import finite_or_null
from meterlake.operators.skew import keep_max_per_key
from meterlake.sources.lake import Batch, LakeTable, PartitionSpec
from meterlake.streaming.job import LiveTable, StreamJob

# Sorting by this key clusters each sensor's readings, so its three repeated IDs compress well in storage and shuffles.
READING_KEY_COLUMNS = ("sensor_id", "timestamp", "device_id", "tenant_id", "date")
LAST_VALUES_SCHEMA = "sensor_id STRING NOT NULL, last_reported TIMESTAMP_LTZ, last_value_ts TIMESTAMP_LTZ, last_value DOUBLE"


def live_measurements(measurements: DataFrame, location: str) -> LiveTable:
    """Maintain readings partitioned by day, deduplicating by latest ``received_at`` and then by highest ``value``."""
    table = LakeTable(
        measurements.sparkSession,
        location,
        schemas.MEASUREMENT,
        READING_KEY_COLUMNS,
        PartitionSpec.by_day(),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.merge_copies(
            batch_df,
            lambda df: keep_max_per_key(
                df, READING_KEY_COLUMNS, ["received_at", "value"]
            ),
            batch,
        )

    return LiveTable(
        StreamJob(measurements, process_batch, f"{location}/checkpoint"), table
    )


def _get_latest_sensor_states(states: DataFrame) -> DataFrame:
    latest_df = states.groupBy("sensor_id").agg(
        F.max("last_reported").alias("last_reported"),
        F.max(F.struct("last_value_ts", "last_value")).alias("last"),
    )
    return latest_df.select("sensor_id", "last_reported", "last.*")


def last_values(measurements: DataFrame) -> DataFrame:
    """Return each sensor's last reported time, its last finite value and that value's timestamp."""
    value = finite_or_null("value")
    return _get_latest_sensor_states(
        measurements.select(
            "sensor_id",
            F.col("timestamp").alias("last_reported"),
            F.when(value.isNotNull(), F.col("timestamp")).alias("last_value_ts"),
            value.alias("last_value"),
        )
    )


def live_last_values(
    measurements: DataFrame, location: str, buckets: int = 1
) -> LiveTable:
    """Maintain :func:`last_values` for a stream. A late-arriving reading never overwrites a newer one."""
    partition_spec = PartitionSpec.by_hash("sensor_id", buckets)
    table = LakeTable(
        measurements.sparkSession,
        location,
        LAST_VALUES_SCHEMA,
        ["sensor_id"],
        partition_spec,
    )
    job = StreamJob(
        measurements.select("sensor_id", "timestamp", "value"),
        lambda batch_df, batch: table.merge(
            last_values(batch_df),
            lambda existing, updates: _get_latest_sensor_states(
                existing.unionByName(updates)
            ),
            batch,
        ),
        f"{location}/checkpoint",
    )
    return LiveTable(job, table)
