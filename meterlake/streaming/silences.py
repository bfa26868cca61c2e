"""Alerts for sensors that used to report regularly and have stopped, which value-based rules cannot detect.

Silence is measured against the tenant's latest event time, so a tenant-wide outage or consumer lag raises no alerts.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.functions.clock import DAY, HOUR, elapsed_micros, to_micros
from meterlake.operators.messages import from_messages, to_messages
from meterlake.operators.skew import Lookup, keep_max_per_key
from meterlake.sources.lake import Batch, LakeTable, PartitionSpec
from meterlake.sources.topics import Topic
from meterlake.streaming.job import LiveTable, StreamJob

SENSOR_KEY_COLUMNS = ["tenant_id", "sensor_id"]
ACTIVITY_SCHEMA = "tenant_id STRING, sensor_id STRING, first_ts TIMESTAMP_LTZ, last_ts TIMESTAMP_LTZ, readings BIGINT"
SILENCE_SCHEMA = "tenant_id STRING, sensor_id STRING, silent_since TIMESTAMP_LTZ"


@dataclass(frozen=True)
class SilenceRule:
    """Flags a sensor as silent when its last reading is at least ``silence`` older than its tenant's latest reading.

    Applies only to sensors with at least ``min_readings`` readings, including duplicates, and an average interval
    of at most ``mean_gap``.
    """

    silence: timedelta = DAY
    mean_gap: timedelta = 6 * HOUR
    min_readings: int = 24

    def silent_sensors(self, activity: DataFrame) -> DataFrame:
        """Return the silent sensors (``SILENCE_SCHEMA``) found in ``activity`` (``ACTIVITY_SCHEMA``)."""
        gap_count = F.col("readings").cast("double") - 1
        eligible_df = activity.filter(F.col("readings") >= self.min_readings)
        eligible_df = eligible_df.filter(
            elapsed_micros("first_ts", "last_ts")
            <= gap_count * to_micros(self.mean_gap)
        )
        latest_by_tenant = Lookup.of(
            activity.groupBy("tenant_id").agg(F.max("last_ts").alias("now"))
        )
        silent_df = latest_by_tenant.join_to(eligible_df, ["tenant_id"]).filter(
            elapsed_micros("last_ts", "now") >= to_micros(self.silence)
        )
        return silent_df.select(
            *SENSOR_KEY_COLUMNS, F.col("last_ts").alias("silent_since")
        )


def _aggregate_activity(activity: DataFrame) -> DataFrame:
    return activity.groupBy(SENSOR_KEY_COLUMNS).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("readings").alias("readings"),
    )


def live_silence_alerts(
    measurements: DataFrame,
    location: str,
    topic: Topic,
    rule: SilenceRule = SilenceRule(),
    buckets: int = 1,
) -> LiveTable:
    """Publish each change to a sensor's ``silent_since`` with at-least-once delivery. A null value clears the alert.

    State is bounded to one row per sensor. A late-arriving reading can update or retract an alert.
    """
    spark = measurements.sparkSession
    partition_spec = PartitionSpec.by_hash("sensor_id", buckets)
    activity_table = LakeTable(
        spark,
        f"{location}/activity",
        ACTIVITY_SCHEMA,
        SENSOR_KEY_COLUMNS,
        partition_spec,
    )
    alerts_table = LakeTable(
        spark, f"{location}/alerts", SILENCE_SCHEMA, SENSOR_KEY_COLUMNS, partition_spec
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        activity_table.merge(
            _aggregate_activity(batch_df),
            lambda existing, updates: _aggregate_activity(
                existing.unionByName(updates)
            ),
            batch,
        )
        published_df = alerts_table.read().withColumnRenamed(
            "silent_since", "published"
        )
        joined_df = rule.silent_sensors(activity_table.read()).join(
            published_df, SENSOR_KEY_COLUMNS, "full"
        )
        changed_alerts = Lookup.of(
            joined_df.filter("silent_since IS DISTINCT FROM published").drop(
                "published"
            )
        )
        if not changed_alerts.table.isEmpty():
            topic.publish(to_messages(changed_alerts.table, key="sensor_id"))
            alerts_table.merge(changed_alerts, lambda existing, updates: updates, batch)

    readings = measurements.selectExpr(
        *SENSOR_KEY_COLUMNS,
        "timestamp AS first_ts",
        "timestamp AS last_ts",
        "1L AS readings",
    )
    return LiveTable(
        StreamJob(readings, process_batch, f"{location}/checkpoint"), alerts_table
    )


def get_active_silences(messages: DataFrame) -> DataFrame:
    """Return the sensors whose latest message on the alert topic marks them as silent."""
    alerts = from_messages(messages, StructType.fromDDL(SILENCE_SCHEMA), "offset").drop(
        "message_key"
    )
    return (
        keep_max_per_key(alerts, SENSOR_KEY_COLUMNS, ["offset"])
        .filter("silent_since IS NOT NULL")
        .select(*SENSOR_KEY_COLUMNS, "silent_since")
    )
