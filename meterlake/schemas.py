"""Declared schemas of the platform's tables.

A tenant has devices, a device has sensors (``device_measurement``) and a sensor has triggers. Catalog tables
join on integer IDs; fact tables reference their tenant, device and sensor by lowercase UUID.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TENANT = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("uuid", StringType(), nullable=False)
    .add("name", StringType(), nullable=False)
)

DEVICE = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("uuid", StringType(), nullable=False)
    .add("tenant_id", LongType())
)

SENSOR = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("uuid", StringType(), nullable=False)
    .add("device_id", LongType())
    .add("date_last_value_reported", TimestampType())
)

TRIGGER = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("device_measurement_id", LongType())
    .add("last_evaluation", TimestampType())
)

MEASUREMENT = (
    StructType()
    .add("tenant_id", StringType(), nullable=False)
    .add("device_id", StringType(), nullable=False)
    .add("sensor_id", StringType(), nullable=False)
    .add("date", DateType(), nullable=False)
    .add("timestamp", TimestampType(), nullable=False)
    .add("value", DoubleType())
    .add("received_at", TimestampType())
)

EVENT = (
    StructType()
    .add("tenant_id", StringType(), nullable=False)
    .add("entity_id", StringType(), nullable=False)
    .add("sensor_id", StringType(), nullable=False)
    .add("date", DateType(), nullable=False)
    .add("timestamp", TimestampType(), nullable=False)
    .add("message", StringType())
)

EXPORT_LINE = (
    StructType()
    .add("sensor_id", StringType(), nullable=False)
    .add("line_no", LongType(), nullable=False)
    .add("line", StringType(), nullable=False)
)

EXPORT_COLUMNS = (
    StructType()
    .add("timestamp", TimestampNTZType(), nullable=False)
    .add("value", DoubleType())
)

HOURLY_SERIES = (
    StructType()
    .add("sensor_id", StringType(), nullable=False)
    .add("timestamp", TimestampNTZType(), nullable=False)
    .add("value", DoubleType(), nullable=False)
)

KPI = (
    StructType()
    .add("uuid", StringType(), nullable=False)
    .add("name", StringType())
    .add("tenant_id", LongType())
    .add("time_period", StringType())
    .add("operation", StringType())
    .add("timezone", StringType())
    .add("date_last_value_reported", TimestampType())
    .add("last_value_reported", StringType())
)

KPI_VALUE = (
    StructType()
    .add("tenant_id", StringType())
    .add("kpi_id", StringType(), nullable=False)
    .add("date", DateType(), nullable=False)
    .add("timestamp", LongType(), nullable=False)
    .add("value", StringType())
)

MESSAGE = (
    StructType()
    .add("offset", LongType(), nullable=False)
    .add("partition", IntegerType(), nullable=False)
    .add("timestamp", TimestampType(), nullable=False)
    .add("key", BinaryType())
    .add("value", BinaryType())
)

TASK = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("uuid", StringType(), nullable=False)
    .add("task_name", StringType(), nullable=False)
    .add("timestamp", StringType(), nullable=False)
)

CHANGE_STAMP = (
    StructType()
    .add("at", LongType(), nullable=False)
    .add("op", StringType(), nullable=False)
)

TABLES = {
    "tenant": TENANT,
    "device": DEVICE,
    "device_measurement": SENSOR,
    "sensor_trigger": TRIGGER,
    "measurements": MEASUREMENT,
    "sensor_events": EVENT,
    "series_export": EXPORT_LINE,
    "kpi": KPI,
    "kpi_values": KPI_VALUE,
    "change_messages": MESSAGE,
    "task_mirror": StructType(CHANGE_STAMP.fields + TASK.fields),
}
