"""Control totals and data-quality checks on the fact tables."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    DAY,
    HOUR,
    PLATFORM_ZONE,
    elapsed_micros,
    local_date,
    local_midnight,
    to_micros,
    time_bucket_index,
)
from meterlake.functions.values import finite_or_null
from meterlake.operators.catalog import Catalog, join_sensor_owners
from meterlake.operators.counts import MEASUREMENT_KEY_COLUMNS, rename_to_fact_keys
from meterlake.operators.skew import transform_by_key
from meterlake.sources.workspace import materialize


def compute_control_totals(facts: DataFrame) -> DataFrame:
    """Return the row count, distinct sensor count and timestamp range for each stored date."""
    return facts.groupBy("date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def count_by_sensor_and_day(measurements: DataFrame) -> DataFrame:
    """Count rows, distinct timestamps and null or non-finite values per sensor and stored date."""

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*MEASUREMENT_KEY_COLUMNS, "date").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("timestamp").alias("distinct_times"),
            F.count_if("unusable").alias("unusable"),
        )

    projected = measurements.select(
        *MEASUREMENT_KEY_COLUMNS,
        "date",
        "timestamp",
        finite_or_null("value").isNull().alias("unusable")
    )
    return transform_by_key(projected, ["sensor_id", "date"], aggregate_counts)


def audit_stored_dates(facts: DataFrame, zone: str = PLATFORM_ZONE) -> DataFrame:
    """Compare each tenant's row counts by stored date with those by the timestamp's local date in ``zone``."""
    date_pair_counts = facts.groupBy(
        "tenant_id", "date", local_date("timestamp", zone).alias("local_day")
    ).count()
    unpivoted = date_pair_counts.selectExpr(
        "tenant_id",
        "stack(2, date, count, 0L, if(date = local_day, 0L, count), local_day, 0L, count, 0L)"
        " AS (date, stored_rows, local_rows, misfiled_rows)",
    )
    day_length = elapsed_micros(
        local_midnight("date", zone), local_midnight(F.date_add("date", 1), zone)
    )
    return (
        unpivoted.groupBy("tenant_id", "date")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("stored_rows", "local_rows", "misfiled_rows")
            ]
        )
        .withColumn("day_hours", (day_length / to_micros(HOUR)).cast("int"))
    )


def uncounted_measurements(
    catalog: Catalog, measurements: DataFrame, excluded_tenants: Collection[str]
) -> DataFrame:
    """Return the measurement keys not counted in any tenant KPI, each with the first applicable ``reason``."""
    key_stats = measurements.groupBy(*MEASUREMENT_KEY_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    known_sensors = catalog.sensors.selectExpr(
        "lower(uuid) AS sensor_id", "true AS known"
    ).distinct()
    has_reported = F.col("date_last_value_reported").isNotNull()
    catalog_status = (
        rename_to_fact_keys(
            join_sensor_owners(catalog, catalog.sensors), MEASUREMENT_KEY_COLUMNS
        )
        .groupBy(*MEASUREMENT_KEY_COLUMNS)
        .agg(
            F.bool_or(has_reported).alias("reported"),
            F.bool_or(
                has_reported & ~F.col("tenant_name").isin(list(excluded_tenants))
            ).alias("counted"),
        )
    )
    reason = (
        F.when(F.col("known").isNull(), "unknown_sensor")
        .when(F.col("reported").isNull(), "wrong_owner")
        .when(~F.col("reported"), "never_reported")
        .when(~F.col("counted"), "excluded_tenant")
    )
    return (
        key_stats.join(catalog_status, list(MEASUREMENT_KEY_COLUMNS), "left")
        .filter("counted IS NOT TRUE")
        .join(known_sensors, "sensor_id", "left")
        .select(
            *MEASUREMENT_KEY_COLUMNS,
            reason.alias("reason"),
            "row_count",
            "first_date",
            "last_date"
        )
    )


def find_reporting_gaps(
    measurements: DataFrame, min_gap: timedelta = DAY, sender: str = "sensor_id"
) -> DataFrame:
    """Find gaps of at least ``min_gap`` per ``sender``, including those ongoing at the table's latest timestamp.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last timestamps are sorted.
    The buckets are materialized because the table's latest timestamp is also computed from them.
    """
    buckets = measurements.groupBy(sender, time_bucket_index("timestamp", min_gap)).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("start_ts")
    )
    buckets = materialize(buckets, "slices")
    next_ts = F.lead("first_ts").over(Window.partitionBy(sender).orderBy("first_ts"))
    max_ts = buckets.select(F.max("start_ts")).scalar()
    gap_micros = elapsed_micros("start_ts", "end_ts")
    return (
        buckets.withColumn("resumed", next_ts)
        .withColumn("end_ts", F.coalesce("resumed", max_ts))
        .filter(gap_micros >= to_micros(min_gap))
        .select(
            sender,
            "start_ts",
            "end_ts",
            (gap_micros / to_micros(HOUR)).alias("hours"),
            F.isnull("resumed").alias("ongoing"),
        )
    )
