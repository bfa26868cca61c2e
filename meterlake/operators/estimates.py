"""Fleet statistics from small, mergeable summaries, to avoid shuffling all of a tenant's or sensor's rows to one task."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import format_date_key, elapsed_micros

# 2**14 HyperLogLog registers give a standard error under 1%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1/RANK_ACCURACY.
RANK_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def summarize_quantiles(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the exact count (``n``), maximum (``worst``) and approximate quantiles of each key's non-null values."""
    summary = (
        df.select(*keys, value.alias("value"))
        .filter("value IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", list(QUANTILES.values()), RANK_ACCURACY).alias(
                "quantiles"
            ),
            F.max("value").alias("worst"),
        )
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return summary.select(*keys, "n", *quantiles, "worst")


def summarize_arrival_delays(measurements: DataFrame) -> DataFrame:
    """Summarize the delay in seconds between event time and arrival time for each tenant."""
    return summarize_quantiles(
        measurements, ["tenant_id"], elapsed_micros("timestamp", "received_at") / 1e6
    )


def estimate_active_sensors(measurements: DataFrame) -> DataFrame:
    """Return each tenant's row count and approximate distinct sensor count by day, by month and overall.

    The facts are scanned once: monthly and overall estimates are unions of the daily sketches.
    """
    daily_sketches = measurements.groupBy("tenant_id", "date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("sensor_id"), DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    day = format_date_key(F.col("date"))
    return (
        daily_sketches.withColumn(
            "period",
            F.explode(F.array(day, F.left(day, F.length(day) - 3), F.lit("all"))),
        )
        .groupBy("tenant_id", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sensors"),
        )
    )


def find_heavy_hitter_sensors(
    measurements: DataFrame, min_percent: float = 2
) -> DataFrame:
    """Return the sensors that account for at least ``min_percent`` of their tenant's rows, with exact counts.

    At most 100 / ``min_percent`` sensors per tenant can qualify, so each task emits only that many candidates.
    """
    per_sensor = measurements.groupBy("tenant_id", "sensor_id").agg(
        F.count("*").alias("sensor_rows")
    )
    per_tenant = per_sensor.groupBy("tenant_id").agg(
        F.sum("sensor_rows").alias("tenant_rows")
    )
    rank = F.row_number().over(
        Window.partitionBy("tenant_id").orderBy(F.desc("sensor_rows"), "sensor_id")
    )
    return (
        per_sensor.withColumn("place", rank)
        .filter(F.col("place") <= ceil(100 / min_percent))
        .join(per_tenant, "tenant_id")
        .filter(F.col("sensor_rows") * 100 >= F.col("tenant_rows") * min_percent)
        .select("tenant_id", "sensor_id", "sensor_rows", "tenant_rows")
    )
