"""Fact counts per tenant and day for the sensors that a job selects from the catalog.

A fact is attributed to a sensor only if its tenant and device match the sensor's current ones. Facts are grouped
by their stored ``date``, regardless of their timestamp.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.functions.identifiers import pack_ids
from meterlake.functions.values import coalesce_zero
from meterlake.operators.catalog import (
    Catalog,
    reporting_sensors,
    get_tenant_names,
    triggered_sensors,
)
from meterlake.operators.skew import Lookup
from meterlake.periods import Period
from meterlake.sources.workspace import materialize

CATALOG_KEY_COLUMNS = ("tenant_uuid", "device_uuid", "measurement_uuid")
MEASUREMENT_KEY_COLUMNS = ("tenant_id", "device_id", "sensor_id")
EVENT_KEY_COLUMNS = ("tenant_id", "entity_id", "sensor_id")
# The only fact columns needed for counting.
MEASUREMENT_COUNT_KEYS = (*MEASUREMENT_KEY_COLUMNS, "date")
EVENT_COUNT_KEYS = (*EVENT_KEY_COLUMNS, "date")
# A task flushes its partial counts once it has buffered this many, which bounds its memory use.
HELD_COUNTS = 500_000


def rename_to_fact_keys(sensors: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Rename the three catalog UUID columns to a fact table's key columns."""
    return sensors.withColumnsRenamed(dict(zip(CATALOG_KEY_COLUMNS, key_columns)))


def count_within_partitions(
    df: DataFrame, finalize: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Compute the ``count`` of each distinct row per partition and apply ``finalize``, without a shuffle.

    A partition with more than ``HELD_COUNTS`` distinct rows emits several tables of partial counts to be summed.
    """
    columns = df.columns

    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(partial_counts)
            .group_by(columns, use_threads=False)
            .aggregate([("count_all", "sum")])
        )
        return finalize(
            sums.select([*columns, "count_all_sum"]).rename_columns([*columns, "count"])
        ).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= HELD_COUNTS:
                yield from merge_counts(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from merge_counts(buffer)

    return df.mapInArrow(count_partition, schema)


def _preaggregate_facts(facts: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Pre-aggregate each partition by key into parallel ``date`` and ``count`` arrays, without a shuffle.

    A key may have several rows of partial counts. A ``groupBy`` would shuffle the IDs, which are much larger than
    the counts, only to merge those rows.
    """
    id_columns = list(key_columns)

    def collect_by_key(daily_counts: pa.Table) -> pa.Table:
        grouped = daily_counts.group_by(id_columns, use_threads=False).aggregate(
            [("date", "list"), ("count", "list")]
        )
        return grouped.select([*id_columns, "date_list", "count_list"]).rename_columns(
            [*id_columns, "date", "count"]
        )

    schema = ", ".join(
        [
            *(f"{name} string" for name in id_columns),
            "date array<date>",
            "count array<bigint>",
        ]
    )
    return count_within_partitions(
        facts.select(*id_columns, F.col("date").cast("date")), collect_by_key, schema
    )


class FactCounter:
    """Builds a job's sensor lookup once and reuses it to count any number of fact batches."""

    def __init__(self, sensors: DataFrame, key_columns: Sequence[str]):
        self._address = key_columns
        # Catalog rows may share a key. Facts count once per matching row, so the row count becomes a weight.
        by_key = sensors.groupBy(
            "tenant_key", pack_ids(*CATALOG_KEY_COLUMNS).alias("address")
        )
        self._sensors = Lookup.of(by_key.agg(F.count("*").alias("sensors")))

    def sensors_per_tenant(self) -> DataFrame:
        return self._sensors.table.groupBy("tenant_key").agg(
            F.sum("sensors").alias("sensors")
        )

    def totals(self, facts: DataFrame) -> DataFrame:
        """Return ``tenant_key``, ``date`` and ``total`` for the days that have facts."""
        # The empty key matches no sensor. With a nullable key, the join's null check would evaluate pack_ids again.
        join_key = F.coalesce(pack_ids(*self._address), F.lit(b"")).alias("address")
        # After pre-aggregation, even the highest-volume sensor cannot skew a shuffle join.
        partial_counts = _preaggregate_facts(facts, self._address).select(
            join_key, "date", "count"
        )
        matched = partial_counts.join(self._sensors.hinted, "address")
        daily_counts = matched.select(
            "tenant_key", "sensors", F.inline(F.arrays_zip("date", "count"))
        )
        return daily_counts.groupBy("tenant_key", "date").agg(
            F.sum(F.col("count") * F.col("sensors")).alias("total")
        )

    def daily_totals(
        self, facts: DataFrame, tenants: DataFrame, period: Period
    ) -> DataFrame:
        """Return each row of ``tenants`` for every ``date`` in the period, with its ``total`` (0 if no facts match)."""
        totals = self.totals(facts.filter(period.contains()))
        date_spine = tenants.withColumn("date", period.each_day())
        return date_spine.join(totals, ["tenant_key", "date"], "left").withColumn(
            "total", coalesce_zero("total")
        )


def build_measurement_counter(catalog: Catalog) -> FactCounter:
    """Build a measurement counter for the sensors that have reported at least once."""
    return FactCounter(reporting_sensors(catalog), MEASUREMENT_KEY_COLUMNS)


def build_event_counter(catalog: Catalog) -> FactCounter:
    """Build an event counter for the sensors that have an evaluated trigger."""
    return FactCounter(triggered_sensors(catalog), EVENT_KEY_COLUMNS)


def count_events_per_sensor(
    catalog: Catalog, events: DataFrame, period: Period
) -> DataFrame:
    """Return each monitored sensor's event count for the period, including zeros, with its tenant's total."""
    counts = (
        events.filter(period.contains())
        .groupBy(*EVENT_KEY_COLUMNS)
        .agg(F.count("*").alias("event_count"))
    )
    matched = Lookup.of(counts).join_to(
        rename_to_fact_keys(triggered_sensors(catalog), EVENT_KEY_COLUMNS),
        EVENT_KEY_COLUMNS,
        "left",
    )
    per_sensor = materialize(
        matched.select(
            "id",
            F.col("tenant_name").alias("tenant"),
            coalesce_zero("event_count").alias("event_count"),
        ),
        "sensor-events",
    )
    per_tenant = per_sensor.groupBy("tenant").agg(
        F.sum("event_count").alias("tenant_total")
    )
    return (
        Lookup.of(per_tenant)
        .join_to(per_sensor, ["tenant"])
        .select(*per_sensor.columns, "tenant_total")
    )


def compute_monthly_activity(
    catalog: Catalog, measurements: DataFrame, events: DataFrame, period: Period
) -> DataFrame:
    """Aggregate measurement and event counts for every tenant and month in the period."""
    daily_measurements = build_measurement_counter(catalog).daily_totals(
        measurements, get_tenant_names(catalog), period
    )
    daily_events = (
        build_event_counter(catalog)
        .totals(events.filter(period.contains()))
        .withColumnRenamed("total", "events")
    )
    return (
        daily_measurements.join(daily_events, ["tenant_key", "date"], "left")
        .groupBy("tenant", F.trunc("date", "month").alias("month"))
        .agg(
            F.sum("total").alias("total_measures"),
            F.max("total").alias("peak_day_measures"),
            F.count_if(F.col("total") > 0).alias("active_days"),
            coalesce_zero(F.sum("events")).alias("total_events"),
        )
    )
