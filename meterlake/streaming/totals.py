"""Daily measurement counts and event totals per tenant, updated incrementally from streams of facts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.functions.clock import local_midnight_ms
from meterlake.operators.catalog import Catalog, get_tenant_names
from meterlake.operators.counts import (
    EVENT_COUNT_KEYS,
    MEASUREMENT_COUNT_KEYS,
    build_event_counter,
    build_measurement_counter,
)
from meterlake.operators.registry import KpiSettings, get_kpi_tenants
from meterlake.plans.event_totals import GOLD_SCHEMA, to_gold_rows
from meterlake.sources.lake import LakeTable
from meterlake.streaming.job import LiveTable, StreamJob

KPI_COUNTS_SCHEMA = "kpi_name STRING, date DATE, timestamp BIGINT, value BIGINT"


def _running_totals(
    facts: DataFrame,
    count_fn: Callable[[DataFrame], DataFrame],
    schema: str,
    location: str,
) -> LiveTable:
    """Add each batch's counts to the stored totals. The last column of ``schema`` is the count."""
    table_schema = StructType.fromDDL(schema)
    *key_columns, count_column = table_schema.names
    table = LakeTable(facts.sparkSession, location, table_schema, key_columns)

    def sum_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy(key_columns)
            .agg(F.sum(count_column).alias(count_column))
        )

    job = StreamJob(
        facts,
        lambda batch_df, batch: table.merge(count_fn(batch_df), sum_counts, batch),
        f"{location}/checkpoint",
    )
    return LiveTable(job, table)


def live_kpi_counts(
    measurements: DataFrame, catalog: Catalog, settings: KpiSettings, location: str
) -> LiveTable:
    """Maintain measurement counts per tenant KPI and stored date, using a catalog snapshot taken at call time."""
    counter = build_measurement_counter(catalog)
    tenants = get_kpi_tenants(catalog, settings)

    def count_measurements(batch_df: DataFrame) -> DataFrame:
        totals = counter.totals(batch_df).join(tenants, "tenant_key")
        midnight_ms = local_midnight_ms("date", settings.zone)
        return totals.select(
            "kpi_name",
            "date",
            midnight_ms.alias("timestamp"),
            F.col("total").alias("value"),
        )

    return _running_totals(
        measurements.select(*MEASUREMENT_COUNT_KEYS),
        count_measurements,
        KPI_COUNTS_SCHEMA,
        location,
    )


def live_event_totals(events: DataFrame, catalog: Catalog, location: str) -> LiveTable:
    """Maintain event totals per tenant and stored date, using a catalog snapshot taken at call time."""
    counter = build_event_counter(catalog)
    tenants = get_tenant_names(catalog)

    def count_events(batch_df: DataFrame) -> DataFrame:
        return to_gold_rows(counter.totals(batch_df).join(tenants, "tenant_key"))

    return _running_totals(
        events.select(*EVENT_COUNT_KEYS), count_events, GOLD_SCHEMA, location
    )
