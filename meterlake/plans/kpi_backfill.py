"""Backfill the tenants' daily measurement counts as KPI values, and keep the KPI registry up to date."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake import schemas
from meterlake.operators import registry as kpi
from meterlake.operators.catalog import Catalog
from meterlake.operators.counts import (
    MEASUREMENT_COUNT_KEYS,
    FactCounter,
    build_measurement_counter,
)
from meterlake.periods import Period
from meterlake.sources.lake import LakeTable, PartitionSpec
from meterlake.sources.tables import KeyedTable, Source
from meterlake.sources.workspace import materialize


def registry_table(spark: SparkSession, location: str, buckets: int = 1) -> LakeTable:
    """Open the KPI registry lake table, creating it if absent."""
    return LakeTable(
        spark,
        location,
        schemas.KPI,
        kpi.KPI_KEY,
        PartitionSpec.by_hash("uuid", buckets),
    )


def values_table(spark: SparkSession, location: str, buckets: int = 1) -> LakeTable:
    """Open the KPI values lake table, creating it if absent. A backfill rewrites only the buckets of its own KPIs."""
    return LakeTable(
        spark,
        location,
        schemas.KPI_VALUE,
        kpi.VALUE_KEY,
        PartitionSpec.by_hash("kpi_id", buckets),
    )


def update_registry_last_values(registry: KeyedTable, values: DataFrame) -> DataFrame:
    """Upsert each KPI's latest value into the registry, and return all KPIs with an ``advanced`` flag."""
    result = materialize(kpi.update_last_values(registry.read(), values), "last-values")
    registry.upsert(result.filter("advanced"))
    return result


class BackfillResult(NamedTuple):
    """The values written by a run, and one ``report`` row per tenant."""

    values: DataFrame
    report: DataFrame


@dataclass(frozen=True)
class KpiBackfill:
    """Backfills a KPI registry and values table from a catalog and a fact source.

    Writes to the two targets are not atomic. The steps are therefore idempotent and run in dependency order
    (definitions, values, last values) to preserve referential integrity. To recover from a failure, rerun the job.
    """

    catalog: Catalog
    facts: Source
    registry: KeyedTable
    values: KeyedTable
    settings: kpi.KpiSettings

    def run(self, period: Period) -> BackfillResult:
        """Run all steps, and return the written values and a per-tenant report. An empty period writes nothing."""
        kpis = self.assign_kpis()
        daily_counts = self.count(kpis, period)
        values = kpi.to_kpi_values(daily_counts, self.catalog, self.settings)
        if period.days:
            self.register(kpis)
            self.store(daily_counts)
            self.registry.upsert(
                kpi.update_last_values(self.registry.read(), values).filter("advanced")
            )
        return BackfillResult(
            values,
            kpi.build_backfill_report(daily_counts, self._counter.sensors_per_tenant()),
        )

    def assign_kpis(self) -> DataFrame:
        """Look up or generate each tenant's KPI ID. The result is materialized so later writes do not change it."""
        tenants = kpi.get_kpi_tenants(self.catalog, self.settings)
        return materialize(
            kpi.assign_kpi_ids(tenants, self.registry.read()), "tenant-kpis"
        )

    def count(self, kpis: DataFrame, period: Period) -> DataFrame:
        """Count measurements per tenant and day in a single scan of the period's facts."""
        measurements = self.facts.read("measurements", MEASUREMENT_COUNT_KEYS, period)
        return materialize(
            self._counter.daily_totals(measurements, kpis, period), "daily-counts"
        )

    def register(self, kpis: DataFrame) -> None:
        """Add the new KPIs to the registry, under the owner tenant."""
        self.registry.upsert(
            kpi.build_new_definitions(kpis, self.catalog, self.settings)
        )

    def store(self, daily_counts: DataFrame) -> None:
        """Upsert daily counts into the values table."""
        self.values.upsert(kpi.to_kpi_values(daily_counts, self.catalog, self.settings))

    def recompute_registered(self, period: Period) -> None:
        """Recompute values of existing KPIs without modifying the registry. The owner tenant must be in the catalog."""
        kpis = kpi.join_registered_kpis(
            kpi.get_kpi_tenants(self.catalog, self.settings), self.registry.read()
        )
        values = kpi.to_kpi_values(
            self.count(kpis.filter("kpi_id IS NOT NULL"), period),
            self.catalog,
            self.settings,
        )
        self.values.upsert(values.filter("tenant_id IS NOT NULL"))

    @cached_property
    def _counter(self) -> FactCounter:
        return build_measurement_counter(self.catalog)
