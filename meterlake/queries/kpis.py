"""Daily measurement KPI queries per tenant for the report year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import registry as kpi
from meterlake.operators.anomalies import detect_volume_anomalies
from meterlake.operators.counts import build_measurement_counter
from meterlake.periods import Period
from meterlake.plans.kpi_backfill import (
    KpiBackfill,
    update_registry_last_values,
    registry_table,
    values_table,
)
from meterlake.plans.late_counts import PublishedCounts
from meterlake.queries.dataset import KPI_SETTINGS, REPORT_YEAR, Dataset
from meterlake.sources.parquet import save_table

FIRST_HALF_YEAR = Period(REPORT_YEAR.start, date(2023, 6, 30))


def _create_backfill_job(dataset: Dataset) -> KpiBackfill:
    registry = registry_table(
        dataset.spark, dataset.output("kpi"), dataset.buckets("kpi")
    )
    values = values_table(
        dataset.spark, dataset.output("kpi_values"), dataset.buckets("kpi_values")
    )
    return KpiBackfill(dataset.catalog, dataset.source, registry, values, KPI_SETTINGS)


def _run_backfill_on_copies(dataset: Dataset, copy_values: bool) -> KpiBackfill:
    job = _create_backfill_job(dataset)
    job.registry.upsert(dataset.read("kpi"))
    if copy_values:
        job.values.upsert(dataset.read("kpi_values"))
    return job


def kpi_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full backfill, save its report, and return the value written for each tenant and day."""
    dataset = Dataset(spark, data_dir)
    values_df, report_df = _run_backfill_on_copies(dataset, copy_values=True).run(
        REPORT_YEAR
    )
    save_table(report_df, dataset.output("report"))
    return values_df


def kpi_backfill_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after the backfill adds missing KPIs and updates last values, preserving newer ones."""
    job = _run_backfill_on_copies(Dataset(spark, data_dir), copy_values=False)
    job.run(REPORT_YEAR)
    return job.registry.read()


def kpi_backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-tenant backfill report (KPI, period, sensor and measurement counts) without saving it."""
    dataset = Dataset(spark, data_dir)
    kpis_df = kpi.assign_kpi_ids(
        kpi.get_kpi_tenants(dataset.catalog, KPI_SETTINGS), dataset.read("kpi")
    )
    counter = build_measurement_counter(dataset.catalog)
    daily_df = counter.daily_totals(dataset.read("measurements"), kpis_df, REPORT_YEAR)
    return kpi.build_backfill_report(daily_df, counter.sensors_per_tenant())


def kpi_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a backfill interrupted at midyear and return the stored values with each KPI's definition count."""
    dataset = Dataset(spark, data_dir)
    interrupted_job = _run_backfill_on_copies(dataset, copy_values=False)
    kpis_df = interrupted_job.assign_kpis()
    interrupted_job.register(kpis_df)
    interrupted_job.store(interrupted_job.count(kpis_df, FIRST_HALF_YEAR))

    restarted_job = _create_backfill_job(dataset)
    restarted_job.run(REPORT_YEAR)

    names_df = restarted_job.registry.read().selectExpr(
        "uuid AS kpi_id", "name AS kpi_name"
    )
    definition_counts_df = names_df.groupBy("kpi_name").agg(
        F.count("*").alias("definitions")
    )
    values_df = (
        restarted_job.values.read()
        .join(names_df, "kpi_id")
        .join(definition_counts_df, "kpi_name")
    )
    return values_df.select("kpi_name", "date", "value", "definitions")


def kpi_values_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and upsert the values of registered tenant KPIs, then return all stored values."""
    job = _run_backfill_on_copies(Dataset(spark, data_dir), copy_values=True)
    job.recompute_registered(REPORT_YEAR)
    return job.values.read()


def kpi_advance_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each KPI's last reported value to its latest stored value and return the result."""
    dataset = Dataset(spark, data_dir)
    registry = registry_table(spark, dataset.output("kpi"), dataset.buckets("kpi"))
    registry.upsert(dataset.read("kpi"))
    result_df = update_registry_last_values(registry, dataset.read("kpi_values"))
    return result_df.select(
        "uuid", "date_last_value_reported", "last_value_reported", "advanced"
    )


def kpi_late_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of published daily counts changed by late-arriving measurements."""
    dataset = Dataset(spark, data_dir)
    measurements_df = dataset.read("measurements")
    counts = PublishedCounts(
        dataset.catalog, KPI_SETTINGS, dataset.output("daily_counts")
    )
    counts.publish_on_time(measurements_df)
    return counts.refresh(measurements_df)


def kpi_definition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each tenant's KPI is registered once, under the owner tenant, with no near-duplicate names."""
    dataset = Dataset(spark, data_dir)
    return kpi.audit_definitions(dataset.catalog, dataset.read("kpi"), KPI_SETTINGS)


def kpi_stored_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored values with recomputed counts per tenant and day to show where a backfill is needed."""
    dataset = Dataset(spark, data_dir)
    kpis_df = kpi.join_registered_kpis(
        kpi.get_kpi_tenants(dataset.catalog, KPI_SETTINGS), dataset.read("kpi")
    )
    daily_df = build_measurement_counter(dataset.catalog).daily_totals(
        dataset.read("measurements"), kpis_df, REPORT_YEAR
    )
    return kpi.audit_stored_values(
        daily_df,
        kpi.filter_values_by_kpi(
            kpis_df, dataset.read("kpi_values").filter(REPORT_YEAR.contains())
        ),
    )


def kpi_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of days when a tenant's volume was far below or above its recent same-weekday baseline."""
    dataset = Dataset(spark, data_dir)
    tenants_df = kpi.get_kpi_tenants(dataset.catalog, KPI_SETTINGS)
    daily_df = build_measurement_counter(dataset.catalog).daily_totals(
        dataset.read("measurements"), tenants_df, REPORT_YEAR
    )
    return detect_volume_anomalies(daily_df)
