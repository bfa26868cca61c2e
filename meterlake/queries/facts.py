"""Queries that load, audit and aggregate the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import estimates, facts
from meterlake.plans.lake_load import load_facts
from meterlake.queries.dataset import KPI_SETTINGS, REPORT_YEAR, Dataset


def facts_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both fact tables partitioned by day, then read them back and return the report year's control totals."""
    dataset = Dataset(spark, data_dir)

    def load_and_compute_totals(table: str) -> DataFrame:
        loaded_df = load_facts(dataset.source, table, dataset.output(table))
        return facts.compute_control_totals(
            loaded_df.filter(REPORT_YEAR.contains())
        ).select(F.lit(table).alias("source"), "*")

    return load_and_compute_totals("measurements").unionByName(
        load_and_compute_totals("sensor_events")
    )


def sensor_daily_measurement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements, distinct timestamps and unusable values per sensor and day."""
    return facts.count_by_sensor_and_day(Dataset(spark, data_dir).read("measurements"))


def fact_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored measurement dates with the local dates derived from their timestamps."""
    return facts.audit_stored_dates(Dataset(spark, data_dir).read("measurements"))


def uncounted_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements excluded from all tenant KPIs, by sensor and reason."""
    dataset = Dataset(spark, data_dir)
    return facts.uncounted_measurements(
        dataset.catalog, dataset.read("measurements"), KPI_SETTINGS.excluded
    )


def sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-sensor reporting gaps of at least one day."""
    return facts.find_reporting_gaps(Dataset(spark, data_dir).read("measurements"))


def tenant_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenant-wide reporting gaps of at least one day, during which gaps in individual homes need no alert."""
    return facts.find_reporting_gaps(
        Dataset(spark, data_dir).read("measurements"), sender="tenant_id"
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tenant's distinct sensor count by day, by month and overall."""
    return estimates.estimate_active_sensors(
        Dataset(spark, data_dir).read("measurements")
    )


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per tenant, which indicate when a daily count can be considered complete."""
    return estimates.summarize_arrival_delays(
        Dataset(spark, data_dir).read("measurements")
    )


def approx_heavy_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter sensors that account for at least 2% of their tenant's measurements."""
    return estimates.find_heavy_hitter_sensors(
        Dataset(spark, data_dir).read("measurements")
    )
