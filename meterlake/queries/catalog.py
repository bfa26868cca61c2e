"""Reports on the device catalog."""

from pyspark.sql import DataFrame, SparkSession

from meterlake import schemas
from meterlake.operators import catalog
from meterlake.operators.counts import CATALOG_KEY_COLUMNS
from meterlake.plans.lake_load import refresh_last_reported, snapshot_catalog
from meterlake.queries.dataset import Dataset
from meterlake.sources.lake import LakeTable, PartitionSpec


def tenant_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tenant names with the total tenant count."""
    return catalog.list_tenants(Dataset(spark, data_dir, check=True).catalog)


def reporting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors that have reported at least once, with the three UUIDs used as fact table join keys."""
    return catalog.reporting_sensors(Dataset(spark, data_dir).catalog).select(
        "id", *CATALOG_KEY_COLUMNS
    )


def triggered_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sensors that have an evaluated trigger, with their device and tenant."""
    return catalog.triggered_sensors(Dataset(spark, data_dir).catalog).select(
        "id", "tenant_name", *CATALOG_KEY_COLUMNS
    )


def tenant_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tenant's devices, sensors, and sensors selected by the KPI and event jobs."""
    return catalog.count_devices_and_sensors(Dataset(spark, data_dir).catalog)


def catalog_uuid_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize catalog UUIDs and flag invalid, repaired and duplicate values."""
    return catalog.validate_uuids(Dataset(spark, data_dir).catalog)


def catalog_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan devices, sensors and triggers that resolve to no tenant, with the broken reference."""
    return catalog.find_orphan_records(Dataset(spark, data_dir).catalog)


def catalog_snapshot_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalog and write it as a denormalized sensor table."""
    dataset = Dataset(spark, data_dir, check=True)
    return snapshot_catalog(dataset.catalog, dataset.output("sensors"))


def sensor_last_reported_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh last-reported timestamps from the fact data so the KPIs no longer skip reporting sensors."""
    dataset = Dataset(spark, data_dir)
    partition_spec = PartitionSpec.by_hash("id", dataset.buckets("device_measurement"))
    sensor_table = LakeTable(
        spark,
        dataset.output("device_measurement"),
        schemas.SENSOR,
        ["id"],
        partition_spec,
    )
    sensor_table.upsert(dataset.catalog.sensors)
    return refresh_last_reported(sensor_table, dataset.source).select(
        "id", "date_last_value_reported", "outcome"
    )
