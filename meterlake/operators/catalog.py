"""Device catalog queries: sensor selection for each job, and data quality checks on the catalog tables."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.identifiers import canonical_uuid
from meterlake.functions.values import coalesce_zero
from meterlake.operators.skew import Lookup
from meterlake.sources.tables import Source


@dataclass(frozen=True)
class Catalog:
    """The catalog tables of a source, each loaded lazily on first access."""

    source: Source

    @cached_property
    def tenants(self) -> DataFrame:
        return self.source.read("tenant")

    @cached_property
    def devices(self) -> DataFrame:
        return self.source.read("device")

    @cached_property
    def sensors(self) -> DataFrame:
        return self.source.read("device_measurement")

    @cached_property
    def triggers(self) -> DataFrame:
        return self.source.read("sensor_trigger")


def list_tenants(catalog: Catalog) -> DataFrame:
    """Return each tenant's name along with the total tenant count."""
    return catalog.tenants.select(
        "name", catalog.tenants.select(F.count("*")).scalar().alias("tenant_count")
    )


def get_tenant_names(catalog: Catalog, excluded: Collection[str] = ()) -> DataFrame:
    """Return the ``tenant_key`` and name (``tenant``) of each tenant that is not on the deny list."""
    included_tenants = catalog.tenants.filter(~F.col("name").isin(list(excluded)))
    return included_tenants.selectExpr("id AS tenant_key", "name AS tenant")


def join_sensor_owners(
    catalog: Catalog, sensors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Enrich sensors with their tenant and the lowercase tenant, device and measurement UUIDs that key their facts."""
    devices = catalog.devices.selectExpr(
        "id AS device_id", "lower(uuid) AS device_uuid", "tenant_id AS tenant_key"
    )
    tenants = catalog.tenants.selectExpr(
        "id AS tenant_key", "lower(uuid) AS tenant_uuid", "name AS tenant_name"
    )
    enriched = sensors.join(devices.join(tenants, "tenant_key", how), "device_id", how)
    return enriched.withColumn("measurement_uuid", F.lower("uuid")).drop(
        "uuid", "device_id"
    )


def reporting_sensors(catalog: Catalog) -> DataFrame:
    """Return the sensors that have reported at least once. Their measurements count toward the tenant KPIs."""
    return join_sensor_owners(
        catalog, catalog.sensors.filter("date_last_value_reported IS NOT NULL")
    )


def get_monitored_sensor_ids(catalog: Catalog) -> DataFrame:
    """Return the distinct ``id`` values of sensors with at least one evaluated trigger."""
    evaluated_triggers = catalog.triggers.filter(
        "device_measurement_id IS NOT NULL AND last_evaluation IS NOT NULL"
    )
    return evaluated_triggers.selectExpr("device_measurement_id AS id").distinct()


def triggered_sensors(catalog: Catalog) -> DataFrame:
    """Return the sensors with an evaluated trigger. Their events count toward the event totals."""
    return join_sensor_owners(
        catalog,
        catalog.sensors.join(get_monitored_sensor_ids(catalog), "id", "left_semi"),
    )


def count_devices_and_sensors(catalog: Catalog) -> DataFrame:
    """Count the devices, sensors, reporting sensors and triggered sensors per tenant."""
    monitored = get_monitored_sensor_ids(catalog).withColumn("watched", F.lit(True))
    per_device = (
        catalog.sensors.join(monitored, "id", "left")
        .groupBy(F.col("device_id").alias("id"))
        .agg(
            F.count("*").alias("sensors"),
            F.count("date_last_value_reported").alias("reporting_sensors"),
            F.count("watched").alias("triggered_sensors"),
        )
    )
    sensor_count_cols = per_device.columns[1:]
    per_tenant = (
        catalog.devices.join(per_device, "id", "left")
        .groupBy(F.col("tenant_id").alias("tenant_key"))
        .agg(
            F.count("*").alias("devices"),
            *[F.sum(name).alias(name) for name in sensor_count_cols]
        )
    )
    counts = [
        coalesce_zero(name).alias(name) for name in ("devices", *sensor_count_cols)
    ]
    return (
        get_tenant_names(catalog)
        .join(per_tenant, "tenant_key", "left")
        .select("tenant", *counts)
    )


def denormalize_sensors(catalog: Catalog) -> DataFrame:
    """Flatten the catalog to one row per sensor. Orphaned sensors are kept, with nulls for their missing parents."""
    trigger_stats = catalog.triggers.groupBy(
        F.col("device_measurement_id").alias("id")
    ).agg(
        F.count("*").alias("triggers"),
        F.max("last_evaluation").alias("last_evaluation"),
    )
    return join_sensor_owners(
        catalog, catalog.sensors.join(trigger_stats, "id", "left"), "left"
    ).select(
        "id",
        "measurement_uuid",
        "device_uuid",
        "tenant_uuid",
        "tenant_name",
        "date_last_value_reported",
        coalesce_zero("triggers").alias("triggers"),
        "last_evaluation",
    )


def validate_uuids(catalog: Catalog) -> DataFrame:
    """Report each row's canonical UUID, whether it needed repair, and whether it is duplicated within its table."""
    tables = {
        "tenant": catalog.tenants,
        "device": catalog.devices,
        "device_measurement": catalog.sensors,
    }
    uuids = reduce(
        DataFrame.unionByName,
        [
            table.select(F.lit(name).alias("source"), "id", "uuid")
            for name, table in tables.items()
        ],
    ).withColumn("canonical", canonical_uuid("uuid"))
    duplicates = (
        uuids.groupBy("source", "canonical")
        .agg(F.count("canonical").alias("holders"))
        .filter("holders > 1")
    )
    status = (
        F.when(F.col("canonical").isNull(), "invalid")
        .when(F.col("canonical") == F.col("uuid"), "clean")
        .otherwise("repaired")
    )
    joined = Lookup.of(duplicates).join_to(uuids, ["source", "canonical"], "left")
    return joined.select(
        "source",
        "id",
        "canonical",
        status.alias("status"),
        F.isnotnull("holders").alias("shared"),
    )


def _check_foreign_key(
    children: DataFrame, table_name: str, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return the ``reason`` each child is orphaned, or null if it resolves to a tenant. Parents need a ``reason`` too."""
    child_keys = children.select(
        F.lit(table_name).alias("source"), "id", F.col(foreign_key).alias("parent_id")
    )
    parent_status = parents.selectExpr(
        "id AS parent_id", "reason IS NOT NULL AS broken_above"
    )
    reason = F.when(F.col("broken_above").isNull(), "missing_parent").when(
        F.col("broken_above"), "broken_above"
    )
    joined = child_keys.filter("parent_id IS NOT NULL").join(
        parent_status, "parent_id", "left"
    )
    null_key_rows = child_keys.filter("parent_id IS NULL").withColumn(
        "reason", F.lit("null_parent")
    )
    return null_key_rows.unionByName(
        joined.select(*child_keys.columns, reason.alias("reason"))
    )


def find_orphan_records(catalog: Catalog) -> DataFrame:
    """Find the devices, sensors and triggers that do not resolve to a tenant and so are excluded from all totals."""
    tenants = catalog.tenants.withColumn("reason", F.lit(None))
    devices = _check_foreign_key(catalog.devices, "device", "tenant_id", tenants)
    sensors = _check_foreign_key(
        catalog.sensors, "device_measurement", "device_id", devices
    )
    triggers = _check_foreign_key(
        catalog.triggers, "sensor_trigger", "device_measurement_id", sensors
    )
    return (
        devices.unionByName(sensors).unionByName(triggers).filter("reason IS NOT NULL")
    )


def update_last_reported(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Advance each sensor's last-reported timestamp to its latest reading, if newer, and record the ``outcome``."""
    latest_per_sensor = measurements.groupBy("sensor_id").agg(
        F.max("timestamp").alias("newest")
    )
    stored_ts = F.col("date_last_value_reported")
    latest_ts = F.col("newest")
    outcome = F.when(stored_ts.isNull() & latest_ts.isNotNull(), "first_report").when(
        latest_ts > stored_ts, "advanced"
    )
    return (
        Lookup.of(latest_per_sensor)
        .join_to(
            sensors.withColumn("sensor_id", F.lower("uuid")), ["sensor_id"], "left"
        )
        .withColumns(
            {
                "outcome": outcome.otherwise("unchanged"),
                "date_last_value_reported": F.greatest(stored_ts, latest_ts),
            }
        )
        .select(*sensors.columns, "outcome")
    )
