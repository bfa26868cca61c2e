"""The KPI registry and its values: one daily measurement count per tenant, all owned by one tenant."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import PLATFORM_ZONE, local_midnight_ms
from meterlake.functions.identifiers import deterministic_uuid
from meterlake.functions.values import coalesce_zero
from meterlake.operators.catalog import Catalog, get_tenant_names
from meterlake.operators.skew import Lookup, keep_max_per_key

KPI_KEY = ("uuid",)
VALUE_KEY = ("tenant_id", "kpi_id", "date", "timestamp")

# Name prefix and registry metadata for a tenant's measurement KPI.
NAME_PREFIX = "TM_"
TIME_PERIOD = "DAILY"
OPERATION = "COUNT"


@dataclass(frozen=True)
class KpiSettings:
    """KPI configuration. KPIs are stored under the ``owner`` tenant; ``excluded`` tenants get no KPI."""

    owner: str | None = None
    excluded: tuple[str, ...] = ()
    prefix: str = NAME_PREFIX
    zone: str = PLATFORM_ZONE


def get_kpi_tenants(catalog: Catalog, settings: KpiSettings) -> DataFrame:
    """Return ``tenant_key``, ``tenant`` and ``kpi_name`` for the tenants eligible for a KPI."""
    return get_tenant_names(catalog, settings.excluded).withColumn(
        "kpi_name", F.concat(F.lit(settings.prefix), "tenant")
    )


def join_registered_kpis(tenants: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each tenant's ``kpi_id``: the smallest UUID registered under its KPI name, or null."""
    matched_kpis = registry.selectExpr("name AS kpi_name", "uuid").join(
        tenants, "kpi_name", "left_semi"
    )
    return tenants.join(
        matched_kpis.groupBy("kpi_name").agg(F.min("uuid").alias("kpi_id")),
        "kpi_name",
        "left",
    )


def assign_kpi_ids(tenants: DataFrame, registry: DataFrame) -> DataFrame:
    """Look up KPI IDs with :func:`join_registered_kpis`, generating missing ones and marking them ``created``.

    A new UUID is derived from the KPI name and a digest of all UUIDs in use, so it is stable across retries and
    cannot collide with that of an older KPI that has since been renamed.
    """
    digest = registry.selectExpr(
        "bit_xor(bigint(conv(left(md5(uuid), 15), 16, 10)))"
    ).scalar()
    new_uuid = deterministic_uuid(F.concat_ws("/", "kpi_name", digest))
    return join_registered_kpis(tenants, registry).withColumns(
        {"created": F.isnull("kpi_id"), "kpi_id": F.coalesce("kpi_id", new_uuid)}
    )


def _get_owner_attribute(
    catalog: Catalog, settings: KpiSettings, attribute: Column | str
) -> Column:
    return (
        catalog.tenants.filter(F.col("name") == settings.owner)
        .select(attribute)
        .scalar()
    )


def build_new_definitions(
    kpis: DataFrame, catalog: Catalog, settings: KpiSettings
) -> DataFrame:
    """Build registry rows for the KPIs marked ``created``, with null last-value columns."""
    return kpis.filter("created").select(
        F.col("kpi_id").alias("uuid"),
        F.col("kpi_name").alias("name"),
        _get_owner_attribute(catalog, settings, "id").alias("tenant_id"),
        F.lit(TIME_PERIOD).alias("time_period"),
        F.lit(OPERATION).alias("operation"),
        F.lit(settings.zone).alias("timezone"),
        F.lit(None).cast("timestamp_ltz").alias("date_last_value_reported"),
        F.lit(None).cast("string").alias("last_value_reported"),
    )


def to_kpi_values(
    daily_totals: DataFrame, catalog: Catalog, settings: KpiSettings
) -> DataFrame:
    """Convert daily totals to string KPI values under the owner tenant, timestamped at local midnight."""
    return daily_totals.select(
        "kpi_name",
        _get_owner_attribute(catalog, settings, F.lower("uuid")).alias("tenant_id"),
        "kpi_id",
        "date",
        local_midnight_ms("date", settings.zone).alias("timestamp"),
        F.col("total").cast("string").alias("value"),
    )


def update_last_values(registry: DataFrame, values: DataFrame) -> DataFrame:
    """Return the registry updated with each KPI's latest value, unless the stored one is strictly newer.

    The added ``advanced`` column marks the updated rows.
    """
    latest = keep_max_per_key(
        values.select(*VALUE_KEY, "value"),
        ["kpi_id"],
        ["timestamp", "date", "tenant_id"],
    )
    incoming = latest.selectExpr(
        "kpi_id AS uuid",
        "timestamp_millis(timestamp) AS offered_at",
        "value AS offered",
    )
    stored_ts = F.col("date_last_value_reported")
    incoming_ts = F.col("offered_at")
    should_update = incoming_ts.isNotNull() & (
        stored_ts.isNull() | (stored_ts <= incoming_ts)
    )
    updates = {
        "advanced": should_update,
        "date_last_value_reported": F.when(should_update, incoming_ts).otherwise(
            stored_ts
        ),
        "last_value_reported": F.when(should_update, F.col("offered")).otherwise(
            F.col("last_value_reported")
        ),
    }
    return (
        registry.join(incoming, "uuid", "left")
        .withColumns(updates)
        .select(*registry.columns, "advanced")
    )


def build_backfill_report(
    daily_totals: DataFrame, sensors_per_tenant: DataFrame
) -> DataFrame:
    """Report each tenant's KPI, date range, sensor count and measurement total."""
    kpi_columns = ["tenant", "kpi_name", "kpi_id", "created"]
    summary = daily_totals.groupBy("tenant_key", *kpi_columns).agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").alias("days"),
        F.sum("total").alias("total_measures"),
    )
    return summary.join(sensors_per_tenant, "tenant_key", "left").select(
        *kpi_columns,
        "start_date",
        "end_date",
        "days",
        coalesce_zero("sensors").alias("total_sensors"),
        "total_measures"
    )


def audit_definitions(
    catalog: Catalog, registry: DataFrame, settings: KpiSettings
) -> DataFrame:
    """Count the ``definitions`` of each tenant's KPI name, those under another owner, and near matches.

    A backfill uses one definition and ignores near matches, whose names differ only in case or whitespace.
    """

    def normalize_name(column: str) -> Column:
        return F.lower(F.regexp_replace(column, r"\s", "")).alias("loose_name")

    owner_matches = F.coalesce(
        F.col("tenant_id") == _get_owner_attribute(catalog, settings, "id"),
        F.lit(False),
    )
    name_counts = (
        registry.withColumn("owned", owner_matches)
        .groupBy("name", "owned")
        .count()
        .select("*", normalize_name("name"))
    )
    exact_match = F.col("name") == F.col("kpi_name")
    conditions = {
        "definitions": exact_match,
        "other_owner": exact_match & ~F.col("owned"),
        "look_alikes": ~exact_match,
    }
    return (
        get_kpi_tenants(catalog, settings)
        .select("*", normalize_name("kpi_name"))
        .join(name_counts, "loose_name", "left")
        .groupBy("tenant", "kpi_name")
        .agg(
            *[
                coalesce_zero(F.sum(F.when(condition, F.col("count")))).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def filter_values_by_kpi(kpis: DataFrame, values: DataFrame) -> DataFrame:
    """Filter the stored values to the given KPIs during the scan."""
    return Lookup.of(kpis.select("kpi_id").distinct()).join_to(values, ["kpi_id"])


def audit_stored_values(daily_totals: DataFrame, values: DataFrame) -> DataFrame:
    """Reconcile expected daily totals with stored KPI values, reporting ok, wrong, missing or no_kpi."""
    # Only canonical non-negative integers are valid, so "07" and "7.0" are rejected.
    parsed_count = F.when(
        F.col("value").rlike(r"\A(0|[1-9][0-9]{0,17})\z"), F.col("value").cast("long")
    ).otherwise(-1)
    stored_stats = values.groupBy("kpi_id", "date").agg(
        F.count("*").alias("stored_rows"),
        F.min(parsed_count).alias("least"),
        F.max(parsed_count).alias("greatest"),
    )
    status = (
        F.when(F.col("kpi_id").isNull(), "no_kpi")
        .when(F.col("stored_rows").isNull(), "missing")
        .when(
            (F.col("least") == F.col("total")) & (F.col("greatest") == F.col("total")),
            "ok",
        )
        .otherwise("wrong")
    )
    return daily_totals.join(stored_stats, ["kpi_id", "date"], "left").select(
        "tenant",
        "date",
        F.col("total").alias("expected"),
        coalesce_zero("stored_rows").alias("stored_rows"),
        status.alias("status"),
    )
