"""Daily report that combines the KPI job's measurement counts and the event job's event counts per tenant."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import format_date_key
from meterlake.operators.catalog import Catalog, get_tenant_names
from meterlake.operators.counts import MEASUREMENT_COUNT_KEYS, build_measurement_counter
from meterlake.periods import Period
from meterlake.plans.event_totals import compute_daily_event_totals
from meterlake.sources.parquet import save_table
from meterlake.sources.tables import Source


def write_daily_report(
    catalog: Catalog,
    facts: Source,
    period: Period,
    location: str,
    excluded_tenants: Collection[str] = (),
) -> DataFrame:
    """Write and return both totals per tenant and day. ``total_measures`` is null for ``excluded_tenants``.

    The fact tables need only their three ID columns and ``date``, which may be a string.
    """
    measurements = facts.read("measurements", MEASUREMENT_COUNT_KEYS, period)
    measurement_totals = build_measurement_counter(catalog).daily_totals(
        measurements, get_tenant_names(catalog, excluded_tenants), period
    )
    measurement_totals = measurement_totals.select(
        "tenant_key", "date", F.col("total").alias("total_measures")
    )
    report = compute_daily_event_totals(catalog, facts, period).join(
        measurement_totals, ["tenant_key", "date"], "left"
    )
    date_key = format_date_key(F.col("date")).alias("date")
    total_events = F.col("total").alias("total_events")
    return save_table(
        report.select("tenant", date_key, "total_measures", total_events), location
    )
