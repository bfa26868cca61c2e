"""Aggregate daily event counts per tenant into a gold table, for sensors with an evaluated trigger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import format_date_key
from meterlake.operators.catalog import Catalog, get_tenant_names
from meterlake.operators.counts import EVENT_COUNT_KEYS, build_event_counter
from meterlake.periods import Period
from meterlake.sources.tables import Source

GOLD_SCHEMA = "tenant STRING, date STRING, total_events BIGINT"


def to_gold_rows(totals: DataFrame) -> DataFrame:
    """Convert daily totals to the gold table schema, which stores the date as a string."""
    return totals.select(
        "tenant",
        format_date_key(F.col("date")).alias("date"),
        F.col("total").alias("total_events"),
    )


def compute_daily_event_totals(
    catalog: Catalog, facts: Source, period: Period
) -> DataFrame:
    """Return the event ``total`` for every tenant and every ``date`` in the period."""
    events = facts.read("sensor_events", EVENT_COUNT_KEYS, period)
    return build_event_counter(catalog).daily_totals(
        events, get_tenant_names(catalog), period
    )


def append_event_totals(
    catalog: Catalog,
    facts: Source,
    period: Period,
    gold_path: str,
    format: str = "parquet",
) -> None:
    """Append one row per tenant and day to the table at ``gold_path``, creating it if absent.

    Not idempotent: the table is an append-only log of runs, so a rerun adds duplicates. An empty period writes nothing.
    """
    if period.days:
        to_gold_rows(compute_daily_event_totals(catalog, facts, period)).write.format(
            format
        ).mode("append").save(gold_path)
