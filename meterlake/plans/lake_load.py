"""Ingest the catalog and fact tables from their operational stores into the lake."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.catalog import (
    Catalog,
    denormalize_sensors,
    update_last_reported,
)
from meterlake.periods import Period
from meterlake.schemas import TABLES
from meterlake.sources.parquet import PartitionedAppendLog, save_table
from meterlake.sources.tables import KeyedTable, Source
from meterlake.sources.workspace import materialize


def snapshot_catalog(catalog: Catalog, location: str) -> DataFrame:
    """Write the catalog to a new directory as a denormalized sensor table, and return the saved table."""
    return save_table(denormalize_sensors(catalog), location)


def load_facts(
    source: Source, table_name: str, location: str, period: Period | None = None
) -> DataFrame:
    """Copy a fact table, or one period of it, unchanged to date-partitioned Parquet, and return the full target table.

    Existing partitions are skipped, so the load is idempotent.
    """
    facts = source.read(table_name, period=period)
    target = PartitionedAppendLog(
        facts.sparkSession, location, TABLES[table_name], "date"
    )
    target.append(
        facts.filter(
            ~F.col("date").isin([date.fromisoformat(day) for day in target.values()])
        )
    )
    return target.read()


def refresh_last_reported(sensors: KeyedTable, facts: Source) -> DataFrame:
    """Correct the sensors' last-reported timestamps from the facts, and return every sensor with its ``outcome``."""
    refreshed = materialize(
        update_last_reported(sensors.read(), facts.read("measurements")),
        "last-reported",
    )
    sensors.upsert(refreshed.filter("outcome <> 'unchanged'"))
    return refreshed
