"""Correct published daily counts for late-arriving measurements, received after their day ended."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import local_midnight
from meterlake.functions.values import coalesce_zero
from meterlake.operators.catalog import Catalog, get_tenant_names
from meterlake.operators.counts import build_measurement_counter
from meterlake.operators.registry import KpiSettings
from meterlake.operators.skew import Lookup
from meterlake.sources.lake import LakeTable
from meterlake.sources.workspace import materialize

COUNTS_SCHEMA = "tenant STRING NOT NULL, date DATE NOT NULL, total BIGINT NOT NULL"
KEY_COLUMNS = ["tenant", "date"]


class PublishedCounts:
    """A lake table of measurement counts per tenant and day."""

    def __init__(self, catalog: Catalog, settings: KpiSettings, location: str):
        self._tenants = get_tenant_names(catalog, settings.excluded)
        self._counter = build_measurement_counter(catalog)
        self._zone = settings.zone
        self.table = LakeTable(
            self._tenants.sparkSession, location, COUNTS_SCHEMA, KEY_COLUMNS
        )

    def publish_on_time(self, measurements: DataFrame) -> None:
        """Upsert each day's count as of the end of that day. Rows with a null arrival time are treated as on time."""
        self.table.upsert(self._count(measurements.filter(~self._is_late())))

    def refresh(
        self, measurements: DataFrame, since: datetime | None = None
    ) -> DataFrame:
        """Recount the days that have late-arriving rows, then upsert and return the counts that changed.

        Counts are recomputed rather than incremented, so the refresh is idempotent. Pass the last refresh time
        as ``since`` to skip files of earlier arrivals when scanning for late rows.
        """
        arrivals = (
            measurements
            if since is None
            else measurements.filter(F.col("received_at") >= since)
        )
        affected_dates = Lookup.of(
            arrivals.filter(self._is_late()).select("date").distinct()
        )
        published = self.table.read().withColumnRenamed("total", "published")
        joined = self._count(measurements.join(affected_dates.hinted, "date")).join(
            published, KEY_COLUMNS, "left"
        )
        counts = joined.select(
            *KEY_COLUMNS,
            coalesce_zero("published").alias("old_count"),
            F.col("total").alias("new_count")
        )
        corrections = materialize(
            counts.filter("old_count <> new_count"), "corrections"
        )
        self.table.upsert(corrections.withColumnRenamed("new_count", "total"))
        return corrections

    def _is_late(self) -> Column:
        received_at = F.col("received_at")
        return received_at.isNotNull() & (
            received_at >= local_midnight(F.date_add("date", 1), self._zone)
        )

    def _count(self, measurements: DataFrame) -> DataFrame:
        return self._counter.totals(measurements).join(self._tenants, "tenant_key")
