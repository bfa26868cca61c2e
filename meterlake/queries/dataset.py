"""Input data access and shared settings for the built-in queries."""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.catalog import Catalog
from meterlake.operators.registry import KpiSettings
from meterlake.operators.series import SeriesSet, to_readings
from meterlake.periods import Period
from meterlake.sources.files import Folder
from meterlake.sources.lake import estimate_bucket_count
from meterlake.sources.tables import FileSource
from meterlake.sources.workspace import create_scratch_folder

KPI_SETTINGS = KpiSettings(
    owner="PLATFORM_OWNER", excluded=("DEMO_SANDBOX", "TRIAL_ACCOUNT")
)
REPORT_YEAR = Period(date(2023, 1, 1), date(2023, 12, 31))
EVENT_DAY = Period.parse("2023-02-01")

SMALL_TABLE_BYTES = 128 * 2**20


class Dataset:
    """Access to the input tables in ``data_dir`` and a scratch directory for one query's output."""

    def __init__(self, spark: SparkSession, data_dir: str, check: bool = False):
        self.spark = spark
        self.source = FileSource(spark, data_dir, check=check)
        self.catalog = Catalog(self.source)

    def read(self, table: str) -> DataFrame:
        return self.source.read(table)

    def read_spread(self, table: str) -> DataFrame:
        """Read a table for expensive per-row processing, repartitioning it if it is too small to use all cores."""
        parallelism = self.spark.sparkContext.defaultParallelism
        df = self.read(table)
        return (
            df.repartition(parallelism) if self._size(table) < SMALL_TABLE_BYTES else df
        )

    def messages(self) -> DataFrame:
        """Read the CDC messages, repartitioned as needed for parallel parsing."""
        return self.read_spread("change_messages")

    def series(self, span: timedelta | None = None) -> SeriesSet:
        """Return one time series per sensor. Set ``span`` if the job needs only that initial duration of each."""
        return SeriesSet(to_readings(self.read("measurements")), span=span)

    def buckets(self, table: str) -> int:
        """Estimate the hash bucket count for a lake table the size of ``table``; return 1 if it does not exist."""
        table_exists = Folder(self.spark, self.source.root).has(
            f"{table}.{self.source.format}"
        )
        return estimate_bucket_count(self._size(table) if table_exists else 0)

    def output(self, name: str) -> str:
        return f"{self._scratch}/{name}"

    def _size(self, table: str) -> int:
        return Folder(self.spark, self.source.location(table)).size_bytes()

    @cached_property
    def _scratch(self) -> str:
        return create_scratch_folder(self.spark, "query")
