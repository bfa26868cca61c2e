"""Write-once and append-only outputs, stored as plain Parquet directories that any reader can open."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.sources.files import Folder
from meterlake.sources.workspace import create_compressed_writer

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def save_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to ``location``, which must not exist yet, and return a DataFrame over the written files."""
    create_compressed_writer(df).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def build_empty_select_sql(schema: StructType) -> str:
    null_columns = (
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    )
    return f"SELECT {', '.join(null_columns)} LIMIT 0"


def get_partition_names(
    df: DataFrame, column: str, partition_expr: Column
) -> list[str]:
    """Return the distinct ``column=value`` partition names for ``df``. Values must be dates or small integers."""
    rows = df.select(partition_expr.cast("string")).distinct().collect()
    return [
        f"{column}={_NULL_PARTITION_VALUE if value is None else value}"
        for (value,) in rows
    ]


@dataclass(frozen=True)
class PartitionedAppendLog:
    """An append-only Parquet table partitioned by ``column``.

    Writes are at-least-once: a batch replayed after a restart is appended again, so readers must deduplicate.
    """

    spark: SparkSession
    location: str
    schema: StructType
    column: str

    def append(self, df: DataFrame, sort_columns: Sequence[str] = ()) -> None:
        """Append the rows, sorted by ``sort_columns`` within each file."""
        # Rebalancing writes each small partition as one file and splits large ones across tasks.
        rebalanced_df = df.select(self.schema.names).hint("rebalance", self.column)
        sorted_df = rebalanced_df.sortWithinPartitions(self.column, *sort_columns)
        create_compressed_writer(sorted_df).parquet(
            self.location, mode="append", partitionBy=self.column
        )

    def values(self) -> list[str]:
        """List the existing partition values."""
        return [
            name.partition("=")[2] for name in Folder(self.spark, self.location).names()
        ]

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``like`` is given, prune to the partitions of its rows."""
        partitions = set(Folder(self.spark, self.location).names())
        if like is not None:
            partitions &= set(
                get_partition_names(like, self.column, F.col(self.column))
            )
        if not partitions:
            return self.spark.sql(build_empty_select_sql(self.schema))
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(
            *(f"{self.location}/{name}" for name in sorted(partitions))
        ).select(self.schema.names)
