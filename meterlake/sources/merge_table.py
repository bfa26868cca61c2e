"""Catalog tables that support ``MERGE INTO``, such as Delta Lake or Iceberg. The format's library must be loaded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class MergeTable:
    """A catalog table, identified by ``name``, that supports upserts on its ``keys``."""

    spark: SparkSession
    name: str
    schema: StructType
    keys: Sequence[str]

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        location: str,
        format: str,
    ) -> MergeTable:
        """Open the external table, creating it if it does not exist. Existing data at ``location`` is preserved."""
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, location, format, schema)
        return cls(spark, name, schema, keys)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(self.schema.names)

    def upsert(self, df: DataFrame, deletes: str = "false") -> None:
        """Upsert ``df``, which must have unique keys.

        Source rows (aliased ``offered``) that satisfy the SQL predicate ``deletes`` delete the matching target row.
        """
        df.sparkSession.sql(
            self.merge_statement(deletes), offered=df.select(self.schema.names)
        )

    def merge_statement(self, deletes: str) -> str:
        join_condition = " AND ".join(
            f"stored.`{key}` IS NOT DISTINCT FROM offered.`{key}`" for key in self.keys
        )
        return f"""
            MERGE INTO {self.name} AS stored USING {{offered}} AS offered ON {join_condition}
            WHEN MATCHED AND ({deletes}) THEN DELETE
            WHEN MATCHED THEN UPDATE SET *
            WHEN NOT MATCHED AND NOT ({deletes}) THEN INSERT *"""
