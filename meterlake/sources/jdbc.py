"""JDBC access to the catalog and the KPI registry. The JDBC driver must be on Spark's classpath."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from meterlake.schemas import TABLES
from meterlake.sources.tables import Source

STAGED_KEY_TYPE = "VARCHAR(255)"


@dataclass(frozen=True)
class JdbcSource(Source):
    """A source that reads database tables over JDBC, with predicate pushdown and column pruning.

    ``tables`` maps logical table names to physical names where they differ; ``queries`` defines a table as a query
    run by the database. Tables with an ``id`` are read over ``partitions`` connections, split into equal ID ranges.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    queries: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1

    def load(self, table: str) -> DataFrame:
        relation = (
            f"({self.queries[table]}) q"
            if table in self.queries
            else self.tables.get(table, table)
        )
        if self.partitions > 1 and "id" in TABLES[table].names:
            min_id, max_id = self._load(
                f"(SELECT MIN(id) AS low_id, MAX(id) AS high_id FROM {relation}) bounds"
            ).first()
            if min_id is not None:
                partition_options = {
                    "lowerBound": int(min_id),
                    "upperBound": int(max_id) + 1,
                    "numPartitions": self.partitions,
                }
                return self._load(relation, column="id", **partition_options)
        return self._load(relation)

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC connection, committing on success and rolling back if the block raises."""
        jvm = self.spark._jvm
        jdbc_properties = jvm.java.util.Properties()
        jdbc_properties.putAll(dict(self.properties))
        connection = jvm.java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _load(self, relation: str, **partition_options) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, relation, properties=dict(self.properties), **partition_options
        )


@dataclass(frozen=True)
class JdbcTable:
    """A database table that supports upserts on its non-null ``keys``.

    Spark's JDBC writer can only insert, so the executors write to a staging table, which is merged into the target
    by a set-based UPDATE and INSERT in one transaction. Columns outside the declared schema are left unchanged.
    """

    source: JdbcSource
    table: str
    keys: Sequence[str]

    def read(self) -> DataFrame:
        return self.source.read(self.table)

    def upsert(self, df: DataFrame) -> None:
        schema = TABLES[self.table]
        db_column_names = {
            name.lower(): name for name in self.source.load(self.table).columns
        }
        columns = [db_column_names[name] for name in schema.names]
        staging = f"staging_{uuid.uuid4().hex[:20]}"

        writer = df.select(schema.names).toDF(*columns).write
        string_keys = [
            db_column_names[key]
            for key in self.keys
            if schema[key].dataType == StringType()
        ]
        if string_keys:
            writer.option(
                "createTableColumnTypes",
                ", ".join(f"{key} {STAGED_KEY_TYPE}" for key in string_keys),
            )
        writer.jdbc(self.source.url, staging, properties=dict(self.source.properties))
        try:
            with self.source.transaction() as connection:
                quote = connection.getMetaData().getIdentifierQuoteString()
                quoted_names = {
                    name: f"{quote}{db_column_names[name]}{quote}"
                    for name in schema.names
                }
                for statement in self._merge_statements(staging, quoted_names):
                    connection.createStatement().executeUpdate(statement)
        finally:
            with self.source.transaction() as connection:
                connection.createStatement().executeUpdate(f"DROP TABLE {staging}")

    def _merge_statements(
        self, staging: str, quoted_names: Mapping[str, str]
    ) -> list[str]:
        target = self.source.tables.get(self.table, self.table)
        keys = [quoted_names[key] for key in self.keys]
        join_condition = " AND ".join(
            f"{staging}.{key} = {target}.{key}" for key in keys
        )
        from_clause = f"FROM {staging} WHERE {join_condition}"
        assignments = ", ".join(
            f"{name} = (SELECT {name} {from_clause})"
            for name in quoted_names.values()
            if name not in keys
        )
        columns = ", ".join(quoted_names.values())
        return [
            f"CREATE INDEX {staging}_key ON {staging} ({', '.join(keys)})",
            f"UPDATE {target} SET {assignments} WHERE EXISTS (SELECT 1 {from_clause})",
            f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging}"
            f" WHERE NOT EXISTS (SELECT 1 FROM {target} WHERE {join_condition})",
        ]
