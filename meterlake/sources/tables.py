"""Data sources for the platform's tables. Jobs read a table by name and get its declared columns."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from meterlake.periods import Period
from meterlake.schemas import TABLES
from meterlake.sources.lake import open_table

# Maps each declared type to the other stored types that cast to it losslessly. Dates may be yyyy-MM-dd strings.
_NARROWER_TYPES = {
    "string": {"char", "varchar"},
    "double": {"float"},
    "date": {"string", "char", "varchar"},
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has an incompatible type."""


def _is_compatible_type(stored: DataType, declared: DataType) -> bool:
    if isinstance(declared, IntegralType):
        return isinstance(stored, IntegralType) or (
            isinstance(stored, DecimalType) and stored.scale == 0
        )
    return stored == declared or stored.typeName() in _NARROWER_TYPES.get(
        declared.typeName(), ()
    )


def _get_declared_schema(table: str, columns: Sequence[str]) -> StructType:
    return StructType([TABLES[table][name] for name in columns or TABLES[table].names])


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Validate ``df`` against ``schema``, then select and cast the declared columns. Names are case-insensitive."""
    stored_fields = {column.name.lower(): column for column in df.schema}
    errors = []
    for column in schema:
        actual = stored_fields.get(column.name.lower())
        if actual is None:
            errors.append(f"{column.name} is missing")
        elif not _is_compatible_type(actual.dataType, column.dataType):
            errors.append(
                f"{column.name} is {actual.dataType.simpleString()}, not {column.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch(f"Table {table}: {'; '.join(errors)}")
    return df.select(
        [
            F.col(stored_fields[column.name.lower()].name)
            .cast(column.dataType)
            .alias(column.name)
            for column in schema
        ]
    )


class KeyedTable(Protocol):
    """A target that jobs read and upsert by key: a lake table, a database table or a connector table."""

    def read(self) -> DataFrame: ...

    def upsert(self, df: DataFrame) -> None: ...


class Source(ABC):
    """Base class for data sources that provide some of the tables in :data:`meterlake.schemas.TABLES`."""

    @abstractmethod
    def load(self, table: str) -> DataFrame:
        """Load the table with its stored schema."""

    def read(
        self, table: str, columns: Sequence[str] = (), period: Period | None = None
    ) -> DataFrame:
        """Read the table with its declared schema, raising SchemaMismatch if the stored schema is incompatible.

        If ``columns`` is given, only those columns are required. ``period`` filters ``date`` before it is cast, so
        predicate pushdown also works when dates are stored as strings.
        """
        raw_df = self.load(table)
        schema = _get_declared_schema(table, columns)
        conformed_df = conform_to_schema(raw_df, schema, table)
        if period is None:
            return conformed_df
        is_string_date = raw_df.select("date").dtypes[0][1] != "date"
        return conform_to_schema(
            raw_df.filter(period.contains(as_text=is_string_date)), schema, table
        )


@dataclass(frozen=True)
class FileSource(Source):
    """Tables stored as ``<root>/<table>.<format>``, each a file or a folder.

    With ``check=False`` the declared schema is applied without first reading the stored one.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    check: bool = True

    def location(self, table: str) -> str:
        return f"{self.root}/{table}.{self.format}"

    def load(self, table: str) -> DataFrame:
        return self.spark.read.format(self.format).load(self.location(table))

    def read(
        self, table: str, columns: Sequence[str] = (), period: Period | None = None
    ) -> DataFrame:
        if self.check:
            return super().read(table, columns, period)
        schema = _get_declared_schema(table, columns)
        df = (
            self.spark.read.format(self.format)
            .schema(schema)
            .load(self.location(table))
            .select(schema.names)
        )
        return df if period is None else df.filter(period.contains())


@dataclass(frozen=True)
class LakeSource(Source):
    """Lake tables at ``<root>/<table>``, such as the day-partitioned fact tables from the load and ingest jobs."""

    spark: SparkSession
    root: str

    def load(self, table: str) -> DataFrame:
        return open_table(self.spark, f"{self.root}/{table}")


@dataclass(frozen=True)
class ConnectorSource(Source):
    """Tables read through any Spark connector, such as fact tables in Cassandra.

    ``tables`` holds the options that identify each table. ``options`` holds the shared options, such as the hosts
    and the read consistency level.
    """

    spark: SparkSession
    format: str
    tables: Mapping[str, Mapping[str, str]]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options_for(self, table: str) -> dict[str, str]:
        return {**self.options, **self.tables[table]}

    def load(self, table: str) -> DataFrame:
        return (
            self.spark.read.format(self.format)
            .options(**self.options_for(table))
            .load()
        )


@dataclass(frozen=True)
class ConnectorTable:
    """A table in a data store that treats inserts as upserts by primary key, such as Cassandra."""

    source: ConnectorSource
    table: str

    def read(self) -> DataFrame:
        return self.source.read(self.table)

    def upsert(self, df: DataFrame) -> None:
        writer = df.select(TABLES[self.table].names).write.format(self.source.format)
        writer.options(**self.source.options_for(self.table)).mode("append").save()
