"""Helpers for building test inputs and collecting results."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.schemas import TABLES
from meterlake.sources.tables import Source

MONDAY = datetime(2023, 3, 6, tzinfo=UTC)


def hour(offset_hours: float) -> datetime:
    """Return MONDAY (midnight UTC) plus the given hours. Madrid and Santiago have DST transitions within 28 days."""
    return MONDAY + timedelta(hours=offset_hours)


def hours_of(instant: datetime) -> float:
    return (instant - MONDAY) / timedelta(hours=1)


def make_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows],
        to_arrow_schema(schema.toNullable()),
    )


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema.toNullable())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class MemorySource(Source):
    def __init__(self, spark: SparkSession, **tables: Sequence[tuple]):
        self._spark, self._tables = spark, tables

    def load(self, table: str) -> DataFrame:
        return make_df(self._spark, self._tables.get(table, []), TABLES[table])


class FileStreamFeeder:
    """File stream source for tests. Each deliver() call writes one file, which is read as one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, table: str):
        self._folder = folder
        self._schema = TABLES[table]
        self._delivered = 0
        folder.mkdir()
        self.stream = (
            spark.readStream.schema(self._schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(folder))
        )

    def deliver(self, rows: Sequence[tuple]) -> None:
        self._delivered += 1
        pq.write_table(
            make_arrow_table(rows, self._schema),
            self._folder / f"{self._delivered}.parquet",
        )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_measurement(
    sensor: str,
    measured_at: datetime,
    value: float | None,
    received_at: datetime | None = None,
) -> tuple:
    return "t", "d", sensor, measured_at.date(), measured_at, value, received_at


def task(task_id: int, name: str = "task") -> dict:
    return {
        "id": task_id,
        "uuid": f"u-{task_id}",
        "task_name": name,
        "timestamp": "2024-01-01T00:00:00Z",
    }


def envelope(op, ts_ms, row_image) -> bytes:
    row_images = (
        {"before": row_image, "after": None}
        if op == "d"
        else {"before": None, "after": row_image}
    )
    return json.dumps({"payload": {**row_images, "op": op, "ts_ms": ts_ms}}).encode()


def message(
    offset: int, value: bytes | None, partition: int = 0, key: bytes | None = None
) -> tuple:
    return offset, partition, hour(offset % 9000), key, value
