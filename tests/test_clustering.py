"""Tests that clustering preserves rows, limits shuffle volume and handles skew. All IDs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meterlake.operators.clustering import repartition_by_id
from tests.helpers import make_df, collect_sorted_rows, session_settings

KEYS_SCHEMA = "device_id STRING, sensor_id STRING, date DATE"
ID_COLUMNS = ("device_id", "sensor_id")
DAY = date(2023, 3, 1)


def make_keys_df(spark, num_rows: int, device: str, day: str):
    """Build an eight-partition DataFrame; ``device`` and ``day`` are SQL expressions over the row's ``id``."""
    columns = (
        f"string({device}) AS device_id",
        "'s' AS sensor_id",
        f"date_from_unix_date(int({day})) AS date",
    )
    return spark.range(0, num_rows, numPartitions=8).selectExpr(*columns)


@pytest.mark.parametrize("held", [1, 1000])
def test_preserves_nonstandard_ids_nulls_and_duplicates(spark, monkeypatch, held):
    monkeypatch.setattr("meterlake.operators.counts.HELD_COUNTS", held)
    monkeypatch.setattr("meterlake.operators.clustering.COPIES_AT_ONCE", 3)
    uuid = "003a2c3d-ff00-4000-8000-00000000abcd"
    ids = [
        uuid,
        uuid.upper(),
        uuid.replace("-", ""),
        f"{uuid}\n",
        f"{{{uuid}}}",
        "u" * 17,
        "1:a",
        ":",
        "é",
        "",
        None,
    ]
    rows = [
        (a, b, day)
        for n, a in enumerate(ids, 1)
        for b in ids
        for day in (DAY, None)
        for _ in range(n)
    ]
    keys_df = make_df(spark, rows, KEYS_SCHEMA)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result_df = repartition_by_id(keys_df, ID_COLUMNS, by="device_id")
        assert result_df.dtypes == keys_df.dtypes
        assert collect_sorted_rows(result_df) == collect_sorted_rows(keys_df)


def test_empty_input_yields_no_rows(spark):
    assert (
        collect_sorted_rows(
            repartition_by_id(
                make_df(spark, [], KEYS_SCHEMA), ID_COLUMNS, by="device_id"
            )
        )
        == []
    )


def test_duplicates_within_partition_are_shuffled_once(spark, work_of):
    """500 devices send 24 readings on each of eight days."""
    keys_df = make_keys_df(spark, 96_000, device="id % 500", day="id div 12000")
    assert (
        work_of(
            lambda: collect_sorted_rows(
                repartition_by_id(keys_df, ID_COLUMNS, by="device_id")
            )
        )["shuffled"]
        < 4_100
    )


def test_only_hot_key_is_split_across_partitions(spark, monkeypatch):
    """One device accounts for half of the rows, all of them distinct."""
    monkeypatch.setattr("meterlake.operators.clustering.FILE_ROWS", 4_000)
    keys_df = make_keys_df(
        spark, 32_000, device="if(id % 2 = 0, -1, id % 500)", day="id"
    )
    partitioned_df = repartition_by_id(keys_df, ID_COLUMNS, by="device_id").withColumn(
        "task", F.spark_partition_id()
    )
    split_keys_df = (
        partitioned_df.groupBy("device_id")
        .agg(F.count_distinct("task").alias("tasks"))
        .filter("tasks > 1")
    )
    assert collect_sorted_rows(split_keys_df, "device_id") == [("-1",)]
