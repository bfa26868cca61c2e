"""Tests for counting facts against the catalog: exact join key matching and shuffle volume. All IDs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meterlake.functions.identifiers import deterministic_uuid
from meterlake.operators.counts import (
    CATALOG_KEY_COLUMNS,
    MEASUREMENT_KEY_COLUMNS,
    FactCounter,
)
from tests.helpers import make_df, collect_sorted_rows, session_settings

SENSORS_SCHEMA = (
    "tenant_key BIGINT, tenant_uuid STRING, device_uuid STRING, measurement_uuid STRING"
)
FACTS_SCHEMA = "tenant_id STRING, device_id STRING, sensor_id STRING, date DATE"
DAY = date(2023, 3, 1)


def count_weekly_reporters(spark) -> None:
    """Compute and verify totals for one tenant whose 2,000 sensors report weekly for 50 weeks."""

    def build_key_columns(names):
        return [
            deterministic_uuid(F.concat(F.lit(k), F.col("id") % 2000)).alias(name)
            for k, name in zip("tds", names)
        ]

    sensors_df = spark.range(2000).select(
        F.lit(1).alias("tenant_key"), *build_key_columns(CATALOG_KEY_COLUMNS)
    )
    date_column = F.expr("date_from_unix_date(int(id div 2000 * 7)) AS date")
    facts_df = spark.range(0, 100_000, numPartitions=2).select(
        *build_key_columns(MEASUREMENT_KEY_COLUMNS), date_column
    )
    assert (
        collect_sorted_rows(
            FactCounter(sensors_df, MEASUREMENT_KEY_COLUMNS).totals(facts_df), "total"
        )
        == [(2000,)] * 50
    )


def test_broadcast_join_avoids_shuffling_sensor_counts(spark, work_of):
    """Only the catalog's 2,000 rows and the tenant's daily totals are shuffled."""
    assert work_of(lambda: count_weekly_reporters(spark))["shuffled"] < 2_500


def test_non_broadcast_join_shuffles_each_sensor_once_per_task(
    spark, work_of, as_if_huge
):
    """The catalog's 2,000 rows are shuffled twice, plus 2,000 rows from each of the two tasks."""
    assert work_of(lambda: count_weekly_reporters(spark))["shuffled"] < 8_500


def test_similar_ids_are_counted_separately(spark):
    uuid = "0a1b2c3d-0000-4000-8000-00000000abcd"
    id_variants = [
        uuid,
        uuid.upper(),
        uuid.replace("-", ""),
        uuid.replace("d-", "-d"),
        f"{uuid}\n",
        f"{{{uuid}}}",
        "é",
    ]
    join_keys = [(uuid, uuid, variant) for variant in id_variants] + [
        ("a", "b", ""),
        ("a", "", "b"),
        ("", "1:a", "b"),
    ]
    join_keys += [("a", None, "b")]
    sensors_df = make_df(
        spark,
        [(n, *join_key) for n, join_key in enumerate(join_keys, 1)],
        SENSORS_SCHEMA,
    )
    facts_df = make_df(
        spark,
        [(*join_key, DAY) for n, join_key in enumerate(join_keys, 1) for _ in range(n)],
        FACTS_SCHEMA,
    )
    totals_df = FactCounter(sensors_df, MEASUREMENT_KEY_COLUMNS).totals(facts_df)
    assert collect_sorted_rows(totals_df) == [
        (n, DAY, n) for n in range(1, len(join_keys))
    ]


@pytest.mark.parametrize("held", [1, 7, 1000])
def test_totals_are_independent_of_count_buffer_size(spark, monkeypatch, held):
    monkeypatch.setattr("meterlake.operators.counts.HELD_COUNTS", held)
    days = [None, date(1969, 12, 31), DAY]
    counter = FactCounter(
        make_df(spark, [(1, "t", "d", "s")] * 2, SENSORS_SCHEMA),
        MEASUREMENT_KEY_COLUMNS,
    )
    facts_df = make_df(
        spark,
        [("t", "d", sensor, day) for sensor in "sx" for day in days] * 9,
        FACTS_SCHEMA,
    ).coalesce(1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert collect_sorted_rows(counter.totals(facts_df)) == [
            (1, day, 18) for day in days
        ]
