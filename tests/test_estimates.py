"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from meterlake.operators.estimates import (
    QUANTILES,
    estimate_active_sensors,
    summarize_quantiles,
)
from meterlake.queries.anomalies import approx_residual_quantiles
from meterlake.queries.common_sql import SCORED_POINTS
from meterlake.queries.facts import approx_active_sensors, approx_arrival_delays
from tests.comparison import open_tables
from tests.helpers import collect_sorted_rows

DELAYS_SQL = """
SELECT tenant_id, list_sort(list((epoch_us(received_at) - epoch_us(timestamp)) / 1e6))
FROM measurements WHERE received_at IS NOT NULL GROUP BY tenant_id"""
RESIDUALS_SQL = f"""
WITH {SCORED_POINTS}
SELECT sensor_id, list_sort(list(abs(diff))) FROM scored WHERE NOT training AND diff IS NOT NULL GROUP BY sensor_id"""
ACTIVE_SENSORS_SQL = """
SELECT tenant_id, period, count(*), count(DISTINCT sensor_id)
FROM (SELECT *, unnest([strftime(date, '%Y-%m-%d'), strftime(date, '%Y-%m'), 'all']) AS period FROM measurements)
GROUP BY ALL ORDER BY ALL"""


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(sql, data_dir):
    with open_tables(data_dir) as db:
        return db.sql(sql).fetchall()


def check_quantiles(summaries, values_by_key):
    assert [row[0] for row in summaries] == sorted(values_by_key)
    for key, count, *estimates, max_value in summaries:
        values = values_by_key[key]
        assert (count, max_value) == (len(values), values[-1]) and estimates == sorted(
            estimates
        )
        for estimate, quantile in zip(estimates, QUANTILES.values()):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_arrival_delay_quantiles_are_within_rank_error(spark, data_dir):
    check_quantiles(
        collect_sorted_rows(approx_arrival_delays(spark, data_dir)),
        dict(run_reference_query(DELAYS_SQL, data_dir)),
    )


def test_residual_quantiles_are_within_rank_error(spark, data_dir):
    check_quantiles(
        collect_sorted_rows(approx_residual_quantiles(spark, data_dir)),
        dict(run_reference_query(RESIDUALS_SQL, data_dir)),
    )


def test_quantiles_merge_across_partitions(spark):
    df = spark.range(0, 500_000, numPartitions=64).select(
        F.lit("key").alias("key"), "id"
    )
    check_quantiles(
        collect_sorted_rows(summarize_quantiles(df, ["key"], F.col("id"))),
        {"key": range(500_000)},
    )


def test_active_sensors_by_day_month_and_overall(spark, data_dir):
    estimated = collect_sorted_rows(approx_active_sensors(spark, data_dir))
    exact = run_reference_query(ACTIVE_SENSORS_SQL, data_dir)
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_active_sensors_at_high_cardinality(spark):
    facts_df = spark.range(600_000).selectExpr(
        "'t' AS tenant_id",
        "string(id % 200000) AS sensor_id",
        "date_add(DATE '2023-01-30', int(id div 150000)) AS date",
    )
    exact = [200_000, 150_000, 150_000, 200_000, 150_000, 150_000, 200_000]
    assert [
        row[3] for row in collect_sorted_rows(estimate_active_sensors(facts_df))
    ] == pytest.approx(exact, rel=0.03)
