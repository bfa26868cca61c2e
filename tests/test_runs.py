import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from meterlake.operators.anomalies import label_rows, detect_sustained_anomalies
from meterlake.operators.intervals import group_overlapping
from meterlake.operators.runs import AnomalyRule, find_runs
from tests import brute_force
from tests.helpers import make_df, hour, hours_of, collect_sorted_rows

# Case name -> (hourly residuals, expected anomalies as (start hour, end hour) pairs)
CASES = {
    "exactly the minimum": ([0, 4, 4, 4, 4, 4, 0], [(1, 5)]),
    "one reading short": ([0, 4, 4, 4, 4, 0], []),
    "equal to the threshold": ([3, 3, 3, 3, 3, 0], []),
    "alternating sign": ([4, -4, 4, -4, 4, 0], [(0, 4)]),
    "open at the end": ([0, 4, 4, 4, 4, 4], []),
    "closed by a missing forecast": ([4, 4, 4, 4, 4, None], [(0, 4)]),
    "split by NaN": ([4, 4, 4, float("nan"), 4, 4, 4, 0], []),
    "two runs": ([4, 4, 4, 4, 4, 0, 4, 4, 4, 4, 4, 0], [(0, 4), (6, 10)]),
}
SCORED_SCHEMA = "series STRING, ds TIMESTAMP, diff DOUBLE, slice BIGINT"


def collect_intervals(anomalies_df):
    return [
        (name, hours_of(start), hours_of(end))
        for name, start, end in collect_sorted_rows(
            anomalies_df, "series", "start_ts", "end_ts"
        )
    ]


@pytest.mark.parametrize("slice_hours", [1, 3, 100])
def test_anomaly_rule_edge_cases(spark, slice_hours):
    readings = [
        (name, h, diff)
        for name, (diffs, _) in CASES.items()
        for h, diff in enumerate(diffs)
    ]
    readings += [("gap in time", 0, 4), ("gap in time", 9, 4), ("gap in time", 10, 0)]
    scored_df = make_df(
        spark,
        [(name, hour(h), diff, h // slice_hours) for name, h, diff in readings],
        SCORED_SCHEMA,
    )

    expected = [
        (name, *span) for name, (_, spans) in CASES.items() for span in spans
    ] + [("gap in time", 0, 9)]
    assert collect_intervals(
        detect_sustained_anomalies(scored_df, AnomalyRule())
    ) == sorted(expected)
    with_open_runs_df = detect_sustained_anomalies(
        scored_df, AnomalyRule(include_open=True)
    )
    assert collect_intervals(with_open_runs_df) == sorted(
        [*expected, ("open at the end", 1, 5)]
    )
    assert (
        collect_intervals(
            detect_sustained_anomalies(scored_df, AnomalyRule(20, timedelta(days=1)))
        )
        == []
    )


def test_find_runs_matches_brute_force_for_all_flag_patterns_and_slice_boundaries(
    spark,
):
    length, rows, expected = 7, [], []
    for flag_mask in range(2**length):
        for boundary_mask in range(0, 2**length, 2):
            key, diffs = flag_mask << length | boundary_mask, [
                9.0 * (flag_mask >> i & 1) for i in range(length)
            ]
            rows += [
                (key, i, diff > 0, (boundary_mask % (2 << i)).bit_count())
                for i, diff in enumerate(diffs)
            ]
            expected += [
                (key, start, end, end - start + 1, end < length - 1)
                for start, end in brute_force.runs(diffs)
            ]
    random.Random(1).shuffle(rows)
    assert (
        collect_sorted_rows(
            find_runs(
                make_df(spark, rows, "key INT, ds INT, flagged BOOLEAN, slice INT"),
                ["key"],
            )
        )
        == expected
    )


def test_run_can_start_and_end_between_readings_with_equal_timestamps(spark):
    readings = [(0, 0), (0, 9), (2, 9), (4, 9), (4, 0), (4, 9), (8, 9), (8, 0)]
    rows = [
        ("s", hour(h), diff, h // 3, line) for line, (h, diff) in enumerate(readings)
    ]
    scored_df = make_df(spark, rows, f"{SCORED_SCHEMA}, line BIGINT")
    labelled_df = label_rows(
        scored_df, detect_sustained_anomalies(scored_df, AnomalyRule(), "line"), "line"
    )
    start_hours = [
        start and hours_of(start)
        for _, start in collect_sorted_rows(labelled_df, "line", "start_ts")
    ]
    assert start_hours == [None, 0, 0, 0, None, 4, 4, None]


def test_overlapping_intervals_are_grouped(spark):
    rng, rows, expected = random.Random(2), [], []
    for key in range(30):
        max_end = group_start = -1
        for start in sorted(rng.randrange(400) for _ in range(20)):
            end = start + rng.choice([0, 4, 4, 9, 70])
            group_start = start if start > max_end else group_start
            max_end = max(max_end, end)
            rows.append((key, hour(start), hour(end)))
            expected.append((*rows[-1], hour(group_start)))
    shuffled_df = make_df(
        spark, rows, "key INT, start_ts TIMESTAMP, end_ts TIMESTAMP"
    ).orderBy(F.rand(1))
    assert collect_sorted_rows(group_overlapping(shuffled_df, ["key"])) == sorted(
        expected
    )
