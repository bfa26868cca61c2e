"""Tests for the KPI count jobs, using a catalog small enough to verify by hand."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from meterlake import schemas
from meterlake.operators.catalog import Catalog
from meterlake.operators.registry import KpiSettings
from meterlake.periods import Period
from meterlake.plans.event_totals import append_event_totals
from meterlake.plans.kpi_backfill import (
    KpiBackfill,
    update_registry_last_values,
    registry_table,
    values_table,
)
from meterlake.plans.lake_load import load_facts, refresh_last_reported
from meterlake.plans.late_counts import PublishedCounts
from meterlake.sources.lake import LakeTable
from tests.helpers import MemorySource, make_df, hour, collect_sorted_rows

DAYS = [date(2023, 3, 25), date(2023, 3, 26), date(2023, 3, 27)]
PERIOD = Period(DAYS[0], DAYS[-1])
SETTINGS = KpiSettings(owner="north", excluded=("skipped",))
LAST_MIDNIGHT = datetime(2023, 3, 26, 22, tzinfo=UTC)

# (tenant, device, sensor) -> (measurement count for each of the three days, event count on the first day)
FACTS = {
    ("t1", "d1", "s1"): ([2, 0, 1], 3),
    ("t1", "d1", "s2"): ([1, 0, 0], 5),
    ("t2", "d2", "s3"): ([4, 4, 4], 2),
    ("t4", "d4", "s4"): ([9, 9, 9], 1),
    ("t1", "d1", "unknown"): ([7, 7, 7], 7),
    ("t2", "d1", "s1"): ([6, 6, 6], 6),
}
TABLES = {
    "tenant": [
        (1, "T1", "north"),
        (2, "t2", "south"),
        (3, "t3", "empty"),
        (4, "t4", "skipped"),
    ],
    "device": [(1, "D1", 1), (2, "d2", 2), (4, "d4", 4)],
    "device_measurement": [
        (1, "S1", 1, hour(0)),
        (2, "s2", 1, hour(9)),
        (3, "s3", 2, None),
        (4, "s4", 4, hour(1)),
    ],
    "sensor_trigger": [
        (1, 1, hour(0)),
        (2, 1, hour(0)),
        (3, 2, None),
        (4, 3, hour(0)),
        (5, 4, hour(0)),
    ],
    "measurements": [
        (*sensor_key, day, hour(1), None, hour(9999) if i else None)
        for sensor_key, (counts, _) in FACTS.items()
        for day, count in zip(DAYS, counts)
        for i in range(count)
    ],
    "sensor_events": [
        (*sensor_key, DAYS[0], hour(1), None)
        for sensor_key, (_, n) in FACTS.items()
        for _ in range(n)
    ],
}


@pytest.fixture
def source(spark):
    return MemorySource(spark, **TABLES)


def make_backfill_job(spark, source, base_dir, kpis=()):
    registry = registry_table(spark, f"{base_dir}/kpi")
    if kpis:
        rows = [
            (uuid, name, 9, None, None, None, reported_at, "old")
            for uuid, name, reported_at in kpis
        ]
        registry.upsert(make_df(spark, rows, schemas.KPI))
    return KpiBackfill(
        Catalog(source),
        source,
        registry,
        values_table(spark, f"{base_dir}/values"),
        SETTINGS,
    )


def stored(job):
    return collect_sorted_rows(job.registry.read()), collect_sorted_rows(
        job.values.read()
    )


def test_backfill_writes_counts_and_registry_returns_report_and_is_idempotent(
    spark, source, tmp_path
):
    job = make_backfill_job(spark, source, tmp_path)
    values_df, report_df = job.run(PERIOD)

    assert [
        row[2] for row in collect_sorted_rows(values_df, "kpi_name", "date", "value")
    ] == list("000" "301" "000")
    assert collect_sorted_rows(job.values.read()) == collect_sorted_rows(
        values_df.drop("kpi_name")
    )
    assert collect_sorted_rows(job.registry.read().drop("uuid")) == [
        (f"TM_{name}", 1, "DAILY", "COUNT", "Europe/Madrid", LAST_MIDNIGHT, last_value)
        for name, last_value in [("empty", "0"), ("north", "1"), ("south", "0")]
    ]
    assert collect_sorted_rows(
        report_df, "tenant", "created", "days", "total_sensors", "total_measures"
    ) == [
        ("empty", True, 3, 0, 0),
        ("north", True, 3, 2, 4),
        ("south", True, 3, 0, 0),
    ]

    first_run_state = stored(job)
    assert collect_sorted_rows(job.run(PERIOD).report, "created") == [(False,)] * 3
    assert stored(job) == first_run_state


def test_backfill_updates_last_value_unless_stored_value_is_newer(
    spark, source, tmp_path
):
    day_before, day_after = (datetime(2023, 3, day, 22, tzinfo=UTC) for day in (25, 27))
    kpis = [
        ("a", "TM_north", day_before),
        ("b", "TM_north", None),
        ("c", "TM_south", LAST_MIDNIGHT),
    ]
    job = make_backfill_job(
        spark, source, tmp_path, [*kpis, ("d", "TM_empty", day_after)]
    )
    job.run(PERIOD)
    assert collect_sorted_rows(
        job.registry.read(),
        "uuid",
        "tenant_id",
        "date_last_value_reported",
        "last_value_reported",
    ) == [
        ("a", 9, LAST_MIDNIGHT, "1"),
        ("b", 9, None, "old"),
        ("c", 9, LAST_MIDNIGHT, "0"),
        ("d", 9, day_after, "old"),
    ]
    assert {
        kpi_id for (kpi_id,) in collect_sorted_rows(job.values.read(), "kpi_id")
    } == {"a", "c", "d"}


def test_restarted_backfill_matches_uninterrupted_run(spark, source, tmp_path):
    baseline_job = make_backfill_job(spark, source, tmp_path / "a")
    interrupted_job = make_backfill_job(spark, source, tmp_path / "b")
    baseline_job.run(PERIOD)
    kpis_df = interrupted_job.assign_kpis()
    interrupted_job.register(kpis_df)
    interrupted_job.store(interrupted_job.count(kpis_df, Period(DAYS[0], DAYS[0])))
    assert (
        collect_sorted_rows(interrupted_job.registry.read(), "last_value_reported")
        == [(None,)] * 3
    )

    restarted_job = make_backfill_job(spark, source, tmp_path / "b")
    restarted_job.run(PERIOD)
    assert stored(restarted_job) == stored(baseline_job)


def test_new_kpi_does_not_reuse_uuid_of_renamed_kpi(spark, source, tmp_path):
    def get_north_kpi_id(job):
        return dict(collect_sorted_rows(job.assign_kpis(), "tenant", "kpi_id"))["north"]

    original_id = get_north_kpi_id(make_backfill_job(spark, source, tmp_path))
    assert (
        get_north_kpi_id(
            make_backfill_job(spark, source, tmp_path, [(original_id, "renamed", None)])
        )
        != original_id
    )


def test_missing_owner_skips_recompute_and_backfills_null_tenant_id(
    spark, source, tmp_path
):
    job = replace(
        make_backfill_job(spark, source, tmp_path, [("a", "TM_north", None)]),
        settings=KpiSettings("nobody"),
    )
    job.recompute_registered(PERIOD)
    assert collect_sorted_rows(job.values.read()) == []
    job.run(PERIOD)
    assert collect_sorted_rows(job.values.read(), "tenant_id") == [(None,)] * 12


def test_reversed_period_writes_nothing(spark, source, tmp_path):
    job = make_backfill_job(spark, source, tmp_path)
    reversed_period = Period(DAYS[-1], DAYS[0])
    values_df, report_df = job.run(reversed_period)
    append_event_totals(Catalog(source), source, reversed_period, f"{tmp_path}/gold")
    assert (
        collect_sorted_rows(values_df),
        collect_sorted_rows(report_df),
        *stored(job),
    ) == ([], [], [], [])
    assert not (tmp_path / "gold").exists()


def test_registry_update_stores_latest_value_and_is_idempotent(spark, source, tmp_path):
    registry = make_backfill_job(
        spark, source, tmp_path, [("a", "x", None), ("b", "y", hour(0))]
    ).registry
    values_df = make_df(
        spark,
        [("t", kpi, DAYS[0], ms, str(ms)) for kpi in "ab" for ms in (1000, 2000)],
        schemas.KPI_VALUE,
    )
    for _ in range(2):
        update_registry_last_values(registry, values_df)
        assert collect_sorted_rows(registry.read(), "name", "last_value_reported") == [
            ("x", "2000"),
            ("y", "old"),
        ]


def test_event_totals_count_monitored_sensors_once_and_append_on_each_run(
    spark, source, tmp_path
):
    totals = [
        (name, "2023-03-25", n)
        for name, n in [("empty", 0), ("north", 3), ("skipped", 1), ("south", 2)]
    ]
    for run_count in (1, 2):
        append_event_totals(
            Catalog(source), source, Period(DAYS[0], DAYS[0]), f"{tmp_path}/gold"
        )
        assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/gold")) == sorted(
            totals * run_count
        )


def test_late_row_corrections_are_applied_once(spark, source, tmp_path):
    counts = PublishedCounts(Catalog(source), SETTINGS, str(tmp_path))
    measurements_df = source.read("measurements")
    counts.publish_on_time(measurements_df)
    assert collect_sorted_rows(counts.refresh(measurements_df)) == [
        ("north", DAYS[0], 2, 3)
    ]
    assert collect_sorted_rows(counts.refresh(measurements_df)) == []
    assert collect_sorted_rows(counts.table.read()) == [
        ("north", DAYS[0], 3),
        ("north", DAYS[2], 1),
    ]


def test_only_days_with_late_rows_are_recounted(spark, source, tmp_path):
    """With no published counts, every recounted day is returned. This sensor's third day has only an on-time row."""
    counts = PublishedCounts(Catalog(source), SETTINGS, str(tmp_path))
    measurements_df = source.read("measurements").filter(
        "tenant_id = 't1' AND device_id = 'd1' AND sensor_id = 's1'"
    )
    assert (
        collect_sorted_rows(counts.refresh(measurements_df, since=hour(10_000))) == []
    )
    assert collect_sorted_rows(counts.refresh(measurements_df, since=hour(9999))) == [
        ("north", DAYS[0], 0, 2)
    ]


def test_reloading_a_day_does_not_duplicate_rows(spark, source, tmp_path):
    load_facts(source, "measurements", str(tmp_path))
    loaded_df = load_facts(
        source, "measurements", str(tmp_path), Period(DAYS[1], DAYS[1])
    )
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        source.read("measurements")
    )
    assert collect_sorted_rows(
        spark.read.load(str(tmp_path)), *loaded_df.columns
    ) == collect_sorted_rows(loaded_df)


def test_refresh_last_reported_persists_updated_timestamps(spark, source, tmp_path):
    sensor_table = LakeTable(spark, str(tmp_path), schemas.SENSOR, ["id"])
    sensor_table.upsert(source.read("device_measurement"))
    outcomes = collect_sorted_rows(
        refresh_last_reported(sensor_table, source), "id", "outcome"
    )
    assert outcomes == [
        (1, "advanced"),
        (2, "unchanged"),
        (3, "first_report"),
        (4, "unchanged"),
    ]
    assert collect_sorted_rows(sensor_table.read()) == [
        (1, "S1", 1, hour(1)),
        (2, "s2", 1, hour(9)),
        (3, "s3", 2, hour(1)),
        (4, "s4", 4, hour(1)),
    ]
