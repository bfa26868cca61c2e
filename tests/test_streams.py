"""Tests for streaming jobs with late data, duplicates, and failures between commits."""

import math
import random
from collections import Counter
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from meterlake.operators.catalog import Catalog
from meterlake.plans.mirror import Mirror
from meterlake.queries import streams_sql
from meterlake.queries.dataset import KPI_SETTINGS
from meterlake.sources.files import Folder
from meterlake.sources.tables import FileSource
from meterlake.streaming.change_rates import live_change_rates
from meterlake.streaming.readings import live_last_values, live_measurements
from meterlake.streaming.topics import mirror_changes
from meterlake.streaming.totals import live_event_totals, live_kpi_counts
from tests import awkward_tables
from tests.comparison import assert_matches_sql
from tests.helpers import (
    FileStreamFeeder,
    envelope,
    hour,
    hours_of,
    make_measurement,
    message,
    collect_sorted_rows,
    task,
)


@pytest.fixture
def catch_up_despite_failures(monkeypatch):
    """Return a runner that injects a failure after each table commit and restarts the job until it catches up."""
    original_publish = Folder.publish_text
    failures = Counter()

    def publish_then_fail(folder, name, text):
        original_publish(folder, name, text)
        failures[folder.location] += 1
        raise RuntimeError("stopped on purpose")

    def run_with_retries(job):
        initial_failure_count = failures.total()
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "publish_text", publish_then_fail)
            for attempt in range(1, 20):
                with suppress(StreamingQueryException):
                    job.catch_up()
                    break
                assert (
                    failures.total() == initial_failure_count + attempt
                ), "the job failed for another reason"
        assert failures.total() > initial_failure_count

    return run_with_retries


def _create_mirror_job(stream, catalog, location):
    mirror = Mirror(stream.sparkSession, location, buckets=2)
    return mirror_changes(stream, mirror, f"{mirror.state}/checkpoint"), mirror


JOBS = {
    "CDC_MIRROR_STREAM": ("change_messages", _create_mirror_job),
    "STREAM_CHANGE_RATES": (
        "change_messages",
        lambda stream, _, location: live_change_rates(stream, location),
    ),
    "STREAM_EVENT_TOTALS": ("sensor_events", live_event_totals),
    "STREAM_KPI_DAILY_COUNTS": (
        "measurements",
        lambda stream, catalog, location: live_kpi_counts(
            stream, catalog, KPI_SETTINGS, location
        ),
    ),
    "STREAM_MEASUREMENT_INGEST": (
        "measurements",
        lambda stream, _, location: live_measurements(stream, location),
    ),
    "STREAM_SENSOR_LAST_VALUE": (
        "measurements",
        lambda stream, _, location: live_last_values(stream, location, 3),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_recovers_from_failures_without_data_loss_or_duplicates(
    spark, awkward_data, tmp_path, catch_up_despite_failures, name
):
    table_name, create_job = JOBS[name]
    feeder = FileStreamFeeder(spark, tmp_path / "feed", table_name)
    rows = awkward_tables.build_tables()[table_name]
    for batch in (rows[0::2], rows[1::2]):
        feeder.deliver(batch)
        job, target = create_job(
            feeder.stream,
            Catalog(FileSource(spark, awkward_data)),
            f"{tmp_path}/target",
        )
        catch_up_despite_failures(job)
    assert_matches_sql(target.read(), getattr(streams_sql, name), awkward_data)


def alerts_in_hours(alerts_df):
    rows = collect_sorted_rows(alerts_df, "start_ts", "alert_ts", "end_ts", "closed")
    return [(*map(hours_of, timestamps), closed) for *timestamps, closed in rows]


def test_change_rates_recompute_only_days_in_batch(spark, tmp_path, work_of):
    def make_updates(offsets):
        return [
            message(offset, envelope("u", offset // 100 * 86_400_000, task(offset % 7)))
            for offset in offsets
        ]

    feeder = FileStreamFeeder(spark, tmp_path / "feed", "change_messages")
    job, rates = live_change_rates(feeder.stream, f"{tmp_path}/state")
    feeder.deliver(make_updates(range(2990)))
    job.catch_up()
    feeder.deliver(make_updates(range(2980, 3000)))
    assert work_of(job.catch_up)["read"] < 400
    assert collect_sorted_rows(rates.read(), "changes", "ids") == [(100, 7)] * 30


def make_usage_measurements(sensor: str, hours, leak_hours=range(0)) -> list[tuple]:
    return [
        make_measurement(
            sensor, hour(h), 5 * math.sin(math.tau * h / 24) + 9 * (h in leak_hours)
        )
        for h in hours
    ]
