"""Check audit and history queries on small inputs against hand-calculated results."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from meterlake.queries import all_queries
from tests import awkward_tables
from tests.helpers import hour, collect_sorted_rows, task

QUERIES = all_queries()
TENANTS = [(1, "T1", "PLATFORM_OWNER"), (2, "t2", "north"), (3, "t3", "DEMO_SANDBOX")]
INITIAL_MIRROR_ROWS = [
    (50, "c", 1, *list(task(1, "old").values())[1:]),
    (60, "c", 2, *list(task(2, "kept").values())[1:]),
]


def make_change_message(
    partition, offset, month, op, ts_ms, before=None, after=None, key=b"k"
) -> tuple:
    value = json.dumps(
        {"payload": {"op": op, "ts_ms": ts_ms, "before": before, "after": after}}
    ).encode()
    return offset, partition, datetime(2023, month, 1, tzinfo=UTC), key, value


CHANGE_LOG = [
    make_change_message(0, 10, 2, "u", 40, task(1, "old"), task(1, "first")),
    make_change_message(
        1, 10, 4, "u", 70, task(1, "missed") | {"uuid": "other"}, task(1, "second")
    ),
    make_change_message(0, 12, 8, "d", 80, {"id": 1}),
    make_change_message(0, 12, 8, "d", 80, {"id": 1}),
    make_change_message(0, 13, 8, "d", 81, {"id": 9}, key=None),
    make_change_message(0, 17, 11, "c", 5, None, task(1, "again")),
    (18, 0, hour(0), None, None),
]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables) -> list[tuple]:
        return collect_sorted_rows(
            QUERIES[name](spark, awkward_tables.write(tables, tmp_path)), *columns
        )

    return run_query


def make_reading(tenant: str, device: str, sensor: str, event_time: datetime) -> tuple:
    return tenant, device, sensor, event_time.date(), event_time, 1.0, None


def test_merge_effects(result):
    assert result(
        "cdc_merge_effects", task_mirror=INITIAL_MIRROR_ROWS, change_messages=CHANGE_LOG
    ) == [
        (0, 10, 1, "u", "update", True),
        (0, 12, 1, "d", "delete", False),
        (0, 13, 9, "d", "none", False),
        (0, 17, 1, "c", "insert", False),
        (1, 10, 1, "u", "update", False),
    ]


def test_lost_changes(result):
    assert result(
        "cdc_lost_change_audit",
        task_mirror=INITIAL_MIRROR_ROWS,
        change_messages=CHANGE_LOG,
    ) == [
        (0, 13, 9, "d", "missing_row", None, None),
        (1, 10, 1, "u", "differs", "uuid,task_name", 40),
    ]


def test_row_history(result):
    columns = "id", "version", "task_name", "from_offset", "to_offset", "state"
    assert result("cdc_row_history", *columns, change_messages=CHANGE_LOG) == [
        (1, 1, "first", 10, 10, "replaced"),
        (1, 2, "second", 10, 12, "deleted"),
        (1, 3, "again", 17, None, "current"),
    ]


def test_mirror_as_of_each_quarter_end(result):
    rows = result(
        "cdc_mirror_as_of",
        "id",
        "as_of",
        "task_name",
        task_mirror=INITIAL_MIRROR_ROWS,
        change_messages=CHANGE_LOG,
    )
    assert [(id, as_of.month, name) for id, as_of, name in rows] == [
        *[(1, 4, "first"), (1, 7, "second"), (1, 1, "again")],
        *[(2, month, "kept") for month in (4, 7, 10, 1)],
    ]


def test_offset_audit(result):
    columns = (
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        "repeats",
        "missing",
        "null_values",
        "split_keys",
    )
    assert result("topic_offset_audit", *columns, change_messages=CHANGE_LOG) == [
        (0, 10, 18, 5, 1, 4, 1, 1),
        (1, 10, 10, 1, 0, 0, 0, 1),
    ]


def test_uncounted_measurements(result):
    devices = [(1, "D1", 2), (2, "d2", 3)]
    sensors = [(1, "S1", 1, hour(0)), (2, "s2", 1, None), (3, "s3", 2, hour(0))]
    sensor_keys = [
        "t2 d1 s1",
        "t1 d1 s1",
        "t2 d1 s2",
        "t3 d2 s3",
        "t2 d1 s9",
        "t2 d1 s9",
    ]
    readings = [
        make_reading(*sensor_key.split(), hour(24 * i))
        for i, sensor_key in enumerate(sensor_keys)
    ]
    tables = {
        "tenant": TENANTS,
        "device": devices,
        "device_measurement": sensors,
        "measurements": readings,
    }
    assert result(
        "uncounted_measurements",
        "sensor_id",
        "tenant_id",
        "reason",
        "row_count",
        "last_date",
        **tables
    ) == [
        ("s1", "t1", "wrong_owner", 1, date(2023, 3, 7)),
        ("s2", "t2", "never_reported", 1, date(2023, 3, 8)),
        ("s3", "t3", "excluded_tenant", 1, date(2023, 3, 9)),
        ("s9", "t2", "unknown_sensor", 2, date(2023, 3, 11)),
    ]


def test_sensor_reporting_gaps_and_tenant_outages(result):
    hours_by_sensor = {"a": [0, 24, 47.5, 47.5, 100], "b": [12, 60]}
    readings = [
        make_reading("t", "d", sensor, hour(h))
        for sensor, hours in hours_by_sensor.items()
        for h in hours
    ]
    assert result("sensor_silences", measurements=readings) == [
        ("a", hour(0), hour(24), 24, False),
        ("a", hour(47.5), hour(100), 52.5, False),
        ("b", hour(12), hour(60), 48, False),
        ("b", hour(60), hour(100), 40, True),
    ]
    assert result("tenant_outages", measurements=readings) == [
        ("t", hour(60), hour(100), 40, False)
    ]


def test_kpi_definitions(result):
    kpis = [("a", "TM_north", 1), ("b", "TM_north", 2), ("c", "tm_NORTH ", 1)]
    assert result("kpi_definition_audit", tenant=TENANTS, kpi=kpis) == [
        ("PLATFORM_OWNER", "TM_PLATFORM_OWNER", 0, 0, 0),
        ("north", "TM_north", 2, 1, 1),
    ]


def test_volume_anomalies(result):
    """The baseline is two readings a day, with none on 1-2 March, three on 1-2 June, and none on 1 September."""
    count_overrides = {(3, 1): 0, (3, 2): 0, (6, 1): 3, (6, 2): 3, (9, 1): 0}
    days = [
        datetime(2023, 1, 1, 12, tzinfo=UTC) + timedelta(day_offset)
        for day_offset in range(365)
    ]
    readings = [
        make_reading("t2", "d", "s", day)
        for day in days
        for _ in range(count_overrides.get((day.month, day.day), 2))
    ]
    catalog = {
        "tenant": TENANTS,
        "device": [(1, "d", 2)],
        "device_measurement": [(1, "s", 1, hour(0))],
    }
    anomalies = result("kpi_volume_anomalies", measurements=readings, **catalog)
    assert anomalies == [("north", date(2023, 3, 1), date(2023, 3, 2), 0, 4)]


def test_referential_integrity_violations(result):
    devices = [(1, "d", 2), (2, "d", None), (3, "d", 99)]
    sensors = [(1, "s", 1), (2, "s", None), (3, "s", 99), (4, "s", 3)]
    triggers = [(1, 1), (2, None), (3, 99), (4, 3)]
    tables = {
        "tenant": TENANTS,
        "device": devices,
        "device_measurement": sensors,
        "sensor_trigger": triggers,
    }
    assert result("catalog_broken_links", **tables) == [
        ("device", 2, None, "null_parent"),
        ("device", 3, 99, "missing_parent"),
        *[
            (table_name, *violation)
            for table_name in ("device_measurement", "sensor_trigger")
            for violation in [
                (2, None, "null_parent"),
                (3, 99, "missing_parent"),
                (4, 3, "broken_above"),
            ]
        ],
    ]
