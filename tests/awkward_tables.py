"""Small test tables covering edge cases. All data, including the corrupt text, is synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from meterlake.schemas import TABLES
from tests.helpers import make_arrow_table, envelope, hour, message, task

NAN, INFINITY = float("nan"), float("inf")
LAST_MIDNIGHT = datetime(2023, 12, 30, 23, tzinfo=UTC)


def uuid(number: int) -> str:
    return f"{number:08x}-abcd-4000-8000-00000000cafe"


TENANTS = [
    (1, uuid(1).upper(), "PLATFORM_OWNER"),
    (2, uuid(2), "DEMO_SANDBOX"),
    (3, uuid(3).upper(), "CARE D'ÑU "),
    (4, uuid(4), "demo_sandbox"),
    (5, uuid(5), "NO_DEVICES"),
    (6, uuid(3), "SAME_UUID"),
]
DEVICES = [
    (10, uuid(10).upper(), 3),
    (11, uuid(11), 2),
    (2**40, uuid(12), 4),
    (13, uuid(13), None),
    (14, uuid(14), 99),
    (15, uuid(10), 6),
    (16, "not a uuid", 3),
]
SENSORS = [
    (100, uuid(100).upper(), 10, hour(0)),
    (101, uuid(100), 10, hour(99_999)),
    (102, uuid(102), 10, hour(5)),
    (103, uuid(103), 11, hour(5)),
    (2**41, uuid(104), 2**40, None),
    (105, uuid(105), 2**40, hour(5)),
    (106, uuid(106), 13, hour(5)),
    (107, uuid(107), None, None),
    (108, uuid(100), 15, hour(5)),
    (109, "{{" + uuid(102) + "}", 98, None),
    (110, "urn:uuid:" + uuid(110).replace("-", ""), 14, None),
    (111, "URN:UUID:" + uuid(111), 16, None),
    (112, uuid(112) + "\n", 16, None),
    (113, "uuurn:id:" + uuid(113), 16, None),
    (114, "", 16, hour(1)),
]
TRIGGERS = [
    (1, 100, hour(0)),
    (2, 100, hour(7)),
    (3, 101, hour(0)),
    (4, 102, None),
    (5, 103, hour(0)),
    (6, 2**41, hour(0)),
    (7, None, hour(0)),
    (8, 999, hour(0)),
    (9, 106, hour(0)),
    (10, 107, None),
]
# The (tenant, device, sensor) keys used in fact rows.
MISMATCHED_SENSOR_KEYS = [(4, 10, 100), (3, 13, 106), (3, 10, 7)]
SENSOR_KEYS = [
    (3, 10, 100),
    (3, 10, 102),
    (2, 11, 103),
    (4, 12, 104),
    (4, 12, 105),
    *MISMATCHED_SENSOR_KEYS,
]

INVALID_PAYLOADS = [
    b"",
    b" ",
    b"\xff\xfe{}",
    b"hello",
    b"null",
    b"[]",
    b"{}",
    envelope("c", 1, task(1))[:-9],
    envelope("c", 1, task(1)) + b" x",
    envelope("c", 1, task(1)) * 2,
    envelope("c", 1, task(1)).replace(b'"', b"'"),
    b"[" + envelope("c", 1, task(1)) + b"]",
    b'{"payload": "text"}',
    envelope(None, 1, task(1)),
    envelope(7, 1, task(1)),
    envelope("c", "1", task(1)),
    envelope("c", 1.0, task(1)),
    envelope("c", 1, None),
    envelope("d", 1, [1]),
    envelope("u", 1, task(1) | {"id": "1"}),
    envelope("u", 1, task(1) | {"id": True}),
    envelope("u", 1, task(1) | {"uuid": 5}),
    envelope("u", 1, task(1) | {"task_name": {"a": 1}}),
    envelope("u", 1, {"id": 1, "ID": 2.5, "uuid": "", "task_name": ""}),
]
EDGE_CASE_LINES = [
    "",
    "timestamp,value",
    "Timestamp,Value",
    "# comment",
    "2023-03-07",
    "2023-03-07 10:00:00",
    " 2023-03-07 10:00:00,1",
    "2023-02-30 10:00:00,1",
    "2023-03-07 24:00:00,1",
    "2023-03-07 10:00:60,1",
    "2023-03-07T10:00:00,1",
    "2023-3-7 10:00:00,1.25",
    "0000-01-01 00:00:00,1",
    "07/03/2023 10:00,1",
    *[
        f"2023-03-07 10:30:00,{raw_value}"
        for raw_value in (
            "",
            "NaN",
            "n/a",
            "12,5",
            "1.",
            ".5",
            "+1",
            "1e3",
            " 1",
            "1 ",
            "1\n",
            '"1"',
            "١",
            "-007.50",
        )
    ],
    "2023-09-03 00:30:00,1",
]


def generate_seasonal_value(hour_offset: float, rng: random.Random) -> float:
    value = (
        20
        + 5 * math.sin(hour_offset * math.tau / 24)
        + 2 * math.cos(hour_offset * math.tau / 168)
        + rng.gauss(0, 0.5)
    )
    return math.floor(value * 8) / 8


def _build_series(
    index: int, rng: random.Random
) -> list[tuple[datetime, float | None]]:
    if index < 2:
        anomaly_ranges = [
            (700 + 3 * index, 708 + 3 * index),
            (790, 830),
            (900 + 4 * index, 904 + 4 * index),
            (1040, 1100),
        ]
        return [
            (
                hour(h),
                generate_seasonal_value(h, rng)
                + 12 * any(start <= h <= end for start, end in anomaly_ranges),
            )
            for h in range(1050 + 400 * index)
        ]
    if index == 2:
        burst = [
            (hour(30) + timedelta(microseconds=7_300_001 * n), float(n % 9))
            for n in range(150)
        ]
        return (
            burst
            + [(hour(h), 50.0) for h in (198, 366, 870, 1374)]
            + [(hour(1400), None)]
        )
    if index == 3:
        return [(hour(h), value) for h, value in enumerate((None, NAN, INFINITY))]
    if index == 4:
        boundaries = [
            LAST_MIDNIGHT,
            datetime(2022, 12, 31, 23, tzinfo=UTC),
            datetime(2023, 10, 29, tzinfo=UTC),
        ]
        return [
            (boundary + timedelta(hours=h), 1.0)
            for boundary in boundaries
            for h in (-1, 0, 1, 23, 24, 25, 49)
        ]
    if index == 5:
        return [(hour(705), 0.0), (hour(2000.5), 7.0)]
    if index == 6:
        before_epoch = datetime(1969, 12, 30, 23, 59, 59, 999_999, tzinfo=UTC)
        return [(before_epoch + timedelta(hours=13 * n), n) for n in range(5)]
    return [(hour(3), 1.0)]


def _build_measurements(rng: random.Random) -> list[tuple]:
    rows = []
    for index, sensor_key in enumerate(SENSOR_KEYS):
        for ts, value in _build_series(index, rng):
            delay = rng.choice([None, -2.5, 0.001, 1, 30, 3000])
            rows.append(
                (
                    *map(uuid, sensor_key),
                    ts.date(),
                    ts,
                    value,
                    delay and ts + timedelta(minutes=delay),
                )
            )
    conflicting_rows = [
        (*row[:5], rng.choice([None, NAN, -INFINITY, -9999.0]), row[6])
        for row in rng.sample(rows, 60)
    ]
    edge_case_id_rows = [
        ("t", "d", sensor_id, date(2023, 3, 6), hour(1), 1.0)
        for sensor_id in ("", " a ", 'x,"y"\\', "#1\n2", "null")
    ]
    rows += (
        conflicting_rows + rng.sample(rows, 60) + edge_case_id_rows + [rows[0]] * 100
    )
    rng.shuffle(rows)
    return rows


def _build_events(rng: random.Random) -> list[tuple]:
    times = [hour(h) for h in (699, 700, 704, 708, 709, 800)] + [
        datetime(2023, 2, day, tzinfo=UTC) for day in (1, 2)
    ]
    days = [
        date(2022, 12, 31),
        date(2023, 2, 1),
        date(2023, 2, 2),
        date(2023, 12, 31),
        date(2024, 1, 1),
    ]
    return [
        (
            *map(uuid, rng.choice(SENSOR_KEYS)),
            rng.choice(days),
            rng.choice(times),
            rng.choice([None, "", "a\nb"]),
        )
        for _ in range(200)
    ]


def _build_export_lines(rng: random.Random) -> list[tuple]:
    def format_line(h: float, value: float) -> str:
        return f"{hour(h):%Y-%m-%d %H:%M:%S},{value}"

    household_lines = [
        format_line(h, generate_seasonal_value(h, rng) + 12 * (800 <= h <= 812))
        for h in range(1050)
    ]
    files = {
        "household": [
            "timestamp,value",
            *household_lines,
            format_line(806, generate_seasonal_value(806, rng)),
            format_line(812, 99),
            *EDGE_CASE_LINES,
        ],
        "one reading": ["timestamp,value", format_line(0, 1)],
        "one time": [format_line(0, 1), format_line(0, 9), format_line(700, 1)],
        "constant": [format_line(h, 0) for h in range(700)],
        "no readings": ["timestamp,value"],
    }
    return [
        (sensor_id, line_no, line)
        for sensor_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _build_messages(rng: random.Random) -> list[tuple]:
    payloads = [
        *INVALID_PAYLOADS,
        None,
        None,
        envelope("d", 5, {"id": 3, "uuid": 7}),
        b" \n" + envelope("D", -5, task(4)),
    ]
    for _ in range(150):
        row_image = task(
            rng.choice([1, 1, 1, 2, 3, 5, 2**40]), rng.choice(["", ' é\n"😀', "plain"])
        )
        extra_fields = rng.choice(
            [
                {},
                {"priority": None},
                {"priority": 1.5, "tags": [], "a b": {"id": 1}, "on": False},
            ]
        )
        payloads.append(
            envelope(
                rng.choice("curdt"),
                1_680_000_000_000 + rng.randrange(10**10),
                row_image | extra_fields,
            )
        )
    rng.shuffle(payloads)
    keys = [None, b"", b"1", b"2"]
    rows = [
        message(n // 2 * 1237, payload, n % 2 + n % 3 * 2, rng.choice(keys))
        for n, payload in enumerate(payloads)
    ]
    rows += rng.sample(rows, 40) + [message(5, None, partition=9, key=b"only here")]
    rng.shuffle(rows)
    return rows


def _build_kpis() -> list[tuple]:
    kpis = [
        ("b-kpi", "TM_CARE D'ÑU ", None),
        ("A-kpi", "TM_CARE D'ÑU ", LAST_MIDNIGHT),
        ("c-kpi", "TM_CARE D'ÑU", None),
        ("d-kpi", "TM_demo_sandbox", LAST_MIDNIGHT + timedelta(microseconds=1)),
        ("e-kpi", "TM_DEMO_SANDBOX", hour(0)),
        ("f-kpi", "TM_NO_DEVICES", None),
        ("g-kpi", None, hour(0)),
    ]
    return [
        (kpi_id, name, 4, "DAILY", None, None, last_ts, "old")
        for kpi_id, name, last_ts in kpis
    ]


def _build_kpi_values() -> list[tuple]:
    midnight_ms = 1_672_527_600_000
    day_ms = 86_400_000
    values = ["0", "00", "0.0", " 0", "", None, "-1", "7"]
    return [
        *[
            (uuid(1), "f-kpi", date(2023, 1, 1 + n), midnight_ms + n * day_ms, value)
            for n, value in enumerate(values)
        ],
        (uuid(1), "f-kpi", date(2023, 1, 1), midnight_ms + 3_600_000, "0"),
        (uuid(2), "f-kpi", date(2023, 1, 8), midnight_ms + 7 * day_ms, None),
        (
            uuid(1),
            "e-kpi",
            date(2023, 3, 6),
            int(hour(0).timestamp() * 1000),
            "same time",
        ),
        (uuid(1), "A-kpi", date(2022, 1, 1), 5, "older"),
        (uuid(1), "unknown", date(2024, 5, 5), 5, "1"),
    ]


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "tenant": TENANTS,
        "device": DEVICES,
        "device_measurement": SENSORS,
        "sensor_trigger": TRIGGERS,
        "measurements": _build_measurements(rng),
        "sensor_events": _build_events(rng),
        "series_export": _build_export_lines(rng),
        "kpi": _build_kpis(),
        "kpi_values": _build_kpi_values(),
        "change_messages": _build_messages(rng),
        "task_mirror": [
            (2 * 10**12, "u", 1, "", " ", "x"),
            (1, "c", 2, "u", "n", "x"),
            (1, "d", 77, "u", "n", "x"),
        ],
    }


def write(tables: dict[str, list[tuple]], folder: Path) -> str:
    """Write each table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
