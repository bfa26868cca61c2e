import json
import random
import uuid
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.functions import clock
from meterlake.functions.identifiers import canonical_uuid, deterministic_uuid
from meterlake.functions.strict_json import parse_json_struct, strict_cast
from meterlake.functions.values import finite_or_null
from meterlake.operators.changes import CapturedTable
from meterlake.periods import Period
from tests.helpers import envelope, make_df, collect_sorted_rows, session_settings, task

ZONES = ["UTC", "Europe/Madrid", "America/Santiago", "Asia/Kathmandu"]


def evaluate_column(spark, column, values, data_type):
    df = make_df(spark, list(enumerate(values)), f"position INT, x {data_type}")
    return [result for _, result in collect_sorted_rows(df.select("position", column))]


@pytest.mark.parametrize("zone", ZONES)
def test_local_midnights_are_23_and_25_hours_apart_at_dst_transitions(spark, zone):
    days = [
        date(2023, 3, 25),
        date(2023, 3, 26),
        date(2023, 3, 27),
        date(2023, 10, 29),
        date(2023, 10, 30),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        midnights = evaluate_column(spark, clock.local_midnight_ms("x"), days, "DATE")
    assert midnights == [
        1679698800000,
        1679785200000,
        1679868000000,
        1698530400000,
        1698620400000,
    ]


@pytest.mark.parametrize("zone", ZONES)
def test_ntz_timestamps_round_trip_across_dst_gaps_and_overlaps(spark, zone):
    times = [
        datetime(2023, 3, 26, 2, 30),
        datetime(2023, 10, 29, 2, 30),
        datetime(2023, 9, 3, 0, 30),
        datetime.max,
    ]
    instant = clock.ntz_to_utc(F.col("x"))
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_column(spark, instant, times, "TIMESTAMP_NTZ") == [
            time.replace(tzinfo=UTC) for time in times
        ]
        assert (
            evaluate_column(spark, clock.utc_to_ntz(instant), times, "TIMESTAMP_NTZ")
            == times
        )


def test_utc_date_and_hour_of_week_before_and_after_epoch(spark):
    times = [
        datetime(2023, 3, 6),
        datetime(2023, 3, 12, 23, 59),
        datetime(1969, 12, 31, 23, 1),
    ]
    instants = [time.replace(tzinfo=UTC) for time in times]
    assert evaluate_column(spark, clock.hour_of_week("x"), instants, "TIMESTAMP") == [
        0,
        167,
        71,
    ]
    assert evaluate_column(spark, clock.utc_date("x"), instants, "TIMESTAMP") == [
        instant.date() for instant in instants
    ]


def test_non_finite_values_become_null(spark):
    values = [1.5, -0.0, None, float("nan"), float("inf"), float("-inf")]
    assert evaluate_column(spark, finite_or_null("x"), values, "DOUBLE") == [
        1.5,
        0,
        None,
        None,
        None,
        None,
    ]


def test_canonical_uuid_normalizes_variants_and_nulls_invalid_values(spark):
    canonical = "0123abcd-0000-4000-8000-00000000cafe"
    variants = [
        canonical,
        canonical.upper(),
        f"{{{canonical}}}",
        f"urn:uuid:{canonical}",
        canonical.replace("-", ""),
    ]
    invalid = [
        "",
        f" {canonical}",
        f"{canonical}\n",
        canonical[:-1],
        canonical[:-1] + "g",
        f"URN:UUID:{canonical}",
    ]
    assert (
        evaluate_column(spark, canonical_uuid("x"), variants + invalid, "STRING")
        == [canonical] * 5 + [None] * 6
    )


def test_derived_uuids_are_valid_and_deterministic(spark):
    first, second, repeated = evaluate_column(
        spark, deterministic_uuid(F.col("x")), ["a", "b", "a"], "STRING"
    )
    assert first == repeated != second
    assert uuid.UUID(first).version == 3 and str(uuid.UUID(first)) == first


def _is_json_object(value: bytes) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(
            json.loads(value.decode(), parse_constant=reject_constant), dict
        )
    except ValueError:
        return False


def test_json_validation_matches_python_parser(spark):
    # Fuzz the parser with synthetic messages corrupted at random offsets.
    rng = random.Random(3)
    original = envelope("u", 1680000000000, task(7, "a\né") | {"tags": [1.5, None, {}]})
    mutations = [
        b"",
        b"\xc3",
        b"\t",
        b"NaN",
        b"\\u12",
        b"}]",
        b",{}",
        *(bytes([byte]) for byte in b'{}[]",:\\ 0-e.x'),
    ]
    values = []
    for _ in range(5000):
        start = rng.randrange(len(original) + 1)
        values.append(
            original[:start]
            + rng.choice(mutations)
            + original[start + rng.choice([0, 0, 1, 5, 999]) :]
        )
    is_parsed = parse_json_struct(
        F.col("x"), CapturedTable().envelope_schema
    ).isNotNull()
    valid_flags = evaluate_column(spark, is_parsed, values, "BINARY")
    assert [
        value
        for value, is_valid in zip(values, valid_flags)
        if is_valid != _is_json_object(value)
    ] == []
    assert 500 < sum(valid_flags) < 4500


@pytest.mark.parametrize(
    ("declared", "expected"),
    [
        ("BIGINT", [7, None, None, None, None, None]),
        ("DOUBLE", [7.0, 7.0, None, None, None, 1e30]),
        ("STRING", [None, None, "7", None, None, None]),
        ("BOOLEAN", [None, None, None, True, None, None]),
    ],
)
def test_json_scalars_are_not_coerced(spark, declared, expected):
    values = [
        f'{{"v": {scalar}}}'.encode()
        for scalar in ("7", "7.0", '"7"', "true", "null", 10**30)
    ]
    schema = StructType.fromDDL(f"v {declared}")
    cast_column = strict_cast(
        parse_json_struct(F.col("x"), schema)["v"], schema["v"].dataType
    )
    assert evaluate_column(spark, cast_column, values, "BINARY") == expected


@pytest.mark.parametrize("text", ["2023-02-30", "01/02/2023", "", "2023-02-01 10:00"])
def test_period_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        Period.parse("2023-01-01", text)


def test_period_is_inclusive_and_empty_when_reversed(spark):
    period = Period.parse("2024-02-28", "2024-03-01")
    reversed_period = Period.parse("2024-03-01", "2024-02-28")
    assert (period.days, spark.range(1).select(period.each_day()).count()) == (3, 3)
    assert (
        reversed_period.days,
        spark.range(1).select(reversed_period.each_day()).count(),
    ) == (0, 0)
