"""Tests for change data capture (CDC). Messages are synthetic, and some are deliberately malformed."""

import json

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from meterlake import schemas
from meterlake.operators.changes import CapturedTable
from meterlake.plans.mirror import CatalogMirror, Mirror
from meterlake.queries.changes import cdc_inferred_message_table
from meterlake.sources.merge_table import MergeTable
from meterlake.streaming.topics import mirror_changes
from tests.helpers import (
    FileStreamFeeder,
    envelope,
    make_df,
    message,
    collect_sorted_rows,
    task,
)

CHANGE_LOG = [
    message(offset, value)
    for offset, value in enumerate(
        [
            envelope("c", 100, task(1, "a")),
            envelope("r", 110, task(2, "b")),
            envelope("u", 300, task(1, "a2")),
            envelope("d", 310, task(2, "b")),
            None,
            envelope("d", 320, {"id": 9}),
            envelope("u", 330, task(3, "c")),
            envelope("u", 200, task(1, "late")),
            envelope("c", 340, task(2, "b2")),
            b"{cut",
        ]
    )
]
EXPECTED_FINAL_ROWS = [(1, "u", 200, "late"), (2, "c", 340, "b2"), (3, "u", 330, "c")]


def tasks(mirror):
    return collect_sorted_rows(mirror.read(), "id", "op", "at", "task_name")


def test_stream_resumes_from_checkpoint_and_ignores_replayed_messages(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "feed", "change_messages")
    location = f"{tmp_path}/mirror"

    def consume(messages):
        feeder.deliver(messages)
        mirror_changes(
            feeder.stream, Mirror(spark, location, buckets=3), f"{tmp_path}/checkpoint"
        ).catch_up()
        return tasks(Mirror(spark, location))

    assert consume(CHANGE_LOG[:6]) == [(1, "u", 300, "a2")]
    assert consume([CHANGE_LOG[1], CHANGE_LOG[0], CHANGE_LOG[9]]) == [
        (1, "u", 300, "a2")
    ]
    assert consume(CHANGE_LOG[6:]) == EXPECTED_FINAL_ROWS
    assert collect_sorted_rows(Mirror(spark, location).quarantined()) == [
        (0, 9, "bad_json", b"{cut")
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from("cud"), st.integers(1, 4)), min_size=12, max_size=25
    ),
    st.randoms(),
)
def test_out_of_order_batches_match_sequential_replay(
    spark, tmp_path_factory, changes, rng
):
    expected = {}
    for offset, (op, id) in enumerate(changes):
        expected[id] = None if op == "d" else (id, op, -offset, str(offset))
    log = [
        message(offset, envelope(op, -offset, task(id, str(offset))))
        for offset, (op, id) in enumerate(changes)
    ]
    deliveries = log + rng.sample(log, 5)
    rng.shuffle(deliveries)

    mirror = Mirror(spark, str(tmp_path_factory.mktemp("mirror")))
    for start in range(3):
        mirror.apply_messages(make_df(spark, deliveries[start::3], schemas.MESSAGE))
    assert tasks(mirror) == sorted(filter(None, expected.values()))


def test_seed_rejects_nulls_and_retains_rows_until_changed(spark, tmp_path):
    mirror = Mirror(spark, str(tmp_path))
    schema = schemas.TABLES["task_mirror"]
    mirror.seed(
        make_df(spark, [(999, "c", id, "u", "seed", "t") for id in (1, 8, 9)], schema)
    )
    with pytest.raises(Exception, match="task_name must not be null"):
        mirror.seed(make_df(spark, [(1, "c", 7, "u", None, "t")], schema))
    for _ in range(2):
        mirror.apply_messages(make_df(spark, CHANGE_LOG, schemas.MESSAGE))
        assert tasks(mirror) == [*EXPECTED_FINAL_ROWS, (8, "c", 999, "seed")]


def test_mirror_bootstraps_from_parquet_table_and_deletes_are_visible_in_sql(
    spark, tmp_path
):
    schema = schemas.TABLES["task_mirror"]
    location = f"{tmp_path}/tasks"
    make_df(
        spark, [(999, "c", id, "u", "seed", "t") for id in (8, 9)], schema
    ).write.parquet(location)
    mirror = Mirror(spark, location, buckets=3, name="adopted_tasks")
    assert collect_sorted_rows(spark.sql("SELECT id FROM adopted_tasks")) == [
        (8,),
        (9,),
    ]
    mirror.apply_messages(make_df(spark, CHANGE_LOG, schemas.MESSAGE))
    new_session_df = spark.newSession().sql("SELECT * FROM adopted_tasks")
    assert new_session_df.columns == schema.names and collect_sorted_rows(
        new_session_df, "id"
    ) == [(1,), (2,), (3,), (8,)]
    assert tasks(Mirror(spark, location)) == [
        *EXPECTED_FINAL_ROWS,
        (8, "c", 999, "seed"),
    ]
    deletes = [message(100 + id, envelope("d", 1, {"id": id})) for id in range(9)]
    mirror.apply_messages(make_df(spark, deletes, schemas.MESSAGE))
    assert collect_sorted_rows(spark.sql("SELECT id FROM adopted_tasks")) == []


def test_catalog_mirror_merge_resolves_but_is_unsupported_on_parquet(spark, tmp_path):
    mirror = CatalogMirror(
        spark, str(tmp_path), "mirror_without_merge", format="parquet"
    )
    assert mirror.read().columns == schemas.TABLES["task_mirror"].names
    with pytest.raises(Exception, match="MERGE INTO TABLE"):
        mirror.apply_messages(make_df(spark, CHANGE_LOG, schemas.MESSAGE))


def test_catalog_mirror_merge_statement_keeps_latest_change(
    spark, tmp_path, monkeypatch
):
    """Run the statement in DuckDB because no built-in Spark format supports MERGE INTO."""
    db = duckdb.connect()

    def upsert_in_duckdb(table, rows, deletes="false"):
        db.register("batch", rows.select(table.schema.names).toArrow())
        db.sql(f"CREATE TABLE IF NOT EXISTS {table.name} AS FROM batch LIMIT 0")
        db.sql(table.merge_statement(deletes).format(offered="batch").replace("`", '"'))

    monkeypatch.setattr(MergeTable, "upsert", upsert_in_duckdb)
    mirror = CatalogMirror(spark, str(tmp_path), "merged", format="parquet")
    mirror.seed(
        make_df(spark, [(999, "c", 1, "u", "seed", "t")], schemas.TABLES["task_mirror"])
    )
    for messages in (CHANGE_LOG[:6], CHANGE_LOG[6:], CHANGE_LOG[:4]):
        mirror.apply_messages(make_df(spark, messages, schemas.MESSAGE))
    assert (
        db.sql('SELECT id, op, "at", task_name FROM merged ORDER BY id').fetchall()
        == EXPECTED_FINAL_ROWS
    )
    assert db.table("merged").columns == schemas.TABLES["task_mirror"].names


def test_mirror_supports_custom_schema_and_key(spark, tmp_path):
    table = CapturedTable(
        StructType.fromDDL(
            "code STRING NOT NULL, value DOUBLE, active BOOLEAN NOT NULL"
        ),
        "code",
    )
    images = [
        {"code": "a", "active": True},
        {"code": "b", "value": 2, "active": False},
        {"code": "c", "active": 1},
    ]
    values = [
        *[envelope("c", 1, image) for image in images],
        envelope("d", 2, {"code": "z"}),
    ]
    mirror = Mirror(spark, str(tmp_path), table)
    mirror.apply_messages(
        make_df(
            spark, [message(*entry) for entry in enumerate(values)], schemas.MESSAGE
        )
    )
    assert collect_sorted_rows(mirror.read()) == [
        (1, "c", "a", None, True),
        (1, "c", "b", 2.0, False),
    ]
    assert collect_sorted_rows(mirror.quarantined(), "offset", "reason") == [
        (2, "missing_field")
    ]


@pytest.mark.parametrize("columns", ["id BIGINT, op STRING", "code STRING"])
def test_cdc_table_rejects_missing_key_or_reserved_column_names(spark, columns):
    with pytest.raises(ValueError):
        CapturedTable(StructType.fromDDL(columns))


def _drop_nulls(value):
    if isinstance(value, dict):
        return {
            key: _drop_nulls(member)
            for key, member in value.items()
            if member is not None
        }
    return (
        [_drop_nulls(element) for element in value]
        if isinstance(value, list)
        else value
    )


def test_schema_inference_preserves_all_message_fields(spark, small_data):
    expected = {}
    for partition, offset, value in collect_sorted_rows(
        spark.read.parquet(f"{small_data}/change_messages.parquet"),
        "partition",
        "offset",
        "value",
    ):
        try:
            expected[partition, offset] = _drop_nulls(
                json.loads((value or b"").decode())
            )
        except ValueError:
            continue
    actual = collect_sorted_rows(
        cdc_inferred_message_table(spark, small_data), "partition", "offset", "message"
    )
    assert [
        ((partition, offset), _drop_nulls(row)) for partition, offset, row in actual
    ] == list(expected.items())
