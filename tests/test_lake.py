from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from meterlake.sources.lake import (
    RETAINED_SNAPSHOTS,
    UNPARTITIONED,
    Batch,
    LakeTable,
    PartitionSpec,
    open_table,
)
from meterlake.sources.parquet import PartitionedAppendLog, save_table
from meterlake.sources.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tests.helpers import make_df, collect_sorted_rows

TABLE_SCHEMA = "id BIGINT, date DATE NOT NULL, text STRING NOT NULL"
MAY, JUNE = date(2023, 5, 1), date(2023, 6, 1)
PARTITION_SPECS = [
    UNPARTITIONED,
    PartitionSpec.by_day(),
    PartitionSpec.by_month(),
    PartitionSpec.by_hash("id", 4),
]


def open_lake_table(spark, location, partition_spec=PartitionSpec.by_day()):
    return LakeTable(spark, str(location), TABLE_SCHEMA, ["id", "date"], partition_spec)


def create_populated_table(
    spark, location, rows, partition_spec=PartitionSpec.by_day()
):
    table = open_lake_table(spark, location, partition_spec)
    table.upsert(make_df(spark, rows, TABLE_SCHEMA))
    return table


@pytest.mark.parametrize("layout", PARTITION_SPECS, ids=lambda spec: spec.name)
def test_upsert_replaces_rows_by_key_including_null_keys(spark, tmp_path, layout):
    table = create_populated_table(
        spark,
        tmp_path,
        [(1, MAY, "old"), (None, MAY, "old"), (1, JUNE, "kept")],
        layout,
    )
    table.upsert(
        make_df(
            spark,
            [(1, MAY, "new"), (None, MAY, "new"), (2, MAY, "added")],
            TABLE_SCHEMA,
        )
    )
    expected = [
        (None, MAY, "new"),
        (1, MAY, "new"),
        (1, JUNE, "kept"),
        (2, MAY, "added"),
    ]
    assert (
        collect_sorted_rows(open_lake_table(spark, tmp_path, layout).read()) == expected
    )
    assert (
        collect_sorted_rows(open_table(spark, str(tmp_path)), "id", "date", "text")
        == expected
    )
    assert sorted(open_table(spark, str(tmp_path)).columns) == ["date", "id", "text"]


def test_table_is_repartitioned_when_partition_spec_changes(spark, tmp_path):
    create_populated_table(
        spark,
        tmp_path,
        [(id, MAY, "old") for id in range(20)],
        PartitionSpec.by_hash("id", 3),
    )
    table = create_populated_table(
        spark, tmp_path, [(7, MAY, "new")], PartitionSpec.by_hash("id", 5)
    )
    assert collect_sorted_rows(table.read()) == [
        (id, MAY, "new" if id == 7 else "old") for id in range(20)
    ]


def test_upsert_merges_rows_with_null_partition_value(spark, tmp_path):
    schema = "id BIGINT, date DATE, text STRING"
    table = LakeTable(
        spark, str(tmp_path), schema, ["id", "date"], PartitionSpec.by_month()
    )
    for text in ("old", "new"):
        table.upsert(make_df(spark, [(1, None, text), (1, MAY, text)], schema))
    assert collect_sorted_rows(table.read()) == [(1, None, "new"), (1, MAY, "new")]


def test_upsert_rewrites_only_affected_partitions_with_snapshot_isolation(
    spark, tmp_path
):
    table = create_populated_table(
        spark, tmp_path, [(1, MAY, "old"), (1, JUNE, "kept")]
    )
    before_df = table.read()
    table.upsert(make_df(spark, [(1, MAY, "new")], TABLE_SCHEMA))

    shared_files = set(before_df.inputFiles()) & set(table.read().inputFiles())
    assert [Path(file).parent.name for file in shared_files] == ["date=2023-06-01"]
    assert collect_sorted_rows(before_df, "text") == [("kept",), ("old",)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = create_populated_table(spark, tmp_path, [(1, MAY, "old")])
    with pytest.raises(Exception, match="Column text must not be null"):
        table.upsert(make_df(spark, [(1, MAY, "new"), (2, JUNE, None)], TABLE_SCHEMA))
    assert collect_sorted_rows(open_lake_table(spark, tmp_path).read()) == [
        (1, MAY, "old")
    ]


def test_upsert_is_idempotent_per_stream_and_batch_id(spark, tmp_path):
    table = create_populated_table(spark, tmp_path, [])
    for text, batch in [
        ("a", Batch("x", 0)),
        ("b", Batch("x", 1)),
        ("again", Batch("x", 1)),
        ("c", Batch("y", 0)),
    ]:
        open_lake_table(spark, tmp_path).upsert(
            make_df(spark, [(hash(text), MAY, text)], TABLE_SCHEMA), batch
        )
    assert collect_sorted_rows(table.read(), "text") == [("a",), ("b",), ("c",)]


def test_writer_expires_only_its_own_old_snapshots(spark, tmp_path):
    create_populated_table(spark, tmp_path, [(0, MAY, "earlier run")])
    previous_run_files = set(tmp_path.rglob("*"))
    table = create_populated_table(spark, tmp_path, [(0, JUNE, "never touched again")])
    for row_id in range(1, RETAINED_SNAPSHOTS + 4):
        table.upsert(make_df(spark, [(row_id, MAY, "")], TABLE_SCHEMA))
    assert table.read().count() == RETAINED_SNAPSHOTS + 5 and previous_run_files <= set(
        tmp_path.rglob("*")
    )
    assert (
        len(list(tmp_path.rglob("date=2023-05-01")))
        == len(list(tmp_path.rglob("*.json")))
        == RETAINED_SNAPSHOTS + 1
    )


def test_merge_fails_on_concurrent_commit_without_overwriting_it(spark, tmp_path):
    table = create_populated_table(spark, tmp_path, [(1, MAY, "first")])

    def merge_with_concurrent_write(existing_df, updates_df):
        create_populated_table(spark, tmp_path, [(2, MAY, "other")])
        return updates_df

    with pytest.raises(FileExistsError):
        table.merge(
            make_df(spark, [(3, MAY, "lost")], TABLE_SCHEMA),
            merge_with_concurrent_write,
        )
    assert collect_sorted_rows(table.read(), "text") == [("first",), ("other",)]


def test_save_table_writes_plain_parquet_and_fails_if_path_exists(spark, tmp_path):
    assert collect_sorted_rows(save_table(spark.range(2), f"{tmp_path}/result")) == [
        (0,),
        (1,),
    ]
    with pytest.raises(Exception, match="already exists"):
        save_table(spark.range(5, 6), f"{tmp_path}/result")
    assert collect_sorted_rows(spark.read.load(f"{tmp_path}/result")) == [(0,), (1,)]


def test_append_log_reads_only_requested_partitions(spark, tmp_path):
    df = make_df(spark, [(1, MAY, "a"), (2, JUNE, "b")], TABLE_SCHEMA)
    append_log = PartitionedAppendLog(spark, str(tmp_path), df.schema, "date")
    assert collect_sorted_rows(append_log.read()) == []
    append_log.append(df)
    assert [
        Path(file).parent.name
        for file in append_log.read(like=df.filter("id = 2")).inputFiles()
    ] == [f"date={JUNE}"]
    assert (
        collect_sorted_rows(spark.read.load(str(tmp_path)), *df.columns)
        == collect_sorted_rows(append_log.read())
        == collect_sorted_rows(df)
    )


def test_direct_read_of_table_root_fails_instead_of_combining_snapshots(
    spark, tmp_path
):
    create_populated_table(spark, tmp_path, [(1, MAY, "old")]).upsert(
        make_df(spark, [(1, MAY, "new")], TABLE_SCHEMA)
    )
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.load(str(tmp_path))


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "outside").removeprefix("file:"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "inside").removeprefix("file:"))
        assert scoped_dir.is_dir()
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
