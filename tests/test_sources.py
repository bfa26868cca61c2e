import uuid
from datetime import datetime

import pytest

from meterlake import schemas
from meterlake.operators.catalog import Catalog, list_tenants
from meterlake.sources import series_csv
from meterlake.sources.jdbc import JdbcSource, JdbcTable
from meterlake.sources.tables import (
    ConnectorSource,
    ConnectorTable,
    FileSource,
    SchemaMismatch,
)
from tests.helpers import make_df, hour, collect_sorted_rows, session_settings


@pytest.fixture
def database(spark):
    """Return the JDBC URL of an in-memory Derby database in the Spark JVM. No server or open port is needed."""
    source = JdbcSource(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    statements = [
        "CREATE TABLE tenant (id INT PRIMARY KEY, uuid VARCHAR(40), name VARCHAR(40), plan VARCHAR(9))",
        "INSERT INTO tenant VALUES (1, 'a', 'north ', 'paid'), (5, 'b', 'Süd', 'free'), (90, 'c', 'd''or', 'paid')",
        "CREATE TABLE registry (uuid VARCHAR(40) PRIMARY KEY, name VARCHAR(40), tenant_id BIGINT,"
        " time_period VARCHAR(9), operation VARCHAR(9), timezone VARCHAR(40), date_last_value_reported TIMESTAMP,"
        " last_value_reported VARCHAR(9), note VARCHAR(9))",
        "INSERT INTO registry (uuid, name, note) VALUES ('a', 'old', 'kept'), ('b', 'other', 'kept')",
    ]
    with source.transaction() as connection:
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
    return source.url


def test_file_source_validates_schema_and_widens_types(spark, tmp_path):
    make_df(
        spark, [("n", 1, "u", 0)], "NAME STRING, id INT, uuid STRING, extra INT"
    ).write.orc(f"{tmp_path}/tenant.orc")
    make_df(spark, [("1",)], "id STRING").write.orc(f"{tmp_path}/device.orc")
    source = FileSource(spark, str(tmp_path), "orc")
    assert source.read("tenant").dtypes == [
        ("id", "bigint"),
        ("uuid", "string"),
        ("name", "string"),
    ]
    with pytest.raises(
        SchemaMismatch, match="device: id is string, not bigint; uuid is missing"
    ):
        source.read("device")


def test_connector_options_are_passed_to_reader_and_writer(spark, tmp_path):
    source = ConnectorSource(
        spark, "parquet", {"tenant": {"path": str(tmp_path)}}, {"compression": "gzip"}
    )
    table = ConnectorTable(source, "tenant")
    table.upsert(make_df(spark, [(1, "u", "north")], schemas.TENANT))
    assert collect_sorted_rows(table.read()) == [(1, "u", "north")]
    assert list(tmp_path.glob("*.gz.parquet"))


def test_jdbc_source_supports_partitioned_reads_and_custom_queries(spark, database):
    partitioned_source = JdbcSource(spark, database, partitions=3)
    query_source = JdbcSource(
        spark,
        database,
        queries={"tenant": "SELECT * FROM tenant WHERE plan = 'paid'"},
        partitions=2,
    )
    assert partitioned_source.read("tenant").rdd.getNumPartitions() == 3
    assert collect_sorted_rows(list_tenants(Catalog(partitioned_source))) == [
        ("Süd", 3),
        ("d'or", 3),
        ("north ", 3),
    ]
    assert collect_sorted_rows(list_tenants(Catalog(query_source))) == [
        ("d'or", 2),
        ("north ", 2),
    ]
    with pytest.raises(SchemaMismatch, match="tenant_id is missing"):
        JdbcSource(spark, database, tables={"device": "tenant"}).read("device")


def test_jdbc_upsert_is_atomic_and_drops_staging_table(spark, database):
    source = JdbcSource(spark, database, tables={"kpi": "registry"})
    registry = JdbcTable(source, "kpi", ["uuid"])
    rows = [
        ("a", "new", 1, None, None, None, hour(5), "7"),
        ("c", None, None, "DAILY", None, None, None, None),
    ]
    for _ in range(2):
        registry.upsert(make_df(spark, rows, schemas.KPI))
    with pytest.raises(Exception, match="truncation"):
        registry.upsert(
            make_df(spark, [("a", "lost"), ("d", "too long" * 9)], schemas.KPI)
        )

    assert collect_sorted_rows(registry.read()) == [
        rows[0],
        ("b", "other", *[None] * 6),
        rows[1],
    ]
    assert collect_sorted_rows(source.load("kpi"), "uuid", "note") == [
        ("a", "kept"),
        ("b", "kept"),
        ("c", None),
    ]
    assert (
        spark.read.jdbc(database, "sys.systables")
        .filter("tablename LIKE 'STAGING%'")
        .count()
        == 0
    )


def test_csv_reader_handles_varying_columns_quoting_and_timestamp_formats(
    spark, tmp_path
):
    # The last lines of the first file are deliberately corrupted.
    files = {
        "plain.csv": "timestamp,value\n2023-03-26 02:30:00,1.5\n2023-03-27 00:00,12,5\ntimestamp,value\n2023-02-30,1",
        "other.csv": '\ufeffValue,note,"timestamp"\r\n"1.5","a, ""b""",2023-03-26T02:30:00Z\r\nNaN,,2023-03-27T00:00',
        "many.csv": 'sensor_id,timestamp,value\n"x,y",2023-03-26 02:30:00.000,15e-1\n"x,y",2023-03-27,',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    for multi_line in (False, True):
        readings_df, malformed_df = series_csv.read_by_header(
            spark, str(tmp_path), multi_line
        )
        expected = [
            (2, datetime(2023, 3, 26, 2, 30), 1.5),
            (3, datetime(2023, 3, 27), None),
        ]
        assert collect_sorted_rows(readings_df) == [
            (sensor, *row) for sensor in ("other", "plain", "x,y") for row in expected
        ]
        assert collect_sorted_rows(malformed_df, "line_no", "fields") == [
            (5, ["2023-02-30", "1"])
        ]
    (tmp_path / "wrong.csv").write_text("time,value")
    with pytest.raises(Exception, match="wrong.csv needs a header"):
        series_csv.read_by_header(spark, str(tmp_path))


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines = ["timestamp,value", "", *[f"2023-01-01 00:00:00,{i}" for i in range(3000)]]
    (tmp_path / "big.one.csv").write_text("\r\n".join(lines))
    (tmp_path / "small.csv").write_text("timestamp,value\n")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "7000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = collect_sorted_rows(series_csv.read_export_files(spark, str(tmp_path)))
    assert actual == [("big.one", n, line) for n, line in enumerate(lines, 1)] + [
        ("small", 1, "timestamp,value")
    ]


def test_lines_are_classified_as_reading_header_or_malformed(spark):
    lines = [
        "timestamp,value",
        "2023-03-26 02:30:00,-1.5",
        "2023-03-26 03:00:00,12,5",
        "2023-02-30 00:00:00,1",
        "",
    ]
    lines_df = make_df(
        spark,
        [("s", line_no, line) for line_no, line in enumerate(lines, 1)],
        schemas.EXPORT_LINE,
    )
    assert collect_sorted_rows(series_csv.readings(lines_df)) == [
        ("s", 2, datetime(2023, 3, 26, 2, 30), -1.5),
        ("s", 3, datetime(2023, 3, 26, 3), None),
    ]
    assert collect_sorted_rows(series_csv.get_malformed_lines(lines_df)) == [
        ("s", 4, lines[3]),
        ("s", 5, ""),
    ]
