import json
import math
from pathlib import Path

import pytest
from meterlake.cli import main
from meterlake.queries import all_queries, catalog_sql, events_sql
from meterlake.sources.lake import open_table
from tests.comparison import assert_matches_sql
from tests.helpers import hour, collect_sorted_rows

# These message values are deliberately corrupted.
INVALID_PAYLOAD_REASONS = {
    b'{"tenant_id": "t", "sens': "bad_json",
    b"": "bad_json",
    b"\xff": "bad_encoding",
    b"{}": "missing_field",
}


def run(command: str, *args, **options) -> None:
    flags = [
        token
        for name, value in options.items()
        for token in (f"--{name.replace('_', '-')}", str(value))
    ]
    main([command, *map(str, args), *flags])


def test_list_tenants_and_snapshot_catalog_read_configured_source(
    spark, awkward_data, tmp_path, capsys
):
    config_path = tmp_path / "catalog.json"
    config_path.write_text(json.dumps({"kind": "files", "root": awkward_data}))
    run("list-tenants", catalog=config_path, output=tmp_path / "tenants")
    assert "NO_DEVICES" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.load(f"{tmp_path}/tenants"), catalog_sql.TENANT_LISTING, awkward_data
    )
    run("snapshot-catalog", catalog=config_path, output=tmp_path / "flat")
    assert_matches_sql(
        spark.read.load(f"{tmp_path}/flat"),
        catalog_sql.CATALOG_SNAPSHOT_TO_LAKE,
        awkward_data,
    )


def test_backfill_kpis_writes_to_lake_and_rejects_invalid_dates(
    spark, awkward_data, tmp_path, capsys
):
    paths = {
        "catalog": awkward_data,
        "facts": awkward_data,
        "registry": tmp_path,
        "values": tmp_path,
    }
    run(
        "backfill-kpis",
        **paths,
        owner="PLATFORM_OWNER",
        start="2023-03-06",
        end="2023-03-07",
        exclude="SAME_UUID",
    )
    assert "TM_NO_DEVICES" in capsys.readouterr().out
    assert [
        open_table(spark, f"{tmp_path}/{name}").count()
        for name in ("kpi", "kpi_values")
    ] == [5, 10]

    with pytest.raises(SystemExit):
        run(
            "backfill-kpis",
            **paths,
            owner="PLATFORM_OWNER",
            start="2023-02-30",
            end="2023-03-07",
        )
    assert "not a real date" in capsys.readouterr().err


def test_fact_tables_require_only_four_string_key_columns(
    spark, awkward_data, tmp_path
):
    for table, device_column in {
        "measurements": "device_id",
        "sensor_events": "entity_id",
    }.items():
        facts_df = spark.read.parquet(f"{awkward_data}/{table}.parquet")
        keys_df = facts_df.selectExpr(
            "string(date) AS date", "tenant_id", device_column, "sensor_id"
        )
        keys_df.write.parquet(f"{tmp_path}/keys/{table}.parquet")

    def run_jobs(facts_dir, out_dir):
        options = {
            "catalog": awkward_data,
            "facts": facts_dir,
            "start": "2023-02-01",
            "end": "2023-03-07",
        }
        run(
            "backfill-kpis",
            **options,
            registry=out_dir,
            values=out_dir,
            owner="PLATFORM_OWNER",
            output=out_dir / "report",
        )
        run("daily-report", **options, output=out_dir / "daily")
        return [
            collect_sorted_rows(open_table(spark, f"{out_dir}/{name}"))
            for name in ("report", "kpi_values", "daily")
        ]

    key_only_results = run_jobs(tmp_path / "keys", tmp_path / "narrow")
    assert key_only_results == run_jobs(awkward_data, tmp_path / "wide")
    assert [len(rows) for rows in key_only_results] == [6, 6 * 35, 6 * 35]
    assert all(any(row[column] for row in key_only_results[2]) for column in (2, 3))


def test_events_are_loaded_and_aggregated_from_lake(spark, awkward_data, tmp_path):
    config_path = tmp_path / "lake.json"
    config_path.write_text(json.dumps({"kind": "lake", "root": str(tmp_path)}))
    run(
        "load-facts",
        facts=awkward_data,
        table="sensor_events",
        output=tmp_path / "sensor_events",
    )
    run(
        "event-totals",
        catalog=awkward_data,
        facts=config_path,
        day="2023-02-01",
        gold=tmp_path / "gold",
        format="orc",
    )
    assert_matches_sql(
        spark.read.orc(f"{tmp_path}/gold"),
        events_sql.EVENT_TOTALS_TO_GOLD,
        awkward_data,
    )


def quarantined(spark, output: Path) -> dict[bytes, str]:
    return dict(
        collect_sorted_rows(spark.read.load(f"{output}/quarantine"), "value", "reason")
    )


@pytest.mark.parametrize("flags", [["--include-open"], ["--include-open", "--strict"]])
def test_detects_anomalies_in_csv_files(spark, tmp_path, flags):
    lines = [
        f"{hour(h):%Y-%m-%d %H:%M:%S},{5 * math.sin(math.tau * h / 24) + 2 * (h >= 797):.3f}"
        for h in range(800)
    ]
    (tmp_path / "home.csv").write_text("\n".join(["timestamp,value", "cut li", *lines]))
    output = tmp_path / "out"
    run(
        "detect-anomalies",
        *flags,
        exports=tmp_path / "*.csv",
        output=output,
        threshold=1,
        min_hours=2,
    )

    bounds = [hour(h).replace(tzinfo=None) for h in (797, 799)]
    anomalies_df = open_table(spark, f"{output}/anomalies")
    assert collect_sorted_rows(anomalies_df, "sensor_id", "start_ts", "end_ts") == [
        ("home", *bounds)
    ]
    assert collect_sorted_rows(
        open_table(spark, f"{output}/quarantine"), "line_no"
    ) == [(2,)]
    assert open_table(spark, f"{output}/forecasts").count() == 800


def test_query_command_writes_result(spark, awkward_data, tmp_path):
    run("query", "tenant_fleet_counts", awkward_data, output=tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        catalog_sql.TENANT_FLEET_COUNTS,
        awkward_data,
    )


def test_documented_queries_match_available_queries():
    doc_lines = (
        (Path(__file__).parents[1] / "docs" / "queries.md").read_text().splitlines()
    )
    documented = [line for line in doc_lines if line.startswith("| `")]
    assert documented == [
        f"| `{name}` | {query.__doc__} |" for name, query in all_queries().items()
    ]
