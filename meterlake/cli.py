"""Command-line interface for the jobs. See :mod:`meterlake.sources.config` for how to specify sources and topics."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake import schemas
from meterlake.functions.clock import HOUR, PLATFORM_ZONE
from meterlake.operators import catalog
from meterlake.operators.changes import CapturedTable
from meterlake.operators.messages import from_messages, to_messages
from meterlake.operators.registry import KPI_KEY, VALUE_KEY, KpiSettings
from meterlake.operators.runs import AnomalyRule
from meterlake.periods import Period
from meterlake.plans import lake_load
from meterlake.plans.daily_report import write_daily_report
from meterlake.plans.event_totals import append_event_totals
from meterlake.plans.kpi_backfill import KpiBackfill, registry_table, values_table
from meterlake.plans.mirror import CatalogMirror, Mirror
from meterlake.plans.series_exports import detect_csv_anomalies, detect_export_anomalies
from meterlake.queries import all_queries
from meterlake.session import build_session
from meterlake.sources.config import open_source, open_topic
from meterlake.sources.jdbc import JdbcSource, JdbcTable
from meterlake.sources.parquet import save_table
from meterlake.sources.series_csv import read_export_files
from meterlake.sources.tables import ConnectorSource, ConnectorTable, KeyedTable
from meterlake.streaming.alerts import live_forecast_alerts
from meterlake.streaming.change_rates import live_change_rates
from meterlake.streaming.job import LiveTable, StreamJob
from meterlake.streaming.readings import live_last_values, live_measurements
from meterlake.streaming.silences import SilenceRule, live_silence_alerts
from meterlake.streaming.topics import mirror_changes, quarantine_messages
from meterlake.streaming.totals import live_event_totals, live_kpi_counts

SHOWN_ROWS = 100
FACT_TABLES = ("measurements", "sensor_events")


def _write_and_show(df: DataFrame, output: str | None, *sort_columns: str) -> None:
    """Write the DataFrame to ``output`` if given, and show its first rows."""
    df = save_table(df, output) if output else df
    (df.orderBy(*sort_columns) if sort_columns else df).show(SHOWN_ROWS, truncate=False)


def _open_catalog(spark: SparkSession, args: Namespace) -> catalog.Catalog:
    return catalog.Catalog(open_source(spark, args.catalog))


def _open_target_table(
    spark: SparkSession,
    spec: str,
    table: str,
    keys: Sequence[str],
    lake_table_factory: Callable,
) -> KeyedTable:
    source = open_source(spark, spec)
    if isinstance(source, JdbcSource):
        return JdbcTable(source, table, keys)
    if isinstance(source, ConnectorSource):
        return ConnectorTable(source, table)
    return lake_table_factory(spark, f"{source.root}/{table}")


def _build_cdc_table(args: Namespace) -> CapturedTable:
    return CapturedTable(
        StructType.fromDDL(args.columns) if args.columns else schemas.TASK, args.key
    )


def _build_anomaly_rule(args: Namespace) -> AnomalyRule:
    return AnomalyRule(
        args.threshold, args.min_hours * HOUR, getattr(args, "include_open", False)
    )


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _run_fact_stream(
    spark: SparkSession,
    args: Namespace,
    table: str,
    build_live_table: Callable[[DataFrame], LiveTable],
) -> None:
    """Run a streaming job on facts in the ``publish`` format. Invalid messages go to ``<output>/quarantine``."""
    messages = open_topic(spark, args.topic).subscribe()
    schema = schemas.TABLES[table]
    writer = quarantine_messages(
        messages,
        schema,
        f"{args.output}/quarantine",
        f"{args.output}/quarantine-checkpoint",
    )
    quarantine = writer.trigger(
        **({"processingTime": args.every} if args.every else {"availableNow": True})
    ).start()
    try:
        _run_streaming_job(
            build_live_table(from_messages(messages, schema).drop("message_key")).job,
            args,
        )
        quarantine.awaitTermination()
    finally:
        quarantine.stop()


def list_tenants(spark: SparkSession, args: Namespace) -> None:
    """List the tenants by name, with their number."""
    _write_and_show(
        catalog.list_tenants(_open_catalog(spark, args)), args.output, "name"
    )


def backfill_kpis(spark: SparkSession, args: Namespace) -> None:
    """Write each tenant's daily measurement counts as KPI values, and update the KPI registry."""
    job = KpiBackfill(
        _open_catalog(spark, args),
        open_source(spark, args.facts),
        _open_target_table(
            spark,
            args.registry,
            "kpi",
            KPI_KEY,
            partial(registry_table, buckets=args.buckets),
        ),
        _open_target_table(
            spark,
            args.values,
            "kpi_values",
            VALUE_KEY,
            partial(values_table, buckets=args.buckets),
        ),
        KpiSettings(args.owner, tuple(args.exclude), zone=args.zone),
    )
    _write_and_show(job.run(Period(args.start, args.end)).report, args.output, "tenant")


def event_totals(spark: SparkSession, args: Namespace) -> None:
    """Append each tenant's event totals for a day or date range to a gold table."""
    period = Period(args.day, args.through or args.day)
    append_event_totals(
        _open_catalog(spark, args),
        open_source(spark, args.facts),
        period,
        args.gold,
        args.format,
    )


def daily_report(spark: SparkSession, args: Namespace) -> None:
    """Write each tenant's daily measurement count and event total for a date range."""
    facts = open_source(spark, args.facts)
    period = Period(args.start, args.end)
    write_daily_report(
        _open_catalog(spark, args), facts, period, args.output, args.exclude
    )


def snapshot_catalog(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the catalog to the lake as a denormalized sensor table."""
    lake_load.snapshot_catalog(_open_catalog(spark, args), args.output)


def load_facts(spark: SparkSession, args: Namespace) -> None:
    """Load a fact table, or a date range of it, into the lake, partitioned by day."""
    period = args.day and Period(args.day, args.through or args.day)
    lake_load.load_facts(
        open_source(spark, args.facts), args.table, args.output, period
    )


def mirror(spark: SparkSession, args: Namespace) -> None:
    """Replicate a source table to the lake by applying its CDC messages."""
    table = _build_cdc_table(args)
    if args.catalog_table:
        target = CatalogMirror(
            spark,
            args.output,
            args.catalog_table,
            args.catalog_format,
            table,
            args.buckets,
        )
    else:
        target = Mirror(spark, args.output, table, args.buckets, args.view)
    _run_streaming_job(
        mirror_changes(
            open_topic(spark, args.topic).subscribe(),
            target,
            f"{target.state}/checkpoint",
        ),
        args,
    )


def detect_anomalies(spark: SparkSession, args: Namespace) -> None:
    """Forecast each sensor in the CSV files from its first four weeks, and write the forecasts and anomalies."""
    if args.strict:
        tables = detect_export_anomalies(
            read_export_files(spark, args.exports),
            args.output,
            _build_anomaly_rule(args),
        )
    else:
        tables = detect_csv_anomalies(
            spark, args.exports, args.output, _build_anomaly_rule(args), args.multi_line
        )
    _write_and_show(tables.anomalies, None, "sensor_id", "start_ts")


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a fact table to a topic as JSON messages, keyed by sensor."""
    open_topic(spark, args.topic).publish(
        to_messages(open_source(spark, args.facts).read(args.table), "sensor_id")
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Upsert measurements from a topic into a lake table, so a resent reading replaces the stored one."""
    _run_fact_stream(
        spark, args, "measurements", partial(live_measurements, location=args.output)
    )


def follow_kpis(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each tenant's daily measurement counts from a measurements topic."""
    settings = KpiSettings(excluded=tuple(args.exclude), zone=args.zone)
    build_counts = partial(
        live_kpi_counts,
        catalog=_open_catalog(spark, args),
        settings=settings,
        location=args.output,
    )
    _run_fact_stream(spark, args, "measurements", build_counts)


def follow_events(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each tenant's daily event totals from an events topic."""
    build_totals = partial(
        live_event_totals, catalog=_open_catalog(spark, args), location=args.output
    )
    _run_fact_stream(spark, args, "sensor_events", build_totals)


def follow_last_values(spark: SparkSession, args: Namespace) -> None:
    """Track each sensor's latest timestamp and value from a measurements topic."""
    _run_fact_stream(
        spark,
        args,
        "measurements",
        partial(live_last_values, location=args.output, buckets=args.buckets),
    )


def follow_change_rates(spark: SparkSession, args: Namespace) -> None:
    """Track change counts, affected rows and maximum lag per day and operation from a CDC topic."""
    _run_streaming_job(
        live_change_rates(
            open_topic(spark, args.topic).subscribe(),
            args.output,
            _build_cdc_table(args),
        ).job,
        args,
    )


def alert(spark: SparkSession, args: Namespace) -> None:
    """Score a measurements topic against forecasts refitted weekly, and publish the alerts to another topic."""
    settings = {
        "rule": _build_anomaly_rule(args),
        "topic": open_topic(spark, args.alerts),
        "buckets": args.buckets,
    }
    _run_fact_stream(
        spark,
        args,
        "measurements",
        partial(live_forecast_alerts, location=args.output, **settings),
    )


def alert_silences(spark: SparkSession, args: Namespace) -> None:
    """Monitor a measurements topic, and publish an alert when a regularly reporting sensor stops or resumes."""
    rule = SilenceRule(args.silent_hours * HOUR)
    topic = open_topic(spark, args.alerts)
    build_alerts = partial(
        live_silence_alerts,
        location=args.output,
        topic=topic,
        rule=rule,
        buckets=args.buckets,
    )
    _run_fact_stream(spark, args, "measurements", build_alerts)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables, show the result and optionally write it."""
    _write_and_show(all_queries()[args.name](spark, args.data_dir), args.output)


def _day(text: str) -> date:
    try:
        return Period.parse(text).start
    except ValueError:
        raise ArgumentTypeError(
            f"{text!r} is not a real date written yyyy-MM-dd"
        ) from None


OPTIONS = {
    "catalog": {"help": "source of the tenants, devices, sensors and triggers"},
    "facts": {"help": "source of the measurements and events"},
    "registry": {"help": "lake folder, database or connector that holds the table kpi"},
    "values": {
        "help": "lake folder, database or connector that holds the table kpi_values"
    },
    "gold": {"help": "location of the gold table"},
    "exports": {
        "help": "CSV files with timestamp and value columns, and a sensor_id column or a sensor's name"
    },
    "strict": {
        "action": "store_true",
        "help": "accept only lines of exactly 'yyyy-MM-dd HH:mm:ss,value'",
    },
    "multi-line": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "topic": {"help": "a topic's folder, or a JSON file that describes the topic"},
    "alerts": {"help": "the topic for the alerts"},
    "output": {"help": "location of the results"},
    "table": {"choices": FACT_TABLES, "default": FACT_TABLES[0]},
    "start": {"type": _day, "help": "the first day"},
    "end": {"type": _day, "help": "the last day"},
    "day": {"type": _day},
    "through": {"type": _day, "help": "the last day, if more than one"},
    "owner": {"help": "name of the tenant that owns the KPIs"},
    "exclude": {
        "nargs": "*",
        "default": [],
        "metavar": "TENANT",
        "help": "tenants that get no KPI",
    },
    "zone": {"default": PLATFORM_ZONE, "help": "zone whose midnight stamps a day"},
    "format": {"default": "parquet", "help": "format of the gold table"},
    "threshold": {
        "type": float,
        "default": AnomalyRule.threshold,
        "help": "distance from the forecast",
    },
    "min-hours": {
        "type": float,
        "default": AnomalyRule.min_duration / HOUR,
        "help": "how long a run must last",
    },
    "silent-hours": {
        "type": float,
        "default": SilenceRule.silence / HOUR,
        "help": "how long a silence must last",
    },
    "include-open": {
        "action": "store_true",
        "help": "also report runs that have not ended",
    },
    "columns": {
        "help": "the source table's columns as DDL; by default the task table's"
    },
    "key": {"default": "id", "help": "the source table's key column"},
    "view": {"help": "keep a view of this name that shows the mirror to SQL"},
    "catalog-table": {
        "help": "keep the rows in this catalog table, whose format has MERGE INTO"
    },
    "catalog-format": {"default": "delta", "help": "format of that catalog table"},
    "buckets": {
        "type": int,
        "default": 8,
        "help": "hash buckets of the tables kept by key, about one per 256 MB",
    },
    "every": {"help": "keep running with a batch per interval, such as '1 minute'"},
}

# Maps each command to its (required, optional) options.
COMMANDS = {
    list_tenants: ("catalog", "output"),
    snapshot_catalog: ("catalog output", ""),
    load_facts: ("facts output", "table day through"),
    backfill_kpis: (
        "catalog facts registry values start end owner",
        "exclude zone buckets output",
    ),
    daily_report: ("catalog facts start end output", "exclude"),
    event_totals: ("catalog facts day gold", "through format"),
    detect_anomalies: (
        "exports output",
        "threshold min-hours include-open strict multi-line",
    ),
    publish: ("facts topic", "table"),
    mirror: (
        "topic output",
        "columns key view catalog-table catalog-format buckets every",
    ),
    ingest: ("topic output", "every"),
    alert: ("topic alerts output", "threshold min-hours buckets every"),
    alert_silences: ("topic alerts output", "silent-hours buckets every"),
    follow_kpis: ("topic catalog output", "exclude zone every"),
    follow_events: ("topic catalog output", "every"),
    follow_last_values: ("topic output", "buckets every"),
    follow_change_rates: ("topic output", "columns key every"),
    query: ("", "output"),
}


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry, using the handler's docstring as help text."""
    parser = ArgumentParser(
        prog="meterlake", description="Spark jobs for a multi-tenant IoT data lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, (required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in required.split():
            subparser.add_argument(f"--{name}", required=True, **OPTIONS[name])
        for name in optional.split():
            subparser.add_argument(f"--{name}", **OPTIONS[name])
    subparsers.choices["query"].add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME"
    )
    subparsers.choices["query"].add_argument("data_dir", metavar="DATA_DIR")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
