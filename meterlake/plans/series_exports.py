"""Jobs that load CSV exports into a typed table and detect anomalies in them."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import utc_to_ntz, ntz_to_utc
from meterlake.operators.runs import AnomalyRule
from meterlake.operators.series import SeriesSet
from meterlake.plans.forecasting import Forecaster
from meterlake.sources import series_csv
from meterlake.sources.parquet import save_table

READING_COLUMNS = ["sensor_id", "line_no", "ds", "y"]


class AnomalyTables(NamedTuple):
    """The saved output tables: readings with their forecasts, and one row per anomaly."""

    forecasts: DataFrame
    anomalies: DataFrame


def quarantine_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the malformed lines of two-column exports to ``<output_dir>/quarantine``."""
    return save_table(series_csv.get_malformed_lines(lines), f"{output_dir}/quarantine")


def load_exports(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the readings of two-column exports to ``<output_dir>/series``, and quarantine malformed lines."""
    quarantine_lines(lines, output_dir)
    return save_table(series_csv.readings(lines), f"{output_dir}/series")


def detect_export_anomalies(
    lines: DataFrame, output_dir: str, rule: AnomalyRule = AnomalyRule()
) -> AnomalyTables:
    """Load two-column exports, forecast each sensor, and write ``forecasts`` and ``anomalies`` under ``output_dir``."""
    return _detect_anomalies(load_exports(lines, output_dir), output_dir, rule)


def detect_csv_anomalies(
    spark: SparkSession,
    path: str,
    output_dir: str,
    rule: AnomalyRule = AnomalyRule(),
    multi_line: bool = False,
) -> AnomalyTables:
    """Like :func:`detect_export_anomalies`, for any CSV files that :func:`series_csv.read_by_header` can read."""
    readings, malformed = series_csv.read_by_header(spark, path, multi_line)
    save_table(malformed, f"{output_dir}/quarantine")
    return _detect_anomalies(
        save_table(readings, f"{output_dir}/series"), output_dir, rule
    )


def _detect_anomalies(
    readings: DataFrame, output_dir: str, rule: AnomalyRule
) -> AnomalyTables:
    """Detect anomalies in the exports' local time, since seasonality follows local time, and save the results.

    Timestamps are modelled as is, so every day has 24 hours. Readings with duplicate timestamps are kept separate and
    ordered by line number.
    """
    series = SeriesSet(readings.withColumn("ds", ntz_to_utc(F.col("ds"))), stored=True)
    scored, anomalies = Forecaster(series, tie_break="line_no").detect(rule)
    bounds = {name: utc_to_ntz(name) for name in ("start_ts", "end_ts")}
    forecasts = scored.withColumns({"ds": utc_to_ntz("ds"), **bounds}).select(
        *READING_COLUMNS, "yhat", *bounds
    )
    return AnomalyTables(
        save_table(forecasts, f"{output_dir}/forecasts"),
        save_table(anomalies.withColumns(bounds), f"{output_dir}/anomalies"),
    )
