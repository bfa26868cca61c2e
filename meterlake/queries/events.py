"""Per-tenant event totals for sensors with an evaluated trigger."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.counts import compute_monthly_activity, count_events_per_sensor
from meterlake.periods import Period
from meterlake.plans.event_totals import GOLD_SCHEMA, append_event_totals
from meterlake.queries.dataset import EVENT_DAY, REPORT_YEAR, Dataset

DAY_AFTER_EVENT_DAY = Period.parse("2023-02-02")


def _run_event_totals_to_gold(dataset: Dataset, *periods: Period) -> DataFrame:
    gold_path = dataset.output("total_events")
    for period in periods:
        append_event_totals(dataset.catalog, dataset.source, period, gold_path)
    return dataset.spark.read.schema(GOLD_SCHEMA).parquet(gold_path)


def event_totals_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tenant's event total for one day and return the gold table."""
    return _run_event_totals_to_gold(Dataset(spark, data_dir), EVENT_DAY)


def event_totals_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after three daily runs; the third reruns the first day and appends duplicate rows."""
    return _run_event_totals_to_gold(
        Dataset(spark, data_dir), EVENT_DAY, DAY_AFTER_EVENT_DAY, EVENT_DAY
    )


def event_totals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report year in a single run and return the gold table."""
    return _run_event_totals_to_gold(Dataset(spark, data_dir), REPORT_YEAR)


def triggered_sensor_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one day's events for each sensor with an evaluated trigger."""
    dataset = Dataset(spark, data_dir)
    return count_events_per_sensor(
        dataset.catalog, dataset.read("sensor_events"), EVENT_DAY
    )


def tenant_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements and events per tenant and month of the report year."""
    dataset = Dataset(spark, data_dir)
    return compute_monthly_activity(
        dataset.catalog,
        dataset.read("measurements"),
        dataset.read("sensor_events"),
        REPORT_YEAR,
    )
