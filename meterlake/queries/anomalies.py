"""Weekly baselines and anomalies, where a sensor deviates from its baseline by more than 3 for at least four hours."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import anomalies
from meterlake.operators.baseline import (
    with_weekday_and_hour,
    compute_robust_baselines,
    compute_weekly_baselines,
)
from meterlake.operators.series import TRAINING_SPAN
from meterlake.queries.dataset import Dataset

SWEEP_THRESHOLDS = (3, 5, 10, 20)
SWEEP_HOURS = (4, 24)


def weekly_baseline_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline level and range for every hour of the week, from its first 28 days."""
    series = Dataset(spark, data_dir).series(TRAINING_SPAN)
    return series.named(with_weekday_and_hour(compute_weekly_baselines(series)))


def robust_weekly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine weekly baselines iteratively, so that leaks and absences during training do not bias them."""
    series = Dataset(spark, data_dir).series(TRAINING_SPAN)
    return series.named(with_weekday_and_hour(compute_robust_baselines(series)))


def anomaly_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomaly with its start, end, point count and maximum deviation from the baseline."""
    return anomalies.detect_baseline_anomalies(Dataset(spark, data_dir).series())


def anomaly_intervals_own_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies using a per-sensor threshold of five times the median absolute residual."""
    return anomalies.detect_adaptive_anomalies(Dataset(spark, data_dir).series())


def anomaly_ongoing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensors whose deviation from the baseline still exceeds the threshold at their latest reading."""
    return anomalies.find_ongoing_runs(Dataset(spark, data_dir).series())


def anomaly_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point with its baseline, residual and anomaly label."""
    return anomalies.label_points(Dataset(spark, data_dir).series())


def anomaly_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each combination of threshold and minimum duration would raise."""
    return anomalies.sweep_anomaly_rules(
        Dataset(spark, data_dir).series(), SWEEP_THRESHOLDS, SWEEP_HOURS
    )


def anomaly_event_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when the platform's own alarms fired for each anomaly."""
    dataset = Dataset(spark, data_dir)
    return anomalies.count_overlapping_events(
        anomalies.detect_baseline_anomalies(dataset.series()),
        dataset.read("sensor_events"),
    )


def anomaly_device_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each device's overlapping anomalies into episodes."""
    dataset = Dataset(spark, data_dir)
    return anomalies.merge_device_anomalies(
        anomalies.detect_baseline_anomalies(dataset.series()), dataset.catalog.sensors
    )


def anomaly_top_sensors_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's top ten sensors by total anomaly duration, to prioritize homes for inspection."""
    dataset = Dataset(spark, data_dir)
    return anomalies.get_top_anomalous_sensors(
        anomalies.detect_baseline_anomalies(dataset.series()), dataset.catalog
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each sensor's absolute residuals after the training period."""
    return anomalies.compute_residual_quantiles(Dataset(spark, data_dir).series())
