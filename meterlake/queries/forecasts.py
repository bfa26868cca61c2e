"""Queries for time series exports, forecast models and forecast-based anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import drill
from meterlake.operators.forecast import COEFFICIENTS, trend_changepoints, weekly_habits
from meterlake.operators.series import (
    TRAINING_SPAN,
    compute_hourly_means,
    training_points,
)
from meterlake.plans.forecasting import FORECAST_SPAN, Forecaster
from meterlake.plans.series_exports import (
    detect_csv_anomalies,
    detect_export_anomalies,
    load_exports,
    quarantine_lines,
)
from meterlake.queries.dataset import Dataset
from meterlake.sources.parquet import save_table
from meterlake.sources.series_csv import read_hourly_csv, write_hourly_csv


def series_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings from the CSV exports into one typed table, quarantining malformed lines."""
    dataset = Dataset(spark, data_dir)
    return load_exports(dataset.read("series_export"), dataset.output("exports"))


def series_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export lines that are neither a reading nor a header, by file and line number."""
    dataset = Dataset(spark, data_dir)
    return quarantine_lines(dataset.read("series_export"), dataset.output("exports"))


def series_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sensor's hourly means to CSV and read them back."""
    dataset = Dataset(spark, data_dir)
    write_hourly_csv(
        compute_hourly_means(dataset.read("measurements")), dataset.output("hourly")
    )
    return read_hourly_csv(spark, dataset.output("hourly"))


def forecast_anomalies_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported reading with its forecast and the bounds of its anomaly interval, if any."""
    dataset = Dataset(spark, data_dir)
    return detect_export_anomalies(
        dataset.read("series_export"), dataset.output("exports")
    ).forecasts


def forecast_anomaly_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per interval in which an export deviates from its forecast, with its readings and peak."""
    dataset = Dataset(spark, data_dir)
    return detect_export_anomalies(
        dataset.read("series_export"), dataset.output("exports")
    ).anomalies


def forecast_anomalies_from_hourly_export(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Export each sensor's hourly means to CSV, read them back by header, and add forecasts and anomaly flags."""
    dataset = Dataset(spark, data_dir)
    write_hourly_csv(
        compute_hourly_means(dataset.read("measurements")), dataset.output("hourly")
    )
    forecasts_df, _ = detect_csv_anomalies(
        spark, dataset.output("hourly"), dataset.output("detection"), multi_line=True
    )
    return forecasts_df.select(
        "sensor_id", "ds", "y", "yhat", F.isnotnull("start_ts").alias("in_anomaly")
    )


def forecast_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set: the points in each sensor's first 28 days."""
    series = Dataset(spark, data_dir).series(TRAINING_SPAN)
    return series.named(
        series.apply(training_points, carried=["first_ds"]).select(
            "series", "ds", "y", "first_ds"
        )
    )


def forecast_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's points that can be scored, fall off the forecast grid or lie beyond the horizon."""
    return Forecaster(Dataset(spark, data_dir).series()).coverage()


def forecast_fit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a trend and seasonality model per sensor, returning its coefficients and training RMSE."""
    dataset = Dataset(spark, data_dir)
    models_df = save_table(
        Forecaster(dataset.series(TRAINING_SPAN)).models(), dataset.output("models")
    )
    return models_df.select("sensor_id", "n_train", *COEFFICIENTS, "train_rmse")


def forecast_two_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sensor from its saved model over the training period and a 336-hour horizon."""
    dataset = Dataset(spark, data_dir)
    forecaster = Forecaster(dataset.series(TRAINING_SPAN))
    return forecaster.forecast_from(
        save_table(forecaster.models(), dataset.output("models"))
    )


def forecast_anomalies_all_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the anomaly intervals and return all sensor points with their forecasts and anomaly flags."""
    dataset = Dataset(spark, data_dir)
    points_df, anomalies_df = Forecaster(dataset.series()).detect()
    save_table(anomalies_df, dataset.output("anomalies"))
    return points_df.select("sensor_id", "ds", "y", "yhat", "diff", "in_anomaly")


def forecast_anomalies_own_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a sensor's absolute residual stays above three times its model's training error."""
    return Forecaster(
        Dataset(spark, data_dir).series(FORECAST_SPAN)
    ).detect_by_own_error()


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's forecast error with a training-mean baseline over the two weeks after training."""
    return Forecaster(Dataset(spark, data_dir).series(FORECAST_SPAN)).backtest()


def forecast_detection_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure detection latency for synthetic leak, drift and absence anomalies injected into each forecast day."""
    dataset = Dataset(spark, data_dir)
    trials_df = save_table(
        Forecaster(dataset.series(FORECAST_SPAN)).drill(), dataset.output("trials")
    )
    save_table(drill.summary(trials_df), dataset.output("summary"))
    return trials_df


def forecast_rolling_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every point after training, refitting the models every 14 days on a rolling 28-day window."""
    return Forecaster(Dataset(spark, data_dir).series()).rolling()


def forecast_trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's trend changepoints with the slope per day before and after each one."""
    return trend_changepoints(
        Forecaster(Dataset(spark, data_dir).series(TRAINING_SPAN)).models(),
        ["sensor_id"],
    )


def forecast_weekly_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additive seasonal component of each sensor's model for every hour of the week."""
    return weekly_habits(
        Forecaster(Dataset(spark, data_dir).series(TRAINING_SPAN)).models(),
        ["sensor_id"],
    )


def forecast_refit_without_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each sensor's model without its training anomalies and save it with a comparison to the original fit."""
    dataset = Dataset(spark, data_dir)
    return save_table(
        Forecaster(dataset.series(TRAINING_SPAN)).models_without_anomalies(),
        dataset.output("models"),
    )
