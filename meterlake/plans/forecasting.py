"""Train a model on each series' first four weeks, forecast it, and detect sustained deviations from the forecast."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import DAY, HOUR, elapsed_micros, floor_div, to_micros
from meterlake.functions.values import finite_or_null, coalesce_zero
from meterlake.operators import drill, forecast
from meterlake.operators.anomalies import (
    apply_series_thresholds,
    label_rows,
    detect_sustained_anomalies,
)
from meterlake.operators.regression import ModelSettings
from meterlake.operators.runs import AnomalyRule
from meterlake.operators.series import TRAINING_SPAN, SeriesSet, in_training, to_points
from meterlake.operators.skew import Lookup, Transform
from meterlake.operators.training import fit_models, fit_without_anomalies
from meterlake.sources.workspace import materialize

# Maximum time from a series' first reading to the end of its forecast, with the default settings.
FORECAST_SPAN = TRAINING_SPAN + forecast.HORIZON_HOURS * HOUR


class DetectionResult(NamedTuple):
    """The points or readings with forecasts and anomaly labels (``rows``), and the anomaly intervals (``anomalies``)."""

    rows: DataFrame
    anomalies: DataFrame


@dataclass(frozen=True)
class Forecaster:
    """Forecasting for a set of time series.

    Readings with the same timestamp are merged into one point, unless ``tie_break`` names a column to order them by,
    in which case each reading is used individually for training and scoring.
    """

    series: SeriesSet
    settings: ModelSettings = ModelSettings()
    training_span: timedelta = TRAINING_SPAN
    horizon_hours: int = forecast.HORIZON_HOURS
    tie_break: str | None = None

    def models(self) -> DataFrame:
        """Fit one model per series that has values at two or more training timestamps."""
        return self.series.named(self._fit())

    def models_without_anomalies(self, rule: AnomalyRule = AnomalyRule()) -> DataFrame:
        """Refit the models with anomalies excluded from the training data."""
        return self.series.named(self._fit(partial(fit_without_anomalies, rule=rule)))

    def forecast_from(self, models: DataFrame) -> DataFrame:
        """Forecast from saved models, at the training timestamps and each hourly step after them (``is_future``)."""
        model_lookup = Lookup.of(
            self.series.unnamed(models).select(
                "series", "train_end", *forecast.COEFFICIENTS
            )
        )
        training_times = self.series.joined(
            lambda readings: self._training(readings).select("series", "ds").distinct(),
            model_lookup,
        )
        history = training_times.withColumn("is_future", F.lit(False))
        # Each model explodes into hundreds of rows, so repartition even a small model table across all cores.
        parallelism = models.sparkSession.sparkContext.defaultParallelism
        partitioned_models = (
            model_lookup.table.repartition(parallelism, "series")
            if model_lookup.is_small
            else model_lookup.table
        )
        future = forecast.future_grid(
            partitioned_models, self.horizon_hours
        ).withColumn("is_future", F.lit(True))
        predictions = forecast.predict(history.unionByName(future), self.settings)
        return self.series.named(
            predictions.select("series", "ds", "is_future", "yhat")
        )

    def detect(self, rule: AnomalyRule = AnomalyRule()) -> DetectionResult:
        """Detect anomalies at training timestamps and on the hourly forecast grid. Other rows are unscored and end runs."""
        scorable = (F.col("ds") <= F.col("train_end")) | forecast.on_future_grid(
            self.horizon_hours
        )
        with_models = self._with_models(self._points, "train_end", how="left")
        predictions = forecast.predict(with_models, self.settings, scorable)
        residual = F.col("y") - F.col("yhat")
        order_by = ["ds", self.tie_break] if self.tie_break else ["ds"]
        flagged = predictions.withColumn("diff", residual).withColumn(
            "flagged", rule.flags()
        )
        # The first of several consecutive unflagged rows is enough to end a run, so the rest skip the next shuffle.
        prev_flagged = F.lag("flagged", default=True).over(
            Window.partitionBy("series", "slice").orderBy(order_by)
        )
        marked = flagged.withColumn("telling", F.col("flagged") | prev_flagged)
        scored = materialize(
            marked.drop("first_ds", "train_end", "diff"), "scored"
        ).withColumn("diff", residual)
        anomalies = materialize(
            detect_sustained_anomalies(scored.filter("telling"), rule, self.tie_break),
            "anomalies",
        )
        labelled = label_rows(scored.filter("flagged"), anomalies, self.tie_break).drop(
            "first_row", "last_row"
        )
        unflagged = scored.filter("NOT flagged").withColumn("in_anomaly", F.lit(False))
        return DetectionResult(
            self.series.named(
                labelled.unionByName(unflagged, allowMissingColumns=True).drop(
                    "slice", "flagged", "telling"
                )
            ),
            self.series.named(anomalies.drop("first_row", "last_row")),
        )

    def detect_by_own_error(
        self,
        rmse_factor: float = 3.0,
        min_threshold: float = 0.25,
        min_duration: timedelta = AnomalyRule.min_duration,
    ) -> DataFrame:
        """Detect post-training anomalies using a per-model ``threshold`` of ``rmse_factor`` times the training RMSE.

        Thresholds are at least ``min_threshold``, because a constant series has zero error. Every point within the
        horizon is scored, even off the hourly grid. A run that is still ongoing at the last point is not reported.
        """
        holdout = self._with_models(self._held_out, "train_end", "train_rmse").filter(
            self._within_horizon()
        )
        threshold = F.greatest(rmse_factor * F.col("train_rmse"), F.lit(min_threshold))
        scored = forecast.predict(
            holdout.withColumn("threshold", threshold), self.settings
        )
        return self.series.named(
            apply_series_thresholds(
                scored.withColumn("diff", F.col("y") - F.col("yhat")), min_duration
            )
        )

    def backtest(self) -> DataFrame:
        """Compute the mean absolute error of each model and its training-mean baseline on the hourly forecast grid."""
        holdout = self._with_models(self._held_out, "train_end", "train_mean")
        test_points = holdout.filter(
            forecast.on_future_grid(self.horizon_hours) & F.isnotnull("y")
        )
        metrics = (
            forecast.predict(test_points, self.settings)
            .groupBy("series")
            .agg(
                F.count("*").alias("n_test"),
                F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("model_mae"),
                F.avg(F.abs(F.col("y") - F.col("train_mean"))).alias("flat_mae"),
            )
        )
        return self.series.named(metrics)

    def drill(
        self, rule: AnomalyRule = AnomalyRule(), faults: drill.Faults = drill.FAULTS
    ) -> DataFrame:
        """Inject each fault into each forecast day of each series, and report the hour at which the rule alerts."""
        holdout = self._with_models(self._held_out, "train_end").filter(
            self._within_horizon()
        )
        scorable = forecast.on_future_grid(self.horizon_hours) & F.isnotnull("y")
        return self.series.named(
            drill.trials(
                forecast.predict(holdout, self.settings, scorable), rule, faults
            )
        )

    def coverage(self) -> DataFrame:
        """Count each series' training points, and its later points that are on, off or beyond the forecast grid."""
        is_training = self._in_training()
        on_grid = forecast.on_future_grid(self.horizon_hours)
        beyond_horizon = elapsed_micros(
            "train_end", "ds"
        ) > self.horizon_hours * to_micros(HOUR)
        train_end = F.max(F.when(is_training, F.col("ds")))

        def count_coverage(points: DataFrame) -> DataFrame:
            return points.groupBy(
                "series", F.col("first_ds").alias("train_start"), "train_end"
            ).agg(
                F.count_if(is_training).alias("training"),
                (F.count_if(is_training & F.isnotnull("y")) >= 2).alias("trainable"),
                F.count_if(on_grid).alias("on_grid"),
                F.count_if(~(is_training | on_grid | beyond_horizon)).alias("off_grid"),
                F.count_if(beyond_horizon).alias("beyond"),
            )

        def count_with_window(readings: DataFrame) -> DataFrame:
            points = self._points(readings)
            return count_coverage(
                points.withColumn(
                    "train_end", train_end.over(Window.partitionBy("series"))
                )
            )

        def count_with_join(readings: DataFrame) -> DataFrame:
            train_ends = Lookup.of(
                readings.groupBy("series").agg(train_end.alias("train_end"))
            )
            return count_coverage(
                train_ends.join_to(self._points(readings), ["series"])
            )

        return self.series.named(
            self.series.apply(count_with_window, for_hot=count_with_join)
        )

    def rolling(self, refit_interval: timedelta = 14 * DAY) -> DataFrame:
        """Forecast every post-training point, each from a model refitted at the last ``cutoff`` before it.

        Cutoff k is ``k * refit_interval`` after the end of initial training. Its model is fitted on the training span
        that ends there. ``n_train`` counts that model's training values; with fewer than two, ``yhat`` is null.
        """
        elapsed = elapsed_micros("first_ds", "ds")
        step = to_micros(refit_interval)
        span = to_micros(self.training_span)
        prev_cutoff_index = floor_div(elapsed - span - 1, step)
        cutoff = F.timestamp_micros(
            F.unix_micros("first_ds") + span + F.col("window") * step
        )

        def refit(readings: DataFrame, hot: bool = False) -> DataFrame:
            first_window = F.greatest(prev_cutoff_index + 1, F.lit(0))
            last_window = floor_div(elapsed, step)
            windows = F.when(
                first_window <= last_window, F.sequence(first_window, last_window)
            )
            training_points = self._points(readings.filter("y IS NOT NULL")).withColumn(
                "window", F.explode(windows)
            )
            return fit_models(
                training_points.filter(cutoff < F.col("last_ds")),
                ["series", "window"],
                self.settings,
                hot,
            )

        def get_holdout_points(readings: DataFrame) -> DataFrame:
            return self._points(readings.filter(~self._in_training())).withColumn(
                "window", prev_cutoff_index
            )

        self.series.store()
        models = Lookup.of(
            self.series.apply(
                refit, ["first_ds", "last_ds", "slice"], partial(refit, hot=True)
            )
        )
        with_models = self.series.joined(get_holdout_points, models, ["window"], "left")
        return self.series.named(
            forecast.predict(with_models, self.settings).select(
                "series",
                "ds",
                "y",
                cutoff.alias("cutoff"),
                coalesce_zero("n_train").alias("n_train"),
                "yhat",
            )
        )

    def _in_training(self) -> Column:
        return in_training(self.training_span)

    def _within_horizon(self) -> Column:
        return elapsed_micros("train_end", "ds") <= self.horizon_hours * to_micros(HOUR)

    def _points(self, readings: DataFrame) -> DataFrame:
        return readings if self.tie_break else to_points(readings)

    def _training(self, readings: DataFrame) -> DataFrame:
        return self._points(
            readings.filter(self._in_training()).select(
                "series", "slice", "ds", finite_or_null("y").alias("y")
            )
        )

    def _held_out(self, readings: DataFrame) -> DataFrame:
        in_forecast_span = in_training(self.training_span + self.horizon_hours * HOUR)
        return self._points(readings.filter(in_forecast_span & ~self._in_training()))

    def _fit(self, fit_fn: Callable[..., DataFrame] = fit_models) -> DataFrame:
        def train(readings: DataFrame, hot: bool = False) -> DataFrame:
            return fit_fn(self._training(readings), settings=self.settings, hot=hot)

        return self.series.apply(train, for_hot=partial(train, hot=True)).filter(
            "knots IS NOT NULL"
        )

    def _with_models(
        self, transform: Transform, *model_columns: str, how: str = "inner"
    ) -> DataFrame:
        """Fit the models, and join their coefficients and ``model_columns`` to a second pass over the readings."""
        self.series.store()
        models = Lookup.of(
            self._fit().select("series", *model_columns, *forecast.COEFFICIENTS)
        )
        return self.series.joined(transform, models, how=how)
