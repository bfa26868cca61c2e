"""Tests for the forecast queries against a brute-force reference and a least-squares baseline."""

import math
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest

from meterlake import schemas
from meterlake.operators import drill
from meterlake.operators.series import SeriesSet, to_readings
from meterlake.operators.skew import HOT_KEY_SETTING
from meterlake.plans.forecasting import Forecaster
from meterlake.queries import forecasts, forecasts_sql
from tests import brute_force
from tests.brute_force import (
    HOUR_US,
    TRAINING_WINDOW_US,
    group_by_sensor,
    covers_500_hours,
    predict,
    records,
    rmse,
    fit_linear_seasonal_model,
    get_non_null_points,
)
from tests.comparison import open_tables
from tests.helpers import (
    make_df,
    hour,
    make_measurement,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    if request.param == "sample":
        return request.getfixturevalue("medium_data")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_data")


def train_end(series):
    return max(ds for ds, _ in series if ds <= series[0][0] + TRAINING_WINDOW_US)


def get_forecast_timestamps(series):
    return range(
        train_end(series) + HOUR_US, train_end(series) + 337 * HOUR_US, HOUR_US
    )


def training(series):
    return get_non_null_points(series, series[0][0], train_end(series))


def trainable(data_dir):
    return {
        sensor: series
        for sensor, series in brute_force.points(data_dir).items()
        if len(training(series)[0]) >= 2
    }


class AccuracyTracker:
    """Track holdout errors of the model and a linear-trend least-squares baseline for series with enough coverage."""

    def __init__(self):
        self.model, self.straight = [], []

    def add(self, times, values, holdout):
        holdout = [
            (ds, y, yhat)
            for ds, y, yhat in holdout
            if y is not None and yhat is not None
        ]
        if holdout and covers_500_hours(times):
            test_times, actual, predicted = map(np.array, zip(*holdout))
            self.model += list(abs(actual - predicted))
            self.straight += list(
                abs(actual - fit_linear_seasonal_model(times, values)(test_times))
            )

    def check(self):
        assert np.median(self.model) <= 1.25 * np.median(self.straight)


def check_detection(rows_by_sensor, get_expected_fields):
    """Assert that forecasts cover exactly the time grid and fit well, and that labels follow the anomaly rule."""
    accuracy, anomaly_count = AccuracyTracker(), 0
    for rows in rows_by_sensor.values():
        series = [(row["ds"], row["y"]) for row in rows]
        (times, values), cutoff, horizon = (
            training(series),
            train_end(series),
            get_forecast_timestamps(series),
        )
        has_model = len(set(times)) >= 2
        on_grid = [has_model and (ds <= cutoff or ds in horizon) for ds, _ in series]
        assert [row["yhat"] is not None for row in rows] == on_grid

        residuals = [
            None if None in (row["y"], row["yhat"]) else row["y"] - row["yhat"]
            for row in rows
        ]
        bounds = [(None, None)] * len(rows)
        for first, last in brute_force.anomalies([ds for ds, _ in series], residuals):
            bounds[first : last + 1] = [(series[first][0], series[last][0])] * (
                last - first + 1
            )
            anomaly_count += 1
        for row, residual, (start, end) in zip(rows, residuals, bounds):
            assert row.items() >= get_expected_fields(residual, start, end).items()

        if covers_500_hours(times):
            train_residuals = [
                r
                for (ds, _), r in zip(series, residuals)
                if ds <= cutoff and r is not None
            ]
            assert (
                rmse(train_residuals)
                <= 1.01 * rmse(values - fit_linear_seasonal_model(times, values)(times))
                + 1e-9
            )
        accuracy.add(
            times,
            values,
            [(row["ds"], row["y"], row["yhat"]) for row in rows if row["ds"] > cutoff],
        )
    accuracy.check()
    assert anomaly_count


def test_scores_and_labels_every_point(spark, data_dir):
    rows_by_sensor = group_by_sensor(
        records(forecasts.forecast_anomalies_all_sensors(spark, data_dir).toArrow()),
        "ds",
    )
    points = {
        sensor: [(row["ds"], row["y"]) for row in rows]
        for sensor, rows in rows_by_sensor.items()
    }
    assert points == brute_force.points(data_dir)
    check_detection(
        rows_by_sensor,
        lambda residual, start, end: {
            "diff": residual,
            "in_anomaly": start is not None,
        },
    )


def test_scores_and_labels_every_csv_reading(spark, data_dir):
    scored_rows = records(
        forecasts.forecast_anomalies_from_csv(spark, data_dir).toArrow()
    )
    with open_tables(data_dir) as db:
        readings = records(db.sql(forecasts_sql.SERIES_CSV_LOAD).to_arrow_table())
    assert sorted(tuple(row.values())[:4] for row in scored_rows) == sorted(
        tuple(row.values()) for row in readings
    )
    check_detection(
        group_by_sensor(scored_rows, "ds", "line_no"),
        lambda residual, start, end: {"start_ts": start, "end_ts": end},
    )

    periods = records(forecasts.forecast_anomaly_periods(spark, data_dir).toArrow())
    period_key = itemgetter("sensor_id", "start_ts", "end_ts")
    assert {period_key(row): row["points"] for row in periods} == Counter(
        period_key(row) for row in scored_rows if row["start_ts"]
    )


def test_fitted_models_reproduce_forecasts_backtests_seasonality_and_changepoints(
    spark, data_dir
):
    def run_query(query, *sort_columns):
        return group_by_sensor(records(query(spark, data_dir).toArrow()), *sort_columns)

    models = run_query(forecasts.forecast_fit_models)
    predictions = run_query(forecasts.forecast_two_weeks, "ds")
    backtests = run_query(forecasts.forecast_backtest)
    changepoints = run_query(forecasts.forecast_trend_changepoints, "ds")
    seasonality = run_query(forecasts.forecast_weekly_habits, "weekday", "hour")
    expected = trainable(data_dir)
    assert (
        models.keys()
        == predictions.keys()
        == seasonality.keys()
        == expected.keys()
        >= backtests.keys() | changepoints.keys()
    )

    for sensor, series in expected.items():
        (model,), (times, values), horizon = (
            models[sensor],
            training(series),
            get_forecast_timestamps(series),
        )
        knots = model["knots"]
        assert (
            knots == sorted(set(knots))
            and len(knots) <= 27
            and (knots[0], knots[-1]) == (times[0], times[-1])
        )
        assert model["n_train"] == len(times)
        assert model["train_rmse"] == pytest.approx(
            rmse(values - predict(model, times)), abs=1e-6
        )
        assert model["train_rmse"] <= values.std() * 1.001 + 1e-9

        grid = [(ds, False) for ds, _ in series if ds < horizon[0] - HOUR_US + 1] + [
            (ds, True) for ds in horizon
        ]
        assert [(row["ds"], row["is_future"]) for row in predictions[sensor]] == grid
        yhat = [row["yhat"] for row in predictions[sensor]]
        np.testing.assert_allclose(
            yhat, predict(model, [ds for ds, _ in grid]), rtol=1e-6, atol=1e-4
        )

        test_times, actual = get_non_null_points(
            [point for point in series if point[0] in horizon], horizon[0], horizon[-1]
        )
        assert len(backtests.get(sensor, [])) == min(len(test_times), 1)
        for row in backtests.get(sensor, []):
            assert row["n_test"] == len(test_times)
            assert row["model_mae"] == pytest.approx(
                abs(actual - predict(model, test_times)).mean(), abs=1e-5
            )
            assert row["flat_mae"] == pytest.approx(
                abs(actual - values.mean()).mean(), abs=1e-5
            )

        week_times = (96 + np.arange(168)) * HOUR_US
        seasonal = brute_force.build_fourier_features(week_times) @ (
            model["weekly"] + model["daily"]
        )
        np.testing.assert_allclose(
            [row["seasonal"] for row in seasonality[sensor]], seasonal, atol=1e-6
        )

        slopes = np.diff(model["knot_values"]) / np.diff(knots) * 24 * HOUR_US
        assert [row["ds"] for row in changepoints.get(sensor, [])] == knots[1:-1]
        assert [
            row["slope_before"] for row in changepoints.get(sensor, [])
        ] == pytest.approx(slopes[:-1], abs=1e-6)
        assert [
            row["slope_after"] for row in changepoints.get(sensor, [])
        ] == pytest.approx(slopes[1:], abs=1e-6)


def test_rolling_refit_trains_on_four_weeks_before_cutoff(spark, data_dir):
    rows_by_sensor = group_by_sensor(
        records(forecasts.forecast_rolling_refit(spark, data_dir).toArrow()), "ds"
    )
    accuracy = AccuracyTracker()
    for sensor, series in brute_force.points(data_dir).items():
        rows, cutoffs = rows_by_sensor.pop(sensor, []), range(
            series[0][0] + TRAINING_WINDOW_US, series[-1][0], 336 * HOUR_US
        )
        assert [(row["ds"], row["y"]) for row in rows] == [
            point for point in series if point[0] > cutoffs.start
        ]
        for cutoff in cutoffs:
            times, values = get_non_null_points(
                series, cutoff - TRAINING_WINDOW_US, cutoff
            )
            scored_rows = [
                row for row in rows if cutoff < row["ds"] <= cutoff + cutoffs.step
            ]
            for row in scored_rows:
                assert (row["cutoff"], row["n_train"]) == (cutoff, len(times))
                assert (
                    math.isfinite(row["yhat"])
                    if len(times) >= 2
                    else row["yhat"] is None
                )
            accuracy.add(
                times,
                values,
                [(row["ds"], row["y"], row["yhat"]) for row in scored_rows],
            )
    assert not rows_by_sensor
    accuracy.check()


def compute_seasonal_value(h: float) -> float:
    return (
        20
        + 0.002 * h
        + 5 * math.sin(math.tau * h / 24)
        + 3 * math.cos(math.tau * h / 168)
    )


def make_forecaster(spark, **series):
    rows = [
        make_measurement(sensor, hour(h), y)
        for sensor, points in series.items()
        for h, y in points
    ]
    return Forecaster(SeriesSet(to_readings(make_df(spark, rows, schemas.MEASUREMENT))))


def test_detects_sustained_leak_and_ignores_brief_leak(spark):
    leak_series = [
        (h, compute_seasonal_value(h) + 10 * (800 <= h <= 807 or 900 <= h <= 902))
        for h in range(1080)
    ]
    points_df, anomalies_df = make_forecaster(spark, home=leak_series).detect()
    assert collect_sorted_rows(
        anomalies_df, "sensor_id", "start_ts", "end_ts", "points"
    ) == [("home", hour(800), hour(807), 8)]
    assert points_df.filter("yhat IS NULL").count() == 71


def test_fits_dense_series_on_all_points(spark):
    hours = np.sort(np.random.default_rng(5).uniform(0, 672, 120_000))
    models_df = make_forecaster(
        spark, dense=[(h, compute_seasonal_value(h)) for h in hours]
    ).models()
    ((n_train, train_rmse, converged),) = collect_sorted_rows(
        models_df, "n_train", "train_rmse", "converged"
    )
    assert n_train == len(hours) and train_rmse < 1e-4 and converged


def test_refit_drops_opposite_sign_deviations_within_a_minute(spark):
    def get_deviation(step: int) -> float:
        return (10 if step % 2 else -6) * (36_000 <= step <= 37_200)

    points = [
        (step / 120, compute_seasonal_value(step / 120) + get_deviation(step))
        for step in range(672 * 120)
    ]
    refitted_df = make_forecaster(
        spark, half_minutely=points
    ).models_without_anomalies()
    assert collect_sorted_rows(refitted_df, "n_dropped", "settled") == [(1201, True)]


def test_drill_detects_injected_faults_unless_interrupted_by_other_points(spark):
    holdout = [
        (672 + h, 10.1) for h in (*range(1, 49), 50, 60, 336, 337) if h != 27
    ] + [(699, None), (703.5, 99)]
    trials_df = make_forecaster(
        spark,
        flat=[(h, 10) for h in range(673)] + holdout,
        untrained=[(0, 1), (700, 1)],
    ).drill()
    alert_hours = {
        1: (24, 5, 16),
        2: (23, 12, 16),
        3: (2, 12, None),
        14: (1, None, None),
    }
    assert collect_sorted_rows(trials_df) == [
        ("flat", day, kind, points, alert_hour)
        for day, (points, step_hour, drift_hour) in alert_hours.items()
        for kind, alert_hour in {
            "absence": step_hour,
            "drift": drift_hour,
            "leak": step_hour,
            "none": None,
        }.items()
    ]
    assert collect_sorted_rows(drill.summary(trials_df))[1:] == [
        ("drift", 4, 2, 16),
        ("leak", 4, 3, 29 / 3),
        ("none", 4, 0, None),
    ]


def test_drill_agrees_with_linear_trend_baseline(spark, medium_data):
    rows = records(
        forecasts.forecast_detection_drill(spark, medium_data)
        .filter("kind = 'drift'")
        .toArrow()
    )
    trials = {(row["sensor_id"], row["day"]): row for row in rows}
    agreements = []
    for sensor, series in trainable(medium_data).items():
        (times, values), horizon = training(series), get_forecast_timestamps(series)
        for day in range(1, 15):
            hours = horizon[24 * (day - 1) : 24 * day]
            points = [(ds, y) for ds, y in series if hours[0] <= ds <= hours[-1]]
            drifted = {
                ds: y + 0.25 * (hours.index(ds) + 1)
                for ds, y in points
                if ds in hours and y is not None
            }
            row = trials.pop((sensor, day), {"points": 0})
            assert row["points"] == len(drifted)
            if drifted and covers_500_hours(times):
                test_times = np.array([ds for ds, _ in points])
                residuals = np.array(
                    [drifted.get(ds, math.nan) for ds in test_times]
                ) - fit_linear_seasonal_model(times, values)(test_times)
                alert_times = [
                    ds
                    for a, b in brute_force.runs(residuals)
                    for ds in test_times[a : b + 1]
                    if ds >= test_times[a] + 4 * HOUR_US
                ]
                agreements.append(
                    abs(
                        (hours.index(int(alert_times[0])) + 1 if alert_times else 99)
                        - (row["alert_hour"] or 99)
                    )
                    <= 3
                )
    assert not trials and np.mean(agreements) > 0.9


def test_hourly_means_are_exported_read_by_header_and_scored(spark, data_dir):
    scored_rows = records(
        forecasts.forecast_anomalies_from_hourly_export(spark, data_dir).toArrow()
    )
    with open_tables(data_dir) as db:
        means = records(db.sql(forecasts_sql.SERIES_CSV_EXPORT).to_arrow_table())
    assert sorted(tuple(row.values())[:3] for row in scored_rows) == sorted(
        tuple(row.values()) for row in means
    )
    check_detection(
        group_by_sensor(scored_rows, "ds"),
        lambda residual, start, end: {"in_anomaly": start is not None},
    )


def test_refit_excludes_leaks_and_fault_values(spark):
    clean = [(h, compute_seasonal_value(h)) for h in range(673)]
    contaminated = [
        (h, 65535 if h == 90 else y + 15 * (300 <= h < 340) - 9 * (h >= 660))
        for h, y in clean
    ]
    forecaster = make_forecaster(
        spark,
        clean=clean,
        spoilt=contaminated,
        single=[(0, 1)],
        wild=[(0, 0), (168, 99), (336, 0)],
    )
    refitted = group_by_sensor(records(forecaster.models_without_anomalies().toArrow()))
    (initial_model,) = group_by_sensor(records(forecaster.models().toArrow()))["spoilt"]

    test_hours = np.arange(673, 1009)
    times = int(hour(0).timestamp()) * 10**6 + test_hours * HOUR_US
    actual = np.array([compute_seasonal_value(h) for h in test_hours])
    assert refitted.keys() == {"clean", "spoilt", "wild"}
    assert (
        refitted["clean"][0].items()
        >= {"fits": 1, "n_dropped": 0, "settled": True}.items()
    )
    assert not refitted["wild"][0]["settled"]
    (model,) = refitted["spoilt"]
    assert (
        model["settled"]
        and model["n_train"] + model["n_dropped"] == 673
        and model["n_dropped"] < 150
    )
    assert (
        rmse(actual - predict(model, times))
        < 0.05
        < 10
        < rmse(actual - predict(initial_model, times))
    )


def test_refitted_models_converge_and_outperform_baseline(spark, medium_data):
    refitted = group_by_sensor(
        records(
            forecasts.forecast_refit_without_anomalies(spark, medium_data).toArrow()
        )
    )
    expected = trainable(medium_data)
    accuracy = AccuracyTracker()
    assert refitted.keys() == expected.keys()
    for sensor, series in expected.items():
        (model,), (times, values), horizon = (
            refitted[sensor],
            training(series),
            get_forecast_timestamps(series),
        )
        assert model["n_train"] + model["n_dropped"] == len(times)
        if covers_500_hours(times) and model["n_dropped"]:
            history = [point for point in series if point[0] <= times[-1]]
            eval_times = [ds for ds, _ in history]
            residuals = [
                None if y is None else y - yhat
                for (_, y), yhat in zip(history, predict(model, eval_times))
            ]
            n_anomalous = sum(
                last - first + 1
                for first, last in brute_force.anomalies(eval_times, residuals)
            )
            assert model["settled"] and n_anomalous <= model["n_dropped"]
            eval_times, actual = get_non_null_points(series, horizon[0], horizon[-1])
            accuracy.add(
                times, values, zip(eval_times, actual, predict(model, eval_times))
            )
    assert np.median(accuracy.model) < np.median(accuracy.straight)


@pytest.mark.parametrize("hot_rows", ["100000", "200"])
def test_detects_small_leak_only_above_per_sensor_noise_threshold(spark, hot_rows):
    rng = np.random.default_rng(3)
    leak_hours = range(800, 812)
    rows = [
        make_measurement(
            sensor,
            hour(h + 0.25 * (h > 700)),
            10 + noise * rng.uniform(-1, 1) + (h in leak_hours),
        )
        for sensor, noise in {"constant": 0.0, "quiet": 0.2, "noisy": 4.0}.items()
        for h in range(1000)
    ]
    with session_settings(spark, {HOT_KEY_SETTING: hot_rows}):
        anomalies = Forecaster(
            SeriesSet(to_readings(make_df(spark, rows, schemas.MEASUREMENT)))
        ).detect_by_own_error()
        anomalies = collect_sorted_rows(
            anomalies, "sensor_id", "start_ts", "end_ts", "points", "threshold"
        )
    period = hour(800.25), hour(811.25), len(leak_hours)
    assert anomalies == [
        ("constant", *period, 0.25),
        ("quiet", *period, pytest.approx(0.2 * 3**0.5, rel=0.1)),
    ]
