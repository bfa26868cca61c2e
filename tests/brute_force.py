"""Single-machine reference implementations of the time series computations. They share no code with the library."""

import math
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

HOUR_US = 3_600_000_000
TRAINING_WINDOW_US = 672 * HOUR_US


def records(table: pa.Table) -> list[dict]:
    """Return the rows as dicts, with timestamps as epoch microseconds."""

    def to_epoch_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_list(data_type):
            return pa.list_(to_epoch_type(data_type.value_type))
        return pa.int64() if pa.types.is_timestamp(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, to_epoch_type(field.type)) for field in table.schema])
    ).to_pylist()


def group_by_sensor(rows: list[dict], *order_by: str) -> dict[str, list[dict]]:
    grouped = defaultdict(list)
    for row in sorted(rows, key=lambda row: [row[name] for name in order_by]):
        grouped[row["sensor_id"]].append(row)
    return dict(grouped)


def points(data_dir: str) -> dict[str, list[tuple[int, float | None]]]:
    """Return each sensor's distinct timestamps in order, with the maximum finite value at each."""
    values = defaultdict(lambda: defaultdict(list))
    for row in records(
        pq.read_table(
            f"{data_dir}/measurements.parquet",
            columns=["sensor_id", "timestamp", "value"],
        )
    ):
        is_finite = row["value"] is not None and math.isfinite(row["value"])
        values[row["sensor_id"]][row["timestamp"]] += [row["value"]] * is_finite
    return {
        sensor: [(ds, max(ys, default=None)) for ds, ys in sorted(by_time.items())]
        for sensor, by_time in values.items()
    }


def get_non_null_points(
    series: list[tuple[int, float | None]], start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    valid_points = [(ds, y) for ds, y in series if start <= ds <= end and y is not None]
    return np.array([ds for ds, _ in valid_points], dtype=np.int64), np.array(
        [y for _, y in valid_points]
    )


def runs(diffs: list[float | None], threshold: float = 3) -> list[tuple[int, int]]:
    """Return the first and last index of each maximal run of diffs whose absolute value exceeds the threshold."""
    groups = groupby(
        range(len(diffs)),
        key=lambda index: diffs[index] is not None and abs(diffs[index]) > threshold,
    )
    return [
        (indices[0], indices[-1])
        for is_outlier, group in groups
        if is_outlier and (indices := list(group))
    ]


def anomalies(times: list[int], diffs: list[float | None]) -> list[tuple[int, int]]:
    return [
        (start, end)
        for start, end in runs(diffs)
        if end + 1 < len(times) and times[end] - times[start] >= 4 * HOUR_US
    ]


def build_fourier_features(times: np.ndarray) -> np.ndarray:
    days = np.asarray(times) / (24 * HOUR_US)
    frequencies = [k / 7 for k in range(1, 21)] + [1, 2, 3, 4]
    return np.column_stack(
        [
            trig_fn(math.tau * f * days)
            for f in frequencies
            for trig_fn in (np.sin, np.cos)
        ]
    )


def predict(model: dict, times: np.ndarray) -> np.ndarray:
    times = np.asarray(times)
    knots = np.array(model["knots"])
    knot_values = model["knot_values"]
    last_slope = (knot_values[-1] - knot_values[-2]) / (knots[-1] - knots[-2])
    first_slope = (knot_values[1] - knot_values[0]) / (knots[1] - knots[0])
    extrapolation = last_slope * np.maximum(
        times - knots[-1], 0
    ) + first_slope * np.minimum(times - knots[0], 0)
    return (
        np.interp(times, knots, knot_values)
        + extrapolation
        + build_fourier_features(times) @ np.array([*model["weekly"], *model["daily"]])
    )


def fit_linear_seasonal_model(times: np.ndarray, values: np.ndarray):
    """Fit a linear trend and Fourier terms by least squares, and return a function that predicts from timestamps."""

    def build_design_matrix(timestamps: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(timestamps)),
                (timestamps - times[0]) / TRAINING_WINDOW_US,
                build_fourier_features(timestamps),
            ]
        )

    coefficients = np.linalg.lstsq(build_design_matrix(times), values, rcond=1e-8)[0]
    return lambda timestamps: build_design_matrix(timestamps) @ coefficients


def rmse(errors: np.ndarray) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def covers_500_hours(times: np.ndarray) -> bool:
    return len(set(times // HOUR_US)) >= 500
