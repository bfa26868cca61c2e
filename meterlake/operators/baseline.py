"""Weekly baselines: a simple, explainable forecast of a series' typical value per slot (UTC hour of the week)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import hour_of_week, weekday_and_hour
from meterlake.operators.series import (
    SeriesSet,
    in_training,
    to_points,
    training_points,
)
from meterlake.operators.skew import Lookup, Transform, split_hot_keys
from meterlake.sources.workspace import materialize

SLOT_KEYS = ["series", "week_hour"]


def _get_training_points_by_slot(readings: DataFrame) -> DataFrame:
    return training_points(readings.filter("y IS NOT NULL")).withColumn(
        "week_hour", hour_of_week("ds")
    )


def _aggregate_slot_stats(readings: DataFrame) -> DataFrame:
    aggregations = {"points": F.count, "baseline": F.avg, "low": F.min, "high": F.max}
    return (
        _get_training_points_by_slot(readings)
        .groupBy(SLOT_KEYS)
        .agg(*[agg_fn("y").alias(name) for name, agg_fn in aggregations.items()])
    )


def compute_weekly_baselines(series: SeriesSet) -> DataFrame:
    """Compute the count, mean (``baseline``) and range of the training points per ``series`` and ``week_hour``."""
    return series.apply(_aggregate_slot_stats)


def with_weekday_and_hour(slots: DataFrame) -> DataFrame:
    """Replace ``week_hour`` with ``weekday`` (1 for Monday) and ``hour``."""
    value_cols = [name for name in slots.columns if name not in SLOT_KEYS]
    return slots.select("series", *weekday_and_hour(F.col("week_hour")), *value_cols)


def score_against_baseline(
    series: SeriesSet,
    transform: Transform = lambda points: points,
    hot_transform: Transform | None = None,
) -> DataFrame:
    """Add ``baseline`` and the residual ``diff`` to every point, then apply a per-series transformation.

    For regular series, a window per hour of the week computes the baselines in the same pass. For hot series, they
    are aggregated first and joined back, because a burst could put all the points in one window partition.
    """

    def assign_slots(readings: DataFrame) -> DataFrame:
        return to_points(readings).withColumn("week_hour", hour_of_week("ds"))

    def with_residual(points: DataFrame) -> DataFrame:
        return points.withColumn("diff", F.col("y") - F.col("baseline"))

    def score_with_window(readings: DataFrame) -> DataFrame:
        # Put the slot hash first so the sort can resolve almost every comparison from its 8-byte prefix.
        slot_window = Window.partitionBy(F.xxhash64(*SLOT_KEYS), *SLOT_KEYS)
        baseline = F.avg(F.when(in_training(), F.col("y"))).over(slot_window)
        return transform(
            with_residual(assign_slots(readings).withColumn("baseline", baseline))
        )

    def score_with_join(readings: DataFrame) -> DataFrame:
        baselines = Lookup.of(
            _aggregate_slot_stats(readings).select(*SLOT_KEYS, "baseline")
        )
        return (hot_transform or transform)(
            with_residual(baselines.join_to(assign_slots(readings), SLOT_KEYS, "left"))
        )

    return series.apply(score_with_window, for_hot=score_with_join)


def _clip(value: Column, center: Column, delta: float) -> Column:
    return F.least(F.greatest(value, center - delta), center + delta)


def _fit_huber_with_arrays(
    value_counts: DataFrame, delta: float, iterations: int
) -> DataFrame:
    """Fit Huber estimates by collecting each slot's distinct values into an array and iterating within the row."""

    def update_estimate(estimate: Column, _: Column) -> Column:
        total = F.aggregate(
            "tally",
            F.lit(0.0),
            lambda acc, entry: acc + _clip(entry.y, estimate, delta) * entry.n,
        )
        return total / F.col("points")

    mean = F.col("plain_mean")
    all_within_delta = (F.array_max("tally.y") - mean <= delta) & (
        mean - F.array_min("tally.y") <= delta
    )
    baseline = F.when(all_within_delta, mean).otherwise(
        F.aggregate(F.array_repeat(F.lit(0), iterations), mean, update_estimate)
    )
    slots = value_counts.groupBy(SLOT_KEYS).agg(
        *_count_and_mean_exprs(), F.collect_list(F.struct("y", "n")).alias("tally")
    )
    return slots.withColumn("baseline", baseline).drop("tally")


def _fit_huber_with_joins(
    value_counts: DataFrame, delta: float, iterations: int
) -> DataFrame:
    """Fit Huber estimates with one distributed aggregation per iteration, for slots too large to fit in a row."""
    estimates = (
        value_counts.groupBy(SLOT_KEYS)
        .agg(*_count_and_mean_exprs())
        .withColumn("baseline", F.col("plain_mean"))
    )
    clipped_mean = F.sum(
        _clip(F.col("y"), F.col("baseline"), delta) * F.col("n")
    ) / F.sum("n")
    for _ in range(iterations):
        joined = Lookup.of(estimates).join_to(value_counts, SLOT_KEYS)
        estimates = joined.groupBy(*SLOT_KEYS, "points", "plain_mean").agg(
            clipped_mean.alias("baseline")
        )
    return estimates


def _count_and_mean_exprs() -> list[Column]:
    return [
        F.sum("n").alias("points"),
        (F.sum(F.col("y") * F.col("n")) / F.sum("n")).alias("plain_mean"),
    ]


def compute_robust_baselines(
    series: SeriesSet, delta: float = 3.0, iterations: int = 20
) -> DataFrame:
    """Compute baselines that are robust to training outliers such as leaks and absences (Huber location estimate).

    The estimate starts at the arithmetic mean. Each iteration clips the values to within ``delta`` of the current
    estimate and takes their mean.
    """

    def count_values(readings: DataFrame) -> DataFrame:
        return (
            _get_training_points_by_slot(readings)
            .groupBy(*SLOT_KEYS, "y")
            .agg(F.count("*").alias("n"))
        )

    def fit_hot_series(readings: DataFrame) -> DataFrame:
        regular_slots, hot_slots = split_hot_keys(
            materialize(count_values(readings), "slot-values"), SLOT_KEYS
        )
        estimates = _fit_huber_with_arrays(regular_slots, delta, iterations)
        if hot_slots is None:
            return estimates
        return estimates.unionByName(
            _fit_huber_with_joins(
                materialize(hot_slots, "crowded-slots"), delta, iterations
            )
        )

    return series.apply(
        lambda readings: _fit_huber_with_arrays(
            count_values(readings), delta, iterations
        ),
        for_hot=fit_hot_series,
    )
