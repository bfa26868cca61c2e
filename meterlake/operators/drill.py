"""Fault injection for the anomaly detector: inject a fault into each forecast day and measure the time to alert."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import HOUR, elapsed_micros, floor_div, to_micros
from meterlake.operators.runs import AnomalyRule

# Maps each fault kind to a function of (value, hour of day from 1 to 24) that returns the faulty value.
Faults = Mapping[str, Callable[[Column, Column], Column]]
FAULTS: Faults = {
    "none": lambda y, hour: y,
    "leak": lambda y, hour: y + 5,
    "drift": lambda y, hour: y + 0.25 * hour,
    "absence": lambda y, hour: F.lit(0.0),
}


def trials(
    holdout_points: DataFrame, rule: AnomalyRule, faults: Faults = FAULTS
) -> DataFrame:
    """Return one row per ``series``, ``day`` after training and fault ``kind``, with the ``alert_hour``, if any.

    ``holdout_points`` contains the points after ``train_end``. Those with a ``yhat`` are evaluated; the others only
    end runs.
    """
    step = floor_div(elapsed_micros("train_end", "ds") - 1, to_micros(HOUR))
    hourly = holdout_points.groupBy("series", step.alias("step")).agg(
        F.max(F.when(F.isnotnull("yhat"), F.col("y"))).alias("y"),
        F.max("yhat").alias("yhat"),
        F.bool_or(F.isnull("yhat")).alias("interrupted"),
    )
    point = F.struct(
        (F.col("step") % 24 + 1).cast("int").alias("hour"), "y", "yhat", "interrupted"
    )
    day = (floor_div(F.col("step"), 24) + 1).cast("int").alias("day")
    daily = hourly.groupBy("series", day).agg(
        F.count("yhat").alias("points"),
        F.sort_array(F.collect_list(point)).alias("hours"),
    )
    outcomes = [
        F.struct(
            F.lit(kind).alias("kind"),
            _find_alert_hour(F.col("hours"), inject_fault, rule).alias("alert_hour"),
        )
        for kind, inject_fault in faults.items()
    ]
    results = daily.filter("points > 0").select(
        "series", "day", "points", F.inline(F.array(outcomes))
    )
    return results.select("series", "day", "kind", "points", "alert_hour")


def _find_alert_hour(
    points: Column, inject_fault: Callable[[Column, Column], Column], rule: AnomalyRule
) -> Column:
    def update_state(state: Column, point: Column) -> Column:
        flagged = (
            F.abs(inject_fault(point["y"], point["hour"]) - point["yhat"])
            > rule.threshold
        )
        run_start = F.when(
            flagged,
            F.coalesce(F.when(~point["interrupted"], state["since"]), point["hour"]),
        )
        alert_hour = F.when(
            point["hour"] - run_start >= rule.min_duration / HOUR, point["hour"]
        )
        return F.struct(
            run_start.alias("since"),
            F.coalesce(state["alert"], alert_hour).alias("alert"),
        )

    return F.aggregate(
        points,
        F.expr("named_struct('since', int(NULL), 'alert', int(NULL))"),
        update_state,
    )["alert"]


def summary(outcomes: DataFrame) -> DataFrame:
    """Return the trial count, alert count and mean alert hour for each fault kind."""
    return outcomes.groupBy("kind").agg(
        F.count("*").alias("trials"),
        F.count("alert_hour").alias("alerts"),
        F.avg("alert_hour").alias("mean_alert_hour"),
    )
