"""Detection and reporting of sustained deviations from the weekly baseline."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import HOUR, elapsed_micros, to_micros
from meterlake.functions.values import coalesce_zero
from meterlake.operators.baseline import score_against_baseline
from meterlake.operators.catalog import Catalog, join_sensor_owners
from meterlake.operators.estimates import summarize_quantiles
from meterlake.operators.intervals import group_overlapping, range_join
from meterlake.operators.runs import AnomalyRule, find_runs
from meterlake.operators.series import SeriesSet, in_training
from meterlake.operators.skew import Lookup, compute_lower_medians
from meterlake.sources.workspace import materialize

# An absolute residual must exceed its per-series threshold by this margin, so rounding errors do not decide ties.
THRESHOLD_MARGIN = 1e-6


def detect_sustained_anomalies(
    scored: DataFrame, rule: AnomalyRule, tie_break: str | None = None
) -> DataFrame:
    """Detect anomalies from ``diff`` and return ``series``, ``start_ts``, ``end_ts``, ``points`` and ``peak``.

    ``tie_break`` orders rows with duplicate timestamps and adds the anomaly's bounds as ``first_row`` and ``last_row``.
    """
    points = scored.withColumns({"flagged": rule.flags(), "peak": F.abs("diff")})
    order_cols, measures = ["ds"], {"peak": F.max}
    if tie_break:
        order_cols.append(tie_break)
        points = points.withColumns(
            dict.fromkeys(("first_row", "last_row"), F.struct(*order_cols))
        )
        measures |= {"first_row": F.min, "last_row": F.max}
    return (
        find_runs(points, ["series"], order_cols, measures)
        .filter(rule.reports())
        .drop("closed")
    )


def label_rows(
    scored: DataFrame, anomalies: DataFrame, tie_break: str | None = None
) -> DataFrame:
    """Add an ``in_anomaly`` flag and the matching anomaly's ``start_ts`` and ``end_ts`` (null if none) to each row."""
    join_condition = (
        F.struct("ds", tie_break).between(F.col("first_row"), F.col("last_row"))
        if tie_break
        else None
    )
    labelled = range_join(
        scored, anomalies.drop("points", "peak"), ["series"], "left", join_condition
    )
    return labelled.withColumn("in_anomaly", F.isnotnull("start_ts"))


def detect_baseline_anomalies(
    series: SeriesSet, rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Return the periods of sustained deviation from each series' weekly baseline."""
    return series.named(
        score_against_baseline(
            series, lambda scored: detect_sustained_anomalies(scored, rule)
        )
    )


def apply_series_thresholds(scored: DataFrame, min_duration: timedelta) -> DataFrame:
    """Like :func:`detect_sustained_anomalies`, but use a per-series ``threshold`` column and keep it in the output."""
    points = scored.withColumn("peak", F.abs("diff"))
    flagged = F.coalesce(
        F.col("peak") > F.col("threshold") + THRESHOLD_MARGIN, F.lit(False)
    )
    runs = find_runs(
        points.withColumn("flagged", flagged),
        ["series"],
        measures={"peak": F.max, "threshold": F.max},
    )
    return runs.filter(AnomalyRule(min_duration=min_duration).reports()).drop("closed")


def detect_adaptive_anomalies(
    series: SeriesSet,
    factor: float = 5.0,
    min_duration: timedelta = AnomalyRule.min_duration,
) -> DataFrame:
    """Detect anomalies with a per-series ``threshold`` of ``factor`` times the exact median absolute residual.

    The median uses post-training residuals only. A series without any has no threshold and yields no anomalies.
    """
    post_training_abs_residual = F.when(~in_training(), F.abs("diff"))

    def detect(scored: DataFrame) -> DataFrame:
        return apply_series_thresholds(
            scored.withColumn("threshold", factor * F.col("median")), min_duration
        )

    def detect_with_window(scored: DataFrame) -> DataFrame:
        median = F.expr(
            "percentile_disc(0.5) WITHIN GROUP (ORDER BY distance) OVER (PARTITION BY series)"
        )
        return detect(
            scored.withColumn("distance", post_training_abs_residual).withColumn(
                "median", median
            )
        )

    def detect_with_join(scored: DataFrame) -> DataFrame:
        scored = materialize(
            scored.select(
                "series",
                "slice",
                "ds",
                "diff",
                post_training_abs_residual.alias("distance"),
            ),
            "scored",
        )
        return detect(
            Lookup.of(compute_lower_medians(scored, "series", "distance")).join_to(
                scored, ["series"]
            )
        )

    return series.named(
        score_against_baseline(series, detect_with_window, detect_with_join)
    )


def label_points(series: SeriesSet, rule: AnomalyRule = AnomalyRule()) -> DataFrame:
    """Return every point with its baseline, residual and anomaly flag, for plotting actual against expected."""
    scored = materialize(
        score_against_baseline(series).select("series", "slice", "ds", "y", "baseline"),
        "scored",
    )
    scored = scored.withColumn("diff", F.col("y") - F.col("baseline"))
    labelled = label_rows(scored, detect_sustained_anomalies(scored, rule))
    return series.named(
        labelled.select(
            "series", "ds", "y", "baseline", "diff", "in_anomaly", "start_ts"
        )
    )


def find_ongoing_runs(
    series: SeriesSet, rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Return the open run of each series whose latest point is flagged, regardless of its duration."""

    def find_open_runs(scored: DataFrame) -> DataFrame:
        points = scored.withColumns(
            {"flagged": rule.flags(), "latest": F.struct("ds", "diff")}
        )
        return find_runs(points, ["series"], measures={"latest": F.max}).filter(
            "NOT closed"
        )

    return series.named(
        score_against_baseline(series, find_open_runs).select(
            "series",
            "start_ts",
            F.col("end_ts").alias("last_ts"),
            "points",
            rule.lasts().alias("sustained"),
            F.col("latest.diff").alias("last_diff"),
        )
    )


def sweep_anomaly_rules(
    series: SeriesSet, thresholds: Sequence[float], min_hours: Sequence[float]
) -> DataFrame:
    """Summarize the anomalies for every combination of threshold and minimum duration in one scoring pass."""
    threshold_col = F.explode(F.lit(list(thresholds)))
    min_hours_col = F.explode(F.lit(list(min_hours)))

    def find_runs_per_threshold(scored: DataFrame) -> DataFrame:
        # Keep only the first of consecutive points that no threshold flags, as one is enough to close a run.
        flagged = AnomalyRule(min(thresholds)).flags()
        previous_flagged = F.lag(flagged, default=True).over(
            Window.partitionBy("series", "slice").orderBy("ds")
        )
        pruned = scored.withColumn("telling", flagged | previous_flagged).filter(
            "telling"
        )
        points = pruned.withColumn("threshold", threshold_col)
        points = points.withColumn(
            "flagged", F.expr("coalesce(abs(diff) > threshold, false)")
        )
        return find_runs(points, ["series", "threshold"]).filter("closed")

    duration_micros = elapsed_micros("start_ts", "end_ts")
    rule_stats = (
        score_against_baseline(series, find_runs_per_threshold)
        .withColumn("min_hours", min_hours_col)
        .filter(duration_micros >= F.col("min_hours") * to_micros(HOUR))
        .groupBy("threshold", "min_hours")
        .agg(
            F.count("*").alias("anomalies"),
            F.count_distinct("series").alias("sensors"),
            (
                F.sum(duration_micros.cast("decimal(28,0)")).cast("double")
                / to_micros(HOUR)
            ).alias("total_hours"),
        )
    )
    rule_grid = (
        rule_stats.sparkSession.range(1)
        .select(threshold_col.alias("threshold"))
        .withColumn("min_hours", min_hours_col)
    )
    return rule_grid.join(rule_stats, ["threshold", "min_hours"], "left").fillna(0)


def compute_residual_quantiles(series: SeriesSet) -> DataFrame:
    """Compute quantiles of each series' post-training absolute residuals, to help tune per-series thresholds."""
    return series.named(
        score_against_baseline(
            series,
            lambda scored: summarize_quantiles(
                scored.filter(~in_training()), ["series"], F.abs("diff")
            ),
        )
    )


def count_overlapping_events(anomalies: DataFrame, events: DataFrame) -> DataFrame:
    """Count the platform events that a sensor raised during each anomaly, and report the first event's time."""
    anomalies = materialize(
        anomalies.select("sensor_id", "start_ts", "end_ts"), "anomalies"
    )
    event_counts = events.groupBy("sensor_id", F.col("timestamp").alias("ds")).count()
    events_per_anomaly = (
        range_join(event_counts, anomalies, ["sensor_id"])
        .groupBy(anomalies.columns)
        .agg(F.sum("count").alias("event_count"), F.min("ds").alias("first_event_ts"))
    )
    return anomalies.join(events_per_anomaly, anomalies.columns, "left").withColumn(
        "event_count", coalesce_zero("event_count")
    )


def merge_device_anomalies(anomalies: DataFrame, sensors: DataFrame) -> DataFrame:
    """Merge overlapping anomalies across a device's sensors into one episode, so that a home gets one alert."""
    sensor_devices = (
        sensors.filter("device_id IS NOT NULL")
        .selectExpr("lower(uuid) AS sensor_id", "device_id")
        .distinct()
    )
    device_anomalies = materialize(
        anomalies.select("sensor_id", "start_ts", "end_ts").join(
            sensor_devices, "sensor_id"
        ),
        "anomalies",
    )
    return (
        group_overlapping(device_anomalies, ["device_id"])
        .groupBy("device_id", F.col("episode_start").alias("start_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.count("*").alias("anomalies"),
            F.count_distinct("sensor_id").alias("sensors"),
        )
    )


def get_top_anomalous_sensors(
    anomalies: DataFrame, catalog: Catalog, top_n: int = 10
) -> DataFrame:
    """Return each tenant's top sensors by total anomaly duration. Spark applies the limit per task before shuffling."""
    totals = anomalies.groupBy(F.col("sensor_id").alias("measurement_uuid")).agg(
        F.count("*").alias("anomalies"),
        F.sum(elapsed_micros("start_ts", "end_ts")).alias("total"),
    )
    rank = F.row_number().over(
        Window.partitionBy("tenant_key").orderBy(F.desc("total"), "id")
    )
    return (
        Lookup.of(totals)
        .join_to(join_sensor_owners(catalog, catalog.sensors), ["measurement_uuid"])
        .withColumns({"place": rank, "total_hours": F.col("total") / to_micros(HOUR)})
        .filter(F.col("place") <= top_n)
        .select(
            F.col("tenant_name").alias("tenant"),
            "place",
            "id",
            "anomalies",
            "total_hours",
        )
    )


def detect_volume_anomalies(
    daily: DataFrame, weeks: int = 4, tolerance: float = 0.5, min_days: int = 2
) -> DataFrame:
    """Find closed runs of days on which a tenant's total deviates from its trailing mean for the same weekday.

    ``daily`` must have a row for every tenant and day. Its first ``weeks`` weeks are used only as lookback history.
    """
    tenant_window = Window.partitionBy("tenant").orderBy("date")
    expected = (
        sum(
            F.lag("total", 7 * weeks_ago).over(tenant_window)
            for weeks_ago in range(1, weeks + 1)
        )
        / weeks
    )
    scored = daily.select(
        "tenant",
        F.col("date").alias("ds"),
        F.col("total").alias("actual"),
        expected.alias("expected"),
    )
    exceeds_tolerance = (
        F.abs(F.col("actual") - F.col("expected")) > F.col("expected") * tolerance
    )
    scored = scored.withColumns(
        {"flagged": F.coalesce(exceeds_tolerance, F.lit(False)), "slice": F.lit(0)}
    )
    return (
        find_runs(scored, ["tenant"], measures={"actual": F.sum, "expected": F.sum})
        .filter(F.col("closed") & (F.col("points") >= min_days))
        .selectExpr(
            "tenant",
            "start_ts AS start_date",
            "end_ts AS end_date",
            "actual",
            "expected",
        )
    )
