"""Find runs of consecutive flagged rows (gaps and islands) without sorting a whole series in one task.

Each slice of a series is sorted independently and reduced to *partial runs*: its sequences of flagged rows, plus an
empty one if it ends on an unflagged row. The partial runs at slice boundaries, at most two per slice, are then
sorted and merged wherever no unflagged row separates them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import HOUR, elapsed_micros, to_micros

# Maps columns to per-run aggregates. Each must also be valid on its own partial results, such as max, min or sum.
Measures = Mapping[str, Callable[[Column], Column]]

# A partial run between two unflagged rows of the same slice is already complete.
INTERIOR_RUN_CONDITION = "calm_rows > 0 AND NOT at_end"


@dataclass(frozen=True)
class AnomalyRule:
    """Defines an anomaly as a run of absolute residuals above ``threshold`` lasting at least ``min_duration``.

    A run that is still open at the end of its series is reported only if ``include_open`` is set.
    """

    threshold: float = 3.0
    min_duration: timedelta = 4 * HOUR
    include_open: bool = False

    def flags(self, residual_col: str = "diff") -> Column:
        """Return whether the absolute residual strictly exceeds the threshold. Null and NaN are not flagged."""
        return F.coalesce(
            F.nanvl(F.abs(residual_col), F.lit(None)) > self.threshold, F.lit(False)
        )

    def lasts(self) -> Column:
        return elapsed_micros("start_ts", "end_ts") >= to_micros(self.min_duration)

    def reports(self) -> Column:
        return self.lasts() if self.include_open else self.lasts() & F.col("closed")


def find_partial_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("ds",),
    measures: Measures | None = None,
) -> DataFrame:
    """Reduce each slice to its partial runs. Requires ``ds``, ``flagged`` and a ``slice`` that increases with time.

    ``calm_rows`` is the running count of unflagged rows in the slice; ``at_end`` marks the slice's last partial run.
    ``first_ts`` is the timestamp of a partial run's first row, or of its unflagged row if the run is empty.
    """
    flagged = F.col("flagged")
    window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    window_columns = {
        "calm_rows": F.count_if(~flagged).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "at_end": F.lead("flagged").over(window).isNull(),
    }
    return (
        df.withColumns(window_columns)
        .filter("flagged OR at_end")
        .groupBy(*keys, "slice", "calm_rows")
        .agg(
            F.bool_or("at_end").alias("at_end"),
            F.min("ds").alias("first_ts"),
            F.expr("min(ds) FILTER (WHERE flagged) AS start_ts"),
            F.expr("max(ds) FILTER (WHERE flagged) AS end_ts"),
            F.count_if(flagged).alias("points"),
            *[
                agg_func(F.when(flagged, F.col(name))).alias(name)
                for name, agg_func in (measures or {}).items()
            ],
        )
    )


def merge_partial_runs(
    partial_runs: DataFrame, keys: Sequence[str], measures: Measures | None = None
) -> DataFrame:
    """Merge partial runs across slice boundaries.

    Each run has ``start_ts``, ``end_ts``, ``points``, the measures, and ``closed``, true if a later row ends it.
    """
    # Interior runs can be numerous, so they are partitioned by slice and kept out of the series-wide window.
    interior_slice = F.when(F.expr(INTERIOR_RUN_CONDITION), F.col("slice"))
    window = Window.partitionBy(*keys, "enclosed_in").orderBy("slice", "calm_rows")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_columns = {
        "run": F.count_if(F.col("calm_rows") > 0).over(cumulative_window),
        "followed": ~F.col("at_end") | F.lead("slice").over(window).isNotNull(),
    }
    return (
        partial_runs.withColumn("enclosed_in", interior_slice)
        .withColumns(window_columns)
        .filter("points > 0")
        .groupBy(*keys, "enclosed_in", "run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("points").alias("points"),
            F.bool_and("followed").alias("closed"),
            *[
                agg_func(F.col(name)).alias(name)
                for name, agg_func in (measures or {}).items()
            ],
        )
        .drop("enclosed_in", "run")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("ds",),
    measures: Measures | None = None,
) -> DataFrame:
    """Find the maximal runs of consecutive ``flagged`` rows in each series. A time gap does not end a run."""
    return merge_partial_runs(
        find_partial_runs(df, keys, order_by, measures), keys, measures
    )
