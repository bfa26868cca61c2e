"""Range joins and overlap grouping for closed time intervals ``[start_ts, end_ts]``."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import DAY, time_bucket_index
from meterlake.operators.skew import Lookup


def explode_time_bins(bin_size: timedelta) -> Column:
    """Return a generator expression that emits the index of every time bin an interval overlaps."""
    return F.explode(
        F.sequence(
            time_bucket_index("start_ts", bin_size),
            time_bucket_index("end_ts", bin_size),
        )
    )


def range_join(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    bin_size: timedelta = DAY,
) -> DataFrame:
    """Join each row by key to the interval that contains its ``ds``; ``condition`` may supply a stricter predicate.

    Each interval is replicated to every time bin it overlaps. This gives an equi-join that compares a row with
    only the few intervals in its own bin, rather than all intervals for its key.
    """
    condition = (
        F.expr("ds BETWEEN start_ts AND end_ts") if condition is None else condition
    )
    interval_lookup = Lookup.of(
        intervals.withColumn("_cell", explode_time_bins(bin_size))
    )
    binned = df.withColumn("_cell", time_bucket_index("ds", bin_size))
    return interval_lookup.join_to(binned, [*keys, "_cell"], how, condition).drop(
        "_cell"
    )


def _with_overlap_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the earliest start in each group of directly or transitively overlapping intervals."""
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        F.coalesce(previous_max_end < F.col(start_col), F.lit(True)), F.col(start_col)
    )
    return intervals.withColumn(output_col, group_start).withColumn(
        output_col, F.max(output_col).over(window)
    )


def group_overlapping(
    intervals: DataFrame, keys: Sequence[str], bin_size: timedelta = DAY
) -> DataFrame:
    """Add ``episode_start``, shared by intervals with the same key that overlap directly or transitively.

    Intervals that start in the same time bin are merged first, so the single task for each key processes only
    a few disjoint ranges per bin.
    """
    binned = _with_overlap_start(
        intervals.withColumn("_cell", time_bucket_index("start_ts", bin_size)),
        [*keys, "_cell"],
        "start_ts",
        "end_ts",
        "_from",
    )
    merged_ranges = binned.groupBy(*keys, "_cell", "_from").agg(
        F.max("end_ts").alias("_to")
    )
    episodes = _with_overlap_start(merged_ranges, keys, "_from", "_to", "episode_start")
    return binned.join(episodes, [*keys, "_cell", "_from"]).drop(
        "_cell", "_from", "_to"
    )
