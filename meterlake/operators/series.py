"""Skew-aware operations on a table of many time series, any of which may hold a large share of the rows.

A *reading* is a raw ``(ds, y)`` row. A *point* is one distinct ``ds`` of a series, with the maximum finite ``y``
at that timestamp.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    elapsed_micros,
    to_micros,
    time_bucket_index,
    utc_to_ntz,
)
from meterlake.functions.values import finite_or_null
from meterlake.operators.skew import (
    MAX_HOT_KEYS,
    Lookup,
    Transform,
    get_hot_key_threshold,
    assign_sorted_slices,
    transform_by_key,
    estimate_shuffle_partitions,
)
from meterlake.sources.workspace import materialize

TRAINING_SPAN = 28 * DAY
PASSTHROUGH_COLUMNS = ("first_ds", "slice")


def to_readings(
    df: DataFrame,
    key: str = "sensor_id",
    time_col: str = "timestamp",
    value_col: str = "value",
) -> DataFrame:
    """Select the key, ``ds`` and ``y``, replacing NaN and infinite values with null."""
    return df.select(
        key, F.col(time_col).alias("ds"), finite_or_null(value_col).alias("y")
    )


def to_points(readings: DataFrame) -> DataFrame:
    """Deduplicate readings on all columns except ``y``, keeping the maximum ``y``."""
    return readings.groupBy([name for name in readings.columns if name != "y"]).agg(
        F.max("y").alias("y")
    )


def in_training(span: timedelta = TRAINING_SPAN) -> Column:
    """Return whether ``ds`` is within ``span`` of the series' ``first_ds``, inclusive."""
    return elapsed_micros("first_ds", "ds") <= to_micros(span)


def _compute_series_stats(
    readings: DataFrame, key: str, hot_key_threshold: int
) -> tuple[Lookup, dict[str, int]]:
    """Return a lookup of per-series statistics, including a ``hot`` flag, and totals across all series."""
    metrics = {
        "readings": F.sum("count"),
        "hot_readings": F.sum(F.when(F.col("hot"), F.col("count"))),
        "hot_series": F.count_if("hot"),
    }
    observation = Observation()
    series_stats = Lookup.of(
        readings.groupBy(key)
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count("*").alias("count"),
        )
        .withColumns(
            {
                "series": F.monotonically_increasing_id(),
                "hot": F.col("count") > hot_key_threshold,
            }
        )
        .observe(observation, *[metric.alias(name) for name, metric in metrics.items()])
    )
    return series_stats, {name: observation.get.get(name) or 0 for name in metrics}


class SeriesSet:
    """Readings together with the per-series statistics that determine how they are partitioned.

    Regular series are shuffled once, each into a single partition. Hot series, which have more than
    ``meterlake.hotKeyRows`` readings, are deduplicated into points and sorted across all partitions. Each reading's
    key, which must be non-null, is replaced with:

    - ``series``: a numeric surrogate key, which is cheap to sort, or the original key where that avoids a shuffle.
      :meth:`named` restores the original key;
    - ``first_ds``, and optionally ``last_ds``: the series' earliest and latest timestamps;
    - ``slice``: the segment of the series within which the reading is sorted. A regular series is a single slice.
      A hot series is split into slices with equal numbers of points.

    Pass ``span`` if only that initial duration of each series is needed; later readings may then be dropped.
    Set ``stored`` if the readings are already a narrow materialized table, to avoid copying them for repeated passes.
    """

    def __init__(
        self,
        readings: DataFrame,
        key: str = "sensor_id",
        span: timedelta | None = None,
        stored: bool = False,
    ):
        self.key = key
        self.hot_rows = get_hot_key_threshold(readings.sparkSession)
        self._columns = ["series", *[name for name in readings.columns if name != key]]
        self._census, self._totals = _compute_series_stats(readings, key, self.hot_rows)
        self._is_numbered = (
            self._census.is_small or self._totals["hot_series"] > MAX_HOT_KEYS
        )
        if self._is_numbered:
            self._by_series = self._census.table
            enriched = self._census.join_to(
                readings, [key], sizes=self._by_series.select(key, "count")
            )
        else:
            # Broadcast only the hot series' statistics (at most MAX_HOT_KEYS rows). Join the rest after the shuffle.
            self._by_series = self.unnamed(self._census.table.drop("series"))
            hot_stats = F.broadcast(self._by_series.filter("hot"))
            enriched = (
                readings.withColumnRenamed(key, "series")
                .join(hot_stats, "series", "left")
                .fillna({"hot": False})
            )
        if span is not None:
            enriched = enriched.filter(F.isnull("first_ds") | in_training(span))
        self._placed = enriched.select(*self._columns, "first_ds", "last_ds", "hot")
        self._is_stored = stored
        self._sizes = self._by_series.select("series", "count")
        if self._totals["hot_series"]:
            self.store()

    def store(self) -> None:
        """Materialize the projected readings in scratch space so that repeated passes do not rescan the source."""
        if not self._is_stored:
            self._placed, self._is_stored = (
                materialize(self._placed, "readings", folder_per="hot"),
                True,
            )

    def _tasks(self, readings: int) -> int:
        return estimate_shuffle_partitions(self._placed.sparkSession, readings)

    def _ordinary(self) -> DataFrame:
        num_partitions = self._tasks(
            self._totals["readings"] - self._totals["hot_readings"]
        )
        readings = self._placed.filter("NOT hot")
        if self._is_numbered:
            return readings.repartition(num_partitions, "series")
        return (
            readings.select(self._columns)
            .repartition(num_partitions, "series")
            .join(self._by_series, "series")
        )

    @cached_property
    def _hot(self) -> DataFrame:
        order_by = [
            "series",
            "ds",
            *[name for name in self._columns if name not in ("series", "ds", "y")],
        ]
        points = to_points(self._placed.filter("hot").drop("hot"))
        return assign_sorted_slices(
            points, order_by, self._tasks(self._totals["hot_readings"])
        )

    def apply(
        self,
        transform: Transform,
        carried: Sequence[str] = PASSTHROUGH_COLUMNS,
        for_hot: Transform | None = None,
    ) -> DataFrame:
        """Apply a per-series transformation to the readings.

        For regular series, all aggregations and windows reuse the existing partitioning. Hot series rely on the
        shuffles in ``transform``, or ``for_hot`` if given, whose finer-grained keys distribute them across the cluster.
        """
        columns = [*self._columns, *carried]
        regular_result = transform(
            self._ordinary().withColumn("slice", F.lit(0).cast("long")).select(columns)
        )
        if not self._totals["hot_series"]:
            return regular_result
        return regular_result.unionByName(
            (for_hot or transform)(self._hot.select(columns))
        )

    def joined(
        self,
        transform: Transform,
        lookup: Lookup,
        on: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Apply a transformation and join the result to ``lookup``, which has one row per ``series`` and ``on`` key."""
        join_keys = ["series", *on]
        return self.apply(
            lambda readings: transform(readings).join(lookup.hinted, join_keys, how),
            for_hot=lambda readings: lookup.join_to(
                transform(readings), join_keys, how, sizes=self._sizes
            ),
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``series`` with the original key column."""
        other_columns = [name for name in df.columns if name != "series"]
        if not self._is_numbered:
            return df.select(F.col("series").alias(self.key), *other_columns)
        key_lookup = self._census.select("series", self.key)
        return key_lookup.join_to(df, ["series"], sizes=self._sizes).select(
            self.key, *other_columns
        )

    def unnamed(self, df: DataFrame) -> DataFrame:
        """Replace the original key with ``series`` in a table with one row per series. Inverse of :meth:`named`."""
        if not self._is_numbered:
            return df.withColumnRenamed(self.key, "series")
        return df.join(self._census.table.select("series", self.key), self.key).drop(
            self.key
        )


def training_points(readings: DataFrame) -> DataFrame:
    """Return the points in the first 28 days of each series."""
    return to_points(readings.filter(in_training()))


def compute_hourly_means(measurements: DataFrame) -> DataFrame:
    """Resample irregular readings to the hourly forecast grid by averaging per sensor and UTC hour."""

    def average_by_hour(readings: DataFrame) -> DataFrame:
        by_hour = to_points(readings).groupBy(
            "sensor_id", "week", time_bucket_index("ds", HOUR).alias("hour")
        )
        # Sorting by sensor and hour makes every downstream copy or shuffle of the export several times smaller.
        return by_hour.agg(F.avg("y").alias("value")).sortWithinPartitions(
            "sensor_id", "hour"
        )

    valid_readings = to_readings(measurements).filter("y IS NOT NULL")
    means = transform_by_key(
        valid_readings.withColumn("week", time_bucket_index("ds", WEEK)),
        ["sensor_id", "week"],
        average_by_hour,
    )
    hour_start = utc_to_ntz(F.timestamp_micros(F.col("hour") * to_micros(HOUR)))
    return means.select("sensor_id", hour_start.alias("timestamp"), "value")
