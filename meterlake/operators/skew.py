"""Skew-resistant joins and aggregations, for data in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and nothing
downstream reuses its partitioning. Neither holds when per-sensor aggregates are joined back to the readings, so
those joins go through a :class:`Lookup`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DatetimeType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from meterlake.sources.workspace import materialize

BROADCAST_SETTING = "meterlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
HOT_KEY_SETTING = "meterlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Caps the broadcast list of hot keys. Any other key holds under 1/MAX_HOT_KEYS of the rows and joins unsalted.
MAX_HOT_KEYS = 50_000
MAX_SALT_BUCKETS = 8_192
# Over-partition hot keys by this factor, because hash partitioning can send several buckets to the same task.
OVERPARTITION_FACTOR = 8
# Target number of readings per shuffle partition, so that sorts and aggregations do not spill to disk.
ROWS_PER_PARTITION = 250_000
MAX_SHUFFLE_PARTITIONS = 200_000

Transform = Callable[[DataFrame], DataFrame]


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookups in uncompressed bytes, or -1 if the session disables broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and is split across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def estimate_shuffle_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of shuffle partitions to use for ``row_count`` rows."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(row_count // ROWS_PER_PARTITION, MAX_SHUFFLE_PARTITIONS),
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size, assuming that arrays, maps and structs hold only numeric and datetime values."""
    terms = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            terms.append(f"coalesce(array_size(`{field.name}`) * 8 + 16, 0)")
        elif isinstance(field.dataType, MapType):
            terms.append(f"coalesce(cardinality(`{field.name}`) * 16 + 40, 0)")
        elif isinstance(field.dataType, StructType):
            terms.append(str(8 * (len(field.dataType) + 1)))
    return F.expr(" + ".join(terms))


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, list(keys), how)
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    return left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with few rows per key, whose estimated size determines the join strategy."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        observation = Observation()
        materialized = materialize(
            table.observe(
                observation, F.sum(_estimate_row_bytes(table.schema)).alias("bytes")
            ),
            "lookup",
        )
        return cls(
            materialized,
            (observation.get.get("bytes") or 0) <= broadcast_bytes(table.sparkSession),
        )

    def select(self, *columns: str) -> Lookup:
        return Lookup(self.table.select(*columns), self.is_small)

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is small. Use only in joins without hot keys."""
        return F.broadcast(self.table) if self.is_small else self.table

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the table: a broadcast join if it fits ``meterlake.broadcastBytes``, else a salted join."""
        if self.is_small:
            return _join(df, F.broadcast(self.table), keys, how, condition)
        return salted_join(df, self.table, keys, how, condition, sizes)


def _salt(schema: StructType) -> Column:
    """Hash the row with its partition ID, so that duplicate rows in different partitions get different salts.

    The salt must be deterministic across task retries. It therefore excludes the row's position in the partition
    and floating-point columns, whose sums depend on row order.
    """
    exact_types = (IntegralType, StringType, BinaryType, DatetimeType)
    hash_columns = [
        field.name for field in schema if isinstance(field.dataType, exact_types)
    ]
    return F.xxhash64(F.spark_partition_id(), *hash_columns)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join that distributes each hot key's rows across salt buckets.

    Only keys with more than ``meterlake.hotKeyRows`` rows are salted and have their lookup rows replicated. Pass
    precomputed row counts as ``sizes`` (a subset of the key columns, plus ``count``) to avoid an extra scan of ``df``.
    """
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    count_keys = [name for name in sizes.columns if name != "count"]
    threshold = get_hot_key_threshold(df.sparkSession)
    hot_key_counts = (
        sizes.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    required_buckets = F.least(
        F.ceil(F.col("count") / threshold * OVERPARTITION_FACTOR),
        F.lit(MAX_SALT_BUCKETS),
    )
    hot_keys = F.broadcast(
        materialize(
            hot_key_counts.select(*count_keys, required_buckets.alias("_lanes")),
            "hot-keys",
        )
    )

    num_buckets = F.coalesce("_lanes", F.lit(1))
    # Rows with a null key match nothing, but a left join would still send them all to one task.
    row_buckets = F.when(
        F.array_contains(F.array(*map(F.isnull, keys)), True), MAX_SALT_BUCKETS
    ).otherwise(num_buckets)
    salted = df.join(hot_keys, count_keys, "left").withColumn(
        "_lane", F.pmod(_salt(df.schema), row_buckets)
    )
    replicated = lookup.join(hot_keys, count_keys, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return _join(
        salted.drop("_lanes"),
        replicated.drop("_lanes"),
        [*keys, "_lane"],
        how,
        condition,
    ).drop("_lane")


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows; the latter is None if there are no hot keys.

    A key is hot if its row count, or its sum of ``weight`` if given, exceeds ``meterlake.hotKeyRows``.
    """
    sizes = df.groupBy(*keys).agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("count")
    )
    hot_keys = Lookup.of(
        sizes.filter(F.col("count") > get_hot_key_threshold(df.sparkSession))
    )
    if hot_keys.table.isEmpty():
        return df, None
    with_counts = hot_keys.join_to(df, keys, "left", sizes=hot_keys.table)
    return with_counts.filter("count IS NULL").drop("count"), with_counts.filter(
        "count IS NOT NULL"
    ).drop("count")


def transform_by_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_transform: Transform | None = None,
) -> DataFrame:
    """Repartition by ``keys`` once, then apply a transform whose aggregations, windows and joins all include them.

    This is faster than a shuffle per step when the early steps barely reduce the row count. It also co-locates each
    key's rows, so their IDs compress well. Hot keys skip the repartition and rely on the shuffles in ``transform``,
    or in ``hot_transform`` if given.
    """
    # Count by key hash to avoid shuffling the IDs. A collision only causes a regular key to be treated as hot.
    regular_df, hot_df = split_hot_keys(
        df.withColumn("_key", F.xxhash64(*keys)), ["_key"]
    )
    result = transform(
        regular_df.drop("_key").repartition(
            estimate_shuffle_partitions(df.sparkSession, df.count()), *keys
        )
    )
    return (
        result
        if hot_df is None
        else result.unionByName((hot_transform or transform)(hot_df.drop("_key")))
    )


def assign_sorted_slices(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Materialize ``df`` with a ``slice`` ID that increases with ``order_by``.

    Rows are range-partitioned, sorted and split by count, so each slice holds at most a fraction of
    ``meterlake.hotKeyRows`` rows regardless of skew. The ``order_by`` columns must uniquely identify a row.
    """
    rows_per_slice = max(
        get_hot_key_threshold(df.sparkSession) // OVERPARTITION_FACTOR, 1
    )
    partitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    slice_id = F.expr(f"monotonically_increasing_id() div {rows_per_slice}")
    return materialize(
        partitioned.sortWithinPartitions(*order_by).withColumn("slice", slice_id),
        "sliced",
    )


def compute_lower_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """Compute each key's exact ``median`` (the non-null value of rank ceil(n / 2)) without a single-task sort."""
    value_counts = assign_sorted_slices(
        df.filter(F.isnotnull(value)).groupBy(key, value).count(), [key, value]
    )
    key_window = Window.partitionBy(key)
    preceding_count = F.sum("held").over(key_window.orderBy("slice")) - F.col("held")
    rank_in_slice = F.ceil(F.sum("held").over(key_window) / 2) - preceding_count
    slices = (
        value_counts.groupBy(key, "slice")
        .agg(F.sum("count").alias("held"))
        .withColumn("rank", rank_in_slice)
    )
    median_slices = value_counts.join(
        slices.filter("rank BETWEEN 1 AND held"), [key, "slice"]
    )
    candidates = median_slices.withColumn(
        "reached", F.sum("count").over(key_window.orderBy(value))
    ).filter("reached >= rank")
    return candidates.groupBy(key).agg(F.min(value).alias("median"))


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_by`` (nulls sort lowest). Uses map-side aggregation."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_greatest")
    )
    return max_rows.select(*keys, "_greatest.*").select(df.columns)
