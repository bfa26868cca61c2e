"""A lightweight upsert sink for Parquet tables, for use when no table format with ``MERGE INTO`` is available.

Overwriting files that the same plan reads loses data if the job fails midway, so merges are copy-on-write: a regular
Spark write puts the affected partitions in a new snapshot directory. A small manifest, committed last, records each
partition's path and the last committed batch. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterlake.operators.skew import Lookup, Transform, estimate_shuffle_partitions
from meterlake.sources.files import Folder
from meterlake.sources.parquet import get_partition_names, build_empty_select_sql
from meterlake.sources.workspace import create_compressed_writer

BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 4096
# Readers must finish within this many subsequent merges, after which their snapshot may be deleted.
RETAINED_SNAPSHOTS = 4
# Spark ignores paths starting with an underscore, so it never reads all snapshots as a single table.
SNAPSHOTS_DIR = "_snapshots"


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column name and the SQL expression that derives its date or integer value from the key."""

    name: str
    expression: str

    @classmethod
    def by_day(cls, column: str = "date") -> PartitionSpec:
        return cls(column, f"`{column}`")

    @classmethod
    def by_month(cls, column: str = "date") -> PartitionSpec:
        return cls("_month", f"trunc(`{column}`, 'month')")

    @classmethod
    def by_hash(cls, column: str, buckets: int) -> PartitionSpec:
        return (
            cls(f"_bucket_of_{buckets}", f"pmod(xxhash64(`{column}`), {buckets})")
            if buckets > 1
            else UNPARTITIONED
        )


UNPARTITIONED = PartitionSpec("_part", "0")


class Batch(NamedTuple):
    """A stream's micro-batch identifier. A table applies each batch only once, making retries idempotent."""

    stream: str
    number: int


class Snapshot(NamedTuple):
    """A table version, with the last committed batch of each stream and the path of each partition."""

    number: int
    batches: dict[str, int]
    folders: dict[str, str]

    @classmethod
    def latest(cls, root: Folder) -> Snapshot:
        manifests = root.names()
        return (
            cls(**json.loads(root.read_text(manifests[-1])))
            if manifests
            else cls(0, {}, {})
        )

    def has_taken(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.batches.get(batch.stream, -1)


def estimate_bucket_count(table_bytes: int) -> int:
    """Estimate the hash bucket count from the table size. Bucketing limits the data rewritten, not parallelism."""
    return min(table_bytes // BUCKET_BYTES + 1, MAX_BUCKETS)


def open_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a lake table's latest snapshot or a plain Parquet table. An empty lake table has no columns."""
    root = Folder(spark, f"{location}/{SNAPSHOTS_DIR}")
    snapshot = Snapshot.latest(root)
    if not snapshot.folders:
        return (
            spark.range(0).select() if snapshot.number else spark.read.parquet(location)
        )
    paths = (f"{root.location}/{path}" for path in snapshot.folders.values())
    df = spark.read.option("basePath", root.location).parquet(*paths)
    return df.drop(*(name for name in df.columns if name.startswith("_")))


class LakeTable:
    """A keyed Parquet table at ``location``, empty until its first merge. Opening it never deletes data.

    An instance cleans up the expired snapshots it created, but never those of an earlier run.
    A table written with a different partition spec is repartitioned by the next merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        layout: PartitionSpec = UNPARTITIONED,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.layout = layout
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root = Folder(spark, f"{location.rstrip('/')}/{SNAPSHOTS_DIR}")
        self._made_here: set[str] = set()
        self._in_use: deque[set[str]] = deque(maxlen=RETAINED_SNAPSHOTS)

    @property
    def exists(self) -> bool:
        return bool(self._root.names())

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot. If ``like`` is given, prune to the partitions of its rows where possible."""
        snapshot = Snapshot.latest(self._root)
        return self._scan(
            snapshot,
            snapshot.folders if like is None else self._touched(snapshot, like),
        )

    def as_sql(self) -> str:
        """Return a SELECT over the latest snapshot. The partition column must not be part of the table schema."""
        paths = Snapshot.latest(self._root).folders.values()
        if not paths:
            return build_empty_select_sql(self.schema)
        columns = ", ".join(f"`{name}`" for name in self.schema.names)
        return f"SELECT {columns} FROM parquet.`{self._root.location}/{{{','.join(paths)}}}`"

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Insert the rows, replacing all existing rows with the same keys."""
        self.merge(
            df.select(self.schema.names),
            lambda existing_df, updates_df: updates_df,
            batch,
        )

    def merge(
        self,
        source: DataFrame | Lookup,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Replace existing rows whose keys match ``source`` with ``combine(matched_df, source_df)``.

        Key comparison is null-safe. If ``source`` is small enough to broadcast, unmatched rows are not shuffled.
        """
        snapshot = Snapshot.latest(self._root)
        if snapshot.has_taken(batch):
            return
        if not snapshot.folders:
            merged_df = combine(
                self._scan(snapshot, ()),
                source.table if isinstance(source, Lookup) else source,
            )
            self._publish(snapshot, self._placed(merged_df), (), batch)
            return
        updates = source if isinstance(source, Lookup) else Lookup.of(source)
        affected_partitions = self._touched(snapshot, updates.table)
        existing_df = self._scan(snapshot, affected_partitions).alias("stored")
        keys_df = updates.select(*self.keys).hinted.alias("new")
        join_condition = [
            F.col(f"stored.`{key}`").eqNullSafe(F.col(f"new.`{key}`"))
            for key in self.keys
        ]
        merged_df = self._placed(
            combine(
                existing_df.join(keys_df, join_condition, "left_semi"), updates.table
            )
        )
        skip_rebalance = updates.is_small and self._has_own_layout(snapshot)
        unmatched_df = self._placed(
            existing_df.join(keys_df, join_condition, "left_anti"), skip_rebalance
        )
        self._publish(
            snapshot, unmatched_df.unionByName(merged_df), affected_partitions, batch
        )

    def merge_copies(
        self, df: DataFrame, deduplicate: Transform, batch: Batch | None = None
    ) -> None:
        """Run a :meth:`merge` in which ``deduplicate`` keeps one row per key across existing and new rows.

        Large inputs skip the join: they are unioned with the affected partitions, range-partitioned by partition
        value and key in a single shuffle, then deduplicated and written. Sorted rows also compress much better.
        """
        snapshot = Snapshot.latest(self._root)
        if snapshot.has_taken(batch):
            return
        updates = Lookup.of(df)
        if updates.is_small:
            self.merge(
                updates,
                lambda existing_df, updates_df: deduplicate(
                    existing_df.unionByName(updates_df)
                ),
                batch,
            )
            return
        affected_partitions = self._touched(snapshot, updates.table)
        combined_df = self._scan(snapshot, affected_partitions).unionByName(
            updates.table
        )
        num_partitions = estimate_shuffle_partitions(self.spark, combined_df.count())
        deduplicated_df = deduplicate(
            combined_df.repartitionByRange(
                num_partitions, F.expr(self.layout.expression), *self.keys
            )
        )
        self._publish(
            snapshot,
            self._placed(deduplicated_df, lie_together=True),
            affected_partitions,
            batch,
        )

    def _has_own_layout(self, snapshot: Snapshot) -> bool:
        return all(name.startswith(f"{self.layout.name}=") for name in snapshot.folders)

    def _touched(self, snapshot: Snapshot, df: DataFrame) -> set[str]:
        if (
            self.layout == UNPARTITIONED
            or not snapshot.folders
            or not self._has_own_layout(snapshot)
        ):
            return set(snapshot.folders)
        return snapshot.folders.keys() & get_partition_names(
            df, self.layout.name, F.expr(self.layout.expression)
        )

    def _scan(self, snapshot: Snapshot, partitions: Iterable[str]) -> DataFrame:
        paths = [
            f"{self._root.location}/{snapshot.folders[name]}"
            for name in sorted(partitions)
        ]
        if not paths:
            return self.spark.sql(build_empty_select_sql(self.schema))
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._root.location
        )
        return reader.parquet(*paths).select(self.schema.names)

    def _placed(self, df: DataFrame, lie_together: bool = False) -> DataFrame:
        """Enforce the schema, add the partition column, and rebalance by it.

        Rebalancing writes each small partition as one file and splits large ones across tasks. It is skipped
        if the table is unpartitioned or the rows are already clustered by partition (``lie_together``).
        """
        validated_df = df.selectExpr(*map(_build_checked_cast_sql, self.schema))
        output_df = validated_df.withColumn(
            self.layout.name, F.expr(self.layout.expression)
        )
        return (
            output_df
            if lie_together or self.layout == UNPARTITIONED
            else output_df.hint("rebalance", self.layout.name)
        )

    def _publish(
        self,
        base_snapshot: Snapshot,
        df: DataFrame,
        replaced_partitions: Iterable[str],
        batch: Batch | None,
    ) -> None:
        snapshot_dir = f"_snapshot=s{uuid.uuid4().hex}"
        manifest_name = f"{base_snapshot.number + 1:012d}.json"
        create_compressed_writer(df).partitionBy(self.layout.name).parquet(
            f"{self._root.location}/{snapshot_dir}"
        )
        written_paths = {
            name: f"{snapshot_dir}/{name}"
            for name in self._root.partitions(snapshot_dir)
        }
        paths = {
            name: path
            for name, path in base_snapshot.folders.items()
            if name not in replaced_partitions
        } | written_paths
        new_snapshot = Snapshot(
            base_snapshot.number + 1,
            base_snapshot.batches | (dict([batch]) if batch else {}),
            paths,
        )
        self._root.publish_text(manifest_name, json.dumps(new_snapshot._asdict()))

        self._made_here |= {manifest_name, snapshot_dir, *written_paths.values()}
        self._in_use.append(
            {
                manifest_name,
                *paths.values(),
                *(path.partition("/")[0] for path in paths.values()),
            }
        )
        for name in self._made_here.difference(*self._in_use):
            self._root.discard(name)
            self._made_here.remove(name)


def _build_checked_cast_sql(column: StructField) -> str:
    """Build SQL that casts the column to its declared type and enforces NOT NULL, which Parquet does not."""
    expression = f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
    if not column.nullable:
        expression = f"coalesce({expression}, raise_error('Column {column.name} must not be null'))"
    return f"{expression} AS `{column.name}`"
