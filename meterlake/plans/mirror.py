"""A mirror table kept in sync with its source table through change data capture (CDC)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.functions.clock import utc_date
from meterlake.operators.changes import (
    DELETE,
    LOG_ORDER,
    MESSAGE_KEY,
    CapturedTable,
    get_valid_changes,
    decode_messages,
    get_rejected_messages,
)
from meterlake.operators.skew import Lookup, keep_max_per_key
from meterlake.schemas import MESSAGE
from meterlake.sources.files import Folder
from meterlake.sources.lake import Batch, LakeTable, PartitionSpec
from meterlake.sources.merge_table import MergeTable
from meterlake.sources.parquet import PartitionedAppendLog
from meterlake.sources.workspace import cached

QUARANTINE_SCHEMA = (
    "partition INT, offset BIGINT, reason STRING, value BINARY, set_aside_on DATE"
)
# Internal job state. Spark ignores this underscore-prefixed directory when reading the enclosing table.
STATE_DIR = "_state"


class Mirror:
    """A CDC mirror table at ``location``, created if absent. Opening it never deletes rows, and it rejects nulls.

    It holds only the source columns plus ``at`` and ``op``, and uses hard deletes. If a plain Parquet table already
    exists at the location, its rows are imported and its files are left untouched. If ``name`` is given, a SQL view
    of that name exposes the current rows. Keep other files, such as a streaming checkpoint, outside the location
    or in the ``state`` directory.

    A second table tracks the log position of each key's latest change, and older changes are ignored. Changes may
    therefore arrive out of order, in any batches and more than once, and a stale change cannot restore a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        table: CapturedTable = CapturedTable(),
        buckets: int = 1,
        name: str | None = None,
    ):
        self.spark = spark
        self.captured = table
        self.name = name
        self.state = f"{location}/{STATE_DIR}"
        partition_spec = PartitionSpec.by_hash(table.key, buckets)
        positions_schema = StructType(
            [table.row_schema[table.key], *(MESSAGE[column] for column in LOG_ORDER)]
        )
        self._positions = LakeTable(
            spark,
            f"{self.state}/positions",
            positions_schema,
            [table.key],
            partition_spec,
        )
        self._quarantine = PartitionedAppendLog(
            spark,
            f"{self.state}/quarantine",
            StructType.fromDDL(QUARANTINE_SCHEMA),
            "set_aside_on",
        )
        self._open_rows(location, partition_spec)

    def read(self) -> DataFrame:
        """Return the current rows, each with the timestamp ``at`` and the ``op`` of its latest change."""
        return self._rows.read()

    def quarantined(self) -> DataFrame:
        """Return the quarantined messages, with the rejection reason and the raw payload."""
        return self._quarantine.read().drop("set_aside_on").dropDuplicates(MESSAGE_KEY)

    def seed(self, snapshot: DataFrame) -> None:
        """Load rows that predate the change log, such as a previous consumer's output. Any change overrides them."""
        self._rows.upsert(
            snapshot.join(self._positions.read(), self.captured.key, "left_anti")
        )
        self._show_to_sql()

    def merge(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Apply inserts, updates and deletes, making them visible to readers atomically.

        Log positions are committed first. If the job fails at that point, replaying the changes still applies them.
        """
        keys = [self.captured.key]
        latest_changes = Lookup.of(
            keep_max_per_key(
                changes.select(*self._rows.schema.names, *LOG_ORDER), keys, LOG_ORDER
            )
        )
        self._positions.merge(
            latest_changes.select(*keys, *LOG_ORDER),
            lambda existing, incoming: keep_max_per_key(
                existing.unionByName(incoming), keys, LOG_ORDER
            ),
            batch,
        )
        changes_to_apply = self._positions.read(like=latest_changes.table).join(
            latest_changes.hinted, [*keys, *LOG_ORDER]
        )
        self._apply(Lookup(changes_to_apply, latest_changes.is_small), batch)
        self._show_to_sql()

    def apply_messages(self, messages: DataFrame, batch: Batch | None = None) -> None:
        """Merge the changes from raw messages, skipping tombstones (null values) and quarantining invalid messages."""
        self.apply_decoded(decode_messages(messages, self.captured), batch)

    def apply_decoded(self, decoded: DataFrame, batch: Batch | None = None) -> None:
        """Like :meth:`apply_messages`, for messages already decoded by :func:`decode_messages`."""
        with cached(decoded):
            self._quarantine.append(
                get_rejected_messages(decoded).withColumn(
                    "set_aside_on", utc_date(F.current_timestamp())
                )
            )
            self.merge(get_valid_changes(decoded), batch)

    def _open_rows(self, location: str, partition_spec: PartitionSpec) -> None:
        self._rows = LakeTable(
            self.spark,
            location,
            self.captured.mirror_schema,
            [self.captured.key],
            partition_spec,
        )
        if not self._rows.exists and Folder(self.spark, location).names():
            self.seed(self.spark.read.parquet(location))
        else:
            self._show_to_sql()

    def _apply(self, changes: Lookup, batch: Batch | None) -> None:
        self._rows.merge(
            changes,
            lambda existing, incoming: incoming.filter(F.col("op") != DELETE),
            batch,
        )

    def _show_to_sql(self) -> None:
        if self.name:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} AS {self._rows.as_sql()}"
            )


class CatalogMirror(Mirror):
    """A mirror backed by the catalog table ``name``, updated with the table format's native MERGE.

    An existing table with that name is reused as is.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str,
        format: str = "delta",
        table: CapturedTable = CapturedTable(),
        buckets: int = 1,
    ):
        self._table_name, self._format = name, format
        super().__init__(spark, location, table, buckets)

    def _open_rows(self, location: str, partition_spec: PartitionSpec) -> None:
        schema = self.captured.mirror_schema
        keys = [self.captured.key]
        self._rows = MergeTable.create(
            self.spark, self._table_name, schema, keys, f"{location}/rows", self._format
        )

    def _apply(self, changes: Lookup, batch: Batch | None) -> None:
        self._rows.upsert(changes.table, deletes=f"offered.op = '{DELETE}'")
