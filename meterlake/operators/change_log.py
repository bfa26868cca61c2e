"""CDC log processing: the latest change per key, current and point-in-time mirror snapshots, and row history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import floor_div
from meterlake.operators.changes import (
    DELETE,
    LOG_ORDER,
    MESSAGE_KEY,
    UPDATE,
    CapturedTable,
)
from meterlake.operators.skew import keep_max_per_key
from meterlake.sources.workspace import materialize

OFFSETS_PER_BLOCK = 1_000


def get_latest_changes(changes: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest change per key, including deletes, with the key's total number of ``changes``.

    ``overrode_newer`` is true if an earlier message had a later timestamp. Duplicate messages are counted once.
    """
    change_metadata = changes.select(key, *LOG_ORDER, "op", "at").distinct()
    summary = change_metadata.groupBy(key).agg(
        F.max(F.struct(*LOG_ORDER, "op", "at")).alias("last"),
        F.count("*").alias("changes"),
        F.max("at").alias("newest"),
    )
    latest_cols = [f"last.{name}" for name in (*MESSAGE_KEY, "op", "at")]
    return summary.select(
        key,
        *latest_cols,
        "changes",
        (F.col("newest") > F.col("last.at")).alias("overrode_newer"),
    )


def apply_changes(
    mirror: DataFrame, changes: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Apply upserts and deletes to the mirror. Changes replace the whole row, so only the latest per key matters."""
    versions = changes.select(*mirror.columns, *LOG_ORDER).unionByName(
        mirror, allowMissingColumns=True
    )
    latest = keep_max_per_key(versions, keys, LOG_ORDER)
    return latest.filter(F.isnull("offset") | (F.col("op") != DELETE)).select(
        mirror.columns
    )


def mirror_as_of(
    mirror: DataFrame,
    changes: DataFrame,
    timestamps: Sequence[datetime],
    key: str = "id",
) -> DataFrame:
    """Return a snapshot of the mirror at each timestamp (``as_of``), applying changes published strictly before it."""
    as_of_col = F.explode(F.lit(list(timestamps))).alias("as_of")
    published = changes.select(as_of_col, "*").filter("published_at < as_of")
    return apply_changes(mirror.select(as_of_col, "*"), published, [key, "as_of"])


def diff_snapshots(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Return the ``added`` and ``changed`` rows with their new values, and the ``removed`` rows with their old ones."""
    value_cols = [name for name in new.columns if name != key]
    before, after = (
        df.select(key, F.struct(value_cols).alias(side))
        for side, df in (("old", old), ("new", new))
    )
    outcome = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    mismatches = before.join(after, key, "full").filter("old IS DISTINCT FROM new")
    diff = mismatches.select(
        key, outcome.alias("outcome"), F.coalesce("new", "old").alias("row")
    )
    return diff.select(key, "outcome", "row.*")


def with_adjacent_changes(
    changes: DataFrame,
    key: str = "id",
    block_size: int = OFFSETS_PER_BLOCK,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add the ``previous`` and ``next`` change for the same key, and a running ``version``, to deduplicated changes.

    Both structs contain the log position, ``op``, ``at`` and the ``carried`` columns.

    Each key's changes are sorted within offset blocks, which spreads a hot key across many tasks. Values that
    cross block boundaries come from a window over per-block summaries.
    """
    changes = materialize(changes, "changes").withColumn(
        "_block", floor_div(F.col("offset"), block_size)
    )
    change_struct = F.struct(*LOG_ORDER, "op", "at", *carried)
    is_upsert = F.col("op") != DELETE

    block_summaries = changes.groupBy(key, "_block").agg(
        F.min(change_struct).alias("_first"),
        F.max(change_struct).alias("_last"),
        F.count_if(is_upsert).alias("_versions"),
    )
    key_window = Window.partitionBy(key).orderBy("_block")
    block_boundaries = block_summaries.select(
        key,
        "_block",
        F.lag("_last").over(key_window).alias("_before"),
        F.lead("_first").over(key_window).alias("_after"),
        (F.sum("_versions").over(key_window) - F.col("_versions")).alias("_earlier"),
    )

    block_window = Window.partitionBy(key, "_block").orderBy(*LOG_ORDER)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = {
        "previous": F.coalesce(F.lag(change_struct).over(block_window), "_before"),
        "next": F.coalesce(F.lead(change_struct).over(block_window), "_after"),
        "version": F.col("_earlier") + F.count_if(is_upsert).over(running_window),
    }
    joined = changes.join(block_boundaries, [key, "_block"])
    return joined.withColumns(window_cols).drop(
        "_block", "_before", "_after", "_earlier"
    )


def build_row_history(
    changes: DataFrame, table: CapturedTable = CapturedTable()
) -> DataFrame:
    """Build an SCD Type 2 history from deduplicated changes, with each version's offset range and ``state``."""
    state = (
        F.when(F.isnull("next"), "current")
        .when(F.col("next.op") == DELETE, "deleted")
        .otherwise("replaced")
    )
    return (
        with_adjacent_changes(changes, table.key)
        .filter(F.col("op") != DELETE)
        .select(
            table.key,
            "version",
            *[name for name in table.mirror_schema.names if name != table.key],
            F.col("offset").alias("from_offset"),
            F.col("next.offset").alias("to_offset"),
            state.alias("state"),
        )
    )


def _with_previous_state(
    mirror: DataFrame, changes: DataFrame, key: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`with_adjacent_changes` to deduplicated changes, seeding each key's ``previous`` from the mirror."""
    # Each mirror row is added to the log as a synthetic upsert that sorts before all messages.
    seed_cols = [F.lit(-(2**62)).alias("offset"), F.lit("stored").alias("op")]
    log = changes.unionByName(
        mirror.select(*seed_cols, key, "at", *carried), allowMissingColumns=True
    )
    return with_adjacent_changes(log, key, carried=carried).filter(
        F.isnotnull("partition")
    )


def _previous_row_exists() -> Column:
    return F.coalesce(F.col("previous.op") != DELETE, F.lit(False))


def classify_merge_effects(
    mirror: DataFrame, changes: DataFrame, key: str = "id"
) -> DataFrame:
    """Classify each change's effect when applied in log order, and flag it ``stale`` if older than its target row."""
    row_exists = _previous_row_exists()
    effect = (
        F.when(F.col("op") == DELETE, F.when(row_exists, "delete").otherwise("none"))
        .when(row_exists, "update")
        .otherwise("insert")
    )
    is_stale = row_exists & (F.col("previous.at") > F.col("at"))
    with_previous = _with_previous_state(
        mirror, changes.select(*MESSAGE_KEY, key, "op", "at").distinct(), key
    )
    return with_previous.select(
        *MESSAGE_KEY, key, "op", effect.alias("effect"), is_stale.alias("stale")
    )


def detect_lost_changes(
    mirror: DataFrame, changes: DataFrame, table: CapturedTable = CapturedTable()
) -> DataFrame:
    """Find updates and deletes whose ``before`` image does not match the target row, indicating a lost message.

    ``reason`` is ``missing_row``, or ``differs`` with the mismatched ``fields`` and the target's timestamp ``mirror_at``.
    Fields that are missing from the image or have the wrong type are not compared. Expects deduplicated changes.
    """
    value_cols = [name for name in table.row_schema.names if name != table.key]
    mismatched_fields = [
        F.when(F.col("before")[name] != F.col("previous")[name], name)
        for name in value_cols
    ]
    row_exists = _previous_row_exists()
    with_previous = _with_previous_state(
        mirror, changes.drop("published_at"), table.key, value_cols
    )
    audited = with_previous.filter(
        F.col("op").isin(UPDATE, DELETE) & F.isnotnull("before")
    ).select(
        *MESSAGE_KEY,
        table.key,
        "op",
        F.when(row_exists, "differs").otherwise("missing_row").alias("reason"),
        F.when(row_exists, F.concat_ws(",", *mismatched_fields)).alias("fields"),
        F.when(row_exists, F.col("previous.at")).alias("mirror_at"),
    )
    return audited.filter("fields IS DISTINCT FROM ''")
