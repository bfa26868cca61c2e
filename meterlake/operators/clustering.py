"""Cluster the key columns of fact tables for storage.

Facts are stored in arrival order. As the fleet grows, each file covers a shorter time range and more files repeat
the same ids. After clustering, each id is stored once and read by only one task of a downstream job.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.functions.identifiers import pack_ids, unpack_id
from meterlake.operators.counts import count_within_partitions
from meterlake.operators.skew import MAX_SHUFFLE_PARTITIONS

# Target rows per task, and therefore per file. Small enough to sort without spilling, even if all rows are distinct.
FILE_ROWS = 1_000_000
# An id with this many rows in one task is worth storing again, so they need not be colocated with its other rows.
HOT_KEY_ROW_THRESHOLD = 1_000
# Rows are replicated in batches of this size to bound the size of the exploded array.
COPIES_AT_ONCE = 10_000


def _explode_by_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repeat each row ``count`` times, keeping only ``columns``."""
    batches = df.select(
        *columns,
        F.explode(F.sequence("count", F.lit(1), F.lit(-COPIES_AT_ONCE))).alias("_left"),
    )
    copies = F.array_repeat(
        F.lit(True), F.least("_left", F.lit(COPIES_AT_ONCE)).cast("int")
    )
    return batches.select(*columns, F.explode(copies)).select(*columns)


def repartition_by_id(df: DataFrame, id_cols: Sequence[str], by: str) -> DataFrame:
    """Repartition on ``by``, one of the string columns in ``id_cols``, preserving duplicate rows.

    Duplicates are pre-aggregated per task and ids are packed before the single shuffle. Hot ids are salted across tasks.
    """

    def with_id_row_counts(counts: pa.Table) -> pa.Table:
        codes = (
            counts[by]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        totals = np.bincount(codes, counts["count"].to_numpy()).astype(np.int64)
        return counts.append_column("_id_rows", pa.array(totals[codes]))

    schema = StructType(list(df.schema)).add("count", "long").add("_id_rows", "long")
    packed = count_within_partitions(df, with_id_row_counts, schema).withColumns(
        {name: pack_ids(name) for name in id_cols}
    )
    salt = F.when(
        F.col("_id_rows") >= HOT_KEY_ROW_THRESHOLD, F.spark_partition_id()
    ).otherwise(-1)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        min(df.count() // FILE_ROWS + 1, MAX_SHUFFLE_PARTITIONS),
    )
    repartitioned = (
        packed.withColumn("_lane", salt)
        .drop("_id_rows")
        .repartition(num_partitions, by, "_lane")
    )
    # Unpack before sorting, so that it runs once for all copies of a row.
    unpacked = repartitioned.withColumns({name: unpack_id(name) for name in id_cols})
    # Equal ids only need to be adjacent, and a numeric hash sorts faster than strings.
    other_cols = [name for name in df.columns if name not in id_cols]
    sorted_df = unpacked.withColumn("_ids", F.xxhash64(*id_cols)).sortWithinPartitions(
        "_ids", *other_cols
    )
    return _explode_by_count(sorted_df, df.columns)
