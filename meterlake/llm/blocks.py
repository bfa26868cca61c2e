"""Blockwise comparison of large groups of similar sets, without materializing candidate pairs as rows.

Sets that share buckets are grouped into blocks of bounded size. A *tile* is a pair of blocks, and a task compares
all sets in a tile at once using matrix multiplication.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import distinct
from meterlake.llm.frames import stored
from meterlake.llm.words import Tokens

# Target number of tokens and approximate maximum number of sets per block.
BLOCK_TOKENS = 2**18
BLOCK_SETS = 256
MATRIX_CELLS = 2**22


def find_bucket_collisions(entries: DataFrame) -> DataFrame:
    """Return the rows that share a ``bucket`` with another row, along with the bucket's row ``count``."""
    collision_buckets = stored(
        entries.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    return stored(entries.join(collision_buckets, "bucket"), "collisions")


def assign_shards(collisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each set to its largest bucket, then hash it to one of that bucket's size-bounded shards.

    ``collisions`` comes from :func:`find_bucket_collisions` and contains each set's ``keys`` and ``size``.
    In the result, ``home`` is the bucket, ``shares`` is its shard count and ``share`` is the shard index.
    """
    primary_buckets = collisions.groupBy(*keys).agg(
        F.max(F.struct("count", "bucket"))["bucket"].alias("home"),
        F.greatest(F.max("size"), F.lit(BLOCK_TOKENS // BLOCK_SETS)).alias("weight"),
    )
    primary_buckets = stored(primary_buckets, "homes")
    shard_counts = stored(
        primary_buckets.groupBy("home").agg(
            F.ceil(F.sum("weight") / BLOCK_TOKENS).alias("shares")
        ),
        "shares",
    )
    shard_id = F.pmod(F.xxhash64(*keys), "shares")
    return stored(
        primary_buckets.join(shard_counts, "home").select(
            *keys, "home", "shares", shard_id.alias("share")
        ),
        "placed",
    )


def assign_blocks(collisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each set a ``block`` ID by hashing its bucket and shard from :func:`assign_shards`."""
    return assign_shards(collisions, keys).select(
        *keys, F.xxhash64("home", "share").alias("block")
    )


def collect_block_members(members: DataFrame, *columns: str) -> DataFrame:
    """Aggregate to one row per ``block``, with the list of its ``members``."""
    return stored(
        members.groupBy("block").agg(
            F.collect_list(F.struct(*columns)).alias("members")
        ),
        "contents",
    )


def join_block_members(
    tiles: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Join each tile to the members of its ``left_block`` and ``right_block``, as ``left`` and ``right``."""
    for side, block_members in (("left", left), ("right", right)):
        tiles = tiles.join(block_members.toDF(f"{side}_block", side), f"{side}_block")
    return tiles


def jaccard_matrix(left: Tokens, right: Tokens) -> np.ndarray:
    """Compute the Jaccard similarity of every left and right set pair using chunked incidence matrix products."""
    left_sets, right_sets = (
        [*map(distinct, np.split(side.hashes, side.bounds[1:-1]))]
        for side in (left, right)
    )
    vocabulary = np.intersect1d(
        distinct(left.hashes), distinct(right.hashes), assume_unique=True
    )
    chunk_size = MATRIX_CELLS // max(len(left_sets), len(right_sets))
    intersection_sizes = np.zeros((len(left_sets), len(right_sets)))
    for start in range(0, len(vocabulary), chunk_size):
        chunk = vocabulary[start : start + chunk_size]
        intersection_sizes += (
            _build_incidence_matrix(left_sets, chunk)
            @ _build_incidence_matrix(right_sets, chunk).T
        )
    return intersection_sizes / (
        np.add.outer([*map(len, left_sets)], [*map(len, right_sets)])
        - intersection_sizes
    )


def _build_incidence_matrix(
    token_sets: list[np.ndarray], vocabulary: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(token_sets), len(vocabulary)), np.float32)
    for row, tokens in zip(matrix, token_sets):
        indices = np.searchsorted(vocabulary[:-1], tokens)
        row[indices[vocabulary[indices] == tokens]] = 1
    return matrix
