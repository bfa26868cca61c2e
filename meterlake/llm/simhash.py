"""SimHash fingerprints (Charikar, 2002) and near-duplicate search by Hamming distance (Manku et al., 2007).

Implemented entirely with Spark expressions, so no Python runs on the executors.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.frames import bind_once, stored
from meterlake.llm.words import SEPARATORS

BITS = 64
# Pack two per-bit weight sums into the 32-bit halves of one long. A text's total weight is below 2^31, so they fit.
LANES = BITS // 2
LANE_ONES = 2**LANES + 1
FULL_WEIGHT_LENGTH = 10
CELL_FINGERPRINTS = 1024


def weighted_terms(text: Column) -> Column:
    """Return a ``hash`` and a ``weight`` for each distinct lowercased word.

    The weight is the capped word length times ``1 + ln(count)``. Length is a proxy for rarity, so fingerprints do
    not depend on corpus statistics and stay valid when documents are added.
    """

    def build_terms(words: Column) -> Column:
        def build_term(end: Column, start: Column) -> Column:
            word = words[end - 1]
            weight = F.least(F.length(word), F.lit(FULL_WEIGHT_LENGTH)) * (
                1 + F.ln(end - start)
            )
            return F.struct(
                F.xxhash64(word).alias("hash"), weight.cast("long").alias("weight")
            )

        positions = F.sequence(F.lit(1), F.array_size(words))
        run_ends = F.filter(
            positions, lambda end: ~words[end - 1].eqNullSafe(F.get(words, end))
        )
        return bind_once(
            run_ends,
            lambda ends: F.transform(
                ends,
                lambda end, i: build_term(
                    end, F.coalesce(F.get(ends, i - 1), F.lit(0))
                ),
            ),
        )

    return bind_once(
        F.sort_array(F.split(F.lower(F.coalesce(text, F.lit(""))), f"[{SEPARATORS}]+")),
        build_terms,
    )


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Compute a 64-bit ``fingerprint`` of the full ``text`` for each distinct value of ``keys``.

    A bit is set if the terms whose hash has that bit set outweigh the other terms; a tie gives 0. Null text and
    text without words therefore have fingerprint 0. Rows with the same keys, including null keys, are aggregated
    together, so duplicates of a row do not change its fingerprint. Weights are pre-aggregated before the shuffle.
    """
    aliases = [f"key_{i}" for i in range(len(keys))]
    terms = docs.select(*keys, F.inline_outer(weighted_terms(F.col("text")))).toDF(
        *aliases, "hash", "weight"
    )
    lane_sums = [
        F.sum(F.shiftright("hash", lane).bitwiseAND(LANE_ONES) * F.col("weight"))
        for lane in range(LANES)
    ]
    weight_sums = terms.groupBy(aliases).agg(
        F.array(lane_sums).alias("ayes"), F.sum("weight").alias("total")
    )

    def compute_lane_bits(lane_sum: Column, lane: Column) -> Column:
        bit_weights = lane_sum.bitwiseAND(2**LANES - 1), F.shiftright(lane_sum, LANES)
        low, high = (
            (2 * bit_weight > F.col("total")).cast("long") for bit_weight in bit_weights
        )
        return F.call_function("shiftleft", low + F.shiftleft(high, LANES), lane)

    fingerprint = F.aggregate(
        F.transform("ayes", compute_lane_bits),
        F.lit(0).cast("long"),
        lambda acc, x: acc.bitwiseOR(x),
    )
    return weight_sums.select(*aliases, fingerprint).toDF(*keys, "fingerprint")


def hamming_distance(first: Column, second: Column) -> Column:
    return F.bit_count(first.bitwiseXOR(second))


def hamming_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(first, second) / BITS


def as_hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def build_table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return the bitmasks that select the leading bits of each permuted table, as signed longs.

    The bits are split into ``radius + key_blocks`` blocks. Fingerprints within the radius match on at least
    ``key_blocks`` blocks, so there is one table per combination of that many blocks.
    """
    if radius < 0 or key_blocks < 1 or radius + key_blocks > BITS:
        raise ValueError(
            f"{BITS} bits cannot be cut for a radius of {radius} and {key_blocks} key blocks"
        )
    num_blocks = radius + key_blocks
    block_masks = [
        2 ** (BITS * (i + 1) // num_blocks) - 2 ** (BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    masks = map(sum, combinations(block_masks, key_blocks))
    return [mask - 2**BITS if mask >> (BITS - 1) else mask for mask in masks]


def find_similar_fingerprints(
    df: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Return each distinct ``fingerprint`` that has others within ``radius`` bits, listed as sorted ``neighbours``.

    Nulls and duplicates are dropped first. Fingerprints are bucketed by their leading bits in each table, buckets
    are split into cells of bounded size, and each fingerprint is compared against every cell in its bucket. A
    neighbor list is bounded by the size of the Hamming ball (43,744 for a radius of 3). Increasing ``key_blocks``
    gives more tables with fewer comparisons.
    """
    masks = F.array(
        [F.lit(mask).cast("long") for mask in build_table_masks(radius, key_blocks)]
    )
    fingerprint = F.col("fingerprint")
    distinct = stored(df.select("fingerprint").dropna().distinct(), "fingerprints")
    entries = distinct.select(fingerprint, F.explode(masks).alias("mask")).withColumn(
        "leading", fingerprint.bitwiseAND(F.col("mask"))
    )
    bucket_keys = ["mask", "leading"]
    candidate_buckets = stored(
        entries.groupBy(bucket_keys).count().filter("count > 1"), "buckets"
    )
    entries = stored(entries.join(candidate_buckets, bucket_keys), "entries")

    num_cells = F.ceil(F.col("count") / CELL_FINGERPRINTS)
    cells = entries.groupBy(
        *bucket_keys, F.pmod(F.xxhash64(fingerprint), num_cells).alias("cell")
    )
    cells = stored(cells.agg(F.collect_list(fingerprint).alias("members")), "cells")
    probes = entries.withColumn("cell", F.explode(F.sequence(F.lit(0), num_cells - 1)))
    cell_neighbors = F.filter(
        "members", lambda other: hamming_distance(fingerprint, other).between(1, radius)
    )
    matches = probes.join(cells, [*bucket_keys, "cell"]).select(
        fingerprint, cell_neighbors.alias("near")
    )
    neighbors = F.array_sort(F.array_distinct(F.flatten(F.collect_list("near"))))
    return (
        matches.groupBy(fingerprint)
        .agg(neighbors.alias("neighbours"))
        .filter(F.array_size("neighbours") > 0)
    )
