"""Link all documents whose word n-grams have a high Jaccard similarity, and group them into duplicate classes.

MinHash LSH bands generate candidate pairs. Their MinHash values are compared incrementally, and a pair is pruned as
soon as the posterior probability that it meets the threshold falls below a tolerance. The remaining pairs are
verified on the n-grams themselves (BayesLSH-Lite; Satuluri and Parthasarathy, VLDB 2012).

Pairs are never materialized as rows. Exact duplicates are collapsed first. Texts that share bands are grouped into
bounded-size blocks, and a task compares one pair of blocks (a tile) at a time as matrices, emitting only each text's
link count and a spanning edge. Near-duplicates that span several blocks skip pairwise comparison where
:mod:`cliques` proves all their links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import GOLDEN_GAMMA, mix64
from meterlake.llm.batches import make_text_udf, to_utf8_bytes
from meterlake.llm.blocks import (
    assign_shards,
    collect_block_members,
    find_bucket_collisions,
    jaccard_matrix,
    join_block_members,
)
from meterlake.llm.cliques import find_cliques, count_clique_links
from meterlake.llm.components import connected_components, find_local_roots
from meterlake.llm.frames import select_id_and_text, stored, materialize_with_cleanup
from meterlake.llm.words import Tokens, hash_words

DIGEST = ["high_digest", "low_digest"]
NO_CLIQUE = ""


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard similarity join.

    With the defaults, a pair exactly at the threshold shares no band with probability 5e-8, and is wrongly pruned
    with probability below 2e-6; both fall steeply for more similar pairs. No pair below the threshold is linked.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_hashes: int = 4
    hashes_per_step: int = 16
    tolerance: float = 1e-7

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @classmethod
    def for_threshold(cls, threshold: float) -> JaccardJoin:
        """Return a config whose LSH false negative rate at ``threshold`` is at most the default's at its threshold."""
        default = cls(threshold)
        if threshold >= cls.threshold:
            return default
        default_match_prob = cls.threshold**cls.band_hashes
        band_hashes = max(round(math.log(default_match_prob, threshold)), 2)
        bands = math.ceil(
            cls.bands
            * math.log1p(-default_match_prob)
            / math.log1p(-(threshold**band_hashes))
        )
        return cls(threshold, bands=bands, band_hashes=band_hashes)

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    def posterior(self, matches: int, n_compared: int) -> float:
        """Return the probability of meeting the threshold, given the MinHash match count and a uniform prior."""
        t, trials = self.threshold, n_compared + 1
        return sum(
            math.comb(trials, k) * t**k * (1 - t) ** (trials - k)
            for k in range(matches + 1)
        )

    def pruning_steps(self) -> list[tuple[slice, int]]:
        """Return each step's slice of MinHash values and the minimum cumulative matches a pair needs to pass it."""
        steps = []
        for start in range(0, self.hashes, self.hashes_per_step):
            stop = min(start + self.hashes_per_step, self.hashes)
            min_matches = next(
                (m for m in range(stop) if self.posterior(m, stop) >= self.tolerance),
                stop,
            )
            steps.append((slice(start, stop), min_matches))
        return steps

    def shingles(self, texts: list[bytes]) -> Tokens:
        return hash_words(texts).shingles(self.shingle_words)


def near_duplicate_classes(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents that meet the similarity threshold with it, including exact duplicates.
    ``class_id`` is the smallest ``doc_id`` in its connected component.

    A text with fewer words than an n-gram is a single n-gram. A null text, or one without words, has no links
    and is its own class. Rows with a null ``doc_id`` are excluded, and duplicate rows count as one document.
    """
    texts = select_id_and_text(docs).dropna(subset="doc_id")
    return materialize_with_cleanup(
        docs.sparkSession, "classes", lambda: _compute_duplicate_classes(texts, config)
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest ``doc_id`` of each class. Rows with a null ``doc_id`` are kept."""
    duplicates = near_duplicate_classes(docs, config).filter(
        F.col("doc_id") != F.col("class_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_duplicate_classes(texts: DataFrame, config: JaccardJoin) -> DataFrame:
    signatures = stored(
        _compute_minhash_signatures(texts, config).dropDuplicates(["doc_id"]),
        "signatures",
    )
    by_digest = signatures.filter("shingles > 0").groupBy(DIGEST)
    unique_docs = by_digest.agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("shingles").alias("shingles"),
        F.first("minhashes").alias("minhashes"),
    )
    unique_docs = stored(unique_docs, "distinct")

    collisions = find_bucket_collisions(_explode_lsh_bands(unique_docs, config))
    sharded = assign_shards(collisions, ["doc_id"])
    cliques = find_cliques(
        texts.join(sharded.filter("shares > 1"), "doc_id"),
        config.shingles,
        config.threshold,
    )
    sharded = sharded.join(cliques, "doc_id", "left").fillna({"clique": NO_CLIQUE})
    blocks = stored(
        sharded.select(
            "doc_id", "clique", F.xxhash64("home", "share", "clique").alias("block")
        ),
        "blocks",
    )

    minhashes = collect_block_members(
        unique_docs.join(blocks, "doc_id"), "doc_id", "copies", "minhashes"
    )
    candidate_tiles = stored(
        _prune_tiles(
            join_block_members(_tiles(collisions, blocks), minhashes, minhashes), config
        ),
        "survivors",
    )
    candidate_docs = candidate_tiles.select(
        F.explode(F.concat("left_ids", "right_ids")).alias("doc_id")
    ).distinct()
    candidate_docs = stored(
        blocks.join(candidate_docs, "doc_id").select("doc_id", "block"), "needed"
    )
    candidate_texts = texts.join(candidate_docs, "doc_id").dropDuplicates(["doc_id"])
    block_texts = collect_block_members(candidate_texts, "doc_id", "text")
    verified = _verify_tiles(
        join_block_members(candidate_tiles, block_texts, block_texts), config
    )
    links = stored(
        verified.unionByName(count_clique_links(cliques.join(unique_docs, "doc_id"))),
        "links",
    )

    roots = connected_components(
        links.filter("parent < doc_id").withColumnRenamed("doc_id", "node")
    )
    digest_classes = (
        unique_docs.join(
            links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            *DIGEST,
            F.coalesce("root", "doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    return signatures.join(stored(digest_classes, "outcomes"), DIGEST, "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _compute_minhash_signatures(texts: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return each document's n-gram count, n-gram digest and 32-bit MinHash values."""
    multipliers = (
        mix64(np.arange(1, config.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )

    def compute_signatures(chunk: list[bytes]) -> dict:
        shingles = config.shingles(chunk)
        values = (shingles.hashes >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(shingles.sizes)
        starts = shingles.bounds[non_empty]
        minhashes = np.zeros((len(chunk), config.hashes), np.uint32)
        minhashes[non_empty] = np.stack(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers],
            axis=1,
        )
        high, low = shingles.digests()
        packed = [row.tobytes() for row in minhashes]
        return {
            "high_digest": high,
            "low_digest": low,
            "shingles": shingles.sizes,
            "minhashes": packed,
        }

    signature_udf = make_text_udf(
        compute_signatures,
        "high_digest long, low_digest long, shingles long, minhashes binary",
    )
    return texts.select("doc_id", signature_udf("text").alias("signature")).select(
        "doc_id", "signature.*"
    )


def _explode_lsh_bands(signatures: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return one row per text and band, with a hash of the band's values as ``bucket``."""
    width = 4 * config.band_hashes
    bands = [
        F.xxhash64(F.lit(band), F.substring("minhashes", band * width + 1, width))
        for band in range(config.bands)
    ]
    return signatures.select(
        "doc_id",
        F.col("shingles").alias("size"),
        F.explode(F.array(bands)).alias("bucket"),
    )


def _tiles(collisions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the distinct block pairs that share a bucket. Every candidate pair is in one of them or within a clique.

    Blocks are joined to their buckets' cliques first, then to those cliques' blocks, so pairs within a clique are
    never generated.
    """
    bucket_blocks = stored(
        collisions.join(blocks, "doc_id")
        .select("bucket", "clique", "block")
        .distinct(),
        "present",
    )
    bucket_cliques = stored(
        bucket_blocks.select("bucket", "clique").distinct(), "parties"
    )
    block_clique_pairs = bucket_blocks.toDF("bucket", "own", "left_block").join(
        bucket_cliques, "bucket"
    )
    block_clique_pairs = block_clique_pairs.filter(
        (F.col("own") != F.col("clique")) | (F.col("own") == NO_CLIQUE)
    )
    block_pairs = block_clique_pairs.join(
        bucket_blocks.withColumnRenamed("block", "right_block"), ["bucket", "clique"]
    )
    return (
        block_pairs.filter("left_block <= right_block")
        .select("left_block", "right_block")
        .distinct()
    )


def filter_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    candidates: np.ndarray,
    steps: list[tuple[slice, int]],
) -> np.ndarray:
    """Filter ``candidates``, a mask over the row pairs of two MinHash matrices, to the pairs that pass every step."""
    left_idx, right_idx = np.nonzero(candidates)
    matches = np.zeros(len(left_idx), np.int64)
    for hash_slice, min_matches in steps:
        matches += np.count_nonzero(
            left[left_idx, hash_slice] == right[right_idx, hash_slice], axis=1
        )
        passed = matches >= min_matches
        left_idx = left_idx[passed]
        right_idx = right_idx[passed]
        matches = matches[passed]
    pair_mask = np.zeros_like(candidates)
    pair_mask[left_idx, right_idx] = True
    return pair_mask


def _prune_tiles(tiles: DataFrame, config: JaccardJoin) -> DataFrame:
    """For each tile with candidates left after pruning, return the documents involved and a ``pairs`` bitmask."""
    steps = config.pruning_steps()

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if records := [
                record
                for tile in batch.to_struct_array()
                if (record := prune_tile(tile))
            ]:
                yield pa.RecordBatch.from_pylist(records)

    def prune_tile(tile: pa.StructScalar) -> dict | None:
        left = tile["left"].values
        right = tile["right"].values
        candidates = np.ones((len(left), len(right)), bool)
        if tile["left_block"] == tile["right_block"]:
            candidates = np.less.outer(
                left.field("doc_id").to_numpy(), right.field("doc_id").to_numpy()
            )
        packed = (
            b"".join(side.field("minhashes").to_pylist()) for side in (left, right)
        )
        minhashes = (
            np.frombuffer(values, np.uint32).reshape(-1, config.hashes)
            for values in packed
        )
        pair_mask = filter_candidate_pairs(*minhashes, candidates, steps)
        if not pair_mask.any():
            return None
        left_mask = pair_mask.any(axis=1)
        right_mask = pair_mask.any(axis=0)
        record = {"pairs": np.packbits(pair_mask[left_mask][:, right_mask]).tobytes()}
        for side, members, mask in (
            ("left", left, left_mask),
            ("right", right, right_mask),
        ):
            record[f"{side}_block"] = tile[f"{side}_block"].as_py()
            record[f"{side}_ids"] = members.field("doc_id").to_numpy()[mask]
            record[f"{side}_copies"] = members.field("copies").to_numpy()[mask]
        return record

    side_schemas = (
        f"{side}_block long, {side}_ids array<long>, {side}_copies array<long>"
        for side in ("left", "right")
    )
    return tiles.mapInArrow(prune_batches, ", ".join(["pairs binary", *side_schemas]))


def _verify_tiles(tiles: DataFrame, config: JaccardJoin) -> DataFrame:
    """Per tile, return each linked text's verified ``links`` and the smallest id in its component as ``parent``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.concatenate(
                [verify_tile(tile) for tile in batch.to_struct_array()], axis=1
            )
            yield pa.record_batch(list(columns), names=["doc_id", "links", "parent"])

    def unpack_side(
        tile: pa.StructScalar, side: str
    ) -> tuple[np.ndarray, np.ndarray, Tokens]:
        members = tile[side].values
        ids = tile[f"{side}_ids"].values.to_numpy()
        text_by_id = dict(
            zip(
                members.field("doc_id").to_pylist(),
                to_utf8_bytes(members.field("text")),
            )
        )
        return (
            ids,
            tile[f"{side}_copies"].values.to_numpy(),
            config.shingles([text_by_id[doc_id] for doc_id in ids]),
        )

    def verify_tile(tile: pa.StructScalar) -> np.ndarray:
        left_ids, left_copies, left_sets = unpack_side(tile, "left")
        right_ids, right_copies, right_sets = unpack_side(tile, "right")
        is_similar = jaccard_matrix(left_sets, right_sets) >= config.threshold
        is_candidate = np.unpackbits(
            np.frombuffer(tile["pairs"].as_py(), np.uint8), count=is_similar.size
        )
        left_idx, right_idx = np.nonzero(
            is_similar & is_candidate.reshape(is_similar.shape)
        )

        ids = np.union1d(left_ids[left_idx], right_ids[right_idx])
        src = np.searchsorted(ids, left_ids)[left_idx]
        dst = np.searchsorted(ids, right_ids)[right_idx]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, src, right_copies[right_idx])
        np.add.at(links, dst, left_copies[left_idx])
        return np.stack([ids, links, ids[find_local_roots(len(ids), src, dst)]])

    return tiles.mapInArrow(verify_batches, "doc_id long, links long, parent long")
