"""Prove that all texts in a candidate group are similar by comparing each with one reference set, not pairwise.

A group's *centre* is the set of tokens that occur in most of its texts. If two sets are missing ``m1`` and ``m2`` of
the centre's ``c`` tokens, and have ``e1`` and ``e2`` extra tokens, their Jaccard similarity is at least
``(c - m1 - m2) / (c + e1 + e2)``. That lies between the two values of ``(c - 2 m) / (c + 2 e)``, so all sets for
which this value meets the threshold form a *clique*. The bound holds for any centre; a poor one only loosens it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import distinct
from meterlake.llm.batches import iter_document_chunks, to_utf8_bytes
from meterlake.llm.frames import stored
from meterlake.llm.words import Tokens
from meterlake.operators.skew import Lookup


def get_majority_tokens(token_sets: Tokens) -> np.ndarray:
    """Return the tokens that occur in more than half of the sets, in ascending order."""
    tokens_per_text = [distinct(text.hashes) for text in token_sets.each_text()]
    tokens, counts = np.unique(np.concatenate(tokens_per_text), return_counts=True)
    return tokens[2 * counts > len(tokens_per_text)]


def assured_similarity(tokens: np.ndarray, centre: np.ndarray) -> float:
    """Return a lower bound on a non-empty set's Jaccard similarity to any set whose own bound is at least as high."""
    tokens = distinct(tokens)
    n_shared = len(np.intersect1d(tokens, centre, assume_unique=True))
    n_missing = len(centre) - n_shared
    n_extra = len(tokens) - n_shared
    return (len(centre) - 2 * n_missing) / (len(centre) + 2 * n_extra)


def find_cliques(
    candidates: DataFrame, tokenize: Callable[[list[bytes]], Tokens], threshold: float
) -> DataFrame:
    """Return ``doc_id`` and ``clique`` for texts guaranteed to meet ``threshold`` with the rest of their clique.

    ``candidates`` has ``doc_id``, ``text``, the group id ``home``, and ``share``, the index of a bounded-size shard
    of the group. The centre is computed from the first shard, and every text is compared with it. Groups with the
    same centre form one clique.
    """

    def compute_centre(texts: pa.Table) -> pa.Table:
        return pa.table(
            {
                "home": texts["home"][:1],
                "centre": [
                    get_majority_tokens(
                        tokenize(to_utf8_bytes(texts["text"]))
                    ).tobytes()
                ],
            }
        )

    def filter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_document_chunks(batches):
            centres = (
                np.frombuffer(tokens, np.uint64)
                for tokens in rows["centre"].to_pylist()
            )
            lower_bounds = map(
                assured_similarity,
                (text.hashes for text in tokenize(chunk).each_text()),
                centres,
            )
            yield rows.select(["doc_id", "clique"]).filter(
                np.fromiter(lower_bounds, float) >= threshold
            )

    candidates = stored(candidates.select("doc_id", "text", "home", "share"), "crowds")
    centres = (
        candidates.filter("share = 0")
        .groupBy("home")
        .applyInArrow(compute_centre, "home long, centre binary")
    )
    with_centres = Lookup.of(centres.withColumn("clique", F.md5("centre"))).join_to(
        candidates, ["home"]
    )
    return stored(
        with_centres.mapInArrow(
            filter_members, "doc_id long, clique string"
        ).dropDuplicates(["doc_id"]),
        "cliques",
    )


def count_clique_links(members: DataFrame) -> DataFrame:
    """Return each document's ``links`` (total ``copies`` of the other clique members) and ``parent`` (minimum id)."""
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("doc_id").alias("parent")
    )
    with_totals = Lookup.of(totals).join_to(members, ["clique"])
    return with_totals.select(
        "doc_id", (F.col("total") - F.col("copies")).alias("links"), "parent"
    )
