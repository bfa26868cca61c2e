"""Tests for the Jaccard lower bound used to detect cliques and skip pairwise comparisons."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm import blocks, jaccard_join
from meterlake.llm.cliques import assured_similarity, get_majority_tokens
from meterlake.llm.words import hash_words
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, jaccard, generate_text

CHANGES = st.sets(st.integers(0, 60), max_size=12)


def to_token_array(tokens: set[int]) -> np.ndarray:
    return np.array(sorted(tokens), np.uint64)


@given(st.integers(0, 50), CHANGES, CHANGES)
def test_assured_similarity_is_lower_bound_on_jaccard(
    size, left_changes, right_changes
):
    centroid = set(range(size))
    left, right = (
        centroid ^ changes or {99} for changes in (left_changes, right_changes)
    )
    lower_bound = min(
        assured_similarity(to_token_array(tokens), to_token_array(centroid))
        for tokens in (left, right)
    )
    assert jaccard(left, right) >= lower_bound


def test_majority_tokens_use_document_frequency():
    centroid = get_majority_tokens(
        hash_words([b"a b c c c c", b"a b d", b"a d", b"a b e"])
    )
    assert centroid.tolist() == sorted(hash_words([b"a b"]).hashes.tolist())


def test_near_duplicate_cluster_is_fully_linked_with_linear_tile_count(
    spark, as_if_huge, monkeypatch
):
    rng = random.Random(7)
    cluster_size = 3000
    block_size = 16
    tile_counts = []
    original_tiles = jaccard_join._tiles

    def spy_on_tiles(*tables):
        tiles_df = original_tiles(*tables)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(blocks, "BLOCK_SETS", block_size)
    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    template = generate_text(rng, 200)
    # The last text is too far from the centroid to join the clique, but is a near-duplicate of every member.
    texts = (
        [f"{template} page{i}" for i in range(cluster_size)]
        + [template] * 2
        + [f"{template} {generate_text(rng, 40)}"]
    )
    classes_df = jaccard_join.near_duplicate_classes(
        documents(spark, list(enumerate(texts)))
    )
    assert collect_sorted_rows(classes_df) == [
        (doc_id, 0, len(texts) - 1) for doc_id in range(len(texts))
    ]
    assert tile_counts[0] < 5 * cluster_size / block_size
