"""Tests for the NumPy hashing and array helpers against pure Python equivalents."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm.arrays import SortedHashIndex, bounded_slices, mix64
from meterlake.llm.words import hash_words, split_words
from tests.llm.corpora import words

TEXTS = st.lists(st.text("aaaaAb1é語😀 \n_\0-", max_size=40), max_size=8)


def hashes_match_value_equality(values: list, hashes: np.ndarray) -> bool:
    """Return whether hashes are equal if and only if the corresponding values are equal."""
    return len(values) == len(hashes) and len({*values}) == len({*hashes}) == len(
        {*zip(values, hashes)}
    )


@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashed = hash_words([text.encode() for text in texts])
    assert hashed.sizes.tolist() == [len(words(text)) for text in texts]
    assert hashes_match_value_equality(
        [word for text in texts for word in words(text)], hashed.hashes
    )
    assert all(
        split_words(text.encode()) == [word.encode() for word in words(text)]
        for text in texts
    )


@given(TEXTS, st.integers(1, 5))
def test_shingles_respect_text_boundaries_and_short_text_yields_one_shingle(
    texts, size
):
    shingles = [
        tuple(w[i : i + size])
        for w in map(words, texts)
        if w
        for i in range(max(len(w) - size + 1, 1))
    ]
    assert hashes_match_value_equality(
        shingles, hash_words([text.encode() for text in texts]).shingles(size).hashes
    )


def test_long_word_hashes_depend_on_last_byte_and_chunk_order():
    texts = [
        b"x" * 999 + b"a",
        b"x" * 999 + b"b",
        b"12345678aaaaaaaabbbbbbbb",
        b"12345678bbbbbbbbaaaaaaaa",
    ]
    assert len({*hash_words(texts).hashes}) == 4


@given(st.lists(st.integers(0, 12)), st.integers(1, 10), st.integers(1, 4))
def test_bounded_slices_cover_input_and_respect_limits(sizes, max_total, max_count):
    batches = [
        sizes[batch_slice]
        for batch_slice in bounded_slices(sizes, max_total, max_count)
    ]
    assert sum(batches, []) == sizes
    assert all(
        len(batch) == 1 or sum(batch) <= max_total and len(batch) <= max_count
        for batch in batches
    )


@given(st.lists(st.integers(0, 20)), st.lists(st.integers(0, 30)))
def test_sorted_hash_index_finds_all_occurrences(keys, lookup_keys):
    index = SortedHashIndex(np.sort(mix64(np.array(keys, np.uint64))))
    positions, _, counts = index.find(mix64(np.array(lookup_keys, np.uint64)))
    assert dict(zip(positions, counts)) == {
        i: keys.count(key) for i, key in enumerate(lookup_keys) if key in keys
    }
