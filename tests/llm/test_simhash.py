"""Tests for SimHash: fingerprints against a bitwise reference implementation, and search against brute force."""

import math
import random
from collections import Counter

import pytest
import xxhash

from meterlake.llm import simhash
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import (
    TEXTS_WITHOUT_WORDS,
    documents,
    apply_random_edits,
    generate_text,
    words,
)

SPARK_HASH_SEED = 42


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text: str | None) -> int:
    votes = [0] * 64
    for word, count in Counter(words((text or "").lower())).items():
        weight = int(min(len(word), simhash.FULL_WEIGHT_LENGTH) * (1 + math.log(count)))
        word_hash = xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED)
        votes = [
            vote + (weight if word_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(8)
    texts = [generate_text(rng, length) for length in (1, 2, 10, 500, 200_000)] + [
        "É é, tie-tip",
        "x" * 100_000,
        *TEXTS_WITHOUT_WORDS,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    fingerprints_df = simhash.fingerprints(documents(spark, rows))
    assert dict(collect_sorted_rows(fingerprints_df)) == {
        doc_id: compute_reference_simhash(text) for doc_id, text in rows
    }
    assert (
        fingerprints_df.count() == len(rows) - 1
        and simhash.fingerprints(documents(spark, [])).count() == 0
    )


def test_small_edit_flips_few_bits_and_plan_has_no_python_udfs(spark, capsys):
    rng = random.Random(9)
    text = generate_text(rng, 2000, 10**9)
    rows = [
        (0, text),
        (1, apply_random_edits(rng, text, 5)),
        (2, generate_text(rng, 2000, 10**9)),
    ]
    fingerprints_df = simhash.fingerprints(documents(spark, rows))
    original, edited, unrelated = (
        fingerprint for _, fingerprint in collect_sorted_rows(fingerprints_df)
    )
    assert distance(original, edited) <= 3 and distance(original, unrelated) >= 16
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "radius, key_blocks, cell", [(3, 3, 1024), (5, 1, 8), (0, 1, 1024)]
)
def test_hamming_radius_search_matches_brute_force(
    spark, as_if_huge, monkeypatch, radius, key_blocks, cell
):
    monkeypatch.setattr(simhash, "CELL_FINGERPRINTS", cell)
    rng = random.Random(radius)
    centroids = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(600)
    )
    fingerprints = {
        to_signed_int64(rng.choice(centroids) ^ mask) for mask in flip_masks
    }
    neighbours = {
        query: sorted(
            candidate
            for candidate in fingerprints
            if 0 < distance(query, candidate) <= radius
        )
        for query in fingerprints
    }
    fingerprints_df = make_df(
        spark,
        [(fingerprint,) for fingerprint in [*fingerprints, *fingerprints, None]],
        "fingerprint long",
    )
    similar_df = simhash.find_similar_fingerprints(fingerprints_df, radius, key_blocks)
    assert collect_sorted_rows(similar_df) == sorted(
        (query, matches) for query, matches in neighbours.items() if matches
    )
