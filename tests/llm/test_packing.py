"""Tests for sequence packing: bucket lengths against exhaustive search, and lossless text round trips."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm.packing import optimal_bucket_lengths, pack
from meterlake.llm.tokenizer import build_encoding, read_ranks
from tests.helpers import collect_sorted_rows, session_settings
from tests.llm.corpora import TEXTS_WITHOUT_WORDS, documents, generate_text


def compute_total_padding(histogram: dict[int, int], bucket_lengths: list[int]) -> int:
    return sum(
        count
        * min(
            padded_length - length
            for padded_length in bucket_lengths
            if padded_length >= length
        )
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**10), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_bucket_lengths_minimize_padding(histogram, max_buckets):
    bucket_lengths = optimal_bucket_lengths(histogram, max_buckets)
    candidates = (
        [*other_lengths, max(histogram)]
        for count in range(max_buckets)
        for other_lengths in combinations(histogram, count)
    )
    assert len(bucket_lengths) <= max_buckets and bucket_lengths == sorted(
        set(bucket_lengths)
    )
    assert compute_total_padding(histogram, bucket_lengths) == min(
        compute_total_padding(histogram, candidate) for candidate in candidates
    )


def test_pack_fills_batches_within_budget_and_preserves_all_tokens(spark, as_if_huge):
    rng = random.Random(3)
    texts = (
        [generate_text(rng, rng.randrange(30)) for _ in range(300)]
        + ["same"] * 200
        + TEXTS_WITHOUT_WORDS
    )
    texts += [generate_text(rng, 20_000), "😀 <|endoftext|> é\0"]
    docs_df = documents(spark, list(enumerate(texts)))
    encoding = build_encoding(read_ranks())
    sequences = sorted(
        pack(docs_df, max_length=64, buckets=4, batch_tokens=200).collect()
    )

    tokens_by_doc = defaultdict(list)
    batches = defaultdict(list)
    for sequence in sequences:
        assert (
            len(tokens_by_doc[sequence.doc_id]) == 64 * sequence.piece
            and len(sequence.token_ids) == sequence.n_tokens
        )
        tokens_by_doc[sequence.doc_id] += sequence.token_ids
        batches[sequence.batch_id].append(sequence)
    assert list(tokens_by_doc.values()) == [
        [*encoding.encode_ordinary(text or ""), encoding.n_vocab] for text in texts
    ]

    bucket_lengths = optimal_bucket_lengths(
        Counter(sequence.n_tokens for sequence in sequences), 4
    )
    assert all(
        s.padded_length
        == bucket_lengths[s.bucket]
        == min(n for n in bucket_lengths if n >= s.n_tokens)
        for s in sequences
    )
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        (bucket,) = {sequence.bucket for sequence in batch}
        is_last_in_bucket = (
            batch_id + 1 not in batches or batches[batch_id + 1][0].bucket != bucket
        )
        assert sorted(sequence.slot for sequence in batch) == list(range(len(batch)))
        assert (
            len(batch) == 200 // bucket_lengths[bucket]
            or is_last_in_bucket
            and len(batch) < 200 // bucket_lengths[bucket]
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            sorted(
                pack(
                    docs_df.repartition(2), max_length=64, buckets=4, batch_tokens=200
                ).collect()
            )
            == sequences
        )


def test_pack_handles_edge_cases(spark):
    packed_df = pack(documents(spark, [(None, "a"), (1, "a"), (1, "a")]))
    assert collect_sorted_rows(packed_df, "doc_id", "n_tokens", "batch_id") == [
        (None, 2, 0),
        (1, 2, 0),
        (1, 2, 0),
    ]
    assert collect_sorted_rows(packed_df, "slot") == [(0,), (1,), (2,)]
    assert pack(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        pack(documents(spark, []), max_length=64, batch_tokens=63)


def test_long_single_character_runs_round_trip(spark):
    texts = ["a" * 1_500_000, " " * 1_500_000 + "x", "語" * 300_000]
    tokens_by_doc = defaultdict(list)
    for doc_id, _, token_ids in collect_sorted_rows(
        pack(documents(spark, list(enumerate(texts)))), "doc_id", "piece", "token_ids"
    ):
        tokens_by_doc[doc_id] += token_ids
    assert [
        build_encoding(read_ranks()).decode(token_ids[:-1])
        for token_ids in tokens_by_doc.values()
    ] == texts
