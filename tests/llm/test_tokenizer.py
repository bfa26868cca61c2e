"""Tests that chunked tokenization produces the same tokens as encoding each text in full."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.tokenizer import Tokenizer, build_encoding, read_ranks

WHITESPACE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u2028",
    "\u3000",
]
NON_WHITESPACE_FRAGMENTS = [
    "a",
    "the",
    "Word",
    "'s",
    "'",
    "ll",
    "12",
    ".",
    "?!",
    "é",
    "à",
    "ß",
    "語",
    "🙂",
    "\x00",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(WHITESPACE_FRAGMENTS + NON_WHITESPACE_FRAGMENTS), max_size=12
).map("".join) | st.text(max_size=20)


@pytest.fixture(scope="module")
def both():
    ranks = read_ranks()
    return Tokenizer(ranks), build_encoding(ranks)


def assert_same_tokens(
    tokenizer: Tokenizer, reference_encoding, texts: list[bytes]
) -> None:
    token_ids, token_counts = tokenizer.encode(texts)
    expected = [
        [
            *reference_encoding.encode_ordinary(text.decode(errors="replace")),
            reference_encoding.n_vocab,
        ]
        for text in texts
    ]
    assert [
        sequence.tolist()
        for sequence in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ] == expected


@settings(max_examples=1500, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_chunked_tokenization_matches_reference_encoding(both, texts):
    assert_same_tokens(*both, [text.encode() for text in texts])


def test_invalid_bytes_are_replaced(both):
    # Deliberately malformed UTF-8.
    assert_same_tokens(*both, [b"cut \xe2\x80 short \xff\n\xc3", b"\xa9 stray", b""])


def test_long_whitespace_run_does_not_affect_other_texts(both):
    tokenizer, reference_encoding = both
    normal_text = b"wide" + b"\n" * 5001 + b"gap"
    oversized_text = b" a" + b" " * 1_500_000 + b"b"
    token_ids, token_counts = tokenizer.encode([normal_text, oversized_text])
    assert token_ids[
        : token_counts[0] - 1
    ].tolist() == reference_encoding.encode_ordinary(normal_text.decode())
    assert (
        reference_encoding.decode_bytes(token_ids[token_counts[0] : -1].tolist())
        == oversized_text
    )
