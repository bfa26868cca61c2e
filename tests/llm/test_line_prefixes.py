"""Tests for the packed binary format used to pass line prefixes and postings between tasks."""

import random

import numpy as np
import pyarrow as pa

from meterlake.llm import line_prefixes
from meterlake.llm.batches import pack_binary_array, unpack_binary_array
from meterlake.llm.line_prefixes import (
    COUNTER_BITS,
    JaccardThreshold,
    iter_postings,
    summarize_lines,
)
from meterlake.llm.words import hash_words
from tests.llm.corpora import generate_text


def test_packed_array_round_trips_after_slicing():
    column = pack_binary_array(np.array([0, 2, 2, 5]), np.arange(5, dtype=np.int32))
    assert [
        unpack_binary_array(column[row : row + 1], np.int32).tolist()
        for row in range(3)
    ] == [[0, 1], [], [2, 3, 4]]
    assert unpack_binary_array(
        pa.chunked_array([column[2:], column[:1]]), np.int32
    ).tolist() == [2, 3, 4, 0, 1]
    assert unpack_binary_array(column[:0], np.int32).tolist() == []


def test_emits_one_posting_per_prefix_token_regardless_of_batching(monkeypatch):
    monkeypatch.setattr(line_prefixes, "POSTINGS_AT_ONCE", 25)
    rng = random.Random(0)
    hashed_words = hash_words(
        [generate_text(rng, length).encode() for length in [1, 4, 30, 400] * 10]
    )
    summary = summarize_lines(
        hashed_words,
        np.zeros(2**COUNTER_BITS, np.uint8),
        JaccardThreshold.at_least(0.8),
    )
    lines = pa.record_batch(
        {"doc_id": np.arange(40) - 2**40, "line_no": np.arange(40, dtype=np.int32)}
        | summary
    )
    expected = [
        (
            line["doc_id"],
            line["line_no"],
            token,
            line["size"] + line["spare"] - position,
        )
        for line in lines.to_pylist()
        for position, token in enumerate(
            np.frombuffer(line["prefix"], np.int64).tolist()
        )
    ]
    posting_batches = list(iter_postings(iter([lines[:7], lines[7:7], lines[7:]])))
    assert len(posting_batches) > 3
    assert (
        np.concatenate(posting_batches)[
            ["doc_id", "line_no", "token", "reach"]
        ].tolist()
        == expected
    )
