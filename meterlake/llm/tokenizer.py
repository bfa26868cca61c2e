"""Batched byte-level BPE tokenizer that encodes each distinct word only once.

The split pattern has no lookbehind, and no match crosses from non-whitespace into whitespace. A text can therefore be
split wherever whitespace begins, and tokenizing those *chunks* gives exactly the same tokens as the whole text.
"""

import base64
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from meterlake.llm.arrays import sizes_to_offsets
from meterlake.llm.batches import to_list_array

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LONG_CHUNK = 4096
LONG_WHITESPACE_PATTERN = re.compile(rf"(\s{{{LONG_CHUNK}}})")
# Byte values that can end a UTF-8 whitespace character. The highest such character is U+3000 (ideographic space).
WHITESPACE_END_BYTE_MASK = np.isin(
    range(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)


def read_ranks(vocabulary_path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    path = (
        Path(vocabulary_path)
        if vocabulary_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class Tokenizer:
    """BPE tokenizer whose end token is the first ID after the vocabulary. Broadcast it to compile once per worker."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.end_token = max(ranks.values()) + 1
        self._token_bytes = np.zeros(self.end_token, np.int32)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token IDs and the token count per text.

        The end token is appended to each text and included in its count. Invalid bytes are treated as replacement
        characters. Larger batches are more efficient because more words repeat.
        """
        texts = [text.decode(errors="replace").encode() for text in texts]
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = _whitespace_start_mask(data)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        chunks = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        chunks = chunks.dictionary_encode()
        token_ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        token_offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(offsets, text_offsets)
        ]
        return (
            np.insert(token_ids.values.to_numpy(), token_offsets[1:], self.end_token),
            np.diff(token_offsets) + 1,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        """Return each chunk's token IDs, encoding adjacent short chunks together where no token can span both."""
        sizes = pc.binary_length(chunks).to_numpy()
        offsets = sizes_to_offsets(sizes)
        data = chunks.buffers()[2].to_pybytes()[: offsets[-1]]
        is_long = np.pad(sizes >= LONG_CHUNK, 1, constant_values=True)
        split_offsets = offsets[
            ~_whitespace_start_mask(data)[offsets] | is_long[:-1] | is_long[1:]
        ].tolist()
        encoded_segments = (
            self._merge(data[start:end].decode())
            for start, end in pairwise(split_offsets)
        )
        token_ids = np.concatenate([np.zeros(0, np.uint32), *encoded_segments]).view(
            np.int32
        )
        return to_list_array(
            np.searchsorted(sizes_to_offsets(self._token_bytes[token_ids]), offsets),
            token_ids,
        )

    def _merge(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text)
        except ValueError:
            # The split pattern overflows the regex stack at about a million consecutive whitespace characters.
            return np.concatenate(
                [
                    self._encoding.encode_to_numpy(part)
                    for part in LONG_WHITESPACE_PATTERN.split(text)
                ]
            )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return build_encoding(self.ranks)


def _whitespace_start_mask(data: bytes) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces and line feeds guaranteed to start a whitespace run."""
    byte_values = np.frombuffer(data, np.uint8)
    whitespace_offsets = np.flatnonzero(
        (byte_values == ord(" ")) | (byte_values == ord("\n"))
    )
    is_start = np.zeros(len(byte_values) + 1, bool)
    is_start[whitespace_offsets] = ~WHITESPACE_END_BYTE_MASK[
        byte_values[whitespace_offsets - 1]
    ]
    return is_start
