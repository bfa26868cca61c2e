"""Vectorized tokenization of text batches into 64-bit word and n-gram hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from meterlake.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, expand_segments, mix64

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = f"[^{SEPARATORS}]+"

SPACE = ord(" ")
# Lowercases A-Z and maps every separator to a space.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def split_words(text: bytes) -> list[bytes]:
    return text.translate(NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Tokens:
    """Token hashes for a batch of texts. The tokens of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def of_text(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def each_text(self) -> Iterator[Tokens]:
        return (
            Tokens(self.of_text(index), np.array([0, size]))
            for index, size in enumerate(self.sizes)
        )

    def grams(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` tokens, including those that cross text boundaries."""
        count = max(len(self.hashes) - size + 1, 0)
        combined = self.hashes[:count].copy()
        for offset in range(1, size):
            combined *= GOLDEN_GAMMA
            combined += self.hashes[offset : offset + count]
        return mix64(combined)

    def shingles(self, size: int) -> Tokens:
        """Return each text's shingles of ``size`` tokens. A shorter, non-empty text yields a single shingle."""
        sizes = self.sizes
        counts = np.where(sizes >= size, sizes - size + 1, np.minimum(sizes, 1))
        text_indices, positions = expand_segments(counts)
        shingles = Tokens(
            np.pad(self.grams(size), (0, size))[self.bounds[text_indices] + positions],
            sizes_to_offsets(counts),
        )
        for index in np.flatnonzero((sizes > 0) & (sizes < size)):
            short_text = Tokens(self.of_text(index), sizes_to_offsets([sizes[index]]))
            shingles.of_text(index)[:] = short_text.grams(sizes[index])
        return shingles

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the high and low halves of an order-independent 128-bit digest of each text's tokens."""
        prefix_sums = (
            np.cumulative_sum(hashes, include_initial=True)
            for hashes in (self.hashes, mix64(self.hashes))
        )
        high, low = (
            np.diff(prefix_sum[self.bounds]).view(np.int64)
            for prefix_sum in prefix_sums
        )
        return high, low


class WordSpans:
    """Concatenated UTF-8 texts, original (``raw``) and normalized (``folded``), with each word's byte range."""

    def __init__(self, texts: Sequence[bytes]):
        self.raw = b" ".join([b"", *texts, b" " * 8])
        self.folded = self.raw.translate(NORMALIZATION_TABLE)
        in_word = np.frombuffer(self.folded, np.uint8) != SPACE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = word_boundaries[0::2] + 1
        self.ends = word_boundaries[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )

    def words(self) -> Tokens:
        return Tokens(hash_ranges(self.folded, self.starts, self.ends), self.bounds)


def hash_words(texts: Sequence[bytes]) -> Tokens:
    return WordSpans(texts).words()


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte blocks. ``data`` must extend at least 8 bytes past the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_blocks(block_starts: np.ndarray, range_ends: np.ndarray) -> np.ndarray:
        return (
            uint64_view[block_starts]
            & LOW_BYTE_MASKS[np.minimum(range_ends - block_starts, 8)]
        )

    hashes = read_blocks(starts, ends)
    long_ranges = np.flatnonzero(ends - starts > 8)
    tail_counts = (ends[long_ranges] - starts[long_ranges] - 1) // 8
    range_indices, block_indices = expand_segments(tail_counts)
    tail_blocks = read_blocks(
        starts[long_ranges][range_indices] + 8 * (block_indices + 1),
        ends[long_ranges][range_indices],
    )
    hashes[long_ranges] += np.add.reduceat(
        mix64(tail_blocks + (block_indices + 1).view(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(tail_counts)[:-1],
    )
    return mix64(hashes)
