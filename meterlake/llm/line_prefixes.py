"""Filters and per-task candidate generation for an exact Jaccard similarity join on word sets.

With all sets ordered rarest word first, two sets that are similar enough must share a word near the start of both
(prefix and positional filters; Xiao et al., WWW 2008), be of similar size (length filter), and have nearly equal
parity bitmaps (Sandes et al., 2020). Bitmaps are not selective for large sets, so these use an extended prefix in
which they must share several words (Wang et al., SIGMOD 2012). None of the filters produces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    expand_segments,
    run_start_mask,
)
from meterlake.llm.batches import pack_binary_array, unpack_binary_array
from meterlake.llm.words import Tokens

# A token packs a word's frequency level (high bits) and truncated hash (low bits), so tokens sort rarest first.
HASH_BITS = 46
LEVEL_BITS = 6
TOKEN_BITS = HASH_BITS + LEVEL_BITS
MAX_LINES = 2 ** (64 - TOKEN_BITS)
COUNTER_BITS = 21

SHARED_WORDS_PER_SPARE = 48
PAIRS_AT_ONCE = 2**19
# A posting with this many candidates is in a large cluster; the rest of its search is deferred to the second pass.
CROWD = 64

TOKEN_BYTES = 8
POSTINGS_AT_ONCE = 2**19
POSTING_RECORD = np.dtype(
    {
        "names": [
            "doc_id",
            "line_no",
            "token",
            "size",
            "reach",
            "high_bits",
            "low_bits",
        ],
        "formats": ["i8", "i4", "i8", "i4", "i4", "i8", "i8"],
    }
)


@dataclass(frozen=True)
class JaccardThreshold:
    """Integer size and overlap bounds for a Jaccard similarity of at least ``top / bottom``."""

    top: int
    bottom: int

    @classmethod
    def at_least(cls, threshold: float) -> JaccardThreshold:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}"
            )
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def holds(self, first: set, second: set) -> bool:
        return len(first & second) >= self.overlap(len(first), len(second))

    def smallest_partner(self, size):
        return -(-size * self.top // self.bottom)

    def overlap(self, size, other_size):
        """Return the minimum number of words that sets of these sizes must share to match."""
        return -(-(size + other_size) * self.top // (self.top + self.bottom))

    def largest_partner(self, size, max_overlap):
        """Return the size of the largest set that can match while sharing at most ``max_overlap`` words."""
        return max_overlap * (self.top + self.bottom) // self.top - size


def get_counter_indices(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & (2**COUNTER_BITS - 1)).view(np.int64)


def summarize_lines(
    lines: Tokens, levels: np.ndarray, similarity: JaccardThreshold
) -> dict:
    """Compute the filter inputs for at most ``MAX_LINES`` lines, each of which must contain a word.

    ``size`` is a line's distinct word count, ``prefix`` holds its rarest tokens, and ``spare`` is the prefix
    extension: the number of tokens beyond those needed to share one token with every match.
    """
    word_levels = levels[get_counter_indices(lines.hashes)].astype(np.uint64)
    keys = np.sort(
        lines.owners.view(np.uint64) << TOKEN_BITS
        | word_levels << HASH_BITS
        | lines.hashes >> (64 - HASH_BITS)
    )
    keys = keys[run_start_mask(keys)]
    starts = np.flatnonzero(run_start_mask(keys >> TOKEN_BITS))
    size = np.diff(starts, append=len(keys))

    bit_masks = np.uint64(1) << (keys & 63)
    high_bits = np.bitwise_xor.reduceat(bit_masks * (keys >> 6 & 1), starts)
    low_bits = np.bitwise_xor.reduceat(bit_masks, starts) ^ high_bits

    min_overlap = similarity.smallest_partner(size)
    prefix_extension = min_overlap // SHARED_WORDS_PER_SPARE
    prefix_size = size - min_overlap + 1 + prefix_extension
    line_idx, position = expand_segments(prefix_size)
    prefix = (keys[starts[line_idx] + position] & (2**TOKEN_BITS - 1)).view(np.int64)
    return {
        "size": size,
        "spare": prefix_extension,
        "high_bits": high_bits.view(np.int64),
        "low_bits": low_bits.view(np.int64),
        "prefix": pack_binary_array(sizes_to_offsets(prefix_size), prefix),
    }


def iter_postings(summaries: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield one ``POSTING_RECORD`` per prefix token of each line summary, in batches of about ``POSTINGS_AT_ONCE``."""
    buffer = []
    for batch in summaries:
        prefix_sizes = pc.binary_length(batch["prefix"]).to_numpy() // TOKEN_BYTES
        for row_slice in bounded_slices(prefix_sizes, POSTINGS_AT_ONCE):
            lines, (line_idx, position) = batch[row_slice], expand_segments(
                prefix_sizes[row_slice]
            )
            postings = np.empty(len(line_idx), POSTING_RECORD)
            for name in ("doc_id", "line_no", "size", "high_bits", "low_bits"):
                postings[name] = lines[name].to_numpy()[line_idx]
            postings["token"] = unpack_binary_array(lines["prefix"], np.int64)
            postings["reach"] = (lines["size"].to_numpy() + lines["spare"].to_numpy())[
                line_idx
            ] - position
            buffer.append(postings)
            if sum(map(len, buffer)) >= POSTINGS_AT_ONCE:
                yield np.concatenate(buffer)
                buffer = []
    if buffer:
        yield np.concatenate(buffer)


def find_first_candidates(
    postings: pa.Table, similarity: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the first candidate for each posting. ``postings`` must be sorted by token and size.

    A posting's ``reach`` is an upper bound on the overlap between its line and any line found through this token.
    Returns the row indices of both sides of the candidate pairs, and a mask of *unresolved* rows: those in an
    additional candidate pair or an unchecked pair. This avoids emitting all pairs in a large cluster of similar lines.
    """
    size = postings["size"].to_numpy()
    max_overlap = postings["reach"].to_numpy()
    bitmaps = [
        postings[name].to_numpy().view(np.uint64) for name in ("high_bits", "low_bits")
    ]
    token_key = np.cumsum(run_start_mask(postings["token"].to_numpy())) << 32

    # Each row probes indexed_rows[low:high]: preceding rows that pass the length filter and its own positional filter.
    indexed_rows = np.flatnonzero(max_overlap >= similarity.overlap(size, size))
    index_keys = (token_key + size)[indexed_rows]
    low = np.searchsorted(index_keys, token_key + similarity.smallest_partner(size))
    high = np.searchsorted(
        index_keys,
        token_key + np.minimum(similarity.largest_partner(size, max_overlap), size),
        "right",
    )
    high = np.minimum(high, np.searchsorted(indexed_rows, np.arange(len(size))))

    pairs = [np.zeros((2, 0), np.int64)]
    window_size = 1
    candidate_counts = np.zeros(len(size), np.int64)
    is_unresolved = np.zeros(len(size), bool)
    active_rows = np.flatnonzero(high > low)
    while len(active_rows):
        probe_counts = np.minimum(
            high[active_rows] - low[active_rows],
            max(1, min(window_size, PAIRS_AT_ONCE // len(active_rows))),
        )
        active_idx, offset = expand_segments(probe_counts)
        probe = active_rows[active_idx]
        candidate = indexed_rows[high[probe] - 1 - offset]
        min_overlap = similarity.overlap(size[probe], size[candidate])
        hamming_distance = sum(
            np.bitwise_count(bits[probe] ^ bits[candidate]) for bits in bitmaps
        )
        passes_filters = (max_overlap[candidate] >= min_overlap) & (
            hamming_distance <= size[probe] + size[candidate] - 2 * min_overlap
        )
        probe, candidate = probe[passes_filters], candidate[passes_filters]
        is_first = run_start_mask(probe) & (candidate_counts[probe] == 0)
        pairs.append(np.stack([probe[is_first], candidate[is_first]]))
        is_unresolved[probe[~is_first]] = is_unresolved[candidate[~is_first]] = True
        np.add.at(candidate_counts, probe, 1)
        high[active_rows] -= probe_counts
        active_rows = active_rows[
            (high[active_rows] > low[active_rows])
            & (candidate_counts[active_rows] < CROWD)
        ]
        window_size = 2 * window_size

    stopped_early = high > low
    start_counts, end_counts = (
        np.bincount(bounds[stopped_early], minlength=len(indexed_rows) + 1)
        for bounds in (low, high)
    )
    is_unresolved[indexed_rows[np.cumsum(start_counts - end_counts)[:-1] > 0]] = True
    probe_rows, candidate_rows = np.concatenate(pairs, axis=1)
    return probe_rows, candidate_rows, is_unresolved | stopped_early
