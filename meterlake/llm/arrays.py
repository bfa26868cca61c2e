"""NumPy idioms for the ragged arrays that tasks work on."""

from collections.abc import Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where segments of these sizes start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of segments of these sizes: its segment, and its place in that segment."""
    segment = np.repeat(np.arange(len(sizes)), sizes)
    return segment, np.arange(len(segment)) - sizes_to_offsets(sizes)[segment]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before. The first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; for hashes, much faster than ``np.unique``."""
    ascending = np.sort(values)
    return ascending[run_start_mask(ascending)]


def bounded_slices(
    sizes: Sequence[int] | np.ndarray, max_total: int, max_count: int = 2**31
) -> Iterator[slice]:
    """Cut a sequence into consecutive slices within both limits. An oversized element gets a slice of its own."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        fitting = int(np.searchsorted(bounds, bounds[start] + max_total, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_count)
        yield slice(start, stop)
        start = stop


class SortedHashIndex:
    """Ascending 64-bit hashes, behind a bit table that turns away most absent ones without a search."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._shift = 64 - min(len(keys).bit_length() + 6, 24)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places of those ``hashes`` that are keys, and for each its first place and count among the keys."""
        places = np.flatnonzero(self._occupied[(hashes >> self._shift).view(np.int64)])
        first = np.searchsorted(self.keys, hashes[places])
        counts = np.searchsorted(self.keys, hashes[places], "right") - first
        present = counts > 0
        return places[present], first[present], counts[present]
