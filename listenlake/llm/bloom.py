"""Blocked Bloom filters over word hashes, with one filter per word length.

A hash sets one bit in each of the eight 64-bit lanes of one block, so a probe reads one cache line
(Putze, Sanders and Singler, 2007). The filters are stored contiguously, ordered by word length, and
any range of blocks can be built and probed independently.
"""

from dataclasses import dataclass

import numpy as np

from listenlake.llm import arrays

LANES = 8
LANE_BITS = 6

# A longer word has more edits to probe, so it gets more bits and fewer false positives per probe.
LETTERS_PER_BLOCK = 192


class FilterLayout:
    """Block layout of the filters. `words` is the word count for each of the ascending `lengths`."""

    def __init__(self, lengths: np.ndarray, words: np.ndarray):
        self._lengths = lengths
        self._starts = np.cumsum([0, *-(-lengths * words // LETTERS_PER_BLOCK)])
        self.blocks = int(self._starts[-1])

    def filters_for(self, lengths: np.ndarray) -> np.ndarray:
        """Return the first block and block count of each length's filter, or zeros if it has none."""
        found, indices = arrays.find(self._lengths, lengths)
        filters = np.zeros((2, len(lengths)), np.int64)
        filters[:, found] = (
            self._starts[indices],
            self._starts[indices + 1] - self._starts[indices],
        )
        return filters

    def lengths_in(self, blocks: range) -> tuple[int, int]:
        """Return the minimum and maximum word lengths whose filters overlap `blocks`."""
        first, last = (
            self._starts.searchsorted([blocks[0], blocks[-1]], side="right") - 1
        )
        return int(self._lengths[first]), int(self._lengths[last])


@dataclass(frozen=True)
class FilterBlocks:
    """Consecutive filter blocks starting at index `first`, with one row of `lanes` per block."""

    first: int
    lanes: np.ndarray

    def positives(self, hashes: np.ndarray, filters: np.ndarray) -> np.ndarray:
        """Return the indices of the `hashes` that map to these blocks and may be present."""
        rows = block_index(hashes, filters) - self.first
        candidates = np.flatnonzero(
            (filters[1] > 0) & (rows >= 0) & (rows < len(self.lanes))
        )
        rows = rows[candidates]
        patterns = arrays.mix64(hashes[candidates])
        for lane in range(LANES):
            is_set = self.lanes[rows, lane] & bit_in_lane(patterns, lane) != 0
            candidates = candidates[is_set]
            rows = rows[is_set]
            patterns = patterns[is_set]
        return candidates


def entries(hashes: np.ndarray, filters: np.ndarray) -> list[np.ndarray]:
    """Return the block indices and per-lane bitmasks needed to add `hashes` to their `filters`."""
    patterns = arrays.mix64(hashes)
    return [
        block_index(hashes, filters),
        *(bit_in_lane(patterns, lane) for lane in range(LANES)),
    ]


def block_index(hashes: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Return the block index of each hash. Supports up to 2**31 blocks per filter."""
    return filters[0] + ((hashes & 0xFFFFFFFF) * filters[1] >> 32)


def bit_in_lane(patterns: np.ndarray, lane: int) -> np.ndarray:
    """Return the single-bit mask that each pattern selects in `lane`."""
    return 1 << (patterns >> LANE_BITS * lane & (1 << LANE_BITS) - 1)
