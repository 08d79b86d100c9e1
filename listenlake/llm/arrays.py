"""Vectorized hashing and grouping utilities for NumPy arrays."""

from functools import lru_cache

import numpy as np

# The base of the polynomial hash, and the multipliers of the SplitMix64 finaliser.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

POWERS_STEP = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers and return signed values."""
    bits = values.view(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        bits = bits ^ (bits >> shift)
        bits *= multiplier
    bits ^= bits >> 31
    return bits.view(np.int64)


class RangeHasher:
    """Hashes any range of a byte array in constant time. Identical content has the same hash."""

    def __init__(self, data: np.ndarray):
        powers, self._inverses = _powers((len(data) // POWERS_STEP + 1) * POWERS_STEP)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data + np.uint8(1), powers[: len(data)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each range `[start, end)`."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Return the rolling hash of every window of `length` bytes, in order.

        Cheaper than `ranges`, but the low bits are poorly mixed.
        """
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= self._inverses[: len(hashes)]
        hashes *= MIX_MULTIPLIERS[0]
        return hashes.view(np.int64)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all `columns`."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs of equal rows."""
    starts = run_starts(*columns)
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct `values`. Sorting is much faster than hash-based `np.unique`."""
    values = np.sort(values)
    return values[run_starts(values)]


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `np.arange(n)` for each `n` in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find(sorted_keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `queries` found in `sorted_keys`, and the index of each matching key."""
    if not len(sorted_keys):
        return np.zeros(len(queries), bool), np.zeros(0, np.intp)
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    found = sorted_keys[indices] == queries
    return found, indices[found]


@lru_cache(1)
def _powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    )
