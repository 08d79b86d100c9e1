"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Uses the column-wise algorithm of Bauer, Cox and Rosone (2013), extended to LCP arrays by Cox et al.
(2016). Each pass inserts one symbol per string, working from right to left. Rows are spilled to
disk. A pass scans the current file sequentially, writes the next one, and computes the insertion
positions of the next suffixes in the same scan. Suffixes are never compared directly.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from listenlake.llm.spill import SpillFolder

# Start-of-string sentinel. This byte never occurs in UTF-8.
NO_SYMBOL = 0xFF

BLOCK_ROWS = 1 << 19

# Consecutive rows: the symbol preceding each suffix, and the suffix's LCP with the previous row.
Block = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Insertions:
    """One pending suffix per unfinished string, sorted by target position (`rows`).

    `above` and `below` hold each suffix's LCP with the previous and next row.
    """

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def transform(
    strings: Sequence[bytes],
    spill: SpillFolder,
    max_lcp: int,
    block_rows: int = BLOCK_ROWS,
) -> Block:
    """Return the BWT and LCP arrays for the sorted suffixes of `strings`, empty suffixes first.

    Equal suffixes follow input order. LCP values stop at the end of the shorter suffix and are
    capped at `max_lcp`. `strings` must be sorted by descending length: shorter strings start later
    so that all finish in the last pass, which keeps the spill file small for longer.
    """
    first_pass = len(strings[0]) - np.array(list(map(len, strings)))
    if (np.diff(first_pass) < 0).any():
        raise ValueError("the strings must be in order of falling length")
    num_passes = len(strings[0]) + 1
    padded = b"".join(
        (bytes([NO_SYMBOL]) + string).ljust(num_passes) for string in strings
    )
    columns = np.frombuffer(padded, np.uint8).reshape(-1, num_passes).T[::-1].copy()
    active_counts = np.searchsorted(first_pass, np.arange(num_passes + 1), side="right")
    lcp_dtype = np.min_scalar_type(max_lcp)
    schema = pa.schema({"symbol": pa.uint8(), "common": pa.from_numpy_dtype(lcp_dtype)})
    initial_ids = np.arange(active_counts[0])
    zero_lcp = np.zeros(active_counts[0], lcp_dtype)
    pending = Insertions(initial_ids, initial_ids, zero_lcp, zero_lcp)
    # A trailing sentinel row ensures that every inserted row has a successor.
    blocks: Iterable[Block] = [(np.full(1, NO_SYMBOL, np.uint8), zero_lcp[:1])]
    for pass_index, column in enumerate(columns):
        symbols = column[pending.strings]
        scan = _ExtensionScan(pending, symbols, max_lcp)
        with spill.writer(f"pass-{pass_index}", schema) as writer:
            for block in _merge_insertions(blocks, pending, symbols, block_rows):
                writer.write_batch(pa.record_batch(list(block), schema=schema))
                scan.read(*block)
        pending = scan.next_insertions(
            active_counts[pass_index], active_counts[pass_index + 1]
        )
        blocks = (
            tuple(map(np.asarray, batch.columns))
            for batch in spill.drain(f"pass-{pass_index}")
        )
    symbols, lcp = (np.concatenate(chunks)[:-1] for chunks in zip(*blocks))
    return symbols, lcp


def iter_suffix_rows(
    symbols: np.ndarray, num_strings: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recover the suffix array, yielding string IDs and BWT rows for each suffix length from 0."""
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        num_strings, num_strings + len(symbols)
    )
    string_ids = rows = np.arange(num_strings)
    while len(rows):
        yield string_ids, rows
        can_extend = symbols[rows] != NO_SYMBOL
        string_ids = string_ids[can_extend]
        rows = lf_mapping[rows[can_extend]]


def _merge_insertions(
    blocks: Iterable[Block], pending: Insertions, symbols: np.ndarray, block_rows: int
) -> Iterator[Block]:
    """Merge the `pending` rows into `blocks` and yield the result in chunks."""
    insert_positions = pending.rows - np.arange(len(symbols))
    offset = 0
    for old_symbols, old_lcp in blocks:
        in_block = slice(
            *np.searchsorted(insert_positions, [offset, offset + len(old_symbols)])
        )
        rows = pending.rows[in_block] - offset - in_block.start
        offset += len(old_symbols)
        is_old = np.ones(len(old_symbols) + len(rows), bool)
        is_old[rows] = False
        merged = np.empty(len(is_old), np.uint8)
        lcp = np.empty(len(is_old), old_lcp.dtype)
        merged[is_old], merged[rows] = old_symbols, symbols[in_block]
        lcp[is_old] = old_lcp
        lcp[rows + 1], lcp[rows] = pending.below[in_block], pending.above[in_block]
        num_chunks = -(-len(merged) // block_rows)
        yield from zip(
            np.array_split(merged, num_chunks), np.array_split(lcp, num_chunks)
        )


class _ExtensionScan:
    """Computes, block by block, each pending suffix's rank and LCPs after prepending its symbol.

    By the LF mapping, an extended suffix's rank among suffixes starting with that symbol equals the
    original row's rank among rows with that symbol. Its neighbours are extensions of the nearest
    such rows, so each LCP is one plus the minimum LCP in between. If there is no such row, the
    minimum is taken to be -1.
    """

    def __init__(self, pending: Insertions, symbols: np.ndarray, max_lcp: int):
        can_extend = symbols != NO_SYMBOL
        self._strings = pending.strings[can_extend]
        self._rows = pending.rows[can_extend]
        self._symbols = symbols[can_extend]
        self._longest = max_lcp
        self._ranks, self._above, self._below = np.full((3, len(self._rows)), -1)
        self._passed = 0
        # Per-symbol state: occurrence count, minimum LCP since the last occurrence, and the pending
        # suffix at that occurrence, if any.
        self._seen = np.zeros(NO_SYMBOL, np.int64)
        self._since, self._waiting = np.full((2, NO_SYMBOL), -1)

    def read(self, symbols: np.ndarray, common: np.ndarray) -> None:
        size = len(symbols)
        # A stable sort on bytes is a radix sort, so this ranks the rows without comparisons.
        by_symbol = np.argsort(symbols, kind="stable")
        bucket_starts = symbols.searchsorted(
            np.arange(NO_SYMBOL + 1, dtype=np.uint8), sorter=by_symbol
        )
        present_symbols = np.flatnonzero(np.diff(bucket_starts))
        padded_lcp = np.append(common, np.full(2, self._longest, common.dtype))

        def get_next_rows(positions: np.ndarray) -> np.ndarray:
            return by_symbol.take(positions, mode="clip") + 1

        def get_min_lcp(starts, ends) -> np.ndarray:
            # Reverse the ranges so that the gaps between them are empty slices for `reduceat`.
            bounds = np.empty((np.broadcast(starts, ends).size, 2), np.intp)
            bounds[::-1, 0], bounds[::-1, 1] = starts, ends
            return np.minimum.reduceat(padded_lcp, bounds.ravel())[::2][::-1].astype(
                np.int32
            )

        resolved_symbols = present_symbols[self._waiting[present_symbols] >= 0]
        leading_lcp = get_min_lcp(0, get_next_rows(bucket_starts[resolved_symbols]))
        self._below[self._waiting[resolved_symbols]] = np.minimum(
            self._since[resolved_symbols], leading_lcp
        )
        self._waiting[resolved_symbols] = -1

        in_block = slice(
            *np.searchsorted(self._rows, [self._passed, self._passed + size])
        )
        rows = self._rows[in_block] - self._passed
        pending_symbols = self._symbols[in_block].astype(np.int64)
        is_pending = np.zeros(size, bool)
        positions = np.empty_like(rows)
        is_pending[rows] = True
        positions[np.argsort(self._symbols[in_block], kind="stable")] = np.flatnonzero(
            is_pending.take(by_symbol)
        )
        is_first = positions == bucket_starts[pending_symbols]
        is_last = positions + 1 == bucket_starts[pending_symbols + 1]
        self._ranks[in_block] = (
            self._seen[pending_symbols] + positions - bucket_starts[pending_symbols]
        )
        lcp_above = get_min_lcp(
            np.where(is_first, 0, get_next_rows(positions - 1)), rows + 1
        )
        self._above[in_block] = np.where(
            is_first, np.minimum(lcp_above, self._since[pending_symbols]), lcp_above
        )
        lcp_below = get_min_lcp(
            rows + 1, np.where(is_last, rows + 1, get_next_rows(positions + 1))
        )
        self._below[in_block] = np.where(is_last, -1, lcp_below)
        self._waiting[pending_symbols[is_last]] = in_block.start + np.flatnonzero(
            is_last
        )

        self._since = np.minimum(self._since, common.min())
        self._since[present_symbols] = get_min_lcp(
            get_next_rows(bucket_starts[present_symbols + 1] - 1), size + 1
        )
        self._seen += np.diff(bucket_starts)
        self._passed += size

    def next_insertions(self, prev_active_count: int, active_count: int) -> Insertions:
        """Return the empty suffixes of newly active strings, followed by the extended suffixes."""
        rows = (
            active_count
            + (np.cumsum(self._seen) - self._seen)[self._symbols]
            + self._ranks
        )
        lcp_above, lcp_below = np.minimum(
            [self._above + 1, self._below + 1], self._longest
        )
        order = np.argsort(self._symbols, kind="stable")
        new_ids = np.arange(prev_active_count, active_count)
        empty_suffixes = (
            new_ids,
            new_ids,
            np.zeros_like(new_ids),
            np.zeros_like(new_ids),
        )
        extended_suffixes = (
            column[order] for column in (self._strings, rows, lcp_above, lcp_below)
        )
        return Insertions(*map(np.append, empty_suffixes, extended_suffixes))
