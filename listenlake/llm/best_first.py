"""Best-first top-k retrieval within a shard, without scoring every matching document.

Each posting list has a sparse table (Bender and Farach-Colton, 2000) that gives its maximum impact
over any interval of documents. Summing these maxima over the query's lists gives an upper bound on
every score in the interval. The intervals with the highest bounds are split at their highest-impact
document, which is then scored, until no remaining interval can improve the top k.
"""

import numpy as np

from listenlake.llm.postings import DOC_NUMBER_BITS, DOC_NUMBER_MASK

# Split this many of the best intervals per step to amortize NumPy's per-call overhead.
SPLITS_PER_STEP = 64

# Break impact ties by a permutation of the document numbers, so that a run of duplicates is split
# in its interior rather than one document at a time from one end.
PERMUTATION = 0x9E3779
INVERSE_PERMUTATION = pow(PERMUTATION, -1, 1 << DOC_NUMBER_BITS)

# Row indices of an interval array. `END` is exclusive.
FIRST, END, BOUND, PIVOT = range(4)


class RangeMaxTable:
    """Range-maximum sparse tables over concatenated lists of positive `values`, longest first."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        spans = [1 << level for level in range(int(lengths[0]).bit_length())]
        sizes = [lengths[lengths >= span].sum() - span + 1 for span in spans]
        self._offsets = np.cumsum([0, *sizes])
        self._table = np.empty(self._offsets[-1], np.int64)
        levels = np.split(self._table, self._offsets[1:-1])
        levels[0][:] = values
        for prev_level, level, span in zip(levels, levels[1:], spans):
            np.maximum(
                prev_level[: len(level)],
                prev_level[span : span + len(level)],
                out=level,
            )

    def greatest(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each range, or 0 if empty. Each range must lie within one list."""
        maxima = np.zeros(starts.shape, np.int64)
        non_empty = starts < ends
        starts, ends = starts[non_empty], ends[non_empty]
        level = np.frexp(ends - starts)[1] - 1
        offset = self._offsets[level]
        left = self._table[offset + starts]
        right = self._table[offset + ends - (1 << level)]
        maxima[non_empty] = np.maximum(left, right)
        return maxima


class TopK:
    """Tracks the `k` highest positive `scores` and their `doc_ids`, breaking ties by lowest ID."""

    def __init__(self, k: int):
        self._k = k
        self.scores = self.doc_ids = np.zeros(0, np.int64)

    def would_take(self, scores: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that qualify for the current top k."""
        if len(self.scores) < self._k:
            return scores > 0
        wins_tie = (scores == self.scores[-1]) & (doc_ids < self.doc_ids[-1])
        return (scores > self.scores[-1]) | wins_tie

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge qualifying candidates into the top k."""
        if (qualifies := self.would_take(scores, doc_ids)).any():
            scores = np.append(self.scores, scores[qualifies])
            doc_ids = np.append(self.doc_ids, doc_ids[qualifies])
            top_indices = np.lexsort((doc_ids, -scores))[: self._k]
            self.scores, self.doc_ids = scores[top_indices], doc_ids[top_indices]


class Shard:
    """Posting lists of the given `lengths`, longest first, over documents in ascending ID order.

    `scored` counts the documents scored across all searches.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        lengths: np.ndarray,
        numbers: np.ndarray,
        impacts: np.ndarray,
    ):
        self._doc_ids = doc_ids
        self._postings = (
            np.repeat(np.arange(len(lengths)) << DOC_NUMBER_BITS, lengths) | numbers
        )
        permuted = numbers.astype(np.int64) * PERMUTATION & DOC_NUMBER_MASK
        self._maxima = RangeMaxTable(impacts << DOC_NUMBER_BITS | permuted, lengths)
        self.scored = 0

    def search(self, list_ids: np.ndarray, top_k: TopK) -> None:
        """Update `top_k` with the best documents by total impact in the given posting lists."""
        intervals = self._between(list_ids, np.array([[0, len(self._doc_ids)]]))[
            :, :, 0
        ]
        while True:
            is_competitive = top_k.would_take(
                intervals[BOUND], self._doc_ids[intervals[FIRST]]
            )
            if not is_competitive.any():
                return
            intervals = intervals[:, is_competitive]
            by_bound = np.lexsort((intervals[FIRST], -intervals[BOUND]))
            first, end, _, pivot = intervals[:, by_bound[:SPLITS_PER_STEP]]
            splits = self._between(
                list_ids, np.column_stack([first, pivot, pivot + 1, end])
            )
            splits = splits.reshape(len(splits), -1)
            # For a single-document interval, the upper bound is the exact score.
            sizes = splits[END] - splits[FIRST]
            singletons = splits[:, sizes == 1]
            top_k.offer(singletons[BOUND], self._doc_ids[singletons[FIRST]])
            self.scored += singletons.shape[1]
            intervals = np.hstack(
                [intervals[:, by_bound[SPLITS_PER_STEP:]], splits[:, sizes > 1]]
            )

    def _between(self, list_ids: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Build the intervals between adjacent document numbers in each row of `boundaries`."""
        offsets = self._postings.searchsorted(
            list_ids[:, None, None] << DOC_NUMBER_BITS | boundaries
        )
        maxima = self._maxima.greatest(offsets[:, :, :-1], offsets[:, :, 1:])
        pivots = (
            maxima.max(axis=0) & DOC_NUMBER_MASK
        ) * INVERSE_PERMUTATION & DOC_NUMBER_MASK
        return np.stack(
            [
                boundaries[:, :-1],
                boundaries[:, 1:],
                (maxima >> DOC_NUMBER_BITS).sum(axis=0),
                pivots,
            ]
        )
