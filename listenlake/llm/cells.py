"""Filter and verify candidate pairs within cells: groups of documents sharing a prefix token.

An oversized cell is split into tiles of bounded size. A task compares at most two tiles at a time.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, pmod, sequence, xxhash64

from listenlake.llm import tasks
from listenlake.llm.shingles import ORDER_BITS, SimilarityConfig, iter_shingles

TILE_TOKENS = 1 << 19
FILTER_WIDTH = 4096
ROWS_PER_BATCH = 10_000

# Join side flags. Within a cell, left-side documents are compared with right-side documents.
LEFT, RIGHT, BOTH = 1, 2, 3


class Cell:
    """A group of documents to compare for similarity.

    `reaches` holds the maximum size of a match for each document in this cell.
    `comparisons` counts the pairs that have been verified.
    """

    def __init__(
        self,
        sizes: Sequence[int],
        reaches: Sequence[int],
        prefixes: Sequence[np.ndarray],
        texts: Sequence[bytes],
        config: SimilarityConfig,
    ):
        self._sizes = np.array(sizes)
        self._reaches = np.array(reaches)
        self._texts = texts
        self._flagged = np.concatenate(prefixes)
        self._owners = np.repeat(np.arange(len(sizes)), list(map(len, prefixes)))
        self._similarity = config
        self._numbers = defaultdict(count().__next__)
        self._sets: dict[bytes, np.ndarray] = {}
        self._marked = np.zeros(self._sizes.sum(), bool)
        self.comparisons = 0

    def candidates(self) -> np.ndarray:
        """Return a mask of pairs that pass the size filter and each token order's prefix filter."""
        within_size_limit = self._sizes[:, None] <= self._reaches
        is_candidate = within_size_limit & within_size_limit.T
        for order in range(self._similarity.orders):
            prefix_indices = np.flatnonzero(self._flagged & (1 << order))
            tokens = self._flagged[prefix_indices] >> ORDER_BITS
            is_candidate &= _shared_key_mask(
                self._owners[prefix_indices], tokens, len(is_candidate)
            )
        return is_candidate

    def verified(self, doc_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose Jaccard similarity to the document meets the threshold.

        The comparison is exact: it uses shingle text rather than hashes.
        """
        self.comparisons += len(candidates)
        self._marked[self._set_of(doc_index)] = True
        overlaps = np.array(
            [np.count_nonzero(self._marked[self._set_of(i)]) for i in candidates]
        )
        self._marked[self._set_of(doc_index)] = False
        union_sizes = self._sizes[doc_index] + self._sizes[candidates] - overlaps
        return candidates[100 * overlaps >= self._similarity.percent * union_sizes]

    def roots(self, sides: np.ndarray) -> np.ndarray:
        """Return the lowest index in each document's connected component.

        Pairs that are already connected skip verification.
        """
        is_candidate = self.candidates() & _opposite_side_mask(sides)
        roots = np.full(len(sides), -1)
        for root in range(len(sides)):
            if roots[root] >= 0:
                continue
            roots[root], queue = root, [root]
            for doc_index in queue:
                if len(
                    candidates := np.flatnonzero(is_candidate[doc_index] & (roots < 0))
                ):
                    matches = self.verified(doc_index, candidates)
                    roots[matches] = root
                    queue.extend(matches)
        return roots

    def _set_of(self, doc_index: int) -> np.ndarray:
        """Return the document's cell-local shingle IDs. Duplicate texts are encoded only once."""
        text = self._texts[doc_index]
        if text not in self._sets:
            shingles = set(iter_shingles(text, self._similarity.width))
            self._sets[text] = np.fromiter(
                map(self._numbers.__getitem__, shingles), np.intp
            )
        return self._sets[text]


def map_cells(
    members_df: DataFrame,
    order: Sequence[str],
    func: Callable[..., Iterator[tuple]],
    *output_cols: str,
) -> DataFrame:
    """Call `func` with the columns of each cell, sorted by `order`. It must yield rows of bigints.

    The cell key (`leader`, `row`, `column`) must be the first three columns of `members_df`.
    """
    schema = pa.schema(dict.fromkeys(output_cols, pa.int64()))

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))

    def process_partition(batches: tasks.Batches) -> tasks.Batches:
        cells = groupby(
            chain.from_iterable(map(iter_rows, batches)), itemgetter(0, 1, 2)
        )
        results = (result for _, rows in cells for result in func(*zip(*rows)))
        for rows in tasks.chunk_by_size(results, lambda row: 1, ROWS_PER_BATCH):
            yield tasks.rows_to_batch(rows, schema)

    key_cols = members_df.columns[:3]
    sorted_df = members_df.repartition(*key_cols).sortWithinPartitions(
        *key_cols, *order
    )
    return tasks.map_arrow_batches(
        sorted_df, process_partition, ", ".join(f"{name} long" for name in output_cols)
    )


def required_tile_count(size: Column, docs_per_tile: int) -> Column:
    """Return an aggregate for the number of tiles a cell needs, ignoring rows with a null `size`."""
    return ceil(greatest(F.count(size) / docs_per_tile, F.sum(size) / TILE_TOKENS))


def assign_tile(tile_count_col: str) -> Column:
    """Assign each document to a tile by hashing `doc_id`."""
    return pmod(xxhash64("doc_id"), col(tile_count_col))


def all_tile_ids(tile_count_col: str) -> Column:
    """Return an array column of all tile IDs."""
    return sequence(lit(0).cast("long"), col(tile_count_col) - 1)


def _opposite_side_mask(sides: np.ndarray) -> np.ndarray:
    left_right_mask = (sides[:, None] & LEFT > 0) & (sides & RIGHT > 0)
    return left_right_mask | left_right_mask.T


def _shared_key_mask(
    doc_indices: np.ndarray, keys: np.ndarray, num_docs: int
) -> np.ndarray:
    """Return a boolean matrix of the document pairs that share at least one key."""
    unique_keys, columns = np.unique(keys, return_inverse=True)
    shares_key = np.zeros((num_docs, num_docs), bool)
    for start in range(0, len(unique_keys), FILTER_WIDTH):
        in_chunk = (columns >= start) & (columns < start + FILTER_WIDTH)
        incidence = np.zeros(
            (num_docs, min(FILTER_WIDTH, len(unique_keys) - start)), np.float32
        )
        incidence[doc_indices[in_chunk], columns[in_chunk] - start] = 1
        shares_key |= incidence @ incidence.T > 0
    return shares_key
