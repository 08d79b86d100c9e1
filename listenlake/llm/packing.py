"""Pack documents into training sequences in order, choosing cut points by dynamic programming.

Documents are concatenated into one token stream. A sequence may end at a document boundary at no
cost, or at a sentence boundary with a penalty. The cuts that minimize padding plus penalties are
found in linear time, because the best previous cut is a sliding-window minimum.

For parallelism, the stream is partitioned into ranges (the `stretch` column) of a few hundred
consecutive documents. Each range starts a new sequence, which costs about half a sequence of
padding. Packing is optimal within a range of any length: cuts are emitted only once later input
can no longer change them.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    pmod,
    regexp_extract,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from listenlake.functions import ColumnOrName, as_column
from listenlake.llm import arrays, tasks
from listenlake.llm.identities import NULL_ID
from listenlake.llm.tokenizing import (
    TOKEN_DTYPE,
    Encoder,
    default_tokenizer_file,
    encoder_for,
    token_bytes,
)

# Range boundaries are quantiles of a hash-based sample with this many sort keys per range.
SAMPLES_PER_RANGE = 16

# Bytes of text to tokenize per chunk. The chunk size does not affect the cuts.
ENCODED_BYTES = 4 << 20
DOCUMENT_BYTES = 50


@dataclass(frozen=True)
class PackingConfig:
    """Sequence `capacity`, end-of-document token id, and cut penalties.

    Penalties are measured in padding tokens. A sentence longer than `long_sentence` tokens could
    waste that much space, or not fit at all, so it may be split at a cost of `truncation_penalty`.
    A sequence below capacity whose length is a power of two is not padded, but costs
    `short_penalty`.
    """

    capacity: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    truncation_penalty: int = 64
    long_sentence: int = 128
    short_penalty: int = 128

    def candidates(
        self, document_ends: np.ndarray, sentence_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate cut positions, starting at 0, and their penalties."""
        ends = arrays.distinct(np.concatenate([[0], document_ends, sentence_ends]))
        max_length = min(self.long_sentence, self.capacity)
        step = max(1, max_length // 8)
        long_indices = np.flatnonzero(np.diff(ends) > max_length)
        mid_sentence_cuts = [
            np.arange(ends[i] + step, ends[i + 1], step) for i in long_indices
        ]
        positions = np.sort(np.concatenate([ends, *mid_sentence_cuts]))
        penalties = np.full(len(positions), self.truncation_penalty)
        penalties[np.searchsorted(positions, sentence_ends)] = self.sentence_penalty
        penalties[np.searchsorted(positions, np.append(0, document_ends))] = 0
        return positions, penalties


def pack_documents(
    documents: DataFrame,
    layout: PackingConfig = PackingConfig(),
    tokenizer_file: str | None = None,
    order: ColumnOrName = "doc_id",
    stretch_documents: int = 512,
    max_stretches: int = 1 << 16,
) -> DataFrame:
    """Tokenize `documents` (`doc_id`, `text`) and split them into pieces assigned to sequences.

    Each piece has a `doc_id`, a `start` and `length` within that document's `doc_tokens`, a
    `sequence_id`, an `offset` within that sequence, and token `ids` as little-endian 32-bit
    integers. Sequence ids increase with the integer `order` but are not contiguous.
    `tokenizer_file` must exist on every executor. Each range holds about `stretch_documents`
    documents, or more if the number of ranges would exceed `max_stretches`.

    A null or empty text produces only the end-of-document token. Long texts are split as often as
    needed. Rows are not deduplicated, and a null `order` sorts first. Within a range, ties are
    broken by id and text; a heavily repeated `order` value is spread over several ranges. All other
    columns are ignored. Empty input produces empty output.
    """
    sort_key = coalesce(as_column(order).cast("long"), lit(NULL_ID)).alias("place")
    text = tasks.sanitize_text().cast("binary").alias("text")
    texts_df = documents.select(
        sort_key, col("doc_id").cast("long").alias("doc_id"), text
    )
    range_id = _assign_range_id(
        texts_df.select("place"), stretch_documents, max_stretches
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = texts_df.select(range_id.alias("stretch"), "*")
    partitioned_df = partitioned_df.repartitionById(
        num_partitions, col("stretch").cast("int")
    )
    return tasks.map_arrow_batches(
        partitioned_df.sortWithinPartitions(*partitioned_df.columns).drop("place"),
        partial(
            _pack_ranges, layout=layout, path=tokenizer_file or default_tokenizer_file()
        ),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
        " ids binary",
    )


def pack_in_storage_order(documents: DataFrame, **options) -> DataFrame:
    """Run `pack_documents` in the order Spark wrote the rows.

    A DataFrame without file metadata is written to storage first.
    """
    try:
        sort_key = _storage_position(documents)
        documents.select(sort_key)
    except AnalysisException:
        documents = tasks.settle(documents.select("doc_id", "text"))
        sort_key = _storage_position(documents)
    return pack_documents(documents, order=sort_key, **options)


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with token `ids`, `doc_ids` and `lengths`.

    Sequences are padded to `capacity` unless their length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    size = when(bit_count(F.sum("length")) == 1, F.sum("length")).otherwise(capacity)
    return (
        pieces_df.groupBy("sequence_id")
        .agg(
            sorted_pieces.alias("pieces"),
            (size * TOKEN_DTYPE.itemsize).cast("int").alias("bytes"),
        )
        .select(
            "sequence_id",
            rpad(token_ids, col("bytes"), lit(token_bytes([pad_id]))).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def find_optimal_cuts(
    positions: np.ndarray,
    penalties: np.ndarray,
    layout: PackingConfig,
    goes_on: bool = False,
) -> np.ndarray:
    """Return the cut `positions` that minimize padding plus penalties, including both endpoints.

    If more input follows (`goes_on`), stop at the last cut that is optimal regardless of that
    input. This is the last cut shared by the optimal paths to all positions from which a sequence
    could extend past the current end.
    """
    predecessors = _find_best_predecessors(positions, penalties, layout)
    last = len(positions) - 1
    frontier_start = positions.searchsorted(
        positions[last] - layout.capacity, side="right"
    )
    frontier = set(range(frontier_start if goes_on else last, last + 1))
    while len(frontier) > 1:
        frontier.remove(latest := max(frontier))
        frontier.add(predecessors[latest])
    path = list(frontier)
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]]


def _find_best_predecessors(
    positions: np.ndarray, penalties: np.ndarray, layout: PackingConfig
) -> list[int]:
    """Return the index of the optimal previous cut for each candidate position.

    The token count is fixed, so minimizing total padded length also minimizes padding. A monotonic
    queue holds the cuts within `capacity` of the current position, ordered by position and cost.
    """
    capacity = layout.capacity
    unpadded = _unpadded_sequences(positions, layout)
    end, start, unpadded_cost = next(unpadded)
    positions = positions.tolist()
    penalties = penalties.tolist()
    predecessors = [0] * len(positions)
    costs = [0] * len(positions)
    queue = deque([0])
    for index in range(1, len(positions)):
        window_start = positions[index] - capacity
        while positions[best := queue[0]] < window_start:
            queue.popleft()
        cost = costs[best] + capacity
        while end == index:
            if costs[start] + unpadded_cost < cost:
                best, cost = start, costs[start] + unpadded_cost
            end, start, unpadded_cost = next(unpadded)
        predecessors[index] = best
        costs[index] = cost = cost + penalties[index]
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(index)
    return predecessors


def _unpadded_sequences(
    positions: np.ndarray, layout: PackingConfig
) -> Iterator[tuple[int, int, int]]:
    """Return (end index, start index, cost) for each power-of-two sequence below capacity.

    Results are ordered by end index and followed by a (-1, -1, -1) sentinel.
    """
    sizes = 1 << np.arange((layout.capacity - 1).bit_length())
    start_positions = positions - sizes[:, None]
    starts = positions.searchsorted(start_positions)
    ends, size_indices = np.nonzero((positions[starts] == start_positions).T)
    columns = (
        ends,
        starts[size_indices, ends],
        sizes[size_indices] + layout.short_penalty,
    )
    return zip(*([*column.tolist(), -1] for column in columns))


def _storage_position(documents: DataFrame) -> Column:
    """Build a sort key from each row's writer task, file number and row index.

    Relies on Spark's output file names, which contain the task number and a per-task file counter.
    """
    metadata = documents.metadataColumn("_metadata")
    task_number, file_number = (
        zeroifnull(regexp_extract(metadata["file_name"], pattern, 1).try_cast("long"))
        for pattern in (r"^part-(\d+)", r"[-.]c(\d+)\.")
    )
    return (
        shiftleft(task_number, 42) + shiftleft(file_number, 32) + metadata["row_index"]
    )


def _assign_range_id(
    keys_df: DataFrame, stretch_documents: int, max_stretches: int
) -> Column:
    """Assign sort keys to ranges of similar size. Unlike Spark's ranges, these are deterministic.

    A hot key forms the boundary of several ranges, and its rows are salted across them.
    """
    tasks.prepare_workers(keys_df.sparkSession)
    boundaries = _borders(
        keys_df, max(stretch_documents, keys_df.count() // max_stretches)
    )

    @arrow_udf("long")
    def lookup_range_id(keys: pa.Array, salts: pa.Array) -> pa.Array:
        first, last = (
            boundaries.searchsorted(keys.to_numpy(), side) for side in ("left", "right")
        )
        return pa.array(last - salts.to_numpy() % np.maximum(last - first, 1))

    return lookup_range_id("place", xxhash64("text", spark_partition_id()))


def _borders(keys_df: DataFrame, stretch_documents: int) -> np.ndarray:
    """Compute range boundaries by sampling each sort key in proportion to its row count."""
    rows_per_sample = max(1, stretch_documents // SAMPLES_PER_RANGE)
    hash_offset = pmod(xxhash64("place"), lit(rows_per_sample))
    sample_count = floor((count("*") + hash_offset) / rows_per_sample).alias("probes")
    sampled_keys = (
        keys_df.groupBy("place").agg(sample_count).filter("probes > 0").toArrow()
    )
    samples = np.repeat(
        sampled_keys["place"].to_numpy(), sampled_keys["probes"].to_numpy()
    )
    stride = min(SAMPLES_PER_RANGE, stretch_documents)
    return np.sort(samples)[stride::stride].copy()


def _pack_ranges(
    batches: tasks.Batches, layout: PackingConfig, path: str
) -> tasks.Batches:
    for range_id, rows in groupby(tasks.iter_rows(batches), itemgetter(0)):
        stream = _TokenStream(layout, encoder_for(path), first_sequence=range_id << 32)
        chunks = tasks.chunk_by_size(
            rows, lambda row: len(row[2]) + DOCUMENT_BYTES, ENCODED_BYTES
        )
        for chunk_index, chunk in enumerate(chunks):
            if chunk_index:
                yield stream.take_pieces(goes_on=True)
            _, doc_ids, texts = zip(*chunk)
            stream.extend(doc_ids, texts)
        yield stream.take_pieces(goes_on=False)


class _TokenStream:
    """Buffer of a range's tokens since the last emitted cut. Positions count from the range start."""

    def __init__(self, layout: PackingConfig, encoder: Encoder, first_sequence: int):
        self._layout = layout
        self._encoder = encoder
        self._sequence = first_sequence
        self._doc_ids = []
        self._ids = np.zeros(0, TOKEN_DTYPE)
        self._borders = self._positions = self._penalties = np.zeros(1, np.int64)

    def extend(self, doc_ids: Sequence[int | None], texts: Sequence[bytes]) -> None:
        ids, ends = self._encoder.encode(texts)
        ids = np.insert(ids, ends, self._layout.end_id)
        ends = ends + np.arange(len(texts)) + 1
        positions, penalties = self._layout.candidates(
            ends, self._encoder.sentence_ends(ids)
        )
        self._doc_ids += doc_ids
        self._ids = np.append(self._ids, ids)
        self._positions = np.append(self._positions, self._borders[-1] + positions[1:])
        self._penalties = np.append(self._penalties, penalties[1:])
        self._borders = np.append(self._borders, self._borders[-1] + ends)

    def take_pieces(self, goes_on: bool) -> pa.RecordBatch:
        cuts = find_optimal_cuts(
            self._positions, self._penalties, self._layout, goes_on
        )
        pieces = self._pieces(cuts)
        cut_index = self._positions.searchsorted(cuts[-1])
        doc_index = self._borders.searchsorted(cuts[-1], side="right") - 1
        self._positions, self._penalties = (
            self._positions[cut_index:],
            self._penalties[cut_index:],
        )
        self._doc_ids, self._borders = (
            self._doc_ids[doc_index:],
            self._borders[doc_index:],
        )
        self._ids = self._ids[cuts[-1] - cuts[0] :]
        self._sequence += len(cuts) - 1
        return pieces

    def _pieces(self, cuts: np.ndarray) -> pa.RecordBatch:
        """Split the token ids at document boundaries and at the `cuts` between sequences."""
        boundaries = arrays.distinct(
            np.append(self._borders.clip(cuts[0], cuts[-1]), cuts)
        )
        starts = boundaries[:-1]
        doc_indices = self._borders.searchsorted(starts, side="right") - 1
        sequence_indices = cuts.searchsorted(starts, side="right") - 1
        ids = np.split(self._ids, boundaries - cuts[0])[1:-1]
        return pa.record_batch(
            {
                "doc_id": pa.array(self._doc_ids, pa.int64()).take(doc_indices),
                "start": starts - self._borders[doc_indices],
                "length": np.diff(boundaries),
                "doc_tokens": np.diff(self._borders)[doc_indices],
                "sequence_id": self._sequence + sequence_indices,
                "offset": starts - cuts[sequence_indices],
                "ids": pa.array(map(np.ndarray.tobytes, ids), pa.binary()),
            }
        )
