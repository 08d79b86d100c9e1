"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

A single corpus-wide suffix array would make every task depend on every other. Instead, texts are
split into segments and partitioned by anchor, so all occurrences of a window land in the same
bounded-size collection. Identical segments are added once, with their earliest location. A segment
whose middle bytes are unique within its anchor group cannot match and needs no suffix array rows.

Each collection's suffix array is derived from its column-wise Burrows-Wheeler transform. Adjacent
rows whose longest common prefix (LCP) covers a full window form a run of identical windows, of
which the earliest occurrence is kept. All other windows in candidate segments are removed.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list

from listenlake.llm import arrays, tasks
from listenlake.llm.collection_bwt import iter_suffix_rows, transform
from listenlake.llm.identities import normalize_documents, restore_null_id
from listenlake.llm.segments import find_candidate_segments
from listenlake.llm.spill import SpillFolder
from listenlake.scratch import scratch_folder

COLLECTION_SEGMENTS = 1 << 16
MAX_SINGLETON_SEGMENTS = 100_000
MAX_COMBINED_SEGMENTS = 100_000

# Larger anchor groups go straight into the collection, because screening them would cost more.
MAX_SCREENED_SEGMENTS = 1024

SEGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "segment": pa.binary(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
    }
)
RUN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "windows": pa.int64()}
)
SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
TRIMMED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(SPAN_TYPE),
        "kept": pa.binary(),
    }
)

# Maps each distinct segment to the (doc_id, start) of its earliest occurrence.
SegmentCollection = dict[bytes, tuple[int, int]]


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int = 100, hot_anchor_variants: int = 2048
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs earlier.

    An earlier occurrence is in a row of `documents` (`doc_id`, `text`) with a smaller id, or at a
    lower offset in the same document, even if the two overlap. Returns one row per document with
    `doc_id`, `n_bytes`, the maximal `removed` UTF-8 byte spans, and the `kept` bytes, which may be
    cut mid-character. `documents` is scanned several times, so it should be materialized.

    Null text is treated as empty, texts shorter than `min_length` are unchanged, and long texts are
    searched in full. Rows are deduplicated by id, keeping the text that sorts last; a null id sorts
    first. Other columns are ignored, regardless of name. Empty input produces empty output.
    """
    texts = normalize_documents(documents)
    folder = scratch_folder(texts.sparkSession, "bwt")
    candidates = find_candidate_segments(texts, min_length, hot_anchor_variants)
    segments = tasks.map_arrow_batches(
        texts.join(candidates, "doc_id"),
        partial(_extract_segment_bytes, length=min_length),
        "anchor long, segment binary, doc_id long, start int",
    )
    first_occurrences = tasks.map_arrow_batches(
        segments.repartition("anchor").sortWithinPartitions(
            "anchor", "doc_id", "start"
        ),
        partial(_find_first_occurrences_in_partition, length=min_length, folder=folder),
        "doc_id long, start long, windows long",
    )
    runs = collect_list(array("start", "windows")).alias("originals")
    first_occurrences = tasks.settle(first_occurrences.groupBy("doc_id").agg(runs))
    trimmed = tasks.map_arrow_batches(
        texts.join(candidates.drop("anchors"), "doc_id", "left").join(
            first_occurrences, "doc_id", "left"
        ),
        partial(_trim_documents, length=min_length),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )
    return trimmed.withColumn("doc_id", restore_null_id("doc_id"))


def find_first_occurrences(
    collection: SegmentCollection, length: int, spill: SpillFolder
) -> list[np.ndarray]:
    """Return the document id, start and length of each run of first-occurrence windows."""
    segments = sorted(collection, key=len, reverse=True)
    bwt, lcp = transform(segments, spill, length)
    group_by_row = np.cumsum(lcp < length, dtype=np.int32)
    doc_ids, starts = np.array(list(map(collection.get, segments))).T
    ends = starts + np.array(list(map(len, segments)))
    suffixes = islice(enumerate(iter_suffix_rows(bwt, len(collection))), length, None)
    windows = [
        (doc_ids[seg_ids], ends[seg_ids] - size, group_by_row[rows])
        for size, (seg_ids, rows) in suffixes
    ]
    doc_ids, starts, group_ids = map(np.concatenate, zip(*windows))
    order = np.lexsort((starts, doc_ids))
    earliest = order[np.sort(np.unique(group_ids[order], return_index=True)[1])]
    doc_ids, starts = doc_ids[earliest], starts[earliest]
    run_starts, run_lengths = arrays.find_runs(doc_ids, starts - np.arange(len(starts)))
    return [doc_ids[run_starts], starts[run_starts], run_lengths]


def _extract_segment_bytes(batches: tasks.Batches, length: int) -> tasks.Batches:
    """Yield the bytes of each candidate segment, combining duplicates before the shuffle."""
    earliest: dict[tuple[int, bytes], tuple[int, int]] = {}
    for doc_id, text, *candidates in tasks.iter_rows(batches):
        for start, n_windows, anchor in zip(*candidates):
            key, location = (anchor, text[start : start + n_windows + length - 1]), (
                doc_id,
                start,
            )
            if location < earliest.setdefault(key, location):
                earliest[key] = location
        if len(earliest) >= MAX_COMBINED_SEGMENTS:
            yield tasks.rows_to_batch(
                (key + location for key, location in earliest.items()), SEGMENT_SCHEMA
            )
            earliest = {}
    yield tasks.rows_to_batch(
        (key + location for key, location in earliest.items()), SEGMENT_SCHEMA
    )


def _find_first_occurrences_in_partition(
    batches: tasks.Batches, length: int, folder: str
) -> tasks.Batches:
    """Yield the runs of first-occurrence windows in one partition.

    Input must be sorted by anchor and location. An anchor group is never split across collections.
    """
    collection, singletons = {}, []
    with SpillFolder(folder) as spill:
        for _, rows in groupby(tasks.iter_rows(batches), itemgetter(0)):
            group = {}
            for _, segment, doc_id, start in rows:
                group.setdefault(segment, (doc_id, start))
            for segment, may_have_duplicate in zip(
                group, _may_have_duplicates(group, length)
            ):
                if may_have_duplicate:
                    collection[segment] = group[segment]
                else:
                    singletons.append((*group[segment], len(segment) - length + 1))
            if len(singletons) >= MAX_SINGLETON_SEGMENTS:
                yield tasks.rows_to_batch(singletons, RUN_SCHEMA)
                singletons = []
            if len(collection) >= COLLECTION_SEGMENTS:
                yield pa.record_batch(
                    find_first_occurrences(collection, length, spill), schema=RUN_SCHEMA
                )
                collection = {}
        yield tasks.rows_to_batch(singletons, RUN_SCHEMA)
        if collection:
            yield pa.record_batch(
                find_first_occurrences(collection, length, spill), schema=RUN_SCHEMA
            )


def _may_have_duplicates(group: SegmentCollection, length: int) -> Iterator[bool]:
    """Flag the segments that may contain a duplicate window.

    A window can only repeat if the bytes shared by all windows of its segment occur at least twice.
    """
    if len(group) > MAX_SCREENED_SEGMENTS:
        return repeat(True)
    concatenated = b"".join(group)
    cores = (segment[len(segment) - length : length] for segment in group)
    return (concatenated.find(core) != concatenated.rfind(core) for core in cores)


def _trim_documents(batches: tasks.Batches, length: int) -> tasks.Batches:
    def trim_row(
        doc_id: int, text: bytes, starts: list, n_windows: list, first_occurrences: list
    ) -> tuple:
        candidates = zip(starts or (), n_windows or ())
        spans = (
            _removed_spans(len(text), length, candidates, first_occurrences or ())
            if starts
            else []
        )
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        kept_bytes = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return doc_id, len(text), spans, kept_bytes

    for batch in batches:
        yield tasks.rows_to_batch(
            (trim_row(*row) for row in tasks.iter_rows([batch])), TRIMMED_SCHEMA
        )


def _removed_spans(
    n_bytes: int, length: int, candidates: Iterable, first_occurrences: Iterable
) -> list[tuple[int, int]]:
    is_duplicate = np.zeros(n_bytes + 1, bool)
    for start, n_windows in candidates:
        is_duplicate[start : start + n_windows] = True
    for start, n_windows in first_occurrences:
        is_duplicate[start : start + n_windows] = False
    bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    starts = bounds[::2]
    ends = bounds[1::2] + length - 1
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return list(zip(starts[has_gap[:-1]].tolist(), ends[has_gap[1:]].tolist()))
