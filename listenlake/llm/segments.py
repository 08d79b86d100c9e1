"""Partition a corpus so that identical byte strings always land in the same partition.

A window is a fixed-length substring. Its anchor is its minimizer (Roberts et al., 2004): the
minimum hash over all substrings a third of its length. Identical windows share an anchor. Adjacent
windows usually do too, and such a run forms a segment. A window cannot repeat outside its segment
unless another segment has the same anchor.

An anchor in a frequent line occurs in many distinct segments and becomes a hot key. To avoid skew,
its windows are keyed by their own hashes instead, which spreads them across all partitions.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull

from listenlake.llm import arrays, tasks
from listenlake.llm.shards import (
    flatten_groups,
    group_by_key,
    shard_count,
    assign_shards,
)

# Caps the broadcast at 8 MB. Hot anchors beyond this limit are not redistributed.
MAX_HOT_ANCHORS = 1 << 20

# Bytes of text hashed per chunk, sized so that the hashes fit in the CPU cache.
CACHED_BYTES = 48 << 10

CANDIDATES_SCHEMA = "starts array<int>, windows array<int>, anchors array<long>"
POSTINGS_SCHEMA = f"shard long, doc_ids array<long>, {CANDIDATES_SCHEMA}"
RECORD_COLUMNS = ("doc_ids", "starts", "windows", "anchors")


class Segments(NamedTuple):
    """Parallel arrays of segments, each with a `text` index, `start` offset and `windows` count."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content_hash: np.ndarray
    has_anchor_twice: np.ndarray


def find_candidate_segments(
    texts: DataFrame, length: int, hot_threshold: int
) -> DataFrame:
    """Return the `starts`, `windows` and `anchors` of candidate duplicate segments per `doc_id`.

    The candidates cover every occurrence of a repeated window of `length` bytes. An anchor is
    considered hot if it occurs in roughly `hot_threshold` or more distinct segments.
    """
    spark = texts.sparkSession
    variant_counts = tasks.map_arrow_batches(
        texts.select("text"),
        partial(_count_variants, length=length),
        "anchor long, n long",
    )
    totals = variant_counts.groupBy("anchor").agg(F.sum("n").alias("n"))
    top_anchors = totals.filter(isnull("anchor") | (col("n") >= hot_threshold))
    top_anchors = (
        top_anchors.orderBy(desc("n"), "anchor").limit(MAX_HOT_ANCHORS).toArrow()
    )
    hot_anchors = spark.sparkContext.broadcast(
        np.sort(top_anchors["anchor"].drop_null().to_numpy())
    )
    shards = shard_count(spark, top_anchors["n"].to_numpy().max(initial=0))
    shard_fn = partial(
        _shard_segments, length=length, crowded=hot_anchors, shards=shards
    )
    return tasks.settle(
        tasks.map_arrow_batches(
            texts, shard_fn, f"{POSTINGS_SCHEMA}, is_suspect array<boolean>"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda postings: _filter_candidates(postings, shards), POSTINGS_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(_group_by_document, f"doc_id long, {CANDIDATES_SCHEMA}")
    )


def split_into_segments(
    texts: list[bytes], length: int, crowded: np.ndarray
) -> Segments:
    """Split `texts` into segments that cover every window exactly once."""
    parts, text_offset = [], 0
    for chunk in tasks.chunk_by_size(texts, len, CACHED_BYTES):
        part = _segment_chunk(chunk, length, crowded)
        parts.append(part._replace(text=part.text + text_offset))
        text_offset += len(chunk)
    return Segments(*map(np.concatenate, zip(*parts)))


def _segment_chunk(texts: list[bytes], length: int, crowded: np.ndarray) -> Segments:
    data, offsets = tasks.concat_texts([*texts, bytes(length)])
    hasher = arrays.RangeHasher(data)
    gram_length = max(1, length // 3)
    grams_per_window = length - gram_length + 1
    gram_hashes = hasher.windows(gram_length)
    anchors = _sliding_minimum(gram_hashes, grams_per_window)
    # Windows starting at or after `start_limits` would run past the end of their text.
    start_limits = np.maximum(offsets[:-2], offsets[1:-1] - length + 1)
    boundaries = arrays.distinct(
        np.concatenate([arrays.run_starts(anchors), offsets[:-1], start_limits])
    )
    text_index = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < start_limits[text_index]
    text_index, starts, windows = (
        text_index[in_bounds],
        boundaries[:-1][in_bounds],
        np.diff(boundaries)[in_bounds],
    )

    is_hot = arrays.find(crowded, anchors[starts])[0]
    max_windows = np.where(is_hot, 1, grams_per_window)
    num_splits = -(-windows // max_windows)
    text_index, starts, windows, max_windows, is_hot = (
        np.repeat(column, num_splits)
        for column in (text_index, starts, windows, max_windows, is_hot)
    )
    split_offsets = arrays.concat_ranges(num_splits) * max_windows
    starts, windows = starts + split_offsets, np.minimum(
        windows - split_offsets, max_windows
    )
    hashes = hasher.ranges(starts, starts + windows + length - 1)
    anchor_repeats = _has_repeated_anchor(
        gram_hashes, anchors, starts, windows, grams_per_window
    )
    keys = np.where(is_hot, hashes, anchors[starts])
    return Segments(
        text_index, starts - offsets[text_index], windows, keys, hashes, anchor_repeats
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _has_repeated_anchor(
    gram_hashes: np.ndarray,
    anchors: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    grams_per_window: int,
) -> np.ndarray:
    """Check whether a window could repeat within its own segment, as in periodic text.

    A segment's n-grams are the leading n-gram of each window plus all n-grams of its last window.
    """
    leading_matches = np.flatnonzero(gram_hashes[: len(anchors)] == anchors)
    last_starts = starts + windows - 1
    anchor_counts = np.searchsorted(leading_matches, last_starts) - np.searchsorted(
        leading_matches, starts
    )
    multi_window = np.flatnonzero(windows > 1)
    last_hashes = np.lib.stride_tricks.sliding_window_view(
        gram_hashes, grams_per_window
    )[last_starts[multi_window]]
    anchor_counts[multi_window] += np.count_nonzero(
        last_hashes == anchors[last_starts[multi_window], None], axis=1
    )
    return anchor_counts > 1


def _count_variants(batches: tasks.Batches, length: int) -> tasks.Batches:
    """Count each anchor's distinct segments per batch, excluding the first.

    An extra row with a null anchor holds the batch's total segment count.
    """
    for batch in batches:
        segments = split_into_segments(
            batch["text"].to_pylist(), length, np.zeros(0, np.int64)
        )
        unique_indices = np.unique(segments.content_hash, return_index=True)[1]
        anchors, counts = np.unique(segments.anchor[unique_indices], return_counts=True)
        extra_variants = zip(
            anchors[counts > 1].tolist(), (counts[counts > 1] - 1).tolist()
        )
        rows = [(None, len(segments.anchor)), *extra_variants]
        yield tasks.rows_to_batch(
            rows, pa.schema({"anchor": pa.int64(), "n": pa.int64()})
        )


def _shard_segments(
    batches: tasks.Batches, length: int, crowded: Broadcast, shards: int
) -> tasks.Batches:
    """Route the first segment for each anchor in a batch to that anchor's shard.

    The remaining segments are already known candidates, so they are distributed by `doc_id`.
    """
    for batch in batches:
        segments = split_into_segments(batch["text"].to_pylist(), length, crowded.value)
        doc_ids = batch["doc_id"].to_numpy()[segments.text]
        _, first_indices, groups, counts = np.unique_all(segments.anchor)
        keys = doc_ids.copy()
        keys[first_indices] = segments.anchor[first_indices]
        is_candidate = (counts[groups] > 1) | segments.has_anchor_twice
        locations = (
            doc_ids,
            segments.start.astype(np.int32),
            segments.windows.astype(np.int32),
        )
        records = dict(zip(RECORD_COLUMNS, (*locations, segments.anchor)))
        yield group_by_key(
            "shard", assign_shards(keys, shards), **records, is_suspect=is_candidate
        )


def _filter_candidates(postings: pa.Table, shards: int) -> pa.Table:
    *columns, is_flagged = flatten_groups(postings, *RECORD_COLUMNS, "is_suspect")
    _, groups, counts = np.unique(columns[-1], return_inverse=True, return_counts=True)
    is_candidate = (counts[groups] > 1) | is_flagged
    records = {
        name: column[is_candidate] for name, column in zip(RECORD_COLUMNS, columns)
    }
    return pa.table(
        group_by_key("shard", assign_shards(records["doc_ids"], shards), **records)
    )


def _group_by_document(suspects: pa.Table) -> pa.Table:
    records = dict(zip(RECORD_COLUMNS, flatten_groups(suspects, *RECORD_COLUMNS)))
    return pa.table(group_by_key("doc_id", records.pop("doc_ids"), **records))
