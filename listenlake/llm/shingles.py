"""Build word shingle sets and their prefix-filter profiles under several global token orderings.

Every ordering puts rare shingles first. The orderings differ in the granularity of their frequency
buckets and in the tie-breaking hash. A shingle unique to one document sorts first in all of them
and cannot match, so profiles omit it. A document whose prefixes contain only unique shingles gets
no profile.

A token is the hash of a shingle. Collisions are resolved within each text, so set sizes are exact
and two texts share at least as many tokens as shingles. Collisions can only add candidate pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.pandas.types import from_arrow_schema

from listenlake.llm import arrays, tasks
from listenlake.llm.shards import (
    flatten_groups,
    group_by_key,
    shard_count,
    assign_shards,
)
from listenlake.llm.words import WHITE_SPACE

TOKEN_BITS = 48

# Profiles append one flag bit per ordering to each token, set if the token is in that prefix.
ORDER_BITS = 8

# Per-document overhead when sizing chunks, so that document indices fit in the remaining 16 bits.
DOCUMENT_BYTES = 128

# A shingle found in this many documents of one chunk is a candidate hot key. The most frequent are
# broadcast (at most 12 MB) to avoid skewing a single shard; the rest are counted in their shard.
MIN_COMMON_CHUNK_COUNT = 3
MIN_COMMON_CORPUS_COUNT = 256
MAX_COMMON_SHINGLES = 1 << 19
COMMON_FILTER_BITS = 22

# Granularity of the log-scale frequency buckets in the first ordering.
CLASSES_PER_DOUBLING = 8

SIZES_SCHEMA = "shard long, doc_ids array<long>, sizes array<long>"
POSTINGS_SCHEMA = "shard long, doc_ids array<long>, tokens array<long>"
FREQUENCIES_SCHEMA = f"{POSTINGS_SCHEMA}, classes array<short>, leaders array<long>"

IS_WHITESPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "prefixes": pa.list_(pa.int64()),
        "leaders": pa.list_(pa.int64()),
        "reaches": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their `width`-word shingle sets have Jaccard similarity >= `percent`%."""

    width: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.percent <= 100
            or not 1 <= self.orders <= ORDER_BITS
        ):
            raise ValueError(
                f"need width >= 1, 0 < percent <= 100 and 1 to {ORDER_BITS} orders"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that sets of these `sizes` share with any match."""
        return -(-sizes * self.percent // 100)

    def reach(self, size: int, overlaps: np.ndarray) -> np.ndarray:
        """Return the largest set size that can match a set of `size`, for each of `overlaps`."""
        return overlaps * (100 + self.percent) // self.percent - size


def iter_shingles(text: bytes, width: int) -> Iterable[tuple[bytes, ...]]:
    """Iterate over the shingles of a text in order, including duplicates."""
    words = text.lower().split()
    return zip(*(words[shift:] for shift in range(min(width, len(words)))))


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and token of every distinct shingle in each of `texts`."""
    data, offsets = tasks.concat_texts(text.lower() + b" " for text in texts)
    word_bounds = np.flatnonzero(np.diff(IS_WHITESPACE.take(data), prepend=True))
    word_counts = np.diff(np.searchsorted(word_bounds[::2], offsets))
    # Zero-pad after each text so that a text shorter than `width` words still yields one shingle.
    text_starts = np.cumsum(word_counts + width) - word_counts - width
    padded = np.zeros((word_counts + width).sum() + width, np.int64)
    word_hashes = arrays.RangeHasher(data).ranges(word_bounds[::2], word_bounds[1::2])
    padded[np.repeat(text_starts, word_counts) + arrays.concat_ranges(word_counts)] = (
        word_hashes
    )
    hashes = padded[:-width]
    for shift in range(1, width):
        hashes = arrays.mix64(hashes) + padded[shift : shift - width]
    n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
    mask = (1 << TOKEN_BITS) - 1
    tokens = (
        hashes[np.repeat(text_starts, n_shingles) + arrays.concat_ranges(n_shingles)]
        & mask
    )
    keys = arrays.distinct(
        np.repeat(np.arange(len(texts)) << TOKEN_BITS, n_shingles) | tokens
    )
    sizes = np.bincount(keys >> TOKEN_BITS, minlength=len(texts))
    ends = np.cumsum(n_shingles)
    for text_idx in np.flatnonzero(sizes < n_shingles):
        text_tokens = tokens[
            ends[text_idx] - n_shingles[text_idx] : ends[text_idx]
        ].tolist()
        token_by_shingle = dict(zip(iter_shingles(texts[text_idx], width), text_tokens))
        if len(token_by_shingle) > sizes[text_idx]:
            keys = np.union1d(
                keys,
                text_idx << TOKEN_BITS
                | _resolve_token_collisions(token_by_shingle.values(), mask),
            )
    return keys >> TOKEN_BITS, keys & mask


def profile_documents(
    texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return `doc_id` and `n_shingles` for all `texts`, and profiles for those that could match.

    A profile holds the set's `size`, the tokens of its `prefixes` with their flag bits, and the
    `leaders` of its first prefix. A shingle's leader is a single representative of all documents
    that contain it. If a candidate's first shared token belongs to a given leader, only tokens from
    that position on can overlap; `reaches` holds the largest candidate size that could still match.
    """
    spark = texts.sparkSession
    stats_fn = partial(_sizes_and_repeats, width=config.width)
    stats = tasks.settle(
        tasks.map_arrow_batches(texts, stats_fn, "token long, doc_id long, n long")
    )
    sizes = stats.where("token IS NULL").select("doc_id", col("n").alias("n_shingles"))
    shards = shard_count(spark, sizes.agg(F.sum("n_shingles")).first()[0] or 0)
    common = spark.sparkContext.broadcast(
        _find_common_shingles(stats.where("token IS NOT NULL"))
    )
    postings_fn = partial(
        _shard_shingles, width=config.width, common=common, shards=shards
    )
    frequencies = (
        tasks.map_arrow_batches(texts, postings_fn, POSTINGS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(
            lambda postings: _count_shingle_frequencies(postings, common, shards),
            FREQUENCIES_SCHEMA,
        )
    )
    sharded_sizes = tasks.map_arrow_batches(
        sizes, partial(_shard_sizes, shards=shards), SIZES_SCHEMA
    )
    profiles = (
        frequencies.groupBy("shard")
        .cogroup(sharded_sizes.groupBy("shard"))
        .applyInArrow(
            lambda freq_table, size_table: _build_profiles(
                freq_table, size_table, config
            ),
            from_arrow_schema(PROFILE_SCHEMA),
        )
    )
    return sizes, tasks.settle(profiles)


def _resolve_token_collisions(tokens: Iterable[int], mask: int) -> np.ndarray:
    """Resolve collisions by linear probing. A subset's result is contained in the full set's."""
    used = set()
    for token in tokens:
        while token in used:
            token = token + 1 & mask
        used.add(token)
    return np.array(list(used))


def _sets(batches: tasks.Batches, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ids, shingle set sizes and concatenated tokens for each chunk of documents."""
    rows = tasks.iter_rows(batches)
    max_bytes = tasks.BATCH_BYTES
    for chunk in tasks.chunk_by_size(
        rows, lambda row: len(row[1]) + DOCUMENT_BYTES, max_bytes
    ):
        doc_ids, texts = zip(*chunk)
        doc_indices, tokens = shingle_sets(texts, width)
        yield np.array(doc_ids), np.bincount(doc_indices, minlength=len(texts)), tokens


def _sizes_and_repeats(batches: tasks.Batches, width: int) -> tasks.Batches:
    """Yield shingle set sizes and per-chunk counts of frequent tokens.

    A row with a null token holds a document's set size. Any other row holds a token's count within
    a chunk and one document that contains it.
    """
    for doc_ids, sizes, tokens in _sets(batches, width):
        null_tokens = pa.nulls(len(sizes), pa.int64())
        yield pa.record_batch({"token": null_tokens, "doc_id": doc_ids, "n": sizes})
        index_bits = 63 - TOKEN_BITS
        keys = np.sort(tokens << index_bits | np.repeat(np.arange(len(sizes)), sizes))
        starts, counts = arrays.find_runs(keys >> index_bits)
        is_frequent = counts >= MIN_COMMON_CHUNK_COUNT
        tokens, doc_indices = np.divmod(keys[starts[is_frequent]], 1 << index_bits)
        yield pa.record_batch(
            {"token": tokens, "doc_id": doc_ids[doc_indices], "n": counts[is_frequent]}
        )


def _find_common_shingles(chunk_counts: DataFrame) -> list[np.ndarray]:
    """Return the most frequent tokens, sorted by token, with their frequencies and leaders."""
    totals = chunk_counts.groupBy("token").agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("leader")
    )
    most_frequent = totals.where(col("n") >= MIN_COMMON_CORPUS_COUNT).orderBy(
        desc("n"), "token"
    )
    table = most_frequent.limit(MAX_COMMON_SHINGLES).toArrow().sort_by("token")
    return [column.to_numpy() for column in table.columns]


def _shard_shingles(
    batches: tasks.Batches, width: int, common: Broadcast, shards: int
) -> tasks.Batches:
    """Shard shingles by token, except common ones, which are sharded by document to avoid skew."""
    mask = (1 << COMMON_FILTER_BITS) - 1
    may_be_common = np.zeros(mask + 1, bool)
    may_be_common[common.value[0] & mask] = True
    for doc_ids, sizes, tokens in _sets(batches, width):
        token_doc_ids = np.repeat(doc_ids, sizes)
        shard_keys = tokens.copy()
        candidate_indices = np.flatnonzero(may_be_common[tokens & mask])
        common_indices = candidate_indices[
            arrays.find(common.value[0], tokens[candidate_indices])[0]
        ]
        shard_keys[common_indices] = token_doc_ids[common_indices]
        yield group_by_key(
            "shard",
            assign_shards(shard_keys, shards),
            doc_ids=token_doc_ids,
            tokens=tokens,
        )


def _shard_sizes(batches: tasks.Batches, shards: int) -> tasks.Batches:
    for batch in batches:
        doc_ids, sizes = (column.to_numpy() for column in batch.columns)
        yield group_by_key(
            "shard", assign_shards(doc_ids, shards), doc_ids=doc_ids, sizes=sizes
        )


def _count_shingle_frequencies(
    postings: pa.Table, common: Broadcast, shards: int
) -> pa.Table:
    """Return the frequency bucket and leader of each shared shingle, resharded by document."""
    tokens, doc_ids = flatten_groups(postings, "tokens", "doc_ids")
    order = np.argsort(tokens)
    starts, counts = arrays.find_runs(tokens[order])
    frequencies = counts.copy()
    leaders = np.minimum.reduceat(doc_ids[order], starts)
    is_common, positions = arrays.find(common.value[0], tokens[order[starts]])
    frequencies[is_common], leaders[is_common] = (
        common.value[1][positions],
        common.value[2][positions],
    )
    run_ids = np.repeat(np.arange(len(counts)), counts)
    shared = np.flatnonzero(frequencies[run_ids] > 1)
    # Sort by document so that the records compress better.
    shared = shared[np.argsort(doc_ids[order[shared]])]
    records = {
        "doc_ids": doc_ids[order[shared]],
        "tokens": tokens[order[shared]],
        "classes": (
            np.log2(frequencies[run_ids[shared]]) * CLASSES_PER_DOUBLING
        ).astype(np.int16),
        "leaders": leaders[run_ids[shared]],
    }
    return pa.table(
        group_by_key("shard", assign_shards(records["doc_ids"], shards), **records)
    )


def _build_profiles(
    freq_table: pa.Table, size_table: pa.Table, config: SimilarityConfig
) -> pa.Table:
    doc_ids, tokens, buckets, leaders = flatten_groups(
        freq_table, "doc_ids", "tokens", "classes", "leaders"
    )
    size_by_doc = dict(
        zip(
            *(
                column.tolist()
                for column in flatten_groups(size_table, "doc_ids", "sizes")
            )
        )
    )
    ranks = [
        _global_token_rank(tokens, buckets, order) for order in range(config.orders)
    ]

    def build_profile(doc_rows: np.ndarray) -> tuple | None:
        size = size_by_doc[doc_id := doc_ids[doc_rows[0]]]
        prefix_length = len(doc_rows) - config.least_overlap(size) + 1
        if prefix_length <= 0:
            return None
        prefixes = [np.argsort(rank[doc_rows])[:prefix_length] for rank in ranks]
        flags = np.zeros(len(doc_rows), np.int64)
        for order, prefix in enumerate(prefixes):
            flags[prefix] |= 1 << order
        flagged_tokens = (tokens[doc_rows] << ORDER_BITS | flags)[flags > 0]
        prefix_leaders, first_positions = np.unique(
            leaders[doc_rows[prefixes[0]]], return_index=True
        )
        return (
            doc_id,
            size,
            flagged_tokens,
            prefix_leaders,
            config.reach(size, len(doc_rows) - first_positions),
        )

    doc_order = np.argsort(doc_ids)
    rows_per_doc = np.split(doc_order, arrays.run_starts(doc_ids[doc_order]))[1:]
    return pa.table(
        tasks.rows_to_batch(
            filter(None, map(build_profile, rows_per_doc)), PROFILE_SCHEMA
        )
    )


def _global_token_rank(
    tokens: np.ndarray, buckets: np.ndarray, order: int
) -> np.ndarray:
    """Return the sort keys for one global ordering: frequency bucket, then permuted token."""
    buckets = buckets.astype(np.int64) // 4**order
    multiplier = pow(arrays.HASH_BASE, order, 1 << TOKEN_BITS)
    return buckets << TOKEN_BITS | tokens * multiplier & (1 << TOKEN_BITS) - 1
