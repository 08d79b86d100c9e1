"""Build an inverted index of all terms, partitioned by document into shards of bounded size.

Each task indexes its own input partition, so no text is shuffled and posting lists are bounded by
the shard size, regardless of term frequency.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, spark_partition_id

from listenlake.llm import arrays, tasks
from listenlake.llm.identities import NULL_ID

# A term is a sequence of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_BYTE_VALUES = {
    *(string.ascii_letters + string.digits).encode(),
    *range(0x80, 0x100),
}
NORMALIZATION_TABLE = bytes(
    byte if byte in TERM_BYTE_VALUES else ord(" ") for byte in range(0x100)
).lower()

# Sentinel term whose posting list stores document lengths and maps document numbers to ids.
ANY_TERM = ""

# Per-document size overhead, which ensures a shard's document numbers fit in DOC_NUMBER_BITS.
DOCUMENT_BYTES = 64
DOC_NUMBER_BITS = 24
DOC_NUMBER_MASK = (1 << DOC_NUMBER_BITS) - 1

INDEX_SCHEMA = (
    "shard long, term string, df long, occurrences long, numbers array<int>, counts array<int>,"
    " doc_ids array<long>"
)


def build_index(documents: DataFrame, shard_bytes: int = 16 << 20) -> DataFrame:
    """Build posting lists for `documents` (`doc_id`, `text`) to store and reuse across searches.

    Returns one row per `shard` and `term`, with the document frequency (`df`), ascending document
    `numbers`, term frequencies (`counts`) and their sum (`occurrences`). Documents are numbered in
    id order, and the `ANY_TERM` row stores their `doc_ids`. Only ASCII letters are lowercased.

    Documents with null text or no terms are skipped. An oversized text gets its own shard.
    Duplicate rows are indexed separately and null ids sort first. Empty input gives empty output.
    """
    if not 0 < shard_bytes < DOCUMENT_BYTES * DOC_NUMBER_MASK:
        raise ValueError(
            f"a shard must have between 1 and {DOCUMENT_BYTES * DOC_NUMBER_MASK} bytes"
        )
    texts = tasks.utf8_documents(documents).select(
        spark_partition_id(), coalesce("doc_id", lit(NULL_ID)), "text"
    )
    index_fn = partial(_index_partition, shard_bytes=shard_bytes)
    return tasks.settle(
        tasks.map_arrow_batches(
            texts.toDF("task", "doc_id", "text"), index_fn, INDEX_SCHEMA
        )
    )


def _index_partition(batches: tasks.Batches, shard_bytes: int) -> tasks.Batches:
    normalized = (
        (partition_id, doc_id, terms)
        for partition_id, doc_id, text in tasks.iter_rows(batches)
        if (terms := text.translate(NORMALIZATION_TABLE).strip())
    )
    shards = tasks.chunk_by_size(
        normalized, lambda row: len(row[2]) + DOCUMENT_BYTES, shard_bytes
    )
    for shard_index, rows in enumerate(shards):
        (partition_id, *_), doc_ids, texts = zip(*sorted(rows))
        yield from _build_posting_lists(
            partition_id << 32 | shard_index, doc_ids, texts
        )


def _build_posting_lists(
    shard: int, doc_ids: tuple[int, ...], texts: tuple[bytes, ...]
) -> tasks.Batches:
    tokens = pc.ascii_split_whitespace(
        pa.array(texts, pa.large_binary()).view(pa.large_string())
    )
    lengths = tokens.value_lengths().to_numpy()
    doc_numbers = np.arange(len(texts))
    yield _build_postings_batch(
        shard, pa.array([ANY_TERM]), np.zeros(1, int), doc_numbers, lengths, [doc_ids]
    )

    terms = tokens.flatten().dictionary_encode()
    keys = terms.indices.to_numpy().astype(np.int64) << DOC_NUMBER_BITS
    keys |= np.repeat(doc_numbers, lengths)
    keys.sort()
    first_indices, counts = arrays.find_runs(keys)
    keys = keys[first_indices]
    starts = arrays.run_starts(keys >> DOC_NUMBER_BITS)
    yield _build_postings_batch(
        shard,
        terms.dictionary,
        starts,
        keys & DOC_NUMBER_MASK,
        counts,
        [None] * len(starts),
    )


def _build_postings_batch(
    shard: int,
    terms: pa.Array,
    starts: np.ndarray,
    doc_numbers: np.ndarray,
    counts: np.ndarray,
    doc_ids: list,
) -> pa.RecordBatch:
    offsets = np.append(starts, len(doc_numbers))
    return pa.record_batch(
        {
            "shard": np.full(len(starts), shard),
            "term": terms.cast(pa.string()),
            "df": np.diff(offsets),
            "occurrences": np.add.reduceat(counts, starts, dtype=np.int64),
            "numbers": pa.ListArray.from_arrays(offsets, doc_numbers.astype(np.int32)),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
        }
    )
