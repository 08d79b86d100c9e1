"""Interpolated modified Kneser-Ney model of UTF-8 bytes (Chen and Goodman, 1998), stored as a table.

A byte-level model needs no vocabulary and supports every script. Each context has at most 255
continuations, which keeps groups small during estimation. An n-gram is encoded as a single integer:
a leading 1 bit followed by its bytes.

The table has one `weight` per n-gram, defined so that a text's log probability is the sum of the
weights of all n-grams in it. Each weight combines the n-gram's log probability gain over its suffix
with its backoff penalty. The penalty is applied up front and cancelled by the next n-gram if that
n-gram is in the model (Heafield, Koehn and Lavie, 2012). Scoring then reduces to a join on the
suffixes at each position.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    least,
    lit,
    log,
    log1p,
    shiftright,
)

from listenlake.llm import arrays, tasks

# The start and end markers never occur in valid UTF-8. Every byte except START can be predicted.
START, END = b"\xff", b"\xfe"
ALPHABET_SIZE = 255
MAX_ORDER = 7

# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no usable estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

NGRAMS_PER_MERGE = 2_000_000


@dataclass(frozen=True)
class ByteModel:
    """A byte-level model with natural-log `weights` (`gram`, `weight`) for n-grams up to `order`."""

    order: int
    weights: DataFrame


def extract_ngrams(text: bytes, order: int) -> np.ndarray:
    """Return the n-grams ending just before the text, at each of its bytes, and at the end marker."""
    padded = bytes(8 - order) + START * order + text + END
    windows = np.ndarray(len(text) + 2, ">i8", padded, strides=1)
    return ngram_suffixes(windows, order)


def ngram_suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate each of `ngrams` to its last `order` bytes."""
    marker = 1 << 8 * order
    return ngrams & marker - 1 | marker


def compress_documents(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang` and zstd-compressed text (`packed`), cutting shuffle size by over half."""

    def compress(batches: tasks.Batches) -> tasks.Batches:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            compressed_texts = pa.array(
                map(compressor.compress, batch["text"].to_pylist()), pa.binary()
            )
            yield batch.drop_columns("text").append_column("packed", compressed_texts)

    columns = col("doc_id").cast("long"), col("lang").cast("string")
    texts = documents.select(
        *columns, tasks.sanitize_text().cast("binary").alias("text")
    )
    return tasks.map_arrow_batches(
        texts, compress, "doc_id long, lang string, packed binary"
    )


def iter_ngram_batches(
    compressed_texts: Iterable[bytes], order: int
) -> Iterable[list[np.ndarray]]:
    """Yield lists of per-text n-gram arrays, each covering about `tasks.BATCH_BYTES` of text."""
    texts = map(zstandard.ZstdDecompressor().decompress, compressed_texts)
    return tasks.chunk_by_size(
        (extract_ngrams(text, order) for text in texts), len, tasks.BATCH_BYTES
    )


def train(corpus: DataFrame, order: int = 5) -> ByteModel:
    """Train on the full output of `compress_documents`. An empty `corpus` gives a uniform model."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    partial_counts = tasks.map_arrow_batches(
        corpus.select("packed"),
        partial(_count_ngrams, order=order),
        "gram long, count long",
    )
    counts = tasks.settle(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    adjusted_counts = tasks.settle(_adjust_counts(counts, order))
    discounted_probs = tasks.settle(_apply_discounts(adjusted_counts, order))
    return ByteModel(order, tasks.settle(_compute_weights(discounted_probs, order)))


def discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1 to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _count_ngrams(batches: tasks.Batches, order: int) -> tasks.Batches:
    ngram_batches = iter_ngram_batches(
        (compressed_text for (compressed_text,) in tasks.iter_rows(batches)), order
    )
    batch_counts = (
        np.unique(
            np.concatenate([ngrams[1:] for ngrams in ngram_batch]), return_counts=True
        )
        for ngram_batch in ngram_batches
    )
    for chunk in tasks.chunk_by_size(
        batch_counts, lambda pair: len(pair[0]), NGRAMS_PER_MERGE
    ):
        ngrams, counts = map(np.concatenate, zip(*chunk))
        sort_indices = np.argsort(ngrams, kind="stable")
        starts = arrays.run_starts(ngrams[sort_indices])
        totals = np.add.reduceat(counts[sort_indices], starts)
        yield pa.record_batch({"gram": ngrams[sort_indices[starts]], "count": totals})


def _adjust_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (number of distinct preceding bytes)."""
    top_order_counts = counts.select(lit(order).alias("order"), "gram", "count")
    lower_orders = lit(list(range(1, order))).cast("array<int>")
    left_extensions = counts.select(explode(lower_orders).alias("order"), "gram")
    left_extensions = left_extensions.withColumn(
        "gram", _suffix(col("order") + 1)
    ).distinct()
    return top_order_counts.union(
        left_extensions.groupBy("order", _suffix(col("order"))).count()
    )


def _apply_discounts(adjusted_counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's discounted probability (`own`) and its context's backoff weight (`reserve`)."""
    counts_of_counts = (
        adjusted_counts.filter("count <= 4")
        .groupBy("order", "count")
        .agg(F.count("*"))
        .collect()
    )
    discount_table = [
        list(
            discounts(
                {
                    count: num_ngrams
                    for length, count, num_ngrams in counts_of_counts
                    if length == ngram_order
                }
            )
        )
        for ngram_order in range(1, order + 1)
    ]
    discount = lit(discount_table)[col("order") - 1][
        least("count", lit(3)).cast("int") - 1
    ]
    context_window = Window.partitionBy(shiftright("gram", 8))
    context_total = F.sum("count").over(context_window)
    return adjusted_counts.select(
        "order",
        "gram",
        ((col("count") - discount) / context_total).alias("own"),
        (F.sum(discount).over(context_window) / context_total).alias("reserve"),
    )


def _compute_weights(discounted_probs: DataFrame, order: int) -> DataFrame:
    backoff_prob = col("reserve") * col("lower")
    levels = [
        discounted_probs.filter("order = 1").withColumn("lower", lit(1 / ALPHABET_SIZE))
    ]
    for length in range(2, order + 1):
        lower_order_probs = (
            levels[-1].select("gram", col("own") + backoff_prob).toDF("suffix", "lower")
        )
        level = discounted_probs.filter(col("order") == length)
        levels.append(
            level.join(lower_order_probs, _suffix(lit(length - 1)) == col("suffix"))
        )
    log_gains = [
        level.select("gram", log1p(col("own") / backoff_prob)) for level in levels
    ]
    log_backoffs = discounted_probs.groupBy(shiftright("gram", 8)).agg(
        log(F.max("reserve"))
    )
    terms = reduce(DataFrame.union, log_gains, log_backoffs).toDF("gram", "weight")
    return terms.groupBy("gram").agg(F.sum("weight").alias("weight"))


def _suffix(order: Column) -> Column:
    marker = call_function("shiftleft", lit(1).cast("long"), 8 * order)
    return col("gram").bitwiseAND(marker - 1).bitwiseOR(marker)
