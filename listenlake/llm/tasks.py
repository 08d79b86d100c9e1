"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from listenlake.scratch import materialize
from listenlake.workers import distribute_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Hashing a batch uses roughly 40 bytes of memory per byte of text.
BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured."""
    distribute_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare workers and apply `mapInArrow`. A batch exceeds `BATCH_BYTES` by at most one row."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col_name), lit("")).alias(col_name)


def utf8_documents(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text` as UTF-8 bytes, which never include 0xFE or 0xFF."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().cast("binary").alias("text"),
    )


def concat_texts(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return `texts` concatenated into one byte array, and their start offsets plus the end."""
    texts = list(texts)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of `batches` as tuples of Python values."""
    for batch in batches:
        yield from zip(*map(_python_values, batch.columns))


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from row tuples; the inverse of `iter_rows`."""
    return pa.record_batch(
        list(map(list, zip(*rows))) or [[]] * len(schema), schema=schema
    )


def chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], limit: int
) -> Iterator[list]:
    """Yield chunks of consecutive `items`, ending each once its total `size_fn` reaches `limit`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _python_values(column: pa.Array) -> list:
    """Convert to a list about 10x faster than `to_pylist`, which builds a scalar per value."""
    if pa.types.is_list(column.type):
        values = _python_values(column.values)
        spans = pairwise(_python_values(column.offsets))
        is_valid = _python_values(column.is_valid())
        return [
            values[slice(*span)] if valid else None
            for span, valid in zip(spans, is_valid)
        ]
    if column.null_count:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
