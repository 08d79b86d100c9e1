"""Read a large JSON array in parallel, preserving each element's index.

Whether a comma separates top-level elements depends on all preceding quotes and brackets, so it
cannot be determined from an arbitrary offset. Each byte range is therefore first summarized for
both initial states: outside a string and inside one. A window over these few summaries resolves
the actual state, the split points and the number of preceding elements. Spark then parses the
chunks as regular JSON.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    get,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from listenlake.schemas import BIGINT, BINARY, STRING, build_struct
from listenlake.sources.walking import estimate_task_count
from listenlake.workers import file_system, distribute_package

QUOTE, COMMA = b'",'
IS_STRUCTURAL_BYTE = np.array([byte in b'",[]{}' for byte in range(256)])
DEPTH_CHANGE = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])

# A range's net depth change, and the relative depth, count and first offset of its outermost commas.
SCAN_STATS = build_struct(
    change=BIGINT, comma_depth=BIGINT, commas=BIGINT, first_comma=BIGINT
)
RANGE_SUMMARY = build_struct(
    path=STRING, start=BIGINT, quotes=BIGINT, readings=ArrayType(SCAN_STATS)
)
CHUNK = build_struct(path=STRING, first_no=BIGINT, value=BINARY)


def split_json_arrays(files_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split the files in `files_df` (`path`, `length`) into JSON arrays of about `chunk_bytes`.

    Each output row has the file's `path`, a JSON array of complete elements in `value`, and the
    index of its first element in `first_no`. A file with unbalanced quotes or brackets, such as a
    truncated file, yields one row with a null value. The paths must be readable by PyArrow.
    """
    distribute_package(files_df.sparkSession)
    start_offsets = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(chunk_bytes)
    )
    ranges = files_df.select("path", explode(start_offsets).alias("start"))
    ranges = ranges.withColumn("end", col("start") + chunk_bytes)
    num_ranges = ranges.count()
    num_tasks = estimate_task_count(
        files_df.sparkSession, num_ranges, num_ranges * chunk_bytes
    )
    summaries = ranges.repartition(num_tasks).mapInArrow(
        _summarise_ranges, RANGE_SUMMARY
    )
    chunks = _pieces(summaries).repartition(num_tasks).mapInArrow(_read_chunks, CHUNK)
    return chunks.withColumn("value", col("value").cast("string"))


def _pieces(summaries: DataFrame) -> DataFrame:
    """Compute each chunk's `start` and `end` comma offsets, which are null at file boundaries."""
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(col_name: str) -> Column:
        return zeroifnull(F.sum(col_name).over(preceding_window))

    resolved_stats = get("readings", (sum_preceding("quotes") % 2).cast("int"))
    is_top_level = sum_preceding("change") + col("comma_depth") == 1
    is_balanced = (F.sum("quotes").over(file_window) % 2 == 0) & (
        F.sum("change").over(file_window) == 0
    )
    file_start = struct(lit(None).cast("long").alias("start"), lit(0).alias("first_no"))
    split_point = struct(col("first_comma").alias("start"), "first_no")
    can_split = col("closes") & (col("commas") > 0)
    chunk_starts = array(
        when(col("start") == 0, file_start), when(can_split, split_point)
    )
    return (
        summaries.withColumn("reading", resolved_stats)
        .select("*", "reading.*")
        .withColumns(
            {"commas": when(is_top_level, col("commas")), "closes": is_balanced}
        )
        .withColumn("first_no", sum_preceding("commas") + 1)
        .select("path", "closes", inline(array_compact(chunk_starts)))
        .withColumn("end", lead("start").over(file_window.orderBy("first_no")))
    )


def _summarise_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with _open_file(row["path"]) as file:
            start, end = (_skip_escapes(file, row[bound]) for bound in ("start", "end"))
            raw_bytes = file.read_at(end - start, start)
        data = np.frombuffer(
            raw_bytes.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
        )
        offsets = np.flatnonzero(IS_STRUCTURAL_BYTE[data])
        tokens = data[offsets]
        quote_counts = np.cumsum(tokens == QUOTE)
        unquoted_masks = (
            quote_counts % 2 == starts_in_string for starts_in_string in (0, 1)
        )
        scan_stats = [
            _compute_scan_stats(tokens[mask], offsets[mask] + start)
            for mask in unquoted_masks
        ]
        summary = row | {
            "quotes": np.count_nonzero(tokens == QUOTE),
            "readings": scan_stats,
        }
        yield pa.RecordBatch.from_pylist([summary], to_arrow_schema(RANGE_SUMMARY))


def _skip_escapes(file: pa.NativeFile, offset: int) -> int:
    """Advance `offset` while it follows a backslash, so an escape never spans two ranges."""
    while 0 < offset < file.size() and file.read_at(1, offset - 1) == b"\\":
        offset += 1
    return min(offset, file.size())


def _compute_scan_stats(tokens: np.ndarray, offsets: np.ndarray) -> dict:
    deltas = DEPTH_CHANGE[tokens]
    depths = np.cumsum(deltas)[tokens == COMMA]
    comma_offsets = offsets[tokens == COMMA]
    if not len(comma_offsets):
        return {"change": deltas.sum()}
    outermost = comma_offsets[depths == depths.min()]
    return dict(
        zip(
            SCAN_STATS.names, (deltas.sum(), depths.min(), len(outermost), outermost[0])
        )
    )


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        value = (
            _read_range_as_array(row["path"], row["start"], row["end"])
            if row["closes"]
            else None
        )
        yield pa.RecordBatch.from_pylist(
            [row | {"value": value}], to_arrow_schema(CHUNK)
        )


def _read_range_as_array(
    path: str, start_comma: int | None, end_comma: int | None
) -> bytes:
    with _open_file(path) as file:
        prefix, start = (b"", 0) if start_comma is None else (b"[", start_comma + 1)
        suffix, end = (b"", file.size()) if end_comma is None else (b"]", end_comma)
        return prefix + file.read_at(end - start, start) + suffix


def _open_file(path: str) -> pa.NativeFile:
    fs, fs_path = file_system(path)
    return fs.open_input_file(fs_path)
