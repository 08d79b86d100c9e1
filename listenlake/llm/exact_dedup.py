"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Each task inserts its records into an open-addressing hash table. If the table exceeds its memory
limit, the records are partitioned into spill files with a new hash seed, and each file is processed
recursively. Hashes only determine placement; equality is always checked on the full content.

Deduplication runs in two phases. Each input partition first picks one representative (`delegate`)
per distinct text, and only representatives are shuffled by content. However many duplicates a text
has, it reaches its final task at most once per input partition. The result is then propagated from
each representative to its duplicates.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when
from xxhash import xxh3_64_intdigest

from listenlake.llm import tasks
from listenlake.llm.spill import SpillFolder
from listenlake.scratch import scratch_folder

FAN_OUT = 8

# Memory used by a record in addition to its content.
RECORD_OVERHEAD_BYTES = 200

SPILL_SCHEMA = pa.schema(
    {"content": pa.binary(), "ids": pa.list_(pa.int64()), "copies": pa.int64()}
)
MEMBER_FIELDS = {"doc_id": pa.int64(), "delegate": pa.int64(), "hash": pa.int64()}
LOCAL_DEDUP_SCHEMA = pa.schema(
    {**MEMBER_FIELDS, "content": pa.binary(), "copies": pa.int64()}
)
GLOBAL_DEDUP_SCHEMA = pa.schema(
    {
        **MEMBER_FIELDS,
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "text_sha256": pa.string(),
    }
)


class ContentRecord(NamedTuple):
    """A text's content, its document ids, and the number of documents those ids represent."""

    content: bytes
    ids: list[int | None]
    copies: int


def find_exact_duplicates(
    documents: DataFrame, table_bytes: int = 64 << 20
) -> DataFrame:
    """Group `documents` (`doc_id`, `text`) whose texts are equal after ASCII lowercasing.

    Returns one row per input row, with `doc_id`, `keep_id` (the largest id in the group),
    `group_size`, `kept` and `text_sha256` (of the lowercased text). Each task holds up to
    `table_bytes` of distinct texts in memory, or a single text if it exceeds that limit.

    Null text is treated as empty. Exactly one row per group is kept, even if input rows are
    repeated. A null id sorts below all other ids. Other columns are ignored, regardless of name.
    Empty input produces empty output.
    """
    folder = scratch_folder(documents.sparkSession, "spill")
    member_schema = "doc_id long, delegate long, hash long"
    local_dedup_df = tasks.map_arrow_batches(
        tasks.utf8_documents(documents),
        partial(_deduplicate_locally, folder=folder, table_bytes=table_bytes),
        f"{member_schema}, content binary, copies long",
    )
    # Rows without content only pass through, so salt them to spread large groups across tasks.
    salt = when(isnull("content"), col("doc_id"))
    global_dedup_df = tasks.map_arrow_batches(
        local_dedup_df.repartition("hash", salt),
        partial(_deduplicate_globally, folder=folder, table_bytes=table_bytes),
        f"{member_schema}, keep_id long, group_size long, text_sha256 string",
    )
    representative_window = Window.partitionBy("delegate", "hash")
    keep_id, group_size, digest = (
        F.max(name).over(representative_window).alias(name)
        for name in GLOBAL_DEDUP_SCHEMA.names[len(MEMBER_FIELDS) :]
    )
    is_kept = isnotnull("group_size") & col("doc_id").eqNullSafe(col("keep_id"))
    return global_dedup_df.select(
        "doc_id", keep_id, group_size, is_kept.alias("kept"), digest
    )


class ContentHashTable:
    """An open-addressing hash table with linear probing that merges records with equal content."""

    def __init__(self):
        self._slots: list[ContentRecord | None] = [None] * 16
        self.entries = 0
        self.bytes = 0

    def __iter__(self) -> Iterator[ContentRecord]:
        return filter(None, self._slots)

    def add(self, record: ContentRecord) -> None:
        """Insert `record`, or merge its ids and copy count into the entry with the same content."""
        slot = self._slot_of(record.content)
        if entry := self._slots[slot]:
            entry.ids.extend(record.ids)
            self._slots[slot] = entry._replace(copies=entry.copies + record.copies)
            return
        self._slots[slot] = record
        self.entries += 1
        self.bytes += _record_bytes(record)
        if 2 * self.entries > len(self._slots):
            entries, self._slots = list(self), [None] * (4 * len(self._slots))
            for entry in entries:
                self._slots[self._slot_of(entry.content)] = entry

    def _slot_of(self, content: bytes) -> int:
        slot = xxh3_64_intdigest(content) % len(self._slots)
        while self._slots[slot] and self._slots[slot].content != content:
            slot = (slot + 1) % len(self._slots)
        return slot


def merge_duplicates(
    records: Iterable[ContentRecord],
    spill: SpillFolder,
    table_bytes: int,
    bucket: str = "b",
) -> Iterator[ContentRecord]:
    """Yield one record per distinct content. Each partitioning level appends a digit to `bucket`."""
    records, table = iter(records), ContentHashTable()
    for record in records:
        table.add(record)
        if table.bytes > table_bytes and table.entries > 1:
            break
    else:
        yield from table
        return
    parts = [f"{bucket}{digit}" for digit in range(FAN_OUT)]
    _spill_partitions(chain(table, records), spill, parts, seed=len(bucket))
    del table
    for part in parts:
        spilled_records = map(ContentRecord._make, tasks.iter_rows(spill.drain(part)))
        yield from merge_duplicates(spilled_records, spill, table_bytes, part)


def _spill_partitions(
    records: Iterable[ContentRecord], spill: SpillFolder, parts: list[str], seed: int
) -> None:
    with ExitStack() as stack:
        writers = [
            stack.enter_context(spill.writer(part, SPILL_SCHEMA)) for part in parts
        ]
        for chunk in tasks.chunk_by_size(records, _record_bytes, tasks.BATCH_BYTES):
            partitions = [[] for _ in parts]
            for record in chunk:
                partitions[xxh3_64_intdigest(record.content, seed) % len(parts)].append(
                    record
                )
            for writer, partition in zip(writers, partitions):
                writer.write_batch(tasks.rows_to_batch(partition, SPILL_SCHEMA))


def _deduplicate_locally(
    batches: tasks.Batches, folder: str, table_bytes: int
) -> tasks.Batches:
    """Emit one row per document, with content set only on each group's representative."""
    records = (
        ContentRecord(text.lower(), [doc_id], 1)
        for doc_id, text in tasks.iter_rows(batches)
    )

    def iter_member_rows(group: ContentRecord) -> Iterator[tuple]:
        *duplicate_ids, representative_id = sorted(group.ids, key=_id_sort_key)
        content_hash = _partition_hash(group.content)
        yield representative_id, representative_id, content_hash, group.content, group.copies
        yield from (
            (doc_id, representative_id, content_hash, None, None)
            for doc_id in duplicate_ids
        )

    with SpillFolder(folder) as spill:
        groups = merge_duplicates(records, spill, table_bytes)
        for chunk in tasks.chunk_by_size(groups, _record_bytes, tasks.BATCH_BYTES):
            yield tasks.rows_to_batch(
                chain.from_iterable(map(iter_member_rows, chunk)), LOCAL_DEDUP_SCHEMA
            )


def _deduplicate_globally(
    batches: tasks.Batches, folder: str, table_bytes: int
) -> tasks.Batches:
    """Attach each group's result to its representatives. Other rows pass through a spill file."""

    def iter_representatives(
        passthrough_writer: pa.RecordBatchStreamWriter,
    ) -> Iterator[ContentRecord]:
        for batch in batches:
            passthrough_writer.write_batch(
                batch.filter(batch["content"].is_null()).select(list(MEMBER_FIELDS))
            )
            for doc_id, _, _, content, copies in tasks.iter_rows([batch]):
                if content is not None:
                    yield ContentRecord(content, [doc_id], copies)

    def iter_result_rows(group: ContentRecord) -> Iterator[tuple]:
        """Set the result on only one representative per id, so that only one row can be kept."""
        content_hash = _partition_hash(group.content)
        result = (
            max(group.ids, key=_id_sort_key),
            group.copies,
            sha256(group.content).hexdigest(),
        )
        for representative_id, row_count in Counter(group.ids).items():
            yield representative_id, representative_id, content_hash, *result
            yield from [
                (representative_id, representative_id, content_hash, None, None, None)
            ] * (row_count - 1)

    with SpillFolder(folder) as spill:
        with spill.writer("waiting", pa.schema(MEMBER_FIELDS)) as passthrough_writer:
            groups = merge_duplicates(
                iter_representatives(passthrough_writer), spill, table_bytes
            )
            for chunk in tasks.chunk_by_size(groups, _record_bytes, tasks.BATCH_BYTES):
                yield tasks.rows_to_batch(
                    chain.from_iterable(map(iter_result_rows, chunk)),
                    GLOBAL_DEDUP_SCHEMA,
                )
        for batch in spill.drain("waiting"):
            null_columns = [
                pa.nulls(len(batch), dtype)
                for dtype in GLOBAL_DEDUP_SCHEMA.types[len(MEMBER_FIELDS) :]
            ]
            yield pa.record_batch(
                [*batch.columns, *null_columns], schema=GLOBAL_DEDUP_SCHEMA
            )


def _record_bytes(record: ContentRecord) -> int:
    return len(record.content) + RECORD_OVERHEAD_BYTES


def _partition_hash(content: bytes) -> int:
    return xxh3_64_intdigest(content) >> 1


def _id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is not None, doc_id or 0
