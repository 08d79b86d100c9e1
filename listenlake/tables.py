"""Warehouse table definitions: schemas, keys and partition layouts."""

from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from listenlake import schemas
from listenlake.functions.times import utc_month
from listenlake.schemas import (
    BIGINT,
    DATE,
    INT,
    LISTEN_KEY,
    PLAYLIST_KEY,
    RECORD_KEY,
    STRING,
    build_struct,
)

# Subpartition column that gives each file its own directory within its month or bucket.
PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class ByMonth:
    """Partition by the UTC month of the `time` column, with each file sorted by that column."""

    time: str
    field: ClassVar[StructField] = StructField("month", DATE)

    def partition(self) -> Column:
        return utc_month(self.time)

    def order(self) -> tuple[str, ...]:
        return (self.time,)


@dataclass(frozen=True)
class ByBucket:
    """Partition by a hash of `key`, with each file sorted by `key`.

    Buckets allow partition pruning on key lookups. A bucket can hold any number of files.
    """

    key: tuple[str, ...]
    buckets: int = 16
    field: ClassVar[StructField] = StructField("bucket", INT)

    def partition(self) -> Column:
        return pmod(xxhash64(*self.key), self.buckets).cast("int")

    def order(self) -> tuple[str, ...]:
        return self.key


@dataclass(frozen=True)
class Table:
    """A table definition with an optional unique `key` and non-nullable `required` columns.

    Rows with a null in the `awaited` column are appended to separate files, so that backfilling it
    does not rewrite the other rows.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    layout: ByMonth | ByBucket = field(kw_only=True)
    awaited: str | None = field(default=None, kw_only=True)

    @property
    def folders(self) -> list[str]:
        """The partition column names."""
        return [self.layout.field.name, PARTITION_COLUMN]


PLAYS = Table(
    "plays",
    schemas.PLAYS,
    key=LISTEN_KEY,
    required=LISTEN_KEY,
    layout=ByMonth("played_at"),
    awaited="primary_artist_id",
)
PAST_SKIPS = Table(
    "past_skips", schemas.PAST_SKIPS, LISTEN_KEY, LISTEN_KEY, layout=PLAYS.layout
)
PLAYLIST_TRACKS = Table(
    "playlist_tracks",
    schemas.PLAYLIST_TRACKS,
    required=PLAYLIST_KEY,
    layout=ByBucket(PLAYLIST_KEY),
)
PLAYLIST_SNAPSHOTS = Table(
    "playlist_snapshots",
    schemas.PLAYLIST_SNAPSHOTS,
    key=PLAYLIST_KEY,
    required=(*PLAYLIST_KEY, "last_updated"),
    layout=ByBucket(PLAYLIST_KEY),
)
STREAM_COUNTS = Table(
    "stream_counts",
    schemas.STREAM_COUNTS,
    required=("track_id", "song_uuid", "fetched_at"),
    layout=ByBucket(("track_id",), buckets=1),
)
STORED_TABLES = (PLAYS, PAST_SKIPS, PLAYLIST_TRACKS, PLAYLIST_SNAPSHOTS, STREAM_COUNTS)

# Quarantined input records, with the columns needed to trace them back to the raw files.
REJECTED_RECORDS = Table(
    "rejected_export_records",
    build_struct(schemas.EXPORT_ORIGIN, reason=STRING, ts=STRING, track_id=STRING),
    key=RECORD_KEY,
    required=RECORD_KEY,
    layout=ByBucket(RECORD_KEY, buckets=1),
)
REJECTED_ITEMS = Table(
    "rejected_poll_items",
    build_struct(
        response_id=BIGINT,
        position=INT,
        listener_id=BIGINT,
        reason=STRING,
        played_at_text=STRING,
        track_id=STRING,
    ),
    key=("response_id", "position"),
    required=("response_id", "position"),
    layout=ByBucket(("response_id",), buckets=1),
)
