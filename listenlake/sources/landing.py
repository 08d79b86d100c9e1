"""Read fetched responses from the landing directory, one row per response.

Each feed is stored as `<feed>.parquet` or as JSON Lines in `<feed>.jsonl`. Either may be a single
file or a directory tree. A feed with no landed data is read as empty.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listenlake import schemas
from listenlake.session import filter_visible_rows
from listenlake.sources import files

FORMAT_BY_SUFFIX = {"parquet": "parquet", "jsonl": "json"}
READ_OPTIONS = {"mode": "FAILFAST", "recursiveFileLookup": "true"}


@dataclass(frozen=True)
class Feed:
    """The name and schema of an input dataset in the landing directory."""

    name: str
    schema: StructType


HISTORY_EXPORT = Feed("history_export", schemas.HISTORY_EXPORT)
RECENT_PAGES = Feed("recent_pages", schemas.RECENT_PAGES)
ARTIST_LOOKUPS = Feed("artist_lookups", schemas.ARTIST_LOOKUPS)
TRACK_LOOKUPS = Feed("track_lookups", schemas.TRACK_LOOKUPS)
POPULARITY_LOOKUPS = Feed("popularity_lookups", schemas.POPULARITY_LOOKUPS)
PLAYLIST_LISTINGS = Feed("playlist_listings", schemas.PLAYLIST_LISTINGS)
PLAYLIST_PAGES = Feed("playlist_pages", schemas.PLAYLIST_PAGES)
FEEDS = (
    HISTORY_EXPORT,
    RECENT_PAGES,
    ARTIST_LOOKUPS,
    TRACK_LOOKUPS,
    POPULARITY_LOOKUPS,
    PLAYLIST_LISTINGS,
    PLAYLIST_PAGES,
)


def read_feed(
    spark: SparkSession, landing: str, feed: Feed, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read all files of `feed`, or only `paths` if given. A malformed record fails the job."""
    root = find_feed_path(spark, landing, feed)
    if root is None:
        return files.create_empty_df(spark, feed.schema)
    reader = spark.read.format(detect_format(root)).schema(feed.schema)
    input_paths = root if paths is None else list(map(files.as_pattern, paths))
    return filter_visible_rows(reader.load(input_paths, **READ_OPTIONS))


def read_feed_stream(
    spark: SparkSession, landing: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Read `feed` as a stream, oldest file first. Its directory must exist, even if empty."""
    root = find_feed_path(spark, landing, feed)
    if root is None:
        raise FileNotFoundError(
            f"{landing} has no {feed.name}.parquet or {feed.name}.jsonl"
        )
    reader = spark.readStream.format(detect_format(root)).schema(feed.schema)
    pattern = files.build_stream_glob(landing, root.rpartition("/")[2])
    options = READ_OPTIONS | files.build_stream_options(files_per_batch)
    return filter_visible_rows(reader.load(pattern, **options))


def find_feed_path(spark: SparkSession, landing: str, feed: Feed) -> str | None:
    """Return the path of the feed's file or directory, or None if it does not exist."""
    files.require_folder(spark, landing)
    candidate_paths = (f"{landing}/{feed.name}.{suffix}" for suffix in FORMAT_BY_SUFFIX)
    existing_paths = [path for path in candidate_paths if files.exists(spark, path)]
    if len(existing_paths) > 1:
        raise ValueError(f"{landing} holds {feed.name} in more than one format")
    return existing_paths[0] if existing_paths else None


def detect_format(root: str) -> str:
    """Return the Spark data source format for the extension of `root`."""
    return FORMAT_BY_SUFFIX[root.rpartition(".")[2]]
