"""Transform polled pages of recently played tracks into rows for the `plays` table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    isnotnull,
    isnull,
    posexplode,
    transform,
    when,
)

from listenlake.functions.times import try_parse_utc, utc_month
from listenlake.functions.tracks import track_columns
from listenlake.operators.lookups import artist_genres, is_successful
from listenlake.operators.ranking import first_per_key
from listenlake.operators.skew import HotKeys
from listenlake.schemas import LISTEN_KEY

# Deduplication order for records of the same play; the first one is stored.
ITEM_ORDER = ("response_id", "position")


def flatten_recent(pages: DataFrame) -> DataFrame:
    """Flatten successful pages into one row per item, using the target table's column names.

    `reason` holds the rejection reason, or null for a valid item. Polls report the track's full
    length as `duration_s` and do not include listening time, platform or country.
    """
    items = pages.filter(is_successful()).select(
        "listener_id", "response_id", posexplode("items").alias("position", "item")
    )
    time_columns = {
        "played_at_text": col("item.played_at"),
        "played_at": try_parse_utc("item.played_at"),
    }
    reason = when(isnull("track_id"), "no_track_id").when(
        isnull("played_at"), "bad_time"
    )
    flattened = items.withColumns(time_columns | track_columns("item.track"))
    return flattened.withColumn("reason", reason).drop("item")


def item_extent() -> tuple[Column, Column]:
    """Return aggregates for the pages' item count and earliest month, reading only timestamps."""
    timestamps = col("items.played_at")
    earliest = array_min(transform(timestamps, try_parse_utc))
    return F.sum(array_size(timestamps)), utc_month(F.min(earliest))


def filter_valid_items(items: DataFrame) -> DataFrame:
    """Return the flattened items that have a track id and a valid timestamp."""
    return items.filter(isnull("reason"))


def get_rejected_items(items: DataFrame) -> DataFrame:
    """Return the distinct flattened items that failed validation."""
    output_columns = (
        *ITEM_ORDER,
        "listener_id",
        "reason",
        "played_at_text",
        "track_id",
    )
    return items.dropna(subset="reason").select(*output_columns).distinct()


def deduplicate_plays(items: DataFrame) -> DataFrame:
    """Deduplicate valid plays from overlapping pages, keeping the first occurrence of each."""
    plays = filter_valid_items(items).drop("reason", "played_at_text")
    return first_per_key(plays, LISTEN_KEY, ITEM_ORDER).drop(*ITEM_ORDER)


def polled_keys(pages: DataFrame) -> DataFrame:
    """Return the distinct (listener, timestamp, track) keys of the valid plays in `pages`."""
    return filter_valid_items(flatten_recent(pages)).select(*LISTEN_KEY).distinct()


def get_listener_cursors(plays: DataFrame) -> DataFrame:
    """Return each listener's cursor: `last_played_at`, the time of their latest stored play."""
    return plays.groupBy("listener_id").agg(F.max("played_at").alias("last_played_at"))


def filter_after_cursor(
    items: DataFrame, cursors: DataFrame, hot_listeners: HotKeys
) -> DataFrame:
    """Drop valid items at or before their listener's cursor, if any. Rejected items are kept."""
    is_after_cursor = isnull("last_played_at") | (
        col("played_at") > col("last_played_at")
    )
    items_with_cursor = hot_listeners.look_up(items, cursors)
    return items_with_cursor.filter(is_after_cursor | isnotnull("reason")).drop(
        "last_played_at"
    )


def attach_genres(
    plays: DataFrame, artist_lookups: DataFrame, hot_artists: HotKeys
) -> DataFrame:
    """Add the primary artist's `artist_genres`; null where no lookup has succeeded."""
    genres = artist_genres(artist_lookups).toDF("primary_artist_id", "artist_genres")
    return hot_artists.look_up(plays, genres)
