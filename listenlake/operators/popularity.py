"""Select the tracks that need a worldwide stream count and resolve their counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from listenlake.operators.lookups import audience_counts, song_uuids
from listenlake.operators.skew import salted_join
from listenlake.schemas import PLAYLIST_KEY
from listenlake.scratch import materialize

# Playlists with exactly this many tracks are excluded from candidate selection.
EXCLUDED_PLAYLIST_SIZE = 100

# A candidate is one name variant of a track, so a track id can have several candidates.
TRACK_VARIANT_COLUMNS = ("track_id", "track_name", "artist_names")


def excluded_playlists(
    playlist_tracks: DataFrame, excluded_size: int = EXCLUDED_PLAYLIST_SIZE
) -> DataFrame:
    """Return the playlists with exactly `excluded_size` track ids, including duplicates."""
    sizes = playlist_tracks.groupBy(*PLAYLIST_KEY).agg(
        count("track_id").alias("tracks")
    )
    return sizes.filter(col("tracks") == excluded_size).select(*PLAYLIST_KEY)


def qualifying_entries(
    playlist_tracks: DataFrame, excluded_size: int = EXCLUDED_PLAYLIST_SIZE
) -> DataFrame:
    """Return the track variants from playlists that are not excluded by size."""
    entries = playlist_tracks.select(*PLAYLIST_KEY, *TRACK_VARIANT_COLUMNS).dropna(
        subset="track_id"
    )
    excluded = materialize(excluded_playlists(playlist_tracks, excluded_size))
    return salted_join(entries, excluded, PLAYLIST_KEY, "left_anti").select(
        *TRACK_VARIANT_COLUMNS
    )


def popularity_candidates(
    plays: DataFrame,
    playlist_tracks: DataFrame,
    stream_counts: DataFrame,
    excluded_size: int = EXCLUDED_PLAYLIST_SIZE,
) -> DataFrame:
    """Return distinct track variants from plays and qualifying playlists, with an `is_new` flag.

    Counts are fetched only once: a track with any stored row is not new, even if its count is null.
    """
    entries = qualifying_entries(playlist_tracks, excluded_size)
    candidates = plays.select(*TRACK_VARIANT_COLUMNS).unionByName(entries).distinct()
    fetched = stream_counts.select("track_id", lit(False).alias("is_new")).distinct()
    return candidates.join(fetched, "track_id", "left").fillna({"is_new": True})


def resolve_song_ids(candidates: DataFrame, popularity_lookups: DataFrame) -> DataFrame:
    """Add `song_uuid`. Unmatched candidates are dropped and retried in the next run."""
    return candidates.join(song_uuids(popularity_lookups), "track_id")


def attach_stream_counts(
    resolved: DataFrame, popularity_lookups: DataFrame, now: Column
) -> DataFrame:
    """Build rows for the `stream_counts` table. Unknown counts are stored as null."""
    with_counts = salted_join(
        resolved, audience_counts(popularity_lookups), ["song_uuid"], "left"
    )
    return with_counts.select(
        *TRACK_VARIANT_COLUMNS, "song_uuid", "stream_count", now.alias("fetched_at")
    )


def track_stream_counts(stream_counts: DataFrame) -> DataFrame:
    """Return one `stream_count` per track id: the maximum across its variants, not their sum."""
    return stream_counts.groupBy("track_id").agg(
        F.max("stream_count").alias("stream_count")
    )
