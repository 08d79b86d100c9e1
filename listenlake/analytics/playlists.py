"""Playlist analytics: sizes, change detection and usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnotnull, lit, when

from listenlake.functions.times import DAY_S, time_bucket
from listenlake.operators.cumulative import running_total
from listenlake.operators.lookups import get_latest_successful
from listenlake.operators.playlists import (
    VERSION_KEY,
    is_track_id,
    page_extents,
    readable_pages,
)
from listenlake.operators.ranking import top_k
from listenlake.operators.skew import join_on_values, salted_join
from listenlake.schemas import LISTEN_KEY, LISTENER_KEY, PLAYLIST_KEY
from listenlake.scratch import materialize


def playlist_sizes(playlist_tracks: DataFrame) -> DataFrame:
    """Return each playlist's name and number of `entries`, including duplicates."""
    return playlist_tracks.groupBy(*PLAYLIST_KEY).agg(
        F.min("playlist_name").alias("playlist_name"), count("*").alias("entries")
    )


def largest_playlists(
    playlist_tracks: DataFrame, k: int = 1, by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Return the `k` playlists with the most entries."""
    return top_k(playlist_sizes(playlist_tracks), by, "entries", PLAYLIST_KEY, k)


def playlist_changes(pages: DataFrame, playlist_tracks: DataFrame) -> DataFrame:
    """Return the tracks added to or removed from each playlist in its latest landed version.

    Versions with missing pages are excluded, since their unread tracks would appear as removed.
    """
    latest_snapshots = get_latest_successful(
        pages.filter("page_no = 0"), PLAYLIST_KEY, "snapshot_id"
    )
    versions = materialize(
        join_on_values(
            page_extents(pages).filter("complete"),
            latest_snapshots,
            VERSION_KEY,
            "left_semi",
        )
    )
    track_ids = col("items.item.id").alias("track_ids")
    landed_entries = readable_pages(pages, versions, track_ids).select(
        *PLAYLIST_KEY, explode("track_ids").alias("track_id"), lit(True).alias("landed")
    )
    stored_entries = playlist_tracks.select(
        *PLAYLIST_KEY, "track_id", lit(False).alias("landed")
    )
    change = when(col("landed_count") > col("stored_count"), "added").otherwise(
        "removed"
    )
    return (
        landed_entries.unionByName(
            salted_join(stored_entries, versions, PLAYLIST_KEY, "left_semi")
        )
        .filter(is_track_id(col("track_id")))
        .groupBy(*PLAYLIST_KEY, "track_id")
        .agg(
            count_if(~col("landed")).alias("stored_count"),
            count_if("landed").alias("landed_count"),
        )
        .filter("stored_count != landed_count")
        .withColumn("change", change)
    )


def playlist_usage(playlist_tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Count each playlist's duplicate tracks and its owner's plays of the tracks it contains.

    Joining entries to plays would be many-to-many, multiplying a track's playlists by its plays.
    Instead, both are unioned into one timeline per listener and track, where a running total
    gives the number of plays before each entry was added.
    """
    key_cols = ["listener_id", "track_id"]
    entries = playlist_tracks.groupBy(*PLAYLIST_KEY, "track_id").agg(
        count("track_id").alias("entries"), F.min("added_at").alias("at")
    )
    matched_plays = salted_join(
        plays.select(*LISTEN_KEY),
        entries.select(*key_cols).distinct(),
        key_cols,
        "left_semi",
    )
    timeline = entries.withColumn("plays", lit(0)).unionByName(
        matched_plays.select(
            *key_cols, col("played_at").alias("at"), lit(1).alias("plays")
        ),
        allowMissingColumns=True,
    )
    # Nulls sort first, so entries with no timestamp precede all plays. On ties, entries come first.
    running_counts = running_total(
        timeline, key_cols, time_bucket("at", DAY_S), ["at", "plays"], "plays"
    )
    is_track = isnotnull("track_id")
    return (
        running_counts.dropna(subset="playlist_id")
        .groupBy(*PLAYLIST_KEY)
        .agg(
            F.sum("entries").alias("entries"),
            count_if(is_track).alias("tracks"),
            count_if(col("entries") > 1).alias("repeated_tracks"),
            count_if(is_track & (col("total") == 0)).alias("never_played"),
            F.sum(col("total") - col("running")).alias("plays_since_added"),
        )
    )
