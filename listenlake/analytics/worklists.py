"""Pending API requests for the fetcher, which writes the responses to the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from listenlake.functions.times import epoch_ms
from listenlake.functions.tracks import primary_artist
from listenlake.operators.credits import is_missing_artist
from listenlake.operators.lookups import RESPONSE_ORDER, song_uuids, is_successful
from listenlake.operators.playlists import VERSION_KEY, changed_playlists, page_extents
from listenlake.operators.polls import flatten_recent, get_listener_cursors
from listenlake.operators.skew import join_on_values


def ingest_cursors(plays: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each known listener's cursor for fetching newer plays. Null means fetch all plays."""
    known_listeners = plays.select("listener_id", "played_at").unionByName(
        pages.select("listener_id"), allowMissingColumns=True
    )
    return get_listener_cursors(known_listeners).withColumn(
        "after_ms", epoch_ms("last_played_at")
    )


def artists_to_look_up(pages: DataFrame, artist_lookups: DataFrame) -> DataFrame:
    """Return the distinct primary artists of polled plays. `answered` flags a successful lookup."""
    polled_artists = (
        flatten_recent(pages)
        .filter(col("primary_artist_id") != "")
        .groupBy(col("primary_artist_id").alias("artist_id"))
        .agg(count_distinct("listener_id").alias("listeners"))
    )
    lookup_states = artist_lookups.groupBy("artist_id").agg(
        bool_or(is_successful()).alias("answered")
    )
    return polled_artists.join(lookup_states, "artist_id", "left").fillna(
        {"answered": False}
    )


def tracks_to_backfill(plays: DataFrame, track_lookups: DataFrame) -> DataFrame:
    """Return the tracks whose plays are missing artist ids, with their lookup `state`.

    The state is not_asked, failed (no success yet), ready, or no_artist (the lookup succeeded but
    returned no artist).
    """
    pending = plays.filter(is_missing_artist()).groupBy("track_id")
    state = (
        when(~is_successful(), "failed")
        .when(primary_artist("body.artists.id").isNotNull(), "ready")
        .otherwise("no_artist")
    )
    preferred_state = max_by(state, struct(is_successful(), *RESPONSE_ORDER))
    lookup_states = track_lookups.groupBy("track_id").agg(
        preferred_state.alias("state")
    )
    return (
        pending.agg(count("*").alias("pending_plays"))
        .join(lookup_states, "track_id", "left")
        .fillna({"state": "not_asked"})
    )


def pages_to_fetch(
    listings: DataFrame, snapshots: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the next `page_no` to fetch for each new or changed playlist with missing pages.

    Once the result is empty, a sync will not store any truncated playlists.
    """
    changed = changed_playlists(listings, snapshots)
    return (
        join_on_values(changed, page_extents(pages), VERSION_KEY, "left")
        .filter("complete IS NOT TRUE")
        .select(*VERSION_KEY, zeroifnull("pages_read").alias("page_no"))
    )


def popularity_requests(
    candidates: DataFrame, popularity_lookups: DataFrame
) -> DataFrame:
    """Return pending popularity provider requests and the number of new `tracks` that need each.

    A track needs a `song` request for its uuid, and then an `audience` request for that uuid.
    The second is urgent: an enrichment that runs before it stores a null count permanently.
    """
    new_tracks = candidates.filter("is_new").select("track_id").distinct()
    feed = when(isnull("song_uuid"), "song").otherwise("audience").alias("feed")
    required_requests = (
        new_tracks.join(song_uuids(popularity_lookups), "track_id", "left")
        .groupBy(feed, coalesce("song_uuid", "track_id").alias("request_key"))
        .agg(count("*").alias("tracks"))
    )
    join_keys = ["feed", "request_key"]
    completed = popularity_lookups.filter(is_successful() & (col("feed") == "audience"))
    return required_requests.join(
        completed.select(*join_keys).distinct(), join_keys, "left_anti"
    )
