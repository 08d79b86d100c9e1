"""Operational queries: fetcher work lists and warehouse health checks."""

from pyspark.sql import DataFrame, SparkSession

from listenlake.analytics import input_audits, table_audits, worklists
from listenlake.operators import playlists, popularity
from listenlake.sources.landing import (
    ARTIST_LOOKUPS,
    HISTORY_EXPORT,
    PLAYLIST_LISTINGS,
    PLAYLIST_PAGES,
    POPULARITY_LOOKUPS,
    RECENT_PAGES,
    TRACK_LOOKUPS,
    read_feed,
)
from listenlake.sources.warehouse import read_table, read_tables
from listenlake.tables import (
    PAST_SKIPS,
    PLAYLIST_SNAPSHOTS,
    PLAYLIST_TRACKS,
    PLAYS,
    STREAM_COUNTS,
)


def ingest_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's cursor: the timestamp after which to poll for plays."""
    return worklists.ingest_cursors(
        read_table(spark, folder, PLAYS), read_feed(spark, folder, RECENT_PAGES)
    )


def artists_to_look_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary artists of polled plays for genre lookup."""
    return worklists.artists_to_look_up(
        read_feed(spark, folder, RECENT_PAGES), read_feed(spark, folder, ARTIST_LOOKUPS)
    )


def tracks_to_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return tracks whose plays are missing artist ids, with their lookup status."""
    return worklists.tracks_to_backfill(
        read_table(spark, folder, PLAYS), read_feed(spark, folder, TRACK_LOOKUPS)
    )


def playlists_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each listed playlist as not owned, unchanged, new or changed."""
    return playlists.playlist_states(
        read_feed(spark, folder, PLAYLIST_LISTINGS),
        read_table(spark, folder, PLAYLIST_SNAPSHOTS),
    )


def pages_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next missing page of each new or changed playlist."""
    return worklists.pages_to_fetch(
        read_feed(spark, folder, PLAYLIST_LISTINGS),
        read_table(spark, folder, PLAYLIST_SNAPSHOTS),
        read_feed(spark, folder, PLAYLIST_PAGES),
    )


def popularity_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return tracks eligible for a stream count and whether it still needs to be fetched."""
    return popularity.popularity_candidates(
        read_table(spark, folder, PLAYS),
        read_table(spark, folder, PLAYLIST_TRACKS),
        read_table(spark, folder, STREAM_COUNTS),
    )


def popularity_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending requests for the popularity provider."""
    return worklists.popularity_requests(
        popularity_candidates(spark, folder),
        read_feed(spark, folder, POPULARITY_LOOKUPS),
    )


def export_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the contents and time range of each uploaded export file."""
    return input_audits.export_file_inventory(read_feed(spark, folder, HISTORY_EXPORT))


def history_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each listener's export records by how a history load would handle them."""
    return input_audits.history_load_counts(
        read_feed(spark, folder, HISTORY_EXPORT),
        read_table(spark, folder, PLAYS),
        read_table(spark, folder, PAST_SKIPS),
    )


def polling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report which listeners have failed or infrequent polls."""
    return input_audits.polling_gaps(read_feed(spark, folder, RECENT_PAGES))


def playlist_page_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each landed playlist version for missing pages."""
    return input_audits.playlist_page_check(read_feed(spark, folder, PLAYLIST_PAGES))


def lookup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize lookup responses by feed, day and status, including failures resolved on retry."""
    return input_audits.lookup_outcomes(
        read_feed(spark, folder, ARTIST_LOOKUPS),
        read_feed(spark, folder, TRACK_LOOKUPS),
        read_feed(spark, folder, POPULARITY_LOOKUPS),
    )


def cross_source_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate listens whose export and poll timestamps differ by up to five seconds."""
    return table_audits.cross_source_duplicates(read_table(spark, folder, PLAYS))


def stored_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, empty strings and distinct values per column of the five stored tables."""
    return table_audits.column_profiles(read_tables(spark, folder))
