"""Sandbox runs of the batch jobs: each runs on a copy of the tables and returns its output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from listenlake.analytics import table_audits
from listenlake.functions.times import load_timestamp
from listenlake.jobs import (
    backfill,
    catalog,
    count_history,
    erasure,
    handover,
    history,
    maintenance,
    playlists,
    popularity,
    recent,
    refresh,
)
from listenlake.plans.trial import create_sandbox_warehouse
from listenlake.schemas import LISTEN_KEY
from listenlake.scratch import materialize, scratch_folder
from listenlake.sources import files
from listenlake.sources.exports import read_exports
from listenlake.sources.landing import HISTORY_EXPORT, read_feed
from listenlake.sources.warehouse import read_listens, read_table, read_tables
from listenlake.tables import (
    PAST_SKIPS,
    PLAYLIST_SNAPSHOTS,
    PLAYLIST_TRACKS,
    PLAYS,
    STORED_TABLES,
    STREAM_COUNTS,
)

# Sandbox runs use a fixed timestamp so that their outputs can be compared.
SANDBOX_RUN_TIME = "2026-01-01T00:00:00Z"

# The sandbox erasure treats listeners with no listens since this time as inactive.
INACTIVITY_CUTOFF = "2025-01-01T00:00:00Z"


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export records and return all plays and skips; `target` names each row's table."""
    location = create_sandbox_warehouse(spark, folder, PLAYS, PAST_SKIPS)
    history.load_export_records(read_feed(spark, folder, HISTORY_EXPORT), location)
    return read_listens(spark, location)


def ingest_recent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest polled plays newer than each listener's latest stored play and return all plays."""
    location = create_sandbox_warehouse(spark, folder, PLAYS)
    recent.ingest_recent_plays(spark, folder, location)
    return read_table(spark, location, PLAYS)


def ingest_during_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Run the poll ingest and the artist backfill concurrently and return all plays."""
    location = create_sandbox_warehouse(spark, folder, PLAYS)
    refresh.ingest_during_backfill(spark, folder, location)
    return read_table(spark, location, PLAYS)


def sync_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the entries of owned playlists that changed and return all playlist entries."""
    location = create_sandbox_warehouse(
        spark, folder, PLAYLIST_TRACKS, PLAYLIST_SNAPSHOTS
    )
    playlists.sync_playlists(spark, folder, location, SANDBOX_RUN_TIME)
    return read_table(spark, location, PLAYLIST_TRACKS)


def upsert_playlist_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Sync playlists and return the last synced snapshot of each."""
    location = create_sandbox_warehouse(spark, folder, PLAYLIST_SNAPSHOTS)
    playlists.sync_playlists(spark, folder, location, SANDBOX_RUN_TIME)
    return read_table(spark, location, PLAYLIST_SNAPSHOTS)


def backfill_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing artist credits from track lookups and return all plays."""
    location = create_sandbox_warehouse(spark, folder, PLAYS)
    backfill.backfill_artists(spark, folder, location)
    return read_table(spark, location, PLAYS)


def backfill_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing genres and return each play's genres with a `was_filled` flag."""
    location = create_sandbox_warehouse(spark, folder, PLAYS)
    backfill.backfill_genres(spark, folder, location)
    was_null = isnull("artist_genres").alias("had_none")
    before_df = read_table(spark, folder, PLAYS).select(*LISTEN_KEY, was_null)
    was_filled = col("had_none") & isnotnull("artist_genres")
    joined_df = read_table(spark, location, PLAYS).join(before_df, list(LISTEN_KEY))
    return joined_df.select(
        *LISTEN_KEY, "artist_genres", was_filled.alias("was_filled")
    )


def enrich_stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Add stream counts for tracks that have none and return all stream counts."""
    location = create_sandbox_warehouse(spark, folder, STREAM_COUNTS)
    popularity.enrich_stream_counts(
        spark, folder, location, SANDBOX_RUN_TIME, tracks_from=folder
    )
    return read_table(spark, location, STREAM_COUNTS)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run all five loads and return a summary of each of the five tables."""
    location = create_sandbox_warehouse(spark, folder, *STORED_TABLES)
    refresh.refresh_warehouse(spark, folder, location, SANDBOX_RUN_TIME)
    return table_audits.refresh_summary(
        read_tables(spark, folder),
        read_tables(spark, location),
        load_timestamp(SANDBOX_RUN_TIME),
    )


def rewrite_listens_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite plays and skips in time order and return a summary of each month."""
    location = create_sandbox_warehouse(spark, folder)
    maintenance.rewrite_listens_by_month(spark, folder, location)
    return table_audits.monthly_contents(read_listens(spark, location))


def build_track_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build one canonical record for each played, skipped or playlisted track."""
    location = create_sandbox_warehouse(spark, folder)
    return catalog.build_track_catalog(spark, folder, location, tracks_from=folder)


def load_stream_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return each song's global stream count for every day the provider reported."""
    location = files.make_folder(spark, create_sandbox_warehouse(spark, folder))
    count_history.load_stream_count_history(spark, folder, location)
    return read_table(spark, location, count_history.STREAM_COUNT_HISTORY).drop(
        "response_id"
    )


def export_listening_history(spark: SparkSession, folder: str) -> DataFrame:
    """Export all plays and skips to files and read them back with the history load's reader."""
    export_folder = scratch_folder(spark, "export")
    handover.export_listening_history(spark, folder, export_folder)
    return read_exports(spark, export_folder).select(
        "listener_id",
        "ts",
        "track_uri",
        "skipped",
        "master_metadata_track_name",
        "master_metadata_album_artist_name",
        "master_metadata_album_album_name",
        "ms_played",
        "platform",
        "conn_country",
        "reason_start",
        "reason_end",
        "shuffle",
        "offline",
        "incognito_mode",
    )


def erase_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Erase inactive listeners and return before/after row counts per listener and dataset."""

    def count_rows(root: str, alias: str) -> DataFrame:
        dfs = {
            table.name: read_table(spark, root, table)
            for table in erasure.ERASED_TABLES
        }
        dfs |= {
            feed.name: read_feed(spark, root, feed) for feed in erasure.ERASED_FEEDS
        }
        tagged_dfs = (
            dfs[name].select(lit(name), "listener_id").toDF(*key_cols) for name in dfs
        )
        return (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy(*key_cols)
            .agg(count("*").alias(alias))
        )

    key_cols = ["table_name", "listener_id"]
    location = create_sandbox_warehouse(spark, folder, *erasure.ERASED_TABLES)
    for feed in erasure.ERASED_FEEDS:
        read_feed(spark, folder, feed).write.parquet(f"{location}/{feed.name}.parquet")
    inactive_df = erasure.inactive_listeners(
        read_listens(spark, folder), load_timestamp(INACTIVITY_CUTOFF)
    )
    inactive_df = materialize(inactive_df)
    erasure.erase_listeners(spark, location, location, inactive_df)
    return (
        count_rows(folder, "rows_before")
        .join(count_rows(location, "rows_after"), key_cols, "left")
        .join(inactive_df.withColumn("erased", lit(True)), "listener_id", "left")
        .select(*key_cols, "erased", "rows_before", "rows_after")
        .fillna({"erased": False, "rows_after": 0})
    )
