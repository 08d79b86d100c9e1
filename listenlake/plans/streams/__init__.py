"""Sandbox runs of the streams: each processes all available input and returns its output table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from listenlake.operators.credits import CREDIT_COLUMNS, is_missing_artist
from listenlake.plans.trial import create_sandbox_warehouse
from listenlake.schemas import LISTEN_KEY
from listenlake.scratch import scratch_folder
from listenlake.sources.landing import HISTORY_EXPORT, read_feed_stream
from listenlake.sources.warehouse import StoredTable, read_table
from listenlake.streaming import (
    activity,
    deliveries,
    loads,
    outages,
    playlists,
    report,
    streaks,
)
from listenlake.tables import PAST_SKIPS, PLAYLIST_SNAPSHOTS, PLAYS, Table


def stream_recent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Stream in polled plays, regardless of age, and return all plays."""
    return _run_stream_and_read_table(
        spark, folder, loads.stream_recent_plays, PLAYS, seeded=[PLAYS]
    )


def stream_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream in the export records and return the newly appended plays and skips."""
    location = create_sandbox_warehouse(spark, folder, PLAYS, PAST_SKIPS)
    tables = [StoredTable(spark, location, table) for table in (PLAYS, PAST_SKIPS)]
    initial_parts = {stored_table: stored_table.parts() for stored_table in tables}
    records = read_feed_stream(spark, folder, HISTORY_EXPORT)
    checkpoint = scratch_folder(spark, "stream")
    loads.stream_export_records(records, location, checkpoint).awaitTermination()
    plays, skips = (
        stored_table.appended_since(parts).select(
            lit(stored_table.table.name).alias("target"),
            *LISTEN_KEY,
            "track_name",
            "ms_played"
        )
        for stored_table, parts in initial_parts.items()
    )
    return plays.union(skips)


def stream_artist_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Stream in track lookups and return the credits of plays that were missing an artist id."""
    plays = _run_stream_and_read_table(
        spark, folder, loads.stream_artist_backfill, PLAYS, seeded=[PLAYS]
    )
    candidates = read_table(spark, folder, PLAYS).filter(is_missing_artist())
    return plays.join(candidates, list(LISTEN_KEY), "left_semi").select(
        *LISTEN_KEY, *CREDIT_COLUMNS
    )


def stream_playlist_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listed playlist's current name, current version and version count."""
    stream = playlists.stream_playlist_versions
    return _run_stream_and_read_table(spark, folder, stream, playlists.CURRENT_VERSIONS)


def stream_hourly_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and active listeners per hour in the poll feed."""
    return _run_stream_and_read_table(
        spark, folder, activity.stream_hourly_plays, activity.HOURLY_PLAYS
    )


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listening sessions in the poll feed."""
    sessions = _run_stream_and_read_table(
        spark, folder, activity.stream_sessions, activity.SESSIONS
    )
    return sessions.drop("changed_by")


def stream_listening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all plays and return each listener's play count, hours, peak hour and top artist."""
    reports = _run_stream_and_read_table(
        spark, folder, report.stream_listening_report, report.LISTENER_REPORTS
    )
    return reports.drop("peak_hour_plays")


def stream_repeat_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all plays and return runs of three or more consecutive plays of the same song."""
    return _run_stream_and_read_table(
        spark, folder, streaks.stream_repeat_streaks, streaks.REPEAT_STREAKS
    )


def stream_poll_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return periods of over a week in which a listener had no successful poll."""
    return _run_stream_and_read_table(
        spark, folder, outages.stream_poll_outages, outages.POLL_OUTAGES
    )


def stream_overdue_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each changed playlist version's pages landed within a day of its listing."""
    stream = deliveries.stream_overdue_playlists
    return _run_stream_and_read_table(
        spark, folder, stream, deliveries.DELIVERIES, seeded=[PLAYLIST_SNAPSHOTS]
    )


def _run_stream_and_read_table(
    spark: SparkSession,
    folder: str,
    stream: Callable[[SparkSession, str, str, str], StreamingQuery],
    table: Table,
    seeded: Sequence[Table] = (),
) -> DataFrame:
    """Copy `seeded` tables from `folder` to a sandbox, run `stream` to completion, read `table`."""
    location = create_sandbox_warehouse(spark, folder, *seeded)
    stream(spark, folder, location, scratch_folder(spark, "stream")).awaitTermination()
    return StoredTable(spark, location, table).read()
