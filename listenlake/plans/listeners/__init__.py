"""Per-listener analytics queries, computed for all listeners at once."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from listenlake.analytics import (
    circumstances,
    concurrency,
    favourites,
    playlists,
    reports,
    streaks,
    taste,
    totals,
    trends,
)
from listenlake.analytics.adhoc import run_query
from listenlake.analytics.table_audits import reconciled_plays
from listenlake.plans import load_sql
from listenlake.sources.landing import (
    HISTORY_EXPORT,
    PLAYLIST_PAGES,
    POPULARITY_LOOKUPS,
    TRACK_LOOKUPS,
    read_feed,
)
from listenlake.sources.warehouse import read_table
from listenlake.tables import PAST_SKIPS, PLAYLIST_TRACKS, PLAYS, STREAM_COUNTS, Table


def listening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return total plays, hours, peak hour, and the top five artists and songs."""
    return reports.listening_report(read_table(spark, folder, PLAYS))


def year_in_review(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize listening volume, skips, variety and favourites by calendar year."""
    return reports.year_in_review(
        read_table(spark, folder, PLAYS), read_table(spark, folder, PAST_SKIPS)
    )


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's ten most played artists."""
    return favourites.top_artists(read_table(spark, folder, PLAYS))


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's ten most played songs."""
    return favourites.top_songs(read_table(spark, folder, PLAYS))


def top_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's most played genre."""
    return favourites.top_genre(read_table(spark, folder, PLAYS))


def first_play(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's earliest play."""
    return favourites.first_play(read_table(spark, folder, PLAYS))


def most_skipped_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's ten most skipped songs."""
    return favourites.most_skipped_songs(read_table(spark, folder, PAST_SKIPS))


def most_streamed_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's top ten played songs by global stream count."""
    return favourites.most_streamed_songs(
        read_table(spark, folder, PLAYS), read_table(spark, folder, STREAM_COUNTS)
    )


def forgotten_favourites(spark: SparkSession, folder: str) -> DataFrame:
    """Return songs played at least five times, but not in the listener's last 90 days."""
    return favourites.forgotten_favourites(read_table(spark, folder, PLAYS))


def listening_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return listening hours by stored duration and by time played, with a grand total row."""
    return totals.listening_hours(read_table(spark, folder, PLAYS))


def reconciled_listening_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return listening hours after deduplicating plays across the export and poll sources."""
    return totals.listening_hours(reconciled_plays(read_table(spark, folder, PLAYS)))


def unique_artists_and_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct artists, songs and track ids, with a grand total row."""
    return totals.unique_artists_and_songs(read_table(spark, folder, PLAYS))


def plays_by_local_hour(
    spark: SparkSession, folder: str, zone: str = "America/New_York"
) -> DataFrame:
    """Count plays by hour of day in the given time zone and flag the peak hour."""
    return totals.plays_by_hour(read_table(spark, folder, PLAYS), zone)


def play_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive plays of the same song into runs."""
    return streaks.play_runs(read_table(spark, folder, PLAYS))


def top_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's five songs with the most consecutive plays."""
    return streaks.top_streaks(read_table(spark, folder, PLAYS))


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize plays and skips, starting a new session after a gap of over 30 minutes."""
    return streaks.listening_sessions(
        read_table(spark, folder, PLAYS), read_table(spark, folder, PAST_SKIPS)
    )


def simultaneous_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of concurrent listens on each account and their overlap duration."""
    return concurrency.simultaneous_listens(
        read_table(spark, folder, PLAYS), read_table(spark, folder, PAST_SKIPS)
    )


def stream_count_at_play(spark: SparkSession, folder: str) -> DataFrame:
    """Return each play with its track's global stream count as of the play date."""
    return circumstances.stream_count_at_play(
        read_table(spark, folder, PLAYS),
        read_table(spark, folder, STREAM_COUNTS),
        read_feed(spark, folder, POPULARITY_LOOKUPS),
    )


def polled_play_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Add platform and country to polled plays from the nearest exported listen within a day."""
    return circumstances.polled_play_devices(
        read_table(spark, folder, PLAYS), read_table(spark, folder, PAST_SKIPS)
    )


def daily_listening_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's longest streak of consecutive days with plays."""
    return streaks.daily_listening_streaks(read_table(spark, folder, PLAYS))


def rolling_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily listening time with trailing 7-day and 28-day totals."""
    return trends.rolling_listening_time(read_table(spark, folder, PLAYS))


def artist_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Count the artists discovered each month and how many were played again later."""
    return trends.artist_discovery(read_table(spark, folder, PLAYS))


def mainstream_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how mainstream each listener's taste is, based on global stream counts."""
    return taste.mainstream_scores(
        read_table(spark, folder, PLAYS), read_table(spark, folder, STREAM_COUNTS)
    )


def release_decades(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each listener's plays by release decade."""
    return taste.release_decades(
        read_table(spark, folder, PLAYS), read_feed(spark, folder, TRACK_LOOKUPS)
    )


def spoken_word_listening(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize podcast and audiobook listening from the history exports."""
    return taste.spoken_word_listening(read_feed(spark, folder, HISTORY_EXPORT))


def largest_playlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's playlist with the most entries."""
    return playlists.largest_playlists(read_table(spark, folder, PLAYLIST_TRACKS)).drop(
        "rank"
    )


def playlist_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each playlist's duplicate entries and how much of it its owner plays."""
    return playlists.playlist_usage(
        read_table(spark, folder, PLAYLIST_TRACKS), read_table(spark, folder, PLAYS)
    )


def playlist_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List tracks added or removed between each stored playlist and its latest landed version."""
    return playlists.playlist_changes(
        read_feed(spark, folder, PLAYLIST_PAGES),
        read_table(spark, folder, PLAYLIST_TRACKS),
    )


def ask_as_listener(spark: SparkSession, folder: str) -> DataFrame:
    """Run the listener-scoped streaks SQL as the top listener by plays and by playlist entries."""

    def get_top_listener_ids(table: Table) -> list[int]:
        counts = read_table(spark, folder, table).groupBy("listener_id").count()
        return [
            row.listener_id
            for row in counts.orderBy(desc("count"), "listener_id").take(1)
        ]

    def run_listener_query(listener_id: int | None) -> DataFrame:
        result_df = run_query(spark, load_sql("own_top_streaks"), folder, listener_id)
        return result_df.select(
            lit(listener_id).cast("bigint").alias("listener_id"), "*"
        )

    # With no listeners there are no plays, so the unscoped fallback query returns no rows.
    listener_ids = {
        *get_top_listener_ids(PLAYS),
        *get_top_listener_ids(PLAYLIST_TRACKS),
    } or {None}
    return reduce(DataFrame.union, map(run_listener_query, listener_ids))
