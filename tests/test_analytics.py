"""Analytics tests covering worked examples, non-default parameters and result invariants."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from listenlake.analytics import (
    favourites,
    input_audits,
    playlists,
    reports,
    streaks,
    table_audits,
    totals,
    trends,
)
from listenlake.operators.popularity import qualifying_entries
from listenlake.sources.landing import RECENT_PAGES
from listenlake.sources.warehouse import read_table
from listenlake.tables import PAST_SKIPS, PLAYLIST_TRACKS, PLAYS
from tests.building import timestamp_at, make_df, make_play, poll, track, values
from tests.comparing import assert_same_result

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def plays(spark, awkward_folder):
    return read_table(spark, awkward_folder, PLAYS)


def make_playlist_entry(
    playlist_id: str, track_id: str | None, added_minute: float | None = None
) -> dict:
    added_at = None if added_minute is None else timestamp_at(added_minute)
    return {
        "listener_id": 1,
        "playlist_id": playlist_id,
        "track_id": track_id,
        "added_at": added_at,
    }


def test_listening_report_returns_top_artist_top_song_and_summary(spark):
    rows = [
        make_play(0, "x", duration_s=3600.0),
        make_play(61, "reissue", track_name="x", duration_s=18.0),
        make_play(62, "y", artist_name=None),
    ]
    report_df = reports.listening_report(
        make_df(spark, PLAYS, rows), k=1, zone="Asia/Tokyo"
    )
    columns = "section", "track_name", "artist_name", "plays", "hours", "peak_hour"
    assert values(report_df, *columns) == [
        ("artist", None, "artist", 2, None, None),
        ("song", "x", "artist", 2, None, None),
        ("summary", None, None, 3, Decimal("1.01"), 10),
    ]


@pytest.mark.parametrize(
    "question", [reports.listening_report, favourites.top_genre, totals.plays_by_hour]
)
def test_empty_grouping_aggregates_across_all_listeners(plays, question):
    single_listener_df = plays.withColumn("listener_id", lit(0))
    assert_same_result(
        question(plays, by=()), question(single_listener_df).drop("listener_id")
    )


@pytest.mark.parametrize("question", [reports.listening_report, streaks.top_streaks])
def test_result_is_independent_of_other_listeners_and_partitioning(plays, question):
    single_listener_df = plays.filter("listener_id = 1").repartition(5)
    assert_same_result(
        question(single_listener_df), question(plays).filter("listener_id = 1")
    )


def test_streak_spans_time_gaps_but_requires_non_null_names(spark):
    rows = [
        make_play(n * MINUTES_PER_DAY, track_id) for n, track_id in enumerate("AABAAA")
    ]
    rows += [
        make_play(9 * MINUTES_PER_DAY + n, "C", artist_name=None) for n in range(4)
    ]
    streaks_df = streaks.longest_streaks(make_df(spark, PLAYS, rows))
    assert values(streaks_df, "track_name", "max_consecutive_plays") == [
        ("A", 3),
        ("B", 1),
        ("C", 1),
    ]


def test_streaks_do_not_span_listeners(spark):
    plays_df = make_df(
        spark, PLAYS, [make_play(minute, listener=minute % 2) for minute in range(5)]
    )
    assert values(streaks.top_streaks(plays_df, by=()), "max_consecutive_plays") == [3]


def test_gap_equal_to_threshold_does_not_end_session(spark):
    plays_df = make_df(spark, PLAYS, [make_play(0), make_play(14), make_play(21.001)])
    sessions_df = streaks.listening_sessions(
        plays_df, make_df(spark, PAST_SKIPS, [make_play(7)]), gap_s=420
    )
    assert values(sessions_df, "session_no", "plays", "skips") == [(1, 2, 1), (2, 1, 0)]


def test_play_counts_once_per_distinct_genre(spark):
    genre_strings = ["pop,rock", "pop,pop", "", None]
    plays_df = make_df(
        spark,
        PLAYS,
        [make_play(n, artist_genres=genres) for n, genres in enumerate(genre_strings)],
    )
    assert values(favourites.plays_by_genre(plays_df), "genre", "plays") == [
        ("pop", 2),
        ("rock", 1),
    ]


def test_chart_previous_rank_uses_only_preceding_week(spark):
    day_track_pairs = [(2, "a"), (9, "a"), (16, "b"), (17, "b"), (18, "a"), (23, "a")]
    chart_df = trends.weekly_song_chart(
        make_df(
            spark,
            PLAYS,
            [make_play(d * MINUTES_PER_DAY, t) for d, t in day_track_pairs],
        ),
        k=1,
    )
    assert values(
        chart_df, "week", "track_name", "previous_rank", "weeks_on_chart"
    ) == [
        (date(2025, 3, 3), "a", None, 1),
        (date(2025, 3, 10), "a", 1, 2),
        (date(2025, 3, 17), "b", None, 1),
        (date(2025, 3, 24), "a", None, 3),
    ]


def test_detects_duplicates_across_hour_boundary(spark):
    plays_df = make_df(
        spark,
        PLAYS,
        [
            make_play(59, ms_played=1),
            make_play(60),
            make_play(61, ms_played=2),
            make_play(63),
        ],
    )
    duplicates_df = table_audits.cross_source_duplicates(plays_df, tolerance_s=60)
    assert values(duplicates_df, "polled_at", "exported_at", "ms_played") == [
        (timestamp_at(60), timestamp_at(59), 1)
    ]


def test_polling_gap_requires_full_page_without_overlap(spark):
    minutes_by_page = [(1, 2), (2, 3), (), (8, 9), (20,)]
    pages = [
        poll(50 * n, *[(m, track("t")) for m in minutes])
        for n, minutes in enumerate(minutes_by_page)
    ]
    audit_df = input_audits.polling_gaps(
        make_df(spark, RECENT_PAGES, pages), page_size=2
    )
    assert values(audit_df, "polls", "empty", "full_pages", "gaps") == [(5, 1, 3, 1)]


def test_qualifying_entries_exclude_playlists_with_exactly_100_tracks(spark):
    rows = [
        make_playlist_entry(f"p{size}", f"t{size}")
        for size in (99, 100, 101)
        for _ in range(size)
    ]
    entries_df = make_df(
        spark,
        PLAYLIST_TRACKS,
        [*rows, make_playlist_entry("p99", None), make_playlist_entry("p100", None)],
    )
    assert set(values(qualifying_entries(entries_df), "track_id")) == {"t99", "t101"}


def test_playlist_usage_counts_plays_since_track_was_first_added(spark):
    rows = [
        make_playlist_entry("p", "t", 5),
        make_playlist_entry("p", "t", 8),
        make_playlist_entry("p", "u", 0),
        make_playlist_entry("undated", "t"),
    ]
    plays_df = make_df(
        spark,
        PLAYS,
        [
            make_play(4),
            make_play(5),
            make_play(2 * MINUTES_PER_DAY),
            make_play(6, "u", listener=2),
        ],
    )
    usage_df = playlists.playlist_usage(make_df(spark, PLAYLIST_TRACKS, rows), plays_df)
    counts = values(
        usage_df, "playlist_id", "repeated_tracks", "never_played", "plays_since_added"
    )
    assert counts == [("p", 1, 1, 2), ("undated", 0, 0, 3)]
