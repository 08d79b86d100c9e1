"""Test named queries on small inputs against manually calculated results."""

import json
from datetime import date
from decimal import Decimal

import pytest

from listenlake.plans.named import get_named_queries
from listenlake.sources.landing import (
    HISTORY_EXPORT,
    PLAYLIST_LISTINGS,
    PLAYLIST_PAGES,
    POPULARITY_LOOKUPS,
    TRACK_LOOKUPS,
)
from listenlake.tables import (
    PAST_SKIPS,
    PLAYLIST_SNAPSHOTS,
    PLAYLIST_TRACKS,
    PLAYS,
    STREAM_COUNTS,
)
from tests.building import (
    append_parquet_file,
    timestamp_at,
    make_listing,
    make_playlist_page,
    make_play,
    make_response,
    iso_timestamp_at,
    track,
    values,
)

MINUTES_PER_DAY = 24 * 60
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)


@pytest.fixture
def answer(spark, landing):
    """Run a named query on the data in the landing folder and return its rows, sorted."""

    def run_named_query(name: str) -> list[tuple]:
        result_df = get_named_queries()[name](spark, landing)
        return values(result_df, *result_df.columns)

    return run_named_query


def test_year_in_review(landing, answer):
    null_artist_plays = [
        make_play(n, "x", artist_name=None, duration_s=float("nan"))
        for n in (2, 3, -70 * MINUTES_PER_DAY)
    ]
    append_parquet_file(
        landing,
        PLAYS,
        make_play(0, "b", duration_s=1800.0),
        make_play(MINUTES_PER_DAY, "a"),
        *null_artist_plays,
    )
    append_parquet_file(landing, PAST_SKIPS, make_play(5), make_play(5, listener=2))
    assert answer("year_in_review") == [
        (1, 2024, 1, 0.0, 0, 1, 0, None, None, None),
        (1, 2025, 4, 0.5, 1, 2, 1, "artist", "a", "artist"),
    ]


def test_mainstream_scores(landing, answer):
    counts = [("hit", 100), ("hit", 90), ("rare", 0), ("blank", None)]
    append_parquet_file(
        landing,
        STREAM_COUNTS,
        *({"track_id": track_id, "stream_count": n} for track_id, n in counts),
    )
    tracks_by_listener = {
        1: ["hit", "rare", "blank"],
        2: ["hit", "hit", "rare"],
        3: ["unknown"],
    }
    for listener, track_ids in tracks_by_listener.items():
        append_parquet_file(
            landing,
            PLAYS,
            *(make_play(n, track_id, listener) for n, track_id in enumerate(track_ids)),
        )
    assert answer("mainstream_scores") == [
        (1, 3, 2, 50.0, 0.5),
        (2, 3, 3, 100.0, 1.0),
        (3, 1, 0, None, None),
    ]


def test_forgotten_favourites_count_calendar_days(landing, answer):
    before_midnight = [make_play(-n, "old") for n in range(1, 6)]
    before_midnight += [make_play(-n, "few") for n in range(1, 5)]
    after_midnight = [make_play(n, "newer") for n in range(5)]
    append_parquet_file(
        landing,
        PLAYS,
        *before_midnight,
        *after_midnight,
        make_play(89 * MINUTES_PER_DAY, track_name=None),
    )
    assert answer("forgotten_favourites") == [
        (1, "old", "artist", 5, timestamp_at(-1), 90)
    ]


def test_artist_discovery(landing, answer):
    artist_plays = [
        (-3, "kept"),
        (-2, "once"),
        (-1, "once"),
        (0, "kept"),
        (1, "new"),
        (40 * MINUTES_PER_DAY, None),
    ]
    append_parquet_file(
        landing,
        PLAYS,
        *(make_play(minutes, artist_name=name) for minutes, name in artist_plays),
    )
    assert answer("artist_discovery") == [
        (1, FEBRUARY, 2, 2, 3, 1),
        (1, MARCH, 2, 1, 1, 0),
    ]


def test_listener_retention_allows_inactive_months(landing, answer):
    append_parquet_file(
        landing,
        PLAYS,
        make_play(-1),
        make_play(40 * MINUTES_PER_DAY),
        make_play(-1, listener=2),
        make_play(0, listener=3),
    )
    assert answer("listener_retention") == [
        (FEBRUARY, 0, 2, 2, 1.0),
        (FEBRUARY, 2, 1, 2, 0.5),
        (MARCH, 0, 1, 1, 1.0),
    ]


def test_playlist_changes_require_all_pages(landing, answer):
    stored_tracks = [
        ("mix", "same"),
        ("mix", "dropped"),
        ("mix", "twice"),
        ("cut", "a"),
    ]
    entries = (
        {"listener_id": 1, "playlist_id": playlist_id, "track_id": track_id}
        for playlist_id, track_id in stored_tracks
    )
    append_parquet_file(landing, PLAYLIST_TRACKS, *entries)
    latest_page = make_playlist_page(2, "mix", "v2", "same", "twice", "twice", "")
    older_page = make_playlist_page(1, "mix", "v1", "old")
    append_parquet_file(
        landing,
        PLAYLIST_PAGES,
        latest_page,
        older_page,
        make_playlist_page(3, "cut", "v1", "b", next_url="more"),
    )
    assert answer("playlist_changes") == [
        (1, "mix", "dropped", 1, 0, "removed"),
        (1, "mix", "twice", 1, 2, "added"),
    ]


def test_spoken_word_listening(landing, answer):
    episode = {"episode_uri": "e1", "episode_show_name": "show"}
    records = [
        episode | {"ts": iso_timestamp_at(0), "ms_played": 5},
        episode | {"ts": iso_timestamp_at(0), "ms_played": 900},
        episode | {"ts": iso_timestamp_at(1), "audiobook_chapter_uri": "c1"},
        episode | {"ts": "never", "ms_played": 70},
        {
            "ts": iso_timestamp_at(2),
            "audiobook_chapter_uri": "c1",
            "ms_played": 3,
            "skipped": True,
        },
    ]
    source_metadata = {"listener_id": 1, "file_name": "any"}
    append_parquet_file(
        landing,
        HISTORY_EXPORT,
        *(source_metadata | {"record_no": n} | r for n, r in enumerate(records)),
    )
    assert answer("spoken_word_listening") == [
        (1, "audiobook", None, 1, 1, 3, timestamp_at(2)),
        (1, "podcast", "show", 2, 1, 5, timestamp_at(1)),
    ]


def test_track_completion(landing, answer):
    track_durations = [("t", 1), ("t", 1000), ("gone", 1000), ("gone", None)]
    lookups = (
        make_response(n, track_id=track_id, body=track(track_id, duration_ms=ms))
        for n, (track_id, ms) in enumerate(track_durations)
    )
    append_parquet_file(landing, TRACK_LOOKUPS, *lookups)
    plays = [make_play(n, ms_played=ms) for n, ms in enumerate([900, 5000, -5, None])]
    append_parquet_file(landing, PLAYS, *plays, make_play(9, "gone", ms_played=1))
    append_parquet_file(landing, PAST_SKIPS, make_play(0, ms_played=100))
    assert answer("track_completion") == [("t", 1000, 4, pytest.approx(0.5), 2)]


def test_lookup_outcomes(landing, answer):
    attempts = [
        (-1, 500, "a"),
        (-1, 500, "a"),
        (1, 200, "a"),
        (2, 500, "a"),
        (3, 500, "b"),
    ]
    append_parquet_file(
        landing,
        TRACK_LOOKUPS,
        *(
            make_response(n, status, track_id=track_id)
            for n, status, track_id in attempts
        ),
    )
    append_parquet_file(
        landing, POPULARITY_LOOKUPS, make_response(9, feed="song", request_key="b")
    )
    assert answer("lookup_outcomes") == [
        ("song", MARCH, 200, 1, 1, 0),
        ("track", date(2025, 2, 28), 500, 1, 1, 1),
        ("track", MARCH, 200, 1, 1, 0),
        ("track", MARCH, 500, 2, 2, 0),
    ]


def test_stored_table_audit(landing, answer):
    column_values = [(None, 0.0), ("", -0.0), (" ", float("nan")), (" ", float("nan"))]
    append_parquet_file(
        landing,
        PLAYS,
        *(
            make_play(n, platform=p, duration_s=d)
            for n, (p, d) in enumerate(column_values)
        ),
    )
    audit = {row[:2]: row[2:] for row in answer("stored_table_audit")}
    assert audit["plays", "platform"] == (4, 1, 1, 2)
    assert audit["plays", "duration_s"] == (4, 0, 0, 2)
    assert audit["past_skips", "shuffle"] == (0, 0, 0, 0)


def test_reconciled_hours_prefer_exported_play_over_duplicate(landing, answer):
    exported_play = make_play(0, duration_s=1800.0, ms_played=1_800_000)
    append_parquet_file(
        landing,
        PLAYS,
        exported_play,
        make_play(5 / 60, duration_s=7200.0),
        make_play(1, duration_s=3600.0),
    )
    totals = [row[:3] for row in answer("reconciled_listening_hours")]
    assert totals == [(None, 2, Decimal("1.50")), (1, 2, Decimal("1.50"))]


def test_pages_to_fetch(landing, answer):
    append_parquet_file(
        landing,
        PLAYLIST_LISTINGS,
        make_listing(1, cut="v1", fresh="v1", whole="v1", same="v1"),
    )
    synced_snapshot = {"listener_id": 1, "playlist_id": "same", "snapshot_id": "v1"}
    append_parquet_file(landing, PLAYLIST_SNAPSHOTS, synced_snapshot)
    incomplete_pages = make_playlist_page(
        1, "cut", "v1", "a", next_url="more"
    ), make_playlist_page(2, "cut", "v1", "c", page_no=2)
    append_parquet_file(
        landing,
        PLAYLIST_PAGES,
        *incomplete_pages,
        make_playlist_page(3, "whole", "v1", "a"),
        make_playlist_page(4, "fresh", "v0", "a"),
    )
    assert answer("pages_to_fetch") == [(1, "cut", "v1", 1), (1, "fresh", "v1", 0)]


def test_popularity_requests(landing, answer):
    song_uuids = {"single": "u1", "reissue": "u1", "answered": "u2"}
    song_responses = (
        make_response(
            n,
            feed="song",
            request_key=track_id,
            body=json.dumps({"object": {"uuid": song_uuids[track_id]}}),
        )
        for n, track_id in enumerate(song_uuids)
    )
    append_parquet_file(
        landing,
        POPULARITY_LOOKUPS,
        *song_responses,
        make_response(9, feed="audience", request_key="u2"),
    )
    append_parquet_file(
        landing,
        PLAYS,
        *(make_play(0, track_id) for track_id in [*song_uuids, "unknown", "stored"]),
    )
    append_parquet_file(landing, STREAM_COUNTS, {"track_id": "stored"})
    assert answer("popularity_requests") == [
        ("audience", "u1", 2),
        ("song", "unknown", 1),
    ]
