"""End-to-end tests for the batch jobs: initial runs, reruns and recovery from interruptions."""

import json
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from listenlake.analytics.table_audits import refresh_summary
from listenlake.functions.times import load_timestamp
from listenlake.jobs import recent
from listenlake.jobs.backfill import (
    ArtistBackfillResult,
    backfill_artists,
    backfill_genres,
)
from listenlake.jobs.history import HistoryLoadResult, TableLoadResult, load_history
from listenlake.jobs.maintenance import copy_tables
from listenlake.jobs.playlists import sync_playlists
from listenlake.jobs.popularity import PopularityEnrichmentResult, enrich_stream_counts
from listenlake.jobs.recent import RecentIngestResult, ingest_recent_plays
from listenlake.jobs.refresh import refresh_warehouse
from listenlake.plans import load_sql
from listenlake.plans.loads import SANDBOX_RUN_TIME
from listenlake.sources.landing import (
    ARTIST_LOOKUPS,
    FEEDS,
    HISTORY_EXPORT,
    PLAYLIST_LISTINGS,
    PLAYLIST_PAGES,
    POPULARITY_LOOKUPS,
    RECENT_PAGES,
    TRACK_LOOKUPS,
)
from listenlake.sources.warehouse import open_table, read_table, read_tables
from listenlake.tables import (
    PAST_SKIPS,
    PLAYLIST_SNAPSHOTS,
    PLAYLIST_TRACKS,
    PLAYS,
    REJECTED_ITEMS,
    REJECTED_RECORDS,
    STORED_TABLES,
    STREAM_COUNTS,
)
from tests.building import (
    IP_ADDRESS,
    timestamp_at,
    list_data_files,
    make_export_record,
    make_df,
    append_jsonl_file,
    make_listing,
    make_playlist_page,
    make_play,
    poll,
    make_response,
    track,
    write_export_file,
    values,
)
from tests.comparing import assert_same_result, run_sql


@pytest.fixture
def held(spark, location):
    """Return a function that reads the sorted values of the given columns from a stored table."""
    return lambda table, *columns: values(read_table(spark, location, table), *columns)


@pytest.fixture
def store(spark, location):
    return lambda table, *rows: open_table(spark, location, table).append(
        make_df(spark, table, rows)
    )


def make_partial_write(condition: str):
    """Return a writer that simulates a partial write by writing only rows matching `condition`."""
    return lambda table, df, mode: table._write(df.filter(condition), mode)


def make_popularity_responses(
    index: int, track_id: str, stream_count: int | None = None
) -> list[dict]:
    """Build the provider's responses for a track: its UUID and optional stream count."""
    uuid = f"uuid-{track_id}"
    song_body = json.dumps({"object": {"uuid": uuid}})
    audience_body = json.dumps(
        {
            "items": (
                [] if stream_count is None else [{"plots": [{"value": stream_count}]}]
            )
        }
    )
    return [
        make_response(2 * index, feed="song", request_key=track_id, body=song_body),
        make_response(
            2 * index + 1, feed="audience", request_key=uuid, body=audience_body
        ),
    ]


def test_history_load_accounts_for_every_record(spark, landing, location, held):
    later_records = [
        make_export_record(0, ms_played=0),
        make_export_record(1, "short", ms_played=None),
    ]
    earlier_records = [
        make_export_record(0, ms_played=700, skipped=False),
        make_export_record(0, ms_played=5),
        make_export_record(0, skipped=True, reason_end="fwdbtn"),
        make_export_record(2, track_uri=None, episode_uri="music:episode:e"),
        make_export_record(3, ts="2025-02-30T00:00:00Z"),
    ]
    write_export_file(landing, 1, "Audio_9", later_records)
    write_export_file(landing, 1, "Audio_10", earlier_records)
    write_export_file(landing, 2, "Audio_1", "deliberately corrupted for the test")

    first_result = load_history(spark, landing, location)
    assert first_result == HistoryLoadResult(
        TableLoadResult(4, 2, 2), TableLoadResult(1, 1, 1), rejected=2
    )
    files_before_rerun = list_data_files(location, PLAYS)
    rerun_result = load_history(spark, landing, location)
    assert rerun_result == HistoryLoadResult(
        TableLoadResult(4, 2, 0), TableLoadResult(1, 1, 0), rejected=2
    )

    assert list_data_files(location, PLAYS) == files_before_rerun
    assert held(PLAYS, "ms_played", "duration_s") == [(None, 0.0), (700, 0.7)]
    assert held(PLAYS, "track_id", "ms_played") == [("short", None), ("t", 700)]
    assert held(PAST_SKIPS, "played_at", "reason_end") == [(timestamp_at(0), "fwdbtn")]
    rejected_records = held(REJECTED_RECORDS, "listener_id", "reason")
    assert rejected_records == [(1, "bad_time"), (2, "unreadable_file")]
    warehouse_df = spark.read.parquet(
        location, recursiveFileLookup=True, mergeSchema=True
    )
    assert IP_ADDRESS not in str(warehouse_df.collect())


def test_history_load_recovers_from_partial_write(
    spark, landing, location, held, stop_at_write
):
    write_export_file(
        landing,
        1,
        "Audio_1",
        [make_export_record(n, skipped=n == 2) for n in (-1, 1, 2)],
    )
    stop_at_write(PLAYS, lambda table, df, _: table.append(df.limit(1)))
    with pytest.raises(InterruptedError):
        load_history(spark, landing, location)
    assert load_history(spark, landing, location).plays.inserted == 1
    assert held(PLAYS, "played_at") == [timestamp_at(-1), timestamp_at(1)]
    assert held(PAST_SKIPS, "played_at") == [timestamp_at(2)]


def test_ingest_inserts_only_plays_after_listener_cursor(
    spark, landing, location, held, store
):
    store(PLAYS, make_play(10, "stored"))
    artist_body = {"genres": ["pop", None, "rock"]}
    append_jsonl_file(
        landing, ARTIST_LOOKUPS, make_response(1, artist_id="a", body=artist_body)
    )
    append_jsonl_file(
        landing,
        ARTIST_LOOKUPS,
        make_response(2, 429, artist_id="a"),
        make_response(3, artist_id="bare"),
    )
    append_jsonl_file(
        landing,
        RECENT_PAGES,
        poll(
            1,
            (11, track("after", "a")),
            (10, track("tie", "a")),
            (9, track("before", "a")),
        ),
        poll(2, (12, track(None)), (11, track("after", "other"))),
        poll(
            3, (1, track("first", "bare")), (2, track("second", "unknown")), listener=2
        ),
    )
    assert ingest_recent_plays(spark, landing, location) == RecentIngestResult(
        7, rejected=1, inserted=3
    )
    files_before_rerun = list_data_files(location, PLAYS)
    assert ingest_recent_plays(spark, landing, location).inserted == 0

    assert list_data_files(location, PLAYS) == files_before_rerun
    assert held(PLAYS, "track_id", "artist_genres") == [
        ("after", "pop,rock"),
        ("first", ""),
        ("second", None),
        ("stored", None),
    ]
    assert held(REJECTED_ITEMS, "response_id", "position", "reason") == [
        (2, 0, "no_track_id")
    ]


def test_ingest_processes_only_new_records(spark, landing, location, monkeypatch):
    append_jsonl_file(
        landing, RECENT_PAGES, poll(1, *((minute, track("t")) for minute in range(40)))
    )
    ingest_recent_plays(spark, landing, location)
    append_jsonl_file(
        landing,
        RECENT_PAGES,
        poll(2, (41, track("t")), (39, track("t")), (38, track("t"))),
    )
    materialized_counts = []
    monkeypatch.setattr(
        recent, "materialize", lambda df: materialized_counts.append(df.count()) or df
    )
    assert ingest_recent_plays(spark, landing, location) == RecentIngestResult(
        3, rejected=0, inserted=1
    )
    assert materialized_counts == [1]


def test_sync_does_not_rewrite_files_of_unchanged_playlists(
    spark, landing, location, held, store
):
    other_playlists = [
        {"listener_id": 2, "playlist_id": f"p{n}", "last_updated": timestamp_at(0)}
        for n in range(200)
    ]
    for table in (PLAYLIST_TRACKS, PLAYLIST_SNAPSHOTS):
        store(table, *other_playlists)
    existing_files = list_data_files(location, PLAYLIST_TRACKS) | list_data_files(
        location, PLAYLIST_SNAPSHOTS
    )
    assert len(existing_files) == 2 * PLAYLIST_TRACKS.layout.buckets
    for response_id, version in enumerate(["v1", "v2"]):
        append_jsonl_file(
            landing, PLAYLIST_LISTINGS, make_listing(response_id, mix=version)
        )
        append_jsonl_file(
            landing,
            PLAYLIST_PAGES,
            make_playlist_page(response_id, "mix", version, version),
        )
        sync_playlists(spark, landing, location)
    assert all(path.exists() for path in existing_files)
    assert held(PLAYLIST_TRACKS, "track_id") == [None] * 200 + ["v2"]
    assert held(PLAYLIST_SNAPSHOTS, "snapshot_id") == [None] * 200 + ["v2"]


def test_ingest_recovers_all_plays_after_partial_write_advances_cursor(
    spark, landing, location, held, stop_at_write
):
    append_jsonl_file(
        landing, RECENT_PAGES, poll(1, (1, track("late")), (-1, track("early")))
    )
    stop_at_write(PLAYS, make_partial_write("track_id = 'late'"))
    with pytest.raises(InterruptedError):
        ingest_recent_plays(spark, landing, location)
    ingest_recent_plays(spark, landing, location)
    assert held(PLAYS, "track_id") == ["early", "late"]


def test_sync_recovers_from_interruption_between_writes(
    spark, landing, location, held, stop_at_write
):
    append_jsonl_file(
        landing,
        PLAYLIST_LISTINGS,
        make_listing(1, edited="v1", emptied="v1", same="v1"),
    )
    names = ["edited", "emptied", "same"]
    append_jsonl_file(
        landing,
        PLAYLIST_PAGES,
        *[make_playlist_page(n, name, "v1", "old") for n, name in enumerate(names)],
    )
    sync_playlists(spark, landing, location, timestamp_at(100))

    append_jsonl_file(
        landing,
        PLAYLIST_LISTINGS,
        make_listing(2, edited="v2", emptied="v2", same="v1"),
    )
    append_jsonl_file(
        landing, PLAYLIST_PAGES, make_playlist_page(5, "edited", "v2", "x", "x", "")
    )
    append_jsonl_file(
        landing, PLAYLIST_PAGES, make_playlist_page(6, "emptied", "v2", None)
    )
    stop_at_write(PLAYLIST_SNAPSHOTS)
    with pytest.raises(InterruptedError):
        sync_playlists(spark, landing, location, timestamp_at(200))
    sync_playlists(spark, landing, location, timestamp_at(200))

    assert held(PLAYLIST_TRACKS, "playlist_name", "track_id", "added_at") == [
        ("edited v2", "x", None),
        ("edited v2", "x", None),
        ("emptied v1", "old", None),
        ("same v1", "old", None),
    ]
    assert held(PLAYLIST_SNAPSHOTS, "playlist_name", "snapshot_id", "last_updated") == [
        ("edited v1", "v2", timestamp_at(200)),
        ("emptied v1", "v1", timestamp_at(100)),
        ("same v1", "v1", timestamp_at(100)),
    ]


def test_sync_complete_only_skips_playlists_with_missing_pages(
    spark, landing, location
):
    append_jsonl_file(landing, PLAYLIST_LISTINGS, make_listing(1, cut="v1", whole="v1"))
    append_jsonl_file(
        landing,
        PLAYLIST_PAGES,
        make_playlist_page(1, "cut", "v1", "a", next_url="more"),
        make_playlist_page(2, "cut", "v1", "c", page_no=2),
        make_playlist_page(3, "whole", "v1", "a", "b"),
    )
    complete_only_df = sync_playlists(spark, landing, location, complete_only=True)
    assert values(complete_only_df, "playlist_id", "entries") == [("whole", 2)]
    partial_df = sync_playlists(spark, landing, location)
    assert values(partial_df, "playlist_id", "entries") == [("cut", 1)]


def test_artist_backfill_rewrites_only_changed_files(
    spark, landing, location, held, store
):
    store(PLAYS, make_play(-1, "unanswered"))
    february_files = list_data_files(location, PLAYS)
    store(
        PLAYS,
        make_play(0, "duet"),
        make_play(1, "duet", primary_artist_id="kept"),
        make_play(2, "withdrawn"),
    )
    append_jsonl_file(
        landing,
        TRACK_LOOKUPS,
        make_response(1, track_id="duet", body=track("duet", "a", "b")),
        make_response(2, track_id="withdrawn", body=track("withdrawn")),
        make_response(3, 500, track_id="unanswered"),
    )
    assert backfill_artists(spark, landing, location) == ArtistBackfillResult(
        3, enriched=2, skipped=1
    )
    files_before_rerun = list_data_files(location, PLAYS)
    assert backfill_artists(spark, landing, location) == ArtistBackfillResult(
        2, enriched=1, skipped=1
    )

    assert february_files < files_before_rerun == list_data_files(location, PLAYS)
    assert held(
        PLAYS, "played_at", "primary_artist_id", "artist_name", "artist_names"
    ) == [
        (timestamp_at(-1), None, "artist", None),
        (timestamp_at(0), "a", "A", "A,B"),
        (timestamp_at(1), "kept", "artist", None),
        (timestamp_at(2), None, None, ""),
    ]


def test_genre_backfill_preserves_other_columns(spark, landing, location, held, store):
    store(
        PLAYS,
        make_play(0, duration_s=1.5),
        make_play(1, artist_genres=""),
        make_play(2, "unanswered"),
    )
    other_columns = [name for name in PLAYS.schema.names if name != "artist_genres"]
    rows_before = held(PLAYS, *other_columns)
    append_jsonl_file(
        landing, TRACK_LOOKUPS, make_response(1, track_id="t", body=track("t", "a"))
    )
    append_jsonl_file(
        landing,
        ARTIST_LOOKUPS,
        make_response(1, artist_id="a", body={"genres": ["folk"]}),
    )
    assert backfill_genres(spark, landing, location) == 1
    assert backfill_genres(spark, landing, location) == 0
    genres = held(PLAYS, "played_at", "artist_genres")
    assert genres == [
        (timestamp_at(0), "folk"),
        (timestamp_at(1), ""),
        (timestamp_at(2), None),
    ]
    assert held(PLAYS, *other_columns) == rows_before


def test_enrichment_skips_enriched_tracks_and_retries_unresolved_tracks(
    spark, landing, location, held, store, stop_at_write
):
    store(
        PLAYS,
        make_play(0, "hit"),
        make_play(1, "hit", track_name=None),
        make_play(2, "blank"),
        make_play(3, "slow"),
    )
    append_jsonl_file(
        landing,
        POPULARITY_LOOKUPS,
        *make_popularity_responses(1, "hit", 7),
        *make_popularity_responses(2, "blank"),
    )
    stop_at_write(STREAM_COUNTS, make_partial_write("track_name IS NULL"))
    with pytest.raises(InterruptedError):
        enrich_stream_counts(spark, landing, location, timestamp_at(100))

    append_jsonl_file(
        landing,
        POPULARITY_LOOKUPS,
        *make_popularity_responses(3, "blank", 5),
        *make_popularity_responses(4, "slow", 0),
    )
    result = enrich_stream_counts(spark, landing, location, timestamp_at(200))
    assert result == PopularityEnrichmentResult(
        candidates=4, new_candidates=1, appended=1
    )
    assert held(
        STREAM_COUNTS, "track_id", "track_name", "stream_count", "fetched_at"
    ) == [
        ("blank", "blank", None, timestamp_at(100)),
        ("hit", None, 7, timestamp_at(100)),
        ("hit", "hit", 7, timestamp_at(100)),
        ("slow", "slow", 0, timestamp_at(200)),
    ]


def test_refresh_recovers_from_interruption_and_is_idempotent(
    spark, landing, location, held, stop_at_write
):
    export_dir = f"{landing}/exports"
    write_export_file(
        export_dir,
        1,
        "Audio_1",
        [make_export_record(9, "exported"), make_export_record(8, skipped=True)],
    )
    append_jsonl_file(landing, RECENT_PAGES, poll(1, (5, track("polled", "a"))))
    append_jsonl_file(
        landing,
        TRACK_LOOKUPS,
        make_response(1, track_id="exported", body=track("exported", "b")),
    )
    append_jsonl_file(landing, PLAYLIST_LISTINGS, make_listing(1, mix="v1"))
    append_jsonl_file(
        landing, PLAYLIST_PAGES, make_playlist_page(1, "mix", "v1", "listed")
    )
    append_jsonl_file(
        landing,
        POPULARITY_LOOKUPS,
        *make_popularity_responses(1, "exported", 1),
        *make_popularity_responses(2, "listed", 2),
    )

    def refresh_and_list_files() -> list:
        refresh_warehouse(
            spark, landing, location, timestamp_at(100), export_folder=export_dir
        )
        return [list_data_files(location, table) for table in STORED_TABLES]

    stop_at_write(PLAYLIST_TRACKS)
    with pytest.raises(InterruptedError):
        refresh_and_list_files()
    assert refresh_and_list_files() == refresh_and_list_files()
    assert held(PLAYS, "track_id", "primary_artist_id") == [
        ("exported", "b"),
        ("polled", "a"),
    ]
    assert held(PAST_SKIPS, "track_id") == ["t"]
    assert held(PLAYLIST_SNAPSHOTS, "playlist_id", "last_updated") == [
        ("mix", timestamp_at(100))
    ]
    assert held(STREAM_COUNTS, "track_id", "artist_names") == [
        ("exported", "B"),
        ("listed", "A"),
    ]


def test_raw_json_input_matches_parquet_input(spark, data_dir, landing, location):
    source_dir = str(data_dir / "sf0.001")
    export_dir = Path(landing, "exports")
    records_by_path = defaultdict(dict)
    for record in pq.read_table(f"{source_dir}/history_export.parquet").to_pylist():
        path = (
            export_dir
            / f"listener_id={record.pop('listener_id')}"
            / record.pop("file_name")
        )
        records_by_path[path][record.pop("record_no")] = record
    for path, records in records_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            json.dumps([records[record_no] for record_no in sorted(records)])
        )
    for feed in set(FEEDS) - {HISTORY_EXPORT}:
        append_jsonl_file(
            landing,
            feed,
            *pq.read_table(f"{source_dir}/{feed.name}.parquet").to_pylist(),
        )

    copy_tables(spark, source_dir, location)
    refresh_warehouse(
        spark, landing, location, SANDBOX_RUN_TIME, export_folder=str(export_dir)
    )
    tables_before = read_tables(spark, source_dir)
    tables_after = read_tables(spark, location)
    summary_df = refresh_summary(
        tables_before, tables_after, load_timestamp(SANDBOX_RUN_TIME)
    )
    assert_same_result(summary_df, run_sql(source_dir, load_sql("refresh_warehouse")))
    assert_same_result(
        tables_after["playlist_tracks"], run_sql(source_dir, load_sql("sync_playlists"))
    )
