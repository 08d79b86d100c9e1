"""Test streaming jobs across micro-batches, including late data, restarts and batch replays."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from listenlake.analytics.streaks import play_runs
from listenlake.jobs.backfill import backfill_artists
from listenlake.jobs.history import load_export_records
from listenlake.jobs.maintenance import copy_tables
from listenlake.plans import load_sql
from listenlake.sources.landing import (
    ARTIST_LOOKUPS,
    HISTORY_EXPORT,
    PLAYLIST_LISTINGS,
    PLAYLIST_PAGES,
    RECENT_PAGES,
    TRACK_LOOKUPS,
    read_feed,
)
from listenlake.sources.warehouse import open_table, read_table
from listenlake.streaming import (
    activity,
    deliveries,
    loads,
    outages,
    playlists,
    report,
    streaks,
)
from listenlake.streaming.running import Pace
from listenlake.tables import PAST_SKIPS, PLAYLIST_SNAPSHOTS, PLAYS, REJECTED_RECORDS
from tests.building import (
    append_parquet_file,
    timestamp_at,
    list_data_files,
    make_export_record,
    make_df,
    append_jsonl_file,
    make_listing,
    make_play,
    poll,
    make_response,
    track,
    write_export_file,
    values,
)
from tests.comparing import assert_same_result, run_sql


@pytest.fixture
def catch_up(spark, landing, location, checkpoint):
    """Run a stream from its checkpoint over all available input, one file per micro-batch."""
    return lambda stream: stream(
        spark, landing, location, checkpoint, Pace(1)
    ).awaitTermination()


@pytest.fixture
def awkward_rows(awkward_folder):
    return lambda dataset: pq.read_table(
        f"{awkward_folder}/{dataset.name}.parquet"
    ).to_pylist()


@pytest.fixture
def in_three_batches(landing, catch_up, stop_at_write):
    """Stream `rows` in three micro-batches. The second fails during a write and is replayed."""

    def run_batches(stream, dataset, rows, *failure_args):
        batch_size = len(rows) // 3 + 1
        for start in range(0, len(rows), batch_size):
            append_parquet_file(landing, dataset, *rows[start : start + batch_size])
            if start == 0:
                catch_up(stream)
        stop_at_write(*failure_args)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            catch_up(stream)
        catch_up(stream)

    return run_batches


@pytest.fixture
def assert_kept_as_stated(spark, location, awkward_folder):
    def assert_matches_sql(table, sql_name):
        expected = run_sql(awkward_folder, load_sql(sql_name))
        actual_df = read_table(spark, location, table).select(*expected.column_names)
        assert_same_result(actual_df, expected)

    return assert_matches_sql


def write_everything(table, rows, mode):
    table._write(rows, mode)


def write_half(table, rows, mode):
    table._write(rows.filter("listener_id % 2 = 1"), mode)


def test_recent_plays_are_stored_exactly_once_across_batches(
    spark,
    landing,
    location,
    awkward_folder,
    awkward_rows,
    in_three_batches,
    assert_kept_as_stated,
):
    copy_tables(spark, awkward_folder, location, [PLAYS])
    append_parquet_file(landing, ARTIST_LOOKUPS, *awkward_rows(ARTIST_LOOKUPS))
    pages = sorted(awkward_rows(RECENT_PAGES), key=lambda page: page["response_id"])
    in_three_batches(loads.stream_recent_plays, RECENT_PAGES, pages, PLAYS, write_half)
    assert_kept_as_stated(PLAYS, "stream_recent_plays")


def test_late_pages_update_hourly_counts(
    awkward_rows, in_three_batches, assert_kept_as_stated
):
    failure_args = activity.HOURLY_PLAYS_SEEN, write_everything
    in_three_batches(
        activity.stream_hourly_plays,
        RECENT_PAGES,
        awkward_rows(RECENT_PAGES),
        *failure_args,
    )
    assert_kept_as_stated(activity.HOURLY_PLAYS, "stream_hourly_plays")


def test_sessions_do_not_double_count_plays(
    awkward_rows, in_three_batches, assert_kept_as_stated
):
    failure_args = activity.SESSIONS_SEEN, write_half
    in_three_batches(
        activity.stream_sessions,
        RECENT_PAGES,
        awkward_rows(RECENT_PAGES),
        *failure_args,
    )
    assert_kept_as_stated(activity.SESSIONS, "stream_sessions")


def test_late_play_merges_sessions_across_month_boundary(
    spark, landing, location, catch_up
):
    append_jsonl_file(
        landing, RECENT_PAGES, poll(1, (-30, track("t")), (30, track("t")))
    )
    append_jsonl_file(landing, RECENT_PAGES, poll(2, (0, track("t")), (30, track("t"))))
    catch_up(activity.stream_sessions)
    sessions_df = read_table(spark, location, activity.SESSIONS)
    assert values(sessions_df, "first_at", "last_at", "plays") == [
        (timestamp_at(-30), timestamp_at(30), 3)
    ]
    assert not sessions_df.first()["changed_by"].startswith("None")


def test_playlist_versions_are_independent_of_arrival_order(
    awkward_rows, in_three_batches, assert_kept_as_stated
):
    listings = awkward_rows(PLAYLIST_LISTINGS)
    failure_args = (playlists.SEEN_VERSIONS, write_everything)
    in_three_batches(
        playlists.stream_playlist_versions, PLAYLIST_LISTINGS, listings, *failure_args
    )
    assert_kept_as_stated(playlists.CURRENT_VERSIONS, "stream_playlist_versions")


def test_outages_are_independent_of_arrival_order(
    awkward_rows, in_three_batches, assert_kept_as_stated
):
    failure_args = outages.SEEN_POLLS, write_half
    in_three_batches(
        outages.stream_poll_outages,
        RECENT_PAGES,
        awkward_rows(RECENT_PAGES),
        *failure_args,
    )
    assert_kept_as_stated(outages.POLL_OUTAGES, "stream_poll_outages")


def test_deliveries_are_independent_of_arrival_order(
    spark,
    landing,
    location,
    awkward_folder,
    awkward_rows,
    in_three_batches,
    assert_kept_as_stated,
):
    copy_tables(spark, awkward_folder, location, [PLAYLIST_SNAPSHOTS])
    for offset in (0, 1):
        append_parquet_file(
            landing, PLAYLIST_LISTINGS, *awkward_rows(PLAYLIST_LISTINGS)[offset::2]
        )
    pages = awkward_rows(PLAYLIST_PAGES)
    failure_args = (deliveries.DELIVERY_EVENTS, write_half)
    in_three_batches(
        deliveries.stream_overdue_playlists, PLAYLIST_PAGES, pages, *failure_args
    )
    assert_kept_as_stated(deliveries.DELIVERIES, "stream_overdue_playlists")


def test_report_totals_are_correct_after_restart(
    awkward_rows, in_three_batches, assert_kept_as_stated
):
    failure_args = report.LISTENER_REPORTS, write_everything
    in_three_batches(
        report.stream_listening_report, PLAYS, awkward_rows(PLAYS), *failure_args
    )
    assert_kept_as_stated(report.LISTENER_REPORTS, "stream_listening_report")


def test_report_reflects_backfills_before_and_after_first_run(
    spark, landing, location, catch_up
):
    def backfill_track_artist(response_id: int, track_id: str, artist: str) -> None:
        lookup = make_response(
            response_id, track_id=track_id, body=track(track_id, artist)
        )
        append_jsonl_file(landing, TRACK_LOOKUPS, lookup)
        backfill_artists(spark, landing, landing)

    def run_and_collect_reports() -> list:
        catch_up(report.stream_listening_report)
        reports_df = read_table(spark, location, report.LISTENER_REPORTS)
        return values(
            reports_df, "plays", "peak_hour", "top_artist", "top_artist_plays"
        )

    source_table = open_table(spark, landing, PLAYS)
    source_table.append(
        make_df(
            spark,
            PLAYS,
            [
                make_play(0, "x"),
                make_play(1, "x"),
                make_play(2, "y"),
                make_play(-1, "y"),
            ],
        )
    )
    backfill_track_artist(1, "x", "b")
    assert run_and_collect_reports() == [(4, 0, "B", 2)]
    backfill_track_artist(2, "y", "c")
    source_table.append(make_df(spark, PLAYS, [make_play(-2, "z", artist_name="C")]))
    assert run_and_collect_reports() == [(5, 0, "C", 3)]


def test_streaks_are_independent_of_arrival_order(
    awkward_rows, in_three_batches, assert_kept_as_stated
):
    plays = awkward_rows(PLAYS)
    random.Random(0).shuffle(plays)
    in_three_batches(
        streaks.stream_repeat_streaks, PLAYS, plays, streaks.MONTHLY_RUNS, write_half
    )
    assert_kept_as_stated(streaks.REPEAT_STREAKS, "stream_repeat_streaks")


def test_streaks_match_batch_result_before_and_after_history_load(
    spark, data_dir, landing, location, checkpoint
):
    def assert_stream_matches_batch() -> None:
        query = streaks.stream_repeat_streaks(
            spark, landing, location, checkpoint, Pace(16)
        )
        query.awaitTermination()
        expected_df = play_runs(read_table(spark, landing, PLAYS)).filter("plays >= 3")
        assert_same_result(
            read_table(spark, location, streaks.REPEAT_STREAKS), expected_df
        )

    folder = str(data_dir / "sf0.001")
    copy_tables(spark, folder, landing, [PLAYS])
    assert_stream_matches_batch()
    assert load_export_records(
        read_feed(spark, folder, HISTORY_EXPORT), landing
    ).plays.inserted
    assert_stream_matches_batch()


def repeats(listener: int, batch: int) -> list[dict]:
    return [make_play(10 * batch + minute, listener=listener) for minute in range(3)]


def relist(listener: int, batch: int) -> list[dict]:
    return [make_listing(batch, mix=f"v{batch}") | {"listener_id": listener}]


@pytest.mark.parametrize(
    ("stream", "declared", "rows", "kept"),
    [
        (report.stream_listening_report, PLAYS, repeats, report.LISTENER_REPORTS),
        (streaks.stream_repeat_streaks, PLAYS, repeats, streaks.REPEAT_STREAKS),
        (
            playlists.stream_playlist_versions,
            PLAYLIST_LISTINGS,
            relist,
            playlists.SEEN_VERSIONS,
        ),
    ],
)
def test_batch_does_not_rewrite_files_of_other_listeners(
    landing, location, catch_up, stream, declared, rows, kept
):
    append_parquet_file(
        landing,
        declared,
        *(row for listener in range(100, 200) for row in rows(listener, 0)),
    )
    catch_up(stream)
    original_files = set(Path(location).rglob("part-*.parquet"))
    assert len(list_data_files(location, kept)) == kept.layout.buckets
    for batch in (1, 2):
        append_parquet_file(landing, declared, *rows(1, batch))
    catch_up(stream)
    assert original_files < set(Path(location).rglob("part-*.parquet"))
    assert len(list_data_files(location, kept)) == kept.layout.buckets + 1


@pytest.mark.parametrize(
    "stopped_after", [streaks.REPEAT_STREAKS, streaks.MONTHLY_RUNS]
)
def test_streaks_handle_equal_timestamps_split_across_batches(
    awkward_rows, in_three_batches, assert_kept_as_stated, stopped_after
):
    plays = awkward_rows(PLAYS)
    random.Random(stopped_after.name).shuffle(plays)
    plays.sort(key=lambda row: row["played_at"])
    in_three_batches(
        streaks.stream_repeat_streaks, PLAYS, plays, stopped_after, write_everything
    )
    assert_kept_as_stated(streaks.REPEAT_STREAKS, "stream_repeat_streaks")


def test_late_play_at_latest_timestamp_can_break_streak(
    spark, landing, location, catch_up
):
    def run_and_collect_streaks() -> list:
        catch_up(streaks.stream_repeat_streaks)
        return values(
            read_table(spark, location, streaks.REPEAT_STREAKS), "run_id", "plays"
        )

    append_parquet_file(
        landing, PLAYS, make_play(-3, "z"), make_play(-2, "z"), make_play(-1, "z")
    )
    assert run_and_collect_streaks() == [(1, 3)]
    append_parquet_file(landing, PLAYS, make_play(-1, "a"))
    assert run_and_collect_streaks() == []
    append_parquet_file(landing, PLAYS, make_play(1, "z"), make_play(2, "z"))
    assert run_and_collect_streaks() == [(3, 3)]


def test_export_files_are_loaded_incrementally(
    spark, landing, location, catch_up, stop_at_write
):
    write_export_file(
        landing, 1, "Audio_1", [make_export_record(0), make_export_record(1, ts="")]
    )
    write_export_file(landing, 1, "Video_1", [make_export_record(2)])
    catch_up(loads.stream_history_load)
    late_records = [
        make_export_record(0),
        make_export_record(-99_999),
        make_export_record(3, skipped=True),
    ]
    write_export_file(landing, 1, "Audio_0", late_records)
    stop_at_write(PAST_SKIPS)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        catch_up(loads.stream_history_load)
    catch_up(loads.stream_history_load)
    assert values(read_table(spark, location, PLAYS), "played_at") == [
        timestamp_at(-99_999),
        timestamp_at(0),
    ]
    assert values(read_table(spark, location, PAST_SKIPS), "played_at") == [
        timestamp_at(3)
    ]
    assert values(read_table(spark, location, REJECTED_RECORDS), "record_no") == [1]


def test_backfill_uses_first_lookup_with_an_artist(spark, landing, location, catch_up):
    def make_lookup(response_id: int, track_id: str, *artists: str) -> dict:
        return make_response(
            response_id, track_id=track_id, body=track(track_id, *artists)
        )

    plays_table = open_table(spark, location, PLAYS)
    plays_table.append(make_df(spark, PLAYS, [make_play(2, "unanswered")]))
    original_files = list_data_files(location, PLAYS)
    plays_table.append(
        make_df(spark, PLAYS, [make_play(0, "quick"), make_play(1, "slow")])
    )
    append_jsonl_file(
        landing, TRACK_LOOKUPS, make_lookup(1, "quick", "a"), make_lookup(2, "slow")
    )
    later_lookups = (
        make_lookup(3, "quick", "b"),
        make_lookup(4, "slow", "c"),
        make_lookup(5, "slow", "d"),
    )
    append_jsonl_file(landing, TRACK_LOOKUPS, *later_lookups)
    catch_up(loads.stream_artist_backfill)
    track_artists = values(plays_table.read(), "track_id", "artist_name")
    assert track_artists == [("quick", "A"), ("slow", "C"), ("unanswered", "artist")]
    assert original_files < list_data_files(location, PLAYS)


def test_backfill_batch_reads_only_affected_month_partitions(
    spark, landing, location, catch_up
):
    plays_table = open_table(spark, location, PLAYS)
    plays_table.append(make_df(spark, PLAYS, [make_play(-1, "unanswered")]))
    (february_file,) = list_data_files(location, PLAYS)
    append_jsonl_file(
        landing, TRACK_LOOKUPS, make_response(1, 500, track_id="unanswered")
    )
    catch_up(loads.stream_artist_backfill)
    original_stat = february_file.stat()
    # Deliberately corrupt the file so that any attempt to read it fails.
    february_file.write_bytes(bytes(original_stat.st_size))
    os.utime(february_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    plays_table.append(make_df(spark, PLAYS, [make_play(0, "new")]))
    append_jsonl_file(
        landing, TRACK_LOOKUPS, make_response(2, track_id="new", body=track("new", "a"))
    )
    catch_up(loads.stream_artist_backfill)
    assert values(plays_table.read([timestamp_at(0).date()]), "artist_name") == ["A"]


def test_stream_with_interval_trigger_waits_for_source_table(
    spark, landing, location, checkpoint
):
    trigger = Pace(interval="1 second")
    query = report.stream_listening_report(
        spark, landing, location, checkpoint, trigger
    )
    try:
        query.processAllAvailable()
        open_table(spark, landing, PLAYS).append(make_df(spark, PLAYS, [make_play(0)]))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(read_table(spark, location, report.LISTENER_REPORTS), "plays") == [1]
