"""Tests for concurrent jobs on one table, with forced interleavings to expose race conditions."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pytest

from listenlake.jobs.backfill import backfill_artists
from listenlake.jobs.recent import ingest_recent_plays
from listenlake.jobs.refresh import ingest_during_backfill
from listenlake.sources import turns
from listenlake.sources.landing import RECENT_PAGES, TRACK_LOOKUPS
from listenlake.sources.warehouse import StoredTable, open_table, read_table
from listenlake.streaming.loads import stream_recent_plays
from listenlake.tables import PLAYS
from tests.building import (
    list_data_files,
    make_df,
    append_jsonl_file,
    make_play,
    poll,
    make_response,
    track,
    values,
)

EXPECTED_CREDITS = [("polled", "b"), ("stored", "a")]


@pytest.fixture
def plays(spark, landing, location):
    """Set up one stored and one polled play in the same month, both without artist credits."""
    table = open_table(spark, location, PLAYS)
    table.append(make_df(spark, PLAYS, [make_play(0, "stored")]))
    append_jsonl_file(landing, RECENT_PAGES, poll(1, (5, track("polled"))))
    for response_id, (track_id, artist_id) in enumerate(EXPECTED_CREDITS):
        append_jsonl_file(
            landing,
            TRACK_LOOKUPS,
            make_response(response_id, track_id=track_id, body=track("", artist_id)),
        )
    return table


@pytest.fixture
def interleave(monkeypatch):
    """Run `job`, starting `concurrent_job` in another thread just before the first `step` call.

    The first job resumes once the concurrent job finishes or has to wait for the table lock.
    """

    def run(job, step: str, concurrent_job) -> None:
        original_step = getattr(StoredTable, step)
        try_acquire = turns._claim_alone
        blocked_or_done = Event()
        monkeypatch.setattr(
            turns,
            "_claim_alone",
            lambda *args: try_acquire(*args) or blocked_or_done.set(),
        )

        def pause_before_step(*args):
            monkeypatch.setattr(StoredTable, step, original_step)
            futures.append(pool.submit(concurrent_job))
            futures[0].add_done_callback(lambda _: blocked_or_done.set())
            assert blocked_or_done.wait(120)
            return original_step(*args)

        futures = []
        monkeypatch.setattr(StoredTable, step, pause_before_step)
        with ThreadPoolExecutor() as pool:
            job()
            futures[0].result(120)

    return run


@pytest.mark.parametrize("rival", ["backfill", "ingest", "stream"])
def test_concurrent_job_during_ingest_does_not_duplicate_plays(
    spark, landing, location, checkpoint, plays, interleave, rival
):
    def run_stream() -> None:
        stream_recent_plays(spark, landing, location, checkpoint).awaitTermination()

    jobs = {
        "backfill": lambda: backfill_artists(spark, landing, location),
        "ingest": lambda: ingest_recent_plays(spark, landing, location),
        "stream": run_stream,
    }
    interleave(jobs["ingest"], "_write", jobs[rival])
    jobs["backfill"]()
    assert values(plays.read(), "track_id", "primary_artist_id") == EXPECTED_CREDITS


def test_backfill_nested_in_ingest_does_not_replay_pending_write(
    spark, landing, location, plays, monkeypatch
):
    def backfill_then_write(*args):
        monkeypatch.undo()
        backfill_artists(spark, landing, location)
        return StoredTable._write(*args)

    monkeypatch.setattr(StoredTable, "_write", backfill_then_write)
    assert ingest_recent_plays(spark, landing, location).inserted == 1
    credits = values(plays.read(), "track_id", "primary_artist_id")
    assert credits == [("polled", None), ("stored", "a")]


@pytest.mark.parametrize("step", ["_write_staged", "_write"])
def test_backfill_preserves_plays_ingested_between_read_and_write(
    spark, landing, location, plays, interleave, step
):
    interleave(
        lambda: backfill_artists(spark, landing, location),
        step,
        lambda: ingest_recent_plays(spark, landing, location),
    )
    credits = values(plays.read(), "track_id", "primary_artist_id")
    assert credits == [("polled", None), ("stored", "a")]


def test_concurrent_updates_to_same_file_both_apply(spark, plays, interleave):
    def make_update_job(column: str):
        return lambda: plays.update(
            lambda df: df, lambda existing_df: existing_df.fillna({column: "new"})
        )

    interleave(
        make_update_job("album_name"), "_write_staged", make_update_job("platform")
    )
    assert values(plays.read(), "album_name", "platform") == [("new", "new")]


def test_concurrent_loads_recover_from_interruption_and_are_idempotent(
    spark, landing, location, plays, stop_at_write
):
    stop_at_write(PLAYS)
    with pytest.raises(InterruptedError):
        ingest_during_backfill(spark, landing, location)
    assert "stored" in values(read_table(spark, location, PLAYS), "track_id")
    ingest_during_backfill(spark, landing, location)
    files_before_rerun = list_data_files(location, PLAYS)
    assert ingest_during_backfill(spark, landing, location).recent.inserted == 0
    assert list_data_files(location, PLAYS) == files_before_rerun
    assert values(plays.read(), "track_id", "primary_artist_id") == EXPECTED_CREDITS


def test_active_lock_is_renewed_and_stale_lock_expires(spark, location):
    session, lock_events = spark.newSession(), []
    session.conf.set(turns.LEASE_SETTING, "2")
    Path(location).mkdir()
    Path(location, "killed").touch()
    os.utime(Path(location, "killed"), (time.time() - 1,) * 2)

    def hold_lock(seconds: float) -> None:
        with turns.turn(session, location):
            lock_events.append(seconds)
            time.sleep(seconds)
            lock_events.append(seconds)

    with ThreadPoolExecutor() as pool:
        slow_future = pool.submit(hold_lock, 3)
        while not lock_events and not slow_future.done():
            time.sleep(0.05)
        hold_lock(0)
    assert lock_events == [3, 3, 0, 0] and os.listdir(location) == ["killed"]
