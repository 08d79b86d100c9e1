"""Tests for streams that detect missing data, covering late-arriving input and restarts."""

from datetime import timedelta
from functools import partial

import pytest

from listenlake.functions.times import add_duration
from listenlake.sources.landing import (
    PLAYLIST_LISTINGS,
    PLAYLIST_PAGES,
    RECENT_PAGES,
    read_feed_stream,
)
from listenlake.sources.warehouse import open_table, read_table
from listenlake.streaming import timers
from listenlake.streaming.deliveries import DELIVERIES, stream_overdue_playlists
from listenlake.streaming.outages import POLL_OUTAGES, stream_poll_outages
from listenlake.streaming.running import AVAILABLE_NOW, start
from listenlake.tables import PLAYLIST_SNAPSHOTS
from tests.building import (
    timestamp_at,
    make_df,
    append_jsonl_file,
    make_listing,
    make_playlist_page,
    poll,
    values,
)


@pytest.fixture
def restart(spark, landing, location, checkpoint):
    """Run a stream from its checkpoint with a one-hour arrival deadline until it catches up."""

    def run(start_stream):
        query = start_stream(spark, landing, location, checkpoint, allowed_hours=1)
        query.awaitTermination()
        return query

    return run


def test_outage_alert_is_raised_resolved_and_retracted(
    spark, landing, location, restart
):
    def get_alerts_after(*polls: dict) -> list[tuple]:
        append_jsonl_file(landing, RECENT_PAGES, *polls)
        restart(stream_poll_outages)
        alerts_df = read_table(spark, location, POLL_OUTAGES)
        return values(
            alerts_df, "silent_since", "alert_at", "resumed_at", "failed_polls"
        )

    failed_poll = partial(poll, status=500)
    other_listener_poll = partial(poll, listener=2, status=429)
    assert (
        get_alerts_after(
            poll(0),
            failed_poll(1, fetched_at=timestamp_at(0)),
            failed_poll(5),
            other_listener_poll(60),
        )
        == []
    )
    poll_past_deadline = other_listener_poll(
        61, fetched_at=timestamp_at(60) + timedelta(microseconds=1)
    )
    assert get_alerts_after(poll_past_deadline) == [
        (timestamp_at(0), timestamp_at(60), None, 1)
    ]
    assert get_alerts_after(poll(100), failed_poll(5), failed_poll(7)) == [
        (timestamp_at(0), timestamp_at(60), timestamp_at(100), 2)
    ]
    assert get_alerts_after(poll(40)) == []


def test_late_success_sets_timer_and_high_volume_listener_uses_one_state_row(
    spark, landing, location, restart
):
    append_jsonl_file(
        landing,
        RECENT_PAGES,
        *(poll(n, listener=2, fetched_at=timestamp_at(50)) for n in range(100, 2100))
    )
    (state_operator,) = restart(stream_poll_outages).lastProgress.stateOperators
    assert state_operator.numRowsTotal == 1
    for late_poll in (poll(10), poll(71, listener=2)):
        append_jsonl_file(landing, RECENT_PAGES, late_poll)
        restart(stream_poll_outages)
    alerts_df = read_table(spark, location, POLL_OUTAGES)
    assert values(alerts_df, "listener_id", "alert_at") == [(1, timestamp_at(70))]


def test_timers_in_same_group_expire_independently(
    spark, landing, checkpoint, monkeypatch
):
    def get_expired_ids_after(*polls: dict) -> list[int]:
        def collect_expired_ids(batch_df, batch_id: int) -> None:
            expired_ids.extend(values(batch_df.filter("status IS NULL"), "listener_id"))

        append_jsonl_file(landing, RECENT_PAGES, *polls)
        pages_df = read_feed_stream(spark, landing, RECENT_PAGES)
        expired_ids = []
        deadline = add_duration("fetched_at", timedelta(minutes=10))
        events_df = timers.with_timeout_events(
            pages_df, "listener_id", pages_df.fetched_at, deadline
        )
        start(
            events_df, collect_expired_ids, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        return expired_ids

    monkeypatch.setattr(timers, "GROUPS", 1)
    assert get_expired_ids_after(
        *(poll(minute, listener=minute) for minute in (1, 2, 3, 4, 12))
    ) == [1]
    assert get_expired_ids_after(poll(20, listener=3), poll(0, listener=12)) == [2, 4]


def test_playlist_version_is_marked_missing_on_timeout_and_corrected_by_late_data(
    spark, landing, location, restart
):
    def run_and_get_states() -> dict[str, str]:
        restart(stream_overdue_playlists)
        return dict(
            values(read_table(spark, location, DELIVERIES), "playlist_id", "state")
        )

    synced_snapshot = {
        "listener_id": 1,
        "playlist_id": "same",
        "snapshot_id": "v1",
        "last_updated": timestamp_at(0),
    }
    snapshots = open_table(spark, location, PLAYLIST_SNAPSHOTS)
    snapshots.append(make_df(spark, PLAYLIST_SNAPSHOTS, [synced_snapshot]))
    append_jsonl_file(
        landing, PLAYLIST_LISTINGS, make_listing(100, same="v1", gap="v1", quick="v1")
    )
    pages = (
        make_playlist_page(110, "gap", "v1", page_no=1),
        make_playlist_page(160, "quick", "v1"),
        make_playlist_page(1, "early", "v1"),
    )
    append_jsonl_file(
        landing,
        PLAYLIST_PAGES,
        *pages,
        make_playlist_page(999, "gap", "v1", status=500)
    )
    assert run_and_get_states() == {"gap": "waiting", "quick": "on_time"}

    append_jsonl_file(landing, PLAYLIST_LISTINGS, make_listing(161, early="v1"))
    assert run_and_get_states() == {
        "gap": "missing",
        "quick": "on_time",
        "early": "on_time",
    }

    append_jsonl_file(
        landing, PLAYLIST_LISTINGS, make_listing(99, quick="v1", lost="v1")
    )
    append_jsonl_file(
        landing, PLAYLIST_PAGES, make_playlist_page(105, "gap", "v1", next_url="more")
    )
    assert run_and_get_states() == {
        "gap": "on_time",
        "quick": "late",
        "early": "on_time",
        "lost": "missing",
    }
