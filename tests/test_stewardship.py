"""Test the track catalog, stream count history, export and erasure jobs across multiple runs."""

import gzip
import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from listenlake.jobs import erasure
from listenlake.jobs.catalog import build_track_catalog
from listenlake.jobs.count_history import (
    STREAM_COUNT_HISTORY,
    load_stream_count_history,
)
from listenlake.jobs.handover import export_listening_history
from listenlake.jobs.history import load_history
from listenlake.jobs.recent import ingest_recent_plays
from listenlake.schemas import EXPORT_RECORD
from listenlake.sources import scrubbing
from listenlake.sources.exports import read_exports
from listenlake.sources.landing import (
    POPULARITY_LOOKUPS,
    RECENT_PAGES,
    TRACK_LOOKUPS,
    read_feed,
)
from listenlake.sources.warehouse import open_table, read_listens, read_table
from listenlake.tables import PAST_SKIPS, PLAYS
from tests.building import (
    timestamp_at,
    list_data_files,
    make_df,
    append_jsonl_file,
    make_play,
    poll,
    make_response,
    track,
    values,
)


def make_audience_response(response_id: int, *items: object) -> dict:
    return make_response(
        response_id,
        feed="audience",
        request_key="song",
        body=json.dumps({"items": items}),
    )


def make_daily_counts(day: int, *counts: object) -> dict:
    return {
        "date": f"2025-02-{day:02}",
        "plots": [{"value": count} for count in counts],
    }


def test_catalog_rebuild_overwrites_only_the_catalog(spark, landing, location):
    plays_table = open_table(spark, location, PLAYS)
    titles = ["b", "b", "a", "a", "c", "", "", ""]
    rows = [make_play(n, "hit", track_name=title) for n, title in enumerate(titles)]
    plays_table.append(
        make_df(spark, PLAYS, [*rows, make_play(-1, "gone"), make_play(9, "")])
    )
    columns = "track_id", "source", "track_name", "spellings"
    initial_catalog = values(build_track_catalog(spark, landing, location), *columns)
    assert initial_catalog == [("gone", "stored", "gone", 1), ("hit", "stored", "a", 4)]

    plays_table.overwrite(make_df(spark, PLAYS, rows))
    original_files = list_data_files(location, PLAYS)
    append_jsonl_file(
        landing,
        TRACK_LOOKUPS,
        make_response(1, track_id="hit", body=track("hit", name=None)),
    )
    rebuilt_catalog = values(build_track_catalog(spark, landing, location), *columns)
    assert rebuilt_catalog == [("hit", "lookup", None, 4)]
    assert list_data_files(location, PLAYS) == original_files


def test_stream_count_history_upserts_latest_response_per_day(spark, landing, location):
    invalid_items = [
        "text",
        make_daily_counts(3, 1.0, 8),
        make_daily_counts(4, 2**63),
        make_daily_counts(30, 1),
    ]
    append_jsonl_file(
        landing,
        POPULARITY_LOOKUPS,
        make_audience_response(
            5, *invalid_items, make_daily_counts(1, 10), make_daily_counts(2, 20, 99)
        ),
    )
    assert load_stream_count_history(spark, landing, location) == 2
    newer_response = make_audience_response(
        6, make_daily_counts(2, -1), make_daily_counts(2, 7)
    )
    append_jsonl_file(
        landing,
        POPULARITY_LOOKUPS,
        newer_response,
        make_audience_response(4, make_daily_counts(1, 9), make_daily_counts(5, 0)),
    )
    assert load_stream_count_history(spark, landing, location) == 2
    assert load_stream_count_history(spark, landing, location) == 0
    history_df = read_table(spark, location, STREAM_COUNT_HISTORY)
    assert values(history_df, "day", "stream_count", "fetched_at") == [
        (date(2025, 2, 1), 10, timestamp_at(5)),
        (date(2025, 2, 2), -1, timestamp_at(6)),
        (date(2025, 2, 5), 0, timestamp_at(4)),
    ]


def test_export_is_rerunnable_and_round_trips_to_another_warehouse(
    spark, location, tmp_path
):
    export_dir = str(tmp_path / "hand over 100%")
    target_location = str(tmp_path / "other")
    rows = [
        make_play(n / 8, listener=1 + n // 30, track_name='"Café" \n😀 ')
        for n in range(31)
    ]
    for table, listens in ((PLAYS, rows), (PAST_SKIPS, [make_play(0, shuffle=True)])):
        open_table(spark, location, table).append(make_df(spark, table, listens))
    assert (
        export_listening_history(spark, location, export_dir, records_per_file=10) == 5
    )
    assert export_listening_history(spark, location, export_dir) == 2
    assert read_exports(spark, export_dir).count() == 32
    (export_file,) = Path(export_dir, "listener_id=2").iterdir()
    assert [list(record) for record in json.loads(export_file.read_bytes())] == [
        EXPORT_RECORD.names
    ]

    load_history(spark, export_dir, target_location)
    columns = (
        "target",
        "listener_id",
        "played_at",
        "track_name",
        "artist_name",
        "shuffle",
    )
    imported_rows, source_rows = (
        values(read_listens(spark, root), *columns)
        for root in (target_location, location)
    )
    assert imported_rows == source_rows


def test_erasure_interrupted_mid_file_completes_on_retry(
    spark, landing, location, monkeypatch
):
    pages = [poll(n, (n, track("t")), (n, track(None)), listener=n) for n in (1, 2, 3)]
    append_jsonl_file(landing, RECENT_PAGES, pages[0])
    gzip_path = Path(landing, "recent_pages.jsonl", "old pages.json.gz")
    gzip_path.write_bytes(
        gzip.compress("\n".join(json.dumps(p, default=str) for p in pages).encode())
    )
    ingest_recent_plays(spark, landing, location)

    def corrupt_and_interrupt(spark, folder, paths):
        Path(paths[0].removeprefix("file:")).write_text(
            "deliberately corrupted for the test"
        )
        raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scrubbing, "_put_in_place", corrupt_and_interrupt)
        erasure.erase_listeners(spark, landing, location, [1, 1, None, 77])
    erasure.erase_listeners(spark, landing, location, [1, 1, None, 77])
    assert values(read_table(spark, location, PLAYS), "listener_id") == [2, 3]

    erasure.erase_listeners(spark, landing, location, [3])
    ingest_recent_plays(spark, landing, location)
    assert values(read_feed(spark, landing, RECENT_PAGES), "listener_id") == [2]
    for path in Path(location).rglob("part-*"):
        if path.stat().st_size:
            rows = pq.ParquetFile(path).read().to_pylist()
            assert {row.get("listener_id") for row in rows} <= {2, None}


def test_interrupted_erasure_keeps_tables_readable_and_retry_removes_all_copies(
    spark, landing, location, stop_at_write
):
    plays_table = open_table(spark, location, PLAYS)
    plays_table.append(
        make_df(
            spark,
            PLAYS,
            [make_play(-1), *(make_play(0, listener=n) for n in (1, 2, 3))],
        )
    )
    stop_at_write(PLAYS)
    with pytest.raises(InterruptedError):
        erasure.erase_listeners(spark, landing, location, [1])
    assert values(plays_table.read(), "listener_id") == [1, 1, 2, 3]

    erasure.erase_listeners(spark, landing, location, [1, 2])
    listener_columns = (
        pq.ParquetFile(path).read()["listener_id"]
        for path in Path(location).rglob("part-*")
    )
    assert {
        listener
        for column in listener_columns
        for listener in column.drop_null().to_pylist()
    } == {3}
