"""Tests for the number of shuffles and file rewrites performed by the load jobs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from listenlake.jobs.backfill import backfill_artists
from listenlake.jobs.history import TableLoadResult, load_export_records
from listenlake.plans.trial import create_sandbox_warehouse
from listenlake.sources.landing import HISTORY_EXPORT, TRACK_LOOKUPS
from listenlake.sources.warehouse import open_table, read_table
from listenlake.tables import PLAYS
from tests.building import (
    append_parquet_file,
    list_data_files,
    make_export_record,
    make_df,
    append_jsonl_file,
    make_play,
    make_response,
    track,
    values,
)
from tests.comparing import get_physical_plan


@pytest.fixture
def shuffles(monkeypatch) -> list[str]:
    """Record every shuffle in the physical plan of each DataFrame written to Parquet."""
    original_write = DataFrameWriter.parquet
    exchanges = []

    def record_shuffles_and_write(writer, *args, **kwargs):
        exchanges.extend(re.findall(r"\bExchange \w+", get_physical_plan(writer._df)))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    return exchanges


@pytest.mark.parametrize("others", [0, 50])
def test_history_load_shuffles_once(spark, landing, location, shuffles, others):
    plays = open_table(spark, location, PLAYS)
    plays.append(
        make_df(spark, PLAYS, [make_play(0, listener=1 + n) for n in range(1 + others)])
    )
    source_metadata = {"listener_id": 1, "file_name": "Streaming_History_Audio_1.json"}
    records = [
        make_export_record(n % 2, record_no=n, ms_played=n, **source_metadata)
        for n in (3, 2, 1, 0)
    ]
    shuffles.clear()
    result = load_export_records(make_df(spark, HISTORY_EXPORT, records), location)
    assert shuffles == ["Exchange rangepartitioning"]
    assert result.plays == TableLoadResult(found=4, distinct=2, inserted=1)
    assert values(plays.read().filter("listener_id = 1"), "ms_played") == [None, 1]


def test_staged_append_shuffles_once(spark, location, shuffles):
    plays_df = make_df(spark, PLAYS, [make_play(minute) for minute in range(20)])
    assert open_table(spark, location, PLAYS).append_whole(plays_df) == 20
    assert len(shuffles) == len(list_data_files(location, PLAYS)) == 1


def test_sandbox_copy_does_not_shuffle(spark, landing, shuffles):
    append_parquet_file(landing, PLAYS, make_play(-1, "a"), make_play(0, "b"))
    copied_df = read_table(
        spark, create_sandbox_warehouse(spark, landing, PLAYS), PLAYS
    )
    assert values(copied_df, "track_id") == ["a", "b"] and not shuffles


def test_backfill_does_not_rewrite_plays_with_existing_credits(
    spark, landing, location
):
    plays = open_table(spark, location, PLAYS)
    uncredited_plays = [make_play(n, f"t{n}") for n in range(300)]
    plays.append(
        make_df(
            spark,
            PLAYS,
            [
                *uncredited_plays,
                make_play(-1, "t0"),
                make_play(0, primary_artist_id="kept"),
            ],
        )
    )
    lookups = [
        make_response(n, track_id=f"t{n}", body=track(f"t{n}", "a")) for n in range(300)
    ]
    append_jsonl_file(landing, TRACK_LOOKUPS, *lookups)
    files_before = list_data_files(location, PLAYS)
    backfill_artists(spark, landing, location)
    assert len(files_before & list_data_files(location, PLAYS)) == 1
    assert values(plays.read(), "primary_artist_id") == 301 * ["a"] + ["kept"]
