"""Tests for distinguishing appended rows from existing rows without comparing keys."""

from listenlake.plans.streams import stream_history_load
from listenlake.sources.landing import HISTORY_EXPORT
from listenlake.tables import PLAYS
from tests.building import append_parquet_file, make_export_record, make_play, values
from tests.comparing import get_physical_plan


def test_streaming_load_identifies_appended_rows_without_key_join(spark, landing):
    append_parquet_file(landing, PLAYS, make_play(0, "stored"))
    source_fields = {"listener_id": 1, "file_name": "Streaming_History_Audio_1.json"}
    records = [
        make_export_record(0, "stored", record_no=0, **source_fields),
        make_export_record(0, "stored", record_no=1, skipped=True, **source_fields),
        make_export_record(1, "new", record_no=2, **source_fields),
    ]
    append_parquet_file(landing, HISTORY_EXPORT, *records, *records)
    appended_df = stream_history_load(spark, landing)
    joins = [
        line for line in get_physical_plan(appended_df).splitlines() if "Join" in line
    ]
    assert not any("track_id" in join for join in joins)
    assert values(appended_df, "target", "track_id") == [
        ("past_skips", "stored"),
        ("plays", "new"),
    ]
