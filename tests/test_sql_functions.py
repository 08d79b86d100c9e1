"""Test that the SQL functions match their column function and DataFrame equivalents."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from listenlake.analytics.adhoc import run_query
from listenlake.functions import durations, payloads, times, tracks
from listenlake.functions.sql import SCALAR_FUNCTIONS, register_scalar_functions
from listenlake.tables import PLAYS
from tests.building import append_parquet_file, make_play
from tests.comparing import assert_same_result, get_physical_plan

# Test cases: (column function, input table, SQL argument expression).
CALLS = [
    (tracks.track_id_of, "history_export", "track_uri"),
    (tracks.join_list, "artist_lookups", "body.genres"),
    (tracks.split_list, "plays", "artist_ids"),
    (tracks.primary_artist, "track_lookups", "body.artists"),
    (tracks.release_decade, "plays", "release_date"),
    (times.try_parse_utc, "history_export", "ts"),
    (times.parse_utc, "plays", "'2025-03-01T00:00:00.250Z'"),
    (times.epoch_ms, "plays", "played_at"),
    (times.hour_of_day, "plays", "played_at"),
    (times.utc_date, "plays", "played_at"),
    (times.utc_month, "plays", "played_at"),
    (durations.listened_seconds, "plays", "ms_played"),
    (durations.track_seconds, "plays", "ms_played"),
    (durations.exact_seconds, "plays", "duration_s"),
    (durations.to_hours, "plays", "ms_played / 1000"),
    (payloads.song_uuid, "popularity_lookups", "body"),
    (payloads.first_plot_value, "popularity_lookups", "body"),
]


@pytest.fixture(scope="module")
def session(spark):
    isolated_session = spark.newSession()
    register_scalar_functions(isolated_session)
    return isolated_session


def test_every_scalar_function_has_a_test_case():
    names = [signature.partition("(")[0] for signature in SCALAR_FUNCTIONS]
    assert names == [function.__name__ for function, *_ in CALLS]


@pytest.mark.parametrize(("function", "table", "argument"), CALLS)
def test_sql_function_matches_column_function(
    session, awkward_folder, function, table, argument
):
    input_df = session.read.parquet(f"{awkward_folder}/{table}.parquet")
    result_df = input_df.selectExpr(f"{function.__name__}({argument}) AS value")
    assert_same_result(
        result_df, input_df.select(function(expr(argument)).alias("value"))
    )
    assert "Python" not in get_physical_plan(result_df)


def test_hour_of_day_uses_time_zone_and_invalid_timestamp_raises(session):
    query_template = "SELECT hour_of_day(parse_utc('{}'), 'Asia/Kolkata')"
    assert session.sql(query_template.format("2025-03-01T00:45:00Z")).first()[0] == 6
    with pytest.raises(SparkRuntimeException, match="not a UTC instant: soon"):
        session.sql(query_template.format("soon")).collect()


def test_table_functions_are_scoped_to_requesting_listener(spark, landing):
    listener_plays = [
        make_play(minute, name, ms_played=90_000) for minute, name in enumerate("aaab")
    ]
    append_parquet_file(
        landing,
        PLAYS,
        *listener_plays,
        make_play(99, "b"),
        make_play(0, "c", listener=2),
        make_play(1, "c", listener=2),
    )

    def collect_query(sql: str) -> list[tuple]:
        return run_query(spark, sql, landing, listener_id=1).collect()

    assert collect_query(
        "SELECT track_name, plays FROM PLAY_RUNS() ORDER BY run_id"
    ) == [("a", 3), ("b", 2)]
    assert collect_query("SELECT track_name FROM play_runs(min_plays => 3)") == [("a",)]
    assert collect_query("SELECT session_no, plays FROM listening_sessions(2)") == [
        (1, 4)
    ]
    assert collect_query("SELECT count(*), max(depth) FROM listening_stretches(2)") == [
        (3, 2)
    ]
    assert not spark.catalog.functionExists("play_runs")
