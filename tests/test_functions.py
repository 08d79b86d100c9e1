from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, explode, from_json, lit

from listenlake.functions import durations, payloads, times, tracks


@pytest.fixture
def evaluate(spark):
    """Apply a column function to values cast to one data type and return the results."""

    def apply(column_func, inputs, data_type="string"):
        raw_df = spark.range(1).select(explode(lit(list(inputs))).alias("raw"))
        typed_df = raw_df.select(col("raw").cast(data_type).alias("value"))
        return typed_df.select(column_func("value")).toArrow().column(0).to_pylist()

    return apply


def test_try_parse_utc_accepts_only_valid_iso_utc_timestamps(evaluate):
    expected = {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        "2024-02-29T23:59:59.007Z": datetime(2024, 2, 29, 23, 59, 59, 7000, tzinfo=UTC),
        "2025-02-29T00:00:00Z": None,
        "0000-01-01T00:00:00Z": None,
        "2024-02-29T23:59:59": None,
        "2024-02-29T23:59:59Z\n": None,
        "now": None,
        None: None,
    }
    assert evaluate(times.try_parse_utc, expected) == list(expected.values())


def test_load_timestamp_rejects_invalid_strings_and_naive_datetimes(spark):
    with pytest.raises(SparkRuntimeException, match="not a UTC instant: noon"):
        spark.range(1).select(times.load_timestamp("noon")).collect()
    with pytest.raises(ValueError, match="time zone"):
        times.load_timestamp(datetime(2026, 1, 1))


def test_load_timestamp_defaults_to_current_time(evaluate):
    before = datetime.now(UTC)
    (loaded_at,) = evaluate(lambda _: times.load_timestamp(), [""])
    assert before <= loaded_at <= datetime.now(UTC)


def test_calendar_periods_use_utc_regardless_of_session_time_zone(evaluate):
    timestamps = [
        "2024-12-31T23:59:59.999Z",
        "2025-01-01T00:00:00Z",
        "1969-12-31T23:59:59.9995Z",
    ]

    def get_periods(column_func):
        return evaluate(column_func, timestamps, "timestamp")

    assert get_periods(times.utc_date) == [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(1969, 12, 31),
    ]
    assert get_periods(times.utc_week) == [
        date(2024, 12, 30),
        date(2024, 12, 30),
        date(1969, 12, 29),
    ]
    assert get_periods(times.utc_year) == [2024, 2025, 1969]
    assert get_periods(times.hour_of_day) == [23, 0, 23]
    assert get_periods(times.epoch_ms)[2] == -1


def test_local_hours_follow_daylight_saving_time(evaluate):
    timestamps = [
        "2024-03-10T06:59:59Z",
        "2024-03-10T07:00:00Z",
        "2024-11-03T06:30:00Z",
    ]
    hours = evaluate(
        lambda ts: times.hour_of_day(ts, "America/New_York"), timestamps, "timestamp"
    )
    assert hours == [1, 3, 1]


def test_track_seconds_matches_python_rounding_for_ties_up_to_two_hours(spark):
    ties = range(50, 7_200_000, 100)
    durations_df = spark.range(ties.start, ties.stop, ties.step).select(
        durations.track_seconds("id")
    )
    assert durations_df.toArrow().column(0).to_pylist() == [
        round(ms / 1000, 1) for ms in ties
    ]


def test_null_milliseconds_default_to_zero(evaluate):
    assert evaluate(durations.listened_seconds, [1234, None], "int") == [1.234, 0.0]
    assert evaluate(durations.track_seconds, [1234, None], "int") == [1.2, 0.0]


def test_to_hours_rounds_once_with_ties_away_from_zero(evaluate):
    seconds = [3618.0, 17.999, 17.9995, -18.0, float("nan"), float("-inf")]
    hours = evaluate(
        lambda s: durations.to_hours(durations.exact_seconds(s)), seconds, "double"
    )
    assert hours == [Decimal("1.01"), 0, Decimal("0.01"), Decimal("-0.01"), None, None]


def test_track_id_is_last_uri_segment(evaluate):
    assert evaluate(tracks.track_id_of, ["music:track:a:b", "music:track:"]) == [
        "b",
        "",
    ]


def test_credits_skip_nulls_without_using_featured_artist_as_primary(evaluate):
    def parse_credits(json_col):
        artists = from_json(json_col, "array<struct<id string, name string>>")
        return array(*tracks.credit_columns(artists).values())

    artist_payloads = ['[{"name": "Lead"}, {"id": "g", "name": "Guest"}]', "[]", None]
    empty_credits = [None, None, "", ""]
    assert evaluate(parse_credits, artist_payloads) == [
        [None, "Lead", "g", "Lead,Guest"],
        empty_credits,
        empty_credits,
    ]


def test_split_list_returns_distinct_untrimmed_values(evaluate):
    assert evaluate(tracks.split_list, ["a,,a, a", "", None]) == [["a", " a"], [], None]


def test_release_decade_requires_well_formed_year(evaluate):
    dates = ["1999-99-99", "2010", "0000", "199", "1999-1", " 1999"]
    assert evaluate(tracks.release_decade, dates) == [
        1990,
        2010,
        None,
        None,
        None,
        None,
    ]


def test_stream_count_is_first_plot_value_of_valid_payload(evaluate):
    body = '{"items": [{"plots": [{"value": %s}, {"value": 99}]}, {"plots": [{"value": 98}]}]}'
    # The last three are deliberately corrupted.
    bodies = [
        body % 0,
        body % 2**40,
        body % 2**63,
        body % '"5"',
        body[:-9],
        body % 5 + "x",
        "<p>",
    ]
    assert evaluate(payloads.first_plot_value, bodies) == [0, 2**40, *[None] * 5]
