"""Tests for the as-of join, checked against a brute-force reference implementation."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from listenlake.analytics.circumstances import stream_count_at_play
from listenlake.operators.asof import asof_join
from listenlake.operators.skew import ROWS_PER_PART_SETTING
from listenlake.sources.landing import POPULARITY_LOOKUPS
from listenlake.tables import PLAYS, STREAM_COUNTS
from tests.building import timestamp_at, make_df, make_play, make_response, values

MINUTES_PER_DAY = 24 * 60


def random_rows(rng: random.Random, count: int) -> list[tuple]:
    """Generate rows with a third on one hot key and timestamps around 2025 and the Unix epoch."""

    def random_timestamp():
        return timestamp_at(
            rng.choice([0, -20_148 * MINUTES_PER_DAY])
            + rng.choice([5, 60]) * rng.randint(-20, 20)
        )

    keys = ["hot", "hot", "hot", "a", "b", "c", "d", f"only in {count}", None]
    return [
        (rng.choice(keys), random_timestamp() if row_id % 20 else None, row_id)
        for row_id in range(count)
    ]


def brute_force(left, right, direction, tolerance, allow_exact_matches) -> list[tuple]:
    def find_closest_match(left_key, left_ts):
        candidates = [
            (abs(right_ts - left_ts), right_ts, -value)
            for right_key, right_ts, value in right
            if left_key is not None and left_key == right_key and left_ts and right_ts
            if {"backward": right_ts <= left_ts, "forward": right_ts >= left_ts}.get(
                direction, True
            )
            if allow_exact_matches or right_ts != left_ts
            if tolerance is None or abs(right_ts - left_ts) <= tolerance
        ]
        return (min(candidates)[1], -min(candidates)[2]) if candidates else (None, None)

    return [
        (row_id, *find_closest_match(left_key, left_ts))
        for left_key, left_ts, row_id in left
    ]


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
@pytest.mark.parametrize(
    ("tolerance", "exact"), [(None, True), (timedelta(minutes=60), False)]
)
def test_asof_join_matches_brute_force(salting_spark, direction, tolerance, exact):
    rng = random.Random(direction)
    left = random_rows(rng, 900)
    right = random_rows(rng, 150)
    left.append(left[-1])
    left_df = salting_spark.createDataFrame(
        left, "key string, asked_at timestamp, number long"
    )
    right_df = salting_spark.createDataFrame(
        right, "key string, found_at timestamp, value long"
    )
    options = direction, tolerance, exact
    joined_df = asof_join(
        left_df, right_df, ["key"], "asked_at", "found_at", *options, timedelta(hours=1)
    )
    assert values(joined_df, "number", "found_at", "value") == brute_force(
        left, right, *options
    )


def test_hot_key_with_single_timestamp_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_PART_SETTING, "200")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_df = session.range(20_000).withColumns(
        {"key": col("id") * 0, "asked_at": lit(timestamp_at(0))}
    )
    right_df = session.createDataFrame([(0, date(2020, 1, 1))], "key long, day date")
    joined_df = asof_join(left_df, right_df, ["key"], "asked_at", "day").filter(
        "day = '2020-01-01'"
    )
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5000


def test_rejects_ambiguous_columns_and_unsupported_time_types(spark):
    plays_df = make_df(spark, PLAYS, [make_play(0)])
    with pytest.raises(ValueError, match="both sides have played_at"):
        asof_join(plays_df, plays_df.select("played_at"), [], "played_at", "played_at")
    with pytest.raises(TypeError, match="neither an instant nor a day"):
        asof_join(plays_df, spark.range(1), [], "ms_played", "id")


def test_stream_count_at_play_ignores_future_counts(spark):
    plays = [
        make_play(-1),
        make_play(0),
        make_play(MINUTES_PER_DAY - 1),
        make_play(MINUTES_PER_DAY),
        make_play(400 * MINUTES_PER_DAY),
        make_play(5, "unknown"),
    ]
    stored_counts = [
        {"track_id": "t", "fetched_at": timestamp_at(600), "stream_count": n}
        for n in (3, 8, None)
    ]
    items_json = '{"date": "2025-03-01", "plots": [{"value": 5}]}'
    items_json += ', {"date": "2025-03-02", "plots": [{"value": 0}]}'
    lookups = [
        make_response(
            1, feed="song", request_key="t", body='{"object": {"uuid": "u"}}'
        ),
        make_response(
            2, feed="audience", request_key="u", body=f'{{"items": [{items_json}]}}'
        ),
    ]
    result_df = stream_count_at_play(
        make_df(spark, PLAYS, plays),
        make_df(spark, STREAM_COUNTS, stored_counts),
        make_df(spark, POPULARITY_LOOKUPS, lookups),
    )
    counts = [count for _, count in values(result_df, "played_at", "stream_count")]
    assert counts == [None, 8, None, 8, 0, 0]
