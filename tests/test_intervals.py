"""Tests for the sweep-line algorithm, checked against brute-force per-minute counts."""

import random
from collections import Counter
from datetime import date, timedelta

from listenlake.analytics.concurrency import daily_peak_load, simultaneous_listens
from listenlake.operators.intervals import coverage
from listenlake.tables import PAST_SKIPS, PLAYS
from tests.building import START, timestamp_at, make_df, make_play, values

MINUTE_MS = 60_000


def test_segment_depths_match_per_minute_counts(spark):
    rng = random.Random(0)
    starts = [
        (rng.choice(["hot", "hot", "a", None]), rng.randint(-3000, 3000))
        for _ in range(500)
    ]
    lengths = rng.choices(
        [-5, 0, 1, 3, 60, 61, 2500], [5, 5, 40, 40, 10, 10, 1], k=len(starts)
    )
    intervals = [
        (key, start, start + length) for (key, start), length in zip(starts, lengths)
    ] * 2
    rows = [
        (key, timestamp_at(start), timestamp_at(end)) for key, start, end in intervals
    ] + [("a", None, timestamp_at(0))]
    intervals_df = spark.createDataFrame(
        rows, "key string, since timestamp, until timestamp"
    )

    depths, end_counts = Counter(), Counter()
    segments = values(
        coverage(intervals_df, ["key"]), "key", "since", "until", "depth", "ending"
    )
    for key, *bounds, depth, end_count in segments:
        start, end = ((ts - START) // timedelta(minutes=1) for ts in bounds)
        depths.update({(key, minute): depth for minute in range(start, end)})
        end_counts[key, end] += end_count
    assert depths == Counter(
        (key, m) for key, start, end in intervals for m in range(start, end)
    )
    assert end_counts == Counter(
        (key, end) for key, start, end in intervals if start < end
    )


def test_adjacent_listens_do_not_overlap(spark):
    plays = [make_play(minute, ms_played=5 * MINUTE_MS) for minute in (5, 10)]
    plays += [
        make_play(minute, listener=2, ms_played=5 * MINUTE_MS)
        for minute in (5, 8, 9, 62)
    ]
    plays += [make_play(7, "polled"), make_play(7, "silent", ms_played=0)]
    skips = [
        make_play(5, ms_played=1),
        make_play(62, listener=2, ms_played=54 * MINUTE_MS),
    ]
    result_df = simultaneous_listens(
        make_df(spark, PLAYS, plays), make_df(spark, PAST_SKIPS, skips)
    )
    assert values(result_df, *result_df.columns) == [
        (1, 2, 10 * MINUTE_MS, 1, timestamp_at(0), 10 * MINUTE_MS, 0),
        (2, 4, 69 * MINUTE_MS, 3, timestamp_at(4), 62 * MINUTE_MS, 6 * MINUTE_MS),
    ]


def test_listen_spanning_midnight_counts_toward_both_days(spark):
    plays = [make_play(end, listener=end, ms_played=3 * MINUTE_MS) for end in (0, 2, 3)]
    peak_load_df = daily_peak_load(
        make_df(spark, PLAYS, plays), make_df(spark, PAST_SKIPS, [])
    )
    assert values(peak_load_df, *peak_load_df.columns) == [
        (date(2025, 2, 28), 2, 4 * MINUTE_MS, 2, timestamp_at(-1)),
        (date(2025, 3, 1), 2, 5 * MINUTE_MS, 2, timestamp_at(0)),
    ]
