"""Test the skyline operator against brute force, and the exact fraction sort keys it compares."""

import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from listenlake.analytics.catalogue import pareto_optimal_tracks
from listenlake.functions.fractions import fraction_sort_key
from listenlake.operators.skyline import skyline
from listenlake.sources.landing import TRACK_LOOKUPS
from listenlake.tables import PAST_SKIPS, PLAYS
from tests.building import make_df, make_play, make_response, track, values

DISTRIBUTIONS = {
    "independent": lambda x, y, z: (x, y, z),
    "correlated": lambda x, y, z: (x, x + y // 9, x + z // 9),
    "opposed": lambda x, y, z: (x, y, z // 20 - x - y),
    "tied": lambda x, y, z: (max(x, 900), y // 200, -x // 50 - y // 200 + z // 500),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_skyline_matches_brute_force_across_many_partitions(salting_spark, shape):
    rng = random.Random(shape)
    points = [
        DISTRIBUTIONS[shape](*(rng.randrange(1000) for _ in range(3)))
        for _ in range(400)
    ] * 2
    rows = [(row_id, *point) for row_id, point in enumerate(points)] + [
        (-1, 9999, 9999, None)
    ]
    df = salting_spark.createDataFrame(rows, "id int, x int, y int, z int")
    coords = np.array(points)
    non_dominated = [
        n
        for n, p in enumerate(coords)
        if not ((coords >= p).all(1) & (coords > p).any(1)).any()
    ]
    assert values(skyline(df, ["x", "y", "z"]), "id") == non_dominated


def test_constant_criterion_does_not_affect_skyline(spark):
    rows = [(1, 0.5), (2, 0.25), (2, 0.125), (0, 0.5), (9, float("nan"))]
    pareto_front = skyline(
        spark.createDataFrame(rows, "x int, y double"), ["x", lit(0), "y"]
    )
    assert values(pareto_front, *pareto_front.columns) == [(1, 0.5), (2, 0.25)]


def test_fraction_sort_key_preserves_exact_order_and_ties(spark):
    numbers = [1, 2, 3, 6, 10**18, 2**62, 2**63 - 3, 2**63 - 2, 2**63 - 1]
    rows = [(a, b, c) for a in [0, *numbers] for b in numbers for c in numbers]
    keyed = spark.createDataFrame(rows, "a long, b long, c long")
    keyed = keyed.withColumn("key", fraction_sort_key("a", "b", "c")).collect()
    for low, high in pairwise(
        sorted((Fraction(a, b * c), key) for a, b, c, key in keyed)
    ):
        assert low[1] == high[1] if low[0] == high[0] else low[1] < high[1]


def test_distinguishes_completion_rates_beyond_double_precision(spark):
    durations = {"shorter": 2**60, "twin": 2**60, "longer": 2**60 + 1}
    lookups = [
        make_response(n, track_id=name, body=track(name, duration_ms=duration))
        for n, (name, duration) in enumerate(durations.items())
    ]
    plays = make_df(
        spark, PLAYS, [make_play(0, name, ms_played=1000) for name in durations]
    )
    skips = make_df(spark, PAST_SKIPS, [])
    pareto_front = pareto_optimal_tracks(
        plays, skips, make_df(spark, TRACK_LOOKUPS, lookups)
    )
    assert values(pareto_front, "track_id") == ["shorter", "twin"]
