"""Compare the skew-resistant operators with plain Python reference implementations."""

import statistics
from collections import Counter
from itertools import accumulate, combinations, groupby
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from listenlake.analytics import catalogue, favourites, streaks
from listenlake.operators.cumulative import exact_median, magnitude_band, running_total
from listenlake.operators.sequences import with_previous
from listenlake.operators.skew import (
    ROWS_PER_PART_SETTING,
    find_hot_keys,
    salted_join,
    tiled_self_join,
)
from listenlake.scratch import materialize
from listenlake.sources.warehouse import read_table
from listenlake.tables import PLAYS
from tests.building import make_df, make_play, values
from tests.comparing import assert_same_result, get_physical_plan

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)

# One set of (minute, track) pairs per listener, clustered around hour boundaries.
history_strategy = st.lists(
    st.sets(
        st.tuples(
            st.sampled_from([-1, 0, 1, 59, 60, 120, 121, 999]), st.sampled_from("aab")
        )
    ),
    min_size=20,
    max_size=30,
)
weighted_values_strategy = st.dictionaries(
    st.integers(-(2**62), 2**62) | st.integers(995, 1005), st.integers(1, 4), min_size=1
)


def make_plays_df(spark, histories):
    rows = [
        make_play(*play, listener=n)
        for n, history in enumerate(histories)
        for play in history
    ]
    return make_df(spark, PLAYS, rows).repartition(3)


@few_examples
@given(history_strategy)
def test_run_ids_are_sequential_across_hour_boundaries(spark, histories):
    expected = [
        (listener, run_id, track, len(list(run)))
        for listener, history in enumerate(histories)
        for run_id, (track, run) in enumerate(
            groupby(t for _, t in sorted(history)), start=1
        )
    ]
    runs = streaks.play_runs(make_plays_df(spark, histories))
    assert values(runs, "listener_id", "run_id", "track_name", "plays") == expected


@few_examples
@given(history_strategy)
def test_with_previous_returns_preceding_play(spark, histories):
    expected = []
    for history in histories:
        expected += [None, *(track for _, track in sorted(history))][:-1]
    result = with_previous(make_plays_df(spark, histories), ["track_name"])
    result = result.withColumn("before", col("previous.track_name"))
    rows = values(result, "listener_id", "played_at", "track_id", "before")
    assert [row[-1] for row in rows] == expected


@few_examples
@given(st.lists(weighted_values_strategy, min_size=20, max_size=30))
def test_bucketing_does_not_affect_medians_or_running_totals(spark, groups):
    rows = [
        {"group": group_id or None, "value": value, "weight": weight}
        for group_id, group in enumerate(groups)
        for value, weight in group.items()
    ]
    histogram = spark.createDataFrame(pa.Table.from_pylist(rows))
    medians = values(
        exact_median(histogram, ["group"], "value", "weight"), "group", "median"
    )
    expected = [statistics.median(Counter(group).elements()) for group in groups]
    assert [median for _, median in medians] == pytest.approx(expected, rel=1e-12)

    totals = running_total(
        histogram, ["group"], magnitude_band("value"), ["value"], "weight"
    )
    expected = [
        total for g in groups for total in accumulate(g[value] for value in sorted(g))
    ]
    assert [row[-1] for row in values(totals, "group", "value", "running")] == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(salting_spark, how):
    skewed_key_expr = "nullif(int(log2(id + 1)), 6) AS key"
    facts = salting_spark.range(300).selectExpr(skewed_key_expr, "id % 50 AS v")
    lookups = salting_spark.createDataFrame(
        [(1, 1), (7, 2), (7, 3), (None, 4)], "key int, w int"
    )
    assert find_hot_keys(facts, "key").parts.count() == 5
    assert_same_result(
        salted_join(facts, lookups, ["key"], how), facts.join(lookups, "key", how)
    )


def test_detects_hot_key_regardless_of_file_size(spark):
    skewed = materialize(spark.range(750_000).selectExpr("if(id < 9, id, 0) AS key"))
    assert (
        sum(Path(urlparse(path).path).stat().st_size for path in skewed.inputFiles())
        < 50_000
    )
    assert values(find_hot_keys(skewed, "key").parts, "_parts") == [8]


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="hash differently"):
        salted_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_PART_SETTING, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts = session.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined = salted_join(facts, facts.groupBy("key").count(), ["key"])
    partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.4 * 30_000 / 8


def test_tiled_self_join_emits_each_pair_once(salting_spark):
    df = salting_spark.range(23).selectExpr("id < 20 AS key", "id")
    expected = [*combinations(range(20), 2), *combinations(range(20, 23), 2)]
    assert values(tiled_self_join(df, "key", "id"), "a", "b") == expected


def test_top_artists_applies_group_limit_before_listener_shuffle(spark, small_folder):
    plan = get_physical_plan(
        favourites.top_artists(read_table(spark, small_folder, PLAYS))
    )
    plan_nodes = [
        line for line in plan.splitlines() if "Exchange" in line or "Partial" in line
    ]
    assert "WindowGroupLimit" in plan_nodes[1] and "artist_name" in plan_nodes[2]
    assert "ReadSchema: struct<listener_id:bigint,artist_name:string>" in plan


@pytest.mark.parametrize("question", [streaks.top_streaks, catalogue.next_songs])
def test_sequence_queries_scan_plays_once(spark, small_folder, question):
    result = question(read_table(spark, small_folder, PLAYS))
    result.collect()
    final_plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
