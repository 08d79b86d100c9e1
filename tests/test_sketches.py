"""Compare sketch estimates with exact counts."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from listenlake.analytics import sketches
from listenlake.jobs.summaries import (
    ARTIST_AUDIENCES,
    DAILY_SUMMARIES,
    summarise_audiences,
    summarise_days,
)
from listenlake.plans import catalogue
from listenlake.sources.warehouse import open_table, read_table
from listenlake.tables import PLAYS
from tests.building import make_df, make_play, values
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["large_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimates: list[tuple], exact: list[tuple]) -> None:
    """Compare (key1, key2, exact count, *estimates) rows, with estimates within 5% or 2."""
    expected = {
        row[:2]: (row[2], pytest.approx(row[3:], rel=0.05, abs=2)) for row in exact
    }
    assert len(estimates) == len(exact)
    assert {row[:2]: (row[2], row[3:]) for row in estimates} == expected


def test_approx_artist_audience_is_within_tolerance(spark, folder):
    exact_sql = """
        SELECT artist_name, year(timezone('UTC', played_at)) AS year, count(*),
               count(DISTINCT listener_id)
        FROM plays WHERE artist_name IS NOT NULL GROUP BY artist_name, ROLLUP (year)
    """
    estimates = catalogue.approx_artist_audience(spark, folder).collect()
    assert_estimates_close(estimates, fetch_sql_rows(folder, exact_sql))


def test_approx_unique_by_period_is_within_tolerance(spark, folder):
    exact_sql = """
        SELECT level, date_trunc(nullif(level, 'all'), timezone('UTC', played_at))::DATE, count(*),
               count(DISTINCT listener_id), count(DISTINCT artist_name),
               count(DISTINCT [track_name, artist_name])
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS level FROM plays) GROUP BY ALL
    """
    estimates = catalogue.approx_unique_by_period(spark, folder).collect()
    assert_estimates_close(estimates, fetch_sql_rows(folder, exact_sql))


def test_summaries_can_be_refreshed_for_single_month(spark, location):
    plays = open_table(spark, location, PLAYS)
    plays.append(
        make_df(spark, PLAYS, [make_play(-1, track_name=None, artist_name="")])
    )
    summarise_days(spark, location, location)
    plays.append(
        make_df(
            spark, PLAYS, [make_play(-2), make_play(1, track_name="", artist_name=None)]
        )
    )
    summarise_days(spark, location, location, months=[date(2025, 3, 1)])
    periods = sketches.unique_by_period(read_table(spark, location, DAILY_SUMMARIES))
    overall = periods.filter("level = 'all'")
    assert values(overall, "plays", "listeners", "artists", "songs") == [(2, 1, 1, 2)]


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    exact_sql = """
        SELECT kind, platform, list(ms_played ORDER BY ms_played)
        FROM (SELECT 'play' AS kind, * FROM plays
              UNION ALL BY NAME SELECT 'skip' AS kind, * FROM past_skips)
        WHERE ms_played IS NOT NULL GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in fetch_sql_rows(folder, exact_sql)}
    for row in catalogue.approx_listen_quantiles(spark, folder).collect():
        durations = groups.pop(row[:2])
        assert row.listens == len(durations)
        for percentile, estimate in zip(sketches.PERCENTILES, row[3:], strict=True):
            ranks = [
                rank for rank, ms in enumerate(durations, start=1) if ms == estimate
            ]
            target_rank = percentile / 100 * len(durations)
            assert (
                min(abs(rank - target_rank) for rank in ranks)
                <= 0.002 * len(durations) + 1
            )
    assert not groups


def assert_heavy_hitters(estimates: list[tuple], counts: dict[tuple, int]) -> None:
    error_bound = 0.001 * sum(counts.values())
    heavy_hitters = {song for song, count in counts.items() if count >= 2 * error_bound}
    assert {row[:2] for row in estimates} >= heavy_hitters
    for row in estimates:
        assert counts[row[:2]] >= error_bound
        assert row[2] == pytest.approx(counts[row[:2]], abs=error_bound)


def test_approx_hit_songs_finds_heavy_hitters(spark, folder):
    exact_sql = """
        SELECT track_name, artist_name, count(*) FROM plays
        WHERE track_name IS NOT NULL AND artist_name IS NOT NULL GROUP BY ALL
    """
    counts = {row[:2]: row[2] for row in fetch_sql_rows(folder, exact_sql)}
    assert_heavy_hitters(catalogue.approx_hit_songs(spark, folder).collect(), counts)


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    title_expr = "CASE WHEN id % 500 = 0 THEN 'hit' WHEN id % 2000 = 1 THEN 'minor' ELSE string(id) END"
    plays = spark.range(0, 400_000, 1, 4).selectExpr(
        f"{title_expr} AS track_name", "'' AS artist_name"
    )
    ((name, _, count),) = sketches.approx_hit_songs(plays).collect()
    assert (name, count) == ("hit", pytest.approx(800, abs=200))


@pytest.mark.parametrize("period", ["month", "year"])
def test_turnover_of_small_audiences_is_exact(spark, folder, period):
    exact_sql = f"""
        WITH heard AS (
            SELECT DISTINCT artist_name, listener_id,
                   date_trunc('{period}', timezone('UTC', played_at))::DATE AS period
            FROM plays WHERE artist_name IS NOT NULL)
        SELECT artist_name, period, count(*) FILTER (is_now AND was_before),
               count(*) FILTER (was_before IS NULL), count(*) FILTER (is_now IS NULL)
        FROM (SELECT *, true AS is_now FROM heard)
        FULL JOIN (SELECT * REPLACE ((period + INTERVAL 1 {period})::DATE AS period),
                          true AS was_before FROM heard) USING (artist_name, listener_id, period)
        WHERE period <= (SELECT max(period) FROM heard) GROUP BY 1, 2
    """
    summaries = sketches.audience_summaries(read_table(spark, folder, PLAYS))
    turnover = sketches.audience_turnover(summaries, period).collect()
    assert sorted(map(tuple, turnover)) == sorted(fetch_sql_rows(folder, exact_sql))


def test_turnover_of_large_audience_is_estimated_from_compact_sketches(
    spark, landing, location
):
    def make_audience_plays(listeners: range, minutes: int):
        columns = {
            name: lit(value)
            for name, value in make_play(minutes, listener=col("id")).items()
        }
        return spark.range(listeners.start, listeners.stop).withColumns(columns)

    plays = make_audience_plays(range(300_000), -1).union(
        make_audience_plays(range(200_000, 450_000), 0)
    )
    open_table(spark, landing, PLAYS).append(plays)
    summarise_audiences(spark, landing, location)
    summaries = read_table(spark, location, ARTIST_AUDIENCES)
    assert max(map(len, values(summaries, "listeners"))) < 132_000
    turnover = values(
        sketches.audience_turnover(summaries), "month", "kept", "won", "lost"
    )
    exact = [(0, 300_000, 0), (100_000, 150_000, 200_000)]
    for estimates, counts in zip(turnover, exact, strict=True):
        assert estimates[1:] == pytest.approx(counts, abs=0.03 * sum(counts))
