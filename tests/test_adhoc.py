from pathlib import Path

import pytest

from listenlake.analytics.adhoc import QueryError, run_query
from listenlake.plans import load_sql
from listenlake.tables import PLAYS, STREAM_COUNTS
from tests.building import append_parquet_file, make_play
from tests.comparing import get_physical_plan


@pytest.fixture
def ask(spark, awkward_folder):
    return lambda sql: [
        tuple(row) for row in run_query(spark, sql, awkward_folder).collect()
    ]


def test_row_limit_preserves_query_order(ask):
    assert ask("SELECT id FROM range(501) ORDER BY id DESC") == [
        (n,) for n in range(500, 0, -1)
    ]


@pytest.mark.parametrize(
    ("sql", "answer"),
    [
        ("  sElEcT count(*) > 0 FROM past_skips ; ;\n", True),
        (
            "WITH plays AS (SELECT * FROM plays LIMIT 2) SELECT count(*) FROM plays -- done",
            2,
        ),
        ("SELECT 'drop table plays; {reflect}'", "drop table plays; {reflect}"),
        (
            """SELECT '"class":"a.ScriptTransformation"'""",
            '"class":"a.ScriptTransformation"',
        ),
        ("SELECT '${env:PATH}'", "${env:PATH}"),
        ("SELECT r'${x}'", "${x}"),
        ("SELECT replace('aa', 'a', 'b')", "bb"),
    ],
)
def test_accepts_read_only_queries(ask, sql, answer):
    assert ask(sql) == [(answer,)]


@pytest.mark.parametrize(
    "sql",
    [
        "",
        "SET spark.sql.ansi.enabled=false",
        "DROP VIEW plays",
        "SELECT 1; DROP VIEW plays",
        "SELECT 1 AS a) UNION ALL (SELECT 2",
        "SELECT 1) INSERT INTO plays (SELECT 1",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet TABLE one",
        "SELECT (SELECT try_reflect('java.lang.System', 'setProperty', 'a', 'b'))",
        "SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'setProperty', 'a', 'b')",
        "SELECT TRANSFORM(track_id) USING 'mkdir {folder}' FROM plays",
        "SELECT no_such_column FROM plays",
    ],
)
def test_rejects_unsafe_or_invalid_sql_without_side_effects(ask, location, sql):
    with pytest.raises(QueryError):
        ask(sql.format(folder=location))
    assert not Path(location).exists()


def test_does_not_modify_caller_temp_views(spark, ask):
    spark.range(3).createOrReplaceTempView("stream_counts")
    assert ask("SELECT count(song_uuid) FROM stream_counts") == [(30,)]
    assert spark.table("stream_counts").columns == ["id"]
    assert not spark.catalog.tableExists("plays")
    spark.catalog.dropTempView("stream_counts")


def test_preserves_quoted_identifiers(spark, awkward_folder):
    assert run_query(spark, "SELECT 1 AS `${x} {y}`", awkward_folder).columns == [
        "${x} {y}"
    ]


def test_listener_id_scopes_unfiltered_query(spark, landing):
    listener_plays = [
        make_play(-1, "a"),
        make_play(1, "a"),
        make_play(3, "a"),
        make_play(4, "b"),
        make_play(5, "a"),
    ]
    append_parquet_file(landing, PLAYS, *listener_plays, make_play(2, "c", listener=2))
    append_parquet_file(landing, STREAM_COUNTS, {"track_id": "a"})

    def query_streaks(listener_id: int | None) -> list[tuple]:
        result_df = run_query(spark, load_sql("own_top_streaks"), landing, listener_id)
        columns = (
            "track_name",
            "max_consecutive_plays",
            "plays_seen",
            "stream_counts_seen",
        )
        return result_df.select(*columns).collect()

    assert query_streaks(1) == [("a", 3, 5, 1), ("b", 1, 5, 1)]
    assert query_streaks(None)[0] == ("a", 2, 6, 1)
    assert query_streaks(99) == []
    plan = get_physical_plan(run_query(spark, "SELECT * FROM plays", landing, 2))
    assert "EqualTo(listener_id,2)" in plan
