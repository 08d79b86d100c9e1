"""Compare each named query with its reference SQL on typical, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from listenlake.plans import load_sql
from listenlake.plans.named import get_named_queries
from tests.comparing import assert_same_result, get_physical_plan, run_sql

QUERIES = get_named_queries()
SQL_NAMES = {"adhoc_select": "most_played_tracks"}

# Approximate and model-based queries have dedicated tests and are only smoke-tested here.
WITHOUT_SQL = {
    "approx_artist_audience",
    "approx_audience_turnover",
    "approx_hit_songs",
    "approx_listen_quantiles",
    "approx_unique_by_period",
    "artist_communities",
    "artist_flow_rank",
    "continue_playlists",
    "infer_artist_genres",
    "listener_segments",
    "predict_skips",
    "recommend_songs",
    "song_embeddings",
}

UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check write plans too, since most expensive work ends in a table or intermediate result."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert not UNSCALABLE_OPERATORS.search(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.fixture(scope="module")
def answers(request, spark, salting_spark, small_folder, awkward_folder, empty_folder):
    """Run the selected cases concurrently, since Spark overhead dominates on small tables."""
    inputs = {
        "ordinary": (spark, small_folder),
        "awkward": (salting_spark, awkward_folder),
        "empty": (spark, empty_folder),
    }

    def run_query(name: str, tables: str):
        session, folder = inputs[tables]
        result = QUERIES[name](session, folder)
        return folder, result.toArrow(), get_physical_plan(result)

    selected = [
        item for item in request.session.items if "answers" in item.fixturenames
    ]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - WITHOUT_SQL))
@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
def test_query_matches_reference_sql(answers, name, tables):
    folder, result, plan = answers[name, tables].result()
    assert_same_result(result, run_sql(folder, load_sql(SQL_NAMES.get(name, name))))
    assert result.num_rows > 0 or tables == "empty"
    assert not UNSCALABLE_OPERATORS.search(plan)


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_inexact_query_handles_edge_case_and_empty_tables(answers, name, tables):
    _, result, plan = answers[name, tables].result()
    assert (result.num_rows > 1) == (tables == "awkward")
    assert not UNSCALABLE_OPERATORS.search(plan)
