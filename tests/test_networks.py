import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from listenlake import scratch
from listenlake.analytics import networks
from listenlake.operators import graphs
from listenlake.plans import discovery
from listenlake.sources.landing import TRACK_LOOKUPS
from listenlake.tables import PLAYS
from tests.building import make_df, make_play, make_response, track, values
from tests.comparing import fetch_sql_rows

ARTIST_TRANSITIONS_SQL = """
    SELECT artist_name, lead(artist_name) OVER in_order,
           lead(played_at) OVER in_order - played_at <= INTERVAL 30 MINUTE
    FROM plays WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at, track_id)
"""


def solve_page_rank(nodes: list, edges: list[tuple]) -> dict:
    """Compute exact PageRank by solving the linear system for the stationary distribution."""
    index = {node: n for n, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        weights[index[source], index[target]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def make_edges_df(spark, edges):
    rows = [
        {"source": source, "target": target, "weight": 1} for source, target in edges
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (7777, 7777),
    ]
    members = defaultdict(list)
    result = graphs.connected_components(make_edges_df(spark, edges))
    for node, component in values(result, "node", "component"):
        members[component].append(node)
    assert sorted(members.values()) == [list(range(300)), list(range(1000, 1200))]


def test_hop_distances_handle_long_chains_and_cycles_in_few_writes(spark, monkeypatch):
    cycle = [500, *range(600, 620), 500]
    disconnected_cycle = [900, 901, 902, 900]
    edges = [*pairwise(range(501)), *pairwise(cycle), *pairwise(disconnected_cycle)]
    writes = []
    scratch_folder = scratch.scratch_folder
    monkeypatch.setattr(
        scratch,
        "scratch_folder",
        lambda *args: writes.append(1) or scratch_folder(*args),
    )
    edges_df = graphs.to_bidirectional_edges(
        make_edges_df(spark, edges), "source", "target"
    )
    hops = dict(graphs.hop_distances(edges_df, spark.range(1)).collect())
    cycle_hops = {
        node: 500 + min(position, 21 - position) for position, node in enumerate(cycle)
    }
    assert hops == {node: node for node in range(500)} | cycle_hops
    assert len(writes) < 20


@pytest.mark.parametrize("folder", ["small_folder", "awkward_folder"])
def test_flow_rank_is_within_one_percent_of_exact_page_rank(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = fetch_sql_rows(folder, ARTIST_TRANSITIONS_SQL)
    artists = list({artist for artist, _, _ in rows} - {None})
    edges = [
        (a, b)
        for a, b, same_session in rows
        if same_session and a != b and None not in (a, b)
    ]
    scores = dict(discovery.artist_flow_rank(spark, folder).collect())
    assert scores == pytest.approx(solve_page_rank(artists, edges), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_converges_with_two_node_cycle(spark):
    edges = [(0, 1), (1, 0), (2, 0), (3, 2), (4, 5)]
    scores = dict(
        graphs.page_rank(spark.range(7), make_edges_df(spark, edges)).collect()
    )
    assert scores == pytest.approx(solve_page_rank(list(range(7)), edges), rel=0.01)


def test_detects_planted_communities_when_one_listener_spans_all(spark):
    communities = [[f"{letter}{n}" for n in range(5)] for letter in "ABC"]
    listens = [(0, artist) for community in communities for artist in community] + [
        (0, "GUEST"),
        (99, "hermit"),
    ]
    for listener in range(1, 31):
        community = communities[listener % 3]
        listens += [
            (listener, artist) for artist in [community[0], community[0], *community]
        ]
    plays = [
        make_play(n, listener=listener_id, artist_name=artist)
        for n, (listener_id, artist) in enumerate(listens)
    ]
    credits = [
        make_response(n, track_id=f"t{n}", body=track("t", f"b{n}", "guest"))
        for n in range(2)
    ]
    result = networks.artist_communities(
        make_df(spark, PLAYS, plays), make_df(spark, TRACK_LOOKUPS, credits)
    )
    expected = {
        artist: community[0] for community in communities for artist in community
    }
    expected |= {"GUEST": "B0", "hermit": "hermit"}
    assert dict(values(result, "artist_name", "scene")) == expected


def test_artists_in_same_community_mostly_share_a_genre(spark, large_folder):
    genres_sql = """
        SELECT artist_name, mode(artist_genres) FROM plays WHERE artist_genres <> '' GROUP BY 1
    """
    genres = {
        artist: set(genre_csv.split(","))
        for artist, genre_csv in fetch_sql_rows(large_folder, genres_sql)
    }
    rows = discovery.artist_communities(spark, large_folder).collect()
    assert [(len(rows),)] == fetch_sql_rows(
        large_folder, "SELECT count(DISTINCT artist_name) FROM plays"
    )
    sizes = Counter(row.scene for row in rows)
    assert all(row.scene_artists == sizes[row.scene] for row in rows)
    assert len(sizes) < len(rows) / 10
    shares_genre = [
        bool(genres[a.artist_name] & genres[b.artist_name])
        for a, b in combinations([row for row in rows if row.artist_name in genres], 2)
        if a[2] == b[2]
    ]
    assert np.mean(shares_genre) > 0.6
