"""Evaluate the models on held-out listening data and on sparse or degenerate inputs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from listenlake.models import embeddings, genres, recommend, segments, skips
from listenlake.plans import discovery, load_sql
from listenlake.scratch import materialize
from listenlake.sources.landing import ARTIST_LOOKUPS, HISTORY_EXPORT, read_feed
from listenlake.sources.warehouse import read_table
from listenlake.tables import PLAYS
from tests.building import (
    timestamp_at,
    make_export_record,
    make_df,
    make_play,
    make_response,
    values,
)
from tests.comparing import fetch_sql_rows

CUTOFF = f"TIMESTAMPTZ '{discovery.TRAINING_CUTOFF}'"


def group_rows(rows) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


def count_hits_vs_baseline(
    recommendations: list[tuple], train: dict, held_out: dict
) -> tuple[int, int]:
    """Validate (basket, rank, item, score) rows and count model and popularity baseline hits."""
    popularity = Counter(item for items in train.values() for item in items)
    popular_items = sorted(popularity, key=lambda item: (-popularity[item], item))
    hits = baseline_hits = 0
    for basket, rows in group_rows(
        (row[0], row[1:]) for row in sorted(recommendations)
    ).items():
        ranks, items, scores = zip(*rows)
        seen = set(train[basket])
        eligible = [item for item in popular_items if item not in seen]
        assert ranks == tuple(range(1, min(10, len(eligible)) + 1))
        assert len(set(items) & set(eligible)) == len(items)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
        hits += len(set(items) & set(held_out[basket]))
        baseline_hits += len(set(eligible[:10]) & set(held_out[basket]))
    return hits, baseline_hits


def test_song_recommendations_beat_popularity_baseline(spark, large_folder):
    def fetch_songs(predicate: str) -> dict:
        sql = f"SELECT DISTINCT listener_id, track_name, artist_name FROM plays WHERE {predicate}"
        return group_rows(
            (row[0], row[1:])
            for row in fetch_sql_rows(large_folder, sql)
            if None not in row
        )

    train = fetch_songs(f"played_at < {CUTOFF}")
    held_out = fetch_songs(f"played_at >= {CUTOFF}")
    rows = discovery.recommend_songs(spark, large_folder).collect()
    assert {row.listener_id for row in rows} == set(train)
    hits, baseline_hits = count_hits_vs_baseline(
        [(*r[:2], r[2:4], r[4]) for r in rows], train, held_out
    )
    assert hits > 1.2 * baseline_hits


def test_playlist_recommendations_beat_popularity_baseline(spark, large_folder):
    ordered_tracks_sql = """
        SELECT listener_id, playlist_id, track_id FROM playlist_tracks WHERE track_id IS NOT NULL
        GROUP BY ALL ORDER BY min(added_at) NULLS FIRST, track_id
    """
    train = group_rows(
        (row[:2], row[2]) for row in fetch_sql_rows(large_folder, ordered_tracks_sql)
    )
    held_out = {
        playlist: [tracks.pop()]
        for playlist, tracks in train.items()
        if len(tracks) >= 5
    }
    rows = discovery.continue_playlists(spark, large_folder).collect()
    assert {row[:2] for row in rows} == set(held_out)
    hits, baseline_hits = count_hits_vs_baseline(
        [(r[:2], *r[2:]) for r in rows], train, held_out
    )
    assert hits > 1.2 * baseline_hits


def test_paginated_top_k_matches_brute_force(spark):
    rng = random.Random(0)
    sizes = [*(rng.randint(1, 150) for _ in range(60)), 3000]
    seen = [{1 + int(600 * rng.random() ** 2) for _ in range(size)} for size in sizes]
    rows = [
        (basket, item, 1 + item % 3)
        for basket, items in enumerate(seen)
        for item in items
    ]
    interactions = materialize(
        spark.createDataFrame(rows, "basket long, item long, strength long")
    )
    baskets, cluster_profiles = recommend.cluster_baskets(
        interactions, clusters_per_basket=4
    )
    shares = group_rows(
        (row.cluster, (row.item, row.share)) for row in cluster_profiles.collect()
    )
    assert sum(len(items) > 300 for items in shares.values()) > 10
    expected = []
    for basket, clusters in sorted(baskets.collect()):
        scores = Counter()
        for item, share in (entry for cluster in clusters for entry in shares[cluster]):
            scores[item] += share
        ranked = sorted(
            (-round(scores[item], 9), item) for item in scores.keys() - seen[basket]
        )
        expected += [
            (basket, rank, item) for rank, (_, item) in enumerate(ranked[:10], start=1)
        ]
    result = recommend.top_k_unseen_items(interactions, baskets, cluster_profiles, k=10)
    assert values(result, "basket", "rank", "item") == expected


def test_pruned_candidates_are_not_materialized(spark, monkeypatch):
    def write_and_count(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        row_counts.append(spark.read.parquet(args[0]).count())

    interactions = spark.range(50).selectExpr("id AS basket", "id AS item")
    baskets = interactions.selectExpr(
        "basket", f"array({recommend.GLOBAL_CLUSTER}L) AS clusters"
    )
    profile_exprs = (
        f"{recommend.GLOBAL_CLUSTER}L AS cluster",
        "id AS item",
        "1 - id / 1000 AS share",
    )
    cluster_profiles = spark.range(400).selectExpr(*profile_exprs)
    original_write = DataFrameWriter.parquet
    row_counts = []
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    result = recommend.top_k_unseen_items(interactions, baskets, cluster_profiles, k=2)
    assert values(result.where("basket = 1"), "rank", "item") == [(1, 0), (2, 2)]
    assert max(row_counts) <= 400


def test_basket_without_neighbours_falls_back_to_popularity_in_few_reads(
    spark, monkeypatch
):
    def spy_read_pages(*args):
        read_calls.append(args)
        return original_read(*args)

    interactions = spark.range(1).selectExpr("id AS basket", "id AS item")
    baskets = interactions.selectExpr(
        "basket", f"array({recommend.GLOBAL_CLUSTER}L) AS clusters"
    )
    profile_exprs = (
        f"{recommend.GLOBAL_CLUSTER}L AS cluster",
        "id AS item",
        "1e-5 / (id + 1) AS share",
    )
    original_read = recommend._read_pages
    read_calls = []
    monkeypatch.setattr(recommend, "_read_pages", spy_read_pages)
    result = recommend.top_k_unseen_items(
        interactions, baskets, spark.range(100).selectExpr(*profile_exprs), k=2
    )
    assert values(result, "rank", "item") == [(1, 1), (2, 2)]
    assert len(read_calls) <= 3


def test_recommends_last_remaining_unplayed_songs(salting_spark):
    histories = {1: range(100), 2: range(97), 3: range(90), 4: [99]}
    rows = [
        make_play(n, f"{n:02}", listener)
        for listener, songs in histories.items()
        for n in songs
    ]
    rows.append(make_play(0, listener=5, artist_name=None))
    recommendations = recommend.recommend_songs(make_df(salting_spark, PLAYS, rows))
    songs = group_rows(values(recommendations, "listener_id", "track_name"))
    assert len(songs.pop(4)) == 10
    assert songs == {2: ["97", "98", "99"], 3: [str(n) for n in range(90, 100)]}


def test_skip_predictions_exceed_auc_threshold_on_held_out_plays(spark, large_folder):
    predictions = discovery.predict_skips(spark, large_folder).toArrow().to_pandas()
    held_out_count_sql = f"""
        SELECT count(*) FROM ({load_sql("export_records")})
        WHERE is_music AND skipped IS NOT NULL AND played_at >= {CUTOFF}
    """
    assert [(len(predictions),)] == fetch_sql_rows(large_folder, held_out_count_sql)
    assert predictions.probability.between(0, 1).all()
    n_skipped = predictions.skipped.sum()
    n_played = (~predictions.skipped).sum()
    u_statistic = (
        predictions.probability.rank()[predictions.skipped].sum()
        - n_skipped * (n_skipped + 1) / 2
    )
    assert u_statistic / (n_skipped * n_played) > 0.72


def test_held_out_labels_do_not_leak_into_skip_predictions(spark, small_folder):
    cutoff = lit(discovery.TRAINING_CUTOFF).cast("timestamp")
    examples = skips.build_skip_examples(read_feed(spark, small_folder, HISTORY_EXPORT))
    flipped = examples.withColumn(
        "skipped", col("skipped") == (col("played_at") < cutoff)
    )
    original_probs = values(skips.predict_skips(examples, cutoff), "probability")
    flipped_probs = values(skips.predict_skips(flipped, cutoff), "probability")
    assert original_probs == pytest.approx(flipped_probs, abs=1e-9)


@pytest.mark.parametrize(("earlier_plays", "probability"), [(0, 0.5), (8, 0.1)])
def test_skip_probability_is_constant_without_both_classes(
    spark, earlier_plays, probability
):
    records = [
        make_export_record(-n, listener_id=1, file_name="f", record_no=n, skipped=False)
        for n in range(earlier_plays + 1)
    ]
    examples = skips.build_skip_examples(make_df(spark, HISTORY_EXPORT, records * 2))
    assert values(
        skips.predict_skips(examples, lit(timestamp_at(0))), "probability"
    ) == [probability]


@pytest.mark.parametrize("folder", ["small_folder", "large_folder"])
def test_listeners_are_assigned_to_nearest_centroid(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = discovery.listener_segments(spark, folder).collect()
    play_hours_sql = "SELECT listener_id, hour(timezone('UTC', played_at)) FROM plays"
    hours = group_rows(fetch_sql_rows(folder, play_hours_sql))
    assert {row.listener_id: row.plays for row in rows} == {
        k: len(v) for k, v in hours.items()
    }
    profiles = np.array(
        [np.bincount(hours[r.listener_id], minlength=24) / r.plays for r in rows]
    )
    labels = np.array([row.segment for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == s].mean(axis=0) for s in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    assert (assigned_distances**2).sum() < 0.9 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(("hours", "used"), [([3, 3], 1), ([3] * 200 + [4, 5, 6], 4)])
def test_segment_count_is_limited_by_distinct_profiles(spark, hours, used):
    plays = make_df(
        spark, PLAYS, [make_play(60 * hour, listener=n) for n, hour in enumerate(hours)]
    )
    actual = set(values(segments.listener_segments(plays), "segment", "distance"))
    assert actual == {(segment, 0.0) for segment in range(used)}


def test_inferred_genres_exceed_accuracy_threshold(spark, large_folder):
    genres_sql = f"SELECT artist_id, body.genres FROM ({load_sql('latest_artists')})"
    known_genres = {
        a: set(tags or []) - {None, ""}
        for a, tags in fetch_sql_rows(large_folder, genres_sql)
    }
    rows = discovery.infer_artist_genres(spark, large_folder).collect()
    assert all(
        row.tagged == bool(known_genres.get(row.artist_id)) and row.genre
        for row in rows
    )
    assert (
        np.mean(
            [row.genre in known_genres[row.artist_id] for row in rows if row.tagged]
        )
        > 0.65
    )


@pytest.mark.parametrize(
    ("tags", "expected"),
    [
        ({"a": ["own"]}, {"a": None, "b": "own", "alone": "own"}),
        (
            {"a": ["x"], "b": ["y", ""], "alone": ["own"]},
            {"a": "y", "b": "x", "alone": "x"},
        ),
    ],
)
def test_genre_inference_excludes_artists_own_tags(spark, tags, expected):
    listens = [(1, "a"), (1, "a"), (1, ""), (1, "b"), (2, "alone"), (2, None)]
    plays = [
        make_play(n, listener=listener, primary_artist_id=a)
        for n, (listener, a) in enumerate(listens)
    ]
    lookups = [
        make_response(n, artist_id=a, body={"genres": tags[a]})
        for n, a in enumerate(tags)
    ]
    result = genres.infer_artist_genres(
        make_df(spark, PLAYS, plays), make_df(spark, ARTIST_LOOKUPS, lookups)
    )
    assert dict(values(result, "artist_id", "genre")) == expected


def test_song_embedding_is_closer_to_true_successor_than_random_successor(
    spark, large_folder
):
    is_train = col("played_at") < discovery.TRAINING_CUTOFF
    plays = read_table(spark, large_folder, PLAYS).where(is_train)
    vectors = {
        row[:2]: row.vector for row in embeddings.song_embeddings(plays).collect()
    }
    assert (
        len(vectors)
        == plays.select("track_name", "artist_name").dropna().distinct().count()
    )
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)
    held_out_sql = f"""
        SELECT track_name, artist_name, lead(track_name) OVER w, lead(artist_name) OVER w
        FROM plays WHERE played_at >= {CUTOFF}
        WINDOW w AS (PARTITION BY listener_id ORDER BY played_at, track_id)
    """
    transitions = [
        (row[:2], row[2:]) for row in fetch_sql_rows(large_folder, held_out_sql)
    ]
    valid_transitions = [
        (a, b) for a, b in transitions if a != b and a in vectors and b in vectors
    ]
    pairs = np.array([(vectors[a], vectors[b]) for a, b in valid_transitions])
    songs, successors = pairs[:, 0], pairs[:, 1]
    negatives = np.random.default_rng(0).permutation(successors)
    assert (
        np.mean((songs * successors).sum(axis=1) > (songs * negatives).sum(axis=1))
        > 0.75
    )
