"""Collaborative filtering recommendations for baskets (listeners or playlists).

Baskets are never compared pairwise. Each is assigned to a few clusters, keyed by its lowest-hashing
items, so baskets with more overlap are more likely to share a cluster (MinHash clustering; Das et
al., 2007). An item's score is the sum of its shares (weighted frequencies) in the basket's
clusters, plus its global share.

Each basket reads its clusters' items in pages, in descending order of share, and stops once no
unread item can reach its top k (Fagin, Lotem and Naor, 2001). The result is the same as scoring
every item for every basket. Pages are joined to baskets as arrays, and only the remaining top-k
candidates are exploded back into rows.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    pmod,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from listenlake.functions.tracks import is_song
from listenlake.operators.ranking import top_k
from listenlake.operators.skew import find_hot_keys, salted_join
from listenlake.schemas import (
    BIGINT,
    DOUBLE,
    BOOLEAN,
    PLAYLIST_KEY,
    SONG_KEY,
    build_struct,
)
from listenlake.scratch import materialize, materialize_with_metrics
from listenlake.workers import distribute_package

# The cluster that every basket belongs to.
GLOBAL_CLUSTER = 0

# Minimum share on the first page. Each subsequent page divides this threshold by PAGE_STEP.
FIRST_PAGE_SHARE = 1 / 12
PAGE_STEP = 6

# Even the highest global shares shrink as the catalogue grows. To avoid deep pagination, the top
# CHART_ITEMS * k global items are placed no later than page CHART_PAGE (zero-based).
CHART_ITEMS = 4
CHART_PAGE = 2

# Larger than any rounding error in a score.
SCORE_TOLERANCE = 1e-8

# A search covers one slice of the catalogue for one basket. Only very large baskets have several.
SEARCH_SCHEMA = build_struct(basket=BIGINT, slice=BIGINT)

# `is_open` marks a search that needs more pages. Otherwise, `items` holds its top-k candidates,
# `shares` their partial scores, and `clusters` the clusters with unread pages.
SEARCH_RESULT_SCHEMA = build_struct(
    SEARCH_SCHEMA,
    is_open=BOOLEAN,
    items=ArrayType(BIGINT),
    shares=ArrayType(DOUBLE),
    clusters=ArrayType(BIGINT),
)


def recommend_songs(plays: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the top `k` songs in `plays` that each listener has not played, ranked by score."""
    interactions = (
        plays.where(is_song())
        .groupBy(col("listener_id").alias("basket"), struct(*SONG_KEY).alias("item"))
        .agg(count("*").alias("strength"))
    )
    recommendations = recommend(interactions, k).withColumnRenamed(
        "basket", "listener_id"
    )
    return recommendations.select("listener_id", "rank", "item.*", "score")


def continue_playlists(playlist_tracks: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the top `k` tracks from other playlists for each playlist, ranked by score."""
    interactions = playlist_tracks.dropna(subset="track_id").select(
        struct(*PLAYLIST_KEY).alias("basket"),
        col("track_id").alias("item"),
        lit(1).alias("strength"),
    )
    recommendations = recommend(interactions.distinct(), k).withColumnRenamed(
        "item", "track_id"
    )
    return recommendations.select("basket.*", "rank", "track_id", "score")


def get_last_added_tracks(playlist_tracks: DataFrame, min_tracks: int = 5) -> DataFrame:
    """Return the last track added to each playlist with at least `min_tracks`, as a holdout set."""
    tracks = (
        playlist_tracks.dropna(subset="track_id")
        .groupBy(*PLAYLIST_KEY, "track_id")
        .agg(F.min("added_at").alias("added_at"))
    )
    latest_track = max_by("track_id", struct("added_at", "track_id")).alias("track_id")
    playlists = tracks.groupBy(*PLAYLIST_KEY).agg(
        latest_track, count("*").alias("tracks")
    )
    return playlists.where(col("tracks") >= min_tracks).drop("tracks")


def backtest_playlists(playlist_tracks: DataFrame, k: int = 10) -> DataFrame:
    """Generate recommendations for each playlist with its last added track held out."""
    join_keys = [*PLAYLIST_KEY, "track_id"]
    holdout = materialize(get_last_added_tracks(playlist_tracks))
    training = salted_join(
        playlist_tracks.select(*join_keys), holdout, join_keys, "left_anti"
    )
    return continue_playlists(training, k).join(
        holdout, list(PLAYLIST_KEY), "left_semi"
    )


def recommend(
    interactions: DataFrame, k: int, clusters_per_basket: int = 16
) -> DataFrame:
    """Return the top `k` items not already in each basket, or fewer if no more exist.

    `interactions` has one row per `basket` and `item`, with a positive `strength`. IDs are
    processed as 64-bit hashes; a collision only merges the interactions of the colliding IDs.
    `clusters_per_basket` is the MinHash signature length. All of a basket's interactions contribute
    to each of its clusters.
    """
    interactions = materialize(interactions)
    hashed = interactions.withColumns(
        {name: xxhash64(name) for name in ("basket", "item")}
    )
    top_items = materialize(
        top_k_unseen_items(hashed, *cluster_baskets(hashed, clusters_per_basket), k)
    )
    basket_lookup = (
        interactions.select(xxhash64("basket"), "basket")
        .distinct()
        .toDF("basket", "whose")
    )
    item_lookup = (
        interactions.groupBy(xxhash64("item")).agg(F.min("item")).toDF("item", "what")
    )
    with_original_ids = salted_join(top_items, item_lookup, ["item"]).join(
        basket_lookup, "basket"
    )
    return with_original_ids.select("whose", "rank", "what", "score").toDF(
        *top_items.columns
    )


def cluster_baskets(
    interactions: DataFrame, clusters_per_basket: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `clusters` of each `basket`, and the `share` of each `item` in each `cluster`.

    A share is the weighted fraction of the cluster's baskets that contain the item, shrunk towards
    zero for small clusters. Larger baskets get lower weights. Singleton clusters are dropped,
    except for the global cluster.
    """
    sampling_key = log((pmod("item", 2**32) + 0.5) / 2**32) / col("strength")
    signatures = top_k(
        interactions, ["basket"], sampling_key, ["item"], clusters_per_basket
    )
    cluster_ids = array_append(
        collect_list("item"), lit(GLOBAL_CLUSTER).cast("long")
    ).alias("clusters")
    basket_weights = interactions.groupBy("basket").agg(
        (1 / sqrt(count("*"))).alias("voice")
    )
    baskets = materialize(
        signatures.groupBy("basket").agg(cluster_ids).join(basket_weights, "basket")
    )
    memberships = baskets.select("basket", _explode_clusters(), "voice")
    clusters = (
        memberships.groupBy("cluster")
        .agg(F.sum("voice").alias("voices"), count("*").alias("baskets"))
        .where((col("baskets") > 1) | (col("cluster") == GLOBAL_CLUSTER))
    )
    contribution = struct(
        "cluster", (col("voice") / (col("voices") + 1)).alias("share")
    )
    contributions = materialize(
        salted_join(memberships, clusters, ["cluster"])
        .groupBy("basket")
        .agg(collect_list(contribution).alias("votes"))
    )
    item_shares = (
        salted_join(interactions, contributions, ["basket"])
        .select("item", inline("votes"))
        .groupBy("cluster", "item")
        .agg(F.sum("share").alias("share"))
    )
    return contributions.select(
        "basket", col("votes.cluster").alias("clusters")
    ), materialize(item_shares)


def top_k_unseen_items(
    interactions: DataFrame, baskets: DataFrame, item_shares: DataFrame, k: int
) -> DataFrame:
    """Return each basket's top `k` items by total share, excluding those in its `interactions`."""
    distribute_package(interactions.sparkSession)
    item_shares = item_shares.withColumn("page", _page(item_shares, k))
    pages = materialize(_paginate_cluster_items(item_shares))
    searches = materialize(_build_searches(interactions, baskets))
    candidates, page, active_pages = [], 0, pages
    while True:
        results, metrics = materialize_with_metrics(
            _read_pages(searches, active_pages, page, k), searches=count_if("is_open")
        )
        candidates.append(results.withColumn("last_page", lit(page)))
        if not metrics["searches"]:
            break
        searches = materialize(
            searches.join(results.where("is_open"), SEARCH_SCHEMA.names, "left_semi")
        )
        clusters = materialize(searches.select(_explode_clusters()).distinct())
        page = page + 1
        active_pages = pages.join(clusters, "cluster", "left_semi")
    exploded_items = inline(arrays_zip("items", "shares")).alias("item", "share")
    candidates = reduce(DataFrame.union, candidates).select("*", exploded_items)
    lookup_keys = candidates.select("basket", "item", "last_page", _explode_clusters())
    candidate_shares = salted_join(
        lookup_keys, item_shares.where("page > 0"), ["cluster", "item"]
    )
    scores = (
        candidates.select("basket", "item", "share")
        .union(
            candidate_shares.where("page > last_page").select("basket", "item", "share")
        )
        .groupBy("basket", "item")
        .agg(F.sum("share").alias("score"))
    )
    return top_k(
        scores.withColumn("score", _round_score("score")),
        ["basket"],
        "score",
        ["item"],
        k,
    )


def _page(item_shares: DataFrame, k: int) -> Column:
    """Return an item's page number within its cluster, based on its share."""
    is_global = col("cluster") == GLOBAL_CLUSTER
    top_global_items = (
        item_shares.where(is_global).orderBy(desc("share")).limit(CHART_ITEMS * k)
    )
    is_top_global = is_global & (
        col("share") >= top_global_items.agg(F.min("share")).first()[0]
    )
    page = greatest(
        ceil(log(float(PAGE_STEP), FIRST_PAGE_SHARE / col("share"))), lit(0)
    )
    return least(page, when(is_top_global, CHART_PAGE))


def _paginate_cluster_items(item_shares: DataFrame) -> DataFrame:
    """Collect `items` and `shares` per cluster and page, splitting oversized pages across rows."""
    hot_pages = find_hot_keys(item_shares, "cluster", "page")
    # A constant in the partition key would cause an extra shuffle for the aggregation.
    group_keys = hot_pages.on if hot_pages.parts is None else (*hot_pages.on, "_part")
    return (
        hot_pages.deal(item_shares)
        .repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(struct("share", "item")), asc=False).alias("held"))
        .select("cluster", "page", "held.item", "held.share", col("held")[0]["share"])
        .toDF("cluster", "page", "items", "shares", "top_share")
    )


def _build_searches(interactions: DataFrame, baskets: DataFrame) -> DataFrame:
    """Build one row per basket and slice, with `clusters`, `slices` count and existing `items`."""
    hot_baskets = find_hot_keys(interactions, "basket")
    existing_items = (
        hot_baskets.with_parts(interactions)
        .groupBy("basket", pmod("item", "_parts").alias("slice"))
        .agg(collect_list("item").alias("items"))
    )
    slice_id = explode(sequence(lit(0), col("_parts") - 1)).alias("slice")
    searches = hot_baskets.with_parts(baskets).select(
        "basket", slice_id, "_parts", "clusters"
    )
    return searches.withColumnRenamed("_parts", "slices").join(
        existing_items, SEARCH_SCHEMA.names, "left"
    )


def _read_pages(
    searches: DataFrame, pages: DataFrame, last_page: int, k: int
) -> DataFrame:
    """Evaluate each search on pages up to `last_page`, returning `SEARCH_RESULT_SCHEMA` rows."""

    def evaluate_group(rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_evaluate_search(rows, k)], schema)

    schema = to_arrow_schema(SEARCH_RESULT_SCHEMA)
    is_read = col("page") <= last_page
    unread_bounds = (
        pages.where(~is_read)
        .groupBy("cluster")
        .agg(F.max("top_share").alias("next_share"))
    )
    read_pages = pages.where(is_read).select("cluster", "items", "shares")
    memberships = searches.select(*SEARCH_SCHEMA.names, _explode_clusters())
    hot_clusters = find_hot_keys(
        memberships, "cluster", weight=int(PAGE_STEP**last_page / FIRST_PAGE_SHARE)
    )
    return (
        hot_clusters.join(
            memberships, read_pages.unionByName(unread_bounds, allowMissingColumns=True)
        )
        .unionByName(searches.drop("clusters"), allowMissingColumns=True)
        .groupBy(*SEARCH_SCHEMA.names)
        .applyInArrow(evaluate_group, SEARCH_RESULT_SCHEMA)
    )


def _evaluate_search(rows: pa.Table, k: int) -> dict:
    """Check whether a search can stop and, if so, select its top-k candidates.

    `rows` holds the search row, the pages read, and each cluster's highest unread `next_share`.
    An unread item scores at most `unread_bound`. An item that has been read and is not in the
    basket scores at least its partial score, and at most `unread_bound` plus its `surplus`.
    """
    (search,) = rows.filter(rows["slices"].is_valid()).to_pylist()
    cluster_shares = zip(rows["cluster"].to_pylist(), rows["next_share"].to_pylist())
    next_shares = {
        cluster: share for cluster, share in cluster_shares if share is not None
    }
    pages = rows.filter(rows["shares"].is_valid())
    items, shares = (pages[name].combine_chunks() for name in ("items", "shares"))
    cluster_bounds = [
        next_shares.get(cluster, 0.0) for cluster in pages["cluster"].to_pylist()
    ]
    cluster_bounds = np.repeat(cluster_bounds, items.value_lengths().to_numpy())
    items, shares = items.flatten().to_numpy(), shares.flatten().to_numpy()

    existing_items = np.array(search["items"] or [], np.int64)
    is_eligible = (items % search["slices"] == search["slice"]) & ~np.isin(
        items, existing_items
    )
    unique_items, inverse = np.unique(items[is_eligible], return_inverse=True)
    partial_scores, surplus = (
        np.bincount(inverse, weights[is_eligible])
        for weights in (shares, shares - cluster_bounds)
    )
    unread_bound = sum(next_shares.values())
    threshold = (
        np.sort(partial_scores)[-k] - SCORE_TOLERANCE
        if 0 < k <= len(unique_items)
        else 0
    )
    is_open = bool(unread_bound > 0 and unread_bound >= threshold)
    is_candidate = (unread_bound + surplus >= threshold) & (not is_open)
    candidates = {
        "items": unique_items[is_candidate].tolist(),
        "shares": partial_scores[is_candidate].tolist(),
    }
    return search | candidates | {"is_open": is_open, "clusters": list(next_shares)}


def _explode_clusters() -> Column:
    return explode("clusters").alias("cluster")


def _round_score(total: str) -> Column:
    """Round a score to nine decimal places so that summation order does not affect ties."""
    return (rint(col(total) * 1e9) / 1e9).alias(total)
