"""Graph algorithms implemented as iterative joins. Edges have `source` and `target` columns.

Intermediate results are checkpointed to shared storage, so losing an executor costs at most a few
iterations. High-degree nodes are salted across tasks like any other hot key.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from listenlake.operators.ranking import top_ranked
from listenlake.operators.skew import HotKeys, find_hot_keys, salted_join
from listenlake.scratch import materialize, materialize_with_metrics

# An iteration is cheap compared with writing its result, so run several between checkpoints.
CHECKPOINT_INTERVAL = 5


def to_bidirectional_edges(
    pairs: DataFrame, left_col: str, right_col: str, *extra_cols: str
) -> DataFrame:
    """Emit an edge in each direction for every pair, in a single pass over `pairs`."""

    def make_edge(source: str, target: str) -> Column:
        return struct(col(source).alias("source"), col(target).alias("target"))

    return pairs.select(
        inline(array(make_edge(left_col, right_col), make_edge(right_col, left_col))),
        *extra_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` that has an edge to another node with a `component` (a member's id).

    Each iteration merges every node into the one with the lowest hash among itself and its
    neighbours. This shrinks any graph by a constant factor, so even a long chain needs only
    O(log n) iterations (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    merges = []
    for iteration in count():
        adjacency = to_bidirectional_edges(
            edges.filter("source != target"), "source", "target"
        )
        adjacency, metrics = materialize_with_metrics(
            adjacency.distinct(), rows=F.count("*")
        )
        if not metrics["rows"]:
            break
        hashed_source, hashed_target = (
            struct(
                xxhash64(lit(iteration), endpoint).alias("hash"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("source", "target")
        )
        representative = F.min(least(hashed_source, hashed_target))["node"].alias(
            "component"
        )
        labels = materialize(
            adjacency.groupBy(col("source").alias("node")).agg(representative)
        )
        merges.append(labels)
        edges = _relabel_endpoints(
            adjacency.filter("source < target"),
            labels,
            find_hot_keys(adjacency, "source"),
        )
    if not merges:
        return adjacency.toDF("node", "component")
    return reduce(_compose_merges, reversed(merges))


def _relabel_endpoints(
    edges: DataFrame, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    for endpoint in ("source", "target"):
        labelled = replace(hot_keys, on=(endpoint,)).join(
            edges, labels.withColumnRenamed("node", endpoint)
        )
        edges = labelled.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the nodes of an `earlier` merge to their final components after all `later` merges."""
    joined = salted_join(
        earlier, later.toDF("component", "final"), ["component"], "left"
    )
    composed = joined.select("node", coalesce("final", "component").alias("component"))
    return materialize(composed)


def hop_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the shortest distance in `hops` to every `node` reachable from `start_nodes`.

    `edges` must be distinct and bidirectional. Shortcut edges traverse a chain of length n in
    O(log n) iterations, and only nodes whose distance just improved are expanded further.
    """
    self_loops = edges.select(
        "source", col("source").alias("target"), lit(0)
    ).distinct()
    weighted_edges = edges.select("source", "target", lit(1).alias("length"))
    weighted_edges = materialize(
        reduce(DataFrame.union, [self_loops, *_chain_shortcuts(edges)], weighted_edges)
    )
    hot_keys = find_hot_keys(weighted_edges, "source")
    distances = frontier = materialize(
        start_nodes.toDF("source").withColumn("hops", lit(0))
    )
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            by_target = hot_keys.join(weighted_edges, frontier).groupBy(
                col("target").alias("source")
            )
            frontier = by_target.agg(F.min(col("hops") + col("length")).alias("hops"))
        updated = distances.join(
            frontier.toDF("source", "new"), "source", "full"
        ).select(
            "source",
            least("hops", "new").alias("hops"),
            coalesce(col("new") < col("hops"), isnull("hops")).alias("closer"),
        )
        updated, metrics = materialize_with_metrics(updated, closer=count_if("closer"))
        distances = updated.drop("closer")
        frontier = updated.filter("closer").drop("closer")
        if not metrics["closer"]:
            return distances.toDF("node", "hops")


def _chain_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcuts (`source`, `target`, `length`) of 2, 4, 8, ... edges through degree-2 nodes.

    Each path tracks its second and penultimate nodes to prevent backtracking, and its minimum node
    to avoid traversing a cycle more than once.
    """
    chain_nodes = edges.groupBy("source").agg(
        F.min("target"), F.max("target"), F.count("*")
    )
    chain_nodes = chain_nodes.toDF("source", "one", "other", "degree").filter(
        "degree = 2"
    )
    out_edges = chain_nodes.select(
        "source", explode(array("one", "other")).alias("target")
    )
    paths = out_edges.join(
        chain_nodes.select(col("source").alias("target")), "target"
    ).withColumns(
        {
            "length": lit(1),
            "second": col("target"),
            "last_but_one": col("source"),
            "least": col("source"),
        }
    )
    can_extend = expr(
        "a.target = b.source AND b.second != a.last_but_one AND a.least != b.least"
    )
    while True:
        doubled = paths.alias("a").join(paths.alias("b"), can_extend)
        paths, metrics = materialize_with_metrics(
            doubled.selectExpr(
                "a.source",
                "b.target",
                "2 * a.length AS length",
                "a.second",
                "b.last_but_one",
                "least(a.least, b.least) AS least",
            ),
            paths=F.count("*"),
        )
        if not metrics["paths"]:
            return
        yield paths.select("source", "target", "length")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return the PageRank `score` of every `node`, accurate to within a relative `tolerance`.

    Edges are followed in proportion to their `weight`, and dangling nodes teleport uniformly.
    Teleportation adds the same amount to every node, so it only scales the solution and `teleport`
    can stay fixed between checkpoints. Once no score changes by more than a fraction of `teleport`
    in one iteration, that fraction bounds each relative error. Normalising at most doubles it.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    hot_keys = find_hot_keys(edges, "source")
    transition_prob = (damping * col("weight") / col("outflow")).alias("share")
    transitions = materialize(
        hot_keys.join(edges, out_weights).select("source", "target", transition_prob)
    )
    teleport_prob = when(isnull("outflow"), 1.0).otherwise(1 - damping).alias("jumps")
    metric_exprs = {"total": F.sum("score"), "jump": avg(col("jumps") * col("score"))}
    initial = nodes.toDF("source").join(out_weights, "source", "left")
    nodes, metrics = materialize_with_metrics(
        initial.select("source", teleport_prob, lit(1.0).alias("score")), **metric_exprs
    )

    def update_scores(scores: DataFrame, teleport: float) -> DataFrame:
        contributions = hot_keys.join(
            transitions, scores.select("source", "score")
        ).select("target", lit(0.0), col("share") * col("score"))
        by_node = (
            nodes.withColumn("score", lit(teleport))
            .union(contributions)
            .groupBy("source")
        )
        return by_node.agg(F.max("jumps").alias("jumps"), F.sum("score").alias("score"))

    scores, converged = nodes, not metrics["total"]
    while not converged:
        teleport = metrics["jump"]
        for _ in range(CHECKPOINT_INTERVAL):
            previous, scores = scores, update_scores(scores, teleport)
        compared = scores.join(
            previous.select("source", col("score").alias("before")), "source"
        )
        max_delta = F.max(F.abs(col("score") - col("before")))
        scores, metrics = materialize_with_metrics(
            compared, moved=max_delta, **metric_exprs
        )
        converged = metrics["moved"] <= teleport * tolerance / (2 + tolerance)
    return scores.select("source", col("score") / lit(metrics["total"])).toDF(
        "node", "score"
    )


def bipartite_communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Assign a `community` to each `target` in a bipartite graph whose edges have a `weight`.

    The two sides are updated alternately. Each node joins the community where its edge weight most
    exceeds the expected weight, until modularity improves by less than `min_gain` (Barber, 2007).
    Each pass is linear in the number of edges, because a node's neighbours are never paired.

    Communities with only one remaining target are dissolved. If that target has no connection to
    another community, it is omitted from the result.
    """
    edges, graph_metrics = materialize_with_metrics(edges, weight=F.sum("weight"))
    hot_keys = {side: find_hot_keys(edges, side) for side in ("source", "target")}
    degrees = {
        side: edges.groupBy(side).agg(F.sum("weight").alias("degree"))
        for side in hot_keys
    }

    def assign_communities(
        side: str, other_labels: DataFrame, min_members: int = 1
    ) -> tuple[DataFrame, float]:
        other_side = other_labels.columns[0]
        communities = other_labels.groupBy("community").agg(
            F.sum("degree").alias("volume"), F.count("*").alias("members")
        )
        candidates = salted_join(
            other_labels.select(other_side, "community"),
            communities.filter(col("members") >= min_members),
            ["community"],
        )
        grouped_edges = (
            hot_keys[other_side]
            .join(edges, candidates)
            .groupBy(side, "community", "volume")
        )
        weights = hot_keys[side].join(
            grouped_edges.agg(F.sum("weight").alias("weight")), degrees[side]
        )
        expected_weight = col("degree") / graph_metrics["weight"] * col("volume")
        best = (
            weights.withColumn(
                "gain", (col("weight") - expected_weight) / graph_metrics["weight"]
            )
            .groupBy(side, "degree")
            .agg(top_ranked("gain", "community").alias("best"))
        )
        labels, metrics = materialize_with_metrics(
            best.select(side, "degree", "best.*"), gain=F.sum("gain")
        )
        return labels, metrics["gain"] or 0.0

    # Every target starts as a singleton community, so the first pass must not dissolve singletons.
    targets, min_members = degrees["target"].withColumn("community", col("target")), 1
    gain = min_gain
    while graph_metrics["weight"] and gain >= min_gain:
        sources, modularity_before = assign_communities("source", targets, min_members)
        targets, modularity_after = assign_communities("target", sources)
        gain, min_members = modularity_after - modularity_before, 2
    return targets.select("target", "community")
