"""Exact top-k nearest neighbour search over sets, by Jaccard similarity.

A member of n sets produces n * n pairs, so only rare (`narrow`) members are fully self-joined.
Those pairs, plus a few candidates from signatures of the frequent (`broad`) members, give each set
a pruning threshold (`bar`): a lower bound on its k-th highest similarity. Frequent members are
counted only for candidate pairs, and probed only where a neighbour that shares no rare members
could still meet the threshold.

The probe compares bitmaps inside the join, so pairs below the threshold are never emitted. The
number of comparisons is still quadratic among sets that consist mostly of frequent members.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from listenlake.operators.cumulative import running_total
from listenlake.operators.graphs import to_bidirectional_edges
from listenlake.operators.overlap import descending_frequency_band, jaccard
from listenlake.operators.ranking import top_k
from listenlake.operators.signatures import (
    symmetric_difference_lower_bound,
    compute_set_signatures,
)
from listenlake.operators.skew import find_hot_keys, salted_join, tiled_self_join
from listenlake.scratch import materialize, materialize_with_metrics

# Candidates are indexed by set size on a log scale, with this many classes per doubling.
SIZE_CLASSES = 4


def top_k_similar_sets(
    members: DataFrame, k: int, min_shared: int, broad_above: int
) -> DataFrame:
    """Return the `k` most similar sets (`partner`) per `set` with at least `min_shared` overlap.

    Members of more than `broad_above` sets count as frequent. This cutoff affects only performance.
    """
    members = materialize(members.select("set", "member").distinct())
    with_frequency = salted_join(members, members.groupBy("member").count(), ["member"])
    is_frequent = col("count") > broad_above
    entry = struct(
        "set", count("*").alias("size"), count_if(is_frequent).alias("broad")
    )
    sets = (
        with_frequency.groupBy("set")
        .agg(entry.alias("entry"))
        .filter(col("entry.size") >= min_shared)
    )
    entries = materialize(
        find_hot_keys(members, "set").join(with_frequency, sets).drop("set")
    )
    frequent = entries.filter(is_frequent)
    eligible = frequent.filter(col("entry.broad") >= min_shared)
    signatures = materialize(compute_set_signatures(eligible, "entry"))

    rare_matches = tiled_self_join(entries.filter(~is_frequent), "member", "entry")
    rare_pairs = to_bidirectional_edges(
        rare_matches.groupBy("a", "b").count(), "a", "b", "count"
    )
    max_overlap = col("narrow") + least("a.broad", "b.broad")
    rare_pairs = materialize(
        rare_pairs.toDF("a", "b", "narrow").filter(max_overlap >= min_shared)
    )

    def rank_candidates(
        rare_candidates: DataFrame, frequent_candidates: DataFrame
    ) -> DataFrame:
        candidates = (
            rare_candidates.unionByName(frequent_candidates, allowMissingColumns=True)
            .groupBy("a", "b")
            .agg(zeroifnull(F.max("narrow")).alias("narrow"))
        )
        verified = _with_shared(materialize(candidates), frequent).filter(
            col("shared") >= min_shared
        )
        scored = verified.withColumn("similarity", _similarity(col("shared")))
        return top_k(scored, ["a"], "similarity", ["b.set"], k)

    seed_pairs = top_k(
        rare_pairs,
        ["a"],
        _similarity((col("narrow") + max_overlap) / 2),
        ["b.set"],
        3 * k,
    )
    thresholds = rank_candidates(seed_pairs, _bucket_candidates(signatures, k)).filter(
        col("rank") == k
    )
    thresholds = materialize(thresholds.select("a", col("similarity").alias("bar")))
    may_meet_threshold = _similarity(max_overlap) >= zeroifnull("bar")
    viable_pairs = salted_join(rare_pairs, thresholds, ["a"], "left").filter(
        may_meet_threshold
    )
    nearest = rank_candidates(
        viable_pairs,
        _frequent_member_candidates(eligible, signatures, thresholds, k, min_shared),
    )
    return nearest.select(
        "a.set", "rank", col("b.set").alias("partner"), "shared", "similarity"
    )


def look_up(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Join `probes` to `postings` on `member` and `size_class`, salting hot keys to avoid skew."""
    # A few probes can produce many comparisons, so input size must not set the partition count.
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = find_hot_keys(postings, "member", "size_class", pairwise=True)
    return hot_keys.join(probes.repartition(num_partitions, "a"), postings)


def _bucket_candidates(signed: DataFrame, k: int) -> DataFrame:
    """Return the best candidates `b` for each set `a` from the smallest sets in its buckets."""
    bucketed = signed.select(explode("buckets").alias("bucket"), "entry", "bitmap")
    smallest_sets = top_k(
        bucketed, ["bucket"], -col("entry.size"), ["entry.set"], k + 1
    ).drop("rank")
    bucket_pairs = salted_join(
        bucketed.toDF("bucket", "a", "bitmap"),
        smallest_sets.toDF("bucket", "b", "their_bitmap"),
        ["bucket"],
    )
    upper_bounds = bucket_pairs.select(
        "a", "b", _similarity(_overlap_upper_bound()).alias("hope")
    )
    candidates = upper_bounds.filter("a.set != b.set").distinct()
    return top_k(candidates, ["a"], "hope", ["b.set"], 2 * k).select("a", "b")


def _frequent_member_candidates(
    broad: DataFrame, signed: DataFrame, thresholds: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return pairs where `b` could rank in the top `k` for `a` on frequent members alone.

    All sets are sorted in the same global order, most frequent member first. A pair is found via
    its last shared member, whose position in either set bounds the overlap. Sets with the same
    prefix up to that member overlap equally with `a`, so only the `k` smallest are needed, plus
    one in case `a` is among them.
    """
    positions = broad
    weights = {"place": lit(1), "head": xxhash64("member").cast("decimal(20)")}
    for name, weight in weights.items():
        positions = running_total(
            positions, ["entry"], descending_frequency_band(), ["member"], weight
        )
        positions = positions.withColumnRenamed("running", name).drop("total")
    positions = positions.filter(col("place") >= min_shared)
    positions, metrics = materialize_with_metrics(
        find_hot_keys(broad, "entry").join(positions, signed.drop("buckets")),
        largest=F.max("entry.size"),
    )
    smallest_sets = top_k(
        positions, ["member", "head"], -col("entry.size"), ["entry.set"], k + 1
    )
    postings = smallest_sets.select(
        "member", _size_class(col("entry.size")), "entry", "place", "bitmap"
    ).toDF("member", "size_class", "b", "their_place", "their_bitmap")

    size = col("a.size")
    position = col("place")
    threshold = zeroifnull("bar")
    max_size = least(
        try_divide(position, threshold) + position - size + 1, lit(metrics["largest"])
    )
    size_classes = sequence(
        _size_class(greatest(size * threshold - 1, lit(1))), _size_class(max_size)
    )
    probes = (
        salted_join(
            positions.withColumnRenamed("entry", "a"), thresholds, ["a"], "left"
        )
        .filter(position / size >= threshold)
        .select(
            "member",
            explode(size_classes).alias("size_class"),
            "a",
            "place",
            "bitmap",
            "bar",
        )
    )
    matches = look_up(probes, materialize(postings))
    may_meet_threshold = (
        _similarity(least("place", "their_place", _overlap_upper_bound())) >= threshold
    )
    return matches.filter(may_meet_threshold & (col("a.set") != col("b.set"))).select(
        "a", "b"
    )


def _with_shared(pairs: DataFrame, broad: DataFrame) -> DataFrame:
    """Count each pair's `shared` members, probing from the set with fewer frequent members."""
    a_has_fewer = col("a.broad") <= col("b.broad")
    sides = {
        "entry": when(a_has_fewer, col("a")).otherwise(col("b")),
        "other": when(a_has_fewer, col("b.set")).otherwise(col("a.set")),
    }
    other_members = broad.select(col("entry.set").alias("other"), "member")
    probes = salted_join(
        broad.select("entry", "member"), pairs.withColumns(sides), ["entry"]
    )
    matches = probes.join(other_members, ["other", "member"], "left_semi").select(
        "a", "b", lit(1)
    )
    partial_counts = pairs.select("a", "b", "narrow").union(matches)
    return partial_counts.groupBy("a", "b").agg(F.sum("narrow").alias("shared"))


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the number of frequent members shared by `a` and `b`."""
    return (
        col("a.broad")
        + col("b.broad")
        - symmetric_difference_lower_bound("bitmap", "their_bitmap")
    ) / 2


def _similarity(overlap: Column) -> Column:
    return jaccard(overlap, col("a.size"), col("b.size"))


def _size_class(size: Column) -> Column:
    return floor(SIZE_CLASSES * log2(size))
