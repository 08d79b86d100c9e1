"""Exact set similarity join using Jaccard similarity.

Sets are represented as (`set`, `member`) rows and are never collected into a single row or task.
Two sets are compared only if they share a member, and prefix filtering excludes the most frequent
members from that join without losing any results.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from listenlake.operators.cumulative import running_total
from listenlake.operators.skew import find_hot_keys, salted_join, tiled_self_join
from listenlake.scratch import materialize

# When sorting a set, members of similar frequency are hashed across this many bands.
TIE_BANDS = 256


def jaccard(overlap: Column, size_a: Column, size_b: Column) -> Column:
    """Return the Jaccard similarity: intersection size divided by union size."""
    return overlap / (size_a + size_b - overlap)


def descending_frequency_band() -> Column:
    """Return the band of a `member` in a global ordering by descending frequency (`count`)."""
    rarity = -floor(4 * log2("count"))
    return rarity * TIE_BANDS + pmod(xxhash64("member"), TIE_BANDS)


def find_similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Find all set pairs `a` < `b` with at least `min_size` members and `threshold` similarity.

    Identical sets are deduplicated by a `content` fingerprint and searched once. Each pair
    includes its `shared` member count and its `similarity`.
    """
    members = materialize(members.select("set", "member").distinct())
    hashes = [
        bit_xor(xxhash64(lit(seed), "member")).alias(f"hash_{seed}") for seed in (1, 2)
    ]
    fingerprint = struct(count("*").alias("size"), *hashes).alias("content")
    sets = materialize(
        members.groupBy("set").agg(fingerprint).filter(col("content.size") >= min_size)
    )
    deduplicated = (
        salted_join(members, sets, ["set"]).select("content", "member").distinct()
    )
    frequencies = members.groupBy("member").count().filter("count > 1")
    shared_members = materialize(
        find_hot_keys(members, "member").join(deduplicated, frequencies)
    )

    candidates = _prefix_candidates(shared_members, Fraction(str(threshold)), min_size)
    postings = shared_members.select(col("content").alias("a"), "member")
    overlaps = (
        salted_join(postings, candidates, ["a"])
        .join(postings.withColumnRenamed("a", "b"), ["b", "member"], "left_semi")
        .groupBy("a", "b")
        .agg(count("*").alias("shared"))
    )
    duplicates = sets.groupBy("content").count().filter("count > 1")
    similar_pairs = (
        overlaps.union(duplicates.select("content", "content", "content.size"))
        .withColumn("similarity", jaccard(col("shared"), col("a.size"), col("b.size")))
        .filter(col("similarity") >= threshold)
    )
    return _expand_to_set_pairs(similar_pairs, sets)


def _prefix_candidates(
    shared_members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return candidate fingerprint pairs (`a`, `b`), a superset of those that meet `threshold`.

    All sets are sorted in the same global order, most frequent member first. If two sets must
    share n members, the last two shared members are at position n - 1 or later in both. Only those
    trailing, rare members are joined, and a pair needs two matches (prefix filtering; Xiao et al.,
    2008).
    """

    def multiply_ceil(ratio: Fraction, value: Column) -> Column:
        return ceil(value * ratio.numerator / ratio.denominator)

    def get_min_overlap(size_a: Column, size_b: Column) -> Column:
        return multiply_ceil(threshold / (1 + threshold), size_a + size_b)

    size = col("content.size")
    min_candidate_size = greatest(multiply_ceil(threshold, size), lit(min_size))
    rare_members = (
        running_total(
            shared_members, ["content"], descending_frequency_band(), ["member"], lit(1)
        )
        .filter(col("running") >= get_min_overlap(size, min_candidate_size) - 1)
        .select(
            "member", struct("content", col("running").alias("place")).alias("entry")
        )
    )
    sizes = col("a.content.size"), col("b.content.size")
    return (
        tiled_self_join(materialize(rare_members), "member", "entry")
        .withColumn("needed", get_min_overlap(*sizes))
        .filter(least(*sizes, col("a.place") + 1, col("b.place") + 1) >= col("needed"))
        .groupBy(col("a.content").alias("a"), col("b.content").alias("b"), "needed")
        .count()
        .filter(col("count") >= least("needed", lit(2)))
        .select("a", "b")
    )


def _expand_to_set_pairs(similar_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand fingerprint pairs into all pairs of sets with those fingerprints."""
    hot_keys = find_hot_keys(sets, "content", pairwise=True)
    pairs = similar_pairs.withColumn("are_copies", col("a") == col("b"))
    for side in ("a", "b"):
        side_sets = sets.withColumnRenamed("set", side)
        pairs = hot_keys.join(side_sets, pairs.withColumnRenamed(side, "content")).drop(
            "content"
        )
    return pairs.filter("a < b OR NOT are_copies").select(
        least("a", "b").alias("a"),
        greatest("a", "b").alias("b"),
        "shared",
        "similarity",
    )
