"""Listener segmentation by time-of-day listening patterns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    sqrt,
    when,
    zip_with,
)

from listenlake.functions.times import hour_of_day
from listenlake.scratch import materialize

HOURS = range(24)

Centroid = Sequence[float]


def listener_segments(
    plays: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each listener a k-means `segment` and compute their `distance` to its centroid.

    A profile is the fraction of a listener's plays in each UTC hour, so it is independent of play
    count. No segment is empty as long as there are at least `num_segments` distinct profiles.
    """
    hour = hour_of_day("played_at")
    hourly_shares = array(*[count_if(hour == h) / count("*") for h in HOURS])
    listeners = materialize(
        plays.groupBy("listener_id").agg(
            count("*").alias("plays"), hourly_shares.alias("profile")
        )
    )
    k = listeners.select("profile").distinct().limit(num_segments).count()
    if k > 1:
        features = listeners.withColumn("features", array_to_vector("profile"))
        k_means = KMeans(k=k, seed=seed, maxIter=100, predictionCol="segment")
        assignments = k_means.fit(features).transform(features).drop("features")
    else:
        assignments = listeners.withColumn("segment", lit(0))
    with_distances = _fill_empty_segments(assignments, num_segments)
    return with_distances.select("listener_id", "plays", "segment", "distance")


def _fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Fill each empty segment with the profile farthest from its centroid, and add `distance`."""
    while True:
        centroids = _compute_centroids(assignments)
        with_distances = assignments.withColumn(
            "distance", _distance_to_centroid(centroids, num_segments)
        )
        empty_segments = set(range(num_segments)) - set(centroids)
        farthest = (
            empty_segments
            and with_distances.filter("distance > 1e-9")
            .orderBy(desc("distance"))
            .first()
        )
        if not farthest:
            return with_distances
        should_reassign = col("profile") == lit(farthest["profile"])
        segment = when(should_reassign, min(empty_segments)).otherwise(col("segment"))
        assignments = materialize(assignments.withColumn("segment", segment))


def _compute_centroids(assignments: DataFrame) -> dict[int, Centroid]:
    means = array(*[avg(col("profile")[h]) for h in HOURS])
    return dict(assignments.groupBy("segment").agg(means).collect())


def _distance_to_centroid(centroids: dict[int, Centroid], num_segments: int) -> Column:
    centroid = get(
        lit([list(centroids.get(s, [0.0])) for s in range(num_segments)]),
        col("segment"),
    )
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
