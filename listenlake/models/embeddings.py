"""Song embeddings that place songs played in similar contexts close together.

Each song is initialized with a random vector, then iteratively updated to the weighted mean of the
songs played directly before and after it (fast random projection; Chen et al., 2019). Unlike
Word2Vec, no single machine holds the vocabulary: each iteration is a join and a sum.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    bit_get,
    col,
    count,
    expr,
    greatest,
    lit,
    log1p,
    sequence,
    sqrt,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from listenlake.functions.tracks import is_song
from listenlake.operators.graphs import to_bidirectional_edges
from listenlake.operators.sessions import count_transitions
from listenlake.operators.skew import HotKeys, find_hot_keys
from listenlake.schemas import SONG_KEY
from listenlake.scratch import materialize, materialize_with_metrics

# Random initialization uses one bit of the song's 64-bit hash per dimension.
MAX_DIMENSIONS = 64


def song_embeddings(
    plays: DataFrame, dimensions: int = 32, steps: int = 5
) -> DataFrame:
    """Return each song with its `plays` count and a unit `vector` for dot-product similarity.

    A song that never shares a session with another keeps its random initial vector, so it has no
    close neighbours.
    """
    if not 0 < dimensions <= MAX_DIMENSIONS:
        raise ValueError(f"dimensions must be from 1 to {MAX_DIMENSIONS}")
    songs = materialize(
        plays.filter(is_song())
        .groupBy(*SONG_KEY)
        .agg(count("*").alias("plays"), xxhash64(*SONG_KEY).alias("source"))
    )
    edges, hot_keys = _build_context_edges(plays, songs)
    initial_vector = transform(
        sequence(lit(0), lit(dimensions - 1)),
        lambda bit: 2 * bit_get("source", bit) - 1,
    )
    weighted_sum = array(
        *[expr(f"sum(weight * vector[{i}])") for i in range(dimensions)]
    )
    vectors = songs.select("source", initial_vector.alias("vector"))
    for _ in range(steps):
        messages = hot_keys.join(edges, _normalize_vectors(vectors))
        vectors = messages.groupBy(col("target").alias("source")).agg(
            weighted_sum.alias("vector")
        )
    return songs.join(_normalize_vectors(vectors), "source").drop("source")


def _build_context_edges(
    plays: DataFrame, songs: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Return the edges between consecutive songs, including self-loops, and their hot keys.

    `weight` is log(1 + lift), where lift is the ratio of observed co-occurrences to those expected
    from popularity alone. This stops popular songs from dominating every embedding.
    """
    hashed_transitions = count_transitions(plays, SONG_KEY).select(
        xxhash64("source").alias("a"), xxhash64("target").alias("b"), "transitions"
    )
    cooccurrences, metrics = materialize_with_metrics(
        to_bidirectional_edges(hashed_transitions, "a", "b", "transitions")
        .groupBy("source", "target")
        .agg(F.sum("transitions").alias("meetings")),
        total=zeroifnull(F.sum("meetings")),
    )
    hot_keys = find_hot_keys(cooccurrences, "source")
    totals = cooccurrences.groupBy("source").agg(F.sum("meetings"))
    for endpoint in ("source", "target"):
        cooccurrences = replace(hot_keys, on=(endpoint,)).join(
            cooccurrences, totals.toDF(endpoint, f"{endpoint}_total")
        )
    lift = (
        col("meetings") / col("source_total") * metrics["total"] / col("target_total")
    )
    edges = cooccurrences.select("source", "target", log1p(lift).alias("weight"))
    return (
        materialize(edges.union(songs.select("source", "source", lit(1.0)))),
        hot_keys,
    )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    def add_square(acc: Column, x: Column) -> Column:
        return acc + x * x

    norm = greatest(sqrt(aggregate("vector", lit(0.0), add_square)), lit(1e-12))
    # Referencing the norm directly inside the lambda would recompute it for every element.
    norms = array_repeat(norm, array_size("vector"))
    normalized = zip_with(
        "vector", norms, lambda x, divisor: (x / divisor).cast("float")
    )
    return vectors.withColumn("vector", normalized)
