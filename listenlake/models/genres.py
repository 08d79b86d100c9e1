"""Artist genre inference from the genres of consecutively played and co-credited artists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from listenlake.functions.tracks import split_list
from listenlake.operators.graphs import to_bidirectional_edges
from listenlake.operators.lookups import get_latest_successful
from listenlake.operators.ranking import top_ranked
from listenlake.operators.sequences import with_previous
from listenlake.operators.skew import salted_join
from listenlake.schemas import LISTEN_KEY
from listenlake.scratch import materialize, materialize_with_metrics

# Edge weight of a shared track credit, relative to one pair of consecutive plays.
CREDIT_WEIGHT = 2


def infer_artist_genres(plays: DataFrame, artist_lookups: DataFrame) -> DataFrame:
    """Predict a `genre` for each primary artist and flag those with known genres as `tagged`.

    Neighbours vote with their known genres, and high-degree neighbours are down-weighted. An
    artist's own genres are excluded from their prediction, so tagged artists can be used to
    measure accuracy.
    """
    plays = plays.withColumnRenamed("primary_artist_id", "artist_id").filter(
        "artist_id != ''"
    )
    known_genres = array_distinct(
        F.filter("body.genres", lambda genre: genre != "")
    ).alias("known")
    artists, metrics = materialize_with_metrics(
        plays.select("artist_id")
        .distinct()
        .join(
            get_latest_successful(artist_lookups, ["artist_id"], known_genres),
            "artist_id",
            "left",
        )
        .select("artist_id", coalesce("known", array()).alias("known")),
        most_genres=zeroifnull(F.max(array_size("known"))),
    )
    edges = materialize(_build_artist_edges(plays))
    neighbours = (
        edges.groupBy("source")
        .agg(F.sum("weight").alias("degree"))
        .join(artists.withColumnRenamed("artist_id", "source"), "source")
    )
    # Use integer votes so that the sum does not depend on aggregation order.
    vote = F.round(1e6 * col("weight") / sqrt("degree")).cast("bigint")
    top_genres = (
        salted_join(edges, neighbours, ["source"])
        .withColumn("genre", explode("known"))
        .groupBy(col("target").alias("artist_id"), "genre")
        .agg(F.sum(vote).alias("votes"))
        .groupBy("artist_id")
        .agg(top_ranked("votes", "genre")["genre"].alias("elected"))
    )
    return (
        artists.withColumn(
            "commonest", _most_common_genres(artists, metrics["most_genres"] + 1)
        )
        .join(top_genres, "artist_id", "left")
        .select(
            "artist_id",
            (array_size("known") > 0).alias("tagged"),
            coalesce("elected", _leave_one_out_top_genre()).alias("genre"),
        )
    )


def _build_artist_edges(plays: DataFrame) -> DataFrame:
    """Build weighted edges between artists played consecutively or credited on the same track."""
    consecutive_pairs = with_previous(
        plays.select(*LISTEN_KEY, "artist_id"), ["artist_id"]
    ).select(
        "artist_id", col("previous.artist_id").alias("other"), lit(1).alias("weight")
    )
    credit_pairs = (
        plays.select("track_id", "artist_id", "artist_ids")
        .distinct()
        .select("artist_id", explode(split_list("artist_ids")), lit(CREDIT_WEIGHT))
    )
    pairs = consecutive_pairs.union(credit_pairs).filter("artist_id != other")
    edges = to_bidirectional_edges(pairs, "artist_id", "other", "weight")
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _most_common_genres(artists: DataFrame, limit: int) -> Column:
    """Return a scalar subquery with an array of the top `limit` genres and their counts.

    `limit` must exceed the number of genres of any single artist.
    """
    counts = artists.select(explode("known").alias("genre")).groupBy("genre").count()
    top_genres = counts.orderBy(desc("count"), "genre").limit(limit)
    return top_genres.agg(collect_list(struct("genre", "count"))).scalar()


def _leave_one_out_top_genre() -> Column:
    """Return the most common genre after subtracting the artist's own tags from the counts.

    This is the fallback for artists with no votes.
    """

    def leave_one_out_sort_key(entry: Column) -> Column:
        other_count = entry["count"] - array_contains("known", entry["genre"]).cast(
            "int"
        )
        return when(
            other_count > 0, struct(-other_count, entry["genre"].alias("genre"))
        )

    return array_min(transform("commonest", leave_one_out_sort_key))["genre"]
