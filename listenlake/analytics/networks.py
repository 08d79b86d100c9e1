"""Track and artist graph analytics: entity resolution, PageRank, collaborations and communities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    array_sort,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log2,
    xxhash64,
)

from listenlake.operators import graphs
from listenlake.operators.lookups import get_latest_successful
from listenlake.operators.ranking import top_ranked
from listenlake.operators.sessions import count_transitions
from listenlake.operators.skew import salted_join, tiled_self_join
from listenlake.schemas import SONG_KEY
from listenlake.scratch import materialize

# A shared credit has the same edge weight as a listener playing each artist this many times.
PLAYS_PER_CREDIT = 2


def song_identity_groups(plays: DataFrame) -> DataFrame:
    """Group track ids that refer to the same song, using the smallest id as the group id.

    Ids played under the same title and artist are connected. An id can have several names, so
    reissues and renames are grouped transitively. Each id is linked only to the smallest id for
    its name, which yields the same connected components as linking every pair.
    """
    name_counts = materialize(
        plays.groupBy("track_id", *SONG_KEY).agg(count("*").alias("plays"))
    )
    valid_names = name_counts.filter(
        (col("track_name") != "") & (col("artist_name") != "")
    )
    min_ids = valid_names.groupBy(*SONG_KEY).agg(F.min("track_id").alias("target"))
    edges = salted_join(valid_names, min_ids, SONG_KEY).withColumnRenamed(
        "track_id", "source"
    )
    components = graphs.connected_components(edges).toDF("track_id", "component")

    tracks = name_counts.groupBy("track_id").agg(F.sum("plays").alias("plays"))
    groups = (
        tracks.join(components, "track_id")
        .groupBy("component")
        .agg(
            F.min("track_id").alias("group_id"),
            count("*").alias("group_tracks"),
            F.sum("plays").alias("group_plays"),
        )
    )
    return tracks.join(
        salted_join(components, groups, ["component"]), "track_id", "left"
    ).select(
        "track_id",
        coalesce("group_id", "track_id").alias("group_id"),
        coalesce("group_tracks", lit(1)).alias("group_tracks"),
        coalesce("group_plays", "plays").alias("group_plays"),
    )


def artist_flow_rank(
    plays: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each artist's PageRank, using listener transitions between artists as edges.

    The repeated joins use 64-bit hashes as join keys, which sort several times faster than names.
    """
    edges = materialize(
        count_transitions(plays, ["artist_name"])
        .select(
            xxhash64("source.artist_name"),
            xxhash64("target.artist_name"),
            "transitions",
        )
        .toDF("source", "target", "weight")
    )
    names = plays.select("artist_name").dropna().distinct()
    artists = materialize(names.withColumn("node", xxhash64("artist_name")))
    scores = graphs.page_rank(artists.select("node"), edges, damping, tolerance)
    return artists.join(scores, "node").drop("node")


def collaboration_distance(track_lookups: DataFrame) -> DataFrame:
    """Compute each artist's collaborator count and `hops` from the most connected artist.

    Two artists are collaborators if a track credits both. `hops` is null for unreachable artists.
    """
    lineups = materialize(
        _explode_artist_lineups(track_lookups, col("body.artists.id"))
    )
    pairs = tiled_self_join(lineups, "line_up", "artist")
    edges = materialize(graphs.to_bidirectional_edges(pairs, "a", "b").distinct())
    artists = (
        lineups.select(col("artist").alias("source"))
        .unionByName(edges, allowMissingColumns=True)
        .groupBy(col("source").alias("artist_id"))
        .agg(count("target").alias("collaborators"))
    )
    most_connected = artists.orderBy(desc("collaborators"), "artist_id").limit(1)
    distances = graphs.hop_distances(edges, most_connected.select("artist_id"))
    return artists.join(distances.toDF("artist_id", "hops"), "artist_id", "left")


def artist_communities(plays: DataFrame, track_lookups: DataFrame) -> DataFrame:
    """Assign each played artist to a community (`scene`) based on shared listeners and credits.

    Edges connect artists to their listeners, weighted by log play count, and to their credited
    line-ups. Listeners who play everything favour no community and have little effect. Communities
    are named after the artist with the most listeners; isolated artists form singleton communities.
    """

    def edge_weight(play_count: Column) -> Column:
        # Integer sums are order-independent, which keeps community detection deterministic.
        return F.round(100 * log2(play_count + 1)).cast("bigint")

    play_counts = materialize(
        plays.dropna(subset="artist_name").groupBy("listener_id", "artist_name").count()
    )
    artists = play_counts.groupBy("artist_name").agg(
        count("*").alias("listeners"), xxhash64("artist_name").alias("target")
    )
    listener_edges = play_counts.select(
        "listener_id", xxhash64("artist_name"), edge_weight(col("count"))
    )
    credit_edges = _explode_artist_lineups(
        track_lookups, col("body.artists.name"), min_artists=2
    ).select(
        xxhash64("line_up"), xxhash64("artist"), edge_weight(lit(PLAYS_PER_CREDIT))
    )
    edges = listener_edges.union(credit_edges).toDF("source", "target", "weight")
    communities = graphs.bipartite_communities(edges)
    community_stats = (
        artists.join(communities, "target")
        .groupBy("community")
        .agg(
            top_ranked("listeners", "artist_name").alias("head"),
            count("*").alias("artists"),
        )
    )
    memberships = salted_join(communities, community_stats, ["community"])
    return artists.join(memberships, "target", "left").select(
        "artist_name",
        "listeners",
        coalesce("head.artist_name", "artist_name").alias("scene"),
        coalesce("artists", lit(1)).alias("scene_artists"),
    )


def _explode_artist_lineups(
    track_lookups: DataFrame, artists: Column, min_artists: int = 1
) -> DataFrame:
    """Return one row per `artist` in each distinct `line_up` (a track's set of credited artists)."""
    lineup = array_sort(array_distinct(F.filter(artists, lambda artist: artist != "")))
    return (
        get_latest_successful(track_lookups, ["track_id"], lineup.alias("artists"))
        .filter(array_size("artists") >= min_artists)
        .groupBy("artists")
        .agg(F.min("track_id").alias("line_up"))
        .select("line_up", explode("artists").alias("artist"))
    )
