"""Set similarity for artists, listeners and playlists. All results are exact and complete."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from listenlake.operators.neighbours import top_k_similar_sets
from listenlake.operators.overlap import find_similar_sets
from listenlake.schemas import PLAYLIST_KEY


def similar_artists(
    plays: DataFrame, k: int = 5, min_shared: int = 3, skew_threshold: int = 200
) -> DataFrame:
    """Return the `k` most similar artists for each artist, ranked by audience overlap.

    All listeners are included; `skew_threshold` only affects performance. Listeners with more
    artists than this, such as an account shared by many venues, are not expanded into artist pairs.
    """
    audiences = (
        plays.select("artist_name", "listener_id").dropna().toDF("set", "member")
    )
    neighbours = top_k_similar_sets(audiences, k, min_shared, skew_threshold)
    return neighbours.withColumnsRenamed(
        {"set": "artist_name", "partner": "similar_artist"}
    )


def similar_listeners(
    plays: DataFrame, threshold: float = 0.5, min_artists: int = 5
) -> DataFrame:
    """Find listener pairs whose artist sets have a similarity of at least `threshold`."""
    listener_artists = (
        plays.select("listener_id", "artist_name").dropna().toDF("set", "member")
    )
    pairs = find_similar_sets(listener_artists, threshold, min_artists)
    return pairs.withColumnsRenamed({"a": "listener_a", "b": "listener_b"})


def near_duplicate_playlists(
    playlist_tracks: DataFrame, threshold: float = 0.8, min_tracks: int = 10
) -> DataFrame:
    """Find playlist pairs, across all listeners, with a track similarity of at least `threshold`."""
    entries = playlist_tracks.select(struct(*PLAYLIST_KEY), "track_id").toDF(
        "set", "member"
    )
    return find_similar_sets(
        entries.dropna(subset="member"), threshold, min_tracks
    ).select(
        col("a.listener_id").alias("listener_a"),
        col("a.playlist_id").alias("playlist_a"),
        col("b.listener_id").alias("listener_b"),
        col("b.playlist_id").alias("playlist_b"),
        "shared",
        "similarity",
    )
