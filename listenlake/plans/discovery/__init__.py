"""Similarity, graph and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from listenlake.analytics import networks, similarity
from listenlake.functions.times import parse_utc
from listenlake.models import embeddings, genres, recommend, segments, skips
from listenlake.sources.landing import (
    ARTIST_LOOKUPS,
    HISTORY_EXPORT,
    TRACK_LOOKUPS,
    read_feed,
)
from listenlake.sources.warehouse import read_table
from listenlake.tables import PLAYLIST_TRACKS, PLAYS

# Models are trained on listens before this timestamp; later listens are held out for testing.
TRAINING_CUTOFF = "2025-07-01T00:00:00Z"


def similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most similar artists for each artist, by audience overlap."""
    return similarity.similar_artists(read_table(spark, folder, PLAYS))


def similar_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of listeners who have at least 50% of their artists in common."""
    return similarity.similar_listeners(read_table(spark, folder, PLAYS))


def near_duplicate_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of playlists that have at least 80% of their tracks in common."""
    return similarity.near_duplicate_playlists(
        read_table(spark, folder, PLAYLIST_TRACKS)
    )


def song_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group track ids that refer to the same song."""
    return networks.song_identity_groups(read_table(spark, folder, PLAYS))


def artist_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score artists by their centrality in the graph of artist-to-artist listening transitions."""
    return networks.artist_flow_rank(read_table(spark, folder, PLAYS))


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each artist's collaboration graph distance from the most connected artist."""
    return networks.collaboration_distance(read_feed(spark, folder, TRACK_LOOKUPS))


def artist_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of artists who share listeners and credits."""
    return networks.artist_communities(
        read_table(spark, folder, PLAYS), read_feed(spark, folder, TRACK_LOOKUPS)
    )


def predict_skips(
    spark: SparkSession, folder: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Return the skip probability and actual outcome of each exported listen from `cutoff` on."""
    examples = skips.build_skip_examples(read_feed(spark, folder, HISTORY_EXPORT))
    return skips.predict_skips(examples, parse_utc(lit(cutoff)))


def recommend_songs(
    spark: SparkSession, folder: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unplayed songs for each listener, as of `cutoff`."""
    plays = read_table(spark, folder, PLAYS)
    return recommend.recommend_songs(
        plays.filter(col("played_at") < parse_utc(lit(cutoff)))
    )


def continue_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten tracks for each playlist, holding out its newest track for testing."""
    return recommend.backtest_playlists(read_table(spark, folder, PLAYLIST_TRACKS))


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listeners into four segments by the hours of day at which they listen."""
    return segments.listener_segments(read_table(spark, folder, PLAYS))


def infer_artist_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a genre for every played artist, including those that are already tagged."""
    return genres.infer_artist_genres(
        read_table(spark, folder, PLAYS), read_feed(spark, folder, ARTIST_LOOKUPS)
    )


def song_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return an embedding for each song, trained on the play sequences within sessions."""
    return embeddings.song_embeddings(read_table(spark, folder, PLAYS))
