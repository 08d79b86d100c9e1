"""Listener favourites: play and skip counts, top-k rankings and first plays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, posexplode

from listenlake.functions.times import utc_date
from listenlake.functions.tracks import is_song, split_list
from listenlake.operators.popularity import track_stream_counts
from listenlake.operators.ranking import first_per_key, top_ranked, top_k
from listenlake.operators.sequences import PLAY_ORDER
from listenlake.operators.skew import find_hot_keys
from listenlake.schemas import LISTENER_KEY, SONG_KEY


def plays_by_artist(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Count `plays` per artist. Plays with a null artist form their own group."""
    return plays.groupBy(*by, "artist_name").agg(count("*").alias("plays"))


def plays_by_song(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Count `plays` per song, across all of its track ids."""
    return plays.groupBy(*by, *SONG_KEY).agg(count("*").alias("plays"))


def top_artists(
    plays: DataFrame, k: int = 10, by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Return the `k` most played artists."""
    return top_k(plays_by_artist(plays, by), by, "plays", ["artist_name"], k)


def top_songs(
    plays: DataFrame, k: int = 10, by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Return the `k` most played songs."""
    return top_k(plays_by_song(plays, by), by, "plays", SONG_KEY, k)


def plays_by_genre(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Count `plays` per genre, counting a play once for each of its genres.

    `listed_first` counts a play only under its first genre, so it sums without double counting.
    """
    genres = plays.select(
        *by, posexplode(split_list("artist_genres")).alias("position", "genre")
    )
    return genres.groupBy(*by, "genre").agg(
        count("*").alias("plays"), count_if(col("position") == 0).alias("listed_first")
    )


def top_genre(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Return the most played genre, with `plays_with_genre` as the sample size."""
    top_genres = (
        plays_by_genre(plays, by)
        .groupBy(*by)
        .agg(
            top_ranked("plays", "genre").alias("top"),
            F.sum("listed_first").alias("plays_with_genre"),
        )
    )
    return top_genres.select(*by, "top.*", "plays_with_genre")


def first_play(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Return the earliest play, breaking ties by the smallest track id."""
    projected = plays.select(*by, *PLAY_ORDER, *SONG_KEY, "album_name")
    return first_per_key(projected, by, PLAY_ORDER)


def skips_by_song(skips: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Count `skips` per song. Skip records store the artist only in `artist_names`."""
    return skips.groupBy(*by, "track_name", "artist_names").agg(
        count("*").alias("skips")
    )


def most_skipped_songs(
    skips: DataFrame, k: int = 10, by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Return the `k` most skipped songs."""
    return top_k(
        skips_by_song(skips, by), by, "skips", ["track_name", "artist_names"], k
    )


def played_song_popularity(
    plays: DataFrame, stream_counts: DataFrame, by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Return each played song's maximum worldwide `stream_count` across its played track ids."""
    played_tracks = plays.select(*by, "track_id", *SONG_KEY).distinct()
    joined = find_hot_keys(plays, "track_id").join(
        played_tracks, track_stream_counts(stream_counts)
    )
    return joined.groupBy(*by, *SONG_KEY).agg(
        F.max("stream_count").alias("stream_count")
    )


def most_streamed_songs(
    plays: DataFrame,
    stream_counts: DataFrame,
    k: int = 10,
    by: Sequence[str] = LISTENER_KEY,
) -> DataFrame:
    """Return the `k` played songs with the most streams worldwide."""
    return top_k(
        played_song_popularity(plays, stream_counts, by),
        by,
        "stream_count",
        SONG_KEY,
        k,
    )


def forgotten_favourites(
    plays: DataFrame, min_plays: int = 5, min_idle_days: int = 90
) -> DataFrame:
    """Find songs that a listener played often and then stopped playing.

    `idle_days` is measured up to the listener's latest play of any track rather than today, so
    that an inactive listener's favourites are not all reported as forgotten.
    """
    favourites = (
        plays.filter(is_song())
        .groupBy("listener_id", *SONG_KEY)
        .agg(count("*").alias("plays"), F.max("played_at").alias("last_played_at"))
        .filter(col("plays") >= min_plays)
    )
    last_activity = plays.groupBy("listener_id").agg(
        F.max("played_at").alias("active_at")
    )
    idle_days = datediff(utc_date("active_at"), utc_date("last_played_at"))
    return (
        find_hot_keys(plays, "listener_id")
        .join(favourites, last_activity)
        .select(*favourites.columns, idle_days.alias("idle_days"))
        .filter(col("idle_days") >= min_idle_days)
    )
