"""Summary reports for listeners."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from listenlake.analytics.favourites import plays_by_song
from listenlake.functions.durations import exact_seconds, finite_or_null, to_hours
from listenlake.functions.times import HOUR_S, hour_of_day, utc_date, utc_year
from listenlake.functions.tracks import is_song
from listenlake.operators.ranking import top_ranked, top_k
from listenlake.schemas import LISTENER_KEY, SONG_KEY


def listening_summary(
    plays: DataFrame, zone: str = "UTC", by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Compute total `plays`, total `hours` to two decimals, and `peak_hour` in time zone `zone`."""
    hourly = plays.groupBy(*by, hour_of_day("played_at", zone).alias("hour")).agg(
        count("*").alias("plays"), F.sum(exact_seconds("duration_s")).alias("seconds")
    )
    return hourly.groupBy(*by).agg(
        zeroifnull(F.sum("plays")).alias("plays"),
        to_hours(F.sum("seconds")).alias("hours"),
        top_ranked("plays", "hour")["hour"].alias("peak_hour"),
    )


def listening_report(
    plays: DataFrame, k: int = 5, zone: str = "UTC", by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Build a report with three sections: `summary`, top `k` by `artist`, and top `k` by `song`.

    Columns that do not apply to a section are null. Artist counts are rolled up from song counts,
    so the name columns are read and shuffled once for both rankings.
    """
    song_counts = plays_by_song(plays, by)
    artist_counts = song_counts.groupBy(*by, "artist_name").agg(
        F.sum("plays").alias("plays")
    )
    summary = listening_summary(plays, zone, by).withColumn("rank", lit(1))
    top_artists = top_k(artist_counts, by, "plays", ["artist_name"], k)
    top_songs = top_k(song_counts, by, "plays", SONG_KEY, k)
    return (
        summary.withColumn("section", lit("summary"))
        .unionByName(
            top_artists.withColumn("section", lit("artist")), allowMissingColumns=True
        )
        .unionByName(
            top_songs.withColumn("section", lit("song")), allowMissingColumns=True
        )
        .select(*by, "section", "rank", *SONG_KEY, "plays", "hours", "peak_hour")
    )


def year_in_review(plays: DataFrame, skips: DataFrame) -> DataFrame:
    """Compute play totals, skips, artist count, and top artist and song per listener and year."""
    year_key = ["listener_id", "year"]
    plays = plays.withColumn("year", utc_year("played_at"))
    play_totals = plays.groupBy(*year_key).agg(
        count("*").alias("plays"),
        (zeroifnull(F.sum(finite_or_null("duration_s"))) / HOUR_S).alias("hours"),
        count_distinct(utc_date("played_at")).alias("active_days"),
    )
    skip_counts = skips.groupBy(
        "listener_id", utc_year("played_at").alias("year")
    ).count()
    songs = plays_by_song(plays.dropna(subset="artist_name"), year_key)
    top_song = songs.groupBy(*year_key).agg(
        top_ranked("plays", *SONG_KEY, among=is_song()).alias("song")
    )
    top_artist = (
        songs.groupBy(*year_key, "artist_name")
        .agg(F.sum("plays").alias("plays"))
        .groupBy(*year_key)
        .agg(
            count("*").alias("artists"),
            top_ranked("plays", "artist_name").alias("artist"),
        )
    )
    return (
        play_totals.join(skip_counts, year_key, "left")
        .join(top_artist, year_key, "left")
        .join(top_song, year_key, "left")
        .select(
            *year_key,
            "plays",
            "hours",
            zeroifnull("count").alias("skips"),
            "active_days",
            zeroifnull("artists").alias("artists"),
            col("artist.artist_name").alias("top_artist"),
            col("song.track_name").alias("top_song"),
            col("song.artist_name").alias("top_song_artist"),
        )
    )
