"""Listening totals: hours listened, distinct artists and songs, and plays by hour of day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    row_number,
    struct,
    zeroifnull,
)

from listenlake.functions.durations import exact_seconds, to_hours
from listenlake.functions.times import hour_of_day
from listenlake.schemas import LISTENER_KEY, SONG_KEY


def listening_hours(plays: DataFrame) -> DataFrame:
    """Return listening time per listener, plus a grand total row with a null `listener_id`.

    `hours` sums the stored durations: actual playback time for exported plays and track length
    for polled ones. `heard_hours` sums only the known playback time.
    """
    per_listener = plays.groupBy("listener_id").agg(
        count("*").alias("plays"),
        F.sum(exact_seconds("duration_s")).alias("seconds"),
        F.sum("ms_played").cast("decimal(19,0)").alias("heard_ms"),
    )
    grand_total = per_listener.agg(
        zeroifnull(F.sum("plays")).alias("plays"),
        F.sum("seconds").alias("seconds"),
        F.sum("heard_ms").alias("heard_ms"),
    )
    return per_listener.unionByName(grand_total, allowMissingColumns=True).select(
        "listener_id",
        "plays",
        to_hours("seconds").alias("hours"),
        to_hours(col("heard_ms") / 1000).alias("heard_hours"),
    )


def unique_artists_and_songs(plays: DataFrame) -> DataFrame:
    """Return exact distinct counts of artists, songs and track ids, per listener and overall.

    The overall row has a null `listener_id`. A null artist name is not counted as an artist, but
    can be part of a song key.
    """
    counts = [
        count_distinct("artist_name").alias("artists"),
        count_distinct(struct(*SONG_KEY)).alias("songs"),
        count_distinct("track_id").alias("track_ids"),
    ]
    listener_tracks = plays.select("listener_id", "track_id", *SONG_KEY).distinct()
    per_listener = listener_tracks.groupBy("listener_id").agg(*counts)
    return per_listener.unionByName(
        listener_tracks.agg(*counts), allowMissingColumns=True
    )


def plays_by_hour(
    plays: DataFrame, zone: str = "UTC", by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Count plays by hour of day in `zone`. `is_peak` flags the busiest hour (earliest on ties)."""
    hourly = plays.groupBy(*by, hour_of_day("played_at", zone).alias("hour")).agg(
        count("*").alias("plays")
    )
    rank_window = Window.partitionBy(*by).orderBy(desc("plays"), "hour")
    return hourly.withColumn("is_peak", row_number().over(rank_window) == 1)
