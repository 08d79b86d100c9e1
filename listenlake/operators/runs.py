"""Detect runs: consecutive plays of the same song by a listener."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lag, lead, struct, when

from listenlake.functions.times import HOUR_S, time_bucket
from listenlake.operators.sequences import PLAY_ORDER, assign_sequence_ids
from listenlake.schemas import SONG_KEY


def repeats_song(previous: Column) -> Column:
    """Check whether a play continues a run. A null name never matches, so it starts a new run."""
    same_title = previous["track_name"] == col("track_name")
    return same_title & (previous["artist_name"] == col("artist_name"))


def assign_runs(plays: DataFrame) -> DataFrame:
    """Add `run_id`, starting at 1 for each listener. Time gaps and skips do not end a run."""
    return assign_sequence_ids(plays, SONG_KEY, repeats_song, "run_id")


def run_lengths(plays: DataFrame) -> DataFrame:
    """Return the listener, song and `plays` count of each run. Omitting run ids avoids a join.

    Plays are first aggregated into partial runs within hourly buckets. Only the first and last
    partial run of a bucket can merge with those of another bucket.
    """

    def flag_run_start(window: WindowSpec) -> Column:
        previous = struct(*[lag(name).over(window).alias(name) for name in SONG_KEY])
        return when(repeats_song(previous), 0).otherwise(1)

    hour_window = Window.partitionBy("listener_id", "hour").orderBy(*PLAY_ORDER)
    partial_runs = (
        plays.withColumn("hour", time_bucket("played_at", HOUR_S))
        .withColumns(
            {
                "starts": flag_run_start(hour_window),
                "closes": lead("hour").over(hour_window).isNull(),
            }
        )
        .withColumn("piece", F.sum("starts").over(hour_window))
        .groupBy("listener_id", "hour", "piece", *SONG_KEY)
        .agg(count("*").alias("plays"), bool_or("closes").alias("closes"))
    )
    is_first = col("piece") == 1
    listener_window = Window.partitionBy("listener_id").orderBy("hour", "piece")
    merged = (
        partial_runs.filter(is_first | col("closes"))
        .withColumn(
            "starts", when(is_first, flag_run_start(listener_window)).otherwise(1)
        )
        .withColumn("run", F.sum("starts").over(listener_window))
        .groupBy("listener_id", "run", *SONG_KEY)
        .agg(F.sum("plays").alias("plays"))
        .drop("run")
    )
    return merged.union(
        partial_runs.filter(~is_first & ~col("closes")).select(*merged.columns)
    )
