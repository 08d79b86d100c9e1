"""Detect streaks of consecutive plays of the same song, allowing for out-of-order arrival.

Runs are numbered per listener and month. Each month stores its first run, its last run and any run
long enough to be a streak. That is enough to merge runs across months and number them over the full
history, so a late play requires rereading only its own month, though it renumbers all later streaks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from listenlake.analytics.streaks import play_runs
from listenlake.operators.ranking import last_per_key
from listenlake.operators.runs import repeats_song
from listenlake.operators.skew import salted_join
from listenlake.schemas import BIGINT, TIMESTAMP, SONG_KEY, STRING, build_struct
from listenlake.scratch import materialize
from listenlake.sources.warehouse import open_table
from listenlake.streaming.following import (
    BY_LISTENER,
    LISTENER_MONTH,
    MONTH_KEY,
    ChangedMonths,
    stream_play_changes,
)
from listenlake.streaming.running import AVAILABLE_NOW, Pace
from listenlake.tables import Table

MIN_STREAK_PLAYS = 3

RUN = build_struct(
    run_id=BIGINT,
    track_name=STRING,
    artist_name=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    plays=BIGINT,
)
REPEAT_STREAKS = Table(
    "repeat_streaks",
    build_struct(build_struct(listener_id=BIGINT), RUN),
    layout=BY_LISTENER,
)
MONTHLY_RUNS = Table(
    "repeat_streaks_monthly", build_struct(LISTENER_MONTH, RUN), layout=BY_LISTENER
)


def stream_repeat_streaks(
    spark: SparkSession,
    source: str,
    location: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `repeat_streaks` at `location`: all runs of three or more plays, even if ongoing."""
    return stream_play_changes(
        spark,
        source,
        lambda changes: update_streaks(changes, location),
        checkpoint,
        pace,
    )


def update_streaks(changes: ChangedMonths, location: str) -> None:
    """Recompute the streaks of the listeners in `changes`. Idempotent."""
    spark = changes.plays.sparkSession
    listeners = changes.listeners()
    buckets = changes.buckets
    runs_table = open_table(spark, location, MONTHLY_RUNS)
    runs_table.replace(changes.months, compute_monthly_runs(changes.plays), buckets)
    streaks = merge_runs_into_streaks(runs_table.matching(listeners, buckets))
    open_table(spark, location, REPEAT_STREAKS).replace(listeners, streaks, buckets)


def compute_monthly_runs(plays: DataFrame) -> DataFrame:
    """Aggregate `plays` into `MONTHLY_RUNS` rows. Requires a `month` column."""
    rekeyed_plays = plays.withColumn("listener_id", struct(*MONTH_KEY))
    runs = materialize(play_runs(rekeyed_plays).select("listener_id.*", *RUN.names))
    is_first_or_streak = (col("run_id") == 1) | (col("plays") >= MIN_STREAK_PLAYS)
    last_runs = last_per_key(runs, MONTH_KEY, ["run_id"])
    return runs.filter(is_first_or_streak).unionByName(
        last_runs.filter(~is_first_or_streak)
    )


def merge_runs_into_streaks(monthly_runs: DataFrame) -> DataFrame:
    """Return `REPEAT_STREAKS` rows. `monthly_runs` must be complete for each listener."""
    song = struct(*SONG_KEY)
    month_summaries = monthly_runs.groupBy(*MONTH_KEY).agg(
        min_by(song, "run_id").alias("opening"),
        max_by(song, "run_id").alias("closing"),
        F.max("run_id").alias("runs"),
    )
    ordered_window = Window.partitionBy("listener_id").orderBy("month")
    carried_over = when(repeats_song(lag("closing").over(ordered_window)), 1).otherwise(
        0
    )
    run_id_offset = F.sum(col("runs") - col("carried_over")).over(ordered_window) - col(
        "runs"
    )
    offsets = (
        month_summaries.select("*", "opening.*")
        .withColumn("carried_over", carried_over)
        .select(*MONTH_KEY, run_id_offset.alias("earlier"))
    )
    return (
        salted_join(monthly_runs, offsets, MONTH_KEY)
        .groupBy(
            "listener_id", (col("earlier") + col("run_id")).alias("run_id"), *SONG_KEY
        )
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("plays").alias("plays"),
        )
        .filter(col("plays") >= MIN_STREAK_PLAYS)
    )
