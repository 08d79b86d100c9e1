"""Consecutive listening activity: song repeat streaks, sessions and daily streaks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, date_sub

from listenlake.functions.times import utc_date
from listenlake.operators import sessions
from listenlake.operators.listens import union_listens, play_and_skip_counts
from listenlake.operators.ranking import top_ranked, top_k
from listenlake.operators.runs import assign_runs, run_lengths
from listenlake.schemas import LISTEN_KEY, LISTENER_KEY, SONG_KEY


def play_runs(plays: DataFrame) -> DataFrame:
    """Group each listener's consecutive plays of a song into runs, including single-play runs."""
    with_run_ids = assign_runs(plays.select(*LISTEN_KEY, *SONG_KEY))
    return with_run_ids.groupBy("listener_id", "run_id", *SONG_KEY).agg(
        F.min("played_at").alias("first_at"),
        F.max("played_at").alias("last_at"),
        count("*").alias("plays"),
    )


def longest_streaks(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Return the length of each song's longest run. A run always belongs to a single listener."""
    max_run_length = F.max("plays").alias("max_consecutive_plays")
    return run_lengths(plays).groupBy(*by, *SONG_KEY).agg(max_run_length)


def top_streaks(
    plays: DataFrame, k: int = 5, by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Return the `k` songs with the most consecutive plays in each `by` group."""
    return top_k(longest_streaks(plays, by), by, "max_consecutive_plays", SONG_KEY, k)


def listening_sessions(
    plays: DataFrame, skips: DataFrame, gap_s: int = sessions.SESSION_GAP_S
) -> DataFrame:
    """Sessionize each listener's plays and skips, splitting on gaps longer than `gap_s` seconds."""
    listens = union_listens(plays, skips)
    slots = sessions.number_sessions(sessions.slot_spans(listens, gap_s), gap_s)
    return (
        sessions.with_slot(listens, gap_s)
        .join(
            slots.select("listener_id", "slot", "session_no"), ["listener_id", "slot"]
        )
        .groupBy("listener_id", "session_no")
        .agg(
            F.min("played_at").alias("first_at"),
            F.max("played_at").alias("last_at"),
            *play_and_skip_counts(),
            count_distinct("track_id").alias("tracks"),
        )
    )


def daily_listening_streaks(plays: DataFrame) -> DataFrame:
    """Return each listener's active day count and longest daily streak (the earliest on ties)."""
    active_days = plays.select(
        "listener_id", utc_date("played_at").alias("day")
    ).distinct()
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("listener_id").orderBy("day"))
    streaks = (
        active_days.withColumn("streak", date_sub("day", row_number))
        .groupBy("listener_id", "streak")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    longest = top_ranked("days", "first_day", "last_day")
    return streaks.groupBy("listener_id").agg(
        F.sum("days").alias("active_days"),
        count("*").alias("streaks"),
        longest["days"].alias("longest_days"),
        longest["first_day"].alias("first_day"),
        longest["last_day"].alias("last_day"),
    )
