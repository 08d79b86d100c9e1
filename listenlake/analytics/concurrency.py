"""Concurrent listening metrics, per account and service-wide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from listenlake.operators.intervals import coverage, covered_ms, cut_at_midnight, peak
from listenlake.operators.listens import union_listens
from listenlake.schemas import LISTEN_KEY, LISTENER_KEY

# The service-wide sweep line is partitioned into one-minute buckets, whereas the per-listener
# sweep uses one-hour buckets.
SERVICE_SLOT_S = 60


def listen_intervals(plays: DataFrame, skips: DataFrame) -> DataFrame:
    """Return each listen's `listener_id` and playback interval, from `since` to `until`.

    `played_at` marks the end of a listen. Polled plays have no play time and are excluded.
    A listen stored as both a play and a skip is deduplicated, keeping the longer play time.
    """
    timed_listens = union_listens(plays, skips, "ms_played").filter("ms_played > 0")
    listens = timed_listens.groupBy(*LISTEN_KEY).agg(
        F.max("ms_played").cast("long").alias("ms")
    )
    since = timestamp_micros(unix_micros("played_at") - 1000 * col("ms"))
    return listens.select(
        "listener_id", since.alias("since"), col("played_at").alias("until")
    )


def simultaneous_listens(plays: DataFrame, skips: DataFrame) -> DataFrame:
    """Measure overlapping listens per account to detect account sharing.

    `summed_ms` is the total duration of all `listens`, `elapsed_ms` the time with at least one
    active, and `overlap_ms` with at least two. Concurrency first reaches its `peak` at `peak_at`.
    """
    segments = coverage(listen_intervals(plays, skips), LISTENER_KEY)
    return segments.groupBy("listener_id").agg(
        F.sum("ending").alias("listens"),
        covered_ms(col("depth")).alias("summed_ms"),
        *peak(),
        covered_ms().alias("elapsed_ms"),
        covered_ms(col("depth") > 1).alias("overlap_ms"),
    )


def daily_peak_load(plays: DataFrame, skips: DataFrame) -> DataFrame:
    """Compute active `listens`, total duration (`summed_ms`) and `peak` concurrency per UTC `day`.

    A listen that spans midnight is split and counted on both days.
    """
    daily_intervals = cut_at_midnight(listen_intervals(plays, skips))
    return (
        coverage(daily_intervals, ["day"], SERVICE_SLOT_S)
        .groupBy("day")
        .agg(
            F.sum("ending").alias("listens"),
            covered_ms(col("depth")).alias("summed_ms"),
            *peak(),
        )
    )
