"""Incrementally update each listener's report metrics as plays are added or backfilled.

Totals are stored per listener and month. Each micro-batch recomputes the affected months, then
rolls up the monthly totals for the affected listeners only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.durations import finite_or_null
from listenlake.functions.times import HOUR_S, hour_of_day
from listenlake.operators.ranking import top_ranked
from listenlake.schemas import BIGINT, DOUBLE, INT, LISTENER_KEY, STRING, build_struct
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

LISTENER_REPORTS = Table(
    "listener_reports",
    build_struct(
        listener_id=BIGINT,
        plays=BIGINT,
        hours=DOUBLE,
        peak_hour=INT,
        top_artist=STRING,
        top_artist_plays=BIGINT,
    ),
    key=LISTENER_KEY,
    layout=BY_LISTENER,
)
# Each row aggregates plays by `hour` of the day or, if `hour` is null, by `artist_name`.
MONTHLY_TOTALS = Table(
    "listener_reports_monthly",
    build_struct(
        LISTENER_MONTH, hour=INT, artist_name=STRING, plays=BIGINT, seconds=DOUBLE
    ),
    layout=BY_LISTENER,
)


def stream_listening_report(
    spark: SparkSession,
    source: str,
    location: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep `listener_reports` at `location` in sync with the plays table at `source`."""
    return stream_play_changes(
        spark,
        source,
        lambda changes: update_reports(changes, location),
        checkpoint,
        pace,
    )


def update_reports(changes: ChangedMonths, location: str) -> None:
    """Recompute the reports of the listeners in `changes`. Idempotent."""
    spark = changes.plays.sparkSession
    listeners = changes.listeners()
    buckets = changes.buckets
    totals_table = open_table(spark, location, MONTHLY_TOTALS)
    totals_table.replace(changes.months, compute_monthly_totals(changes.plays), buckets)
    reports = compute_report_metrics(totals_table.matching(listeners, buckets))
    open_table(spark, location, LISTENER_REPORTS).replace(listeners, reports, buckets)


def compute_monthly_totals(plays: DataFrame) -> DataFrame:
    """Aggregate `plays` into `MONTHLY_TOTALS` rows. Requires a `month` column."""
    by_hour, by_artist = ([*MONTH_KEY, column] for column in ("hour", "artist_name"))
    return (
        plays.withColumn("hour", hour_of_day("played_at"))
        .groupingSets([by_hour, by_artist], *by_hour, "artist_name")
        .agg(
            count("*").alias("plays"),
            F.sum(finite_or_null("duration_s")).alias("seconds"),
        )
    )


def compute_report_metrics(monthly_totals: DataFrame) -> DataFrame:
    """Return `LISTENER_REPORTS` rows. `monthly_totals` must be complete for each listener."""
    totals = monthly_totals.groupBy("listener_id", "hour", "artist_name").agg(
        F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds")
    )
    is_hourly_total = isnotnull("hour")
    top_artist = top_ranked("plays", "artist_name", among=~is_hourly_total)
    return totals.groupBy("listener_id").agg(
        F.sum(when(is_hourly_total, col("plays"))).alias("plays"),
        (F.sum(when(is_hourly_total, col("seconds"))) / HOUR_S).alias("hours"),
        top_ranked("plays", "hour", among=is_hourly_total)["hour"].alias("peak_hour"),
        top_artist["artist_name"].alias("top_artist"),
        top_artist["plays"].alias("top_artist_plays"),
    )
