"""Streaming aggregations over the poll feed: hourly play counts and listening sessions.

Pages overlap and can arrive arbitrarily late. Each job deduplicates against its own table of
processed plays, so the two can run concurrently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.times import HOUR_S, time_bucket_start, utc_month
from listenlake.operators.polls import polled_keys
from listenlake.operators.sessions import SESSION_GAP_S, number_sessions, slot_spans
from listenlake.schemas import (
    BIGINT,
    TIMESTAMP,
    LISTEN,
    LISTEN_KEY,
    STRING,
    build_struct,
)
from listenlake.scratch import materialize, materialize_with_metrics
from listenlake.sources.landing import RECENT_PAGES, read_feed_stream
from listenlake.sources.warehouse import open_table
from listenlake.streaming.running import AVAILABLE_NOW, Pace, start
from listenlake.tables import ByMonth, Table

HOURLY_PLAYS = Table(
    "hourly_plays",
    build_struct(hour_start=TIMESTAMP, plays=BIGINT, listeners=BIGINT),
    key=("hour_start",),
    layout=ByMonth("hour_start"),
)
HOURLY_PLAYS_SEEN = Table(
    "hourly_plays_seen", LISTEN, LISTEN_KEY, layout=ByMonth("played_at")
)

# Sessions are partitioned by end month, so new plays affect only the latest partitions.
SESSIONS = Table(
    "sessions",
    build_struct(
        listener_id=BIGINT,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        plays=BIGINT,
        changed_by=STRING,
    ),
    key=("listener_id", "first_at"),
    layout=ByMonth("last_at"),
)
SESSIONS_SEEN = Table("sessions_seen", LISTEN, LISTEN_KEY, layout=ByMonth("played_at"))


def stream_hourly_plays(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that maintains `hourly_plays`: exact play and listener counts per UTC hour."""

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        update_hourly_plays(pages, location)

    pages = read_feed_stream(spark, landing, RECENT_PAGES, pace.files_per_batch)
    return start(pages, process_batch, checkpoint, pace)


def update_hourly_plays(pages: DataFrame, location: str) -> None:
    """Record the plays in `pages` and recompute the counts for the hours they span."""
    spark = pages.sparkSession
    seen_table = open_table(spark, location, HOURLY_PLAYS_SEEN)
    hourly_table = open_table(spark, location, HOURLY_PLAYS)
    hour_start = time_bucket_start("played_at", HOUR_S)
    plays, metrics = materialize_with_metrics(
        polled_keys(pages),
        months=collect_set(utc_month("played_at")),
        begins=unix_seconds(F.min(hour_start)),
        ends=unix_seconds(F.max(hour_start)) + HOUR_S,
    )
    if not metrics["months"]:
        return
    seen_table.insert_new(plays)
    start_ts, end_ts = (
        timestamp_seconds(lit(metrics[bound])) for bound in ("begins", "ends")
    )
    hourly_table.upsert(
        materialize(
            seen_table.read(metrics["months"])
            .filter((col("played_at") >= start_ts) & (col("played_at") < end_ts))
            .groupBy(hour_start.alias("hour_start"))
            .agg(
                count("*").alias("plays"),
                count_distinct("listener_id").alias("listeners"),
            )
        )
    )


def stream_sessions(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that extends and merges `sessions` as plays arrive, even out of order."""

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        update_sessions(pages, location, batch=f"{query_id}/{batch_id}")

    pages = read_feed_stream(spark, landing, RECENT_PAGES, pace.files_per_batch)
    return start(pages, process_batch, checkpoint, pace)


def update_sessions(pages: DataFrame, location: str, batch: str) -> None:
    """Merge the new plays in `pages` into the stored sessions, and only then mark them as seen.

    `batch` identifies these pages and must be the same if they are replayed after a restart.
    """
    spark = pages.sparkSession
    seen_table = open_table(spark, location, SESSIONS_SEEN)
    sessions_table = open_table(spark, location, SESSIONS)
    lookback_start = timestamp_seconds(unix_seconds("played_at") - SESSION_GAP_S)
    new_plays, metrics = materialize_with_metrics(
        seen_table.absent(materialize(polled_keys(pages))),
        month=F.min(utc_month(lookback_start)),
    )
    if metrics["month"] is None:
        return
    months = sessions_table.months_from(metrics["month"])
    sessions_table.overwrite(
        merge_sessions(sessions_table.read(months), new_plays, batch), months
    )
    seen_table.append(new_plays)


def merge_sessions(sessions: DataFrame, plays: DataFrame, batch: str) -> DataFrame:
    """Merge `plays` into `sessions`. Sessions already updated by `batch` keep their play count."""
    new_spans = slot_spans(plays).select(
        "listener_id", "first_at", "last_at", "listens"
    )
    spans = sessions.unionByName(new_spans, allowMissingColumns=True)
    already_applied_count = F.max(when(col("changed_by") == batch, col("plays")))
    changed_by = when(count("listens") > 0, batch).otherwise(F.max("changed_by"))
    return (
        number_sessions(spans)
        .groupBy("listener_id", "session_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            coalesce(already_applied_count, F.sum(coalesce("plays", "listens"))).alias(
                "plays"
            ),
            changed_by.alias("changed_by"),
        )
        .drop("session_no")
    )
