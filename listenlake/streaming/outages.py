"""Alerts for listeners whose polls have stopped succeeding, since unpolled plays are soon lost.

Polls are aggregated per listener and period. A period is a tumbling window as long as the maximum
allowed gap between successful polls, so no outage fits inside one, and elapsed time bounds the
number of periods per listener. Each micro-batch recomputes the affected periods, which lets a late
response close, shorten or retract an alert. A per-listener timer triggers evaluation when no
responses arrive at all.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    isnull,
    lead,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.times import add_duration, to_micros, utc_month
from listenlake.operators.lookups import is_successful
from listenlake.operators.skew import salted_join
from listenlake.schemas import BIGINT, TIMESTAMP, RESPONSE, build_struct
from listenlake.scratch import materialize, materialize_with_metrics
from listenlake.sources.landing import RECENT_PAGES, read_feed_stream
from listenlake.sources.warehouse import StoredTable, open_table
from listenlake.streaming.following import BY_LISTENER
from listenlake.streaming.running import AVAILABLE_NOW, Pace, start
from listenlake.streaming.timers import with_timeout_events
from listenlake.tables import ByMonth, Table

POLL_OUTAGES = Table(
    "poll_outages",
    build_struct(
        listener_id=BIGINT,
        silent_since=TIMESTAMP,
        alert_at=TIMESTAMP,
        resumed_at=TIMESTAMP,
        failed_polls=BIGINT,
    ),
    layout=BY_LISTENER,
)
SEEN_POLLS = Table(
    "poll_outages_seen",
    build_struct(RESPONSE, listener_id=BIGINT),
    key=("response_id",),
    layout=ByMonth("fetched_at"),
)
# Each period's first and last successful poll, and the failure counts before and after them. If no
# poll succeeded, all failures count toward `failed_before`.
POLL_PERIODS = Table(
    "poll_outages_periods",
    build_struct(
        listener_id=BIGINT,
        period=BIGINT,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        failed_before=BIGINT,
        failed_after=BIGINT,
    ),
    layout=BY_LISTENER,
)
PERIOD_KEY = ["listener_id", "period"]


def stream_poll_outages(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    allowed_hours: float = 168,
) -> StreamingQuery:
    """Maintain `poll_outages`, the gaps in a listener's successful polls that exceed `allowed_hours`.

    The watermark is the latest response time across all listeners, and late responses are never
    dropped. `allowed_hours` must not change for a given `location` and `checkpoint`.
    """
    max_gap = timedelta(hours=allowed_hours)
    pages = read_feed_stream(spark, landing, RECENT_PAGES, pace.files_per_batch)
    polls = pages.select(*SEEN_POLLS.schema.names)
    fetched_at = col("fetched_at")
    deadline = when(is_successful(), add_duration(fetched_at, max_gap))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        update_outages(events, location, max_gap)

    return start(
        with_timeout_events(polls, "listener_id", fetched_at, deadline),
        process_batch,
        checkpoint,
        pace,
    )


def update_outages(events: DataFrame, location: str, max_gap: timedelta) -> None:
    """Store the polls in `events` and recompute outages for all of its listeners. Idempotent."""
    polls_table, periods_table, outages_table = (
        open_table(events.sparkSession, location, table)
        for table in (SEEN_POLLS, POLL_PERIODS, POLL_OUTAGES)
    )
    events, metrics = materialize_with_metrics(
        events.distinct(),
        buckets=collect_set(BY_LISTENER.partition()),
        first_month=F.min(utc_month(add_duration("fetched_at", -max_gap))),
        last_month=F.max(utc_month(add_duration("fetched_at", max_gap))),
    )
    if not (buckets := metrics["buckets"]):
        return
    if metrics["first_month"]:
        polls = events.dropna()
        period = _period_start_micros(max_gap).alias("period")
        polls_table.insert_new(polls)
        changed_periods = materialize(polls.select("listener_id", period).distinct())
        months = [
            m
            for m in polls_table.months_from(metrics["first_month"])
            if m <= metrics["last_month"]
        ]
        affected_polls = (
            polls_table.read(months)
            .select("*", period)
            .join(changed_periods, PERIOD_KEY, "left_semi")
        )
        periods_table.replace(
            changed_periods, materialize(summarise_periods(affected_polls)), buckets
        )
    listeners = materialize(events.select("listener_id").distinct())
    outages = detect_outages(
        periods_table.matching(listeners, buckets), _get_watermark(polls_table), max_gap
    )
    outages_table.replace(listeners, materialize(outages), buckets)


def summarise_periods(polls: DataFrame) -> DataFrame:
    """Aggregate deduplicated `polls` into `POLL_PERIODS` rows. Requires a `period` column."""
    fetched_at = col("fetched_at")
    success_at = when(is_successful(), fetched_at)
    bound_exprs = F.min(success_at).alias("first_at"), F.max(success_at).alias(
        "last_at"
    )
    success_bounds = polls.groupBy(*PERIOD_KEY).agg(*bound_exprs)
    is_before_first_success = isnull("first_at") | (fetched_at < col("first_at"))
    return (
        salted_join(polls, success_bounds, PERIOD_KEY)
        .groupBy(*success_bounds.columns)
        .agg(
            count_if(is_before_first_success).alias("failed_before"),
            count_if(fetched_at > col("last_at")).alias("failed_after"),
        )
    )


def detect_outages(
    periods: DataFrame, watermark: Column, max_gap: timedelta
) -> DataFrame:
    """Return `POLL_OUTAGES` rows as of `watermark`. `periods` must be complete for each listener."""
    listener_window = Window.partitionBy("listener_id")
    ordered_window = listener_window.orderBy("period")
    failure_count = F.sum(col("failed_before") + col("failed_after"))
    failures_before_last_success = failure_count.over(ordered_window) - col(
        "failed_after"
    )
    failures_until_resumed = coalesce(lead("so_far").over(ordered_window), col("all"))
    gaps = (
        periods.withColumns(
            {
                "so_far": failures_before_last_success,
                "all": failure_count.over(listener_window),
            }
        )
        .dropna(subset="last_at")
        .select(
            "listener_id",
            col("last_at").alias("silent_since"),
            add_duration("last_at", max_gap).alias("alert_at"),
            lead("first_at").over(ordered_window).alias("resumed_at"),
            (failures_until_resumed - col("so_far")).alias("failed_polls"),
        )
    )
    return gaps.filter(coalesce("resumed_at", watermark) > col("alert_at"))


def _period_start_micros(period_length: timedelta) -> Column:
    """Return the start of a poll's period in epoch microseconds."""
    return unix_micros("fetched_at") - pmod(
        unix_micros("fetched_at"), to_micros(period_length)
    )


def _get_watermark(polls_table: StoredTable) -> Column:
    latest_partition = polls_table.read(polls_table.months_from(date.min)[-1:])
    (latest_micros,) = latest_partition.agg(F.max(unix_micros("fetched_at"))).first()
    return timestamp_micros(lit(latest_micros))
