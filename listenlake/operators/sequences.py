"""Lag and gaps-and-islands operators that avoid sorting a listener's full history in one task.

Each listener's events are partitioned into hourly buckets. A window within each bucket handles
every event except the first. A per-listener window then processes only the first and last event
of each bucket, so its size is bounded by the time range rather than the listener's event count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lead, struct, when

from listenlake.functions.times import HOUR_S, time_bucket

# A timestamp followed by a tie-breaker. Together they are unique within a listener.
PLAY_ORDER = ("played_at", "track_id")


def with_previous(
    events: DataFrame, lag_columns: Sequence[str], order: Sequence[str] = PLAY_ORDER
) -> DataFrame:
    """Add `previous`: a struct of `lag_columns` from the listener's preceding event, or null."""
    hourly = _lag_within_hours(events, lag_columns, order)
    first_events = _lag_across_hours(hourly, lag_columns, order).filter("_opens")
    return (
        hourly.filter("NOT _opens")
        .unionByName(first_events)
        .select(*events.columns, "previous")
    )


def assign_sequence_ids(
    events: DataFrame,
    lag_columns: Sequence[str],
    continues_sequence: Callable[[Column], Column],
    id_column: str,
    order: Sequence[str] = PLAY_ORDER,
) -> DataFrame:
    """Add `id_column`, which numbers each listener's sequences of consecutive events from 1.

    `continues_sequence` receives the preceding event's `lag_columns` as a struct and returns
    whether the current event belongs to the same sequence; null is treated as false.
    """
    start_flag = when(continues_sequence(col("previous")), 0).otherwise(1)
    local_start_flag = when(col("_opens"), 0).otherwise(start_flag)
    hourly = _lag_within_hours(events, lag_columns, order).withColumn(
        "_since_opening",
        F.sum(local_start_flag).over(_cumulative_window(_hour_window(order))),
    )
    increment = when(col("_opens"), start_flag).otherwise(col("_since_opening"))
    hour_offsets = (
        _lag_across_hours(hourly, lag_columns, order)
        .withColumn(
            "_at_opening",
            F.sum(increment).over(_cumulative_window(_listener_window(order))),
        )
        .filter("_opens")
        .select("listener_id", "_hour", "_at_opening")
    )
    sequence_id = col("_at_opening") + col("_since_opening")
    with_offsets = hourly.join(hour_offsets, ["listener_id", "_hour"])
    return with_offsets.select(*events.columns, sequence_id.alias(id_column))


def _lag_within_hours(
    events: DataFrame, lag_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = _hour_window(order)
    # Filter null keys explicitly, or a join adds the filter to one pass and prevents shuffle reuse.
    has_key = isnotnull("listener_id") & isnotnull("_hour")
    bucketed = events.withColumn("_hour", time_bucket(order[0], HOUR_S)).filter(has_key)
    return bucketed.withColumns(
        {
            "previous": _lag_struct(lag_columns, window),
            "_opens": lag("_hour").over(window).isNull(),
            "_closes": lead("_hour").over(window).isNull(),
        }
    )


def _lag_across_hours(
    hourly: DataFrame, lag_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first and last event of each hour; `previous` is only valid for the first."""
    previous = _lag_struct(lag_columns, _listener_window(order))
    return hourly.filter("_opens OR _closes").withColumn("previous", previous)


def _lag_struct(lag_columns: Sequence[str], window: WindowSpec) -> Column:
    """Return the preceding row's `lag_columns` as a struct, or null if there is no such row.

    Columns are lagged individually because a lagged struct would be built before the shuffle. That
    doubles the shuffled row width and prevents the within-hour and cross-hour passes from reusing
    the same shuffle.
    """
    lagged = [lag(name).over(window).alias(name) for name in lag_columns]
    return when(lag("_hour").over(window).isNotNull(), struct(*lagged))


def _hour_window(order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("listener_id", "_hour").orderBy(*order)


def _listener_window(order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("listener_id").orderBy(*order)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
