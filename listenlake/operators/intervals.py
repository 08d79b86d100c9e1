"""Count overlapping intervals with a sweep line algorithm, avoiding a self-join.

Each interval becomes a start event (+1) and an end event (-1), so cost is independent of its
length. Events are summed per timestamp, then swept in parallel, partitioned by time bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
)

from listenlake.functions.times import DAY_S, HOUR_S, time_bucket
from listenlake.operators.cumulative import with_preceding_aggregates


def coverage(
    intervals: DataFrame, group_cols: Sequence[str], bucket_s: int = HOUR_S
) -> DataFrame:
    """Split each group's `intervals` into disjoint segments at every interval boundary.

    Intervals and segments are half-open, [`since`, `until`), so adjacent intervals do not overlap.
    Empty, reversed and null intervals are ignored. For each segment, `depth` is the number of
    intervals covering it (at least 1) and `ending` is the number that end with it.
    """
    events = array(
        struct(col("since").alias("at"), lit(1).alias("change")),
        struct(col("until").alias("at"), lit(-1).alias("change")),
    )
    boundaries = (
        intervals.filter("since < until")
        .select(*group_cols, inline(events))
        .groupBy(*group_cols, col("at").alias("until"))
        .agg(
            F.sum("change").alias("change"), count_if(col("change") < 0).alias("ending")
        )
    )
    segments = with_preceding_aggregates(
        boundaries,
        group_cols,
        time_bucket("until", bucket_s),
        ["until"],
        since=(F.max, "until"),
        depth=(F.sum, "change"),
    )
    return segments.filter("depth > 0").select(
        *group_cols, "since", "until", "depth", "ending"
    )


def cut_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split each interval into one row per UTC `day` it overlaps, clipped to that day."""
    days = sequence(time_bucket("since", DAY_S), time_bucket("until", DAY_S))
    day_start, day_end = (
        timestamp_seconds((col("day") + offset) * DAY_S) for offset in (0, 1)
    )
    clipped_cols = {
        "since": greatest("since", day_start),
        "until": least("until", day_end),
        "day": date_from_unix_date(col("day").cast("int")),
    }
    return (
        intervals.withColumn("day", explode(days))
        .withColumns(clipped_cols)
        .filter("since < until")
    )


def covered_ms(weight: Column | int = 1) -> Column:
    """Return an aggregate that sums segment durations times `weight`, in whole milliseconds."""
    duration_us = unix_micros("until") - unix_micros("since")
    total_us = F.sum(duration_us.cast("decimal(19,0)") * lit(weight).cast("long"))
    return call_function("div", total_us, lit(1000))


def peak() -> tuple[Column, Column]:
    """Return aggregates for the maximum depth (`peak`) and when it first occurs (`peak_at`)."""
    peak_at = min_by("since", struct(-col("depth"), "since"))
    return F.max("depth").alias("peak"), peak_at.alias("peak_at")
