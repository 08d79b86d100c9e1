"""Event-time timers for detecting keys that have stopped receiving data.

Deadlines are stored in Spark state with event-time timeouts, so they survive a restart. Each call
into Python costs milliseconds, so keys are hashed into groups, each with an array of deadlines and
a timeout at the earliest one. The watermark drives the timeouts without dropping late rows: it is
derived from one branch of the stream, while rows reach the stateful operator through another branch
that has no event time.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    timestamp_millis,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from listenlake.workers import distribute_package

# Timeouts have millisecond precision, so microsecond values are passed as milliseconds. This
# supports timestamps up to the year 2255.
MAX_TIMESTAMP_MICROS = 9 * 10**15

# Each timer takes 16 bytes, so a billion keys need about 4 MB of state per group.
GROUPS = 4096
TIMER_COLUMNS = ["key", "deadline"]


def with_timeout_events(
    rows: DataFrame, key: str, event_time: Column, deadline: Column
) -> DataFrame:
    """Union the stream `rows` with a timeout row, holding only the bigint `key`, per expired key.

    A key's deadline is the latest non-null `deadline` of its rows since it last expired. It expires
    once the maximum `event_time` across all rows exceeds that deadline. The timeout row is emitted
    in the next micro-batch, even if no new data arrives.
    """
    distribute_package(rows.sparkSession)
    event_times = rows.select(
        timestamp_millis(_to_clamped_micros(event_time)).alias("time")
    )
    # Matches no rows, but unlike a literal false it is not optimised away along with the watermark.
    always_false = col("time") > timestamp_millis(lit(MAX_TIMESTAMP_MICROS))
    watermark_stream = event_times.withWatermark("time", "0 seconds").where(
        always_false
    )
    timers = (
        rows.where(isnotnull(key) & deadline.isNotNull())
        .select(col(key).alias("key"), _to_clamped_micros(deadline).alias("deadline"))
        .mapInArrow(_latest_per_key, "key long, deadline long")
        .withColumn("group", pmod(xxhash64("key"), GROUPS))
    )
    expired_keys = (
        watermark_stream.unionByName(timers, allowMissingColumns=True)
        .groupBy("group")
        .applyInPandasWithState(
            _process_timers,
            "key long",
            "timers binary",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return rows.unionByName(expired_keys.toDF(key), allowMissingColumns=True)


def _to_clamped_micros(timestamp: Column) -> Column:
    return least(greatest(unix_micros(timestamp), lit(1)), lit(MAX_TIMESTAMP_MICROS))


def _latest_per_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate to the latest deadline per key, so a hot key shuffles one row per Arrow batch."""
    for batch in batches:
        latest = pa.table(batch).group_by("key").aggregate([("deadline", "max")])
        yield from latest.rename_columns({"deadline_max": "deadline"}).to_batches()


def _process_timers(
    group: tuple, rows: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    (state_bytes,) = state.getOption or (b"",)
    stored_timers = np.frombuffer(state_bytes, np.int64).reshape(-1, len(TIMER_COLUMNS))
    timers = np.vstack(
        [stored_timers, *(pdf[TIMER_COLUMNS].to_numpy(np.int64) for pdf in rows)]
    )
    latest_first = timers[np.argsort(-timers[:, 1])]
    timers = latest_first[np.unique(latest_first[:, 0], return_index=True)[1]]
    keys, deadlines = timers.T
    is_expired = deadlines < state.getCurrentWatermarkMs()
    if is_expired.all():
        state.remove()
    else:
        state.update((timers[~is_expired].tobytes(),))
        state.setTimeoutTimestamp(int(deadlines[~is_expired].min()))
    if is_expired.any():
        yield pd.DataFrame({"key": keys[is_expired]})
