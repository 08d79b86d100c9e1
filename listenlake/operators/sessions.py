"""Sessionization: split a listener's listens at inactivity gaps of more than 30 minutes.

Listens are pre-aggregated into time slots as long as the gap threshold. A slot cannot contain a
session boundary, so sessions can be derived from the slots alone, and the number of slots per
listener is bounded by the time range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from listenlake.functions.times import time_bucket, is_within_seconds
from listenlake.operators.sequences import with_previous
from listenlake.schemas import LISTEN_KEY

SESSION_GAP_S = 30 * 60


def with_slot(listens: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Add `slot`, the time bucket of `gap_s` seconds that contains each listen."""
    return listens.withColumn("slot", time_bucket("played_at", gap_s))


def slot_spans(listens: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Return the `first_at` and `last_at` timestamps and `listens` count per listener and slot."""
    return (
        with_slot(listens, gap_s)
        .groupBy("listener_id", "slot")
        .agg(
            F.min("played_at").alias("first_at"),
            F.max("played_at").alias("last_at"),
            count("*").alias("listens"),
        )
    )


def number_sessions(spans: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Add `session_no`, starting at 1 for each listener, to possibly overlapping time spans."""
    listener_window = Window.partitionBy("listener_id").orderBy("first_at", "last_at")
    max_prior_end = F.max("last_at").over(
        listener_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_flag = when(is_within_seconds(max_prior_end, "first_at", gap_s), 0).otherwise(
        1
    )
    flagged = spans.withColumn("_starts", start_flag)
    return flagged.select(
        *spans.columns, F.sum("_starts").over(listener_window).alias("session_no")
    )


def count_transitions(
    plays: DataFrame, columns: Sequence[str], gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Count the direct `transitions` from each `source` to a different `target` within sessions.

    Both are structs of `columns`. A play with a null in any of them cannot be a source or target,
    but stays in the sequence, so the plays before and after it do not count as adjacent.
    """
    pairs = with_previous(plays.select(*LISTEN_KEY, *columns), ["played_at", *columns])
    source_columns = [col("previous")[name].alias(name) for name in columns]
    for column in (*source_columns, *map(col, columns)):
        pairs = pairs.filter(column.isNotNull())
    return (
        pairs.filter(is_within_seconds("previous.played_at", "played_at", gap_s))
        .select(
            struct(*source_columns).alias("source"), struct(*columns).alias("target")
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("transitions"))
    )
