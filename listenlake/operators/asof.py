"""As-of join: match each row to the row of another table that is closest in time.

To avoid a pairwise join, both tables are unioned into one timeline per key, and a window function
forward-fills the last match. The timeline is bucketed into time slots, and skewed slots are salted
across tasks, so no single task has to sort an entire key. Each slot is seeded with the nearest
candidates before and after it, found by a window over the slots themselves. The number of slots
per key is bounded by the time range.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    count,
    explode,
    expr,
    isnull,
    last,
    struct,
    transform,
    unix_date,
    unix_micros,
    when,
)

from listenlake.functions.times import to_micros
from listenlake.operators.skew import find_hot_keys
from listenlake.scratch import materialize

# Timeline scan order for each join direction: 1 is ascending time, -1 is descending.
SCAN_DIRECTIONS = {"backward": (1,), "forward": (-1,), "nearest": (1, -1)}


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    direction: Literal["backward", "forward", "nearest"] = "backward",
    tolerance: timedelta | None = None,
    exact_matches: bool = True,
    slot: timedelta = timedelta(days=1),
) -> DataFrame:
    """Left-join each `left` row to the closest `right` row in time with the same join keys `on`.

    `backward` selects the latest row at or before it, `forward` the earliest at or after it, and
    `nearest` the closest, preferring the earlier on a tie. The right columns are null if there is
    no match within `tolerance`. If `exact_matches` is false, rows with equal times do not match.
    Time columns must be timestamps or dates (interpreted as UTC).

    If several `right` rows share a key and time, the greatest by struct ordering is used. Null keys
    and times never match. `slot` is the time bucket size and does not affect the result; each slot
    should hold a moderate number of `right` timestamps per key.
    """
    right_cols = [name for name in right.columns if name not in on]
    if conflicting_cols := set(right_cols) & set(left.columns):
        raise ValueError(
            f"both sides have {', '.join(sorted(conflicting_cols))}; rename one"
        )
    if direction not in SCAN_DIRECTIONS:
        raise ValueError(f"the direction must be one of {', '.join(SCAN_DIRECTIONS)}")
    slot_keys = [*on, "_slot"]
    slot_id = expr(f"_at div {to_micros(slot)}")
    left_rows = left.withColumn("_at", _to_epoch_micros(left, left_time)).withColumn(
        "_slot", slot_id
    )
    left_counts = materialize(
        left_rows.groupBy(*slot_keys).agg(count("*").alias("_asks"))
    )
    candidates = materialize(
        right.dropna(subset=[*on, right_time])
        .withColumn("_at", _to_epoch_micros(right, right_time))
        .groupBy(*on, "_at")
        .agg(slot_id.alias("_slot"), F.max(struct("_at", *right_cols)).alias("_offer"))
        .drop("_at")
    )
    candidates = candidates.unionByName(
        _cross_slot_candidates(left_counts, candidates, on, SCAN_DIRECTIONS[direction])
    )

    hot_slots = find_hot_keys(left_counts, *slot_keys, weight=col("_asks"))
    replicated = hot_slots.copy(candidates).withColumn("_at", col("_offer._at"))
    timeline = hot_slots.deal(left_rows).unionByName(
        replicated, allowMissingColumns=True
    )
    is_left_row = isnull("_offer")
    tiebreaker = is_left_row if exact_matches else ~is_left_row
    scan_matches = [
        _last_non_null(
            col("_offer"), [*slot_keys, "_part"], sign * col("_at"), tiebreaker
        )
        for sign in SCAN_DIRECTIONS[direction]
    ]
    matched = timeline.withColumn("_found", array(*scan_matches)).filter(is_left_row)
    closest = matched.withColumn("_closest", _closest_match(col("_found"), tolerance))
    return closest.select(
        *left.columns, *(col("_closest")[name].alias(name) for name in right_cols)
    )


def _to_epoch_micros(df: DataFrame, col_name: str) -> Column:
    dtype = dict(df.dtypes)[col_name]
    if dtype == "date":
        return unix_date(col_name) * to_micros(timedelta(days=1))
    if dtype == "timestamp":
        return unix_micros(col_name)
    raise TypeError(f"{col_name} is neither an instant nor a day")


def _last_non_null(
    value: Column, partition_cols: Sequence[str], *order: Column
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value, ignorenulls=True).over(window)


def _cross_slot_candidates(
    left_counts: DataFrame,
    candidates: DataFrame,
    on: Sequence[str],
    scan_directions: Sequence[int],
) -> DataFrame:
    """For each slot with left rows, return the last candidate before it in each scan direction."""
    boundary_aggs = {1: F.max("_offer"), -1: F.min("_offer")}
    slots = (
        left_counts.dropna()
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy(*on, "_slot")
        .agg(
            F.max("_asks").alias("_asks"),
            array(*map(boundary_aggs.get, scan_directions)).alias("_ends"),
        )
    )
    preceding_candidates = [
        _last_non_null(col("_ends")[index], on, sign * col("_slot"))
        for index, sign in enumerate(scan_directions)
    ]
    left_slots = slots.withColumn("_passed", array(*preceding_candidates)).filter(
        "_asks > 0"
    )
    return left_slots.select(
        *on, "_slot", explode(array_compact("_passed")).alias("_offer")
    )


def _closest_match(candidates: Column, tolerance: timedelta | None) -> Column:
    def with_distance(candidate: Column) -> Column:
        return struct(
            F.abs(candidate["_at"] - col("_at")).alias("distance"),
            candidate.alias("offer"),
        )

    closest = array_min(transform(array_compact(candidates), with_distance))
    if tolerance is None:
        return closest["offer"]
    return when(closest["distance"] <= to_micros(tolerance), closest["offer"])
