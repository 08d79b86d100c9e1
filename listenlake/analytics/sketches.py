"""Approximate aggregations that use bounded-size, mergeable sketches to avoid large shuffles."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_seconds,
    to_json,
    trunc,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from listenlake.functions.times import (
    DAY_S,
    time_bucket_start,
    utc_date,
    utc_month,
    utc_year,
)
from listenlake.functions.tracks import is_song
from listenlake.operators.listens import union_listens
from listenlake.schemas import SONG_KEY
from listenlake.scratch import materialize_with_metrics

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14

# A theta sketch retains the smallest 2^13 to 2^14 hashes: at most 128 KB, for a standard error of
# 1.1% of the union size in any intersection or difference. Smaller audiences are counted exactly.
THETA_BITS = 13

MONTHS_IN = {"month": 1, "quarter": 3, "year": 12}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (10, 50, 90, 99)

# Per-partition sketches are merged in this many groups to avoid a single-task bottleneck.
MERGE_GROUPS = 256

# Maps each distinct-count metric in the daily summaries to its key columns.
DAILY_DISTINCT_KEYS = {
    "listeners": ("listener_id",),
    "artists": ("artist_name",),
    "songs": SONG_KEY,
}


def distinct_sketch(*columns: str) -> Column:
    """Aggregate a column's non-null values, or tuples of several columns, into an HLL sketch.

    Values are hashed first because the sketch ignores empty strings. The hash function skips
    nulls, so a null flag for each column is hashed too.
    """
    key_hash = xxhash64(*columns, *map(isnull, columns))
    if len(columns) == 1:
        key_hash = when(isnotnull(columns[0]), key_hash)
    return hll_sketch_agg(key_hash, REGISTER_BITS)


def merged_estimate(sketches: str) -> Column:
    """Aggregate a column of HLL sketches into the estimated distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketches)).alias(sketches)


def approx_artist_audience(plays: DataFrame) -> DataFrame:
    """Return plays and estimated listeners per artist and year. All-time rows have a null year."""
    yearly = (
        plays.dropna(subset="artist_name")
        .groupBy("artist_name", utc_year("played_at").alias("year"))
        .agg(
            count("*").alias("plays"), distinct_sketch("listener_id").alias("listeners")
        )
    )
    artist_year = ("artist_name", "year")
    periods = yearly.groupingSets([artist_year, ("artist_name",)], *artist_year)
    return periods.agg(F.sum("plays").alias("plays"), merged_estimate("listeners"))


def daily_summaries(plays: DataFrame) -> DataFrame:
    """Return the play count and HLL sketches of listeners, artists and songs per UTC day."""
    sketches = [
        distinct_sketch(*columns).alias(name)
        for name, columns in DAILY_DISTINCT_KEYS.items()
    ]
    by_day = plays.groupBy(time_bucket_start("played_at", DAY_S).alias("day_start"))
    return by_day.agg(count("*").alias("plays"), *sketches)


def unique_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up plays and estimated listeners, artists and songs by month, year and `all` time."""
    metrics = [
        zeroifnull(F.sum("plays")).alias("plays"),
        *map(merged_estimate, DAILY_DISTINCT_KEYS),
    ]
    day = utc_date("day_start")

    def roll_up(level: str) -> DataFrame:
        period_cols = lit(level).alias("level"), trunc(day, level).alias("period_start")
        return summaries.groupBy(*period_cols).agg(*metrics)

    overall = summaries.agg(lit("all").alias("level"), *metrics)
    return (
        roll_up("month")
        .unionByName(roll_up("year"))
        .unionByName(overall, allowMissingColumns=True)
    )


def audience_summaries(plays: DataFrame) -> DataFrame:
    """Build a theta sketch of `listeners` per artist and UTC month."""
    month_start = timestamp_seconds(
        unix_date(utc_month("played_at")).cast("long") * DAY_S
    )
    return (
        plays.dropna(subset="artist_name")
        .groupBy("artist_name", month_start.alias("month_start"))
        .agg(theta_sketch_agg("listener_id", THETA_BITS).alias("listeners"))
    )


def audience_turnover(summaries: DataFrame, period: str = "month") -> DataFrame:
    """Estimate each artist's listeners `kept`, `won` and `lost` since the previous period.

    `period` is month, quarter or year, and also names the period start date column. An artist has
    a row for every period with listeners, and for the next period unless the summaries end first.
    """
    period_start = trunc(utc_date("month_start"), period).alias(period)
    audiences = summaries.select("artist_name", period_start, "listeners")
    if MONTHS_IN[period] > 1:
        merged_sketch = theta_union_agg("listeners", THETA_BITS)
        audiences = audiences.groupBy("artist_name", period).agg(merged_sketch)
    keys = ["artist_name", period]
    shifted = audiences.withColumn(period, add_months(period, MONTHS_IN[period]))
    previous = shifted.filter(
        col(period) <= summaries.agg(F.max(period_start)).scalar()
    )
    joined = audiences.toDF(*keys, "now").join(
        previous.toDF(*keys, "before"), keys, "full"
    )

    def estimate_count(sketch: Column) -> Column:
        return zeroifnull(theta_sketch_estimate(sketch))

    def estimate_difference(left: str, right: str) -> Column:
        return estimate_count(coalesce(theta_difference(left, right), left))

    return joined.select(
        *keys,
        estimate_count(theta_intersection("now", "before")).alias("kept"),
        estimate_difference("now", "before").alias("won"),
        estimate_difference("before", "now").alias("lost"),
    )


def approx_listen_quantiles(plays: DataFrame, skips: DataFrame) -> DataFrame:
    """Estimate percentiles of `ms_played` per platform, separately for plays and skips."""
    kind = when(col("skipped"), "skip").otherwise("play")
    quantiles = percentile_approx(
        "ms_played", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        union_listens(plays, skips, "platform", "ms_played")
        .dropna(subset="ms_played")
        .groupBy(kind.alias("kind"), "platform")
        .agg(
            count("*").alias("listens"),
            *[quantiles[i].alias(f"p{p}_ms") for i, p in enumerate(PERCENTILES)],
        )
    )


def approx_hit_songs(plays: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every song with at least `min_share` of all plays, and none below half that share.

    A frequent-items sketch keeps a fixed number of counters, so the long tail of the catalogue is
    never shuffled. It is sized for an error below `0.25 * min_share`, and the reporting threshold
    is `0.75 * min_share`.
    """
    num_counters = math.ceil(20 / min_share)
    songs = plays.filter(is_song()).select(to_json(struct(*SONG_KEY)).alias("song"))
    partial_counts, metrics = materialize_with_metrics(
        songs.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
            count("*").alias("plays"),
            expr(f"approx_top_k(song, {num_counters}, {num_counters})").alias(
                "frequent"
            ),
        ),
        plays=zeroifnull(F.sum("plays")),
    )
    song = from_json("item", "track_name string, artist_name string")
    return (
        partial_counts.select(inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("plays"), song.alias("song"))
        .filter(col("plays") >= 0.75 * min_share * metrics["plays"])
        .select("song.*", "plays")
    )
