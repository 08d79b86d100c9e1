"""Track, song, artist and platform metrics aggregated across all listeners."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    when,
    zeroifnull,
)

from listenlake.functions.fractions import fraction_sort_key
from listenlake.functions.tracks import is_polled, split_list
from listenlake.operators.cumulative import exact_median
from listenlake.operators.listens import union_listens, play_and_skip_counts
from listenlake.operators.lookups import audience_counts, get_latest_successful
from listenlake.operators.ranking import top_k
from listenlake.operators.sessions import count_transitions
from listenlake.operators.skew import find_hot_keys, join_on_values, salted_join
from listenlake.operators.skyline import skyline
from listenlake.schemas import SONG_KEY


def platform_country_totals(plays: DataFrame, skips: DataFrame) -> DataFrame:
    """Aggregate listens by platform and country, with subtotals and a grand total.

    `level` distinguishes a null in a subtotal row from an unknown platform or country.
    """
    dimensions = ["platform", "conn_country"]
    # Pre-aggregate per listener, because the cube expands each input row into four.
    per_listener = (
        union_listens(plays, skips, *dimensions, "ms_played")
        .groupBy(*dimensions, "listener_id")
        .agg(*play_and_skip_counts(), F.sum("ms_played").alias("ms_played"))
    )
    levels = array(*map(lit, ["both", "platform", "country", "total"]))
    totals = per_listener.cube(*dimensions).agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        F.sum("plays").alias("plays"),
        F.sum("skips").alias("skips"),
        count_distinct("listener_id").alias("listeners"),
        zeroifnull(F.sum("ms_played")).alias("ms_played"),
    )
    return totals.select(
        "level", *dimensions, "plays", "skips", "listeners", "ms_played"
    )


def track_skip_rates(plays: DataFrame, skips: DataFrame) -> DataFrame:
    """Compute each track's skip rate, excluding polled plays because polls never report skips."""
    per_listener = (
        union_listens(plays.filter(~is_polled()), skips)
        .groupBy("track_id", "listener_id")
        .agg(*play_and_skip_counts())
    )
    return per_listener.groupBy("track_id").agg(
        F.sum("plays").alias("plays"),
        F.sum("skips").alias("skips"),
        (F.sum("skips") / (F.sum("plays") + F.sum("skips"))).alias("skip_rate"),
        count("*").alias("listeners"),
        count_if(col("plays") == 0).alias("always_skipping"),
    )


def skip_reasons(skips: DataFrame) -> DataFrame:
    """Count skips by start reason, end reason and shuffle mode, with the median play time."""
    group_cols = ["reason_start", "reason_end", "shuffle"]
    total_skips = skips.agg(count("*")).scalar()
    totals = skips.groupBy(*group_cols).agg(
        count("*").alias("skips"), count_distinct("listener_id").alias("listeners")
    )
    histogram = skips.groupBy(*group_cols, "ms_played").count()
    medians = exact_median(histogram, group_cols, "ms_played", "count")
    return join_on_values(totals, medians, group_cols, "left").select(
        *group_cols,
        "skips",
        (col("skips") / total_skips).alias("share"),
        "listeners",
        col("median").alias("median_ms"),
    )


def track_completion(
    plays: DataFrame, skips: DataFrame, track_lookups: DataFrame
) -> DataFrame:
    """Compute each track's mean completion rate and count listens reaching 90% as `finished`."""
    finished_threshold_ms = col("length_ms") - expr("length_ms div 10")
    return _group_listens_by_track(plays, skips, track_lookups).agg(
        count("*").alias("listens"),
        avg(col("heard_ms") / col("length_ms")).alias("mean_completion"),
        count_if(col("ms_played") >= finished_threshold_ms).alias("finished"),
    )


def pareto_optimal_tracks(
    plays: DataFrame, skips: DataFrame, track_lookups: DataFrame
) -> DataFrame:
    """Return the Pareto frontier of tracks by play count, mean completion and skip rate.

    The frontier contains the best track under any weighting of the three metrics. Listens without
    a play time and tracks without a duration are excluded. Rates are compared as exact fractions.
    """
    track_stats = _group_listens_by_track(plays, skips, track_lookups).agg(
        *play_and_skip_counts(),
        count("*").alias("listens"),
        F.sum("heard_ms").alias("heard_ms"),
    )
    completion = fraction_sort_key("heard_ms", "listens", "length_ms")
    return skyline(
        track_stats, ("plays", completion, fraction_sort_key("plays", "listens"))
    ).select(
        "track_id",
        "plays",
        "skips",
        (col("skips") / col("listens")).alias("skip_rate"),
        (col("heard_ms") / col("listens") / col("length_ms")).alias("mean_completion"),
    )


def next_songs(plays: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` next songs for each song, with their share of its outgoing transitions."""
    transitions = count_transitions(plays, SONG_KEY)
    outgoing_totals = transitions.groupBy("source").agg(
        F.sum("transitions").alias("total")
    )
    return (
        top_k(transitions, ["source"], "transitions", ["target"], k)
        .join(outgoing_totals, "source")
        .select(
            "source.*",
            "rank",
            col("target.track_name").alias("next_track_name"),
            col("target.artist_name").alias("next_artist_name"),
            "transitions",
            (col("transitions") / col("total")).alias("share"),
        )
    )


def credited_artist_plays(plays: DataFrame, artist_lookups: DataFrame) -> DataFrame:
    """Count lead plays, guest plays and distinct listeners for each credited artist.

    Names come from the lookups because a name can contain a comma, so the stored list of names
    cannot be split safely.
    """
    is_lead = col("artist_id").eqNullSafe(col("primary_artist_id"))
    artist_counts = (
        plays.withColumn("artist_id", explode(split_list("artist_ids")))
        .groupBy("artist_id")
        .agg(
            count_if(is_lead).alias("lead_plays"),
            count_if(~is_lead).alias("guest_plays"),
            count_distinct("listener_id").alias("listeners"),
        )
    )
    name_col = col("body.name").alias("artist_name")
    artist_names = get_latest_successful(artist_lookups, ["artist_id"], name_col)
    return artist_counts.join(artist_names, "artist_id", "left").select(
        "artist_id", "artist_name", "lead_plays", "guest_plays", "listeners"
    )


def stream_count_growth(
    stream_counts: DataFrame, popularity_lookups: DataFrame
) -> DataFrame:
    """Measure staleness as the ratio of the provider's latest stream count to the stored count."""
    stored = stream_counts.groupBy("track_id", "song_uuid").agg(
        F.max("stream_count").alias("stored_count")
    )
    latest = audience_counts(popularity_lookups).withColumnRenamed(
        "stream_count", "latest_count"
    )
    growth = when(col("stored_count") > 0, col("latest_count") / col("stored_count"))
    return (
        find_hot_keys(stream_counts, "song_uuid")
        .join(stored, latest, "left")
        .select(*stored.columns, "checked_at", "latest_count", growth.alias("growth"))
    )


def _group_listens_by_track(
    plays: DataFrame, skips: DataFrame, track_lookups: DataFrame
) -> GroupedData:
    """Group timed listens by track of known `length_ms`, with `heard_ms` clamped to that length."""
    length = col("length_ms")
    track_lengths = (
        get_latest_successful(
            track_lookups, ["track_id"], col("body.duration_ms").alias("length_ms")
        )
        .filter(length > 0)
        .select("track_id", "length_ms")
    )
    listens = union_listens(plays, skips, "ms_played").dropna(subset="ms_played")
    return (
        salted_join(listens, track_lengths, ["track_id"])
        .withColumn("heard_ms", least(greatest("ms_played", lit(0)), length))
        .groupBy("track_id", "length_ms")
    )
