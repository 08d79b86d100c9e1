"""Listener taste metrics: track popularity, release decade and spoken-word content."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from listenlake.functions.times import try_parse_utc
from listenlake.functions.tracks import release_decade
from listenlake.operators.cumulative import exact_median, magnitude_band, running_total
from listenlake.operators.history import RECORD_ORDER
from listenlake.operators.lookups import get_latest_successful
from listenlake.operators.popularity import track_stream_counts
from listenlake.operators.ranking import first_per_key
from listenlake.operators.skew import find_hot_keys, salted_join
from listenlake.scratch import materialize


def mainstream_scores(plays: DataFrame, stream_counts: DataFrame) -> DataFrame:
    """Return the median worldwide stream count of each listener's plays and its percentile rank.

    Only plays of tracks with a stream count are rated. `percentile` is the share of rated listeners
    with an equal or lower median, so the most mainstream listener scores 1.
    """
    play_counts = plays.groupBy("listener_id", "track_id").agg(
        count("*").alias("plays")
    )
    enriched = find_hot_keys(plays, "track_id").join(
        play_counts, track_stream_counts(stream_counts), "left"
    )
    histogram = materialize(
        enriched.groupBy("listener_id", "stream_count").agg(
            F.sum("plays").alias("plays")
        )
    )
    rated_plays = when(isnotnull("stream_count"), col("plays")).otherwise(0)
    totals = histogram.groupBy("listener_id").agg(
        F.sum("plays").alias("plays"), F.sum(rated_plays).alias("rated_plays")
    )
    medians = exact_median(histogram, ["listener_id"], "stream_count", "plays")
    listener_stats = materialize(totals.join(medians, "listener_id", "left"))

    median_counts = listener_stats.dropna(subset="median").groupBy("median").count()
    percentiles = running_total(
        median_counts, [], magnitude_band("median"), ["median"], "count"
    ).select("median", (col("running") / col("total")).alias("percentile"))
    return salted_join(listener_stats, percentiles, ["median"], "left").select(
        "listener_id",
        "plays",
        "rated_plays",
        col("median").alias("median_streams"),
        "percentile",
    )


def release_decades(plays: DataFrame, track_lookups: DataFrame) -> DataFrame:
    """Count each listener's plays by release decade, which is null if the date is unknown.

    Exported plays have no release date, so it is filled in from the track lookups.
    """
    dated = (
        plays.dropna(subset="release_date")
        .groupBy("listener_id", "release_date")
        .count()
    )
    undated = plays.filter(isnull("release_date"))
    release_dates = get_latest_successful(
        track_lookups, ["track_id"], "body.album.release_date"
    )
    enriched = find_hot_keys(undated, "track_id").join(
        undated.groupBy("listener_id", "track_id").count(), release_dates, "left"
    )
    decade_counts = (
        dated.unionByName(enriched.select(*dated.columns))
        .groupBy("listener_id", release_decade("release_date").alias("decade"))
        .agg(F.sum("count").alias("plays"))
    )
    total_plays = F.sum("plays").over(Window.partitionBy("listener_id"))
    return decade_counts.withColumn("share", col("plays") / total_plays)


def spoken_word_listening(export: DataFrame) -> DataFrame:
    """Aggregate each listener's podcast and audiobook records, which the history load excludes."""

    def build_content(kind: str, title_col: str, item_col: str):
        fields = (
            lit(kind).alias("kind"),
            col(title_col).alias("title"),
            col(item_col).alias("item"),
        )
        return when(isnotnull(item_col), struct(*fields))

    content = coalesce(
        build_content("podcast", "episode_show_name", "episode_uri"),
        build_content("audiobook", "audiobook_title", "audiobook_chapter_uri"),
    )
    records = (
        export.dropna(how="all", subset=["episode_uri", "audiobook_chapter_uri"])
        .withColumns({"content": content, "played_at": try_parse_utc("ts")})
        .select("listener_id", "content.*", "played_at", "ms_played", *RECORD_ORDER)
        .dropna(subset="played_at")
    )
    listens = first_per_key(
        records, ["listener_id", "kind", "item", "played_at"], RECORD_ORDER
    )
    return listens.groupBy("listener_id", "kind", "title").agg(
        count("*").alias("listens"),
        count_distinct("item").alias("items"),
        zeroifnull(F.sum("ms_played")).alias("ms_played"),
        F.max("played_at").alias("last_at"),
    )
