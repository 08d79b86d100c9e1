"""Daily, weekly and monthly listening trends.

Plays are pre-aggregated by calendar period. Each window then runs over one row per period, so its
partition size is bounded by the number of periods.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lag,
    lead,
    months_between,
    posexplode,
    unix_date,
    when,
    zeroifnull,
)

from listenlake.functions.durations import finite_or_null
from listenlake.functions.times import utc_date, utc_month, utc_week
from listenlake.functions.tracks import is_song, split_list
from listenlake.operators.ranking import top_k
from listenlake.schemas import SONG_KEY


def rolling_listening_time(plays: DataFrame) -> DataFrame:
    """Return listening time per listener and active day, with trailing 7- and 28-day totals."""

    def trailing_window(days: int) -> WindowSpec:
        by_day = Window.partitionBy("listener_id").orderBy(unix_date("day"))
        return by_day.rangeBetween(1 - days, Window.currentRow)

    daily = plays.groupBy("listener_id", utc_date("played_at").alias("day")).agg(
        count("*").alias("plays"),
        zeroifnull(F.sum(finite_or_null("duration_s"))).alias("seconds"),
    )
    return daily.withColumns(
        {
            "seconds_7d": F.sum("seconds").over(trailing_window(7)),
            "seconds_28d": F.sum("seconds").over(trailing_window(28)),
            "active_days_28d": count("*").over(trailing_window(28)),
        }
    )


def artist_discovery(plays: DataFrame) -> DataFrame:
    """Count total, new and retained artists per listener and month.

    A new artist is retained if the listener plays them again in any later month.
    """
    monthly = (
        plays.dropna(subset="artist_name")
        .groupBy("listener_id", "artist_name", utc_month("played_at").alias("month"))
        .agg(count("*").alias("plays"))
    )
    artist_window = Window.partitionBy("listener_id", "artist_name").orderBy("month")
    flagged = monthly.withColumns(
        {
            "is_new": lag("month").over(artist_window).isNull(),
            "comes_back": lead("month").over(artist_window).isNotNull(),
        }
    )
    return flagged.groupBy("listener_id", "month").agg(
        count("*").alias("artists"),
        count_if("is_new").alias("new_artists"),
        F.sum(when(col("is_new"), col("plays")).otherwise(0)).alias("new_artist_plays"),
        count_if(col("is_new") & col("comes_back")).alias("kept_artists"),
    )


def listener_retention(plays: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, grouping listeners by their first active month."""
    active_months = plays.select(
        "listener_id", utc_month("played_at").alias("month")
    ).distinct()
    cohort = F.min("month").over(Window.partitionBy("listener_id"))
    months_since = months_between("month", "cohort").cast("int")
    # Every listener is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("listeners").over(Window.partitionBy("cohort"))
    return (
        active_months.withColumn("cohort", cohort)
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(count("*").alias("listeners"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("listeners") / col("cohort_size"))
    )


def weekly_song_chart(plays: DataFrame, k: int = 20) -> DataFrame:
    """Return each week's overall top `k` songs, with previous-week rank and weeks on the chart."""
    weekly = (
        plays.filter(is_song())
        .groupBy(utc_week("played_at").alias("week"), *SONG_KEY)
        .agg(
            count("*").alias("plays"), count_distinct("listener_id").alias("listeners")
        )
    )
    song_window = Window.partitionBy(*SONG_KEY).orderBy("week")
    charted_last_week = lag("week").over(song_window) == date_sub("week", 7)
    return top_k(weekly, ["week"], "plays", SONG_KEY, k).withColumns(
        {
            "previous_rank": when(charted_last_week, lag("rank").over(song_window)),
            "weeks_on_chart": count("*").over(song_window),
        }
    )


def genre_share_by_month(plays: DataFrame) -> DataFrame:
    """Return each genre's monthly share of genre-tagged plays, with the previous month's share.

    A play counts for each of its genres, so the shares of a month can add up to more than 1.
    """
    genres = plays.select(
        "listener_id",
        utc_month("played_at").alias("month"),
        posexplode(split_list("artist_genres")).alias("position", "genre"),
    )
    monthly = genres.groupBy("month", "genre").agg(
        count("*").alias("plays"), count_distinct("listener_id").alias("listeners")
    )
    # One row per calendar month, so this is small enough to broadcast at any scale.
    totals = (
        genres.filter("position = 0").groupBy("month").agg(count("*").alias("total"))
    )
    genre_window = Window.partitionBy("genre").orderBy("month")
    played_last_month = lag("month").over(genre_window) == add_months("month", -1)
    return (
        monthly.join(broadcast(totals), "month")
        .select(*monthly.columns, (col("plays") / col("total")).alias("share"))
        .withColumn(
            "previous_share", when(played_last_month, lag("share").over(genre_window))
        )
    )
