"""Song, artist and audience queries aggregated across all listeners."""

from pyspark.sql import DataFrame, SparkSession

from listenlake.analytics import (
    adhoc,
    catalogue,
    concurrency,
    reports,
    sketches,
    trends,
)
from listenlake.jobs import summaries
from listenlake.plans import load_sql
from listenlake.plans.trial import create_sandbox_warehouse
from listenlake.sources.landing import (
    ARTIST_LOOKUPS,
    POPULARITY_LOOKUPS,
    TRACK_LOOKUPS,
    read_feed,
)
from listenlake.sources.warehouse import read_table
from listenlake.tables import PAST_SKIPS, PLAYS, STREAM_COUNTS


def adhoc_select(spark: SparkSession, folder: str) -> DataFrame:
    """Query the 500 most played tracks with ad hoc SQL over all five tables."""
    return adhoc.run_query(spark, load_sql("track_overview"), folder)


def adhoc_with_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Query listening habits by hour of day with ad hoc SQL that calls the library's functions."""
    return adhoc.run_query(spark, load_sql("hourly_habits"), folder)


def overall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listening report aggregated across all listeners."""
    return reports.listening_report(read_table(spark, folder, PLAYS), by=())


def weekly_song_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 songs for each week."""
    return trends.weekly_song_chart(read_table(spark, folder, PLAYS))


def genre_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each genre's share of listening per month."""
    return trends.genre_share_by_month(read_table(spark, folder, PLAYS))


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly listener retention for each starting-month cohort."""
    return trends.listener_retention(read_table(spark, folder, PLAYS))


def platform_country_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate listening by platform and country, with subtotals and a grand total."""
    return catalogue.platform_country_totals(
        read_table(spark, folder, PLAYS), read_table(spark, folder, PAST_SKIPS)
    )


def daily_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent listens per day, across all listeners."""
    return concurrency.daily_peak_load(
        read_table(spark, folder, PLAYS), read_table(spark, folder, PAST_SKIPS)
    )


def track_skip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the skip rate of each track."""
    return catalogue.track_skip_rates(
        read_table(spark, folder, PLAYS), read_table(spark, folder, PAST_SKIPS)
    )


def skip_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise skipped listens by start and end reason, including time to skip."""
    return catalogue.skip_reasons(read_table(spark, folder, PAST_SKIPS))


def track_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Return completion per track: the fraction of its duration that listeners hear."""
    return catalogue.track_completion(
        read_table(spark, folder, PLAYS),
        read_table(spark, folder, PAST_SKIPS),
        read_feed(spark, folder, TRACK_LOOKUPS),
    )


def unbeaten_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Pareto-optimal tracks by play count, completion and skip rate."""
    return catalogue.pareto_optimal_tracks(
        read_table(spark, folder, PLAYS),
        read_table(spark, folder, PAST_SKIPS),
        read_feed(spark, folder, TRACK_LOOKUPS),
    )


def next_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five songs most often played immediately after each song."""
    return catalogue.next_songs(read_table(spark, folder, PLAYS))


def credited_artist_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plays and audience of each credited artist, including guest appearances."""
    return catalogue.credited_artist_plays(
        read_table(spark, folder, PLAYS), read_feed(spark, folder, ARTIST_LOOKUPS)
    )


def stream_count_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored stream counts with the provider's latest counts."""
    return catalogue.stream_count_growth(
        read_table(spark, folder, STREAM_COUNTS),
        read_feed(spark, folder, POPULARITY_LOOKUPS),
    )


def approx_artist_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each artist's distinct listeners, per year and for all time."""
    return sketches.approx_artist_audience(read_table(spark, folder, PLAYS))


def approx_unique_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct listeners, artists and songs per month, per year and overall.

    The estimates are rolled up from daily summaries.
    """
    location = create_sandbox_warehouse(spark, folder)
    summaries.summarise_days(spark, folder, location)
    return sketches.unique_by_period(
        read_table(spark, location, summaries.DAILY_SUMMARIES)
    )


def approx_audience_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each artist's retained, gained and churned listeners from monthly summaries."""
    location = create_sandbox_warehouse(spark, folder)
    summaries.summarise_audiences(spark, folder, location)
    return sketches.audience_turnover(
        read_table(spark, location, summaries.ARTIST_AUDIENCES)
    )


def approx_listen_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of listen duration by platform."""
    return sketches.approx_listen_quantiles(
        read_table(spark, folder, PLAYS), read_table(spark, folder, PAST_SKIPS)
    )


def approx_hit_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the songs that account for at least 1 in 500 plays, with estimated counts."""
    return sketches.approx_hit_songs(read_table(spark, folder, PLAYS))
