"""Backfill artist credits and genres on stored plays from lookups.

Both jobs first scan a few columns to find the files with rows to update, then rewrite only those
files. A run with no changes writes nothing.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, pmod, struct, xxhash64, zeroifnull

from listenlake.operators import credits
from listenlake.operators.lookups import track_credits
from listenlake.operators.skew import join_on_values
from listenlake.scratch import materialize
from listenlake.sources.landing import ARTIST_LOOKUPS, TRACK_LOOKUPS, read_feed
from listenlake.sources.warehouse import open_table
from listenlake.tables import PLAYS

# A single changed row forces a file rewrite, so check a 1-in-N sample of tracks first and run the
# full check only on the files that the sample did not flag.
INITIAL_SAMPLE_INTERVAL = 64


@dataclass(frozen=True)
class ArtistBackfillResult:
    """Counts of tracks missing credits: in total, with a matching lookup, and without one."""

    pending: int
    enriched: int
    skipped: int


def backfill_artists(
    spark: SparkSession, landing: str, location: str
) -> ArtistBackfillResult:
    """Backfill credits from the latest track lookup for plays with no primary artist ID."""
    latest_credits = materialize(
        track_credits(read_feed(spark, landing, TRACK_LOOKUPS))
    )
    plays = open_table(spark, location, PLAYS)
    with plays.updating():
        pending_tracks = (
            plays.read()
            .filter(credits.is_missing_artist())
            .select("track_id")
            .distinct()
        )
        joined = pending_tracks.join(latest_credits, "track_id", "left")
        pending_count, enriched_count = joined.agg(count("*"), count("credits")).first()
        if enriched_count:
            apply_artist_credits(latest_credits, location)
    return ArtistBackfillResult(
        pending_count, enriched_count, skipped=pending_count - enriched_count
    )


def apply_artist_credits(
    latest_credits: DataFrame, location: str, months: Collection[date] | None = None
) -> None:
    """Apply `latest_credits` (one `credits` row per `track_id`) to plays with missing credits.

    `latest_credits` must be materialized. Spark can then broadcast it when small, so that finding
    the affected files shuffles no plays, and split skewed tracks automatically when it is large.
    If `months` is given, only those partitions are read.
    """

    def find_changed_files(pending_plays: DataFrame) -> DataFrame:
        changed_plays = pending_plays.join(latest_credits, "track_id").filter(
            "stored != credits"
        )
        return changed_plays.select(*PLAYS.folders).distinct()

    def find_files_to_rewrite(plays: DataFrame) -> DataFrame:
        stored_credits = struct(*credits.CREDIT_COLUMNS).alias("stored")
        pending_plays = plays.filter(credits.is_missing_artist()).select(
            "track_id", stored_credits, *PLAYS.folders
        )
        is_sampled = pmod(xxhash64("track_id"), INITIAL_SAMPLE_INTERVAL) == 0
        flagged_files = materialize(
            find_changed_files(pending_plays.filter(is_sampled))
        )
        return flagged_files.union(
            find_changed_files(
                pending_plays.join(flagged_files, PLAYS.folders, "left_anti")
            )
        )

    plays = open_table(latest_credits.sparkSession, location, PLAYS)
    plays.update(
        find_files_to_rewrite,
        lambda df: credits.backfill_artists(df, latest_credits),
        partitions=months,
    )


def backfill_genres(spark: SparkSession, landing: str, location: str) -> int:
    """Backfill missing genres from each play's primary artist and return the updated row count."""
    lookups = [
        read_feed(spark, landing, feed) for feed in (TRACK_LOOKUPS, ARTIST_LOOKUPS)
    ]
    join_keys = ["track_id", "primary_artist_id"]

    def count_plays_to_update(df: DataFrame, *group_cols: str) -> DataFrame:
        pending_counts = (
            df.filter(isnull("artist_genres")).groupBy(*join_keys, *group_cols).count()
        )
        return join_on_values(pending_counts, genres, join_keys, "left_semi")

    plays = open_table(spark, location, PLAYS)
    with plays.updating():
        genres = materialize(credits.lookup_missing_genres(plays.read(), *lookups))
        (updated_count,) = (
            count_plays_to_update(plays.read()).agg(zeroifnull(F.sum("count"))).first()
        )
        if updated_count:
            apply_genres = partial(credits.backfill_genres, genres=genres)
            plays.update(
                lambda df: count_plays_to_update(df, *PLAYS.folders), apply_genres
            )
    return updated_count
