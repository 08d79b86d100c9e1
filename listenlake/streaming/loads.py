"""Streaming ingestion of plays, skips and artist credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.times import utc_month
from listenlake.jobs.backfill import apply_artist_credits
from listenlake.jobs.history import load_export_records
from listenlake.jobs.recent import quarantine_invalid_items, with_genres
from listenlake.operators import polls
from listenlake.operators.credits import is_missing_artist
from listenlake.operators.lookups import looked_up_credits, is_successful
from listenlake.operators.ranking import first_per_key
from listenlake.schemas import DATE, STRING, build_struct
from listenlake.scratch import materialize, materialize_with_metrics
from listenlake.sources import files
from listenlake.sources.exports import (
    DEFAULT_DIALECT,
    ExportDialect,
    read_exports_stream,
)
from listenlake.sources.landing import RECENT_PAGES, TRACK_LOOKUPS, read_feed_stream
from listenlake.sources.unread import unread_files
from listenlake.sources.warehouse import StoredTable, open_table
from listenlake.streaming.running import AVAILABLE_NOW, Pace, start
from listenlake.tables import PLAYS, ByBucket, Table

# The months in which a track has plays without a primary artist id.
PENDING_TRACKS = Table(
    "tracks_without_credits",
    build_struct(track_id=STRING, month=DATE),
    key=("track_id", "month"),
    layout=ByBucket(("track_id",), buckets=1),
)


def stream_recent_plays(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate polled plays, enrich them with genres and insert them as their pages arrive.

    The checkpoint replaces the batch load's cursor, so late-arriving pages are still loaded.
    """

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        plays_table = open_table(pages.sparkSession, location, PLAYS)
        items, metrics = materialize_with_metrics(
            polls.flatten_recent(pages), items=count("*"), rejected=count("reason")
        )
        if metrics["rejected"]:
            quarantine_invalid_items(items, location)
        if metrics["items"] > metrics["rejected"]:
            with plays_table.writing():
                new_plays = plays_table.absent(polls.deduplicate_plays(items))
                plays_table.append(with_genres(new_plays, items, landing))

    pages = read_feed_stream(spark, landing, RECENT_PAGES, pace.files_per_batch)
    return start(pages, process_batch, checkpoint, pace)


def stream_history_load(
    spark: SparkSession,
    export_folder: str,
    location: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    dialect: ExportDialect = DEFAULT_DIALECT,
) -> StreamingQuery:
    """Load export files into `plays` and `past_skips` as listeners upload them."""
    records = read_exports_stream(spark, export_folder, pace.files_per_batch, dialect)
    return stream_export_records(records, location, checkpoint, pace, dialect)


def stream_export_records(
    records: DataFrame,
    location: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    dialect: ExportDialect = DEFAULT_DIALECT,
) -> StreamingQuery:
    """Load any stream of export records into `plays` and `past_skips`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_export_records(batch_df, location, dialect)

    return start(records, process_batch, checkpoint, pace)


def stream_artist_backfill(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Backfill the artist credits of stored plays as track lookups arrive.

    Each micro-batch reads only new files and the month partitions in which its tracks are pending.
    """

    def process_batch(lookups: DataFrame, batch_id: int) -> None:
        track_credits = materialize(resolve_final_credits(lookups))
        plays_table = open_table(lookups.sparkSession, location, PLAYS)
        with plays_table.updating():
            pending_table = _refresh_pending_tracks(plays_table)
            matched_tracks = pending_table.matching(
                track_credits.select("track_id"), None
            )
            (months,) = matched_tracks.agg(collect_set("month")).first()
            if months:
                apply_artist_credits(track_credits, location, months)
                resolved_tracks = track_credits.filter(
                    isnotnull("credits.primary_artist_id")
                )
                pending_table.delete(resolved_tracks.select("track_id"))

    lookups = read_feed_stream(spark, landing, TRACK_LOOKUPS, pace.files_per_batch)
    return start(lookups, process_batch, checkpoint, pace)


def resolve_final_credits(lookups: DataFrame) -> DataFrame:
    """Return the `credits` each track would have if its lookups were applied sequentially.

    Use the first successful lookup with a primary artist id, since the track is no longer pending
    after it, or fall back to the last successful lookup. This makes the result independent of
    micro-batch boundaries.
    """
    successful_lookups = lookups.filter(is_successful()).select(
        "track_id", "response_id", looked_up_credits()
    )
    is_unresolved = isnull("credits.primary_artist_id")
    response_id = col("response_id")
    order_by = [is_unresolved, when(is_unresolved, -response_id).otherwise(response_id)]
    return first_per_key(successful_lookups, ["track_id"], order_by).select(
        "track_id", "credits"
    )


def _refresh_pending_tracks(plays_table: StoredTable) -> StoredTable:
    """Update and return `PENDING_TRACKS`, using files added to `plays_table` since the last batch."""
    spark = plays_table.spark
    pending_table = open_table(spark, plays_table.location, PENDING_TRACKS)
    with unread_files(
        plays_table.path if plays_table.exists() else None, PLAYS.name, pending_table
    ) as paths:
        if paths:
            new_plays = spark.read.schema(PLAYS.schema).parquet(
                *map(files.as_pattern, paths)
            )
            month = utc_month("played_at").alias("month")
            tracks = (
                new_plays.filter(is_missing_artist())
                .select("track_id", month)
                .distinct()
            )
            pending_table.insert_new(materialize(tracks))
    return pending_table
