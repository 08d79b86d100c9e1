"""Orchestrate loads: all five in sequence, or poll ingestion concurrently with the artist backfill."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from listenlake.jobs.backfill import ArtistBackfillResult, backfill_artists
from listenlake.jobs.history import HistoryLoadResult, load_export_records
from listenlake.jobs.playlists import sync_playlists
from listenlake.jobs.popularity import PopularityEnrichmentResult, enrich_stream_counts
from listenlake.jobs.recent import RecentIngestResult, ingest_recent_plays
from listenlake.session import run_concurrently
from listenlake.sources.exports import DEFAULT_DIALECT, ExportDialect, read_exports
from listenlake.sources.landing import HISTORY_EXPORT, read_feed


@dataclass(frozen=True)
class RefreshResult:
    """Results of each load in a warehouse refresh."""

    recent: RecentIngestResult
    history: HistoryLoadResult
    playlists: DataFrame
    artists: ArtistBackfillResult
    popularity: PopularityEnrichmentResult


@dataclass(frozen=True)
class ConcurrentLoadResult:
    """Results of the concurrent ingestion and backfill, and of the follow-up backfill."""

    recent: RecentIngestResult
    artists: ArtistBackfillResult
    late_artists: ArtistBackfillResult


def refresh_warehouse(
    spark: SparkSession,
    landing: str,
    location: str,
    now: datetime | str | None = None,
    export_folder: str | None = None,
    dialect: ExportDialect = DEFAULT_DIALECT,
) -> RefreshResult:
    """Refresh the five warehouse tables with all landed data.

    Export records are read from `export_folder` if given, otherwise from the landing folder's
    `history_export` feed. Polls load before exports, which could advance a listener's cursor past
    plays captured only by polling. The two enrichments run last to cover all new rows. Every load
    is idempotent, so an interrupted refresh can simply be rerun.
    """
    now = now or datetime.now(UTC)
    if export_folder is None:
        export_records = read_feed(spark, landing, HISTORY_EXPORT)
    else:
        export_records = read_exports(spark, export_folder, dialect=dialect)
    return RefreshResult(
        recent=ingest_recent_plays(spark, landing, location),
        history=load_export_records(export_records, location, dialect),
        playlists=sync_playlists(spark, landing, location, now),
        artists=backfill_artists(spark, landing, location),
        popularity=enrich_stream_counts(spark, landing, location, now),
    )


def ingest_during_backfill(
    spark: SparkSession, landing: str, location: str
) -> ConcurrentLoadResult:
    """Ingest polled plays while the artist backfill runs on the same table.

    The jobs block each other only on writes. A short follow-up backfill adds credits to plays
    inserted after the first backfill listed its files.
    """
    concurrent_results = run_concurrently(
        spark,
        recent=lambda: ingest_recent_plays(spark, landing, location),
        artists=lambda: backfill_artists(spark, landing, location),
    )
    return ConcurrentLoadResult(
        **concurrent_results, late_artists=backfill_artists(spark, landing, location)
    )
