"""Enrich tracks with worldwide stream counts, fetched once per track."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import count, count_if

from listenlake.functions.times import load_timestamp
from listenlake.operators import popularity
from listenlake.scratch import materialize_with_metrics
from listenlake.sources.landing import POPULARITY_LOOKUPS, read_feed
from listenlake.sources.warehouse import StoredTable, open_table
from listenlake.tables import PLAYLIST_TRACKS, PLAYS, STREAM_COUNTS


@dataclass(frozen=True)
class PopularityEnrichmentResult:
    """Counts of eligible name variants, those whose track had no stream count, and rows appended."""

    candidates: int
    new_candidates: int
    appended: int


def enrich_stream_counts(
    spark: SparkSession,
    landing: str,
    location: str,
    now: datetime | str | None = None,
    tracks_from: str | None = None,
) -> PopularityEnrichmentResult:
    """Append stream counts for played or playlisted tracks that do not have one yet.

    A track counts as enriched once any of its name variants is stored, so rows are staged to stop
    an interrupted run from leaving a track with only some variants. Counts are not listener-specific,
    so plays and playlists may be read from another warehouse, `tracks_from`.
    """
    stream_counts = open_table(spark, location, STREAM_COUNTS)
    lookups = read_feed(spark, landing, POPULARITY_LOOKUPS)
    with stream_counts.writing():
        candidates, metrics = materialize_with_metrics(
            popularity.popularity_candidates(
                StoredTable(spark, tracks_from or location, PLAYS).read(),
                StoredTable(spark, tracks_from or location, PLAYLIST_TRACKS).read(),
                stream_counts.read(),
            ),
            candidates=count("*"),
            new_candidates=count_if("is_new"),
        )
        if not metrics["new_candidates"]:
            return PopularityEnrichmentResult(**metrics, appended=0)
        resolved = popularity.resolve_song_ids(candidates.filter("is_new"), lookups)
        enriched = popularity.attach_stream_counts(
            resolved, lookups, load_timestamp(now)
        )
        return PopularityEnrichmentResult(
            **metrics, appended=stream_counts.append_whole(enriched)
        )
