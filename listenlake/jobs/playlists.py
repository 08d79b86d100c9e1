"""Sync changed playlists into `playlist_tracks` and `playlist_snapshots`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from listenlake.functions.times import load_timestamp
from listenlake.operators import playlists
from listenlake.schemas import PLAYLIST_KEY
from listenlake.scratch import materialize, materialize_with_metrics
from listenlake.sources.landing import PLAYLIST_LISTINGS, PLAYLIST_PAGES, read_feed
from listenlake.sources.warehouse import open_table
from listenlake.tables import PLAYLIST_SNAPSHOTS, PLAYLIST_TRACKS


def sync_playlists(
    spark: SparkSession,
    landing: str,
    location: str,
    now: datetime | str | None = None,
    complete_only: bool = False,
) -> DataFrame:
    """Replace the entries of every owned playlist whose version changed, and record the versions.

    Playlists with no valid landed items are left unchanged. Versions are written last, so if the
    job fails between the two writes, the next run still detects the changes and syncs them again.
    Set `complete_only` to wait for all pages of a version instead of storing a partial playlist.

    Returns the number of entries synced for each playlist.
    """
    tracks = open_table(spark, location, PLAYLIST_TRACKS)
    snapshots = open_table(spark, location, PLAYLIST_SNAPSHOTS)
    listings = read_feed(spark, landing, PLAYLIST_LISTINGS)
    pages = read_feed(spark, landing, PLAYLIST_PAGES)

    changed = playlists.changed_playlists(listings, snapshots.read())
    entries, metrics = materialize_with_metrics(
        playlists.playlist_entries(changed, pages, complete_only),
        buckets=collect_set(PLAYLIST_TRACKS.layout.partition()),
    )
    synced = materialize(playlists.synced_versions(entries))
    if metrics["buckets"]:
        keys = synced.select(*PLAYLIST_KEY)
        tracks.replace(keys, entries, metrics["buckets"])
        existing_snapshots = snapshots.read(metrics["buckets"])
        updated_snapshots = playlists.advance_snapshots(
            existing_snapshots, synced, load_timestamp(now)
        )
        snapshots.replace(keys, updated_snapshots, metrics["buckets"])
    return synced
