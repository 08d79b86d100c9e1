"""Maintain the current name and version of every playlist from the listings feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct
from pyspark.sql.streaming import StreamingQuery

from listenlake.operators.playlists import VERSION_KEY, listed_playlists
from listenlake.schemas import (
    BIGINT,
    TIMESTAMP,
    INT,
    PLAYLIST,
    PLAYLIST_KEY,
    STRING,
    build_struct,
)
from listenlake.scratch import materialize, materialize_with_metrics
from listenlake.sources.landing import PLAYLIST_LISTINGS, read_feed_stream
from listenlake.sources.warehouse import open_table
from listenlake.streaming.running import AVAILABLE_NOW, Pace, start
from listenlake.tables import ByBucket, Table

LISTED_VERSION = build_struct(PLAYLIST, playlist_name=STRING, snapshot_id=STRING)
BY_PLAYLIST = ByBucket(PLAYLIST_KEY)

CURRENT_VERSIONS = Table(
    "playlist_versions",
    build_struct(
        LISTED_VERSION, versions=BIGINT, first_seen=TIMESTAMP, last_seen=TIMESTAMP
    ),
    key=PLAYLIST_KEY,
    layout=BY_PLAYLIST,
)
# Every version ever listed, with its latest listing. Used to count distinct versions.
SEEN_VERSIONS = Table(
    "playlist_versions_seen",
    build_struct(
        LISTED_VERSION,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        response_id=BIGINT,
        position=INT,
    ),
    layout=BY_PLAYLIST,
)


def stream_playlist_versions(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `playlist_versions`. A late-arriving listing never overwrites a newer one."""

    def process_batch(listings: DataFrame, batch_id: int) -> None:
        update_playlist_versions(listings, location)

    listings = read_feed_stream(spark, landing, PLAYLIST_LISTINGS, pace.files_per_batch)
    return start(listings, process_batch, checkpoint, pace)


def update_playlist_versions(listings: DataFrame, location: str) -> None:
    """Upsert `listings` into both version tables. Min/max aggregation makes this idempotent."""
    spark = listings.sparkSession
    history_table = open_table(spark, location, SEEN_VERSIONS)
    current_table = open_table(spark, location, CURRENT_VERSIONS)
    timestamp_cols = dict.fromkeys(["first_seen", "last_seen"], col("fetched_at"))
    new_observations, metrics = materialize_with_metrics(
        listed_playlists(listings)
        .withColumns(timestamp_cols)
        .select(*SEEN_VERSIONS.schema.names),
        buckets=collect_set(BY_PLAYLIST.partition()),
    )
    if not metrics["buckets"]:
        return
    keys = materialize(new_observations.select(*PLAYLIST_KEY).distinct())
    observations = history_table.matching(keys, metrics["buckets"]).unionByName(
        new_observations
    )
    versions = materialize(_aggregate_observations(observations, VERSION_KEY))
    history_table.replace(keys, versions, metrics["buckets"])
    version_count = count("snapshot_id").alias("versions")
    current_table.replace(
        keys,
        _aggregate_observations(versions, PLAYLIST_KEY, version_count),
        metrics["buckets"],
    )


def _aggregate_observations(
    observations: DataFrame, key_cols: tuple[str, ...], *extra_aggs: Column
) -> DataFrame:
    """Return the earliest `first_seen` and the latest observation's columns for each key."""
    latest_cols = [
        "last_seen",
        "response_id",
        "position",
        "playlist_name",
        "snapshot_id",
    ]
    aggregated = observations.groupBy(*key_cols).agg(
        F.min("first_seen").alias("first_seen"),
        F.max(struct(*[name for name in latest_cols if name not in key_cols])).alias(
            "last"
        ),
        *extra_aggs,
    )
    return aggregated.select("*", "last.*").drop("last")
