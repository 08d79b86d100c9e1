"""Track whether each changed playlist's pages arrive on time, using the listing and page feeds.

This is a stream-stream outer join in which either side may arrive first, and arbitrarily late. A
watermarked join would drop late rows, so the join state is persisted in a table instead. It holds
only the earliest timestamp of each listing and page, so reprocessing either is idempotent.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.times import add_duration
from listenlake.operators.cumulative import with_preceding_aggregates
from listenlake.operators.lookups import is_successful
from listenlake.operators.playlists import VERSION_KEY, listed_playlists
from listenlake.operators.skew import join_on_values, salted_join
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
from listenlake.session import run_concurrently
from listenlake.sources.landing import (
    PLAYLIST_LISTINGS,
    PLAYLIST_PAGES,
    read_feed_stream,
)
from listenlake.sources.warehouse import StoredTable, open_table
from listenlake.streaming.playlists import BY_PLAYLIST
from listenlake.streaming.running import AVAILABLE_NOW, Pace, start
from listenlake.tables import PLAYLIST_SNAPSHOTS, ByBucket, Table

VERSION = build_struct(PLAYLIST, snapshot_id=STRING)

DELIVERIES = Table(
    "playlist_deliveries",
    build_struct(VERSION, listed_at=TIMESTAMP, completed_at=TIMESTAMP, state=STRING),
    layout=BY_PLAYLIST,
)
# When each page first arrived, and first arrived as the final page. Listings have a null `page_no`.
DELIVERY_EVENTS = Table(
    "playlist_deliveries_seen",
    build_struct(VERSION, page_no=INT, first_at=TIMESTAMP, final_at=TIMESTAMP),
    layout=BY_PLAYLIST,
)
# A single row with the timestamp of the latest successful response in either feed.
FEED_WATERMARK = Table(
    "playlist_deliveries_clock",
    build_struct(micros=BIGINT),
    layout=ByBucket(("micros",), buckets=1),
)

WAITING = "waiting"
PAGES_PER_BAND = 10_000


def stream_overdue_playlists(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    allowed_hours: float = 24,
) -> StreamingQuery:
    """Maintain `playlist_deliveries`, the delivery state of each changed playlist.

    A version is due from its first listing if the listener owns it and it is not the synced one.
    Its `state` is `on_time` or `late` once all pages have arrived. Until then it is `waiting`, or
    `missing` as soon as the event time of either feed passes the deadline.
    """
    listings, pages = (
        read_feed_stream(spark, landing, feed, pace.files_per_batch).filter(
            is_successful()
        )
        for feed in (PLAYLIST_LISTINGS, PLAYLIST_PAGES)
    )

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        update_deliveries(responses, location, timedelta(hours=allowed_hours))

    response_stream = listings.unionByName(
        pages.drop("items"), allowMissingColumns=True
    )
    return start(response_stream, process_batch, checkpoint, pace)


def update_deliveries(
    responses: DataFrame, location: str, max_delay: timedelta
) -> None:
    """Recompute the state of the versions in `responses` and of overdue versions. Idempotent."""
    spark = responses.sparkSession
    events_table, deliveries_table = (
        open_table(spark, location, table) for table in (DELIVERY_EVENTS, DELIVERIES)
    )
    responses, batch_metrics = materialize_with_metrics(
        responses, latest=F.max(unix_micros("fetched_at"))
    )
    if batch_metrics["latest"] is None:
        return
    watermark = _advance_watermark(
        open_table(spark, location, FEED_WATERMARK), batch_metrics["latest"]
    )
    snapshots_table = StoredTable(spark, location, PLAYLIST_SNAPSHOTS)
    with snapshots_table.updating():
        new_events = materialize(
            extract_delivery_events(responses, snapshots_table.read())
        )
    is_overdue = (col("state") == WAITING) & (
        col("listed_at") < add_duration(watermark, -max_delay)
    )
    overdue = deliveries_table.read().filter(is_overdue).select(*VERSION_KEY)
    versions, version_metrics = materialize_with_metrics(
        new_events.select(*VERSION_KEY).union(overdue).distinct(),
        buckets=collect_set(BY_PLAYLIST.partition()),
    )
    if buckets := version_metrics["buckets"]:
        events = materialize(
            _aggregate_earliest_events(
                events_table.matching(versions, buckets).unionByName(new_events)
            )
        )
        states = materialize(compute_delivery_states(events, watermark, max_delay))
        run_concurrently(
            spark,
            sightings=lambda: events_table.replace(versions, events, buckets),
            states=lambda: deliveries_table.replace(versions, states, buckets),
        )


def extract_delivery_events(responses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return `DELIVERY_EVENTS` rows for the due versions and all pages in successful `responses`."""
    owned_by_version = listed_playlists(responses).filter("owned").groupBy(*VERSION_KEY)
    first_listings = owned_by_version.agg(F.min("fetched_at").alias("first_at"))
    synced = snapshots.select(*PLAYLIST_KEY, col("snapshot_id").alias("synced_id"))
    unsynced = salted_join(first_listings, synced, PLAYLIST_KEY, "left").filter(
        "NOT snapshot_id <=> synced_id"
    )
    final_at = when(coalesce("next_url", lit("")) == "", col("fetched_at"))
    timestamp_cols = {"first_at": col("fetched_at"), "final_at": final_at}
    pages = _aggregate_earliest_events(
        responses.filter("page_no >= 0").withColumns(timestamp_cols)
    )
    return pages.unionByName(unsynced.drop("synced_id"), allowMissingColumns=True)


def compute_delivery_states(
    events: DataFrame, watermark: Column, max_delay: timedelta
) -> DataFrame:
    """Return `DELIVERIES` rows as of `watermark`. `events` must be complete for each version."""
    pages = with_preceding_aggregates(
        events.dropna(subset="page_no"),
        VERSION_KEY,
        expr(f"page_no div {PAGES_PER_BAND}"),
        ["page_no"],
        earlier_pages=(F.sum, lit(1)),
        earlier_at=(F.max, "first_at"),
    )
    has_all_preceding_pages = zeroifnull("earlier_pages") == col("page_no")
    completions = (
        pages.filter(has_all_preceding_pages & isnotnull("final_at"))
        .groupBy(*VERSION_KEY)
        .agg(F.min(greatest("final_at", "earlier_at")).alias("completed_at"))
    )
    deadline = add_duration("listed_at", max_delay)
    state = (
        when(col("completed_at") <= deadline, "on_time")
        .when(col("completed_at") > deadline, "late")
        .when(watermark > deadline, "missing")
        .otherwise(WAITING)
    )
    listings = events.filter(isnull("page_no")).withColumnRenamed(
        "first_at", "listed_at"
    )
    deliveries = join_on_values(listings, completions, VERSION_KEY, "left").withColumn(
        "state", state
    )
    return deliveries.select(*DELIVERIES.schema.names)


def _aggregate_earliest_events(events: DataFrame) -> DataFrame:
    min_timestamps = (F.min(name).alias(name) for name in ("first_at", "final_at"))
    return events.groupBy(*VERSION_KEY, "page_no").agg(*min_timestamps)


def _advance_watermark(watermark_table: StoredTable, latest_micros: int) -> Column:
    """Advance the stored watermark if `latest_micros` is later, and return it as a timestamp."""
    (stored_micros,) = watermark_table.read().agg(F.max("micros")).first()
    if stored_micros is None or stored_micros < latest_micros:
        watermark_table.overwrite(
            watermark_table.spark.range(latest_micros, latest_micros + 1).toDF("micros")
        )
    return timestamp_micros(greatest(lit(stored_micros), lit(latest_micros)))
