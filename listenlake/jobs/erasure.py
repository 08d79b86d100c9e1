"""Erase listener data from the warehouse tables and the raw feeds.

Tables go through the normal update path. Do not run loads on these folders concurrently, since they
could reinsert rows they have already read. If this job is interrupted, rerun it before any load.
"""

from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from listenlake.scratch import materialize
from listenlake.session import run_concurrently
from listenlake.sources import files, scrubbing
from listenlake.sources.landing import FEEDS, Feed, find_feed_path
from listenlake.sources.warehouse import StoredTable
from listenlake.streaming import (
    activity,
    deliveries,
    outages,
    playlists,
    report,
    streaks,
)
from listenlake.tables import REJECTED_ITEMS, REJECTED_RECORDS, STORED_TABLES, Table

ERASED_FEEDS = [feed for feed in FEEDS if "listener_id" in feed.schema.names]
ERASED_TABLES = [
    table for table in STORED_TABLES if "listener_id" in table.schema.names
]
DERIVED_TABLES = [
    REJECTED_ITEMS,
    REJECTED_RECORDS,
    activity.HOURLY_PLAYS_SEEN,
    activity.SESSIONS_SEEN,
    activity.SESSIONS,
    deliveries.DELIVERIES,
    deliveries.DELIVERY_EVENTS,
    outages.POLL_OUTAGES,
    outages.POLL_PERIODS,
    outages.SEEN_POLLS,
    playlists.CURRENT_VERSIONS,
    playlists.SEEN_VERSIONS,
    report.LISTENER_REPORTS,
    report.MONTHLY_TOTALS,
    streaks.MONTHLY_RUNS,
    streaks.REPEAT_STREAKS,
]


def erase_listeners(
    spark: SparkSession,
    landing: str,
    location: str,
    listener_ids: DataFrame | Iterable[int | None],
) -> None:
    """Erase listeners from the feeds at `landing` and from all tables at `location`.

    `listener_ids` is a list or a single-column DataFrame. Null, duplicate and unknown IDs are ignored.
    Staging files left in the warehouse by interrupted writes are scrubbed too.
    """
    files.require_folder(spark, location)
    if not isinstance(listener_ids, DataFrame):
        listener_ids = spark.createDataFrame(
            pa.table([pa.array(listener_ids, pa.int64())], ["id"])
        )
    ids_to_erase = materialize(listener_ids.toDF("listener_id").dropna().distinct())
    staging = files.make_folder(spark, f"{location}/_erasing")
    scrubbing.recover_pending_scrubs(spark, staging)

    def erase_table(table: Table) -> None:
        target = StoredTable(spark, location, table)
        if target.is_writable():
            target.delete(ids_to_erase)
        else:
            scrubbing.scrub_listener_rows(
                target.path, table.schema, ids_to_erase, staging
            )
        for staged_path in files.matching(spark, f"{target.staging}/*"):
            scrubbing.scrub_listener_rows(
                staged_path, table.schema, ids_to_erase, staging
            )

    def erase_feed(feed: Feed) -> None:
        if feed_path := find_feed_path(spark, landing, feed):
            scrubbing.scrub_listener_rows(feed_path, feed.schema, ids_to_erase, staging)

    table_tasks = {
        table.name: partial(erase_table, table)
        for table in ERASED_TABLES + DERIVED_TABLES
    }
    run_concurrently(
        spark,
        **table_tasks,
        **{feed.name: partial(erase_feed, feed) for feed in ERASED_FEEDS},
    )


def inactive_listeners(listens: DataFrame, cutoff: Column) -> DataFrame:
    """Return the `listener_id` of each listener whose latest listen is before `cutoff`."""
    last_activity = listens.groupBy("listener_id").agg(
        F.max("played_at").alias("last_at")
    )
    return last_activity.filter(col("last_at") < cutoff).select("listener_id")
