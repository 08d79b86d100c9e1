"""Incrementally load polled plays into `plays`."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from listenlake.operators import polls
from listenlake.operators.lookups import is_successful
from listenlake.operators.skew import find_hot_keys
from listenlake.scratch import materialize
from listenlake.session import run_concurrently
from listenlake.sources.landing import ARTIST_LOOKUPS, RECENT_PAGES, read_feed
from listenlake.sources.unread import unread_responses
from listenlake.sources.warehouse import StoredTable, open_table
from listenlake.tables import PLAYS, REJECTED_ITEMS

ITEMS_PER_PAGE = 50


@dataclass(frozen=True)
class RecentIngestResult:
    """Counts of items in new successful pages, items quarantined, and rows inserted."""

    items: int
    rejected: int
    inserted: int


def ingest_recent_plays(
    spark: SparkSession, landing: str, location: str
) -> RecentIngestResult:
    """Append polled plays newer than each listener's latest stored play, enriched with genres.

    Cursors are derived from the table itself. A partial append would advance them past unwritten
    rows, so new rows are staged and the next run completes an interrupted append before reading any
    cursor. Processed files contain nothing past the cursors, so they are recorded and not read again.
    """
    plays = open_table(spark, location, PLAYS)
    with unread_responses(spark, landing, RECENT_PAGES, plays) as pages:
        if pages is None:
            return RecentIngestResult(items=0, rejected=0, inserted=0)
        return _ingest_pages(pages, plays, landing)


def quarantine_invalid_items(items: DataFrame, location: str) -> None:
    """Quarantine the flattened `items` that lack a track ID or a valid timestamp."""
    quarantine_table = open_table(items.sparkSession, location, REJECTED_ITEMS)
    quarantine_table.insert_new(polls.get_rejected_items(items))


def with_genres(plays: DataFrame, items: DataFrame, landing: str) -> DataFrame:
    """Enrich `plays`, derived from `items`, with genres from the artist lookups landed so far."""
    lookups = read_feed(plays.sparkSession, landing, ARTIST_LOOKUPS)
    return polls.attach_genres(
        plays, lookups, find_hot_keys(items, "primary_artist_id")
    )


def _ingest_pages(
    pages: DataFrame, plays: StoredTable, landing: str
) -> RecentIngestResult:
    """Ingest `pages`, flattening them once and keeping only items past their listener's cursor."""
    item_count, first_month = (
        pages.filter(is_successful()).agg(*polls.item_extent()).first()
    )
    if not item_count:
        return RecentIngestResult(items=0, rejected=0, inserted=0)
    hot_listeners = find_hot_keys(pages, "listener_id", weight=ITEMS_PER_PAGE)

    def insert_plays() -> int:
        return plays.append_whole(
            with_genres(polls.deduplicate_plays(new_items), new_items, landing)
        )

    def quarantine_items() -> int:
        if rejected_count := new_items.dropna(subset="reason").count():
            quarantine_invalid_items(new_items, plays.location)
        return rejected_count

    with plays.writing():
        # A cursor older than every item filters nothing out, so earlier partitions can be pruned.
        cursors = polls.get_listener_cursors(
            plays.read(plays.months_from(first_month or date.max))
        )
        new_items = materialize(
            polls.filter_after_cursor(
                polls.flatten_recent(pages), cursors, hot_listeners
            )
        )
        return RecentIngestResult(
            item_count,
            **run_concurrently(
                plays.spark, rejected=quarantine_items, inserted=insert_plays
            ),
        )
