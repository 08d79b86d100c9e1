"""Deduplicate landed lookup responses to one row per key, so joins against them never fan out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, struct

from listenlake.functions import ColumnOrName
from listenlake.functions.payloads import (
    parse_daily_stream_counts,
    first_plot_value,
    song_uuid,
)
from listenlake.functions.tracks import credit_columns, join_list
from listenlake.operators.ranking import last_per_key

HTTP_OK = 200

# Responses can arrive late, so order by request time and break ties by ingestion order.
RESPONSE_ORDER = ("fetched_at", "response_id")


def is_successful() -> Column:
    """Return whether a response has HTTP status 200."""
    return col("status") == HTTP_OK


def get_latest_successful(
    responses: DataFrame, key_cols: Sequence[str], *payload_cols: ColumnOrName
) -> DataFrame:
    """Return `payload_cols` from each key's latest successful response, ignoring later failures."""
    successful = responses.filter(is_successful()).select(
        *key_cols, *RESPONSE_ORDER, *payload_cols
    )
    return last_per_key(successful, key_cols, RESPONSE_ORDER)


def artist_genres(artist_lookups: DataFrame) -> DataFrame:
    """Return the concatenated `genres` per `artist_id`, or an empty string if there are none."""
    genres = join_list("body.genres").alias("genres")
    return get_latest_successful(artist_lookups, ["artist_id"], genres).select(
        "artist_id", "genres"
    )


def looked_up_credits() -> Column:
    """Build a `credits` struct of the four stored artist columns from a track lookup."""
    columns = credit_columns("body.artists")
    return struct(*[value.alias(name) for name, value in columns.items()]).alias(
        "credits"
    )


def track_credits(track_lookups: DataFrame) -> DataFrame:
    """Return the latest `credits` per `track_id`."""
    latest = get_latest_successful(track_lookups, ["track_id"], looked_up_credits())
    return latest.select("track_id", "credits")


def song_uuids(popularity_lookups: DataFrame) -> DataFrame:
    """Map each `track_id` to the provider's `song_uuid`, omitting unmatched tracks."""
    latest = _get_latest_for_feed(
        popularity_lookups, "song", song_uuid("body").alias("song_uuid")
    )
    return latest.select(col("request_key").alias("track_id"), "song_uuid").dropna()


def audience_counts(popularity_lookups: DataFrame) -> DataFrame:
    """Return the latest `stream_count` (nullable) and its `checked_at` time per `song_uuid`."""
    stream_count = first_plot_value("body").alias("stream_count")
    return _get_latest_for_feed(popularity_lookups, "audience", stream_count).select(
        col("request_key").alias("song_uuid"),
        "stream_count",
        col("fetched_at").alias("checked_at"),
    )


def daily_counts(popularity_lookups: DataFrame) -> DataFrame:
    """Return one count per song and day: the first in the latest response covering that day."""
    responses = popularity_lookups.filter(is_successful() & (col("feed") == "audience"))
    items = responses.select(
        col("request_key").alias("song_uuid"),
        *RESPONSE_ORDER,
        posexplode(parse_daily_stream_counts("body")).alias("position", "item"),
    )
    valid_items = (
        items.select("*", "item.*").drop("item").dropna(subset=["day", "stream_count"])
    )
    latest = last_per_key(
        valid_items, ["song_uuid", "day"], [*RESPONSE_ORDER, -col("position")]
    )
    return latest.drop("position")


def _get_latest_for_feed(
    popularity_lookups: DataFrame, feed: str, value: Column
) -> DataFrame:
    responses = popularity_lookups.filter(col("feed") == feed)
    return get_latest_successful(responses, ["request_key"], value)
