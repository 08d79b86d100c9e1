"""Data quality audits of the raw inputs: contents, failures and possible data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_overlap,
    bool_or,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from listenlake.functions.times import try_parse_utc, utc_date
from listenlake.operators import history
from listenlake.operators.listens import union_listens
from listenlake.operators.lookups import RESPONSE_ORDER, is_successful
from listenlake.operators.playlists import (
    VERSION_KEY,
    is_track_id,
    page_extents,
    readable_pages,
)
from listenlake.operators.sequences import with_previous
from listenlake.operators.skew import find_hot_keys, join_on_values
from listenlake.schemas import LISTEN_KEY, RECORD_KEY
from listenlake.sources.exports import DEFAULT_DIALECT, ExportDialect

# The service returns at most this many recent plays per poll.
POLL_PAGE_SIZE = 50


def export_file_inventory(
    export: DataFrame, dialect: ExportDialect = DEFAULT_DIALECT
) -> DataFrame:
    """List each uploaded file with its load eligibility, record counts by type and time range."""
    record_type = (
        when(history.is_music(dialect), "tracks")
        .when(isnotnull("episode_uri"), "episodes")
        .when(isnotnull("audiobook_uri"), "audiobooks")
        .otherwise("others")
    )
    records = export.select(
        *RECORD_KEY, record_type.alias("kind"), try_parse_utc("ts").alias("at")
    )
    record_types = ["tracks", "episodes", "audiobooks", "others"]
    return (
        records.distinct()
        .groupBy("listener_id", "file_name")
        .agg(
            history.is_audio_file().alias("is_loaded"),
            F.count("*").alias("records"),
            *[count_if(F.col("kind") == name).alias(name) for name in record_types],
            count_if(isnull("at")).alias("bad_times"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
    )


def history_load_counts(
    export: DataFrame,
    plays: DataFrame,
    skips: DataFrame,
    dialect: ExportDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Return per-listener record counts for a dry run of the history load.

    Each record is classified as ignored, rejected or found. Found records are deduplicated into
    distinct listens, and those not already stored count as inserted.
    """
    key_cols = [*LISTEN_KEY, "outcome"]
    records = history.classify_records(export, dialect).select(
        *key_cols, *history.RECORD_ORDER
    )
    outcome = (
        when(F.col("skipped"), history.SKIP).otherwise(history.PLAY).alias("outcome")
    )
    stored = union_listens(plays, skips).select(
        *LISTEN_KEY, outcome, lit(True).alias("stored")
    )
    listens = (
        stored.union(records.distinct().select(*key_cols, lit(False)))
        .groupBy(*key_cols)
        .agg(
            count_if(~F.col("stored")).alias("found"), bool_or("stored").alias("stored")
        )
        .filter("found > 0")
    )

    def sum_for_outcome(outcome: str, col: Column) -> Column:
        return F.sum(when(F.col("outcome") == outcome, col.cast("bigint")).otherwise(0))

    excluded_outcomes = [history.OTHER_FILE, history.NOT_MUSIC, history.BAD_TIME]
    metrics = {
        "found": F.col("found"),
        "distinct": lit(1),
        "inserted": ~F.col("stored"),
    }
    return listens.groupBy("listener_id").agg(
        F.sum("found").alias("records"),
        *[
            sum_for_outcome(outcome, metrics["found"]).alias(outcome)
            for outcome in excluded_outcomes
        ],
        *[
            sum_for_outcome(history.PLAY, col).alias(f"plays_{name}")
            for name, col in metrics.items()
        ],
        *[
            sum_for_outcome(history.SKIP, col).alias(f"skips_{name}")
            for name, col in metrics.items()
        ],
    )


def polling_gaps(pages: DataFrame, page_size: int = POLL_PAGE_SIZE) -> DataFrame:
    """Count each listener's polls and the `gaps` in which plays may have been missed.

    A gap is a full page that shares no play timestamp with the listener's previous non-empty page.
    """
    timestamps = F.col("items.played_at")
    polls = pages.select(
        "listener_id",
        *RESPONSE_ORDER,
        when(is_successful(), zeroifnull(array_size(timestamps))).alias("size"),
        array_compact(timestamps).alias("times"),
    ).distinct()
    is_full = F.col("size") >= page_size
    counts = polls.groupBy("listener_id").agg(
        F.count("*").alias("polls"),
        count_if(isnull("size")).alias("failed"),
        count_if(F.col("size") == 0).alias("empty"),
        count_if(is_full).alias("full_pages"),
    )
    gaps = (
        with_previous(polls.filter("size > 0"), ["times"], RESPONSE_ORDER)
        .filter(is_full & ~arrays_overlap("times", "previous.times"))
        .groupBy("listener_id")
        .agg(F.count("*").alias("gaps"))
    )
    return counts.join(gaps, "listener_id", "left").fillna({"gaps": 0})


def playlist_page_check(pages: DataFrame) -> DataFrame:
    """Check if each landed playlist version is `complete` and count the items a sync would read."""
    extents = page_extents(pages)
    track_ids = F.col("items.item.id")
    counts = {
        "items_read": array_size(track_ids),
        "valid_items": array_size(F.filter(track_ids, is_track_id)),
    }
    item_totals = (
        readable_pages(
            pages, extents, *[count.alias(name) for name, count in counts.items()]
        )
        .groupBy(*VERSION_KEY)
        .agg(*[F.sum(name).alias(name) for name in counts])
    )
    return join_on_values(extents, item_totals, VERSION_KEY, "left").fillna(
        0, list(counts)
    )


def lookup_outcomes(
    artist_lookups: DataFrame, track_lookups: DataFrame, popularity_lookups: DataFrame
) -> DataFrame:
    """Count responses by feed, day and status, and the failures `recovered` by a later success."""
    response_cols = [*RESPONSE_ORDER, "status"]
    request_cols = ["feed", "request_key"]
    responses = (
        popularity_lookups.filter(F.col("feed").isin("song", "audience"))
        .select(*request_cols, *response_cols)
        .union(artist_lookups.select(lit("artist"), "artist_id", *response_cols))
        .union(track_lookups.select(lit("track"), "track_id", *response_cols))
    )
    successes_by_request = responses.filter(is_successful()).groupBy(*request_cols)
    last_success = successes_by_request.agg(F.max("fetched_at").alias("succeeded_at"))
    is_recovered = ~is_successful() & (F.col("succeeded_at") > F.col("fetched_at"))
    return (
        find_hot_keys(responses, *request_cols)
        .join(responses.distinct(), last_success, "left")
        .groupBy("feed", utc_date("fetched_at").alias("day"), "status")
        .agg(
            F.count("*").alias("responses"),
            count_distinct("request_key").alias("request_keys"),
            count_if(is_recovered).alias("recovered"),
        )
    )
