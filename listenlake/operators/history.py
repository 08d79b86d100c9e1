"""Transform history export records into rows for the `plays` and `past_skips` tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, isnull, lag, lit, when

from listenlake.functions.durations import listened_seconds
from listenlake.functions.times import try_parse_utc
from listenlake.functions.tracks import track_id_of
from listenlake.schemas import LISTEN_KEY, RECORD_KEY
from listenlake.sources.exports import (
    AUDIO_FILE_GLOB,
    DEFAULT_DIALECT,
    UNREADABLE_FILE_RECORD_NO,
    ExportDialect,
)

# Record outcomes in order of precedence. Each record gets the first one that applies.
OTHER_FILE = "other_file"
NOT_MUSIC = "not_music"
BAD_TIME = "bad_time"
SKIP = "skip"
PLAY = "play"

# Sort order for deduplication: the first record of each listen is kept.
RECORD_ORDER = ("file_name", "record_no")

PLAY_DETAIL_COLUMNS = (
    "track_name",
    "artist_names",
    "album_name",
    "ms_played",
    "platform",
    "conn_country",
)
SKIP_DETAIL_COLUMNS = (
    "reason_start",
    "reason_end",
    "shuffle",
    "offline",
    "incognito_mode",
)


def is_audio_file() -> Column:
    """Return whether a record comes from an audio history file, the only kind that is loaded."""
    prefix, suffix = AUDIO_FILE_GLOB.split("*")
    return col("file_name").startswith(prefix) & col("file_name").endswith(suffix)


def is_music(dialect: ExportDialect = DEFAULT_DIALECT) -> Column:
    """Return whether a record is a track rather than an episode, audiobook or local file."""
    return col("track_uri").isNotNull() & col("track_uri").startswith(
        dialect.track_uri_prefix
    )


def classify_records(
    export: DataFrame, dialect: ExportDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Add an `outcome` to each record and map the export's columns to the table column names.

    Only the `skipped` flag marks a skip; an unflagged listen is a play regardless of duration.
    The IP address is dropped here, before any data is written.
    """
    outcome = (
        when(~is_audio_file(), OTHER_FILE)
        .when(~is_music(dialect), NOT_MUSIC)
        .when(col("played_at").isNull(), BAD_TIME)
        .when(col("skipped"), SKIP)
        .otherwise(PLAY)
    )
    renamed = export.withColumns(
        {
            "played_at": try_parse_utc("ts"),
            "track_id": track_id_of("track_uri"),
            "track_name": col("master_metadata_track_name"),
            "artist_names": col("master_metadata_album_artist_name"),
            "album_name": col("master_metadata_album_album_name"),
        }
    )
    return renamed.select(
        *LISTEN_KEY,
        *RECORD_ORDER,
        "ts",
        outcome.alias("outcome"),
        *PLAY_DETAIL_COLUMNS,
        *SKIP_DETAIL_COLUMNS,
    )


def filter_relevant_records(
    export: DataFrame, dialect: ExportDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return the classified records that a load processes: plays, skips and rejected records.

    `reason` and the raw `ts` are populated only for rejected records.
    """
    is_unreadable = col("record_no") == UNREADABLE_FILE_RECORD_NO
    relevant = export.filter(is_audio_file() & (is_music(dialect) | is_unreadable))
    outcome = col("outcome")
    reason = when(outcome == BAD_TIME, BAD_TIME).when(
        outcome == NOT_MUSIC, "unreadable_file"
    )
    rejection_cols = {"reason": reason, "ts": when(reason.isNotNull(), col("ts"))}
    return classify_records(relevant, dialect).withColumns(rejection_cols)


def deduplicate_records(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the first of a table's `records` per listen, with `is_new` set if not in `existing`.

    A single shuffle co-locates a listen's records with its existing key. It range-partitions by
    time, so each task holds only a few months and can write them without repartitioning.
    """
    key_cols = sorted(LISTEN_KEY, key=lambda name: name != "played_at")
    existing_keys = existing.select(*key_cols, lit(True).alias("_stored"))
    combined = records.withColumn("_stored", lit(False)).unionByName(
        existing_keys, allowMissingColumns=True
    )
    dedup_window = Window.partitionBy(*key_cols).orderBy(desc("_stored"), *RECORD_ORDER)
    return (
        combined.repartitionByRange(*key_cols)
        .withColumn("_follows_stored", lag("_stored").over(dedup_window))
        .filter("NOT _stored AND _follows_stored IS NOT FALSE")
        .select(*records.columns, isnull("_follows_stored").alias("is_new"))
    )


def history_plays(records: DataFrame) -> DataFrame:
    """Select the plays from classified records.

    Exports include only the album artist, and `duration_s` is the time listened. Artist ids,
    genres and the release date are unavailable and stored as null.
    """
    return records.filter(col("outcome") == PLAY).select(
        *LISTEN_KEY,
        *PLAY_DETAIL_COLUMNS,
        col("artist_names").alias("artist_name"),
        listened_seconds("ms_played").alias("duration_s"),
    )


def history_skips(records: DataFrame) -> DataFrame:
    """Select the skips from classified records."""
    return records.filter(col("outcome") == SKIP).select(
        *LISTEN_KEY, *PLAY_DETAIL_COLUMNS, *SKIP_DETAIL_COLUMNS
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the deduplicated rejected records from the output of `filter_relevant_records`."""
    # Rejected records have no valid key, so file name and record number distinguish them.
    rejected = records.dropna(subset="reason").dropDuplicates(
        [*LISTEN_KEY, *RECORD_ORDER, "reason"]
    )
    return rejected.select(*RECORD_KEY, "reason", "ts", "track_id")
