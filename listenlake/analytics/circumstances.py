"""As-of joins that enrich plays with track popularity and the device in use."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from listenlake.functions.times import utc_date
from listenlake.functions.tracks import is_polled
from listenlake.operators.asof import asof_join
from listenlake.operators.listens import union_listens
from listenlake.operators.lookups import daily_counts, song_uuids
from listenlake.operators.skew import find_hot_keys
from listenlake.schemas import LISTEN_KEY
from listenlake.scratch import materialize

YEAR = timedelta(days=365)


def dated_stream_counts(
    stream_counts: DataFrame, popularity_lookups: DataFrame
) -> DataFrame:
    """Return the stream count history of each `track_id` as `count_day` and `stream_count`.

    Combines the track's stored counts, dated by fetch day, with all daily counts for its song.
    """
    stored = stream_counts.select(
        "track_id", utc_date("fetched_at").alias("day"), "stream_count"
    )
    songs = materialize(song_uuids(popularity_lookups))
    # The join fans out: each track matches every daily count for its song.
    hot_keys = find_hot_keys(songs, "song_uuid", weight=YEAR.days)
    reported = hot_keys.join(songs, daily_counts(popularity_lookups)).select(
        *stored.columns
    )
    return stored.dropna().union(reported).withColumnRenamed("day", "count_day")


def stream_count_at_play(
    plays: DataFrame, stream_counts: DataFrame, popularity_lookups: DataFrame
) -> DataFrame:
    """Join each play to its track's latest worldwide `stream_count` as of the play's UTC date.

    `count_day` is the date of that count; if a day has several, the maximum is used. Both columns
    are null for plays before the first count, which keeps the result point-in-time correct.
    """
    dated_plays = plays.select(*LISTEN_KEY, utc_date("played_at").alias("play_day"))
    count_history = dated_stream_counts(stream_counts, popularity_lookups)
    joined = asof_join(
        dated_plays, count_history, ["track_id"], "play_day", "count_day", slot=YEAR
    )
    return joined.drop("play_day")


def polled_play_devices(
    plays: DataFrame, skips: DataFrame, tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Infer `platform` and `conn_country` for polled plays, since polls do not report them.

    Values come from the listener's nearest exported listen that has a platform and a `seen_at`
    within `tolerance` before or after the play. All three columns are null if there is no match.
    """
    device_cols = ["platform", "conn_country"]
    exported = union_listens(plays, skips, *device_cols).dropna(subset="platform")
    devices = exported.select(
        "listener_id", col("played_at").alias("seen_at"), *device_cols
    )
    polled = plays.filter(is_polled()).select(*LISTEN_KEY)
    return asof_join(
        polled, devices, ["listener_id"], "played_at", "seen_at", "nearest", tolerance
    )
