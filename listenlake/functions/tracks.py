"""Column functions for track IDs, artist credits and the comma-separated lists that store them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat_ws,
    get,
    split,
    substring,
    substring_index,
    when,
)

from listenlake.functions import ColumnOrName, as_column
from listenlake.functions.durations import track_seconds

# Release dates have year, month or day precision; the year 0000 means "unknown".
RELEASE_DATE_PATTERN = r"\A(?!0000)\d{4}(-\d{2}){0,2}\z"


def track_id_of(uri: ColumnOrName) -> Column:
    """Extract the track ID, which follows the last colon of the URI."""
    return substring_index(uri, ":", -1)


def join_list(values: ColumnOrName) -> Column:
    """Join non-null elements with commas, returning an empty string for a null or empty array."""
    return concat_ws(",", values)


def split_list(joined: ColumnOrName) -> Column:
    """Split on commas into distinct non-empty values. Unsafe for names, which can contain commas."""
    return array_distinct(array_remove(split(joined, ","), ""))


def primary_artist(artists: ColumnOrName) -> Column:
    """Return the first credited artist, or null if there is none."""
    return get(artists, 0)


def credit_columns(artists: ColumnOrName) -> dict[str, Column]:
    """Derive the four artist credit columns from a track's array of artists."""
    artists = as_column(artists)
    return {
        "primary_artist_id": primary_artist(artists)["id"],
        "artist_name": primary_artist(artists)["name"],
        "artist_ids": join_list(artists["id"]),
        "artist_names": join_list(artists["name"]),
    }


def track_columns(track: ColumnOrName) -> dict[str, Column]:
    """Flatten the API's nested track object into the stored track metadata columns."""
    track = as_column(track)
    return {
        "track_id": track["id"],
        "track_name": track["name"],
        "album_name": track["album"]["name"],
        "release_date": track["album"]["release_date"],
        "duration_s": track_seconds(track["duration_ms"]),
        **credit_columns(track["artists"]),
    }


def release_decade(release_date: ColumnOrName) -> Column:
    """Return the first year of the release decade, or null if the date is malformed or unknown."""
    release_date = as_column(release_date)
    decade = substring(release_date, 1, 3).try_cast("int") * 10
    return when(release_date.rlike(RELEASE_DATE_PATTERN), decade)


def is_song() -> Column:
    """Check whether a play has both the track name and the artist name that identify a song."""
    return col("track_name").isNotNull() & col("artist_name").isNotNull()


def is_polled() -> Column:
    """Check whether a play came from the poller, which reports no play duration, platform or country."""
    return (
        col("ms_played").isNull()
        & col("platform").isNull()
        & col("conn_country").isNull()
    )
