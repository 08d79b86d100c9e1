"""Backfill the artist credits and genres missing from exported plays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from listenlake.operators.lookups import artist_genres, track_credits
from listenlake.operators.skew import find_hot_keys, salted_join

CREDIT_COLUMNS = ("primary_artist_id", "artist_name", "artist_ids", "artist_names")


def is_missing_artist() -> Column:
    """Return whether a play is missing its artist credits."""
    return isnull("primary_artist_id")


def backfill_artists(plays: DataFrame, credits: DataFrame) -> DataFrame:
    """Backfill the artist columns from track `credits` for plays without a primary artist id.

    All four columns are overwritten, even with null. If a track no longer has any artists, the
    album artist's name is cleared too and the play remains eligible for backfill.
    """
    updated_cols = {
        name: when(isnotnull("credits"), col("credits")[name]).otherwise(col(name))
        for name in CREDIT_COLUMNS
    }
    pending = salted_join(
        plays.filter(is_missing_artist()), credits, ["track_id"], "left"
    )
    return plays.filter(~is_missing_artist()).unionByName(
        pending.withColumns(updated_cols).drop("credits")
    )


def lookup_missing_genres(
    plays: DataFrame, track_lookups: DataFrame, artist_lookups: DataFrame
) -> DataFrame:
    """Look up `genres` for plays with null genres, keyed by track id and primary artist id.

    Plays without a primary artist id fall back to the one from the track lookup.
    """
    pending = plays.filter(isnull("artist_genres")).select(
        "track_id", "primary_artist_id"
    )
    with_artist = (
        pending.dropna().distinct().withColumn("artist_id", col("primary_artist_id"))
    )
    artists = track_credits(track_lookups).select(
        "track_id", "credits.primary_artist_id"
    )
    without_artist = pending.filter(is_missing_artist()).distinct()
    resolved = with_artist.union(
        without_artist.join(artists.toDF("track_id", "artist_id"), "track_id")
    )
    return salted_join(resolved, artist_genres(artist_lookups), ["artist_id"]).drop(
        "artist_id"
    )


def backfill_genres(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Fill null genres from `lookup_missing_genres`. Existing values are kept, even if empty."""
    pending = plays.filter(isnull("artist_genres")).drop("artist_genres")
    hot_keys = find_hot_keys(pending, "track_id", "primary_artist_id")
    backfilled = hot_keys.join(pending, genres, "left", null_safe=True)
    unchanged = plays.filter(isnotnull("artist_genres"))
    return unchanged.unionByName(
        backfilled.withColumnRenamed("genres", "artist_genres")
    )
