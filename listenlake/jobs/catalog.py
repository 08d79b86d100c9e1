"""Build a catalog with one metadata record per played, skipped or playlisted track."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    isnull,
    struct,
    when,
)

from listenlake.functions.tracks import track_columns
from listenlake.operators.lookups import get_latest_successful
from listenlake.operators.popularity import track_stream_counts
from listenlake.operators.ranking import top_ranked
from listenlake.schemas import BIGINT, STRING, build_struct
from listenlake.sources.landing import TRACK_LOOKUPS, read_feed
from listenlake.sources.warehouse import open_table, read_table
from listenlake.tables import (
    PAST_SKIPS,
    PLAYLIST_TRACKS,
    PLAYS,
    STREAM_COUNTS,
    ByBucket,
    Table,
)

TRACK_METADATA_SCHEMA = build_struct(
    track_name=STRING, album_name=STRING, release_date=STRING, artist_names=STRING
)
TRACK_CATALOG = Table(
    "track_catalog",
    build_struct(
        build_struct(track_id=STRING, source=STRING),
        TRACK_METADATA_SCHEMA,
        spellings=BIGINT,
        stream_count=BIGINT,
    ),
    key=("track_id",),
    layout=ByBucket(("track_id",)),
)


def build_track_catalog(
    spark: SparkSession, landing: str, location: str, tracks_from: str | None = None
) -> DataFrame:
    """Overwrite `track_catalog` at `location` and return it.

    Source tables are read from `tracks_from` if given, otherwise from `location`.
    """
    source = tracks_from or location
    track_schema = build_struct(TRACK_METADATA_SCHEMA, track_id=STRING)
    source_tables = (PLAYS, PAST_SKIPS, PLAYLIST_TRACKS)
    source_dfs = (
        read_table(spark, source, table).to(track_schema) for table in source_tables
    )
    tracks = resolve_track_metadata(
        reduce(DataFrame.union, source_dfs),
        read_feed(spark, landing, TRACK_LOOKUPS),
        read_table(spark, source, STREAM_COUNTS),
    )
    catalog = open_table(spark, location, TRACK_CATALOG)
    catalog.overwrite(tracks)
    return catalog.read()


def resolve_track_metadata(
    track_records: DataFrame, lookups: DataFrame, stream_counts: DataFrame
) -> DataFrame:
    """Resolve each track's metadata from its latest lookup, falling back to each stored field's mode.

    Rows are first aggregated to a few distinct variants per track, so popular tracks cause no skew.
    """
    variants = (
        track_records.filter("track_id != ''")
        .groupBy("track_id", *TRACK_METADATA_SCHEMA.names)
        .count()
    )
    spelling_count = count_distinct(struct("track_name", "artist_names")).alias(
        "spellings"
    )
    value_counts = (
        variants.unpivot(
            ["track_id", "count"], TRACK_METADATA_SCHEMA.names, "field", "value"
        )
        .filter("value != ''")
        .groupBy("track_id", "field", "value")
        .agg(F.sum("count").alias("votes"))
    )
    mode_cols = [
        top_ranked("votes", "value", among=col("field") == name)["value"].alias(name)
        for name in TRACK_METADATA_SCHEMA.names
    ]
    stored_metadata = value_counts.groupBy("track_id").agg(
        struct(*mode_cols).alias("stored")
    )
    body_metadata = struct(
        *[
            track_columns("body")[name].alias(name)
            for name in TRACK_METADATA_SCHEMA.names
        ]
    )
    lookup_metadata = when(isnotnull("body"), body_metadata).alias("looked_up")
    source = when(isnull("looked_up"), "stored").otherwise("lookup").alias("source")
    return (
        variants.groupBy("track_id")
        .agg(spelling_count)
        .join(stored_metadata, "track_id", "left")
        .join(
            get_latest_successful(lookups, ["track_id"], lookup_metadata),
            "track_id",
            "left",
        )
        .join(track_stream_counts(stream_counts), "track_id", "left")
        .withColumn("settled", coalesce("looked_up", "stored"))
        .select("track_id", source, "settled.*", "spellings", "stream_count")
    )
