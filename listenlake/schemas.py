"""Explicit schemas for the raw inputs and the stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()
BINARY = BinaryType()


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct with the fields of `bases` followed by `fields`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# One element of the JSON array in a history export file.
EXPORT_RECORD = build_struct(
    ts=STRING,
    platform=STRING,
    ms_played=INT,
    conn_country=STRING,
    ip_addr=STRING,
    master_metadata_track_name=STRING,
    master_metadata_album_artist_name=STRING,
    master_metadata_album_album_name=STRING,
    track_uri=STRING,
    episode_name=STRING,
    episode_show_name=STRING,
    episode_uri=STRING,
    audiobook_title=STRING,
    audiobook_uri=STRING,
    audiobook_chapter_uri=STRING,
    audiobook_chapter_title=STRING,
    reason_start=STRING,
    reason_end=STRING,
    shuffle=BOOLEAN,
    skipped=BOOLEAN,
    offline=BOOLEAN,
    offline_timestamp=BIGINT,
    incognito_mode=BOOLEAN,
)
EXPORT_ORIGIN = build_struct(listener_id=BIGINT, file_name=STRING, record_no=INT)
HISTORY_EXPORT = build_struct(EXPORT_ORIGIN, EXPORT_RECORD)

# Landed API responses: an envelope, the request parameters and the payload.
RESPONSE = build_struct(response_id=BIGINT, fetched_at=TIMESTAMP, status=INT)
TRACK = build_struct(
    id=STRING,
    name=STRING,
    duration_ms=BIGINT,
    album=build_struct(name=STRING, release_date=STRING),
    artists=ArrayType(build_struct(id=STRING, name=STRING)),
)
RECENT_PAGES = build_struct(
    RESPONSE,
    listener_id=BIGINT,
    items=ArrayType(build_struct(played_at=STRING, track=TRACK)),
)
ARTIST_LOOKUPS = build_struct(
    RESPONSE, artist_id=STRING, body=build_struct(name=STRING, genres=ArrayType(STRING))
)
TRACK_LOOKUPS = build_struct(RESPONSE, track_id=STRING, body=TRACK)
POPULARITY_LOOKUPS = build_struct(
    RESPONSE, feed=STRING, request_key=STRING, body=STRING
)
PLAYLIST_LISTINGS = build_struct(
    RESPONSE,
    listener_id=BIGINT,
    profile_id=STRING,
    items=ArrayType(
        build_struct(
            id=STRING, name=STRING, snapshot_id=STRING, owner=build_struct(id=STRING)
        )
    ),
)
PLAYLIST_PAGES = build_struct(
    RESPONSE,
    listener_id=BIGINT,
    playlist_id=STRING,
    snapshot_id=STRING,
    page_no=INT,
    next_url=STRING,
    items=ArrayType(build_struct(added_at=STRING, item=TRACK)),
)

# The JSON bodies of the popularity provider's two feeds.
SONG_BODY = build_struct(object=build_struct(uuid=STRING))
AUDIENCE_BODY = build_struct(
    items=ArrayType(build_struct(plots=ArrayType(build_struct(value=BIGINT))))
)

# The five stored tables.
LISTEN = build_struct(listener_id=BIGINT, played_at=TIMESTAMP, track_id=STRING)
PLAYS = build_struct(
    LISTEN,
    track_name=STRING,
    album_name=STRING,
    release_date=STRING,
    artist_ids=STRING,
    artist_names=STRING,
    primary_artist_id=STRING,
    artist_name=STRING,
    artist_genres=STRING,
    duration_s=DOUBLE,
    ms_played=INT,
    platform=STRING,
    conn_country=STRING,
)
PAST_SKIPS = build_struct(
    LISTEN,
    track_name=STRING,
    artist_names=STRING,
    album_name=STRING,
    ms_played=INT,
    platform=STRING,
    conn_country=STRING,
    reason_start=STRING,
    reason_end=STRING,
    shuffle=BOOLEAN,
    offline=BOOLEAN,
    incognito_mode=BOOLEAN,
)
PLAYLIST = build_struct(listener_id=BIGINT, playlist_id=STRING)
PLAYLIST_TRACKS = build_struct(
    PLAYLIST,
    playlist_name=STRING,
    added_at=TIMESTAMP,
    track_id=STRING,
    track_name=STRING,
    duration_s=DOUBLE,
    album_name=STRING,
    release_date=STRING,
    artist_ids=STRING,
    artist_names=STRING,
    primary_artist_id=STRING,
    artist_name=STRING,
    artist_genres=STRING,
)
PLAYLIST_SNAPSHOTS = build_struct(
    PLAYLIST, playlist_name=STRING, snapshot_id=STRING, last_updated=TIMESTAMP
)
STREAM_COUNTS = build_struct(
    track_id=STRING,
    track_name=STRING,
    artist_names=STRING,
    song_uuid=STRING,
    stream_count=BIGINT,
    fetched_at=TIMESTAMP,
)

# Key columns. Songs are keyed by track and artist name because one song can have many track ids.
LISTENER_KEY = ("listener_id",)
LISTEN_KEY = tuple(LISTEN.names)
PLAYLIST_KEY = tuple(PLAYLIST.names)
RECORD_KEY = tuple(EXPORT_ORIGIN.names)
SONG_KEY = ("track_name", "artist_name")
