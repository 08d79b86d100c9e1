"""Readers for listener-uploaded history export files, each containing one JSON array of listens.

Files are stored in `<folder>/listener_id=<id>/`. The service splits a long history into many files,
each parsed by one task. Oversized files are split at record boundaries and parsed in parallel.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    from_json,
    isnull,
    lit,
    ltrim,
    posexplode_outer,
    raise_error,
    regexp_extract,
    substring_index,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from listenlake import schemas
from listenlake.sources import files
from listenlake.sources.json_arrays import split_json_arrays
from listenlake.sources.walking import find_files, is_walkable, read_whole_files

# Matches the export files that contain music listens.
AUDIO_FILE_GLOB = "Streaming_History_Audio_*.json"

# A file that is not a JSON array yields one all-null record with this sentinel number. The load
# quarantines it, so a corrupt upload neither fails the whole load nor goes unnoticed.
UNREADABLE_FILE_RECORD_NO = -1

BYTE_ORDER_MARK = "\ufeff"

CHUNK_BYTES = 32 << 20


@dataclass(frozen=True)
class ExportDialect:
    """Service-specific prefixes for track URIs and for the track and episode URI field names."""

    track_uri_prefix: str = "music:track:"
    uri_field_prefix: str = ""

    @classmethod
    def of_service(cls, name: str) -> "ExportDialect":
        """Create a dialect for exports with `<name>:track:<id>` in a `<name>_track_uri` field."""
        return cls(f"{name}:track:", f"{name}_")

    def record_schema(self) -> StructType:
        """Return the export record schema with this dialect's field names."""
        name_mapping = {
            name: self.uri_field_prefix + name for name in ("track_uri", "episode_uri")
        }
        return StructType(
            [
                StructField(name_mapping.get(field.name, field.name), field.dataType)
                for field in schemas.EXPORT_RECORD
            ]
        )


DEFAULT_DIALECT = ExportDialect()


def read_exports(
    spark: SparkSession,
    folder: str,
    pattern: str = AUDIO_FILE_GLOB,
    listener_id: int | None = None,
    dialect: ExportDialect = DEFAULT_DIALECT,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read the files matching `pattern` into one row per record, with its file name and position.

    Pass `listener_id` if the folder contains a single listener's files. Files larger than
    `piece_bytes` are parsed in chunks of that size, so a syntax error invalidates only its chunk.
    """
    files_df = find_files(spark, folder, pattern)
    if is_walkable(spark, folder):
        text_df = read_whole_files(files_df.filter(col("length") <= piece_bytes))
        chunks = text_df.withColumn("first_no", lit(0))
    else:
        text_df = spark.read.text(
            folder, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
        )
        chunks = _to_single_chunk(
            text_df.filter(col("_metadata.file_size") <= piece_bytes)
        )
    large_files_df = files_df.filter(col("length") > piece_bytes)
    if not large_files_df.isEmpty():
        chunks = chunks.unionByName(split_json_arrays(large_files_df, piece_bytes))
    return _parse_records(chunks, listener_id, dialect)


def read_exports_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    dialect: ExportDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Stream records from audio export files as listeners upload them."""
    text_df = spark.readStream.options(
        **files.build_stream_options(files_per_batch)
    ).text(
        folder, wholetext=True, pathGlobFilter=AUDIO_FILE_GLOB, recursiveFileLookup=True
    )
    return _parse_records(_to_single_chunk(text_df), None, dialect)


def _to_single_chunk(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        files.source_path().alias("path"), lit(0).alias("first_no"), "value"
    )


def _parse_records(
    chunks: DataFrame, listener_id: int | None, dialect: ExportDialect
) -> DataFrame:
    listener = (
        _extract_listener_id()
        if listener_id is None
        else lit(listener_id).cast("bigint")
    )
    parsed_df = chunks.select(
        listener.alias("listener_id"),
        substring_index("path", "/", -1).alias("file_name"),
        "first_no",
        from_json(
            ltrim("value", lit(BYTE_ORDER_MARK)), ArrayType(dialect.record_schema())
        )
        .cast(ArrayType(schemas.EXPORT_RECORD))
        .alias("records"),
    ).withColumn("unreadable", isnull("records"))
    return (
        parsed_df.select("*", posexplode_outer("records").alias("record_no", "record"))
        .filter("unreadable OR record_no IS NOT NULL")
        .withColumn("record_no", (col("first_no") + col("record_no")).cast("int"))
        .fillna({"record_no": UNREADABLE_FILE_RECORD_NO})
        .select(*schemas.RECORD_KEY, "record.*")
    )


def _extract_listener_id() -> Column:
    path = col("path")
    listener_id = regexp_extract(path, r".*/listener_id=(-?\d+)/", 1).try_cast("bigint")
    error_message = format_string("%s is not inside a listener_id=<id> folder", path)
    return coalesce(listener_id, raise_error(error_message))
