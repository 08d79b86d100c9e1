"""Export stored plays and skips in the file format that the history load accepts.

Spark's writers cannot set file names or write a JSON array, so each file's content is built by an
aggregation and then written directly from the task that holds it.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from listenlake import schemas
from listenlake.functions.times import format_utc
from listenlake.operators.skew import salted_join
from listenlake.scratch import materialize, materialize_with_metrics
from listenlake.sources import files
from listenlake.sources.exports import AUDIO_FILE_GLOB, DEFAULT_DIALECT, ExportDialect
from listenlake.sources.walking import find_files
from listenlake.sources.warehouse import read_listens
from listenlake.tables import PAST_SKIPS
from listenlake.workers import distribute_package, write_file

# Only files matching this pattern are written, so uploads in the same folder are not overwritten.
EXPORT_FILE_PATTERN = AUDIO_FILE_GLOB.replace("*", "stored_*")


def export_listening_history(
    spark: SparkSession,
    location: str,
    export_folder: str,
    dialect: ExportDialect = DEFAULT_DIALECT,
    records_per_file: int = 10_000,
) -> int:
    """Write every listener's plays and skips to `export_folder` and return the file count.

    Each listener's records are hash-partitioned into files of about `records_per_file` records.
    A rerun reuses the same file names and overwrites stale files with an empty JSON array.
    """
    distribute_package(spark)
    folder = files.make_folder(spark, export_folder)
    records = export_records(read_listens(spark, location), dialect)
    record_counts = records.groupBy("listener_id").count()
    file_index = pmod(xxhash64("record"), ceil(col("count") / records_per_file))
    relative_path = format_string(
        f"/listener_id=%d/{EXPORT_FILE_PATTERN.replace('*', '%d')}",
        "listener_id",
        file_index,
    )
    sorted_records = array_join(sort_array(collect_list("record")), ",\n")
    contents = (
        salted_join(records, record_counts, ["listener_id"])
        .select(concat(lit(folder), relative_path).alias("path"), "record")
        .repartition("path")
        .groupBy("path")
        .agg(concat(lit("[\n"), sorted_records, lit("\n]\n")).alias("content"))
    )
    written_files, metrics = materialize_with_metrics(
        write_files(contents), files=count("*")
    )
    stale_files = find_files(spark, folder, EXPORT_FILE_PATTERN).join(
        written_files, "path", "left_anti"
    )
    materialize(write_files(stale_files.select("path", lit("[]\n").alias("content"))))
    return metrics["files"]


def export_records(
    listens: DataFrame, dialect: ExportDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return `listener_id` and a JSON `record` for each listen, with the timestamp as its first field."""
    is_skipped = col("target") == PAST_SKIPS.name
    fields = {
        "ts": format_utc("played_at"),
        "track_uri": concat(lit(dialect.track_uri_prefix), "track_id"),
        "skipped": is_skipped,
        "master_metadata_track_name": col("track_name"),
        "master_metadata_album_album_name": col("album_name"),
        "master_metadata_album_artist_name": (
            when(is_skipped, col("artist_names")).otherwise(col("artist_name"))
        ),
    }
    export_schema = schemas.build_struct(
        schemas.EXPORT_RECORD, listener_id=schemas.BIGINT
    )
    record = struct(*schemas.EXPORT_RECORD.names).cast(dialect.record_schema())
    record_json = to_json(record, {"ignoreNullFields": "false"}).alias("record")
    return (
        listens.withColumns(fields).to(export_schema).select("listener_id", record_json)
    )


def write_files(contents: DataFrame) -> DataFrame:
    """Write each row's `content` to its `path` and return the paths. Task retries are idempotent."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                write_file(path.as_py(), content.as_buffer())
            yield batch.select(["path"])

    return contents.mapInArrow(write_batches, "path string")
