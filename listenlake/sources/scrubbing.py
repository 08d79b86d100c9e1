"""Delete listeners' rows from files that Spark's writer cannot replace, such as landed feeds.

The library does not own these files and must not delete them, so each is overwritten in place with
its remaining rows. The new contents are staged first. An interrupted run can leave a file partially
written, but loses no rows: the next run starts by applying the staged contents.
"""

import shutil
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, md5
from pyspark.sql.types import StructType

from listenlake.sources import files
from listenlake.workers import file_system, distribute_package, write_file

# Written to the staging directory once staging completes. Lists the files still to be overwritten.
PENDING_MARKER = "_PENDING"
CHECKSUM_BYTES = 512


def scrub_listener_rows(
    root: str, schema: StructType, listener_ids: DataFrame, staging: str
) -> None:
    """Delete the rows of `listener_ids` (`listener_id`) by rewriting the affected files at `root`.

    JSON Lines files are processed as plain text to preserve the other responses byte for byte.
    """
    spark = listener_ids.sparkSession
    is_text = root.endswith(".jsonl")
    listener_ids = listener_ids.toDF("_listener")
    file_format = "text" if is_text else "parquet"
    listener_id = (
        get_json_object("value", "$.listener_id") if is_text else col("listener_id")
    )
    helper_cols = {
        "_listener": listener_id.try_cast("long"),
        "_path": files.source_path(),
    }
    reader = spark.read.format(file_format) if is_text else spark.read.schema(schema)
    listener_files = (
        reader.load(root, recursiveFileLookup=True)
        .withColumns(helper_cols)
        .select(*helper_cols)
    )
    affected_files = listener_files.distinct().join(
        listener_ids, "_listener", "left_semi"
    )
    paths = sorted(
        path for (path,) in affected_files.select("_path").distinct().collect()
    )
    if not paths:
        return
    folder = f"{staging}/{uuid.uuid4().hex}"
    df = spark.read.load(
        list(map(files.as_pattern, paths)), file_format, mergeSchema=True
    )
    retained_df = df.withColumns(helper_cols).join(
        listener_ids, "_listener", "left_anti"
    )
    retained_df = retained_df.select(
        *df.columns, md5("_path").alias("file")
    ).repartition("file")
    retained_df.write.save(
        f"{folder}/kept", file_format, partitionBy="file", maxRecordsPerFile=0
    )
    df.limit(0).write.save(f"{folder}/none", file_format)
    files.write_lines(spark, f"{folder}/{PENDING_MARKER}", paths)
    _put_in_place(spark, folder, paths)
    files.remove_own(spark, f"{folder}/{PENDING_MARKER}")
    files.remove_own(spark, folder)


def recover_pending_scrubs(spark: SparkSession, staging: str) -> None:
    """Finish scrubs staged by earlier runs. Their directories remain, so truncate the copies."""
    for marker in files.matching(spark, f"{staging}/*/{PENDING_MARKER}"):
        folder = marker.rpartition("/")[0]
        if paths := files.read_lines(spark, marker):
            _put_in_place(spark, folder, paths)
            files.write_lines(spark, marker, [])
            for staged_file in files.matching(spark, f"{folder}/kept/*/part-*"):
                write_file(staged_file, b"")


def _put_in_place(spark: SparkSession, folder: str, paths: list[str]) -> None:
    def copy_staged_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                staged_file = _find_single_file(f"{folder}/kept/file={row['file']}")
                _copy_content(
                    staged_file or _find_single_file(f"{folder}/none"), row["path"]
                )
            yield batch

    distribute_package(spark)
    targets = spark.createDataFrame(pa.table({"path": paths})).withColumn(
        "file", md5("path")
    )
    num_tasks = min(len(paths), spark.sparkContext.defaultParallelism)
    targets.repartition(num_tasks, "file").mapInArrow(
        copy_staged_files, targets.schema
    ).count()


def _find_single_file(folder: str) -> str | None:
    fs, fs_path = file_system(folder)
    entries = fs.get_file_info(FileSelector(fs_path, allow_not_found=True))
    names = (
        entry.base_name for entry in entries if entry.base_name.startswith("part-")
    )
    return next((f"{folder}/{name}" for name in names), None)


def _copy_content(source: str, target: str) -> None:
    """Copy `source` to `target`, compressing it if the target has an extension such as `.gz`."""
    (source_fs, source), (target_fs, target) = file_system(source), file_system(target)
    with source_fs.open_input_stream(source) as src, target_fs.open_output_stream(
        target
    ) as dst:
        shutil.copyfileobj(src, dst)
    _refresh_checksums(target_fs, target)


def _refresh_checksums(system: FileSystem, path: str) -> None:
    """Update the `.crc` sidecar, if any. Hadoop rejects local files with a checksum mismatch."""
    crc_path = "{}/.{}.crc".format(*path.rsplit("/", 1))
    if system.get_file_info(crc_path).type == FileType.File:
        with system.open_input_file(path) as file, system.open_output_stream(
            crc_path
        ) as crc_file:
            crc_file.write(b"crc\0" + CHECKSUM_BYTES.to_bytes(4))
            while chunk := file.read(CHECKSUM_BYTES):
                crc_file.write(zlib.crc32(chunk).to_bytes(4))
