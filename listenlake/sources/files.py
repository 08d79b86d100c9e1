"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.types import StructType


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise if `folder` does not exist, so a mistyped path is not treated as empty input."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"no such folder: {folder}")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Map each file name in `folder` to its modification time in epoch seconds."""
    fs, hadoop_path = _resolve(spark, folder)
    statuses = fs.listStatus(hadoop_path)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in statuses
    }


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path).close()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write `lines` to a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write("".join(f"{line}\n" for line in lines).encode())


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read the lines of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode().split("\n")[:-1]


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`. Use only on files or folders the caller created in this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, for a table with no files yet."""
    return spark.range(0).select().to(schema).limit(0)


def source_path() -> Column:
    """Return each row's source file path, URL-decoded for use in file system calls."""
    # Spark percent-encodes paths but leaves "+" alone, which url_decode reads as a space.
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def as_pattern(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_to_regex(spark: SparkSession, glob: str) -> str:
    """Convert `glob` to an anchored regular expression that matches whole file names."""
    return rf"(?s)\A(?:{spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(glob).pattern()})\z"


def list_file_metadata(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List the `path`, `length` and `modified_at` of files under `folder` without opening them."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=glob
    )
    modified_at = col("modificationTime").alias("modified_at")
    return reader.load(folder).select(
        source_path().alias("path"), "length", modified_at
    )


def build_stream_glob(folder: str, name: str) -> str:
    """Build a glob for `folder/name`, since a file stream requires a non-glob path to exist."""
    return f"{folder}/{{{name}}}"


def build_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Build options for a file stream that reads every file, regardless of modification time."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options
