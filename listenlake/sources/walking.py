"""List and read large numbers of files on the executors.

Spark's readers collect every file's status on the driver, which does not scale to one directory per
listener. Here, tasks list one directory level at a time and the results stay in a DataFrame.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    substring_index,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from listenlake.schemas import BIGINT, BINARY, STRING, build_struct
from listenlake.scratch import materialize_with_metrics, get_scratch_root
from listenlake.sources import files
from listenlake.workers import file_system, distribute_package

# `length` is null for directories.
FILE_ENTRY = build_struct(path=STRING, length=BIGINT)
FILE_CONTENT = build_struct(path=STRING, value=BINARY)

# Every task adds driver overhead, so target this much work per task once all cores are busy.
BYTES_PER_TASK = 128 << 20
PATHS_PER_TASK = 2_000


def is_walkable(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` exists and PyArrow can access it. Some file systems require Spark."""
    roots = files.matching(spark, folder)
    try:
        for fs, fs_path in map(file_system, [*roots[:1], get_scratch_root(spark)]):
            fs.get_file_info(fs_path)
    except (OSError, pa.ArrowException):
        return False
    return bool(roots)


def find_files(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """Recursively list the `path` and `length` of the files Spark would read under `folder`."""
    if not is_walkable(spark, folder):
        return files.list_file_metadata(spark, folder, names).select(*FILE_ENTRY.names)
    distribute_package(spark)
    roots = files.matching(spark, folder)
    dirs_df = spark.createDataFrame(pa.table({"path": roots}))
    num_dirs = len(roots)
    level_dfs = []
    while num_dirs:
        entries = dirs_df.repartition(estimate_task_count(spark, num_dirs)).mapInArrow(
            _list_entries, FILE_ENTRY
        )
        level_df, metrics = materialize_with_metrics(
            entries, folders=count_if(isnull("length"))
        )
        level_dfs.append(level_df)
        dirs_df = level_df.where(isnull("length"))
        num_dirs = metrics["folders"]
    matches_glob = substring_index("path", "/", -1).rlike(
        files.glob_to_regex(spark, names)
    )
    return reduce(DataFrame.union, level_dfs).where(matches_glob & (col("length") > 0))


def read_whole_files(files_df: DataFrame) -> DataFrame:
    """Read each file in `files_df` as a `path` and text `value`. PyArrow must be able to open it."""
    spark = files_df.sparkSession
    distribute_package(spark)
    num_tasks = estimate_task_count(
        spark, *files_df.agg(count("*"), zeroifnull(F.sum("length"))).first()
    )
    contents = (
        files_df.select("path")
        .repartition(num_tasks)
        .mapInArrow(_read_contents, FILE_CONTENT)
    )
    return contents.withColumn("value", col("value").cast("string"))


def estimate_task_count(spark: SparkSession, paths: int, total_bytes: int = 0) -> int:
    """Estimate the tasks needed to open the given number of `paths` and read `total_bytes`."""
    required_tasks = math.ceil(
        max(paths / PATHS_PER_TASK, total_bytes / BYTES_PER_TASK)
    )
    return max(
        1, min(paths, max(required_tasks, spark.sparkContext.defaultParallelism))
    )


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = [
            entry for path in batch["path"].to_pylist() for entry in _list_path(path)
        ]
        yield pa.RecordBatch.from_pylist(entries, to_arrow_schema(FILE_ENTRY))


def _list_path(path: str) -> Iterator[dict]:
    """Yield a directory's immediate non-hidden entries, or the file itself if `path` is a file."""
    fs, fs_path = file_system(path)
    if (info := fs.get_file_info(fs_path)).is_file:
        yield {"path": path, "length": info.size}
        return
    for entry in fs.get_file_info(FileSelector(fs_path, allow_not_found=True)):
        if entry.type in (FileType.File, FileType.Directory) and not _is_hidden(
            entry.base_name
        ):
            length = entry.size if entry.is_file else None
            yield {"path": f"{path.rstrip('/')}/{entry.base_name}", "length": length}


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    is_internal = name.startswith("_") and "=" not in name
    return is_internal or name.startswith(".") or name.endswith("._COPYING_")


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(FILE_CONTENT)
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = file_system(path)
        with fs.open_input_stream(fs_path) as file:
            yield pa.record_batch([[path], [file.read()]], schema=schema)
