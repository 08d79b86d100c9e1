"""Helpers for running Python on executors where Spark's built-in functions and writers fall short."""

import io
import zipfile
from functools import cache
from pathlib import Path
from threading import Lock
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

from listenlake.scratch import get_scratch_root

_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors."""
    with _distribution_lock:
        _add_package_zip(spark.sparkContext, get_scratch_root(spark))


def file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Hadoop path to an Arrow file system and the path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def write_file(path: str, content: bytes) -> None:
    """Write `content` to `path`, creating the parent directory if needed."""
    fs, fs_path = file_system(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    with fs.open_output_stream(fs_path, compression=None) as file:
        file.write(content)


@cache
def _add_package_zip(context: SparkContext, folder: str) -> None:
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # Running from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    write_file(f"{folder}/{package_dir.name}.zip", buffer.getvalue())
    context.addPyFile(f"{folder}/{package_dir.name}.zip")
