"""Materialize intermediate results as Parquet tables in a scratch folder shared by all executors.

Like a checkpoint, a scratch table truncates lineage and survives executor loss. It also supports
column pruning and has accurate size statistics, whereas a checkpoint inherits an estimate inflated
by every join. Accurate sizes let Spark broadcast small results and avoid broadcasting large ones.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from listenlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Ids make up most of the bytes. Snappy, the default codec, cannot compress non-repeating strings.
COMPRESSION = "zstd"

_scratch_dirs: ContextVar[list[str]] = ContextVar(
    "scratch folders of the innermost tidy block"
)


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return f"{checkpoint_dir}/{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by all executors"
            )
        temp_dir = tempfile.mkdtemp(prefix="listenlake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the scratch root."""
    folder = f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    _scratch_dirs.get([]).append(folder)
    return folder


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, invalidating any DataFrames backed by them."""
    created_dirs = []
    token = _scratch_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for folder in created_dirs:
            files.remove_own(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` once by writing them to Parquet and reading them back."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "rows")
    rows.write.parquet(folder, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate the aggregates in `metrics` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get
