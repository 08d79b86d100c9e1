from functools import partial
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from listenlake.scratch import (
    materialize,
    materialize_with_metrics,
    get_scratch_root,
    tidy_scratch,
)
from listenlake.session import run_concurrently
from listenlake.sources import files


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.applicationId = "application_1"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_scratch_root(mock_cluster_session("hdfs:///shared"))
        == "hdfs:///shared/application_1"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_cluster_session(None))


def test_local_session_without_checkpoint_dir_uses_temp_dir():
    session = mock_cluster_session(None)
    session.sparkContext.master = "local[2]"
    get_scratch_root(session)
    (checkpoint_dir,) = session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()


def test_materialized_rows_are_read_from_scratch_root(spark):
    df, metrics = materialize_with_metrics(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10}
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_tidy_scratch_deletes_only_files_created_in_scope(spark):
    existing_df = materialize(spark.range(3))
    with tidy_scratch(spark):
        paths = materialize(existing_df).inputFiles()
    assert paths and not any(files.exists(spark, path) for path in paths)
    assert existing_df.count() == 3


def test_concurrent_steps_share_scratch_scope_but_not_local_properties(spark):
    def run_step(name: str) -> tuple[str, list[str]]:
        spark.sparkContext.setLocalProperty("step", name)
        barrier.wait()
        return (
            spark.sparkContext.getLocalProperty("step"),
            materialize(spark.range(1)).inputFiles(),
        )

    barrier = Barrier(2)
    with tidy_scratch(spark):
        results = run_concurrently(
            spark, a=partial(run_step, "a"), b=partial(run_step, "b")
        )
    for name, (property_value, paths) in results.items():
        assert property_value == name and not any(
            files.exists(spark, path) for path in paths
        )
