"""Spark session configuration and helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# These settings do not affect results. They display timestamps in UTC, size tasks and files
# adaptively, allow file pruning by timestamp, keep streaming state off-heap and speed up planning.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

LISTENER_SETTING = "spark.listenlake.listener"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default settings, overridden by `settings`."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("listenlake").config(map=config).getOrCreate()


def create_listener_session(
    spark: SparkSession, listener_id: int | None
) -> SparkSession:
    """Create a session with the same settings, with reads scoped to `listener_id` if given."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_settings.get(name) != value:
            session.conf.set(name, value)
    if listener_id is not None:
        session.conf.set(LISTENER_SETTING, str(int(listener_id)))
    return session


def filter_visible_rows(df: DataFrame) -> DataFrame:
    """Filter `df` to the session's listener, if one is set and `df` has a `listener_id` column."""
    listener_id = df.sparkSession.conf.get(LISTENER_SETTING, None)
    if listener_id is None or "listener_id" not in df.columns:
        return df
    return df.filter(col("listener_id") == int(listener_id))


def run_concurrently(spark: SparkSession, **steps: Callable[[], Any]) -> dict[str, Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        thread_targets = [
            inheritable_thread_target(spark)(step) for step in steps.values()
        ]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return {
            name: future.result() for name, future in zip(steps, futures, strict=True)
        }
