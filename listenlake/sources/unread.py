"""Track processed files so that batch jobs can load their input incrementally."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from listenlake.schemas import BIGINT, TIMESTAMP, STRING, build_struct
from listenlake.sources import files
from listenlake.sources.landing import Feed, find_feed_path, read_feed
from listenlake.sources.warehouse import StoredTable, open_table
from listenlake.tables import ByBucket, Table

# A file that is rewritten at the same path is treated as a new file.
FILE_VERSION = build_struct(path=STRING, length=BIGINT, modified_at=TIMESTAMP)


@contextmanager
def unread_files(
    root: str | None, name: str, target: StoredTable
) -> Iterator[list[str]]:
    """Yield the paths under `root` not yet loaded into `target` from the input called `name`.

    If the block succeeds, the files are recorded in a tracking table next to `target`. One path per
    new file is collected to the driver, which is less data than Spark's own file listing holds.
    """
    spark = target.spark
    tracking_table = Table(
        f"{target.table.name}_read_{name}", FILE_VERSION, layout=ByBucket(("path",), 1)
    )
    processed_files = open_table(spark, target.location, tracking_table)
    new_files = (
        files.list_file_metadata(spark, root)
        if root
        else files.create_empty_df(spark, FILE_VERSION)
    )
    if target.exists():
        new_files = processed_files.absent(new_files)
    paths = [path for (path,) in new_files.select("path").collect()]
    yield paths
    if paths:
        processed_files.append(new_files)


@contextmanager
def unread_responses(
    spark: SparkSession, landing: str, feed: Feed, target: StoredTable
) -> Iterator[DataFrame | None]:
    """Yield the rows of the feed's `unread_files`, or None if there are no new files."""
    with unread_files(find_feed_path(spark, landing, feed), feed.name, target) as paths:
        yield read_feed(spark, landing, feed, paths) if paths else None
