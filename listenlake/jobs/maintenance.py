"""Migrate tables to their declared schema and layout."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, count_if, isnull

from listenlake.session import run_concurrently
from listenlake.sources import files
from listenlake.sources.warehouse import open_table, read_table
from listenlake.tables import PAST_SKIPS, PLAYS, STORED_TABLES, Table


class ConstraintError(ValueError):
    """Raised when rows violate a table's unique key or not-null constraints."""


def check_constraints(df: DataFrame, table: Table) -> None:
    """Raise `ConstraintError` if `df` has nulls in required columns or duplicate keys."""
    has_missing_value = array_contains(array(*map(isnull, table.required)), True)
    key_counts = df.groupBy(*table.key).agg(
        count("*").alias("rows"), count_if(has_missing_value).alias("incomplete")
    )
    incomplete_count, duplicate_count = key_counts.agg(
        F.sum("incomplete"), count_if(col("rows") > 1)
    ).first()
    if incomplete_count:
        required_cols = ", ".join(table.required)
        raise ConstraintError(
            f"{incomplete_count} rows of {table.name} lack one of {required_cols}"
        )
    if duplicate_count and table.key:
        raise ConstraintError(
            f"{duplicate_count} keys of {table.name} occur more than once"
        )


def migrate_plays(spark: SparkSession, source: str, location: str) -> None:
    """Migrate `plays` from `source`, which may mix legacy and current schemas, to `location`.

    Columns are resolved by name, so legacy files yield null for `artist_genres` and their obsolete
    skip columns are never read. Nothing is written if a constraint is violated. A table already
    in a warehouse can be migrated in place. An empty `past_skips` is created if it is missing.
    """
    source_plays = read_table(spark, source, PLAYS)
    check_constraints(source_plays, PLAYS)
    plays = open_table(spark, location, PLAYS)
    plays.overwrite(source_plays, plays.partitions_of(source_plays))
    skips = open_table(spark, location, PAST_SKIPS)
    if not skips.exists():
        skips.append(files.create_empty_df(spark, PAST_SKIPS.schema))


def copy_tables(
    spark: SparkSession,
    source: str,
    location: str,
    tables: Sequence[Table] = STORED_TABLES,
    ranged: bool = False,
    unshuffled: bool = False,
) -> dict[str, int]:
    """Copy `tables` from any layout at `source` into a new warehouse and return their row counts.

    An `unshuffled` copy is cheaper, but each task writes files to every month or bucket it touches.
    """
    if ranged and unshuffled:
        raise ValueError("a ranged copy needs a shuffle")
    copy_tasks = {}
    for table in tables:
        target = open_table(spark, location, table)
        if target.exists():
            raise FileExistsError(f"{target.path} exists already")
        append = (
            target.append_unshuffled
            if unshuffled
            else partial(target.append, ranged=ranged)
        )
        copy_tasks[table.name] = partial(append, read_table(spark, source, table))
    return run_concurrently(spark, **copy_tasks)


def rewrite_listens_by_month(
    spark: SparkSession, source: str, location: str
) -> dict[str, int]:
    """Rewrite `plays` and `past_skips`, partitioned by month and sorted by time.

    Frequent small appends leave many files with overlapping time ranges. The rewrite gives each
    file a disjoint range, so a filter on `played_at` can skip most files.
    """
    return copy_tables(spark, source, location, (PLAYS, PAST_SKIPS), ranged=True)
