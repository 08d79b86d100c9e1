"""Skew-tolerant selection of the first, last and top-k rows per group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnull,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from listenlake.functions import ColumnOrName


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName], *totals: Column
) -> DataFrame:
    """Return the first row by `order` for each key, along with any aggregates in `totals`.

    Uses an aggregation instead of a window, so duplicates are combined before the shuffle.
    """
    return _one_per_key(df, key, min_by, order, totals)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row by `order` for each key, using an aggregation like `first_per_key`."""
    return _one_per_key(df, key, max_by, order, totals=())


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order: Sequence[ColumnOrName],
    totals: Sequence[Column],
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in key])
    aggregated = df.groupBy(*key).agg(
        agg_func(payload, struct(*order)).alias("_row"), *totals
    )
    return aggregated.select("*", "_row.*").drop("_row")


def top_k(
    df: DataFrame,
    by: Sequence[str],
    score: ColumnOrName,
    tie_breakers: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the `k` highest-scoring rows of each group, with a 1-based `rank`.

    Equal scores are ordered by `tie_breakers`; nulls always sort last. Spark pushes rank limits
    of up to 1,000 into each map task, so a large group shuffles only `k` rows per task.
    """
    order = [desc_nulls_last(score), *map(asc_nulls_last, tie_breakers)]
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    value_columns = [name for name in df.columns if name not in by]
    return df.select(*by, rank.alias("rank"), *value_columns).filter(col("rank") <= k)


def top_ranked(score: str, *columns: str, among: Column | None = None) -> Column:
    """Aggregate to a struct of `columns` and `score` from the row `top_k` would rank first.

    Only rows that satisfy `among` are considered; the result is null if there are none.
    """
    tie_breakers = [expr for name in columns for expr in (isnull(name), col(name))]
    order = struct(-col(score), *tie_breakers)
    return min_by(
        struct(*columns, score), order if among is None else when(among, order)
    )
