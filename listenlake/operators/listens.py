"""Combine plays and skips into a single DataFrame of listens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from listenlake.schemas import LISTEN_KEY


def union_listens(plays: DataFrame, skips: DataFrame, *extra_cols: str) -> DataFrame:
    """Union plays and skips, returning the listen key, `extra_cols` and a `skipped` flag.

    A key present in both tables counts as two listens.
    """
    flagged_plays = plays.select(*LISTEN_KEY, *extra_cols, lit(False).alias("skipped"))
    return flagged_plays.unionByName(
        skips.select(*LISTEN_KEY, *extra_cols, lit(True).alias("skipped"))
    )


def play_and_skip_counts() -> tuple[Column, Column]:
    """Return aggregates that count `plays` and `skips` in the output of `union_listens`."""
    return count_if(~col("skipped")).alias("plays"), count_if("skipped").alias("skips")
