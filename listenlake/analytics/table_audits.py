"""Data quality checks and profiling for the stored tables."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructField

from listenlake import schemas
from listenlake.functions.times import HOUR_S, MICROS_PER_S, utc_month
from listenlake.functions.tracks import is_polled


def cross_source_duplicates(plays: DataFrame, tolerance_s: int = 5) -> DataFrame:
    """Find polled plays that duplicate an exported play within `tolerance_s` seconds.

    Each is matched to the nearest exported play of the same listener and track, the earlier on
    ties. The window is partitioned by clock hour, so an exported play near an hour boundary is
    replicated into both partitions.
    """
    padding_s = when(is_polled(), 0).otherwise(tolerance_s)
    epoch_s = unix_seconds("played_at")
    hours = sequence(
        floor((epoch_s - padding_s) / HOUR_S), floor((epoch_s + padding_s) / HOUR_S)
    )
    bucketed_plays = plays.select(
        *schemas.LISTEN_KEY,
        when(~is_polled(), struct("played_at", "ms_played")).alias("exported"),
        explode(hours).alias("hour"),
    )

    def preceding_match(order: Column) -> Column:
        window = Window.partitionBy("listener_id", "track_id", "hour").orderBy(order)
        match = last("exported", ignorenulls=True).over(window)
        diff_micros = F.abs(unix_micros(match["played_at"]) - unix_micros("played_at"))
        within_tolerance = diff_micros <= tolerance_s * MICROS_PER_S
        return when(
            within_tolerance, struct(diff_micros.alias("apart"), match.alias("match"))
        )

    nearest = least(
        preceding_match(asc("played_at")), preceding_match(desc("played_at"))
    )
    return (
        bucketed_plays.withColumn("match", nearest["match"])
        .filter(isnull("exported") & isnotnull("match"))
        .select(
            "listener_id",
            "track_id",
            col("played_at").alias("polled_at"),
            col("match.played_at").alias("exported_at"),
            "match.ms_played",
        )
    )


def reconciled_plays(plays: DataFrame, tolerance_s: int = 5) -> DataFrame:
    """Deduplicate `plays` using `cross_source_duplicates`, keeping the exported row."""
    duplicates = cross_source_duplicates(plays, tolerance_s)
    polled_duplicates = duplicates.withColumnRenamed("polled_at", "played_at")
    return plays.join(polled_duplicates, list(schemas.LISTEN_KEY), "left_anti")


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, empty-string and exact distinct counts for every column in `tables`.

    Each table is scanned once and unpivoted. Partial aggregation combines duplicate values before
    the shuffle.
    """
    return reduce(
        DataFrame.union, [_profile_table(name, df) for name, df in tables.items()]
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    value_cols = ["text", "whole", "real"]
    stack_args = ", ".join(f"{i}, {_slots(field)}" for i, field in enumerate(df.schema))
    stacked = df.selectExpr(f"stack({len(df.columns)}, {stack_args})").toDF(
        "id", *value_cols
    )
    # Zero-count null placeholders keep every column in the result even if the table is empty.
    column_ids = df.sparkSession.range(len(df.columns), numPartitions=1)
    value_counts = stacked.groupBy("id", *value_cols).count()
    placeholders = column_ids.withColumn("count", lit(0))
    value_counts = value_counts.unionByName(placeholders, allowMissingColumns=True)
    is_null = isnull("text") & isnull("whole") & isnull("real")
    column_name = lit(df.columns)[col("id")].alias("column_name")
    return value_counts.groupBy(lit(table_name).alias("table_name"), column_name).agg(
        F.sum("count").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        count_rows_where(col("text") == "").alias("empty_count"),
        count_if(~is_null).alias("distinct_count"),
    )


def _slots(field: StructField) -> str:
    """Return SQL placing a field in a string, bigint or double column, preserving equality."""
    if field.dataType == schemas.STRING:
        return f"`{field.name}`, bigint(NULL), double(NULL)"
    if field.dataType == schemas.DOUBLE:
        return f"string(NULL), bigint(NULL), `{field.name}`"
    cast_fn = "unix_micros" if field.dataType == schemas.TIMESTAMP else "bigint"
    return f"string(NULL), {cast_fn}(`{field.name}`), double(NULL)"


def monthly_contents(listens: DataFrame) -> DataFrame:
    """Return the row count, listener count and time range per `target` table and month."""
    group_cols = col("target").alias("table_name"), utc_month("played_at").alias(
        "month"
    )
    return listens.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        count_distinct("listener_id").alias("listeners"),
        F.min("played_at").alias("first_at"),
        F.max("played_at").alias("last_at"),
    )


def refresh_summary(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], now: Column
) -> DataFrame:
    """Return one row of audit metrics per table for a refresh run at `now`.

    Counts rows before and after, distinct tracks, rows still missing an artist id, and rows whose
    timestamp equals the run time. A metric is null if the table lacks the required column.
    """

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        def agg_if_present(agg_fn: Callable[[Column], Column], *columns: str) -> Column:
            present_cols = [col(column) for column in columns if column in df.columns]
            return agg_fn(present_cols[0]) if present_cols else lit(None).cast("bigint")

        updated_count = agg_if_present(
            lambda ts: count_if(ts == now), "last_updated", "fetched_at"
        )
        return df.agg(
            lit(name).alias("table_name"),
            before[name].agg(count("*")).scalar().alias("rows_before"),
            count("*").alias("rows_after"),
            agg_if_present(count_distinct, "track_id").alias("tracks"),
            (count("*") - agg_if_present(count, "primary_artist_id")).alias(
                "without_artist"
            ),
            updated_count.alias("rows_stamped"),
        )

    return reduce(
        DataFrame.unionByName, [summarise_table(name, df) for name, df in after.items()]
    )
