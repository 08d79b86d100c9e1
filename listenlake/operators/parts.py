"""Assign each table row to a `part`, a subdirectory of its month or bucket partition."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from listenlake.functions import ColumnOrName
from listenlake.operators.changes import conform_to_schema
from listenlake.operators.skew import HotKeys, find_hot_keys, rows_per_part
from listenlake.scratch import materialize_with_metrics
from listenlake.tables import PARTITION_COLUMN, Table

ROWS_PER_FILE_SETTING = "spark.listenlake.rowsPerFile"
DEFAULT_ROWS_PER_FILE = 1_000_000


def assign_new_parts(df: DataFrame, table: Table, ranged: bool = False) -> DataFrame:
    """Assign rows to partitions and new parts. If `ranged`, parts cover disjoint sort ranges."""
    partition_col = table.layout.field.name
    df = conform_to_schema(df, table).withColumn(
        partition_col, table.layout.partition()
    )
    # Splitting a partition into files by size requires adaptive query execution (AQE).
    if ranged or df.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
        df = df.repartitionByRange(partition_col, *table.layout.order(), *table.key)
    else:
        df = df.hint("rebalance", partition_col)
    part_id = (
        _new_part_id(partition_col, spark_partition_id())
        if ranged
        else _task_part_id(table)
    )
    return df.withColumn(PARTITION_COLUMN, part_id)


def assign_parts_by_task(df: DataFrame, table: Table) -> DataFrame:
    """Assign new parts without a shuffle. Each task gets its own in every partition it writes."""
    df = conform_to_schema(df, table).withColumn(
        table.layout.field.name, table.layout.partition()
    )
    return df.withColumn(PARTITION_COLUMN, _task_part_id(table))


def assign_parts_with_capacity(
    df: DataFrame, table: Table, part_sizes: DataFrame
) -> DataFrame:
    """Assign rows to partitions, reusing parts that are already being rewritten.

    In `part_sizes`, each part's `count` values sum to the number of rows it retains. New parts are
    added when there is not enough capacity. Rows for the same playlist or listener are co-located
    unless it is a hot key.
    """
    spark = df.sparkSession
    partition_col = table.layout.field.name
    max_rows = int(spark.conf.get(ROWS_PER_FILE_SETTING, str(DEFAULT_ROWS_PER_FILE)))
    df = conform_to_schema(df, table).withColumn(
        partition_col, table.layout.partition()
    )
    incoming = df.select(
        partition_col, lit(None).alias(PARTITION_COLUMN), lit(1).alias("count")
    )
    row_counts = (
        part_sizes.unionByName(incoming)
        .groupBy(partition_col, PARTITION_COLUMN)
        .agg(F.sum("count").alias("count"))
    )
    window = Window.partitionBy(partition_col)
    num_existing = count(PARTITION_COLUMN).over(window)
    total_rows = F.sum("count").over(window)
    num_slots = greatest(num_existing, ceil(total_rows / max_rows))
    slot_index = row_number().over(window.orderBy(asc_nulls_last(PARTITION_COLUMN))) - 1
    available_parts = row_counts.filter(
        isnull(PARTITION_COLUMN) | (col("count") < max_rows)
    )
    slots, metrics = materialize_with_metrics(
        available_parts.withColumns({"_slots": num_slots, "_slot": slot_index}),
        largest=zeroifnull(F.max("count")),
    )
    hot_keys = HotKeys(table.key or table.layout.order(), None)
    if not table.key and metrics["largest"] > rows_per_part(spark):
        hot_keys = find_hot_keys(df, *hot_keys.on)
    # Safe to broadcast: the size is bounded by the number of months or buckets.
    slot_counts = broadcast(
        slots.filter(isnull(PARTITION_COLUMN)).select(partition_col, "_slots")
    )
    target_slot = pmod(F.hash(*hot_keys.on, "_part"), col("_slots"))
    with_slot = (
        hot_keys.deal(df)
        .join(slot_counts, partition_col)
        .withColumn("_slot", target_slot)
    )
    assigned = with_slot.join(
        slots.select(partition_col, "_slot", PARTITION_COLUMN),
        [partition_col, "_slot"],
        "left",
    )
    return assigned.select(
        *df.columns,
        coalesce(PARTITION_COLUMN, _new_part_id(partition_col, "_slot")).alias(
            PARTITION_COLUMN
        ),
    )


def _task_part_id(table: Table) -> Column:
    pending_suffix = [when(isnull(table.awaited), "waiting")] if table.awaited else []
    return _new_part_id(table.layout.field.name, spark_partition_id(), *pending_suffix)


def _new_part_id(partition_col: str, *suffixes: ColumnOrName) -> Column:
    return concat_ws("-", lit(uuid.uuid4().hex), partition_col, *suffixes)
