"""Compute the skyline (Pareto frontier) over three criteria without pairwise comparisons.

The distinct points are range-partitioned into equal-sized slabs along each axis in turn, and a
sweep removes those dominated within their slab. A remaining point can only be dominated from a
better slab on every axis, which is checked with a grid of the slabs (Afrati, Koutris, Suciu and
Ullman, 2012). The cost is three sorts, regardless of the size of the skyline.

Ties on an axis are broken by the other two, so even a value shared by a third of all points is
spread across slabs. A point dominates another if and only if it precedes it in all three orderings.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull, spark_partition_id

from listenlake.functions import ColumnOrName, as_column
from listenlake.operators.skew import rows_per_part, salted_join
from listenlake.scratch import materialize, materialize_with_metrics
from listenlake.workers import distribute_package

AXES = ["_x", "_y", "_z"]


def skyline(df: DataFrame, criteria: Sequence[ColumnOrName]) -> DataFrame:
    """Return the rows that no other row dominates on the three `criteria`.

    A row dominates another if it is greater or equal on all criteria and greater on at least one.
    Each criterion is a number or an array of numbers; pass a constant to compare on fewer. Rows
    tied on all three are kept or dropped together. Rows with a null or NaN criterion are excluded.
    """
    spark = df.sparkSession
    distribute_package(spark)
    with_axes = df.withColumns(dict(zip(AXES, map(as_column, criteria), strict=True)))
    with_axes = materialize(with_axes.dropna(subset=AXES))
    points, metrics = materialize_with_metrics(
        with_axes.select(*AXES).distinct(), count=count("*")
    )
    # The grid has num_slabs ** 2 cells, so the cap keeps it no larger than the number of points.
    num_slabs = (
        min(metrics["count"] // rows_per_part(spark), math.isqrt(metrics["count"])) or 1
    )
    for i, axis in enumerate(AXES):
        other_axes = AXES[i + 1 :] + AXES[:i]
        sort_order = [desc(name) for name in (axis, *other_axes)]
        ordered = points.repartitionByRange(
            num_slabs, *sort_order
        ).sortWithinPartitions(*sort_order)
        ordered = ordered.withColumn(f"{axis}_slab", spark_partition_id())
        points = materialize(
            ordered.mapInArrow(partial(_sweep, axes=other_axes), ordered.schema)
        )
    non_dominated = _non_dominated_across_slabs(points, num_slabs).select(*AXES)
    return salted_join(with_axes, non_dominated, AXES, "left_semi").select(*df.columns)


class ParetoFrontier:
    """An incremental set of non-dominated 2D points, sorted by ascending first coordinate."""

    def __init__(self):
        self._firsts, self._seconds = [], []

    def offer(self, first, second) -> bool:
        """Add a point unless an existing one dominates or equals it. Return whether it was added."""
        index = bisect_left(self._firsts, first)
        if index < len(self._firsts) and self._seconds[index] >= second:
            return False
        start = end = bisect_right(self._firsts, first)
        while start and self._seconds[start - 1] <= second:
            start -= 1
        self._firsts[start:end], self._seconds[start:end] = [first], [second]
        return True


def _sweep(
    batches: Iterator[pa.RecordBatch], axes: list[str]
) -> Iterator[pa.RecordBatch]:
    """Drop dominated points from a partition sorted in descending order on one axis.

    Only earlier points can dominate later ones, so only the other two `axes` are compared.
    """
    frontier = ParetoFrontier()
    for batch in batches:
        keep_mask = map(frontier.offer, *(batch[axis].to_pylist() for axis in axes))
        yield batch.filter(pa.array(keep_mask, pa.bool_()))


def _non_dominated_across_slabs(points: DataFrame, num_slabs: int) -> DataFrame:
    """Drop points dominated by a point in a better slab on every axis; slab 0 is the best.

    Each grid cell holds the minimum z slab over the cells with strictly lower x and y slabs.
    """
    x, y, z = (f"{axis}_slab" for axis in AXES)
    cells = points.sparkSession.range(num_slabs * num_slabs)
    grid = cells.select(
        expr(f"id div {num_slabs}").alias(x), (col("id") % num_slabs).alias(y)
    )
    shifted_groups = points.groupBy((col(x) + 1).alias(x), (col(y) + 1).alias(y))
    grid = grid.join(shifted_groups.agg(F.min(z).alias("_best")), [x, y], "left")
    for partition_column, order_column in ((x, y), (y, x)):
        cumulative_window = Window.partitionBy(partition_column).orderBy(order_column)
        grid = grid.withColumn("_best", F.min("_best").over(cumulative_window))
    return points.join(grid, [x, y]).filter(isnull("_best") | (col("_best") >= col(z)))
