"""Running totals and exact medians over groups that are too large to sort in one task.

Each group is split into bands, which are contiguous ranges of its sort order. There are few bands,
so a window over their totals gives each band its starting offset. Each band is then sorted
independently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    first,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    signum,
)

from listenlake.functions import ColumnOrName, as_column

BANDS_PER_DOUBLING = 64


def magnitude_band(value: ColumnOrName) -> Column:
    """Map `value` to a monotonic log-scale band about 1% wide (about 8,000 for all bigints)."""
    value = as_column(value).cast("double")
    return floor(signum(value) * log2(F.abs(value) + 1) * BANDS_PER_DOUBLING)


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    band: Column,
    order: Sequence[ColumnOrName],
    weight: ColumnOrName,
) -> DataFrame:
    """Add each group's inclusive cumulative sum of `weight` as `running`, and its sum as `total`.

    Rows are ordered by `band`, then by `order`. A group must have a bounded number of bands.
    """
    banded = df.withColumns({"_band": band, "_weight": as_column(weight)})
    band_totals = banded.groupBy(*group_cols, "_band").agg(
        F.sum("_weight").alias("_weight")
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_band")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Prepend an offset row to each band with the total weight of all earlier bands. The union
    # shuffles the data once, whereas joining the offsets would shuffle it twice.
    offsets = band_totals.select(
        *group_cols,
        "_band",
        (F.sum("_weight").over(group_window) - col("_weight")).alias("_weight"),
        F.sum("_weight").over(unbounded_window).alias("_total"),
    )
    is_data_row = isnull("_total")
    band_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy(is_data_row, *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        "running": F.sum("_weight").over(band_window),
        "total": first("_total").over(band_window),
    }
    with_offsets = banded.unionByName(offsets, allowMissingColumns=True)
    return (
        with_offsets.withColumns(totals)
        .filter(is_data_row)
        .select(*df.columns, *totals)
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    band: Column,
    order: Sequence[ColumnOrName],
    **aggregates: tuple[Callable[[str], Column], ColumnOrName],
) -> DataFrame:
    """Add a column for each of `aggregates`: a sum, min or max over the group's preceding rows.

    The result is null for the first row of each group. Rows are ordered as in `running_total`.
    """
    values = {name: as_column(value) for name, (_, value) in aggregates.items()}
    banded = df.withColumns({"_band": band, "_is_own": lit(True), **values})

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding)
            for name, (agg_func, _) in aggregates.items()
        }

    agg_exprs = (
        agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
    )
    band_aggregates = banded.groupBy(*group_cols, "_band").agg(*agg_exprs)
    offsets = band_aggregates.withColumns(
        aggregate_preceding(Window.partitionBy(*group_cols).orderBy("_band"))
    )
    with_offsets = banded.unionByName(offsets, allowMissingColumns=True)
    band_window = Window.partitionBy(*group_cols, "_band").orderBy(
        asc_nulls_first("_is_own"), *order
    )
    return (
        with_offsets.withColumns(aggregate_preceding(band_window))
        .filter("_is_own")
        .select(*df.columns, *aggregates)
    )


def exact_median(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return each group's `median` of non-null `value_col`, with frequencies in `weight_col`.

    For an even number of values, the median is the mean of the middle two.
    """
    non_null = histogram.filter(isnotnull(value_col))
    cumulative = running_total(
        non_null, group_cols, magnitude_band(value_col), [value_col], weight_col
    )
    exclusive_sum = col("running") - col(weight_col)
    inclusive_sum = col("running")
    middle_rows = cumulative.filter(
        col("total").between(2 * exclusive_sum, 2 * inclusive_sum)
    )
    middle_sum = F.min(value_col).cast("double") + F.max(value_col).cast("double")
    return middle_rows.groupBy(*group_cols).agg((middle_sum / 2).alias("median"))
