"""Salted joins for tables that are heavily skewed towards one listener, track or playlist.

Adaptive query execution (AQE) only splits a skewed join when both sides come directly from a
shuffle. The lookup side here is nearly always an aggregate on the join key, so that rule does not
apply. Instead, hot keys are detected by counting and salted explicitly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from listenlake.functions import ColumnOrName
from listenlake.scratch import materialize

ROWS_PER_PART_SETTING = "spark.listenlake.rowsPerPart"
DEFAULT_ROWS_PER_PART = 100_000

# Caps the broadcast list of hot keys. Any key beyond the cap accounts for at most 1/10,000 of the
# rows and is joined without salting.
MAX_HOT_KEYS = 10_000


def rows_per_part(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single key."""
    return int(spark.conf.get(ROWS_PER_PART_SETTING, str(DEFAULT_ROWS_PER_PART)))


def join_on_values(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on the `on` columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


@dataclass(frozen=True)
class HotKeys:
    """Values of the join key `on` that are too frequent for one task.

    `parts` maps each hot key's hash to its number of salt buckets. It only affects partitioning,
    not the join result, so it can be computed from any table that is cheaper to scan.
    """

    on: tuple[str, ...]
    parts: DataFrame | None

    def join(
        self,
        facts: DataFrame,
        lookups: DataFrame,
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Join by salting hot keys in `facts` and replicating their `lookups` for each salt.

        `how` is inner, left, left_semi or left_anti.
        """
        for name in self.on:
            if dict(facts.dtypes)[name] != dict(lookups.dtypes)[name]:
                raise TypeError(
                    f"{name} would hash differently on the two sides; cast one of them"
                )
        join = join_on_values if null_safe else type(facts).join
        if self.parts is None:
            return join(facts, lookups, list(self.on), how)
        return join(
            self.deal(facts), self.copy(lookups), [*self.on, "_part"], how
        ).drop("_part")

    def look_up(self, facts: DataFrame, lookups: DataFrame) -> DataFrame:
        """Left join to eagerly materialized `lookups`. If they are small, `facts` is not shuffled."""
        replicated = materialize(self.copy(lookups))
        return (
            self.deal(facts).join(replicated, [*self.on, "_part"], "left").drop("_part")
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add the salt column `_part`, which distributes hot-key rows and is 0 for other keys."""
        if self.parts is None:
            return df.withColumn("_part", lit(0))
        # Include the input partition id so that identical rows do not all get the same salt.
        salt = _deterministic_salt(spark_partition_id(), *df.columns, as_="_part")
        return self.with_parts(df).select(*df.columns, salt)

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value (`_part`) of its key."""
        if self.parts is None:
            return df.withColumn("_part", lit(0))
        return self.with_parts(df).select(*df.columns, _explode_salts(as_="_part"))

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add `_parts`, the number of salt buckets for each row's key."""
        if self.parts is None:
            return df.withColumn("_parts", lit(1).cast("long"))
        joined = df.join(
            broadcast(self.parts), xxhash64(*self.on) == col("_hash"), "left"
        )
        return joined.fillna({"_parts": 1})


def find_hot_keys(
    df: DataFrame, *on: str, weight: int | Column = 1, pairwise: bool = False
) -> HotKeys:
    """Detect hot keys by eagerly counting rows per key in one pass over the key columns.

    Each row counts as `weight` rows, to account for rows that contain many items. Set `pairwise`
    when the cost of a key is quadratic in its row count.
    """
    spark = df.sparkSession
    bucket_size = math.isqrt(rows_per_part(spark)) if pairwise else rows_per_part(spark)
    num_buckets = ceil(F.sum(lit(weight)) / bucket_size).alias("_parts")
    hot_keys = (
        df.groupBy(xxhash64(*on).alias("_hash")).agg(num_buckets).filter("_parts > 1")
    )
    top_keys = hot_keys.orderBy(desc("_parts")).limit(MAX_HOT_KEYS).toArrow()
    return HotKeys(on, spark.createDataFrame(top_keys) if top_keys.num_rows else None)


def salted_join(
    facts: DataFrame, lookups: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to `lookups`, salting the keys that are hot in `facts`."""
    return find_hot_keys(facts, *on).join(facts, lookups, how)


def tiled_self_join(df: DataFrame, key: str, value: str) -> DataFrame:
    """Self-join on `key`, returning the key and each pair of values `a` < `b`.

    The cross product for a hot key is split into tiles that run in separate tasks.
    Callers should first filter `df` to the rows that can affect their result.
    """
    left = col(value).alias("a")
    right = col(value).alias("b")
    hot_keys = find_hot_keys(df, key, pairwise=True)
    if hot_keys.parts is None:
        return df.select(key, left).join(df.select(key, right), key).filter("a < b")
    df = hot_keys.with_parts(df)
    left_df = df.select(
        key, left, _deterministic_salt(value, as_="_row"), _explode_salts(as_="_column")
    )
    right_df = df.select(
        key,
        right,
        _explode_salts(as_="_row"),
        _deterministic_salt(value, as_="_column"),
    )
    return (
        left_df.join(right_df, [key, "_row", "_column"])
        .filter("a < b")
        .select(key, "a", "b")
    )


def _deterministic_salt(*columns: ColumnOrName, as_: str) -> Column:
    """Hash `columns` into a salt. Unlike a random salt, it is stable across task retries."""
    return pmod(xxhash64(*columns), col("_parts")).alias(as_)


def _explode_salts(as_: str) -> Column:
    return explode(sequence(lit(0), col("_parts") - 1)).alias(as_)
