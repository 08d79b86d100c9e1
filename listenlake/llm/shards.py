"""Pack many small records into array columns, with one row per shard.

Spark adds about 30 bytes of shuffle overhead per row, far more than the size of a hash and an id.
Each task therefore groups its records by shard before the shuffle, like a map-side `collect_list`.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from listenlake.llm.arrays import mix64, run_starts

# Each shard must be small enough to sort in memory.
RECORDS_PER_SHARD = 1 << 20


def shard_count(
    spark: SparkSession, total: float, per_shard: int = RECORDS_PER_SHARD
) -> int:
    """Return the shard count needed to bound shard size, at least one per shuffle partition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, math.ceil(total / per_shard))


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Hash-partition 64-bit `keys` evenly across shards, regardless of their bit patterns."""
    shard_ids = (mix64(keys).view(np.uint64) >> 32) * np.uint64(shards) >> 32
    return shard_ids.astype(np.min_scalar_type(shards))


def group_by_key(
    name: str, keys: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct key (column `name`), with `columns` as arrays in input order."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    offsets = np.append(starts, len(keys))
    lists = (
        pa.ListArray.from_arrays(offsets, column[order]) for column in columns.values()
    )
    return pa.record_batch(
        [keys[order[starts]].astype(np.int64), *lists], [name, *columns]
    )


def flatten_groups(rows: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten `group_by_key` output into one NumPy array per column in `names`."""
    return [pc.list_flatten(rows[name]).to_numpy() for name in names]
