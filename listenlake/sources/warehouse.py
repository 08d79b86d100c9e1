"""Read and write warehouse tables, stored as plain Parquet at `<location>/<table>.parquet`.

Parquet files are immutable, so every change is an append or a dynamic partition overwrite. Within
its month or bucket, each file has its own subpartition, called a `part`. An update writes each row
back to its original part and never touches concurrently appended data.

Writers are serialized by a lock. Overwrites are not atomic, so their rows are first staged under
`<location>/_staged`. If a writer is interrupted, the next one replays the overwrite from there.
"""

import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    every,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from listenlake.operators.changes import conform_to_schema, filter_new_rows
from listenlake.operators.parts import (
    assign_new_parts,
    assign_parts_by_task,
    assign_parts_with_capacity,
)
from listenlake.operators.skew import join_on_values
from listenlake.schemas import STRING
from listenlake.scratch import COMPRESSION, materialize, materialize_with_metrics
from listenlake.session import filter_visible_rows
from listenlake.sources import files
from listenlake.sources.turns import turn
from listenlake.tables import (
    PARTITION_COLUMN,
    PAST_SKIPS,
    PLAYS,
    STORED_TABLES,
    ByMonth,
    Table,
)

# A month or a bucket number. A table's partition count is bounded by its date range or bucket count.
Partition = date | int
Transform = Callable[[DataFrame], DataFrame]

# Staging markers: the overwrite has started (READY), or a later run has replayed it (REPLAYED).
READY_MARKER = "_READY"
REPLAYED_MARKER = "_REPLAYED"

# Flags the placeholder row staged for each rewritten part, in case the part ends up empty.
VACATED = "_vacated"

# A batch is small if the stored rows in its range outnumber it by more than this factor.
SMALL_BATCH_RATIO = 4


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. The result is empty if it has never been written."""
    files.require_folder(spark, location)
    return filter_visible_rows(StoredTable(spark, location, table).read())


def read_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read the five stored tables, keyed by name."""
    return {table.name: read_table(spark, location, table) for table in STORED_TABLES}


def read_listens(spark: SparkSession, location: str) -> DataFrame:
    """Union `plays` and `past_skips`, keeping all columns. `target` identifies each row's table."""
    plays, skips = (
        read_table(spark, location, table).select(lit(table.name).alias("target"), "*")
        for table in (PLAYS, PAST_SKIPS)
    )
    return plays.unionByName(skips, allowMissingColumns=True)


def read_table_stream(
    spark: SparkSession, location: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream.

    Rows of a rewritten file are delivered again, so files deleted before being read are skipped.
    """
    files.require_folder(spark, location)
    reader = spark.readStream.schema(table.schema).options(
        **files.build_stream_options(files_per_batch)
    )
    pattern = files.build_stream_glob(location, f"{table.name}.parquet")
    reader = reader.option("ignoreMissingFiles", True)
    return filter_visible_rows(reader.parquet(pattern, recursiveFileLookup=True))


def open_table(spark: SparkSession, location: str, table: Table) -> "StoredTable":
    """Open a table for writing, first recovering any incomplete writes from earlier runs."""
    stored_table = StoredTable(spark, location, table)
    if not stored_table.is_writable():
        raise ValueError(
            f"{stored_table.path} is not laid out for writing; copy it to a warehouse"
        )
    if not stored_table.unfinished_writes():
        return stored_table
    with stored_table.writing():
        return stored_table


class StoredTable:
    """A handle to a table at a warehouse location. Jobs obtain one from `open_table`."""

    def __init__(self, spark: SparkSession, location: str, table: Table):
        self.spark = spark
        self.table = table
        self.location = location
        self.path = f"{location}/{table.name}.parquet"
        self.staging = f"{location}/_staged/{table.name}"
        self._turns = f"{location}/_turns/{table.name}"
        self._located = StructType([*table.schema, table.layout.field]).add(
            PARTITION_COLUMN, STRING
        )

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return files.exists(self.spark, self.path)

    def is_writable(self) -> bool:
        """Return whether every file is inside a part. Spark ignores other files once parts exist."""
        patterns = (
            f"{self.path}/{file_glob}" for file_glob in ("*.parquet", "*=*/*.parquet")
        )
        has_files_outside_parts = any(
            files.matching(self.spark, pattern) for pattern in patterns
        )
        return not has_files_outside_parts and not files.is_file(self.spark, self.path)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or scan only the given `partitions`."""
        return self._scan(partitions).select(*self.table.schema.names)

    def parts(self) -> DataFrame:
        """Return a snapshot of the names of all non-empty parts."""
        return materialize(self._scan(None).select(PARTITION_COLUMN).distinct())

    def appended_since(self, parts: DataFrame) -> DataFrame:
        """Return rows outside the `parts` snapshot. Appends create parts, so no keys are compared."""
        return (
            self._scan(None)
            .join(parts, PARTITION_COLUMN, "left_anti")
            .select(*self.table.schema.names)
        )

    def months_from(self, start_month: date) -> list[date]:
        """List the existing month partitions on or after `start_month`."""
        partition_dirs = files.matching(
            self.spark, f"{self.path}/{ByMonth.field.name}=*"
        )
        months = [
            date.fromisoformat(path.rpartition("=")[2]) for path in partition_dirs
        ]
        return [month for month in months if month >= start_month]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the sorted, distinct partition values of `df`."""
        partition_rows = df.select(self.table.layout.partition()).distinct().collect()
        return sorted(row[0] for row in partition_rows)

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` not yet stored, matching on the key, or all columns without one.

        Only stored rows in the batch's range are read. An anti join cannot broadcast its left side,
        so they are first filtered to the incoming keys: a small batch never shuffles the table.
        """
        key_cols = self.table.key or self.table.schema.names
        if not self.exists():
            return df
        existing_df = join_on_values(
            self._around(df), df.select(*key_cols), key_cols, "left_semi"
        )
        return filter_new_rows(existing_df, df, key_cols)

    def keys_around(self, df: DataFrame, num_rows: int) -> DataFrame:
        """Return a superset of the stored keys that also occur in `df`, which has `num_rows` rows.

        Only small batches filter them to the incoming keys. A large batch would shuffle them twice.
        """
        key_cols = self.table.key
        if not self.exists():
            return self.read().select(*key_cols)
        stored_keys = self._around(df).select(*key_cols)
        if stored_keys.count() <= SMALL_BATCH_RATIO * num_rows:
            return stored_keys
        return join_on_values(stored_keys, df.select(*key_cols), key_cols, "left_semi")

    def matching(
        self, keys: DataFrame, partitions: Collection[Partition] | None
    ) -> DataFrame:
        """Return the rows in `partitions` that match any of `keys`.

        `keys` should be materialized, so Spark can broadcast it if small or else split skewed keys.
        """
        stored_df = self.read(partitions)
        return (
            join_on_values(stored_df, keys, keys.columns, "left_semi")
            if self.exists()
            else stored_df
        )

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the write lock, so no other job can modify the table between a read and a write.

        Any write still incomplete on acquiring the lock is from an interrupted job and is replayed.
        """
        with turn(self.spark, f"{self._turns}/write") as newly_acquired:
            for staging_dir in self.unfinished_writes() if newly_acquired else ():
                self._overwrite_from(self.spark.read.parquet(staging_dir))
                files.touch(self.spark, f"{staging_dir}/{REPLAYED_MARKER}")
            yield

    def updating(self) -> AbstractContextManager:
        """Hold the update lock, which lets other jobs append rows but not update or delete them."""
        return turn(self.spark, f"{self._turns}/update")

    def unfinished_writes(self) -> list[str]:
        """List the staging directories whose writes may be only partially applied."""
        markers = files.matching(self.spark, f"{self.staging}/*/{READY_MARKER}")
        ready_dirs = (marker.rpartition("/")[0] for marker in markers)
        return [
            path
            for path in ready_dirs
            if not files.exists(self.spark, f"{path}/{REPLAYED_MARKER}")
        ]

    def append(self, df: DataFrame, ranged: bool = False) -> int:
        """Append `df` and return the row count. With `ranged`, new files have disjoint sort ranges."""
        with self.writing():
            return self._write(assign_new_parts(df, self.table, ranged), "append")

    def append_unshuffled(self, df: DataFrame) -> int:
        """Append without a shuffle. The file count stays low if each task spans few partitions."""
        with self.writing():
            return self._write(assign_parts_by_task(df, self.table), "append")

    def insert_new(self, df: DataFrame) -> int:
        """Idempotently insert new rows and return their count. `df` must already be deduplicated."""
        with self.writing():
            return self.append(self.absent(df))

    def append_whole(self, df: DataFrame) -> int:
        """Append `df` via staging, so a partial write is recoverable, and return the row count."""
        df = assign_new_parts(df, self.table)
        return self._write_staged(df.withColumn(VACATED, lit(False)), True)

    def update(
        self,
        find_outdated: Transform,
        transform: Transform,
        inserts_df: DataFrame | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Rewrite the parts that contain outdated rows, and insert `inserts_df`.

        `find_outdated` receives the rows of `partitions`, or of the whole table, and returns those
        to change. `transform` receives all rows of the affected parts and returns their new
        contents. Both must preserve the partition columns in the table's `folders`. Other jobs can
        append until the rewritten rows have been staged.
        """
        with self.updating():
            with self.writing():
                stored_df = self._scan(partitions)
            parts = self._parts_of(find_outdated(stored_df)) if self.exists() else None
            if parts is None:
                if inserts_df is not None:
                    self.append(inserts_df)
                return
            # Dynamic partition pruning only applies if the other side of the join has a filter.
            affected_df = stored_df.join(
                parts.filter(col(PARTITION_COLUMN) > ""), PARTITION_COLUMN, "left_semi"
            )
            updated_df = conform_to_schema(
                transform(affected_df), self.table, *self.table.folders
            )
            output_df = updated_df.unionByName(parts, allowMissingColumns=True)
            if inserts_df is not None:
                part_sizes = output_df.selectExpr(
                    *self.table.folders, f"int({VACATED} IS NULL) AS count"
                )
                inserts_df = assign_parts_with_capacity(
                    inserts_df, self.table, part_sizes
                )
                output_df = output_df.unionByName(inserts_df, allowMissingColumns=True)
            self._write_staged(output_df.fillna({VACATED: False}))

    def replace(
        self,
        keys: DataFrame,
        df: DataFrame | None,
        partitions: Collection[Partition] | None,
    ) -> None:
        """Replace the rows that match `keys` with `df`."""
        self.update(
            lambda stored_df: join_on_values(
                stored_df, keys, keys.columns, "left_semi"
            ),
            lambda affected_df: filter_new_rows(keys, affected_df, keys.columns),
            df,
            partitions,
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows that match `keys`."""
        self.replace(keys, None, None)

    def upsert(self, df: DataFrame) -> None:
        """Insert `df`, replacing stored rows that have the same key."""
        self.replace(df.select(*self.table.key), df, self.partitions_of(df))

    def overwrite(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Overwrite the table or the given `partitions` with `df`, which may read from this table."""
        self.update(
            lambda stored_df: stored_df,
            lambda affected_df: affected_df.limit(0),
            df,
            partitions,
        )

    def _scan(self, partitions: Collection[Partition] | None) -> DataFrame:
        """Read rows with their partition columns, which are null for an unpartitioned table."""
        if not self.exists():
            return files.create_empty_df(self.spark, self._located)
        df = self.spark.read.schema(self._located).parquet(self.path)
        if partitions is None:
            return df
        col_name = self.table.layout.field.name
        partition_expr = self.table.layout.partition()
        is_partitioned = files.matching(self.spark, f"{self.path}/{col_name}=*")
        return df.filter(
            (col(col_name) if is_partitioned else partition_expr).isin(list(partitions))
        )

    def _around(self, df: DataFrame) -> DataFrame:
        """Read the table, filtered to the time range of `df` if it is partitioned by month."""
        layout = self.table.layout
        if not isinstance(layout, ByMonth):
            return self.read()
        micros = unix_micros(layout.time)
        time_range = df.agg(
            collect_set(layout.partition()), F.min(micros), F.max(micros)
        )
        months, *bounds = time_range.first()
        min_ts, max_ts = (timestamp_micros(lit(bound)) for bound in bounds)
        return self.read(months).filter(col(layout.time).between(min_ts, max_ts))

    def _parts_of(self, df: DataFrame) -> DataFrame | None:
        distinct_parts = df.select(
            *self.table.folders, lit(True).alias(VACATED)
        ).distinct()
        parts, metrics = materialize_with_metrics(distinct_parts, parts=count("*"))
        return parts if metrics["parts"] else None

    def _write_staged(self, df: DataFrame, skip_shuffle: bool = False) -> int:
        """Stage and commit `df`. Set `skip_shuffle` if each part's rows are already in one task."""
        staging_dir = f"{self.staging}/{uuid.uuid4().hex}"
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"))
        df.write.parquet(staging_dir, compression=COMPRESSION)
        staged_df = self.spark.read.schema(df.schema).parquet(staging_dir)
        with self.writing():
            files.touch(self.spark, f"{staging_dir}/{READY_MARKER}")
            rows_written = observation.get["rows"] and self._overwrite_from(
                staged_df, skip_shuffle
            )
            files.remove_own(self.spark, f"{staging_dir}/{READY_MARKER}")
        files.remove_own(self.spark, staging_dir)
        return rows_written

    def _overwrite_from(self, staged_df: DataFrame, skip_shuffle: bool = False) -> int:
        """Idempotently overwrite the parts in `staged_df`.

        Spark only overwrites parts that receive a file, so empty parts get a hidden placeholder.
        """
        df = staged_df.filter(~col(VACATED)).drop(VACATED)
        rows_written = self._write(
            df if skip_shuffle else df.repartition(PARTITION_COLUMN), "overwrite"
        )
        parts = staged_df.groupBy(self.table.folders).agg(
            every(VACATED).alias("is_empty")
        )
        placeholders = parts.filter("is_empty").select(
            lit("no rows"), *self.table.folders
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "mapreduce.output.basename": "_empty",
        }
        placeholders.write.save(
            self.path, "text", "overwrite", self.table.folders, **options
        )
        return rows_written

    def _write(self, df: DataFrame, mode: str) -> int:
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"))
        df = df.sortWithinPartitions(*self.table.folders, *self.table.layout.order())
        options = {
            "compression": COMPRESSION,
            "partitionOverwriteMode": "dynamic",
            # A job commit publishes all completed tasks for its attempt ID. If the ID were always
            # 0, it would also publish output left by a killed job and duplicate those rows.
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31,
        }
        df.write.options(**options).parquet(
            self.path, mode, partitionBy=self.table.folders
        )
        return observation.get["rows"]
