"""Stream changes from a plays table that receives out-of-order appends and occasional rewrites.

Each micro-batch is used only to identify the changed (listener, month) pairs. Their metrics are
recomputed from the table's current contents, so results stay correct when a play is late,
duplicated, or rewritten with different credits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.times import utc_month
from listenlake.schemas import BIGINT, DATE, LISTENER_KEY, build_struct
from listenlake.scratch import materialize_with_metrics
from listenlake.sources.warehouse import StoredTable, read_table_stream
from listenlake.streaming.running import Pace, start
from listenlake.tables import PLAYS, ByBucket

LISTENER_MONTH = build_struct(listener_id=BIGINT, month=DATE)
MONTH_KEY = tuple(LISTENER_MONTH.names)
BY_LISTENER = ByBucket(LISTENER_KEY)


@dataclass(frozen=True)
class ChangedMonths:
    """The changed `months`, as (`listener_id`, `month`) pairs, and all their current `plays`.

    `buckets` lists the affected listeners' buckets in a table with the `BY_LISTENER` layout.
    """

    months: DataFrame
    plays: DataFrame
    buckets: list[int]

    def listeners(self) -> DataFrame:
        """Return the `listener_id` of each changed month, without deduplicating."""
        return self.months.select("listener_id")


def stream_play_changes(
    spark: SparkSession,
    source: str,
    on_change: Callable[[ChangedMonths], None],
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Call `on_change` whenever files in the plays table at `source` are added or rewritten."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        month = utc_month("played_at").alias("month")
        months, metrics = materialize_with_metrics(
            batch_df.select("listener_id", month).distinct(),
            months=collect_set("month"),
            buckets=collect_set(BY_LISTENER.partition()),
        )
        if metrics["months"]:
            stored_plays = StoredTable(batch_df.sparkSession, source, PLAYS).read(
                metrics["months"]
            )
            plays = stored_plays.select("*", month).join(
                months, list(MONTH_KEY), "left_semi"
            )
            on_change(ChangedMonths(months, plays, metrics["buckets"]))

    return start(
        read_table_stream(spark, source, PLAYS, pace.files_per_batch),
        process_batch,
        checkpoint,
        pace,
    )
