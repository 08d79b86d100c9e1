"""Helpers for starting `foreachBatch` streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listenlake.scratch import tidy_scratch


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    Without an `interval`, such as "1 minute", the query processes all available data and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch in update mode, resuming from `checkpoint`."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with tidy_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_with_cleanup)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint)
