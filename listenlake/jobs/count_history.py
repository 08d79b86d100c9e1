"""Load the daily history of worldwide stream counts for each song."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, isnull, struct

from listenlake.operators.lookups import RESPONSE_ORDER, daily_counts
from listenlake.schemas import BIGINT, DATE, TIMESTAMP, STRING, build_struct
from listenlake.scratch import materialize_with_metrics
from listenlake.sources.landing import POPULARITY_LOOKUPS
from listenlake.sources.unread import unread_responses
from listenlake.sources.warehouse import open_table
from listenlake.tables import ByBucket, Table

STREAM_COUNT_HISTORY = Table(
    "stream_count_history",
    build_struct(
        song_uuid=STRING,
        day=DATE,
        stream_count=BIGINT,
        fetched_at=TIMESTAMP,
        response_id=BIGINT,
    ),
    key=("song_uuid", "day"),
    layout=ByBucket(("song_uuid",)),
)


def load_stream_count_history(spark: SparkSession, landing: str, location: str) -> int:
    """Upsert newly landed daily counts into `stream_count_history` and return the upserted row count.

    Each row records its source response, so a late-arriving older response cannot overwrite it.
    """
    history = open_table(spark, location, STREAM_COUNT_HISTORY)
    join_keys = list(STREAM_COUNT_HISTORY.key)
    with unread_responses(spark, landing, POPULARITY_LOOKUPS, history) as lookups:
        if lookups is None:
            return 0
        response_order = struct(*RESPONSE_ORDER)
        existing = history.read().select(*join_keys, response_order.alias("stored"))
        joined = daily_counts(lookups).join(existing, join_keys, "left")
        updates, metrics = materialize_with_metrics(
            joined.filter(isnull("stored") | (response_order > col("stored"))),
            days=count("*"),
        )
        if metrics["days"]:
            history.upsert(updates)
        return metrics["days"]
