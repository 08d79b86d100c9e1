"""Pre-aggregate `plays` into sketches for estimating distinct counts and audience sizes without a rescan."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import SparkSession

from listenlake.analytics.sketches import audience_summaries, daily_summaries
from listenlake.schemas import BIGINT, BINARY, TIMESTAMP, STRING, build_struct
from listenlake.sources import files
from listenlake.sources.warehouse import StoredTable, open_table
from listenlake.tables import PLAYS, ByMonth, Table

DAILY_SUMMARIES = Table(
    "daily_summaries",
    build_struct(
        day_start=TIMESTAMP,
        plays=BIGINT,
        listeners=BINARY,
        artists=BINARY,
        songs=BINARY,
    ),
    key=("day_start",),
    layout=ByMonth("day_start"),
)
ARTIST_AUDIENCES = Table(
    "artist_audiences",
    build_struct(artist_name=STRING, month_start=TIMESTAMP, listeners=BINARY),
    key=("artist_name", "month_start"),
    layout=ByMonth("month_start"),
)


def summarise_days(
    spark: SparkSession,
    source: str,
    location: str,
    months: Collection[date] | None = None,
) -> None:
    """Summarise the plays at `source` by day and write the result to `location`.

    Pass the changed `months`, as month start dates, to overwrite only those partitions.
    """
    files.require_folder(spark, source)
    plays = StoredTable(spark, source, PLAYS).read(months)
    open_table(spark, location, DAILY_SUMMARIES).overwrite(
        daily_summaries(plays), months
    )


def summarise_audiences(
    spark: SparkSession,
    source: str,
    location: str,
    months: Collection[date] | None = None,
) -> None:
    """Write one listener sketch per artist and month to `location`, from the plays at `source`.

    Pass the changed `months`, as month start dates, to overwrite only those partitions.
    """
    files.require_folder(spark, source)
    plays = StoredTable(spark, source, PLAYS).read(months)
    open_table(spark, location, ARTIST_AUDIENCES).overwrite(
        audience_summaries(plays), months
    )
