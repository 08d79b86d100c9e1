"""Bulk load history exports into `plays` and `past_skips`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from listenlake.operators import history
from listenlake.scratch import materialize_with_metrics
from listenlake.session import run_concurrently
from listenlake.sources.exports import DEFAULT_DIALECT, ExportDialect, read_exports
from listenlake.sources.warehouse import Transform, open_table
from listenlake.tables import PAST_SKIPS, PLAYS, REJECTED_RECORDS, Table


@dataclass(frozen=True)
class TableLoadResult:
    """Counts for one table: input records, listens after deduplication, and rows inserted."""

    found: int
    distinct: int
    inserted: int


@dataclass(frozen=True)
class HistoryLoadResult:
    """Per-table results and the rejected record count of a history load."""

    plays: TableLoadResult
    past_skips: TableLoadResult
    rejected: int


def load_history(
    spark: SparkSession,
    export_folder: str,
    location: str,
    listener_id: int | None = None,
    dialect: ExportDialect = DEFAULT_DIALECT,
) -> HistoryLoadResult:
    """Load the audio export files under `export_folder` into the tables at `location`."""
    export_records = read_exports(
        spark, export_folder, listener_id=listener_id, dialect=dialect
    )
    return load_export_records(export_records, location, dialect)


def load_export_records(
    export_records: DataFrame, location: str, dialect: ExportDialect = DEFAULT_DIALECT
) -> HistoryLoadResult:
    """Deduplicate `export_records` and insert the listens not yet stored, regardless of their age.

    The input is parsed once and shuffled once. Incoming keys are checked against each table in the
    affected months only, which also lets a rerun finish an interrupted load without duplicates.
    """
    spark = export_records.sparkSession
    records, metrics = materialize_with_metrics(
        history.filter_relevant_records(export_records, dialect),
        plays=count_if(col("outcome") == history.PLAY),
        past_skips=count_if(col("outcome") == history.SKIP),
        rejected=count("reason"),
    )

    def load_table(table: Table, outcome: str, transform: Transform) -> TableLoadResult:
        target = open_table(spark, location, table)
        input_count = metrics[table.name]
        if not input_count:
            return TableLoadResult(found=0, distinct=0, inserted=0)
        unused_cols = set(records.columns) - {
            *table.schema.names,
            *history.RECORD_ORDER,
            "outcome",
        }
        listens = records.filter(col("outcome") == outcome).drop(*unused_cols)
        observation = Observation()
        with target.writing():
            deduplicated = history.deduplicate_records(
                listens, target.keys_around(listens, input_count)
            )
            deduplicated = deduplicated.observe(
                observation, count("*").alias("listens")
            )
            inserted_count = target.append_unshuffled(
                transform(deduplicated.filter("is_new"))
            )
        return TableLoadResult(input_count, observation.get["listens"], inserted_count)

    def quarantine_invalid_records() -> int:
        if not metrics["rejected"]:
            return 0
        rejected_records, rejected_metrics = materialize_with_metrics(
            history.get_rejected_records(records), rows=count("*")
        )
        open_table(spark, location, REJECTED_RECORDS).insert_new(rejected_records)
        return rejected_metrics["rows"]

    results = run_concurrently(
        spark,
        plays=lambda: load_table(PLAYS, history.PLAY, history.history_plays),
        past_skips=lambda: load_table(PAST_SKIPS, history.SKIP, history.history_skips),
        rejected=quarantine_invalid_records,
    )
    return HistoryLoadResult(**results)
