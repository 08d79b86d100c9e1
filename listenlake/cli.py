"""Command-line interface with a subcommand for each job and stream, plus `query` and `sql`."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from listenlake.analytics.adhoc import MAX_ROWS, QueryError, run_query
from listenlake.jobs import (
    backfill,
    history,
    maintenance,
    popularity,
    recent,
    refresh,
    summaries,
)
from listenlake.jobs.catalog import build_track_catalog
from listenlake.jobs.count_history import load_stream_count_history
from listenlake.jobs.erasure import erase_listeners
from listenlake.jobs.handover import export_listening_history
from listenlake.jobs.playlists import sync_playlists
from listenlake.plans.named import get_named_queries
from listenlake.scratch import tidy_scratch
from listenlake.session import build_session, create_listener_session
from listenlake.sources.exports import DEFAULT_DIALECT, ExportDialect
from listenlake.streaming import (
    activity,
    deliveries,
    loads,
    outages,
    playlists,
    report,
    streaks,
)
from listenlake.streaming.running import Pace

# Subcommand names and arguments are derived from these functions' names and signatures.
JOBS = (
    refresh.refresh_warehouse,
    refresh.ingest_during_backfill,
    history.load_history,
    recent.ingest_recent_plays,
    sync_playlists,
    backfill.backfill_artists,
    backfill.backfill_genres,
    popularity.enrich_stream_counts,
    load_stream_count_history,
    build_track_catalog,
    export_listening_history,
    erase_listeners,
    maintenance.copy_tables,
    maintenance.migrate_plays,
    maintenance.rewrite_listens_by_month,
    summaries.summarise_days,
    summaries.summarise_audiences,
    loads.stream_recent_plays,
    loads.stream_history_load,
    loads.stream_artist_backfill,
    playlists.stream_playlist_versions,
    activity.stream_hourly_plays,
    activity.stream_sessions,
    report.stream_listening_report,
    streaks.stream_repeat_streaks,
    outages.stream_poll_outages,
    deliveries.stream_overdue_playlists,
)

# argparse options by parameter name. Unlisted parameters keep their defaults.
ARGUMENTS = {
    "export_folder": {"help": "folder of export files, in listener_id=<id> subfolders"},
    "landing": {"help": "folder of landed responses"},
    "source": {"help": "folder of the tables to read"},
    "location": {"help": "folder of the stored tables"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "sql": {"help": "a SELECT or WITH query in Spark SQL"},
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "now": {"help": "run time as YYYY-MM-DDThh:mm:ssZ, instead of the present"},
    "listener_id": {"type": int, "help": "the one listener whom this is about"},
    "listener_ids": {"help": "the listeners' ids, separated by commas"},
    "allowed_hours": {
        "type": float,
        "default": argparse.SUPPRESS,
        "help": "how long to wait",
    },
    "complete_only": {
        "action": "store_true",
        "help": "wait for all pages of a playlist",
    },
    "dialect": {
        "type": ExportDialect.of_service,
        "default": DEFAULT_DIALECT,
        "metavar": "SERVICE",
        "help": "the name in the exports' <name>:track: URIs and <name>_track_uri field",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session unless `spark` is given."""
    arguments = vars(build_parser().parse_args(argv))
    handler = arguments.pop("run")
    output_path = arguments.pop("output", None)
    if "interval" in arguments:
        arguments["pace"] = Pace(
            arguments.pop("files_per_batch"), arguments.pop("interval")
        )
    if "listener_ids" in arguments:
        arguments["listener_ids"] = [
            int(raw_id) for raw_id in arguments["listener_ids"].split(",")
        ]
    spark = spark or build_session()
    try:
        with tidy_scratch(spark):
            _output_result(handler(spark, **arguments), output_path)
    except (
        QueryError,
        maintenance.ConstraintError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        raise SystemExit(f"error: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="listenlake", description="A music listening warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    for name, handler in (("query", run_named_query), ("sql", run_query)):
        command = _add_command(subparsers, name, handler)
        command.add_argument(
            "--output", help="write the result to this new folder as Parquet"
        )
    return parser


def run_named_query(
    spark: SparkSession, name: str, location: str, listener_id: int | None = None
) -> DataFrame:
    """Run a named query for all listeners or for a single listener."""
    return get_named_queries()[name](
        create_listener_session(spark, listener_id), location
    )


def _add_command(subparsers, name: str, handler: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(handler)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(run=handler)
    for parameter in inspect.signature(handler).parameters.values():
        if parameter.name == "pace":
            command.add_argument(
                "--interval", help='keep running, a batch every e.g. "1 minute"'
            )
            command.add_argument(
                "--files-per-batch", type=int, help="most files in one batch"
            )
        elif parameter.name in ARGUMENTS:
            is_optional = parameter.default is not parameter.empty
            flag = (
                "--" + parameter.name.replace("_", "-")
                if is_optional
                else parameter.name
            )
            command.add_argument(flag, **ARGUMENTS[parameter.name])
    return command


def _output_result(result: object, output_path: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_ROWS, truncate=60)
    elif dataclasses.is_dataclass(result):
        for name, value in vars(result).items():
            _output_result(
                value if isinstance(value, DataFrame) else f"{name}: {value}", None
            )
    elif result is not None:
        print(result)
