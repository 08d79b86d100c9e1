"""Builders for small test inputs. All names, IDs and addresses are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from listenlake.sources.landing import Feed
from listenlake.tables import Table

START = datetime(2025, 3, 1, tzinfo=UTC)

# Synthetic address from the range reserved for documentation.
IP_ADDRESS = "203.0.113.7"


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after 2025-03-01 00:00 UTC."""
    return START + timedelta(minutes=minutes)


def iso_timestamp_at(minutes: float) -> str:
    return (
        timestamp_at(minutes).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )


def make_play(minutes: float, track: str = "t", listener: int = 1, **columns) -> dict:
    """Build a play record whose track name defaults to the track ID."""
    key = {
        "listener_id": listener,
        "played_at": timestamp_at(minutes),
        "track_id": track,
    }
    return key | {"track_name": track, "artist_name": "artist"} | columns


def track(track_id: str | None, *artist_ids: str, **fields) -> dict:
    """Build an API track object, using each artist's uppercased ID as its name."""
    artists = [{"id": artist_id, "name": artist_id.upper()} for artist_id in artist_ids]
    return {
        "id": track_id,
        "name": track_id,
        "duration_ms": 200_000,
        "artists": artists,
    } | fields


def make_response(number: int, status: int = 200, **fields) -> dict:
    """Build a raw API response, using `number` as its ID and fetch time offset in minutes."""
    return {
        "response_id": number,
        "fetched_at": timestamp_at(number),
        "status": status,
    } | fields


def poll(number: int, *items: tuple[float, dict], listener: int = 1, **fields) -> dict:
    """Build a page of recent plays from (minute offset, track) pairs."""
    plays = [
        {"played_at": iso_timestamp_at(minutes), "track": played_track}
        for minutes, played_track in items
    ]
    return make_response(number, listener_id=listener, items=plays) | fields


def make_listing(number: int, **versions: str) -> dict:
    """Build a listing of playlists owned by listener 1, each named by its ID and version."""
    items = [
        {
            "id": key,
            "name": f"{key} {version}",
            "snapshot_id": version,
            "owner": {"id": "me"},
        }
        for key, version in versions.items()
    ]
    return make_response(number, listener_id=1, profile_id="me", items=items)


def make_playlist_page(
    number: int, playlist: str, version: str, *track_ids: str | None, **fields
) -> dict:
    items = [
        {"added_at": "someday", "item": track(track_id, "a")} for track_id in track_ids
    ]
    page_key = {
        "listener_id": 1,
        "playlist_id": playlist,
        "snapshot_id": version,
        "page_no": 0,
    }
    return make_response(number, items=items) | page_key | fields


def make_export_record(minutes: float, track_id: str = "t", **fields) -> dict:
    return {
        "ts": iso_timestamp_at(minutes),
        "track_uri": f"music:track:{track_id}",
        "master_metadata_track_name": track_id,
        "master_metadata_album_artist_name": "album artist",
        "ms_played": 1000,
        "ip_addr": IP_ADDRESS,
    } | fields


def make_arrow_table(table_def: Table | Feed, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `table_def`, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_def.schema))


def make_df(
    spark: SparkSession, table_def: Table | Feed, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_def, rows))


def write_parquet(path: Path, table_def: Table | Feed, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_def, rows), path)


def append_jsonl_file(landing_dir: str, feed: Feed, *rows: dict) -> None:
    """Add a JSON Lines file for `feed` to the landing directory."""
    path = _next_file_path(Path(landing_dir, f"{feed.name}.jsonl"), "json")
    path.write_text(
        "".join(json.dumps(row, default=datetime.isoformat) + "\n" for row in rows)
    )
    _set_sequential_mtime(path)


def append_parquet_file(folder: str, table_def: Table | Feed, *rows: dict) -> None:
    """Add a Parquet file to a table or feed."""
    path = _next_file_path(Path(folder, f"{table_def.name}.parquet"), "parquet")
    write_parquet(path, table_def, rows)
    _set_sequential_mtime(path)


def write_export_file(
    folder: str, listener: int, name_suffix: str, records: list[dict] | str
) -> None:
    """Write a listener's export file as `Streaming_History_<name_suffix>.json`."""
    path = Path(
        folder, f"listener_id={listener}", f"Streaming_History_{name_suffix}.json"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        records if isinstance(records, str) else json.dumps(records, indent=2)
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns.

    Nulls sort first and timestamps are returned in UTC.
    """
    table = df.select(*columns).orderBy(*columns).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def list_data_files(location: str, table: Table) -> set[Path]:
    """Return the paths of a stored table's Parquet files."""
    return set(Path(location, f"{table.name}.parquet").rglob("*.parquet"))


def _next_file_path(folder: Path, extension: str) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    return folder / f"{len(list(folder.iterdir()))}.{extension}"


def _set_sequential_mtime(path: Path) -> None:
    """Set the file's modification time from its sequence number.

    Streaming sources read the oldest files first, and a test can write several files within
    one clock tick.
    """
    mtime = START.timestamp() + int(path.stem)
    os.utime(path, (mtime, mtime))
