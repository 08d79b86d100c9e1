"""Generate a small synthetic dataset of edge cases for all twelve input tables.

Values are drawn from short lists so that ties, duplicates and key collisions are common.
Timestamps fall on or near hour, day, month, session gap and daylight saving time boundaries.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from listenlake.sources import landing
from listenlake.tables import STORED_TABLES
from tests.building import write_parquet

INPUTS = (*STORED_TABLES, *landing.FEEDS)

LISTENERS = [1, 1, 1, 1, 2, 3, 4, 5, 6, -7, 2**40]
# The last two values sort differently by code point than by UTF-16 code unit.
NAMES = [None, "", " ", "a", "a", "A", "a ", "é", "é", "x,y", "'q\"", "￮", "🌙"]
TRACK_IDS = [
    "",
    "t1",
    "t1",
    "t1",
    "T1",
    "t1 ",
    "é",
    "🌙",
    *(f"t{n}" for n in range(2, 14)),
]
ARTIST_IDS = [None, "", "a1", "a1", "A1", *(f"a{n}" for n in range(2, 9))]
GENRES = [None, "", "pop", "Pop", " pop", "rock", "a,b"]
RELEASES = [
    None,
    "",
    "0000",
    "0001",
    "1999",
    "1999-13",
    "2010-01-31",
    " 1980",
    "1980\n",
    "١٩٨٠",
]
MILLISECONDS = [
    None,
    0,
    -5,
    50,
    150,
    17_999,
    18_000,
    180_000,
    200_250,
    200_350,
    2**31 - 1,
]
SECONDS = [
    None,
    0.0,
    -0.0,
    -18.0,
    1.0005,
    17.999,
    3618.0,
    float("nan"),
    float("inf"),
    215.5,
]
DAYS = [
    "2025-03-01",
    "2025-03-02",
    "2025-03-01",
    "2025-02-30",
    "2025-3-1",
    None,
    20250301,
]
COUNTS = [None, 0, -1, 7, 7, 1000, 1001, 2**40, 2**63 - 1]
STATUSES = [200, 200, 200, 200, 204, 429, 500]
FLAGS = [None, True, False]
SNAPSHOTS = [None, "", "v1", "v2"]
PLAYLISTS = ["", "p1", "P1", "p2"]
UUIDS = ["u1", "u2", "u3", "U1", *(f"w{n}" for n in range(20))]
FILE_NAMES = [
    "Streaming_History_Audio_10.json",
    "Streaming_History_Audio_9.json",
    "Streaming_History_Audio_.json",
    "Streaming_History_Audio_9.json.bak",
    "Streaming_History_Video_1.json",
    "StreamingxHistory_Audio_1.json",
]
BAD_TIMES = [
    None,
    "",
    "now",
    "2024-03-10",
    "2025-02-29T00:00:00Z",
    "2024-03-10T24:00:00Z",
    "2024-03-10T07:00:60Z",
    "2024-03-10 07:00:00Z",
    "2024-03-10T07:00:00.5Z",
    "2024-03-10T07:00:00+00:00",
    "2024-03-10T07:00:00Z\n",
]
BASE_TIMESTAMPS = [
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(2024, 3, 1, tzinfo=UTC),
    datetime(2024, 3, 4, tzinfo=UTC),
    datetime(2024, 3, 10, 7, tzinfo=UTC),
    datetime(2024, 3, 28, tzinfo=UTC),
    datetime(2024, 11, 3, 6, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2025, 7, 1, tzinfo=UTC),
]
OFFSETS_S = [
    -3600,
    -1800,
    -5,
    -2.5,
    -0.001,
    0,
    0,
    2.5,
    5,
    5.001,
    1800,
    1800.001,
    3600,
    3605,
    5405,
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write all twelve input tables to `folder`, populated with edge-case rows."""
    generator = _RowGenerator(seed)
    for table_def in INPUTS:
        rows = getattr(generator, table_def.name)()
        write_parquet(folder / f"{table_def.name}.parquet", table_def, rows)
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write all twelve input tables to `folder` with no rows."""
    for table_def in INPUTS:
        write_parquet(folder / f"{table_def.name}.parquet", table_def, [])
    return str(folder)


class _RowGenerator:
    """Seeded random row generator with one method named after each input table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def row(self, **choices: list) -> dict:
        return {name: self.pick(values) for name, values in choices.items()}

    def mostly(self, value, fallback=None):
        return value if self.random.random() < 0.9 else fallback

    def several(self, make_item, sizes=(0, 1, 1, 2, 3)) -> list | None:
        return self.mostly([self.mostly(make_item()) for _ in range(self.pick(sizes))])

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows += self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def instant(self, base_timestamps=BASE_TIMESTAMPS) -> datetime:
        return self.pick(base_timestamps) + timedelta(seconds=self.pick(OFFSETS_S))

    def time_text(self, base_timestamps=BASE_TIMESTAMPS) -> str | None:
        timestamp = self.instant(base_timestamps)
        precision = (
            "milliseconds" if timestamp.microsecond or self.pick(FLAGS) else "seconds"
        )
        text = timestamp.isoformat(timespec=precision).replace("+00:00", "Z")
        return self.mostly(text, self.pick(BAD_TIMES))

    def track(self) -> dict | None:
        track = self.row(id=[None, *TRACK_IDS], name=NAMES, duration_ms=MILLISECONDS)
        album = self.mostly(self.row(name=NAMES, release_date=RELEASES))
        artists = self.several(lambda: self.row(id=ARTIST_IDS, name=NAMES))
        return self.mostly(track | {"album": album, "artists": artists})

    def responses(self, count: int, make_payload) -> list[dict]:
        timestamps = [self.instant() for _ in range(6)]
        envelopes = [
            self.row(response_id=[n], fetched_at=timestamps, status=STATUSES)
            for n in range(count)
        ]
        return self.with_copies([envelope | make_payload() for envelope in envelopes])

    def listens(self, count: int, **choices: list) -> list[dict]:
        rows_by_key = {}
        for _ in range(count):
            listener = self.pick(LISTENERS[:-1])
            jitter = timedelta(microseconds=self.mostly(0, 1))
            played_at = (
                self.instant(BASE_TIMESTAMPS[: len(BASE_TIMESTAMPS) - listener % 3])
                + jitter
            )
            track_id = self.pick(TRACK_IDS)
            key = {
                "listener_id": listener,
                "played_at": played_at,
                "track_id": track_id,
            }
            playback = self.row(
                ms_played=MILLISECONDS, platform=NAMES[:4], conn_country=NAMES[:4]
            )
            rows_by_key[tuple(key.values())] = (
                key | self.pick([playback, {}]) | self.row(**choices)
            )
        return list(rows_by_key.values())

    def plays(self) -> list[dict]:
        plays = self.listens(
            900,
            track_name=NAMES,
            artist_name=NAMES,
            artist_names=NAMES[:5],
            album_name=NAMES,
            release_date=[None, None, *RELEASES],
            artist_ids=[None, "", ",", "a1", "a1,a1", "a2,a1", "a3,,a4", " a1"],
            primary_artist_id=[None, None, None, *ARTIST_IDS],
            artist_genres=[None, None, None, ",", "pop,pop", ",rock,pop", *GENRES],
            duration_s=SECONDS,
        )
        for play in plays:
            if play["listener_id"] in (1, 2) and play["played_at"].month in (2, 3):
                play |= {
                    "track_name": self.mostly("a"),
                    "artist_name": self.mostly("loop", "a"),
                }
        return plays

    def past_skips(self) -> list[dict]:
        reasons = [None, "", "fwdbtn"]
        return self.listens(
            300,
            track_name=NAMES,
            artist_names=NAMES,
            reason_start=reasons,
            reason_end=reasons,
            shuffle=FLAGS,
        )

    def playlist_tracks(self) -> list[dict]:
        def make_entry(**choices: list) -> dict:
            names = self.row(playlist_name=NAMES, track_name=NAMES, artist_names=NAMES)
            return names | self.row(added_at=[None, self.instant()], **choices)

        random_rows = [
            make_entry(
                listener_id=LISTENERS,
                playlist_id=PLAYLISTS,
                track_id=[None, *TRACK_IDS],
            )
            for _ in range(700)
        ]
        full_playlist_rows = [
            make_entry(listener_id=[2], playlist_id=["full"], track_id=["f"])
            for _ in range(100)
        ]
        null_track_rows = [
            make_entry(listener_id=[2], playlist_id=[name])
            for name in ("full", "blank")
        ]
        return self.with_copies(random_rows) + full_playlist_rows + null_track_rows

    def playlist_snapshots(self) -> list[dict]:
        return [
            {
                "listener_id": listener,
                "playlist_id": playlist,
                "last_updated": self.instant(),
            }
            | self.row(playlist_name=NAMES[:4], snapshot_id=SNAPSHOTS)
            for listener in (1, 2, 3, 9)
            for playlist in PLAYLISTS[:3]
        ]

    def stream_counts(self) -> list[dict]:
        choices = {
            "track_id": TRACK_IDS[:12],
            "song_uuid": UUIDS,
            "stream_count": COUNTS,
        }
        return self.with_copies(
            [self.row(fetched_at=BASE_TIMESTAMPS, **choices) for _ in range(25)]
        )

    def history_export(self) -> list[dict]:
        edge_case_uris = [
            None,
            None,
            "",
            "music:track:a:t1",
            "MUSIC:track:t1",
            "music:episode:t1",
        ]
        records = [
            self.row(
                listener_id=LISTENERS,
                file_name=FILE_NAMES[:2] * 3 + FILE_NAMES,
                record_no=[n],
                ts=[self.time_text(BASE_TIMESTAMPS[1::3])],
                ms_played=MILLISECONDS,
                platform=NAMES,
                master_metadata_track_name=NAMES,
                master_metadata_album_artist_name=NAMES,
                track_uri=[
                    *edge_case_uris,
                    *(f"music:track:{track}" for track in TRACK_IDS[:8]),
                ],
                episode_uri=[None, None, "", "e1"],
                episode_show_name=NAMES[:4],
                audiobook_uri=[None, "b"],
                audiobook_chapter_uri=[None, "e1", "c2"],
                audiobook_title=NAMES[:4],
                reason_start=NAMES[:4],
                shuffle=FLAGS,
                skipped=FLAGS,
                offline=FLAGS,
            )
            for n in range(1500)
        ]
        return self.with_copies(records)

    def recent_pages(self) -> list[dict]:
        def make_page() -> dict:
            base_timestamps = [self.pick(BASE_TIMESTAMPS)]
            items = self.several(
                lambda: {
                    "played_at": self.time_text(base_timestamps),
                    "track": self.track(),
                },
                sizes=(0, 2, 5, 49, 50, 51),
            )
            return {"listener_id": self.pick(LISTENERS), "items": items}

        return self.responses(90, make_page)

    def artist_lookups(self) -> list[dict]:
        def make_lookup() -> dict:
            body = {
                "name": self.pick(NAMES),
                "genres": self.several(lambda: self.pick(GENRES)),
            }
            return {"artist_id": self.pick(ARTIST_IDS[1:]), "body": self.mostly(body)}

        return self.responses(25, make_lookup)

    def track_lookups(self) -> list[dict]:
        return self.responses(
            50, lambda: {"track_id": self.pick(TRACK_IDS), "body": self.track()}
        )

    def popularity_lookups(self) -> list[dict]:
        def make_lookup() -> dict:
            values = [*COUNTS, 2**63, 1.5, "7", True, [7]]
            song = {"object": self.mostly(self.row(uuid=[None, "", *UUIDS[:6]]))}
            items = self.several(
                lambda: {"plots": self.several(lambda: self.row(value=values))}
            )
            for index, item in enumerate(filter(None, items or [])):
                item["date"] = DAYS[(index + len(str(item))) % len(DAYS)]
            feed, keys, body = self.pick(
                [("song", TRACK_IDS, song), ("audience", UUIDS, {"items": items})]
            )
            text = json.dumps(body)
            # Deliberately malformed response bodies.
            single_quoted = text.replace('"', "'")
            malformed = [
                None,
                "",
                "<html>",
                text[:-1],
                text + "x",
                f"[{text}]",
                single_quoted,
            ]
            return {
                "feed": self.mostly(feed, feed.upper()),
                "request_key": self.pick(keys),
                "body": self.pick([text, text, text, self.pick(malformed)]),
            }

        return self.responses(200, make_lookup)

    def playlist_listings(self) -> list[dict]:
        accounts = [None, "me", "me", "me", "me", "other"]

        def make_item() -> dict:
            playlist = self.row(
                id=[None, *PLAYLISTS], name=NAMES, snapshot_id=SNAPSHOTS
            )
            return playlist | {"owner": self.mostly(self.row(id=accounts))}

        def make_listing() -> dict:
            return self.row(
                listener_id=LISTENERS,
                profile_id=accounts,
                items=[self.several(make_item)],
            )

        return self.responses(200, make_listing)

    def playlist_pages(self) -> list[dict]:
        def make_page() -> dict:
            items = self.several(
                lambda: {"added_at": self.time_text(), "item": self.track()}
            )
            return self.row(
                listener_id=LISTENERS[3:8],
                playlist_id=PLAYLISTS,
                snapshot_id=SNAPSHOTS,
                page_no=[-1, 0, 0, 0, 1, 1, 2, 3, 2**31 - 1],
                next_url=[None, "", "more", "more", "more"],
                items=[items],
            )

        return self.responses(700, make_page)
