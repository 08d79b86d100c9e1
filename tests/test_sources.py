import json
import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from listenlake import schemas
from listenlake.sources import walking
from listenlake.sources.exports import (
    UNREADABLE_FILE_RECORD_NO,
    ExportDialect,
    read_exports,
)
from listenlake.sources.files import list_file_metadata
from listenlake.sources.json_arrays import split_json_arrays
from listenlake.sources.landing import RECENT_PAGES, read_feed, read_feed_stream
from tests.building import (
    append_parquet_file,
    make_arrow_table,
    make_export_record,
    append_jsonl_file,
    poll,
    track,
    write_export_file,
    values,
)
from tests.comparing import assert_same_result


def test_export_records_include_listener_file_name_and_position(spark, landing):
    write_export_file(
        landing,
        1,
        "Audio_2024 (a+b) 5%",
        [make_export_record(5, "x"), make_export_record(0, "🌙")],
    )
    write_export_file(
        landing, 2**40, "Audio_1", [make_export_record(0, "z", unheard_of=True)]
    )
    write_export_file(landing, 1, "Audio_empty", [])
    write_export_file(landing, 1, "Video_1", [make_export_record(0, "video")])
    export_df = read_exports(spark, landing)
    assert export_df.dtypes == spark.createDataFrame([], schemas.HISTORY_EXPORT).dtypes
    assert values(export_df, *schemas.RECORD_KEY, "track_uri") == [
        (1, "Streaming_History_Audio_2024 (a+b) 5%.json", 0, "music:track:x"),
        (1, "Streaming_History_Audio_2024 (a+b) 5%.json", 1, "music:track:🌙"),
        (2**40, "Streaming_History_Audio_1.json", 0, "music:track:z"),
    ]
    assert read_exports(spark, landing, pattern="*.json").count() == 4


def test_read_exports_is_empty_when_no_files_match(spark, landing):
    write_export_file(landing, 1, "Video_1", [make_export_record(0)])
    assert read_exports(spark, landing).isEmpty()


def test_read_exports_flags_corrupt_files_and_nulls_mistyped_values(spark, landing):
    # Deliberately corrupted files.
    write_export_file(
        landing, 1, "Audio_cut", '[{"ts": "2025-03-01T00:00:00Z"}, {"ts": "20'
    )
    write_export_file(
        landing,
        2,
        "Audio_typed",
        [make_export_record(0, "a", ms_played="long"), make_export_record(1)],
    )
    write_export_file(
        landing, 3, "Audio_marked", '\ufeff[{"track_uri": "music:track:b"}]'
    )
    export_df = read_exports(spark, landing)
    records = values(export_df, "listener_id", "record_no", "track_uri", "ms_played")
    assert records == [
        (1, UNREADABLE_FILE_RECORD_NO, None, None),
        (2, 0, "music:track:a", None),
        (2, 1, "music:track:t", 1000),
        (3, 0, "music:track:b", None),
    ]


@pytest.mark.parametrize("piece_bytes", [61, 997])
def test_chunked_read_matches_whole_file_read(spark, landing, piece_bytes):
    rng = random.Random(piece_bytes)
    special_tokens = ["\\", '"', '\\"', "},{", "]", "[", ",", "🌙", "\\" * 40]
    records = [
        {
            "platform": "".join(rng.choices(special_tokens, k=n % 7)),
            "ms_played": n,
            "more": [[n, {}], ","],
        }
        for n in range(piece_bytes // 5)
    ]
    write_export_file(
        landing,
        1,
        "Audio_a+b 5%",
        "\ufeff" + json.dumps([*records, None], ensure_ascii=False),
    )
    write_export_file(landing, 2, "Audio_1", records[:4])
    write_export_file(landing, 3, "Audio_blank", "[" + " " * piece_bytes + "]")
    # Deliberately truncated JSON.
    write_export_file(landing, 4, "Audio_cut", json.dumps(records)[: 2 * piece_bytes])
    chunked_result = read_exports(spark, landing, piece_bytes=piece_bytes).toArrow()
    assert_same_result(chunked_result, read_exports(spark, landing))
    assert chunked_result.num_rows == len(records) + 1 + 4 + 1


def test_chunk_size_stays_within_tolerance_of_target(spark, landing):
    write_export_file(
        landing, 1, "Audio_1", [make_export_record(minute) for minute in range(1000)]
    )
    sizes = values(
        split_json_arrays(list_file_metadata(spark, landing), 20_000).selectExpr(
            "length(value) n"
        ),
        "n",
    )
    assert len(sizes) > 10 and max(sizes) < 20_500


def test_small_chunks_are_packed_into_few_partitions(spark, landing):
    cores = spark.sparkContext.defaultParallelism
    write_export_file(
        landing,
        1,
        "Audio_1",
        [make_export_record(minute) for minute in range(20 * cores)],
    )
    chunks_df = split_json_arrays(list_file_metadata(spark, landing), 500)
    partition_ids = values(chunks_df.selectExpr("spark_partition_id() AS task"), "task")
    assert len(set(partition_ids)) <= cores < len(partition_ids) / 5


def test_export_files_are_not_listed_on_driver(spark, landing):
    for listener in range(40):
        write_export_file(landing, listener, "Audio_1", [make_export_record(0)])
    export_df = read_exports(spark, landing)
    assert not [path for path in export_df.inputFiles() if "listener_id=" in path]
    assert values(export_df, "listener_id") == list(range(40))


def test_distributed_file_listing_matches_spark_listing(spark, landing):
    visible_files = ["a.json", "x/y/b c+%.txt", "_k=1/d.json"]
    for name in [
        *visible_files,
        "_x/e.json",
        "x/.f.json",
        "g.json._COPYING_",
        "h.jsonl",
    ]:
        Path(landing, name).parent.mkdir(parents=True, exist_ok=True)
        Path(landing, name).write_text("[]")
    Path(landing, "empty.json").touch()
    for path, expected_count in (
        (landing, 3),
        (f"{landing}/a.json", 1),
        (f"{landing}/x*", 1),
    ):
        listed_files = values(
            walking.find_files(spark, path, "*.{json,txt}"), "path", "length"
        )
        assert listed_files == values(
            list_file_metadata(spark, path, "*.{json,txt}"), "path", "length"
        )
        assert len(listed_files) == expected_count


def test_read_exports_falls_back_to_spark_for_unsupported_filesystem(
    spark, landing, monkeypatch
):
    def raise_os_error(path: str):
        raise OSError(f"no client for {path}")

    monkeypatch.setattr(walking, "file_system", raise_os_error)
    write_export_file(
        landing, 1, "Audio_1", [make_export_record(0), make_export_record(1)]
    )
    assert values(read_exports(spark, landing), "listener_id", "record_no") == [
        (1, 0),
        (1, 1),
    ]


def test_reads_single_listener_export_from_flat_folder_with_service_dialect(
    spark, landing
):
    service_json = '[{"acme_track_uri": "acme:track:t"}]'
    Path(landing, "Streaming_History_Audio_1.json").write_text(service_json)
    export_df = read_exports(
        spark, landing, listener_id=7, dialect=ExportDialect.of_service("acme")
    )
    assert values(export_df, "listener_id", "track_uri") == [(7, "acme:track:t")]
    with pytest.raises(SparkRuntimeException, match="not inside a listener_id"):
        read_exports(spark, landing).collect()


def test_json_lines_are_read_with_the_declared_nested_schema(spark, landing):
    pages = [
        poll(1, (0, track("t", "a", "b")), (1, None)),
        poll(2, status=429, items=None),
    ]
    append_jsonl_file(landing, RECENT_PAGES, *pages)
    assert_same_result(
        read_feed(spark, landing, RECENT_PAGES), make_arrow_table(RECENT_PAGES, pages)
    )


def test_feed_without_files_is_empty_but_missing_folder_raises(spark, landing):
    assert_same_result(
        read_feed(spark, landing, RECENT_PAGES), make_arrow_table(RECENT_PAGES, [])
    )
    with pytest.raises(FileNotFoundError):
        read_feed(spark, f"{landing}/mistyped", RECENT_PAGES)
    with pytest.raises(FileNotFoundError):
        read_feed_stream(spark, landing, RECENT_PAGES)


def test_read_feed_rejects_mixed_file_formats(spark, landing):
    append_jsonl_file(landing, RECENT_PAGES, poll(1))
    append_parquet_file(landing, RECENT_PAGES, poll(2))
    with pytest.raises(ValueError, match="more than one format"):
        read_feed(spark, landing, RECENT_PAGES)
