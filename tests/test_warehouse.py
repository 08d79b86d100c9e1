import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from listenlake.jobs import maintenance
from listenlake.operators.parts import ROWS_PER_FILE_SETTING
from listenlake.sources.warehouse import open_table, read_table
from listenlake.tables import PAST_SKIPS, PLAYS
from tests.building import (
    append_parquet_file,
    make_arrow_table,
    list_data_files,
    make_df,
    make_play,
    values,
    write_parquet,
)
from tests.comparing import get_physical_plan

FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)


@pytest.fixture
def stored(spark, location):
    """Return a plays table with one row in February and two in March."""
    table = open_table(spark, location, PLAYS)
    table.append(
        make_df(
            spark, PLAYS, [make_play(-1, "feb"), make_play(0, "a"), make_play(1, "b")]
        )
    )
    return table


def test_insert_new_skips_existing_keys(spark, stored):
    incoming_df = make_df(
        spark,
        PLAYS,
        [make_play(0, "a", track_name="renamed"), make_play(0, "a", listener=2)],
    )
    assert stored.insert_new(incoming_df) == 1
    march_rows = values(stored.read([MARCH]), "listener_id", "track_name")
    assert march_rows == [(1, "a"), (1, "b"), (2, "a")]


def test_existing_key_check_uses_pruning_and_predicate_pushdown(spark, stored):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(stored.absent(make_df(spark, PLAYS, [make_play(5)])))
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    assert "= 2025-03-01)]" in scan.partition("PartitionFilters")[2]
    assert "GreaterThanOrEqual(played_at" in scan
    assert (
        "ReadSchema: struct<listener_id:bigint,played_at:timestamp,track_id:string>"
        in scan
    )


def test_uncommitted_files_from_interrupted_append_are_ignored(spark, stored):
    task_dir = f"_temporary/0/task_202501010000_0001_m_000000/month={MARCH}"
    write_parquet(
        Path(stored.path, task_dir, "part-0.parquet"), PLAYS, [make_play(2, "c")]
    )
    stored.insert_new(make_df(spark, PLAYS, [make_play(2, "c")]))
    assert values(stored.read(), "track_id") == ["a", "b", "c", "feb"]


def test_append_rejects_null_keys(spark, stored):
    with pytest.raises(Exception, match="plays.track_id is required"):
        stored.append(make_df(spark, PLAYS, [make_play(2, "c"), make_play(3, None)]))
    assert values(stored.read(), "track_id") == ["a", "b", "feb"]


def test_overwrite_preserves_other_partitions_and_cleans_up_staging(stored, location):
    february_files = {
        path for path in list_data_files(location, PLAYS) if str(FEBRUARY) in str(path)
    }
    stored.overwrite(stored.read().filter("track_id = 'a'"), [MARCH])
    assert values(stored.read(), "track_id") == ["a", "feb"]
    assert february_files < list_data_files(location, PLAYS)
    assert not list(Path(location, "_staged", "plays").iterdir())


def test_overwrite_can_empty_a_partition(spark, stored):
    stored.overwrite(stored.read([MARCH]))
    assert values(spark.read.parquet(stored.path), "track_id") == ["a", "b"]


def test_upsert_rewrites_only_files_with_matching_keys(spark, stored, location):
    original_files = list_data_files(location, PLAYS)
    stored.append(make_df(spark, PLAYS, [make_play(2, "c"), make_play(3, "d")]))
    stored.upsert(make_df(spark, PLAYS, [make_play(2, "c", track_name="renamed")]))
    assert values(stored.read(), "track_name") == ["a", "b", "d", "feb", "renamed"]
    assert (
        original_files < list_data_files(location, PLAYS)
        and len(list_data_files(location, PLAYS)) == 3
    )


def test_upsert_splits_files_that_exceed_row_limit(spark, stored, location):
    session = spark.newSession()
    session.conf.set(ROWS_PER_FILE_SETTING, "25")
    incoming_df = make_df(
        session, PLAYS, [make_play(minute, "a") for minute in range(99)]
    )
    open_table(session, location, PLAYS).upsert(incoming_df)
    assert stored.read([MARCH]).count() == 100
    assert len(list_data_files(location, PLAYS)) == 1 + 4


def test_update_preserves_concurrently_appended_rows(spark, stored):
    def append_during_update(existing_df):
        stored.append(make_df(spark, PLAYS, [make_play(2, "meanwhile")]))
        return existing_df.replace("a", "new", "track_name")

    stored.update(lambda df: df.filter("track_id = 'a'"), append_during_update)
    assert values(stored.read(), "track_name") == ["b", "feb", "meanwhile", "new"]


def test_update_preserves_row_to_file_assignment(spark, stored, location):
    def read_timestamps_by_file() -> list[list]:
        timestamp_columns = (
            pq.ParquetFile(path).read()["played_at"]
            for path in list_data_files(location, PLAYS)
        )
        return sorted(column.to_pylist() for column in timestamp_columns)

    for hour in (1, 2, 3):
        stored.append(
            make_df(
                spark, PLAYS, [make_play(60 * hour + minute) for minute in range(20)]
            )
        )
    before = read_timestamps_by_file()
    stored.update(
        lambda df: df, lambda df: df.repartition(5).fillna({"platform": "new"})
    )
    assert read_timestamps_by_file() == before and set(
        values(stored.read(), "platform")
    ) == {"new"}


def test_update_does_not_reread_unmatched_files(stored, location):
    def corrupt_during_update(existing_df):
        (february_file,) = (
            path
            for path in list_data_files(location, PLAYS)
            if str(FEBRUARY) in str(path)
        )
        february_file.write_text("deliberately corrupted for the test")
        return existing_df.replace("a", "new", "track_name")

    stored.update(lambda df: df.filter("track_id = 'a'"), corrupt_during_update)
    assert values(stored.read([MARCH]), "track_name") == ["b", "new"]


def test_delete_job_count_does_not_grow_with_file_count(spark, stored, location):
    def count_delete_jobs(num_months: int) -> int:
        rows = [make_play(month * 50_000, listener=9) for month in range(num_months)]
        stored.append(make_df(spark, PLAYS, rows))
        spark.sparkContext.setJobGroup(f"{location} {num_months}", "delete")
        stored.delete(spark.range(9, 10).toDF("listener_id"))
        spark.sparkContext.setJobGroup("others", "")
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"{location} {num_months}"
            )
        )

    assert count_delete_jobs(20) <= count_delete_jobs(1) + 1
    assert values(spark.read.parquet(stored.path), "track_id") == ["a", "b", "feb"]


def test_overwrite_interrupted_after_partition_delete_is_recovered_once(
    spark, stored, location, stop_at_write
):
    stop_at_write(PLAYS, lambda table, *_: shutil.rmtree(f"{table.path}/month={MARCH}"))
    with pytest.raises(InterruptedError):
        stored.overwrite(
            stored.read([MARCH]).replace("a", "new", "track_name"), [MARCH]
        )
    assert values(stored.read(), "track_name") == ["feb"]

    open_table(spark, location, PLAYS).append(
        make_df(spark, PLAYS, [make_play(9, "later")])
    )
    reopened_table = open_table(spark, location, PLAYS)
    assert values(reopened_table.read(), "track_name") == ["b", "feb", "later", "new"]


def test_unpartitioned_files_are_readable_but_not_writable(spark, location):
    append_parquet_file(location, PLAYS, make_play(0))
    assert read_table(spark, location, PLAYS).count() == 1
    with pytest.raises(ValueError, match="not laid out for writing"):
        open_table(spark, location, PLAYS)


def test_read_table_raises_for_missing_location(spark, location):
    with pytest.raises(FileNotFoundError):
        read_table(spark, location, PLAYS)


def test_migration_unifies_old_and_new_schemas_and_is_idempotent(
    spark, landing, location
):
    append_parquet_file(landing, PLAYS, make_play(0, "new", artist_genres="pop"))
    legacy_table = make_arrow_table(PLAYS, [make_play(-1, "old")]).drop_columns(
        "artist_genres"
    )
    pq.write_table(
        legacy_table.append_column("shuffle", pa.array([True])),
        f"{landing}/plays.parquet/old",
    )

    maintenance.migrate_plays(spark, landing, location)
    skips_table = open_table(spark, location, PAST_SKIPS)
    assert skips_table.exists() and skips_table.read().isEmpty()
    skips_table.append(make_df(spark, PAST_SKIPS, [make_play(0)]))
    maintenance.migrate_plays(spark, location, location)

    migrated_df = read_table(spark, location, PLAYS)
    assert values(migrated_df, "track_id", "artist_genres") == [
        ("new", "pop"),
        ("old", None),
    ]
    for path in list_data_files(location, PLAYS):
        assert pq.read_schema(path).names == migrated_df.columns
    assert skips_table.read().count() == 1


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([make_play(0), make_play(1, listener=None)], "1 rows of plays lack"),
        (
            [make_play(0), make_play(0, track_name="other")],
            "1 keys of plays occur more than once",
        ),
    ],
)
def test_migration_rejects_null_or_duplicate_keys(
    spark, landing, location, rows, complaint
):
    append_parquet_file(landing, PLAYS, *rows)
    with pytest.raises(maintenance.ConstraintError, match=complaint):
        maintenance.migrate_plays(spark, landing, location)
    assert not Path(location).exists()


def test_rewritten_files_are_partitioned_by_month_and_sorted_by_time(
    spark, awkward_folder, location
):
    row_counts = maintenance.rewrite_listens_by_month(spark, awkward_folder, location)
    for table in (PLAYS, PAST_SKIPS):
        assert (
            row_counts[table.name] == read_table(spark, awkward_folder, table).count()
        )
        for path in list_data_files(location, table):
            timestamps = pq.ParquetFile(path).read()["played_at"].to_pylist()
            assert timestamps == sorted(timestamps)
            assert {f"month={ts:%Y-%m}-01" for ts in timestamps} == {
                path.parent.parent.name
            }
    with pytest.raises(FileExistsError):
        maintenance.rewrite_listens_by_month(spark, awkward_folder, location)
