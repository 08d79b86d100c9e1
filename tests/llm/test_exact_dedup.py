import hashlib
import random
from collections import defaultdict

from listenlake.llm import exact_dedup, queries
from listenlake.llm.exact_dedup import (
    ContentHashTable,
    ContentRecord,
    find_exact_duplicates,
    merge_duplicates,
)
from listenlake.llm.spill import SpillFolder
from tests.comparing import assert_same_result, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids_by_content = defaultdict(list)
    for doc_id, text in rows:
        ids_by_content[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in ids_by_content.items()
        for doc_id in ids
    )


def test_query_matches_reference_sql(spark, small_folder):
    expected = run_sql(small_folder, queries.EXACT_DUPLICATES_SQL)
    assert_same_result(queries.exact_copies(spark, small_folder), expected)


def test_handles_edge_case_texts_and_hot_key_with_forced_spill(cramped_spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "Café",
        "CAFé",
        "CAFÉ",
        "long " * 200_000,
        "LONG " * 200_000,
    ]
    texts += ["the same"] * 150 + [prose(rng, 2) for _ in range(300)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    result_df = find_exact_duplicates(
        make_documents_df(cramped_spark, rows, 3), table_bytes=1500
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(rows)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "A"), (None, "a"), (None, "b"), (1, "c")]
    result_rows = find_exact_duplicates(make_documents_df(spark, rows, 3)).collect()
    assert len(result_rows) == len(rows)
    retained_rows = sorted(
        ((row.doc_id, row.group_size) for row in result_rows if row.kept), key=str
    )
    assert retained_rows == [(1, 1), (1, 4), (None, 1)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_partitions_recursively_and_cleans_up_spill_files(tmp_path, monkeypatch):
    spill_names = []
    original_writer = SpillFolder.writer
    monkeypatch.setattr(
        SpillFolder,
        "writer",
        lambda self, *args: spill_names.append(args[0]) or original_writer(self, *args),
    )
    records = (ContentRecord(b"%d" % (n % 400), [n], 1) for n in range(1200))
    with SpillFolder(str(tmp_path)) as spill:
        merged = list(merge_duplicates(records, spill, table_bytes=2000))
    assert sorted(sorted(record.ids) for record in merged) == [
        [n, n + 400, n + 800] for n in range(400)
    ]
    assert len(set(map(len, spill_names))) >= 2
    assert not list(tmp_path.iterdir())


def test_hash_collisions_do_not_merge_distinct_content(monkeypatch):
    monkeypatch.setattr(exact_dedup, "xxh3_64_intdigest", lambda content: 7)
    table = ContentHashTable()
    for n in range(100):
        table.add(ContentRecord(b"%d" % (n % 50), [n], 1))
    assert sorted(record.ids for record in table) == [[n, n + 50] for n in range(50)]
