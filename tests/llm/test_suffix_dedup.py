import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest

from listenlake.llm import queries
from listenlake.llm.collection_bwt import NO_SYMBOL, iter_suffix_rows, transform
from listenlake.llm.segments import split_into_segments
from listenlake.llm.spill import SpillFolder
from listenlake.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    prose,
    read_parquet_rows,
)


def brute_force(rows: list[tuple], length: int) -> dict[int, tuple[list, bytes]]:
    """Return the expected removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


def collect_dedup_results(deduplicated_df) -> dict[int, tuple[list, bytes]]:
    rows = index_by_id(deduplicated_df).items()
    return {
        doc_id: (list(map(tuple, row.removed)), bytes(row.kept)) for doc_id, row in rows
    }


@pytest.mark.parametrize("seed", range(12))
def test_bwt_matches_naive_suffix_sort(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = rng.choice([b"a", b"ab", b"\0abc\xfe"])
    max_lcp = rng.choice([3, 20, 300])
    strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(12)]
    strings.sort(key=len, reverse=True)
    with SpillFolder(str(tmp_path)) as spill:
        bwt, lcp = transform(
            strings, spill, max_lcp, block_rows=rng.choice([4, 16, 1000])
        )
    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    assert list(bwt) == [
        strings[n][pos - 1] if pos else NO_SYMBOL for _, n, pos in suffixes
    ]
    prefix_lengths = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert list(lcp) == [0, *(min(max_lcp, length) for length in prefix_lengths)]
    for length, (string_ids, rows) in enumerate(iter_suffix_rows(bwt, len(strings))):
        expected = [(n, len(strings[n]) - length) for n in string_ids]
        assert [suffixes[row][1:] for row in rows] == expected


def test_segments_cover_each_window_once_with_consistent_anchors():
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (0, 8, 9, 200, 300)] + [
        b"a" * 50
    ]
    baseline = split_into_segments(texts, 9, np.zeros(0, np.int64))
    for segments in (
        baseline,
        split_into_segments(texts, 9, np.unique(baseline.anchor)[:1]),
    ):
        positions, anchors = [], {}
        for text_index, start, n_windows, anchor in zip(*segments[:4]):
            for pos in range(start, start + n_windows):
                positions.append((text_index, pos))
                assert (
                    anchors.setdefault(texts[text_index][pos : pos + 9], anchor)
                    == anchor
                )
        assert positions == [
            (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 8)
        ]


def test_query_matches_brute_force(spark, small_folder):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(small_folder)]
    results = index_by_id(queries.repeated_passages(spark, small_folder))
    assert len(results) == len(rows)
    for doc_id, (spans, kept_bytes) in brute_force(rows, 100).items():
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert results[doc_id][1:] == (
            n_removed + len(kept_bytes),
            n_removed,
            len(spans),
            digest,
        )


@pytest.mark.parametrize("length, crowded_variants", [(100, 2048), (30, 2)])
def test_handles_edge_case_periodic_and_heavily_duplicated_texts(
    cramped_spark, length, crowded_variants
):
    rng = random.Random(2)
    passage, line = prose(rng, 60), prose(rng, 5)
    texts = [*EDGE_CASE_TEXTS, "q" * length, "r" * (length + 1), "z" * 5000, "éa" * 400]
    texts.append(prose(rng, 30_000))
    texts += [
        "<" + "0123456789"[:period] * (length // period + 2) + ">" for period in (2, 7)
    ]
    texts += [passage] * 30 + [passage[: length - 1] + "!", "!" + passage[:length]]
    texts += [
        f"{prose(rng, 9)} {rng.choice([line, passage])} {prose(rng, 9)}"
        for _ in range(60)
    ]
    rng.shuffle(texts)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduplicated_df = remove_duplicate_substrings(
        make_documents_df(cramped_spark, rows), length, crowded_variants
    )
    assert collect_dedup_results(deduplicated_df) == brute_force(rows, length)


def test_duplicate_ids_form_one_document_and_null_id_sorts_first(spark):
    rows = [
        (1, "abcdefgh"),
        (1, "abcdefgh"),
        (1, None),
        (2, "stuvwxyz"),
        (None, "-stuvw"),
    ]
    assert collect_dedup_results(
        remove_duplicate_substrings(make_documents_df(spark, rows), 5)
    ) == {
        None: ([], b"-stuvw"),
        1: ([], b"abcdefgh"),
        2: ([(0, 5)], b"xyz"),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
