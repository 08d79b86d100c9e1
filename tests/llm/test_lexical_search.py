import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listenlake.llm import lexical_search, queries
from listenlake.llm.best_first import TopK, RangeMaxTable, Shard
from listenlake.llm.lexical_search import Bm25, search
from listenlake.llm.postings import TERM_PATTERN, build_index
from tests.comparing import assert_same_result, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose


def extract_terms(text: str | None) -> list[str]:
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force(
    rows: list[tuple], query_rows: list[tuple], k: int, bm25: Bm25
) -> list[tuple]:
    """Return the top-k BM25 hits for each query by scoring every document."""
    term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    num_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freq = Counter(term for _, tf in term_freqs for term in tf)

    def score_document(terms: set[str], tf: Counter) -> int:
        length_norm = (
            100 - bm25.b_percent + bm25.b_percent * tf.total() * num_docs // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + bm25.k1_tenths * length_norm))
            for term in terms & tf.keys()
        )

    terms_by_query, results = defaultdict(set), []
    for query_id, text in query_rows:
        terms_by_query[query_id].update(extract_terms(text))
    for query_id, terms in terms_by_query.items():
        hits = [
            (doc_id, score)
            for doc_id, tf in term_freqs
            if (score := score_document(terms, tf))
        ]
        hits.sort(key=lambda hit: (-hit[1], -math.inf if hit[0] is None else hit[0]))
        results += [(query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return sorted(results, key=repr)


def run_search(spark, index_df, query_rows: list[tuple], *options) -> list[tuple]:
    queries_df = make_documents_df(spark, query_rows).withColumnRenamed(
        "doc_id", "query_id"
    )
    return sorted(
        map(tuple, search(index_df, queries_df, *options).collect()), key=repr
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(1, 99), min_size=1, max_size=20), min_size=1, max_size=5
    )
)
def test_range_max_table_returns_maximum_of_every_range(value_lists):
    value_lists.sort(key=len, reverse=True)
    flat_values = np.concatenate(value_lists)
    offset = 0
    table = RangeMaxTable(flat_values, np.array(list(map(len, value_lists))))
    for values in value_lists:
        starts, ends = np.triu_indices(len(values) + 1)
        expected = [
            max(values[start:end], default=0) for start, end in zip(starts, ends)
        ]
        assert table.greatest(starts + offset, ends + offset).tolist() == expected
        offset += len(values)


def make_shard(impacts: np.ndarray) -> Shard:
    """Build a shard from a term-document matrix with rows in descending document frequency."""
    term_indices, doc_indices = np.nonzero(impacts)
    return Shard(
        np.arange(impacts.shape[1]),
        np.bincount(term_indices),
        doc_indices,
        impacts[term_indices, doc_indices],
    )


def test_score_upper_bounds_prune_most_documents():
    rng = np.random.default_rng(0)
    densities = np.array([[0.9], [0.5], [0.1], [0.01], [0.002]])
    impacts = (rng.random((5, 50_000)) < densities) * rng.integers(
        500, 1000, (5, 50_000)
    )
    impacts *= (-10 * np.log(densities)).astype(int)
    shard, top_k = make_shard(impacts), TopK(10)
    shard.search(np.arange(5), top_k)
    assert (
        top_k.doc_ids.tolist()
        == np.argsort(-impacts.sum(0), kind="stable")[:10].tolist()
    )
    assert shard.scored < 2500


def test_prunes_most_documents_when_scores_are_tied():
    shard = make_shard(np.ones((2, 20_000), int))
    top_k = TopK(3)
    shard.search(np.arange(2), top_k)
    assert top_k.doc_ids.tolist() == [0, 1, 2] and shard.scored < 500


@pytest.mark.parametrize(
    ("k", "bm25"), [(10, Bm25()), (1, Bm25(0, 0)), (500, Bm25(12, 100))]
)
def test_search_matches_brute_force_across_shards_and_blocks(
    cramped_spark, monkeypatch, k, bm25
):
    monkeypatch.setattr(lexical_search, "SHARDS_PER_LANE", 4)
    rng = random.Random(k)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(200)] + [
        "Tie BREAK, tie"
    ] * 30
    texts += [*EDGE_CASE_TEXTS, "CAFÉ a_b a\xa0b", prose(rng, 50_000)]
    rows = [
        *zip(rng.sample(range(-50, 900), len(texts)), texts),
        (None, "tie break tie"),
    ]
    rows += rows[:3]
    search_queries = [prose(rng, rng.randint(1, 12)) for _ in range(15)] + [
        prose(rng, 3000),
        "tie tie",
    ]
    search_queries = [
        *enumerate([*search_queries, *EDGE_CASE_TEXTS, "unheard", "cafÉ B"]),
        (0, "break"),
        (None, "ka lo"),
    ]
    index_df = build_index(make_documents_df(cramped_spark, rows), shard_bytes=6000)
    assert index_df.select("shard").distinct().count() > 8
    assert run_search(
        cramped_spark, index_df, search_queries, k, bm25, 400
    ) == brute_force(rows, search_queries, k, bm25)


def test_term_in_every_document_returns_no_hits(spark):
    index_df = build_index(
        make_documents_df(spark, [(n, f"the w{n}") for n in range(600)])
    )
    assert [
        row[:3] for row in run_search(spark, index_df, [(1, "the"), (2, "the w7")])
    ] == [(2, 1, 7)]


@pytest.mark.parametrize(
    ("rows", "asked"), [([], [(1, "a")]), ([(1, "?")], []), ([(1, "a")], [])]
)
def test_empty_input_returns_no_rows(spark, rows, asked):
    assert run_search(spark, build_index(make_documents_df(spark, rows)), asked) == []


def test_best_matches_query_equals_reference_sql(spark, small_folder):
    expected = run_sql(small_folder, queries.BM25_TOP_MATCHES_SQL)
    assert_same_result(queries.best_matches(spark, small_folder), expected)
