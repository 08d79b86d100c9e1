import random
from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from listenlake.llm import mixing
from listenlake.llm.queries import TRAINING_MIX
from listenlake.llm.tasks import settle
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    clean = [(n, prose(rng, 120), "aa", "web" if n < 80 else None) for n in range(100)]
    duplicates = [
        (200, clean[0][1].upper(), "aa", "web"),
        (201, clean[1][1] + " kalo", "aa", "web"),
    ]
    unknown_language = [
        (300 + n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS[:3], prose(rng, 50, "θα ψω")])
    ]
    edge_cases = [
        (400, prose(rng, 20_000), None, "web"),
        (None, prose(rng, 50), "aa", None),
    ]
    return clean + duplicates + unknown_language + edge_cases + [clean[5]]


def test_chained_stages_produce_expected_documents(spark, rows, tmp_path):
    documents_df = make_documents_df(spark, rows)
    columns, id_counts = documents_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        stage(spark, documents_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(
            row.doc_id for row in documents_df.select("doc_id").collect()
        )
    assert set(id_counts["language_id"]) == {*range(100), 200, 201, 400, None}
    assert id_counts["exact_dedup"] == Counter(set(id_counts["language_id"]) - {0})
    assert id_counts["jaccard_join"] == Counter(set(id_counts["exact_dedup"]) - {201})
    assert set(id_counts["mixing"]) <= set(id_counts["jaccard_join"])
    assert {id_counts["mixing"][n] for n in range(80, 100)} == {1, 2}
    assert (
        Counter(row.doc_id for row in documents_df.filter("start = 0").collect())
        == id_counts["mixing"]
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [300, 301, 302, 303]),
        ("exact_dedup", [0, 5, 300]),
        ("jaccard_join", [5, 200, 201]),
    ],
)
def test_filter_stage_drops_expected_rows_without_modifying_others(
    spark, rows, name, dropped
):
    documents_df = make_documents_df(spark, rows)
    input_rows = Counter(documents_df.collect())
    output_rows = Counter(
        dict(corpus_pipeline.STAGES)[name](spark, documents_df, "").collect()
    )
    assert output_rows <= input_rows
    assert (
        sorted(row.doc_id for row in (input_rows - output_rows).elements()) == dropped
    )


def test_mixing_and_packing_handle_edge_case_rows(spark, rows):
    documents_df = make_documents_df(spark, [row[:3] for row in rows])
    assert Counter(
        corpus_pipeline.mix_sources(spark, documents_df, "").collect()
    ) == Counter(set(documents_df.collect()))
    first_chunks = (
        corpus_pipeline.pack_sequences(spark, documents_df, "")
        .filter("start = 0")
        .collect()
    )
    assert Counter(chunk.doc_id for chunk in first_chunks) == Counter(
        row[0] for row in rows
    )
    assert {chunk.doc_id for chunk in first_chunks if chunk.doc_tokens == 1} == {
        300,
        301,
    }


def test_packing_preserves_mixing_order(spark, rows):
    documents_df = make_documents_df(spark, rows[:100])
    samples = (
        mixing.mix_sources(documents_df, TRAINING_MIX)
        .orderBy("position", "doc_id")
        .collect()
    )
    mixed_df = settle(corpus_pipeline.mix_sources(spark, documents_df, ""))
    first_chunks_df = corpus_pipeline.pack_sequences(spark, mixed_df, "").filter(
        "start = 0"
    )
    packed_ids = [
        chunk.doc_id
        for chunk in first_chunks_df.orderBy("sequence_id", "offset").collect()
    ]
    assert packed_ids == [sample.doc_id for sample in samples]
    assert len(set(packed_ids)) < len(packed_ids) and all(
        a != b for a, b in pairwise(packed_ids)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
