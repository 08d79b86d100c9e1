import math
import random
import struct
from collections import Counter, defaultdict
from itertools import count

import pytest
from xxhash import xxh64_intdigest

from listenlake.llm import queries
from listenlake.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from tests.comparing import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_parquet_rows

TOKENS = {"web": 9000, "books": 900, None: 100}


def collect_weights(spark, config: MixtureConfig) -> tuple[float, dict]:
    sources_df = spark.createDataFrame(
        list(TOKENS.items()), "source string, tokens long"
    )
    rows = compute_source_weights(sources_df, config).collect()
    raw_weights = {
        source: tokens ** rows[0].exponent for source, tokens in TOKENS.items()
    }
    weights = {row.source: row.weight for row in rows}
    assert weights == pytest.approx(
        {name: raw_weights[name] / sum(raw_weights.values()) for name in raw_weights}
    )
    return rows[0].exponent, weights


def spark_hash(*values: bytes) -> int:
    """Reproduce Spark's xxhash64, which uses each value's hash as the seed for the next."""
    seed = 42
    for value in values:
        seed = xxh64_intdigest(value, seed)
    return int.from_bytes(seed.to_bytes(8), signed=True)


def sample_sequentially(
    source: str, token_counts: dict[int, int], budget: float
) -> list[tuple]:
    """Sample one source up to its token budget and return (doc_id, epoch, position) tuples."""
    seed = bytes(4)
    num_blocks = math.ceil(len(token_counts) / 64)
    samples = []
    tokens_used = 0

    def sort_key(doc_id: int) -> tuple[int, int]:
        doc_hash = spark_hash(seed, struct.pack("<q", doc_id))
        block_key = struct.pack("<i", epoch), struct.pack("<q", doc_hash % num_blocks)
        return spark_hash(seed, source.encode(), *block_key), doc_hash

    for epoch in count():
        for doc_id in sorted(token_counts, key=sort_key):
            if tokens_used + token_counts[doc_id] / 2 >= budget:
                return samples
            samples.append(
                (
                    doc_id,
                    epoch,
                    pytest.approx((tokens_used + token_counts[doc_id] / 2) / budget),
                )
            )
            tokens_used += token_counts[doc_id]


def test_source_mixture_query_matches_sequential_sampling(spark, small_folder):
    token_counts = defaultdict(dict)
    for row in read_parquet_rows(small_folder):
        token_counts[row["source"]][row["doc_id"]] = (
            len(row["text"].encode().split()) + 1
        )
    sizes = {
        source: sum(doc_tokens.values()) for source, doc_tokens in token_counts.items()
    }

    def compute_budgets(exponent: float) -> dict[str, float]:
        scale = sum(sizes.values()) / sum(size**exponent for size in sizes.values())
        return {source: scale * size**exponent for source, size in sizes.items()}

    def compute_max_epochs(exponent: float) -> float:
        return max(
            budget / sizes[source]
            for source, budget in compute_budgets(exponent).items()
        )

    samples = queries.source_mixture(spark, small_folder).orderBy("position").collect()
    (exponent,) = {sample.exponent for sample in samples}
    assert (
        compute_max_epochs(exponent)
        <= queries.TRAINING_MIX.max_epochs
        < compute_max_epochs(exponent - 1e-6)
    )
    for source, budget in compute_budgets(exponent).items():
        actual = [
            (sample.doc_id, sample.epoch, sample.position)
            for sample in samples
            if sample.source == source
        ]
        assert actual == sample_sequentially(source, token_counts[source], budget)


def test_bisection_reaches_target_entropy(spark):
    _, weights = collect_weights(
        spark, MixtureConfig(target_entropy=0.8, max_epochs=100)
    )
    entropy = -sum(weight * math.log(weight) for weight in weights.values())
    assert entropy == pytest.approx(0.8 * math.log(3), abs=1e-5)


def test_max_epochs_caps_upsampling(spark):
    _, weights = collect_weights(spark, MixtureConfig(max_epochs=4, budget=2))
    assert 3.999 < weights[None] * 2 * 10_000 / TOKENS[None] <= 4


def test_exponent_is_bounded_by_uniform_and_proportional_weighting(spark):
    assert collect_weights(spark, MixtureConfig(max_epochs=100))[0] == 0
    assert collect_weights(spark, MixtureConfig(target_entropy=0.1))[0] == 1
    with pytest.raises(ValueError):
        MixtureConfig(max_epochs=1, budget=2)


def test_each_source_meets_budget_and_completes_epochs_before_repeating(
    spark, cramped_spark
):
    rng = random.Random(1)
    sources = ["web"] * 900 + ["books"] * 90 + [None] * 20
    rows = [
        (n, "word " * rng.randint(0, 19), None, source)
        for n, source in enumerate(sources)
    ]
    config = MixtureConfig(max_epochs=3.5, block_documents=8)
    mixture_df = mix_sources(make_documents_df(cramped_spark, rows), config)
    assert "Python" not in get_physical_plan(mixture_df)
    samples = sorted(mixture_df.collect(), key=lambda sample: sample.position)
    total_tokens = sum(len(row[1].split()) + 1 for row in rows)
    for source, num_docs in Counter(sources).items():
        source_samples = [sample for sample in samples if sample.source == source]
        budget = source_samples[0].weight * total_tokens
        tokens_used = 0
        for i, sample in enumerate(source_samples):
            assert sample.position * budget == pytest.approx(
                tokens_used + sample.n_tokens / 2
            )
            assert sample.epoch == i // num_docs
            tokens_used += sample.n_tokens
        assert abs(tokens_used - budget) <= 10
        assert len({(sample.doc_id, sample.epoch) for sample in source_samples}) == len(
            source_samples
        )
    book_ids = [sample.doc_id for sample in samples if sample.source == "books"]
    assert book_ids[:90] != book_ids[90:180]
    rerun_samples = mix_sources(
        make_documents_df(spark, rows[::-1], 5), config
    ).collect()
    assert {(r.doc_id, r.epoch) for r in rerun_samples} == {
        (r.doc_id, r.epoch) for r in samples
    }


def test_single_source_samples_each_edge_case_document_once(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 100_000]),
        (None, "no id"),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    samples = mix_sources(make_documents_df(spark, rows)).collect()
    assert Counter(sample.doc_id for sample in samples) == dict.fromkeys(dict(rows), 1)
    token_counts = {sample.doc_id: sample.n_tokens for sample in samples}
    assert [token_counts[doc_id] for doc_id in (0, 1, 3, 8, None)] == [
        1,
        1,
        4,
        100_001,
        3,
    ]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents_df(spark, [])).collect() == []
