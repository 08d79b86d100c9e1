import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from listenlake.llm import queries
from listenlake.llm.quality_rules import (
    MIN_SPREAD,
    RULES,
    SLACK_FACTORS,
    RejectionGuarantee,
    binomial_cdf,
    calibrate_cutoffs,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    prose,
    read_parquet_rows,
)

BASE_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def exact_binomial_cdf(
    max_successes: int, n: int, p: Fraction = Fraction(1, 20)
) -> float:
    return float(
        sum(
            math.comb(n, k) * p**k * (1 - p) ** (n - k)
            for k in range(max_successes + 1)
        )
    )


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_query_metrics_match_brute_force(spark, small_folder):
    results = index_by_id(queries.rule_verdicts(spark, small_folder))
    for row in read_parquet_rows(small_folder):
        assert results[row["doc_id"]][1:7] == brute_force(row["text"])
    assert not any(row.kept and row.base_failed for row in results.values())
    assert any(not row.kept and not row.base_failed for row in results.values())


def test_text_metrics_handle_edge_cases_without_python_udfs(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a\n\na\n \n \na\r\na\xa0b",
        prose(rng, 60_000, "a b"),
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 80))) for _ in range(50)]
    metrics_df = compute_text_metrics(
        make_documents_df(spark, list(enumerate(texts))).repartition(2)
    )
    assert "Python" not in get_physical_plan(metrics_df)
    results = index_by_id(metrics_df.select("doc_id", *BASE_COLUMNS))
    assert [results[n][1:] for n in range(len(texts))] == list(map(brute_force, texts))


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (1, 93), (7, 7), (30, 1000), (130, 3000)]
    cases_df = spark.createDataFrame(cases, "k long, n long")
    for k, n, cdf in cases_df.withColumn(
        "p", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        assert cdf == pytest.approx(exact_binomial_cdf(k, n), rel=1e-9)
    cdf_at_mean = (
        spark.range(1).select(binomial_cdf(lit(50_000), lit(10**6), 0.05)).first()[0]
    )
    assert cdf_at_mean == pytest.approx(0.5, abs=0.01)


def test_cutoffs_generalize_to_unseen_documents(spark, large_folder):
    documents_df = queries.read_corpus_table(spark, large_folder).filter(
        "n_chars < 1500"
    )
    labels_df = queries.read_corpus_table(spark, large_folder, "labels").filter(
        "doc_id % 4 > 0"
    )
    results = apply_quality_rules(documents_df, labels_df).filter(
        "NOT base_failed AND slack IS NOT NULL"
    )
    results = index_by_id(results.filter("doc_id % 4 = 0"))
    unseen = [
        row
        for row in read_parquet_rows(large_folder, "labels")
        if row["doc_id"] in results
    ]
    bad_kept, good_kept = (
        [results[r["doc_id"]].kept for r in unseen if r["quality"] == q] for q in (0, 1)
    )
    assert sum(good_kept) > 0.97 * len(good_kept)
    assert sum(bad_kept) < 0.2 * len(bad_kept)


def test_selected_slack_matches_exhaustive_search(spark):
    rng = random.Random(4)
    # Synthetic data: texts with more symbols are more likely to be labelled low quality.
    symbol_counts = [
        int(rng.expovariate(0.5)) + 25 * (n % 7 == 0) * rng.random() for n in range(400)
    ]
    rows = [
        (n, prose(rng, 40) + "#" * int(count), "aa")
        for n, count in enumerate(symbol_counts)
    ]
    metrics_df = compute_text_metrics(make_documents_df(spark, rows))
    held_out = (pmod(xxhash64("doc_id"), lit(3)) > 0).alias("held_out")
    examples = metrics_df.select(
        "*", held_out, (col("doc_id") % 7 > 0).alias("good")
    ).collect()

    def compute_ratio(row, rule: str) -> float:
        return row[RULES[rule][0]] / max(1, row[RULES[rule][1]])

    def compute_cutoff(rule: str, slack: float) -> float:
        ratios = sorted(
            compute_ratio(row, rule)
            for row in examples
            if row.good and not row.held_out
        )
        median, p99 = (
            ratios[math.ceil(quantile * len(ratios)) - 1] for quantile in (0.5, 0.99)
        )
        return median + slack * (p99 - median + MIN_SPREAD)

    valid_candidates = []
    for slack in SLACK_FACTORS:
        cutoffs = {rule: compute_cutoff(rule, slack) for rule in RULES}
        outcomes = Counter(
            (row.good, any(compute_ratio(row, rule) > cutoffs[rule] for rule in RULES))
            for row in examples
            if row.held_out
        )
        if (
            exact_binomial_cdf(
                outcomes[True, True], outcomes[True, True] + outcomes[True, False]
            )
            <= 0.05
        ):
            valid_candidates.append(
                (outcomes[True, True] + outcomes[False, False], slack, cutoffs)
            )
    labels_df = make_labels_df(spark, [(row.doc_id, int(row.good)) for row in examples])
    (calibration,) = calibrate_cutoffs(
        metrics_df, labels_df, RejectionGuarantee()
    ).collect()
    _, slack, cutoffs = min(valid_candidates)
    assert (calibration.slack, calibration.cutoffs.asDict()) == (
        slack,
        pytest.approx(cutoffs),
    )


def test_significance_level_is_split_across_strata(spark):
    rng = random.Random(2)
    rows = [
        (n, prose(rng, 30), "main" if n < 110 else f"rare{n % 9}") for n in range(200)
    ]
    labels_df = make_labels_df(spark, [(row[0], 1) for row in rows])
    metrics_df = compute_text_metrics(make_documents_df(spark, rows))
    (main_only,) = calibrate_cutoffs(
        metrics_df.filter("stratum = 'main'"), labels_df, RejectionGuarantee()
    ).collect()
    assert main_only.p_value == pytest.approx(
        exact_binomial_cdf(main_only.good_rejected, main_only.good)
    )
    assert 0.05 / 10 < main_only.p_value <= 0.05
    assert (
        calibrate_cutoffs(metrics_df, labels_df, RejectionGuarantee()).collect() == []
    )


def test_handles_null_strata_invalid_labels_and_duplicate_rows(cramped_spark):
    rng = random.Random(3)
    # Synthetic low-quality text.
    bad_text = prose(rng, 30).replace(" ", "### ")
    rows = [(n, prose(rng, 30), None) for n in range(200)]
    rows += [
        (500, bad_text, None),
        (500, bad_text, None),
        (501, bad_text, "few labels"),
        (None, None, None),
    ]
    labels = [(n, 1) for n in range(200)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    result_df = apply_quality_rules(
        make_documents_df(cramped_spark, rows), make_labels_df(cramped_spark, labels)
    )
    assert result_df.count() == len(rows)
    rejected = (
        result_df.filter("NOT kept")
        .orderBy("doc_id")
        .select("doc_id", "failed_rules")
        .collect()
    )
    assert (
        rejected
        == [(None, [])] + [(500, ["symbols", "non_letters", "word_length"])] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(
            make_documents_df(spark, []), make_labels_df(spark, [])
        ).collect()
        == []
    )
