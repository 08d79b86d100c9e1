import math
import random
from collections import Counter, defaultdict

import pytest

from listenlake.llm import perplexity, queries
from listenlake.llm.kneser_ney import (
    END,
    FALLBACK_DISCOUNTS,
    START,
    ALPHABET_SIZE,
    discounts,
)
from listenlake.llm.perplexity import classify_by_perplexity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    prose,
    read_parquet_rows,
)


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = (0, *discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[bytes]:
        padded = START * (self.order - 1) + (text or "").encode() + END
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / ALPHABET_SIZE
        )
        if not (next_counts := self.following[ngram[:-1]]):
            return backoff_prob
        discount = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in next_counts.values())
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def perplexity(self, text: str | None) -> float:
        counts = Counter(self.grams(text))
        log_prob = sum(
            count * math.log(self.probability(ngram)) for ngram, count in counts.items()
        )
        return math.exp(-log_prob / counts.total())


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 40, 2: 20, 3: 10, 4: 5}) == pytest.approx((0.5, 1.25, 2.0))
    assert discounts({1: 3}) == FALLBACK_DISCOUNTS


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([prose(random.Random(0), 300)], 3)
    for context in (b"ka", b"?a", b"??", START * 2):
        probs = (
            model.probability(context + bytes([symbol]))
            for symbol in range(ALPHABET_SIZE)
        )
        assert sum(probs) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 5])
def test_perplexities_and_thresholds_match_reference(cramped_spark, monkeypatch, order):
    monkeypatch.setattr(perplexity, "BLOCKS_PER_COPY", 2)
    rng = random.Random(1)
    texts = [prose(rng, 40) for _ in range(40)] + [
        *EDGE_CASE_TEXTS,
        prose(rng, 50_000),
        "tie",
        "tie",
    ]
    rows = [(n, text, ["aa", "bb", None][n % 3]) for n, text in enumerate(texts)]
    rows += [rows[-1], (None, "ka lo", "aa")]
    trusted_df = cramped_spark.createDataFrame(
        [(n,) for n in [*range(20), 3, None]], "doc_id long"
    )
    documents_df = make_documents_df(cramped_spark, rows)
    results = classify_by_perplexity(documents_df, trusted_df, order, 0.75).collect()
    model = ReferenceKneserNeyModel(texts[:20], order)
    text_by_id = {row[0]: row[1] for row in rows}
    assert len(results) == len(rows)
    for row in results:
        assert row.perplexity == pytest.approx(
            model.perplexity(text_by_id[row.doc_id]), rel=1e-5
        )
        lang_perplexities = sorted(
            other.perplexity for other in results if other.lang == row.lang
        )
        assert (
            row.threshold
            == lang_perplexities[math.ceil(0.75 * len(lang_perplexities)) - 1]
        )
        assert row.kept == (row.perplexity <= row.threshold)


def test_selected_quantile_minimizes_held_out_error(cramped_spark):
    rng = random.Random(5)
    # The low-quality documents are synthetic, and some are as fluent as the good ones.
    texts = [
        prose(rng, 30, "ka lo mi nu" + " #x %q" * (n % 6 == 0)) for n in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "tie", "tie"]
    rows = [(n, text, ["aa", None][n // 80]) for n, text in enumerate(texts)]
    rows += [rows[3], rows[4], (None, "ka lo", "aa"), (500, "ka", "unlabelled")]
    trusted_df, unwanted_df = (
        make_documents_df(cramped_spark, [(n,) for n in [*ids, 9, None]])
        for ids in ([n for n in range(150) if n % 3], range(0, 160, 3))
    )
    labels = index_by_id(perplexity.split_labels(trusted_df, unwanted_df).dropna())
    training_texts = [
        text for n, text, _ in rows if n in labels and not labels[n].held_out
    ]
    model = ReferenceKneserNeyModel(training_texts, 3)
    documents_df = make_documents_df(cramped_spark, rows)
    text_by_id = {row[0]: row[1] for row in rows}
    results = classify_by_perplexity(
        documents_df, trusted_df, 3, unwanted_ids=unwanted_df
    ).collect()
    assert len(results) == len(rows) and labels[9].trusted

    for lang in ("aa", None, "unlabelled"):
        lang_rows = sorted(
            (row for row in results if row.lang == lang), key=lambda row: row.perplexity
        )
        thresholds = {
            level: next(
                row for n, row in enumerate(lang_rows, 1) if n / len(lang_rows) >= level
            ).perplexity
            for level in perplexity.QUANTILE_LEVELS
        }
        held_out = [
            row
            for row in lang_rows
            if row.doc_id in labels and labels[row.doc_id].held_out
        ]
        errors = {
            level: sum(
                (
                    5 * (row.perplexity > threshold)
                    if labels[row.doc_id].trusted
                    else row.perplexity <= threshold
                )
                for row in held_out
            )
            for level, threshold in thresholds.items()
        }
        for row in lang_rows:
            assert row.perplexity == pytest.approx(
                model.perplexity(text_by_id[row.doc_id]), rel=1e-5
            )
            assert (
                errors[row.quantile] == min(errors.values())
                if held_out
                else row.quantile == 0.9
            )
            assert row.kept == (
                row.perplexity <= thresholds[row.quantile] == row.threshold
            )


def test_filter_generalizes_to_unseen_documents(spark, small_folder):
    labels_df = queries.read_corpus_table(spark, small_folder, "labels")
    trusted_df = labels_df.filter("quality = 1 AND doc_id % 2 = 0")
    results = index_by_id(
        classify_by_perplexity(
            queries.read_corpus_table(spark, small_folder), trusted_df
        )
    )
    unseen = [
        row for row in read_parquet_rows(small_folder, "labels") if row["doc_id"] % 2
    ]
    bad_kept, good_kept = (
        [results[r["doc_id"]].kept for r in unseen if r["quality"] == q] for q in (0, 1)
    )
    assert sum(good_kept) > 0.98 * len(good_kept)
    assert sum(bad_kept) < 0.5 * len(bad_kept)


def test_query_rejects_most_low_quality_documents(spark, large_folder):
    results = index_by_id(queries.perplexity_verdicts(spark, large_folder))
    labels = read_parquet_rows(large_folder, "labels")
    bad_kept = [results[r["doc_id"]].kept for r in labels if not r["quality"]]
    good_kept = [
        results[r["doc_id"]].kept for r in labels if r["quality"] and not r["toxic"]
    ]
    assert sum(bad_kept) < 0.1 * len(bad_kept)
    assert sum(good_kept) > 0.95 * len(good_kept)


def test_threshold_is_calibrated_per_language(cramped_spark):
    rng = random.Random(4)
    doc_specs = [("aa", n % 5 < 3) for n in range(200)] + [
        (None, n % 25 == 0) for n in range(200)
    ]
    # The low-quality documents are synthetic.
    rows = [
        (n, prose(rng, 60, "#x %q z& @j") if is_bad else prose(rng, 60), lang)
        for n, (lang, is_bad) in enumerate(doc_specs + [("unlabelled", False)] * 20)
    ]
    trusted_df, unwanted_df = (
        make_documents_df(
            cramped_spark, [(n,) for n in range(0, 400, 2) if doc_specs[n][1] == is_bad]
        )
        for is_bad in (False, True)
    )
    documents_df = make_documents_df(cramped_spark, rows)
    results = index_by_id(
        classify_by_perplexity(documents_df, trusted_df, unwanted_ids=unwanted_df)
    )
    assert [results[n].kept for n in range(400)] == [
        not is_bad for _, is_bad in doc_specs
    ]
    assert sum(results[n].kept for n in range(400, 420)) == 18


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None), (3, "more")]])
def test_keeps_all_rows_when_trusted_set_is_empty(spark, rows):
    results = classify_by_perplexity(
        make_documents_df(spark, rows), make_documents_df(spark, [])
    ).collect()
    assert [(round(row.perplexity), row.kept) for row in results] == [
        (ALPHABET_SIZE, True)
    ] * len(rows)
