import math
import random
import re
import statistics
import zlib
from collections import Counter

import pytest

from listenlake.llm import queries
from listenlake.llm.language_id import (
    MAX_CENTROIDS,
    fit_language_model,
    predict_language,
)
from tests.llm.corpora import index_by_id, make_documents_df, prose, read_parquet_rows

# Two synthetic training languages (the first in two scripts), plus one the model is not trained on.
LATIN = "ka lo mi nu ra"
CYRILLIC = "ка ло ми ну ра"
OTHER = "sch pfe ung eit zt"
FOREIGN_TEXT = "θα ψω ξι βη"


def collect_predictions(spark, model, texts: list[str | None]) -> list[tuple]:
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    predictions = index_by_id(
        documents_df.select("doc_id", predict_language(spark, model))
    )
    return [tuple(predictions[n][1]) for n in range(len(texts))]


def count_ngrams(text: str) -> Counter:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[i : i + n] for n in (2, 3, 4) for i in range(len(normalized) - n + 1)
    )


def l2_normalize(vector: dict) -> Counter:
    norm = math.hypot(*vector.values())
    return Counter({ngram: weight / norm for ngram, weight in vector.items()})


def cosine_similarity(left: Counter, right: Counter) -> float:
    return sum(weight * right[ngram] for ngram, weight in left.items())


def test_scores_and_rejections_match_unhashed_tfidf_reference(spark):
    def vectorize(text: str) -> Counter:
        counts = count_ngrams(text).items()
        return l2_normalize(
            {
                g: n * (1 + math.log((1 + len(rows)) / (1 + doc_freq[g])))
                for g, n in counts
            }
        )

    rng = random.Random(2)
    variants = [(LATIN, "aa"), (CYRILLIC, "aa"), (OTHER, "bb"), ("աբ գդ եզ", "bb")]
    rows = [
        (n, prose(rng, 20, syllables), lang)
        for n, (syllables, lang) in enumerate(variants * 15)
    ]
    doc_freq = Counter(ngram for _, text, _ in rows for ngram in count_ngrams(text))
    means = [
        l2_normalize(sum((vectorize(row[1]) for row in rows[n::4]), Counter()))
        for n in range(4)
    ]
    centroids = {"aa": means[:2], "bb": means[2:]}

    def score_language(text: str, lang: str) -> float:
        return max(
            cosine_similarity(vectorize(text), centroid) for centroid in centroids[lang]
        )

    def compute_dispersion(lang: str) -> float:
        lang_texts = (text for _, text, label in rows if label == lang)
        return statistics.median(
            count_ngrams(t).total() * (score_language(t, lang) ** -2 - 1)
            for t in lang_texts
        )

    cases = [
        (syllables, num_words, num_foreign)
        for syllables, _ in variants
        for num_words in (2, 30)
        for num_foreign in (0, 60)
    ]
    texts = [
        f"{prose(rng, num_words, syllables)} {prose(rng, num_foreign, FOREIGN_TEXT)}"
        for syllables, num_words, num_foreign in cases
    ]
    model = fit_language_model(make_documents_df(spark, rows), centroids_per_language=2)
    predictions = collect_predictions(spark, model, texts)
    assert {rejected for *_, rejected in predictions} == {False, True}
    for text, (lang, score, rejected) in zip(texts, predictions):
        # Scores are approximate because the model hashes its n-grams and a few of them collide.
        assert score == pytest.approx(
            max(score_language(text, candidate) for candidate in centroids), abs=0.02
        )
        assert score == pytest.approx(score_language(text, lang), abs=0.02)
        assert rejected == (
            score < 0.4 / (1 + compute_dispersion(lang) / count_ngrams(text).total())
        )


def test_query_classifies_held_out_documents_and_accepts_high_quality_ones(
    spark, small_folder
):
    predictions = index_by_id(queries.predicted_languages(spark, small_folder))
    documents = read_parquet_rows(small_folder)
    held_out = [row for row in documents if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2]
    assert len(predictions) == len(documents)
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        row["doc_id"] for row in held_out
    }
    assert sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    ) > 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions.values())
    high_quality_ids = [
        row["doc_id"]
        for row in read_parquet_rows(small_folder, "labels")
        if row["quality"]
    ]
    assert not any(predictions[doc_id].rejected for doc_id in high_quality_ids)


def test_handles_multiple_scripts_unknown_language_and_edge_case_rows(cramped_spark):
    rng = random.Random(1)
    variants = [(LATIN, "aa"), (CYRILLIC, "aa"), (OTHER, "bb")] * 40
    rows = [
        (n, prose(rng, 60, syllables), lang)
        for n, (syllables, lang) in enumerate(variants)
    ]
    rows += [rows[0]] * 50 + [(None, None, "cc"), (1, "123", "cc")]
    rows.append((2, prose(rng, 9, FOREIGN_TEXT), None))
    model = fit_language_model(
        make_documents_df(cramped_spark, rows), examples_per_language=30
    )
    assert set(model.languages) == {"aa", "bb"}

    known_texts = [prose(rng, 200, syllables) for syllables in (LATIN, CYRILLIC, OTHER)]
    mixed_text = f"{prose(rng, 2000, LATIN)} {prose(rng, 100_000, OTHER).upper()}"
    predictions = collect_predictions(
        cramped_spark,
        model,
        [*known_texts, mixed_text, "Kalo!", prose(rng, 50, FOREIGN_TEXT)],
    )
    assert [lang for lang, _, _ in predictions[:5]] == ["aa", "aa", "bb", "bb", "aa"]
    assert all(score > 0.9 for _, score, _ in predictions[:4])
    assert [rejected for _, _, rejected in predictions] == [False] * 5 + [True]
    assert predictions[5][0] in model.languages
    assert (
        collect_predictions(cramped_spark, model, [None, "", "12 + 3 😀"])
        == [("und", 0.0, True)] * 3
    )


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        make_documents_df(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    )
    assert collect_predictions(spark, model, ["same words"])[0][0] == "mm"


def test_fit_raises_when_languages_exceed_max_centroids(spark):
    rows = [(n, "words", f"lang{n}") for n in range(MAX_CENTROIDS + 1)]
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(make_documents_df(spark, rows))


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert collect_predictions(spark, model, ["words"]) == [("und", 0.0, True)]
