"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed, lower-cased character n-grams.
Each language's vectors are clustered with spherical k-means (Dhillon and Modha, 2001), so that its
scripts, spellings and registers need not share one centroid.

A text is rejected if the distance to its nearest centroid exceeds a threshold. Short texts have low
similarity to every centroid: the cosine similarity between n samples and their distribution is
about 1 / sqrt(1 + spread / n), where `spread` is learned per language. The threshold follows the
square of that curve, because a few foreign words also carry more weight in a short text.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    isnotnull,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from listenlake.llm import tasks

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

# Caps the broadcast model at 256 MB. Fitting more centroids raises an error.
MAX_CENTROIDS = 1024
CLUSTERING_STEPS = 8

OTHER, MARK, LETTER = range(3)
PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

# A sparse vector as (feature indices, values).
SparseFeatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, a matrix with one column per centroid, and each centroid's language and spread."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    spreads: list[float]

    def verdict(self, text: str, min_similarity: float) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the text is rejected."""
        features, counts = count_ngrams(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        similarities = _l2_normalize(counts * self.idf[features]) @ self.centroids.take(
            features, axis=0
        )
        nearest = similarities.argmax()
        similarity = min(1.0, float(similarities[nearest]))
        max_distance = 1 - min_similarity / (1 + self.spreads[nearest] / counts.sum())
        return self.languages[nearest], similarity, bool(1 - similarity > max_distance)


def fit_language_model(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 2000,
) -> LanguageModel:
    """Fit a model on the rows of `labelled_df` (`text`, `lang`) with a label and at least one letter.

    Document frequencies use all such rows. Each language's centroids are fitted on at most
    `examples_per_language` distinct texts, sampled by hash, so duplicate rows do not bias the
    centroids. If there are no valid rows, the model predicts `und` for every text.
    """
    valid_df = labelled_df.select(col("lang").cast("string"), tasks.sanitize_text())
    valid_df = valid_df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    idf = _compute_idf(valid_df.select("text"))
    examples_df = _sample_examples(valid_df, examples_per_language)
    centroids_df = examples_df.groupBy("lang").applyInArrow(
        lambda group: _fit_centroids(group, idf, centroids_per_language),
        "lang string, spread double, centroid binary",
    )
    rows = centroids_df.limit(MAX_CENTROIDS + 1).toArrow().sort_by("lang").to_pylist()
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"over {MAX_CENTROIDS} centroids; use fewer for each language")
    centroids = np.frombuffer(b"".join(row["centroid"] for row in rows), np.float32)
    return LanguageModel(
        idf,
        np.ascontiguousarray(centroids.reshape(-1, NUM_FEATURES).T),
        [row["lang"] for row in rows],
        [row["spread"] for row in rows],
    )


def predict_language(
    spark: SparkSession,
    model: LanguageModel,
    text_col: str = "text",
    min_similarity: float = 0.4,
) -> Column:
    """Return a struct of `lang_pred`, `score` (cosine similarity) and `rejected` for each text.

    A text is rejected if its score is below `min_similarity`, with a lower threshold for short
    texts. Rejected texts still report the nearest language. Nulls and texts without letters are
    rejected as `und` with score 0. Long texts are not truncated, and duplicates are scored
    independently. Ties go to the first language alphabetically. Only `text_col` is read, and no
    shuffle is needed.
    """
    tasks.prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        predictions = (
            broadcast_model.value.verdict(text, min_similarity)
            for text in texts.to_pylist()
        )
        return tasks.rows_to_batch(predictions, PREDICTION_SCHEMA).to_struct_array()

    return classify(tasks.sanitize_text(text_col))


def count_ngrams(text: str) -> SparseFeatures:
    """Count hashed character 2- to 4-grams after lower-casing and collapsing word separators."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    categories = _character_categories().take(code_points)
    if categories.max() < LETTER:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    in_word = categories > OTHER
    code_points = (code_points * in_word)[
        in_word | np.append(True, in_word[:-1])
    ] + np.uint32(1)
    hashes = code_points * GOLDEN_RATIO_32
    feature_ids = []
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
        ) * GOLDEN_RATIO_32
        feature_ids.append(hashes >> (32 - FEATURE_BITS))
    features, counts = np.unique(np.concatenate(feature_ids), return_counts=True)
    return features.astype(np.int32), counts.astype(np.float32)


def spherical_kmeans(vectors: list[SparseFeatures], num_clusters: int) -> np.ndarray:
    """Return up to `num_clusters` unit-length centroids as rows, using round-robin initialization."""
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(CLUSTERING_STEPS):
        sums = np.zeros((num_clusters, NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        centroids = np.array([_l2_normalize(total) for total in sums if total.any()])
        previous = assignments
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
        if (previous == assignments).all():
            break
    return centroids


def _compute_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature.

    Each task accumulates counts in one array, whose extra last entry is its total document count.
    """

    def count_doc_freqs(batches: tasks.Batches) -> tasks.Batches:
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for (text,) in tasks.iter_rows(batches):
            doc_freqs[count_ngrams(text)[0]] += 1
            doc_freqs[NUM_FEATURES] += 1
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "texts": doc_freqs[features]})

    partial_counts_df = tasks.map_arrow_batches(
        texts_df, count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    smoothed = np.ones(NUM_FEATURES + 1)
    smoothed[totals["feature"].to_numpy()] += totals["texts"].to_numpy()
    return (1 + np.log(smoothed[NUM_FEATURES] / smoothed[:NUM_FEATURES])).astype(
        np.float32
    )


def _sample_examples(df: DataFrame, max_per_language: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes in each language.

    Pre-filtering by hash keeps the shuffle and sort close to the sample size.
    """
    hashed_df = df.withColumn("hash", shiftrightunsigned(xxhash64("text"), 1))
    counts_df = tasks.settle(
        hashed_df.groupBy("lang").agg(count_distinct("hash").alias("texts"))
    )
    if counts_df.count() > MAX_CENTROIDS:
        raise ValueError(
            f"over {MAX_CENTROIDS} languages, each of which needs a centroid"
        )
    expected_rank = col("hash") / 2.0**63 * col("texts")
    sampled_df = hashed_df.join(broadcast(counts_df), "lang").filter(
        expected_rank <= max_per_language
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("hash"))
    ranked_df = sampled_df.distinct().withColumn("place", rank)
    return ranked_df.filter(col("place") <= max_per_language).select(
        "lang", "hash", "text"
    )


def _fit_centroids(examples: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    vectors, lengths, rows = [], [], []
    for text in examples.sort_by("hash")["text"]:
        features, counts = count_ngrams(text.as_py())
        if len(features):
            vectors.append((features, _l2_normalize(counts * idf[features])))
            lengths.append(counts.sum())
    if vectors:
        centroids = spherical_kmeans(vectors, num_clusters)
        max_similarities = _cosine_similarities(vectors, centroids).max(axis=1)
        spread = max(
            0.0, float(np.median(np.array(lengths) * (max_similarities**-2 - 1)))
        )
        rows = [
            (examples["lang"][0].as_py(), spread, row.tobytes()) for row in centroids
        ]
    schema = pa.schema(
        {"lang": pa.string(), "spread": pa.float64(), "centroid": pa.binary()}
    )
    return pa.table(tasks.rows_to_batch(rows, schema))


def _cosine_similarities(
    vectors: list[SparseFeatures], centroids: np.ndarray
) -> np.ndarray:
    columns = np.ascontiguousarray(centroids.T)
    return np.array(
        [weights @ columns.take(features, axis=0) for features, weights in vectors]
    )


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.sqrt(vector @ vector)


@cache
def _character_categories() -> np.ndarray:
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    initials = np.frombuffer(categories[::2].encode(), np.uint8)
    return np.select(
        [initials == ord("L"), initials == ord("M")], [LETTER, MARK]
    ).astype(np.uint8)
