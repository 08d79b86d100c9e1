"""Queries that run the corpus operators with standard parameters, given a session and a folder.

The folder holds the Parquet tables `documents`, `labels`, `pages`, `conversations` and `benchmark`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from listenlake.llm import (
    chat,
    exact_dedup,
    html_extraction,
    jaccard_join,
    language_id,
    lexical_search,
    mixing,
    packing,
    perplexity,
    postings,
    quality_rules,
    suffix_dedup,
    token_counts,
)
from listenlake.llm.shingles import SimilarityConfig

# Balance sources as evenly as possible while repeating at most a quarter of any source.
TRAINING_MIX = mixing.MixtureConfig(max_epochs=1.25)

# DuckDB reference implementations for queries expressible in plain SQL. Tests compare the results.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                               'abcdefghijklmnopqrstuvwxyz') AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""
CHAT_RENDERINGS_SQL = """
SELECT conv_id, participant, count(*) AS n_turns,
       string_agg('<|im_start|>' || CASE role WHEN participant THEN 'assistant'
                                              WHEN 'system' THEN role ELSE 'user name=' || role END
                  || chr(10) || text || '<|im_end|>' || chr(10), '' ORDER BY turn) AS text,
       sum(length(text || '<|im_end|>')) FILTER (role = participant)::BIGINT AS n_loss_chars
FROM conversations
JOIN (SELECT DISTINCT conv_id, role AS participant FROM conversations WHERE role != 'system')
    USING (conv_id)
GROUP BY conv_id, participant
"""
BM25_TOP_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), counts AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT is_item, id, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT id) OVER () AS n_documents,
           10 + 90 * sum(tf) OVER (PARTITION BY id) * n_documents // sum(tf) OVER () AS norm
    FROM counts WHERE NOT is_item
), scores AS (
    SELECT id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * postings.tf // (1000 * postings.tf + 8 * norm)))::BIGINT AS score
    FROM counts JOIN postings USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify documents by perplexity under a model trained on good, non-toxic documents.

    Each language uses the threshold that best separates those from low-quality or toxic documents.
    """
    labels = read_corpus_table(spark, folder, "labels")
    return perplexity.classify_by_perplexity(
        read_corpus_table(spark, folder),
        labels.filter("quality = 1 AND toxic = 0"),
        unwanted_ids=labels.filter("quality = 0 OR toxic = 1"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize duplicate spans of 100+ bytes per document, with a hash of the remaining text."""
    return suffix_dedup.remove_duplicate_substrings(
        read_corpus_table(spark, folder)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training mixture: which documents are read, how often and in what order."""
    return mixing.mix_sources(read_corpus_table(spark, folder), TRAINING_MIX)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    is_holdout = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_corpus_table(spark, folder)
    model = language_id.fit_language_model(documents.filter(~is_holdout))
    prediction = language_id.predict_language(spark, model).alias("verdict")
    predicted = documents.select("doc_id", is_holdout.alias("held_out"), prediction)
    return predicted.select("doc_id", "held_out", "verdict.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(read_corpus_table(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    return packing.pack_documents(read_corpus_table(spark, folder)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant."""
    return chat.rotate_perspectives(read_corpus_table(spark, folder, "conversations"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules certified for its language."""
    labels = read_corpus_table(spark, folder, "labels")
    results = quality_rules.apply_quality_rules(
        read_corpus_table(spark, folder), labels
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "stratum",
        "slack",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates linked by at least 85% Jaccard similarity over four-word shingles."""
    documents = read_corpus_table(spark, folder)
    return jaccard_join.find_similar_groups(
        documents, SimilarityConfig(width=4, percent=85)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    extracted = html_extraction.extract_main_text(
        read_corpus_table(spark, folder, "pages")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = postings.build_index(read_corpus_table(spark, folder))
    items = read_corpus_table(spark, folder, "benchmark")
    matches = lexical_search.search(
        index, items.select(col("item_id").alias("query_id"), "text")
    )
    return matches.withColumnRenamed("query_id", "item_id")


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed 2,048 tokens."""
    return token_counts.count_tokens(read_corpus_table(spark, folder))
