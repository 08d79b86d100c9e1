"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last return `documents` rows unchanged, preserving extra columns of any name.
Every stage processes texts without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from listenlake.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from listenlake.llm.identities import deduplicate_by_id, select_by_ids
from listenlake.llm.queries import TRAINING_MIX, read_corpus_table
from listenlake.llm.tasks import settle


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in `lang`.

    Rows with a null `lang` are classified but not used for training, so the result is empty if no
    row is labelled. Duplicate rows are classified independently. Ids and sources are ignored.
    """
    prediction = language_id.predict_language(
        spark, language_id.fit_language_model(docs)
    )
    return docs.filter(~prediction.rejected)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null and empty texts compare equal. Rows are first deduplicated by id, keeping the maximum
    text. Null ids sort first.
    """
    docs = deduplicate_by_id(docs)
    deduplicated = exact_dedup.find_exact_duplicates(docs).filter("kept")
    return select_by_ids(docs, settle(deduplicated.select("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Null and blank texts never match and are all retained. Rows are first deduplicated by id,
    keeping the maximum text. Null ids sort first.
    """
    docs = deduplicate_by_id(docs)
    return select_by_ids(
        docs, jaccard_join.find_similar_groups(docs).filter("doc_id <=> component_id")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, with one row per sample in reading order.

    Null is treated as its own source, and a null or empty text counts as one token. Rows are first
    deduplicated by id, including null ids, keeping the maximum text.
    """
    docs = deduplicate_by_id(docs)
    return mixing.arrange_in_reading_order(docs, mixing.mix_sources(docs, TRAINING_MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split rows, in order, into token id chunks for `packing.assemble_sequences` to concatenate.

    A null or empty text yields only the end token. Duplicate rows and null ids are packed as usual.
    """
    return packing.pack_in_storage_order(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
