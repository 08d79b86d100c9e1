"""Helpers for operations that use `doc_id` as a document's unique key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    nullif,
    struct,
    to_json,
)

from listenlake.llm.tasks import utf8_documents

NULL_ID = -(2**63)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the greatest `text` for each `doc_id`, including the null id.

    Checks for duplicate ids eagerly, so that texts are only shuffled if there are any.
    """
    if not documents.groupBy("doc_id").count().filter("count > 1").count():
        return documents
    row = struct("*")
    max_row = max_by(row, struct("text", to_json(row))).alias("row")
    return documents.groupBy("doc_id").agg(max_row).select("row.*")


def normalize_documents(documents: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_id` and `utf8_documents`, then replace null ids with `NULL_ID`."""
    texts = utf8_documents(deduplicate_by_id(documents.select("doc_id", "text")))
    return texts.withColumn("doc_id", coalesce("doc_id", lit(NULL_ID)))


def restore_null_id(column_name: str) -> Column:
    """Convert the `NULL_ID` sentinel in an id column back to null."""
    return nullif(col(column_name), lit(NULL_ID)).alias(column_name)


def select_by_ids(documents: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return each row of `documents` once per null-safe `doc_id` match in `selected_ids`."""
    left = documents.alias("ours")
    right = selected_ids.select("doc_id").alias("theirs")
    return left.join(right, expr("ours.doc_id <=> theirs.doc_id")).select("ours.*")
