"""Exact BM25 top-k document retrieval for any number of queries.

Queries are hash-partitioned into blocks of bounded size. Only the posting lists for a block's terms
are selected from the index, then grouped by shard and searched with `best_first`. Each task carries
a query's top-k results across shards, so scores from earlier shards are used to prune later ones.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from listenlake.llm import arrays, tasks
from listenlake.llm.best_first import TopK, Shard
from listenlake.llm.identities import NULL_ID, restore_null_id
from listenlake.llm.postings import ANY_TERM, TERM_PATTERN
from listenlake.llm.words import extract_lowercase_matches
from listenlake.operators.ranking import top_k
from listenlake.scratch import materialize, materialize_with_metrics

# Target shards per salt bucket. A common term has a posting list in every shard, skewing the join.
SHARDS_PER_LANE = 1024

# Fixed-point scale used to represent saturated term frequencies as integers.
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, so scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("need k1_tenths >= 0 and 0 <= b_percent <= 100")

    def weight(self, df: Column, documents: int) -> Column:
        """Return the inverse document frequency (IDF), scaled by 1000."""
        return floor(1000 * log((2 * documents + 2) / (2 * df + 1)))

    def norms(self, doc_lengths: list[int], documents: int, terms: int) -> np.ndarray:
        """Return length normalization factors in percent. The products can exceed 64 bits."""
        b = self.b_percent
        return np.array(
            [100 - b + b * length * documents // terms for length in doc_lengths]
        )

    def saturated(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies for `counts`, from 0 to `SCORE_SCALE`."""
        return 1000 * SCORE_SCALE * counts // (1000 * counts + self.k1_tenths * norms)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_terms: int = 100_000,
) -> DataFrame:
    """Return `query_id`, `rank`, `doc_id` and `score` for the top `k` documents per query.

    `index` comes from `postings.build_index`, and `queries` has `query_id` and `text`. Terms are
    deduplicated within each query. Each task holds about `block_terms` query terms.

    Only positive scores are returned, so a null query, an empty query or an empty index produces
    no rows. Long queries are not truncated. Ties are broken by ascending `doc_id`. Rows that share
    a `query_id`, including null, are merged into one query with the union of their terms. Other
    columns are ignored, regardless of their names.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    stats_exprs = zeroifnull(F.sum("df")), F.sum("occurrences"), count("*")
    documents, terms, num_shards = (
        index.filter(col("term") == ANY_TERM).agg(*stats_exprs).first()
    )
    num_salts = max(1, math.ceil(num_shards / SHARDS_PER_LANE))
    query_terms = _group_query_terms(queries, block_terms)
    weight = bm25.weight(F.sum("df"), documents).alias("weight")
    frequencies = _salted_join_on_term(
        index, materialize(query_terms.select("term").distinct()), num_salts
    )
    weights = frequencies.groupBy("term").agg(weight)
    is_required = (col("weight") > 0) | (col("term") == ANY_TERM)
    postings = _salted_join_on_term(
        index,
        materialize(query_terms.join(weights.filter(is_required), "term")),
        num_salts,
    )
    partition_cols = ["block", "shard"]
    sorted_postings = postings.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, desc("df"), "term"
    )
    candidates = tasks.map_arrow_batches(
        sorted_postings.drop("term", "occurrences"),
        partial(_search_blocks, k=k, bm25=bm25, documents=documents, terms=terms),
        "query_id long, doc_id long, score long",
    )
    ranked = top_k(candidates, ["query_id"], "score", ["doc_id"], k)
    return ranked.select(
        restore_null_id("query_id"), "rank", restore_null_id("doc_id"), "score"
    )


def _group_query_terms(queries: DataFrame, block_terms: int) -> DataFrame:
    """Collect `query_ids` per `block` and `term`, adding `ANY_TERM` to every query."""
    terms = array_append(
        extract_lowercase_matches(tasks.sanitize_text(), TERM_PATTERN), ANY_TERM
    )
    query_id = coalesce(col("query_id").cast("long"), lit(NULL_ID)).alias("query_id")
    query_terms, metrics = materialize_with_metrics(
        queries.select(query_id, explode(terms).alias("term")).distinct(),
        terms=count("*"),
    )
    block = pmod(
        xxhash64("query_id"), max(1, math.ceil(metrics["terms"] / block_terms))
    )
    query_ids = collect_list("query_id").alias("query_ids")
    return query_terms.groupBy(block.alias("block"), "term").agg(query_ids)


def _salted_join_on_term(
    index: DataFrame, terms: DataFrame, num_salts: int
) -> DataFrame:
    """Join on `term`, spreading each term's shards across `num_salts` salt buckets."""
    replicated_terms = terms.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted_index = index.withColumn("lane", pmod(F.hash("shard"), num_salts))
    return salted_index.join(replicated_terms, ["term", "lane"]).drop("lane")


def _search_blocks(
    batches: tasks.Batches, k: int, bm25: Bm25, documents: int, terms: int
) -> tasks.Batches:
    for _, block_slices in groupby(_iter_shard_slices(batches), itemgetter(0)):
        top_k_by_query = defaultdict(partial(TopK, k))
        for _, shard_slices in groupby(block_slices, itemgetter(1)):
            postings = pa.concat_batches(map(itemgetter(2), shard_slices))
            if len(postings) > 1:
                shard = _load_shard(postings, bm25, documents, terms)
                for query_id, list_indices in _posting_lists_by_query(
                    postings["query_ids"][1:]
                ):
                    shard.search(list_indices, top_k_by_query[query_id])
                del shard
        for query_id, top_docs in top_k_by_query.items():
            columns = (
                np.full(len(top_docs.scores), query_id),
                top_docs.doc_ids,
                top_docs.scores,
            )
            yield pa.record_batch(list(columns), ["query_id", "doc_id", "score"])


def _iter_shard_slices(
    batches: tasks.Batches,
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield slices of consecutive rows that have the same block and shard."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        shards = batch["shard"].to_numpy()
        for start, length in zip(*arrays.find_runs(blocks, shards)):
            yield blocks[start], shards[start], batch.slice(start, length)


def _load_shard(
    postings: pa.RecordBatch, bm25: Bm25, documents: int, terms: int
) -> Shard:
    """Build a `Shard`. `ANY_TERM` is the first row: it has the longest list and sorts lowest."""
    norms = bm25.norms(postings["counts"][0].as_py(), documents, terms)
    doc_ids, postings = postings["doc_ids"][0].values.to_numpy(), postings[1:]
    doc_indices, counts = (
        postings[name].flatten().to_numpy() for name in ("numbers", "counts")
    )
    list_lengths = postings["df"].to_numpy()
    impacts = bm25.saturated(counts.astype(np.int64), norms[doc_indices])
    impacts *= np.repeat(postings["weight"].to_numpy(), list_lengths)
    return Shard(doc_ids, list_lengths, doc_indices, impacts)


def _posting_lists_by_query(
    query_ids: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray]]:
    flat_query_ids = query_ids.flatten().to_numpy()
    list_indices = np.repeat(np.arange(len(query_ids)), pc.list_value_length(query_ids))
    order = np.argsort(flat_query_ids, kind="stable")
    starts = arrays.run_starts(flat_query_ids[order])
    return zip(
        flat_query_ids[order[starts]].tolist(),
        np.split(list_indices[order], starts[1:]),
    )
