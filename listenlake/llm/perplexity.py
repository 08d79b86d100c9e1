"""Classify document quality by perplexity under an n-gram model trained on trusted text.

The full model is never collected. Documents are hash-partitioned into blocks, and each block looks
up the weights of its distinct n-grams in the model shards. N-grams are sharded by their last three
bytes, which co-locates all suffixes of three or more bytes. Shorter n-grams (at most 65,793) are
broadcast. A block requests each n-gram only once, regardless of its frequency.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from listenlake.llm import arrays, kneser_ney, tasks
from listenlake.llm.kneser_ney import ByteModel
from listenlake.llm.shards import flatten_groups, group_by_key, shard_count
from listenlake.operators.cumulative import running_total
from listenlake.operators.skew import find_hot_keys, join_on_values

BLOCK_BYTES = 16 << 20
DOCUMENT_BYTES = 100

# Blocks served by one lookup task. Each model shard is replicated once per group of blocks.
BLOCKS_PER_COPY = 1024

SHARDED_ORDER = 3
SHARD_MULTIPLIER = 0x9E3779B1
EMPTY_NGRAM = 1

# Candidate quantiles for tuning the threshold against labels.
QUANTILE_LEVELS = [percent / 100 for percent in range(1, 101)]

# Perplexity is biased low on training data, so 1 in N trusted documents is held out for tuning.
HOLDOUT_MODULUS = 5


def classify_by_perplexity(
    documents: DataFrame,
    trusted_ids: DataFrame,
    order: int = 5,
    keep_quantile: float = 0.9,
    unwanted_ids: DataFrame | None = None,
) -> DataFrame:
    """Classify `documents` (`doc_id`, `lang`, `text`) with a model trained on `trusted_ids`.

    Returns every row with the columns from `perplexities`, a `threshold`, and a `kept` flag that is
    true when perplexity is at or below it. The threshold is an exact per-language `quantile` of
    perplexity, `keep_quantile` by default. If `unwanted_ids` is given and the language has both
    label classes, the integer percentile with the fewest holdout errors is used instead.

    Null text is treated as empty and contains only the end marker. Long texts are not truncated.
    A null language forms its own group, and tied scores get the same result. Duplicate rows count
    separately. Null ids are scored but never trusted, and an id in both lists is trusted. If no
    documents are trusted, all rows are kept. Extra columns are ignored regardless of their names.
    Empty input produces empty output.
    """
    labels = tasks.settle(split_labels(trusted_ids, unwanted_ids))
    training = _join_labels(documents, labels.where("NOT held_out").select("doc_id"))
    scored = tasks.settle(perplexities(documents, kneser_ney.train(training, order)))
    candidates = tasks.settle(
        _quantile_thresholds(scored, sorted({*QUANTILE_LEVELS, keep_quantile}))
    )
    hot_languages = find_hot_keys(scored, "lang")
    labelled_scores = hot_languages.join(
        scored.join(labels, "doc_id"), candidates, null_safe=True
    )
    with_best = join_on_values(
        candidates, _select_best_quantiles(labelled_scores), ["lang"], "left"
    )
    thresholds = with_best.where(
        col("quantile") == coalesce("best", lit(keep_quantile))
    )
    with_thresholds = hot_languages.join(
        scored, tasks.settle(thresholds.drop("best")), null_safe=True
    )
    return with_thresholds.withColumn("kept", col("perplexity") <= col("threshold"))


def split_labels(trusted_ids: DataFrame, unwanted_ids: DataFrame | None) -> DataFrame:
    """Split labels for training and holdout, flagging each `doc_id` as `trusted` and `held_out`."""
    labels = trusted_ids.select(col("doc_id").cast("long"), lit(True).alias("trusted"))
    if unwanted_ids is None:
        return labels.distinct().withColumn("held_out", lit(False))
    is_holdout = pmod(xxhash64("doc_id"), lit(HOLDOUT_MODULUS)) == 0
    return (
        labels.union(unwanted_ids.select(col("doc_id").cast("long"), lit(False)))
        .groupBy("doc_id")
        .agg(F.max("trusted").alias("trusted"))
        .withColumn("held_out", is_holdout | ~col("trusted"))
    )


def perplexities(documents: DataFrame, model: ByteModel) -> DataFrame:
    """Return `doc_id`, `lang`, `n_symbols` (bytes plus end marker) and per-symbol `perplexity`."""
    texts = kneser_ney.compress_documents(documents)
    num_blocks = _block_count(documents)
    spark, order = texts.sparkSession, model.order
    shards = shard_count(spark, model.weights.count())
    is_short = col("gram") < 1 << 8 * SHARDED_ORDER
    short_weights = spark.sparkContext.broadcast(
        _sorted_weights(model.weights.where(is_short).toArrow())
    )

    block = pmod(xxhash64("doc_id", "packed"), lit(num_blocks))
    texts = texts.withColumn("block", block)
    requests = texts.groupBy("block").applyInArrow(
        lambda rows: _build_weight_requests(rows, order, shards),
        "shard long, grams array<long>, asker long",
    )
    requests = requests.withColumn("copy", floor(col("asker") / BLOCKS_PER_COPY))
    suffix = col("gram").bitwiseAND((1 << 8 * SHARDED_ORDER) - 1)
    replica_ids = sequence(
        lit(0).cast("long"), lit((num_blocks - 1) // BLOCKS_PER_COPY)
    )
    sharded_weights = model.weights.where(~is_short).withColumns(
        {
            "shard": shiftright(suffix * SHARD_MULTIPLIER, 16) % shards,
            "copy": explode(replica_ids),
        }
    )
    responses = (
        requests.groupBy("shard", "copy")
        .cogroup(sharded_weights.groupBy("shard", "copy"))
        .applyInArrow(
            lambda shard_requests, shard_weights: _lookup_weights(
                shard_requests, shard_weights, order
            ),
            "asker long, grams array<long>, weights array<float>",
        )
    )
    return (
        texts.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(
            lambda rows, answered: _score_block(rows, answered, short_weights, order),
            "doc_id long, lang string, n_symbols long, perplexity double",
        )
    )


def _block_count(documents: DataFrame) -> int:
    size_expr = F.sum(coalesce(octet_length("text"), lit(0)) + DOCUMENT_BYTES)
    total_bytes = documents.agg(size_expr).first()[0] or 0
    return shard_count(documents.sparkSession, total_bytes, BLOCK_BYTES)


def _join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join the compressed documents to `labels`, which must be unique by `doc_id`."""
    # Labels grow with the corpus, so they are never broadcast. A hash join avoids sorting texts.
    return kneser_ney.compress_documents(documents).join(
        labels.hint("shuffle_hash"), "doc_id"
    )


def _quantile_thresholds(scored: DataFrame, levels: list[float]) -> DataFrame:
    """Return the lowest `threshold` per `lang` that keeps at least each `quantile` of rows.

    Bands are range partitions with similar numbers of scores, so clustered scores cause no skew.
    """
    num_partitions = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    histogram = scored.groupBy("lang", "perplexity").count()
    partitioned = histogram.repartitionByRange(num_partitions, "lang", "perplexity")
    banded = tasks.settle(partitioned.withColumn("band", spark_partition_id()))
    cumulative = running_total(banded, ["lang"], col("band"), ["perplexity"], "count")
    prev_cdf = expr("(running - count) / total")
    cdf = expr("running / total")
    matched_levels = F.filter(
        lit(levels), lambda level: (prev_cdf < level) & (level <= cdf)
    )
    quantiles = cumulative.select(
        "lang", explode(matched_levels).alias("quantile"), "perplexity"
    )
    return quantiles.withColumnRenamed("perplexity", "threshold")


def _select_best_quantiles(labelled_scores: DataFrame) -> DataFrame:
    """Select the `best` quantile per `lang`, breaking ties by proximity to its trusted fraction.

    Held-out trusted documents are upweighted to account for those used in training.
    """
    gain = when(col("held_out"), when(col("trusted"), HOLDOUT_MODULUS).otherwise(-1))
    quantile_stats = labelled_scores.groupBy("lang", "quantile").agg(
        F.sum(when(col("perplexity") <= col("threshold"), gain).otherwise(0)).alias(
            "gain"
        ),
        (F.min(gain) < F.max(gain)).alias("has_both"),
        avg(col("trusted").cast("int")).alias("share"),
    )
    rank_key = struct("gain", -F.abs(col("quantile") - col("share")), "quantile")
    return (
        quantile_stats.where("has_both")
        .groupBy("lang")
        .agg(max_by("quantile", rank_key).alias("best"))
    )


def _build_weight_requests(rows: pa.Table, order: int, shards: int) -> pa.Table:
    grams = reduce(
        lambda acc, batch: arrays.distinct(np.concatenate([acc, *batch])),
        kneser_ney.iter_ngram_batches(rows["packed"].to_pylist(), order),
        np.zeros(0, np.int64),
    )
    shard_ids = (
        (grams & (1 << 8 * SHARDED_ORDER) - 1) * SHARD_MULTIPLIER >> 16
    ) % shards
    requests = pa.table(group_by_key("shard", shard_ids, grams=grams))
    return requests.append_column("asker", pa.repeat(rows["block"][0], len(requests)))


def _lookup_weights(
    requests: pa.Table, shard_weights: pa.Table, order: int
) -> pa.Table:
    table = _sorted_weights(shard_weights)
    lengths = range(SHARDED_ORDER, order + 1)
    weights = (
        _sum_suffix_weights(grams.values.to_numpy(), table, lengths).astype(np.float32)
        for grams in requests["grams"]
    )
    return requests.select(["asker", "grams"]).append_column(
        "weights", pa.array(weights)
    )


def _score_block(
    rows: pa.Table, answered: pa.Table, short_weights: Broadcast, order: int
) -> pa.Table:
    grams, weights = flatten_groups(answered, "grams", "weights")
    weights = weights + _sum_suffix_weights(
        grams, short_weights.value, range(1, min(SHARDED_ORDER, order + 1))
    )
    # Raw n-grams collide heavily in the index's hash table; an odd multiplier spreads them out.
    index = pd.Index(grams * SHARD_MULTIPLIER)
    totals = []
    symbol_counts = []
    for batch in kneser_ney.iter_ngram_batches(rows["packed"].to_pylist(), order):
        lengths = np.array(list(map(len, batch)))
        batch_weights = weights[
            index.get_indexer(np.concatenate(batch) * SHARD_MULTIPLIER)
        ]
        totals.extend(np.add.reduceat(batch_weights, np.cumsum(lengths) - lengths))
        symbol_counts.extend(lengths - 1)
    uniform_backoff = _sum_suffix_weights(
        np.array([EMPTY_NGRAM]), short_weights.value, [0]
    )
    perplexity = kneser_ney.ALPHABET_SIZE * np.exp(
        -np.divide(totals, symbol_counts) - uniform_backoff
    )
    scores = {"n_symbols": np.array(symbol_counts, np.int64), "perplexity": perplexity}
    return pa.table({"doc_id": rows["doc_id"], "lang": rows["lang"], **scores})


def _sorted_weights(weights: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    weights = weights.sort_by("gram")
    return weights["gram"].to_numpy(), weights["weight"].to_numpy()


def _sum_suffix_weights(
    grams: np.ndarray, table: tuple[np.ndarray, np.ndarray], lengths
) -> np.ndarray:
    """For each n-gram, sum the weights of its suffixes of the given `lengths`."""
    total = np.zeros(len(grams))
    for length in lengths:
        found, positions = arrays.find(
            table[0], kneser_ney.ngram_suffixes(grams, length)
        )
        total[found] += table[1][positions]
    return total
