"""Temperature-based source mixing, using only DataFrame functions.

A source with a share p of the tokens gets a weight proportional to p ** exponent. An exponent of 1
preserves the corpus distribution and 0 weights all sources equally. Lowering it increases both the
entropy of the weights and the number of epochs over the smallest source, so bisection can find the
exponent at which either reaches its limit.

A source's weight is its share of the token budget. Its documents are hashed into blocks, each epoch
reads the blocks in its own permutation, and sampling stops when the budget is reached. Only block
totals are sorted, so no single task sorts an entire source, and no text is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    xxhash64,
)

from listenlake.llm.words import WORD_PATTERN
from listenlake.operators.cumulative import running_total
from listenlake.operators.skew import find_hot_keys, join_on_values
from listenlake.scratch import materialize

# Each pass over the sources evaluates every midpoint that this many bisection steps could need.
BISECTION_STEPS_PER_PASS = 7
BISECTION_PASSES = 3

# Number of leading hash bits used to bucket blocks for sorting.
BAND_BITS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    Weights are flattened until their entropy is `target_entropy` times that of a uniform
    distribution, provided no source is read more than `max_epochs` times. `budget` is the size of
    the mixture as a multiple of the corpus token count.
    """

    target_entropy: float = 1.0
    max_epochs: float = 4.0
    budget: float = 1.0
    block_documents: int = 64
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs or not 0 <= self.target_entropy <= 1:
            raise ValueError(
                "need 0 < budget <= max_epochs and 0 <= target_entropy <= 1"
            )


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Sample a mixture from `documents` (`doc_id`, `source`, `text`), with one row per sample.

    Each row has `doc_id`, `source`, `n_tokens`, a zero-based `epoch`, the source's `weight`, the
    `exponent`, and a `position` from 0 to 1. Sorting by position interleaves the sources by weight.
    Each source meets its budget to within half a document. `token_count` defaults to the word count
    plus one end-of-document token, so a null or empty text counts as one token.

    Null is treated as a regular source. Long texts are never split or truncated. Rows with the same
    source and id, including nulls, are merged into one document and their token counts summed. All
    other columns are ignored. Empty input produces empty output.
    """
    if token_count is None:
        token_count = regexp_count("text", lit(WORD_PATTERN)) + 1
    doc_sizes = documents.groupBy("source", "doc_id")
    doc_sizes = materialize(
        doc_sizes.agg(F.sum(greatest(token_count, lit(1))).alias("n_tokens"))
    )
    totals = F.sum("n_tokens").alias("tokens"), count("*").alias("documents")
    sources_df = compute_source_weights(
        materialize(doc_sizes.groupBy("source").agg(*totals)), config
    )

    doc_hash = xxhash64(lit(config.seed), "doc_id")
    block = pmod(doc_hash, ceil(col("documents") / config.block_documents))
    block_window = Window.partitionBy("source", "block").orderBy(doc_hash, "doc_id")
    doc_blocks_df = materialize(
        find_hot_keys(doc_sizes, "source")
        .join(doc_sizes, sources_df, null_safe=True)
        .withColumn("block", block)
        .withColumn(
            "middle", F.sum("n_tokens").over(block_window) - col("n_tokens") / 2
        )
    )
    reads_df = join_on_values(
        doc_blocks_df,
        _schedule_block_reads(doc_blocks_df, config.seed),
        ["source", "block"],
    )
    position = ((col("tokens_before") + col("middle")) / col("budget")).alias(
        "position"
    )
    mixture_df = reads_df.select(
        "doc_id", "source", "n_tokens", "epoch", position, "weight", "exponent"
    )
    return mixture_df.filter("position < 1")


def arrange_in_reading_order(documents: DataFrame, mixture_df: DataFrame) -> DataFrame:
    """Return the row of `documents` for each sample in `mixture_df`, ordered by `position`.

    Document ids must be unique. Tokens are uniformly distributed over positions, so equal-width
    position ranges give balanced partitions.
    """
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    docs_df = documents.alias("ours")
    positions_df = mixture_df.select("doc_id", "position").alias("theirs")
    position = col("theirs.position")
    return (
        docs_df.join(positions_df, expr("ours.doc_id <=> theirs.doc_id"))
        .repartitionById(num_partitions, floor(position * num_partitions).cast("int"))
        .sortWithinPartitions(position, "theirs.doc_id")
        .select("ours.*")
    )


def compute_source_weights(sources_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add `exponent`, `weight` and token `budget` columns based on each source's `tokens`."""
    corpus_stats = sources_df.agg(F.sum("tokens"), count("*")).first()
    total_tokens = corpus_stats[0] or 1
    num_sources = corpus_stats[1]
    share = col("tokens") / total_tokens
    raw_weight = F.pow(share, col("exponent"))
    norm = F.sum(raw_weight)
    entropy = log(norm) - F.sum(raw_weight * log(raw_weight)) / norm
    epochs = F.max(raw_weight / share) / norm * config.budget
    exceeds_limits = (
        entropy > config.target_entropy * log(lit(num_sources)) + 1e-12
    ) | (epochs > config.max_epochs)

    def evaluate(exponents: list[float]) -> dict[float, Row]:
        by_exponent = sources_df.withColumn(
            "exponent", explode(lit(exponents))
        ).groupBy("exponent")
        rows = by_exponent.agg(
            exceeds_limits.alias("too_flat"), norm.alias("norm")
        ).collect()
        return {row.exponent: row for row in rows}

    solution = _bisect(evaluate) if num_sources else Row(exponent=1.0, norm=1.0)
    weight = F.pow(share, solution.exponent) / solution.norm
    budget = weight * config.budget * total_tokens
    return sources_df.withColumns(
        {"exponent": lit(solution.exponent), "weight": weight, "budget": budget}
    )


def _bisect(evaluate: Callable[[list[float]], dict[float, Row]]) -> Row:
    """Return the result for the smallest exponent that is not `too_flat`, or for 1 if all are."""
    low, high, steps = 0.0, 1.0, 2**BISECTION_STEPS_PER_PASS
    for _ in range(BISECTION_PASSES):
        results = evaluate(
            [low + (high - low) * step / steps for step in range(steps + 1)]
        )
        if not results[low].too_flat:
            return results[low]
        for _ in range(BISECTION_STEPS_PER_PASS):
            middle = (low + high) / 2
            low, high = (middle, high) if results[middle].too_flat else (low, middle)
    return results[high]


def _schedule_block_reads(doc_blocks_df: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and `epoch` in which the block starts within its source's budget.

    `tokens_before` is the cumulative number of tokens read from the source before the block.
    """
    epochs = ceil(col("budget") / col("tokens")).cast("int")
    blocks_df = (
        doc_blocks_df.groupBy("source", "block", "tokens", "budget")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), epochs - 1)))
        .withColumn("turn", xxhash64(lit(seed), "source", "epoch", "block"))
    )
    bucket = shiftright("turn", 64 - BAND_BITS)
    cumulative_df = running_total(
        blocks_df, ["source", "epoch"], bucket, ["turn", "block"], "size"
    )
    tokens_before = col("epoch") * col("tokens") + col("running") - col("size")
    scheduled_df = cumulative_df.withColumn("tokens_before", tokens_before).filter(
        "tokens_before < budget"
    )
    return scheduled_df.select("source", "block", "epoch", "tokens_before")
