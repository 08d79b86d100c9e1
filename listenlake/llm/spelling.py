"""Group rare spelling variants under frequent words at edit distance 1.

A word has hundreds of single-character edits, very few of which are real words. Each task therefore
probes the edit hashes against broadcast Bloom filters of the vocabulary, one per word length. Only
the hits are converted to strings and shuffled; a join with the vocabulary drops false positives.

Broadcast size is capped. Larger filters are built and probed one block range at a time, using only
the words whose edits can have a length covered by that range.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    overlay,
    split,
    struct,
    when,
    zeroifnull,
)

from listenlake.llm import bloom, tasks
from listenlake.llm.bloom import LANES, FilterBlocks, FilterLayout
from listenlake.llm.edits import FlattenedWords
from listenlake.llm.words import extract_lowercase_matches
from listenlake.operators.ranking import top_ranked
from listenlake.operators.skew import salted_join
from listenlake.scratch import materialize_with_metrics

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# 32 MB, enough for roughly ten million words.
BLOCKS_PER_BROADCAST = 1 << 19

FILTER_ENTRY_COLUMNS = ["block", *(f"lane_{lane}" for lane in range(LANES))]
FILTER_HIT_SCHEMA = "word string, n long, place long, replacement string"


def word_occurrences(
    documents: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return `doc_id` and `word` for each match in `documents` (`doc_id`, `text`), lowercasing A-Z.

    Null or empty texts yield no rows, long texts are not truncated, and duplicate input rows are
    each counted.
    """
    words = extract_lowercase_matches(tasks.sanitize_text(), pattern)
    return documents.select("doc_id", explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: int = 5,
    blocks_per_broadcast: int = BLOCKS_PER_BROADCAST,
) -> DataFrame:
    """Map each word in `occurrences` to its preferred spelling.

    Returns one row per `word` with at least `min_length` code points and `min_count` occurrences.
    `n` is its occurrence count, and `n_near` is the number of words that differ by one inserted,
    deleted or substituted code point. `form` is the most frequent such neighbour and `form_n` its
    count, if that count is at least `ratio` times `n`; otherwise both are null. `root` is the end
    of the chain of forms, a word with no form of its own.

    Frequency ties go to the first word in code point order. Null and empty words are ignored, and
    long words are not truncated. Other columns are ignored, regardless of name. Empty input
    produces empty output.
    """
    if min_length < 1 or ratio <= 1:
        raise ValueError("need min_length >= 1 and ratio > 1")
    eligible_words = occurrences.select("word").filter(F.length("word") >= min_length)
    word_counts = eligible_words.groupBy(tasks.sanitize_text("word")).agg(
        count("*").alias("n")
    )
    vocabulary = tasks.settle(word_counts.filter(col("n") >= min_count))
    pairs = find_single_edit_pairs(vocabulary, blocks_per_broadcast)
    with_forms = tasks.settle(_with_preferred_forms(vocabulary, pairs, ratio))
    with_roots = with_forms.join(
        _resolve_roots(with_forms.select("word", "form").dropna()), "word", "left"
    )
    root = coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_single_edit_pairs(
    vocabulary: DataFrame, blocks_per_broadcast: int = BLOCKS_PER_BROADCAST
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as `word`, `n`, `near` and `near_n`.

    `vocabulary` is a materialized table of distinct non-empty words (`word`, `n`). A word has at
    most 2 * length * alphabet size neighbours, so the join has no hot keys.
    """
    known_words = vocabulary.select(col("word").alias("near"), col("n").alias("near_n"))
    return find_candidate_edits(vocabulary, blocks_per_broadcast).join(
        known_words, "near"
    )


def find_candidate_edits(vocabulary: DataFrame, blocks_per_broadcast: int) -> DataFrame:
    """Return `word` and `n` from `vocabulary` with each edit (`near`) that hits a Bloom filter."""
    spark = vocabulary.sparkSession
    length = F.length("word")
    # Safe to collect: there are fewer than sqrt(2 * total characters) distinct lengths, and Unicode
    # bounds the alphabet.
    length_counts = (
        vocabulary.groupBy(length.cast("long").alias("length")).count().toArrow()
    )
    layout = FilterLayout(
        *(column.to_numpy() for column in length_counts.sort_by("length").columns)
    )
    letters = vocabulary.select(explode(split("word", ""))).distinct().collect()
    alphabet = "".join(letter for (letter,) in letters)
    hit_dfs = [spark.createDataFrame([], FILTER_HIT_SCHEMA).limit(0)]
    for start in range(0, layout.blocks, blocks_per_broadcast):
        blocks = range(start, min(start + blocks_per_broadcast, layout.blocks))
        min_length, max_length = layout.lengths_in(blocks)
        words = vocabulary.select("word", "n").filter(
            length.between(min_length, max_length + 1)
        )
        filters = spark.sparkContext.broadcast(
            _build_filter_blocks(words, layout, blocks)
        )
        probe = partial(
            _probe_filters, layout=layout, filters=filters, alphabet=alphabet
        )
        hit_dfs.append(
            tasks.settle(tasks.map_arrow_batches(words, probe, FILTER_HIT_SCHEMA))
        )
        filters.destroy()
    edited_word = overlay("word", "replacement", (col("place") + 1).cast("int"), lit(1))
    return reduce(DataFrame.union, hit_dfs).select(
        "word", "n", edited_word.alias("near")
    )


def _build_filter_blocks(
    words: DataFrame, layout: FilterLayout, blocks: range
) -> FilterBlocks:
    def build_entries(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            flat_words = FlattenedWords(batch["word"].to_pylist())
            entries = bloom.entries(
                flat_words.hashes(), layout.filters_for(flat_words.lengths)
            )
            yield pa.record_batch(entries, FILTER_ENTRY_COLUMNS)

    all_entries = tasks.map_arrow_batches(
        words, build_entries, ", ".join(f"{name} long" for name in FILTER_ENTRY_COLUMNS)
    )
    in_range = all_entries.filter(col("block").between(blocks[0], blocks[-1]))
    block_ids, *bits = (
        in_range.groupBy("block")
        .agg(*map(bit_or, FILTER_ENTRY_COLUMNS[1:]))
        .toArrow()
        .columns
    )
    lanes = np.zeros((len(blocks), LANES), np.int64)
    lanes[block_ids.to_numpy() - blocks[0]] = np.column_stack(bits)
    return FilterBlocks(blocks[0], lanes)


def _probe_filters(
    batches: tasks.Batches, layout: FilterLayout, filters: Broadcast, alphabet: str
) -> tasks.Batches:
    for batch in batches:
        words = FlattenedWords(batch["word"].to_pylist())
        deletion_filters, substitution_filters = (
            layout.filters_for(words.lengths + delta) for delta in (-1, 0)
        )
        for replacement, char_indices, hashes in words.edits(alphabet):
            targets = (substitution_filters if replacement else deletion_filters).take(
                words.owners[char_indices], axis=1
            )
            hits = char_indices[filters.value.positives(hashes, targets)]
            edits = batch.take(words.owners[hits]).append_column(
                "place", words.places[hits]
            )
            yield edits.append_column("replacement", pa.repeat(replacement, len(hits)))


def _with_preferred_forms(
    vocabulary: DataFrame, pairs: DataFrame, ratio: int
) -> DataFrame:
    directions = [("word", "near", "near_n"), ("near", "word", "n")]
    edges = (
        struct(*cols).cast("struct<word string, near string, near_n long>")
        for cols in directions
    )
    neighbour_stats = (
        pairs.select(inline(array(*edges)))
        .groupBy("word")
        .agg(
            count("*").alias("n_near"), top_ranked("near_n", "near").alias("commonest")
        )
    )
    form = when(col("commonest.near_n") >= ratio * col("n"), col("commonest"))
    return vocabulary.join(neighbour_stats, "word", "left").select(
        "word",
        form["near"].alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        form["near_n"].alias("form_n"),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the `root` of each `word` that has a `form`, using pointer doubling."""
    roots = forms.toDF("word", "root")
    while True:
        joined = salted_join(roots, roots.toDF("root", "beyond"), ["root"], "left")
        materialized, metrics = materialize_with_metrics(joined, moved=count("beyond"))
        roots = materialized.select("word", coalesce("beyond", "root").alias("root"))
        if not metrics["moved"]:
            return roots
