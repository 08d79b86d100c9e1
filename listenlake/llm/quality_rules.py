"""Quality rules with a statistical bound on false rejections, using only DataFrame functions.

Cutoffs are calibrated with Learn then Test (Angelopoulos, Bates, Candès, Jordan and Lei, 2021). A
third of the labelled documents is used to estimate each rule's baseline on good documents. This
defines a grid of candidates: at slack s, each rule's cutoff is its median plus s times its spread.

The remaining labelled documents form the holdout. For each stratum and slack, an exact binomial
test checks the null hypothesis that the combined rules reject too many good documents. The
significance level is Bonferroni-corrected across strata. Within a stratum, p-values never decrease
as the slack shrinks, so fixed-sequence testing applies and needs no further correction. The
guarantee holds for all certified slacks simultaneously, so it is safe to select the one with the
fewest errors, breaking ties by the smallest slack.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    min_by,
    percentile_approx,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from listenlake.llm.words import WHITE_SPACE, WORD_PATTERN
from listenlake.operators.skew import find_hot_keys
from listenlake.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Each rule is a (numerator, denominator) pair of metrics. A high ratio indicates low quality.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
}

# A rule's spread is this quantile minus its median, plus MIN_SPREAD in case both are 0.
BASELINE_QUANTILE = 0.99
MIN_SPREAD = 0.01
SLACK_FACTORS = [2 ** (step / 4) for step in range(25)]


@dataclass(frozen=True)
class RejectionGuarantee:
    """Bound every stratum's false rejection rate by `max_rejection` with probability `confidence`.

    Applies to good documents that pass the base rules, and assumes the labels are representative.
    """

    max_rejection: float = 0.05
    confidence: float = 0.95


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: RejectionGuarantee = RejectionGuarantee(),
) -> DataFrame:
    """Apply calibrated quality rules to `documents` (`doc_id`, `text`, `stratum`).

    Cutoffs are calibrated on `labels` (`doc_id`, `quality` 0 or 1). Returns every row with the
    columns from `compute_text_metrics`, its stratum's `slack`, `failed_rules` and `kept`. If a
    stratum has too few labels to certify any cutoffs, its slack is null and only base rules apply.

    Null or empty text has no words and fails the base rules. Long texts are not truncated. A null
    stratum forms its own group. Duplicate rows are all evaluated, but deduplicated for calibration.
    Labels containing nulls are ignored, and conflicting labels resolve to the lowest. Cutoffs are
    inclusive. Extra columns are ignored regardless of their names. Empty input gives empty output.
    """
    metrics = materialize(compute_text_metrics(documents, stratum))
    cutoffs = materialize(calibrate_cutoffs(metrics, labels, guarantee))
    with_cutoffs = find_hot_keys(metrics, "stratum").join(
        metrics, cutoffs, "left", null_safe=True
    )
    failed_rules = [
        when(_rule_ratio(rule) > col("cutoffs")[rule], rule) for rule in RULES
    ]
    failed_rules = array_compact(array(*failed_rules))
    passes_rules = ~col("base_failed") & (size(failed_rules) == 0)
    return with_cutoffs.select(
        *metrics.columns,
        "slack",
        failed_rules.alias("failed_rules"),
        passes_rules.alias("kept"),
    )


def compute_text_metrics(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, the counts used by `RULES` and `base_failed`, without a shuffle.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts words covered by a repeated 8-gram. The base rules require at least 20 words, with at
    most 30% of them in repeated 8-grams.
    """
    text = coalesce("text", lit(""))
    tokenized = documents.select(
        "doc_id",
        col(stratum).alias("stratum"),
        text.alias("text"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(
            "text", lit(rf"[^a-z{WHITE_SPACE}\p{{L}}\p{{M}}]")
        ),
    }
    metrics = tokenized.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, guarantee: RejectionGuarantee
) -> DataFrame:
    """Return `slack`, `cutoffs`, holdout counts and `p_value` for each certifiable stratum."""
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    examples = metrics.filter(~col("base_failed")).join(doc_labels, "doc_id").distinct()
    examples = materialize(examples)
    is_holdout = pmod(xxhash64("doc_id"), lit(3)) > 0
    cutoff_exprs = _cutoff_expressions(examples.filter(~is_holdout & col("good")))
    holdout = examples.filter(is_holdout if cutoff_exprs else lit(False))
    alpha = (1 - guarantee.confidence) / max(
        1, holdout.select("stratum").distinct().count()
    )

    cutoffs = {rule: cutoff_exprs.get(rule, lit(None).cast("double")) for rule in RULES}
    rejected = greatest(
        *(_rule_ratio(rule) > cutoff for rule, cutoff in cutoffs.items())
    )
    slack_stats = (
        holdout.withColumn("slack", explode(lit(SLACK_FACTORS)))
        .groupBy("stratum", "slack")
        .agg(
            count_if("good").alias("good"),
            count_if(col("good") & rejected).alias("good_rejected"),
            count_if(~col("good") & ~rejected).alias("bad_kept"),
        )
        .withColumn(
            "p_value",
            binomial_cdf(col("good_rejected"), col("good"), guarantee.max_rejection),
        )
    )
    rank_key = struct(col("good_rejected") + col("bad_kept"), "slack")
    best = min_by(struct(*slack_stats.columns[1:]), rank_key).alias("best")
    selected = slack_stats.filter(col("p_value") <= alpha).groupBy("stratum").agg(best)
    cutoffs_struct = struct(*(cutoff.alias(rule) for rule, cutoff in cutoffs.items()))
    return selected.select("stratum", "best.*").withColumn("cutoffs", cutoffs_struct)


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial P(X <= `successes`), summing in log space to avoid underflow."""
    log_odds = log(lit(probability / (1 - probability)))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc.term + log((trials - count + 1) / count) + log_odds
        total = greatest(acc.total, term) + log1p(exp(-F.abs(acc.total - term)))
        return struct(term.alias("term"), total.alias("total"))

    log_prob_zero = trials * log1p(lit(-probability))
    counts = F.slice(sequence(lit(0), successes), 2, successes.cast("int"))
    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return aggregate(counts, initial, add_term, lambda acc: exp(acc.total))


def _cutoff_expressions(good_examples: DataFrame) -> Mapping[str, Column]:
    """Map each rule to its cutoff as a function of `slack`. Empty if there are no good examples."""
    quantiles = (
        percentile_approx(_rule_ratio(rule), [0.5, BASELINE_QUANTILE]) for rule in RULES
    )
    return {
        rule: baseline[0] + col("slack") * (baseline[1] - baseline[0] + MIN_SPREAD)
        for rule, baseline in zip(RULES, good_examples.agg(*quantiles).first())
        if baseline
    }


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return col(numerator) / greatest(denominator, lit(1))


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts. For the rest, n-grams are sorted and compared exactly.
    """
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)

    def build_ngram(start: Column) -> Column:
        ngram_text = array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return struct(ngram_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.words.isin(
                get(ngrams, index - 1).words, get(ngrams, index + 1).words
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(duplicate_starts, index - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(duplicate_starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    sorted_ngrams = sort_array(transform(starts, build_ngram))
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) == size(words) - WINDOW_WORDS + 1, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(sorted_ngrams, find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]
