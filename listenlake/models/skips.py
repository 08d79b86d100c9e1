"""Skip probability prediction using only features available when playback starts."""

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    exp,
    from_json,
    isnotnull,
    isnull,
    lit,
    log,
    rint,
    unwrap_udt,
    when,
    zeroifnull,
    zip_with,
)

from listenlake.functions.times import try_parse_utc
from listenlake.functions.tracks import track_id_of
from listenlake.operators.history import is_music
from listenlake.operators.skew import find_hot_keys
from listenlake.schemas import RECORD_KEY
from listenlake.scratch import materialize, materialize_with_metrics
from listenlake.sources.exports import DEFAULT_DIALECT, ExportDialect

# Hashed into a fixed-size feature vector. Play duration and end reason are excluded because they
# are only known after playback and would leak the label.
CONTEXT_COLUMNS = ("platform", "conn_country", "reason_start", "shuffle", "offline")
NUM_HASHED_FEATURES = 2**12

# Listener and track IDs are high-cardinality, so they are target-encoded as skip rates.
# Each rate is smoothed towards the overall rate using these pseudo-counts.
PRIOR_LISTENS = {"listener_id": 10, "track_id": 30}


def build_skip_examples(
    export: DataFrame, dialect: ExportDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return deduplicated music records with a valid timestamp and a non-null `skipped` flag."""
    records = export.filter(is_music(dialect)).select(
        *RECORD_KEY,
        try_parse_utc("ts").alias("played_at"),
        track_id_of("track_uri").alias("track_id"),
        *CONTEXT_COLUMNS,
        "skipped",
    )
    return records.dropna(subset=["played_at", "skipped"]).distinct()


def predict_skips(examples: DataFrame, cutoff: Column) -> DataFrame:
    """Fit a logistic regression on the examples before `cutoff` and score the rest."""
    label = when(col("played_at") < cutoff, col("skipped").cast("int"))
    examples, metrics = materialize_with_metrics(
        examples.withColumn("label", label),
        listens=count("label"),
        skips=count_if(col("label") == 1),
    )
    overall_rate = (metrics["skips"] + 1) / (metrics["listens"] + 2)
    probability = lit(overall_rate)
    # Training requires both classes; otherwise fall back to the overall rate.
    if 0 < metrics["skips"] < metrics["listens"]:
        encoded = materialize(_with_skip_rates(examples, overall_rate))
        feature_cols = [*CONTEXT_COLUMNS, *(f"{key}_log_odds" for key in PRIOR_LISTENS)]
        hasher = FeatureHasher(
            inputCols=feature_cols,
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        # Collapse identical examples into weighted rows to avoid iterating over every listen.
        training = materialize(
            encoded.dropna(subset="label").groupBy(*feature_cols, "label").count()
        )
        estimator = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4)
        probability = _skip_probability(estimator.fit(hasher.transform(training)))
        examples = hasher.transform(encoded)
    holdout = examples.filter(isnull("label"))
    return holdout.select(*RECORD_KEY, "skipped", probability.alias("probability"))


def _with_skip_rates(examples: DataFrame, overall_rate: float) -> DataFrame:
    """Add per-listener and per-track skip log odds, rounded to one decimal place.

    Uses leave-one-out encoding: a training example's own label is excluded from its odds.
    """
    encoded = examples
    for key, prior in PRIOR_LISTENS.items():
        label_counts = examples.groupBy(key).agg(
            count("label").alias("listens"), count_if(col("label") == 1).alias("skips")
        )
        skips = col("skips") - zeroifnull("label") + prior * overall_rate
        listens = col("listens") - isnotnull("label").cast("int") + prior
        encoded = (
            find_hot_keys(examples, key)
            .join(encoded, label_counts)
            .withColumn(
                f"{key}_log_odds", rint(10 * log(skips / (listens - skips))) / 10
            )
            .drop("listens", "skips")
        )
    return encoded


def _skip_probability(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability as an expression over the sparse `features`.

    `model.transform` would serialize the training summary, including the session, for every task.
    This fails in Spark 4.1 once the session has observed a metric.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"], features["values"], lambda i, x: weights[i] * x
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, x: acc + x)
    return 1 / (1 + exp(-log_odds))
