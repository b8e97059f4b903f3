"""A supervised three-class sentiment classifier, as an alternative to the lexicon-based scorer.

Uses naive Bayes on word presence, with negated words as separate features (Pang, Lee and
Vaithyanathan, EMNLP 2002). Training is a single aggregation over hand-labelled data and prediction
joins against a table of weights, so there is no limit on vocabulary or training set size.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    count_if,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    lit,
    log1p,
    rint,
    transform,
    try_divide,
    when,
)

from hustings.functions.dates import to_utc_date, month_start
from hustings.functions.opinion import LABELS, NEGATIVE, POSITIVE
from hustings.functions.text import words
from hustings.operators.lookup import skew_safe_join
from hustings.operators.sizing import ensure_parallelism
from hustings.scratch import cached
from hustings.sinks.versioned import VersionedTable

NEGATORS = ("cannot", "hardly", "never", "no", "nor", "not", "without")
HOLD_OUT_EVERY = 5

# Sentinel feature added to every training text. No word can equal it. Its weights are the priors.
_PRIOR = "<prior>"
# Weights are log probabilities in millionths. Integer sums are order-independent, so identical
# texts always get the same label.
_WEIGHT_SCALE = 1_000_000
_MODEL_SCHEMA = "feature STRING, " + ", ".join(f"{label} BIGINT" for label in LABELS)


def filter_valid_labels(labelled: DataFrame) -> DataFrame:
    return labelled.filter(col("text").isNotNull() & col("label").isin(*LABELS))


def split_train_test(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split labelled data into training and test sets, holding out every fifth row for testing."""
    is_test = col("row_ord") % HOLD_OUT_EVERY == 0
    return labelled.filter(~is_test), labelled.filter(is_test)


class SentimentModel:
    """A sentiment model persisted at ``path``. Predictions always use the saved weights."""

    def __init__(self, spark: SparkSession, path: str):
        self._weights = VersionedTable(spark, path, _MODEL_SCHEMA)

    def train(self, labelled: DataFrame) -> None:
        """Fit the model to rows with ``text`` and ``label``, and save it."""
        count_aggs = [count_if(col("label") == label).alias(label) for label in LABELS]
        features = _explode_features(
            ensure_parallelism(labelled.filter("text IS NOT NULL")), ["label"], _PRIOR
        )
        is_word = col("feature") != _PRIOR
        with cached(
            features.groupBy("feature").agg(*count_aggs), merge_partitions=True
        ) as counts:
            smoothed_sums = (F.sum(col(label) + 1).alias(label) for label in LABELS)
            totals = counts.filter(is_word).agg(*smoothed_sums).first()
            weights = {
                label: log1p(label)
                - when(is_word, math.log(totals[label] or 1)).otherwise(0)
                for label in LABELS
            }
            self._weights.replace(
                counts.withColumns(
                    {k: rint(w * _WEIGHT_SCALE) for k, w in weights.items()}
                )
            )

    def predict(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return ``keys`` and ``pred_label`` per row. The label is null iff ``text`` is null."""
        if self._weights.version() is None:
            raise ValueError("the model has not been trained")
        weights = self._weights.read()
        priors = weights.filter(col("feature") == _PRIOR).first() or dict.fromkeys(
            LABELS, 0
        )
        scores = [
            expr(
                f"struct(coalesce(sum({label}), 0) + {priors[label]}, '{label}' AS label)"
            )
            for label in LABELS
        ]
        texts = ensure_parallelism(df, *keys).withColumn("has_text", isnotnull("text"))
        return (
            skew_safe_join(
                _explode_features(texts, [*keys, "has_text"]),
                weights,
                "feature",
                "left",
            )
            .groupBy(*keys)
            .agg(
                when(bool_or("has_text"), greatest(*scores)["label"]).alias(
                    "pred_label"
                )
            )
        )


def accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        "count(*) AS posts", "avg(int(label = pred_label)) AS accuracy"
    )


def predicted_approval(classified_posts: DataFrame) -> DataFrame:
    """Compute the predicted-positive share of non-neutral votes per candidate and month."""

    def sum_votes(*labels: str) -> Column:
        return F.sum(when(col("pred_label").isin(*labels), col("votes")).otherwise(0))

    return (
        classified_posts.dropna(subset=["candidate", "posted_at", "votes"])
        .groupBy("candidate", month_start(to_utc_date("posted_at")).alias("month_year"))
        .agg(
            sum_votes(POSITIVE).alias("approving_votes"),
            sum_votes(POSITIVE, NEGATIVE).alias("total_votes"),
        )
        .withColumn("approval", try_divide("approving_votes", "total_votes"))
    )


def _explode_features(
    df: DataFrame, keep_columns: list[str], *extra_features: str
) -> DataFrame:
    """Explode each text into one row per distinct ``feature``, or a null feature if it has none."""
    negator_flags = transform(
        "words", lambda word: word.isin(*NEGATORS) | word.endswith("n't")
    )
    is_negated = " OR ".join(f"get(negates, i - {distance})" for distance in (1, 2, 3))
    tokens = expr(
        f"transform(words, (word, i) -> if({is_negated}, 'not ' || word, word))"
    )
    features = array_union(tokens, array(*map(lit, extra_features)))
    return (
        df.withColumn("words", words("text"))
        .withColumn("negates", negator_flags)
        .select(*keep_columns, explode_outer(features).alias("feature"))
    )
