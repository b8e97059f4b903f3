"""Low-dimensional regression models.

Spark aggregates the rows into sufficient statistics of bounded size in one pass. The coefficients
are then solved exactly on the driver, which avoids scanning the data on every iteration.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, expr, lit

from hustings.functions.opinion import NEGATIVE, POSITIVE
from hustings.operators.evaluation import predict_labels
from hustings.operators.sentiment import WordLists
from hustings.scratch import materialize

_MAX_NEWTON_ITERATIONS = 100


def calibrate_polarity(labelled: DataFrame, word_lists: WordLists) -> DataFrame:
    """Estimate the probability that a post's true label is positive, at polarity steps of 0.1.

    The model is a logistic regression with a unit L2 penalty on both coefficients. Polarity has
    four decimal places, so the fit uses counts for at most 20,001 distinct scores.
    """
    scored = predict_labels(
        labelled.filter(col("label").isin(POSITIVE, NEGATIVE)), word_lists
    )
    score_counts = scored.groupBy("polarity").agg(F.sum("y"), count("*")).collect()
    scores, positives, totals = (
        np.array(sorted(score_counts), dtype=float).reshape(-1, 3).T
    )
    intercept, slope = fit_logistic(scores, positives, totals)
    return labelled.sparkSession.range(-10, 11, numPartitions=1).select(
        col("id").cast("int").alias("polarity_tenths"),
        (1 / (1 + exp(-intercept - slope * col("id") / 10))).alias("probability"),
        lit(int(totals.sum())).cast("long").alias("trained_on"),
    )


def fit_logistic(
    x: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit an L2-penalised logistic regression to grouped outcomes using Newton's method.

    Returns the intercept and slope.
    """
    design = np.column_stack([np.ones_like(x), x])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        nll = positives @ np.logaddexp(0, -logits) + (
            totals - positives
        ) @ np.logaddexp(0, logits)
        return nll + weights @ weights / 2

    coefficients = np.zeros(2)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (totals * probs - positives) + coefficients
        hessian = (design.T * (totals * probs * (1 - probs))) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        # Backtracking line search: a full step can overshoot far from the minimum. The tolerance
        # allows for rounding error near the minimum.
        while loss(coefficients - step) > loss(coefficients) * (1 + 1e-12):
            step /= 2
        coefficients -= step
    return float(coefficients[0]), float(coefficients[1])


def forecast_approval(
    weekly: DataFrame, holdout_start: date, penalty: float = 0.01
) -> DataFrame:
    """Forecast each candidate's approval from the previous two weeks, alongside the actual value.

    All candidates share one ridge regression, trained only on weeks before ``holdout_start``.
    """
    lag_features = materialize(
        weekly.filter("total_votes > 0 AND votes_opinion_pct BETWEEN 0 AND 1")
        .withColumn("lag", explode(lit([0, 1, 2])))
        .groupBy("candidate", expr("start_of_week + 7 * lag AS start_of_week"))
        .agg(
            *(
                expr(f"max(if(lag = {n}, votes_opinion_pct, NULL)) AS x{n}")
                for n in range(3)
            )
        )
        .dropna(subset=["x1", "x2"])
        .withColumn("held_out", expr(f"start_of_week >= DATE '{holdout_start}'")),
        "lagged-weeks",
    )
    predictors = ["1D", "x1", "x2"]
    products = [
        f"coalesce(sum({a} * {b}), 0)" for a in predictors for b in [*predictors, "x0"]
    ]
    sums = (
        lag_features.filter("x0 IS NOT NULL AND NOT held_out")
        .selectExpr(*products)
        .first()
    )
    normal_eqs = np.reshape(sums, (3, 4))
    a, b, c = np.linalg.solve(
        normal_eqs[:, :3] + penalty * np.eye(3), normal_eqs[:, 3]
    ).tolist()
    return lag_features.select(
        "candidate",
        "start_of_week",
        (a + b * col("x1") + c * col("x2")).alias("forecast"),
        col("x0").alias("actual"),
        "held_out",
    )
