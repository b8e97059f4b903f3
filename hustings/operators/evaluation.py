"""Evaluate the scorer against manually labelled data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    try_divide,
    when,
)

from hustings.functions.exact import rounded_ratio_half_even
from hustings.functions.opinion import (
    LABELS,
    NEUTRAL,
    POSITIVE,
    is_opinion,
    polarity_label,
)
from hustings.operators.sentiment import WordLists, text_scores
from hustings.operators.sizing import ensure_parallelism

OTHER_LABEL = "Other"
CUTOFF_PERCENTS = tuple(range(5, 101, 5))


def drop_footer(sheet: DataFrame) -> DataFrame:
    """Drop the sheet's last row, which is a footer rather than a post."""
    return sheet.filter(col("row_ord") < sheet.select(F.max("row_ord")).scalar())


def with_label_check(labelled: DataFrame) -> DataFrame:
    """Add ``label_valid``: whether the label is exactly one of the three classes."""
    return labelled.withColumn(
        "label_valid", col("label").isin(*LABELS).eqNullSafe(True)
    )


def predict_labels(labelled: DataFrame, word_lists: WordLists) -> DataFrame:
    """Score the labelled texts and return the predictions alongside the true labels."""
    scored = text_scores(
        ensure_parallelism(labelled, "row_ord"), ["row_ord", "label"], word_lists
    )
    return with_predictions(scored.drop("scored_words"))


def with_predictions(scored: DataFrame) -> DataFrame:
    """Add ``pred_label``, ``evaluable``, ``y`` and ``pred`` to labelled rows from any scorer.

    A row is evaluable if it would count as an opinion and is not labelled neutral. ``y`` and
    ``pred`` encode the true and predicted labels as 1 for positive and 0 otherwise.
    """
    return scored.withColumns(
        {
            "pred_label": polarity_label(),
            "evaluable": is_opinion() & _is_non_neutral(),
            "y": col("label").eqNullSafe(POSITIVE).cast("int"),
            "pred": (polarity_label() == POSITIVE).cast("int"),
        }
    )


def compute_scorer_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy, ROC point and AUC of the evaluable predictions."""
    stats = predictions.filter("evaluable").selectExpr(
        "count(*) AS evaluated",
        "count_if(label = pred_label) AS correct",
        "avg(pred) FILTER (WHERE y = 1) AS tpr",
        "avg(pred) FILTER (WHERE y = 0) AS fpr",
    )
    return stats.select(
        "evaluated",
        try_divide("correct", "evaluated").alias("accuracy"),
        rounded_ratio_half_even("correct", "evaluated", 2).alias("accuracy_rounded"),
        "tpr",
        "fpr",
        expr("(1 + tpr - fpr) / 2 AS auc"),
    )


def binary_roc_points(metrics: DataFrame) -> DataFrame:
    """Return the three-point ROC curve of binary predictions: (0, 0), (fpr, tpr) and (1, 1)."""
    return metrics.selectExpr(
        "stack(3, 0, 0D, 0D, 1, fpr, tpr, 2, 1D, 1D) AS (point_no, fpr, tpr)"
    )


def roc_curve(predictions: DataFrame) -> DataFrame:
    """Compute the ROC curve and cumulative AUC of the polarity score on evaluable rows.

    Rows are first counted per score. Polarity has four decimals, so the running sums cover at most
    20,001 rows regardless of the number of labelled posts.
    """
    counts_by_score = (
        predictions.filter("evaluable")
        .groupBy(F.round("polarity", 4).alias("threshold"))
        .agg(F.sum("y").alias("positives"), F.sum(1 - col("y")).alias("negatives"))
    )
    threshold_window = Window.orderBy(desc("threshold"))
    full_window = threshold_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = counts_by_score.withColumns(
        {
            "hits": F.sum("positives").over(threshold_window),
            "alarms": F.sum("negatives").over(threshold_window),
            "all_positives": F.sum("positives").over(full_window).cast("double"),
            "all_negatives": F.sum("negatives").over(full_window).cast("double"),
        }
    )
    trapezoid_sum = F.sum(expr("negatives * (hits - positives / 2)")).over(
        threshold_window
    )
    points = cumulative_counts.select(
        row_number().over(threshold_window).alias("point_no"),
        "threshold",
        try_divide("alarms", "all_negatives").alias("fpr"),
        try_divide("hits", "all_positives").alias("tpr"),
        try_divide(trapezoid_sum, expr("all_positives * all_negatives")).alias("area"),
    )
    origin = predictions.sparkSession.sql("SELECT 0, CAST(NULL AS DOUBLE), 0D, 0D, 0D")
    return points.union(origin)


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows by ``label`` and ``pred_label``, with recall and precision, including empty cells.

    Labels that are missing or misspelt form a fourth class.
    """
    true_label = when(col("label").isin(*LABELS), col("label")).otherwise(OTHER_LABEL)
    observed = predictions.select(
        true_label.alias("true_label"), "pred_label", lit(1).alias("posts")
    )
    empty_cells = (
        predictions.sparkSession.range(1, numPartitions=1)
        .select(explode(lit([*LABELS, OTHER_LABEL])).alias("true_label"))
        .select("true_label", explode(lit(list(LABELS))), lit(0))
    )
    cells = observed.union(empty_cells).groupBy("true_label", "pred_label")

    def normalize_by(label_col: str) -> Column:
        return try_divide("posts", F.sum("posts").over(Window.partitionBy(label_col)))

    return cells.agg(F.sum("posts").alias("posts")).withColumns(
        {
            "share_of_true": normalize_by("true_label"),
            "share_of_pred": normalize_by("pred_label"),
        }
    )


def cutoff_sweep(
    predictions: DataFrame, percents: tuple[int, ...] = CUTOFF_PERCENTS
) -> DataFrame:
    """Compute accuracy and coverage at each subjectivity cutoff in a single pass."""

    def build_counts_expr(percent: int) -> str:
        condition = f"polarity != 0 AND subjectivity < {percent} / 100"
        return f"""struct({percent} AS cutoff_pct, count_if({condition}) AS evaluated,
                          count_if({condition} AND label = pred_label) AS correct)"""

    counts = predictions.filter(_is_non_neutral()).selectExpr(
        "count(*) AS eligible",
        f"array({', '.join(map(build_counts_expr, percents))}) AS cutoffs",
    )
    return counts.select("eligible", inline("cutoffs")).select(
        "cutoff_pct",
        "evaluated",
        "correct",
        try_divide("correct", "evaluated").alias("accuracy"),
        try_divide("evaluated", "eligible").alias("coverage"),
    )


def _is_non_neutral() -> Column:
    """Check that the label is not exactly neutral. Null labels pass and count as misclassified."""
    return ~col("label").eqNullSafe(NEUTRAL)
