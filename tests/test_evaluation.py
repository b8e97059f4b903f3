import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from hustings.operators import evaluation
from hustings.queries.scoring import predicted_labels
from tests.support import assert_same_rows, collect_sorted_rows


def test_scorer_metrics_match_hand_computed_values(spark):
    rows = [
        ("Positive", 0.5, 0.1),
        ("Positive", 0.2, 0.2),
        ("Positive", 0.9, 0.0),
        ("Positive", -0.3, 0.4),
        ("Negative", 0.1, 0.1),
        ("Negative", -0.6, 0.3),
        ("Negative", -0.2, 0.2),
        ("Neutral", 0.4, 0.1),
        ("Positive", 0.0, 0.1),
        ("Negative", -0.7, 0.5),
        ("Positive", 0.8, 0.1),
    ]
    labelled_df = spark.createDataFrame(
        [(row_ord, *row) for row_ord, row in enumerate(rows)],
        "row_ord LONG, label STRING, polarity DOUBLE, subjectivity DOUBLE",
    )
    metrics_df = evaluation.compute_scorer_metrics(
        evaluation.with_predictions(evaluation.drop_footer(labelled_df))
    )
    assert_same_rows(metrics_df, [(7, 5 / 7, 0.71, 3 / 4, 1 / 3, 17 / 24)])
    roc_df = evaluation.binary_roc_points(metrics_df)
    assert_same_rows(roc_df, [(0, 0, 0), (1, 1 / 3, 3 / 4), (2, 1, 1)])


def test_roc_auc_matches_mllib(spark, sample_dir):
    predictions_df = predicted_labels(spark, sample_dir)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="polarity", labelCol="y", numBins=0
    )
    *_, last_point = collect_sorted_rows(evaluation.roc_curve(predictions_df))
    assert last_point[2:] == pytest.approx(
        (1, 1, evaluator.evaluate(predictions_df.filter("evaluable")))
    )


def test_missing_class_yields_null_rate_and_auc(spark):
    scored_df = spark.sql(
        "SELECT 'Positive' AS label, 0.5D AS polarity, 0.1D AS subjectivity"
    )
    predictions_df = evaluation.with_predictions(scored_df)
    assert collect_sorted_rows(evaluation.compute_scorer_metrics(predictions_df)) == [
        (1, 1, 1, 1, None, None)
    ]
    assert collect_sorted_rows(evaluation.roc_curve(predictions_df)) == [
        (0, None, 0, 0, 0),
        (1, 0.5, None, 1, None),
    ]
