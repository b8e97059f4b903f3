"""Training and batch inference jobs for the sentiment classifier."""

from pyspark.sql import DataFrame

from hustings.learning.classifier import (
    SentimentModel,
    accuracy,
    split_train_test,
    predicted_approval,
    filter_valid_labels,
)
from hustings.operators.evaluation import confusion_matrix
from hustings.sinks.versioned import write_report
from hustings.sources.tables import Tables


def train_and_test(tables: Tables, path: str) -> DataFrame:
    """Train on 80% of the hand-labelled posts and return predictions for the held-out 20%.

    The ``model``, the ``predictions``, their ``accuracy`` and their ``confusion`` matrix are saved
    under ``path``.
    """
    train_df, test_df = split_train_test(filter_valid_labels(tables.labelled_posts))
    model = SentimentModel(tables.spark, f"{path}/model")
    model.train(train_df)
    predictions = write_report(
        model.predict(test_df, ["row_ord", "label"]), f"{path}/predictions"
    )
    write_report(accuracy(predictions), f"{path}/accuracy")
    write_report(confusion_matrix(predictions), f"{path}/confusion")
    return predictions


def classify_store(tables: Tables, posts: DataFrame, path: str) -> DataFrame:
    """Train on all hand-labelled posts and return a ``pred_label`` for each ``pk`` in ``posts``.

    The ``model``, the ``predictions`` and the monthly ``approval`` derived from them are saved
    under ``path``.
    """
    model = SentimentModel(tables.spark, f"{path}/model")
    model.train(filter_valid_labels(tables.labelled_posts))
    classified = model.predict(posts, ["pk", "candidate", "posted_at", "votes"])
    predictions = write_report(classified, f"{path}/predictions")
    write_report(predicted_approval(predictions), f"{path}/approval")
    return predictions.select("pk", "pred_label")
