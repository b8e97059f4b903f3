"""Jobs that report on the quality of the scorer and the store without modifying either."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from hustings.analytics.audits import validate_stored_posts
from hustings.analytics.sampling import sample_for_labelling
from hustings.operators.evaluation import (
    drop_footer,
    predict_labels,
    compute_scorer_metrics,
    binary_roc_points,
)
from hustings.sinks.versioned import write_report
from hustings.sources.sheets import write_labelled_sheet
from hustings.sources.tables import Tables


def evaluate_scorer(tables: Tables, report_path: str) -> DataFrame:
    """Write the scorer's ``metrics`` and ``roc_points`` on labelled posts. Returns the metrics."""
    predictions = predict_labels(drop_footer(tables.labelled_posts), tables.word_lists)
    metrics = write_report(
        compute_scorer_metrics(predictions), f"{report_path}/metrics"
    )
    write_report(binary_roc_points(metrics), f"{report_path}/roc_points")
    return metrics


def validate_store(posts: DataFrame, catalog: DataFrame, report_path: str) -> DataFrame:
    """Write and return a report of data quality issues in the stored posts."""
    return write_report(validate_stored_posts(posts, catalog), report_path)


def export_labelling_sample(posts: DataFrame, path: str, seed: int = 0) -> DataFrame:
    """Export and return a sample of posts for manual labelling.

    ``path`` must be a new folder. The output is the ``sample`` table and a ``sheet.csv`` with an
    empty label column and each post's key in the note column. Evaluation expects a footer row at
    the end of the sheet.
    """
    sample = write_report(sample_for_labelling(posts, seed=seed), f"{path}/sample")
    sheet = sample.select(
        (monotonically_increasing_id() + 1).alias("row_ord"),
        "text",
        lit("").alias("label"),
        col("pk").alias("note"),
    )
    write_labelled_sheet(sheet, f"{path}/sheet.csv")
    return sample
