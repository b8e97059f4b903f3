"""Queries that score post sentiment and evaluate the scores against hand labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from hustings.functions.text import live_text
from hustings.operators import evaluation
from hustings.operators.custom_scoring import (
    ModelLoader,
    Scorer,
    sign_count_model,
    sign_count_scorer,
    with_batch_scores,
    with_custom_scores,
)
from hustings.operators.informal_sentiment import informal_scores
from hustings.operators.posts import SNAPSHOT_KEY, get_earliest_snapshots
from hustings.operators.sentiment import sentence_polarity, text_scores
from hustings.operators.sizing import ensure_parallelism
from hustings.plans import quality
from hustings.scratch import new_scratch_path
from hustings.sources.sheets import write_labelled_sheet
from hustings.sources.tables import TableSource, Tables


def score_polarity(spark: SparkSession, data: TableSource) -> DataFrame:
    """Score the polarity of each ingested post, from -1 (negative) to 1 (positive)."""
    return _score_posts(Tables.of(spark, data)).select("post_id", "polarity")


def score_subjectivity(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each ingested post's subjectivity score and the number of words it is based on."""
    return _score_posts(Tables.of(spark, data)).select(
        "post_id", "scored_words", "subjectivity"
    )


def score_with_full_rule_set(spark: SparkSession, data: TableSource) -> DataFrame:
    """Score each ingested post's polarity and subjectivity, including idioms, emoticons and emoji.

    The optional ``idioms`` and ``emoji`` tables extend the built-in ones.
    """
    tables = Tables.of(spark, data)
    posts = get_earliest_snapshots(ensure_parallelism(tables.submissions, "post_id"))
    texts = posts.select("post_id", live_text().alias("text"))
    extra_lexicons = tables.optional("idioms"), tables.optional("emoji")
    return informal_scores(texts, ["post_id"], tables.word_lists, *extra_lexicons).drop(
        "scored_words"
    )


def score_with_custom_scorer(
    spark: SparkSession, data: TableSource, scorer: Scorer | None = None
) -> DataFrame:
    """Score every stored post with ``scorer``; the default counts positive and negative words."""
    tables = Tables.of(spark, data)
    scorer = scorer or sign_count_scorer(tables.lexicon)
    scored = with_custom_scores(ensure_parallelism(tables.stored_posts), scorer)
    return scored.select("pk", "polarity", "subjectivity")


def score_with_batch_model(
    spark: SparkSession, data: TableSource, load: ModelLoader | None = None
) -> DataFrame:
    """Score every stored post in batches, loading the model once per task."""
    tables = Tables.of(spark, data)
    load = load or sign_count_model(tables.lexicon)
    scored = with_batch_scores(ensure_parallelism(tables.stored_posts), load)
    return scored.select("pk", "polarity", "subjectivity")


def candidate_sentence_polarity(spark: SparkSession, data: TableSource) -> DataFrame:
    """Score only the sentences that mention a post's candidate, so praise of a rival doesn't count."""
    tables = Tables.of(spark, data)
    return sentence_polarity(tables.stored_posts, tables.catalog, tables.word_lists)


def load_labelled_sheet(spark: SparkSession, data: TableSource) -> DataFrame:
    """Round-trip the hand labels through CSV, drop the footer row and validate the labels."""
    sheet_path = f"{new_scratch_path(spark, 'labels')}/labels.csv"
    write_labelled_sheet(Tables.of(spark, data).labelled_posts, sheet_path)
    loaded = Tables(spark, labelled_posts=sheet_path).labelled_posts
    return evaluation.with_label_check(evaluation.drop_footer(loaded))


def predicted_labels(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the predicted label alongside each hand label, for error analysis."""
    tables = Tables.of(spark, data)
    labelled = evaluation.drop_footer(tables.labelled_posts)
    return evaluation.predict_labels(labelled, tables.word_lists)


def evaluate_scorer(spark: SparkSession, data: TableSource) -> DataFrame:
    """Report the scorer's accuracy, ROC point and AUC on the hand labels."""
    return quality.evaluate_scorer(
        Tables.of(spark, data), new_scratch_path(spark, "evaluation")
    )


def confusion_matrix(spark: SparkSession, data: TableSource) -> DataFrame:
    """Cross-tabulate the three predicted classes against hand labels, with recall and precision."""
    return evaluation.confusion_matrix(predicted_labels(spark, data))


def polarity_roc_curve(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute the full ROC curve and AUC of the polarity score."""
    return evaluation.roc_curve(predicted_labels(spark, data))


def subjectivity_cutoff_sweep(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute accuracy and coverage at each subjectivity cutoff to evaluate the choice of 0.5."""
    return evaluation.cutoff_sweep(predicted_labels(spark, data))


def _score_posts(tables: Tables) -> DataFrame:
    """Score all snapshots, then keep each post's earliest, so deduplication shuffles no text.

    A unique row ID separates exact duplicates, whose word scores would otherwise be summed.
    """
    snapshots = ensure_parallelism(tables.submissions, "post_id").withColumns(
        {"text": live_text(), "place": monotonically_increasing_id()}
    )
    return get_earliest_snapshots(
        text_scores(snapshots, [*SNAPSHOT_KEY, "place"], tables.word_lists)
    )
