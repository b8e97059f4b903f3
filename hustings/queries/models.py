"""Queries that train models on the posts and hand labels."""

from pyspark.sql import DataFrame, SparkSession

from hustings.learning import camps, regression, topics, valences
from hustings.plans import modelling
from hustings.queries.approval import weekly_approval
from hustings.queries.campaign import FORECAST_HOLDOUT_START
from hustings.scratch import new_scratch_path
from hustings.sources.tables import TableSource, Tables


def train_sentiment_classifier(spark: SparkSession, data: TableSource) -> DataFrame:
    """Train a sentiment classifier on the hand labels and return predictions for held-out posts."""
    return modelling.train_and_test(
        Tables.of(spark, data), new_scratch_path(spark, "classifier")
    )


def model_based_approval(spark: SparkSession, data: TableSource) -> DataFrame:
    """Classify every stored post with a trained model and save the resulting monthly approval."""
    tables = Tables.of(spark, data)
    return modelling.classify_store(
        tables, tables.stored_posts, new_scratch_path(spark, "classified")
    )


def calibrate_polarity(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate the probability that a post is truly positive at each polarity score."""
    tables = Tables.of(spark, data)
    return regression.calibrate_polarity(tables.labelled_posts, tables.word_lists)


def learn_word_valences(spark: SparkSession, data: TableSource) -> DataFrame:
    """Learn word valences from the hand labels and flag conflicts with the lexicon."""
    tables = Tables.of(spark, data)
    return valences.learn_valences(tables.labelled_posts, tables.lexicon)


def propagate_word_valence(spark: SparkSession, data: TableSource) -> DataFrame:
    """Suggest valences for out-of-lexicon words, such as slang, from the posts they occur in."""
    tables = Tables.of(spark, data)
    return valences.propagate_valences(tables.stored_posts, tables.lexicon)


def author_camps(spark: SparkSession, data: TableSource) -> DataFrame:
    """Group authors into four clusters by how they write about the candidates."""
    return camps.cluster_authors(Tables.of(spark, data).stored_posts)


def discussion_topics(spark: SparkSession, data: TableSource) -> DataFrame:
    """Fit a topic model to the stored posts and compute approval per candidate and topic."""
    posts = Tables.of(spark, data).stored_posts
    return topics.approval_by_issue(posts, topics.fit_topics(posts))


def forecast_weekly_approval(spark: SparkSession, data: TableSource) -> DataFrame:
    """Forecast each candidate's approval for the next week from the previous two weeks."""
    return regression.forecast_approval(
        weekly_approval(spark, data), FORECAST_HOLDOUT_START
    )
