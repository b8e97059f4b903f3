"""Queries that analyse the drivers and reliability of the approval metrics."""

from pyspark.sql import DataFrame, SparkSession

from hustings.analytics import authors, explanations, networks, sampling, sketches
from hustings.plans.quality import export_labelling_sample
from hustings.scratch import new_scratch_path
from hustings.sources.tables import TableSource, Tables


def weightiest_posts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the top three posts by weight per candidate, week and opinion."""
    return explanations.top_weighted_posts(Tables.of(spark, data).stored_posts)


def top_sentiment_words(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each candidate's top ten positive and top ten negative words by post count."""
    tables = Tables.of(spark, data)
    return explanations.top_sentiment_words(tables.stored_posts, tables.lexicon)


def opinion_filter_funnel(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count the posts and votes included in the approval metrics, and those excluded by reason."""
    return explanations.opinion_funnel(Tables.of(spark, data).stored_posts)


def author_balanced_approval(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute monthly approval, weighting authors equally so bots and viral posts cannot dominate."""
    return authors.author_balanced_approval(Tables.of(spark, data).stored_posts)


def author_adjusted_polarity(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute mean polarity per candidate, adjusted for each author's baseline sentiment."""
    return authors.author_adjusted_polarity(Tables.of(spark, data).stored_posts)


def coordinated_author_groups(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find account groups linked by identical titles, since coordinated posting distorts approval."""
    return networks.find_coordinated_groups(Tables.of(spark, data).submissions)


def approx_distinct_authors(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate the distinct author count per candidate by day, week and month."""
    return sketches.distinct_authors(Tables.of(spark, data).stored_posts)


def approx_vote_quantiles(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate vote quantiles per candidate and month to show the skew from viral posts."""
    return sketches.vote_quantiles(Tables.of(spark, data).stored_posts)


def approx_heavy_authors(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find heavy hitters: accounts, such as bots, with an outsized share of a candidate's posts."""
    return sketches.heavy_hitter_authors(Tables.of(spark, data).stored_posts)


def approx_audience_overlap(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate the number of authors shared by each pair of candidates."""
    return sketches.audience_overlap(Tables.of(spark, data).stored_posts)


def approval_confidence_interval(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute a 95% confidence interval for monthly approval to separate real shifts from noise."""
    return sampling.approval_intervals(Tables.of(spark, data).stored_posts)


def sample_for_labelling(spark: SparkSession, data: TableSource) -> DataFrame:
    """Draw a reproducible sample, balanced by candidate and class, and export it as a sheet."""
    return export_labelling_sample(
        Tables.of(spark, data).stored_posts, new_scratch_path(spark, "sample")
    )
