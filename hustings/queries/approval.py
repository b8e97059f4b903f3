"""Approval metrics for the dashboard, and trends derived from them."""

from pyspark.sql import DataFrame, SparkSession

from hustings.analytics import trends
from hustings.operators import approval
from hustings.sources.tables import TableSource, Tables


def post_opinions(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return stored posts that count as factual opinions, with side, signed and weighted votes."""
    return approval.get_post_opinions(Tables.of(spark, data).stored_posts)


def daily_opinion(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return vote totals for approving and disapproving posts per candidate and day."""
    return approval.daily_opinion(_load_daily_tallies(spark, data))


def daily_shares(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each side's signed share of a candidate's daily totals."""
    return approval.daily_shares(_load_daily_tallies(spark, data))


def daily_approval(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return vote-weighted approval per candidate and day, the dashboard's primary metric."""
    return approval.daily_approval(_load_daily_tallies(spark, data))


def weekly_approval(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return vote-weighted approval per candidate and week, with weeks starting on Sunday."""
    return approval.weekly_approval(_load_daily_tallies(spark, data))


def monthly_approval(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return vote-weighted approval per candidate and calendar month."""
    return approval.monthly_approval(_load_daily_tallies(spark, data))


def all_time_frames_view(spark: SparkSession, data: TableSource) -> DataFrame:
    """Register the six SQL approval views and return the one that unions all time frames."""
    approval.register_views(_load_daily_tallies(spark, data))
    return spark.sql("SELECT * FROM all_time_frames")


def rolling_approval(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return approval over a trailing seven-day window, with no date gaps."""
    return trends.rolling_approval(Tables.of(spark, data).stored_posts)


def smoothed_approval(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return exponentially weighted approval to date, with a one-week half-life for votes."""
    return trends.smoothed_approval(Tables.of(spark, data).stored_posts)


def weekly_leaderboard(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return weekly candidate rankings with week-over-week changes."""
    return trends.weekly_leaderboard(weekly_approval(spark, data))


def mention_spikes(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the days when a candidate's mentions spiked, with positive and negative counts."""
    return trends.detect_mention_spikes(Tables.of(spark, data).stored_posts)


def _load_daily_tallies(spark: SparkSession, data: TableSource) -> DataFrame:
    return approval.day_tallies(Tables.of(spark, data).stored_posts)
