"""Revisions to daily approval caused by late-arriving posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, row_number

from hustings.operators.approval import TALLY_MEASURES, day_tallies, with_day_approval
from hustings.operators.posts import build_live_posts
from hustings.operators.search import match_snapshots
from hustings.operators.sentiment import WordLists, text_scores


def revision_history(
    submissions: DataFrame, catalog: DataFrame, word_lists: WordLists
) -> DataFrame:
    """Build an SCD Type 2 history of each candidate's daily approval.

    Each fetch that adds an opinion for a day starts a new version, matching what live ingestion
    would have stored. Posts are pre-aggregated per fetch, so the running sums cover at most one row
    per fetch regardless of the day's post volume.
    """
    posts = build_live_posts(match_snapshots(submissions, catalog), "fetched_at")
    passthrough_cols = ["pk", "candidate", "posted_at", "votes", "fetched_at"]
    deltas = day_tallies(text_scores(posts, passthrough_cols, word_lists), "fetched_at")

    window = Window.partitionBy("candidate", "date").orderBy("fetched_at")
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(window) for name in TALLY_MEASURES}
    )
    return with_day_approval(running_totals).select(
        "candidate",
        "date",
        row_number().over(window).alias("version"),
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(window).alias("valid_to"),
        expr("approving_posts + disapproving_posts AS posts"),
        "total_votes",
        "votes_opinion_pct",
    )
