"""Time series of approval and mention volume.

Posts are pre-aggregated by candidate and day, so a window holds at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    floor,
    lead,
    lit,
    pmod,
    rank,
    rint,
    struct,
    try_divide,
    unix_date,
    when,
)

from hustings.functions.dates import to_utc_date
from hustings.operators.approval import (
    get_complete_opinions,
    get_upvoted_opinions,
    vote_aggregates,
)

# Doubles reach 2**1023, so weights can grow for this many half-lives without their sum overflowing.
_HALF_LIVES_PER_RESCALE = 500


def rolling_approval(posts: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute trailing-window approval for each day from a candidate's first to last opinion."""
    date_window = Window.partitionBy("candidate").orderBy("date")
    trailing_window = date_window.rowsBetween(1 - window_days, 0)
    days_until_next = coalesce(datediff(lead("date").over(date_window), "date"), lit(1))
    spine = (
        get_complete_opinions(posts)
        .groupBy("candidate", "date")
        .agg(*vote_aggregates())
        .withColumn("until_next", days_until_next)
        .withColumn("offset", explode(expr("sequence(0, until_next - 1)")))
        .withColumn("date", date_add("date", "offset"))
    )
    rolling_sums = [
        F.sum(expr(f"if(offset = 0, {name}, 0)")).over(trailing_window).alias(name)
        for name in ("posts", "approving_votes", "total_votes")
    ]
    return spine.select("candidate", "date", *rolling_sums).withColumn(
        "approval", try_divide("approving_votes", "total_votes")
    )


def smoothed_approval(posts: DataFrame, half_life_days: int = 7) -> DataFrame:
    """Compute exponentially weighted approval over all history up to each date.

    Decaying every earlier day is equivalent to scaling each day by a growth factor, taking a
    running sum and dividing by the current factor. To avoid overflow, the factor resets after each
    fixed-length period (``era``), and the totals of the few earlier periods are decayed and added.
    """
    era_days = half_life_days * _HALF_LIVES_PER_RESCALE
    date_window = Window.partitionBy("candidate").orderBy("date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    era_window = Window.partitionBy("candidate", "era").orderBy("date")
    growth = F.pow(2.0, pmod(unix_date("date"), lit(era_days)) / half_life_days)
    measures = ["approving_votes", "total_votes"]
    is_era_end = lead("era").over(date_window) > col("era")
    running_totals = (
        get_upvoted_opinions(posts)
        .groupBy("candidate", "date")
        .agg(*vote_aggregates())
        .repartition("candidate")
        .withColumn("era", floor(unix_date("date") / era_days))
        .withColumns(
            {name: F.sum(col(name) * growth).over(era_window) for name in measures}
        )
        .withColumn("closing", when(is_era_end, struct("era", *measures)))
        .withColumn("closed", collect_list("closing").over(preceding_window))
    )
    approving, total = (
        expr(
            f"""aggregate(closed, {name}, (sum, past) ->
                    sum + past.{name} * pow(2, (past.era - era) * {_HALF_LIVES_PER_RESCALE}))"""
        )
        for name in measures
    )
    return running_totals.select(
        "candidate",
        "date",
        (total / growth).alias("faded_votes"),
        (approving / total).alias("approval"),
    )


def weekly_leaderboard(weekly_approval: DataFrame) -> DataFrame:
    """Rank candidates by weekly approval, with their previous rank and week-over-week change."""
    rank_window = Window.partitionBy("start_of_week").orderBy(desc("votes_opinion_pct"))
    prev_week_window = (
        Window.partitionBy("candidate")
        .orderBy(unix_date("start_of_week"))
        .rangeBetween(-7, -7)
    )
    per_mille = rint(col("votes_opinion_pct") * 1000)
    return (
        weekly_approval.filter("total_votes > 0")
        .select("start_of_week", "candidate", "votes_opinion_pct", "total_votes")
        .withColumn("approval_rank", rank().over(rank_window))
        .withColumns(
            {
                "previous_rank": F.max("approval_rank").over(prev_week_window),
                "approval_change": (per_mille - F.max(per_mille).over(prev_week_window))
                / 1000,
            }
        )
    )


def detect_mention_spikes(
    posts: DataFrame, baseline_days: int = 14, factor: int = 3, min_posts: int = 5
) -> DataFrame:
    """Find days when a candidate's post count exceeds ``factor`` times its trailing daily average.

    Days too close to the start of the store to have a full baseline window are excluded.
    """
    valid_posts = posts.dropna(subset=["candidate", "posted_at"])
    first_date = valid_posts.select(to_utc_date(F.min("posted_at"))).scalar()
    date_window = Window.partitionBy("candidate").orderBy(unix_date("date"))
    baseline_window = date_window.rangeBetween(-baseline_days, -1)
    return (
        valid_posts.groupBy("candidate", to_utc_date("posted_at").alias("date"))
        .agg(
            expr("count(*) AS posts"),
            expr("count_if(polarity > 0) AS positive_posts"),
            expr("count_if(polarity < 0) AS negative_posts"),
        )
        .withColumn("recent", coalesce(F.sum("posts").over(baseline_window), lit(0)))
        .filter(col("posts") >= min_posts)
        .filter(col("posts") * baseline_days > col("recent") * factor)
        .filter(datediff("date", first_date) >= baseline_days)
        .withColumn("baseline", col("recent") / baseline_days)
        .select(
            "candidate", "date", "posts", "baseline", "positive_posts", "negative_posts"
        )
    )
