"""Vote-weighted approval per candidate by day, week and month.

Posts are aggregated once into a *tally*: one row per candidate and day with both the approving and
disapproving sides. Every view is derived from the tallies, so totals and shares need no join or
window. Tallies are plain integer sums, so partial aggregation before the shuffle handles skewed
candidates, and tallies of new posts can be merged in incrementally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from hustings.functions.dates import (
    DAILY,
    MONTHLY,
    TIME_FRAMES,
    WEEKLY,
    to_utc_date,
    explode_periods,
)
from hustings.functions.exact import (
    POLARITY_SCALE,
    to_polarity_units,
    rounded_weight,
    rounded_share,
)
from hustings.functions.keys import is_known_author
from hustings.functions.opinion import (
    APPROVES,
    DISAPPROVES,
    is_approving,
    is_opinion,
    opinion_label,
)

TALLY_MEASURES = [
    f"{side}_{measure}"
    for side in ("approving", "disapproving")
    for measure in ("posts", "votes", "weight")
]
_DAILY_MEASURES = [
    "opinion",
    "votes",
    "votes_opinion",
    "weighted_votes_opinion",
    "total_votes",
    "total_weighted_votes",
    "votes_opinion_pct",
    "weighted_votes_opinion_pct",
]


def get_post_opinions(posts: DataFrame) -> DataFrame:
    """Return the opinion posts with their side, signed votes and weighted votes."""
    votes = col("votes")
    return posts.filter(is_opinion()).select(
        "pk",
        "candidate",
        to_utc_date("posted_at").alias("date"),
        opinion_label().alias("opinion"),
        "votes",
        when(is_approving(), votes).otherwise(-votes).alias("votes_opinion"),
        (votes * to_polarity_units() / POLARITY_SCALE).alias("weighted_votes_opinion"),
    )


def get_complete_opinions(posts: DataFrame) -> DataFrame:
    """Return opinions with a non-null candidate, timestamp and votes, adding a ``date`` column."""
    is_complete = (
        "candidate IS NOT NULL AND posted_at IS NOT NULL AND votes IS NOT NULL"
    )
    return (
        posts.filter(is_opinion())
        .filter(is_complete)
        .withColumn("date", to_utc_date("posted_at"))
    )


def get_upvoted_opinions(posts: DataFrame) -> DataFrame:
    """Return complete opinions with positive votes, for metrics that use votes as weights."""
    return get_complete_opinions(posts).filter("votes > 0")


def get_authored_opinions(posts: DataFrame) -> DataFrame:
    """Return complete opinions with a known author."""
    return get_complete_opinions(posts).filter(is_known_author("user_id"))


def vote_aggregates() -> list[Column]:
    """Return ``posts``, ``approving_votes`` and ``total_votes`` aggregates of complete opinions."""
    return [
        expr("count(*) AS posts"),
        expr("sum(if(polarity > 0, votes, 0)) AS approving_votes"),
        expr("sum(votes) AS total_votes"),
    ]


def day_tallies(posts: DataFrame, *also_by: str) -> DataFrame:
    """Aggregate each side's posts, votes and weight per candidate and day.

    ``posts`` may be a streaming DataFrame. Weight is votes times polarity units. A side with no
    non-null votes has null sums.
    """
    weight = col("votes") * to_polarity_units()
    measures = []
    for side, condition in {
        "approving": is_approving(),
        "disapproving": ~is_approving(),
    }.items():
        measures += [
            count_if(condition).alias(f"{side}_posts"),
            F.sum(when(condition, col("votes"))).alias(f"{side}_votes"),
            F.sum(when(condition, weight)).alias(f"{side}_weight"),
        ]
    opinions = posts.filter(is_opinion())
    return opinions.groupBy(
        "candidate", to_utc_date("posted_at").alias("date"), *also_by
    ).agg(*measures)


def merge_tallies(tallies: DataFrame, other: DataFrame) -> DataFrame:
    """Merge the tallies of two disjoint sets of posts."""
    return (
        tallies.unionByName(other).groupBy("candidate", "date").agg(*_summed_measures())
    )


def daily_opinion(tallies: DataFrame) -> DataFrame:
    """Return votes, signed votes and weighted votes per candidate, day and side."""
    weighted_votes = (col("weight") / POLARITY_SCALE).alias("weighted_votes_opinion")
    return (
        _unpivot_sides(tallies)
        .filter("posts > 0")
        .select(
            "candidate", "date", "opinion", "votes", "votes_opinion", weighted_votes
        )
    )


def daily_shares(tallies: DataFrame) -> DataFrame:
    """Return the rows of :func:`daily_opinion` with daily totals and each side's signed share."""
    sides = _unpivot_sides(_with_totals(_drop_null_keys(tallies))).filter("posts > 0")
    signed_shares = rounded_share("votes_opinion", "total_votes"), rounded_share(
        "weight", "total_weight"
    )
    return _with_shares(sides, *signed_shares).select(
        "candidate", "date", *_DAILY_MEASURES
    )


def daily_approval(tallies: DataFrame) -> DataFrame:
    """Return daily approval, repeated for each side that has positive votes.

    A side with negative votes has no row but still counts in the total, so shares can exceed 1.
    """
    sides = _approval_by_side(_drop_null_keys(tallies)).filter("votes > 0")
    return sides.select("candidate", "date", *_DAILY_MEASURES)


def with_day_approval(tallies: DataFrame) -> DataFrame:
    """Add ``total_votes`` and ``votes_opinion_pct`` as computed by :func:`daily_approval`."""
    has_upvotes = expr("approving_votes > 0 OR disapproving_votes > 0")
    return _with_totals(tallies).withColumn(
        "votes_opinion_pct", when(has_upvotes, _max_share())
    )


def weekly_approval(tallies: DataFrame) -> DataFrame:
    """Return approval and total votes per candidate and week (Sunday to Saturday)."""
    return _period_approval(tallies, WEEKLY, "start_of_week")


def monthly_approval(tallies: DataFrame) -> DataFrame:
    """Return approval and total votes per candidate and calendar month."""
    return _period_approval(tallies, MONTHLY, "month_year")


def all_time_frames(tallies: DataFrame) -> DataFrame:
    """Return daily, weekly and monthly approval in one table, in a single pass over the tallies.

    A week or month is one row with its total in ``votes``, its approval in ``votes_opinion_pct``
    and nulls in the other measures.
    """
    is_daily = col("time_frame") == DAILY
    period_measures = {
        "votes": col("total_votes"),
        "votes_opinion_pct": _period_share(),
    }
    measures = [
        when(is_daily, col(name)).otherwise(period_measures.get(name)).alias(name)
        for name in _DAILY_MEASURES
    ]
    return (
        _approval_by_side(_aggregate_by_period(tallies, TIME_FRAMES))
        .filter(when(is_daily, col("votes") > 0).otherwise(col("opinion") == APPROVES))
        .select("candidate", "date", *measures, "time_frame")
    )


VIEWS = {
    "daily_opinion": daily_opinion,
    "daily_shares": daily_shares,
    "daily_approval": daily_approval,
    "weekly_approval": weekly_approval,
    "monthly_approval": monthly_approval,
    "all_time_frames": all_time_frames,
}


def register_views(tallies: DataFrame) -> None:
    """Register all ``VIEWS`` as temporary views, replacing existing definitions."""
    for name, build_view in VIEWS.items():
        build_view(tallies).createOrReplaceTempView(name)


def _drop_null_keys(tallies: DataFrame) -> DataFrame:
    return tallies.filter("candidate IS NOT NULL AND date IS NOT NULL")


def _summed_measures() -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in TALLY_MEASURES]


def _unpivot_sides(tallies: DataFrame) -> DataFrame:
    return tallies.selectExpr(
        "*",
        f"""stack(2,
            '{APPROVES}', approving_posts, approving_votes, approving_votes, approving_weight,
            '{DISAPPROVES}', disapproving_posts, disapproving_votes, -disapproving_votes,
            disapproving_weight
        ) AS (opinion, posts, votes, votes_opinion, weight)""",
    )


def _with_totals(tallies: DataFrame) -> DataFrame:
    def null_safe_sum(left: str, right: str) -> str:
        return f"coalesce({left} + {right}, {left}, {right})"

    return tallies.selectExpr(
        "*",
        f"{null_safe_sum('approving_votes', 'disapproving_votes')} AS total_votes",
        f"{null_safe_sum('abs(approving_weight)', 'abs(disapproving_weight)')} AS total_weight",
    )


def _with_shares(
    sides: DataFrame, vote_share: Column, weight_share: Column
) -> DataFrame:
    return sides.withColumns(
        {
            "weighted_votes_opinion": rounded_weight("weight"),
            "total_weighted_votes": rounded_weight("total_weight"),
            "votes_opinion_pct": vote_share,
            "weighted_votes_opinion_pct": weight_share,
        }
    )


def _approval_by_side(tallies: DataFrame) -> DataFrame:
    """Return one row per side, each with the larger of the two signed shares, floored at 0."""
    max_weight = expr("greatest(approving_weight, disapproving_weight, 0)")
    sides = _unpivot_sides(_with_totals(tallies))
    return _with_shares(sides, _max_share(), rounded_share(max_weight, "total_weight"))


def _max_share() -> Column:
    numerator = expr(
        """if(total_votes > 0, greatest(approving_votes, -disapproving_votes, 0),
                               least(approving_votes, -disapproving_votes, 0))"""
    )
    return rounded_share(numerator, "total_votes")


def _aggregate_by_period(tallies: DataFrame, time_frames: tuple[str, ...]) -> DataFrame:
    """Roll up tallies by period, using only the days that appear in :func:`daily_approval`."""
    credited_votes = expr("sum(greatest(approving_votes, 0)) AS credited_votes")
    return (
        _drop_null_keys(tallies)
        .filter("approving_votes > 0 OR disapproving_votes > 0")
        .select("*", explode_periods("date", time_frames))
        .groupBy("candidate", "time_frame", col("period").alias("date"))
        .agg(*_summed_measures(), credited_votes)
    )


def _period_share() -> Column:
    return rounded_share("credited_votes", "total_votes")


def _period_approval(tallies: DataFrame, time_frame: str, period_col: str) -> DataFrame:
    return _with_totals(_aggregate_by_period(tallies, (time_frame,))).select(
        "candidate",
        col("date").alias(period_col),
        _period_share().alias("votes_opinion_pct"),
        "total_votes",
    )
