"""Approval metrics adjusted for author activity and bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr, lag, lit, when

from hustings.functions.dates import month_start
from hustings.functions.exact import POLARITY_SCALE, to_polarity_units
from hustings.operators.approval import get_authored_opinions
from hustings.operators.sizing import broadcast_if_small
from hustings.scratch import Workspace, cached, materialize


def author_balanced_approval(posts: DataFrame) -> DataFrame:
    """Compute monthly approval weighting authors equally, and count those who switched sides."""
    window = Window.partitionBy("candidate", "user_id").orderBy("month_year")
    is_consecutive_month = add_months(lag("month_year").over(window), 1) == col(
        "month_year"
    )
    return (
        get_authored_opinions(posts)
        .groupBy("candidate", "user_id", month_start("date").alias("month_year"))
        .agg(expr("sum(if(polarity > 0, 1, -1)) AS lean"))
        .withColumn("last_lean", when(is_consecutive_month, lag("lean").over(window)))
        .groupBy("candidate", "month_year")
        .agg(
            expr("count(*) AS authors"),
            expr("count_if(lean > 0) AS approving"),
            expr("count_if(lean < 0) AS disapproving"),
            expr("try_divide(count_if(lean > 0), count_if(lean != 0)) AS approval"),
            expr("count_if(lean > 0 AND last_lean < 0) AS won"),
            expr("count_if(lean < 0 AND last_lean > 0) AS lost"),
        )
    )


def author_candidate_sums(posts: DataFrame) -> DataFrame:
    """Aggregate opinions to a ``posts`` count and total ``polarity`` per author and candidate.

    Even high-volume authors such as bots are reduced to one row per candidate.
    """
    polarity_sum = (F.sum(to_polarity_units()) / POLARITY_SCALE).alias("polarity")
    grouped = get_authored_opinions(posts).groupBy("user_id", "candidate")
    return grouped.agg(count("*").alias("posts"), polarity_sum)


def author_adjusted_polarity(
    posts: DataFrame, n_iter: int = 10, shrinkage: int = 5
) -> DataFrame:
    """Compute each candidate's mean polarity before and after removing author bias.

    Candidate effects and author biases are fitted by alternating updates. ``shrinkage`` regularises
    the bias of authors with few posts towards 0. The sums stay partitioned by author throughout,
    so each iteration shuffles only partial aggregates per candidate.
    """
    author_window = Window.partitionBy("user_id")
    residual = F.sum(expr("polarity - posts * level")).over(author_window)
    bias = residual / (F.sum("posts").over(author_window) + shrinkage)
    by_author = (
        author_candidate_sums(posts)
        .repartition("user_id")
        .sortWithinPartitions("user_id")
    )
    with Workspace(posts.sparkSession, "levels") as workspace, cached(
        by_author
    ) as sums:
        effects = workspace.save(
            _estimate_candidate_effects(sums.withColumn("bias", lit(0)))
        )
        for _ in range(n_iter - 1):
            current_effects = broadcast_if_small(effects.select("candidate", "level"))
            with_bias = sums.join(current_effects, "candidate").withColumn("bias", bias)
            effects = workspace.save(_estimate_candidate_effects(with_bias))
        return materialize(
            effects.withColumnRenamed("level", "adjusted_polarity"), "levels"
        )


def _estimate_candidate_effects(sums: DataFrame) -> DataFrame:
    return sums.groupBy("candidate").agg(
        expr("sum(posts) AS posts"),
        expr("sum(polarity) / sum(posts) AS raw_polarity"),
        expr("sum(polarity - posts * bias) / sum(posts) AS level"),
    )
