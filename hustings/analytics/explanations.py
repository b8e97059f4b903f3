"""Drill-down reports for approval metrics: top posts, top words and excluded posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    posexplode_outer,
    sort_array,
    try_divide,
    when,
)

from hustings.functions.dates import to_utc_date, month_start, week_start
from hustings.functions.exact import POLARITY_SCALE, to_polarity_units
from hustings.functions.opinion import SUBJECTIVITY_CUTOFF, is_approving, opinion_label
from hustings.functions.text import words
from hustings.operators.approval import get_upvoted_opinions
from hustings.operators.lookup import skew_safe_join
from hustings.operators.ranking import top_k
from hustings.operators.sizing import ensure_parallelism


def top_weighted_posts(posts: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` posts by weight per candidate, week and opinion, with weight shares."""
    keys = ["candidate", "start_of_week", "opinion"]
    weighted = get_upvoted_opinions(posts).withColumns(
        {
            "start_of_week": week_start("date"),
            "opinion": opinion_label(),
            "units": col("votes") * F.abs(to_polarity_units()),
        }
    )
    totals = weighted.groupBy(*keys).agg(F.sum("units").alias("group_units"))
    return (
        top_k(weighted, keys, [desc("units"), "pk"], k, "place")
        .join(totals, keys)
        .select(
            *keys,
            "place",
            "pk",
            "text",
            (col("units") / POLARITY_SCALE).alias("weight"),
            try_divide("units", "group_units").alias("weight_share"),
        )
    )


def top_sentiment_words(posts: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """Return each candidate's top ``k`` positive and top ``k`` negative words by post count."""
    word_sentiments = lexicon.filter("valence != 0").selectExpr(
        "word", "if(valence > 0, 'positive', 'negative') AS side"
    )
    # Sorting makes duplicate words adjacent, so posts can be counted without a distinct.
    is_first_occurrence = expr("NOT word <=> get(words, position - 1)")
    occurrences = (
        ensure_parallelism(posts.filter("candidate IS NOT NULL"))
        .select("candidate", sort_array(words("text")).alias("words"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select("candidate", "word", is_first_occurrence.alias("is_first_use"))
    )
    counts = (
        skew_safe_join(occurrences, word_sentiments, "word", "inner")
        .groupBy("candidate", "side", "word")
        .agg(count_if("is_first_use").alias("posts"), count("*").alias("uses"))
    )
    ranked = top_k(counts, ["candidate", "side"], [desc("posts"), "word"], k, "place")
    return ranked.select("candidate", "side", "place", "word", "posts", "uses")


def opinion_funnel(posts: DataFrame) -> DataFrame:
    """Break down posts and votes per candidate and month by opinion or exclusion reason."""
    outcome = (
        when(expr("polarity IS NULL OR subjectivity IS NULL"), "unscored")
        .when(col("polarity") == 0, "neutral")
        .when(col("subjectivity") >= SUBJECTIVITY_CUTOFF, "subjective")
        .when(is_approving(), "approves")
        .otherwise("disapproves")
    )
    month = month_start(to_utc_date("posted_at")).alias("month_year")
    monthly_total = F.sum("posts").over(Window.partitionBy("candidate", "month_year"))
    return (
        posts.groupBy("candidate", month, outcome.alias("outcome"))
        .agg(expr("count(*) AS posts"), expr("coalesce(sum(votes), 0) AS votes"))
        .withColumn("post_share", col("posts") / monthly_total)
    )
