"""Deterministic sampling and bootstrapping, independent of row order and partitioning."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, floor, lit, ln, pandas_udf, xxhash64

from hustings.functions.dates import month_start
from hustings.functions.opinion import is_approving, polarity_label
from hustings.operators.approval import get_upvoted_opinions
from hustings.operators.ranking import top_k

_MIN_BOOTSTRAP_POSTS = 30
# Vote counts use log-scale bins about 1% wide. This gives at most 4,400 bins per opinion for any
# 64-bit count, and every count up to 100 gets its own bin.
_BINS_PER_LOG_UNIT = 100


def sample_for_labelling(
    posts: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``per_stratum`` posts per candidate and predicted class.

    Selects the posts with the lowest key hashes, giving a uniform sample within each stratum.
    """
    keys = ["candidate", "pred_label"]
    eligible = posts.dropna(subset=["candidate", "text", "polarity"]).withColumn(
        "pred_label", polarity_label()
    )
    stratum_sizes = eligible.groupBy(*keys).agg(count("*").alias("stratum_posts"))
    sampled = top_k(
        eligible, keys, [xxhash64(lit(seed), "pk"), "pk"], per_stratum, "draw_no"
    )
    return sampled.join(stratum_sizes, keys).select(
        *keys, "draw_no", "stratum_posts", "pk", "text"
    )


def approval_intervals(
    posts: DataFrame, n_resamples: int = 1200, level: float = 0.95
) -> DataFrame:
    """Compute monthly approval, with a bootstrap percentile interval if there are enough posts.

    Posts with the same opinion and vote count are interchangeable, so each month is reduced to a
    bounded-size histogram and sampling with replacement becomes a multinomial draw over its bins.
    Resampling cost therefore does not grow with the number of posts.
    """
    quantiles = [(1 - level) / 2, (1 + level) / 2]

    def bootstrap(bins: np.ndarray) -> np.ndarray:
        approving, counts, votes = np.stack(bins).T
        n_posts = counts.sum()
        if n_posts < _MIN_BOOTSTRAP_POSTS:
            return np.full(2, np.nan)
        rng = np.random.default_rng(zlib.crc32(votes.tobytes()))
        resampled_votes = rng.multinomial(n_posts, counts / n_posts, n_resamples) * (
            votes / counts
        )
        votes_for = resampled_votes @ approving
        votes_against = resampled_votes @ (1 - approving)
        return np.quantile(
            votes_for / (votes_for + votes_against), quantiles, method="nearest"
        )

    @pandas_udf("approval_low DOUBLE, approval_high DOUBLE")
    def bootstrap_udf(histograms: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(bootstrap, histograms), columns=["approval_low", "approval_high"]
        )

    month = month_start("date").alias("month_year")
    vote_bin = floor(ln("votes") * _BINS_PER_LOG_UNIT)
    n_partitions = posts.sparkSession.sparkContext.defaultParallelism
    return (
        get_upvoted_opinions(posts)
        .groupBy(
            "candidate", month, is_approving().cast("long").alias("approving"), vote_bin
        )
        .agg(count("*").alias("posts"), F.sum("votes").alias("votes"))
        # Histograms are small but costly to resample, so stop AQE coalescing them into one task.
        .repartition(n_partitions, "candidate", "month_year")
        .groupBy("candidate", "month_year")
        .agg(
            expr("sum(posts) AS posts"),
            expr("sum(votes * approving) / sum(votes) AS approval"),
            expr(
                "sort_array(collect_list(array(approving, posts, votes))) AS histogram"
            ),
        )
        .withColumn("interval", bootstrap_udf("histogram"))
        .select("candidate", "month_year", "posts", "approval", "interval.*")
    )
