"""Approximate author and vote statistics using mergeable sketches.

Each task aggregates its posts into fixed-size sketches, and only the sketches are shuffled. This
avoids shuffling author-level rows, so a hot candidate key costs no more than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from hustings.functions.dates import to_utc_date, month_start, explode_periods
from hustings.functions.keys import is_known_author
from hustings.operators.ranking import number_rows
from hustings.operators.sizing import broadcast_if_small

# Sketches of 2**14 entries have a relative standard error below 1%.
_LOG_SKETCH_SIZE = 14
_QUANTILE_ACCURACY = 2_000
_TRACKED_AUTHORS = 3_000


def distinct_authors(posts: DataFrame) -> DataFrame:
    """Count posts and estimate distinct authors per candidate by day, week and month.

    HyperLogLog sketches are built once per day, then merged into weeks and months.
    """
    daily_sketches = (
        _filter_known_authors(posts)
        .filter("posted_at IS NOT NULL")
        .groupBy("candidate", to_utc_date("posted_at").alias("date"))
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg("author_hash", _LOG_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        daily_sketches.select("*", explode_periods("date"))
        .groupBy("candidate", "time_frame", col("period").alias("date"))
        .agg(
            F.sum("posts").alias("posts"),
            least(estimate, F.sum("posts")).alias("authors"),
        )
    )


def vote_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of votes per candidate and month."""
    quantiles = percentile_approx("votes", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        posts.dropna(subset=["candidate", "posted_at", "votes"])
        .groupBy("candidate", month_start(to_utc_date("posted_at")).alias("month_year"))
        .agg(
            count("*").alias("posts"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
            F.max("votes").alias("max_votes"),
        )
    )


def heavy_hitter_authors(posts: DataFrame) -> DataFrame:
    """Find authors of at least 2% of the posts about a candidate, with estimated post counts.

    The frequent-items sketch has an error below 0.1% of the post count. A 1.9% threshold therefore
    gives no false negatives, and any false positives are only slightly below 2%.
    """
    top_authors = expr(f"approx_top_k(user_id, 100, {_TRACKED_AUTHORS})")
    return (
        _filter_known_authors(posts)
        .groupBy("candidate")
        .agg(count("*").alias("candidate_posts"), top_authors.alias("frequent"))
        .select(
            "candidate", "candidate_posts", inline("frequent").alias("user_id", "posts")
        )
        .filter("posts * 1000 >= candidate_posts * 19")
        .select("candidate", "user_id", "candidate_posts", "posts")
    )


def audience_overlap(posts: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the author sets for each candidate pair.

    The result has one row per pair, but posts are scanned once and each pair only combines two
    theta sketches. Pairs are generated from row numbers and equi-joined to their sketches.
    """
    sketch = theta_sketch_agg("author_hash", _LOG_SKETCH_SIZE).alias("sketch")
    candidate_sketches = _filter_known_authors(posts).groupBy("candidate").agg(sketch)
    indexed_sketches = number_rows(candidate_sketches, ["candidate"], "number")
    sketch_lookup = broadcast_if_small(indexed_sketches)
    pairs = (
        indexed_sketches.filter("number > 0")
        .selectExpr(
            "explode(sequence(0, number - 1)) AS number_a", "number AS number_b"
        )
        .repartition(
            posts.sparkSession.sparkContext.defaultParallelism, "number_a", "number_b"
        )
        .join(sketch_lookup.toDF("number_a", "candidate_a", "sketch_a"), "number_a")
        .join(sketch_lookup.toDF("number_b", "candidate_b", "sketch_b"), "number_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _LOG_SKETCH_SIZE)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.withColumn("either_authors", union_size).select(
        "candidate_a",
        "candidate_b",
        "either_authors",
        least(intersection_size, "either_authors").alias("both_authors"),
    )


def _filter_known_authors(posts: DataFrame) -> DataFrame:
    """Keep posts with a candidate and a known author, and add ``author_hash``.

    Authors are hashed because sketches ignore empty strings.
    """
    is_eligible = col("candidate").isNotNull() & is_known_author("user_id")
    return posts.filter(is_eligible).withColumn("author_hash", xxhash64("user_id"))
