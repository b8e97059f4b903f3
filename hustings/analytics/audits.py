"""Audits of the store, catalog and job schedule that detect data loss and distortion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from hustings.functions.dates import epoch_to_utc_date
from hustings.functions.keys import post_key
from hustings.functions.text import has_removal_notice
from hustings.operators.asof import with_next_outcome
from hustings.operators.catalog import get_distinct_candidates
from hustings.operators.posts import get_earliest_snapshots, with_post_key
from hustings.operators.search import LIVE_SEARCH_LIMIT, get_newest_hits
from hustings.operators.sizing import broadcast_if_small

PUBLISH_SLA_SECONDS = 3 * 3600


def validate_stored_posts(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per stored post and failed check. Valid posts produce no rows."""
    key_cols = ["user_id", "posted_at", "candidate"]
    has_complete_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in key_cols))
    checks = {
        "missing_field": expr(" OR ".join(f"{name} IS NULL" for name in posts.columns)),
        "key_mismatch": has_complete_key & (col("pk") != post_key(*key_cols)),
        "unknown_candidate": expr("candidate IS NOT NULL AND listed IS NULL"),
        "removal_notice": has_removal_notice("text"),
    }
    failed_checks = array(*(when(failed, name) for name, failed in checks.items()))
    known_candidates = get_distinct_candidates(catalog).withColumn("listed", lit(True))
    return (
        posts.join(
            broadcast_if_small(known_candidates, like=catalog), "candidate", "left"
        )
        .select("pk", explode(failed_checks).alias("problem"), "candidate")
        .filter("problem IS NOT NULL")
    )


def find_key_collisions(hits: DataFrame) -> DataFrame:
    """Find primary keys shared by multiple posts, with the ingested and top-voted post for each."""
    per_post = hits.groupBy(
        "post_id", "candidate", "author", "created_utc", "score", "fetched_at"
    )
    posts = with_post_key(per_post.agg(F.min("query_ord").alias("query_ord")))
    return (
        posts.groupBy("pk")
        .agg(
            expr("count(*) AS posts"),
            expr("sum(score) AS all_votes"),
            expr("min(struct(fetched_at, query_ord, post_id, score)) AS first"),
            expr("min(struct(-score, post_id, score)) AS top"),
        )
        .filter("posts > 1")
        .selectExpr(
            "pk",
            "posts",
            "all_votes",
            "first.post_id AS first_post_id",
            "first.score AS first_votes",
            "top.post_id AS top_post_id",
            "top.score AS top_votes",
        )
    )


def query_yield(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count total, exclusive and shared hits for each catalog query.

    A hit is exclusive if no other query for the same candidate matches the post, and shared if a
    query for another candidate does.
    """
    post_hits = count("*").over(Window.partitionBy("post_id"))
    candidate_hits = count("*").over(Window.partitionBy("post_id", "candidate"))
    counts = (
        hits.select(
            "query_ord",
            post_hits.alias("of_post"),
            candidate_hits.alias("of_candidate"),
        )
        .groupBy("query_ord")
        .agg(
            expr("count(*) AS hits"),
            expr("count_if(of_candidate = 1) AS only_hits"),
            expr("count_if(of_post > of_candidate) AS shared_hits"),
        )
    )
    return catalog.join(counts, "query_ord", "left").fillna(0)


def publish_delay(
    submissions: DataFrame, job_runs: DataFrame, sla_seconds: int = PUBLISH_SLA_SECONDS
) -> DataFrame:
    """Summarise the latency from post creation to the dashboard, by creation date.

    A post's publish time is the earliest finish time among runs that started after it was fetched.
    Runs can finish out of order, so this is not necessarily the run that started first.
    """
    runs = job_runs.selectExpr("started_at AS at", "finished_at AS outcome")
    posts = with_next_outcome(
        get_earliest_snapshots(submissions), "fetched_at", runs, "published_at"
    )
    delay = unix_seconds("published_at") - col("created_utc")
    return posts.groupBy(epoch_to_utc_date("created_utc").alias("date")).agg(
        count("*").alias("posts"),
        count_if(delay.isNull()).alias("unpublished"),
        count_if(delay > sla_seconds).alias("late"),
        (F.sum(delay) / count(delay)).alias("mean_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.max("published_at").alias("last_published_at"),
    )


def poll_cap_loss(
    hits: DataFrame, job_runs: DataFrame, limit: int = LIVE_SEARCH_LIMIT
) -> DataFrame:
    """Count the hits and votes lost to the search result limit, per query and successful poll.

    Loss is computed as all hits minus the newest ``limit``, avoiding a full sort of large polls.
    """
    polls = job_runs.filter("finished_at IS NOT NULL").selectExpr(
        "started_at AS at", "started_at AS outcome"
    )
    hits_ts = hits.withColumn("posted_at", timestamp_seconds("created_utc"))
    polled = with_next_outcome(hits_ts, "posted_at", polls, "polled_at").dropna(
        subset="polled_at"
    )
    keys = ["query_ord", "polled_at", "candidate"]
    all_hits = polled.selectExpr(*keys, "1 AS hits", "1 AS lost", "score AS lost_votes")
    retained = get_newest_hits(polled, limit, per=keys).selectExpr(
        *keys, "0", "-1", "-score"
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("hits", "lost", "lost_votes")]
    return all_hits.union(retained).groupBy(*keys).agg(*agg_exprs)
