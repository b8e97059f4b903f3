"""Coverage, gap detection and reconciliation reports for the archive and the store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    struct,
    when,
)

from hustings.functions.dates import DayRange, to_utc_date, epoch_to_utc_date
from hustings.functions.keys import author_or_deleted
from hustings.operators.catalog import get_distinct_candidates
from hustings.operators.posts import AUTHOR_VOTE
from hustings.operators.ranking import number_rows
from hustings.operators.sizing import ensure_parallelism
from hustings.sources.archive import parse_response_items

_POST_CONTENT_COLUMNS = ["author", "created_utc", "score", "title", "selftext"]
_SEARCH_KEY = ["candidate", "query_text"]


def ranked_archive_posts(items: DataFrame) -> DataFrame:
    """Deduplicate upvoted archive posts and rank them by descending score, then oldest first."""
    upvoted = items.filter(
        (col("score") > AUTHOR_VOTE) & col("created_utc").isNotNull()
    )
    order = [desc("score"), "created_utc", "candidate", "author", "title", "selftext"]
    return number_rows(
        upvoted.select("candidate", *_POST_CONTENT_COLUMNS).distinct(),
        order,
        "row_index",
    )


def merge_post_sources(submissions: DataFrame, items: DataFrame) -> DataFrame:
    """Union live and archive posts, collapsing exact duplicates and counting rows per source."""
    live = submissions.select(*_POST_CONTENT_COLUMNS, lit(True).alias("live"))
    archived = items.select(*_POST_CONTENT_COLUMNS, lit(False).alias("live"))
    return (
        live.unionByName(archived)
        .groupBy(*_POST_CONTENT_COLUMNS)
        .agg(
            expr("count_if(live) AS live_rows"),
            expr("count_if(NOT live) AS archive_rows"),
        )
    )


def find_failed_requests(validated_responses: DataFrame) -> DataFrame:
    """Return responses with a failure ``reason``, flagging whether another attempt succeeded."""
    request_key = [*_SEARCH_KEY, "after_utc", "before_utc"]
    failed = validated_responses.filter("reason IS NOT NULL")
    succeeded = (
        validated_responses.filter("reason IS NULL").select(*request_key).distinct()
    )
    # A struct join key gives each side its own shuffle, so AQE can split skewed partitions.
    succeeded = succeeded.select(struct(*request_key).alias("answered"))
    return failed.join(
        succeeded, struct(*request_key) == col("answered"), "left"
    ).select(
        "response_id",
        *_SEARCH_KEY,
        epoch_to_utc_date("after_utc").alias("request_date"),
        "reason",
        col("answered").isNotNull().alias("recovered"),
    )


def archive_coverage(responses: DataFrame, days: DayRange) -> DataFrame:
    """Report archive coverage per search and day as missing, failed, empty or ok."""
    upvoted = array_size(
        F.filter(parse_response_items(), lambda item: item["score"] > AUTHOR_VOTE)
    )
    daily_counts = (
        ensure_parallelism(responses.filter(days.holds("after_utc")))
        .select(
            *_SEARCH_KEY,
            epoch_to_utc_date("after_utc").alias("after_date"),
            upvoted.alias("posts"),
        )
        .groupBy(*_SEARCH_KEY, "after_date")
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(posts IS NULL) AS failed"),
            expr("sum(posts) AS posts"),
        )
    )
    status = (
        when(col("requests") == 0, "missing")
        .when(col("failed") == col("requests"), "failed")
        .when(col("posts") == 0, "empty")
        .otherwise("ok")
    )
    spine = responses.select(*_SEARCH_KEY).distinct().select("*", days.windows())
    return (
        spine.join(daily_counts, [*_SEARCH_KEY, "after_date"], "left")
        .fillna(0)
        .select(*spine.columns, "requests", "failed", "posts", status.alias("status"))
    )


def count_hits_per_day(hits: DataFrame, days: DayRange) -> DataFrame:
    """Count hits for each numbered day of a backfill, including days with no hits."""
    spine = hits.sparkSession.range(1, numPartitions=1).select(days.windows())
    daily_counts = hits.groupBy(col("date").alias("after_date")).agg(
        count("*").alias("hits")
    )
    return (
        spine.join(daily_counts, "after_date", "left")
        .fillna(0)
        .select(*spine.columns, "hits")
    )


def find_store_gaps(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find date ranges with no posts for each catalog candidate, within the store's date range.

    Gaps are derived from successive dates that have posts, so no date spine is generated.
    """
    dates = posts.select("candidate", to_utc_date("posted_at").alias("date")).dropna(
        subset="date"
    )
    date_range = dates.select(
        expr("struct(min(date) AS first, max(date) AS last)")
    ).scalar()
    known_candidates = get_distinct_candidates(catalog)
    sentinel_dates = known_candidates.withColumn("span", date_range).selectExpr(
        "candidate", "explode(array(span.first - 1, span.last + 1)) AS date"
    )
    previous_date = lag("date").over(Window.partitionBy("candidate").orderBy("date"))
    return (
        dates.distinct()
        .join(known_candidates, "candidate", "left_semi")
        .unionByName(sentinel_dates)
        .withColumn("previous", previous_date)
        .selectExpr(
            "candidate",
            "previous + 1 AS start_date",
            "date - 1 AS end_date",
            "datediff(date, previous) - 1 AS days",
        )
        .filter("days > 0")
    )


def reconcile_store_with_archive(
    posts: DataFrame, items: DataFrame, days: DayRange
) -> DataFrame:
    """Count posts in the store, the archive or both, and sum vote drift, per candidate and day."""
    stored = posts.selectExpr(
        "candidate",
        "user_id",
        "unix_seconds(posted_at) AS second",
        "votes",
        "true AS stored",
    )
    archived = items.selectExpr("candidate", "author", "created_utc", "score", "false")
    per_post = (
        stored.union(archived)
        .filter(col("candidate").isNotNull() & days.holds("second"))
        .groupBy("candidate", author_or_deleted("user_id"), "second")
        .agg(
            expr("bool_or(stored) AS in_store"),
            expr("bool_or(NOT stored) AS in_archive"),
            expr(
                "max(if(stored, NULL, votes)) - max(if(stored, votes, NULL)) AS drift"
            ),
        )
    )
    return per_post.groupBy("candidate", epoch_to_utc_date("second").alias("date")).agg(
        expr("count_if(in_store AND in_archive) AS in_both"),
        expr("count_if(NOT in_archive) AS store_only"),
        expr("count_if(NOT in_store) AS archive_only"),
        expr("coalesce(sum(drift), 0) AS vote_drift"),
    )
