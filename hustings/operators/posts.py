"""Transform submission snapshots and search hits into keyed rows for the post store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    xxhash64,
)

from hustings.functions.columns import ColumnOrName
from hustings.functions.dates import DayRange
from hustings.functions.keys import author_or_deleted, post_key
from hustings.functions.text import REMOVAL_NOTICES, backfill_text, live_text
from hustings.operators.lookup import bloom_prefilter
from hustings.operators.ranking import first_per_key
from hustings.operators.sizing import (
    measure_rows_and_bytes,
    min_sort_partitions,
    sort_partition_count,
)
from hustings.operators.skew import sample_hot_key_hashes

# A post starts with its author's own vote; backfills keep only posts with a higher score.
AUTHOR_VOTE = 1
# Submissions with equal values in these columns are duplicates.
SNAPSHOT_KEY = ["post_id", "fetched_at"]


def deduplicate_snapshots(submissions: DataFrame) -> DataFrame:
    return submissions.dropDuplicates(SNAPSHOT_KEY)


def get_earliest_snapshots(submissions: DataFrame) -> DataFrame:
    """Return the earliest snapshot of each post."""
    return first_per_key(submissions, ["post_id"], ["fetched_at"])


def get_earliest_snapshots_bounded(submissions: DataFrame) -> DataFrame:
    """Run :func:`get_earliest_snapshots` with enough partitions to bound the sort size per task.

    The input is measured and repartitioned first. Otherwise each scan task would sort all the text
    in its files just to drop a few rows. Only hot keys, which would skew a partition, are
    deduplicated before repartitioning.
    """
    row_count, size_bytes = measure_rows_and_bytes(submissions)
    min_partitions = min_sort_partitions(size_bytes)
    if min_partitions > 1 and (
        hot_hashes := sample_hot_key_hashes(
            submissions, "post_id", row_count / min_partitions
        )
    ):
        is_hot = xxhash64("post_id").isin(hot_hashes)
        earliest_hot = get_earliest_snapshots(submissions.filter(is_hot))
        submissions = submissions.filter(~is_hot).union(earliest_hot)
    num_partitions = sort_partition_count(submissions.sparkSession, size_bytes)
    return get_earliest_snapshots(submissions.repartition(num_partitions, "post_id"))


def get_latest_snapshots(submissions: DataFrame) -> DataFrame:
    """Return the latest snapshot of each post."""
    return first_per_key(submissions, ["post_id"], [desc("fetched_at")])


def get_deleted_posts(submissions: DataFrame) -> DataFrame:
    """Return each ``post_id`` whose latest snapshot has only a removal notice as its body."""
    return (
        bloom_prefilter(
            submissions, submissions.filter(_is_removal_notice()), "post_id"
        )
        .groupBy("post_id")
        .agg(max_by(_is_removal_notice(), "fetched_at").alias("withdrawn"))
        .filter("withdrawn")
        .select("post_id")
    )


def build_tombstones(submissions: DataFrame) -> DataFrame:
    """Return every ``user_id`` and ``posted_at`` pair seen in any snapshot of a deleted post.

    A post is deleted if its latest snapshot has only a removal notice as its body. Only posts that
    ever had such a body, plus Bloom filter false positives, are shuffled, and never their text.
    """
    is_notice = _is_removal_notice()
    user_id = author_or_deleted("author")
    posted_at = timestamp_seconds("created_utc")
    return (
        bloom_prefilter(submissions, submissions.filter(is_notice), "post_id")
        .groupBy("post_id", user_id.alias("user_id"), posted_at.alias("posted_at"))
        .agg(F.max(struct("fetched_at", is_notice.alias("is_notice"))).alias("last"))
        .withColumn("last", F.max("last").over(Window.partitionBy("post_id")))
        .filter("last.is_notice")
        .select("user_id", "posted_at")
    )


def with_post_key(hits: DataFrame) -> DataFrame:
    """Add ``user_id``, ``posted_at`` and ``pk``, derived from author, creation time and candidate."""
    user_id = author_or_deleted("author")
    posted_at = timestamp_seconds("created_utc")
    pk = post_key(user_id, posted_at, "candidate")
    return hits.withColumns({"pk": pk, "user_id": user_id, "posted_at": posted_at})


def build_live_posts(hits: DataFrame, *also_kept: str) -> DataFrame:
    """Build one unscored post per key, keeping the first by fetch time and then catalog order."""
    order_by = ["fetched_at", "query_ord", "post_id"]
    return _deduplicate_posts(
        hits.withColumn("text", live_text()), order_by, *also_kept
    )


def build_history_posts(hits: DataFrame) -> DataFrame:
    """Build one unscored post per key, keeping the highest-voted and stripping removal notices."""
    return _deduplicate_posts(
        hits.withColumn("text", backfill_text()), [desc("score"), "post_id"]
    )


def build_archive_posts(
    items: DataFrame,
    days: DayRange,
    by_arrival: bool = False,
    also_kept: Sequence[str] = (),
) -> DataFrame:
    """Build one unscored post per key from archive items in a date range, keeping the highest-voted.

    With ``by_arrival``, an earlier response takes precedence over a higher score. Streaming needs
    this because the store is first-write-wins and the result must not depend on batch boundaries.
    """
    is_eligible = (
        col("title").isNotNull()
        & (col("score") > AUTHOR_VOTE)
        & days.holds("created_utc")
    )
    score_order = [desc("score"), "text", *map(desc_nulls_last, also_kept)]
    return _deduplicate_posts(
        items.filter(is_eligible).withColumn("text", backfill_text()),
        ["response_id", *score_order] if by_arrival else score_order,
        *also_kept,
    )


def _is_removal_notice() -> Column:
    return coalesce(col("selftext").isin(*REMOVAL_NOTICES), lit(False))


def _deduplicate_posts(
    hits: DataFrame, order_by: Sequence[ColumnOrName], *extra_cols: str
) -> DataFrame:
    return first_per_key(with_post_key(hits), ["pk"], order_by).select(
        "pk",
        "user_id",
        "posted_at",
        "text",
        col("score").alias("votes"),
        "candidate",
        *extra_cols,
    )
