"""Queries over archive service responses: parsed posts, failures and coverage."""

from pyspark.sql import DataFrame, SparkSession

from hustings.analytics import coverage
from hustings.analytics.fields import approval_by_fields, profile_json_fields
from hustings.plans.backfill import quarantine_responses
from hustings.queries.campaign import BACKFILL_DAYS
from hustings.scratch import new_scratch_path
from hustings.sinks.quarantine import Quarantine
from hustings.sinks.versioned import write_report
from hustings.sources.archive import ExtraField, parse_archive_items
from hustings.sources.tables import TableSource, Tables


def parse_archive_responses(spark: SparkSession, data: TableSource) -> DataFrame:
    """Parse archive responses into one typed row per post, skipping invalid responses."""
    return parse_archive_items(Tables.of(spark, data).archive_responses)


def archive_field_inventory(spark: SparkSession, data: TableSource) -> DataFrame:
    """Profile the types and counts of all archive post fields, including nested ones."""
    inventory = profile_json_fields(Tables.of(spark, data).archive_responses)
    return write_report(inventory, new_scratch_path(spark, "inventory"))


def approval_by_forum(spark: SparkSession, data: TableSource) -> DataFrame:
    """Aggregate approval and comment counts by candidate and forum (an archive-only field)."""
    tables = Tables.of(spark, data)
    group_fields = {"forum": ExtraField("forum")}
    sum_fields = {"comments": ExtraField("num_comments", "BIGINT")}
    responses = tables.archive_responses
    return approval_by_fields(
        responses, tables.word_lists, BACKFILL_DAYS, group_fields, sum_fields
    )


def quarantine_bad_responses(
    spark: SparkSession, data: TableSource, strict: bool = False
) -> DataFrame:
    """Quarantine invalid responses with a reason and report which requests need a retry."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    return quarantine_responses(Tables.of(spark, data), quarantine, strict)


def rank_archive_posts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Rank all distinct upvoted archive posts by descending score, then oldest first."""
    return coverage.ranked_archive_posts(parse_archive_responses(spark, data))


def backfill_coverage(spark: SparkSession, data: TableSource) -> DataFrame:
    """Report the archive request status per query and day: missing, failed, empty or ok."""
    return coverage.archive_coverage(
        Tables.of(spark, data).archive_responses, BACKFILL_DAYS
    )


def combine_live_and_archive(spark: SparkSession, data: TableSource) -> DataFrame:
    """Union live and archive posts, collapsing exact duplicates and counting rows per source."""
    items = parse_archive_responses(spark, data)
    return coverage.merge_post_sources(Tables.of(spark, data).submissions, items)


def store_archive_reconciliation(spark: SparkSession, data: TableSource) -> DataFrame:
    """Reconcile posts and vote counts between the store and the archive, per candidate and day."""
    items = parse_archive_responses(spark, data)
    return coverage.reconcile_store_with_archive(
        Tables.of(spark, data).stored_posts, items, BACKFILL_DAYS
    )
