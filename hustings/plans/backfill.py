"""Backfill jobs that load the posts live ingest missed in a date range."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hustings.analytics.coverage import count_hits_per_day, find_failed_requests
from hustings.figures import SourceMetrics, RowCounter
from hustings.functions.dates import DayRange
from hustings.operators.posts import build_archive_posts, build_history_posts
from hustings.operators.search import (
    ARCHIVE_DAY_LIMIT,
    get_top_hits_per_day,
    with_content,
)
from hustings.plans.ingest import score_and_store
from hustings.scratch import Workspace, materialize
from hustings.sinks.post_store import PostStore
from hustings.sinks.quarantine import Quarantine
from hustings.sources.archive import parse_archive_items, with_failure_reason
from hustings.sources.tables import Tables


class BadResponseError(ValueError):
    """Raised in strict mode when an archive response is invalid."""


def backfill_from_archive(
    tables: Tables, store: PostStore, days: DayRange
) -> SourceMetrics:
    """Store the upvoted posts within ``days`` from archive responses, skipping invalid ones."""
    input_counter = RowCounter(tables.archive_responses)
    item_counter = RowCounter(parse_archive_items(input_counter.rows))
    metrics = score_and_store(
        build_archive_posts(item_counter.rows, days), tables, store
    )
    return metrics._replace(rows_read=input_counter.total(), hits=item_counter.total())


def backfill_from_history(
    tables: Tables,
    store: PostStore,
    days: DayRange,
    catalog: DataFrame | None = None,
    daily_limit: int = ARCHIVE_DAY_LIMIT,
) -> DataFrame:
    """Store the top-voted landed posts per query and day.

    ``catalog`` overrides the default catalog, for example with a single query. Returns a report of
    the numbered day windows and their hit counts.
    """
    catalog = tables.catalog if catalog is None else catalog
    with Workspace(tables.spark, "backfill") as workspace:
        submissions = tables.submissions_for(days)
        hits = workspace.save(
            get_top_hits_per_day(submissions, catalog, days, daily_limit)
        )
        in_range = submissions.filter(days.holds("created_utc"))
        score_and_store(
            build_history_posts(with_content(hits, in_range)), tables, store
        )
        return materialize(count_hits_per_day(hits, days), "day-windows")


def quarantine_responses(
    tables: Tables, quarantine: Quarantine, strict: bool = False
) -> DataFrame:
    """Quarantine invalid archive responses and return the requests that remain unfulfilled.

    With ``strict``, raise :class:`BadResponseError` after quarantining if any response is invalid.
    """
    body_if_invalid = when(col("reason").isNotNull(), col("body"))
    checked_responses = with_failure_reason(tables.archive_responses).withColumn(
        "body", body_if_invalid
    )
    with Workspace(tables.spark, "verdicts") as workspace:
        validation_results = workspace.save(checked_responses)
        quarantine.add(validation_results)
        if strict and (
            invalid := validation_results.filter("reason IS NOT NULL")
            .drop("body")
            .first()
        ):
            raise BadResponseError(
                f"response {invalid.response_id} cannot be used: {invalid.reason}"
            )
        return materialize(find_failed_requests(validation_results), "failed-requests")
