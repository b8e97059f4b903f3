"""Streaming versions of the batch jobs, reading from their landing folders.

The post store holds the state for these streams. It skips existing keys, so replaying a batch
after a restart is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, unix_millis
from pyspark.sql.streaming import StreamingQuery

from hustings.functions.dates import DayRange
from hustings.functions.keys import author_or_deleted
from hustings.operators.approval import day_tallies
from hustings.operators.lookup import bloom_prefilter
from hustings.operators.posts import build_archive_posts
from hustings.operators.summary import summary_rows
from hustings.plans.ingest import ingest_batch, score_and_store
from hustings.plans.publish import publish_store
from hustings.sinks.dashboard import Dashboard
from hustings.sinks.post_store import PostStore
from hustings.sinks.quarantine import Quarantine
from hustings.sinks.search_index import SearchIndex
from hustings.sinks.sightings import SnapshotStore
from hustings.sources.archive import parse_archive_items, with_failure_reason
from hustings.sources.tables import Tables
from hustings.streaming.runner import Schedule, for_each_batch


def start_ingest(
    tables: Tables,
    store: PostStore,
    schedule: Schedule,
    dashboard: Dashboard | None = None,
) -> StreamingQuery:
    """Stream submissions into the store, and publish the summary if ``dashboard`` is given."""

    def process_batch(batch: DataFrame) -> None:
        submissions = (
            _with_deferred_key_conflicts(batch, tables)
            if schedule.batch_bytes
            else batch
        )
        metrics = ingest_batch(submissions.drop("landed"), tables, store)
        if dashboard:
            publish_store(store, dashboard, figures={"landed": metrics})

    stream = tables.stream("submissions", schedule.batch_bytes).withColumn(
        "landed", _file_modified_millis()
    )
    return for_each_batch(stream, process_batch, schedule)


def start_archive_backfill(
    tables: Tables,
    store: PostStore,
    quarantine: Quarantine,
    days: DayRange,
    schedule: Schedule,
) -> StreamingQuery:
    """Stream posts from archive responses into the store, and quarantine invalid responses."""

    def process_batch(responses: DataFrame) -> None:
        quarantine.add(with_failure_reason(responses))
        posts = build_archive_posts(
            parse_archive_items(responses), days, by_arrival=True
        )
        score_and_store(posts, tables, store)

    responses = tables.stream("archive_responses", schedule.batch_bytes)
    return for_each_batch(responses, process_batch, schedule)


def start_indexing(
    tables: Tables,
    index: SearchIndex,
    schedule: Schedule,
    snapshot_store: SnapshotStore | None = None,
) -> StreamingQuery:
    """Stream submissions into the search index, and into ``snapshot_store`` if given.

    Both sinks skip existing records, so no other state is needed. Snapshots are written first, so
    the text of every search hit is available even if the job stops mid-batch.
    """

    def process_batch(batch: DataFrame) -> None:
        if snapshot_store:
            snapshot_store.add(batch)
        index.extend(batch)

    return for_each_batch(
        tables.stream("submissions", schedule.batch_bytes), process_batch, schedule
    )


def start_summary_refresh(
    tables: Tables, dashboard: Dashboard, schedule: Schedule
) -> StreamingQuery:
    """Publish the summary of all scored posts received so far after each micro-batch.

    The state holds one aggregate row per candidate and day, so no post is read twice.
    """
    return for_each_batch(
        day_tallies(tables.stream("stored_posts", schedule.batch_bytes)),
        lambda tallies: dashboard.publish(summary_rows(tallies)),
        schedule,
        output_mode="complete",
    )


def _with_deferred_key_conflicts(batch: DataFrame, tables: Tables) -> DataFrame:
    """Return the batch plus snapshots in deferred files that could take precedence for its keys.

    A byte limit can split one fetch's files across batches. The store is first-write-wins, so
    conflicting rows must be deduplicated together. Reprocessing them in their own batch is a no-op.
    """
    fetched_micros = unix_micros("fetched_at")
    min_landed_millis, max_fetched_micros = batch.agg(
        F.min("landed"), F.max(fetched_micros)
    ).first()
    if min_landed_millis is None:
        return batch
    pending = tables.submissions.filter(_file_modified_millis() >= min_landed_millis)
    eligible = pending.filter(
        col("fetched_at") <= timestamp_micros(lit(max_fetched_micros))
    )
    return bloom_prefilter(eligible, batch, author_or_deleted("author"), "created_utc")


def _file_modified_millis() -> Column:
    return unix_millis("_metadata.file_modification_time")
