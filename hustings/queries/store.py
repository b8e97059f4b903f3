"""Batch job entry points, each run against a new store and dashboard, and post store audits."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from hustings.analytics import audits, coverage
from hustings.analytics.revisions import revision_history
from hustings.figures import SourceMetrics
from hustings.operators.search import LIVE_SEARCH_LIMIT
from hustings.plans import backfill, end_to_end, maintenance, publish, quality
from hustings.plans.erasure import erase_and_publish
from hustings.plans.ingest import ingest, ingest_batch, ingest_from_index
from hustings.queries.campaign import BACKFILL_DAYS
from hustings.scratch import new_scratch_path
from hustings.sinks.catalog import quote_literal
from hustings.sinks.dashboard import Dashboard
from hustings.sinks.database import DatabaseTable
from hustings.sinks.marks import ErasureMarkers
from hustings.sinks.post_store import TARGET_FILE_BYTES, PostStore
from hustings.sinks.quarantine import DuplicateQuarantine
from hustings.sinks.search_index import SearchIndex
from hustings.sinks.sightings import SnapshotStore
from hustings.sinks.versioned import write_report
from hustings.sinks.views import define_views
from hustings.sources.tables import TableSource, Tables
from hustings.streaming.replay import split_by_fetch_time, split_by_hash

# One day of appends when the job runs every three hours.
_NUM_APPENDS = 8


def create_seeded_store(tables: Tables) -> PostStore:
    """Create a post store seeded with the posts from previous runs."""
    store = PostStore(tables.spark, new_scratch_path(tables.spark, "store"))
    store.create()
    store.load(tables.stored_posts)
    return store


def create_dashboard(
    spark: SparkSession, database: DatabaseTable | None = None
) -> Dashboard:
    return Dashboard(spark, new_scratch_path(spark, "dashboard"), database)


def create_post_store(spark: SparkSession, data: TableSource) -> DataFrame:
    """Create the post store and load historical posts, then repeat both to exercise idempotency."""
    tables = Tables.of(spark, data)
    store = create_seeded_store(tables)
    store.create()
    store.load(tables.stored_posts)
    return store.read()


def live_ingest(
    spark: SparkSession, data: TableSource, newest: int | None = None
) -> DataFrame:
    """Ingest landed posts that mention a candidate and return the store's contents."""
    tables = Tables.of(spark, data)
    store = create_seeded_store(tables)
    ingest(tables, store, newest)
    return store.read()


def capped_live_ingest(spark: SparkSession, data: TableSource) -> DataFrame:
    """Ingest one live search poll (250 newest posts per query) and return the store's contents."""
    return live_ingest(spark, data, LIVE_SEARCH_LIMIT)


def indexed_live_ingest(spark: SparkSession, data: TableSource) -> DataFrame:
    """Run the capped ingest on an inverted index, reading post text from the snapshot store."""
    tables = Tables.of(spark, data)
    index = SearchIndex(spark, new_scratch_path(spark, "index"))
    snapshots = SnapshotStore(spark, new_scratch_path(spark, "sightings"))
    store = create_seeded_store(tables)
    snapshots.add(tables.submissions)
    index.extend(tables.submissions)
    snapshot_tables = tables.relocated("submissions", snapshots.uri)
    ingest_from_index(index, snapshot_tables, store, newest=LIVE_SEARCH_LIMIT)
    return store.read()


def ingest_with_key_table(spark: SparkSession, data: TableSource) -> DataFrame:
    """Ingest batches, deduplicating via the bucketed key table, and return the store's contents."""
    tables = Tables.of(spark, data)
    store = create_seeded_store(tables)
    for batch in split_by_fetch_time(tables.submissions):
        store.keys.update()
        ingest_batch(batch, tables, store)
    return store.read()


def archive_backfill(spark: SparkSession, data: TableSource) -> DataFrame:
    """Backfill the date range from archive responses and return the store's contents."""
    tables = Tables.of(spark, data)
    store = create_seeded_store(tables)
    backfill.backfill_from_archive(tables, store, BACKFILL_DAYS)
    return store.read()


def history_backfill(spark: SparkSession, data: TableSource) -> DataFrame:
    """Backfill the top landed posts per query and day and return the store's contents."""
    tables = Tables.of(spark, data)
    store = create_seeded_store(tables)
    backfill.backfill_from_history(tables, store, BACKFILL_DAYS)
    return store.read()


def refresh_summary(spark: SparkSession, data: TableSource) -> DataFrame:
    """Rebuild the daily, weekly and monthly approval serving table from the stored posts."""
    dashboard = create_dashboard(spark)
    publish.refresh_summary(Tables.of(spark, data).stored_posts, dashboard)
    return dashboard.summary.read()


def publish_summary_to_database(
    spark: SparkSession, data: TableSource, database: DatabaseTable | None = None
) -> DataFrame:
    """Publish the summary to a database table twice, so the second write overwrites the first.

    Defaults to an embedded in-memory database visible only to this process, which works in local
    mode. On a cluster, pass a ``database`` that the executors can reach.
    """
    dashboard = create_dashboard(
        spark, database or create_embedded_serving_table(spark)
    )
    for _ in range(2):
        publish.refresh_summary(Tables.of(spark, data).stored_posts, dashboard)
    return dashboard.summary.read()


def create_embedded_serving_table(spark: SparkSession) -> DatabaseTable:
    """Return a serving table in a new in-memory Derby database (Derby ships with Spark)."""
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return DatabaseTable(spark, url, "approval_summary")


def ingest_and_publish(spark: SparkSession, data: TableSource) -> DataFrame:
    """Run the main job (ingest landed posts, publish approval) and return the serving table."""
    tables = Tables.of(spark, data)
    dashboard = create_dashboard(spark)
    end_to_end.ingest_and_publish(tables, create_seeded_store(tables), dashboard)
    return dashboard.summary.read()


def rebuild_from_raw(spark: SparkSession, data: TableSource) -> DataFrame:
    """Rebuild the serving table using only landed posts and archive responses."""
    store = PostStore(spark, new_scratch_path(spark, "store"))
    dashboard = create_dashboard(spark)
    end_to_end.rebuild_from_raw(Tables.of(spark, data), store, dashboard, BACKFILL_DAYS)
    return dashboard.summary.read()


def run_figures(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return a rebuild's read, matched and added counts per source, from its success marker."""
    store = PostStore(spark, new_scratch_path(spark, "store"))
    dashboard = create_dashboard(spark)
    end_to_end.rebuild_from_raw(Tables.of(spark, data), store, dashboard, BACKFILL_DAYS)
    rows = [
        (source, *metrics) for source, metrics in dashboard.last_run().figures.items()
    ]
    return spark.createDataFrame(rows, ["source", *SourceMetrics._fields])


def incremental_summary_merge(spark: SparkSession, data: TableSource) -> DataFrame:
    """Upsert only the periods affected by an archive backfill and return the serving table."""
    tables = Tables.of(spark, data)
    dashboard = create_dashboard(spark)
    store = create_seeded_store(tables)
    publish.publish_store(store, dashboard)
    backfill.backfill_from_archive(tables, store, BACKFILL_DAYS)
    return publish.merge_summary(store, dashboard)


def rescore_store(spark: SparkSession, data: TableSource) -> DataFrame:
    """Rescore the store with the current word lists and return each post's old and new opinion."""
    tables = Tables.of(spark, data)
    return maintenance.rescore_store(create_seeded_store(tables), tables.word_lists)


def refresh_stored_votes(spark: SparkSession, data: TableSource) -> DataFrame:
    """Rewrite the store with each post's latest known votes and return the old and new counts."""
    tables = Tables.of(spark, data)
    return maintenance.refresh_votes(create_seeded_store(tables), tables.submissions)


def erase_deleted_posts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Erase deleted posts, run a backfill that excludes them, and return the store's contents."""
    tables = Tables.of(spark, data)
    markers = ErasureMarkers(spark, new_scratch_path(spark, "marks"))
    store = create_seeded_store(tables)
    erasure = erase_and_publish(
        tables, store, markers, create_dashboard(spark), BACKFILL_DAYS
    )
    logging.getLogger(__name__).info("%s", erasure)
    return store.read()


def persistent_approval_views(spark: SparkSession, data: TableSource) -> DataFrame:
    """Query the persistent ``all_time_frames`` view from a new session after a backfill."""
    tables = Tables.of(spark, data)
    database = _create_database(spark)
    store = create_seeded_store(tables)
    define_views(store, database)
    backfill.backfill_from_archive(tables, store, BACKFILL_DAYS)
    return spark.newSession().sql(f"SELECT * FROM {database}.all_time_frames")


def date_range_approval(spark: SparkSession, data: TableSource) -> DataFrame:
    """Query the persistent daily approval view for the backfill range, pruning other dates."""
    database = _create_database(spark)
    define_views(create_seeded_store(Tables.of(spark, data)), database)
    return spark.newSession().sql(
        f"SELECT * FROM {database}.daily_approval WHERE date BETWEEN ? AND ?",
        [str(BACKFILL_DAYS.first), str(BACKFILL_DAYS.last)],
    )


def republish_serving_table(spark: SparkSession, data: TableSource) -> DataFrame:
    """Republish the serving table with the latest votes and query it by name from a new session."""
    tables = Tables.of(spark, data)
    name = f"{_create_database(spark)}.approval_summary"
    store = create_seeded_store(tables)
    dashboard = Dashboard(
        spark, new_scratch_path(spark, "dashboard"), name=name, keep=0
    )
    publish.publish_store(store, dashboard)
    publish.republish(store, tables.submissions, dashboard)
    return spark.newSession().sql(f"SELECT * FROM {name}")


def compact_post_store(
    spark: SparkSession, data: TableSource, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files left by repeated appends and return the store's contents."""
    store = PostStore(spark, new_scratch_path(spark, "store"))
    for posts in split_by_hash(
        Tables.of(spark, data).stored_posts, ["pk"], _NUM_APPENDS
    ):
        store.append(posts)
    logging.getLogger(__name__).info("%s", maintenance.compact_store(store, file_bytes))
    return store.read()


def repair_post_store(spark: SparkSession, data: TableSource) -> DataFrame:
    """Repair fields, candidates and keys, quarantine duplicates, and return posts with old keys."""
    tables = Tables.of(spark, data)
    quarantine = DuplicateQuarantine(spark, new_scratch_path(spark, "duplicates"))
    return maintenance.repair_store(
        create_seeded_store(tables), tables.catalog, quarantine
    )


def approval_revision_history(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return every revision of each candidate's daily approval, with its validity interval."""
    tables = Tables.of(spark, data)
    history = revision_history(tables.submissions, tables.catalog, tables.word_lists)
    return write_report(history, new_scratch_path(spark, "revisions"))


def validate_post_store(spark: SparkSession, data: TableSource) -> DataFrame:
    """Report posts with missing fields, mismatched keys, unknown candidates or removal notices."""
    tables = Tables.of(spark, data)
    report_path = new_scratch_path(spark, "findings")
    return quality.validate_store(tables.stored_posts, tables.catalog, report_path)


def store_gap_ranges(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each candidate's date ranges that have no stored posts and need a backfill."""
    tables = Tables.of(spark, data)
    return coverage.find_store_gaps(tables.stored_posts, tables.catalog)


def publish_delay_by_day(spark: SparkSession, data: TableSource) -> DataFrame:
    """Report daily post-to-dashboard latency against the three-hour SLA."""
    tables = Tables.of(spark, data)
    return audits.publish_delay(tables.submissions, tables.job_runs)


def _create_database(spark: SparkSession) -> str:
    name = f"hustings_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {quote_literal(new_scratch_path(spark, 'database'))}"
    )
    return name
