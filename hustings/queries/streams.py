"""Streaming job entry points. Each replays a full table in batches, restarting between batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hustings.queries.campaign import BACKFILL_DAYS
from hustings.queries.store import create_dashboard, create_seeded_store
from hustings.scratch import new_scratch_path
from hustings.sinks.quarantine import Quarantine
from hustings.sinks.search_index import SearchIndex
from hustings.sources.tables import TableSource, Tables
from hustings.streaming import jobs, monitors
from hustings.streaming.replay import (
    Replay,
    split_by_fetch_time,
    split_by_range,
    split_by_hash,
)


def stream_ingest(spark: SparkSession, data: TableSource) -> DataFrame:
    """Match, score and append a stream of landed posts, then return the store's contents."""
    tables = Tables.of(spark, data)
    store = create_seeded_store(tables)
    with _replay_snapshots_in_order(tables) as replay:
        replay.run(lambda schedule: jobs.start_ingest(replay.tables, store, schedule))
    return store.read()


def stream_ingest_and_publish(spark: SparkSession, data: TableSource) -> DataFrame:
    """Ingest and publish each micro-batch of landed posts, then return the serving table."""
    tables = Tables.of(spark, data)
    dashboard = create_dashboard(spark)
    store = create_seeded_store(tables)
    with _replay_snapshots_in_order(tables) as replay:
        replay.run(
            lambda schedule: jobs.start_ingest(
                replay.tables, store, schedule, dashboard
            )
        )
    return dashboard.summary.read()


def stream_search_index(spark: SparkSession, data: TableSource) -> DataFrame:
    """Build the inverted index from a stream of out-of-order post snapshots."""
    index = SearchIndex(spark, new_scratch_path(spark, "index"))
    with _replay_snapshots_out_of_order(Tables.of(spark, data)) as replay:
        replay.run(lambda schedule: jobs.start_indexing(replay.tables, index, schedule))
    return index.read()


def stream_archive_backfill(spark: SparkSession, data: TableSource) -> DataFrame:
    """Backfill the store from a stream of archive responses, quarantining invalid ones."""
    tables = Tables.of(spark, data)
    store = create_seeded_store(tables)
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    batches = split_by_range(tables.archive_responses, col("response_id"))
    with Replay(tables, "archive_responses", batches) as replay:
        replay.run(
            lambda schedule: jobs.start_archive_backfill(
                replay.tables, store, quarantine, BACKFILL_DAYS, schedule
            )
        )
    return store.read()


def stream_summary_refresh(spark: SparkSession, data: TableSource) -> DataFrame:
    """Update the serving table for each scored post's day, week and month, however late it is."""
    dashboard = create_dashboard(spark)
    with _replay_posts_out_of_order(Tables.of(spark, data)) as replay:
        replay.run(
            lambda schedule: jobs.start_summary_refresh(
                replay.tables, dashboard, schedule
            )
        )
    return dashboard.summary.read()


def stream_new_keys(spark: SparkSession, data: TableSource) -> DataFrame:
    """Emit each (author, second, candidate) key exactly once, despite late or duplicate data."""
    tables = Tables.of(spark, data)
    return _run_stream(
        _replay_snapshots_out_of_order(tables),
        lambda snapshots, path: monitors.new_keys(snapshots, tables.catalog, path),
    )


def stream_mention_counts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count distinct posts per candidate in three-hour tumbling windows."""
    tables = Tables.of(spark, data)
    return _run_stream(
        _replay_snapshots_out_of_order(tables),
        lambda snapshots, path: monitors.mention_counts(
            snapshots, tables.catalog, path
        ),
    )


def stream_sliding_approval(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute each candidate's approval over a 24-hour window that slides every three hours."""
    return _run_stream(
        _replay_posts_out_of_order(Tables.of(spark, data)), monitors.sliding_approval
    )


def stream_vote_tracker(spark: SparkSession, data: TableSource) -> DataFrame:
    """Track each post's score in its first and last snapshots, and the votes gained in between."""
    return _run_stream(
        _replay_snapshots_out_of_order(Tables.of(spark, data)), monitors.vote_tracker
    )


def _replay_snapshots_in_order(tables: Tables) -> Replay:
    batches = split_by_fetch_time(tables.submissions)
    return Replay(tables, "submissions", batches)


def _replay_snapshots_out_of_order(tables: Tables) -> Replay:
    batches = split_by_hash(tables.submissions, ["post_id", "fetched_at"])
    return Replay(tables, "submissions", batches)


def _replay_posts_out_of_order(tables: Tables) -> Replay:
    return Replay(tables, "stored_posts", split_by_hash(tables.stored_posts, ["pk"]))


def _run_stream(
    replay: Replay,
    build_stream: Callable[
        [DataFrame, str], monitors.AppendStream | monitors.UpsertStream
    ],
) -> DataFrame:
    with replay:
        output = build_stream(
            replay.stream(), new_scratch_path(replay.tables.spark, "monitor")
        )
        replay.run(output.start)
    return output.read()
