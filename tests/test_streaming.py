"""Streaming tests for mid-batch failures, checkpoint recovery and late-arriving posts."""

import uuid
from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hustings.functions.dates import DayRange
from hustings.queries.store_sql import LIVE_INGEST
from hustings.sinks.post_store import PostStore
from hustings.sinks.quarantine import Quarantine
from hustings.sinks.versioned import VersionedTable
from hustings.sources.tables import Tables
from hustings.streaming import jobs, monitors
from hustings.streaming.runner import Schedule
from tests.support import (
    arrow_table,
    assert_same_rows,
    make_archive_item,
    make_archive_response,
    collect_sorted_rows,
    run_sql,
    make_snapshot,
)


class Landing:
    """A landing directory that receives one table's rows as Parquet files."""

    def __init__(self, tables, name, folder):
        folder.mkdir()
        self.tables = tables.relocated(name, str(folder))
        self._name = name
        self._folder = folder

    def receive(self, *rows):
        table = arrow_table(self._name, list(rows))
        pq.write_table(table, self._folder / f"{uuid.uuid4()}.parquet")


@pytest.fixture
def landing_of(make_tables, tmp_path):
    return lambda name: Landing(make_tables(), name, tmp_path / "landing")


@pytest.fixture
def schedule(tmp_path):
    return Schedule(f"{tmp_path}/checkpoint")


def run_with_crash_after(target, method_name, start_query):
    """Run a stream that fails after ``method_name`` returns, before the checkpoint commit."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(target, method_name, call_then_fail):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            start_query().awaitTermination()


def test_replayed_response_batch_is_stored_and_quarantined_exactly_once(
    spark, landing_of, schedule, tmp_path
):
    landing = landing_of("archive_responses")
    date_range = DayRange(date(2024, 6, 1), date(2024, 6, 30))
    store = PostStore(spark, f"{tmp_path}/store")
    quarantine = Quarantine(spark, f"{tmp_path}/bad")

    def start_backfill():
        return jobs.start_archive_backfill(
            landing.tables, store, quarantine, date_range, schedule
        )

    first_item = make_archive_item("first")
    top_scoring_item = make_archive_item("best", score=9)
    landing.receive(
        make_archive_response(1, None),
        make_archive_response(2, [first_item]),
        make_archive_response(3, [top_scoring_item]),
    )
    run_with_crash_after(store, "append", start_backfill)
    start_backfill().awaitTermination()
    assert collect_sorted_rows(store.read().select("text")) == [("first",)]
    assert collect_sorted_rows(quarantine.read().select("response_id", "reason")) == [
        (1, "no_body")
    ]


def test_monitor_preserves_state_across_replay_and_compaction(
    landing_of, schedule, tmp_path
):
    landing = landing_of("submissions")
    tracker = monitors.vote_tracker(
        landing.tables.stream("submissions"), f"{tmp_path}/votes"
    )
    latest_snapshot = make_snapshot(1, "x", score=40, fetched="2024-08-01")
    landing.receive(latest_snapshot, make_snapshot(2, "y", score=1))
    run_with_crash_after(VersionedTable, "append", lambda: tracker.start(schedule))
    tracker.compact()
    landing.receive(latest_snapshot, make_snapshot(1, "x", score=3))
    tracker.start(schedule).awaitTermination()
    tracked_df = tracker.read().select("post_id", "sightings", "missed_votes")
    assert collect_sorted_rows(tracked_df) == [(1, 2, 37), (2, 1, 0)]


def test_interval_triggered_stream_stays_active_and_preserves_session_config(
    spark, landing_of, tmp_path
):
    landing = landing_of("submissions")
    original_conf = spark.conf.getAll
    submissions_df = landing.tables.stream("submissions")
    monitor = monitors.new_keys(
        submissions_df, landing.tables.catalog, f"{tmp_path}/keys"
    )
    landing.receive(make_snapshot(1, "Ada"), make_snapshot(2, "Ada again"))
    query = monitor.start(Schedule(f"{tmp_path}/checkpoint", every="1 second"))
    try:
        query.processAllAvailable()
        assert query.isActive and spark.conf.getAll == original_conf
    finally:
        query.stop()
    assert collect_sorted_rows(monitor.read().select("pk")) == [
        ("ann_2024-06-29 10:00:00_Ada",)
    ]


def test_backlog_ingested_in_bounded_batches_matches_reference_sql(
    spark, awkward_dir, tmp_path
):
    # Each fetch spans all three files, and the byte limit allows one file per micro-batch.
    landing_path = f"{tmp_path}/landing"
    source_tables = Tables(spark, awkward_dir)
    source_tables.submissions.repartition(3).write.parquet(landing_path)
    store = PostStore(spark, f"{tmp_path}/store")
    store.load(source_tables.stored_posts)
    bounded_schedule = Schedule(f"{tmp_path}/checkpoint", batch_bytes=1)
    query = jobs.start_ingest(
        source_tables.relocated("submissions", landing_path), store, bounded_schedule
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_same_rows(store.read(), run_sql(LIVE_INGEST, awkward_dir))
