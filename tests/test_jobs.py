"""Test that batch jobs are idempotent and that a rerun completes an interrupted job."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from hustings.functions.dates import DayRange
from hustings.operators.catalog import build_single_query_catalog
from hustings.plans import backfill, maintenance, quality
from hustings.plans.ingest import ingest
from hustings.session import temporary_settings
from hustings.sinks.post_store import PostStore
from hustings.sinks.quarantine import DuplicateQuarantine, Quarantine
from hustings.sinks.versioned import read_report
from hustings.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_archive_item,
    post,
    make_archive_response,
    collect_sorted_rows,
    make_snapshot,
)

SUMMER = DayRange(date(2024, 6, 1), date(2024, 9, 29))


class SimulatedCrash(Exception):
    pass


def crash_on_call(target, method):
    return mock.patch.object(target, method, side_effect=SimulatedCrash)


@pytest.fixture
def store(spark, tmp_path):
    return PostStore(spark, f"{tmp_path}/store")


def test_live_ingest_keeps_first_snapshot_per_candidate(make_tables, store):
    initial_snapshots = [
        make_snapshot(2, "Ada and Bo are good", score=3),
        make_snapshot(3, "Ada is bad", score=9),
    ]
    ingest(make_tables(submissions=initial_snapshots), store)
    edited_snapshot = make_snapshot(
        2, "Ada and Bo are good", "edited", score=50, fetched="2024-07-09"
    )
    ingest(make_tables(submissions=[edited_snapshot]), store)
    assert collect_sorted_rows(
        store.read().select("pk", "text", "votes", "polarity")
    ) == [
        ("ann_2024-06-29 10:00:00_Ada", "Ada and Bo are good", 3, 0.4404),
        ("ann_2024-06-29 10:00:00_Bo", "Ada and Bo are good", 3, 0.4404),
    ]


def test_backfill_keeps_top_voted_post_per_key_and_drops_unvoted_posts(
    make_tables, store
):
    items = [
        make_archive_item("low"),
        make_archive_item("top", "[removed]", score=9),
        make_archive_item("own", author="bob", score=1),
    ]
    tables = make_tables(
        archive_responses=[
            make_archive_response(1, "<html>"),
            make_archive_response(2, items),
        ]
    )
    for _ in range(2):
        backfill.backfill_from_archive(tables, store, SUMMER)
    assert collect_sorted_rows(store.read().select("text", "votes")) == [("top", 9)]


def test_single_query_backfill_handles_overlapping_date_ranges(
    spark, make_tables, store
):
    rows = [
        make_snapshot(day, "Cy speaks", at=f"2024-06-0{day} 12:00") for day in (1, 3, 4)
    ]
    tables = make_tables(submissions=rows)
    catalog = build_single_query_catalog(spark, "cy", "Cy")
    for start_day, end_day in [(3, 4), (1, 3)]:
        day_range = DayRange(date(2024, 6, start_day), date(2024, 6, end_day))
        report_df = backfill.backfill_from_history(tables, store, day_range, catalog)
    expected_keys = [(f"ann_2024-06-0{day} 12:00:00_Cy",) for day in (1, 3, 4)]
    assert collect_sorted_rows(store.read().select("pk")) == expected_keys
    assert collect_sorted_rows(report_df) == [
        (day, date(2024, 6, day), date(2024, 6, day + 1), hits)
        for day, hits in [(1, 1), (2, 0), (3, 1)]
    ]


def test_bad_responses_are_quarantined_once_and_raise_in_strict_mode(
    spark, make_tables, tmp_path
):
    tables = make_tables(
        archive_responses=[
            make_archive_response(1, '{"data": ['),
            make_archive_response(2, []),
        ]
    )
    quarantine = Quarantine(spark, str(tmp_path))
    report_df = backfill.quarantine_responses(tables, quarantine)
    assert collect_sorted_rows(report_df.select("response_id", "recovered")) == [
        (1, True)
    ]
    with pytest.raises(
        backfill.BadResponseError, match="response 1 cannot be used: malformed"
    ):
        backfill.quarantine_responses(tables, quarantine, strict=True)
    assert collect_sorted_rows(quarantine.read().select("body", "reason")) == [
        ('{"data": [', "malformed")
    ]


def test_evaluate_scorer_reads_csv_and_writes_roc_curve(spark, make_tables, tmp_path):
    csv_path = tmp_path / "labels.csv"
    lines = [
        "n,text,label",
        '1,"good,\nso ""good""",Positive',
        "2,bad,Negative",
        "3,end,",
    ]
    csv_path.write_text("\r\n".join(lines), newline="")
    tables = make_tables().relocated("labelled_posts", str(csv_path))
    assert tables.labelled_posts.first().text == 'good,\nso "good"'
    metrics_df = quality.evaluate_scorer(tables, f"{tmp_path}/report")
    assert collect_sorted_rows(metrics_df) == [(2, 1.0, 1.0, 1.0, 0.0, 1.0)]
    roc_df = read_report(spark, f"{tmp_path}/report/roc_points").select("fpr", "tpr")
    assert collect_sorted_rows(roc_df) == [(0, 0), (0, 1), (1, 1)]


def test_rewrite_file_count_is_bounded_by_tasks_plus_month_partitions(
    spark, sample_dir, store
):
    tables = Tables(spark, sample_dir)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with temporary_settings(spark, settings):
        for write in (
            lambda: store.load(tables.stored_posts.repartition(32)),
            lambda: maintenance.rescore_store(store, tables.word_lists),
            lambda: maintenance.refresh_votes(store, tables.submissions),
        ):
            write()
            files = store.read().inputFiles()
            assert len(files) <= 4 + len({Path(file).parent for file in files})


def test_compaction_respects_target_file_size_and_deletes_only_current_run_files(
    spark, sample_dir, store, tmp_path
):
    posts_df = Tables(spark, sample_dir).stored_posts
    for bucket in range(3):
        store.append(posts_df.filter(f"pmod(hash(pk), 3) = {bucket}"))
    first_result = maintenance.compact_store(store, file_bytes=1 << 30)
    assert (
        first_result.files_before > 2 * first_result.files_after
        and first_result.obsolete == []
    )
    assert first_result.rows_before == first_result.rows_after == posts_df.count()

    second_result = maintenance.compact_store(
        PostStore(spark, f"{tmp_path}/store"), file_bytes=20_000
    )
    assert second_result.files_after > 2 * first_result.files_after
    assert second_result.obsolete == [f"{tmp_path}/store/snapshot=2"]
    assert_same_rows(store.read(), posts_df)


def test_repair_recovers_from_crash_and_is_idempotent(
    spark, make_tables, store, tmp_path
):
    canonical_pk = "ann_2024-06-29 10:00:00_Ada"
    timestamp_suffix = "_2024-06-29 10:00:00"
    tables = make_tables(
        stored_posts=[
            post(pk=canonical_pk, votes=1),
            post(" ADA", pk="a", votes=2),
            post(
                None,
                None,
                user_id=None,
                pk=f"b_2023-02-29 10:00:00{timestamp_suffix}.25_bo ",
                votes=3,
            ),
            post("ada", None, pk="unreadable", votes=4),
        ]
    )
    quarantine = DuplicateQuarantine(spark, f"{tmp_path}/duplicates")
    store.load(tables.stored_posts)
    with crash_on_call(store, "rewrite"), pytest.raises(SimulatedCrash):
        maintenance.repair_store(store, tables.catalog, quarantine)
    assert store.read().count() == 4
    for _ in range(2):
        repaired_df = maintenance.repair_store(store, tables.catalog, quarantine)
        assert collect_sorted_rows(repaired_df.select("votes", "pk", "candidate")) == [
            (1, canonical_pk, "Ada"),
            (3, f"b_2023-02-29 10:00:00{timestamp_suffix}_Bo", "Bo"),
            (4, "unreadable", "ada"),
        ]
    assert collect_sorted_rows(
        quarantine.read().select("pk", "candidate", "kept_pk")
    ) == [("a", " ADA", canonical_pk)]
