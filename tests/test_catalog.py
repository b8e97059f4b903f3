"""Tests that other Spark sessions can query catalog views with plain SQL, without this library."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import expr

from hustings.functions.keys import key_month
from hustings.operators.approval import VIEWS, day_tallies
from hustings.sinks.catalog import register_table_view
from hustings.sinks.post_store import PostStore
from hustings.sinks.versioned import VersionedTable
from hustings.sinks.views import define_views
from hustings.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    generate_scored_posts,
    post,
    collect_sorted_rows,
    collect_scan_metrics,
)


def test_all_views_match_operators_after_append(spark, awkward_dir, tmp_path):
    posts = Tables(spark, awkward_dir).stored_posts
    store = PostStore(spark, str(tmp_path))
    store.load(posts.filter("votes > 2"))
    for _ in range(2):
        define_views(store, "lasting")
    PostStore(spark, str(tmp_path)).load(posts)
    reader_session = spark.newSession()
    for name, view in VIEWS.items():
        actual = reader_session.table(f"lasting.{name}")
        expected = view(day_tallies(posts))
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def year(spark, tmp_path_factory):
    """Load a year of posts and define views over them.

    One post is dated 29 June but has a January key, and another has a null timestamp.
    """
    case_expr = (
        "CASE votes WHEN 7 THEN TIMESTAMP '2024-06-29 23:59:59Z' WHEN 8 THEN NULL"
    )
    posts = generate_scored_posts(spark, 0, 36_600).withColumn(
        "posted_at", expr(f"{case_expr} ELSE posted_at END")
    )
    store = PostStore(spark, tmp_path_factory.mktemp("year"))
    store.load(posts)
    define_views(store, "year")
    return posts


@pytest.mark.parametrize(
    ("view", "condition", "opened_months", "read_months"),
    [
        ("daily_opinion", "date = '2024-06-29'", 1, 1),
        ("daily_shares", "date = '2024-06-29'", 1, 1),
        ("daily_approval", "date = '2024-06-29'", 1, 1),
        ("daily_approval", "date >= '2024-12-25'", 1, 1),
        ("daily_approval", "date BETWEEN '2024-02-25' AND '2024-03-02'", 2, 2),
        ("daily_approval", "date IN ('2024-01-31', '2024-10-01')", 2, 2),
        ("daily_shares", "year(date) = 2024 AND quarter(date) = 2", 3, 3),
        ("weekly_approval", "start_of_week = '2024-06-30'", 2, 2),
        ("weekly_approval", "start_of_week < '2024-01-29'", 2, 2),
        ("monthly_approval", "month_year >= '2024-11-01'", 2, 2),
        ("all_time_frames", "date = '2024-09-01'", 3, 3),
        ("all_time_frames", "date >= '2024-12-01'", 3, 3),
    ],
)
def test_date_filter_prunes_month_partitions(
    spark, year, view, condition, opened_months, read_months
):
    actual = spark.newSession().sql(f"SELECT * FROM year.{view} WHERE {condition}")
    files_scanned, rows_scanned = collect_scan_metrics(actual)
    assert files_scanned <= opened_months and 0 < rows_scanned <= 3_101 * read_months
    assert_same_rows(actual, VIEWS[view](day_tallies(year)).filter(condition))


def test_all_time_frames_shares_one_scan_for_weekly_and_monthly_rollups(spark, year):
    assert (
        collect_scan_metrics(spark.table("year.all_time_frames")).rows
        <= 2 * year.count()
    )


def test_posts_at_and_outside_calendar_bounds_are_counted_once(
    spark, make_tables, tmp_path
):
    days = ["1969-07-20", "1999-12-31", "2000-01-01", "2099-12-31", "2100-01-01", None]
    posts = make_tables(stored_posts=[post(at=day) for day in days]).stored_posts
    store = PostStore(spark, tmp_path)
    store.load(posts)
    define_views(store, "ages")
    for name in ("daily_opinion", "all_time_frames"):
        for condition in ("true", "date >= '2099-12-27'"):
            actual = spark.table(f"ages.{name}")
            expected = VIEWS[name](day_tallies(posts))
            assert_same_rows(actual.filter(condition), expected.filter(condition))


def test_single_day_filter_skips_data_within_month_partition(spark, tmp_path):
    store = PostStore(spark, tmp_path)
    store.load(generate_scored_posts(spark, 0, 3_000))
    store.compact(file_bytes=4_000)
    define_views(store, "busy")
    one_day = spark.sql("SELECT * FROM busy.daily_approval WHERE date = '2024-01-09'")
    assert 100 <= collect_scan_metrics(one_day).rows < 700


def test_store_partitioned_by_key_month_requires_migration(spark, tmp_path):
    def write_by_key_month(df, path):
        df.withColumn("key_month", key_month("pk")).write.partitionBy(
            "key_month"
        ).parquet(path)

    legacy_store, new_store = (
        PostStore(spark, tmp_path / name) for name in ("older", "newer")
    )
    with mock.patch.object(legacy_store, "_write_files", write_by_key_month):
        legacy_store.load(generate_scored_posts(spark, 1, 5))
    for operation in (
        lambda: define_views(legacy_store),
        lambda: legacy_store.load(generate_scored_posts(spark, 5, 6)),
    ):
        with pytest.raises(ValueError, match="load it into a new store"):
            operation()
    new_store.load(legacy_store.read())
    assert_same_rows(new_store.read(), generate_scored_posts(spark, 1, 5))


def test_table_view_reads_only_committed_writes_from_latest_snapshot(spark, tmp_path):
    path = f"{tmp_path}/it's a table"
    table = VersionedTable(spark, path, "id BIGINT")
    table.create()
    register_table_view(table, "numbers")

    def read_visible_ids():
        rows, new_session_rows = (
            collect_sorted_rows(session.table("numbers"))
            for session in (spark, spark.newSession())
        )
        assert rows == new_session_rows
        return [row_id for (row_id,) in new_session_rows]

    assert read_visible_ids() == []
    table.append(spark.range(1))
    spark.range(7, 8).write.parquet(f"{path}/snapshot=1/batch=1")
    spark.range(8, 9).write.parquet(f"{path}/snapshot=2/batch=0")
    table.append(spark.range(1, 2))
    assert read_visible_ids() == [0, 1]
    table.replace(spark.range(5, 6))
    assert read_visible_ids() == [5]
