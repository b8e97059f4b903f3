from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, input_file_name, lit

from hustings import schemas
from hustings.functions.dates import DayRange
from hustings.operators import sizing
from hustings.operators.catalog import build_single_query_catalog
from hustings.operators.search import match_posts, get_newest_hits, search
from hustings.queries.search_sql import WORD_INDEX
from hustings.scratch import Workspace, materialize
from hustings.sinks import search_index
from hustings.sinks.by_post_id import PostIdTable
from hustings.sinks.search_index import SearchIndex
from hustings.sources.tables import Tables
from hustings.streaming.replay import split_by_hash
from tests.support import (
    assert_same_rows,
    generate_snapshots,
    get_pre_shuffle_buffered_columns,
    get_max_task_rows,
    collect_sorted_rows,
    run_sql,
    collect_scan_metrics,
    shuffles,
    make_snapshot,
)


def read_index_entries(index):
    return collect_sorted_rows(index.read().select("post_id", "word"))


def capture_entry_writes(action):
    """Run `action` and return (rows written, rows shuffled) for each write of index entries."""
    metrics = []
    write_files = search_index._EntriesTable._write_files

    def spy_write_files(table, df, path):
        metrics.append((df.count(), sum(count for _, count in shuffles(df))))
        write_files(table, df, path)

    with mock.patch.object(search_index._EntriesTable, "_write_files", spy_write_files):
        action()
    return metrics


def test_index_matches_full_scan_with_out_of_order_snapshots(
    spark, awkward_dir, tmp_path
):
    snapshots = Tables(spark, awkward_dir).submissions
    index = SearchIndex(spark, tmp_path)
    for batch in split_by_hash(snapshots, ["post_id", "fetched_at"]):
        index.extend(batch)
    assert index.extend(snapshots) == 0
    assert_same_rows(index.read(), run_sql(WORD_INDEX, awkward_dir))
    summer = DayRange(date(2024, 6, 1), date(2024, 9, 29))
    for query, days in [
        ("TAX, plan tax", None),
        ("ada", summer),
        ("tax zzz", None),
        ("?", None),
    ]:
        assert_same_rows(index.search(query, days), search(snapshots, query, days))
    catalog = Tables(spark, awkward_dir).catalog
    summer_hits = match_posts(snapshots, catalog).filter(summer.holds("created_utc"))
    assert_same_rows(index.match(catalog, summer), summer_hits)
    index.compact()
    assert_same_rows(index.read(), run_sql(WORD_INDEX, awkward_dir))
    assert len(index.read().inputFiles()) == 1 and len(index.obsolete_folders()) == 2


def test_indexes_earliest_snapshot_even_if_it_arrives_late(
    make_tables, tmp_path, nothing_is_small
):
    first = [
        make_snapshot(1, "Tax", "plan's Tax"),
        make_snapshot(2, "?!", None),
        make_snapshot(3, "edited tax"),
    ]
    later = [make_snapshot(n, "edited", fetched="2024-07-01") for n in (1, 2)]
    late_arrivals = [make_snapshot(3, "original", fetched="2024-06-01")]
    index = SearchIndex(make_tables().spark, tmp_path)
    assert index.extend(make_tables(submissions=first * 2).submissions) == 3
    assert index.extend(make_tables(submissions=later + late_arrivals).submissions) == 1
    assert read_index_entries(index) == [(1, "plan's"), (1, "tax"), (3, "original")]
    assert collect_sorted_rows(index.search("tax").select("post_id", "title")) == [
        (1, "Tax")
    ]


@pytest.mark.parametrize("table", [search_index._EntriesTable, PostIdTable])
def test_interrupted_write_does_not_lose_or_duplicate_entries(
    spark, make_tables, tmp_path, table
):
    index = SearchIndex(spark, tmp_path)
    write_files = table._write_files
    snapshots = make_tables(
        submissions=[make_snapshot(1, "tax"), make_snapshot(2, "tax plan")]
    ).submissions

    def write_and_fail(*args):
        write_files(*args)
        raise KeyboardInterrupt

    with mock.patch.object(table, "_write_files", write_and_fail), pytest.raises(
        KeyboardInterrupt
    ):
        index.extend(snapshots)
    assert read_index_entries(index) == []
    index.extend(snapshots)
    assert read_index_entries(index) == [(1, "tax"), (2, "plan"), (2, "tax")]
    assert collect_sorted_rows(index.search("tax plan").select("post_id")) == [(2,)]


def test_search_raises_for_missing_index(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SearchIndex(spark, tmp_path).search("tax")


def test_search_skips_most_unrelated_entries_and_posts(spark, tmp_path):
    index = SearchIndex(spark, tmp_path, shelf_bytes=1 << 20)
    num_posts = 200_000
    plans = []
    index.extend(generate_snapshots(spark, num_posts))
    rows_per_file = dict(index.read().groupBy(input_file_name()).count().collect())
    assert (
        sum(rows_per_file.values()) == 6 * num_posts
        and max(rows_per_file.values()) < 2 * num_posts
    )

    def spy_materialize(df, purpose):
        plans.append(df)
        return materialize(df, purpose)

    with mock.patch.object(search_index, "materialize", spy_materialize):
        rare = index.search("run77")
        with_common = index.search("Ada run77")
        one_day = index.search("ada", DayRange(date(2024, 2, 1), date(2024, 2, 1)))
        queries = [
            (1, "Ada", "Ada run77"),
            (2, "Ada", "ada run9000"),
            (3, "Bo", "ada nowhere"),
        ]
        matched = index.match(spark.createDataFrame(queries, schemas.CATALOG))
        newest = index.newest(build_single_query_catalog(spark, "ada", "Ada"), 50)
    assert [result.count() for result in (rare, with_common, one_day)] == [
        10,
        10,
        1_000,
    ]
    assert (
        collect_scan_metrics(plans[0]).rows < 10_000
        and collect_scan_metrics(plans[0]).files <= 2 < len(rows_per_file) / 3
    )
    assert collect_scan_metrics(rare).rows < 5_000
    assert sum(count for _, count in shuffles(plans[1])) < 100
    assert collect_scan_metrics(plans[2]).rows < 15_000
    assert collect_sorted_rows(matched.groupBy("query_ord").count()) == [
        (1, 10),
        (2, 10),
    ]
    assert (
        sum(count for _, count in shuffles(plans[3])) < 200
        and collect_scan_metrics(matched).rows < 10_000
    )
    assert collect_sorted_rows(newest.select("post_id")) == [
        (n,) for n in range(num_posts - 50, num_posts)
    ]
    assert len(plans) == 6 and collect_scan_metrics(plans[4]).rows < num_posts / 8


def test_newest_hits_match_full_scan_across_time_window_boundaries(
    make_tables, tmp_path
):
    """Posts share timestamps in groups of three. Ada's newest include a withdrawn and a replaced post."""
    titles = {0: "Cy", 1: "Bo", 30: "Bo", 31: "Bo", 32: "Bo", 58: "Ada Bo"}
    snapshots = [
        make_snapshot(n, titles.get(n, "Ada"), at=f"2024-06-{n // 3 + 1:02}")
        for n in range(60)
    ]
    late_arrivals = [make_snapshot(57, "Cy", at="2024-06-02")]
    catalog = [
        (1, "Ada", "ada"),
        (2, "Bo", "bo"),
        (3, "Cy", "cy"),
        (4, None, "ada"),
        (5, "Di", ""),
    ]
    tables = make_tables(
        submissions=snapshots[:59] + late_arrivals, entity_queries=catalog
    )
    index = SearchIndex(tables.spark, tmp_path)
    for batch in (snapshots, late_arrivals):
        index.extend(make_tables(submissions=batch).submissions)
    index.withdraw(make_tables(submissions=snapshots[59:]).submissions)
    hits = match_posts(tables.submissions, tables.catalog)
    days = DayRange(date(2024, 6, 11), date(2024, 6, 12))
    with mock.patch.object(search_index, "_FIRST_POSTS_PER_HIT", 1):
        assert_same_rows(index.newest(tables.catalog, 3), get_newest_hits(hits, 3))
        expected_in_range = get_newest_hits(hits.filter(days.holds("created_utc")), 2)
        assert_same_rows(index.newest(tables.catalog, 2, days), expected_in_range)
    with pytest.raises(ValueError, match="at least one hit"):
        index.newest(tables.catalog, 0)


def test_withdrawn_post_is_hidden_immediately_and_permanently(make_tables, tmp_path):
    tables = make_tables(submissions=[make_snapshot(n, "Ada tax") for n in (1, 2)])
    spark = tables.spark
    index = SearchIndex(tables.spark, tmp_path / "index")
    index.extend(tables.submissions)
    entry_files = set(tmp_path.glob("index/entries/**/*.parquet"))
    withdrawn_ids = spark.createDataFrame([(1,), (1,), (3,), (None,)], schemas.POST_IDS)
    assert [index.withdraw(withdrawn_ids) for _ in range(2)] == [1, 0]
    assert set(tmp_path.glob("index/entries/**/*.parquet")) == entry_files
    late_arrivals = [make_snapshot(n, "Ada tax", fetched="1970-01-01") for n in (1, 3)]
    for _ in range(2):
        assert index.extend(make_tables(submissions=late_arrivals).submissions) == 0
        assert read_index_entries(index) == [(2, "ada"), (2, "tax")]
        for result in (index.search("tax"), index.match(tables.catalog)):
            assert collect_sorted_rows(result.select("post_id").distinct()) == [(2,)]
        index.compact()


def test_entries_are_shuffled_as_runs_and_sorted_by_word_and_time(spark, tmp_path):
    index = SearchIndex(spark, tmp_path, shelf_bytes=1 << 16)
    unordered_time = col("post_id") * 7_919 % 10_007
    snapshots = generate_snapshots(spark, 10_000).withColumns(
        {"created_utc": unordered_time, "selftext": lit(" Tax,  tax plan für 税 ")}
    )
    [(written, shuffled)] = capture_entry_writes(lambda: index.extend(snapshots))
    assert written == 60_000 and shuffled < written / 10
    files = [
        pq.ParquetFile(file).read() for file in tmp_path.glob("entries/**/*.parquet")
    ]
    assert sum(map(len, files)) == written
    for file in files:
        sort_keys = list(zip(file["word"].to_pylist(), file["created_utc"].to_pylist()))
        assert sort_keys == sorted(sort_keys)


def test_erase_and_reingest_do_not_shuffle_already_indexed_data(
    spark, tmp_path, request
):
    index = SearchIndex(spark, tmp_path, shelf_bytes=1 << 13)
    snapshots = generate_snapshots(spark, 1_001)
    snapshots = materialize(snapshots, "landed")
    index.extend(snapshots.filter("post_id < 1000"))
    withdrawn_ids = snapshots.filter("post_id < 100").select("post_id")
    assert capture_entry_writes(lambda: index.erase(withdrawn_ids)) == [(6 * 900, 0)]
    request.getfixturevalue("nothing_is_small")
    text_shuffle_sizes, save = [], Workspace.save

    def spy_save(workspace, df):
        text_shuffle_sizes.extend(
            count for columns, count in shuffles(df) if "selftext" in columns
        )
        return save(workspace, df)

    with mock.patch.object(Workspace, "save", spy_save):
        assert index.extend(snapshots) == 1
    assert text_shuffle_sizes == [1]
    assert_same_rows(
        index.search("ada a3"), search(snapshots.filter("post_id >= 100"), "ada a3")
    )


def build_index_with_small_tasks(spark, index_dir, *batches):
    """Build an index with 5,000 entries per task and assert that each file has under 12,000."""
    index = SearchIndex(spark, index_dir)
    with mock.patch.object(search_index, "_TASK_ENTRIES", 5_000):
        for batch in batches:
            index.extend(batch)
        if len(batches) > 1:
            index.compact()
    files = index_dir.glob("entries/**/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 12_000
    return index


def test_newest_hits_are_correct_for_hot_word_split_across_tasks(spark, tmp_path):
    index = build_index_with_small_tasks(
        spark, tmp_path, generate_snapshots(spark, 12_000)
    )
    newest = index.newest(build_single_query_catalog(spark, "ada", "Ada"), 3)
    assert collect_sorted_rows(newest.select("post_id")) == [
        (11_997,),
        (11_998,),
        (11_999,),
    ]


def test_date_range_search_spans_files_from_multiple_tasks(spark, tmp_path):
    snapshots = generate_snapshots(spark, 12_000)
    days = DayRange(date(2024, 1, 3), date(2024, 1, 9))
    index = build_index_with_small_tasks(spark, tmp_path, snapshots)
    assert_same_rows(index.search("ada a3", days), search(snapshots, "ada a3", days))


def test_catalog_match_is_correct_after_multi_task_compaction(spark, tmp_path):
    snapshots = generate_snapshots(spark, 12_000)
    index = build_index_with_small_tasks(
        spark, tmp_path, *split_by_hash(snapshots, ["post_id"], 2)
    )
    catalog = spark.createDataFrame(
        [(1, "Ada", "ada"), (2, "Bo", "ada b7")], schemas.CATALOG
    )
    assert_same_rows(index.match(catalog), match_posts(snapshots, catalog))


@pytest.fixture
def small_sorts(monkeypatch, nothing_is_small):
    """Set the per-task sort size to 128 KB, which is under 1,000 posts or 2,000 entries."""
    monkeypatch.setattr(sizing, "_SORTED_BYTES", 1 << 17)


def measure_new_post_tokenization(index, snapshots, measure):
    """Extend the index and measure the step that selects and tokenizes new posts."""
    metrics, save = [], Workspace.save

    def spy_save(workspace, df):
        if "words" in df.columns:
            metrics.append(measure(df))
        return save(workspace, df)

    with mock.patch.object(Workspace, "save", spy_save):
        index.extend(snapshots)
    return metrics[0]


def test_indexing_and_search_limit_sort_size_per_task(spark, tmp_path, small_sorts):
    index = SearchIndex(spark, tmp_path)
    snapshots = materialize(generate_snapshots(spark, 12_000), "landed")
    buffered_columns, max_task_rows = measure_new_post_tokenization(
        index,
        snapshots,
        lambda df: (get_pre_shuffle_buffered_columns(df), get_max_task_rows(df)),
    )
    assert "selftext" not in buffered_columns and max_task_rows < 1_100
    assert (
        max(pq.read_metadata(f).num_rows for f in tmp_path.glob("posts/**/*.parquet"))
        < 1_000
    )
    days = DayRange(date(2024, 1, 2), date(2024, 1, 11))
    with mock.patch.object(
        search_index, "materialize", wraps=materialize
    ) as spy_materialize:
        result = index.search("ada", days)
    hits = spy_materialize.call_args.args[0]
    assert (
        "increment" not in get_pre_shuffle_buffered_columns(hits)
        and get_max_task_rows(hits) < 2_000
    )
    assert (
        "title" not in get_pre_shuffle_buffered_columns(result)
        and get_max_task_rows(result) < 1_000
    )
    assert_same_rows(result, search(snapshots, "ada", days))


def test_heavily_duplicated_post_does_not_skew_tasks(spark, tmp_path, small_sorts):
    skewed_id = expr(
        "CASE WHEN post_id < 100 THEN post_id WHEN post_id % 2 = 0 THEN 100 END"
    )
    snapshots = materialize(
        generate_snapshots(spark, 6_000).withColumn("post_id", skewed_id), "landed"
    )
    index = SearchIndex(spark, tmp_path)
    assert (
        sum(
            count
            for _, count in measure_new_post_tokenization(index, snapshots, shuffles)
        )
        < 120
    )
    assert_same_rows(index.search("ada"), search(generate_snapshots(spark, 101), "ada"))


def test_catalog_match_limits_sort_size_per_task(spark, tmp_path, small_sorts):
    index = SearchIndex(spark, tmp_path)
    snapshots = generate_snapshots(spark, 6_000)
    index.extend(snapshots)
    catalog = spark.createDataFrame(
        [(1, "Ada", "ada"), (2, "Bo", "ada a7")], schemas.CATALOG
    )
    with mock.patch.object(
        search_index, "materialize", wraps=materialize
    ) as spy_materialize:
        matched = index.match(catalog)
    hits = spy_materialize.call_args.args[0]
    assert "increment" not in get_pre_shuffle_buffered_columns(hits)
    assert sum("author" in columns for columns, _ in shuffles(matched)) == 1
    assert get_max_task_rows(matched) < 1_000
    assert_same_rows(matched, match_posts(snapshots, catalog))
