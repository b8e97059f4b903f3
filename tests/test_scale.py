"""Test the query plan properties needed to scale to very large, highly skewed inputs."""

import re
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, input_file_name, spark_partition_id

from hustings.analytics import networks
from hustings.functions.dates import DayRange
from hustings.learning import valences
from hustings.operators import graphs
from hustings.operators.lookup import skew_safe_join
from hustings.operators.posts import build_live_posts
from hustings.operators.ranking import number_rows, top_k
from hustings.operators.search import get_top_hits_per_day, match_snapshots
from hustings.operators.search import search as search_posts
from hustings.operators.sentiment import text_scores
from hustings.operators.skew import salted_join
from hustings.queries import approval, archive, insights, models, scoring, search
from hustings.queries.store import refresh_stored_votes
from hustings.queries.store_sql import LIVE_INGEST
from hustings.scratch import Workspace
from hustings.session import temporary_settings
from hustings.sinks.post_store import PostStore
from hustings.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    shuffles,
    make_snapshot,
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def extract_read_schemas(plan):
    return re.findall(r"ReadSchema: struct<(.*)>", plan)


@pytest.mark.parametrize("query", [search.match_candidates, scoring.score_polarity])
def test_posts_are_scanned_and_tokenized_once_without_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert sum("selftext" in columns for columns in extract_read_schemas(plan)) == 1
    assert len(re.findall(r"regexp_extract_all\(lower\((?!query_text)", plan)) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        search.poll_cap_loss,
        search.query_yield,
        scoring.candidate_sentence_polarity,
        scoring.confusion_matrix,
        archive.backfill_coverage,
        approval.rolling_approval,
    ],
)
def test_large_inputs_avoid_broadcast_and_cross_joins(plan_of, nothing_is_small, query):
    assert not re.search("Broadcast|Cartesian", plan_of(query))


def test_all_time_frames_view_uses_one_filtered_scan_and_prunes_text(plan_of):
    plan = plan_of(approval.all_time_frames_view)
    (columns,) = extract_read_schemas(plan)
    assert "text" not in columns and "LessThan(subjectivity,0.5)" in plan
    assert "Join" not in plan and "Window" not in plan


def test_date_filter_is_pushed_down_to_text_scan(plan_of):
    plan = plan_of(search.top_hits_per_query_day)
    assert re.search(
        r"LessThan\(created_utc,1727654400\)\]\nReadSchema: .*selftext", plan
    )


def test_responses_are_parsed_once(plan_of):
    assert plan_of(archive.parse_archive_responses).count("from_json") == 1


@pytest.mark.parametrize(
    ("query", "k"),
    [(search.newest_hits_per_query, 250), (insights.weightiest_posts, 3)],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query, k):
    assert f"row_number(), {k}, Partial" in plan_of(query)


def test_vote_refresh_salts_unmatchable_posts(plan_of, nothing_is_small):
    plan = plan_of(refresh_stored_votes)
    assert re.search(r"hashpartitioning\(user_id#\d+, posted_at#\d+, salt#", plan)


def test_top_k_is_exact_for_large_k(spark):
    df = spark.range(30_000).selectExpr("least(id % 9, 1) AS key", "id")
    actual = collect_sorted_rows(
        top_k(df, ["key"], [desc("id")], 1500, "place").filter("key = 0")
    )
    assert actual == sorted((0, 29_997 - 9 * n, n + 1) for n in range(1500))


def test_row_numbers_are_gapless_across_partitions_when_most_rows_tie(spark):
    df = spark.range(5_000).selectExpr("if(id % 5 = 0, id, 0) AS score", "id")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = number_rows(df, [desc("score"), "id"], "place")
    expected = sorted(collect_sorted_rows(df), key=lambda row: (-row[0], row[1]))
    assert len(numbered.inputFiles()) == 4
    assert collect_sorted_rows(numbered) == [
        (i, *row) for i, row in enumerate(expected)
    ]


def test_hot_month_is_written_by_all_tasks_and_small_months_by_few(spark, tmp_path):
    month = "if(id % 50 = 0, 1 + id % 3, 7)"
    posts = spark.range(20_000).selectExpr(
        f"concat('u', id, '_2024-0', {month}, '-01 00:00:00_Ada') AS pk",
        "repeat(sha2(string(id), 512), 4) AS text",
        f"make_timestamp(2024, {month}, 1, 0, 0, 0, 'UTC') AS posted_at",
        *(f"NULL AS {name}" for name in ("user_id", "votes", "candidate")),
    )
    store = PostStore(spark, str(tmp_path))
    store.add_new(
        posts, lambda df: df.selectExpr("pk", "0 AS polarity", "0 AS subjectivity")
    )
    files = store.read().select(input_file_name().alias("file"))
    rows_per_file = [count for _, count in files.groupBy("file").count().collect()]
    assert sum(rows_per_file) == 20_000
    assert len(rows_per_file) == 3 + 4 and max(rows_per_file) < 5_500


def simulate_executor_loss(spark):
    """Simulate losing the only executor by dropping its shuffle outputs and cached RDD blocks."""
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        environment.blockManager().master().removeRdd(rdd_id, True)


def test_ingest_recovers_from_executor_loss(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    store = PostStore(spark, str(tmp_path))

    def score_after_executor_loss(df):
        simulate_executor_loss(spark)
        return text_scores(df, ["pk"], tables.word_lists)

    store.load(tables.stored_posts)
    hits = match_snapshots(tables.submissions, tables.catalog)
    store.add_new(build_live_posts(hits), score_after_executor_loss)
    assert_same_rows(store.read(), run_sql(LIVE_INGEST, awkward_dir))


def test_ingest_shuffles_text_only_for_deduplication_and_write(
    spark, sample_dir, nothing_is_small, tmp_path
):
    tables = Tables(spark, sample_dir)
    store = PostStore(spark, str(tmp_path))
    store.load(tables.stored_posts)
    posts = build_live_posts(match_snapshots(tables.submissions, tables.catalog))
    # Ignore the initial repartition of the small single-file sample; large inputs skip it.
    exchanges = [shuffle for shuffle in shuffles(posts) if "pk" in shuffle[0]]
    with mock.patch.object(store, "append", lambda df: exchanges.extend(shuffles(df))):
        store.add_new(posts, lambda df: text_scores(df, ["pk"], tables.word_lists))
    assert sum("text" in columns for columns, _ in exchanges) == 2


@pytest.mark.parametrize("broadcast_words", [50, 500_000])
def test_propagation_step_shuffles_aggregates_but_not_edges(
    spark, sample_dir, nothing_is_small, broadcast_words
):
    tables = Tables(spark, sample_dir)
    spread_once = valences._spread_once
    shuffle_schemas = []

    def spy_spread_once(*args):
        shuffle_schemas.extend(columns for columns, _ in shuffles(spread_once(*args)))
        return spread_once(*args)

    with mock.patch.object(valences, "_spread_once", spy_spread_once):
        result = valences.propagate_valences(
            tables.stored_posts,
            tables.lexicon,
            steps=1,
            broadcast_words=broadcast_words,
        )
    assert shuffle_schemas and not any(
        {"post", "word_id"} <= set(columns) for columns in shuffle_schemas
    )
    baseline = Tables(spark.newSession(), sample_dir)
    assert_same_rows(
        result, valences.propagate_valences(baseline.stored_posts, baseline.lexicon, 1)
    )


@pytest.mark.parametrize(
    "find",
    [
        lambda tables, days: search_posts(tables.submissions, "ada", days),
        lambda tables, days: get_top_hits_per_day(
            tables.submissions, tables.catalog, days
        ),
    ],
)
def test_single_day_shuffle_size_does_not_grow_with_history(make_tables, find):
    day = DayRange(date(2024, 6, 29), date(2024, 6, 29))
    in_range = [make_snapshot(post_id, "Ada") for post_id in range(20)]
    history = [
        make_snapshot(post_id, "Ada", at="2024-03-01") for post_id in range(100, 5_000)
    ]
    without_history, with_history = (
        sum(
            count
            for _, count in shuffles(find(make_tables(submissions=snapshots), day))
        )
        for snapshots in (in_range, in_range + history)
    )
    assert 0 < with_history <= without_history


@pytest.mark.parametrize("hot_word", ["'word0'", "'unlisted'", "NULL"])
def test_hot_word_does_not_skew_join_partitions(spark, nothing_is_small, hot_word):
    word_expr = f"if(id % 3 = 0, {hot_word}, concat('word', id % 5000)) AS word"
    tokens = spark.range(30_000).selectExpr("id", word_expr)
    counts = tokens.groupBy("word").count()
    lookup = counts.filter("word LIKE 'word%'")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with temporary_settings(spark, settings):
        joins = [skew_safe_join(tokens, lookup, "word", "left")]
        if hot_word == "'word0'":
            joins.append(
                salted_join(tokens, lookup, "word", "left", "count", col("id"))
            )
        for joined in joins:
            partition_stats = joined.groupBy(spark_partition_id()).agg(
                F.count("*"), F.sum("count")
            )
            assert (
                max(count for _, count, _ in partition_stats.collect())
                < 2 * 30_000 / 16
            )
            expected = tokens.join(lookup, "word", "left")
            assert_same_rows(joined.select(expected.columns), expected)


def test_high_degree_node_does_not_skew_join_partitions(spark, nothing_is_small):
    edges = spark.range(1, 12_001).selectExpr("if(id % 3 = 0, 0, -id) AS a", "id AS b")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    partition_sizes = []

    def spy_join(*args):
        joined = salted_join(*args)
        partition_sizes.extend(
            n for _, n in joined.groupBy(spark_partition_id()).count().collect()
        )
        return joined

    with temporary_settings(spark, settings), Workspace(spark, "hub") as workspace:
        with mock.patch.object(graphs, "salted_join", spy_join):
            components = graphs.connected_components(edges, workspace)
        sizes = components.groupBy("component").agg(F.count("*").alias("nodes"))
        assert collect_sorted_rows(sizes.groupBy("nodes").count()) == [
            (2, 8_000),
            (4_001, 1),
        ]
    assert max(partition_sizes) < 3_000


def test_hot_title_does_not_skew_join_partitions(spark, nothing_is_small):
    title_expr = "sha2(string(if(id < 4000, 0, id div 2)), 256) AS title"
    snapshots = spark.range(12_000).selectExpr("string(id) AS author", title_expr)
    max_partition_sizes = []
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }

    def spy_join(*args):
        joined = salted_join(*args)
        partition_sizes = joined.groupBy(spark_partition_id()).count()
        max_partition_sizes.append(max(count for _, count in partition_sizes.collect()))
        return joined

    with temporary_settings(spark, settings):
        with mock.patch.object(networks, "salted_join", spy_join):
            groups = networks.find_coordinated_groups(snapshots)
    assert collect_sorted_rows(groups.groupBy("group_size").count()) == [
        (2, 8_000),
        (4_000, 4_000),
    ]
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 2 * 12_000 / 16


@pytest.mark.parametrize(
    "query",
    [
        models.model_based_approval,
        models.train_sentiment_classifier,
        scoring.score_with_custom_scorer,
        scoring.score_with_full_rule_set,
    ],
)
def test_results_are_unchanged_when_word_lists_are_not_broadcast(
    spark, awkward_dir, nothing_is_small, query
):
    baseline = collect_sorted_rows(query(spark.newSession(), awkward_dir))
    assert baseline and collect_sorted_rows(query(spark, awkward_dir)) == baseline
