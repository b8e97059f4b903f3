from unittest import mock

import pytest
from pyspark.sql.functions import concat, lit, timestamp_seconds

from hustings.files import Folder
from hustings.sinks import key_table
from hustings.sinks.post_store import PostStore
from tests.support import (
    generate_scored_posts,
    collect_sorted_rows,
    collect_scan_metrics,
    shuffles,
)


def numbers(posts_df):
    return [votes for (votes,) in collect_sorted_rows(posts_df.select("votes"))]


@pytest.fixture
def store(spark, tmp_path):
    store = PostStore(spark, tmp_path)
    store.load(generate_scored_posts(spark, 0, 12_000))
    return store


def test_key_lookup_avoids_shuffling_stored_keys_and_prunes_other_months(
    spark, store, nothing_is_small
):
    tables_before = spark.catalog.listTables()
    new_df = store.admissible(generate_scored_posts(spark, 11_950, 12_050))
    assert numbers(new_df) == list(range(12_000, 12_050))
    assert max(row_count for _, row_count in shuffles(new_df)) <= 100
    assert collect_scan_metrics(new_df).rows < 3_100
    assert spark.catalog.listTables() == tables_before


def test_existing_key_is_found_regardless_of_row_timestamp(
    spark, store, nothing_is_small
):
    misdated_df = generate_scored_posts(spark, 20_000, 20_002).withColumn(
        "posted_at", timestamp_seconds(lit(0))
    )
    undated_key_df = misdated_df.withColumn("pk", concat(lit("no time "), "votes"))
    store.add(misdated_df.union(undated_key_df).filter("votes = 20000"))
    assert (
        numbers(
            store.admissible(
                generate_scored_posts(spark, 20_000, 20_002).union(undated_key_df)
            )
        )
        == [20_001] * 2
    )


def test_small_key_backlog_is_read_directly_from_store(spark, store, tmp_path):
    incoming_df = generate_scored_posts(spark, 11_999, 12_002)
    assert numbers(store.admissible(incoming_df)) == [12_000, 12_001]
    assert not list(tmp_path.rglob("_keys"))
    store.keys.update()
    store.add(generate_scored_posts(spark, 12_000, 12_001))
    assert numbers(store.admissible(incoming_df)) == [12_001]
    assert len(list(tmp_path.rglob("part=*"))) == 1


def test_interrupted_update_is_ignored_and_retried(spark, store, nothing_is_small):
    with mock.patch.object(Folder, "write_json", side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            store.keys.update()
    assert (
        store.keys.known(
            generate_scored_posts(spark, 11_999, 12_002).select("pk")
        ).count()
        == 1
    )


def test_keys_are_rebucketed_when_store_grows_or_is_rewritten(spark, store, tmp_path):
    store.keys.update()
    store.add(generate_scored_posts(spark, 12_000, 12_001))
    with mock.patch.object(key_table, "writer_count", return_value=16):
        store.keys.update()
    assert {bucket_dir.name for bucket_dir in tmp_path.rglob("*-buckets")} == {
        "4-buckets",
        "16-buckets",
    }
    assert numbers(store.admissible(generate_scored_posts(spark, 11_998, 12_002))) == [
        12_001
    ]
    store.rewrite(store.read().filter("votes != 11999"))
    assert numbers(store.admissible(generate_scored_posts(spark, 11_998, 12_002))) == [
        11_999,
        12_001,
    ]
