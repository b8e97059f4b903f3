import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from xxhash import xxh64_intdigest

from hustings.llm import queries
from hustings.llm.sharding import assign_shards, write_shards
from hustings.session import temporary_settings
from tests.llm.corpora import documents, generate_prose, read_column
from tests.support import assert_same_rows


def validate_and_get_shard_sizes(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [sum(row.size for row in shard_rows) for shard_rows in shards.values()]


def generate_varied_texts(count):
    rng = random.Random(19)
    return [generate_prose(rng, rng.choice([1, 1, 2, 12]), "ру") for _ in range(count)]


def test_heavily_duplicated_text_is_sharded_evenly_without_task_skew(spark):
    docs = documents(spark, generate_varied_texts(8_000) + ["copy " * 80] * 4_000)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with temporary_settings(spark, settings):
        rows = (
            assign_shards(docs, 8)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    sizes = validate_and_get_shard_sizes(rows)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.01)
    assert (
        max(sum(row.task == task for row in rows) for task in range(24))
        < len(rows) / 10
    )


def test_heavily_duplicated_id_and_text_cause_no_task_skew(spark):
    input_rows = [
        *enumerate(generate_varied_texts(8_000)),
        *[(None, "copy " * 80)] * 4_000,
    ]
    docs = spark.createDataFrame(input_rows, "doc_id long, text string")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with temporary_settings(spark, settings):
        rows = (
            assign_shards(docs, 8)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    sizes = validate_and_get_shard_sizes(rows)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.01)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 10


def test_small_groups_of_duplicate_texts_share_a_shard(spark):
    rows = assign_shards(
        documents(spark, generate_varied_texts(3_000) * 3), 5, tolerance=0.01
    ).collect()
    assert len({(row.text, row.shard) for row in rows}) == 3_000


def test_zero_tolerance_places_shard_boundaries_within_half_a_row(spark):
    rows = assign_shards(
        documents(spark, generate_varied_texts(2_000)), 7, tolerance=0
    ).collect()
    sizes = validate_and_get_shard_sizes(rows)
    max_row_size = max(row.size for row in rows)
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, abs=max_row_size)


def test_zero_tolerance_matches_sort_and_prefix_sum_reference(spark):
    texts = sorted(set(generate_varied_texts(2_000)))
    sorted_by_hash = sorted(
        texts, key=lambda text: xxh64_intdigest(text.encode(), seed=42)
    )
    sizes = [len(text.encode()) + 1 for text in sorted_by_hash]
    expected = {}
    row_counts = Counter()
    total_size = sum(sizes)
    for text, size, end in zip(sorted_by_hash, sizes, accumulate(sizes)):
        shard = (2 * end - size) * 7 // (2 * total_size)
        expected[text] = (shard, row_counts[shard])
        row_counts[shard] += 1
    rows = assign_shards(documents(spark, texts), 7, tolerance=0).collect()
    assert {row.text: (row.shard, row.slot) for row in rows} == expected


def test_identical_rows_are_sharded_evenly(spark):
    docs = spark.createDataFrame([(None, "same")] * 100, "doc_id long, text string")
    assert validate_and_get_shard_sizes(assign_shards(docs, 4).collect()) == [125] * 4


def test_oversized_row_leaves_other_shards_empty(spark):
    rows = assign_shards(documents(spark, ["x" * 999]), 4).collect()
    assert validate_and_get_shard_sizes(rows) == [1_000]


def test_write_shards_preserves_all_rows_regardless_of_input_partitioning(
    spark, tmp_path
):
    docs = documents(spark, [None, *generate_varied_texts(300)])
    write_shards(docs.repartition(3), f"{tmp_path}/shards", 4)
    expected = assign_shards(docs, 4)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(expected.columns), expected
    )


def test_plan_has_single_shuffle_and_runs_entirely_in_jvm(spark, sample_dir, capsys):
    assign_shards(queries.read_table(spark, sample_dir, "documents"), 8).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\bExchange", plan)) == 1 and not re.search(
        "Python|Arrow|RDD", plan
    )


def test_query_produces_balanced_shards_for_sample_corpus(spark, sample_dir):
    texts = read_column(sample_dir, "documents", "doc_id", "text")
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        n: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    }
    sizes = validate_and_get_shard_sizes(rows)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.06)
