import random

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import arrow_udf

from hustings.llm import queries
from hustings.llm.decontamination import (
    ContainmentRule,
    decontaminate,
    mark_contamination,
)
from hustings.llm.queries_sql import BENCHMARK_CONTAMINATION
from hustings.llm.shingles import ShingleBloomFilter
from hustings.scratch import Workspace
from tests.llm.corpora import collect_by_doc_id, documents, words
from tests.support import assert_same_rows, run_sql


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def shingle_sets(text):
    """Return a set of word n-grams for each n from 1 to 5, capped at the text's word count."""
    tokens = regex.findall(r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{M}\p{N}])+", text.lower())
    lengths = range(1, min(len(tokens), 5) + 1)
    return [
        set(zip(*(tokens[offset:] for offset in range(length)))) for length in lengths
    ]


@pytest.fixture(scope="module")
def planted():
    """Embed benchmark items of varied size in texts: verbatim, uppercased, truncated, edited or split."""
    rng = random.Random(3)
    items = [words(rng, size) for size in [5, 6, 9, 14, 20, 37, 60, 130, 400] * 4]
    items += [words(rng, size, "lu") for size in [1, 2, 3, 4] * 2]
    items += [
        ["".join(chr(rng.randint(0x4E00, 0x4FFF)) for _ in range(n))] for n in (3, 27)
    ]
    texts = []
    for item in items:
        midpoint, edited = len(item) // 2, list(item)
        edited[rng.randrange(len(item))] = "changed"
        variants = [
            item,
            [f"{word.upper()}!" for word in item],
            item[: int(len(item) * rng.uniform(0.6, 1))],
            edited,
            [*item[:midpoint], *words(rng, 3_000), *item[midpoint:]],
            [],
        ]
        for variant in variants:
            prefix, suffix = (words(rng, rng.choice([0, 30, 2_000])) for _ in range(2))
            texts.append(" ".join(prefix + variant + suffix))
    return texts, list(map(" ".join, items))


@pytest.mark.parametrize(("threshold", "index_bytes"), [(0.8, 64 << 20), (0.5, 60_000)])
def test_contamination_search_matches_brute_force(
    spark, planted, threshold, index_bytes
):
    texts, items = planted
    item_shingles = [shingle_sets(item)[-1] for item in items]
    expected = [
        [
            (n, containment)
            for n, item in enumerate(item_shingles)
            if (containment := len(item & doc_shingles) / len(item))
        ]
        for doc_shingles in (set().union(*shingle_sets(text)) for text in texts)
    ]
    expected = [
        [match for match in matches if match[1] >= threshold] for matches in expected
    ]
    benchmark_df = make_benchmark_df(spark, list(enumerate(items)))
    rule = ContainmentRule(threshold=threshold)
    marked_df = mark_contamination(
        documents(spark, texts), benchmark_df, rule, index_bytes
    )
    assert collect_by_doc_id(marked_df, "matches") == expected
    assert 100 < sum(map(bool, expected)) < len(texts)


def test_handles_edge_case_benchmark_items(spark):
    long_text = "one two three four five six"
    items = [
        (1, "Yes, sir"),
        (2, None),
        (3, "?!"),
        (None, long_text),
        (4, long_text),
        (4, long_text),
    ]
    docs_df = documents(
        spark, ["yes sir!", "he said yes sir", "sir yes", "", f"zero {long_text}"]
    )
    marked_df = mark_contamination(docs_df, make_benchmark_df(spark, items))
    assert collect_by_doc_id(marked_df, "matches") == [
        [(1, 1.0)],
        [(1, 1.0)],
        [],
        [],
        [(None, 1.0), (4, 1.0)],
    ]
    assert collect_by_doc_id(
        decontaminate(docs_df, make_benchmark_df(spark, items)), "text"
    ) == ["sir yes", ""]


@pytest.mark.parametrize("index_bytes", [64 << 20, 2_000])
def test_detects_short_and_unsegmented_items_in_long_texts(spark, index_bytes):
    items = ["Who wrote Moby Dick?", "下列哪一位作家写了关于一头白色鲸鱼的著名长篇小说"]
    filler = " ".join(words(random.Random(1), 5_000))
    snippets = [
        items[0],
        f"请回答{items[1]}谢谢",
        "Who wrote of Moby Dick?",
        items[1][:12],
    ]
    docs_df = documents(spark, [f"{filler} {snippet} {filler}" for snippet in snippets])
    marked_df = mark_contamination(
        docs_df, make_benchmark_df(spark, enumerate(items)), index_bytes=index_bytes
    )
    assert collect_by_doc_id(marked_df, "matches") == [[(0, 1.0)], [(1, 1.0)], [], []]


def test_sharded_benchmark_scans_corpus_only_twice(spark, planted):
    texts, items = planted
    rows_read = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def count_rows(batch: pa.Array) -> pa.Array:
        rows_read.add(len(batch))
        return batch

    docs_df = documents(spark, texts).withColumn(
        "text", count_rows.asNondeterministic()("text")
    )
    mark_contamination(
        docs_df, make_benchmark_df(spark, enumerate(items)), index_bytes=20_000
    ).collect()
    # One scan prefilters the texts, and the other joins the matches back to them.
    assert rows_read.value == 2 * len(texts)


def test_bloom_filter_keeps_shared_passages_and_drops_most_other_text(spark, planted):
    item = planted[1][5]
    clean_text = " ".join(words(random.Random(2), 20_000, "ру"))
    with Workspace(spark, "test") as workspace:
        bloom_filter = ShingleBloomFilter(
            make_benchmark_df(spark, enumerate(planted[1])), 5, 1 << 20, workspace
        )
    text = f"{clean_text} {item} {clean_text}"
    (filtered,) = bloom_filter(pa.array([text, "", item]))
    assert item in filtered[0].as_py() and len(filtered[0].as_py()) < len(text) / 50
    assert filtered[1:].to_pylist() == ["", item]


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        decontaminate(
            documents(spark, ["a b c d e f"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_query_matches_reference_sql(spark, sample_dir):
    ctes = ", ".join(
        f"{name} AS (FROM '{sample_dir}/{name}.parquet')"
        for name in ("documents", "benchmark")
    )
    expected = run_sql(f"WITH {ctes} FROM ({BENCHMARK_CONTAMINATION})", sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
