import heapq
import math
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from hustings.llm import lexical_search, queries
from hustings.llm.lexical_search import Bm25Params, rank_documents
from hustings.llm.queries_sql import RANKED_DOCUMENTS
from hustings.operators.ranking import top_k
from tests.llm.corpora import documents, generate_prose
from tests.llm.test_decontamination import make_benchmark_df
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_search(docs, items, k, k1=12, b=25):
    doc_term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    total_tokens = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)

    def score(counts, text):
        length_norm = k1 * (
            100 - b + b * counts.total() * len(doc_term_counts) // total_tokens
        )
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
            for term in tokenize(text)
            if term in counts
        )

    rows = []
    for item_id, text in set(items):
        scored = sorted(
            (-score(counts, text), n is None, n) for n, counts in doc_term_counts
        )
        top_hits = [(n, -neg_score) for neg_score, _, n in scored[:k] if neg_score]
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(top_hits, start=1)]
    return collect_sorted_rows(rows)


@pytest.fixture(scope="module")
def corpus():
    """Build documents (three languages, one third duplicates, random ids) and search queries."""
    rng = random.Random(5)
    texts = [
        generate_prose(rng, rng.choice([1, 3, 40]), lang)
        for lang in ["ka", "lu", "ру"] * 130
    ]
    texts += texts[:1] * 200
    ids = rng.sample(range(-500, 500), len(texts))
    items = [
        texts[0],
        "NA na, Ка",
        "unheard",
        *(generate_prose(rng, 1, "lu").upper() for _ in range(9)),
    ]
    return list(zip(ids, texts)), list(enumerate([*items, *texts[1:12]]))


@pytest.mark.parametrize(
    "bm25", [Bm25Params(), Bm25Params(k1_tenths=0), Bm25Params(20, b_percent=100)]
)
def test_ranking_matches_brute_force(spark, corpus, bm25):
    docs, items = corpus
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    ranked_df = rank_documents(docs_df, make_benchmark_df(spark, items), 7, bm25)
    assert collect_sorted_rows(ranked_df) == reference_bm25_search(
        docs, items, 7, bm25.k1_tenths, bm25.b_percent
    )


def test_item_blocks_and_small_batches_preserve_ranking(
    spark, corpus, nothing_is_small
):
    docs, items = corpus
    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    with (
        mock.patch.object(lexical_search, "_VALUES_AT_ONCE", 100),
        mock.patch.object(
            lexical_search, "_stream_past", wraps=lexical_search._stream_past
        ) as scan_spy,
    ):
        ranked_df = rank_documents(
            docs_df, make_benchmark_df(spark, items), 7, index_bytes=25_000
        )
    assert scan_spy.call_count > 1 and collect_sorted_rows(
        ranked_df
    ) == reference_bm25_search(docs, items, 7)


def test_tasks_emit_only_local_top_k_despite_ties(spark):
    candidate_counts = []

    def top_k_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return top_k(candidates_df, *args)

    docs_df = documents(spark, ["same words", "other"] * 5_000).repartition(3)
    with mock.patch.object(lexical_search, "top_k", top_k_spy):
        ranked_df = rank_documents(docs_df, make_benchmark_df(spark, [(1, "words")]), 4)
    assert [row[2] for row in collect_sorted_rows(ranked_df)] == [
        0,
        2,
        4,
        6,
    ] and candidate_counts[0] <= 3 * 4


def test_duplicates_losing_tie_break_are_not_pushed_to_heap():
    heaps = lexical_search._TopKHeaps(np.arange(50), 4)
    with mock.patch.object(
        heapq, "heappushpop", wraps=heapq.heappushpop
    ) as pushpop_spy:
        for start_id in (1_000, 2_000, 0):
            heaps.offer(
                pa.array(range(start_id, start_id + 1_000)), np.full((1_000, 50), 7)
            )
    assert set(heaps.contents()["doc_id"].to_pylist()) == {0, 1, 2, 3}
    assert pushpop_spy.call_count == 4 * 50


@pytest.mark.parametrize("k", [1, 3, 12])
def test_heaps_match_full_sort_with_null_duplicate_and_extreme_ids(k):
    rng, heaps, candidates = (
        random.Random(k),
        lexical_search._TopKHeaps(np.arange(300), k),
        [],
    )
    for id_pool in ([None], [None, 2**63 - 1], [None, 5, 6], [5, 7, -(2**63)]):
        ids = pa.array(rng.choices(id_pool, k=6), pa.int64()).sort()
        scores = [rng.choices([0, 1, 2], [4, 3, 1], k=300) for _ in ids]
        heaps.offer(ids, np.array(scores))
        candidates += zip(ids.to_pylist(), scores)
    expected = [
        (item, doc_id, -neg_score)
        for item in range(300)
        for neg_score, _, doc_id in sorted(
            (-row[item], n is None, n) for n, row in candidates
        )[:k]
        if neg_score
    ]
    assert collect_sorted_rows(pa.table(heaps.contents())) == collect_sorted_rows(
        expected
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    docs = [tuple(row) for row in odd_docs.select("doc_id", "text").collect()]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "x" * 200_000),
        (None, "🙂 ANN"),
        (7, docs[3][1]),
    ]
    items += [(5, "ka na ра"), (5, "ka na ра"), (5, "na na")]
    benchmark_df = make_benchmark_df(spark, items).selectExpr(
        "*", "0 AS item", "0 AS terms", "0 AS doc_id"
    )
    ranked_df = rank_documents(
        odd_docs.selectExpr("*", "0 AS length", "0 AS item_id"), benchmark_df, 20
    )
    assert (
        collect_sorted_rows(ranked_df) == reference_bm25_search(docs, items, 20) != []
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], ["a"]), (["a"], []), ([None, ""], ["a"]), (["a", "b"], ["c", None])],
)
def test_returns_empty_result_without_shared_terms(spark, texts, items):
    ranked_df = rank_documents(
        documents(spark, texts), make_benchmark_df(spark, list(enumerate(items))), 3
    )
    assert (ranked_df.columns, ranked_df.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    ranked_df = rank_documents(
        documents(spark, ["the"] * 600), make_benchmark_df(spark, [(1, "the")]), 3
    )
    assert ranked_df.collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    ctes = ", ".join(
        f"{name} AS (FROM '{sample_dir}/{name}.parquet')"
        for name in ("documents", "benchmark")
    )
    expected = run_sql(f"WITH {ctes} FROM ({RANKED_DOCUMENTS})", sample_dir)
    assert expected.num_rows > 0
    assert_same_rows(queries.ranked_documents(spark, sample_dir), expected)
