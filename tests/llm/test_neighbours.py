import math
from unittest import mock

import numpy as np
import pytest

from hustings.llm import neighbours, queries
from hustings.llm.dimension_scan import (
    to_column_blocks,
    compute_pruning_thresholds,
    l2_normalise,
    prune_candidates,
)
from hustings.llm.neighbours import (
    IndexConfig,
    pack_lists_into_buckets,
    measure_recall,
    find_nearest_neighbours,
)
from tests.llm.corpora import read_column
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result_rows, vectors, query_ids, k):
    """Assert that the results have correct scores and ordering, then return recall@k."""
    hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        true_neighbours = [
            n for n in np.argsort(-scores, kind="stable") if n != query_id
        ][:k]
        ranks, ids, actual_scores = zip(
            *(row[1:] for row in result_rows if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and query_id not in ids
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(zip(actual_scores, ids)) == sorted(
            zip(actual_scores, ids), key=lambda p: (-p[0], p[1])
        )
        hits += len(set(true_neighbours) & set(ids))
    return hits / k / len(query_ids)


def test_query_recall_is_at_least_90_percent(spark, sample_dir):
    embeddings_by_id = read_column(sample_dir, "embeddings", "vec_id", "embedding")
    vectors = np.array([embeddings_by_id[n] for n in range(len(embeddings_by_id))])
    result_rows = collect_sorted_rows(queries.vector_neighbours(spark, sample_dir))
    assert (
        validate_and_compute_recall(
            result_rows, vectors, range(0, len(vectors), 20), 20
        )
        >= 0.9
    )


def test_recall_with_clusters_varied_norms_duplicates_and_small_segments(spark):
    rng = np.random.default_rng(1)
    centres = 2 * rng.normal(size=(12, 70))
    vectors = centres[rng.integers(12, size=3_000)] + rng.normal(size=(3_000, 70))
    vectors *= rng.lognormal(sigma=0.4, size=(3_000, 1))
    vectors[::3] = 4 * centres[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    config = IndexConfig(
        sample_rows=600, list_rows=100, segment_rows=300, batch_queries=30
    )
    result_df = find_nearest_neighbours(vectors_df, queries_df, 10, config)
    recall = validate_and_compute_recall(
        collect_sorted_rows(result_df), vectors, range(0, 3_000, 25), 10
    )
    assert recall >= 0.95 and measure_recall(
        vectors_df, queries_df, result_df, 10
    ) == pytest.approx(recall)
    assert [row[2] for row in collect_sorted_rows(result_df)[:10]] == list(
        range(3, 33, 3)
    )


def test_recall_holds_with_as_many_lists_as_trial_queries(spark):
    vectors = l2_normalise(np.random.default_rng(4).normal(size=(40_000, 24)))
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    # This row count produces 50 inverted lists.
    config = IndexConfig(sample_rows=2_000, trial_queries=50)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 200 = 0"), 20, config
    )
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(result_df), vectors, range(0, 40_000, 200), 20
        )
        >= 0.95
    )


def test_rows_scanned_per_query_stay_bounded_as_cluster_count_grows(spark):
    rng = np.random.default_rng(5)
    original_search = neighbours._IvfIndex.search
    rows_scanned = []

    def search_spy(index, queries_df):
        rows_scanned.append(
            len(vectors) * index._probes[1] / len(index._router.numbers)
        )
        return original_search(index, queries_df)

    for num_clusters in (200, 1_600):
        centres = l2_normalise(rng.normal(size=(num_clusters, 24))).repeat(25, axis=0)
        vectors = l2_normalise(centres + 0.02 * rng.normal(size=centres.shape))
        vectors_df = spark.createDataFrame(
            list(enumerate(vectors.tolist())), VECTORS_SCHEMA
        )
        with mock.patch.object(neighbours._IvfIndex, "search", search_spy):
            queries_df = vectors_df.filter(f"vec_id % {num_clusters} = 0")
            result_rows = collect_sorted_rows(
                find_nearest_neighbours(
                    vectors_df, queries_df, 5, IndexConfig(list_rows=100)
                )
            )
        assert (
            validate_and_compute_recall(
                result_rows, vectors, range(0, len(vectors), num_clusters), 5
            )
            >= 0.95
        )
    assert max(rows_scanned) < 250


def test_short_lists_share_a_bucket_and_long_lists_are_split():
    bucket_ids, shard_counts = pack_lists_into_buckets(
        np.array([0, 40, 60, 10, 350, 0, 30, 30]), shelf_rows=100
    )
    assert (bucket_ids.tolist(), shard_counts.tolist()) == (
        [0, 0, 0, 1, 2, 2, 3, 3],
        [1, 1, 4, 1],
    )


@pytest.mark.parametrize("shelf_bytes", [10_000, 32 << 20])
def test_exact_search_has_full_recall_for_any_shard_size(spark, shelf_bytes):
    vectors = (
        np.random.default_rng(3)
        .normal(size=(2_400, 20))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    float32_df = vectors_df.selectExpr("vec_id", "CAST(embedding AS array<float>)")
    config = IndexConfig(
        exact=True, list_rows=80, segment_rows=50, shelf_bytes=shelf_bytes
    )
    result_df = find_nearest_neighbours(
        float32_df, vectors_df.filter("vec_id % 20 = 0"), 5, config
    )
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(result_df), vectors, range(0, 2_400, 20), 5
        )
        == 1
    )


def test_pruning_drops_most_far_candidates_in_first_block_and_keeps_most_near_ones():
    rng = np.random.default_rng(2)
    rotation = np.linalg.qr(rng.normal(size=(128, 128))).Q
    query = l2_normalise(rng.normal(size=(1, 128)))
    near = query + 0.5 * l2_normalise(rng.normal(size=(2_000, 128)))
    far = l2_normalise(rng.normal(size=(2_000, 128)))
    radii = np.full((1, 2_000), 0.2501, np.float32)
    thresholds = compute_pruning_thresholds(128, 3.0)

    def compute_pass_rate(vectors, num_blocks):
        block_pair = (
            to_column_blocks(matrix, rotation)[:num_blocks]
            for matrix in (query, vectors)
        )
        return len(prune_candidates(*block_pair, radii, thresholds)[0]) / 2_000

    assert (
        compute_pass_rate(far, num_blocks=1) < 0.01
        and compute_pass_rate(near, num_blocks=8) > 0.97
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [9.0, 9.0]),
        (3, [-1e-30, 1e30]),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 4)], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.selectExpr(
        "*", "0 AS vector", "0 AS list", "0 AS score", "0 AS rank"
    )
    assert collect_sorted_rows(find_nearest_neighbours(vectors_df, vectors_df, 20)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1e-30),
        (2, 1, 1, 2.0),
        (2, 2, 3, -2e-30),
        (3, 1, 1, -1e-30),
        (3, 2, 2, -2e-30),
    ]


@pytest.mark.parametrize(("candidates", "wanted"), [(0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_queries_or_other_candidates(
    spark, candidates, wanted
):
    vectors_df = spark.createDataFrame([(1, [1.0])], VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df.limit(candidates), vectors_df.limit(wanted), 5
    )
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
