import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from hustings.llm import queries
from hustings.llm.clustering import KMeansConfig, cluster_vectors
from hustings.llm.simplex import NearestCentroid, Simplex
from tests.llm.corpora import read_column
from tests.support import collect_sorted_rows
from tests.test_scale import simulate_executor_loss

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_k_means(rows, config):
    """Run brute-force k-means and return ``(id, cluster, distance)`` rows and the centroids."""
    points = np.array(
        [[math.floor(config.scale * x) for x in vector] for _, vector in rows]
    )
    id_hashes = [
        sha256(f"{config.seed}:{vec_id}".encode()).hexdigest() for vec_id, _ in rows
    ]
    centroids = points[np.argsort(id_hashes)[: config.clusters]]
    for _ in range(config.steps):
        nearest = pairwise_squared_distances(points, centroids).argmin(axis=1)
        for cluster in set(nearest):
            centroids[cluster] = points[nearest == cluster].sum(axis=0) // sum(
                nearest == cluster
            )
    distances = pairwise_squared_distances(points, centroids)
    assignments = zip(
        rows, distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist()
    )
    return [
        (vec_id, *assignment) for (vec_id, _), *assignment in assignments
    ], centroids.tolist()


def generate_clustered_points(rng, count, dimensions):
    centres = 3 * rng.normal(size=(12, dimensions))
    return centres[rng.integers(12, size=count)] + rng.normal(size=(count, dimensions))


POINT_GENERATORS = {
    "clusters": lambda rng: 100 * generate_clustered_points(rng, 800, 30),
    "a lattice full of ties": lambda rng: rng.integers(-1, 2, (800, 5)),
    "a line": lambda rng: np.outer(rng.integers(-99, 99, 800), [1, 2, -3, 5]),
    "nearly a plane": lambda rng: rng.normal(size=(800, 9)) * [1e6, 1e6, 2e3, *[1] * 6],
    "far from the origin": lambda rng: 10**8 + rng.integers(0, 3, (800, 16)),
    "one far outlier": lambda rng: np.vstack(
        [[10**8] * 8, rng.integers(0, 4, (799, 8))]
    ),
    "one point": lambda rng: np.ones((800, 3)),
}


@pytest.mark.parametrize("pivots", [1, 4, 40])
@pytest.mark.parametrize("shape", POINT_GENERATORS)
def test_distance_bounds_hold_and_nearest_centroid_is_exact(shape, pivots):
    points = POINT_GENERATORS[shape](np.random.default_rng(1)).astype(np.int64)
    simplex = Simplex.among(points[:40], pivots)
    centroids = points[20:60]
    apexes = simplex.apexes(points).astype(np.float32)
    exact_distances = pairwise_squared_distances(points, centroids)
    lower, upper = simplex.bounds(apexes.astype(float), simplex.apexes(centroids))
    assert (lower <= exact_distances).all() and (exact_distances <= upper).all()
    cluster, distance, _ = NearestCentroid(centroids, simplex)(points, apexes)
    assert (cluster == exact_distances.argmin(axis=1)).all() and (
        distance == exact_distances.min(axis=1)
    ).all()


def test_query_matches_reference_k_means(spark, sample_dir):
    rows = list(read_column(sample_dir, "embeddings", "vec_id", "embedding").items())
    members, centroids = reference_k_means(
        rows, KMeansConfig(40, 64, steps=5, scale=256, seed=2)
    )
    inertias = Counter()
    for _, cluster, distance in members:
        inertias[cluster] += distance
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assert collect_sorted_rows(queries.vector_clusters(spark, sample_dir)) == sorted(
        (*member, inertias[member[1]], inertias.total(), digests[member[1]])
        for member in members
    )


def test_prunes_distance_computations_despite_duplicates_and_executor_loss(spark):
    vectors = generate_clustered_points(np.random.default_rng(2), 3_000, 50)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    config = KMeansConfig(30, 50, pivots=16)
    result = cluster_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA).repartition(7), config
    )
    simulate_executor_loss(spark)
    members, centroids = reference_k_means(rows, config)
    assert collect_sorted_rows(result.members.drop("measured")) == members
    assert [row[1] for row in collect_sorted_rows(result.clusters)] == centroids
    # Duplicates also make up a third of the initial centroids, which no bound can distinguish.
    assert result.members.selectExpr("avg(measured)").first()[0] < 30 / 3


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [0.0, 0.0]),
        (1, [0.0, 0.0]),
        (None, [-0.001, 1.0]),
        *enumerate(invalid_vectors, 2),
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    vectors_df = vectors_df.selectExpr(
        "*", "0 AS vector", "0 AS cluster", "0 AS draw", "0 AS distance"
    )
    multi_cluster = cluster_vectors(vectors_df, KMeansConfig(clusters=5, dimensions=2))
    assert collect_sorted_rows(multi_cluster.members.drop("measured")) == [
        (1, 0, 0),
        (1, 0, 0),
        (None, 2, 0),
    ]
    assert collect_sorted_rows(multi_cluster.clusters) == [
        (0, [0, 0], 2, 0),
        (1, [0, 0], 0, 0),
        (2, [-1, 256], 1, 0),
    ]
    single_cluster = cluster_vectors(vectors_df, KMeansConfig(clusters=1, dimensions=2))
    assert collect_sorted_rows(single_cluster.clusters) == [
        (0, [-1, 85], 3, single_cluster.inertia)
    ]
    assert single_cluster.inertia == 2 * (1 + 85**2) + 171**2


def test_empty_table_yields_no_clusters(spark, tmp_path):
    spark.createDataFrame([], VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = queries.vector_clusters(spark, str(tmp_path))
    assert result_df.collect() == [] and dict(result_df.dtypes)["cluster"] == "int"


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(
            spark.createDataFrame([(1, [1e30])], VECTORS_SCHEMA), KMeansConfig(1, 1)
        )
