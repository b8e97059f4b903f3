"""K-means over embeddings in exact integer arithmetic, so summation order cannot affect results.

Each vector is quantised and projected by :mod:`simplex` once, then saved with its apex. Every
iteration reads that table, and each task emits only one partial sum per cluster. Vectors are never
shuffled, a dominant cluster causes no skew, and only the centroids are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat,
    count,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    xxhash64,
)

from hustings.llm.batches import to_list_array
from hustings.llm.simplex import NearestCentroid, Simplex
from hustings.operators.ranking import top_k
from hustings.scratch import Workspace, materialize

_PROJECTED_SCHEMA = "vec_id long, point array<int>, apex array<float>"
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long, measured int"
_VALUES_AT_ONCE = 1 << 21
# Every task holds all centroids in memory, at eight bytes per component.
_MAX_CENTROID_COMPONENTS = 1 << 24
_SEED_GROUPS = 64


@dataclass(frozen=True)
class KMeansConfig:
    """Parameters for k-means clustering."""

    clusters: int
    dimensions: int
    steps: int = 5
    # Each component x is quantised to the integer floor(scale * x).
    scale: int = 256
    # The initial centroids are the vectors with the lowest SHA-256 of "seed:vec_id", in hash order.
    seed: int = 0
    # Maximum number of initial centroids used as pivots. Affects performance, but not the result.
    pivots: int = 48

    def __post_init__(self):
        min_value = min(
            self.clusters, self.dimensions, self.scale, self.pivots, self.steps + 1
        )
        if min_value < 1 or self.clusters * self.dimensions > _MAX_CENTROID_COMPONENTS:
            raise ValueError(f"out of range: {self}")


class ClusteringResult(NamedTuple):
    # vec_id, cluster, squared distance, and the number of centroid distances computed.
    members: DataFrame
    # cluster, centroid, size, and inertia (the sum of its members' squared distances).
    clusters: DataFrame
    inertia: int


def cluster_vectors(df: DataFrame, config: KMeansConfig) -> ClusteringResult:
    """Cluster the ``embedding`` of each ``vec_id``. Other columns are ignored.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id,
    and updates each centroid to the mean of its vectors, rounded down. Empty clusters keep their
    centroids. A final assignment pass follows the last iteration.

    Rows are dropped if the vector is null, has the wrong length, or has a null or non-finite
    component. Duplicate rows are counted separately. Rows with a null id are included, but are
    chosen last as initial centroids. The number of clusters is capped at the number of vectors, so
    empty input produces none. An error is raised if components are large enough that a squared
    distance could overflow 64 bits.
    """
    spark = df.sparkSession
    vectors = _filter_valid_vectors(df, config.dimensions)
    centroids = _init_centroids(vectors, config)
    if len(centroids) == 0:
        return _summarise_clusters(
            spark.createDataFrame([], _ASSIGNMENT_SCHEMA), centroids
        )
    simplex = Simplex.among(centroids, config.pivots)
    with Workspace(spark, "clustering") as workspace:
        projected = workspace.save(_project_vectors(vectors, simplex, config))
        for _ in range(config.steps):
            previous, centroids = centroids, _compute_centroids(
                projected, NearestCentroid(centroids, simplex)
            )
            if np.array_equal(centroids, previous):
                break
        assignments = _assign_clusters(projected, NearestCentroid(centroids, simplex))
        return _summarise_clusters(materialize(assignments, "clusters"), centroids)


def _filter_valid_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    # Also rejects null components: array_contains returns null if there is a null but no NaN.
    has_no_nan = ~array_contains(vector, math.nan)
    is_finite = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    valid_df = df.filter((size(vector) == dimensions) & has_no_nan & is_finite)
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def _init_centroids(vectors: DataFrame, config: KMeansConfig) -> np.ndarray:
    """Sample initial centroids with a two-stage top-k, so no single task receives all candidates."""
    sample_hash = sha2(
        concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256
    )
    group = pmod(xxhash64("vec_id", "vector"), lit(_SEED_GROUPS))
    hashed = vectors.withColumns({"draw": sample_hash, "group": group})
    order = [asc_nulls_last("draw"), "vector"]
    candidates = top_k(hashed, ["group"], order, config.clusters, "place")
    return _quantise_vectors(
        candidates.orderBy(*order).limit(config.clusters).toArrow()["vector"], config
    )


def _quantise_vectors(
    vectors: pa.Array | pa.ChunkedArray, config: KMeansConfig
) -> np.ndarray:
    points = np.floor(_lists_to_matrix(vectors, config.dimensions) * config.scale)
    if np.abs(points).max(initial=0) >= 2**30 / math.sqrt(config.dimensions):
        raise ValueError(
            f"a component is too large for exact distances at scale {config.scale}"
        )
    return points.astype(np.int64)


def _project_vectors(
    vectors: DataFrame, simplex: Simplex, config: KMeansConfig
) -> DataFrame:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, config.dimensions):
            points = _quantise_vectors(batch["vector"], config)
            columns = {
                "point": points.astype(np.int32),
                "apex": simplex.apexes(points).astype("f"),
            }
            lists = {name: _matrix_to_lists(values) for name, values in columns.items()}
            yield pa.record_batch({"vec_id": batch["vec_id"]} | lists)

    return vectors.mapInArrow(project, _PROJECTED_SCHEMA)


def _compute_centroids(projected: DataFrame, nearest: NearestCentroid) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(nearest.centroids)
        sizes = np.zeros(len(nearest.centroids), np.int64)
        for batch in _split_batches(batches, nearest.centroids.size):
            points, apexes = _unpack_points_and_apexes(batch)
            cluster, *_ = nearest(points, apexes)
            np.add.at(sums, cluster, points)
            np.add.at(sizes, cluster, 1)
        non_empty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cluster": non_empty,
                "size": sizes[non_empty],
                "sums": _matrix_to_lists(sums[non_empty]),
            }
        )

    totals = (
        projected.drop("vec_id")
        .mapInArrow(compute_partial_sums, "cluster long, size long, sums array<long>")
        .select("cluster", "size", posexplode("sums").alias("axis", "sum"))
        .groupBy("cluster", "axis")
        .agg(F.sum("sum"), F.sum("size"))
    )
    cluster, axis, sums, sizes = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    means = nearest.centroids.copy()
    means[cluster, axis] = sums // sizes
    return means


def _assign_clusters(projected: DataFrame, nearest: NearestCentroid) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, nearest.centroids.size):
            cluster, distance, num_comparisons = nearest(
                *_unpack_points_and_apexes(batch)
            )
            columns = [
                batch["vec_id"],
                cluster.astype(np.int32),
                distance,
                num_comparisons.astype(np.int32),
            ]
            yield pa.record_batch(
                columns, ["vec_id", "cluster", "distance", "measured"]
            )

    return projected.mapInArrow(assign, _ASSIGNMENT_SCHEMA)


def _summarise_clusters(
    assignments: DataFrame, centroids: np.ndarray
) -> ClusteringResult:
    sizes, inertias = np.zeros((2, len(centroids)), np.int64)
    for cluster, *sums in (
        assignments.groupBy("cluster").agg(count("*"), F.sum("distance")).collect()
    ):
        sizes[cluster], inertias[cluster] = sums
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    columns = {
        "cluster": cluster_ids,
        "centroid": _matrix_to_lists(centroids),
        "size": sizes,
        "inertia": inertias,
    }
    clusters = assignments.sparkSession.createDataFrame(pa.table(columns))
    return ClusteringResult(assignments, clusters, sum(inertias.tolist()))


def _split_batches(
    batches: Iterator[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    max_rows = _VALUES_AT_ONCE // values_per_row + 1
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch[start : start + max_rows]


def _unpack_points_and_apexes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    points, apexes = (
        _lists_to_matrix(batch[name], len(batch[name][0])) for name in ("point", "apex")
    )
    return points.astype(np.int64), apexes


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(lists), width)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        pa.array(matrix.ravel()), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
