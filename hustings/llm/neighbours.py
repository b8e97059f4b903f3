"""Approximate nearest neighbour search by inner product, for any number of vectors and queries.

Vectors are clustered into inverted lists (IVF). A query probes the nearest lists, chosen by
:mod:`routing`, with the adaptive scan from :mod:`dimension_scan`. Larger tables get more lists
rather than longer ones. Lists are stored as segments in shards of bounded size (the ``shelf``
column). A bucket (the ``aisle`` column) is either one shard holding several short lists or all the
shards of one long list.

A query is sent once to each shard it needs, however many lists it probes there. Each shard is
cogrouped with one batch of its queries at a time, so neither side is broadcast and a large or
frequently probed list produces more tasks instead of skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from hustings.llm.batches import to_list_array, expand_group_indices
from hustings.llm.dimension_scan import (
    Scan,
    Segment,
    top_k_per_query,
    to_column_blocks,
    l2_normalise,
    l2_norms,
)
from hustings.llm.documents import bounded_sample
from hustings.llm.routing import Router, fit_spherical_kmeans
from hustings.operators.ranking import first_per_key, top_k
from hustings.scratch import Workspace, materialize

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SEGMENT_SCHEMA = (
    "list int, segment long, ids binary, vectors binary, blocks array<binary>"
)
_COGROUP_KEY = ["aisle", "shelf", "batch"]
_SAMPLE_ROWS_PER_CENTROID = 16
# Each component is held as a rotated float for scanning and as the original double for scoring.
_BYTES_PER_COMPONENT = 12
# Small indexes use smaller shards so that the scan still runs in parallel.
_MIN_SHARDS = 8


@dataclass(frozen=True)
class IndexConfig:
    """Index training and partitioning settings. Every valid row is indexed regardless of these."""

    # Probe every list and prune only candidates that provably miss the top k. This returns the exact
    # neighbours at a cost of O(queries * rows).
    exact: bool = False
    # Maximum rows used to fit the regions (coarse clusters), sampled by id hash. Each region's lists
    # are fitted on a similarly sized sample of its own rows.
    sample_rows: int = 20_000
    # Target rows per list when splitting regions, subject to the memory budget for all centroids.
    list_rows: int = 1024
    centroid_bytes: int = 64 << 20
    # Number of held-out rows searched by brute force against all rows, and the target recall. The
    # number of lists to probe is tuned to reach that recall on these validation queries.
    trial_queries: int = 200
    coverage: float = 0.98
    # Prune a candidate once its partial distance is this many standard deviations over the limit.
    deviations: float = 3.0
    # Target vectors per segment and approximate maximum queries per batch.
    segment_rows: int = 2048
    batch_queries: int = 32_768
    # Approximate memory limit for a shard's vectors, and separately for a query batch's vectors.
    shelf_bytes: int = 32 << 20


def find_nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    inner product in double precision. Ties are broken by ascending id, and a query never matches its
    own id. A query gets fewer than ``k`` rows only if there are fewer candidates. Empty tables
    produce no rows.

    A row is skipped if its id is null, or if its vector is null, is zero, has a null or non-finite
    component, or does not have the most common candidate dimension. Duplicate ids keep the vector
    that sorts first.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    spark = candidates.sparkSession
    with Workspace(spark, "neighbours") as workspace:
        vectors = workspace.save(filter_valid_vectors(candidates))
        dimension_filter, num_rows = _most_common_dimension_filter(vectors)
        if num_rows == 0:
            return _ranked(spark.createDataFrame([], _RESULT_SCHEMA), k)
        index = _IvfIndex(
            vectors.filter(dimension_filter), num_rows, k, config, workspace
        )
        return materialize(
            index.search(filter_valid_vectors(queries).filter(dimension_filter)),
            "neighbours",
        )


def measure_recall(
    candidates: DataFrame, queries: DataFrame, results_df: DataFrame, k: int
) -> float:
    """Return the recall@k of ``results_df`` on a sample of up to 500 queries."""
    vectors = filter_valid_vectors(candidates)
    dimension_filter, _ = _most_common_dimension_filter(vectors)
    valid_queries_df = filter_valid_vectors(queries).filter(dimension_filter)
    query_sample = bounded_sample(
        valid_queries_df, 500, ["vec_id"], valid_queries_df.count()
    ).toArrow()
    if query_sample.num_rows == 0:
        return 1.0
    ground_truth_df = _brute_force_search(
        vectors.filter(dimension_filter), query_sample, k
    ).select("query_id", "vec_id")
    joined_df = ground_truth_df.join(results_df, ["query_id", "vec_id"], "left")
    recall = joined_df.agg(avg(isnotnull("rank").cast("double"))).first()[0]
    return 1.0 if recall is None else recall


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one valid ``vector`` per ``vec_id``. Float vectors are not yet widened to double."""
    vectors = df.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    if dict(vectors.dtypes)["vector"] != "array<float>":
        vectors = vectors.withColumn("vector", col("vector").cast("array<double>"))
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return first_per_key(vectors.filter(is_valid), ["vec_id"], ["vector"])


class _IvfIndex:
    """An IVF index: list segments saved in a workspace, plus the region and list probe counts."""

    def __init__(
        self,
        vectors: DataFrame,
        num_rows: int,
        k: int,
        config: IndexConfig,
        workspace: Workspace,
    ):
        self._k = k
        self._tuning = config
        self._workspace = workspace
        train, validation = _sample_train_and_validation(vectors, num_rows, config)
        points = l2_normalise(_to_matrix(train["vector"]))
        num_regions = min(
            round(math.sqrt(num_rows) / 4), len(points) // _SAMPLE_ROWS_PER_CENTROID
        )
        region_centroids = fit_spherical_kmeans(points, max(num_regions, 1))
        gaussian_matrix = np.random.default_rng(0).standard_normal(
            (points.shape[1],) * 2
        )
        self._rotation = np.linalg.qr(gaussian_matrix).Q

        def assign_to_lists(router: Router) -> tuple[Router, DataFrame, np.ndarray]:
            with_list_df = _assign_nearest_lists(vectors, router, 1, 1).withColumn(
                "list", col("lists")[0]
            )
            saved_df = workspace.save(with_list_df.drop("lists"))
            return (
                router,
                saved_df,
                _count_rows_by("list", saved_df, len(router.numbers)),
            )

        router, assigned_df, list_sizes = assign_to_lists(
            Router.of(region_centroids, {})
        )
        if subcentroids := _fit_subcentroids(
            assigned_df, list_sizes, points.shape[1], config
        ):
            router, assigned_df, list_sizes = assign_to_lists(
                Router.of(region_centroids, subcentroids)
            )
        self._router = router.keeping(list_sizes > 0)
        self._segment_counts = -(-list_sizes // config.segment_rows)
        self._segments = workspace.save(self._packed(assigned_df))
        max_rows_in_memory = max(
            config.shelf_bytes // (_BYTES_PER_COMPONENT * points.shape[1]), 1
        )
        shard_rows = max(
            min(max_rows_in_memory, num_rows // _MIN_SHARDS), config.segment_rows
        )
        self._aisles, self._shelf_counts = pack_lists_into_buckets(
            list_sizes, shard_rows
        )
        self._batch_queries = min(max_rows_in_memory, config.batch_queries)
        # Probe enough that even the smallest regions and lists yield k candidates besides the query.
        sizes_by_level = (
            np.bincount(router.region_of, list_sizes),
            list_sizes[list_sizes > 0],
        )
        min_probes = [
            np.searchsorted(np.cumsum(np.sort(sizes)), k + 1) + 1
            for sizes in sizes_by_level
        ]
        recall_probes = list(map(len, sizes_by_level))
        if not config.exact:
            recall_probes = self._probes_needed(
                assigned_df, validation, router.region_of
            )
        self._probes = np.maximum(min_probes, recall_probes).tolist()

    def search(self, queries: DataFrame) -> DataFrame:
        """Scan each query's nearest list first, then use its k-th score to prune the other lists."""
        routed_df = _assign_nearest_lists(queries, self._router, *self._probes)
        routed_df = self._workspace.save(
            routed_df.withColumnRenamed("vec_id", "query_id")
        )
        no_threshold_df = routed_df.withColumn("floor", lit(None).cast("double"))
        first_pass_df = self._scan(no_threshold_df, F.slice("lists", 1, 1), routed_df)
        first_pass_df = self._workspace.save(_ranked(first_pass_df, self._k))
        thresholds_df = first_pass_df.filter(col("rank") == self._k).selectExpr(
            "query_id", "score AS floor"
        )
        with_threshold_df = routed_df.join(thresholds_df, "query_id", "left")
        second_pass_df = self._scan(
            with_threshold_df, F.slice("lists", 2, F.size("lists")), routed_df
        )
        return _ranked(second_pass_df.unionByName(first_pass_df.drop("rank")), self._k)

    def _scan(
        self, queries: DataFrame, list_ids: Column, routed_df: DataFrame
    ) -> DataFrame:
        bucket_by_list = _table(self._aisles)
        exploded_buckets = explode(
            array_distinct(transform(list_ids, lambda list_id: bucket_by_list[list_id]))
        )
        query_counts = _count_rows_by(
            "aisle",
            routed_df.withColumn("aisle", exploded_buckets),
            len(self._shelf_counts),
        )
        num_batches = _table(-(-query_counts // self._batch_queries))[col("aisle")]
        num_shards = _table(self._shelf_counts)[col("aisle")]
        lists_in_bucket = F.filter(
            list_ids, lambda list_id: bucket_by_list[list_id] == col("aisle")
        ).alias("lists")
        probes_df = (
            queries.withColumn("aisle", exploded_buckets)
            .select("query_id", "vector", "floor", "aisle", lists_in_bucket)
            .withColumn("batch", pmod(F.hash("query_id"), num_batches))
            .withColumn("shelf", _explode_range(num_shards))
        )
        segments_df = (
            self._segments.withColumn("aisle", bucket_by_list[col("list")])
            .withColumn("shelf", pmod("segment", num_shards))
            .withColumn("batch", _explode_range(num_batches))
        )
        deviations = math.inf if self._tuning.exact else self._tuning.deviations
        scan = Scan(self._rotation, self._k, deviations)

        def scan_shard(shard: pa.Table, batch: pa.Table) -> pa.Table:
            if shard.num_rows == 0 or batch.num_rows == 0:
                return _RESULT_ARROW_SCHEMA.empty_table()
            shard = shard.sort_by([("list", "ascending"), ("segment", "ascending")])
            query_ids = batch["query_id"].to_numpy()
            thresholds = batch["floor"].fill_null(-math.inf)
            probe_mask = _build_probe_mask(
                batch["lists"].combine_chunks(), shard["list"].to_numpy()
            )
            results = scan(
                _deserialise_segments(shard),
                query_ids,
                _to_matrix(batch["vector"]),
                thresholds.to_numpy(),
                probe_mask,
            )
            return pa.concat_tables(
                pa.table(list(chunk), schema=_RESULT_ARROW_SCHEMA) for chunk in results
            )

        cogrouped = segments_df.groupBy(_COGROUP_KEY).cogroup(
            probes_df.groupBy(_COGROUP_KEY)
        )
        return cogrouped.applyInArrow(scan_shard, _RESULT_SCHEMA)

    def _packed(self, assigned_df: DataFrame) -> DataFrame:
        rotation = self._rotation

        def serialise_segment(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            vectors = _to_matrix(rows["vector"])
            blocks = to_column_blocks(vectors / l2_norms(vectors).max(), rotation)
            binary_columns = {
                "ids": [rows["vec_id"].to_numpy().tobytes()],
                "vectors": [_flatten_vectors(rows["vector"]).tobytes()],
                "blocks": [[block.tobytes() for block in blocks]],
            }
            return pa.table(
                {"list": rows["list"][:1], "segment": rows["segment"][:1]}
                | binary_columns
            )

        segment_id = pmod(F.hash("vec_id"), _table(self._segment_counts)[col("list")])
        grouped = assigned_df.withColumn("segment", segment_id).groupBy(
            "list", "segment"
        )
        return grouped.applyInArrow(serialise_segment, _SEGMENT_SCHEMA)

    def _probes_needed(
        self, assigned_df: DataFrame, validation: pa.Table, region_by_list: np.ndarray
    ) -> list:
        """Estimate how many regions and lists to probe to reach the target recall.

        Half of the allowed recall loss is allocated to region selection.
        """
        ground_truth_df = _brute_force_search(
            assigned_df.select("vec_id", "vector"), validation, self._k
        )
        lists_by_query = assigned_df.join(broadcast(ground_truth_df), "vec_id").groupBy(
            "query_id"
        )
        lists_by_query = dict(lists_by_query.agg(collect_list("list")).collect())
        if not lists_by_query:
            return [1, 1]
        router = self._router
        target_recall = self._tuning.coverage
        queries = list(
            zip(
                _to_matrix(validation["vector"])[:, None],
                validation["vec_id"].to_pylist(),
            )
        )

        def get_probe_ranks(
            probe_order: np.ndarray, target_ids: np.ndarray
        ) -> np.ndarray:
            rank_by_id = np.full(len(region_by_list), len(region_by_list))
            rank_by_id[probe_order] = np.arange(len(probe_order)) + 1
            return rank_by_id[target_ids]

        def estimate_probe_count(
            recall: float, ranks_per_query: list[np.ndarray]
        ) -> int:
            return int(
                np.quantile(np.concatenate(ranks_per_query), recall, method="higher")
            )

        ranks = [
            get_probe_ranks(
                router.regions_by_nearness(vector)[0],
                region_by_list[lists_by_query[query_id]],
            )
            for vector, query_id in queries
        ]
        region_probes = estimate_probe_count((1 + target_recall) / 2, ranks)
        probe_orders = (
            next(router.nearest(vector, region_probes, len(region_by_list)))[0]
            for vector, _ in queries
        )
        ranks = [
            get_probe_ranks(order, lists_by_query[query_id])
            for order, (_, query_id) in zip(probe_orders, queries)
        ]
        return [region_probes, estimate_probe_count(target_recall, ranks)]


def pack_lists_into_buckets(
    list_sizes: np.ndarray, shelf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's bucket id and each bucket's shard count, using next-fit bin packing."""
    bucket_ids, bucket_sizes = [], [0]
    for size in list_sizes.tolist():
        if bucket_sizes[-1] and size and bucket_sizes[-1] + size > shelf_rows:
            bucket_sizes.append(0)
        bucket_sizes[-1] += size
        bucket_ids.append(len(bucket_sizes) - 1)
    return np.array(bucket_ids), -(-np.array(bucket_sizes) // shelf_rows)


def _sample_train_and_validation(
    vectors: DataFrame, num_rows: int, config: IndexConfig
) -> tuple[pa.Table, pa.Table]:
    """Sample training rows for the centroids and held-out rows to use as validation queries.

    A training row pulls a centroid towards itself, so it needs fewer probes than a typical query.
    The sets overlap only when validation covers most of the table, and so is representative anyway.
    """
    sample = bounded_sample(
        vectors, config.sample_rows + config.trial_queries, ["vec_id"], num_rows
    )
    sample = sample.toArrow()
    validation_start = max(sample.num_rows - config.trial_queries, 0)
    train_size = min(
        max(validation_start, -(-sample.num_rows // 2)), config.sample_rows
    )
    return sample[:train_size], sample[validation_start:]


def _count_rows_by(id_col: str, df: DataFrame, num_ids: int) -> np.ndarray:
    counts = dict(df.groupBy(id_col).count().collect())
    return np.array([counts.get(value, 0) for value in range(num_ids)])


def _most_common_dimension_filter(vectors: DataFrame) -> tuple[Column, int]:
    """Return a filter for vectors of the most common dimension, and the number of matching rows."""
    counts_df = vectors.groupBy(F.size("vector").alias("dimensions")).count()
    dimensions, num_rows = counts_df.orderBy(desc("count"), "dimensions").first() or (
        0,
        0,
    )
    return F.size("vector") == dimensions, num_rows


def _brute_force_search(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact nearest neighbours of a small set of queries by scanning all rows in batches."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["vector"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_matches = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for batch in batches:
            vec_ids = batch["vec_id"].to_numpy()
            scores = query_matrix @ _to_matrix(batch["vector"]).T
            # Keep k + 1 candidates because one of them may be the query itself.
            kth = max(len(vec_ids) - k - 1, 0)
            thresholds = np.partition(scores, kth, axis=1)[:, kth]
            query_idx, row_idx = np.nonzero(
                (scores >= thresholds[:, None]) & (query_ids[:, None] != vec_ids)
            )
            batch_matches = (
                query_ids[query_idx],
                vec_ids[row_idx],
                scores[query_idx, row_idx],
            )
            *top_matches, _ = top_k_per_query(
                *map(np.concatenate, zip(top_matches, batch_matches)), k
            )
        yield pa.record_batch(list(top_matches), schema=_RESULT_ARROW_SCHEMA)

    return _ranked(vectors.mapInArrow(search_partition, _RESULT_SCHEMA), k)


def _ranked(matches_df: DataFrame, k: int) -> DataFrame:
    ranked_df = top_k(matches_df, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _fit_subcentroids(
    assigned_df: DataFrame, list_sizes: np.ndarray, dimensions: int, config: IndexConfig
) -> dict[int, np.ndarray]:
    """Fit subcentroids to split oversized lists. Each list is fitted within a single task."""
    list_rows = max(
        config.list_rows, list_sizes.sum() * dimensions * 4 / config.centroid_bytes
    )
    max_centroids = config.sample_rows // _SAMPLE_ROWS_PER_CENTROID
    centroid_counts = np.minimum(
        np.rint(list_sizes / list_rows).astype(int), max_centroids
    )
    if centroid_counts.max() < 2:
        return {}

    def fit_list_centroids(rows: pa.Table) -> pa.Table:
        points = l2_normalise(_to_matrix(rows.sort_by("draw")["vector"]))
        centroids = fit_spherical_kmeans(
            points, centroid_counts[rows["list"][0].as_py()]
        ).astype(np.float32)
        return pa.table({"list": rows["list"][:1], "centroids": [centroids.tobytes()]})

    list_size = _table(list_sizes)[col("list")]
    sample_size = _table((centroid_counts > 1) * config.sample_rows)[col("list")]
    sample_df = assigned_df.withColumn("draw", xxhash64("vec_id")).filter(
        pmod("draw", list_size) < sample_size
    )
    centroid_rows = (
        sample_df.groupBy("list")
        .applyInArrow(fit_list_centroids, "list int, centroids binary")
        .collect()
    )
    return {
        list_id: np.frombuffer(buffer, np.float32).reshape(-1, dimensions)
        for list_id, buffer in centroid_rows
    }


def _assign_nearest_lists(
    df: DataFrame, router: Router, num_regions: int, num_lists: int
) -> DataFrame:
    """Add a ``lists`` column with the ids of each vector's nearest lists."""
    broadcast_router = df.sparkSession.sparkContext.broadcast(tuple(router))

    @arrow_udf("array<int>")
    def find_nearest_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            for list_ids, offsets in Router(*broadcast_router.value).nearest(
                _to_matrix(batch), num_regions, num_lists
            ):
                yield to_list_array(pa.array(list_ids, pa.int32()), offsets)

    return df.withColumn("lists", find_nearest_lists("vector"))


def _table(values: np.ndarray) -> Column:
    """Build a lookup array, constant-folded from one string literal since it may be very large."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _explode_range(count: Column) -> Column:
    return explode(when(count > 0, sequence(lit(0), count - 1)))


def _flatten_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        _flatten_vectors(vectors)
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def _build_probe_mask(
    probe_lists: pa.ListArray, segment_list_ids: np.ndarray
) -> np.ndarray:
    """Return a query-by-segment mask that is true where the query probes the segment's list."""
    query_idx, _ = expand_group_indices(probe_lists.value_lengths().to_numpy())
    list_ids = np.concatenate([_flatten_vectors(probe_lists), segment_list_ids])
    unique_ids, column_idx = np.unique(list_ids, return_inverse=True)
    is_probed = np.zeros((len(probe_lists), len(unique_ids)), bool)
    is_probed[query_idx, column_idx[: len(query_idx)]] = True
    return is_probed[:, column_idx[len(query_idx) :]]


def _deserialise_segments(shard: pa.Table) -> list[Segment]:
    segments = []
    for row in shard.to_pylist():
        ids = np.frombuffer(row["ids"], np.int64)
        blocks = [
            np.frombuffer(block, np.float32).reshape(len(ids), -1)
            for block in row["blocks"]
        ]
        itemsize = len(row["vectors"]) // sum(block.size for block in blocks)
        vectors = np.frombuffer(row["vectors"], f"f{itemsize}").astype(
            np.float64, copy=False
        )
        segments.append(Segment(ids, vectors.reshape(len(ids), -1), blocks))
    return segments
