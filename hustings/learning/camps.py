"""Camps of authors who write alike about the candidates."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from hustings.analytics.authors import author_candidate_sums
from hustings.operators.ranking import number_rows
from hustings.operators.sizing import broadcast_if_small
from hustings.scratch import Workspace, materialize

_MAX_FIT_ATTEMPTS = 4
_MIN_CLUSTER_FRACTION = 0.02


def cluster_authors(
    posts: DataFrame, camps: int = 4, least_posts: int = 3, seed: int = 0
) -> DataFrame:
    """Each author with enough opinions, and their ``camp`` by k-means.

    An author's profile holds their mean polarity about each candidate, and 0 where they are silent.
    """
    with Workspace(posts.sparkSession, "profiles") as workspace:
        profiles = _build_author_profiles(posts, least_posts, workspace)
        if count := profiles.count():
            assigned = _fit_best_kmeans(
                _repartition_deterministically(profiles, count), camps, seed
            ).transform(profiles)
        else:
            assigned = profiles.withColumn("camp", lit(0))
        return materialize(assigned.select("user_id", "posts", "camp"), "camps")


def _build_author_profiles(
    posts: DataFrame, least_posts: int, workspace: Workspace
) -> DataFrame:
    """``user_id``, ``posts`` and the sparse profile vector ``features`` of each author."""
    cells = workspace.save(author_candidate_sums(posts))
    axes = number_rows(cells.select("candidate").distinct(), ["candidate"], "axis")
    entries = (
        "sort_array(collect_list(struct(int(axis) AS axis, polarity / posts AS mean)))"
    )
    # MLlib stores a sparse vector as this struct, so reading it back as one needs no UDF.
    stored_vector = f"""struct(0Y AS type, {axes.count()} AS size,
                               entries.axis AS indices, entries.mean AS values)"""
    return workspace.save(
        cells.join(broadcast_if_small(axes), "candidate")
        .groupBy("user_id")
        .agg(F.sum("posts").alias("posts"), expr(entries).alias("entries"))
        .filter(col("posts") >= least_posts)
        .select("user_id", "posts", expr(stored_vector).alias("features")),
        read_as=StructType.fromDDL("user_id STRING, posts BIGINT").add(
            "features", VectorUDT()
        ),
    )


def _repartition_deterministically(profiles: DataFrame, count: int) -> DataFrame:
    """Lay the authors out in a way that depends on nothing but their names.

    MLlib seeds its sampling per partition, so a seed alone does not make a fit repeatable: the same
    rows must also lie in the same places, on a cluster of any size. The square root lets both the
    number and the size of the partitions grow with the data.
    """
    partitions = math.isqrt(count) // 20 + 1
    return profiles.repartition(partitions, "user_id").sortWithinPartitions("user_id")


def _fit_best_kmeans(profiles: DataFrame, camps: int, seed: int) -> KMeansModel:
    """The tightest clustering found, starting anew while a camp is spent on a few outliers."""
    models = []
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=camps, seed=seed + attempt, maxIter=100, tol=1e-3, predictionCol="camp"
        )
        models.append(kmeans.fit(profiles))
        sizes = models[-1].summary.clusterSizes
        if min(sizes) >= _MIN_CLUSTER_FRACTION * sum(sizes):
            break
    return min(models, key=lambda model: round(model.summary.trainingCost, 6))
