"""Helpers for persisting intermediate results so they survive executor loss.

Results are either cached, which preserves their lineage for recomputation, or written to the
shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hustings.files import Folder
from hustings.session import temporary_settings

_CACHE_SETTINGS = {
    # Dictionary and run-length encoding add overhead with no benefit for key and text columns.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Keep column batches small: they cannot spill while being built, and rows may hold long text.
    "spark.sql.inMemoryColumnarStorage.batchSize": "1000",
}
_CACHED_PLAN_REPARTITION_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hustings-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{get_scratch_root(spark)}/hustings-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back. The files outlive the call."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def cached(rows: DataFrame, merge_partitions: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block, on disk to avoid heap pressure.

    Partitioning is preserved, so a join on the partition key avoids another shuffle. If the next
    step is only a write, set ``merge_partitions`` so a small result does not produce many tiny files.
    """
    settings = _CACHE_SETTINGS | {
        _CACHED_PLAN_REPARTITION_KEY: str(merge_partitions).lower()
    }
    with temporary_settings(rows.sparkSession, settings):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


class Workspace(Folder):
    """A shared scratch directory for one computation's intermediate results, deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, new_scratch_path(spark, purpose))

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove("")

    def save(self, rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
        """Write ``rows`` to truncate lineage. The result is readable until the workspace closes."""
        return _write_and_read(rows, self / uuid.uuid4().hex, read_as)


def _write_and_read(
    rows: DataFrame, path: str, read_as: StructType | None = None
) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(read_as or rows.schema).parquet(path)
