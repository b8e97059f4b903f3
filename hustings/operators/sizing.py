"""Size-based broadcast and partitioning decisions. Every broadcast is guarded by a check here."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length

SMALL_TABLE_SETTING = "spark.hustings.smallTableBytes"
_DEFAULT_SMALL_TABLE_BYTES = 16 << 20
_MIN_FILE_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 128 << 10
_SMALLEST_USEFUL_FILE = 2 << 20
_LARGEST_FILE = 256 << 20
# Target bytes per sort task, and the per-row and per-field overhead excluding string data.
_SORTED_BYTES = 64 << 20
_ROW_BYTES, _FIELD_BYTES = 48, 8


def estimate_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes or the cache, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    """Return the row count and approximate in-memory size in bytes, using one scan.

    File sizes are not a reliable proxy, because text compression ratios vary widely.
    """
    string_lengths = (
        octet_length(df[f"`{name}`"]) for name, dtype in df.dtypes if dtype == "string"
    )
    count, *sizes = df.agg(F.count("*"), *map(F.sum, string_lengths)).first()
    return count, count * (_ROW_BYTES + _FIELD_BYTES * len(df.columns)) + sum(
        filter(None, sizes)
    )


def small_table_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(_DEFAULT_SMALL_TABLE_BYTES)))


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, or False if its size is unknown."""
    return estimate_bytes(df) <= small_table_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small; otherwise the join shuffles.

    If ``df`` has not been computed yet, pass a similarly sized table as ``like`` to use its size
    estimate instead.
    """
    return broadcast(df) if is_small(df if like is None else like) else df


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input that has too few file splits to use all cores.

    Tokenising or parsing a row costs far more than shuffling it, so a batch that landed as one
    or two files is worth repartitioning first. Larger inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_bytes(df)
    num_partitions = min(cores, size // _MIN_TASK_BYTES)
    if num_partitions < 2 or size >= cores * _MIN_FILE_SPLIT_BYTES:
        return df
    return df.repartition(num_partitions, *keys)


def writer_count(spark: SparkSession, size: int) -> int:
    """Return the write task count for ``size`` bytes: one per core, subject to file size limits."""
    cores = spark.sparkContext.defaultParallelism
    return max(size // _LARGEST_FILE + 1, min(cores, size // _SMALLEST_USEFUL_FILE))


def min_sort_partitions(size: int) -> int:
    """Return the minimum partition count to sort or group ``size`` bytes of in-memory data."""
    return math.ceil(size / _SORTED_BYTES)


def sort_partition_count(spark: SparkSession, size: int) -> int:
    """Return at least :func:`min_sort_partitions`, using all cores unless tasks get too small.

    The session's shuffle partition count is fixed, so those partitions grow with the input.
    The result is at least two, because Spark reshuffles a single partition for a join.
    """
    return max(min_sort_partitions(size), writer_count(spark, size), 2)
