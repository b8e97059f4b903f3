"""Salted joins and hot key detection for skewed data."""

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hustings.functions.columns import unique_column_name
from hustings.operators.sizing import is_small
from hustings.scratch import cached

_BUCKETS_PER_PARTITION = 4
_MIN_BUCKET_ROWS = 64
_SAMPLES_PER_TASK = 200


def target_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets needed to hash a table evenly across shuffle partitions."""
    return _BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    weight_col: str,
    salt_by: Column,
) -> DataFrame:
    """Inner or left join ``df`` to a materialised lookup table, salting hot keys.

    ``lookup_df`` has one row per ``key``, and ``weight_col`` holds that key's approximate row count
    in ``df``. A small lookup table is broadcast. Otherwise each hot key's rows are split into even
    buckets by hashing ``salt_by``, and its lookup row is replicated for each bucket. There are
    fewer than :func:`target_bucket_count` hot keys, which bounds the size of their broadcast.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    salt_count = greatest(
        ceil(col(weight_col) / _rows_per_bucket(lookup_df, weight_col)), lit(1)
    )
    salt_col = unique_column_name("salt", df, lookup_df)
    hot_keys = lookup_df.filter(salt_count > 1).select(key, salt_count.alias(salt_col))
    salted = df.join(broadcast(hot_keys), key, "left").withColumn(
        salt_col, coalesce(pmod(xxhash64(salt_by), col(salt_col)), lit(0))
    )
    replicated = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), salt_count - 1))
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def compute_salt_counts(df: DataFrame, key: str) -> Callable[[str], Column]:
    """Count rows per key and return a function that maps a key column to its salt bucket count.

    Only hot key hashes are collected, and there are fewer than :func:`target_bucket_count`.
    """
    hashes_by_salt_count = defaultdict(list)
    with cached(df.groupBy(xxhash64(key)).count(), merge_partitions=True) as counts:
        bucket_size = _rows_per_bucket(counts, "count")
        for key_hash, count in counts.filter(col("count") > bucket_size).collect():
            hashes_by_salt_count[1 << math.ceil(math.log2(count / bucket_size))].append(
                f"{key_hash}L"
            )

    def get_salt_count(column: str) -> Column:
        cases = " ".join(
            f"WHEN xxhash64(`{column}`) IN ({', '.join(hashes)}) THEN {salt_count}"
            for salt_count, hashes in hashes_by_salt_count.items()
        )
        return expr(f"CASE {cases} ELSE 1 END") if cases else lit(1)

    return get_salt_count


def sample_hot_key_hashes(df: DataFrame, key: str, rows_per_task: float) -> list[int]:
    """Return the ``xxhash64`` of keys estimated to have more than ``rows_per_task / 2`` rows.

    The estimate is based on a sample and yields at most about two keys per task.
    """
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    counts = df.select(key).sample(fraction, seed=0).groupBy(xxhash64(key)).count()
    return [
        key_hash
        for key_hash, _ in counts.filter(
            col("count") > rows_per_task * fraction / 2
        ).collect()
    ]


def _rows_per_bucket(counts: DataFrame, weight_col: str) -> float:
    total = counts.agg(F.sum(weight_col)).first()[0] or 0
    return max(total / target_bucket_count(counts.sparkSession), _MIN_BUCKET_ROWS)
