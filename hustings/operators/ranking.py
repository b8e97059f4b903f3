"""Ranking operators that stay parallel on heavily skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from hustings.functions.columns import ColumnOrName
from hustings.scratch import Workspace, materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 256
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits every group to ``k`` rows within each map task, so even a hot key shuffles only
    ``k`` rows per task. That optimisation is disabled for large ``k``, in which case the groups
    are salted and limited per salt first.
    """

    def limit_per_group(
        frame: DataFrame, group_keys: Sequence[ColumnOrName]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order_by)
        )
        return frame.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_per_group(df, [*keys, pmod(xxhash64(*df.columns), lit(_NUM_SALTS))])
    return limit_per_group(df, keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by ``order_by``; ``dropDuplicates`` would keep an arbitrary one."""
    return top_k(df, keys, order_by, 1, "_place").drop("_place")


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    index_col: str,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Assign global row numbers from 0 without moving all rows to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes
    of the preceding partitions. Range bounds are sampled, so the sorted rows are materialised first,
    in ``workspace`` if given. Otherwise recomputation after executor loss could repartition them.
    """
    with_ids = df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    ordered = (
        workspace.save(with_ids) if workspace else materialize(with_ids, "ordered")
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = [0]
    for i in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    offset = get(lit(offsets).cast("array<bigint>"), partition_id)
    position = col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return ordered.select((offset + position).alias(index_col), *df.columns)
