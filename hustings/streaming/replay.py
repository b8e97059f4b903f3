"""Replay a table through a streaming job to simulate its output on historical data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery

from hustings.scratch import Workspace
from hustings.session import temporary_settings
from hustings.sources.tables import Tables
from hustings.streaming.runner import Schedule

REPLAY_BATCHES = 3
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def split_by_range(
    df: DataFrame, range_key: Column, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows into equal-width ranges of ``range_key``, which must be a non-null integer."""
    low, high = df.select(F.min(range_key), F.max(range_key)).first()
    if low is None:
        return [df]
    bounds = [low + (high - low + 1) * i // num_batches for i in range(num_batches + 1)]
    return [
        df.filter(range_key.between(start, end - 1))
        for start, end in zip(bounds, bounds[1:])
    ]


def split_by_fetch_time(submissions: DataFrame) -> list[DataFrame]:
    """Split snapshots into batches ordered by fetch time, keeping each fetch in one batch."""
    return split_by_range(submissions, unix_micros("fetched_at"))


def split_by_hash(
    df: DataFrame, keys: Sequence[str], num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows by a hash of ``keys``, so that every batch spans the full time range."""
    bucket = pmod(xxhash64(*keys), lit(num_batches))
    return [df.filter(bucket == i) for i in range(num_batches)]


class Replay(Workspace):
    """Feeds ``batches`` of the table ``name`` to a job through a temporary landing folder.

    The job reads from :attr:`tables`, which points that table at the landing folder. The landed
    files and the job's checkpoint are removed when the ``with`` block exits.
    """

    def __init__(self, tables: Tables, name: str, batches: Sequence[DataFrame]):
        super().__init__(tables.spark, "replay")
        self.tables = tables.relocated(name, self / "landing")
        self._name, self._batches = name, batches

    def __enter__(self) -> "Replay":
        self.make("landing")
        return self

    def stream(self) -> DataFrame:
        return self.tables.stream(self._name)

    def run(self, start_query: Callable[[Schedule], StreamingQuery]) -> None:
        """Write each batch to the landing folder, then resume the job until it has caught up.

        AQE cannot coalesce streaming state partitions. Replay state is short-lived and never needs
        to scale out, so shuffle partitions are capped at the default parallelism.
        """
        spark = self.tables.spark
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            spark.sparkContext.defaultParallelism,
        )
        for batch in self._batches:
            batch.write.mode("append").parquet(self / "landing")
            with temporary_settings(
                spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
            ):
                query = start_query(Schedule(self / "checkpoint"))
            query.awaitTermination()
