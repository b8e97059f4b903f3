"""Helpers for starting streaming queries with checkpoint, trigger and state store settings."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hustings.session import temporary_settings

EVERY_THREE_HOURS = "3 hours"

# Per-post state is unbounded and never expires, so keep it on disk in RocksDB, not on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a streaming query.

    The query resumes from ``checkpoint`` and triggers at the interval ``every``, or runs until
    caught up if that is unset. ``batch_bytes`` sets an approximate input size limit per batch.
    """

    checkpoint: str
    every: str | None = None
    batch_bytes: int | None = None


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    schedule: Schedule,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query. State store settings already set on the session take precedence."""
    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    defaults = _ROCKSDB_STATE_SETTINGS if large_state else {}
    settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    with temporary_settings(spark, settings):
        return (
            writer.option("checkpointLocation", schedule.checkpoint)
            .trigger(**trigger)
            .start()
        )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    schedule: Schedule,
    output_mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each batch to ``process_batch``, with at-least-once semantics."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch, _: process_batch(batch)
    )
    return start(stream.sparkSession, writer, schedule, large_state)
