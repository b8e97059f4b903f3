"""Stateful streaming views over posts that tolerate late and duplicate rows."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    timestamp_seconds,
    try_divide,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from hustings.operators.approval import get_complete_opinions, vote_aggregates
from hustings.operators.posts import with_post_key
from hustings.operators.search import match_snapshots
from hustings.sinks.versioned import VersionedTable
from hustings.streaming.runner import Schedule, for_each_batch, start


@dataclass(frozen=True)
class AppendStream:
    """An append-only stream, written exactly once to the Parquet folder ``path``."""

    rows: DataFrame
    path: str

    def start(self, schedule: Schedule) -> StreamingQuery:
        writer = self.rows.writeStream.format("parquet").option("path", self.path)
        return start(self.rows.sparkSession, writer, schedule, large_state=True)

    def read(self) -> DataFrame:
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(self.path)


@dataclass(frozen=True)
class UpsertStream:
    """A streaming aggregate whose changed rows are upserted by ``keys`` into the table ``path``."""

    rows: DataFrame
    keys: list[str]
    path: str
    large_state: bool = False

    def start(self, schedule: Schedule) -> StreamingQuery:
        return for_each_batch(
            self.rows, self._table().append, schedule, "update", self.large_state
        )

    def read(self) -> DataFrame:
        return self._table().read_latest(self.keys)

    def compact(self) -> None:
        """Drop rows superseded by later batches. Call only while the stream is stopped."""
        self._table().replace(self.read())

    def _table(self) -> VersionedTable:
        return VersionedTable(self.rows.sparkSession, self.path, self.rows.schema)


def new_keys(submissions: DataFrame, catalog: DataFrame, path: str) -> AppendStream:
    """Emit each post store key once, on its first occurrence."""
    keyed_posts = with_post_key(match_snapshots(submissions, catalog))
    return AppendStream(
        _deduplicate_stream(
            keyed_posts.select("pk", "user_id", "posted_at", "candidate"), ["pk"]
        ),
        path,
    )


def mention_counts(
    submissions: DataFrame, catalog: DataFrame, path: str, length: str = "3 hours"
) -> UpsertStream:
    """Count distinct posts per candidate in tumbling windows over post creation time."""
    window_start = window(timestamp_seconds("created_utc"), length)["start"]
    mentions = match_snapshots(submissions, catalog).select(
        "candidate", window_start.alias("window_start"), "post_id"
    )
    keys = ["candidate", "window_start"]
    counts = (
        _deduplicate_stream(mentions, mentions.columns)
        .groupBy(*keys)
        .agg(count("*").alias("posts"))
    )
    return UpsertStream(counts, keys, path, large_state=True)


def sliding_approval(
    posts: DataFrame, path: str, length: str = "24 hours", step: str = "3 hours"
) -> UpsertStream:
    """Compute each candidate's approval per sliding window from a stream of scored posts."""
    vote_totals = (
        get_complete_opinions(posts)
        .groupBy(
            "candidate",
            window("posted_at", length, step)["start"].alias("window_start"),
        )
        .agg(*vote_aggregates())
    )
    approval = vote_totals.withColumn(
        "approval", try_divide("approving_votes", "total_votes")
    )
    return UpsertStream(approval, ["candidate", "window_start"], path)


def vote_tracker(submissions: DataFrame, path: str) -> UpsertStream:
    """Track each post's first and latest score, and the votes missed by keeping only the first."""
    snapshots = submissions.select("post_id", "fetched_at", "score")
    vote_stats = (
        _deduplicate_stream(snapshots, ["post_id", "fetched_at"])
        .groupBy("post_id")
        .agg(
            count("*").alias("sightings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            min_by("score", "fetched_at").alias("first_score"),
            max_by("score", "fetched_at").alias("last_score"),
        )
        .withColumn("missed_votes", col("last_score") - col("first_score"))
    )
    return UpsertStream(vote_stats, ["post_id"], path, large_state=True)


def _deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a hot key would
    go to one task. Deduplicating each Arrow batch first reduces them to one in ten thousand.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
