"""Landed post snapshots clustered by day and id, so date range queries avoid a full scan.

A post is represented by its earliest or latest snapshot, whose creation time may differ from that
of its other snapshots. In a plain table, every date range query would therefore have to scan the
ids of all days. Here that is done once, at write time: a post whose snapshots span several days
gets cross-day references under each of them, recording when it was first and last fetched. This
makes any date range self-contained.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    inline,
    size,
    struct,
)

from hustings import schemas
from hustings.functions.dates import DayRange, epoch_to_utc_date, month_start
from hustings.operators.lookup import bloom_prefilter, anti_join_keys
from hustings.operators.posts import SNAPSHOT_KEY
from hustings.operators.seeking import filter_by_key_ranges, seekable_write_options
from hustings.operators.sizing import broadcast_if_small, estimate_bytes, writer_count
from hustings.scratch import Workspace
from hustings.sinks.by_post_id import PostIdTable, repartition_by_id_range
from hustings.sinks.versioned import VersionedTable


class SnapshotStore(VersionedTable):
    """All post snapshots, stored by post creation date, plus their cross-day references."""

    derived_columns = "filed_month DATE"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.ARCHIVED_SNAPSHOTS)
        self._erased = PostIdTable(spark, self._folder / "_erased", schemas.POST_IDS)

    def add(self, landed: DataFrame) -> None:
        """Append new snapshots, skipping erased posts. Snapshots may arrive in any order.

        Files are sorted by id within each day and have Bloom filters, so looking up existing
        snapshots of the same posts skips most of the data.
        """
        self.create()
        lookup_columns = [*SNAPSHOT_KEY, "created_utc"]
        with Workspace(self.spark, "sightings") as workspace:
            if self._erased.exists():
                erased_ids = workspace.save(
                    filter_by_key_ranges(self._erased.read(), landed, "post_id")
                )
                landed = anti_join_keys(landed, erased_ids)
            existing = workspace.save(
                filter_by_key_ranges(
                    self.of_days().select(lookup_columns), landed, "post_id"
                )
            )
            duplicates = workspace.save(
                existing.join(landed, SNAPSHOT_KEY, "left_semi")
            )
            new_snapshots = workspace.save(
                landed.join(broadcast_if_small(duplicates), SNAPSHOT_KEY, "left_anti")
            )
            if new_snapshots.isEmpty():
                return
            combined = existing.union(new_snapshots.select(lookup_columns))
            multi_timestamp_ids = workspace.save(
                _find_posts_with_multiple_timestamps(combined)
            )
            references = workspace.save(
                _build_cross_day_references(
                    bloom_prefilter(combined, multi_timestamp_ids, "post_id")
                )
            )
            df = new_snapshots.withColumn("filed_on", _posted_date()).unionByName(
                references, allowMissingColumns=True
            )
            num_partitions = writer_count(self.spark, estimate_bytes(new_snapshots))
            self.append(
                df.repartitionByRange(num_partitions, "filed_on", *SNAPSHOT_KEY)
            )

    def of_days(self, days: DayRange | None = None) -> DataFrame:
        """Return all snapshots, or those in ``days`` plus references that may supersede them."""
        df = self._scan()
        is_snapshot = col("filed_on").eqNullSafe(_posted_date())
        if days:
            start_date, end_date = (
                expr(f"DATE '{day}'") for day in (days.first, days.last)
            )
            month_filter = col("filed_month").between(month_start(start_date), end_date)
            df = df.filter(month_filter & col("filed_on").between(start_date, end_date))
        row_filter = is_snapshot | ~days.holds("created_utc") if days else is_snapshot
        return df.filter(row_filter).select(self.schema.names).drop("filed_on")

    def erase(self, posts: DataFrame) -> int:
        """Delete each ``post_id`` in a materialized DataFrame and return how many were stored.

        The ids are persisted first, which permanently blocks their snapshots and lets the next call
        finish an interrupted erasure. The table is rewritten only if it contains any of them.
        """
        df = self.read()
        self._erased.create()
        with Workspace(self.spark, "erasure") as workspace:
            already_erased = filter_by_key_ranges(self._erased.read(), posts, "post_id")
            new_ids = workspace.save(
                posts.select("post_id").dropna().subtract(already_erased)
            )
            if not new_ids.isEmpty():
                self._erased.append(
                    repartition_by_id_range(new_ids, estimate_bytes(new_ids))
                )
            erased_ids = self._erased.read()
            ids_in_range = filter_by_key_ranges(
                df.select("post_id"), erased_ids, "post_id"
            )
            ids_to_delete = workspace.save(ids_in_range.intersect(erased_ids))
            if deleted_count := ids_to_delete.count():
                self.replace(anti_join_keys(df, ids_to_delete))
        return deleted_count

    def compact(self) -> None:
        """Compact the files left by repeated appends to recluster rows by day."""
        df = self.read()
        num_partitions = writer_count(self.spark, estimate_bytes(df))
        self.replace(df.repartitionByRange(num_partitions, "filed_on", *SNAPSHOT_KEY))

    def _write_files(self, df: DataFrame, path: str) -> None:
        with_month = df.withColumn("filed_month", month_start("filed_on"))
        writer = with_month.sortWithinPartitions(
            "filed_month", "filed_on", "post_id"
        ).write
        writer.options(**seekable_write_options("post_id")).partitionBy(
            "filed_month"
        ).parquet(path)


def _find_posts_with_multiple_timestamps(snapshots: DataFrame) -> DataFrame:
    """Return ids that may need cross-day references. Min/max is cheaper than ``collect_set``."""
    timestamps_differ = F.min("created_utc") != F.max("created_utc")
    return (
        snapshots.groupBy("post_id")
        .agg(timestamps_differ.alias("differ"))
        .filter("differ")
        .drop("differ")
    )


def _build_cross_day_references(snapshots: DataFrame) -> DataFrame:
    """Build references to each post's earliest and latest snapshots for the other days it spans."""
    snapshot = struct("fetched_at", "created_utc")
    earliest_and_latest = array(F.min(snapshot), F.max(snapshot))
    return (
        snapshots.groupBy("post_id")
        .agg(
            collect_set(_posted_date()).alias("days"), earliest_and_latest.alias("ends")
        )
        .filter(size("days") > 1)
        .select("post_id", "ends", explode("days").alias("filed_on"))
        .select("post_id", "filed_on", inline("ends"))
        .filter(col("filed_on") != _posted_date())
    )


def _posted_date() -> Column:
    return epoch_to_utc_date("created_utc")
