"""The post store: scored posts, deduplicated by a permanent primary key."""

import math
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    pmod,
    unix_date,
    xxhash64,
)

from hustings import schemas
from hustings.figures import SourceMetrics, RowCounter
from hustings.functions.dates import to_utc_date, month_start, week_start
from hustings.operators.sizing import estimate_bytes, writer_count
from hustings.scratch import cached
from hustings.sinks.key_table import KeyTable
from hustings.sinks.marks import ErasureMarkers
from hustings.sinks.versioned import Version, VersionedTable

TARGET_FILE_BYTES = 256 << 20
# Approximate size of a row, excluding its key and text.
_ROW_OVERHEAD_BYTES = 64
_MARKERS_FILE = "_marks.json"
_DAILY_SIZES_SCHEMA = pa.schema(
    {"day": pa.int32(), "posts": pa.int64(), "bytes": pa.int64()}
)


class PostStore(VersionedTable):
    """A table with one row per ``pk``, where the first write wins.

    Posts are partitioned by the month of ``posted_at`` and sorted by day, so filters on day, week
    or month can skip data. Every job writes this layout, producing about one file per task plus
    one per month. Existing keys are looked up in :attr:`keys`, which uses only the key, so a
    mismatch between a row's key and its timestamp is harmless.
    """

    derived_columns = "posted_on DATE, posted_week DATE, posted_month DATE"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.POSTS_SCHEMA)
        self.keys = KeyTable(self)

    def load(self, posts: DataFrame) -> None:
        """Bulk load scored posts with distinct keys, such as a backfill, skipping existing keys."""
        self.create()
        if self.version() is None and self.marks() is None:
            self.add(posts)
            return
        # Anti-join on the key column alone to avoid reading the text of existing posts.
        excluded_keys = self._with_marked_keys(self.read().select("pk"), posts)
        with cached(
            posts.select("pk").join(excluded_keys, "pk", "left_anti")
        ) as new_keys:
            if new_keys.count():
                self.add(posts.join(new_keys, "pk", "left_semi"))

    def add_new(
        self, posts: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
    ) -> SourceMetrics:
        """Score and append the :meth:`admissible` posts of an unscored batch with distinct keys.

        ``score_fn`` maps posts to their ``pk``, ``polarity`` and ``subjectivity``. Scoring is the
        expensive step, so it runs only on new posts. A batch already partitioned by key keeps its
        partitioning, and its text is shuffled only once more, for the write.
        """
        self.create()
        with cached(posts) as batch:
            daily_sizes = _collect_daily_sizes(batch)
            markers = self.marks()
            if not daily_sizes:
                return SourceMetrics()
            scored = batch.join(score_fn(self.admissible(batch)), "pk")
            row_counter = RowCounter(_repartition_by_day_size(scored, daily_sizes))
            self.append(row_counter.rows)
            return SourceMetrics(
                keys_matched=pc.sum(daily_sizes["posts"]).as_py(),
                keys_added=row_counter.total(),
                kept_out=markers.marked_keys(batch).count() if markers else 0,
            )

    def admissible(self, posts: DataFrame) -> DataFrame:
        """Filter materialized or cached posts to those neither stored nor marked as withdrawn."""
        excluded_keys = self._with_marked_keys(
            self.keys.known(posts.select("pk")), posts
        )
        return posts.join(excluded_keys, "pk", "left_anti")

    def add(self, posts: DataFrame, like: DataFrame | None = None) -> None:
        """Append scored posts known to be admissible, sized by their unscored form ``like``."""
        self.append(
            _repartition_by_day_size(
                posts, _collect_daily_sizes(posts if like is None else like)
            )
        )

    def rewrite(self, posts: DataFrame) -> Version:
        """Overwrite the store with ``posts``, an updated version of its current rows."""
        return self.replace(
            _repartition_by_day_size(posts, _collect_daily_sizes(self.read()))
        )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the small files left by appends into files of about ``file_bytes`` on disk."""
        if file_bytes < 1:
            raise ValueError("the size of a file must be positive")
        posts = self.read()
        if daily_sizes := _collect_daily_sizes(posts):
            num_partitions = math.ceil(estimate_bytes(self._scan()) / file_bytes)
            self.replace(_repartition_by_day_size(posts, daily_sizes, num_partitions))

    def heed(self, markers: ErasureMarkers) -> None:
        """Persist the location of ``markers`` so that every later job excludes marked posts."""
        self.create()
        if (registered := self.marks()) is None:
            self._folder.write_json(_MARKERS_FILE, {"location": markers.uri})
        elif registered.uri != markers.uri:
            raise ValueError(
                f"the marks of {self.uri} are at {registered.uri}, not {markers.uri}"
            )

    def marks(self) -> ErasureMarkers | None:
        if not self._folder.exists(_MARKERS_FILE):
            return None
        return ErasureMarkers(
            self.spark, self._folder.read_json(_MARKERS_FILE)["location"]
        )

    def require_layout(self) -> None:
        """Reject legacy stores partitioned by key month, which support only full scans."""
        if self._folder.glob("snapshot=*/batch=*/key_month=*"):
            raise ValueError(
                f"{self.uri} is not filed by date; load it into a new store"
            )

    def _with_marked_keys(self, keys: DataFrame, posts: DataFrame) -> DataFrame:
        markers = self.marks()
        return keys.union(markers.marked_keys(posts)) if markers else keys

    def _write_files(self, df: DataFrame, path: str) -> None:
        self.require_layout()
        day = to_utc_date("posted_at")
        date_columns = {
            "posted_on": day,
            "posted_week": week_start(day),
            "posted_month": month_start(day),
        }
        sorted_df = df.withColumns(date_columns).sortWithinPartitions(
            "posted_month", "posted_on"
        )
        sorted_df.write.partitionBy("posted_month").parquet(path)


def _collect_daily_sizes(posts: DataFrame) -> pa.Table:
    """Collect ``posts`` and ``bytes`` totals, sorted by epoch ``day``. Only one row per day."""
    row_bytes = (
        octet_length("pk")
        + coalesce(octet_length("text"), lit(0))
        + _ROW_OVERHEAD_BYTES
    )
    by_day = posts.groupBy(unix_date(to_utc_date("posted_at")).alias("day"))
    sizes = by_day.agg(
        count("*").alias("posts"), F.sum(row_bytes).alias("bytes")
    ).collect()
    return pa.Table.from_pylist(
        [row.asDict() for row in sizes], _DAILY_SIZES_SCHEMA
    ).sort_by("day")


def _repartition_by_day_size(
    posts: DataFrame, daily_sizes: pa.Table, num_partitions: int | None = None
) -> DataFrame:
    """Repartition posts into contiguous date ranges of equal size, using cumulative daily bytes.

    Partitioning by key would make every task write a small file for every month, and partitioning
    by day would be skewed, sending the current day (most of a batch) to a single task. Posts whose
    day is missing from ``daily_sizes`` are hashed across all partitions.
    """
    if not daily_sizes:
        return posts
    end_offsets = pc.cumulative_sum(daily_sizes["bytes"])
    byte_ranges = pa.table(
        {
            "_day": daily_sizes["day"],
            "_end": end_offsets,
            "_bytes": daily_sizes["bytes"],
        }
    )
    byte_ranges = broadcast(posts.sparkSession.createDataFrame(byte_ranges))
    total_bytes = end_offsets[-1].as_py()
    key_hash = xxhash64("pk")
    num_partitions = num_partitions or writer_count(posts.sparkSession, total_bytes)
    offset = coalesce(
        col("_end") - 1 - pmod(key_hash, "_bytes"), pmod(key_hash, lit(total_bytes))
    )
    return (
        posts.join(
            byte_ranges,
            unix_date(to_utc_date("posted_at")).eqNullSafe(col("_day")),
            "left",
        )
        .select(
            *posts.columns,
            floor(offset / total_bytes * num_partitions).cast("int").alias("_task"),
        )
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )
