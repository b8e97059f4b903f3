"""Tables laid out for data skipping with :func:`hustings.operators.seeking.filter_by_key_ranges`."""

from pyspark.sql import DataFrame

from hustings.operators.seeking import seekable_write_options
from hustings.operators.sizing import min_sort_partitions, writer_count
from hustings.sinks.versioned import VersionedTable

# Approximate ratio of row size during a sort to row size on disk.
_DECOMPRESSION_FACTOR = 3


class PostIdTable(VersionedTable):
    """A versioned table whose files are sorted by ``post_id`` and have Bloom filters on it."""

    def _write_files(self, df: DataFrame, path: str) -> None:
        writer = df.sortWithinPartitions("post_id").write.options(
            **seekable_write_options("post_id")
        )
        writer.parquet(path, compression="zstd")


def repartition_by_id_range(posts: DataFrame, size_bytes: int) -> DataFrame:
    """Range-partition about ``size_bytes`` of posts so one write's files have disjoint ID ranges."""
    num_partitions = max(
        writer_count(posts.sparkSession, size_bytes),
        min_sort_partitions(size_bytes * _DECOMPRESSION_FACTOR),
    )
    return posts.repartitionByRange(num_partitions, "post_id")
