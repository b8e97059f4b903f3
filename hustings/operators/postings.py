"""Build sorted inverted index entries from posts without shuffling one row per entry.

Entries are shuffled as posting runs: rows with one word and arrays of the posts that contain it.
Spark partitions the runs, and each task merges its runs by timestamp.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    floor,
    get,
    lit,
    pmod,
    split,
    when,
    xxhash64,
)

_POST_COLUMNS = ["created_utc", "post_id", "increment"]
_RUN_SCHEMA = "word STRING, created_utc ARRAY<BIGINT>, post_id ARRAY<BIGINT>, increment ARRAY<BIGINT>"
_ENTRY_SCHEMA = (
    "shelf INT, word STRING, created_utc BIGINT, post_id BIGINT, increment BIGINT"
)
_MAX_RUN_LENGTH = 1 << 10
# Approximate bytes of posts and of runs, respectively, that a worker buffers at a time.
_PACKED_BYTES, _MERGED_BYTES = 8 << 20, 192 << 20
_BATCH_ROWS = 1 << 16
_NUM_BUCKETS = 1 << 14
_SAMPLED_ROWS = 20_000
_LEAST_SAMPLED_SHARE = 1 / 64
# Timestamps before 1970 or after 4147 sort to the start or end of their word's entries, in any order.
_TIME_BITS = 36

# Pickle this module by value so that workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_posting_runs(posts: DataFrame) -> DataFrame:
    """Build posting runs from the space-separated ``words`` column, counting a word once per row."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_packed, _buffer_batches(batches, _PACKED_BYTES))

    long_columns = (col(name).cast("long") for name in _POST_COLUMNS)
    return posts.select("words", *long_columns).mapInArrow(pack_batches, _RUN_SCHEMA)


def estimate_bucket_sizes(posts: DataFrame, row_count: int) -> np.ndarray:
    """Estimate how many entries :func:`build_posting_runs` produces per word hash bucket.

    The counts are only used to balance tasks, so a sample of the ``row_count`` posts is enough.
    """
    fraction = max(_SAMPLED_ROWS / max(row_count, _SAMPLED_ROWS), _LEAST_SAMPLED_SHARE)
    exploded_words = explode(array_distinct(split("words", " "))).alias("word")
    sample = posts.sample(fraction, seed=0).select(exploded_words).filter("word != ''")
    sizes = np.zeros(_NUM_BUCKETS, np.int64)
    for bucket, count in _with_bucket(sample).groupBy("_bucket").count().collect():
        sizes[bucket] = count / fraction
    return sizes


def repartition_evenly(
    runs: DataFrame, sizes: np.ndarray, shelves: int, tasks: int
) -> DataFrame:
    """Repartition runs into equally sized ranges of buckets, ordered by shelf (index shard).

    To limit the files a search opens, a shelf is only split above twice the average partition size,
    and a bucket only above the average. The runs of a larger bucket are salted across its range.
    A word's shelf must be determined by its hash modulo ``shelves``, a power of two.
    """
    buckets = np.argsort(np.arange(_NUM_BUCKETS) % shelves, kind="stable")
    widths = sizes[buckets] + 1
    total, width = int(widths.sum()), col("_width")
    shelf_ids = buckets % shelves
    shelf_sizes = widths.reshape(shelves, -1).sum(axis=1)
    is_unsplit = (shelf_sizes <= 2 * total / tasks)[shelf_ids]
    ends = np.where(
        is_unsplit,
        (shelf_sizes.cumsum() - shelf_sizes // 2)[shelf_ids],
        widths.cumsum(),
    )
    widths[is_unsplit] = 1
    bucket_ranges = pa.table({"_bucket": buckets, "_end": ends, "_width": widths})
    salt = pmod(xxhash64("word", get("post_id", 0)), width)
    position = col("_end") - when(width > total / tasks, salt + 1).otherwise(width / 2)
    partition_id = floor(position / total * tasks).cast("int")
    return (
        _with_bucket(runs)
        .join(broadcast(runs.sparkSession.createDataFrame(bucket_ranges)), "_bucket")
        .select(*runs.columns, partition_id.alias("_task"))
        .repartitionById(tasks, "_task")
        .drop("_task")
    )


def merge_posting_runs(runs: DataFrame) -> DataFrame:
    """Merge runs with a ``shelf`` column into entries sorted by shelf, word and time per partition.

    A partition that is too large to buffer is emitted as several sorted sequences.
    """

    def merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _buffer_batches(batches, _MERGED_BYTES):
            yield from _merge_runs(chunk)

    return runs.mapInArrow(merge_batches, _ENTRY_SCHEMA)


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_bucket", pmod(xxhash64("word"), lit(_NUM_BUCKETS)))


def _buffer_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _packed(posts: pa.Table) -> pa.RecordBatch:
    posts = posts.sort_by("created_utc")
    tokens = pc.split_pattern(posts["words"].combine_chunks(), " ")
    encoded = tokens.flatten().dictionary_encode()
    pairs = (
        encoded.indices.to_numpy().astype(np.int64) << 32
        | tokens.value_parent_indices().to_numpy()
    )
    pairs = np.sort(
        pairs[encoded.indices.to_numpy() != encoded.dictionary.index("").as_py()]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    word_ids = pairs >> 32
    post_indices = pairs & 0xFFFFFFFF
    is_run_start = np.diff(word_ids, prepend=-1) != 0
    is_run_start[::_MAX_RUN_LENGTH] = True
    starts = np.flatnonzero(is_run_start)
    offsets = pa.array(np.append(starts, len(pairs)), pa.int32())
    columns = (
        posts[name].take(post_indices).combine_chunks() for name in _POST_COLUMNS
    )
    arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    return pa.record_batch(
        [encoded.dictionary.take(word_ids[starts]), *arrays], ["word", *_POST_COLUMNS]
    )


def _merge_runs(runs: pa.Table) -> Iterator[pa.RecordBatch]:
    run_keys = runs.select(["shelf", "word"]).combine_chunks()
    run_order = pc.sort_indices(
        run_keys, [("shelf", "ascending"), ("word", "ascending")]
    ).to_numpy()
    rank = np.empty(len(runs), np.int64)
    rank[run_order] = (
        run_keys["word"].take(run_order).combine_chunks().dictionary_encode().indices
    )
    lengths = pc.list_value_length(runs["post_id"]).to_numpy()
    run_indices = np.repeat(np.arange(len(runs), dtype=np.int32), lengths)
    columns = {
        name: pc.list_flatten(runs[name]).combine_chunks() for name in _POST_COLUMNS
    }
    sort_keys = (
        columns["created_utc"].fill_null(0).to_numpy().clip(0, (1 << _TIME_BITS) - 1)
    )
    sort_keys |= (rank << _TIME_BITS)[run_indices]
    entry_order = sort_keys.argsort(kind="stable")
    for start in range(0, len(entry_order), _BATCH_ROWS):
        batch_indices = entry_order[start : start + _BATCH_ROWS]
        entries = run_keys.take(run_indices[batch_indices])
        for name, column in columns.items():
            entries = entries.append_column(name, column.take(batch_indices))
        yield from entries.to_batches()
