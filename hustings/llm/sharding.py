"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), run entirely in the JVM.

Rows are ordered by text hash, then id hash, which randomizes the corpus order and keeps duplicate
texts adjacent. Each pass counts the exact bytes between candidate key boundaries and refines the
histogram wherever none is close enough to an ideal shard boundary. The passes read only keys and
sizes. Full rows are shuffled once, after all splitters are known.
"""

import json
import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    from_json,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from hustings.functions.columns import unique_column_name
from hustings.llm.documents import text_hash
from hustings.operators.skew import target_bucket_count
from hustings.scratch import Workspace, materialize

_TEXT_BITS, _ID_BITS = 40, 22
# A sentinel bit above the key bits is always set, so a key prefix encodes its own length.
_KEY_BITS = _TEXT_BITS + _ID_BITS
_PROBE_BITS, _LEAST_SPLIT_BITS = 8, 4
# Together with the number of shards, this bounds the histogram that is collected and broadcast.
_MAX_SUB_BINS = 1 << 16
_SMALL_ROW_COUNT = 64


class _Bin(NamedTuple):
    """Histogram bin for the rows whose keys start with ``prefix``. Bins sort in key order."""

    low: int
    high: int
    prefix: int
    size: int
    rows: int


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.005
) -> DataFrame:
    """Add each row's ``size``, 0-based ``shard`` and contiguous 0-based ``slot`` in the shard.

    The size is the text's UTF-8 byte length plus 1 for a separator, so 1 for a null or empty text.
    Each splitter is within ``tolerance`` times the shard size of its ideal position. Duplicate
    texts are split across shards only when that requires it. A splitter inside a single large row
    moves to its nearer end, which may leave a shard empty. The package's edge-case rules apply.

    Slots are numbered within bins of known row count, so no task processes a whole shard. Rows
    with the same id and text share a bin and are split by row number. If there are too many for
    one task, their keys are salted first, in no particular order.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    key_col, prefix_col, parts_col, pos_col = (
        unique_column_name(n, docs) for n in ("key", "prefix", "parts", "place")
    )
    num_buckets = min(target_bucket_count(spark), _MAX_SUB_BINS)

    def build_histogram(df: DataFrame) -> tuple[list[_Bin], dict[int, int]]:
        with Workspace(spark, "shard-keys") as workspace:
            keys = workspace.save(df.select(key_col, size).toDF("key", "size"))
            return _refine_histogram(keys, num_shards, tolerance, num_buckets)

    keyed = docs.withColumn(key_col, explode(array(_key(col("doc_id")))))
    bins, splits = build_histogram(keyed)
    if hot_keys := [bin_.low for bin_ in _find_oversized_bins(bins, num_buckets)]:
        keyed = _disambiguate_duplicate_keys(keyed, key_col, hot_keys)
        bins, splits = build_histogram(keyed)

    row_number = F.row_number().over(
        Window.partitionBy(prefix_col).orderBy(key_col, "doc_id", "text")
    )
    part = element_at(
        F.filter(parts_col, lambda part: part["first"] <= col(pos_col)), -1
    )
    slot = part["slot"] + col(pos_col) - part["first"]
    return (
        keyed.withColumn(prefix_col, _refined_prefix(key_col, splits))
        .withColumn(pos_col, row_number - 1)
        .join(
            broadcast(
                _build_shard_lookup(spark, bins, num_shards).toDF(prefix_col, parts_col)
            ),
            prefix_col,
            "left",
        )
        .withColumns({"size": size, "shard": part["shard"], "slot": slot})
        .drop(key_col, prefix_col, parts_col, pos_col)
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, tolerance: float = 0.005
) -> None:
    """Write :func:`assign_shards` to a new Parquet path, partitioned by shard, sorted by slot."""
    sharded = assign_shards(docs, num_shards, tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _key(row_id: Column) -> Column:
    text_part = shiftleft(shiftrightunsigned(text_hash(), 64 - _TEXT_BITS), _ID_BITS)
    return (
        text_part
        + shiftrightunsigned(xxhash64(row_id), 64 - _ID_BITS)
        + (1 << _KEY_BITS)
    )


def _disambiguate_duplicate_keys(
    keyed: DataFrame, key_col: str, hot_keys: list[int]
) -> DataFrame:
    """Salt hot keys with row position instead of id, materialized to be stable across passes."""
    is_hot_key = col(key_col).isin(hot_keys)
    salted = keyed.filter(is_hot_key).withColumn(
        key_col, _key(monotonically_increasing_id())
    )
    return keyed.filter(~is_hot_key).union(materialize(salted, "repeated-rows"))


def _refine_histogram(
    keys: DataFrame, num_shards: int, tolerance: float, num_buckets: int
) -> tuple[list[_Bin], dict[int, int]]:
    """Return the final histogram and a map from each split prefix to its sub-bins' bit shift."""
    bins, splits = [], {}
    probes = {1: _KEY_BITS - max(_PROBE_BITS, (4 * num_buckets).bit_length())}
    while probes:
        splits |= probes
        bin_stats = (
            keys.groupBy(_refined_prefix("key", probes).alias("prefix"))
            .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
            .filter(isnotnull("prefix"))
        )
        sub_bins = [
            _Bin(low, high, prefix, *totals)
            for prefix, low, high, *totals in bin_stats.collect()
        ]
        bins = sorted(
            [*sub_bins, *(bin_ for bin_ in bins if bin_.prefix not in probes)]
        )
        split_bits = _find_oversized_bins(bins, num_buckets)
        for coarse_bin in _find_coarse_bins(bins, num_shards, tolerance):
            split_bits[coarse_bin] = max(split_bits.get(coarse_bin, 0), _PROBE_BITS)
        probes = {
            bin_.prefix: _compute_split_shift(bin_, bits)
            for bin_, bits in split_bits.items()
            if bin_.low < bin_.high
        }
    return bins, splits


def _find_coarse_bins(bins: list[_Bin], num_shards: int, tolerance: float) -> set[_Bin]:
    """Return the bins containing an ideal shard boundary that is too far from both bin edges."""
    offsets = [0, *accumulate(bin_.size for bin_ in bins)]
    shard_size = offsets[-1] / num_shards
    coarse_bins = set()
    for shard in range(1, num_shards if bins else 0):
        boundary = shard * shard_size
        idx = bisect_right(offsets, boundary) - 1
        if (
            min(boundary - offsets[idx], offsets[idx + 1] - boundary)
            > tolerance * shard_size
        ):
            coarse_bins.add(bins[idx])
    return coarse_bins


def _find_oversized_bins(bins: list[_Bin], num_buckets: int) -> dict[_Bin, int]:
    """Map each bin that is too large for one task to the number of extra bits to split it by."""
    total_size = sum(bin_.size for bin_ in bins)
    total_rows = sum(bin_.rows for bin_ in bins)
    loads = {
        bin_: num_buckets * max(bin_.size / total_size, bin_.rows / total_rows)
        for bin_ in bins
    }
    return {
        bin_: max(_LEAST_SPLIT_BITS, math.ceil(math.log2(4 * load)))
        for bin_, load in loads.items()
        if load > 1 and bin_.rows > _SMALL_ROW_COUNT
    }


def _compute_split_shift(bin_: _Bin, bits: int) -> int:
    """Return the shift that splits a bin past its common prefix, on text bits before id bits."""
    suffix_bits = (bin_.low ^ bin_.high).bit_length()
    return max(suffix_bits - bits, _ID_BITS if suffix_bits > _ID_BITS else 0)


def _refined_prefix(key_col: str, splits: dict[int, int]) -> Column:
    """Return a key's prefix after the last applicable split, or null if none applies."""
    prefixes_by_shift = defaultdict(list)
    for prefix, shift in splits.items():
        prefixes_by_shift[_KEY_BITS + 1 - prefix.bit_length(), shift].append(
            f"{prefix}L"
        )
    cases = (
        f"WHEN shiftright({key_col}, {old_shift}) IN ({', '.join(prefixes)}) THEN shiftright({key_col}, {new_shift})"
        for (old_shift, new_shift), prefixes in sorted(prefixes_by_shift.items())
    )
    return expr(f"CASE {' '.join(cases)} END")


def _build_shard_lookup(
    spark: SparkSession, bins: list[_Bin], num_shards: int
) -> DataFrame:
    """Map bin prefixes to parts, each with its ``first`` row, ``shard`` and starting ``slot``."""
    total_size = sum(bin_.size for bin_ in bins)
    offset = 0
    lookup, next_slot = [], defaultdict(int)
    for bin_ in bins:
        lookup.append({"prefix": bin_.prefix, "parts": []})
        for shard, start, stop in _assign_bin_to_shards(
            bin_, offset, total_size, num_shards
        ):
            lookup[-1]["parts"].append(
                {"first": start, "shard": shard, "slot": next_slot[shard]}
            )
            next_slot[shard] += stop - start
        offset += bin_.size
    schema = "array<struct<prefix long, parts array<struct<first long, shard int, slot long>>>>"
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(lookup)), schema))
    )


def _assign_bin_to_shards(
    bin_: _Bin, offset: int, total_size: int, num_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield shards with their row ranges, assigned by bin midpoint or per row if all keys match."""

    def get_shard(row: int) -> int:
        midpoint_half_rows = 2 * row + 1 if bin_.low == bin_.high else bin_.rows
        return (
            (2 * offset * bin_.rows + midpoint_half_rows * bin_.size)
            * num_shards
            // (2 * total_size * bin_.rows)
        )

    start = 0
    while start < bin_.rows:
        stop = bisect_right(range(bin_.rows), get_shard(start), key=get_shard)
        yield get_shard(start), start, stop
        start = stop
