"""Look up rows by integer id in Parquet files sorted by that id, avoiding a full scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from hustings.operators.lookup import bloom_prefilter

ROW_GROUP_ROWS = 1 << 16
_PAGE_ROWS = 1 << 11
# Every id in the IN list probes each row group's Bloom filter, so false positives must stay rare.
_MOST_LISTED_IDS, _FALSE_POSITIVES = 5_000, 1e-5
_MOST_RANGES, _HISTOGRAM_BITS = 32, 12


def seekable_write_options(key: str) -> dict[str, str]:
    """Return Parquet write options for small row groups and pages, with Bloom filters on ``key``."""
    return {
        "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
        "parquet.page.row.count.limit": str(_PAGE_ROWS),
        f"parquet.enable.dictionary#{key}": "false",
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.expected.ndv#{key}": str(ROW_GROUP_ROWS),
        f"parquet.bloom.filter.fpp#{key}": str(_FALSE_POSITIVES),
    }


def filter_by_key_ranges(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus a few false positives.

    The ids are covered by a few range predicates that let the scan skip row groups and pages. This
    works for any number of clustered ids, such as those of one batch. Small id sets also get an IN
    predicate, so Parquet Bloom filters can skip row groups however the ids are distributed.
    """
    ids = keys_df.select(key).dropna()
    min_id, max_id, count = ids.agg(F.min(key), F.max(key), F.count("*")).first()
    if count == 0:
        return df.limit(0)
    if count <= _MOST_LISTED_IDS:
        id_list = sorted({row[0] for row in ids.collect()})
        in_id_list = expr(f"`{key}` IN ({', '.join(f'{value}L' for value in id_list)})")
        return df.filter(in_id_list & _in_ranges(key, list(zip(id_list, id_list))))
    bucket = shiftright(key, max((max_id - min_id).bit_length() - _HISTOGRAM_BITS, 0))
    intervals = sorted(
        row[1:] for row in ids.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    return bloom_prefilter(df.filter(_in_ranges(key, intervals)), keys_df, key)


def _in_ranges(key: str, intervals: list[tuple[int, int]]) -> Column:
    """Build a predicate covering sorted id intervals with a few ranges, split at the widest gaps."""
    gap_indices = sorted(
        range(1, len(intervals)), key=lambda i: intervals[i - 1][1] - intervals[i][0]
    )
    split_points = sorted(gap_indices[: _MOST_RANGES - 1])
    predicates = (
        f"`{key}` >= {intervals[start][0]}L AND `{key}` <= {intervals[stop - 1][1]}L"
        for start, stop in zip([0, *split_points], [*split_points, len(intervals)])
    )
    return expr(" OR ".join(predicates))
