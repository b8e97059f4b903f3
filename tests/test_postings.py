from unittest import mock

import pytest
from pyspark.sql.functions import lit

from hustings.operators import postings
from hustings.session import temporary_settings
from tests.support import assert_same_rows

POSTS_SCHEMA = "words STRING, created_utc BIGINT, post_id BIGINT, increment BIGINT"
EMPTY_POSTS = [("", 1, 1, 1), ("  ", 2, 2, 1), (None, 3, 3, 1)]
EDGE_CASE_POSTS = [
    (" b a  b ", None, 4, 1),
    ("a é", 2**63 - 1, -(2**63), 2),
    ("a", -5, None, 2),
    ("b c", 7, 2**63 - 1, 2**63 - 1),
]


@pytest.mark.parametrize("rows", [[], EMPTY_POSTS, EMPTY_POSTS + EDGE_CASE_POSTS])
@pytest.mark.parametrize("held_bytes", [1, 1 << 20])
def test_posting_runs_round_trip_regardless_of_buffer_size(spark, rows, held_bytes):
    posts = spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1)
    with (
        mock.patch.multiple(
            postings, _PACKED_BYTES=held_bytes, _MERGED_BYTES=held_bytes
        ),
        temporary_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
        ),
    ):
        sizes = postings.estimate_bucket_sizes(posts, len(rows))
        runs = postings.repartition_evenly(
            postings.build_posting_runs(posts), sizes, shelves=1, tasks=2
        )
        entries = postings.merge_posting_runs(runs.withColumn("shelf", lit(1)))
        expected = {
            (1, word, *rest) for words, *rest in rows for word in (words or "").split()
        }
        assert_same_rows(entries, list(expected))
        assert sizes.sum() == len(expected)
