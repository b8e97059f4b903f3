import pytest

from hustings.figures import SourceMetrics
from hustings.plans.end_to_end import ingest_and_publish
from hustings.plans.ingest import ingest
from hustings.sinks.post_store import PostStore
from hustings.streaming.jobs import start_ingest
from tests.support import CATALOG, make_snapshot

LANDED = [
    *[make_snapshot(1, "Ada and Bo")] * 2,
    make_snapshot(2, "Nobody"),
    make_snapshot(3, "Bo", author="cat"),
]
LONG_CATALOG = CATALOG + [(10 + i, "Cy", f"word{i}") for i in range(6_000)]


def test_ingest_reports_metrics_without_matching_or_new_rows(
    spark, make_tables, tmp_path
):
    store = PostStore(spark, tmp_path)
    assert ingest(make_tables(submissions=LANDED[2:3]), store) == SourceMetrics(
        rows_read=1
    )
    for keys_added in (3, 0):
        assert ingest(make_tables(submissions=LANDED), store) == SourceMetrics(
            4, 5, 3, keys_added
        )
