"""Test per-file ingestion from the landing directory. Some inputs are intentionally corrupt."""

from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hustings.plans.landing import ingest_files
from hustings.sinks.ledger import Ledger
from hustings.sinks.post_store import PostStore
from hustings.sinks.quarantine import BadFiles
from hustings.sources.landing import Landing
from tests.support import arrow_table, post, collect_sorted_rows, make_snapshot


def parquet_bytes(table: pa.Table | list, **options) -> bytes:
    table = arrow_table("submissions", table) if isinstance(table, list) else table
    pq.write_table(table, sink := pa.BufferOutputStream(), **options)
    return sink.getvalue().to_pybytes()


class LandingHarness:
    """Set up a landing directory with its post store, ledger and bad-file quarantine."""

    def __init__(self, tables, base_dir):
        self.tables = tables
        self.folder = base_dir / "landing"
        spark = tables.spark
        self.folder.mkdir(parents=True)
        self.landing = Landing(spark, self.folder)
        self.store = PostStore(spark, base_dir / "store")
        self.ledger = Ledger(spark, base_dir / "ledger")
        self.bad = BadFiles(spark, base_dir / "bad")

    def land(self, files: dict[str, bytes]) -> None:
        for name, content in files.items():
            (self.folder / f"{name}.parquet").write_bytes(content)

    def run(self) -> None:
        ingest_files(self.landing, self.tables, self.store, self.ledger, self.bad)


TWO_CANDIDATE_SNAPSHOT = make_snapshot(
    1, "Ada and Bo are good", fetched="2024-06-29 12:00"
)
MONDAY = parquet_bytes(
    [
        TWO_CANDIDATE_SNAPSHOT,
        TWO_CANDIDATE_SNAPSHOT,
        make_snapshot(2, "Nobody"),
        make_snapshot(3, "Ada", author="old"),
    ]
)
TUESDAY = parquet_bytes([make_snapshot(1, "Ada edited", fetched="2024-06-30")])
WEDNESDAY = parquet_bytes(
    [make_snapshot(4, "Bo is bad", author="cat"), make_snapshot(5, "Ada came first")]
)
FIRST_RUN = [
    (1, "mon.parquet", "loaded", 4, 3, 2),
    (1, "tue.parquet", "loaded", 1, 1, 0),
    (1, "wed.parquet", "corrupt", 0, 0, 0),
]


@pytest.fixture
def site(make_tables, tmp_path):
    existing_post = post(pk="old_2024-06-29 10:00:00_Ada", text="old")
    harness = LandingHarness(make_tables(stored_posts=[existing_post]), tmp_path)
    harness.store.load(harness.tables.stored_posts)
    harness.land({"mon": MONDAY, "tue": TUESDAY, "wed": WEDNESDAY[:-9]})
    return harness


def test_corrupt_file_is_skipped_then_loaded_on_redelivery(site):
    site.run()
    assert collect_sorted_rows(site.ledger.read()) == FIRST_RUN
    expected_totals = dict(
        loaded=2, corrupt=1, rows_read=5, rows_matched=4, keys_added=2
    )
    assert site.ledger.runs.last() == expected_totals | {"finished_at": mock.ANY}

    site.land({"wed": WEDNESDAY})
    for _ in range(2):
        site.run()
    assert collect_sorted_rows(site.ledger.read()) == [
        *FIRST_RUN,
        (2, "wed.parquet", "loaded", 2, 2, 1),
    ]
    assert site.ledger.runs.count() == 2
    texts = [text for (text,) in collect_sorted_rows(site.store.read().select("text"))]
    assert texts == [*["Ada and Bo are good"] * 2, "Bo is bad", "old"]
    assert collect_sorted_rows(site.bad.read().drop("detail")) == [
        (1, "wed.parquet", "bad_footer")
    ]


@pytest.mark.parametrize(
    ("owner", "step"), [(Ledger, "begin"), (PostStore, "append"), (Ledger, "finish")]
)
def test_rerun_after_interruption_produces_same_store_and_ledger(site, owner, step):
    with mock.patch.object(owner, step, side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            site.run()
    assert site.ledger.read().isEmpty() and site.ledger.runs.last() is None
    site.run()
    assert collect_sorted_rows(site.ledger.read()) == FIRST_RUN
    assert collect_sorted_rows(site.store.read().select("polarity")) == [
        (0.4404,),
        (0.4404,),
        (0.5,),
    ]
    assert site.bad.read().count() == 1


def test_corrupt_files_are_classified_and_load_no_rows(make_tables, tmp_path):
    snapshots = [
        make_snapshot(post_id, f"Ada {post_id}", author=f"u{post_id}")
        for post_id in range(9_000)
    ]
    options = dict(row_group_size=4_500, compression="none", write_page_checksum=True)
    bad_checksum_bytes = parquet_bytes(snapshots, **options).replace(
        b"Ada 8000", b"Ada 8oo0", 1
    )
    cases = {
        "cut": (MONDAY[: len(MONDAY) // 2], "bad_footer"),
        "foreign": (parquet_bytes(pa.table({"price": [1]})), "not_posts"),
        "html": (b"<html>Try again later</html>", "bad_footer"),
        "mistyped": (parquet_bytes(pa.table({"post_id": ["one"]})), "bad_data"),
        "no rows": (parquet_bytes([]), None),
        "odd [name] 50%+é": (TUESDAY, None),
        "rotten": (bad_checksum_bytes, "bad_data"),
        "zero": (b"", "empty"),
    }
    harness = LandingHarness(make_tables(), tmp_path)
    harness.land(
        {name: content for name, (content, _) in cases.items()} | {"_in transit": b"P"}
    )
    harness.run()
    expected_reasons = [
        (f"{name}.parquet", reason) for name, (_, reason) in cases.items()
    ]
    assert collect_sorted_rows(harness.bad.read().select("file_name", "reason")) == [
        r for r in expected_reasons if r[1]
    ]
    assert collect_sorted_rows(
        harness.ledger.read().select("file_name", "status", "keys_added")
    ) == [
        (name, "corrupt" if reason else "loaded", int("odd" in name))
        for name, reason in expected_reasons
    ]
    assert collect_sorted_rows(harness.store.read().select("text")) == [("Ada edited",)]


def test_handles_no_readable_files_and_raises_on_missing_directory(
    spark, make_tables, tmp_path
):
    harness = LandingHarness(make_tables(), tmp_path)
    harness.run()
    assert harness.ledger.runs.count() == 0
    harness.land({"zero": b""})
    harness.run()
    assert collect_sorted_rows(harness.ledger.read()) == [
        (1, "zero.parquet", "corrupt", 0, 0, 0)
    ]
    with pytest.raises(FileNotFoundError):
        Landing(spark, tmp_path / "typo").file_names()
