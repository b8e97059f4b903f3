from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest

from hustings.functions.dates import DayRange
from hustings.operators.posts import build_tombstones, get_deleted_posts
from hustings.plans.erasure import erase_from_search_copies, erase_from_store
from hustings.sinks.marks import ErasureMarkers
from hustings.sinks.post_store import PostStore
from hustings.sinks.search_index import SearchIndex
from hustings.sinks.sightings import SnapshotStore
from tests.support import (
    make_archive_item,
    post,
    make_archive_response,
    collect_sorted_rows,
    make_snapshot,
)

JUNE = DayRange(date(2024, 6, 1), date(2024, 6, 30))


@pytest.fixture
def tables(make_tables):
    return make_tables(
        submissions=[
            make_snapshot(1, "Ada is good", "regretted"),
            make_snapshot(
                1, "Ada is good", "[deleted]", author=None, fetched="2024-06-30"
            ),
        ],
        stored_posts=[
            post("Ada", text="regretted"),
            post("Bo", text="regretted", user_id="[deleted]"),
            post("Cy", text="a second later", at="2024-06-29 10:00:01"),
            post("Cy", text="no author", user_id=None),
            post("Cy", text="no time", at=None),
        ],
        archive_responses=[
            make_archive_response(
                1,
                [
                    make_archive_item("regretted"),
                    make_archive_item("other", author="bob"),
                ],
            )
        ],
    )


@pytest.fixture
def store(spark, tables, tmp_path):
    store = PostStore(spark, tmp_path / "store")
    store.load(tables.stored_posts)
    return store


def read_stored_texts(store):
    return [text for (text,) in collect_sorted_rows(store.read().select("text"))]


def test_tombstone_requires_exact_deletion_placeholder_in_latest_body(make_tables):
    bodies = ["[removed]", "[Removed]", "[deleted] ", "see [deleted]", None]
    snapshots = [
        make_snapshot(n, "t", body, author=f"u{n}") for n, body in enumerate(bodies)
    ]
    restored = [
        make_snapshot(9, "t", "[removed]"),
        make_snapshot(9, "t", None, fetched="2024-07-01"),
    ]
    tombstones_df = build_tombstones(
        make_tables(submissions=snapshots * 2 + restored).submissions
    )
    assert collect_sorted_rows(tombstones_df.select("user_id")) == [("u0",)]


def test_interrupted_erasure_resumes_from_saved_markers(
    spark, tables, store, tmp_path, nothing_is_small
):
    markers = ErasureMarkers(spark, tmp_path / "marks")
    original_write = store._write_files

    def write_then_fail(df, path):
        original_write(df.limit(1), path)
        raise KeyboardInterrupt

    with mock.patch.object(store, "_write_files", write_then_fail), pytest.raises(
        KeyboardInterrupt
    ):
        erase_from_store(tables.submissions, store, markers)
    assert len(read_stored_texts(store)) == 5
    assert erase_from_store(tables.submissions.limit(0), store, markers) == 2
    assert read_stored_texts(store) == ["a second later", "no author", "no time"]


def dump_parquet_contents(directory) -> str:
    return str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in directory.glob("**/*.parquet")
        ]
    )


def test_restored_post_is_not_treated_as_deleted(make_tables):
    body_histories = [
        ("text", "[removed]"),
        ("[deleted]", "back"),
        ("[deleted]", None),
        ("", "[Removed]"),
    ]
    snapshots = [
        make_snapshot(post_id, "Ada", body, fetched=f"2024-07-0{day}")
        for post_id, history in enumerate(body_histories)
        for day, body in enumerate(history, 1)
    ]
    assert collect_sorted_rows(
        get_deleted_posts(make_tables(submissions=snapshots * 2).submissions)
    ) == [(0,)]


@pytest.mark.parametrize(
    ("kind", "add", "rewrite"),
    [(SearchIndex, "extend", "compact"), (SnapshotStore, "add", "replace")],
)
def test_erased_text_is_purged_from_search_copy_files_after_interruption(
    spark, tables, make_tables, tmp_path, nothing_is_small, kind, add, rewrite
):
    sink_dir = tmp_path / "copy"
    submissions_df = tables.submissions
    sink = kind(spark, sink_dir)
    same_second_snapshot = make_snapshot(2, "Ada is good", "meant")
    getattr(sink, add)(
        submissions_df.union(
            make_tables(submissions=[same_second_snapshot]).submissions
        )
    )
    interrupt_patch = mock.patch.object(sink, rewrite, side_effect=KeyboardInterrupt)
    with interrupt_patch, pytest.raises(KeyboardInterrupt):
        erase_from_search_copies(submissions_df, [sink])
    assert "regretted" in dump_parquet_contents(sink_dir)
    erase_from_search_copies(submissions_df.limit(0), [sink])
    late_snapshot = make_snapshot(1, "regretted", at="2024-06-01", fetched="2024-06-02")
    getattr(sink, add)(
        submissions_df.union(make_tables(submissions=[late_snapshot]).submissions)
    )
    assert "regretted" not in dump_parquet_contents(
        sink_dir
    ) and "meant" in dump_parquet_contents(sink_dir)
    files_before = set(sink_dir.glob("**/*"))
    assert (
        erase_from_search_copies(submissions_df, [sink]) == [0]
        and set(sink_dir.glob("**/*")) == files_before
    )


@pytest.mark.parametrize("kind", [SearchIndex, SnapshotStore])
def test_erasure_raises_on_missing_search_copy(spark, tables, tmp_path, kind):
    with pytest.raises(FileNotFoundError):
        erase_from_search_copies(
            tables.submissions, [kind(spark, tmp_path / "nowhere")]
        )
