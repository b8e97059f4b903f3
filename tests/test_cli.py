import pytest

from hustings.cli import main
from hustings.sinks.post_store import PostStore
from hustings.sinks.versioned import read_report
from tests.support import (
    make_archive_item,
    post,
    make_archive_response,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)

DAYS = "--start 2024-06-28 --end 2024-06-30"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to a temp directory containing small input tables."""
    write_tables(
        tmp_path,
        submissions=[
            make_snapshot(1, "Ada is good"),
            make_snapshot(2, "Cy is good", author="cat"),
        ],
        stored_posts=[post(user_id="old", text="good")],
        archive_responses=[
            make_archive_response(1, [make_archive_item("bad", author="bob", score=4)]),
            make_archive_response(2, None),
        ],
        labelled_posts=[(1, "good", "Positive"), (2, "footer", None)],
    )
    return lambda command: main(
        f"{command} --data @".replace("@", str(tmp_path)).split()
    )


def test_stream_ingests_existing_landing_files(spark, run, tmp_path):
    spark.read.parquet(f"{tmp_path}/submissions.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    run(
        "stream --table submissions @/landing --store @/store --dashboard @/b --checkpoint @/c"
    )
    stored_df = PostStore(spark, f"{tmp_path}/store").read()
    assert collect_sorted_rows(stored_df.select("text")) == [("Ada is good",)]


def test_rebuild_and_stream_archive_end_to_end(spark, run, tmp_path):
    spark.read.parquet(f"{tmp_path}/archive_responses.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    run(f"rebuild --store @/store --dashboard @/board {DAYS}")
    source_args = "--table archive_responses @/landing --checkpoint @/progress"
    run(f"stream-archive {source_args} --store @/store --quarantine @/bad {DAYS}")
    run("quarantine --quarantine @/bad --output @/open")
    run("search GOOD --output @/found")
    counts = [
        read_report(spark, f"{tmp_path}/{name}").count()
        for name in ("bad", "open", "found")
    ]
    assert counts == [1, 1, 2]
    assert PostStore(spark, f"{tmp_path}/store").read().count() == 2


def test_search_filters_by_date_range(spark, run, tmp_path):
    for end_date, expected_hits in [("2024-06-28", 0), ("2024-06-29", 2)]:
        run(f"search good --between 2024-06-01 {end_date} --output @/found")
        assert read_report(spark, f"{tmp_path}/found").count() == expected_hits


def test_posts_are_searchable_from_index_and_snapshot_store(spark, run, tmp_path):
    run("index --index @/index --compact")
    run("search-index GOOD --index @/index --output @/indexed")
    run("file --sightings @/filed")
    run(
        "search good --table submissions @/filed --between 2024-06-29 2024-06-29 --output @/dated"
    )
    for name in ("indexed", "dated"):
        assert collect_sorted_rows(
            read_report(spark, f"{tmp_path}/{name}").select("post_id")
        ) == [(1,), (2,)]


def test_backfills_new_candidate_from_streamed_index(spark, run, tmp_path, capsys):
    spark.read.parquet(f"{tmp_path}/submissions.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    sink_args = "--index @/index --sightings @/filed"
    run(
        f"stream-index --table submissions @/landing {sink_args} --checkpoint @/progress"
    )
    run(
        "ingest-indexed --table submissions @/filed --index @/index --store @/store --only cy Cy"
    )
    assert (
        "rows_read=1, hits=1, keys_matched=1, keys_added=1" in capsys.readouterr().out
    )
    stored_df = PostStore(spark, f"{tmp_path}/store").read()
    assert collect_sorted_rows(stored_df.select("candidate", "text")) == [
        ("Cy", "Cy is good")
    ]


def test_erases_deleted_posts_from_index_and_snapshot_store(
    spark, run, tmp_path, capsys
):
    write_tables(
        tmp_path,
        submissions=[make_snapshot(1, "Ada", "[removed]"), make_snapshot(2, "Ada")],
    )
    run("index --index @/index")
    run("file --sightings @/filed")
    run("erase-indexed --index @/index")
    run("erase-filed --sightings @/filed")
    stdout = capsys.readouterr().out
    assert stdout.count("erased 1 posts") == 2 and stdout.count("/snapshot=1\n") == 3
    run("match-index --index @/index --output @/matched")
    run("match-index --index @/index --newest 1 --output @/newest")
    assert {
        row.hit_rank for row in read_report(spark, f"{tmp_path}/newest").collect()
    } == {1}
    run("search ada --table submissions @/filed --output @/found")
    for name in ("matched", "found"):
        assert {
            row.post_id for row in read_report(spark, f"{tmp_path}/{name}").collect()
        } == {2}


def test_ingests_files_then_erases_deleted_posts(spark, run, tmp_path, capsys):
    spark.read.parquet(f"{tmp_path}/submissions.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    run(
        "ingest-files --landing @/landing --store @/store --ledger @/ledger --quarantine @/bad"
    )
    write_tables(tmp_path, submissions=[make_snapshot(1, "Ada is good", "[removed]")])
    run("erase --store @/store --marks @/marks --dashboard @/board")
    stdout = capsys.readouterr().out
    assert "'keys_added': 1" in stdout and "erased 1 rows" in stdout
    assert stdout.endswith(f"{tmp_path}/store/snapshot=1\n")


def test_repaired_store_is_queryable_by_table_name(spark, run, tmp_path, capsys):
    run("load-history --store @/store")
    run("views --store @/store --database forum")
    run("repair --store @/store --quarantine @/duplicates")
    run("republish --store @/store --dashboard @/board --name forum.summary")
    run("obsolete --store @/store --dashboard @/board")
    obsolete_paths = [f"{tmp_path}/store/snapshot={version}" for version in (1, 2)]
    assert capsys.readouterr().out.splitlines()[-2:] == obsolete_paths
    reader = spark.newSession()
    assert reader.table("forum.post_store").first().pk == "old_2024-06-29 10:00:00_Ada"
    assert (
        reader.table("forum.summary").count()
        == reader.table("forum.all_time_frames").count()
    )


def test_backfill_rejects_start_date_after_end_date(run):
    with pytest.raises(SystemExit, match="after the end"):
        run("backfill-archive --store @/store --start 2024-06-02 --end 2024-06-01")


def test_maintenance_fails_on_missing_store_without_creating_it(run, tmp_path):
    with pytest.raises(SystemExit, match="there is no table"):
        run("rescore --store @/typo")
    assert not (tmp_path / "typo").exists()
