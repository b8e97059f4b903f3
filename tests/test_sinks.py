from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col
from hustings.scratch import Workspace, new_scratch_path
from hustings.sinks.post_store import PostStore
from hustings.sinks.versioned import ConcurrentWriteError, VersionedTable
from tests.support import assert_same_rows, post


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/table", "id BIGINT")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_earlier_versions_stay_readable(spark, table):
    table.create()
    assert ids(table.read()) == []
    first_version = table.append(spark.range(2))
    second_version = table.append(spark.range(2, 4))
    table.replace(table.read().select((col("id") * 10).alias("id")))
    assert ids(table.read()) == [0, 10, 20, 30]
    assert ids(table.read(first_version)) == [0, 1]
    assert ids(table.read(second_version, after=first_version)) == [2, 3]
    assert [Path(folder).name for folder in table.obsolete_folders()] == ["snapshot=1"]


@pytest.mark.parametrize("write", [VersionedTable.append, VersionedTable.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        write(
            table,
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id"),
        )
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]


def test_uncommitted_files_are_ignored(spark, table, tmp_path):
    table.append(spark.range(2))
    spark.range(2, 4).write.parquet(f"{tmp_path}/table/snapshot=1/batch=1")
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(2, 4))
    assert ids(table.read()) == [0, 1, 2, 3]


def test_conflicting_concurrent_write_is_rejected(spark, table):
    table.append(spark.range(1))
    original_write = DataFrameWriter.parquet

    def write_with_conflict(writer, path):
        original_write(writer, path)
        with mock.patch.object(DataFrameWriter, "parquet", original_write):
            table.append(spark.range(1, 2))

    with mock.patch.object(
        DataFrameWriter, "parquet", write_with_conflict
    ), pytest.raises(ConcurrentWriteError):
        table.append(spark.range(1, 2))
    assert ids(table.read()) == [0, 1]


def test_create_rejects_existing_table_with_mismatched_schema(spark, table, tmp_path):
    table.create()
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        PostStore(spark, f"{tmp_path}/table").create()


def test_existing_row_is_preserved_after_key_conflict_and_compaction(
    spark, make_tables, tmp_path
):
    existing_post = post(pk="a", votes=3)
    new_post = post(pk="ann_2024-06-29 10:00:00_Ada", at=None)
    store = PostStore(spark, str(tmp_path))
    store.load(make_tables(stored_posts=[existing_post]).stored_posts)
    store.load(
        make_tables(stored_posts=[post(pk="a", votes=50), new_post]).stored_posts
    )
    store.compact()
    assert_same_rows(
        store.read(), make_tables(stored_posts=[existing_post, new_post]).stored_posts
    )


def test_workspace_uses_checkpoint_dir_and_cleans_up_only_its_own_path(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    sibling_dir = Path(new_scratch_path(spark, "kept"))
    sibling_dir.mkdir()
    with Workspace(spark, "step") as workspace:
        assert ids(workspace.save(spark.range(2))) == [0, 1]
        assert Path(workspace.path).parent == checkpoint_dir
    assert sibling_dir.exists() and not Path(workspace.path).exists()
