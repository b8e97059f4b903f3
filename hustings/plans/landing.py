"""Incremental file ingest that skips corrupt files and loads them once they are redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from hustings.operators.posts import build_live_posts
from hustings.operators.search import match_snapshots
from hustings.operators.sentiment import with_scores
from hustings.plans.ingest import ingest_batch
from hustings.scratch import Workspace, cached
from hustings.sinks.ledger import CORRUPT, COUNT_COLUMNS, LOADED, Ledger
from hustings.sinks.post_store import PostStore
from hustings.sinks.quarantine import BadFiles
from hustings.sources.landing import Landing
from hustings.sources.tables import Tables

_FILE_CHECK_SCHEMA = "file_name STRING, rows_read BIGINT, reason STRING, detail STRING"


def ingest_files(
    landing: Landing,
    tables: Tables,
    store: PostStore,
    ledger: Ledger,
    bad_files: BadFiles,
) -> None:
    """Ingest all readable files not yet marked as loaded in the ledger, in a single batch.

    A corrupt file is skipped entirely, recorded in ``bad_files`` and retried on every later run.
    No run starts if no files are pending. An interrupted run is completed first, and a new run
    follows only if there are pending files that it did not attempt.
    """
    for table in (store, ledger, bad_files):
        table.create()
    attempted_files = _collect_file_names(ledger.unfinished())
    if attempted_files:
        ingest_batch(
            landing.read(sorted(_get_loaded_files(ledger.unfinished()))), tables, store
        )
        ledger.finish()
    pending_files = set(landing.file_names()) - _get_loaded_files(ledger.read())
    if pending_files - attempted_files:
        _run_ingestion(landing, sorted(pending_files), tables, store, ledger, bad_files)


def _run_ingestion(
    landing: Landing,
    file_names: list[str],
    tables: Tables,
    store: PostStore,
    ledger: Ledger,
    bad_files: BadFiles,
) -> None:
    checks = landing.check(file_names)
    readable_files = [check.file_name for check in checks if check.reason is None]
    with Workspace(tables.spark, "landing") as workspace:
        checks_df = workspace.save(
            tables.spark.createDataFrame(checks, _FILE_CHECK_SCHEMA).repartition(1)
        )
        if len(readable_files) < len(file_names):
            bad_files.add(checks_df.withColumn("run_no", lit(ledger.runs.count() + 1)))
        hits = workspace.save(
            match_snapshots(landing.read(readable_files), tables.catalog)
        )
        with cached(build_live_posts(hits, "file_name")) as posts, cached(
            store.admissible(posts)
        ) as new_posts:
            ledger.begin(_entries(checks_df, hits, new_posts))
            store.add(with_scores(new_posts, "pk", tables.word_lists), like=new_posts)
    ledger.finish()


def _entries(checks_df: DataFrame, hits: DataFrame, new_posts: DataFrame) -> DataFrame:
    """Build a ledger entry with the status and row counts of each file.

    Counts come from aggregations rather than accumulators, so task retries cannot inflate them.
    """
    matched_counts = hits.groupBy("file_name").agg(
        count_distinct("row_no").alias("rows_matched")
    )
    added_counts = new_posts.groupBy("file_name").agg(count("*").alias("keys_added"))
    status = when(isnull("reason"), LOADED).otherwise(CORRUPT)
    file_stats = checks_df.join(matched_counts, "file_name", "left").join(
        added_counts, "file_name", "left"
    )
    return file_stats.fillna(0, COUNT_COLUMNS).withColumn("status", status)


def _get_loaded_files(entries: DataFrame) -> set[str]:
    return _collect_file_names(entries.filter(col("status") == LOADED))


def _collect_file_names(entries: DataFrame) -> set[str]:
    return {row.file_name for row in entries.select("file_name").collect()}
