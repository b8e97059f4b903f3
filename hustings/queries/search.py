"""Queries that search ingested posts and analyse catalog matches."""

from pyspark.sql import DataFrame, SparkSession

from hustings.analytics import audits, networks
from hustings.operators import search
from hustings.operators.catalog import validate_catalog
from hustings.plans.erasure import erase_from_search_copies
from hustings.queries.campaign import BACKFILL_DAYS, SEARCH_TEXT
from hustings.scratch import new_scratch_path
from hustings.sinks.search_index import SearchIndex
from hustings.sinks.sightings import SnapshotStore
from hustings.sinks.versioned import write_report
from hustings.sources.sheets import write_catalog_sheet
from hustings.sources.tables import TableSource, Tables
from hustings.streaming.replay import split_by_fetch_time


def load_candidate_catalog(spark: SparkSession, data: TableSource) -> DataFrame:
    """Round-trip the catalog through CSV and flag invalid, duplicate and shared queries."""
    sheet_path = f"{new_scratch_path(spark, 'catalog')}/catalog.csv"
    write_catalog_sheet(Tables.of(spark, data).catalog, sheet_path)
    return validate_catalog(Tables(spark, entity_queries=sheet_path).catalog)


def keyword_search(
    spark: SparkSession, data: TableSource, query_text: str = SEARCH_TEXT
) -> DataFrame:
    """Return all posts that contain every query term, regardless of date."""
    return search.search(Tables.of(spark, data).submissions, query_text)


def date_range_search(
    spark: SparkSession, data: TableSource, query_text: str = SEARCH_TEXT
) -> DataFrame:
    """Return the posts created in the backfill range that contain every query term."""
    return search.search(Tables.of(spark, data).submissions, query_text, BACKFILL_DAYS)


def maintain_search_index(
    spark: SparkSession, data: TableSource, query_text: str = SEARCH_TEXT
) -> DataFrame:
    """Build an inverted index incrementally, write a search report and return the index."""
    index = SearchIndex(spark, new_scratch_path(spark, "index"))
    for batch in split_by_fetch_time(Tables.of(spark, data).submissions):
        index.extend(batch)
    write_report(index.search(query_text), new_scratch_path(spark, "found"))
    return index.read()


def indexed_range_search(
    spark: SparkSession, data: TableSource, query_text: str = SEARCH_TEXT
) -> DataFrame:
    """Index all posts, then search the backfill range without scanning post text."""
    index = SearchIndex(spark, new_scratch_path(spark, "index"))
    index.extend(Tables.of(spark, data).submissions)
    return index.search(query_text, BACKFILL_DAYS)


def erase_indexed_posts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the index with deleted posts erased; re-ingesting them does not restore them."""
    submissions = Tables.of(spark, data).submissions
    index = SearchIndex(spark, new_scratch_path(spark, "index"))
    index.extend(submissions)
    erase_from_search_copies(submissions, [index])
    index.extend(submissions)
    return index.read()


def erase_filed_posts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return stored snapshots with deleted posts erased; re-ingesting them does not restore them."""
    submissions = Tables.of(spark, data).submissions
    store = SnapshotStore(spark, new_scratch_path(spark, "sightings"))
    store.add(submissions)
    erase_from_search_copies(submissions, [store])
    store.add(submissions)
    return store.of_days()


def match_candidates(spark: SparkSession, data: TableSource) -> DataFrame:
    """Match posts against the catalog queries to find the candidates they mention."""
    tables = Tables.of(spark, data)
    return search.match_posts(tables.submissions, tables.catalog)


def indexed_catalog_match(spark: SparkSession, data: TableSource) -> DataFrame:
    """Match the catalog using an inverted index, e.g. to test catalog changes on the full history."""
    tables = Tables.of(spark, data)
    index = SearchIndex(spark, new_scratch_path(spark, "index"))
    index.extend(tables.submissions)
    return index.match(tables.catalog)


def newest_hits_per_query(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the 250 newest posts per catalog query, as a single live search would."""
    return _as_search_result(search.get_newest_hits(match_candidates(spark, data)))


def indexed_newest_hits(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each query's newest hits from an inverted index, scanning only as far back as needed."""
    tables = Tables.of(spark, data)
    index = SearchIndex(spark, new_scratch_path(spark, "index"))
    index.extend(tables.submissions)
    return _as_search_result(index.newest(tables.catalog))


def top_hits_per_query_day(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the top 100 posts by votes per catalog query and day in the backfill range."""
    tables = Tables.of(spark, data)
    submissions = tables.submissions_for(BACKFILL_DAYS)
    hits = search.get_top_hits_per_day(submissions, tables.catalog, BACKFILL_DAYS)
    return hits.select("query_ord", "date", "hit_rank", "candidate", "post_id", "score")


def filed_top_hits_per_day(spark: SparkSession, data: TableSource) -> DataFrame:
    """Partition snapshots by day on ingestion and return the top daily hits using partition pruning."""
    tables = Tables.of(spark, data)
    store = SnapshotStore(spark, new_scratch_path(spark, "sightings"))
    for batch in split_by_fetch_time(tables.submissions):
        store.add(batch)
    return top_hits_per_query_day(spark, tables.relocated("submissions", store.uri))


def query_yield(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count hits per catalog query to find zero-hit, redundant and ambiguous queries."""
    return audits.query_yield(
        match_candidates(spark, data), Tables.of(spark, data).catalog
    )


def poll_cap_loss(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count the posts and votes lost to the 250-result live search limit, per query and poll."""
    return audits.poll_cap_loss(
        match_candidates(spark, data), Tables.of(spark, data).job_runs
    )


def key_collision_audit(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find distinct posts that share a primary key and report which one each job would keep."""
    return audits.find_key_collisions(match_candidates(spark, data))


def candidate_co_mentions(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find candidate pairs mentioned in the same posts, whose sentiment counts in full for both."""
    return networks.co_mentions(match_candidates(spark, data))


def candidate_centrality(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute each candidate's centrality in the co-mention graph."""
    return networks.candidate_centrality(match_candidates(spark, data))


def _as_search_result(newest: DataFrame) -> DataFrame:
    return newest.selectExpr(
        "query_ord",
        "hit_rank",
        "candidate",
        "post_id",
        "timestamp_seconds(created_utc) AS posted_at",
        "score AS votes",
    )
