"""Check every query that can be expressed in SQL against its reference SQL statement."""

import pytest

from hustings.queries import (
    approval,
    approval_sql,
    archive,
    archive_sql,
    insights,
    insights_sql,
    models,
    models_sql,
    scoring,
    scoring_sql,
    search,
    search_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_tables

STATEMENTS = {
    store.create_post_store: store_sql.CREATE_POST_STORE,
    store.live_ingest: store_sql.LIVE_INGEST,
    store.capped_live_ingest: store_sql.CAPPED_LIVE_INGEST,
    store.indexed_live_ingest: store_sql.CAPPED_LIVE_INGEST,
    store.ingest_with_key_table: store_sql.LIVE_INGEST,
    store.archive_backfill: store_sql.ARCHIVE_BACKFILL,
    store.history_backfill: store_sql.HISTORY_BACKFILL,
    store.refresh_summary: store_sql.REFRESH_SUMMARY,
    store.publish_summary_to_database: store_sql.REFRESH_SUMMARY,
    store.ingest_and_publish: store_sql.INGEST_AND_PUBLISH,
    store.rebuild_from_raw: store_sql.REBUILD_FROM_RAW,
    store.run_figures: store_sql.RUN_METRICS,
    store.incremental_summary_merge: store_sql.INCREMENTAL_SUMMARY_MERGE,
    store.rescore_store: store_sql.RESCORE_STORE,
    store.refresh_stored_votes: store_sql.REFRESH_STORED_VOTES,
    store.erase_deleted_posts: store_sql.ERASE_DELETED_POSTS,
    store.persistent_approval_views: store_sql.PERSISTENT_APPROVAL_VIEWS,
    store.date_range_approval: store_sql.DATE_RANGE_APPROVAL,
    store.republish_serving_table: store_sql.REPUBLISH_SERVING_TABLE,
    store.compact_post_store: store_sql.CREATE_POST_STORE,
    store.repair_post_store: store_sql.REPAIR_POST_STORE,
    store.approval_revision_history: store_sql.APPROVAL_REVISION_HISTORY,
    store.validate_post_store: store_sql.VALIDATE_POST_STORE,
    store.store_gap_ranges: store_sql.STORE_GAP_RANGES,
    store.publish_delay_by_day: store_sql.PUBLISH_DELAY_BY_DAY,
    search.load_candidate_catalog: search_sql.LOAD_CANDIDATE_CATALOG,
    search.keyword_search: search_sql.KEYWORD_SEARCH,
    search.date_range_search: search_sql.DATE_RANGE_SEARCH,
    search.maintain_search_index: search_sql.WORD_INDEX,
    search.indexed_range_search: search_sql.DATE_RANGE_SEARCH,
    search.indexed_catalog_match: search_sql.MATCH_CANDIDATES,
    search.erase_indexed_posts: search_sql.WORD_INDEX_AFTER_ERASURE,
    search.erase_filed_posts: search_sql.SNAPSHOTS_AFTER_ERASURE,
    search.match_candidates: search_sql.MATCH_CANDIDATES,
    search.newest_hits_per_query: search_sql.NEWEST_HITS_PER_QUERY,
    search.indexed_newest_hits: search_sql.NEWEST_HITS_PER_QUERY,
    search.top_hits_per_query_day: search_sql.TOP_HITS_PER_QUERY_DAY,
    search.filed_top_hits_per_day: search_sql.TOP_HITS_PER_QUERY_DAY,
    search.query_yield: search_sql.QUERY_YIELD,
    search.poll_cap_loss: search_sql.POLL_CAP_LOSS,
    search.key_collision_audit: search_sql.KEY_COLLISION_AUDIT,
    search.candidate_co_mentions: search_sql.CANDIDATE_CO_MENTIONS,
    archive.parse_archive_responses: archive_sql.PARSE_ARCHIVE_RESPONSES,
    archive.archive_field_inventory: archive_sql.ARCHIVE_FIELD_INVENTORY,
    archive.approval_by_forum: archive_sql.APPROVAL_BY_FORUM,
    archive.quarantine_bad_responses: archive_sql.QUARANTINE_BAD_RESPONSES,
    archive.rank_archive_posts: archive_sql.RANK_ARCHIVE_POSTS,
    archive.backfill_coverage: archive_sql.BACKFILL_COVERAGE,
    archive.combine_live_and_archive: archive_sql.COMBINE_LIVE_AND_ARCHIVE,
    archive.store_archive_reconciliation: archive_sql.STORE_ARCHIVE_RECONCILIATION,
    scoring.score_polarity: scoring_sql.SCORE_POLARITY,
    scoring.score_subjectivity: scoring_sql.SCORE_SUBJECTIVITY,
    scoring.score_with_custom_scorer: scoring_sql.SCORE_WITH_CUSTOM_SCORER,
    scoring.score_with_batch_model: scoring_sql.SCORE_WITH_CUSTOM_SCORER,
    scoring.candidate_sentence_polarity: scoring_sql.CANDIDATE_SENTENCE_POLARITY,
    scoring.load_labelled_sheet: scoring_sql.LOAD_LABELLED_SHEET,
    scoring.predicted_labels: scoring_sql.PREDICTED_LABELS,
    scoring.evaluate_scorer: scoring_sql.EVALUATE_SCORER,
    scoring.confusion_matrix: scoring_sql.CONFUSION_MATRIX,
    scoring.polarity_roc_curve: scoring_sql.POLARITY_ROC_CURVE,
    scoring.subjectivity_cutoff_sweep: scoring_sql.SUBJECTIVITY_CUTOFF_SWEEP,
    approval.post_opinions: approval_sql.POST_OPINIONS,
    approval.daily_opinion: approval_sql.DAILY_OPINION,
    approval.daily_shares: approval_sql.DAILY_SHARES,
    approval.daily_approval: approval_sql.DAILY_APPROVAL,
    approval.weekly_approval: approval_sql.WEEKLY_APPROVAL,
    approval.monthly_approval: approval_sql.MONTHLY_APPROVAL,
    approval.all_time_frames_view: approval_sql.ALL_TIME_FRAMES,
    approval.rolling_approval: approval_sql.ROLLING_APPROVAL,
    approval.smoothed_approval: approval_sql.SMOOTHED_APPROVAL,
    approval.weekly_leaderboard: approval_sql.WEEKLY_LEADERBOARD,
    approval.mention_spikes: approval_sql.MENTION_SPIKES,
    insights.weightiest_posts: insights_sql.TOP_WEIGHTED_POSTS,
    insights.top_sentiment_words: insights_sql.TOP_SENTIMENT_WORDS,
    insights.opinion_filter_funnel: insights_sql.OPINION_FILTER_FUNNEL,
    insights.author_balanced_approval: insights_sql.AUTHOR_BALANCED_APPROVAL,
    streams.stream_ingest: store_sql.LIVE_INGEST,
    streams.stream_search_index: search_sql.WORD_INDEX,
    streams.stream_ingest_and_publish: store_sql.INGEST_AND_PUBLISH,
    streams.stream_archive_backfill: streams_sql.ARCHIVE_BACKFILL_BY_ARRIVAL,
    streams.stream_summary_refresh: store_sql.REFRESH_SUMMARY,
    streams.stream_new_keys: streams_sql.NEW_KEYS,
    streams.stream_mention_counts: streams_sql.MENTION_COUNTS,
    streams.stream_sliding_approval: streams_sql.SLIDING_APPROVAL,
    streams.stream_vote_tracker: streams_sql.VOTE_TRACKER,
    models.learn_word_valences: models_sql.LEARN_WORD_VALENCES,
}


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def check(spark, query, data_dir) -> int:
    result = query(spark, data_dir)
    expected = run_sql(STATEMENTS[query], data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    return expected.num_rows


@parametrize_queries(*STATEMENTS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, query):
    assert check(spark, query, awkward_dir) > 0


@parametrize_queries(
    store.rebuild_from_raw,
    store.history_backfill,
    store.erase_deleted_posts,
    archive.archive_field_inventory,
    archive.approval_by_forum,
    search.match_candidates,
    scoring.score_polarity,
    scoring.score_subjectivity,
    scoring.evaluate_scorer,
    approval.all_time_frames_view,
)
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert check(spark, query, sample_dir) > 0


@parametrize_queries(
    store.live_ingest,
    store.history_backfill,
    store.refresh_stored_votes,
    store.publish_delay_by_day,
    search.match_candidates,
    scoring.candidate_sentence_polarity,
    streams.stream_new_keys,
)
def test_matches_sql_with_broadcast_disabled(
    spark, awkward_dir, nothing_is_small, query
):
    check(spark, query, awkward_dir)


@parametrize_queries(
    store.live_ingest,
    search.top_hits_per_query_day,
    search.indexed_catalog_match,
    streams.stream_mention_counts,
)
def test_matches_sql_with_large_catalog(spark, tmp_path, query):
    tables = generate_edge_case_tables()
    extra_queries = [(100 + i, f"Extra {i}", f"ada extra{i}") for i in range(6_000)]
    write_tables(
        tmp_path,
        **tables | {"entity_queries": tables["entity_queries"] + extra_queries},
    )
    assert check(spark, query, str(tmp_path)) > 0


@parametrize_queries(
    store.rebuild_from_raw,
    store.incremental_summary_merge,
    store.store_gap_ranges,
    store.erase_deleted_posts,
    store.indexed_live_ingest,
    search.maintain_search_index,
    search.indexed_catalog_match,
    search.indexed_newest_hits,
    search.erase_indexed_posts,
    search.erase_filed_posts,
    search.filed_top_hits_per_day,
    search.poll_cap_loss,
    archive.archive_field_inventory,
    archive.approval_by_forum,
    archive.rank_archive_posts,
    scoring.evaluate_scorer,
    scoring.confusion_matrix,
    scoring.polarity_roc_curve,
    scoring.subjectivity_cutoff_sweep,
    streams.stream_ingest_and_publish,
    streams.stream_new_keys,
)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    check(spark, query, empty_dir)
