"""DuckDB SQL equivalents of the search queries."""


def words(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}'']+')"


def epoch_to_timestamp(seconds: str) -> str:
    return f"make_timestamp({seconds} * 1000000)"


def in_backfill_range(seconds: str) -> str:
    return f"{epoch_to_timestamp(seconds)}::DATE BETWEEN DATE '2024-06-01' AND DATE '2024-09-29'"


def match_catalog(snapshots_sql: str) -> str:
    """Build SQL that joins each distinct snapshot to the catalog queries it matches on all terms."""
    return f"""
        WITH sightings AS (SELECT DISTINCT * FROM ({snapshots_sql})),
        post_words AS (
            SELECT DISTINCT post_id, fetched_at, unnest({POST_WORDS}) AS word FROM sightings),
        query_words AS (
            SELECT *, count(*) OVER (PARTITION BY query_ord) AS needed
            FROM (SELECT DISTINCT query_ord, candidate, unnest({words("query_text")}) AS word
                  FROM entity_queries WHERE candidate IS NOT NULL))
        SELECT * FROM sightings JOIN (
            SELECT post_id, fetched_at, query_ord, candidate
            FROM post_words JOIN query_words USING (word)
            GROUP BY post_id, fetched_at, query_ord, candidate HAVING count(*) = max(needed)
        ) USING (post_id, fetched_at)"""


POST_WORDS = f"list_concat({words('title')}, {words('selftext')})"
POST_KEY = f"""coalesce(author, '[deleted]') || '_'
    || strftime({epoch_to_timestamp("created_utc")}, '%Y-%m-%d %H:%M:%S') || '_' || candidate"""

EARLIEST_SNAPSHOTS = """
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at) = 1"""

LATEST_SNAPSHOTS = """
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1"""

LOAD_CANDIDATE_CATALOG = f"""
    WITH sheet AS (
        SELECT query_ord, nullif(candidate, '') AS candidate, nullif(query_text, '') AS query_text,
               coalesce(array_to_string(list_sort(list_distinct({words("query_text")})), ' '), '')
                   AS terms
        FROM entity_queries)
    SELECT *, CASE
        WHEN candidate IS NULL THEN 'no_candidate'
        WHEN terms = '' THEN 'no_words'
        WHEN EXISTS (FROM sheet o WHERE o.terms = s.terms AND o.candidate = s.candidate
                                    AND o.query_ord < s.query_ord) THEN 'repeat'
        WHEN EXISTS (FROM sheet o WHERE o.terms = s.terms AND o.candidate <> s.candidate)
            THEN 'shared'
        ELSE 'ok' END AS status
    FROM sheet s"""

KEYWORD_SEARCH = f"""
    SELECT post_id, author, {epoch_to_timestamp("created_utc")} AS posted_at, score, title
    FROM ({EARLIEST_SNAPSHOTS}) WHERE list_has_all({POST_WORDS}, ['tax', 'plan'])"""

DATE_RANGE_SEARCH = f"{KEYWORD_SEARCH} AND {in_backfill_range('created_utc')}"

WORD_INDEX = f"""
    SELECT DISTINCT unnest({POST_WORDS}) AS word, post_id, {epoch_to_timestamp("created_utc")} AS posted_at
    FROM ({EARLIEST_SNAPSHOTS})"""

DELETED_POSTS = f"""
    SELECT post_id FROM ({LATEST_SNAPSHOTS}) WHERE selftext IN ('[deleted]', '[removed]')"""

WORD_INDEX_AFTER_ERASURE = f"""
    SELECT * FROM ({WORD_INDEX}) ANTI JOIN ({DELETED_POSTS}) USING (post_id)"""

SNAPSHOTS_AFTER_ERASURE = f"""
    SELECT * FROM submissions ANTI JOIN ({DELETED_POSTS}) USING (post_id)"""

MATCH_CANDIDATES = f"""
    SELECT post_id, query_ord, candidate, author, created_utc, score, fetched_at
    FROM ({match_catalog(EARLIEST_SNAPSHOTS)})"""

NEWEST_HITS = f"""
    SELECT *, row_number() OVER (PARTITION BY query_ord ORDER BY created_utc DESC, post_id)::INT
                  AS hit_rank
    FROM ({match_catalog(EARLIEST_SNAPSHOTS)}) QUALIFY hit_rank <= 250"""

NEWEST_HITS_PER_QUERY = f"""
    SELECT query_ord, hit_rank, candidate, post_id, {epoch_to_timestamp("created_utc")} AS posted_at,
           score AS votes
    FROM ({NEWEST_HITS})"""

BEST_HITS_PER_DAY = f"""
    SELECT *, {epoch_to_timestamp("created_utc")}::DATE AS date,
           row_number() OVER (PARTITION BY query_ord, {epoch_to_timestamp("created_utc")}::DATE
                              ORDER BY score DESC, post_id)::INT AS hit_rank
    FROM ({match_catalog(LATEST_SNAPSHOTS)}) WHERE {in_backfill_range("created_utc")}
    QUALIFY hit_rank <= 100 AND score > 1"""

TOP_HITS_PER_QUERY_DAY = f"""
    SELECT query_ord, date, hit_rank, candidate, post_id, score FROM ({BEST_HITS_PER_DAY})"""

QUERY_YIELD = f"""
    WITH found AS ({MATCH_CANDIDATES}),
    judged AS (
        SELECT query_ord, post_id,
               EXISTS (FROM found o WHERE o.post_id = h.post_id AND o.candidate = h.candidate
                                      AND o.query_ord <> h.query_ord) AS redundant,
               EXISTS (FROM found o WHERE o.post_id = h.post_id AND o.candidate <> h.candidate)
                   AS contested
        FROM found h)
    SELECT query_ord, candidate, query_text, count(post_id) AS hits,
           count(*) FILTER (NOT redundant) AS only_hits, count(*) FILTER (contested) AS shared_hits
    FROM entity_queries LEFT JOIN judged USING (query_ord) GROUP BY ALL"""

POLL_CAP_LOSS = f"""
    WITH polls AS (
        SELECT DISTINCT started_at AS polled_at FROM job_runs WHERE finished_at IS NOT NULL),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY query_ord, polled_at
                                     ORDER BY created_utc DESC, post_id) AS place
        FROM ({MATCH_CANDIDATES}) ASOF JOIN polls ON to_timestamp(created_utc) <= polled_at)
    SELECT query_ord, polled_at, candidate, count(*) AS hits, count(*) FILTER (place > 250) AS lost,
           coalesce(sum(score) FILTER (place > 250), 0)::BIGINT AS lost_votes
    FROM placed GROUP BY ALL"""

KEY_COLLISION_AUDIT = f"""
    WITH keyed AS (
        SELECT {POST_KEY} AS pk, post_id, score, fetched_at, min(query_ord) AS query_ord
        FROM ({MATCH_CANDIDATES}) GROUP BY ALL)
    SELECT pk, count(*) AS posts, sum(score)::BIGINT AS all_votes,
           first(post_id ORDER BY fetched_at, query_ord, post_id) AS first_post_id,
           first(score ORDER BY fetched_at, query_ord, post_id) AS first_votes,
           first(post_id ORDER BY score DESC, post_id) AS top_post_id, max(score) AS top_votes
    FROM keyed GROUP BY pk HAVING count(*) > 1"""

MENTIONS = f"SELECT DISTINCT post_id, candidate, score FROM ({MATCH_CANDIDATES})"

CANDIDATE_CO_MENTIONS = f"""
    WITH mentions AS (SELECT *, count(*) OVER (PARTITION BY candidate) AS total FROM ({MENTIONS}))
    SELECT a.candidate AS candidate_a, b.candidate AS candidate_b, count(*) AS posts,
           sum(a.score)::BIGINT AS votes, count(*) / (max(a.total + b.total) - count(*)) AS jaccard
    FROM mentions a JOIN mentions b ON a.post_id = b.post_id AND a.candidate < b.candidate
    GROUP BY ALL"""
