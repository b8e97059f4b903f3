"""DuckDB SQL reference queries for the batch jobs and post store audits."""

from hustings.queries.approval_sql import (
    MONTH_START,
    POSTED_DATE,
    STORED_POSTS,
    WEEK_START,
    all_time_frames,
    daily_approval,
    post_opinions,
)
from hustings.queries.archive_sql import (
    BACKFILL_ITEMS,
    BACKFILL_TEXT,
    PARSE_ARCHIVE_RESPONSES,
)
from hustings.queries.scoring_sql import LIVE_TEXT, with_scores
from hustings.queries.search_sql import (
    BEST_HITS_PER_DAY,
    EARLIEST_SNAPSHOTS,
    LATEST_SNAPSHOTS,
    NEWEST_HITS,
    POST_KEY,
    match_catalog,
    in_backfill_range,
    epoch_to_timestamp,
)


def append_new_posts(store: str, hits: str, text_expr: str, order_by: str) -> str:
    """Build SQL that deduplicates hits by key and appends those not already in the store."""
    deduplicated = f"""
        SELECT {POST_KEY} AS pk, coalesce(author, '[deleted]') AS user_id,
               to_timestamp(created_utc) AS posted_at, text, score AS votes, candidate
        FROM (SELECT *, {text_expr} AS text FROM ({hits}))
        QUALIFY row_number() OVER (PARTITION BY pk ORDER BY {order_by}) = 1"""
    return f"""
        WITH known AS ({store})
        SELECT * FROM known UNION ALL
        SELECT * EXCLUDE (scored_words) FROM ({with_scores(deduplicated, "pk")}) ANTI JOIN known USING (pk)"""


def with_live_posts(
    store: str, hits: str = match_catalog("SELECT * FROM submissions")
) -> str:
    return append_new_posts(store, hits, LIVE_TEXT, "fetched_at, query_ord, post_id")


def with_archive_posts(store: str, order_by: str = "score DESC, text") -> str:
    return append_new_posts(store, BACKFILL_ITEMS, BACKFILL_TEXT, order_by)


def summary(store: str) -> str:
    measure_types = {
        "votes": "INT",
        "votes_opinion": "INT",
        "weighted_votes_opinion": "FLOAT",
        "total_votes": "INT",
        "total_weighted_votes": "FLOAT",
        "votes_opinion_pct": "FLOAT",
        "weighted_votes_opinion_pct": "FLOAT",
    }
    measure_exprs = ", ".join(
        f"coalesce({name}, 0)::{sql_type} AS {name}"
        for name, sql_type in measure_types.items()
    )
    return f"""
        SELECT concat_ws('_', candidate, date, coalesce(opinion, 'None'), time_frame) AS pk,
               candidate, date::TIMESTAMP AS date, coalesce(opinion, 'None') AS opinion,
               {measure_exprs}, time_frame
        FROM ({all_time_frames(store)})"""


def opinion_side(polarity: str, subjectivity: str) -> str:
    return f"""CASE WHEN {subjectivity} < 0.5 AND {polarity} > 0 THEN 'approves'
                    WHEN {subjectivity} < 0.5 AND {polarity} < 0 THEN 'disapproves'
                    ELSE 'ignored' END"""


CREATE_POST_STORE = STORED_POSTS
LIVE_INGEST = with_live_posts(STORED_POSTS)
CAPPED_LIVE_INGEST = with_live_posts(STORED_POSTS, NEWEST_HITS)
ARCHIVE_BACKFILL = with_archive_posts(STORED_POSTS)
HISTORY_BACKFILL = append_new_posts(
    STORED_POSTS, BEST_HITS_PER_DAY, BACKFILL_TEXT, "score DESC, post_id"
)
REFRESH_SUMMARY = summary(STORED_POSTS)
INGEST_AND_PUBLISH = summary(LIVE_INGEST)
REBUILD_FROM_RAW = summary(
    with_archive_posts(with_live_posts(f"{STORED_POSTS} WHERE false"))
)

DATE_RANGE_APPROVAL = f"""
    SELECT * FROM ({daily_approval(STORED_POSTS)})
    WHERE date BETWEEN DATE '2024-06-01' AND DATE '2024-09-29'"""

RUN_METRICS = f"""
    WITH live AS (SELECT {POST_KEY} AS pk FROM ({match_catalog("SELECT * FROM submissions")})),
    numbered AS (SELECT *, row_number() OVER () AS row_no FROM submissions)
    SELECT 'landed' AS source, (SELECT count(*) FROM submissions) AS rows_read,
           (SELECT count(*) FROM ({match_catalog("SELECT * FROM numbered")})) AS hits,
           count(DISTINCT pk) AS keys_matched, count(DISTINCT pk) AS keys_added,
           0::BIGINT AS kept_out
    FROM live UNION ALL
    SELECT 'archive', (SELECT count(*) FROM archive_responses),
           (SELECT count(*) FROM ({PARSE_ARCHIVE_RESPONSES})), count(DISTINCT pk),
           count(DISTINCT pk) FILTER (pk NOT IN (SELECT pk FROM live)), 0
    FROM (SELECT {POST_KEY} AS pk FROM ({BACKFILL_ITEMS}))"""

ERASE_DELETED_POSTS = f"""
    WITH marks AS (
        SELECT coalesce(author, '[deleted]') AS user_id, to_timestamp(created_utc) AS posted_at
        FROM submissions WHERE post_id IN (
            SELECT post_id FROM ({LATEST_SNAPSHOTS}) WHERE selftext IN ('[deleted]', '[removed]')))
    SELECT * FROM ({ARCHIVE_BACKFILL}) ANTI JOIN marks USING (user_id, posted_at)"""

INCREMENTAL_SUMMARY_MERGE = f"""
    WITH backfilled AS ({ARCHIVE_BACKFILL}),
    touched AS (
        SELECT candidate, unnest(['Daily', 'Weekly', 'Monthly']) AS time_frame,
               unnest([date, {WEEK_START}, {MONTH_START}]) AS period
        FROM ({post_opinions("SELECT * FROM backfilled ANTI JOIN stored_posts USING (pk)")}))
    SELECT *, CASE
        WHEN pk NOT IN (SELECT pk FROM ({REFRESH_SUMMARY})) THEN 'inserted'
        WHEN EXISTS (FROM touched t WHERE t.candidate = s.candidate AND t.period = s.date
                                      AND t.time_frame = s.time_frame) THEN 'revised'
        ELSE 'kept' END AS change
    FROM ({summary("SELECT * FROM backfilled")}) s"""

_WITH_OLD_SCORES = """
    SELECT pk, text, polarity AS old_polarity, subjectivity AS old_subjectivity FROM stored_posts"""

RESCORE_STORE = f"""
    SELECT * EXCLUDE (text, scored_words), {opinion_side("old_polarity", "old_subjectivity")} AS old_side,
           {opinion_side("polarity", "subjectivity")} AS side
    FROM ({with_scores(_WITH_OLD_SCORES, "pk")})"""

REFRESH_STORED_VOTES = """
    SELECT pk, votes AS old_votes, coalesce(score, votes) AS votes, fetched_at AS seen_at
    FROM stored_posts LEFT JOIN (
        SELECT * FROM submissions WHERE author <> '[deleted]'
        QUALIFY row_number() OVER (PARTITION BY author, created_utc
                                   ORDER BY fetched_at DESC, post_id) = 1
    ) ON author = user_id AND created_utc * 1000000 = epoch_us(posted_at)"""

PERSISTENT_APPROVAL_VIEWS = all_time_frames(ARCHIVE_BACKFILL)

REPUBLISH_SERVING_TABLE = summary(
    f"""SELECT stored_posts.* REPLACE (latest.votes AS votes)
        FROM stored_posts JOIN ({REFRESH_STORED_VOTES}) latest USING (pk)"""
)

REPAIR_POST_STORE = r"""
    WITH places AS (
        SELECT pk, place,
               regexp_extract(pk[place:], '^_\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?_') AS stamp
        FROM (SELECT pk, unnest(range(1, length(pk))) AS place FROM stored_posts)),
    parts AS (
        SELECT pk, left(pk, place - 1) AS author, pk[place + length(stamp):] AS about,
               try_cast(stamp[2:20] AS TIMESTAMP) AS clock
        FROM places WHERE strftime(clock, '%Y-%m-%d %H:%M:%S') = stamp[2:20]
        QUALIFY row_number() OVER (PARTITION BY pk ORDER BY place) = 1),
    restored AS (
        SELECT s.* REPLACE (coalesce(user_id, author) AS user_id,
                            coalesce(posted_at, to_timestamp(epoch(clock))) AS posted_at,
                            coalesce(candidate, about) AS candidate)
        FROM stored_posts s LEFT JOIN parts USING (pk)),
    respelt AS (
        SELECT * REPLACE (coalesce((
                   SELECT first(q.candidate ORDER BY q.candidate <> r.candidate, query_ord)
                   FROM entity_queries q
                   WHERE lower(trim(q.candidate, ' ')) = lower(trim(r.candidate, ' '))
                     AND user_id IS NOT NULL AND posted_at IS NOT NULL), candidate) AS candidate)
        FROM restored r),
    rekeyed AS (
        SELECT * REPLACE (coalesce(
                   user_id || strftime(make_timestamp(epoch_us(posted_at)), '_%Y-%m-%d %H:%M:%S_')
                           || candidate, pk) AS pk),
               pk AS old_pk
        FROM respelt)
    SELECT * FROM rekeyed
    QUALIFY row_number() OVER (PARTITION BY pk ORDER BY pk <> old_pk, old_pk) = 1"""

_ARRIVALS = f"""
    SELECT {POST_KEY} AS pk, min(fetched_at) AS arrived_at
    FROM ({match_catalog("SELECT * FROM submissions")}) GROUP BY ALL"""
# Use (candidate, valid_from) as the candidate key so daily approval is computed per version.
_POSTS_BY_VERSION = """
    SELECT (candidate, valid_from) AS candidate, posted_at, votes, polarity, subjectivity
    FROM known_then"""

APPROVAL_REVISION_HISTORY = f"""
    WITH opinions AS (
        SELECT * FROM ({post_opinions(with_live_posts(f"{STORED_POSTS} WHERE false"))})
        JOIN ({_ARRIVALS}) USING (pk)),
    known_then AS (
        SELECT * FROM (SELECT DISTINCT candidate, date, arrived_at AS valid_from FROM opinions)
        JOIN opinions USING (candidate, date) WHERE arrived_at <= valid_from),
    shares AS (
        SELECT DISTINCT candidate AS edition, date AS day, votes_opinion_pct
        FROM ({daily_approval(_POSTS_BY_VERSION)}))
    SELECT candidate, date, row_number() OVER in_turn::INT AS version, valid_from,
           lead(valid_from) OVER in_turn AS valid_to, posts, total_votes, votes_opinion_pct
    FROM (SELECT candidate, date, valid_from, count(*) AS posts, sum(votes)::BIGINT AS total_votes
          FROM known_then GROUP BY ALL)
    LEFT JOIN shares ON edition = (candidate, valid_from) AND day = date
    WINDOW in_turn AS (PARTITION BY candidate, date ORDER BY valid_from)"""

VALIDATE_POST_STORE = """
    SELECT pk, 'missing_field' AS problem, candidate FROM stored_posts
    WHERE pk NOT IN (SELECT pk FROM stored_posts WHERE COLUMNS(*) IS NOT NULL)
    UNION ALL
    SELECT pk, 'key_mismatch', candidate FROM stored_posts
    WHERE pk <> user_id || strftime(make_timestamp(epoch_us(posted_at)), '_%Y-%m-%d %H:%M:%S_')
                        || candidate
    UNION ALL
    SELECT pk, 'unknown_candidate', candidate
    FROM stored_posts ANTI JOIN entity_queries USING (candidate) WHERE candidate IS NOT NULL
    UNION ALL
    SELECT pk, 'removal_notice', candidate FROM stored_posts
    WHERE contains(text, '[removed]') OR contains(text, '[deleted]')"""

STORE_GAP_RANGES = f"""
    WITH active AS (SELECT candidate, {POSTED_DATE} AS date FROM stored_posts),
    calendar AS (
        SELECT candidate, unnest((
                   SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM active
               ))::DATE AS date
        FROM (SELECT DISTINCT candidate FROM entity_queries WHERE candidate IS NOT NULL)),
    missing AS (
        SELECT *, date - row_number() OVER (PARTITION BY candidate ORDER BY date)::INT AS run
        FROM calendar ANTI JOIN active USING (candidate, date))
    SELECT candidate, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days
    FROM missing GROUP BY candidate, run"""

PUBLISH_DELAY_BY_DAY = f"""
    WITH publications AS (
        SELECT fetched_at,
               (SELECT min(finished_at) FROM job_runs WHERE started_at >= fetched_at)
                   AS published_at
        FROM (SELECT DISTINCT fetched_at FROM submissions)),
    delays AS (
        SELECT *, epoch_us(published_at) // 1000000 - created_utc AS delay
        FROM ({EARLIEST_SNAPSHOTS}) JOIN publications USING (fetched_at))
    SELECT {epoch_to_timestamp("created_utc")}::DATE AS date, count(*) AS posts,
           count(*) - count(delay) AS unpublished, count(*) FILTER (delay > 10800) AS late,
           avg(delay) AS mean_delay_s, max(delay) AS max_delay_s,
           max(published_at) AS last_published_at
    FROM delays GROUP BY ALL"""
