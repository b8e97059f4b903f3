"""DuckDB SQL equivalents of the archive queries."""

from hustings.queries.scoring_sql import with_scores
from hustings.queries.search_sql import POST_KEY, in_backfill_range, epoch_to_timestamp

VALIDATED_RESPONSES = """
    SELECT *, CASE WHEN coalesce(body, '') = '' THEN 'no_body'
                   WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN json_type(document, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
              END AS reason
    FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM archive_responses)"""

ARCHIVE_ITEMS = f"""
    SELECT response_id, candidate, unnest(items) AS item, unnest(range(len(items))) AS item_no
    FROM (SELECT *, json_extract(document, '$.data[*]') AS items
          FROM ({VALIDATED_RESPONSES}) WHERE reason IS NULL)"""

PARSE_ARCHIVE_RESPONSES = f"""
    SELECT response_id, item_no::INT AS item_no, candidate, (item ->> 'post_id')::BIGINT AS post_id,
           item ->> 'author' AS author,
           floor((item ->> 'created_utc')::DOUBLE)::BIGINT AS created_utc,
           (item ->> 'score')::BIGINT AS score, item ->> 'title' AS title,
           item ->> 'selftext' AS selftext
    FROM ({ARCHIVE_ITEMS})"""

BACKFILL_ITEMS = f"""
    SELECT * FROM ({PARSE_ARCHIVE_RESPONSES})
    WHERE title IS NOT NULL AND score > 1 AND {in_backfill_range("created_utc")}"""
BACKFILL_TEXT = """concat_ws(': ', title,
    nullif(replace(replace(selftext, '[removed]', ''), '[deleted]', ''), ''))"""

ARCHIVE_FIELD_INVENTORY = f"""
    WITH RECURSIVE found AS (
        SELECT response_id, item_no, NULL::TEXT AS route, item AS held, 'OBJECT' AS kind
        FROM ({ARCHIVE_ITEMS})
        UNION ALL
        SELECT response_id, item_no, if(kind = 'ARRAY', route || '[]', concat_ws('.', route, key)),
               value, type
        FROM (FROM found WHERE kind IN ('OBJECT', 'ARRAY')),
             (FROM json_each(held) QUALIFY id = max(id) OVER (PARTITION BY key)))
    SELECT route AS path,
           if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number',
              replace(lower(kind), 'varchar', 'string')) AS json_type,
           route IN ('post_id', 'author', 'created_utc', 'score', 'title', 'selftext') AS declared,
           count(*) AS occurrences, count(DISTINCT (response_id, item_no)) AS posts,
           min(response_id) AS first_response_id
    FROM found WHERE route IS NOT NULL GROUP BY ALL"""

POSTS_WITH_FORUM = f"""
    SELECT {POST_KEY} AS pk, candidate, forum, comments, score AS votes, text
    FROM (SELECT *, {BACKFILL_TEXT} AS text FROM ({BACKFILL_ITEMS}))
    JOIN (SELECT response_id, item_no, item ->> 'forum' AS forum,
                 TRY_CAST(item ->> 'num_comments' AS BIGINT) AS comments
          FROM ({ARCHIVE_ITEMS})) USING (response_id, item_no)
    QUALIFY row_number() OVER (
        PARTITION BY pk
        ORDER BY score DESC, text, forum DESC NULLS LAST, comments DESC NULLS LAST) = 1"""

APPROVAL_BY_FORUM = f"""
    SELECT *, ((2000 * approving_votes + total_votes) // (2 * total_votes)) / 1000 AS approval
    FROM (SELECT candidate, forum, count(*) AS posts,
                 sum(if(polarity > 0, votes, 0))::BIGINT AS approving_votes,
                 sum(votes)::BIGINT AS total_votes, sum(comments)::BIGINT AS comments
          FROM ({with_scores(POSTS_WITH_FORUM, "pk")})
          WHERE polarity != 0 AND subjectivity < 0.5 GROUP BY ALL)"""

QUARANTINE_BAD_RESPONSES = f"""
    WITH judged AS ({VALIDATED_RESPONSES})
    SELECT response_id, candidate, query_text, {epoch_to_timestamp("after_utc")}::DATE AS request_date, reason,
           bool_or(reason IS NULL) OVER (PARTITION BY candidate, query_text, after_utc, before_utc)
               AS recovered
    FROM judged QUALIFY reason IS NOT NULL"""

RANK_ARCHIVE_POSTS = f"""
    SELECT row_number() OVER (ORDER BY score DESC, created_utc, candidate, author NULLS FIRST,
                                       title NULLS FIRST, selftext NULLS FIRST) - 1 AS row_index, *
    FROM (SELECT DISTINCT candidate, author, created_utc, score, title, selftext
          FROM ({PARSE_ARCHIVE_RESPONSES}) WHERE score > 1 AND created_utc IS NOT NULL)"""

BACKFILL_COVERAGE = f"""
    WITH upvoted AS (
        SELECT response_id, count(*) AS found FROM ({PARSE_ARCHIVE_RESPONSES})
        WHERE score > 1 GROUP BY ALL),
    asked AS (
        SELECT *, {epoch_to_timestamp("after_utc")}::DATE AS after_date
        FROM ({VALIDATED_RESPONSES}) LEFT JOIN upvoted USING (response_id)),
    windows AS (
        SELECT *, DATE '2024-05-31' + window_no AS after_date
        FROM (SELECT candidate, query_text, unnest(range(1, 122))::INT AS window_no
              FROM (SELECT DISTINCT candidate, query_text FROM archive_responses))),
    counted AS (
        SELECT candidate, query_text, window_no, after_date, after_date + 1 AS before_date,
               count(response_id) AS requests, count(reason) AS failed,
               coalesce(sum(found), 0)::BIGINT AS posts
        FROM windows LEFT JOIN asked USING (candidate, query_text, after_date) GROUP BY ALL)
    SELECT *, CASE WHEN requests = 0 THEN 'missing' WHEN failed = requests THEN 'failed'
                   WHEN posts = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM counted"""

COMBINE_LIVE_AND_ARCHIVE = f"""
    SELECT author, created_utc, score, title, selftext,
           count(fetched_at) AS live_rows, count(response_id) AS archive_rows
    FROM (SELECT * FROM submissions UNION ALL BY NAME ({PARSE_ARCHIVE_RESPONSES})) GROUP BY ALL"""

STORE_ARCHIVE_RECONCILIATION = f"""
    WITH kept AS (
        SELECT candidate, coalesce(user_id, '[deleted]') AS who,
               floor(epoch(posted_at))::BIGINT AS written, max(votes) AS votes, 1 AS in_store
        FROM stored_posts WHERE candidate IS NOT NULL GROUP BY ALL),
    archived AS (
        SELECT candidate, coalesce(author, '[deleted]') AS who, created_utc AS written,
               max(score) AS score, 1 AS in_archive
        FROM ({PARSE_ARCHIVE_RESPONSES}) GROUP BY ALL)
    SELECT candidate, {epoch_to_timestamp("written")}::DATE AS date, count(in_store + in_archive) AS in_both,
           count(*) - count(in_archive) AS store_only, count(*) - count(in_store) AS archive_only,
           coalesce(sum(score - votes), 0)::BIGINT AS vote_drift
    FROM kept FULL JOIN archived USING (candidate, who, written)
    WHERE {in_backfill_range("written")} GROUP BY ALL"""
