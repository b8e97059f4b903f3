"""DuckDB SQL batch reference queries for the final results of the streaming jobs."""

from hustings.queries.approval_sql import COMPLETE_OPINIONS, STORED_POSTS
from hustings.queries.search_sql import POST_KEY, match_catalog, epoch_to_timestamp
from hustings.queries.store_sql import with_archive_posts

_ALL_HITS = match_catalog("SELECT * FROM submissions")

ARCHIVE_BACKFILL_BY_ARRIVAL = with_archive_posts(
    STORED_POSTS, "response_id, score DESC, text"
)

NEW_KEYS = f"""
    SELECT DISTINCT {POST_KEY} AS pk, coalesce(author, '[deleted]') AS user_id,
           {epoch_to_timestamp("created_utc")} AS posted_at, candidate
    FROM ({_ALL_HITS})"""

MENTION_COUNTS = f"""
    SELECT candidate, time_bucket(INTERVAL 3 HOUR, {epoch_to_timestamp("created_utc")}) AS window_start,
           count(DISTINCT post_id) AS posts
    FROM ({_ALL_HITS}) GROUP BY ALL"""

SLIDING_APPROVAL = f"""
    SELECT candidate, latest_start - to_hours(3 * steps_back) AS window_start, count(*) AS posts,
           sum(if(polarity > 0, votes, 0))::BIGINT AS approving_votes,
           sum(votes)::BIGINT AS total_votes, approving_votes / nullif(total_votes, 0) AS approval
    FROM (SELECT *, unnest(range(8)) AS steps_back,
                 time_bucket(INTERVAL 3 HOUR, make_timestamp(epoch_us(posted_at))) AS latest_start
          FROM ({COMPLETE_OPINIONS}))
    GROUP BY candidate, window_start"""

VOTE_TRACKER = """
    SELECT post_id, count(DISTINCT fetched_at) AS sightings, min(fetched_at) AS first_seen,
           max(fetched_at) AS last_seen, arg_min(score, fetched_at) AS first_score,
           arg_max(score, fetched_at) AS last_score, last_score - first_score AS missed_votes
    FROM submissions GROUP BY post_id"""
