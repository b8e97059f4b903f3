"""Explicit schemas for all input and stored tables. Schema inference is never used."""

SUBMISSIONS_SCHEMA = (
    "post_id BIGINT, author STRING, created_utc BIGINT, score BIGINT, "
    "title STRING, selftext STRING, fetched_at TIMESTAMP"
)
POSTS_SCHEMA = (
    "pk STRING, user_id STRING, posted_at TIMESTAMP, text STRING, votes BIGINT, "
    "candidate STRING, polarity DOUBLE, subjectivity DOUBLE"
)
ARCHIVE_RESPONSES_SCHEMA = (
    "response_id BIGINT, candidate STRING, query_text STRING, "
    "after_utc BIGINT, before_utc BIGINT, body STRING"
)
# Use DECIMAL: a DOUBLE would round up a timestamp just below a whole second, changing the post key.
ARCHIVE_ITEM_SCHEMA = (
    "post_id BIGINT, author STRING, created_utc DECIMAL(38,19), score BIGINT, "
    "title STRING, selftext STRING"
)
QUARANTINE_SCHEMA = f"{ARCHIVE_RESPONSES_SCHEMA}, reason STRING"
BAD_FILES_SCHEMA = "run_no INT, file_name STRING, reason STRING, detail STRING"
LEDGER = (
    "run_no INT, file_name STRING, status STRING, "
    "rows_read BIGINT, rows_matched BIGINT, keys_added BIGINT"
)
ERASURE_MARKERS = "user_id STRING, posted_at TIMESTAMP"
POST_IDS = "post_id BIGINT"
ARCHIVED_SNAPSHOTS = f"{SUBMISSIONS_SCHEMA}, filed_on DATE"
INDEX_ENTRIES = (
    "word STRING, created_utc BIGINT, post_id BIGINT, increment BIGINT, shelf INT"
)
INDEXED_POSTS = (
    "post_id BIGINT, author STRING, created_utc BIGINT, score BIGINT, title STRING, "
    "fetched_at TIMESTAMP, increment BIGINT, replaces BIGINT"
)
LABELLED_POSTS = "row_ord BIGINT, text STRING, label STRING"
CATALOG = "query_ord BIGINT, candidate STRING, query_text STRING"
LEXICON = "word STRING, valence DECIMAL(5,3), subjectivity DECIMAL(4,3)"
MODIFIERS = "word STRING, boost DECIMAL(4,3), intensity DECIMAL(4,3), negates BOOLEAN"
IDIOMS = "phrase STRING, valence DECIMAL(5,3)"
EMOJI = "emoji STRING, description STRING"
JOB_RUNS = "run_id BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP"
DAILY_AGGREGATES = (
    "candidate STRING, date DATE, "
    "approving_posts BIGINT, approving_votes BIGINT, approving_weight BIGINT, "
    "disapproving_posts BIGINT, disapproving_votes BIGINT, disapproving_weight BIGINT"
)
SUMMARY = (
    "pk STRING, candidate STRING, date TIMESTAMP, opinion STRING, votes INT, votes_opinion INT, "
    "weighted_votes_opinion FLOAT, total_votes INT, total_weighted_votes FLOAT, "
    "votes_opinion_pct FLOAT, weighted_votes_opinion_pct FLOAT, time_frame STRING"
)
