"""DuckDB SQL equivalents of the insight queries that have exact results."""

from hustings.queries.approval_sql import (
    COMPLETE_OPINIONS,
    MONTH_START,
    POSTED_DATE,
    WEEK_START,
)
from hustings.queries.search_sql import words

TOP_WEIGHTED_POSTS = f"""
    SELECT candidate, start_of_week, opinion,
           row_number() OVER (same_side ORDER BY abs(weighted) DESC, pk)::INT AS place, pk, text,
           abs(weighted)::DOUBLE AS weight, weighted / sum(weighted) OVER same_side AS weight_share
    FROM (SELECT *, {WEEK_START} AS start_of_week FROM ({COMPLETE_OPINIONS}) WHERE votes > 0)
    WINDOW same_side AS (PARTITION BY candidate, start_of_week, opinion) QUALIFY place <= 3"""

TOP_SENTIMENT_WORDS = f"""
    SELECT candidate, side,
           row_number() OVER (PARTITION BY candidate, side ORDER BY posts DESC, word)::INT AS place,
           word, posts, uses
    FROM (SELECT candidate, if(valence > 0, 'positive', 'negative') AS side, word,
                 count(DISTINCT pk) AS posts, count(*) AS uses
          FROM (SELECT pk, candidate, unnest({words("text")}) AS word FROM stored_posts)
          JOIN lexicon USING (word) WHERE valence <> 0 AND candidate IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""

OPINION_FILTER_FUNNEL = f"""
    SELECT *, posts / sum(posts) OVER (PARTITION BY candidate, month_year) AS post_share
    FROM (SELECT candidate, {MONTH_START} AS month_year,
                 CASE WHEN polarity + subjectivity IS NULL THEN 'unscored'
                      WHEN polarity = 0 THEN 'neutral' WHEN subjectivity >= 0.5 THEN 'subjective'
                      WHEN polarity > 0 THEN 'approves' ELSE 'disapproves' END AS outcome,
                 count(*) AS posts, coalesce(sum(votes), 0)::BIGINT AS votes
          FROM (SELECT *, {POSTED_DATE} AS date FROM stored_posts) GROUP BY ALL)"""

AUTHOR_BALANCED_APPROVAL = f"""
    WITH voices AS (
        SELECT candidate, user_id, {MONTH_START} AS month_year, sum(sign(polarity)) AS lean
        FROM ({COMPLETE_OPINIONS}) WHERE user_id <> '[deleted]' GROUP BY ALL)
    SELECT this.candidate, this.month_year, count(*) AS authors,
           count(*) FILTER (this.lean > 0) AS approving,
           count(*) FILTER (this.lean < 0) AS disapproving,
           approving / nullif(approving + disapproving, 0) AS approval,
           count(*) FILTER (this.lean > 0 AND prior.lean < 0) AS won,
           count(*) FILTER (this.lean < 0 AND prior.lean > 0) AS lost
    FROM voices this LEFT JOIN voices prior
      ON prior.candidate = this.candidate AND prior.user_id = this.user_id
     AND prior.month_year + INTERVAL 1 MONTH = this.month_year
    GROUP BY this.candidate, this.month_year"""
