"""DuckDB reference SQL for the approval metrics, using exact decimal arithmetic."""


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio rounded to three decimals, with ties rounded away from zero."""
    dividend = f"(({numerator}) * 10000)::HUGEINT"
    divisor = f"nullif(({denominator}) * 10000, 0)::HUGEINT"
    thousandths = f"(2000 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"(sign({dividend}) * sign({divisor}) * ({thousandths})) / 1000"


def post_opinions(posts_sql: str) -> str:
    return f"""
        SELECT *, {POSTED_DATE} AS date, sign(polarity) * votes AS votes_opinion,
               if(polarity > 0, 'post approves of candidate', 'post disapproves of candidate')
                   AS opinion,
               votes * polarity::DECIMAL(5, 4) AS weighted
        FROM ({posts_sql}) WHERE polarity <> 0 AND subjectivity < 0.5"""


def side_sums(posts_sql: str) -> str:
    return f"""
        SELECT candidate, date, opinion, sum(votes)::BIGINT AS votes,
               sum(votes_opinion)::BIGINT AS votes_opinion, sum(weighted) AS weighted
        FROM ({post_opinions(posts_sql)}) GROUP BY ALL"""


def daily_shares(posts_sql: str) -> str:
    return f"""
        SELECT candidate, date, opinion, votes, votes_opinion,
               round(weighted, 2)::DOUBLE AS weighted_votes_opinion, total::BIGINT AS total_votes,
               round(mass, 2)::DOUBLE AS total_weighted_votes,
               {rounded_ratio("votes_opinion", "total")} AS votes_opinion_pct,
               {rounded_ratio("weighted", "mass")} AS weighted_votes_opinion_pct
        FROM (SELECT *, sum(votes) OVER same_day AS total, sum(abs(weighted)) OVER same_day AS mass
              FROM ({side_sums(posts_sql)}) WHERE candidate IS NOT NULL AND date IS NOT NULL
              WINDOW same_day AS (PARTITION BY candidate, date))"""


def daily_approval(posts_sql: str) -> str:
    max_shares = ", ".join(
        f"max(if({column} < 0, 0, {column})) OVER (PARTITION BY candidate, date) AS {column}"
        for column in ("votes_opinion_pct", "weighted_votes_opinion_pct")
    )
    return f"SELECT * FROM (SELECT * REPLACE ({max_shares}) FROM ({daily_shares(posts_sql)})) WHERE votes > 0"


def period_approval(posts_sql: str, start_expr: str, period_col: str) -> str:
    return f"""
        SELECT candidate, {start_expr} AS {period_col},
               {rounded_ratio("sum(greatest(pro, 0))", "sum(pro + con)")} AS votes_opinion_pct,
               sum(pro + con)::BIGINT AS total_votes
        FROM (SELECT candidate, date, sum(if(polarity > 0, votes, 0)) AS pro,
                     sum(if(polarity < 0, votes, 0)) AS con
              FROM ({post_opinions(posts_sql)}) WHERE {IS_COMPLETE} GROUP BY ALL)
        WHERE pro > 0 OR con > 0 GROUP BY ALL"""


def all_time_frames(posts_sql: str) -> str:
    store_sql = "SELECT * FROM store"
    period_queries = (
        f"""SELECT candidate, date, total_votes AS votes, votes_opinion_pct, '{name}' AS time_frame
            FROM (SELECT * RENAME (period AS date)
                  FROM ({period_approval(store_sql, start_expr, "period")}))"""
        for name, start_expr in {"Weekly": WEEK_START, "Monthly": MONTH_START}.items()
    )
    return f"""
        WITH store AS ({posts_sql})
        SELECT *, 'Daily' AS time_frame FROM ({daily_approval(store_sql)})
        UNION ALL BY NAME {" UNION ALL BY NAME ".join(period_queries)}"""


STORED_POSTS = "SELECT * FROM stored_posts"
POSTED_DATE = "make_timestamp(epoch_us(posted_at))::DATE"
WEEK_START = "date - dayofweek(date)::INT"
MONTH_START = "date_trunc('month', date)::DATE"
IS_COMPLETE = "candidate IS NOT NULL AND posted_at IS NOT NULL AND votes IS NOT NULL"
COMPLETE_OPINIONS = f"SELECT * FROM ({post_opinions(STORED_POSTS)}) WHERE {IS_COMPLETE}"

POST_OPINIONS = f"""
    SELECT pk, candidate, date, opinion, votes, votes_opinion,
           weighted::DOUBLE AS weighted_votes_opinion
    FROM ({post_opinions(STORED_POSTS)})"""

DAILY_OPINION = f"""
    SELECT * EXCLUDE (weighted), weighted::DOUBLE AS weighted_votes_opinion
    FROM ({side_sums(STORED_POSTS)})"""

DAILY_SHARES = daily_shares(STORED_POSTS)
DAILY_APPROVAL = daily_approval(STORED_POSTS)
WEEKLY_APPROVAL = period_approval(STORED_POSTS, WEEK_START, "start_of_week")
MONTHLY_APPROVAL = period_approval(STORED_POSTS, MONTH_START, "month_year")
ALL_TIME_FRAMES = all_time_frames(STORED_POSTS)

ROLLING_APPROVAL = f"""
    WITH opinions AS ({COMPLETE_OPINIONS}),
    calendar AS (
        SELECT candidate,
               unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM opinions GROUP BY candidate)
    SELECT *, approving_votes / nullif(total_votes, 0) AS approval
    FROM (SELECT c.candidate, c.date, count(pk) AS posts,
                 sum(if(polarity > 0, votes, 0))::BIGINT AS approving_votes,
                 coalesce(sum(votes), 0)::BIGINT AS total_votes
          FROM calendar c LEFT JOIN opinions o
            ON o.candidate = c.candidate AND o.date BETWEEN c.date - 6 AND c.date
          GROUP BY ALL)"""

SMOOTHED_APPROVAL = f"""
    WITH opinions AS (SELECT * FROM ({COMPLETE_OPINIONS}) WHERE votes > 0)
    SELECT candidate, date, sum(faded) AS faded_votes,
           sum(if(polarity > 0, faded, 0)) / sum(faded) AS approval
    FROM (SELECT d.candidate, d.date, polarity, votes * pow(0.5, (d.date - o.date) / 7) AS faded
          FROM (SELECT DISTINCT candidate, date FROM opinions) d
          JOIN opinions o ON o.candidate = d.candidate AND o.date <= d.date)
    GROUP BY ALL"""

WEEKLY_LEADERBOARD = f"""
    WITH ranked AS (
        SELECT start_of_week, candidate, votes_opinion_pct, total_votes,
               rank() OVER (PARTITION BY start_of_week ORDER BY votes_opinion_pct DESC)::INT
                   AS approval_rank
        FROM ({WEEKLY_APPROVAL}) WHERE total_votes > 0)
    SELECT this.*, prior.approval_rank AS previous_rank,
           round(this.votes_opinion_pct - prior.votes_opinion_pct, 3) AS approval_change
    FROM ranked this LEFT JOIN ranked prior
      ON prior.candidate = this.candidate AND prior.start_of_week = this.start_of_week - 7"""

MENTION_SPIKES = f"""
    WITH per_day AS (
        SELECT candidate, {POSTED_DATE} AS date, count(*) AS posts,
               count(*) FILTER (polarity > 0) AS positive_posts,
               count(*) FILTER (polarity < 0) AS negative_posts
        FROM stored_posts WHERE candidate IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL)
    SELECT candidate, date, posts, recent / 14 AS baseline, positive_posts, negative_posts
    FROM (SELECT *, (SELECT coalesce(sum(e.posts), 0) FROM per_day e WHERE e.candidate = d.candidate
                       AND e.date BETWEEN d.date - 14 AND d.date - 1) AS recent
          FROM per_day d)
    WHERE posts >= 5 AND posts * 14 > recent * 3 AND date >= (SELECT min(date) + 14 FROM per_day)"""
