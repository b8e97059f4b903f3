"""The six approval views, defined as persistent SQL views over the post store.

Views shared across sessions must be defined in SQL, so this module duplicates the metrics in
:mod:`hustings.operators.approval`. Tests verify that the two implementations agree.

Each view's date is a stored column rather than an expression, so filters on it are pushed down to
the scan. Filtering by day, week or month reads only the relevant partitions.
"""

from hustings.functions.dates import DAILY, MONTHLY, WEEKLY
from hustings.functions.exact import POLARITY_SCALE
from hustings.functions.opinion import APPROVES, DISAPPROVES, SUBJECTIVITY_CUTOFF
from hustings.sinks.catalog import register_table_view, quote_identifier
from hustings.sinks.post_store import PostStore

POSTS_VIEW = "post_store"
# Broadcast calendar range (36,525 days). Posts outside it are included, but without pruning.
_FIRST_DAY = "DATE '2000-01-01'"
_LAST_DAY = "DATE '2099-12-31'"


def define_views(store: PostStore, database: str | None = None) -> None:
    """Create or replace the views in ``database``, which defaults to the current database.

    The views reflect the store's contents at query time and do not depend on this library.
    They persist for as long as the session's table catalog does.
    """
    store.require_layout()
    spark = store.spark
    prefix = f"{database}." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    register_table_view(store, prefix + POSTS_VIEW)
    for name, statement in _build_view_queries(
        quote_identifier(prefix + POSTS_VIEW)
    ).items():
        if not database:
            spark.catalog.dropTempView(name)
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(prefix + name)} AS {statement}"
        )


def _build_view_queries(posts_view: str) -> dict[str, str]:
    tallies_sql = f"""
        SELECT candidate, posted_on AS date, posted_week, posted_month,
               if(polarity > 0, '{APPROVES}', '{DISAPPROVES}') AS opinion,
               sum(votes) AS votes, sum(if(polarity > 0, votes, -votes)) AS votes_opinion,
               sum(votes * bigint(rint(polarity * {POLARITY_SCALE}))) AS weight
        FROM {posts_view}
        WHERE polarity != 0 AND subjectivity < {SUBJECTIVITY_CUTOFF}
        GROUP BY ALL"""
    opinions_sql = _with_partition_pruning(tallies_sql)
    valid_sql = f"SELECT * FROM ({opinions_sql}) WHERE candidate IS NOT NULL AND posted_month IS NOT NULL"
    shares_sql = f"""
        SELECT candidate, date, opinion, votes, votes_opinion,
               {_ratio_sql("weight", POLARITY_SCALE, 2)} AS weighted_votes_opinion, total_votes,
               {_ratio_sql("total_weight", POLARITY_SCALE, 2)} AS total_weighted_votes,
               {_ratio_sql("votes_opinion", "total_votes", 3)} AS votes_opinion_pct,
               {_ratio_sql("weight", "total_weight", 3)} AS weighted_votes_opinion_pct
        FROM (SELECT *, sum(votes) OVER same_day AS total_votes,
                     sum(abs(weight)) OVER same_day AS total_weight
              FROM ({valid_sql}) WINDOW same_day AS (PARTITION BY candidate, date))"""
    pct_columns = ("votes_opinion_pct", "weighted_votes_opinion_pct")
    max_pct_exprs = (
        f"max(if({pct} < 0, 0, {pct})) OVER same_day AS {pct}" for pct in pct_columns
    )
    daily_sql = f"""
        SELECT * FROM (SELECT * EXCEPT ({", ".join(pct_columns)}), {", ".join(max_pct_exprs)}
                       FROM ({shares_sql}) WINDOW same_day AS (PARTITION BY candidate, date))
        WHERE votes > 0"""
    # Weekly and monthly rollups use the same subquery, so they share one scan in the union.
    daily_totals_sql = f"""
        SELECT candidate, date, posted_week, posted_month, sum(votes) AS total,
               sum(if(opinion = '{APPROVES}' AND votes > 0, votes, 0)) AS credited
        FROM ({valid_sql}) GROUP BY candidate, date, posted_week, posted_month HAVING max(votes) > 0"""

    def build_rollup_sql(period_column: str, alias: str) -> str:
        return f"""
            SELECT candidate, {period_column} AS {alias},
                   {_ratio_sql("sum(credited)", "sum(total)", 3)} AS votes_opinion_pct,
                   sum(total) AS total_votes
            FROM ({daily_totals_sql}) GROUP BY ALL"""

    def build_union_branch(rollup_sql: str, period_column: str, time_frame: str) -> str:
        return f"""
            SELECT candidate, {period_column}, NULL, total_votes, NULL, NULL, NULL, NULL, votes_opinion_pct,
                   NULL, '{time_frame}'
            FROM ({rollup_sql})"""

    weekly_sql = build_rollup_sql("posted_week", "start_of_week")
    monthly_sql = build_rollup_sql("posted_month", "month_year")
    return {
        "daily_opinion": f"""
            SELECT candidate, date, opinion, votes, votes_opinion,
                   weight / {POLARITY_SCALE} AS weighted_votes_opinion
            FROM ({opinions_sql})""",
        "daily_shares": shares_sql,
        "daily_approval": daily_sql,
        "weekly_approval": weekly_sql,
        "monthly_approval": monthly_sql,
        "all_time_frames": f"""
            SELECT *, '{DAILY}' AS time_frame FROM ({daily_sql})
            UNION ALL {build_union_branch(weekly_sql, "start_of_week", WEEKLY)}
            UNION ALL {build_union_branch(monthly_sql, "month_year", MONTHLY)}""",
    }


def _with_partition_pruning(query: str) -> str:
    """Rewrite the query so that filters on ``date`` or ``posted_week`` prune month partitions.

    Catalyst cannot derive months from a date range. It does propagate the filter across a join to
    a calendar table, and dynamic partition pruning then reads only the matching months.
    """
    calendar_sql = f"""
        SELECT date, date_sub(date, dayofweek(date) - 1) AS posted_week,
               trunc(date, 'month') AS posted_month
        FROM (SELECT date_from_unix_date(int(id)) AS date
              FROM range(unix_date({_FIRST_DAY}), unix_date({_LAST_DAY}) + 1, 1, 1))"""
    in_calendar_range = f"posted_month >= {_FIRST_DAY} AND posted_month <= {_LAST_DAY}"
    return f"""
        SELECT /*+ BROADCAST(calendar) */ * FROM ({query}) AS filed
        LEFT SEMI JOIN ({calendar_sql}) AS calendar
        ON filed.date = calendar.date AND filed.posted_week = calendar.posted_week
           AND filed.posted_month = calendar.posted_month
        UNION ALL SELECT * FROM ({query}) WHERE ({in_calendar_range}) IS NOT TRUE"""


def _ratio_sql(numerator: str, denominator: str | int, decimals: int) -> str:
    ratio = f"try_divide(CAST({numerator} AS DECIMAL(19, 0)), CAST({denominator} AS DECIMAL(19, 0)))"
    return f"double(round({ratio}, {decimals}))"
