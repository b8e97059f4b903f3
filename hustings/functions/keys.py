"""Author helpers and key expressions for the post store and the serving table."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, nullif, regexp_extract

from hustings.functions.columns import ColumnOrName, as_column
from hustings.functions.dates import format_utc_timestamp

DELETED_AUTHOR = "[deleted]"


def author_or_deleted(author: ColumnOrName) -> Column:
    return coalesce(author, lit(DELETED_AUTHOR))


def is_known_author(author: ColumnOrName) -> Column:
    """Return a predicate that excludes deleted accounts and null authors."""
    return as_column(author) != DELETED_AUTHOR


def post_key(
    user_id: ColumnOrName, posted_at: ColumnOrName, candidate: ColumnOrName
) -> Column:
    """Build the ``author_time_candidate`` key.

    The key has no post ID, so an author's posts within the same second collide.
    """
    return concat_ws("_", user_id, format_utc_timestamp(posted_at), candidate)


def key_month(pk: ColumnOrName) -> Column:
    """Extract ``yyyy-MM`` from a post key, or return ``none`` if the key has no timestamp.

    The result depends only on the key, so equal keys map to the same month even if a row's other
    columns are inconsistent with its key.
    """
    month = regexp_extract(pk, r"_(\d{4}-\d\d)-\d\d \d\d:", 1)
    return coalesce(nullif(month, lit("")), lit("none"))


def summary_key(
    candidate: ColumnOrName,
    day: ColumnOrName,
    opinion: ColumnOrName,
    time_frame: ColumnOrName,
) -> Column:
    """Build the ``candidate_yyyy-MM-dd_opinion_time frame`` key. All parts must be non-null."""
    return concat_ws("_", candidate, as_column(day).cast("string"), opinion, time_frame)
