"""Keyword search. A post matches a query if its combined title and body contain every query word.

All queries in a catalog run in one scan. Each post is first reduced to the few catalog words it
contains, which keeps shuffled rows narrow. Those words are then joined to one anchor word per
query, and only the joined pairs are checked for the query's remaining words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    collect_set,
    concat_ws,
    contains,
    desc,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    lower,
    size,
    struct,
    timestamp_seconds,
    when,
)

from hustings.functions.dates import DayRange, epoch_to_utc_date
from hustings.functions.text import array_contains_all, word_set, words
from hustings.operators.catalog import get_valid_queries
from hustings.operators.lookup import bloom_prefilter
from hustings.operators.posts import (
    AUTHOR_VOTE,
    SNAPSHOT_KEY,
    deduplicate_snapshots,
    get_earliest_snapshots,
    get_latest_snapshots,
)
from hustings.operators.ranking import first_per_key, top_k
from hustings.operators.sizing import broadcast_if_small, is_small, ensure_parallelism
from hustings.scratch import materialize

# Maximum posts returned by one live search, and by the archive for one day.
LIVE_SEARCH_LIMIT = 250
ARCHIVE_DAY_LIMIT = 100

_MAX_INLINED_WORDS = 5_000


def search(
    submissions: DataFrame, query_text: str, days: DayRange | None = None
) -> DataFrame:
    """Find posts whose earliest snapshot matches a plain-text query, optionally within a date range.

    Only matching snapshots and the keys of those posts' other snapshots are shuffled.
    """
    terms = word_set(lit(query_text))
    # A substring test rules out most posts at a fraction of the cost of tokenising them.
    may_match = contains(lower(searchable_text()), array_max(terms))
    is_match = may_match & array_contains_all(words(searchable_text()), terms)
    posted_at = timestamp_seconds("created_utc").alias("posted_at")
    hit = struct("author", posted_at, "score", "title").alias("hit")
    in_scope = submissions.filter(days.holds("created_utc")) if days else submissions
    # Filter with a generator, because a plain predicate would be pushed down below the repartition.
    hit_if_match = explode(when(is_match, array(hit))).alias("hit")
    hits = materialize(
        ensure_parallelism(in_scope).select(*SNAPSHOT_KEY, hit_if_match), "hits"
    )
    related_keys = bloom_prefilter(submissions.select(*SNAPSHOT_KEY), hits, "post_id")
    snapshots = hits.unionByName(related_keys, allowMissingColumns=True)
    earliest = first_per_key(snapshots, ["post_id"], ["fetched_at", isnull("hit")])
    return earliest.filter("hit IS NOT NULL").select("post_id", "hit.*")


def match_snapshots(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each row once per matching query, with the query's ``query_ord`` and ``candidate``.

    This is stateless, so ``submissions`` may be a streaming DataFrame.
    """
    return join_queries(_with_catalog_words(submissions, catalog), catalog)


def match_posts(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one hit per post and matching query, based on the post's earliest snapshot."""
    posts = get_earliest_snapshots(_with_catalog_words(submissions, catalog))
    return join_queries(posts, catalog).select(
        "post_id",
        "query_ord",
        "candidate",
        "author",
        "created_utc",
        "score",
        "fetched_at",
    )


def get_newest_hits(
    hits: DataFrame, limit: int = LIVE_SEARCH_LIMIT, per: Sequence[str] = ("query_ord",)
) -> DataFrame:
    """Return the newest hits per query, as one live search would, ranked in ``hit_rank``."""
    return top_k(hits, per, [desc("created_utc"), "post_id"], limit, "hit_rank")


def get_top_hits_per_day(
    submissions: DataFrame,
    catalog: DataFrame,
    days: DayRange,
    limit: int = ARCHIVE_DAY_LIMIT,
) -> DataFrame:
    """Return the highest-voted hits per query and day, as the archive would.

    Uses each post's latest snapshot and excludes posts that score no more than the author's own vote.
    """
    in_range_df = _with_catalog_words(
        submissions.filter(days.holds("created_utc")), catalog
    )
    snapshots = _with_out_of_range_snapshots(
        in_range_df.drop("title", "selftext"), submissions, days
    )
    posts = get_latest_snapshots(snapshots)
    hits = join_queries(posts.filter(col("score") > AUTHOR_VOTE), catalog)
    dated_hits = hits.withColumn("date", epoch_to_utc_date("created_utc"))
    return top_k(
        dated_hits, ["query_ord", "date"], [desc("score"), "post_id"], limit, "hit_rank"
    )


def with_content(hits: DataFrame, submissions: DataFrame) -> DataFrame:
    """Join ``title`` and ``selftext`` onto an already computed set of hits."""
    if is_small(hit_ids := hits.select("post_id")):
        submissions = submissions.join(broadcast(hit_ids), "post_id", "left_semi")
    content = deduplicate_snapshots(submissions).select(
        *SNAPSHOT_KEY, "title", "selftext"
    )
    return hits.join(content, SNAPSHOT_KEY)


def join_queries(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each row to every query whose words are all in ``found``, its array of distinct words."""
    longest_term = expr(
        "array_max(transform(terms, term -> struct(length(term), term))).term"
    )
    queries = get_valid_queries(catalog).withColumn("anchor", longest_term)
    # A plain explode would make Catalyst add an emptiness filter that tokenises a second time.
    return (
        posts.withColumn("anchor", explode_outer("found"))
        .join(broadcast_if_small(queries, like=catalog), "anchor")
        .filter((size("terms") == 1) | array_contains_all("found", "terms"))
        .drop("anchor", "found", "terms")
    )


def searchable_text() -> Column:
    return concat_ws(" ", "title", "selftext")


def _with_out_of_range_snapshots(
    in_range_df: DataFrame, submissions: DataFrame, days: DayRange
) -> DataFrame:
    """Append the keys of snapshots dated outside the range that may supersede those inside it.

    They are Bloom-filtered by the in-range post ids, so the rest of the history is never shuffled.
    """
    is_in_range = days.holds("created_utc")
    out_of_range_keys = submissions.filter(~is_in_range).select(*SNAPSHOT_KEY)
    related_keys = bloom_prefilter(
        out_of_range_keys, submissions.filter(is_in_range), "post_id"
    )
    return in_range_df.unionByName(related_keys, allowMissingColumns=True)


def _with_catalog_words(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``found``: distinct words from the post, including all that occur in any query.

    A small vocabulary is inlined as a hash set, and a larger one is joined. A stream cannot be
    joined back to itself, so in that case each post keeps all of its words instead.
    """
    vocabulary = get_valid_queries(catalog).select(explode("terms").alias("word"))
    post_words = words(searchable_text())
    if (
        len(vocabulary_rows := vocabulary.take(_MAX_INLINED_WORDS + 1))
        <= _MAX_INLINED_WORDS
    ):
        catalog_words = sorted({row.word for row in vocabulary_rows})
        matched_words = array_distinct(
            F.filter(post_words, lambda word: word.isin(catalog_words))
        )
        return ensure_parallelism(submissions).withColumn("found", matched_words)
    if submissions.isStreaming:
        return submissions.withColumn("found", array_distinct(post_words))
    matched_words = (
        submissions.select(
            *SNAPSHOT_KEY, explode(array_distinct(post_words)).alias("word")
        )
        .join(broadcast_if_small(vocabulary, like=catalog), "word", "left_semi")
        .groupBy(*SNAPSHOT_KEY)
        .agg(collect_set("word").alias("found"))
    )
    return submissions.join(matched_words, SNAPSHOT_KEY, "left")
