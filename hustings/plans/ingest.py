"""Live ingest: find posts that mention each candidate, then deduplicate, score and store them."""

from pyspark.sql import DataFrame

from hustings.figures import SourceMetrics, RowCounter
from hustings.functions.dates import DayRange
from hustings.operators.posts import get_earliest_snapshots, build_live_posts
from hustings.operators.search import match_snapshots, get_newest_hits, with_content
from hustings.operators.seeking import filter_by_key_ranges
from hustings.operators.sentiment import text_scores
from hustings.scratch import Workspace
from hustings.sinks.post_store import PostStore
from hustings.sinks.search_index import SearchIndex
from hustings.sources.tables import Tables


def ingest(
    tables: Tables, store: PostStore, newest: int | None = None
) -> SourceMetrics:
    """Add the landed posts that match the catalog to the store, creating it if needed.

    ``newest`` limits each query to its N most recent posts, as a capped live search would. By
    default every match is stored.
    """
    return ingest_batch(tables.submissions, tables, store, newest)


def ingest_batch(
    submissions: DataFrame, tables: Tables, store: PostStore, newest: int | None = None
) -> SourceMetrics:
    """Ingest a caller-supplied batch of post snapshots. See :func:`ingest`."""
    input_counter = RowCounter(submissions)
    if newest is None:
        matches = match_snapshots(input_counter.rows, tables.catalog)
    else:
        matches = get_newest_hits(
            match_snapshots(get_earliest_snapshots(input_counter.rows), tables.catalog),
            newest,
        )
    hit_counter = RowCounter(matches)
    metrics = score_and_store(build_live_posts(hit_counter.rows), tables, store)
    return metrics._replace(rows_read=input_counter.total(), hits=hit_counter.total())


def ingest_from_index(
    index: SearchIndex,
    tables: Tables,
    store: PostStore,
    catalog: DataFrame | None = None,
    days: DayRange | None = None,
    newest: int | None = None,
) -> SourceMetrics:
    """Like :func:`ingest`, but look up posts in the search index and fetch text only for the hits.

    Use this to backfill a new candidate: ``catalog`` overrides the default catalog, for example
    with a single query. Each post is represented by its earliest snapshot. Text is read from the
    ``submissions`` table, where data skipping prunes most other posts if it is a snapshot store.
    Hits missing from that table, such as erased posts, are counted but not stored.
    """
    catalog = tables.catalog if catalog is None else catalog
    matches = (
        index.match(catalog, days)
        if newest is None
        else index.newest(catalog, newest, days)
    )
    with Workspace(tables.spark, "ingest") as workspace:
        hits = workspace.save(matches)
        submissions = workspace.save(
            filter_by_key_ranges(tables.submissions_for(days), hits, "post_id")
        )
        metrics = score_and_store(
            build_live_posts(with_content(hits, submissions)), tables, store
        )
        return metrics._replace(rows_read=submissions.count(), hits=hits.count())


def score_and_store(
    posts: DataFrame, tables: Tables, store: PostStore
) -> SourceMetrics:
    """Score and append the new posts. This is the final step of every job that adds posts."""
    return store.add_new(
        posts, lambda new_posts: text_scores(new_posts, ["pk"], tables.word_lists)
    )
