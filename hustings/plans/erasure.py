"""Jobs that permanently erase posts that were deleted or removed at the source."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hustings.figures import SourceMetrics
from hustings.functions.dates import DayRange
from hustings.operators.lookup import anti_join_keys
from hustings.operators.posts import build_tombstones, get_deleted_posts
from hustings.plans.backfill import backfill_from_archive
from hustings.plans.publish import publish_store
from hustings.scratch import Workspace
from hustings.sinks.dashboard import Dashboard
from hustings.sinks.marks import ErasureMarkers
from hustings.sinks.post_store import PostStore
from hustings.sinks.search_index import SearchIndex
from hustings.sinks.sightings import SnapshotStore
from hustings.sources.tables import Tables


class ErasureResult(NamedTuple):
    """Erasure summary. ``obsolete`` folders from earlier runs may still contain erased text."""

    erased: int
    kept_out: int
    obsolete: list[str]


def erase_and_publish(
    tables: Tables,
    store: PostStore,
    markers: ErasureMarkers,
    dashboard: Dashboard,
    days: DayRange | None,
) -> ErasureResult:
    """Erase deleted posts, backfill ``days`` if given, and publish the updated store."""
    erased_count = erase_from_store(tables.submissions, store, markers)
    metrics = {"archive": backfill_from_archive(tables, store, days)} if days else {}
    publish_store(store, dashboard, figures=metrics)
    store.remove_own_obsolete()
    return ErasureResult(
        erased_count,
        metrics.get("archive", SourceMetrics()).kept_out,
        store.obsolete_folders(),
    )


def erase_from_store(
    submissions: DataFrame, store: PostStore, markers: ErasureMarkers
) -> int:
    """Tombstone deleted posts, remove all tombstoned rows from the store and return their count.

    The tombstones are saved and registered with the store first, so no job can reinsert those
    posts and a rerun completes an interrupted erasure. The store is rewritten only if it contains
    tombstoned rows, and only keys are shuffled to find them.
    """
    posts = store.read()
    markers.create()
    store.heed(markers)
    markers.add(build_tombstones(submissions))
    with Workspace(store.spark, "erasure") as workspace:
        keys_to_erase = workspace.save(markers.marked_keys(posts))
        if erased_count := keys_to_erase.count():
            store.rewrite(anti_join_keys(posts, keys_to_erase))
    return erased_count


def erase_from_search_copies(
    submissions: DataFrame, sinks: Sequence[SearchIndex | SnapshotStore]
) -> list[int]:
    """Erase deleted posts from search indexes and snapshot stores, returning a count per sink.

    Unlike the post store, these sinks identify posts by id, so another post with the same author
    and timestamp is retained. If ``submissions`` is read from one of the sinks, erase from the post
    store first: afterwards that sink no longer records which posts were deleted.
    """
    with Workspace(submissions.sparkSession, "erasure") as workspace:
        deleted_posts = workspace.save(get_deleted_posts(submissions))
        erased_counts = [sink.erase(deleted_posts) for sink in sinks]
    for sink in sinks:
        sink.remove_own_obsolete()
    return erased_counts
