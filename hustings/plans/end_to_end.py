"""End-to-end jobs from raw posts to the dashboard.

Every stage skips data that is already stored, so rerunning an interrupted job completes it.
"""

from hustings.functions.dates import DayRange
from hustings.plans.backfill import backfill_from_archive
from hustings.plans.ingest import ingest
from hustings.plans.publish import publish_store
from hustings.sinks.dashboard import Dashboard
from hustings.sinks.post_store import PostStore
from hustings.sinks.views import define_views
from hustings.sources.tables import Tables


def ingest_and_publish(
    tables: Tables,
    store: PostStore,
    dashboard: Dashboard,
    newest: int | None = None,
    database: str | None = None,
) -> None:
    """Run the three-hourly job: store new posts, define the views, publish and mark success."""
    metrics = {"landed": ingest(tables, store, newest)}
    define_views(store, database)
    publish_store(store, dashboard, figures=metrics)


def rebuild_from_raw(
    tables: Tables,
    store: PostStore,
    dashboard: Dashboard,
    days: DayRange,
    database: str | None = None,
) -> None:
    """Bootstrap or recover the store, views and dashboard from raw data.

    Live posts are ingested first, so they take precedence over archived posts.
    """
    store.create()
    metrics = {"landed": ingest(tables, store)}
    metrics["archive"] = backfill_from_archive(tables, store, days)
    define_views(store, database)
    publish_store(store, dashboard, figures=metrics)
