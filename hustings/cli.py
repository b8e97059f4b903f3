"""Run the jobs that measure vote-weighted approval of candidates from forum posts."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hustings.functions.dates import DayRange
from hustings.operators.catalog import build_single_query_catalog
from hustings.operators.search import search
from hustings.plans import backfill, end_to_end, maintenance, publish, quality
from hustings.plans.erasure import erase_and_publish, erase_from_search_copies
from hustings.plans.ingest import ingest, ingest_from_index
from hustings.plans.landing import ingest_files
from hustings.queries import approval, archive, insights, models, scoring, store
from hustings.queries import search as searches
from hustings.session import build_session
from hustings.sinks.dashboard import Dashboard
from hustings.sinks.database import DatabaseTable
from hustings.sinks.ledger import Ledger
from hustings.sinks.marks import ErasureMarkers
from hustings.sinks.post_store import TARGET_FILE_BYTES, PostStore
from hustings.sinks.quarantine import BadFiles, DuplicateQuarantine, Quarantine
from hustings.sinks.search_index import SearchIndex
from hustings.sinks.sightings import SnapshotStore
from hustings.sinks.versioned import write_report
from hustings.sinks.views import define_views
from hustings.sources.landing import Landing
from hustings.sources.tables import ALL_SCHEMAS, Tables
from hustings.streaming import jobs
from hustings.streaming.runner import EVERY_THREE_HOURS, Schedule

# Settings under this prefix become JDBC properties, which keeps passwords off the command line.
_JDBC_PREFIX = "spark.hustings.jdbc."

REPORTS = {
    name: function
    for module in (approval, archive, insights, models, scoring, searches, store)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data" in inspect.signature(function).parameters
}

_OPTIONS = {
    "--store": {"required": True, "help": "folder of the post store"},
    "--dashboard": {
        "required": True,
        "help": "folder of the serving table and success markers",
    },
    "--jdbc-url": {"help": "publish to this database instead of the dashboard folder"},
    "--jdbc-table": {
        "default": "approval_summary",
        "help": "name of the database table",
    },
    "--name": {
        "help": "name in the table catalog under which to offer the serving table"
    },
    "--keep": {
        "type": int,
        "default": 0,
        "help": "how many replaced publications to keep",
    },
    "--database": {
        "help": "database of the table catalog for the views, if not the current one"
    },
    "--quarantine": {
        "required": True,
        "help": "folder for the rows that are set aside",
    },
    "--landing": {
        "required": True,
        "help": "folder in which posts land as Parquet files",
    },
    "--ledger": {
        "required": True,
        "help": "folder of the record of the files that were tried",
    },
    "--marks": {"required": True, "help": "folder of the record of withdrawn posts"},
    "--index": {"required": True, "help": "folder of the word index"},
    "--sightings": {
        "required": True,
        "help": "folder of the landed posts, filed by day",
    },
    "--compact": {"action": "store_true", "help": "then merge the files of all runs"},
    "--output": {"required": True, "help": "folder of the report"},
    "--start": {"required": True, "type": date.fromisoformat, "help": "first UTC day"},
    "--end": {"required": True, "type": date.fromisoformat, "help": "last UTC day"},
    "--between": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("START", "END"),
        "help": "only posts written from the first to the last of these UTC days",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size of a compacted file",
    },
    "--batch-bytes": {
        "type": int,
        "default": 16 << 30,
        "help": "take a backlog in batches of this size, or at once if 0",
    },
    "--newest": {
        "type": int,
        "help": "keep only this many posts per query, like a live search",
    },
    "--only": {
        "nargs": 2,
        "metavar": ("QUERY", "CANDIDATE"),
        "help": "use this, not the catalog",
    },
    "--strict": {"action": "store_true", "help": "fail if any response cannot be used"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream saves its progress",
    },
    "--every": {
        "nargs": "?",
        "const": EVERY_THREE_HOURS,
        "help": "keep running at this interval (3 hours if none is named), not until caught up",
    },
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "query": {"help": "words that a post must all hold"},
}
_DASHBOARD_OPTIONS = ("--dashboard", "--jdbc-url", "--jdbc-table", "--name", "--keep")
_DATE_RANGE_OPTIONS = ("--start", "--end")
_STREAMING_OPTIONS = ("--checkpoint", "--every", "--batch-bytes")
_COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {}


@dataclass(frozen=True)
class _CommandContext:
    """Sources and sinks built from the command-line arguments."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def tables(self) -> Tables:
        return Tables(self.spark, self.args.data, **dict(self.args.table))

    @property
    def store(self) -> PostStore:
        return PostStore(self.spark, self.args.store)

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, self.args.quarantine)

    @property
    def days(self) -> DayRange:
        return DayRange(self.args.start, self.args.end)

    @property
    def days_between(self) -> DayRange | None:
        return self.args.between and DayRange(*self.args.between)

    @property
    def index(self) -> SearchIndex:
        return SearchIndex(self.spark, self.args.index)

    @property
    def filed(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.args.sightings)

    @property
    def only_query(self) -> DataFrame | None:
        return (
            build_single_query_catalog(self.spark, *self.args.only)
            if self.args.only
            else None
        )

    @property
    def schedule(self) -> Schedule:
        return Schedule(self.args.checkpoint, self.args.every, self.args.batch_bytes)

    @property
    def dashboard(self) -> Dashboard:
        args = self.args
        return Dashboard(
            self.spark, args.dashboard, self._database_table(), args.name, args.keep
        )

    def _database_table(self) -> DatabaseTable | None:
        if not self.args.jdbc_url:
            return None
        properties = {
            key.removeprefix(_JDBC_PREFIX): value
            for key, value in self.spark.conf.getAll.items()
            if key.startswith(_JDBC_PREFIX)
        }
        return DatabaseTable(
            self.spark, self.args.jdbc_url, self.args.jdbc_table, properties
        )


def _register_command(name: str, *options: str) -> Callable:
    def register(handler: Callable[[_CommandContext], None]) -> Callable:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command("run", "--store", *_DASHBOARD_OPTIONS, "--newest", "--database")
def _run(call: _CommandContext) -> None:
    """Run the main job: ingest new posts, create views, publish approval and mark success."""
    end_to_end.ingest_and_publish(
        call.tables, call.store, call.dashboard, call.args.newest, call.args.database
    )


@_register_command(
    "rebuild", "--store", *_DASHBOARD_OPTIONS, *_DATE_RANGE_OPTIONS, "--database"
)
def _rebuild(call: _CommandContext) -> None:
    """Rebuild the store and dashboard from raw posts and archive responses."""
    end_to_end.rebuild_from_raw(
        call.tables, call.store, call.dashboard, call.days, call.args.database
    )


@_register_command("load-history", "--store")
def _load_history(call: _CommandContext) -> None:
    """Load the stored_posts table into the store, creating the store if needed."""
    call.store.load(call.tables.stored_posts)


@_register_command("ingest", "--store", "--newest")
def _ingest(call: _CommandContext) -> None:
    """Match, score and store raw posts, without publishing."""
    print(ingest(call.tables, call.store, call.args.newest))


@_register_command(
    "ingest-indexed", "--index", "--store", "--only", "--between", "--newest"
)
def _ingest_indexed(call: _CommandContext) -> None:
    """Score and store posts matched by the search index, fetching text only for the matches."""
    filters = call.only_query, call.days_between, call.args.newest
    print(ingest_from_index(call.index, call.tables, call.store, *filters))


@_register_command("ingest-files", "--landing", "--store", "--ledger", "--quarantine")
def _ingest_files(call: _CommandContext) -> None:
    """Ingest landing files that have not been loaded yet, and record the corrupt ones."""
    landing = Landing(call.spark, call.args.landing)
    ledger = Ledger(call.spark, call.args.ledger)
    bad_files = BadFiles(call.spark, call.args.quarantine)
    ingest_files(landing, call.tables, call.store, ledger, bad_files)
    print(f"last run: {ledger.runs.last()}")


@_register_command("publish", "--store", *_DASHBOARD_OPTIONS)
def _publish(call: _CommandContext) -> None:
    """Rebuild the serving table from every post in the store."""
    publish.publish_store(call.store, call.dashboard, afresh=True)


@_register_command("republish", "--store", *_DASHBOARD_OPTIONS)
def _republish(call: _CommandContext) -> None:
    """Refresh the stored votes and republish the serving table."""
    publish.republish(call.store, call.tables.submissions, call.dashboard)


@_register_command("views", "--store", "--database")
def _create_views(call: _CommandContext) -> None:
    """Create the six approval views over the store as persistent views in the table catalog."""
    define_views(call.store, call.args.database)


@_register_command("obsolete", "--store", *_DASHBOARD_OPTIONS)
def _list_obsolete_folders(call: _CommandContext) -> None:
    """List obsolete store and dashboard folders that can be deleted."""
    for folder in (
        call.store.obsolete_folders(call.args.keep) + call.dashboard.obsolete_folders()
    ):
        print(folder)


@_register_command("merge", "--store", *_DASHBOARD_OPTIONS)
def _merge(call: _CommandContext) -> None:
    """Merge only the periods affected by new posts into the serving table."""
    publish.merge_summary(call.store, call.dashboard).groupBy("change").count().show()


@_register_command("status", *_DASHBOARD_OPTIONS)
def _show_status(call: _CommandContext) -> None:
    """Print the finish time and metrics of the last successful run, or fail if there is none."""
    run = call.dashboard.last_run()
    if run is None:
        raise FileNotFoundError(f"no run has finished at {call.args.dashboard}")
    print(run.finished_at.isoformat())
    for source, metrics in run.figures.items():
        print(f"{source}: {metrics}")


@_register_command("backfill-archive", "--store", *_DATE_RANGE_OPTIONS)
def _backfill_archive(call: _CommandContext) -> None:
    """Backfill the store for a date range from archive responses."""
    print(backfill.backfill_from_archive(call.tables, call.store, call.days))


@_register_command("backfill-history", "--store", *_DATE_RANGE_OPTIONS, "--only")
def _backfill_history(call: _CommandContext) -> None:
    """Backfill the store for a date range with each day's top-voted raw posts."""
    windows = backfill.backfill_from_history(
        call.tables, call.store, call.days, call.only_query
    )
    windows.orderBy("window_no").show(len(call.days))


@_register_command("quarantine", "--quarantine", "--output", "--strict")
def _quarantine(call: _CommandContext) -> None:
    """Quarantine invalid archive responses and report which requests to retry."""
    failed = backfill.quarantine_responses(
        call.tables, call.quarantine, call.args.strict
    )
    write_report(failed, call.args.output)


@_register_command("rescore", "--store")
def _rescore(call: _CommandContext) -> None:
    """Rescore all stored posts with the current word lists."""
    changes = maintenance.rescore_store(call.store, call.tables.word_lists)
    changes.groupBy("old_side", "side").count().show()


@_register_command("refresh-votes", "--store")
def _refresh_votes(call: _CommandContext) -> None:
    """Replace the stored votes with each post's latest known score."""
    maintenance.refresh_votes(call.store, call.tables.submissions)


@_register_command("repair", "--store", "--quarantine")
def _repair(call: _CommandContext) -> None:
    """Repair missing fields, misspelt candidates and incorrect keys, and quarantine duplicates."""
    duplicates = DuplicateQuarantine(call.spark, call.args.quarantine)
    repaired = maintenance.repair_store(call.store, call.tables.catalog, duplicates)
    repaired.selectExpr(
        "count(*) AS posts", "count_if(pk != old_pk) AS new_keys"
    ).show()


@_register_command("erase", "--store", "--marks", *_DASHBOARD_OPTIONS, "--between")
def _erase(call: _CommandContext) -> None:
    """Permanently erase withdrawn posts, optionally backfill a date range, and republish."""
    markers = ErasureMarkers(call.spark, call.args.marks)
    result = erase_and_publish(
        call.tables, call.store, markers, call.dashboard, call.days_between
    )
    print(f"erased {result.erased} rows and kept {result.kept_out} out")
    print(*result.obsolete, sep="\n")


@_register_command("erase-indexed", "--index")
def _erase_from_index(call: _CommandContext) -> None:
    """Permanently erase withdrawn posts from the search index."""
    _erase_from(call.index, call)


@_register_command("erase-filed", "--sightings")
def _erase_from_partitioned_posts(call: _CommandContext) -> None:
    """Permanently erase withdrawn posts from the snapshot store."""
    _erase_from(call.filed, call)


def _erase_from(sink: SearchIndex | SnapshotStore, call: _CommandContext) -> None:
    (erased_count,) = erase_from_search_copies(call.tables.submissions, [sink])
    print(f"erased {erased_count} posts")
    print(*sink.obsolete_folders(), sep="\n")


@_register_command("compact", "--store", "--file-bytes")
def _compact(call: _CommandContext) -> None:
    """Compact the store into fewer, larger files and list the obsolete folders."""
    result = maintenance.compact_store(call.store, call.args.file_bytes)
    print(f"before: {result.rows_before} rows in {result.files_before} files")
    print(f"after: {result.rows_after} rows in {result.files_after} files")
    print(*result.obsolete, sep="\n")


@_register_command("validate", "--store", "--output")
def _validate(call: _CommandContext) -> None:
    """Report stored posts that are incomplete, incorrectly keyed or misassigned."""
    findings = quality.validate_store(
        call.store.read(), call.tables.catalog, call.args.output
    )
    findings.groupBy("problem").count().show()


@_register_command("evaluate", "--output")
def _evaluate(call: _CommandContext) -> None:
    """Evaluate the scorer against the hand-labelled posts."""
    quality.evaluate_scorer(call.tables, call.args.output).show()


@_register_command("stream", "--store", *_DASHBOARD_OPTIONS, *_STREAMING_OPTIONS)
def _stream(call: _CommandContext) -> None:
    """Run the main job as a stream over the submissions landing folder."""
    jobs.start_ingest(
        call.tables, call.store, call.schedule, call.dashboard
    ).awaitTermination()


@_register_command(
    "stream-archive",
    "--store",
    "--quarantine",
    *_DATE_RANGE_OPTIONS,
    *_STREAMING_OPTIONS,
)
def _stream_archive(call: _CommandContext) -> None:
    """Run the backfill as a stream over the landing folder for archive responses."""
    jobs.start_archive_backfill(
        call.tables, call.store, call.quarantine, call.days, call.schedule
    ).awaitTermination()


@_register_command("stream-index", "--index", "--sightings", *_STREAMING_OPTIONS)
def _stream_index(call: _CommandContext) -> None:
    """Partition and index posts as a stream over the submissions landing folder."""
    jobs.start_indexing(
        call.tables, call.index, call.schedule, call.filed
    ).awaitTermination()


@_register_command("search", "query", "--between", "--output")
def _search_posts(call: _CommandContext) -> None:
    """Find the raw posts that contain every word of a query."""
    date_range = call.days_between
    matches = search(
        call.tables.submissions_for(date_range), call.args.query, date_range
    )
    write_report(matches, call.args.output).show()


@_register_command("index", "--index", "--compact")
def _update_index(call: _CommandContext) -> None:
    """Add unindexed raw posts to the search index."""
    print(f"indexed {call.index.extend(call.tables.submissions)} posts")
    if call.args.compact:
        call.index.compact()
        print(*call.index.obsolete_folders(), sep="\n")


@_register_command("search-index", "query", "--index", "--between", "--output")
def _search_index(call: _CommandContext) -> None:
    """Find the posts that contain every word of a query, using only the search index."""
    write_report(
        call.index.search(call.args.query, call.days_between), call.args.output
    ).show()


@_register_command("match-index", "--index", "--between", "--newest", "--output")
def _match_index(call: _CommandContext) -> None:
    """Find the posts that match each catalog query, using only the search index."""
    index = call.index
    catalog = call.tables.catalog
    days = call.days_between
    limit = call.args.newest
    matches = (
        index.match(catalog, days)
        if limit is None
        else index.newest(catalog, limit, days)
    )
    write_report(matches, call.args.output).show()


@_register_command("file", "--sightings", "--compact")
def _partition_posts(call: _CommandContext) -> None:
    """Partition raw posts by day. Use the output as the submissions table for date pruning."""
    snapshot_store = call.filed
    snapshot_store.add(call.tables.submissions)
    if call.args.compact:
        snapshot_store.compact()
        print(*snapshot_store.obsolete_folders(), sep="\n")


@_register_command("report", "name", "--output")
def _run_report(call: _CommandContext) -> None:
    """Run a predefined query and save its result."""
    write_report(
        REPORTS[call.args.name](call.spark, call.tables), call.args.output
    ).show()


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    try:
        args.run(
            _CommandContext(SparkSession.getActiveSession() or build_session(), args)
        )
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"hustings: {error}") from error


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hustings", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--data", help="folder that holds the input tables as NAME.parquet"
        )
        command.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help=f"where one input table is; NAME is one of {', '.join(ALL_SCHEMAS)}",
        )
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    return parser
