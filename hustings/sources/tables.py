"""Input table locations and readers."""

from pyspark.sql import DataFrame, SparkSession

from hustings import schemas
from hustings.files import Folder
from hustings.functions.dates import DayRange
from hustings.operators.sentiment import WordLists
from hustings.sinks.post_store import PostStore
from hustings.sinks.sightings import SnapshotStore
from hustings.sources import sheets

TABLE_SCHEMAS = {
    "submissions": schemas.SUBMISSIONS_SCHEMA,
    "stored_posts": schemas.POSTS_SCHEMA,
    "archive_responses": schemas.ARCHIVE_RESPONSES_SCHEMA,
    "labelled_posts": schemas.LABELLED_POSTS,
    "entity_queries": schemas.CATALOG,
    "lexicon": schemas.LEXICON,
    "modifiers": schemas.MODIFIERS,
    "job_runs": schemas.JOB_RUNS,
}
# Optional word lists, used only by the extended scorer.
OPTIONAL_SCHEMAS = {"idioms": schemas.IDIOMS, "emoji": schemas.EMOJI}
ALL_SCHEMAS = TABLE_SCHEMAS | OPTIONAL_SCHEMAS
# For JSON: fail on malformed lines instead of returning null rows, and parse timestamps as UTC.
_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}


class Tables:
    """The input locations of a job.

    Each table defaults to ``NAME.parquet`` in ``folder``; override it with a keyword argument.
    Locations ending in ``.csv`` are read as sheets, and those ending in ``.json`` as JSON Lines.
    Reads are not cached, so a long-running job picks up edits to the catalog and word lists.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **locations: str
    ):
        unknown_tables = sorted(locations.keys() - ALL_SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
        self.spark = spark
        defaults = (
            {name: f"{folder}/{name}.parquet" for name in TABLE_SCHEMAS}
            if folder
            else {}
        )
        self._folder = folder
        self._locations = defaults | locations

    @classmethod
    def of(cls, spark: SparkSession, source: "Data") -> "Tables":
        return source if isinstance(source, cls) else cls(spark, source)

    def location(self, name: str) -> str:
        if name not in self._locations:
            raise ValueError(f"no location was given for the table {name}")
        return str(self._locations[name])

    def relocated(self, name: str, location: str) -> "Tables":
        """Return a copy with one table's location overridden."""
        return Tables(self.spark, self._folder, **self._locations | {name: location})

    def read(self, name: str) -> DataFrame:
        location = self.location(name)
        schema = ALL_SCHEMAS[name]
        if _infer_format(location) == "csv":
            return sheets.read_sheet(self.spark, location, schema)
        return self.spark.read.load(
            location, _infer_format(location), schema, **_READ_OPTIONS
        )

    def optional(self, name: str) -> DataFrame | None:
        """Read a table that has a configured location or exists in the folder, else return None."""
        if name in self._locations:
            return self.read(name)
        if self._folder and Folder(self.spark, self._folder).exists(f"{name}.parquet"):
            return self.relocated(name, f"{self._folder}/{name}.parquet").read(name)
        return None

    def stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Stream the Parquet or JSON files that land in the table's folder.

        Each batch reads the oldest files up to ``batch_bytes`` (all, if unset) and defers the rest.
        """
        location = self.location(name)
        schema = TABLE_SCHEMAS[name]
        if _infer_format(location) == "csv":
            raise ValueError(f"a sheet cannot be read as a stream: {location}")
        options = _READ_OPTIONS | (
            {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        )
        return self.spark.readStream.load(
            location, _infer_format(location), schema, **options
        )

    @property
    def submissions(self) -> DataFrame:
        """Raw posts, one row per snapshot, from a table or a day-partitioned snapshot store."""
        return self.submissions_for(None)

    def submissions_for(self, days: DayRange | None) -> DataFrame:
        """Return a superset of the snapshots needed to resolve the posts in the date range."""
        snapshot_store = SnapshotStore(self.spark, self.location("submissions"))
        return (
            snapshot_store.of_days(days)
            if snapshot_store.exists()
            else self.read("submissions")
        )

    @property
    def stored_posts(self) -> DataFrame:
        """Scored posts, one row per author, second and candidate, from a table or a post store."""
        store = PostStore(self.spark, self.location("stored_posts"))
        return store.read() if store.exists() else self.read("stored_posts")

    @property
    def archive_responses(self) -> DataFrame:
        """Raw responses from the archive search service, one row per request."""
        return self.read("archive_responses")

    @property
    def labelled_posts(self) -> DataFrame:
        """Manually labelled posts, including the sheet's footer rows."""
        return self.read("labelled_posts")

    @property
    def catalog(self) -> DataFrame:
        """Manually maintained search queries for each candidate."""
        return self.read("entity_queries")

    @property
    def lexicon(self) -> DataFrame:
        """Valence and subjectivity of words."""
        return self.read("lexicon")

    @property
    def word_lists(self) -> WordLists:
        return WordLists(self.lexicon, self.read("modifiers"))

    @property
    def job_runs(self) -> DataFrame:
        """The scheduler's run log for the three-hourly job."""
        return self.read("job_runs")


def _infer_format(location: str) -> str:
    suffix = location.rstrip("/").rpartition(".")[2]
    return suffix if suffix in ("csv", "json") else "parquet"


# Input to a predefined query: a folder of NAME.parquet tables, or per-table locations.
TableSource = str | Tables
