"""Quarantine tables that store rejected rows unchanged for inspection."""

from pyspark.sql import DataFrame, SparkSession

from hustings import schemas
from hustings.sinks.versioned import VersionedTable


class Quarantine(VersionedTable):
    """Invalid archive responses, deduplicated by ``response_id``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.QUARANTINE_SCHEMA)

    def add(self, responses: DataFrame) -> None:
        """Append responses that have a failure ``reason`` and are not already quarantined."""
        invalid_responses = responses.filter("reason IS NOT NULL")
        if self.version():
            invalid_responses = invalid_responses.join(
                self.read().select("response_id"), "response_id", "left_anti"
            )
        self.append(invalid_responses)


class BadFiles(VersionedTable):
    """A log of unreadable landed files, one row per run and file. The files are not moved."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.BAD_FILES_SCHEMA)

    def add(self, files: DataFrame) -> None:
        """Record files that have a failure ``reason``, unless an interrupted run already did."""
        bad_files = files.filter("reason IS NOT NULL")
        self.append(bad_files.join(self.read(), ["run_no", "file_name"], "left_anti"))


class DuplicateQuarantine(VersionedTable):
    """Duplicates removed from the post store by a repair, each with the retained post's key."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{schemas.POSTS_SCHEMA}, kept_pk STRING")

    def add(self, posts: DataFrame) -> None:
        """Append posts, skipping any that an interrupted repair already quarantined."""
        posts = posts.select(*self.schema.names)
        self.append(posts.subtract(self.read()) if self.version() else posts)
