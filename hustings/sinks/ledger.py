"""Ingestion ledger that records the landed files each run attempted and their outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from hustings import schemas
from hustings.sinks.runs import RunMarkers
from hustings.sinks.versioned import VersionedTable

LOADED, CORRUPT = "loaded", "corrupt"
COUNT_COLUMNS = ["rows_read", "rows_matched", "keys_added"]


class Ledger:
    """A write-ahead log with one entry per run and file.

    Once stored, new posts are indistinguishable from existing ones, so a run writes its entries
    before storing any posts. The entries are committed when the run's success marker is written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entries = VersionedTable(spark, f"{path}/entries", schemas.LEDGER)
        self.runs = RunMarkers(spark, f"{path}/runs")

    def create(self) -> None:
        self._entries.create()

    def read(self) -> DataFrame:
        """Return the entries of completed runs."""
        return self._entries.read().filter(col("run_no") <= self.runs.count())

    def unfinished(self) -> DataFrame:
        """Return the entries of the run that has started but not completed, if any."""
        return self._entries.read().filter(col("run_no") > self.runs.count())

    def begin(self, files: DataFrame) -> None:
        """Record the files that the next run is about to process."""
        self._entries.append(files.withColumn("run_no", lit(self.runs.count() + 1)))

    def finish(self) -> None:
        """Write the current run's success marker, including its totals."""
        file_counts = (
            count_if(col("status") == status).alias(status)
            for status in (LOADED, CORRUPT)
        )
        totals = self.unfinished().agg(
            *file_counts, *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
        )
        self.runs.add(**totals.first().asDict())
