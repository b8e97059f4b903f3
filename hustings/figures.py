"""Job metrics: counts of rows read, matched and stored, collected during execution."""

import time
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

_PATIENCE_SECONDS, _POLL_SECONDS = 30, 0.002


class SourceMetrics(NamedTuple):
    """A job's ingestion metrics for one source."""

    rows_read: int = 0
    # Matching (post snapshot, query) pairs, or posts in the archive responses.
    hits: int = 0
    # Distinct store keys among the hits.
    keys_matched: int = 0
    keys_added: int = 0
    # Keys that were not added because their post has been withdrawn.
    kept_out: int = 0


class RowCounter:
    """Counts :attr:`rows` during the first action on any derived plan, without an extra scan.

    Tasks that Spark reruns to recover lost shuffle files double-count their rows. The count is
    for monitoring only, and no result may depend on it.
    """

    def __init__(self, df: DataFrame):
        self._plain, self._observation = df, Observation()
        self.rows = df.observe(self._observation, count("*").alias("rows"))

    def total(self) -> int:
        """Return the row count. Call this after the first action has completed.

        Falls back to ``count()`` only if the observed metric is lost, which happens when Spark
        prunes an empty plan branch or drops a listener event under heavy load.
        """
        future = self._observation._jo.future()
        deadline = time.monotonic() + _PATIENCE_SECONDS
        while not future.isCompleted() and time.monotonic() < deadline:
            time.sleep(_POLL_SECONDS)
        if future.isCompleted() and self._observation._jo.getRow().size():
            return self._observation.get["rows"]
        return self._plain.count()
