"""Erasure markers that record which posts were withdrawn, without storing their text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from hustings import schemas
from hustings.operators.lookup import bloom_prefilter
from hustings.operators.sizing import is_small
from hustings.scratch import cached
from hustings.sinks.versioned import VersionedTable


class ErasureMarkers(VersionedTable):
    """One row per ``user_id`` and ``posted_at``, which identify a post in the post store."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.ERASURE_MARKERS)

    def add(self, marks: DataFrame) -> None:
        """Append markers that are not already stored. Markers are never deleted."""
        self.create()
        with cached(marks.subtract(self.read()), merge_partitions=True) as new_markers:
            if new_markers.count():
                self.append(new_markers)

    def marked_keys(self, posts: DataFrame) -> DataFrame:
        """Return the ``pk`` of each post with a marker. A null author or time never matches."""
        markers = self.read()
        join_keys = self.schema.names
        markers = (
            broadcast(markers)
            if is_small(markers)
            else bloom_prefilter(markers, posts, *join_keys)
        )
        return (
            posts.select("pk", *join_keys)
            .join(markers, join_keys, "left_semi")
            .select("pk")
        )
