"""A hash-bucketed table of post store keys, for looking up existing keys without shuffling them.

The table is derived from the store and may lag behind it. Each marker records the store version
the table is synced to, and newer keys are read directly from the store, so a job that fails between
the two writes needs no recovery. The table lives in the directory of the store snapshot it indexes
and is deleted with that snapshot.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from hustings.files import Folder
from hustings.functions.keys import key_month
from hustings.operators.sizing import estimate_bytes, is_small, writer_count
from hustings.sinks.catalog import quote_literal
from hustings.sinks.versioned import Version, VersionedTable

_MIN_BUCKETS = 4
# Rebucket all keys once the store needs this many times its current bucket count.
_REBUCKET_FACTOR = 4
_MAX_LOOKUP_KEYS_PER_BUCKET = 1_000_000


class _State(NamedTuple):
    """Sync state: the ``parts`` directories hold the keys of all store batches up to ``batch``."""

    batch: int
    buckets: int
    parts: list[str]


class KeyTable:
    """Looks up which keys exist in a store. Each key is shuffled once, when it is bucketed."""

    def __init__(self, store: VersionedTable):
        self._store, self._spark = store, store.spark

    def known(self, keys: DataFrame) -> DataFrame:
        """Return every stored key that is in ``keys``, possibly along with other stored keys.

        ``keys`` must be a materialized or cached DataFrame with a ``pk`` column. Stored keys are
        bucketed once the unbucketed ones are too large to broadcast, so a small store has no buckets.
        """
        version = self._store.version()
        state = version and self._state(version)
        unbucketed_keys = self._keys_after(state, version)
        if version and not is_small(unbucketed_keys):
            state = self._update(version)
            unbucketed_keys = unbucketed_keys.limit(0)
        if not state:
            return unbucketed_keys
        # Repartition, or the caller's join would shuffle its wider rows to match the bucket count.
        return (
            self._in_buckets(keys, version, state)
            .union(unbucketed_keys)
            .repartition("pk")
        )

    def update(self) -> None:
        """Bucket all stored keys now, rather than during a later ingest."""
        if version := self._store.version():
            self._update(version)

    def _update(self, version: Version) -> _State:
        state = self._state(version)
        if state and state.batch == version.batch:
            return state
        required_buckets = writer_count(
            self._spark, estimate_bytes(self._keys_after(None, version))
        )
        if state and required_buckets >= _REBUCKET_FACTOR * state.buckets:
            state = None
        num_buckets = state.buckets if state else max(required_buckets, _MIN_BUCKETS)

        folder = self._folder(version)
        part = uuid.uuid4().hex
        keys = self._keys_after(state, version).withColumn("key_month", key_month("pk"))
        writer = (
            keys.repartition(num_buckets, "pk")
            .write.bucketBy(num_buckets, "pk")
            .sortBy("pk")
        )
        path = f"{folder.uri}/{num_buckets}-buckets/part={part}"
        with _temporary_table_name(self._spark) as name:
            writer.saveAsTable(name, "parquet", partitionBy="key_month", path=path)
        new_state = _State(
            version.batch, num_buckets, [*state.parts, part] if state else [part]
        )
        folder.write_json(f"{version.batch}.json", new_state._asdict())
        return new_state

    def _in_buckets(
        self, keys: DataFrame, version: Version, state: _State
    ) -> DataFrame:
        """Return the ``keys`` found in the bucketed table, scanning only their month partitions."""
        location = quote_literal(f"{self._folder(version).uri}/{state.buckets}-buckets")
        with _temporary_table_name(self._spark) as name:
            self._spark.sql(
                f"""CREATE TABLE {name} (pk STRING, part STRING, key_month STRING) USING parquet
                    CLUSTERED BY (pk) INTO {state.buckets} BUCKETS LOCATION {location}"""
            )
            bucketed = self._spark.table(name).filter(col("part").isin(state.parts))
        counts_by_month = dict(keys.groupBy(key_month("pk")).count().collect())
        stored_keys = bucketed.filter(
            col("key_month").isin(list(counts_by_month))
        ).select("pk")
        if is_small(keys):
            keys = broadcast(keys)
        elif (
            sum(counts_by_month.values()) <= state.buckets * _MAX_LOOKUP_KEYS_PER_BUCKET
        ):
            # Build the hash table from the lookup keys, so stored keys need no shuffle or sort.
            keys = keys.repartition(state.buckets, "pk").hint("shuffle_hash")
        else:
            # A batch comparable in size to the store needs more tasks than there are buckets.
            stored_keys = stored_keys.repartition("pk")
        return stored_keys.join(keys, "pk", "left_semi")

    def _keys_after(self, state: _State | None, version: Version | None) -> DataFrame:
        return self._store.read(
            version, state and version._replace(batch=state.batch)
        ).select("pk")

    def _state(self, version: Version) -> _State | None:
        folder = self._folder(version)
        batches = (
            int(name.removesuffix(".json")) for name in folder.glob("[0-9]*.json")
        )
        synced_batches = [batch for batch in batches if batch <= version.batch]
        return (
            _State(**folder.read_json(f"{max(synced_batches)}.json"))
            if synced_batches
            else None
        )

    def _folder(self, version: Version) -> Folder:
        return Folder(
            self._spark, f"{self._store.uri}/snapshot={version.snapshot}/_keys"
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark stores bucketing metadata only in the catalog. Dropping an external table keeps its files.
    """
    name = f"hustings_keys_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
