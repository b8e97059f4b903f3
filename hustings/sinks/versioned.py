"""Versioned Parquet tables with atomic commits.

Appending to a Parquet folder can expose a partial write, and overwriting one deletes the old rows
before the new ones exist. Here every write is an ordinary Spark write to its own folder,
``snapshot=S/batch=B``, and becomes visible only once its commit marker exists in ``_commits``.
Appending starts a new batch and replacing starts a new snapshot. Writes never delete data, so a
DataFrame stays pinned to the version it was read from.
"""

import re
import uuid
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from hustings.files import Folder
from hustings.operators.ranking import first_per_key

COMMITS_DIR = "_commits"
_METADATA_FILE = "_table.json"


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table during this write. It is safe to rerun the job."""


class Version(NamedTuple):
    """Identifies a write and the resulting state of the table."""

    snapshot: int
    batch: int

    @property
    def folder(self) -> str:
        return f"snapshot={self.snapshot}/batch={self.batch}"

    @property
    def marker(self) -> str:
        return f"{COMMITS_DIR}/{self.snapshot}-{self.batch}.json"


class VersionedTable:
    """A versioned Parquet table with a fixed schema."""

    # Columns computed from the others at write time, used for data skipping.
    derived_columns = ""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)
        self._own_writes: set[Version] = set()

    @property
    def uri(self) -> str:
        return self._folder.uri

    @property
    def file_schema(self) -> StructType:
        """The table schema plus the derived, ``snapshot`` and ``batch`` columns."""
        extra_columns = ", ".join(
            filter(None, [self.derived_columns, "snapshot INT, batch INT"])
        )
        return StructType([*self.schema, *StructType.fromDDL(extra_columns)])

    def exists(self) -> bool:
        return self._folder.exists(_METADATA_FILE)

    def create(self) -> None:
        """Create an empty table, or validate the schema if the table already exists."""
        expected_schema = self.schema.simpleString()
        if not self.exists():
            self._folder.make(COMMITS_DIR)
            self._folder.write_json(
                _METADATA_FILE, {"id": uuid.uuid4().hex, "schema": expected_schema}
            )
        elif (
            stored_schema := self._folder.read_json(_METADATA_FILE)["schema"]
        ) != expected_schema:
            raise ValueError(
                f"{self._folder.path} holds {stored_schema}, not {expected_schema}"
            )

    def identity(self) -> str:
        """Return the table's unique id, which changes if it is recreated at the same path."""
        self._require()
        return self._folder.read_json(_METADATA_FILE)["id"]

    def version(self) -> Version | None:
        """Return the latest committed version, if any."""
        return max(self._complete_writes(), default=None)

    def read(
        self, version: Version | None = None, after: Version | None = None
    ) -> DataFrame:
        """Read as of ``version`` (default: latest); with ``after``, only rows added since then."""
        return self._scan(version, after).select(*self.schema.names)

    def read_latest(self, keys: list[str]) -> DataFrame:
        """Return the latest row for each key, giving appends upsert semantics."""
        return first_per_key(self._scan(), keys, [desc("batch")]).select(
            *self.schema.names
        )

    def append(self, df: DataFrame) -> Version:
        current = self.version()
        if current is None:
            return self.replace(df)
        last_write = max(
            write
            for write in self._started_writes()
            if write.snapshot == current.snapshot
        )
        return self._write(df, Version(current.snapshot, last_write.batch + 1), current)

    def replace(self, df: DataFrame) -> Version:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        last_snapshot = max(
            (write.snapshot for write in self._started_writes()), default=0
        )
        return self._write(df, Version(last_snapshot + 1, 0), self.version())

    def obsolete_folders(self, keep: int = 0) -> list[str]:
        """List superseded snapshot folders except the last ``keep``, for deletion once unused."""
        return [
            self._folder / f"snapshot={snapshot}"
            for snapshot in self._obsolete_writes(keep)
        ]

    def remove_own_obsolete(self, keep: int = 0) -> None:
        """Delete the :meth:`obsolete_folders` that were written entirely by this instance.

        Folders written by other runs are only listed, never deleted.
        """
        for snapshot, writes in self._obsolete_writes(keep).items():
            if self._own_writes.issuperset(writes):
                for write in writes:
                    self._folder.remove(write.marker)
                self._folder.remove(f"snapshot={snapshot}")

    def _obsolete_writes(self, keep: int) -> dict[int, list[Version]]:
        if keep < 0:
            raise ValueError("the number of snapshots to keep cannot be negative")
        committed_snapshots = sorted(
            {write.snapshot for write in self._complete_writes()}
        )
        oldest_retained = min(committed_snapshots[-keep - 1 :], default=0)
        obsolete = sorted(
            write
            for write in self._started_writes()
            if write.snapshot < oldest_retained
        )
        return {
            snapshot: list(writes)
            for snapshot, writes in groupby(obsolete, lambda w: w.snapshot)
        }

    def _require(self) -> None:
        """Raise if the table is missing, so a mistyped path is not published as an empty table."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        if not self._folder.exists(COMMITS_DIR) and self._started_writes():
            raise FileNotFoundError(
                f"the table at {self._folder.path} has no {COMMITS_DIR} folder"
            )

    def _write(
        self, df: DataFrame, version: Version, base_version: Version | None
    ) -> Version:
        self.create()
        self._require()
        typed_df = df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )
        self._write_files(typed_df, self._folder / version.folder)
        # Optimistic concurrency check: a slow run committing after a newer one would duplicate keys.
        if self.version() != base_version:
            raise ConcurrentWriteError(
                f"{self._folder.path} changed while it was being written to"
            )
        self._folder.write_json(version.marker, version._asdict())
        self._own_writes.add(version)
        # Invalidate the cache so this session's views of the table do not use stale file listings.
        self.spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()
        return version

    def _write_files(self, df: DataFrame, path: str) -> None:
        """Write Parquet files. Subclasses may add ``derived_columns``, sort and partition here."""
        df.write.parquet(path)

    def _scan(
        self, version: Version | None = None, after: Version | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but with the derived columns and the ``batch`` number."""
        self._require()
        committed = self._complete_writes()
        version = version or max(committed, default=None)
        visible = [
            w for w in committed if w.snapshot == version.snapshot and w <= version
        ]
        folders = [
            self._folder / w.folder for w in visible if after is None or w > after
        ]
        if not folders:
            return self.spark.createDataFrame([], self.file_schema).limit(0)
        reader = self.spark.read.schema(self.file_schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*folders)

    def _complete_writes(self) -> list[Version]:
        return self._writes_matching(f"{COMMITS_DIR}/[0-9]*.json")

    def _started_writes(self) -> list[Version]:
        return self._writes_matching("snapshot=*/batch=*")

    def _writes_matching(self, pattern: str) -> list[Version]:
        return [
            Version(*map(int, re.findall(r"\d+", name)))
            for name in self._folder.glob(pattern)
        ]


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the report at ``path`` with ``df`` and read back the new version."""
    report = VersionedTable(df.sparkSession, path, df.schema)
    return report.read(report.replace(df))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a report, or any versioned table, using its stored schema."""
    return VersionedTable(
        spark, path, Folder(spark, path).read_json(_METADATA_FILE)["schema"]
    ).read()
