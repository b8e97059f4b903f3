"""Directory listings and small marker files on any file system accessible to the cluster."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        # HDFS raises an error if the parent path is a file, while other file systems return false.
        is_folder = self._fs.isDirectory(self._hadoop_path(self.path))
        return is_folder and self._fs.exists(self._hadoop_path(self / name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._hadoop_path(self / name))

    def remove(self, name: str) -> None:
        """Recursively delete a file or folder. Use only on paths created by the current run."""
        self._fs.delete(self._hadoop_path(self / name), True)

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths matching ``pattern``, which may span several folder levels."""
        matches = self._fs.globStatus(self._hadoop_path(self / pattern)) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically."""
        if self.exists(name):
            raise FileExistsError(self / name)
        temp_path = self._hadoop_path(self / f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._hadoop_path(self / name)):
            raise OSError(f"could not create {self / name}")
