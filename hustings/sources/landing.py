"""Reading and validation of possibly corrupt Parquet files of posts in a landing folder."""

import re
from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, replace, url_decode
from pyspark.sql.types import StructType

from hustings import schemas
from hustings.files import Folder


class FileCheck(NamedTuple):
    """Validation result for a file: its row count, or a failure reason and error detail."""

    file_name: str
    rows: int = 0
    # One of empty, bad_footer, bad_data and not_posts.
    reason: str | None = None
    detail: str | None = None


class Landing(Folder):
    """A folder's top-level ``*.parquet`` files, excluding in-progress ones prefixed _ or a dot."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._spark = spark

    def file_names(self) -> list[str]:
        if not self.exists(""):
            raise FileNotFoundError(f"there is no folder at {self.path}")
        return sorted(self.glob("[!_.]*.parquet"))

    def read(self, file_names: Sequence[str], skip_damage: bool = False) -> DataFrame:
        """Read post snapshots from the files, adding each row's ``file_name`` and ``row_no``."""
        if not file_names:
            schema = f"{schemas.SUBMISSIONS_SCHEMA}, file_name STRING, row_no BIGINT"
            return self._spark.createDataFrame([], schema).limit(0)
        options = {
            "ignoreCorruptFiles": skip_damage,
            "parquet.page.verify-checksum.enabled": True,
        }
        # Spark treats paths as glob patterns and returns file names URL-encoded.
        paths = (
            self / re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name) for name in file_names
        )
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        df = (
            self._spark.read.schema(schemas.SUBMISSIONS_SCHEMA)
            .options(**options)
            .parquet(*paths)
        )
        return df.withColumns(
            {"file_name": file_name, "row_no": col("_metadata.row_index")}
        )

    def check(self, file_names: Sequence[str]) -> list[FileCheck]:
        """Validate files by decoding every value and comparing row counts with their footers.

        With ``ignoreCorruptFiles``, Spark neither reports corruption nor drops rows read before it.
        """
        by_file = self.read(file_names, skip_damage=True).groupBy("file_name")
        # Counting rows reads only the footers, while counting values decodes every page.
        footer_counts = dict(by_file.count().collect())
        column_counts = (
            count(name) for name in StructType.fromDDL(schemas.SUBMISSIONS_SCHEMA).names
        )
        valid_count_expr = expr("count(post_id, created_utc, fetched_at)")
        counts = by_file.agg(count("*"), valid_count_expr, *column_counts)
        decoded_counts = {
            name: (row_count, valid_count)
            for name, row_count, valid_count, *_ in counts.collect()
        }

        def validate_file(name: str) -> FileCheck:
            row_count, valid_count = decoded_counts.get(name, (0, 0))
            if name not in footer_counts:
                return self._why_without_rows(name)
            if row_count != footer_counts[name]:
                return FileCheck(
                    name,
                    0,
                    "bad_data",
                    f"{row_count} of {footer_counts[name]} rows were read",
                )
            if valid_count == 0:
                return FileCheck(
                    name, 0, "not_posts", "no row has an id, a time and a fetch time"
                )
            return FileCheck(name, row_count)

        return list(map(validate_file, file_names))

    def _why_without_rows(self, name: str) -> FileCheck:
        parquet = self._spark._jvm.org.apache.parquet.hadoop
        path = self._hadoop_path(self / name)
        try:
            file = parquet.util.HadoopInputFile.fromPath(path, self._fs.getConf())
            if file.getLength() == 0:
                return FileCheck(name, 0, "empty", "the file has no bytes")
            with closing(parquet.ParquetFileReader.open(file)) as reader:
                if footer_count := reader.getRecordCount():
                    return FileCheck(
                        name, 0, "bad_data", f"0 of {footer_count} rows were read"
                    )
        except Py4JJavaError as error:
            return FileCheck(name, 0, "bad_footer", error.java_exception.toString())
        except PySparkException as error:
            return FileCheck(name, 0, "bad_footer", str(error))
        return FileCheck(name)
