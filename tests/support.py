"""Test helpers for building small synthetic input tables and comparing results."""

import json
import math
from collections.abc import Iterator
from datetime import datetime, timezone
from decimal import Decimal
from itertools import count
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from hustings.functions.keys import post_key
from hustings.sources.tables import TABLE_SCHEMAS

CATALOG = [(1, "Ada", "ada"), (2, "Bo", "bo")]
LEXICON = [("good", 1.9, 0.3), ("bad", -2.5, 0.4), ("lovely", 2.8, 0.9)]
MODIFIERS = [("very", 0.293, 1.3, False), ("not", 0, 1, True)]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DECIMAL(4,3)": pa.decimal128(4, 3),
    "DECIMAL(5,3)": pa.decimal128(5, 3),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_id_counter = count(1)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def epoch(text: str) -> int:
    return int(utc(text).timestamp())


def words_of(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}']+", (text or "").lower())


def make_snapshot(
    post_id, title, body="", author="ann", at="2024-06-29 10:00", score=3, fetched=None
):
    return (post_id, author, epoch(at), score, title, body, utc(fetched or at))


def post(
    candidate="Ada",
    at="2024-06-29 10:00",
    votes=1,
    polarity=0.5,
    subjectivity=0.1,
    pk=None,
    user_id="ann",
    text="text",
):
    pk = f"key{next(_id_counter)}" if pk is None else pk
    return (pk, user_id, at and utc(at), text, votes, candidate, polarity, subjectivity)


def make_archive_item(title, body="", author="ann", at="2024-06-29 10:00", score=3):
    return dict(
        author=author, created_utc=epoch(at), score=score, title=title, selftext=body
    )


def make_archive_response(response_id, body, candidate="Ada", day="2024-06-29"):
    text = json.dumps({"data": body}) if isinstance(body, list) else body
    return (
        response_id,
        candidate,
        candidate.lower(),
        epoch(day),
        epoch(day) + 86_400,
        text,
    )


def generate_snapshots(spark: SparkSession, num_posts: int) -> DataFrame:
    """Generate six-word post snapshots, 1,000 per day from 2024-01-01, ten per run<n> token."""
    return spark.range(num_posts).selectExpr(
        "id AS post_id",
        "'ann' AS author",
        f"{epoch('2024-01-01')} + id * 864 div 10 AS created_utc",
        "2L AS score",
        "concat('Ada run', id div 10) AS title",
        "concat('a', id % 11, ' b', id % 101, ' c', id % 1009, ' d', id % 10007) AS selftext",
        "timestamp_seconds(created_utc) AS fetched_at",
    )


def generate_scored_posts(spark: SparkSession, start: int, stop: int) -> DataFrame:
    """Generate scored posts, 100 per day from 2024-01-01, using each row's ID as its vote count."""
    posts = spark.range(start, stop).selectExpr(
        "'ann' AS user_id",
        f"timestamp_seconds({epoch('2024-01-01')} + id * 864) AS posted_at",
        "'text' AS text",
        "id AS votes",
        "'Ada' AS candidate",
        "0.5D AS polarity",
        "0.1D AS subjectivity",
    )
    return posts.select(post_key("user_id", "posted_at", "candidate").alias("pk"), "*")


def write_tables(data_dir, **rows) -> str:
    rows = {
        "entity_queries": CATALOG,
        "lexicon": LEXICON,
        "modifiers": MODIFIERS,
    } | rows
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = {}
    for i, field in enumerate(TABLE_SCHEMAS[name].split(", ")):
        column, data_type = field.split()
        values = [row[i] for row in rows]
        if data_type.startswith("DECIMAL"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamp columns as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = [
            (
                column.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(column.type)
                else column
            )
            for column in result.columns
        ]
        result = zip(*(column.to_pylist() for column in columns))
    return sorted(map(tuple, result), key=_row_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def shuffles(rows: DataFrame) -> list[tuple[list[str], int]]:
    """Execute the DataFrame and return the column names and row count of each shuffle."""
    return [
        (
            [column.name() for column in _scala_seq_to_list(node.output())],
            _get_metric(node, "shuffleRecordsWritten"),
        )
        for node in _executed_plan_nodes(rows)
        if node.nodeName() == "Exchange"
    ]


def get_pre_shuffle_buffered_columns(rows: DataFrame) -> set[str]:
    """Execute the DataFrame and return the output columns of pre-shuffle sorts and aggregations."""
    return {
        column.name()
        for node in _executed_plan_nodes(rows)
        if node.nodeName().endswith(("Sort", "Aggregate"))
        and node.collectLeaves().head().nodeName() != "ShuffleQueryStage"
        for column in _scala_seq_to_list(node.output())
    }


def get_max_task_rows(rows: DataFrame) -> int:
    """Execute the DataFrame and return the maximum number of rows produced by a single task."""
    partition_ids = rows.withColumn("_task", spark_partition_id()).toArrow()["_task"]
    return max(partition_ids.value_counts().field("counts").to_pylist(), default=0)


class ScanMetrics(NamedTuple):
    files: int
    rows: int


def collect_scan_metrics(rows: DataFrame) -> ScanMetrics:
    """Execute the DataFrame and return the number of Parquet files and rows scanned."""
    scans = [
        node
        for node in _executed_plan_nodes(rows)
        if node.nodeName().startswith("Scan parquet")
    ]
    totals = (
        sum(_get_metric(scan, name) for scan in scans)
        for name in ("numFiles", "numOutputRows")
    )
    return ScanMetrics(*totals)


def _executed_plan_nodes(rows: DataFrame) -> Iterator:
    def walk_plan(node) -> Iterator:
        yield node
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        for child in (
            [node.plan()]
            if name.endswith("QueryStage")
            else _scala_seq_to_list(node.children())
        ):
            yield from walk_plan(child)

    rows.collect()
    return walk_plan(rows._jdf.queryExecution().executedPlan())


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def _get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
