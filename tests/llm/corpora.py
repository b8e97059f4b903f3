"""Small test corpora. All languages, texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "ka": ["ka", "ti", "ko", "ru", "shi", "na", "mo", "ku"],
    "lu": ["lö", "bä", "ung", "sch", "eit", "ver", "pf", "na"],
    "ру": ["ра", "бо", "ти", "сло", "ва", "ни", "ко", "ст"],
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def words(rng: random.Random, count: int, lang: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_sentences: int, lang: str = "ka") -> str:
    sentences = (
        " ".join(words(rng, rng.randint(6, 14), lang)) for _ in range(num_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def write_corpus(
    corpus_dir, docs: list[tuple], items: list[str] = (), labels: list[tuple] = ()
) -> str:
    """Write ``(doc_id, text, lang)`` rows, benchmark texts and ``(doc_id, quality)`` labels."""
    rows = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*doc, "web", len(doc[1] or ""))))
        for doc in docs
    ]
    tables = {
        "documents": pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA),
        "benchmark": pa.table(
            [range(len(items)), items],
            schema=pa.schema({"item_id": "int64", "text": "string"}),
        ),
        "labels": pa.table(
            list(zip(*labels)) or [[], []],
            schema=pa.schema({"doc_id": "int64", "quality": "int32"}),
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def read_column(
    corpus_dir: str, table_name: str, key_column: str, value_column: str
) -> dict:
    columns = pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(columns[key_column], columns[value_column]))
