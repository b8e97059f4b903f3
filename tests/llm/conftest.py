import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_prose

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """ids decoded n_tokens matches removed spans fingerprint SCORE lang_pred size shard slot
    count key row note text_hash term label words draw _record _key _cuts _terms _text_hash _doc_id
    _statistics a.b secrets document piece trigram _document _rules""".split()


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Edge cases: nulls, empty and very long texts, duplicate ids and rows, conflicting columns."""
    rng = random.Random(1)
    duplicate_row = (5, generate_prose(rng, 6), "ka", "web", 0)
    rows = [
        (1, None, "ka", "web", None),
        (2, "", None, None, 0),
        (3, " \n\t ", "lu", "web", 4),
        (4, generate_prose(rng, 20_000), "ka", "web", 0),
        duplicate_row,
        duplicate_row,
        (5, generate_prose(rng, 6, "lu"), "lu", "web", 0),
        (None, generate_prose(rng, 6, "ру"), "ру", "web", 0),
        (-1, "x" * 200_000, None, "web", 0),
        (2**63 - 1, "🙂 \x00 123 ann@example.com", None, "web", 0),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA.names)
    extra_columns = (lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    docs_df.select("*", *extra_columns).write.parquet(path)
    return spark.read.parquet(path)
