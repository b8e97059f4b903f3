import random

import pytest
from pyspark.sql.functions import lit

from hustings.llm.documents import DOCUMENT_KEY, select_key_and_text, join_annotation
from hustings.scratch import materialize
from tests.llm.corpora import documents, generate_prose
from tests.support import shuffles


def materialize_notes(docs_df):
    annotations_df = select_key_and_text(docs_df).select(
        *DOCUMENT_KEY, lit("noted").alias("note")
    )
    return materialize(annotations_df.distinct(), "notes")


def test_unannotated_documents_are_not_shuffled(spark, nothing_is_small):
    rng = random.Random(21)
    docs_df = materialize(
        documents(spark, [generate_prose(rng, 2) for _ in range(2_000)]), "documents"
    )
    annotated_df = join_annotation(
        docs_df, materialize_notes(docs_df.filter("doc_id % 100 = 0")), "remark"
    )
    assert sorted(row.doc_id for row in annotated_df.collect() if row.remark) == [
        *range(0, 2_000, 100)
    ]
    assert [
        row_count for columns, row_count in shuffles(annotated_df) if "text" in columns
    ] == [20]


@pytest.mark.parametrize("saturation", [0, 100])
def test_null_and_duplicate_keys_join_with_or_without_prefilter(
    spark, nothing_is_small, monkeypatch, saturation
):
    monkeypatch.setattr("hustings.llm.documents.SIEVE_SATURATION", saturation)
    annotated = [(None, "a"), (1, None), (2, "b"), (2, "b")]
    unannotated = [(None, None), (2, "c"), (3, "b")]
    docs_df = spark.createDataFrame(annotated + unannotated, "doc_id int, text string")
    docs_df = docs_df.selectExpr("*", "0 AS _word", "1 AS _bits", "2 AS _draw")
    annotations_df = materialize_notes(
        spark.createDataFrame(annotated, "doc_id int, text string")
    )
    expected = [
        (*row, 0, 1, 2, "noted" if row in annotated else None)
        for row in annotated + unannotated
    ]
    actual = map(tuple, join_annotation(docs_df, annotations_df, "remark").collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)
