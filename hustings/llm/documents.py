"""Shared helpers for operators on document tables, which may have arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    xxhash64,
)

from hustings.functions.columns import unique_column_name
from hustings.operators.lookup import SIEVE_SATURATION, split_by_bloom_filter
from hustings.operators.sizing import broadcast_if_small, is_small

# Ids may be null or duplicated, so documents are identified by this composite key.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def sanitised_text() -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_hash() -> Column:
    return xxhash64("text")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the document key and the sanitised text."""
    doc_id = col("doc_id").cast("long")
    return docs.select(doc_id, text_hash(), sanitised_text()).toDF(
        *DOCUMENT_KEY, "text"
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row.

    The struct passes through a generator, or Catalyst would inline it into every later filter.
    """
    temp_col = unique_column_name("record", df)
    with_struct = df.withColumn(temp_col, explode(array(struct_expr)))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_annotation(
    docs: DataFrame, annotations: DataFrame, output_col: str
) -> DataFrame:
    """Left-join a saved table's ``note`` column on the document key, as ``output_col``.

    A small table is broadcast. Otherwise, a Bloom filter lets unannotated documents skip the
    shuffle at the cost of a second scan, unless there are enough annotations to saturate it.
    """
    join_keys = [unique_column_name(column, docs) for column in DOCUMENT_KEY]
    lookup = annotations.select(*DOCUMENT_KEY, "note").toDF(*join_keys, output_col)
    join_condition = col("doc_id").eqNullSafe(col(join_keys[0])) & (
        text_hash() == col(join_keys[1])
    )

    def join_lookup(df: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(lookup), join_condition, "left").drop(
            *join_keys
        )

    if is_small(lookup) or annotations.count() > SIEVE_SATURATION:
        return join_lookup(docs)
    hash_col = unique_column_name("draw", docs)
    hashed_docs = docs.withColumn(
        hash_col, xxhash64(col("doc_id").cast("long"), text_hash())
    )
    candidates, unmatched = split_by_bloom_filter(
        hashed_docs,
        annotations.select(xxhash64(*DOCUMENT_KEY).alias(hash_col)),
        hash_col,
    )
    return (
        join_lookup(candidates)
        .union(unmatched.withColumn(output_col, lit(None)))
        .drop(hash_col)
    )


def bounded_sample(
    df: DataFrame, size: int, key_cols: list[str], total: int
) -> DataFrame:
    """Sample at most ``size`` of ``total`` rows, taking the smallest hashes of ``key_cols``.

    The sample does not depend on partitioning.
    """
    row_hash = xxhash64(*key_cols)
    return (
        df.filter(is_sample_candidate(row_hash, size, total))
        .orderBy(row_hash, *key_cols)
        .limit(size)
    )


def is_sample_candidate(row_hash: Column, size: int, total: Column | int) -> Column:
    """Check whether a 64-bit hash could plausibly be among the smallest ``size`` of ``total``.

    Prefiltering on this keeps the sampling sort from growing with the number of tasks.
    """
    return (row_hash / 2.0**64 + 0.5) * total <= 1.2 * size + 100
