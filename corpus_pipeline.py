"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve their input columns, including any extra ones. Every stage
returns an empty DataFrame for empty input, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from hustings.llm import pieces
from hustings.llm.decontamination import decontaminate
from hustings.llm.language_id import fit_language_model, filter_identified_languages
from hustings.llm.queries import read_table
from hustings.llm.sanitisation import sanitise
from hustings.llm.simhash import drop_near_duplicates
from hustings.operators.sizing import ensure_parallelism
from hustings.scratch import Workspace, materialize
from hustings.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half of their words in one of the corpus languages.

    The language model is fitted on rows with a non-null ``lang``. Texts are dropped if they are
    null, contain no letters, or have mostly unrecognised spelling (e.g. another script or base64).
    If no row is labelled, every text with a letter is kept. Duplicate rows are kept or dropped
    together.
    """
    return filter_identified_languages(
        ensure_parallelism(docs), fit_language_model(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id (nulls last) in each group.

    Exact duplicates fall into one group, as do all null and empty texts.
    """
    return drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=3, max_distance=2
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return decontaminate(
        ensure_parallelism(docs), read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, and recompute ``n_chars`` for modified rows.

    No rows are dropped. Rows with nothing to mask, including those with null text, are unchanged.
    """
    masked = sanitise(
        ensure_parallelism(docs).select("doc_id", "text", struct("*").alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        is_modified = col("text") != col("row.text")
        n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return masked.select(row.alias("row")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` per row. Null or empty text encodes to EOS."""
    encoded = pieces.encode(ensure_parallelism(docs).select("doc_id", "text"))
    return encoded.select("doc_id", "ids", size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing to Parquet between stages."""
    with Workspace(spark, "corpus") as workspace:
        return materialize(_run_all_stages(spark, sf_dir, workspace), "token-ids")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    with Workspace(spark, "corpus") as workspace:
        _run_all_stages(spark, args.data, workspace).write.parquet(args.output)


def _run_all_stages(
    spark: SparkSession, sf_dir: str, workspace: Workspace
) -> DataFrame:
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        docs = workspace.save(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    main()
