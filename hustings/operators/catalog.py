"""The query catalog, which maps search terms to candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit, when

from hustings.functions.text import word_set


def build_single_query_catalog(
    spark: SparkSession, query_text: str, candidate: str
) -> DataFrame:
    """Build a single-query catalog for backfilling a candidate who is not in the sheet."""
    return spark.range(1, 2, numPartitions=1).select(
        col("id").alias("query_ord"),
        lit(candidate).alias("candidate"),
        lit(query_text).alias("query_text"),
    )


def get_valid_queries(catalog: DataFrame) -> DataFrame:
    """Return ``query_ord``, ``candidate`` and ``terms`` for rows with a candidate and terms."""
    queries = catalog.select(
        "query_ord", "candidate", word_set("query_text").alias("terms")
    )
    return queries.filter("candidate IS NOT NULL AND size(terms) > 0")


def get_distinct_candidates(catalog: DataFrame) -> DataFrame:
    return catalog.select("candidate").dropna().distinct()


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Add each row's search ``terms`` and validation ``status``.

    The status is the first that applies: ``no_candidate``, ``no_words``, ``repeat`` (duplicates an
    earlier row for the candidate), ``shared`` (another candidate has the same terms) or ``ok``.
    """
    queries = catalog.withColumn("terms", array_join(word_set("query_text"), " "))
    first_occurrences = queries.groupBy("terms", "candidate").agg(
        F.min("query_ord").alias("first_ord")
    )
    candidate_counts = first_occurrences.groupBy("terms").agg(
        count("candidate").alias("claimants")
    )
    status = (
        when(col("candidate").isNull(), "no_candidate")
        .when(col("terms") == "", "no_words")
        .when(col("query_ord") > col("first_ord"), "repeat")
        .when(col("claimants") > 1, "shared")
        .otherwise("ok")
    )
    return (
        queries.join(first_occurrences, ["terms", "candidate"], "left")
        .join(candidate_counts, "terms", "left")
        .select(*catalog.columns, "terms", status.alias("status"))
    )
