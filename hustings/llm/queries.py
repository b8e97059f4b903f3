"""Predefined ``(spark, folder)`` queries that run each corpus operator over its full table.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding), each as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    greatest,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from hustings.llm import pieces
from hustings.llm.clustering import KMeansConfig, cluster_vectors
from hustings.llm.decontamination import mark_contamination
from hustings.llm.language_id import fit_language_model
from hustings.llm.lexical_search import rank_documents
from hustings.llm.neighbours import find_nearest_neighbours
from hustings.llm.personal_data import ENTITY_TYPES
from hustings.llm.quality import fit_rule_ensemble
from hustings.llm.repeated_spans import remove_repeated_spans
from hustings.llm.secret_scan import BASE_RULES, find_secrets
from hustings.llm.sharding import assign_shards
from hustings.llm.simhash import near_duplicate_groups
from hustings.llm.token_counts import count_tokens
from hustings.operators.sizing import ensure_parallelism

NEIGHBOURS, QUERY_EVERY = 20, 20
CONTEXT_TOKENS = 4096
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 8
TOP_K_DOCUMENTS = 20
KMEANS_CONFIG = KMeansConfig(clusters=40, dimensions=64, steps=5, scale=256, seed=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return find_nearest_neighbours(vectors, queries, NEIGHBOURS)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's token count, including EOS, and hashes of its ids and decoded text."""
    return pieces.encode(_texts(spark, folder)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and matching item ids."""
    marked_df = mark_contamination(
        _texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return marked_df.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        col("matches.item_id").alias("item_ids"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each text's bytes and tokens, and flag those exceeding a 4,096-token context window."""
    return count_tokens(_texts(spark, folder)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def sentence_span_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages, returning each text with its removed spans and their total length."""
    removed_chars = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    deduped_df = remove_repeated_spans(_texts(spark, folder))
    return deduped_df.select(
        "doc_id", "text", removed_chars.cast("long").alias("removed_chars"), "removed"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_texts(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's quality with a classifier trained on four of five folds of the labels."""
    docs = _texts(spark, folder)
    held_out = _in_fold(0, of=5)
    model = fit_rule_ensemble(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's language and count language switches, training on three of four folds."""
    held_out = _in_fold(2, of=4)
    model = fit_language_model(read_table(spark, folder, "documents").filter(~held_out))
    num_switches = greatest(size("segments") - 1, lit(0)).alias("n_switches")
    predictions = model.identify(_texts(spark, folder))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", num_switches
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards balanced by byte size."""
    return assign_shards(_texts(spark, folder), NUM_SHARDS).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans in each text, plus counts and a hash of the base rules' findings."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    return find_secrets(_texts(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    items = read_table(spark, folder, "benchmark")
    return rank_documents(_texts(spark, folder), items, TOP_K_DOCUMENTS)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with distance, inertias and centroid hash."""
    result = cluster_vectors(read_table(spark, folder, "embeddings"), KMEANS_CONFIG)
    centroid_hash = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    clusters = result.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(result.inertia).cast("long").alias("inertia"),
        centroid_hash.alias("centroid_sha256"),
    )
    joined_df = result.members.join(broadcast(clusters), "cluster")
    return joined_df.select("vec_id", "cluster", "distance", *clusters.columns[1:])


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, "documents")).select(
        "doc_id", "text"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``, or null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
