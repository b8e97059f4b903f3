"""SimHash near-duplicate detection using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two fingerprints differ in at most ``r`` bits, then their lower halves differ in at most
``r // 2`` bits, or their upper halves in at most ``(r - 1) // 2``. Each half is therefore used as a
hash table key. A fingerprint probes each table with the small Hamming ball around its own half,
and the candidates are verified on all 64 bits.

Oversized buckets are recursively indexed by the halves of their remaining bits. No pair is missed,
and no probe is compared with more entries than the bucket capacity.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from hustings.functions.columns import unique_column_name
from hustings.llm.batches import add_model_columns
from hustings.llm.documents import (
    DOCUMENT_KEY,
    select_key_and_text,
    text_hash,
    join_annotation,
)
from hustings.llm.words import shingles
from hustings.operators.graphs import connected_components
from hustings.operators.ranking import first_per_key
from hustings.operators.sizing import broadcast_if_small
from hustings.operators.skew import salted_join
from hustings.scratch import Workspace, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_BITS, _SEED = 64, 42
# Each hash table is identified by its lowest free bit, i.e. the lowest bit masked out of its keys.
_BUCKET_KEYS = ["free_from", "key"]


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``: the bits that are set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time.
    A text shorter than ``shingle_words`` is one shingle, and one with no words has fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        shingle_bytes = map(b" ".join, shingles(text.lower().split(), shingle_words))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingle_bytes, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        packed = b"".join(
            map(compute_fingerprint, texts.cast(pa.large_binary()).to_pylist())
        )
        return [pa.array(np.frombuffer(packed, np.int64))]

    return add_model_columns(docs, fingerprint_batch, "fingerprint long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    minimum id in the connected component. Null ids sort last, so it is null only if every id in the
    group is null. Null and empty texts share fingerprint 0. Rows are linked by text only, not by
    duplicate ids. Other columns are ignored, and an empty input returns no rows.
    """
    with Workspace(docs.sparkSession, "simhash") as workspace:
        grouped = _with_representatives(docs, shingle_words, max_distance, workspace)
        result = grouped.selectExpr(
            "doc_id", "fingerprint", "leader.doc_id AS component_id"
        )
        return materialize(result, "simhash-groups")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row of ``docs``, unchanged, from each of its :func:`near_duplicate_groups`.

    The row with the minimum id is kept. Ties are broken by text hash, then by the other columns.
    """
    with Workspace(docs.sparkSession, "simhash") as workspace:
        is_representative = (col("leader") == _representative_order()).alias("note")
        duplicates = _with_representatives(
            docs, shingle_words, max_distance, workspace
        ).filter("has_company")
        keep_flags = (
            duplicates.groupBy(*DOCUMENT_KEY, is_representative)
            .count()
            .filter("NOT note OR count > 1")
        )
        keep_flags = materialize(keep_flags, "near-duplicates")

    keep_one_col = unique_column_name("stays_once", docs)
    annotated = join_annotation(docs, keep_flags, keep_one_col)
    unique_docs = annotated.filter(isnull(keep_one_col)).drop(keep_one_col)
    if keep_flags.filter("note").isEmpty():
        return unique_docs
    tied_docs = annotated.filter(keep_one_col).drop(keep_one_col)
    packed = tied_docs.select("doc_id", text_hash(), struct("*")).toDF(
        *DOCUMENT_KEY, "row"
    )
    return unique_docs.union(
        first_per_key(packed, DOCUMENT_KEY, [to_json("row")]).select("row.*")
    )


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    workspace: Workspace,
    bucket_capacity: int = 256,
) -> DataFrame:
    """Find all pairs ``a < b`` within ``max_distance`` in a saved table of distinct fingerprints."""
    entries = fingerprints.select(
        col("fingerprint").alias("b"), lit(0).alias("free_from")
    )
    probes = entries.select(col("b").alias("a"), col("b").alias("target"), "free_from")
    pairs_by_level, width = [], _BITS
    while True:
        width //= 2
        entries = _in_buckets(
            entries.withColumn("half", explode(lit([0, 1]))), "b", width
        )
        probes = _in_buckets(
            _expand_hamming_balls(probes, width, max_distance), "target", width
        )
        # With so few free bits, distinct fingerprints cannot overflow a bucket.
        if 1 << width <= max(bucket_capacity, 2):
            break
        bucket_sizes = entries.groupBy(_BUCKET_KEYS).count()
        oversized = workspace.save(
            bucket_sizes.filter(col("count") > bucket_capacity).select(_BUCKET_KEYS)
        )
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        within_capacity = (
            df.join(oversized, _BUCKET_KEYS, "left_anti") for df in (probes, entries)
        )
        pairs_by_level.append(_verify_candidate_pairs(*within_capacity, max_distance))
        probes, entries = (
            workspace.save(df.join(oversized, _BUCKET_KEYS, "left_semi"))
            for df in (probes, entries)
        )

    pairs = _verify_candidate_pairs(probes, entries, max_distance)
    for level_pairs in pairs_by_level:
        pairs = pairs.union(level_pairs)
    return pairs.distinct()


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Return each row's key, fingerprint and group representative's key (``leader``).

    ``has_company`` flags rows in a group of more than one. Fingerprints are deduplicated before
    the pair search, so exact duplicates add nothing to its cost.
    """
    fingerprinted = workspace.save(
        with_fingerprints(select_key_and_text(docs), shingle_words).drop("text")
    )
    distinct_fingerprints = workspace.save(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(_representative_order()).alias("senior"), count("*").alias("copies")
        )
    )
    edges = workspace.save(
        find_similar_pairs(distinct_fingerprints, max_distance, workspace)
    )
    components = connected_components(edges, workspace).toDF("fingerprint", "component")
    members = workspace.save(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = workspace.save(
        members.groupBy("component").agg(
            F.min("senior").alias("leader"), count("*").alias("classes")
        )
    )
    lookup = salted_join(
        members, representatives, "component", "inner", "classes", col("fingerprint")
    )
    lookup = workspace.save(lookup.select("fingerprint", "copies", "leader"))
    return salted_join(
        fingerprinted, lookup, "fingerprint", "left", "copies", col("doc_id")
    ).withColumns(
        {
            "has_company": isnotnull("leader"),
            "leader": coalesce("leader", _representative_order()),
        }
    )


def _representative_order() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)


def _expand_hamming_balls(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Expand ``target`` by every set of bit flips in either half within its remaining distance."""
    flip_structs = ", ".join(
        f"named_struct('half', {half}, 'needs', {2 * radius + half}, "
        f"'flips', {sum(1 << bit for bit in bits)}L)"
        for half in (0, 1)
        for radius in range((max_distance - half) // 2 + 1)
        for bits in combinations(range(width), radius)
    )
    flipped_target = f"target ^ shiftleft(flips, free_from + half * {width})"
    return (
        probes.selectExpr("a", "target", "free_from", f"inline(array({flip_structs}))")
        .filter(f"bit_count(a ^ target) + needs <= {max_distance}")
        # Pairs are symmetric, so a probe's first flip only needs to consider larger values.
        .filter(f"target != a OR {flipped_target} >= a")
        .selectExpr("a", f"{flipped_target} AS target", "free_from", "half")
    )


def _in_buckets(df: DataFrame, value_col: str, width: int) -> DataFrame:
    """Add the given ``half`` of the free bits to the bucket key, leaving the other half free."""
    return (
        df.withColumn("free_from", expr(f"free_from + (1 - half) * {width}"))
        .withColumn(
            "key", expr(f"{value_col} & ~shiftleft({(1 << width) - 1}L, free_from)")
        )
        .drop("half")
    )


def _verify_candidate_pairs(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    return (
        probes.join(entries, _BUCKET_KEYS)
        .filter(f"bit_count(a ^ b) <= {max_distance} AND (a < b OR target != a)")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
