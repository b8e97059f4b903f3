"""An inverted index from trigrams to documents, built with native Spark functions.

Documents are hash-partitioned into shards, and each shard has its own posting list per trigram.
This keeps posting lists short even for common trigrams and lets queries be evaluated per shard.
"""

import math
from collections.abc import Collection, Mapping
from functools import reduce
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    inline,
    lit,
    lower,
    map_from_entries,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from hustings.llm.documents import sanitised_text
from hustings.llm.spans import let
from hustings.llm.trigram_queries import Query
from hustings.operators.lookup import bloom_prefilter
from hustings.operators.sizing import broadcast_if_small
from hustings.scratch import materialize

SHARD_DOCUMENTS = 1024
# Longer texts are split into chunks that overlap by two characters, to bound memory per row.
_CHUNK_CHARS = 1 << 16
# Up to roughly this many trigrams, substring searches are faster than a regex at every position.
_MAX_SUBSTRING_SEARCHES = 200
# Sentinel trigram in a full index. Its posting list contains every document in the shard.
_ALL_DOCUMENTS_KEY = ""


def document_hash() -> Column:
    """Return the document key used in posting lists. Collisions can only cause false positives."""
    return xxhash64(col("doc_id").cast("long"), "text")


def build_posting_lists(
    docs: DataFrame,
    vocabulary: Collection[str] | None = None,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Collect the ``documents`` hashes per ``shard`` and ``trigram``, without shuffling the text.

    If ``vocabulary`` is given, only those trigrams are indexed. Otherwise the result is a full
    index that can be saved for any pattern. Its files are sorted by trigram for data skipping.
    """
    num_shards = max(math.ceil(docs.count() / shard_documents), 1)
    chunk_pattern = lit(rf"(?s)(?=(.{{3,{_CHUNK_CHARS + 2}}}+)).{{1,{_CHUNK_CHARS}}}+")
    is_long = octet_length("text") > _CHUNK_CHARS
    chunks = when(is_long, regexp_extract_all(sanitised_text(), chunk_pattern, 1))
    trigrams = _extract_trigrams(
        col("piece"), None if vocabulary is None else sorted(vocabulary)
    )
    if vocabulary is None:
        trigrams = array_append(trigrams, _ALL_DOCUMENTS_KEY)
    return (
        docs.select(document_hash().alias("document"), "text")
        .select(
            "document",
            explode_outer(chunks.otherwise(array(sanitised_text()))).alias("piece"),
        )
        .select("document", trigrams.alias("trigrams"))
        .withColumn("shard", pmod("document", lit(num_shards)))
        .repartition("shard")
        .withColumn("trigram", explode_outer("trigrams"))
        .filter("trigram IS NOT NULL")
        .groupBy(
            "shard",
            translate("trigram", ascii_uppercase, ascii_lowercase).alias("trigram"),
        )
        .agg(collect_set("document").alias("documents"))
        .sortWithinPartitions("trigram", "shard")
    )


def build_missing_postings(
    docs: DataFrame, postings: DataFrame, shard_documents: int = SHARD_DOCUMENTS
) -> DataFrame:
    """Return the postings to append to a saved full index so that it covers ``docs``.

    Only new and modified documents are indexed. They go into new shards, so existing posting lists
    are unchanged, and an up-to-date index yields no rows. Postings of deleted documents remain but
    match nothing. A document counts as indexed if its 64-bit hash is in the index.
    """
    sentinel_postings = postings.filter(col("trigram") == _ALL_DOCUMENTS_KEY)
    last_shard = sentinel_postings.agg(F.max("shard")).first()[0]
    if last_shard is None and not postings.isEmpty():
        raise ValueError("only an index of all trigrams can be extended")
    hashed_docs = docs.select("doc_id", "text", document_hash().alias("document"))
    unindexed = hashed_docs.select("document").subtract(
        sentinel_postings.select(explode("documents"))
    )
    new_keys = materialize(unindexed, "unindexed")
    new_docs = bloom_prefilter(hashed_docs, new_keys, "document").join(
        broadcast_if_small(new_keys), "document", "left_semi"
    )
    shard = col("shard") + (0 if last_shard is None else last_shard + 1)
    return build_posting_lists(new_docs, shard_documents=shard_documents).withColumn(
        "shard", shard
    )


def find_candidates(postings: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each ``document`` that satisfies any query, with the matching IDs in ``numbers``.

    ``queries`` must not be empty, and each query must require at least one trigram.
    """

    def matching_documents(query: Query) -> Column:
        posting_lists = [
            try_element_at("lists", lit(trigram)) for trigram in sorted(query.trigrams)
        ]
        conjuncts = [coalesce(documents, array()) for documents in posting_lists]
        conjuncts += [
            reduce(array_union, map(matching_documents, choice))
            for choice in query.choices
        ]
        return reduce(array_intersect, conjuncts)

    query_results = (
        struct(
            lit(query_id).alias("number"), matching_documents(query).alias("documents")
        )
        for query_id, query in queries.items()
    )
    return (
        postings.filter(col("trigram").isin(sorted(get_query_vocabulary(queries))))
        .groupBy("shard")
        .agg(
            map_from_entries(collect_list(struct("trigram", "documents"))).alias(
                "lists"
            )
        )
        .select("shard", inline(array(*query_results)))
        .withColumn("document", explode("documents"))
        .groupBy("shard", "document")
        .agg(collect_set("number").alias("numbers"))
        .drop("shard")
    )


def get_query_vocabulary(queries: Mapping[int, Query]) -> frozenset[str]:
    return frozenset().union(*map(Query.vocabulary, queries.values()))


def _extract_trigrams(text: Column, vocabulary: list[str] | None) -> Column:
    """Extract distinct trigrams, limited to case-insensitive ``vocabulary`` matches if given."""
    if (
        vocabulary
        and len(vocabulary) <= _MAX_SUBSTRING_SEARCHES
        and all(map(str.isascii, vocabulary))
    ):
        # Replace I first, since a Turkish locale would lowercase it to a dotless i. A few symbols
        # lowercase to ASCII, but that cannot cause false negatives.
        lowercased = lower(replace(text, lit("I"), lit("i")))
        return let(
            lowercased, lambda bound_text: _find_substrings(vocabulary, bound_text)
        )
    pattern = "..." if vocabulary is None else _build_trie_pattern(vocabulary)
    # Use a zero-width lookahead so that overlapping trigrams are all found.
    return array_distinct(regexp_extract_all(text, lit(f"(?si)(?=({pattern}))"), 1))


def _find_substrings(strings: list[str], text: Column) -> Column:
    """Return the ``strings`` that occur in ``text``.

    A failed search scans the whole text, so strings with a character not in the text are skipped.
    """

    def filter_matches(characters: Column) -> Column:
        return F.filter(
            lit(strings), lambda s: (btrim(s, characters) == "") & text.contains(s)
        )

    present_chars = F.filter(
        lit(sorted(set("".join(strings)))), lambda char: text.contains(char)
    )
    return let(array_join(present_chars, ""), filter_matches)


def _build_trie_pattern(strings: list[str]) -> str:
    """Build a regex for sorted, equal-length strings that tests each common prefix only once."""
    if strings == [""]:
        return ""
    branches = (
        rf"\x{{{ord(first_char):x}}}"
        + _build_trie_pattern([string[1:] for string in group])
        for first_char, group in groupby(strings, lambda string: string[0])
    )
    return f"(?:{'|'.join(branches) or '(?!)'})"
