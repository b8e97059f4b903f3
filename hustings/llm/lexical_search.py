"""Top-k BM25 document retrieval for many queries (items), using exact integer arithmetic.

The usual search is reversed: an inverted index is built over the queries and broadcast, and the
documents are streamed against it. Each task scores its documents' term counts with that index and
keeps a top-k heap per query. Only the heaps are shuffled, so a term in every document or a text
with a million duplicates causes no skew.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
Given ``N`` documents that have terms and ``L`` terms in total, a document of ``n`` terms with term
frequency ``tf`` scores ``w * (10**9 * tf // (1000 * tf + k1 * m))`` for each occurrence of the term
in the query. Here ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for a term with document
frequency ``df``, and ``m = 100 - b + b * n * N // L``.
"""

import heapq
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from hustings.llm.batches import add_model_columns, sizes_to_offsets, to_list_array
from hustings.llm.dimension_scan import top_k_per_query
from hustings.llm.documents import sanitised_text
from hustings.operators.lookup import skew_safe_join
from hustings.operators.ranking import top_k
from hustings.scratch import Workspace, materialize

_TERM_COUNTS_SCHEMA = "length long, terms array<string>, counts array<int>"
_TOP_K_SCHEMA = "item long, doc_id long, score long"
_TOP_K_ARROW_SCHEMA = pa.schema(
    {"item": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)
# Lowercases term bytes and maps every other byte to a space.
_TERM_TRANSLATION_TABLE = re.sub(
    rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()
)
# Estimated memory per posting (excluding its term) and per heap entry.
_POSTING_BYTES, _HEAP_ENTRY_BYTES = 24, 160
_VALUES_AT_ONCE = 1 << 20
_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"out of range: {self}")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int,
    bm25: Bm25Params = Bm25Params(),
    index_bytes: int = 64 << 20,
) -> DataFrame:
    """Return each item's top ``k`` documents as ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    ``items`` has ``item_id`` and ``text``; extra columns in either table are ignored. Only positive
    scores are returned, so null or empty texts never match and empty tables produce no rows. Texts
    are never truncated. Ties are broken by ascending id, nulls last. Duplicate documents are counted
    and returned once per occurrence. Duplicate items are removed, but items with the same id (null
    or not) and different text are ranked separately.

    Texts are scanned once. The index and heaps use at most about ``index_bytes`` per task. Larger
    item sets are split into blocks of that size, each searched against the saved term counts.
    """
    if k < 1:
        raise ValueError("at least one document must be asked for")
    with Workspace(docs.sparkSession, "ranking") as workspace:
        distinct_items_df = items.select(
            "item_id", sanitised_text().alias("text")
        ).distinct()
        keyed_items_df = distinct_items_df.withColumn(
            "item", monotonically_increasing_id()
        )
        item_terms_df = workspace.save(_with_term_counts(keyed_items_df, None))
        num_blocks = _block_count(item_terms_df, k, index_bytes)
        vocabulary_df = item_terms_df.select(explode("terms")).distinct()
        vocabulary = (
            vocabulary_df.toArrow()[0].combine_chunks() if num_blocks == 1 else None
        )
        texts = docs.select(col("doc_id").cast("long"), "text")
        doc_terms_df = workspace.save(_with_term_counts(texts, vocabulary))

        num_docs, total_terms = doc_terms_df.agg(count("*"), F.sum("length")).first()
        postings = workspace.save(
            _build_weighted_postings(item_terms_df, doc_terms_df, num_docs, workspace)
        )
        with_length_norm_df = doc_terms_df.withColumn(
            "damping", _length_normalisation(bm25, num_docs, total_terms or 1)
        ).drop("length")
        item_block = pmod(xxhash64("item"), lit(num_blocks))
        block_results = (
            _stream_past(
                postings.filter(item_block == block), with_length_norm_df, k, workspace
            )
            for block in range(num_blocks)
        )
        candidates_df = reduce(lambda acc, df: acc.union(df), block_results)
        top_k_df = top_k(
            candidates_df,
            ["item"],
            [desc("score"), asc_nulls_last("doc_id")],
            k,
            "rank",
        )
        results_df = top_k_df.join(item_terms_df.select("item", "item_id"), "item")
        return materialize(
            results_df.select("item_id", "rank", "doc_id", "score"), "ranking"
        )


class _ItemIndex(NamedTuple):
    """Inverted index of items. Term ``t`` has (item, weight) postings ``bounds[t]:bounds[t + 1]``."""

    terms: pa.Array
    bounds: np.ndarray
    # Each posting's index into ``items``.
    owners: np.ndarray
    weights: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, postings: pa.Table) -> "_ItemIndex":
        encoded = postings["term"].combine_chunks().dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        order = np.argsort(term_ids)
        items, item_indices = np.unique(
            postings["item"].to_numpy()[order], return_inverse=True
        )
        weights = postings["weight"].to_numpy()[order]
        return cls(
            encoded.dictionary,
            sizes_to_offsets(np.bincount(term_ids)),
            item_indices,
            weights,
            items,
        )

    def scores(self, docs: pa.RecordBatch) -> np.ndarray:
        """Return the BM25 score matrix, with one row per document and one column per item."""
        term_ids = (
            pc.index_in(docs["terms"].flatten(), self.terms).fill_null(-1).to_numpy()
        )
        doc_indices = np.repeat(
            np.arange(len(docs)), docs["terms"].value_lengths().to_numpy()
        )
        tf = docs["counts"].flatten().to_numpy().astype(np.int64)
        term_ids, doc_indices, tf = (
            values[term_ids >= 0] for values in (term_ids, doc_indices, tf)
        )
        saturated_tf = (
            10**9 * tf // (1000 * tf + docs["damping"].to_numpy()[doc_indices])
        )

        scores = np.zeros(len(docs) * len(self.items), np.int64)
        posting_counts = self.bounds[term_ids + 1] - self.bounds[term_ids]
        split_points = (
            np.flatnonzero(
                np.diff(sizes_to_offsets(posting_counts)[:-1] // _VALUES_AT_ONCE)
            )
            + 1
        )
        for chunk in map(
            slice, [0, *split_points], [*split_points, len(posting_counts)]
        ):
            sizes = posting_counts[chunk]
            offsets = sizes_to_offsets(posting_counts[chunk])
            posting_indices = np.repeat(
                self.bounds[term_ids[chunk]] - offsets[:-1], sizes
            ) + np.arange(offsets[-1])
            flat_indices = (
                np.repeat(doc_indices[chunk] * len(self.items), sizes)
                + self.owners[posting_indices]
            )
            np.add.at(
                scores,
                flat_indices,
                np.repeat(saturated_tf[chunk], sizes) * self.weights[posting_indices],
            )
        return scores.reshape(len(docs), len(self.items))


class _TopKHeaps:
    """One min-heap per item, holding the top ``k`` documents seen so far."""

    def __init__(self, items: np.ndarray, k: int):
        self._items, self._k = items, k
        self._heaps = [[] for _ in items]
        # The minimum score needed to enter each heap, and the maximum id accepted at that score.
        self._floors = np.ones(len(items), np.int64)
        self._floor_ids = np.full(len(items), _MAX_DOC_ID)

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Update the heaps with a batch sorted by id. At most the first ``k`` ties reach a heap."""
        kth = max(len(scores) - self._k, 0)
        thresholds = np.maximum(self._floors, np.partition(scores, kth, axis=0)[kth])
        doc_indices, item_indices = np.nonzero(scores >= thresholds)
        wins_tie = (
            doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[doc_indices]
            <= self._floor_ids[item_indices]
        )
        is_candidate = wins_tie | (
            scores[doc_indices, item_indices] > self._floors[item_indices]
        )
        doc_indices = doc_indices[is_candidate]
        item_indices = item_indices[is_candidate]
        item_indices, doc_indices, top_scores, _ = top_k_per_query(
            item_indices, doc_indices, scores[doc_indices, item_indices], self._k
        )
        candidates = zip(
            doc_ids.take(doc_indices).to_pylist(),
            item_indices.tolist(),
            top_scores.tolist(),
        )
        for doc_id, item, score in candidates:
            heap = self._heaps[item]
            push = heapq.heappush if len(heap) < self._k else heapq.heappushpop
            push(heap, (score, -math.inf if doc_id is None else -doc_id, doc_id))
            if len(heap) == self._k:
                self._floors[item], self._floor_ids[item] = heap[0][0], min(
                    -heap[0][1], _MAX_DOC_ID
                )

    def contents(self) -> pa.RecordBatch:
        items = np.repeat(self._items, [len(heap) for heap in self._heaps])
        doc_ids, scores = (
            [entry[i] for heap in self._heaps for entry in heap] for i in (2, 0)
        )
        return pa.record_batch([items, doc_ids, scores], schema=_TOP_K_ARROW_SCHEMA)


def _stream_past(
    postings: DataFrame, docs: DataFrame, k: int, workspace: Workspace
) -> DataFrame:
    """Score documents against one block of items and return each partition's top ``k`` per item."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        tuple(_ItemIndex.of(postings.toArrow()))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _ItemIndex(*broadcast_index.value)
        heaps = _TopKHeaps(index.items, k)
        chunk_size = _VALUES_AT_ONCE // (len(index.items) + 1) + 1
        for batch in batches:
            sorted_batch = batch.sort_by("doc_id")
            for start in range(0, len(batch), chunk_size):
                chunk = sorted_batch[start : start + chunk_size]
                heaps.offer(chunk["doc_id"], index.scores(chunk))
        yield heaps.contents()

    candidates_df = workspace.save(docs.mapInArrow(search_partition, _TOP_K_SCHEMA))
    broadcast_index.destroy()
    return candidates_df


def _with_term_counts(df: DataFrame, vocabulary: pa.Array | None) -> DataFrame:
    """Replace ``text`` with ``length``, ``terms`` and ``counts``, dropping rows with no terms."""
    term_counts_df = add_model_columns(
        df, partial(_count_terms, vocabulary), _TERM_COUNTS_SCHEMA
    )
    return term_counts_df.filter("length > 0").drop("text")


def _count_terms(vocabulary: pa.Array | None, texts: pa.Array) -> list[pa.Array]:
    """Count terms per text, restricted to ``vocabulary`` if given. Lengths include all terms."""
    normalised = [
        text.translate(_TERM_TRANSLATION_TABLE).strip()
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    token_lists = pc.ascii_split_whitespace(
        pa.array([text or None for text in normalised], pa.string())
    )
    lengths = token_lists.value_lengths().fill_null(0).to_numpy()
    tokens = token_lists.flatten()
    vocabulary = tokens.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
    text_term_keys = np.repeat(np.arange(len(texts)) << 32, lengths) + term_ids
    unique_keys, counts = np.unique(text_term_keys[term_ids >= 0], return_counts=True)
    offsets = np.searchsorted(unique_keys >> 32, np.arange(len(texts) + 1))
    terms = vocabulary.take(unique_keys & 0xFFFFFFFF)
    return [
        pa.array(lengths),
        to_list_array(terms, offsets),
        to_list_array(pa.array(counts), offsets),
    ]


def _block_count(item_terms_df: DataFrame, k: int, index_bytes: int) -> int:
    posting_bytes = (
        octet_length(array_join("terms", "")) + size("terms") * _POSTING_BYTES
    )
    total_bytes, num_items = item_terms_df.agg(F.sum(posting_bytes), count("*")).first()
    return (
        math.ceil((total_bytes + num_items * k * _HEAP_ENTRY_BYTES) / index_bytes)
        if num_items
        else 1
    )


def _build_weighted_postings(
    item_terms_df: DataFrame, counted: DataFrame, documents: int, workspace: Workspace
) -> DataFrame:
    """Return ``term``, ``item`` and ``weight``: the term's IDF times its frequency in the item."""
    terms_df = counted.select(explode("terms").alias("term"))
    doc_freq_df = workspace.save(terms_df.groupBy("term").count())
    item_tf_df = item_terms_df.select("item", inline(arrays_zip("terms", "counts")))
    idf = floor(1000 * log((2 * documents + 2) / (2 * col("count") + 1)))
    joined_df = skew_safe_join(
        item_tf_df.toDF("item", "term", "uses"), doc_freq_df, "term", "inner"
    )
    return joined_df.select("term", "item", (idf * col("uses")).alias("weight"))


def _length_normalisation(bm25: Bm25Params, documents: int, total_terms: int) -> Column:
    """Return ``k1 * m``.

    Uses decimals because a long text in a huge corpus would overflow 64 bits before the division.
    """
    scaled_length = expr(
        f"CAST(length AS DECIMAL(12, 0)) * {bm25.b_percent * documents} div {total_terms}"
    )
    return bm25.k1_tenths * (100 - bm25.b_percent + scaled_length)
