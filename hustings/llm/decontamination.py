"""Detect benchmark items in the documents of a corpus.

A document contains an item if it has a given fraction of the item's distinct word shingles. Plain
MinHash cannot detect this, because a short item and a long document always have low Jaccard
similarity. So, as in LSH Ensemble (Zhu, Nargesian, Pu and Miller, VLDB 2016), sets are partitioned
by size, which turns a containment threshold into a bound on the MinHash collision probability.
Items are partitioned by powers of two, and for each partition the documents are split into blocks
of four times its minimum item size.

An item of ``q`` shingles, a fraction ``t`` of them in blocks of at most ``4q``, collides with some
block under one hash function with probability at least ``t / 5``. This holds regardless of document
length or where the shingles occur, and it determines the number of hash functions. Every candidate
is then verified against the actual words.

An item with fewer words than a shingle is treated as one shingle of its own length. Each such
length gets its own partition with single-shingle blocks, so it has no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hustings.functions.columns import unique_column_name
from hustings.llm.batches import (
    SLICE_BYTES,
    add_model_columns,
    sizes_to_offsets,
    expand_group_indices,
    slice_by_bytes,
)
from hustings.llm.documents import (
    DOCUMENT_KEY,
    select_key_and_text,
    sanitised_text,
    join_annotation,
)
from hustings.llm.shingles import Shingles, ShingleBloomFilter
from hustings.llm.words import WordSplitter
from hustings.scratch import Workspace, materialize

_MATCH_TYPE = pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
_BLOCK_PER_ITEM_SIZE = 4
# Sentinel partition id in the index keys of items shorter than a shingle.
_SHORT = 127
_FILTER_SLOTS_PER_KEY = 16


@dataclass(frozen=True)
class ContainmentRule:
    """The shingle size, containment threshold and maximum false negative probability."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.threshold <= 1
            and 0 < self.miss_chance < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def hash_functions(self) -> int:
        collision_prob = self.threshold / (1 + _BLOCK_PER_ITEM_SIZE)
        return math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    index_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``matches``: ``item_id`` and ``containment`` of the items that each text contains.

    ``items`` has ``item_id`` and ``text``. Case and punctuation are ignored, and in scripts without
    spaces each character is a word. An item shorter than a shingle matches wherever all its words
    appear consecutively, so exclude items like "Yes". A text without words matches nothing. Items
    are deduplicated, a null item id is reported as null, and matches are sorted by id. The
    package's conventions for edge-case rows apply.

    Documents are scanned once and never shuffled. If the index would exceed about ``index_bytes``,
    that scan only reduces them to the text they may share with any item. The filtered text is then
    searched one index shard at a time, and the matches are joined back to the documents.
    """
    items = items.select(
        col("item_id").cast("long"), sanitised_text().alias("text")
    ).distinct()
    entry_bytes = octet_length("text") + rule.hash_functions * (
        12 + _FILTER_SLOTS_PER_KEY
    )
    num_shards = math.ceil(
        (items.agg(F.sum(entry_bytes)).first()[0] or 1) / index_bytes
    )

    def search_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        index = _ItemIndex(shard_items.toArrow(), rule)
        return add_model_columns(
            df, index, "matches array<struct<item_id: long, containment: double>>"
        )

    if num_shards == 1:
        return search_shard(docs, 0)
    match_cols = [*DOCUMENT_KEY, explode("matches").alias("match")]
    with Workspace(docs.sparkSession, "contamination") as workspace:
        items = workspace.save(items)
        bloom_filter = ShingleBloomFilter(
            items, rule.shingle_words, index_bytes, workspace
        )
        filtered_docs = add_model_columns(
            select_key_and_text(docs), bloom_filter, "text string"
        )
        candidate_docs = workspace.save(filtered_docs.filter(col("text") != ""))
        shard_matches = (
            search_shard(candidate_docs, shard).select(match_cols)
            for shard in range(num_shards)
        )
        all_matches = reduce(
            lambda acc, df: acc.union(df), map(workspace.save, shard_matches)
        )
        annotations = all_matches.groupBy(DOCUMENT_KEY).agg(
            sort_array(collect_set("match")).alias("note")
        )
        annotations = materialize(annotations, "contamination")
    matches_col = unique_column_name("matches", docs)
    annotated = join_annotation(docs, annotations, matches_col)
    return annotated.withColumn("matches", coalesce(matches_col, array())).drop(
        matches_col
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which :func:`mark_contamination` finds no item."""
    packed = docs.select("text", struct("*").alias("row"))
    return (
        mark_contamination(packed, items, rule)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


class _ItemIndex:
    """An index of the items' MinHash values, sorted by size partition, hash function and value."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self._rule, self._split = rule, WordSplitter()
        self._ids, self._texts = (column.combine_chunks() for column in items.columns)
        # Multiplying by an odd number permutes the 32-bit shingle hashes.
        random_ints = np.random.default_rng(0).integers(
            1 << 32, size=rule.hash_functions
        )
        self._multipliers = random_ints.astype(np.uint32) | 1

        keys = [np.empty(0, np.int64)]
        item_indices = [np.empty(0, np.int32)]
        for batch in slice_by_bytes(self._texts, SLICE_BYTES):
            for batch_keys, batch_indices in self._signatures(
                Shingles(self._texts[batch], self._split)
            ):
                keys.append(batch_keys)
                item_indices.append((batch_indices + batch.start).astype(np.int32))
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = np.concatenate(item_indices)[order]
        is_short = keys >> 56 == _SHORT
        self._partitions = np.unique(keys[~is_short] >> 56).tolist()
        self._short_lengths = np.unique(keys[is_short] >> 32 & 0xFFFFFF).tolist()
        # A single lookup in this prefilter rejects nearly every MinHash value that no item has.
        filter_bits = max(20, (len(keys) * _FILTER_SLOTS_PER_KEY).bit_length() - 1)
        self._sieve = np.zeros(1 << filter_bits, bool)
        self._sieve[keys & (len(self._sieve) - 1)] = True

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        text_shingles = Shingles(texts, self._split)
        max_length = self._rule.shingle_words
        candidates = self._candidates(text_shingles)
        candidate_indices = sorted(set().union(*candidates.values()))
        candidate_shingles = Shingles(
            self._texts.take(pa.array(candidate_indices, pa.int64())), self._split
        )
        shingles_by_item = {
            item_idx: (
                candidate_shingles.of_text(i, max_length),
                min(candidate_shingles.sizes[i], max_length),
            )
            for i, item_idx in enumerate(candidate_indices)
        }

        matches = [[]] * len(texts)
        for text_idx, items in candidates.items():
            get_text_shingles = cache(partial(text_shingles.of_text, text_idx))
            verified = set()
            for item_idx in items:
                item_shingles, length = shingles_by_item[item_idx]
                containment = len(item_shingles & get_text_shingles(length)) / len(
                    item_shingles
                )
                if containment >= self._rule.threshold:
                    verified.add((self._ids[item_idx].as_py(), containment))
            matches[text_idx] = sorted(
                verified, key=lambda match: (match[0] is not None, match)
            )
        return [pa.array(matches, pa.list_(_MATCH_TYPE))]

    def _signatures(
        self, shingles: Shingles
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield keys and item indices: one key per short item, one per hash function otherwise."""
        length = self._rule.shingle_words
        hashes = _truncate_hashes(shingles.hashes(length))
        counts = shingles.counts(length)
        items = np.flatnonzero(counts)
        starts = sizes_to_offsets(counts)[items]
        is_short = shingles.sizes[items] < length
        yield _key(_SHORT, shingles.sizes[items], hashes[starts])[is_short], items[
            is_short
        ]
        sizes = [len(shingles.of_text(item_idx, length)) for item_idx in items]
        partitions = np.array([size.bit_length() - 1 for size in sizes], np.int64)
        for hash_idx, multiplier in enumerate(self._multipliers):
            minhashes = np.minimum.reduceat(hashes * multiplier, starts)
            yield _key(partitions, hash_idx, minhashes)[~is_short], items[~is_short]

    def _candidates(self, shingles: Shingles) -> dict[int, set[int]]:
        """Map each text to the items that share a MinHash value with one of its blocks."""
        keys = [np.empty(0, np.int64)]
        text_indices = [np.empty(0, np.int64)]
        for partition, hash_idx, minhashes, block_to_text in self._block_minima(
            shingles
        ):
            filter_hits = np.flatnonzero(
                self._sieve.take(minhashes & (len(self._sieve) - 1))
            )
            keys.append(_key(partition, hash_idx, minhashes[filter_hits]))
            text_indices.append(block_to_text[filter_hits])

        keys = np.concatenate(keys)
        text_indices = np.concatenate(text_indices)
        starts = np.searchsorted(self._keys, keys)
        in_index = self._keys.take(starts, mode="clip") == keys
        stops = np.searchsorted(self._keys, keys[in_index], "right")
        candidates = {}
        for text_idx, *bounds in set(
            zip(
                text_indices[in_index].tolist(),
                starts[in_index].tolist(),
                stops.tolist(),
            )
        ):
            candidates.setdefault(text_idx, set()).update(
                self._owners[slice(*bounds)].tolist()
            )
        return candidates

    def _block_minima(
        self, shingles: Shingles
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield every block's MinHash and text index, for each partition and hash function."""
        for length in self._short_lengths:
            text_indices, _ = expand_group_indices(shingles.counts(length))
            yield _SHORT, length, _truncate_hashes(
                shingles.hashes(length)
            ), text_indices
        length = self._rule.shingle_words
        hashes = _truncate_hashes(shingles.hashes(length))
        blocks = list(self._blocks(shingles.counts(length)))
        for hash_idx, multiplier in enumerate(self._multipliers):
            minhashes = hashes * multiplier
            for partition, starts, block_to_text in blocks:
                minhashes = np.minimum.reduceat(minhashes, starts)
                yield partition, hash_idx, minhashes, block_to_text

    def _blocks(
        self, counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each partition, its block offsets into the previous level, and text indices."""
        prev_width = 1
        for partition in self._partitions:
            width = _BLOCK_PER_ITEM_SIZE << partition
            step = width // prev_width
            offsets = sizes_to_offsets(counts)
            counts, prev_width = -(-counts // step), width
            text_indices, positions = expand_group_indices(counts)
            yield partition, offsets[text_indices] + positions * step, text_indices


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32)


def _key(
    partition: np.ndarray | int, hash_idx: np.ndarray | int, minhashes: np.ndarray
) -> np.ndarray:
    return partition << 56 | hash_idx << 32 | minhashes.astype(np.int64)
