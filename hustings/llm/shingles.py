"""Word shingling for batches of texts, and a Bloom filter that keeps only matching shingles."""

import math
import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, octet_length
from xxhash import xxh3_64_intdigest

from hustings.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    expand_group_indices,
    slice_by_bytes,
)
from hustings.llm.words import WordSplitter, shingles
from hustings.scratch import Workspace

# Scripts written without spaces. Each character is treated as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIEVE_BITS_PER_SHINGLE, _BITS_SET = 32, 5


class Shingles:
    """Word n-grams. A text with at least one word but fewer than n forms a single shingle."""

    def __init__(self, texts: pa.Array, splitter: WordSplitter):
        self.words = splitter(
            pc.replace_substring_regex(
                texts, UNSPACED_SCRIPT_PATTERN, r" \0 "
            ).to_pylist()
        )
        self.sizes = np.diff(self.words.bounds)
        word_bytes = self.words.distinct.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        self._of_word = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)[
            self.words.index
        ]

    def of_text(self, text_idx: int, length: int) -> set[tuple]:
        return set(shingles(self.words.of_text(text_idx), length))

    def counts(self, length: int) -> np.ndarray:
        return np.maximum(self.sizes - length + 1, np.minimum(self.sizes, 1))

    def hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash per shingle, in text order. Each hash depends only on its words."""
        text_idx, position = expand_group_indices(self.counts(length))
        starts = self.words.bounds[text_idx] + position
        word_counts = self.sizes[text_idx]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in reversed(range(length)):
            hashes += self._of_word.take(starts + offset, mode="clip") * (
                offset < word_counts
            )
            hashes *= _HASH_MULTIPLIER
        return hashes


class ShingleBloomFilter:
    """Reduces texts to the passages that they may share with a table of items.

    Uses a Bloom filter of all item shingles, built on the executors. A filtered text contains
    exactly the same item shingles as the original. If ``max_bytes`` is too small for the items,
    the false positive rate rises and more of each text is kept.
    """

    def __init__(
        self, items: DataFrame, length: int, max_bytes: int, workspace: Workspace
    ):
        # Assume about six bytes per word, including the space.
        expected_shingles = (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / 6
        num_slots = max(
            min(
                math.ceil(expected_shingles * _SIEVE_BITS_PER_SHINGLE / 64),
                max_bytes // 8,
            ),
            1,
        )
        splitter = WordSplitter()

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_by_bytes(batch["text"], SLICE_BYTES):
                    shingled = Shingles(batch["text"][chunk], splitter)
                    slots, masks = _bloom_slots_and_masks(
                        shingled.hashes(length), num_slots
                    )
                    word_counts = np.repeat(
                        np.minimum(shingled.sizes, length), shingled.counts(length)
                    )
                    yield pa.record_batch(
                        {"slot": slots, "bits": masks, "words": word_counts}
                    )

        entries = items.select("text").mapInArrow(
            compute_masks, "slot long, bits long, words long"
        )
        entries = workspace.save(entries)
        slot_masks = entries.groupBy("slot").agg(bit_or("bits")).toArrow()
        self._filter = np.zeros(num_slots, np.int64)
        self._filter[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        self._lengths = [
            num_words for (num_words,) in entries.select("words").distinct().collect()
        ]
        # Mark gaps with a random sentinel word so that no new matching shingle forms across them.
        self._split = splitter
        self._gap = secrets.token_hex(8)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        shingled = Shingles(texts, self._split)
        words = shingled.words
        is_kept = np.zeros(shingled.sizes.sum(), bool)
        for length in self._lengths:
            slots, masks = _bloom_slots_and_masks(
                shingled.hashes(length), len(self._filter)
            )
            is_hit = self._filter[slots] & masks == masks
            text_idx, position = (
                indices[is_hit]
                for indices in expand_group_indices(shingled.counts(length))
            )
            for offset in range(length):
                is_kept[
                    words.bounds[text_idx]
                    + np.minimum(position + offset, shingled.sizes[text_idx] - 1)
                ] = True

        output_idx = np.flatnonzero(is_kept | np.roll(is_kept, 1))
        output_words = pc.if_else(
            is_kept[output_idx], words.distinct.take(words.index[output_idx]), self._gap
        )
        return [
            pc.binary_join(
                to_list_array(output_words, np.searchsorted(output_idx, words.bounds)),
                " ",
            )
        ]


def _bloom_slots_and_masks(
    hashes: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash's 64-bit filter slot and its bitmask within that slot."""
    masks = np.zeros_like(hashes)
    for i in range(_BITS_SET):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) % num_slots).view(np.int64), masks.view(np.int64)
