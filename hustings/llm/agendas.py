"""Vectorised BPE merging for batches of short words, with one merge queue per word.

Each word's queue is one row of a matrix. At each position it stores the rank of the piece formed
by merging that symbol with its right neighbour. In each iteration, every word merges its
best-ranked pair (the leftmost on ties) and enqueues the two new adjacent pairs. Finding the best
pair scans the whole row, so a heap is more efficient for long words.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hustings.llm.batches import sizes_to_offsets, expand_group_indices
from hustings.llm.words import code_points

_MERGED_SYMBOL = -1
_NO_PAIR = np.inf


class MergeQueues:
    """Batched BPE merging over token ids. Out-of-vocabulary characters get ids above those."""

    def __init__(
        self, ids: dict[str, int], ranks: dict[str, float], byte_ids: dict[int, int]
    ):
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        self._last_id = max(ids.values(), default=0)
        extra_chars = enumerate(
            sorted(set("".join(ids)) - ids.keys()), self._last_id + 1
        )
        symbol_ids = ids | {char: symbol_id for symbol_id, char in extra_chars}
        # Sentinel id for padding and unknown characters. It never merges with another symbol.
        self._inert = max(symbol_ids.values(), default=0) + 1

        char_ids = {
            ord(symbol): symbol_id
            for symbol, symbol_id in symbol_ids.items()
            if len(symbol) == 1
        }
        self._of_character = np.full(
            max(char_ids, default=0) + 2, self._inert, np.int64
        )
        self._of_character[list(char_ids)] = list(char_ids.values())

        piece_by_pair = {
            self._key(symbol_ids[piece[:split]], symbol_ids[piece[split:]]): piece
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        self._pairs = pd.Index(list(piece_by_pair), np.int64)
        # Looking up an unmergeable pair returns -1, which indexes the trailing sentinel entry.
        self._pieces = np.array([*map(ids.get, piece_by_pair.values()), self._inert])
        self._ranks = np.array(
            [*map(ranks.get, piece_by_pair.values()), _NO_PAIR], np.float32
        )

    def merge(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Return each word's token ids, using byte fallback for characters left outside any piece."""
        word_list = pa.LargeListArray.from_arrays([0, len(words)], words)
        text = pc.binary_join(word_list, pa.scalar("", words.type))[0].as_py()
        symbols = self._of_character.take(code_points(text), mode="clip")
        lengths = pc.utf8_length(words).to_numpy()
        word_offsets = sizes_to_offsets(lengths)
        length_bits = np.frexp(lengths)[1]
        for bits in np.unique(length_bits[lengths > 1]).tolist():
            bucket = np.flatnonzero(length_bits == bits)
            row, column = expand_group_indices(lengths[bucket])
            positions = word_offsets[bucket][row] + column
            matrix = np.full((len(bucket), 1 << bits), self._inert, np.int64)
            matrix[row, column] = symbols[positions]
            self._merge_rows(matrix)
            symbols[positions] = matrix[row, column]

        utf8_bytes = np.frombuffer(text.encode(), np.uint8)
        is_lead_byte = utf8_bytes >> 6 != 0b10
        byte_symbols = symbols[np.cumsum(is_lead_byte) - 1]
        needs_fallback = byte_symbols > self._last_id
        output_mask = needs_fallback | is_lead_byte & (byte_symbols != _MERGED_SYMBOL)
        ids = np.where(needs_fallback, self._byte_ids[utf8_bytes], byte_symbols)[
            output_mask
        ].astype(np.int32)
        token_offsets = sizes_to_offsets(output_mask)[
            sizes_to_offsets(pc.binary_length(words).to_numpy())
        ]
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _merge_rows(self, matrix: np.ndarray) -> None:
        """Apply merges in place. Every row ends in padding, so no merge crosses a row boundary."""
        symbols, width = matrix.ravel(), matrix.shape[1]
        next_pos, prev_pos = (
            np.roll(np.arange(matrix.size), shift) for shift in (-1, 1)
        )
        pairs = self._look_up(symbols, symbols[next_pos])
        pair_ranks = self._ranks[pairs]
        active_rows = np.arange(len(matrix))
        while len(active_rows):
            left = active_rows * width + pair_ranks.reshape(matrix.shape).take(
                active_rows, axis=0
            ).argmin(axis=1)
            has_pair = pair_ranks[left] != _NO_PAIR
            active_rows = active_rows[has_pair]
            left = left[has_pair]
            right = next_pos[left]
            symbols[left] = self._pieces[pairs[left]]
            symbols[right], pair_ranks[right] = _MERGED_SYMBOL, _NO_PAIR
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([prev_pos[left], left])
            pairs[changed] = self._look_up(symbols[changed], symbols[next_pos[changed]])
            pair_ranks[changed] = self._ranks[pairs[changed]]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(self._key(left, right))

    def _key(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return left * (self._inert + 1) + right
