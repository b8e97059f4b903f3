"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback."""

import os
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from hustings.llm.agendas import MergeQueues
from hustings.llm.batches import add_model_columns, sizes_to_offsets, to_list_array

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_REPLACEMENT_CHAR = "�"
# Python's "surrogateescape" maps each invalid UTF-8 byte to one of these code points.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), _REPLACEMENT_CHAR)
_MEMO_BYTES = 32 << 20
_BYTES_PER_ENTRY = 130
_BYTES_PER_CHARACTER = 3
_LONG_WORD_CHARACTERS = 64


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    add_begin: bool = False,
    add_end: bool = True,
    check: bool = True,
) -> DataFrame:
    """Tokenise each text, adding its token ids as ``ids`` and their decoded text as ``decoded``.

    With ``check``, every Arrow batch is validated against the sentencepiece library, and any
    mismatch fails the job. A null or empty text yields only the requested BOS and EOS ids. Rows
    are processed independently with no shuffle; the package's rules for edge-case rows apply.
    """
    vocabulary = Vocabulary.load(model_path)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts, add_begin, add_end)
        decoded = vocabulary.decode(ids)
        if check:
            vocabulary.check(texts, ids, decoded, add_begin, add_end)
        return [ids, decoded]

    return add_model_columns(docs, round_trip, "ids array<int>, decoded string")


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the stored or generated token ids in ``ids`` into a ``decoded`` column.

    Null arrays decode to an empty string, null ids are skipped, and out-of-vocabulary ids map to
    the unknown token. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    vocabulary = Vocabulary.load(model_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    ids = coalesce(array_compact("ids"), F.array()).cast("array<bigint>")
    return df.withColumn("decoded", decode_ids(ids))


class Vocabulary:
    """A SentencePiece model that applies BPE merges itself; the library loads and normalises.

    Pieces are stored with a plain space in place of the library's whitespace marker.
    """

    def __init__(self, model_proto: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model_proto)
        self.ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        token_bytes = []
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                token_bytes.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[token_bytes[-1][0]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                token_bytes.append(processor.decode([token_id]).encode())
            else:
                self.ids[piece.replace(_SPACE_MARK, " ")] = token_id
                token_bytes.append(piece.replace(_SPACE_MARK, " ").encode())
        if len(self._byte_ids) != 256:
            raise ValueError("only vocabularies with byte fallback are supported")

        self._ranks = {
            piece: -processor.get_score(token_id)
            for piece, token_id in self.ids.items()
        }
        self._separable = _separable_bytes(self.ids)
        self._surfaces = pa.array(
            [*token_bytes, _REPLACEMENT_CHAR.encode()], pa.large_binary()
        )
        self._is_silent = np.array([not raw for raw in token_bytes])
        self._continues = self._flags(
            self._byte_ids[byte] for byte in range(0x80, 0xC0)
        )
        adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        prefixed_ids = (
            token_id
            for piece, token_id in self.ids.items()
            if adds_space and piece[0] == " "
        )
        self._opens_with_added_space = self._flags(prefixed_ids)
        self._short_words = MergeQueues(self.ids, self._ranks, self._byte_ids)
        self._long_words = MergeCache(self.merge)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model on the submitting machine, by default from ``TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def merge(self, word: str) -> list[int]:
        """Apply BPE merges to a normalised string and return its token ids.

        Each character starts as a symbol. A priority queue holds the adjacent pairs that form a
        piece, highest score first with ties going to the leftmost. Each merge pushes the two new
        neighbouring pairs onto the queue, and stale entries are skipped when popped.
        """
        get_rank, size = self._ranks.get, len(word)
        # A symbol that begins at i ends at end[i]; one that ends at i begins at start[i].
        end = [*range(1, size + 1), -1]
        start = list(range(-1, size))
        ranks = enumerate(map(get_rank, map(add, word, word[1:])))
        heap = [(rank, left, left + 2) for left, rank in ranks if rank is not None]
        heapify(heap)
        while heap:
            _, left, stop = heappop(heap)
            middle = end[left]
            if end[middle] != stop:
                continue
            end[left], end[middle], start[stop] = stop, size, left
            if left > 0 and (rank := get_rank(word[start[left] : stop])) is not None:
                heappush(heap, (rank, start[left], stop))
            if stop < size and (rank := get_rank(word[left : end[stop]])) is not None:
                heappush(heap, (rank, left, end[stop]))

        ids, left = [], 0
        while left < size:
            symbol, left = word[left : end[left]], end[left]
            if (token_id := self.ids.get(symbol)) is None:
                ids += map(self._byte_ids.get, symbol.encode())
            else:
                ids.append(token_id)
        return ids

    def merge_all(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Return the result of :meth:`merge` for each word, merging short words in a batch."""
        is_long = pc.utf8_length(words).to_numpy() >= _LONG_WORD_CHARACTERS
        short_ids = self._short_words.merge(words.filter(~is_long))
        long_ids = self._long_words.of(words.filter(is_long))
        indices = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        return pa.concat_arrays([short_ids, long_ids]).take(indices)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts, returning the pre-tokens and each text's offsets.

        Texts are split only at boundaries that no piece can span, so each distinct pre-token can
        be merged independently, and only once.
        """
        normalised = map(self._library.normalize, texts.to_pylist())
        encoded = [text.replace(_SPACE_MARK, " ").encode() for text in normalised]
        text_offsets = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(_byte_pairs(data))
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        return words, np.searchsorted(offsets, text_offsets)

    def encode(self, texts: pa.Array, add_begin: bool, add_end: bool) -> pa.ListArray:
        words, offsets = self.pre_tokens(texts)
        dict_encoded = words.dictionary_encode()
        ids_by_word = self.merge_all(dict_encoded.dictionary).take(dict_encoded.indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[offsets]
        offset_shifts = np.arange(len(offsets))
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self._library.bos_id())
            offsets += offset_shifts
        if add_end:
            ids = np.insert(ids, offsets[1:], self._library.eos_id())
            offsets += offset_shifts
        return to_list_array(pa.array(ids), offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        offsets = id_lists.offsets.to_numpy()
        vocab_size = len(self._is_silent)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._library.unk_id())
        non_empty_indices = np.flatnonzero(~self._is_silent[ids])
        ids = ids[non_empty_indices]
        bounds = np.searchsorted(non_empty_indices, offsets - offsets[0])
        # Control tokens decode to nothing, but a multi-byte character cannot span one.
        is_orphan_byte = self._continues[ids] & (
            np.diff(non_empty_indices, prepend=-1) > 1
        )
        token_bytes = to_list_array(
            self._surfaces.take(np.where(is_orphan_byte, vocab_size, ids)), bounds
        )
        joined = pc.binary_join(
            token_bytes, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        prefix_lengths = np.append(self._opens_with_added_space[ids], False)[
            bounds[:-1]
        ].tolist()
        return pa.array(
            [_decode_utf8(raw[n:]) for raw, n in zip(joined, prefix_lengths)],
            pa.string(),
        )

    def check(
        self,
        texts: pa.Array,
        ids: pa.ListArray,
        decoded: pa.Array,
        add_begin: bool,
        add_end: bool,
    ) -> None:
        """Raise ``ValueError`` if a batch's ids or decoded texts differ from the library's."""
        expected = self._library.encode_as_numpy(
            texts.to_pylist(), add_bos=add_begin, add_eos=add_end, num_threads=1
        )
        same_lengths = ids.value_lengths().to_pylist() == list(map(len, expected))
        if not (
            same_lengths and np.array_equal(ids.flatten(), np.concatenate(expected))
        ):
            raise ValueError(
                "ids differ from the library's: is this a plain BPE model?"
            )
        if decoded.to_pylist() != list(map(self._library.decode, expected)):
            raise ValueError("a decoded text differs from the library's")

    def _flags(self, token_ids) -> np.ndarray:
        return np.isin(np.arange(self._library.vocab_size()), list(token_ids))


class MergeCache(dict):
    """Cache of packed token ids keyed by UTF-8 word, cleared when it exceeds its memory limit."""

    def __init__(self, merge: Callable[[str], list[int]]):
        self._merge, self._bytes = merge, 0

    def __missing__(self, word: bytes) -> bytes:
        if self._bytes > _MEMO_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += _BYTES_PER_ENTRY + _BYTES_PER_CHARACTER * len(word)
        packed = self[word] = array("i", self._merge(word.decode())).tobytes()
        return packed

    def of(self, words: pa.Array) -> pa.LargeListArray:
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        packed = list(map(self.__getitem__, word_bytes))
        ids = np.frombuffer(b"".join(packed), np.intc)
        offsets = (
            sizes_to_offsets(np.fromiter(map(len, packed), np.int64)) // ids.itemsize
        )
        return pa.LargeListArray.from_arrays(offsets, ids)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _separable_bytes(pieces) -> np.ndarray:
    """Return a mask of byte pairs that are in no piece and whose second byte starts a character."""
    second_byte = np.arange(1 << 16) & 0xFF
    separable = (second_byte < 0x80) | (second_byte >= 0xC0)
    non_utf8_separator = b"\xff"
    piece_bytes = np.frombuffer(
        non_utf8_separator.join(piece.encode() for piece in pieces), np.uint8
    )
    separable[_byte_pairs(piece_bytes)] = False
    return separable


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
