"""Tokenize batches of texts into flat arrays of words."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from hustings.llm.batches import sizes_to_offsets

SPACE = ord(" ")


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    Word ``i`` is ``distinct[index[i]]``. Text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    distinct: pa.StringArray
    index: np.ndarray
    bounds: np.ndarray
    # Code point offsets of each word within its text. End offsets are exclusive.
    starts: np.ndarray
    ends: np.ndarray

    def of_text(self, text_index: int) -> list[str]:
        return self.distinct.take(
            self.index[self.bounds[text_index] : self.bounds[text_index + 1]]
        ).to_pylist()


class WordSplitter:
    """Splits texts into lowercased runs of Unicode letters, marks and numbers."""

    def __init__(self):
        # The dotted capital I is the only character that gets longer when lowercased.
        all_chars = decode_code_points(np.arange(sys.maxunicode + 1)).replace("İ", "i")
        lowercase_codes = code_points(all_chars.lower())
        self._folded = np.full_like(lowercase_codes, SPACE)
        for run in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
            self._folded[run.start() : run.end()] = lowercase_codes[
                run.start() : run.end()
            ]

    def __reduce__(self):
        return WordSplitter, ()

    def __call__(self, texts: list[str]) -> TokenizedTexts:
        normalized = self._folded.take(code_points(" ".join(texts)))
        word_boundaries = np.flatnonzero(
            np.diff(normalized != SPACE, prepend=False, append=False)
        )
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
        words = pc.ascii_split_whitespace(
            pa.array([decode_code_points(normalized).strip()])
        ).flatten()
        encoded = words[: len(starts)].dictionary_encode()
        index = encoded.indices.to_numpy()
        return TokenizedTexts(
            encoded.dictionary,
            index,
            bounds,
            starts - base_offsets,
            ends - base_offsets,
        )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def decode_code_points(codes: np.ndarray) -> str:
    return (
        codes.astype("<u4", copy=False).tobytes().decode("utf-32-le", "surrogatepass")
    )


def shingles(words: list, length: int):
    """Return n-grams of ``length`` words as tuples. A shorter, non-empty list yields one tuple."""
    return zip(*(words[offset:] for offset in range(min(length, len(words)))))
