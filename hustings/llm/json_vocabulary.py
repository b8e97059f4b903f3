"""Expose the pipeline stages of a ``tokenizer.json`` file that are needed to count tokens."""

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hustings.llm.batches import sizes_to_offsets
from hustings.llm.pieces import MergeCache

# Pre-tokens are never empty, so "" is a safe sentinel for a token the library has already encoded.
_FINISHED, _FINISHED_ID = "", -1


class JsonVocabulary:
    """The normaliser, pre-tokeniser and model defined by a ``tokenizers`` JSON file.

    ``ids`` maps tokens to ids, with end-of-word suffixes stripped so that keys match pre-tokens.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = self._library = Tokenizer.from_str(tokenizer_json)
        if getattr(tokenizer.model, "dropout", None):
            raise ValueError("a model with dropout gives no fixed counts")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        self.ids = {
            token.removesuffix(word_suffix): token_id
            for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
            if token.endswith(word_suffix)
        }
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added_raw = [
            token.content for token in added_tokens if not token.normalized
        ]
        self._added_normal = [
            self._normalised(token.content)
            for token in added_tokens
            if token.normalized
        ]
        self._memo = MergeCache(self.merge)

    @classmethod
    def load(cls, path: str) -> "JsonVocabulary":
        """Load the vocabulary from a local file on the submitting machine."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def merge(self, word: str) -> list[int]:
        if word == _FINISHED:
            return [_FINISHED_ID]
        return [token.id for token in self._library.model.tokenize(word)]

    def merge_all(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        return self._memo.of(words)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts, and each text's offsets into them."""
        words_by_text = list(map(self._split, texts.to_pylist()))
        words = pa.array(chain.from_iterable(words_by_text), pa.large_string())
        return words, sizes_to_offsets(list(map(len, words_by_text)))

    def _split(self, text: str) -> list[str]:
        normalised = self._normalised(text)
        # An added token changes how the surrounding text is split, by rules internal to the library.
        if _contains_any(text, self._added_raw) or _contains_any(
            normalised, self._added_normal
        ):
            return [_FINISHED] * len(
                self._library.encode(text, add_special_tokens=False)
            )
        if not normalised:
            return []
        pre_tokenizer = self._library.pre_tokenizer
        if pre_tokenizer is None:
            return [normalised]
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalised)]

    def _normalised(self, text: str) -> str:
        normaliser = self._library.normalizer
        return text if normaliser is None else normaliser.normalize_str(text)


def _contains_any(text: str, substrings: list[str]) -> bool:
    return any(substring in text for substring in substrings)
