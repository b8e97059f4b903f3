"""Exact token counting that skips BPE merges for words known to encode as a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hustings.llm.batches import add_model_columns, sizes_to_offsets
from hustings.llm.json_vocabulary import JsonVocabulary
from hustings.llm.pieces import Vocabulary


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, excluding BOS and EOS, and ``n_whole``, those counted by the fast path.

    Pre-tokens in :func:`find_single_token_pieces` count as one token, and only the rest are merged.
    The model is a SentencePiece file or a ``.json`` file from the tokenizers library. Special token
    strings follow each library's behavior: ordinary text for SentencePiece, and a single token for
    tokenizers, in which case that library counts the text. No truncation or padding is applied.

    A null or empty text has no tokens. Rows are processed independently, without a shuffle; the
    package's edge-case rules apply.
    """
    vocabulary_cls = JsonVocabulary if str(model_path).endswith(".json") else Vocabulary
    vocabulary = vocabulary_cls.load(model_path)
    single_token_pieces = pa.array(
        find_single_token_pieces(vocabulary), pa.large_string()
    )

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        words, bounds = vocabulary.pre_tokens(texts)
        encoded = words.dictionary_encode()
        is_single_token = pc.is_in(encoded.dictionary, single_token_pieces).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(is_single_token), np.int64)
        token_counts[~is_single_token] = vocabulary.merge_all(
            encoded.dictionary.filter(~is_single_token)
        ).value_lengths()
        idx = encoded.indices.to_numpy()
        return [
            pa.array(np.diff(sizes_to_offsets(counts[idx])[bounds]))
            for counts in (token_counts, is_single_token)
        ]

    return add_model_columns(docs, count_batch, "n_tokens long, n_whole long")


def find_single_token_pieces(vocabulary: Vocabulary | JsonVocabulary) -> list[str]:
    """Return the pieces that encode on their own as a single token, verified by merging each one.

    Vocabulary membership is not enough: a higher-priority pair inside a piece may merge first and
    leave symbols that cannot be merged further.
    """
    return [
        piece
        for piece, token_id in vocabulary.ids.items()
        if vocabulary.merge(piece) == [token_id]
    ]
