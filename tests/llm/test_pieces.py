import os
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hustings.llm import pieces, queries
from hustings.llm.agendas import MergeQueues
from hustings.llm.token_counts import count_tokens, find_single_token_pieces
from tests.llm.corpora import collect_by_doc_id, documents, read_column
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two   spaces  ",
    " " * 70 + "indented\n\ttabbed\r\n",
    "<s> and </s> and <unk> and <0x41>",
    "▁ a literal▁mark ▁▁",
    "aaaaaaaaaaaaaaaaaaaaaaa ================ 1234567890",
    "naïve Ünïcödé 日本語のテキスト 🙂🏳️‍🌈 \x00﻿�",
]
many_examples = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load()


@many_examples
@given(
    st.lists(st.text() | st.text("the in▁\n.=é日🙂"), min_size=1),
    st.booleans(),
    st.booleans(),
)
def test_encode_matches_sentencepiece(vocabulary, library, texts, add_bos, add_eos):
    actual = vocabulary.encode(pa.array(texts), add_bos, add_eos).to_pylist()
    assert actual == library.encode(texts, add_bos=add_bos, add_eos=add_eos)


@many_examples
@given(
    st.lists(st.lists(st.integers(0, 31_999) | st.integers(0, 270) | st.integers(0, 2)))
)
def test_decode_matches_sentencepiece(vocabulary, library, id_lists):
    # Byte tokens of one multi-byte character: complete, truncated, and split by a BOS id.
    id_lists = [*id_lists, [229, 153, 132], [229, 153, 264], [229, 1, 153, 132]]
    actual = vocabulary.decode(
        pa.array([[5], *id_lists], pa.list_(pa.int32()))[1:]
    ).to_pylist()
    assert actual == list(map(library.decode, id_lists))


@many_examples
@given(
    st.lists(
        st.text() | st.text("a=") | st.text("the inrs日🙂", min_size=55, max_size=70)
    )
)
def test_batch_merge_matches_per_word_merge(vocabulary, words):
    batch_merged = vocabulary.merge_all(pa.array(words, pa.large_string())).to_pylist()
    assert batch_merged == list(map(vocabulary.merge, words))


def test_batch_merge_matches_per_word_merge_for_all_pieces_and_space_runs(vocabulary):
    words = [*vocabulary.ids, *(" " * size for size in range(130))]
    batch_merged = vocabulary.merge_all(pa.array(words, pa.large_string())).to_pylist()
    assert batch_merged == list(map(vocabulary.merge, words))


def test_merge_breaks_ties_leftmost_and_allows_out_of_vocabulary_characters_in_pieces():
    ids = {"a": 300, "b": 301, "ab": 302, "ba": 303, "bé": 304}
    merge_queues = MergeQueues(
        ids, dict.fromkeys(ids, 1.0), {byte: byte for byte in range(256)}
    )
    merged = merge_queues.merge(
        pa.array(["aba", "bab", "bé", "abé", "?"], pa.large_string())
    )
    assert merged.to_pylist() == [
        [302, 300],
        [303, 301],
        [304],
        [302, 0xC3, 0xA9],
        [0x3F],
    ]


def test_edge_case_texts_round_trip_through_token_ids(spark, library):
    encoded_df = pieces.encode(
        documents(spark, EDGE_CASE_TEXTS), add_begin=True, check=False
    )
    assert collect_by_doc_id(encoded_df, "ids") == library.encode(
        EDGE_CASE_TEXTS, add_bos=True, add_eos=True
    )
    decoded_df = pieces.decode(encoded_df.select("doc_id", "ids"))
    assert collect_by_doc_id(decoded_df, "decoded") == [
        text.replace("▁", " ") for text in EDGE_CASE_TEXTS
    ]


def test_decode_handles_null_and_unknown_ids(spark):
    rows = [(0, None), (1, []), (2, [None, 264]), (3, [-1]), (4, [2**40])]
    decoded_df = pieces.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<long>")
    )
    assert collect_by_doc_id(decoded_df, "decoded") == ["", "", "a", " ⁇ ", " ⁇ "]


def test_check_raises_on_id_or_text_mismatch(vocabulary):
    texts = pa.array(["a test"])
    ids = vocabulary.encode(texts, False, False)
    with pytest.raises(ValueError, match="ids differ"):
        vocabulary.check(texts, pa.array([[264]]), texts, False, False)
    with pytest.raises(ValueError, match="decoded text differs"):
        vocabulary.check(texts, ids, pa.array(["a text"]), False, False)


def test_token_counts_match_sentencepiece_and_common_words_use_fast_path(
    spark, library
):
    texts = [*EDGE_CASE_TEXTS, "the house and the tree", "the xqzjv"]
    counts_df = count_tokens(documents(spark, texts))
    assert collect_by_doc_id(counts_df, "n_tokens") == list(
        map(len, library.encode(texts))
    )
    assert collect_by_doc_id(counts_df, "n_whole")[-2] == 5


def test_single_token_pieces_exclude_pieces_unreachable_by_merges(library):
    vocabulary = pieces.Vocabulary.load()
    vocabulary.ids[" xqzjv"] = 32_000
    single_token_pieces = find_single_token_pieces(vocabulary)
    assert " the" in single_token_pieces and " xqzjv" not in single_token_pieces
    words = [
        piece[1:] for piece in single_token_pieces if piece[0] == " " and piece[1:]
    ]
    assert {len(ids) for ids in library.encode(words)} == {1}


def test_queries_match_sentencepiece_on_sample_corpus(spark, sample_dir, library):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    expected_round_trips, expected_counts = [], []
    for doc_id, text in read_column(sample_dir, "documents", "doc_id", "text").items():
        ids = library.encode(text, add_eos=True)
        ids_text = " ".join(map(str, ids))
        expected_round_trips.append(
            (doc_id, len(ids), digest(ids_text), digest(library.decode(ids)))
        )
        expected_counts.append(
            (doc_id, len(text.encode()), len(ids) - 1, len(ids) - 1 > 4096)
        )
    assert collect_sorted_rows(queries.piece_round_trip(spark, sample_dir)) == sorted(
        expected_round_trips
    )
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == sorted(
        expected_counts
    )
