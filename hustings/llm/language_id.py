"""Word-level and text-level language identification with a linear-chain conditional random field.

A word's features are its prefixes and suffixes of up to three letters, its character n-grams of up
to four, and the set of language lexicons that contain it. Learned transitions resolve ambiguous
words from their context while still allowing code-switching within a text.

The CRF always predicts one of its training languages, even for Greek or base64. Out-of-distribution
texts are detected separately, from the fraction of their character trigrams seen in training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    isnotnull,
    posexplode,
    struct,
    xxhash64,
)

from hustings.llm.batches import (
    SLICE_BYTES,
    add_model_columns,
    sizes_to_offsets,
    to_list_array,
    expand_group_indices,
)
from hustings.llm.crf import NO_FEATURE, ChainModel, ObservedSequences
from hustings.llm.documents import is_sample_candidate, text_hash
from hustings.llm.words import SPACE, TokenizedTexts, WordSplitter, code_points
from hustings.operators.ranking import top_k
from hustings.scratch import Workspace

UNDETERMINED = "und"

_SEGMENT_TYPE = "struct<lang: string, start: int, end: int>"
_OUTPUT_SCHEMA = f"lang_pred string, score double, familiarity double, segments array<{_SEGMENT_TYPE}>"
_LETTER = regex.compile(r"\p{L}")
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Maximum hashed features per language and in total. The total bounds the broadcast model's size.
_SLOTS, _ALL_SLOTS = 1 << 17, 1 << 23
_MAX_LANGUAGES = 2048
# A familiar trigram must occur in this many distinct texts, so one mislabelled text cannot add any.
_FAMILIAR_FROM, _TRIGRAM_BITS = 3, 22
_RUN_WORDS, _MEAN_STRETCH_WORDS = 64, 24
_TRAINING_CHAIN_WORDS, _BATCH_WORDS = 32, 8192


@dataclass(frozen=True)
class _FeatureExtractor:
    """Maps words to feature ids: ``2**bits`` hashed features, followed by the lexicon features."""

    bits: int
    lexicon: pa.StringArray
    # For each lexicon word, the 1-based id of the set of languages whose lexicons contain it.
    listings: np.ndarray

    def __len__(self) -> int:
        return (1 << self.bits) + 1 + int(self.listings.max(initial=0))

    def observe(
        self,
        vocabulary: pa.StringArray,
        word_ids: np.ndarray,
        sequence_offsets: np.ndarray,
    ) -> ObservedSequences:
        hashes, within_word, offsets = _hash_ngrams(vocabulary)
        feature_ids = np.where(
            within_word, hashes >> (32 - self.bits), NO_FEATURE
        ).astype(np.intp)
        # The leading-space unigram is uninformative, so reuse its slot for the lexicon feature.
        lexicon_idx = pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        feature_ids[0, offsets[:-1]] = (1 << self.bits) + np.append(self.listings, 0)[
            lexicon_idx
        ]
        return ObservedSequences(feature_ids, offsets, word_ids, sequence_offsets)


@dataclass(frozen=True)
class _Spelling:
    """A mask of known trigram hashes (``familiar``) and their baseline rate per language (``usual``)."""

    familiar: np.ndarray
    usual: np.ndarray

    @classmethod
    def learned(cls, chunks: pa.Table, languages: list[str]) -> "_Spelling":
        """Fit the trigram statistics. Baselines are leave-one-text-out, so they hold for new texts."""
        word_lists = chunks["words"].combine_chunks()
        chunk_idx, _ = expand_group_indices(word_lists.value_lengths().to_numpy())
        word_idx, trigrams = _hash_trigrams(word_lists.flatten())
        _, text_idx = np.unique(chunks["draw"].to_numpy(), return_inverse=True)
        unique_pairs = np.unique(
            text_idx[chunk_idx[word_idx]] << _TRIGRAM_BITS | trigrams
        )
        doc_freq = np.bincount(
            unique_pairs % (1 << _TRIGRAM_BITS), minlength=1 << _TRIGRAM_BITS
        )
        known_rates = _group_means(
            doc_freq[trigrams] > _FAMILIAR_FROM, word_idx, len(chunk_idx)
        )
        language_ids = pc.index_in(chunks["lang"], pa.array(languages)).to_numpy()[
            chunk_idx
        ]
        return cls(
            doc_freq >= _FAMILIAR_FROM,
            _group_means(known_rates, language_ids, len(languages)),
        )

    def familiarity(
        self, words: TokenizedTexts, language_ids: np.ndarray
    ) -> np.ndarray:
        """Return each text's known-trigram rate relative to its language's baseline, capped at 1.

        Words are weighted equally regardless of length. Numeric tokens are ignored.
        """
        word_idx, trigrams = _hash_trigrams(words.distinct)
        known_rates = _group_means(
            self.familiar[trigrams], word_idx, len(words.distinct)
        )[words.index]
        non_numeric = ~pc.utf8_is_numeric(words.distinct).to_numpy(
            zero_copy_only=False
        )[words.index]
        text_idx = np.repeat(np.arange(len(language_ids)), np.diff(words.bounds))
        observed = _group_means(
            known_rates[non_numeric], text_idx[non_numeric], len(language_ids)
        )
        baseline = self.usual[language_ids]
        return np.divide(
            observed, baseline, out=np.ones_like(observed), where=observed < baseline
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    features: _FeatureExtractor
    field: ChainModel
    spelling: _Spelling

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``familiarity`` and ``segments`` columns for each text.

        The score is the expected fraction of words in the predicted language. The prediction is the
        language with the highest fraction, with ties broken by language order. A segment is a run
        of words with the same most likely ``lang``, from ``start`` to ``end`` in code points. Each
        text is decoded as one sequence regardless of length. Familiarity is the fraction of its
        trigrams seen in training relative to the language's baseline, capped at 1. It is also 1 if
        the language had too little training data.

        Null texts and texts without letters get ``und``, 0 for both metrics and no segments. Only
        the text is read and there is no shuffle; the package's rules for malformed rows apply.
        """
        tokenize = WordSplitter()
        features = self.features
        crf = self.field
        spelling = self.spelling
        num_languages = len(self.languages)
        label_names = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(batch: pa.Array) -> list[pa.Array]:
            words = tokenize(
                [text if _LETTER.search(text) else "" for text in batch.to_pylist()]
            )
            word_counts = np.diff(words.bounds)
            posteriors = crf.posteriors(
                features.observe(words.distinct, words.index, words.bounds)
            )
            non_empty = np.flatnonzero(word_counts)
            scores = np.zeros((num_languages, len(word_counts)))
            scores[:, non_empty] = (
                np.add.reduceat(posteriors, words.bounds[non_empty], 1)
                / word_counts[non_empty]
            )
            # Round off floating-point noise, which depends on the other texts in the batch.
            scores = scores.round(9)
            predictions = label_names.take(
                np.where(word_counts > 0, scores.argmax(0), num_languages)
            )
            familiarity = spelling.familiarity(words, scores.argmax(0)) * (
                word_counts > 0
            )
            segments = _segments(words, posteriors.argmax(0), label_names)
            return [
                predictions,
                pa.array(scores.max(0)),
                pa.array(familiarity),
                segments,
            ]

        return add_model_columns(
            docs,
            predict_batch,
            _OUTPUT_SCHEMA,
            4 * SLICE_BYTES // max(num_languages, 4),
        )


def fit_language_model(
    docs: DataFrame,
    max_texts: int = 4_000,
    max_words: int = 240_000,
    lexicon_sample_words: int = 1_000_000,
) -> LanguageModel:
    """Fit a model on the texts that contain a letter and have a non-null ``lang``.

    Training uses a hash-based sample of at most ``max_texts`` distinct texts, stratified equally by
    language. About ``lexicon_sample_words`` words are sampled from across those texts, and words in
    at least three chunks form the lexicons. About ``max_words`` of the sampled words train the CRF.
    Labels are per text rather than per word, so spans from different languages are spliced into
    synthetic code-switched sequences. More than 2,048 distinct labels raise ``ValueError``.

    Duplicate texts count once per label. With no training data, the only language is ``und``, which
    then scores 1 for any text that contains a letter.
    """
    labelled_df = docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}")).select(
        col("lang").cast("string"), text_hash().alias("draw"), "text"
    )
    with Workspace(docs.sparkSession, "languages") as workspace:
        text_keys_df = workspace.save(labelled_df.select("lang", "draw").distinct())
        labels = text_keys_df.select("lang").distinct().take(_MAX_LANGUAGES + 1)
        if len(labels) > _MAX_LANGUAGES:
            raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
        languages = sorted(row.lang for row in labels) or [UNDETERMINED]

        def limit_per_language(df: DataFrame, total: int, *order_by) -> DataFrame:
            quota = max(total // len(languages), 1)
            return top_k(df, ["lang"], order_by, quota, "place").drop("place")

        def sample_per_language(df: DataFrame, total: int, hash_col: str) -> DataFrame:
            with_counts_df = df.join(broadcast(df.groupBy("lang").count()), "lang")
            is_candidate = is_sample_candidate(
                col(hash_col), total // len(languages), col("count")
            )
            return limit_per_language(
                with_counts_df.filter(is_candidate).drop("count"), total, hash_col
            )

        sampled_keys_df = broadcast(
            sample_per_language(text_keys_df, max_texts, "draw")
        )
        chunks_df = workspace.save(
            _split_into_word_chunks(
                labelled_df.join(sampled_keys_df, ["lang", "draw"]).distinct()
            )
        )
        train_chunks = sample_per_language(
            chunks_df, max_words // _RUN_WORDS, "run"
        ).toArrow()
        lexicon_chunks_df = sample_per_language(
            chunks_df, lexicon_sample_words // _RUN_WORDS, "run"
        )
        words_df = lexicon_chunks_df.select(
            "lang", explode(array_distinct("words")).alias("word")
        )
        lexicon_rows = (
            words_df.groupBy("lang", "word").count().filter("count > 2").collect()
        )

    features = _build_feature_extractor(lexicon_rows, len(languages))
    batches = _build_mixed_language_batches(train_chunks, languages, features)
    crf = ChainModel.fit(batches, len(languages), len(features))
    return LanguageModel(
        languages, features, crf, _Spelling.learned(train_chunks, languages)
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiarity: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs`` that meet the score and familiarity thresholds, unchanged."""
    predictions_df = model.identify(docs.select("text", struct("*").alias("row")))
    meets_thresholds = (col("score") >= min_score) & (
        col("familiarity") >= min_familiarity
    )
    return predictions_df.filter(meets_thresholds).select("row.*")


def _hash_ngrams(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram hashes and a within-word mask, both by length and position, and word offsets.

    Words are padded with a space at each end, so an n-gram with a space is a prefix or a suffix.
    """
    offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    padded = (
        " ".join(["", *words.to_numpy(zero_copy_only=False)]) + " " * _MAX_NGRAM_LENGTH
    )
    codes, size = code_points(padded), offsets[-1]
    hashes = [np.zeros(size, np.uint32)]
    within_word = [np.ones(size, bool)]
    for shift in range(_MAX_NGRAM_LENGTH):
        last_codes = codes[shift : shift + size]
        hashes.append(((hashes[-1] ^ hashes[-1] >> 15) + last_codes) * _HASH_MULTIPLIER)
        within_word.append(within_word[-1] & ((last_codes != SPACE) | (shift == 0)))
    return np.array(hashes[1:]), np.array(within_word[:-1]), offsets


def _hash_trigrams(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every trigram."""
    hashes, within_word, offsets = _hash_ngrams(words)
    word_idx = np.repeat(np.arange(len(words)), np.diff(offsets))
    return word_idx[within_word[2]], hashes[2][within_word[2]] >> (32 - _TRIGRAM_BITS)


def _group_means(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, num_groups) / np.maximum(
        np.bincount(group_ids, minlength=num_groups), 1
    )


def _split_into_word_chunks(texts: DataFrame) -> DataFrame:
    """Split each text into consecutive chunks of ``words``, each with a sampling hash in ``run``."""
    tokenize = WordSplitter()

    def tokenize_and_chunk(batch: pa.Array) -> list[pa.Array]:
        words = tokenize(batch.to_pylist())
        chunk_offsets = _balanced_sequence_offsets(np.diff(words.bounds), _RUN_WORDS)
        chunks = to_list_array(words.distinct.take(words.index), chunk_offsets)
        return [to_list_array(chunks, np.searchsorted(chunk_offsets, words.bounds))]

    return (
        add_model_columns(texts, tokenize_and_chunk, "runs array<array<string>>")
        .select("lang", "draw", posexplode("runs").alias("run", "words"))
        .withColumn("run", xxhash64("draw", "run"))
    )


def _build_feature_extractor(
    lexicon_rows: list, num_languages: int
) -> _FeatureExtractor:
    langs_by_word = {}
    for lang, word, _ in sorted(lexicon_rows):
        langs_by_word[word] = (*langs_by_word.get(word, ()), lang)
    lang_set_ids = {
        langs: i for i, langs in enumerate(sorted(set(langs_by_word.values())), start=1)
    }
    word_lang_set_ids = np.array(
        [lang_set_ids[langs] for langs in langs_by_word.values()], np.intp
    )
    bits = min(_SLOTS, _ALL_SLOTS // num_languages).bit_length() - 1
    return _FeatureExtractor(
        bits, pa.array(list(langs_by_word), pa.string()), word_lang_set_ids
    )


def _build_mixed_language_batches(
    chunks: pa.Table, languages: list[str], features: _FeatureExtractor
) -> list[tuple[ObservedSequences, np.ndarray]]:
    """Build training batches by shuffling random-length spans of each language's words together."""
    chunks = chunks.sort_by([("lang", "ascending"), ("run", "ascending")])
    word_lists = chunks["words"].combine_chunks()
    chunk_labels = pc.index_in(chunks["lang"], pa.array(languages)).to_numpy()
    words = word_lists.flatten()
    labels = np.repeat(chunk_labels, word_lists.value_lengths().to_numpy())

    rng = np.random.default_rng(0)
    is_span_start = rng.random(len(labels)) < 1 / _MEAN_STRETCH_WORDS
    is_span_start |= np.diff(labels, prepend=-1) != 0
    order = np.argsort(
        rng.random(len(labels) + 1)[np.cumsum(is_span_start)], kind="stable"
    )
    batches = []
    for start in range(0, len(order), _BATCH_WORDS):
        indices = order[start : start + _BATCH_WORDS]
        encoded = words.take(indices).dictionary_encode()
        sequence_offsets = _balanced_sequence_offsets(
            np.array([len(indices)]), _TRAINING_CHAIN_WORDS
        )
        observed = features.observe(
            encoded.dictionary, encoded.indices.to_numpy(), sequence_offsets
        )
        batches.append((observed, labels[indices]))
    return batches


def _balanced_sequence_offsets(sizes: np.ndarray, max_length: int) -> np.ndarray:
    """Return offsets that split texts of the given sizes into sequences of near-equal length."""
    sequence_counts = -(-sizes // max_length)
    text_offsets = sizes_to_offsets(sizes)
    text_idx, position = expand_group_indices(sequence_counts)
    return np.append(
        text_offsets[text_idx]
        + position * sizes[text_idx] // sequence_counts[text_idx],
        text_offsets[-1],
    )


def _segments(
    words: TokenizedTexts, labels: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.bounds)
    first_word = boundaries[:-1]
    last_word = boundaries[1:] - 1
    fields = [
        label_names.take(labels[first_word]),
        words.starts[first_word],
        words.ends[last_word],
    ]
    segments = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return to_list_array(segments, np.searchsorted(boundaries, words.bounds))
