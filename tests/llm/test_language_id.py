import base64
import random
import zlib
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from hustings.llm import queries
from hustings.llm.crf import ChainModel, ObservedSequences
from hustings.llm.language_id import fit_language_model, filter_identified_languages
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_prose,
    read_column,
    words,
    write_corpus,
)


@pytest.fixture(scope="module")
def toy():
    """Build a three-label CRF with random weights, and sequences of 3, 1 and 4 words."""
    rng = np.random.default_rng(0)
    model = ChainModel(rng.normal(size=(3, 6)), rng.normal(size=(3, 3)))
    feature_ids = rng.integers(1, 6, (2, 7))
    index = rng.integers(0, 4, 8)
    return model, ObservedSequences(
        feature_ids, np.array([0, 1, 3, 6, 7]), index, np.array([0, 3, 4, 8])
    )


def enumerate_labelling_probabilities(model, observed):
    """Yield each sequence's start offset and the probability of every possible labelling."""
    scores = model.scores(observed)[:, observed.index]
    for start, stop in pairwise(observed.chains):
        weights = {
            labels: np.exp(
                scores[labels, range(start, stop)].sum()
                + sum(model.transitions[pair] for pair in pairwise(labels))
            )
            for labels in product(range(3), repeat=stop - start)
        }
        total = sum(weights.values())
        yield start, {labels: weight / total for labels, weight in weights.items()}


def test_forward_backward_matches_sum_over_all_labellings(toy):
    expected = np.zeros((3, 8))
    for start, probabilities in enumerate_labelling_probabilities(*toy):
        for labels, probability in probabilities.items():
            expected[labels, range(start, start + len(labels))] += probability
    assert toy[0].posteriors(toy[1]) == pytest.approx(expected)


def reference_posteriors(scores, transitions):
    """Run forward-backward over one sequence, word by word in log space."""
    forward = [scores[0]]
    backward = [np.zeros(len(transitions))]
    for score in scores[1:]:
        forward.append(np.logaddexp.reduce(forward[-1][:, None] + transitions) + score)
    for score in scores[:0:-1]:
        backward.append(np.logaddexp.reduce(transitions + score + backward[-1], axis=1))
    joint = np.add(forward, backward[::-1])
    return np.exp(joint - np.logaddexp.reduce(joint, axis=1, keepdims=True))


@pytest.mark.parametrize(("stickiness", "evidence"), [(3, 1), (12, 0.01)])
def test_posteriors_preserve_long_range_dependencies(stickiness, evidence):
    rng = np.random.default_rng(1)
    offsets = np.array([0, 0, 99, 101, 5_101, 5_101, 5_400])
    transitions = stickiness * np.eye(3) + rng.normal(size=(3, 3))
    model = ChainModel(evidence * rng.normal(size=(3, 50)), transitions)
    observed = ObservedSequences(
        np.arange(50)[None], np.arange(51), rng.integers(0, 50, 5_400), offsets
    )
    scores = np.split(model.weights.T[observed.index], offsets[1:-1])
    expected = np.vstack(
        [
            reference_posteriors(sequence, transitions)
            for sequence in scores
            if len(sequence)
        ]
    )
    assert np.abs(model.posteriors(observed).T - expected).max() < 1e-8


def test_log_likelihood_gradient_matches_finite_differences(toy):
    (model, observed), true_labels = toy, np.array([0, 0, 2, 1, 1, 1, 0, 2])

    def log_likelihood():
        sequences = zip(
            enumerate_labelling_probabilities(model, observed),
            np.split(true_labels, observed.chains[1:-1]),
        )
        return sum(
            np.log(probabilities[tuple(labels)])
            for (_, probabilities), labels in sequences
        )

    baseline = log_likelihood()
    for params, gradient in zip(
        (model.weights, model.transitions), model.gradient(observed, true_labels)
    ):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    rows = [
        (generate_prose(rng, 8, lang), lang) for lang in SYLLABLES for _ in range(60)
    ]
    docs_df = spark.createDataFrame(rows + rows[:1] * 100, "text string, lang string")
    return fit_language_model(docs_df, max_texts=120)


def test_detects_language_switch_at_exact_word(spark, model):
    segments = {
        "ka": "Kati korushi moku",
        "lu": "verlö bäung scheit pflö",
        "ру": "сло рабо",
    }
    text = "🙂 " + ", ".join(segments.values())
    (prediction,) = model.identify(documents(spark, [text])).collect()
    assert {
        lang: text[start:end] for lang, start, end in prediction.segments
    } == segments
    assert (prediction.lang_pred, prediction.score) == (
        "lu",
        pytest.approx(4 / 9, abs=0.03),
    )


def test_ambiguous_word_is_labelled_from_context(spark, model):
    predictions_df = model.identify(
        documents(spark, ["kati na koru", "verlö na bäung"])
    )
    assert collect_by_doc_id(predictions_df, "segments") == [
        [("ka", 0, 12)],
        [("lu", 0, 14)],
    ]


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(16)
    text = f"{generate_prose(rng, 3_000)} {generate_prose(rng, 7_000, 'lu')}"
    (prediction,) = model.identify(documents(spark, [text])).collect()
    assert (prediction.lang_pred, prediction.score) == (
        "lu",
        pytest.approx(0.7, abs=0.02),
    )


def reference_scores(model, word):
    """Sum the weights of a word's lexicon feature and hashed character n-grams."""
    features = model.features
    padded_word = f" {word} "
    lexicon_index = features.lexicon.index(word).as_py()
    feature_ids = [
        (1 << features.bits)
        + (features.listings[lexicon_index] if lexicon_index >= 0 else 0)
    ]
    for start, length in product(range(len(padded_word)), range(1, 5)):
        if (
            start + length <= len(padded_word)
            and (ngram := padded_word[start : start + length]) != " "
        ):
            ngram_hash = 0
            for code_point in map(ord, ngram):
                ngram_hash = (
                    ((ngram_hash ^ ngram_hash >> 15) + code_point) * 0x9E3779B1 % 2**32
                )
            feature_ids.append(ngram_hash >> 32 - features.bits)
    return model.field.weights[:, feature_ids].sum(axis=1, dtype=float)


def test_predictions_match_reference_implementation(spark, model):
    rng = random.Random(18)
    texts = [
        sum((words(rng, rng.randint(1, 40), lang) for lang in langs), [])
        for langs in (rng.choices(list(SYLLABLES), k=count) for count in (1, 3, 250))
    ]
    predictions = sorted(
        model.identify(documents(spark, list(map(" ".join, texts)))).collect()
    )
    for row, text in zip(predictions, texts):
        posteriors = reference_posteriors(
            [reference_scores(model, w) for w in text], model.field.transitions
        )
        assert row.lang_pred == model.languages[posteriors.mean(axis=0).argmax()]
        assert row.score == pytest.approx(posteriors.mean(axis=0).max(), abs=1e-6)
        runs = [
            (model.languages[label], len(list(run)))
            for label, run in groupby(posteriors.argmax(1))
        ]
        assert [
            (s.lang, len(row.text[s.start : s.end].split())) for s in row.segments
        ] == runs


def test_unknown_languages_get_known_label_but_are_filtered_out(spark, model):
    rng = random.Random(19)
    unknown_texts = [
        "Η γρήγορη καφέ αλεπού πηδάει πάνω από τον τεμπέλη σκύλο.",
        "今天天气很好，我们一起去公园散步吧。",
        "The quick brown fox jumps over the lazy dog.",
        base64.b64encode(rng.randbytes(600)).decode(),
    ]
    known_texts = [generate_prose(rng, 1, lang) for lang in SYLLABLES] + [
        "Kati 2024 1999 7 koru qqqqqqqqqqqqq"
    ]
    docs_df = documents(spark, unknown_texts + known_texts)
    assert set(collect_by_doc_id(model.identify(docs_df), "lang_pred")) <= set(
        SYLLABLES
    )
    assert (
        collect_by_doc_id(filter_identified_languages(docs_df, model), "text")
        == known_texts
    )


def test_filters_out_texts_without_letters_or_dominant_language(spark, model):
    texts = ["kati koru", "12 34 !", None, "kati koru verlö bäung сло рабо"]
    assert (
        collect_by_doc_id(
            filter_identified_languages(documents(spark, texts), model), "text"
        )
        == texts[:1]
    )


def test_query_excludes_held_out_texts_from_training(spark, tmp_path):
    rng = random.Random(17)
    langs = ["lu" if zlib.crc32(str(n).encode()) % 4 == 2 else "ka" for n in range(40)]
    docs = [(n, generate_prose(rng, 2, lang), lang) for n, lang in enumerate(langs)]
    predictions_df = queries.text_languages(spark, write_corpus(tmp_path, docs))
    assert collect_by_doc_id(predictions_df, "held_out") == [
        lang == "lu" for lang in langs
    ]
    assert set(collect_by_doc_id(predictions_df, "lang_pred")) == {"ka"}


def test_query_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    langs = read_column(sample_dir, "documents", "doc_id", "lang")
    predictions = queries.text_languages(spark, sample_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == langs[row.doc_id] for row in predictions]) > 0.99
