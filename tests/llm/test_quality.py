import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from hustings.llm import queries
from hustings.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    text_statistics,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_prose,
    read_column,
    write_corpus,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def generate_mixed_quality_texts(count):
    """Generate clean prose at even indices and synthetically corrupted prose at odd indices."""
    rng = random.Random(13)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:5] * 60,
    ]
    texts = [generate_prose(rng, rng.randint(2, 9)) for _ in range(count)]
    return [
        rng.choice(corruptions)(text) if i % 2 else text for i, text in enumerate(texts)
    ]


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(spark, ["Go go go!\n\nA #1.\nA #1.", ""])
    stats, empty_stats = collect_by_doc_id(
        docs.withColumn("found", text_statistics(col("text"))), "found"
    )
    assert stats.asDict() == {
        "words": 7,
        "chars_per_word": 22 / 7,
        "words_per_line": 7 / 3,
        "capitals": 3 / 22,
        "digits": 2 / 22,
        "stops": 2 / 22,
        "exclamations": 1 / 22,
        "symbols": 2 / 22,
        "short_words": 5 / 7,
        "echoed_words": 0,
        "repeated_words": 2 / 7,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert set(empty_stats) == {0}


def test_score_sums_matching_rule_weights_in_single_scan(spark, capsys):
    multi_word = Condition("words", ">", 1.5)
    mostly_uppercase = Condition("capitals", ">", 0.5)
    scored = RuleEnsemble(
        -1.0, {(multi_word,): 3.0, (multi_word, mostly_uppercase): -5.0}
    ).score(documents(spark, ["ONE", "one two", "ONE TWO"]))
    assert collect_by_doc_id(scored, "score") == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in (-1, 2, -3)]
    )
    scored.filter("score > 0.3").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and "EvalPython" not in plan
        and plan.count(r"\p{Ll}") == 1
    )


def test_fit_on_bounded_sample_yields_sparse_model_that_generalises(spark):
    docs = documents(spark, generate_mixed_quality_texts(600))
    edge_case_labels = [(None, 1), (0, None), (2, 7), (9_999, 0), (4, 1)]
    labels = spark.createDataFrame(
        [*((n, 1 - n % 2) for n in range(400)), *edge_case_labels], LABELS_SCHEMA
    )
    ensemble = fit_rule_ensemble(docs, labels, max_examples=200)
    assert 0 < len(ensemble.weights) < 40 and " if text." in str(ensemble)
    scores = collect_by_doc_id(ensemble.score(docs), "score")
    assert (
        np.mean([(score > 0.5) == (n % 2 == 0) for n, score in enumerate(scores)][400:])
        > 0.97
    )
    assert ensemble == fit_rule_ensemble(
        docs.repartition(3), labels.repartition(2), max_examples=200
    )


def test_scores_match_logistic_model_with_lasso_optimal_weights(spark):
    docs = documents(spark, generate_mixed_quality_texts(400))
    rng = random.Random(14)
    penalty = 0.01
    targets = np.array([(n % 2 == 0) != (rng.random() < 0.15) for n in range(400)], int)
    labels = spark.createDataFrame(list(enumerate(targets.tolist())), LABELS_SCHEMA)
    ensemble = fit_rule_ensemble(docs, labels, trees=4, depth=2, penalty=penalty)
    doc_stats = collect_by_doc_id(
        docs.withColumn("found", text_statistics(col("text"))), "found"
    )

    def matches_rule(rule, stats):
        return all(
            (stats[c.statistic] > c.bound) == (c.comparison == ">") for c in rule
        )

    design_matrix = np.array(
        [
            [matches_rule(rule, stats) for rule in ensemble.weights]
            for stats in doc_stats
        ]
    )
    weights = np.array(list(ensemble.weights.values()))
    scores = 1 / (1 + np.exp(-ensemble.intercept - design_matrix @ weights))
    assert collect_by_doc_id(ensemble.score(docs), "score") == pytest.approx(scores)
    # At the optimum, the log-likelihood gradient equals the L1 penalty gradient for each weight.
    assert (targets - scores) @ design_matrix / 400 == pytest.approx(
        penalty * np.sign(weights), abs=1e-3
    )
    assert (targets - scores).mean() == pytest.approx(0, abs=1e-3) and len(weights) > 0


def test_single_class_labels_yield_smoothed_prior(spark):
    docs = documents(spark, generate_mixed_quality_texts(4))
    ensemble = fit_rule_ensemble(
        docs, spark.createDataFrame([(0, 1), (1, 1)], LABELS_SCHEMA)
    )
    assert collect_by_doc_id(ensemble.score(docs), "score") == pytest.approx([0.75] * 4)


def test_query_excludes_held_out_labels_from_training(spark, tmp_path):
    held_out = [n for n in range(100) if zlib.crc32(str(n).encode()) % 5 == 0]
    docs = [(n, text, None) for n, text in enumerate(generate_mixed_quality_texts(100))]
    data_dir = write_corpus(tmp_path, docs, labels=[(n, 1 - n % 2) for n in held_out])
    expected = [(n, n in held_out, 0.5, 1) for n in range(100)]
    assert collect_sorted_rows(queries.quality_scores(spark, data_dir)) == expected


def test_query_has_high_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = read_column(sample_dir, "labels", "doc_id", "quality")
    predictions = queries.quality_scores(spark, sample_dir).filter("held_out").collect()
    correct = [
        row.predicted == labels[row.doc_id]
        for row in predictions
        if row.doc_id in labels
    ]
    assert np.mean(correct) > 0.96
