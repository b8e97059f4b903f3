import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, greatest, least, split

from hustings.learning import topics
from hustings.learning.camps import cluster_authors
from hustings.learning.classifier import SentimentModel
from hustings.learning.regression import fit_logistic
from hustings.plans import modelling
from hustings.queries import models
from hustings.queries.approval_sql import COMPLETE_OPINIONS, WEEKLY_APPROVAL
from hustings.queries.scoring_sql import with_scores
from hustings.sinks.versioned import read_report
from hustings.sources.tables import Tables
from tests.support import assert_same_rows, post, collect_sorted_rows, run_sql

TRAINING_EXAMPLES = [
    ("so good", "Positive"),
    ("so bad", "Negative"),
    ("not good", "Negative"),
    ("a table", "Neutral"),
]
TOPIC_WORDS = [
    ["tax", "budget", "wages"],
    ["clinic", "nurses", "ward"],
    ["rail", "buses", "fares"],
    ["farm", "grain", "dairy"],
    ["court", "jury", "bail"],
]


@pytest.mark.parametrize(
    ("folder", "margin"), [("sample_dir", 0.08), ("larger_sample_dir", 0.2)]
)
def test_classifier_beats_majority_baseline_on_test_set(
    spark, request, tmp_path, folder, margin
):
    tables = Tables(spark, request.getfixturevalue(folder))
    results = collect_sorted_rows(modelling.train_and_test(tables, str(tmp_path)))
    accuracy = np.mean([label == predicted for _, label, predicted in results])
    baseline = max(Counter(label for _, label, _ in results).values()) / len(results)
    assert accuracy >= baseline + margin
    assert read_report(spark, f"{tmp_path}/accuracy").first().accuracy == pytest.approx(
        accuracy
    )
    confusion = read_report(spark, f"{tmp_path}/confusion")
    assert sum(row.posts for row in confusion.collect()) == len(results)


def test_held_out_rows_do_not_leak_into_training(make_tables, tmp_path):
    training = [(5 * n + 1, *TRAINING_EXAMPLES[n % 4]) for n in range(8)]
    mislabelled = [(5 * n, "so good", "Negative") for n in range(50)]
    tables = make_tables(labelled_posts=training + mislabelled)
    predictions = modelling.train_and_test(tables, str(tmp_path))
    assert [row.pred_label for row in predictions.collect()] == ["Positive"] * 50


def test_classify_store_labels_posts_and_reports_approval(spark, make_tables, tmp_path):
    texts = {"GOOD": 3, "isn't good": 1, "table": 50, "": 0, "unheard": 0, None: 70}
    tables = make_tables(
        labelled_posts=[(n, *TRAINING_EXAMPLES[n % 4]) for n in range(20)],
        stored_posts=[
            post(pk=str(text), text=text, votes=votes) for text, votes in texts.items()
        ],
    )
    assert dict(
        collect_sorted_rows(
            modelling.classify_store(tables, tables.stored_posts, str(tmp_path))
        )
    ) == {
        "GOOD": "Positive",
        "isn't good": "Negative",
        "table": "Neutral",
        "": "Negative",
        "unheard": "Negative",
        "None": None,
    }
    assert read_report(spark, f"{tmp_path}/approval").first().approval == 0.75


@pytest.mark.parametrize(
    ("folder", "share"), [("sample_dir", 0.6), ("larger_sample_dir", 0.68)]
)
def test_predicted_labels_agree_with_stored_polarity(spark, request, folder, share):
    sample_dir = request.getfixturevalue(folder)
    labels = dict(collect_sorted_rows(models.model_based_approval(spark, sample_dir)))
    sql = (
        "SELECT pk, polarity FROM stored_posts WHERE text IS NOT NULL AND polarity <> 0"
    )
    stored = collect_sorted_rows(run_sql(sql, sample_dir))
    non_neutral = [
        (labels[pk], polarity) for pk, polarity in stored if labels[pk] != "Neutral"
    ]
    agreements = [
        (label == "Positive") == (polarity > 0) for label, polarity in non_neutral
    ]
    assert len(agreements) >= len(stored) / 2 and np.mean(agreements) >= share


def test_predict_raises_for_untrained_model(spark, make_tables, tmp_path):
    with pytest.raises(ValueError, match="not been trained"):
        SentimentModel(spark, str(tmp_path)).predict(make_tables().stored_posts, ["pk"])


def test_calibration_curve_minimizes_regularized_log_loss(spark, awkward_dir):
    non_neutral = "SELECT * FROM labelled_posts WHERE label IN ('Positive', 'Negative')"
    sql = f"SELECT polarity, label = 'Positive' FROM ({with_scores(non_neutral, 'row_ord')})"
    x, y = np.array(collect_sorted_rows(run_sql(sql, awkward_dir))).T
    tenths, probs, train_sizes = np.array(
        collect_sorted_rows(models.calibrate_polarity(spark, awkward_dir))
    ).T
    assert list(tenths) == list(range(-10, 11)) and set(train_sizes) == {len(x)}
    slope, intercept = np.polyfit(tenths / 10, np.log(probs / (1 - probs)), 1)
    errors = 1 / (1 + np.exp(-intercept - slope * x)) - y
    assert [errors.sum() + intercept, errors @ x + slope] == pytest.approx(
        [0, 0], abs=1e-9
    )


@pytest.mark.parametrize("posts", [1.0, 1e11])
@pytest.mark.parametrize("score", [0.9, 0.0001])
def test_logistic_fit_converges_on_perfectly_separated_labels(posts, score):
    scores = np.array([-score, score])
    positives = np.array([0, posts])
    intercept, slope = fit_logistic(scores, positives, np.full(2, posts))
    assert intercept == pytest.approx(0, abs=1e-5)
    assert slope == pytest.approx(
        2 * posts * score / (1 + np.exp(slope * score)), rel=1e-5
    )


def test_calibrated_probability_is_one_half_without_labels(spark, empty_dir):
    actual = collect_sorted_rows(models.calibrate_polarity(spark, empty_dir))
    assert actual == [(tenths, 0.5, 0) for tenths in range(-10, 11)]


def test_forecast_matches_ridge_fit_on_weeks_before_cutoff(spark, awkward_dir):
    approval = {
        (candidate, week): value
        for candidate, week, value, votes in collect_sorted_rows(
            run_sql(WEEKLY_APPROVAL, awkward_dir)
        )
        if votes > 0 and 0 <= value <= 1
    }
    week, cutoff = timedelta(7), date(2024, 12, 1)
    features = {
        (candidate, prev_week + week): [1, value, approval[candidate, prev_week - week]]
        for (candidate, prev_week), value in approval.items()
        if (candidate, prev_week - week) in approval
    }
    train_keys = [key for key in features if key in approval and key[1] < cutoff]
    design = np.vstack([[features[key] for key in train_keys], 0.1 * np.eye(3)])
    coefs = np.linalg.lstsq(design, [approval[key] for key in train_keys] + [0] * 3)[0]
    expected = [
        (*k, float(coefs @ x), approval.get(k), k[1] >= cutoff)
        for k, x in features.items()
    ]
    assert_same_rows(models.forecast_weekly_approval(spark, awkward_dir), expected)


def test_author_clusters_are_compact_and_deterministic(spark, sample_dir):
    sql = f"""SELECT user_id, candidate, avg(polarity), count(*) FROM ({COMPLETE_OPINIONS})
              WHERE user_id <> '[deleted]' GROUP BY ALL"""
    means, post_counts = defaultdict(dict), Counter()
    for author, candidate, mean, count in collect_sorted_rows(run_sql(sql, sample_dir)):
        means[author][candidate] = mean
        post_counts[author] += count
    actual = collect_sorted_rows(models.author_camps(spark, sample_dir))
    assert actual == collect_sorted_rows(
        cluster_authors(Tables(spark, sample_dir).stored_posts.repartition(3))
    )
    assert [row[:2] for row in actual] == sorted(
        pair for pair in post_counts.items() if pair[1] >= 3
    )

    candidates = sorted(set().union(*means.values()))
    features = np.array(
        [[means[row[0]].get(name, 0) for name in candidates] for row in actual]
    )
    clusters = np.array([row[2] for row in actual])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[clusters]) ** 2).sum() <= 0.92 * total_sum_of_squares


def test_clustering_handles_fewer_authors_than_clusters(make_tables):
    rows = [post(user_id=author) for author in ["ann"] * 3 + ["bob"] * 2 + [None] * 3]
    assert collect_sorted_rows(
        cluster_authors(make_tables(stored_posts=rows).stored_posts)
    ) == [("ann", 3, 0)]


def collect_words_by_topic(topic_words):
    grouped = topic_words.groupBy("topic").agg({"word": "collect_list"})
    return sorted(sorted(words) for _, words in grouped.collect())


def test_recovers_seventy_topics_of_twenty_words(make_tables):
    rng = random.Random(4)
    filler = "the a of to and in says today vote people".split()
    true_topics = [
        [f"issue{topic_idx}word{i}" for i in range(20)] for topic_idx in range(70)
    ]
    texts = [
        " ".join([*rng.choices(filler, k=9), *rng.choices(words, k=8)])
        for topic_idx, words in enumerate(true_topics)
        for _ in range(200 + 2 * topic_idx)
    ]
    posts = make_tables(stored_posts=[post(text=text) for text in texts]).stored_posts
    fitted_topics = topics.fit_topics(posts)
    assert collect_words_by_topic(fitted_topics) == sorted(map(sorted, true_topics))
    actual = collect_sorted_rows(
        topics.approval_by_issue(posts, fitted_topics).select("topic", "posts")
    )
    assert actual == [(topic, 340 - 2 * topic) for topic in range(1, 71)]


def test_recovers_topics_from_long_posts(make_tables):
    rng = random.Random(5)
    true_topics = [
        [f"issue{topic_idx}word{i}" for i in range(200)] for topic_idx in range(5)
    ]
    texts = [" ".join(rng.sample(words, 150) * 2) for words in true_topics * 300]
    posts = make_tables(stored_posts=[post(text=text) for text in texts]).stored_posts
    assert collect_words_by_topic(topics.fit_topics(posts)) == sorted(
        map(sorted, true_topics)
    )


def test_word_pairs_are_capped_per_post_and_preserve_total_weight(spark):
    lengths = [1, 2, 3, 24, 25, 26, 5_000]
    posts = spark.createDataFrame(
        [([f"{n} {i}" for i in range(n)],) for n in lengths], ["words"]
    )
    by_post = topics._pairs(posts).groupBy(split("a", " ")[0].cast("int"))
    distinct_pair_count = count_distinct(least("a", "b"), greatest("a", "b"))
    assert collect_sorted_rows(
        by_post.agg(F.count("*"), distinct_pair_count, F.sum("tie"))
    ) == [
        (n, *[min(math.comb(n, 2), 12 * n)] * 2, pytest.approx(math.comb(n, 2)))
        for n in lengths[1:]
    ]


def test_finds_ten_topics_in_larger_sample(spark, larger_sample_dir):
    actual = models.discussion_topics(spark, larger_sample_dir)
    assert collect_sorted_rows(actual.select("topic").distinct()) == [
        (topic,) for topic in range(11)
    ]


def test_recovers_synthetic_topics_and_their_approval(make_tables):
    rng = random.Random(2)
    filler = "the a of to and in says today vote people".split()

    def generate_text(words, name):
        body = [*rng.choices(filler, k=9), *rng.choices(words, k=4)]
        return " ".join([name, f"{name}'s", name, *body])

    rows = [
        post(
            name,
            text=generate_text(words, name),
            votes=2,
            polarity=0.5 if "tax" in words else -0.5,
        )
        for words in TOPIC_WORDS
        for name in ("Ada", "Bo", "Cy", "Di") * 40
    ]
    posts = make_tables(
        stored_posts=[*rows, post(text=None), post(text="the vote")]
    ).stored_posts
    fitted_topics = topics.fit_topics(posts)
    assert collect_words_by_topic(fitted_topics) == sorted(map(sorted, TOPIC_WORDS))
    actual = (
        topics.approval_by_issue(posts, fitted_topics)
        .filter("candidate = 'Ada'")
        .collect()
    )
    assert sorted(
        (row.posts, "tax" in row.keywords, row.approval) for row in actual
    ) == [
        (2, False, 1.0),
        *[(40, False, 0.0)] * 4,
        (40, True, 1.0),
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.author_camps,
        models.discussion_topics,
        models.forecast_weekly_approval,
        models.train_sentiment_classifier,
    ],
)
def test_model_queries_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
