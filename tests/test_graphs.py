"""Compare the iterative Spark jobs with pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations
from statistics import fmean

import pytest

from hustings.analytics.networks import candidate_centrality, find_coordinated_groups
from hustings.operators.search import match_posts
from hustings.queries import insights, models, search
from hustings.queries.approval_sql import COMPLETE_OPINIONS
from hustings.queries.search_sql import MENTIONS
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    make_snapshot,
    words_of,
)


@pytest.fixture(params=["small inputs", "large inputs"])
def either_plan(request):
    if request.param == "large inputs":
        request.getfixturevalue("nothing_is_small")


def title(suffix):
    return f"A title that is long enough to be telling, number {suffix}"


def reference_connected_components(author_texts):
    authors_by_text = defaultdict(set)
    for author, text in author_texts:
        if author not in (None, "[deleted]") and len(text) >= 40:
            authors_by_text[text].add(author)
    linked_author_sets = [
        authors for authors in authors_by_text.values() if len(authors) > 1
    ]
    component_by_author = {}
    for authors in linked_author_sets:
        merged = authors.union(
            *(component_by_author.get(author, ()) for author in authors)
        )
        component_by_author.update(dict.fromkeys(merged, merged))
    return [
        (
            author,
            min(component),
            len(component),
            sum(author in authors for authors in linked_author_sets),
        )
        for author, component in component_by_author.items()
    ]


def reference_centrality(mentions):
    candidates_by_post = defaultdict(set)
    for post_id, candidate in mentions:
        candidates_by_post[post_id].add(candidate)
    weights = Counter(
        edge
        for candidates in candidates_by_post.values()
        for edge in permutations(candidates, 2)
    )
    nodes = set().union(*candidates_by_post.values())
    weighted_degree = {src: sum(weights[src, dst] for dst in nodes) for src in nodes}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        rank = {
            dst: 0.15 / len(nodes)
            + 0.85
            * sum(
                rank[src]
                * (
                    weights[src, dst] / weighted_degree[src]
                    if weighted_degree[src]
                    else 1 / len(nodes)
                )
                for src in nodes
            )
            for dst in nodes
        }
    return [(node, weighted_degree[node], rank[node]) for node in nodes]


def test_coordinated_groups_handle_long_chains_and_large_components(
    make_tables, either_plan
):
    rng = random.Random(3)
    author_texts = [
        (f"chain{n + offset:03}", title(n)) for n in range(150) for offset in (0, 1)
    ]
    author_texts += [(f"crowd{n}", title("for all")) for n in range(300)] * 2
    for _ in range(110):
        author_texts.append(
            (f"user{rng.randrange(90)}", title(1000 + rng.randrange(70)))
        )
    author_texts += [
        (author, title("odd")) for author in ("", "Ａ", "\U0001d400", None, "[deleted]")
    ]
    author_texts += [
        ("alone", title("own")),
        ("[deleted]", title("own")),
        ("other", title("OWN")),
    ]
    author_texts += [(author, "🙂" * 39) for author in ("short1", "short2")]
    rows = [
        make_snapshot(post_id, text, author=author)
        for post_id, (author, text) in enumerate(author_texts)
    ]
    actual_df = find_coordinated_groups(make_tables(submissions=rows).submissions)
    assert_same_rows(actual_df, reference_connected_components(author_texts))


def test_centrality_matches_reference_after_twenty_iterations(spark, awkward_dir):
    mentions = [row[:2] for row in collect_sorted_rows(run_sql(MENTIONS, awkward_dir))]
    actual_df = search.candidate_centrality(spark, awkward_dir)
    assert_same_rows(actual_df, reference_centrality(mentions))


def test_centrality_redistributes_rank_from_dangling_nodes(make_tables, either_plan):
    titles = ["a b", "a b", "a c", "b", "d", "e"]
    tables = make_tables(
        submissions=[
            make_snapshot(post_id, text) for post_id, text in enumerate(titles)
        ],
        entity_queries=[(i, name, name) for i, name in enumerate("abcdef")],
    )
    actual = collect_sorted_rows(
        candidate_centrality(match_posts(tables.submissions, tables.catalog))
    )
    mentions = [
        (post_id, name) for post_id, text in enumerate(titles) for name in text.split()
    ]
    assert_same_rows(actual, reference_centrality(mentions))
    assert sum(row[2] for row in actual) == pytest.approx(1)


def test_centrality_does_not_collect_small_graph_to_driver(spark, monkeypatch):
    mentions = [(1, "a"), (1, "b"), (2, "a"), (2, "c"), (3, "d")]
    hits_df = spark.createDataFrame(mentions, "post_id long, candidate string")
    with monkeypatch.context() as patch:
        for method in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                type(hits_df), method, lambda *_: pytest.fail("the graph was collected")
            )
        actual_df = candidate_centrality(hits_df.selectExpr("*", "1 AS score"))
    assert_same_rows(actual_df, reference_centrality(mentions))


def test_adjusted_polarity_matches_reference_after_ten_iterations(
    spark, awkward_dir, either_plan
):
    sql = f"""SELECT user_id, candidate, polarity FROM ({COMPLETE_OPINIONS})
              WHERE user_id <> '[deleted]'"""
    rows_by_candidate = defaultdict(list)
    rows_by_author = defaultdict(list)
    for author, candidate, polarity in collect_sorted_rows(run_sql(sql, awkward_dir)):
        rows_by_candidate[candidate].append((author, polarity))
        rows_by_author[author].append((candidate, polarity))
    bias = dict.fromkeys(rows_by_author, 0.0)
    for _ in range(10):
        adjusted_polarity = {
            c: fmean(p - bias[a] for a, p in rows)
            for c, rows in rows_by_candidate.items()
        }
        for author, rows in rows_by_author.items():
            bias[author] = sum(p - adjusted_polarity[c] for c, p in rows) / (
                len(rows) + 5
            )
    expected = [
        (candidate, len(rows), fmean(p for _, p in rows), adjusted_polarity[candidate])
        for candidate, rows in rows_by_candidate.items()
    ]
    assert_same_rows(insights.author_adjusted_polarity(spark, awkward_dir), expected)


def test_word_valences_match_reference_after_five_iterations(
    spark, awkward_dir, either_plan
):
    stored_rows = collect_sorted_rows(
        run_sql("SELECT text FROM stored_posts", awkward_dir)
    )
    docs = [set(words_of(text)) for (text,) in stored_rows]
    lexicon = dict(
        collect_sorted_rows(
            run_sql("SELECT word, valence::DOUBLE FROM lexicon", awkward_dir)
        )
    )
    doc_freq = Counter(word for doc in docs for word in doc)
    valence = {
        word: lexicon.get(word) or 0.0 for word, count in doc_freq.items() if count >= 5
    }
    unlabelled_words = [word for word in valence if lexicon.get(word) is None]
    filtered_docs = [doc & valence.keys() for doc in docs if doc & valence.keys()]
    for _ in range(5):
        doc_valences = [fmean(valence[word] for word in doc) for doc in filtered_docs]
        valence |= {
            word: fmean(v for v, doc in zip(doc_valences, filtered_docs) if word in doc)
            for word in unlabelled_words
        }
    expected = [(word, doc_freq[word], valence[word]) for word in unlabelled_words]
    assert_same_rows(models.propagate_word_valence(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        search.candidate_centrality,
        insights.coordinated_author_groups,
        insights.author_adjusted_polarity,
        models.propagate_word_valence,
    ],
)
def test_empty_graph_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
