"""Unsupervised topic modelling for posts, and approval aggregated by topic.

Posts are too short for a mixed-membership model such as LDA to separate topics reliably, so topics
(also called issues) are found by clustering words instead:

1. Select the vocabulary by burstiness. Topical words repeat within a post more often than chance,
   and filler words do not (Church and Gale, "Poisson Mixtures", 1995), so no stop list is needed.
2. Start with one cluster per word. In each iteration, merge every cluster into the more frequent
   cluster with the highest average word correlation, if that correlation is significant (based on
   Bateni et al., "Affinity Clustering", 2017). No cluster merges into a rarer one, so a noisy word
   cannot bridge two topics. The number of clusters is determined by the data.
3. Assign each post to the topic that matches the most of its words.

The model is a table of words built with joins and aggregations, so there is no limit on the
vocabulary size or the number of topics.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    md5,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hustings.functions.opinion import is_approving, is_opinion
from hustings.functions.text import words
from hustings.operators.graphs import connected_components
from hustings.operators.lookup import skew_safe_join
from hustings.operators.ranking import first_per_key, number_rows, top_k
from hustings.operators.sizing import broadcast_if_small, ensure_parallelism
from hustings.scratch import Workspace, materialize

_MIN_BURSTINESS = 2.5
_LEAST_CORRELATION, _LEAST_Z_SCORE = 0.02, 3.5
# Maximum number of following words each word is paired with in a post. See _pairs.
_MAX_NEIGHBOURS = 12
_MIN_WORDS_PER_TOPIC = 2
_KEYWORDS_PER_TOPIC = 6


def fit_topics(posts: DataFrame) -> DataFrame:
    """Return each topical ``word`` with its ``uses`` and ``topic`` (1 is the most frequent topic).

    Texts are deduplicated first, so a slogan posted a million times does not become a topic.
    """
    with Workspace(posts.sparkSession, "issues") as workspace:
        distinct_texts = posts.select("text").distinct()
        texts = workspace.save(
            distinct_texts.select(md5("text"), words("text")).toDF("post", "words")
        )
        candidates = posts.select("candidate").distinct()
        vocabulary = workspace.save(_select_topical_words(texts, candidates, workspace))
        assignments = _cluster_words(texts, vocabulary, workspace).join(
            vocabulary, "word"
        )
        clusters = (
            assignments.groupBy("issue")
            .agg(F.sum("uses"), F.min("word"), count("*"))
            .toDF("issue", "all_uses", "first", "words")
            .filter(col("words") >= _MIN_WORDS_PER_TOPIC)
        )
        ranked = number_rows(clusters, [desc("all_uses"), "first"], "place", workspace)
        topic_ids = broadcast_if_small(
            ranked.selectExpr("issue", "int(place + 1) AS topic")
        )
        return materialize(
            assignments.join(topic_ids, "issue").select("word", "uses", "topic"),
            "issues",
        )


def assign_topics(
    posts: DataFrame, keys: list[str], topic_words: DataFrame
) -> DataFrame:
    """Return each post's ``keys``, which must be unique, and ``topic`` (0 if no word is topical)."""
    word_col = explode_outer(array_distinct(words("text"))).alias("word")
    top_topic_expr = """array_min(transform(array_distinct(topics), topic ->
                       struct(size(array_remove(topics, topic)) AS others, topic))).topic"""
    return (
        skew_safe_join(
            ensure_parallelism(posts, *keys).select(*keys, word_col),
            topic_words,
            "word",
            "left",
        )
        .groupBy(*keys)
        .agg(collect_list("topic").alias("topics"))
        .selectExpr(*keys, f"coalesce({top_topic_expr}, 0) AS topic")
    )


def approval_by_issue(posts: DataFrame, topic_words: DataFrame) -> DataFrame:
    """Return the keywords, share of posts and approval rate for each candidate and topic."""
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    keywords = (
        top_k(
            topic_words, ["topic"], [desc("uses"), "word"], _KEYWORDS_PER_TOPIC, "place"
        )
        .groupBy("topic")
        .agg(array_join(ranked_words, " ").alias("keywords"))
    )
    votes = when(is_opinion() & (col("votes") > 0), col("votes")).otherwise(0)
    weighted_posts = posts.filter("candidate IS NOT NULL").withColumns(
        {"approving": when(is_approving(), votes).otherwise(0), "counted": votes}
    )
    candidate_post_count = F.sum("posts").over(Window.partitionBy("candidate"))
    return (
        assign_topics(
            weighted_posts, ["pk", "candidate", "approving", "counted"], topic_words
        )
        .groupBy("candidate", "topic")
        .agg(
            count("*").alias("posts"),
            F.sum("approving").alias("approving_votes"),
            F.sum("counted").alias("total_votes"),
        )
        .join(broadcast_if_small(keywords, like=topic_words), "topic", "left")
        .fillna({"keywords": ""})
        .select(
            "candidate", "topic", "keywords", "posts", "approving_votes", "total_votes"
        )
        .withColumn("post_share", col("posts") / candidate_post_count)
        .withColumn("approval", try_divide("approving_votes", "total_votes"))
    )


def _select_topical_words(
    texts: DataFrame, candidates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the words above the burstiness threshold, excluding candidate names."""
    candidate_names = candidates.select(
        explode(words("candidate")).alias("name")
    ).select(explode(array("name", concat("name", lit("'s")))).alias("word"))
    # Run lengths in the sorted word array give per-post term frequencies without a shuffle.
    run_ends = (
        "filter(sequence(1, size(words)), i -> NOT get(words, i - 1) <=> get(words, i))"
    )
    counts = workspace.save(
        texts.select(sort_array("words").alias("words"))
        .withColumn("ends", expr(run_ends))
        .select("*", posexplode_outer("ends").alias("run", "end"))
        .selectExpr(
            "get(words, end - 1) AS word",
            "bigint(end) - coalesce(get(ends, run - 1), 0) AS uses",
            "size(words) AS length",
        )
        .groupBy("word")
        .agg(
            expr("sum(uses) AS uses"),
            expr("count_if(uses > 1) AS repeats"),
            expr("sum(try_divide(uses * (uses - 1), length - 1)) AS echoes"),
        )
    )
    # Burstiness is a word's rate in posts that already contain it, relative to its base rate.
    # The estimate is discounted when it is based on only a few posts.
    base_rate = col("uses") / counts.select(F.sum("uses")).scalar()
    burstiness = expr("echoes / uses * (1 - 1 / sqrt(repeats))") / base_rate
    topical_words = counts.filter(
        when(col("repeats") > 0, burstiness) > _MIN_BURSTINESS
    )
    return topical_words.join(candidate_names, "word", "left_anti").select(
        "word", "uses"
    )


def _cluster_words(
    texts: DataFrame, vocabulary: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each ``word`` with its cluster label ``issue``, which is one of the cluster's words.

    The correlation of two words is their edge weight ``tie`` minus the product of their ``odds``.
    Both are additive when clusters merge, so pairs that never co-occur are accounted for without
    being materialised.
    """
    num_posts = texts.count()
    clusters, edges = _build_word_graph(texts, vocabulary, num_posts, workspace)
    assignments = clusters.selectExpr("issue AS word", "issue")
    while not (
        merges := workspace.save(_find_best_neighbours(clusters, edges, num_posts))
    ).isEmpty():
        components = workspace.save(connected_components(merges, workspace))
        assignments = workspace.save(
            _relabel_by_component(assignments, "issue", components)
        )
        sums = F.sum("words").alias("words"), F.sum("odds").alias("odds")
        clusters = workspace.save(
            _relabel_by_component(clusters, "issue", components)
            .groupBy("issue")
            .agg(*sums)
        )
        edges = workspace.save(
            _sum_edges_by_pair(
                _relabel_by_component(
                    _relabel_by_component(edges, "a", components), "b", components
                )
            )
        )
    return assignments


def _build_word_graph(
    texts: DataFrame, vocabulary: DataFrame, num_posts: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    post_words = texts.select("post", explode(array_distinct("words")).alias("word"))
    permuted_words = sort_array(collect_list(struct(xxhash64("post", "word"), "word")))[
        "word"
    ]
    word_lists = workspace.save(
        skew_safe_join(post_words, vocabulary, "word", "inner")
        .groupBy("post")
        .agg(permuted_words.alias("words"))
        .select("words")
    )
    clusters = workspace.save(
        word_lists.select(explode("words").alias("issue"))
        .groupBy("issue")
        .agg((count("*") / lit(max(num_posts, 1))).alias("share"))
        .filter("share < 1")
        .selectExpr("*", "1L AS words", "sqrt(share / (1 - share)) AS odds")
    )
    normaliser = f"({max(num_posts, 1)} * sqrt(share_a * (1 - share_a) * share_b * (1 - share_b)))"
    edges = _join_pair_clusters(
        _sum_edges_by_pair(_pairs(word_lists)), clusters
    ).selectExpr(
        "a",
        "b",
        f"tie / {normaliser} AS tie",
        f"variance / pow({normaliser}, 2) AS variance",
    )
    return clusters, workspace.save(edges)


def _pairs(posts: DataFrame) -> DataFrame:
    """Sample word pairs whose ``tie`` weights sum to an unbiased estimate of co-occurrence counts.

    A post's randomly ordered words are treated as a circular array, and each is paired with the
    next few. Short posts yield all pairs. In long posts, every pair is sampled with the same
    probability and weighted by its inverse. The number of pairs is therefore linear in post length,
    and long posts keep their full weight. ``variance`` sums to the estimated sampling variance.
    """
    exploded = posts.selectExpr(
        "words", "size(words) AS size", "posexplode(words) AS (place, a)"
    )
    # Avoid pairing opposite words twice when the circular array has an even length.
    max_offset = (
        f"least({_MAX_NEIGHBOURS}, int((size - if(2 * place < size, 0, 1)) div 2))"
    )
    return (
        exploded.selectExpr(
            "*",
            f"explode(if({max_offset} > 0, sequence(1, {max_offset}), NULL)) AS step",
        )
        .withColumn(
            "tie", greatest(lit(1.0), (col("size") - 1) / (2 * _MAX_NEIGHBOURS))
        )
        .selectExpr(
            "a",
            "words[(place + step) % size] AS b",
            "tie",
            "tie * (tie - 1) AS variance",
        )
    )


def _find_best_neighbours(
    clusters: DataFrame, edges: DataFrame, num_posts: int
) -> DataFrame:
    min_scaled_sum = _LEAST_Z_SCORE / math.sqrt(max(num_posts, 1))
    rarer_first = (
        "if(round(odds_a, 9) <= round(odds_b, 9), array(a, b), array(b, a)) AS ends"
    )
    # Subtract one standard error so a single high-weight pair from a long post cannot force a merge.
    correlation_sum = "tie - sqrt(variance) - odds_a * odds_b AS summed"
    significant_edges = (
        _join_pair_clusters(edges, clusters)
        .selectExpr(rarer_first, correlation_sum, "words_a * words_b AS pairs")
        .filter(
            f"summed / pairs > {_LEAST_CORRELATION} AND summed / sqrt(pairs) > {min_scaled_sum}"
        )
        .selectExpr(
            "ends[0] AS a", "ends[1] AS b", "round(summed / pairs, 9) AS correlation"
        )
    )
    return first_per_key(significant_edges, ["a"], [desc("correlation"), "b"]).select(
        "a", "b"
    )


def _join_pair_clusters(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    for endpoint in "ab":
        suffixed = clusters.toDF(
            endpoint, *(f"{name}_{endpoint}" for name in clusters.columns[1:])
        )
        pairs = skew_safe_join(pairs, suffixed, endpoint, "inner")
    return pairs


def _sum_edges_by_pair(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    sums = (F.sum(name).alias(name) for name in ("tie", "variance"))
    return edges.filter("a != b").groupBy(*endpoints).agg(*sums)


def _relabel_by_component(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    joined = skew_safe_join(df, components.toDF(column, "united"), column, "left")
    return joined.withColumn(column, coalesce("united", column)).drop("united")
