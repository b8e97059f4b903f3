"""Learn word valences from hand-labelled posts or from word co-occurrence."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from hustings.functions.opinion import NEGATIVE, POSITIVE
from hustings.functions.text import words
from hustings.operators.lookup import skew_safe_join
from hustings.operators.sizing import broadcast_if_small, ensure_parallelism
from hustings.scratch import Workspace, cached, materialize


def learn_valences(
    labelled: DataFrame, lexicon: DataFrame, min_posts: int = 5
) -> DataFrame:
    """Return each word's smoothed log ratio of positive to negative posts and its lexicon valence."""
    polar_posts = labelled.filter(
        col("text").isNotNull() & col("label").isin(POSITIVE, NEGATIVE)
    )
    counts = [
        count_if(col("label") == POSITIVE).alias("positive_posts"),
        count_if(col("label") == NEGATIVE).alias("negative_posts"),
    ]
    lexicon_valences = lexicon.selectExpr("word", "double(valence) AS lexicon_valence")
    return (
        ensure_parallelism(polar_posts)
        .select("label", explode(array_distinct(words("text"))).alias("word"))
        .groupBy("word")
        .agg(*counts)
        .filter(expr("positive_posts + negative_posts") >= min_posts)
        .withColumn("sheet", polar_posts.select(struct(*counts)).scalar())
        .join(broadcast_if_small(lexicon_valences), "word", "left")
        .selectExpr(
            "word",
            "positive_posts",
            "negative_posts",
            """ln((positive_posts + 1D) * (sheet.negative_posts + 2)
                  / ((negative_posts + 1D) * (sheet.positive_posts + 2))) AS learned_valence""",
            "lexicon_valence",
        )
        .withColumn("conflict", expr("(learned_valence * lexicon_valence < 0) IS TRUE"))
    )


def propagate_valences(
    posts: DataFrame,
    lexicon: DataFrame,
    steps: int = 5,
    min_posts: int = 5,
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Estimate valences for out-of-lexicon words by label propagation over the post-word graph.

    Each iteration sets every post to the mean valence of its words, then every out-of-lexicon word
    to the mean of its posts. The graph is bipartite, so word pairs are never generated. Its links
    use integer ids and stay partitioned by post, so an iteration shuffles only partial sums.

    A word is frequent if it has more than ``1 / broadcast_words`` of all links. There are therefore
    fewer than ``broadcast_words`` frequent words, and their valences are broadcast. Links for the
    remaining words are cached a second time, partitioned by word, as they are too rare to cause skew.
    """
    seed_valences = lexicon.selectExpr("word", "double(valence) AS listed_valence")
    with Workspace(posts.sparkSession, "word-graph") as workspace:
        # Generated ids are non-deterministic until they are materialised.
        texts = workspace.save(
            ensure_parallelism(posts).select(
                monotonically_increasing_id().alias("post"),
                array_distinct(words("text")).alias("words"),
            )
        )
        post_words = texts.select("post", explode("words").alias("word"))
        vocabulary = workspace.save(
            post_words.groupBy("word")
            .agg(count("*").alias("posts"))
            .filter(col("posts") >= min_posts)
            .join(broadcast_if_small(seed_valences), "word", "left")
            .withColumn("word_id", monotonically_increasing_id())
        )
        num_links, min_degree = (
            vocabulary.agg(F.sum("posts"), F.min("posts")).fillna(1).first()
        )
        flagged_words = vocabulary.withColumn(
            "frequent", col("posts") > num_links / broadcast_words
        )
        joined = skew_safe_join(post_words, flagged_words, "word", "inner").drop(
            "word", "posts"
        )
        with ExitStack() as caches:
            links, rare_links = (
                caches.enter_context(cached(joined.repartition("post"))),
                None,
            )
            if min_degree <= num_links / broadcast_words:
                rare = links.filter("NOT frequent").select("post", "word_id")
                rare_links = caches.enter_context(cached(rare.repartition("word_id")))
            values = flagged_words.selectExpr(
                "word_id", "frequent", "coalesce(listed_valence, 0) valence"
            )
            for _ in range(steps):
                values = workspace.save(_spread_once(links, rare_links, values))
            inferred = vocabulary.filter("listed_valence IS NULL").join(
                values, "word_id"
            )
            return materialize(
                inferred.select("word", "posts", "valence"), "word-valences"
            )


def _spread_once(
    links: DataFrame, rare_links: DataFrame | None, values: DataFrame
) -> DataFrame:
    def sum_by_post(df: DataFrame) -> DataFrame:
        return df.groupBy("post").sum("valence", "uses").toDF("post", "valence", "uses")

    def filter_valences(condition: str) -> DataFrame:
        return values.filter(condition).selectExpr("word_id", "valence", "1 AS uses")

    sums = sum_by_post(links.join(broadcast(filter_valences("frequent")), "word_id"))
    if rare_links is not None:
        rare_valences = rare_links.join(
            filter_valences("NOT frequent").hint("shuffle_hash"), "word_id"
        )
        sums = sum_by_post(sums.union(sum_by_post(rare_valences)))
    post_valences = sums.selectExpr("post", "valence / uses AS tone")
    return (
        links.join(post_valences.hint("shuffle_hash"), "post")
        .groupBy("word_id", "frequent")
        .agg(coalesce(F.max("listed_valence"), avg("tone")).alias("valence"))
    )
