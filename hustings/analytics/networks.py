"""Graph analytics on candidate co-mentions and accounts that post identical titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    posexplode,
    sha2,
    sort_array,
    unhex,
)

from hustings.functions.keys import is_known_author
from hustings.operators.graphs import connected_components, page_rank
from hustings.operators.skew import salted_join
from hustings.scratch import Workspace, materialize


def co_mentions(hits: DataFrame) -> DataFrame:
    """Return co-mentioned candidate pairs with their post count, votes and Jaccard index."""
    counts = materialize(_mention_counts(hits), "mentions")
    totals = counts.filter("candidate_a = candidate_b").select("candidate_a", "posts")
    return (
        counts.filter("candidate_a < candidate_b")
        .join(totals.toDF("candidate_a", "posts_a"), "candidate_a")
        .join(totals.toDF("candidate_b", "posts_b"), "candidate_b")
        .selectExpr(*counts.columns, "posts / (posts_a + posts_b - posts) AS jaccard")
    )


def candidate_centrality(
    hits: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the candidate co-mention graph, weighting edges by shared post count."""
    counts = materialize(_mention_counts(hits), "mentions")
    edges = counts.filter("candidate_a < candidate_b").selectExpr(
        "stack(2, candidate_a, candidate_b, candidate_b, candidate_a) AS (source, target)",
        "posts AS weight",
    )
    nodes = (
        counts.selectExpr("*", "explode(array(candidate_a, candidate_b)) AS node")
        .groupBy("node")
        .agg(expr("sum(if(candidate_a = candidate_b, 0, posts)) AS strength"))
    )
    return page_rank(nodes, edges, steps, damping).toDF(
        "candidate", "strength", "centrality"
    )


def find_coordinated_groups(
    submissions: DataFrame, min_title_length: int = 40
) -> DataFrame:
    """Find groups of accounts connected, directly or transitively, by identical titles.

    Short titles are ignored because they can match by coincidence. Each title's authors are linked
    to a single hub author instead of pairwise, so the edge count is linear in the number of
    authors. Salted joins handle skew from viral titles and very large components.
    """
    is_eligible = is_known_author("author") & (length("title") >= min_title_length)
    digest = unhex(sha2("title", 256)).alias("title")
    with Workspace(submissions.sparkSession, "title-graph") as workspace:
        pairs = workspace.save(
            submissions.filter(is_eligible).select("author", digest).distinct()
        )
        titles = pairs.groupBy("title").agg(
            expr("min(author) hub"), expr("count(*) authors")
        )
        hubs = workspace.save(titles.filter("authors > 1"))
        shared_titles = salted_join(
            pairs, hubs, "title", "inner", "authors", col("author")
        )
        edges = workspace.save(shared_titles.select("author", "hub"))

        components = connected_components(edges.toDF("a", "b"), workspace)
        members = workspace.save(
            edges.groupBy("author")
            .agg(count("*").alias("shared_titles"))
            .join(components.toDF("author", "component"), "author")
        )
        groups = workspace.save(
            members.groupBy("component").agg(
                F.min("author").alias("group_author"), count("*").alias("group_size")
            )
        )
        result = salted_join(
            members, groups, "component", "inner", "group_size", col("author")
        )
        return materialize(
            result.select("author", "group_author", "group_size", "shared_titles"),
            "author-groups",
        )


def _mention_counts(hits: DataFrame) -> DataFrame:
    """Count posts and votes per pair ``candidate_a <= candidate_b``; self-pairs hold the totals.

    Posts are pre-aggregated by the set of candidates they mention, so pairs are generated once per
    distinct set instead of once per post. Set size is bounded by the catalog.
    """
    mentioned_candidates = sort_array(collect_set("candidate")).alias("named")
    return (
        hits.groupBy("post_id", "score")
        .agg(mentioned_candidates)
        .groupBy("named")
        .agg(count("*").alias("posts"), F.sum("score").alias("votes"))
        .select("*", posexplode("named").alias("place", "candidate_a"))
        .withColumn(
            "candidate_b", explode(expr("slice(named, place + 1, size(named))"))
        )
        .groupBy("candidate_a", "candidate_b")
        .agg(F.sum("posts").alias("posts"), F.sum("votes").alias("votes"))
    )
