"""Connected components and PageRank, for graphs of any size and shape."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from hustings.operators.sizing import is_small
from hustings.operators.skew import salted_join
from hustings.scratch import Workspace, materialize


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the undirected edges ``(a, b)``.

    Each component is identified by an arbitrary member node. The result reads from ``workspace``.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Each iteration merges every
    node into the neighbour with the smallest hash. The graph shrinks by a constant factor whatever
    its shape, so even a long chain takes O(log n) iterations. To avoid skew, high-degree nodes are
    only used as keys in partial aggregations or in joins salted by degree. Overhead would dominate
    the last iterations, so a single task processes the remaining graph once it is small enough.
    """
    mappings = []
    while not mappings or not (is_small(edges) or edges.isEmpty()):
        mapping = workspace.save(_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = workspace.save(_contract(edges, mapping))

    components = _local_union_find(edges)
    for mapping in reversed(mappings):
        components = _expand(components, mapping, workspace)
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Add the PageRank ``rank`` to ``(node, strength)``, given edges ``(source, target, weight)``.

    A node's strength is the sum of its outgoing edge weights. The rank of dangling nodes (zero
    strength) is redistributed evenly across all nodes.
    """
    with Workspace(nodes.sparkSession, "ranks") as workspace:
        num_nodes = max(nodes.count(), 1)
        ranks = nodes.withColumn("rank", lit(1 / num_nodes))
        for _ in range(steps):
            contributions = (
                edges.join(ranks, col("source") == col("node"))
                .groupBy(col("target").alias("node"))
                .agg(expr("sum(rank * weight / strength) AS received"))
            )
            dangling_rank = ranks.selectExpr("sum(if(strength = 0, rank, 0))").scalar()
            incoming_rank = coalesce("received", lit(0)) + dangling_rank / num_nodes
            ranks = workspace.save(
                ranks.join(contributions, "node", "left").select(
                    "node",
                    "strength",
                    ((1 - damping) / num_nodes + damping * incoming_rank).alias("rank"),
                )
            )
        return materialize(ranks, "ranks")


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
            for endpoint in "ab"
        )
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("lesser")
        )
        .groupBy("node")
        .agg(F.min("lesser")["node"].alias("component"), count("*").alias("degree"))
    )


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint, other in ("ab", "ba"):
        renamed = mapping.toDF(endpoint, f"new_{endpoint}", "degree")
        edges = salted_join(
            edges, renamed, endpoint, "inner", "degree", col(other)
        ).drop("degree")
    return (
        edges.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _expand(
    components: DataFrame, mapping: DataFrame, workspace: Workspace
) -> DataFrame:
    """Undo one contraction: each node takes the component of the node that it was merged into."""
    final_components = workspace.save(components.toDF("component", "final"))
    if is_small(final_components):
        joined = mapping.join(broadcast(final_components), "component", "left")
    else:
        component_sizes = workspace.save(
            mapping.groupBy("component")
            .count()
            .join(final_components, "component", "left")
        )
        joined = salted_join(
            mapping, component_sizes, "component", "inner", "count", col("node")
        )
    return joined.select("node", coalesce("final", "component").alias("component"))


def _local_union_find(edges: DataFrame) -> DataFrame:
    """Run union-find on a small graph in a single task.

    Each component is identified by its smallest node, regardless of row order.
    """

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        if parent:
            yield pa.record_batch(
                [list(parent), list(map(find_root, parent))], schema=batch.schema
            )

    return (
        edges.coalesce(1)
        .mapInArrow(find_components, edges.schema)
        .toDF("node", "component")
    )
