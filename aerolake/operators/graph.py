"""Graph algorithms implemented as iterative joins on an edge table with ``src`` and ``dst``.

Each iteration is checkpointed to shared storage, so plans stay short and a lost executor costs at
most one iteration. Messages are combined map-side, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from aerolake.operators.joins import lookup_join, with_join_hint
from aerolake.scratch import checkpoint, materialize

_HOPS_PER_CHECKPOINT = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, the lowest node ID in it.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    member of its neighbourhood with the lowest hash. Each iteration removes a constant fraction of
    the nodes, so even a long chain takes logarithmically many iterations on shrinking input. On
    alternate iterations a node cannot choose itself, which contracts all leaves of a hub at once.
    No task receives all edges of a hub or all nodes of a giant component.
    """
    contractions: list[tuple[DataFrame, int]] = []
    edges = checkpoint(_to_undirected(edges))
    while max_nodes := 2 * edges.count():
        groups = materialize(_assign_random_groups(edges, seed=len(contractions)))
        contractions.append((groups, max_nodes))
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges, groups.withColumnRenamed("node", endpoint), endpoint, max_nodes
            )
            edges = edges.drop(endpoint).withColumnRenamed("group", endpoint)
        edges = checkpoint(_to_undirected(edges))
    if not contractions:
        return edges.toDF("node", "component")

    labels, max_labels = contractions.pop()
    for groups, max_nodes in reversed(contractions):
        joined = lookup_join(
            groups, labels.toDF("group", "final"), "group", max_labels, "left"
        )
        labels = joined.select("node", coalesce("final", "group").alias("group"))
        max_labels = max_nodes
    labels = materialize(labels)
    component_ids = labels.groupBy("group").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, "group", max_labels).select(
        "node", "component"
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _assign_random_groups(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    candidates = edges.select(explode(array("src", "dst")).alias("node"), "src", "dst")
    use_src = (
        hash_node("src") < hash_node("dst")
        if seed % 2 == 0
        else col("node") == col("dst")
    )
    candidates = candidates.withColumn(
        "offer", when(use_src, col("src")).otherwise(col("dst"))
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("group")
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over edges with a ``weight`` column.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. Scores start uniform and always
    sum to 1: any score not propagated along an edge, including the entire score of a dangling
    node, is redistributed evenly.
    """
    edges = materialize(edges)
    outgoing = edges.select(col("src").alias("node"), col("weight").alias("weight_out"))
    incoming = edges.select(col("dst").alias("node"), col("weight").alias("weight_in"))
    nodes = checkpoint(
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[coalesce(F.sum(w), lit(0)).alias(w) for w in ("weight_in", "weight_out")]
        )
    )
    node_count = max(nodes.count(), 1)
    transition_weight = (damping * col("weight") / col("weight_out")).alias("share")
    links = edges.withColumnRenamed("src", "node").join(
        with_join_hint(nodes, node_count), "node"
    )
    links = checkpoint(links.select("node", "dst", transition_weight))

    contributions = nodes.select("node", lit(0.0).alias("received"))
    score = lit(1 / node_count)
    for _ in range(iterations):
        contributions = checkpoint(
            links.join(with_join_hint(contributions, node_count), "node", "left")
            .groupBy(col("dst").alias("node"))
            .agg(F.sum(col("share") * score).alias("received"))
        )
        total_propagated = contributions.agg(F.sum("received")).first()[0] or 0.0
        score = coalesce("received", lit(0.0)) + (1 - total_propagated) / node_count
    return (
        nodes.join(contributions, "node", "left")
        .withColumn("score", score)
        .drop("received")
    )


def hop_counts(
    edges: DataFrame, sources: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum ``hops`` from any ``node`` in ``sources`` to each reachable node.

    The ``by`` columns identify separate graphs, which share one breadth-first search.
    """
    keys = ["node", *by]
    edges = materialize(edges.select(col("src").alias("node"), "dst", *by).distinct())
    frontier = checkpoint(sources.select(*keys).distinct())
    visited = frontier.withColumn("hops", lit(0))
    hops = visited_count = 0
    while frontier_count := frontier.count():
        hops = hops + 1
        visited_count = visited_count + frontier_count
        neighbours = edges.join(with_join_hint(frontier, frontier_count), keys)
        neighbours = neighbours.select(col("dst").alias("node"), *by).distinct()
        frontier = checkpoint(
            neighbours.join(with_join_hint(visited, visited_count), keys, "anti")
        )
        visited = visited.unionByName(frontier.withColumn("hops", lit(hops)))
        if hops % _HOPS_PER_CHECKPOINT == 0:
            visited = checkpoint(visited.hint("rebalance"))
    return visited
