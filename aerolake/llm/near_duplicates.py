"""Cluster near-duplicates with an inverted index of bottom-k sketches, without enumerating pairs.

1. Texts with the same word sequence are deduplicated into one node.
2. Each node is indexed only under its rarest sketch values (prefix filtering). Two nodes whose
   estimate would pass always share a posting list, while a widely quoted passage adds few nodes.
3. Each indexed node is compared with one leader, which connects a large cluster in linear time.
4. Remaining nodes that share a posting list but are not known to be connected are also compared.

Comparisons run in tiles of bounded size: overlaps from posting lists, then the estimate from the
union's sketch, then the Jaccard index of the full sets. A tile returns only a spanning forest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from aerolake.llm.arrays import to_list_array
from aerolake.llm.sketches import SimilarityConfig
from aerolake.llm.steps import salted_join, store
from aerolake.llm.text import select_id_and_text, slice_batches
from aerolake.operators.graph import connected_components
from aerolake.operators.joins import balanced_join

# Per-node overhead added to the shingle count, so that tiles of short texts are also bounded.
_NODE_WEIGHT = 200


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Group near-duplicates into connected components, ignoring case. The smallest id is kept.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row. Each side of a
    tile holds about ``tile_shingles`` shingles, or one text if that is longer.

    Null texts and texts with no words never match. The similarity threshold is inclusive.
    Duplicate rows each produce an output row. Empty input returns an empty result.
    Rows with a null id are dropped, and other columns are ignored. Texts are compared in full.
    """
    texts = select_id_and_text(documents)
    sketches = store(_compute_sketches(texts, similarity))
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest")
    nodes = store(
        by_digest.agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            first("n_shingles").alias("n_shingles"),
            first("sketch").alias("sketch"),
        )
    )
    postings = store(_build_postings(nodes, similarity))
    candidates = _with_leaders(postings).hint("shuffle_hash")
    candidates = store(
        texts.withColumnRenamed("doc_id", "node").join(candidates, "node")
    )

    leader_edges = store(
        _verify_candidates(
            _build_leader_candidates(candidates), candidates, similarity, tile_shingles
        )
    )
    assignments = _build_remaining_candidates(postings, candidates, leader_edges)
    edges = leader_edges.unionByName(
        store(_verify_candidates(assignments, candidates, similarity, tile_shingles))
    )

    components = nodes.join(connected_components(edges), "node", "left").select(
        "digest", "copies", coalesce("component", "node").alias("component_id")
    )
    members = sketches.drop("sketch")
    members = salted_join(
        members, store(components), ["digest"], size="copies", salt="doc_id", how="left"
    )
    members = members.withColumn("component_id", coalesce("component_id", "doc_id"))
    is_canonical = (col("doc_id") == col("component_id")).alias("kept")
    return members.select("doc_id", "n_shingles", "component_id", is_canonical)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_counts, sketches = similarity.sketch(batch["text"])
            normalised_texts = (
                b" ".join(text.lower().split()) for text in batch["text"].to_pylist()
            )
            lengths = np.minimum(shingle_counts, similarity.size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_counts,
                    "digest": [
                        hashlib.sha256(normalised).digest()
                        for normalised in normalised_texts
                    ],
                    "sketch": to_list_array(np.concatenate(sketches), lengths),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, sketch array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _build_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the inverted index, with one row per ``node`` and indexed sketch ``value``.

    A node must share ``min_overlap`` values with a near-duplicate, so its ``min_overlap - 1`` most
    frequent values need not be indexed. ``lone`` counts the values unique to the node.
    """
    values = nodes.select("node", "n_shingles", explode("sketch").alias("value"))
    shared_values = store(values.groupBy("value").count().filter(col("count") > 1))
    rarest_first = array_sort(collect_list(struct("count", "value")))["value"]
    ranked = salted_join(values, shared_values, ["value"], size="count", salt="node")
    ranked = ranked.groupBy("node", "n_shingles").agg(rarest_first.alias("values"))

    size, (numerator, denominator) = (
        col("n_shingles"),
        similarity.threshold.as_integer_ratio(),
    )
    sketch_size = least(size, lit(similarity.size))
    # For a small set and all its near-duplicates, the sketch contains the full set.
    min_overlap = when(
        size * denominator <= similarity.size * numerator,
        ceil(size * numerator / denominator),
    )
    min_overlap = min_overlap.otherwise(
        ceil(sketch_size * similarity.least_overlap / similarity.size)
    )
    prefix_length = (F.size("values") - min_overlap + 1).cast("int")
    return ranked.filter(prefix_length > 0).select(
        "node",
        (size + _NODE_WEIGHT).alias("weight"),
        (sketch_size - F.size("values")).alias("lone"),
        explode(F.slice("values", 1, greatest(prefix_length, lit(0)))).alias("value"),
    )


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Assign a ``leader`` to each node that shares a posting list.

    The leader is the node with the fewest unique values across those lists.
    """
    rank_key = struct("lone", xxhash64("node").alias("lot"), "node")
    list_leader = F.min(rank_key).alias("head")
    list_stats = postings.groupBy("value").agg(count("*").alias("count"), list_leader)
    list_stats = store(list_stats.filter(col("count") > 1))
    shared_postings = salted_join(
        postings, list_stats, ["value"], size="count", salt="node"
    )
    return shared_postings.groupBy("node").agg(
        F.max("weight").alias("weight"), F.min("head")["node"].alias("leader")
    )


def _build_leader_candidates(candidates: DataFrame) -> DataFrame:
    """Build one comparison group (``meeting``) for each leader and its followers."""
    followers = candidates.filter(col("node") != col("leader"))
    leader_ids = followers.select(col("leader").alias("node")).distinct()

    def assign_groups(df: DataFrame, group_col: str, is_probe: bool) -> DataFrame:
        extra_cols = col("node").alias("label"), lit(is_probe).alias("probing")
        return df.select(col(group_col).alias("meeting"), "node", "weight", *extra_cols)

    leaders = candidates.join(leader_ids, "node", "semi")
    return assign_groups(followers, "leader", True).unionByName(
        assign_groups(leaders, "node", False)
    )


def _build_remaining_candidates(
    postings: DataFrame, candidates: DataFrame, leader_edges: DataFrame
) -> DataFrame:
    """Build a comparison group for each pair of clusters, from their nodes on shared posting lists.

    Each leader has two clusters (``team``): the nodes already linked to it, which need not be
    compared with one another, and the unlinked nodes.
    """
    linked = leader_edges.select(
        col("src").alias("node"), lit(True).alias("linked")
    ).distinct()
    is_linked = coalesce("linked", col("node") == col("leader"))
    clusters = candidates.join(linked, "node", "left").select(
        "node", struct("leader", is_linked.alias("joined")).alias("team")
    )
    cluster_postings = store(postings.drop("lone").join(clusters, "node"))
    clusters_by_value = cluster_postings.select(
        "value", col("team").alias("other")
    ).distinct()
    cluster, other = col("team"), col("other")
    pairs = balanced_join(cluster_postings, clusters_by_value, ["value"]).filter(
        (cluster != other) | ~cluster["joined"]
    )
    sides = when(cluster == other, lit([True, False])).otherwise(array(cluster < other))
    distinct_pairs = pairs.drop("value").distinct()
    return distinct_pairs.select(
        xxhash64(least(cluster, other), greatest(cluster, other)).alias("meeting"),
        "node",
        "weight",
        when(cluster["joined"], cluster["leader"])
        .otherwise(col("node"))
        .alias("label"),
        explode(sides).alias("probing"),
    )


def _verify_candidates(
    assignments: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Compare both sides of each group and return (``src``, ``dst``) edges between matching labels.

    Each side is split into buckets, and each pair of opposing buckets is compared in its own tile.
    """

    def count_buckets(side: Column) -> Column:
        by_weight = ceil(F.sum(when(side, col("weight"))) / tile_shingles)
        return greatest(least(by_weight, count_if(side)), lit(1))

    def assign_buckets(side: Column, count_col: str) -> Column:
        hash_bucket = array(pmod(xxhash64("node"), count_col))
        return explode(
            when(side, hash_bucket).otherwise(sequence(lit(0), col(count_col) - 1))
        )

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = similarity.links(
            tile["text"], tile["label"].to_numpy(), tile["probing"].to_numpy()
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
        )

    assignments = store(assignments)
    is_probe = col("probing")
    group_stats = assignments.groupBy("meeting").agg(
        count("*").alias("count"),
        count_buckets(is_probe).alias("rows"),
        count_buckets(~is_probe).alias("columns"),
    )
    tiles = salted_join(
        assignments, store(group_stats), ["meeting"], size="count", salt="node"
    )
    tiles = tiles.join(candidates.select("node", "text"), "node")
    tiles = tiles.withColumn("row", assign_buckets(is_probe, "rows"))
    tiles = tiles.withColumn("column", assign_buckets(~is_probe, "columns"))
    tiles = tiles.select("meeting", "row", "column", "label", "probing", "text")
    grouped = tiles.groupBy("meeting", "row", "column")
    return grouped.applyInArrow(lambda tile: find_edges(tile), "src long, dst long")
