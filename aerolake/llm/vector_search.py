"""Exact top-k inner product search using ball trees on shards of bounded size.

Each query block first searches one shard. Each query's k-th best score from that shard becomes a
lower bound for all other shards, which prune every branch and candidate scoring below it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from aerolake.llm.arrays import concat_ranges
from aerolake.llm.ball_tree import NO_SCORE, BallTree
from aerolake.llm.steps import store

_TREE_SCHEMA = "shard int, ids binary, vectors binary, nodes binary, balls binary"
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` value to ``floor(scale * x)``.

    Rows are dropped if the id or embedding is null, or if any component is null or non-finite.
    """

    def is_finite(x: Column) -> Column:
        return coalesce(F.abs(x) < math.inf, lit(False))

    valid_rows = embeddings.filter(
        col("vec_id").isNotNull() & forall("embedding", is_finite)
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return valid_rows.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_values: int = 1 << 19,
    leaf_size: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must match the output of :func:`quantize`. Each shard and query block holds about
    ``shard_values`` components. Self-matches are excluded, ties go to the smaller id, and a query
    returns fewer than ``k`` rows only if there are too few candidates. Short vectors are
    zero-padded. Rows are deduplicated by id, keeping the greatest vector. The result is empty if
    either input is. Columns other than ``vec_id`` and ``vector`` are ignored.
    """
    queries, candidates = (
        store(_deduplicate_vectors(df)) for df in (queries, candidates)
    )
    aggs = count("*"), coalesce(F.max(size("vector")), lit(0))
    (num_queries, query_dim), (num_candidates, dim) = (
        df.agg(*aggs).first() for df in (queries, candidates)
    )
    dim = max(query_dim, dim, 1)
    num_blocks, num_shards = (
        max(math.ceil(n * dim / shard_values), 1) for n in (num_queries, num_candidates)
    )

    def build_tree(rows: pa.Table) -> pa.Table:
        tree = BallTree.build(
            rows["vec_id"].to_numpy(), _to_matrix(rows["vector"], dim), leaf_size
        )
        buffers = {name: [array.tobytes()] for name, array in vars(tree).items()}
        return pa.table({"shard": rows["shard"][:1], **buffers})

    sharded = candidates.withColumn("shard", pmod(F.hash("vec_id"), lit(num_shards)))
    trees = store(
        sharded.groupBy("shard").applyInArrow(
            lambda rows: build_tree(rows), _TREE_SCHEMA
        )
    )
    trees = trees.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))

    def search_tiles(df: DataFrame, tile_filter: Column) -> DataFrame:
        df = df.withColumn("block", pmod(F.hash("vec_id"), lit(num_blocks)))
        df = df.withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1))))
        left, right = (
            side.filter(tile_filter).groupBy("shard", "block") for side in (df, trees)
        )
        return left.cogroup(right).applyInArrow(
            lambda block, tree: _search_tile(block, tree, dim, k), _MATCH_SCHEMA
        )

    is_first_shard = col("shard") == col("block") % num_shards
    first_pass = store(
        search_tiles(queries.withColumn("floor", lit(NO_SCORE)), is_first_shard)
    )
    lower_bounds = first_pass.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    with_bounds = queries.join(lower_bounds, "vec_id", "left")
    second_pass = search_tiles(
        with_bounds.withColumn("floor", coalesce("floor", lit(NO_SCORE))),
        ~is_first_shard,
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = (
        first_pass.unionByName(second_pass)
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros(len(vectors) * dim, np.int64)
    matrix[concat_ranges(np.arange(len(vectors)) * dim, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix.reshape(-1, dim)


def _search_tile(
    query_block: pa.Table, serialized_tree: pa.Table, dim: int, k: int
) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not len(query_block) or not len(serialized_tree):
        return pa.table([np.empty(0, np.int64)] * 3, column_names)
    (buffers,) = serialized_tree.to_pylist()
    tree = BallTree(
        np.frombuffer(buffers["ids"], np.int64),
        np.frombuffer(buffers["vectors"], np.int64).reshape(-1, dim),
        np.frombuffer(buffers["nodes"], np.int64).reshape(-1, 3),
        np.frombuffer(buffers["balls"], np.float64).reshape(-1, dim + 1),
    )
    query_ids = query_block["vec_id"].to_numpy()
    lower_bounds = query_block["floor"].to_numpy()
    scores, ids = tree.search(
        query_ids, _to_matrix(query_block["vector"], dim), lower_bounds, k
    )
    matched = scores > NO_SCORE
    return pa.table(
        [query_ids[matched.nonzero()[0]], ids[matched], scores[matched]], column_names
    )
