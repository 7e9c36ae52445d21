"""Ball trees and sharded vector search, checked against brute-force pairwise scoring."""

import math

import duckdb
import numpy as np
import pytest

from aerolake.llm import ball_tree, plans
from aerolake.llm.ball_tree import NO_SCORE, BallTree
from aerolake.llm.vector_search import quantize, top_inner_products
from tests.llm.corpus import with_conflicting_columns


def assert_matches_brute_force(spark, rows, k=5, **options):
    vectors = {
        vec_id: [math.floor(256 * x) for x in values]
        for vec_id, values in rows
        if None not in (vec_id, values)
        and all(x is not None and math.isfinite(x) for x in values)
    }
    expected = []
    for query_id, query_vector in vectors.items():
        candidates = [(n, vector) for n, vector in vectors.items() if n != query_id]
        scores = [
            (-sum(a * b for a, b in zip(query_vector, vector)), n)
            for n, vector in candidates
        ]
        expected += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    quantized_df = with_conflicting_columns(
        quantize(with_conflicting_columns(embeddings_df))
    )
    actual = top_inner_products(quantized_df, quantized_df, k, **options).collect()
    assert sorted(actual) == sorted(expected)


def test_many_shards_with_ties(spark):
    values = np.random.default_rng(1).integers(-2, 3, (400, 4)) / 100
    values[::3] = values[0]
    assert_matches_brute_force(
        spark, list(enumerate(values.tolist(), -50)), shard_values=400, leaf_size=8
    )


def test_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [1.0]),
        (5, []),
    ]
    rows += [(6, [0.5]), (6, [0.5]), (7, [-0.001, 2.0])]
    rows += [(8, [1e6 + 0.1, 0.3]), (9, [1e6 + 0.7, 0.1])]
    assert_matches_brute_force(spark, rows, shard_values=2)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_no_candidates(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_bounds_and_shared_thresholds_prune_most_leaves(monkeypatch):
    visits = []
    offer = ball_tree._TopKCandidates.offer
    monkeypatch.setattr(
        ball_tree._TopKCandidates, "offer", lambda *args: visits.append(offer(*args))
    )
    vectors = np.random.default_rng(2).integers(-1000, 1000, (4096, 3))
    tree = BallTree.build(np.arange(4096), vectors, 16)
    query = (np.array([-1]), vectors[:1])
    scores, _ = tree.search(*query, np.array([NO_SCORE]), 5)
    assert scores[0].tolist() == sorted(vectors @ vectors[0], reverse=True)[:5]
    assert 0 < len(visits) < 40
    visits.clear()
    tree.search(*query, np.array([10**8]), 5)
    assert not visits


def test_top_k_plan_matches_reference_sql(spark, sample_archive):
    table = duckdb.read_parquet(f"{sample_archive}/embeddings.parquet")
    expected = table.query("embeddings", plans.EXACT_TOP_K_SQL).fetchall()
    assert sorted(plans.exact_top_k(spark, sample_archive).collect()) == sorted(
        expected
    )
