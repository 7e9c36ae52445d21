"""Test the ranking, join, sequence, quantile and graph operators against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from aerolake.operators import joins
from aerolake.operators.graph import connected_components, hop_counts, page_rank
from aerolake.operators.joins import balanced_join, lookup_join, null_safe_join
from aerolake.operators.quantiles import exact_percentiles
from aerolake.operators.ranking import top_per_key
from aerolake.operators.sequences import (
    SLICE_COLUMN,
    assign_ordered_slices,
    with_previous,
)
from tests.building import make_dataframe, collect_rows, collect_values


def test_top_per_key_sorts_nulls_last_and_groups_null_keys(spark):
    df = make_dataframe(
        spark,
        [(None, 2), (None, 1), (None, 3), ("a", None), ("a", 5)],
        "k string, v int",
    )
    top_df = top_per_key(df, ["k"], ["v"], count=2, rank="rank")
    assert collect_rows(top_df) == [
        ("a", 5, 1),
        ("a", None, 2),
        (None, 1, 1),
        (None, 2, 2),
    ]


def test_null_safe_join_matches_null_keys(spark):
    left = make_dataframe(spark, [(None, 1), ("a", 2)], "k string, v int")
    right = make_dataframe(spark, [(None, 3)], "k string, w int")
    assert collect_rows(null_safe_join(left, right, ["k"], "left")) == [
        ("a", 2, None),
        (None, 1, 3),
    ]
    assert collect_rows(null_safe_join(left, right, ["k"], "anti")) == [("a", 2)]


def test_balanced_join_splits_hot_key_across_partitions(spark, uncoalesced):
    left, right = (
        spark.range(200).select(lit(1).alias("k"), col("id").alias(name))
        for name in "ab"
    )
    pairs_df = balanced_join(left, right, ["k"], pairs_per_block=400)
    rows = collect_rows(
        pairs_df.withColumn("task", spark_partition_id()), "a", "b", "task"
    )
    assert [row[:2] for row in rows] == [(a, b) for a in range(200) for b in range(200)]
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 4


def test_lookup_join_salts_hot_key_above_broadcast_threshold(
    spark, uncoalesced, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
    skewed_df = spark.range(1000).selectExpr("if(id < 900, 0, id) AS k", "id")
    lookup_df = spark.range(950).selectExpr("id AS k", "id + 1 AS fact")
    joined_df = lookup_join(skewed_df, lookup_df, "k", 950, "left").withColumn(
        "task", spark_partition_id()
    )
    actual = collect_rows(joined_df, "id", "fact", "task")
    assert [row[1] for row in actual] == [1] * 900 + [*range(901, 951)] + [None] * 50
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 3


def test_with_previous_crosses_slice_boundaries_of_hot_key(spark, uncoalesced):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", None]), n, rng.random())
        for n in range(900)
    ]
    df = make_dataframe(spark, rows, "k string, n int, v double")
    assert (
        max(
            Counter(
                collect_values(assign_ordered_slices(df, ["k"], ["n"]), SLICE_COLUMN)
            ).values()
        )
        < 200
    )

    previous_by_key, expected = {}, []
    for key, index, value in rows:
        expected.append((index, previous_by_key.get(key)))
        previous_by_key[key] = (index, value)
    assert collect_rows(with_previous(df, ["k"], ["n"]), "n", "previous") == expected


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.gauss(0, 10) ** 5 for _ in range(301)],
        "narrow": [1000 + rng.random() for _ in range(200)],
        "repeats": [float(rng.randrange(-1, 2)) for _ in range(100)],
        None: [7.0],
    }
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [
        ("none", None)
    ]
    percentiles = {"least": 0, "median": 50, "high": 99, "most": 100}
    result_df = exact_percentiles(
        make_dataframe(spark, rows, "k string, v double"), ["k"], "v", percentiles
    )
    assert {row[0]: list(row[1:]) for row in collect_rows(result_df)} == {
        key: [
            sorted(values)[max(-(-p * len(values) // 100), 1) - 1]
            for p in percentiles.values()
        ]
        for key, values in groups.items()
    }


def test_connected_components_with_long_chain_star_and_self_loop(spark, uncoalesced):
    chain = [(n + 1, n) for n in range(-50, 250)]
    star = [(2**40, n) for n in range(1000, 1200)]
    edges_df = make_dataframe(
        spark, chain + star + star + [(5000, 5000)], "src long, dst long"
    )
    assert dict(collect_rows(connected_components(edges_df))) == {
        **dict.fromkeys(range(-50, 251), -50),
        **dict.fromkeys([2**40, *range(1000, 1200)], 1000),
    }


def test_connected_components_with_hub_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
    edges_df = make_dataframe(
        spark, [*((leaf, 50) for leaf in range(100)), (200, 201)], "src long, dst long"
    )
    expected = dict.fromkeys(range(100), 0) | {200: 200, 201: 200}
    assert dict(collect_rows(connected_components(edges_df))) == expected


def test_connected_components_without_edges(spark):
    assert connected_components(
        make_dataframe(spark, [], "src long, dst long")
    ).isEmpty()


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges_df = make_dataframe(
        spark, [(1, 2, 3), (1, 3, 1), (2, 3, 1)], "src int, dst int, weight long"
    )
    score_1 = score_2 = score_3 = 1 / 3
    for _ in range(3):
        base_score = 0.05 + 0.85 * score_3 / 3
        score_1, score_2, score_3 = (
            base_score,
            base_score + 0.85 * score_1 * 0.75,
            base_score + 0.85 * (score_1 * 0.25 + score_2),
        )
    actual = collect_rows(page_rank(edges_df, iterations=3))
    assert [row[:3] for row in actual] == [(1, 0, 4), (2, 3, 1), (3, 2, 0)]
    assert [row[3] for row in actual] == pytest.approx([score_1, score_2, score_3])


def test_hop_counts_follow_edge_direction_and_terminate_on_cycles(spark):
    edges_df = make_dataframe(
        spark, [(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (5, 1)], "src int, dst int"
    )
    hops_df = hop_counts(edges_df, make_dataframe(spark, [(1,)], "node int"))
    assert collect_rows(hops_df) == [(1, 0), (2, 1), (3, 1), (4, 2)]
