"""Test source mixing: target sizes, exponentially tilted sampling rates and copy counts."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, get, lit

from aerolake.llm import plans
from aerolake.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    collect_source_totals,
    count_words,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    tokenize_words,
)


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_redistributes_excess_until_no_target_exceeds_cap():
    targets = compute_capped_targets(
        np.array([10, 100, 890, 0]), np.array([3, 1, 2, 1]), 3
    )
    assert targets.tolist() == [30, 300, 670, 0]
    assert compute_capped_targets(np.array([1, 99]), np.array([1, 0]), 3).tolist() == [
        3,
        0,
    ]


def test_rates_are_exponentially_tilted_and_sampled_sizes_meet_targets(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["big", "mid", None, "tiny", "unwanted"], [60, 15, 15, 1, 9], k=3000
    )
    rows = [(n, s, int(rng.lognormvariate(4, 1.3))) for n, s in enumerate(sources)]
    doc_sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    doc_sizes = with_conflicting_columns(doc_sizes)
    weights = {"big": 1, "mid": 2, None: 2, "tiny": 3}
    result = mix_sources(doc_sizes, weights, lot_rows=400).collect()
    assert sorted(row.doc_id for row in result) == list(range(3000))
    assert all(
        0 <= row.copies <= 3 and row.taken == row.copies * row.size for row in result
    )

    groups = group_by_source(result)
    assert sum(g[0].target for g in groups.values()) == pytest.approx(
        sum(r[2] for r in rows)
    )
    assert {row.copies for row in groups["tiny"] if row.size} == {3}
    assert {row.copies for row in groups["unwanted"]} == {0}
    for source in ("big", "mid", None):
        source_rows, target = groups[source], groups[source][0].target
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-8
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=1e-3)
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-100 < row.rate < 3
        ]
        assert min(tilts) == pytest.approx(max(tilts))
    assert set(
        mix_sources(doc_sizes.repartition(7), weights, lot_rows=400).collect()
    ) == set(result)


def test_handles_edge_case_rows_and_sorts_sources(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "word " * 100_000]), (3, "one")]
    source_names = array(*map(lit, ["￿", None, "😀", "Z", "a", "", "a", "Z"]))
    corpus = documents(spark, rows).withColumn(
        "source", get(source_names, col("doc_id").cast("int"))
    )
    assert list(collect_source_totals(count_words(corpus))) == [
        "",
        "Z",
        "a",
        "￿",
        "😀",
        None,
    ]
    result = plans.standard_mix(corpus).collect()
    expected = sorted((doc_id, len(tokenize_words(text))) for doc_id, text in rows)
    assert sorted((row.doc_id, row.size) for row in result) == expected
    assert [row.copies for row in result if row.doc_id == 7] == [1]
    assert {row.copies for row in result if not row.size} == {0}


def test_handles_empty_input(spark):
    assert (
        plans.standard_mix(
            documents(spark, []).withColumn("source", lit("a"))
        ).collect()
        == []
    )


def test_plan_meets_every_target_within_tolerance(spark, sample_archive):
    for source_rows in group_by_source(
        plans.source_mixing(spark, sample_archive).collect()
    ).values():
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.03
        )
