"""The factorisation machine and the quality classifier."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, when

from aerolake.llm import plans
from aerolake.llm.factorization import FactorizationMachine, SparseRows
from aerolake.llm.quality import QualityClassifier
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(rng.normal(size=9), rng.normal(size=(9, 3)))
    features = np.array([0, 2, 3, 7])
    values = rng.normal(size=4)
    entries = list(zip(features, values))
    expected = sum(model.weights[i] * x for i, x in entries) + sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    assert model.logits(SparseRows(features, values, np.array([4]))) == pytest.approx(
        [expected]
    )


def test_factorization_machine_learns_xor():
    bits = np.random.default_rng(2).integers(0, 2, (400, 2))
    rows = SparseRows(
        (bits + [0, 2]).ravel(), np.ones(800, np.float32), np.full(400, 2)
    )
    labels = bits[:, 0] ^ bits[:, 1]
    model = FactorizationMachine.fit(rows, labels, features=4, rank=4, epochs=100)
    assert ((model.probabilities(rows) > 0.5) == labels).all()


def test_classifier_learns_from_capped_sample_and_scores_edge_cases(spark):
    rng = random.Random(3)
    texts = [
        random_text(rng, 60) if n % 2 else f"{random_text(rng, 1)} " * 60
        for n in range(300)
    ]
    rows = [
        *enumerate([*texts, random_text(rng, 50_000), *EDGE_CASE_TEXTS]),
        (1, texts[1]),
    ]
    labels = [
        *((n, n % 2) for n in range(200)),
        (0, 0),
        (301, None),
        (None, 1),
        (999, 0),
    ]
    corpus = documents(spark, rows).withColumn(
        "kind", when(col("doc_id") % 3 == 0, "forum")
    )
    model = QualityClassifier.train(
        corpus, spark.createDataFrame(labels, LABEL_SCHEMA), ["kind"], 100
    )
    scores = dict(corpus.select("doc_id", model.score(corpus)).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert all((scores[n] >= 0.7) == n % 2 for n in range(200, 300))
    assert scores[301] == scores[302]


def test_scores_default_to_one_half_without_training_data(spark):
    model = QualityClassifier.train(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    corpus = documents(spark, [(1, "some text")])
    assert {score for (score,) in corpus.select(model.score(corpus)).collect()} == {0.5}
    assert corpus.limit(0).select(model.score(corpus)).collect() == []


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_archive):
    labels = plans.read_table(spark, sample_archive, "labels")
    result_df = plans.quality_classifier(spark, sample_archive)
    held_out = result_df.filter("held_out").join(labels, "doc_id").collect()
    assert (
        sum(row.predicted == row.quality for row in held_out)
        >= 0.97 * len(held_out)
        > 50
    )

    corpus = plans.read_table(spark, sample_archive, "documents")
    flipped = when(
        col("doc_id").isin([row.doc_id for row in held_out]), 1 - col("quality")
    )
    corrupted_labels = labels.withColumn("quality", coalesce(flipped, "quality"))
    score = plans.quality_score(corpus, corrupted_labels)
    rescored = corpus.select("doc_id", score).collect()
    assert dict(rescored) == dict(result_df.select("doc_id", "score").collect())
