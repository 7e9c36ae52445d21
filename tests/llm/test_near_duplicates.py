"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from aerolake.llm import plans
from aerolake.llm.near_duplicates import find_near_duplicates
from aerolake.llm.sketches import SimilarityConfig
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, tokenize_words


def brute_force(rows):
    shingle_sets = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        starts = range(max(len(words) - 4, 1)) if words else ()
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + 5]) for start in starts})
        )
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets, 2):
        overlap = len(shingles_a & shingles_b)
        if (
            overlap
            and 100 * overlap >= 75 * (len(shingles_a) + len(shingles_b) - overlap)
            and id_b not in clusters[id_a]
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(s), min(clusters[n]), n == min(clusters[n])) for n, s in shingle_sets
    )


def assert_matches_brute_force(spark, rows, **options):
    assert sorted(
        find_near_duplicates(documents(spark, rows), **options).collect()
    ) == brute_force(rows)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def test_handles_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    rng = random.Random(1)
    short_words, medium_words, chain_words = (
        random_text(rng, size).split() for size in (8, 404, 600)
    )
    long_text = random_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One \n two",
        long_text,
        apply_random_edits(rng, long_text, 900),
    ]
    texts += [
        " ".join(short_words),
        " ".join(short_words[:7]),
        " ".join(short_words[2:]),
    ]
    texts += [
        " ".join(medium_words),
        " ".join(medium_words[:304]),
        " ".join(medium_words[101:]),
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 25)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_matches_brute_force(spark, [*rows, rows[-1], rows[0]])


def test_handles_large_clusters_near_threshold_with_small_tiles(spark):
    rng = random.Random(2)
    base_text = random_text(rng, 150)
    passage = random_text(rng, 60)
    variant = apply_random_edits(rng, base_text, 7)
    texts = [
        apply_random_edits(rng, text, rng.randrange(9))
        for text in (base_text, variant)
        for _ in range(120)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in rng.sample(texts, 40)]
    texts += [f"{passage} {random_text(rng, rng.randrange(6, 60))}" for _ in range(120)]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), tile_shingles=12_000)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_tile_returns_fewer_edges_than_texts():
    rng = random.Random(3)
    base_text = random_text(rng, 300)
    texts = pa.chunked_array(
        [[apply_random_edits(rng, base_text, 1).encode() for _ in range(60)]]
    )
    assert len(SimilarityConfig().links(texts, np.arange(60), np.arange(60) < 30)) == 59


def test_union_sketch_estimates_jaccard_similarity():
    words = random_text(random.Random(4), 3004).encode().split()
    config = SimilarityConfig(size=512)
    overlapping_texts = pa.array([b" ".join(words[:2004]), b" ".join(words[1000:])])
    _, (sketch_a, sketch_b) = config.sketch(overlapping_texts)
    self_similarity, pair_similarity = config.estimates(
        sketch_a, np.stack([sketch_a, sketch_b])
    )
    assert self_similarity == 1 and abs(pair_similarity - 1 / 3) < 0.07


def test_plan_matches_brute_force_on_sample_data(spark, sample_archive):
    rows = (
        plans.read_table(spark, sample_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        plans.minhash_near_dedup(spark, sample_archive).collect()
    ) == brute_force(rows)
