"""Test block-based exact deduplication against a reference that groups by the full text."""

import hashlib
import random
from collections import defaultdict

import duckdb

from aerolake.llm import plans
from aerolake.llm.exact_duplicates import find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text


def assert_matches_reference(spark, rows, **options):
    ids_by_text = defaultdict(set)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].add(doc_id)
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert sorted(
        find_exact_duplicates(documents(spark, rows), **options).collect()
    ) == sorted(expected)


def test_distinguishes_texts_by_length_and_block_order(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["ab", "AB", "é"], k=rng.randrange(8))) for _ in range(300)
    ]
    texts += [char * length for char in "a\0" for length in range(15)]
    assert_matches_reference(spark, list(enumerate(texts)), block_bytes=2)


def test_handles_edge_case_and_long_texts(spark):
    long_text = random_text(random.Random(2), 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "äöü i̇stanbul s k",
        "ÄÖÜ İSTANBUL ſ K",
        "one ",
    ]
    rows = list(
        enumerate(
            [*texts, long_text, long_text.replace("w", "W"), long_text[:-1] + "!"],
            start=-5,
        )
    )
    assert_matches_reference(
        spark, [*rows, rows[3], rows[-1], (0, long_text)], block_bytes=16_384
    )


def test_handles_skew_from_frequent_blocks(spark):
    texts = (
        ["same text"] * 1500 + [f"same{n % 700}" for n in range(1200)] + [None] * 1100
    )
    assert_matches_reference(spark, list(enumerate(texts)), block_bytes=4)


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [])


def test_plan_matches_reference_sql(spark, sample_archive):
    table = duckdb.read_parquet(f"{sample_archive}/documents.parquet")
    expected = table.query("documents", plans.EXACT_DEDUP_SQL).fetchall()
    assert sorted(plans.exact_dedup(spark, sample_archive).collect()) == sorted(
        expected
    )
