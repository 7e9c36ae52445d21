"""Suffix sorting and substring deduplication, checked against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolake.llm import plans
from aerolake.llm.arrays import lengths_to_offsets
from aerolake.llm.substrings import remove_repeated_substrings
from aerolake.llm.suffix_sort import build_suffix_arrays
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text


def brute_force(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - window + 1):
            first_doc_ids.setdefault(text[start : start + window], doc_id)
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_doc_ids[text[start : start + window]] < doc_id:
                mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, removed in zip(text, mask) if not removed
        )


def assert_matches_brute_force(spark, rows, window=50, **options):
    result = remove_repeated_substrings(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert sorted(actual) == sorted(brute_force(rows, window))


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=4))
def test_suffix_arrays_equal_sorted_suffixes(strings):
    strings = [[*symbols, 0] for symbols in strings]
    offsets = lengths_to_offsets(np.array([len(symbols) for symbols in strings]))
    expected = [
        offset + start
        for symbols, offset in zip(strings, offsets)
        for start in sorted(range(len(symbols)), key=lambda start: symbols[start:])
    ]
    assert build_suffix_arrays(np.concatenate(strings), offsets).tolist() == expected


def test_duplicates_near_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    base = random_text(rng, 200)
    long_text = random_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base,
        base[:300] + "!" + base[301:],
        long_text,
        long_text[70_000:],
    ]
    texts += [
        "z" * 500,
        "z" * 49,
        "z" * 50,
        "ab" * 200,
        "ba" * 40,
        "\0" * 70,
        "\0" * 60,
    ]
    texts += [
        random_text(rng, 9) + base[100 : 100 + size] + random_text(rng, 9)
        for size in range(40, 60)
    ]
    rows = [(doc_id * 2**40 - 2**44, text) for doc_id, text in enumerate(texts)]
    same_id_text = random_text(rng, 40)
    assert_matches_brute_force(
        spark,
        [
            *rows,
            rows[15],
            (5, same_id_text),
            (5, same_id_text),
            (5, same_id_text + base),
        ],
        block_bytes=30_000,
    )


def test_matches_use_original_text_and_never_span_document_boundaries(spark):
    a, b, c = "a1b2c3", "d4e5f6", "g7h8i9"
    assert_matches_brute_force(
        spark,
        [(1, a + b), (2, a + b + c), (3, b + c), (4, c), (5, a), (6, c + a)],
        window=12,
    )


@pytest.mark.parametrize("limit", ["parcels.FAN_OUT", "substrings._MOST_SIGHTINGS"])
def test_passage_repeated_in_many_contexts(spark, monkeypatch, limit):
    monkeypatch.setattr(f"aerolake.llm.{limit}", 3)
    rng = random.Random(2)
    passage = random_text(rng, 9)
    rows = [
        (n, random_text(rng, 8, 12) + passage + random_text(rng, 8, 12))
        for n in range(600)
    ]
    assert_matches_brute_force(spark, rows, block_bytes=20_000)


@pytest.mark.parametrize("window", [1, 7, 20])
def test_random_texts_over_binary_alphabet(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(80)]
    assert_matches_brute_force(spark, rows, window, block_bytes=3000)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_dedup_plan_hashes_retained_bytes(spark, sample_archive):
    rows = (
        plans.read_table(spark, sample_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(rows, 50)
    ]
    assert sorted(plans.suffix_array_dedup(spark, sample_archive).collect()) == sorted(
        expected
    )
