"""Tokenising, bin completion and packing."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerolake.llm import plans
from aerolake.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from aerolake.llm.packing import assemble_sequences, pack_pieces
from aerolake.llm.tokens import tokenize_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE)


def reference_chunks(rows, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = sorted({0, *range(len(ids), 0, -max_length)})
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_packed_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@cache
def fewest_bins(sizes, rooms=(), capacity=30):
    if not sizes:
        return len(rooms)
    options = [(*rooms, capacity - sizes[0])]
    options += [
        (*rooms[:n], free - sizes[0], *rooms[n + 1 :]) for n, free in enumerate(rooms)
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(option)))
        for option in options
        if min(option) >= 0
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 30), max_size=9) | st.lists(st.integers(6, 15), max_size=11)
)
def test_bin_completion_is_optimal(sizes):
    bins = pack_bins(sizes, 30, effort=10**6)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= 30 for items in bins)
    assert (
        lower_bound(sizes, 30)
        <= len(bins)
        == fewest_bins(tuple(sorted(sizes, reverse=True)))
    )


def test_bin_completion_beats_best_fit_and_falls_back_on_low_budget():
    sizes = [51, 27, 26, 23, 23] * 600
    assert (
        len(best_fit_decreasing(sizes, 100))
        == len(pack_bins(sizes, 100, effort=10))
        == 1100
    )
    assert len(pack_bins(sizes, 100, effort=10**5)) == 900


def test_packed_sequences_preserve_token_ids(spark):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "\n",
        " ",
        " ",
        "\x85",
        "a",
        "é",
        "語",
        "'s",
        "1",
        "!",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        "x" * 5000,
        *(" a" * n for n in (62, 63, 64, 127)),
    ]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(500)]
    rows = [*enumerate(texts), (3, "one"), (3, "one")]
    pieces_df = tokenize_documents(
        documents(spark, rows), tokenizer_file(), end_id=2, max_length=64
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64, lot_pieces=500)
    result = packed_df.collect()
    assert sorted(row[:5] for row in result) == sorted(reference_chunks(rows, 64))
    assert sorted(assemble_sequences(packed_df).collect()) == sorted(
        (
            sequence_id,
            b"".join(row.ids for row in pieces),
            [row.offset for row in pieces],
        )
        for sequence_id, pieces in validate_packed_sequences(result, 64).items()
    )


def test_duplicate_documents_are_packed_into_different_sequences(spark):
    pieces_df = spark.range(36).selectExpr(
        "id % 12 AS doc_id", "0 AS piece", "16L AS length"
    )
    sequences = validate_packed_sequences(pack_pieces(pieces_df, 64).collect(), 64)
    assert [len({row.doc_id for row in pieces}) for pieces in sequences.values()] == [
        4
    ] * 9


def test_empty_input(spark):
    assert plans.standard_packing(documents(spark, [])).collect() == []


def test_packing_plan_uses_no_more_sequences_than_best_fit(spark, sample_archive):
    rows = (
        plans.read_table(spark, sample_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = plans.best_fit_packing(spark, sample_archive).collect()
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_chunks(rows, 1024)
    ]
    assert sorted(row[:5] for row in result) == sorted(expected)
    best_fit = best_fit_decreasing([row.length for row in result], 1024)
    assert len(validate_packed_sequences(result, 1024)) <= len(best_fit)
