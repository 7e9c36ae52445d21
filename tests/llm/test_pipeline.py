"""Corpus pipeline stages, tested in isolation and end to end."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from aerolake.llm.steps import store
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "All of this footer is made up"
CLEAN = range(100)
JUNK = range(100, 140)
NEAR_COPY = 140
LONG = 141


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    texts = [f"{random_text(rng, rng.randrange(40, 160))}\n{FOOTER}" for _ in CLEAN]
    texts += [f"{random_text(rng, 1, 10**6).upper()}!! " * 80 for _ in JUNK]
    texts += [f"Again: {texts[7]}", random_text(rng, 30_000, 10**6), *EDGE_CASE_TEXTS]
    sources = ["a", "a", "a", "b", None]
    rows = [
        (n, t, None, sources[n % 5], len(t) if t else None) for n, t in enumerate(texts)
    ]
    rows += [rows[5], (None, texts[1], None, None, None)]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n in CLEAN)) for n in [*CLEAN, *JUNK]]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def run_stage(spark, folder, stage):
    result_df = stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert result_df.dtypes == spark.createDataFrame([], DOCUMENT_SCHEMA).dtypes
    return result_df.collect()


def test_drops_low_quality_documents(spark, folder):
    doc_ids = {
        row.doc_id
        for row in run_stage(spark, folder, corpus_pipeline.keep_good_quality)
    }
    assert doc_ids >= {*CLEAN, NEAR_COPY} and doc_ids.isdisjoint([*JUNK, None])


def test_only_the_first_document_keeps_the_footer(spark, folder):
    rows = run_stage(spark, folder, corpus_pipeline.drop_template_lines)
    assert [row.doc_id for row in rows if FOOTER in row.text] == [0]
    assert len(rows) == 150 and all(row.n_chars == len(row.text) for row in rows)
    assert {row.source for row in rows if row.doc_id % 5 == 3} == {"b"}


@pytest.mark.parametrize("copies", [1, 12])
def test_dedup_keeps_passage_once_and_fully_removes_near_duplicates(
    spark, folder, copies
):
    rng = random.Random(2)
    article = "\n".join(random_text(rng, 70) for _ in range(6))
    quote = random_text(rng, 55)
    bodies = [random_text(rng, 90), random_text(rng, 90)]
    # The quote first appears in a near-duplicate and must not be lost when that row is dropped.
    texts = [
        article,
        *(f"{random_text(rng, n + 1)} {article}\n{quote}" for n in range(copies)),
    ]
    texts += [f"{body}\n{quote}" for body in bodies]
    rows = [(n, text, None, "a", len(text)) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    for stage in (
        corpus_pipeline.drop_template_lines,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs = store(stage(spark, docs, folder))
    assert [row.text for row in sorted(docs.collect())] == [
        article,
        texts[-2],
        bodies[1],
    ]


def test_keeps_one_row_per_duplicate_group(spark, folder):
    rows = run_stage(spark, folder, corpus_pipeline.drop_near_duplicates)
    assert sorted(row.doc_id for row in rows) == [
        n for n in range(149) if n != NEAR_COPY
    ]


def test_mixing_upsamples_and_downsamples_rows(spark, folder):
    counts = Counter(
        row.doc_id for row in run_stage(spark, folder, corpus_pipeline.mix_to_weights)
    )
    assert {counts[n] for n in CLEAN if n % 5 >= 3} == {3} == {max(counts.values())}
    assert any(counts[n] == 0 for n in [*CLEAN, LONG])


def test_pipeline_end_to_end(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    counts = Counter(row.doc_id for row in pieces if row.piece == 0)
    assert set(counts).isdisjoint([*JUNK, NEAR_COPY]) and max(counts.values()) == 3
    assert max(row.offset + row.length for row in pieces) <= 1024


def test_all_stages_handle_empty_input(spark, folder):
    docs = spark.createDataFrame([], DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
