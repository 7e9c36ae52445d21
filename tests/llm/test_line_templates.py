"""Test template line removal against hand-written cases and a brute-force reference."""

import math
import random
import re
from collections import defaultdict
from fractions import Fraction

from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from aerolake.llm import plans
from aerolake.llm.line_templates import remove_template_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text


def brute_force(rows, min_documents=10, similarity=Fraction(7, 10)):
    def extract_fields(line):
        tokens = [
            None if re.search(rb"\d", token) else token
            for token in line.encode().split()
        ]
        return [
            ((len(tokens), *tokens[:2]), position, token)
            for position, token in enumerate(tokens)
        ]

    def infer_template(line):
        fields = extract_fields(line)
        counts = sorted((len(ids_by_key[field]) for field in fields), reverse=True)
        support = counts[math.ceil(similarity * len(fields)) - 1] if fields else 0
        literal_fields = tuple(
            field
            for field in fields
            if field[2] and 2 * len(ids_by_key[field]) > support
        )
        raw_tokens = tuple(line.encode().split())
        return (
            literal_fields
            if 2 * len(literal_fields) >= similarity * len(fields)
            else raw_tokens
        )

    doc_lines = [(n, (text or "").split("\n")) for n, text in rows]
    ids_by_key = defaultdict(set)
    for extract_keys in (extract_fields, lambda line: [infer_template(line)]):
        for doc_id, lines in doc_lines:
            for key in (key for line in lines for key in extract_keys(line) if key):
                ids_by_key[key].add(doc_id)
    for doc_id, lines in doc_lines:
        matching_ids = [ids_by_key[infer_template(line)] for line in lines]
        thresholds = [
            2 if len(extract_fields(line)) > 50 else min_documents for line in lines
        ]
        keep_mask = [
            len(ids) < threshold or doc_id == min(ids)
            for ids, threshold in zip(matching_ids, thresholds)
        ]
        retained_lines = [line for line, keep in zip(lines, keep_mask) if keep]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_removes_templates_with_variable_fields_and_preserves_prose(spark):
    rng = random.Random(1)
    bodies = [f"It was {random_text(rng, 6)}" for _ in range(40)]
    rows = [
        (
            n,
            f"Page {n} of 40\n{body}\n\nPosted by {random_text(rng, 1, 9)} in the general forum",
        )
        for n, body in enumerate(bodies)
    ]
    result = remove_template_lines(
        documents(spark, rows), keep_first=False, block_bytes=1000
    )
    assert sorted(result.collect()) == [
        (n, f"{body}\n", 4, 2) for n, body in enumerate(bodies)
    ]


def test_counts_distinct_documents_and_keeps_line_in_first_document(spark):
    rows = [
        (3, "a b"),
        (1, "x\na b"),
        (2, "a  b\ny"),
        (4, "c d\nc d\nc d"),
        (5, "c d"),
        (5, "c d"),
    ]
    corpus = documents(spark, rows).withColumn("crawled", timestamp_seconds("doc_id"))
    result = remove_template_lines(corpus, min_documents=3, carry=["label", "crawled"])
    result = result.filter(unix_seconds("crawled") == col("doc_id"))
    assert sorted(result.select("doc_id", "text", "label").collect()) == [
        (1, "x\na b", "x"),
        (2, "y", "x"),
        (3, "", "x"),
        (4, "c d\nc d\nc d", "x"),
        (5, "c d", "x"),
        (5, "c d", "x"),
    ]


def test_two_document_threshold_applies_to_passages_but_not_short_lines(spark):
    rng, rows, expected = random.Random(3), [], []
    for n_docs in range(2, 10):
        passage = random_text(rng, 51)
        short_line = random_text(rng, 50)
        for position in range(n_docs):
            doc_id = len(rows)
            remainder = f"{random_text(rng, 80)}\n{short_line}"
            rows.append((doc_id, f"{passage}\n{remainder}"))
            expected.append(
                (doc_id, remainder, 3, 1) if position else (*rows[-1], 3, 0)
            )
    result = remove_template_lines(documents(spark, rows), block_bytes=5000)
    assert sorted(result.collect()) == expected


def test_passages_match_with_variable_field_but_not_on_prefix_alone(spark):
    rng = random.Random(4)
    prefix = random_text(rng, 30)
    suffix = random_text(rng, 30)
    texts = [
        f"{prefix} one {suffix}",
        f"{prefix} two {suffix}",
        f"{prefix} {random_text(rng, 31)}",
    ]
    result = remove_template_lines(documents(spark, enumerate(texts)))
    assert [row.text for row in sorted(result.collect())] == [texts[0], "", texts[2]]


def test_removes_numeric_lines_only_on_exact_match(spark):
    # The phone numbers and URLs are synthetic.
    shared_lines = "Tel. +49 30 1234567\nhttps://example.org/page1"
    unique_lines = [f"Tel. +49 30 {n}\nhttps://example.org/item{n}" for n in range(10)]
    numbers = [str(n) for n in range(60)]
    numeric_lines = [" ".join(numbers), " ".join(numbers), " ".join(reversed(numbers))]
    texts = [*(f"{lines}\n{shared_lines}" for lines in unique_lines), *numeric_lines]
    result = remove_template_lines(documents(spark, enumerate(texts)), block_bytes=500)
    cleaned_texts = [row.text for row in sorted(result.collect())]
    assert cleaned_texts == [
        texts[0],
        *unique_lines[1:],
        numeric_lines[0],
        "",
        numeric_lines[2],
    ]


def test_handles_edge_case_rows_and_skewed_prefix_group(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "1 2 3\n\n", random_text(rng, 20_000)] * 11
    texts += [
        "\n".join(f"the same {random_text(rng, 2, 6)}" for _ in range(3))
        for _ in range(150)
    ]
    rows = list(enumerate(texts))
    result = remove_template_lines(documents(spark, rows), block_bytes=200_000)
    assert sorted(result.collect()) == sorted(brute_force(rows))


def test_handles_empty_input(spark):
    assert remove_template_lines(documents(spark, [])).collect() == []


def test_plan_matches_brute_force_on_sample_data(spark, sample_archive):
    rows = (
        plans.read_table(spark, sample_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = plans.template_line_dedup(spark, sample_archive).collect()
    assert sorted(result) == sorted(brute_force(rows))
    assert sum(row.n_removed for row in result) > 100
