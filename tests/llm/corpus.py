"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """address block carried copies count digest draw first group_size identity index keep_id
    kept key label leader lot name node n_removed offset parts position rate route score shard site
    size tag target value vector weight _salt""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÄÖÜ İstanbul ſ K",
    "a\x00b c d",
    "😀" * 30,
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns to check that operators handle column name collisions."""
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, adding a null-id row and conflicting columns."""
    ids, texts = zip(*rows, (None, "a row without an id is no document"))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate space-separated random words that contain no digits."""
    digits_to_letters = str.maketrans("0123456789", "abcdefghéj")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def tokenize_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace. This is the reference tokeniser."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
