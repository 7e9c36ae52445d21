"""Query plans that run each operator with standard settings, given ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``. Plans
that can be expressed in SQL are followed by a DuckDB reference query, and tests compare the two.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from aerolake.llm.exact_duplicates import find_exact_duplicates
from aerolake.llm.language_model import train_language_model
from aerolake.llm.line_templates import remove_template_lines
from aerolake.llm.mixing import mix_sources, collect_source_totals, count_words
from aerolake.llm.near_duplicates import find_near_duplicates
from aerolake.llm.packing import pack_pieces
from aerolake.llm.quality import QualityClassifier
from aerolake.llm.style_tree import extract_main_text
from aerolake.llm.substrings import remove_repeated_substrings
from aerolake.llm.tokens import tokenize_documents
from aerolake.llm.vector_search import quantize, top_inner_products
from aerolake.sources.archive import Archive

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_TOKEN = 2
SEQUENCE_LENGTH = 1024
QUERY_EVERY, NEIGHBOURS = 50, 5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(Archive(spark, data_dir).path(table))


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50+ byte repeats of earlier documents; return counts and a digest of the rest."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return remove_template_lines(read_table(spark, data_dir, "documents"))


def kneser_ney_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model, holding one fifth out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 5)
    model = train_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Train a classifier with one quarter of the labels held out and return its score column."""
    model = QualityClassifier.train(
        documents, labels.filter(~_in_fold(2, 4)), metadata=["n_chars"]
    )
    return model.score(documents)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good and whether it meets the threshold."""
    documents = read_table(spark, data_dir, "documents").filter(
        col("doc_id").isNotNull()
    )
    score = quality_score(documents, read_table(spark, data_dir, "labels"))
    scored_df = documents.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def standard_mix(documents: DataFrame) -> DataFrame:
    """Mix sources, assigning ``SOURCE_WEIGHTS`` round-robin in source name order."""
    word_counts = count_words(documents)
    return mix_sources(
        word_counts,
        dict(zip(collect_source_totals(word_counts), cycle(SOURCE_WEIGHTS))),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    mix = standard_mix(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = """
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                   'abcdefghijklmnopqrstuvwxyz') AS lowered FROM documents)
    WINDOW equal AS (PARTITION BY lowered)
"""


def standard_packing(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(documents, tokenizer_path, END_TOKEN, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return standard_packing(read_table(spark, data_dir, "documents"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


EXACT_TOP_K_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score FROM scored
    WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""
