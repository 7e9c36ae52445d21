"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared
storage and read back as the next stage's ``docs``. All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    length,
    lit,
    row_number,
    sequence,
)

from aerolake.llm import plans
from aerolake.llm.line_templates import remove_template_lines
from aerolake.llm.near_duplicates import find_near_duplicates
from aerolake.llm.steps import store

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _select_valid_documents(docs: DataFrame) -> DataFrame:
    """Select the document columns and drop rows with a null id. Empty input yields empty output."""
    return docs.select(*DOCUMENT_COLUMNS).filter(col("doc_id").isNotNull())


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Texts are scored without truncation, null text is treated as empty, and the threshold is
    inclusive. Duplicate rows are all kept or all dropped. Extra columns and rows with a null id
    are dropped. Empty input yields empty output.
    """
    docs = _select_valid_documents(docs)
    score = plans.quality_score(docs, plans.read_table(spark, sf_dir, "labels"))
    return docs.filter(score >= plans.QUALITY_THRESHOLD)


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove template lines and drop documents that become blank as a result.

    A near-duplicate that loses a passage is dropped entirely, because the next stage would no
    longer detect the remainder as a duplicate. Null text becomes empty, and empty texts are kept.
    Duplicate rows are counted once and are all cleaned, regardless of length. Extra columns and
    rows with a null id are dropped. Empty input yields empty output.
    """
    docs = _select_valid_documents(docs)
    duplicate_flags = (
        find_near_duplicates(docs)
        .groupBy("doc_id")
        .agg((~bool_or("kept")).alias("copy"))
    )
    flagged_docs = docs.join(
        store(duplicate_flags.filter("copy")).hint("shuffle_hash"), "doc_id", "left"
    )
    cleaned_docs = remove_template_lines(
        store(flagged_docs), carry=["lang", "source"], copy_column="copy"
    )
    retained_docs = cleaned_docs.filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    return _select_valid_documents(
        retained_docs.withColumn("n_chars", length("text").cast("long"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, breaking ties by text.

    Texts are compared without truncation, and texts with no words never match. Duplicate rows are
    reduced to one. Extra columns and rows with a null id are dropped. Empty input yields empty
    output.
    """
    docs = _select_valid_documents(docs)
    retained_ids = find_near_duplicates(docs).filter("kept").select("doc_id")
    return _deduplicate_by_id(
        docs.join(retained_ids.hint("shuffle_hash"), "doc_id", "semi")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix, emitting zero to three copies of each.

    Copies keep the original id. Documents with no words are dropped. Rows that share an id, which
    the previous stage never produces, each get the maximum copy count for that id. A null source
    is treated as a separate source. Extra columns and rows with a null id are dropped. Empty input
    yields empty output.
    """
    docs = _select_valid_documents(docs)
    sampled_docs = plans.standard_mix(docs).filter(col("copies") > 0)
    copy_counts = sampled_docs.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    docs_with_counts = docs.join(copy_counts.hint("shuffle_hash"), "doc_id")
    return _select_valid_documents(
        docs_with_counts.withColumn("copy", explode(sequence(lit(1), "copies")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including copies, and pack the chunks into 1,024-token sequences.

    Null or empty text produces only the end token, and long text is split into multiple chunks.
    Extra columns and rows with a null id are ignored. Empty input yields empty output.
    """
    return plans.standard_packing(docs)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    is_first = (
        row_number().over(Window.partitionBy("doc_id").orderBy(*DOCUMENT_COLUMNS[1:]))
        == 1
    )
    return docs.withColumn("first", is_first).filter("first").drop("first")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_template_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
