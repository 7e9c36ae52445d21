"""Text scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998)."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aerolake.llm.arrays import lengths_to_offsets
from aerolake.llm.hash_arrays import MappedTableReader, distribute_to_workers
from aerolake.llm.ngram_counts import NgramTables, count_ngrams, ngrams
from aerolake.llm.parcels import BLOCK_BYTES, compute_block_count
from aerolake.llm.text import select_id_and_text, slice_batches
from aerolake.scratch import new_scratch_path
from aerolake.sources import files

_LAYOUT_FILE = "layout.json"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_NGRAM_STATS_COLUMNS = (
    "order",
    "entries",
    "total",
    "occurrences",
    "n1",
    "n2",
    "n3",
    "n4",
)

# Discounts for counts 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its n-gram count tables and summary statistics for each order."""

    tables: NgramTables
    census: dict[int, Row]

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.census[1].occurrences

    def discounts(self, order: int) -> np.ndarray:
        """Estimate the discounts for counts 0, 1, 2 and 3+ from the counts of counts."""
        n = [self.census[order][f"n{count}"] for count in range(1, 5)]
        if all(n):
            base_discount = n[0] / (n[0] + 2 * n[1])
            estimates = [
                k - (k + 1) * base_discount * n[k] / n[k - 1] for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0.0, *estimates])
        return np.array(_FALLBACK_DISCOUNTS)

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute each document's log10 probability (``score``) and ``perplexity`` without a shuffle.

        Also returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``
        (unigram log10 probability with add-0.5 smoothing). Out-of-vocabulary words share a single
        vocabulary entry. Null and empty texts are scored as just the end token. Every document
        produces a row. A model trained on an empty corpus scores every document 0.
        """
        scores = select_id_and_text(documents).mapInArrow(
            lambda batches: self._score_batches(batches), _SCORES_SCHEMA
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tables = self.tables
        orders = range(2, self.tables.order + 1)
        vocabulary = MappedTableReader(tables.grams(1))
        ngram_readers = {
            order: MappedTableReader(tables.grams(order)) for order in orders
        }
        context_readers = {
            order: MappedTableReader(tables.contexts(order)) for order in orders
        }
        stats = self.census[1]
        empty_context_stats = [
            [stats.total, stats.n1, stats.n2, stats.entries - stats.n1 - stats.n2]
        ]

        for batch in slice_batches(batches, BLOCK_BYTES):
            words, lengths = ngrams(batch["text"], tables.order)
            doc_offsets = lengths_to_offsets(lengths)[:-1]
            ngram_counts = vocabulary.counts(words[-1])
            counts, occurrences = ngram_counts.T
            probs = self._interpolate(
                1, counts, np.array(empty_context_stats), 1 / (stats.entries + 1)
            )
            for order in orders:
                context_stats = context_readers[order].counts(
                    tables.context_keys(words[-order:-1])
                )
                min_totals = (
                    ngram_counts[:, 1]
                    if tables.omits_singles(order)
                    else ngram_counts[:, 0] > 0
                )
                _add_singletons(context_stats, min_totals, doc_offsets)
                ngram_counts = ngram_readers[order].counts(
                    tables.gram_keys(words[-order:])
                )
                probs = self._interpolate(
                    order, ngram_counts[:, 0], context_stats, probs
                )
                del context_stats, min_totals
            base_probs = (occurrences + 0.5) / (
                stats.occurrences + 0.5 * (stats.entries + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(
                        occurrences > 0, doc_offsets, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(np.log10(base_probs), doc_offsets),
                    "score": np.add.reduceat(np.log10(probs), doc_offsets),
                }
            )

    def _interpolate(
        self,
        order: int,
        counts: np.ndarray,
        context_stats: np.ndarray,
        lower_probs: np.ndarray | float,
    ) -> np.ndarray:
        """Discount the counts and redistribute the discounted mass by the lower-order probabilities."""
        discounts = self.discounts(order)
        totals = context_stats[:, 0]
        discounted = counts - discounts.take(counts, mode="clip")
        backoff_mass = context_stats @ discounts
        return np.where(
            totals > 0,
            (discounted + backoff_mass * lower_probs) / np.maximum(totals, 1),
            lower_probs,
        )


def _add_singletons(
    context_stats: np.ndarray, min_totals: np.ndarray, doc_offsets: np.ndarray
) -> None:
    """Add the singleton n-grams omitted from storage to each token's context statistics, in place.

    The context is the previous token's n-gram, whose ``min_totals`` entry is a lower bound on its total.
    """
    singletons = np.maximum(np.roll(min_totals, 1) - context_stats[:, 0], 0)
    singletons[doc_offsets] = 0
    context_stats[:, 0] += singletons
    context_stats[:, 1] += singletons


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    passes: int = 4,
    shard_bytes: int = BLOCK_BYTES,
    folder: str | None = None,
) -> LanguageModel:
    """Train a model by counting all lowercased word n-grams, with an end token after each text.

    The model is stored as one shard per ``shard_bytes`` of text. To reuse it in later applications,
    pass a new ``folder`` on storage shared by the executors. ``passes`` must be a power of two;
    more passes scan the text more often but reduce peak disk usage.

    Null and empty texts contribute only the end token. Duplicate rows are counted each time.
    Texts are never truncated. Rows with a null id and extra columns are ignored.
    """
    if order < 2 or passes.bit_count() != 1:
        raise ValueError("the order must be at least 2, and passes a power of two")
    spark = documents.sparkSession
    texts = select_id_and_text(documents).select("text")
    shards_per_pass = math.ceil(compute_block_count(texts, shard_bytes) / passes)
    folder = files.qualify_path(spark, folder or new_scratch_path(spark, "ngrams"))
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    tables = NgramTables(folder, order, passes, shards_per_pass, implied_singles=True)
    count_ngrams(texts, tables)
    files.write_text(spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(asdict(tables)))
    return load_language_model(spark, folder)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a trained model from ``folder``."""
    folder = files.qualify_path(spark, folder)
    layout = json.loads(files.read_text(spark, f"{folder}/{_LAYOUT_FILE}"))
    tables = NgramTables(**layout | {"folder": folder})
    distribute_to_workers(spark, folder)
    return LanguageModel(tables, _collect_ngram_stats(spark, tables))


def _collect_ngram_stats(spark: SparkSession, tables: NgramTables) -> dict[int, Row]:
    """Collect the number of n-grams, their total counts and the counts of counts 1 to 4 per order."""

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_ids = [
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ]
        for order in range(1, tables.order + 1):
            reader, sums = MappedTableReader(tables.grams(order)), np.zeros(
                len(_NGRAM_STATS_COLUMNS) - 1, np.int64
            )
            for shard in (
                reader.shard(n) for n in shard_ids if n < reader.table.shards
            ):
                counts = shard.counts_at(np.arange(len(shard.keys)))
                counts_of_counts = np.bincount(counts[:, 0].clip(max=5), minlength=5)[
                    1:5
                ]
                sums += [
                    len(counts),
                    counts[:, 0].sum(),
                    counts[:, -1].sum(),
                    *counts_of_counts,
                ]
            yield pa.record_batch(
                [[value] for value in (order, *sums.tolist())],
                list(_NGRAM_STATS_COLUMNS),
            )

    schema = ", ".join(f"`{name}` long" for name in _NGRAM_STATS_COLUMNS)
    partial_stats = spark.range(tables.grams(tables.order).shards).mapInArrow(
        compute_partial_stats, schema
    )
    totals = partial_stats.groupBy("order").agg(
        *[F.sum(name).alias(name) for name in _NGRAM_STATS_COLUMNS[1:]]
    )
    return {row.order: row for row in totals.collect()}
