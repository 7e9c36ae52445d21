"""A quality classifier based on hashed words, structural text statistics and metadata.

Pairwise feature interactions let the model learn, for example, that repetition matters more in a
short text than in a long one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    pmod,
    struct,
    xxhash64,
)

from aerolake.llm.arrays import (
    chain,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from aerolake.llm.factorization import FactorizationMachine, SparseRows
from aerolake.llm.text import TextBuffer, Words, select_id_and_text, slice_batches

WORD_FEATURES = 1 << 17
METADATA_FEATURES = 1 << 12

# Each statistic in [0, 1] is encoded as this many ramp features, allowing a nonlinear response.
_NUM_RAMPS = 8
_NUM_STATISTICS = 13
_NUM_FEATURES = WORD_FEATURES + METADATA_FEATURES + _NUM_STATISTICS * _NUM_RAMPS

# Byte classes whose relative frequencies are used as statistics.
_SENTENCE_MARKS = ".,;:?!"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS))),
    "\n",
)


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model and the metadata columns it uses in addition to ``text``."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_examples: int = 10_000,
        rank: int = 8,
        epochs: int = 3,
    ) -> QualityClassifier:
        """Train on ``labels``, which has ``doc_id`` and ``quality`` (1 for good, 0 for bad).

        The model is fitted on the driver, on at most ``max_examples`` labelled documents sampled
        by id hash. Null labels are ignored, and multiple labels for the same id are averaged.
        With no training examples, every score is 0.5.
        """
        doc_labels = labels.filter(col("quality").isNotNull()).groupBy("doc_id")
        doc_labels = doc_labels.agg(avg("quality").alias("label"))
        doc_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "semi")
        sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        examples = select_id_and_text(
            documents, _metadata_features(documents, metadata).alias("metadata")
        )
        examples = examples.join(broadcast(sampled_labels), "doc_id").groupBy(
            "doc_id", "label"
        )
        examples = examples.agg(F.max(struct("text", "metadata")).alias("row"))

        schema = "doc_id long, label double, features array<int>, values array<float>"
        table = (
            examples.select("doc_id", "label", "row.*")
            .mapInArrow(_featurize_batches, schema)
            .toArrow()
        )
        table = table.sort_by("doc_id")
        features, values = (
            table[name].combine_chunks() for name in ("features", "values")
        )
        arrays = features.flatten(), values.flatten(), features.value_lengths()
        rows = SparseRows(*(array.to_numpy() for array in arrays))
        model = FactorizationMachine.fit(
            rows, table["label"].to_numpy(), _NUM_FEATURES, rank, epochs
        )
        return cls(model, tuple(metadata))

    def score(self, documents: DataFrame) -> Column:
        """Return the probability that each row's full text is good. Requires no shuffle.

        Null text is scored as empty, null metadata is its own category, and identical rows get
        identical scores. The broadcast model has a fixed size of a few megabytes.
        """
        broadcast_params = documents.sparkSession.sparkContext.broadcast(
            vars(self.machine)
        )

        def predict_proba(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            model = FactorizationMachine(**broadcast_params.value)
            batches = slice_batches(
                [pa.record_batch({"text": texts, "metadata": metadata})]
            )
            scores = [
                model.probabilities(_extract_features(batch)) for batch in batches
            ]
            return pa.array(np.concatenate([[], *scores]))

        text = coalesce(col("text").cast("binary"), lit(b""))
        return arrow_udf(predict_proba, "double")(
            text, _metadata_features(documents, self.metadata)
        )


def _metadata_features(documents: DataFrame, column_names: Sequence[str]) -> Column:
    """Return a bias feature, then one hashed feature per column. Numbers are log-bucketed."""
    dtypes = dict(documents.dtypes)
    hashes = [lit(0)]
    for name in column_names:
        is_numeric = dtypes[name] in ("int", "bigint", "float", "double")
        value = (
            floor(log1p(F.abs(col(name).cast("double")))) if is_numeric else col(name)
        )
        hashes.append(pmod(F.hash(lit(name), value), lit(METADATA_FEATURES)))
    return F.array(*hashes)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features, values, lengths = _extract_features(batch)
        batch = batch.select(["doc_id", "label"])
        batch = batch.append_column("features", to_list_array(features, lengths))
        yield batch.append_column("values", to_list_array(values, lengths))


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    """Build sparse rows of metadata, ramp-encoded statistics and square-root term frequencies."""
    lowercased = TextBuffer(batch["text"], lower=True)
    words = lowercased.words()
    hashes = lowercased.hashes(words.starts, words.lengths)
    statistics = _compute_text_statistics(TextBuffer(batch["text"]), words, hashes)
    ramps = (
        np.clip(statistics[:, :, None] * _NUM_RAMPS - np.arange(_NUM_RAMPS), 0, 1) - 0.5
    )
    ramps = ramps.reshape(len(batch), -1)
    metadata = batch["metadata"].flatten().to_numpy().reshape(len(batch), -1)
    ramp_features = np.broadcast_to(
        METADATA_FEATURES + np.arange(ramps.shape[1]), ramps.shape
    )
    fixed_features = WORD_FEATURES + np.hstack([metadata, ramp_features])

    row_ids, buckets, counts = _count_values_per_row(
        words.counts, hashes % WORD_FEATURES
    )
    buckets_per_row = np.bincount(row_ids, minlength=len(batch))
    lengths = buckets_per_row + fixed_features.shape[1]
    starts = lengths_to_offsets(lengths)
    features = np.empty(starts[-1], np.int32)
    values = np.empty(starts[-1], np.float32)
    indices = starts[:-1, None] + np.arange(fixed_features.shape[1])
    features[indices], values[indices] = fixed_features, np.hstack(
        [np.ones(metadata.shape), ramps]
    )
    indices = concat_ranges(starts[:-1] + fixed_features.shape[1], buckets_per_row)
    features[indices], values[indices] = buckets, np.sqrt(
        counts / words.counts[row_ids]
    )
    return SparseRows(features, values, lengths)


def _compute_text_statistics(
    texts: TextBuffer, words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Compute character, length and repetition statistics for each text, clipped to [0, 1]."""
    num_rows = len(words.counts)
    num_words = np.maximum(words.counts, 1)
    row_ids = np.arange(num_rows).repeat(words.counts)
    word_bytes = np.maximum(np.bincount(row_ids, words.lengths, num_rows), 1)

    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        class_lookup[list(chars.encode())] = class_id
    class_ids = class_lookup.take(texts.data)
    positions = np.flatnonzero(class_ids)
    num_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        texts.rows_at(positions) * num_classes + class_ids[positions],
        minlength=num_rows * num_classes,
    )
    _, upper, digits, punctuation, symbols, newlines = class_counts.reshape(
        num_rows, num_classes
    ).T

    unigram_row_ids, _, counts = _count_values_per_row(words.counts, hashes >> 32)
    max_repeats = np.zeros(num_rows, np.int64)
    np.maximum.at(max_repeats, unigram_row_ids, counts - 1)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[lengths_to_offsets(words.counts)[:-1][words.counts > 0]] = 0
    bigram_row_ids, _, _ = _count_values_per_row(
        words.counts, chain(prev_hashes, hashes) >> 32
    )
    statistics = (
        np.sqrt(upper / word_bytes),
        np.sqrt(digits / word_bytes),
        np.sqrt(punctuation / word_bytes),
        np.sqrt(symbols / word_bytes),
        np.sqrt((newlines - 1) / num_words),
        word_bytes / num_words / 16,
        np.log(num_words) / 10,
        np.bincount(row_ids, words.lengths == 1, num_rows) / num_words,
        np.bincount(row_ids, words.lengths <= 3, num_rows) / num_words,
        np.bincount(row_ids, prev_hashes == hashes, num_rows) / num_words,
        max_repeats / num_words,
        (words.counts - np.bincount(unigram_row_ids, minlength=num_rows)) / num_words,
        (words.counts - np.bincount(bigram_row_ids, minlength=num_rows)) / num_words,
    )
    return np.stack(statistics, axis=1).clip(0, 1)


def _count_values_per_row(
    lengths: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, value and count of each distinct 32-bit value in each ragged row."""
    keys = np.sort(
        (np.arange(len(lengths)) << 32).repeat(lengths) | values.view(np.int64)
    )
    run_starts, counts = runs(keys)
    return keys[run_starts] >> 32, keys[run_starts] & 0xFFFFFFFF, counts
