"""Vectorized word splitting and hashing over a batch of texts stored in one byte buffer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from aerolake.llm.arrays import (
    GOLDEN_GAMMA,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
    runs,
    mix64,
)

# Bytes of text a task processes at a time. Intermediate arrays use about 20 times as much memory.
SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def select_id_and_text(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` and ``text`` (UTF-8 bytes, empty if null), dropping rows with a null id."""
    text = coalesce(col("text").cast("binary"), lit(b""))
    valid_docs = documents.filter(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, count in zip(*runs(offsets // slice_bytes)):
            yield batch.slice(start, count)


class Words(NamedTuple):
    """Byte offsets and lengths of the words in a batch, and the word count per text."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


class TextBuffer:
    """Texts concatenated in ``data``, each followed by a line feed.

    ``padded`` adds trailing zeros, and ``octets[i]`` is the eight bytes at offset ``i`` as a uint64.
    """

    def __init__(
        self, column: pa.Array | pa.ChunkedArray, lower: bool = False, padding: int = 0
    ):
        empty = pa.scalar(b"", column.type)
        line_feed = pa.scalar(b"\n", column.type)
        data, self.bounds = get_binary_buffers(
            pc.binary_join_element_wise(column, empty, line_feed)
        )
        self.lengths = np.diff(self.bounds) - 1
        self.padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
        self.data = self.padded[: len(data)]
        self.octets = np.ndarray(len(data) + padding, "<u8", self.padded, strides=(1,))
        if lower:
            self.data += (self.data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))

    def words(self) -> Words:
        """Split the texts on ASCII whitespace and return the word spans in order."""
        in_word = np.zeros(len(self.data) + 1, bool)
        in_word[1:] = (self.data != ord(" ")) & (
            self.data - ord("\t") > ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2].copy()
        return Words(
            starts, boundaries[1::2] - starts, np.diff(starts.searchsorted(self.bounds))
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        sums = self.octets[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        sums += lengths.view(np.uint64) * GOLDEN_GAMMA
        long_idx = np.flatnonzero(lengths > 8)
        num_tails = (lengths[long_idx] - 1) >> 3
        offsets = concat_ranges(1, num_tails) << 3
        tails = self.octets[np.repeat(starts[long_idx], num_tails) + offsets]
        tails &= _LOW_BYTE_MASKS.take(
            np.repeat(lengths[long_idx], num_tails) - offsets, mode="clip"
        )
        tails += offsets.view(np.uint64) * GOLDEN_GAMMA
        sums[long_idx] += np.add.reduceat(
            mix64(tails), lengths_to_offsets(num_tails)[:-1]
        )
        return mix64(sums)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of each byte position. ``positions`` must be sorted ascending."""
        return np.repeat(
            np.arange(len(self.lengths)), np.diff(positions.searchsorted(self.bounds))
        )


def hash_words(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every lowercased word in a column, and the word count per row."""
    texts = TextBuffer(column, lower=True)
    words = texts.words()
    return texts.hashes(words.starts, words.lengths), words.counts
