"""Compute n-gram counts for a Kneser-Ney model in Spark, from the highest order down.

N-grams are sharded by hash, so a frequent word or context cannot skew a task. Each shard writes its
counts and emits two outputs: one continuation for each n-gram's suffix, and partial statistics
for each n-gram's context. Nothing is pruned.

Most highest-order n-grams are singletons, which emit no context statistics. A context's singleton
count is its occurrence count as an n-gram one order lower, minus that of its repeated n-grams.

An n-gram shares its next-to-last word, the *pivot*, with its suffix and its context. The work is
partitioned by pivot into independent passes, so only one pass's shuffle data is on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.llm.arrays import chain, lengths_to_offsets, concat_ranges, runs, mix64
from aerolake.llm.hash_arrays import ShardedHashTable
from aerolake.llm.parcels import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    RecordShuffler,
    build_records,
    unpack_messages,
)
from aerolake.llm.steps import store
from aerolake.llm.text import slice_batches, hash_words

START, END = mix64(np.array([1, 2], np.uint64))

_GRAMS, _CONTEXTS = 0, 1


def ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram ending at each token, as columns of hashes, and each text's token count.

    A text's tokens are its words followed by one ``END``. They are left-padded with ``START``.
    """
    words, counts = hash_words(texts)
    starts = lengths_to_offsets(counts + order)[:-1] + order - 1
    padded_tokens = np.full(len(words) + order * len(counts), START)
    padded_tokens[concat_ranges(starts, counts)], padded_tokens[starts + counts] = (
        words,
        END,
    )
    ends = concat_ranges(starts, counts + 1)
    return [padded_tokens[ends - lag] for lag in reversed(range(order))], counts + 1


@dataclass(frozen=True)
class NgramTables:
    """Storage layout and key scheme for a model's count tables.

    With ``implied_singles``, the highest-order contexts exclude singleton n-grams. A stored layout
    without this field includes all n-grams.
    """

    folder: str
    order: int
    passes: int
    shards_per_pass: int
    implied_singles: bool = False

    @property
    def postal(self) -> RecordShuffler:
        """The shuffler that routes records to shards."""
        return RecordShuffler(self.passes * self.shards_per_pass)

    def grams(self, order: int) -> ShardedHashTable:
        """Return the n-gram table: raw counts at the highest order, continuation counts below it.

        Unigrams, and the n-grams used to derive singletons, store raw counts in a second column.
        """
        if order == 1:
            return ShardedHashTable(self.folder, "words", self.shards_per_pass, 2)
        n_columns = 2 if self.omits_singles(order + 1) else 1
        return ShardedHashTable(
            self.folder, f"grams{order}", self.postal.receivers, n_columns
        )

    def contexts(self, order: int) -> ShardedHashTable:
        """Return the context table: total count, and the number of n-grams with count 1, 2 and 3+.

        Most contexts have a total of 1. These are omitted unless they end in ``START``, because
        they can be inferred from their presence in the n-gram table one order lower.
        """
        return ShardedHashTable(
            self.folder, f"contexts{order}", self.postal.receivers, 4
        )

    def omits_singles(self, order: int) -> bool:
        """Return whether this order's contexts omit singletons, unless they end in ``START``."""
        return self.implied_singles and order == self.order

    def gram_keys(self, words: list[np.ndarray]) -> np.ndarray:
        """Return the hash key of each n-gram."""
        return self._key(words, pivots=words[-2]) if len(words) > 1 else words[0]

    def context_keys(self, words: list[np.ndarray]) -> np.ndarray:
        """Return the hash key of each context."""
        return self._key(words, pivots=words[-1])

    def pass_of(self, pivots: np.ndarray) -> np.ndarray:
        """Return the index of the pass that counts each pivot's n-grams."""
        return pivots & self.passes - 1

    def _key(self, words: list[np.ndarray], pivots: np.ndarray) -> np.ndarray:
        """Hash the words with the pass index in the high bits, so each pass has its own shards."""
        pass_bits = self.passes.bit_length() - 1
        return self.pass_of(pivots) << 63 - pass_bits << 1 | chain(*words) >> pass_bits


def count_ngrams(texts: DataFrame, tables: NgramTables) -> None:
    """Count the n-grams in the binary column ``text`` and write every shard of ``tables``."""
    shuffle = tables.postal.deliver
    shards_per_pass = tables.shards_per_pass
    unigram_dfs = []
    for pass_index in range(tables.passes):
        shards = range(pass_index * shards_per_pass, (pass_index + 1) * shards_per_pass)
        messages = texts.mapInArrow(
            partial(_count_partition_ngrams, tables, pass_index), MESSAGE_SCHEMA
        )
        for order in range(tables.order, 0, -1):
            messages = shuffle(messages, partial(_reduce_shard, tables, order), shards)
        unigram_dfs.append(store(messages))
    unigrams = reduce(DataFrame.union, unigram_dfs)
    shuffle(unigrams, partial(_write_words, tables), range(shards_per_pass)).count()


def _record_dtype(n_words: int, n_counts: int) -> np.dtype:
    return np.dtype([("counts", "i8", (n_counts,)), ("words", "u8", (n_words,))])


def _sum_counts_by_key(
    keys: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, each with a record of summed counts and words."""
    sort_indices = keys.argsort()
    starts, _ = runs(keys[sort_indices])
    totals = np.add.reduceat(counts.take(sort_indices, axis=0), starts)
    unique_indices = sort_indices[starts]
    dtype = _record_dtype(words.shape[1], counts.shape[1])
    return keys[unique_indices], build_records(
        dtype, totals, words.take(unique_indices, axis=0)
    )


def _combine_ngrams(
    tables: NgramTables, words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _sum_counts_by_key(tables.gram_keys(list(words.T)), words, counts)


def _merge_received_ngrams(
    tables: NgramTables, order: int, mail: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a shard's partial n-gram counts. The last count column is the occurrence count."""
    grams = unpack_messages(
        mail, _record_dtype(order, 1 if order == tables.order else 2), _GRAMS
    )
    return _combine_ngrams(tables, grams["words"], grams["counts"])


def _count_partition_ngrams(
    tables: NgramTables, number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in slice_batches(batches, tables.passes * BLOCK_BYTES):
        chunks = []
        for batch in slice_batches([block]):
            words, _ = ngrams(batch["text"], tables.order)
            pass_rows = np.flatnonzero(tables.pass_of(words[-2]) == number)
            chunks.append(np.stack([column[pass_rows] for column in words], axis=1))
        words = np.concatenate(chunks)
        keys, grams = _combine_ngrams(tables, words, np.ones((len(words), 1), np.int64))
        shards = tables.grams(tables.order).shard_of(keys)
        yield from tables.postal.post(grams, shards, _GRAMS).to_batches()


def _reduce_shard(tables: NgramTables, order: int, mail: pa.Table) -> pa.Table:
    """Aggregate a shard's n-grams for this order and its contexts for the next higher order."""
    shard = mail["address"][0].as_py()
    emit = tables.postal.post
    if order < tables.order:
        _write_contexts(tables, order + 1, shard, mail)
    keys, grams = _merge_received_ngrams(tables, order, mail)
    if order == 1:
        return emit(grams, tables.grams(1).shard_of(keys), _GRAMS)

    words = grams["words"]
    counts = grams["counts"][:, 0]
    occurrences = grams["counts"][:, -1]
    table = tables.grams(order)
    table.write(shard, keys, *[counts, occurrences][: table.columns])

    continuations = np.stack([np.ones_like(counts), occurrences], axis=1)
    keys, suffixes = _combine_ngrams(tables, words[:, 1:], continuations)
    # Unigrams are not partitioned by pass, so reuse this pass's shards to pre-aggregate them.
    shard_offset = shard - shard % tables.shards_per_pass if order == 2 else 0
    suffix_messages = emit(
        suffixes, tables.grams(order - 1).shard_of(keys) + shard_offset, _GRAMS
    )

    if tables.omits_singles(order):
        keep_mask = (counts > 1) | (words[:, -2] == START)
        words = words[keep_mask]
        counts = counts[keep_mask]
    context_stats = np.stack([counts, counts == 1, counts == 2, counts > 2], axis=1)
    keys, contexts = _sum_counts_by_key(
        tables.context_keys(list(words.T[:-1])), words[:, :-1], context_stats
    )
    context_messages = emit(contexts, tables.contexts(order).shard_of(keys), _CONTEXTS)
    return pa.concat_tables([suffix_messages, context_messages])


def _write_contexts(
    tables: NgramTables, order: int, shard: int, mail: pa.Table
) -> None:
    contexts = unpack_messages(mail, _record_dtype(order - 1, 4), _CONTEXTS)
    keys = tables.context_keys(list(contexts["words"].T))
    keys, contexts = _sum_counts_by_key(keys, contexts["words"], contexts["counts"])
    keep_mask = (contexts["counts"][:, 0] > 1) | (contexts["words"][:, -1] == START)
    tables.contexts(order).write(
        shard, keys[keep_mask], *contexts["counts"][keep_mask].T
    )


def _write_words(tables: NgramTables, mail: pa.Table) -> pa.Table:
    keys, unigrams = _merge_received_ngrams(tables, 1, mail)
    tables.grams(1).write(mail["address"][0].as_py(), keys, *unigrams["counts"].T)
    return mail.slice(0, 0)
