"""Exact substring deduplication across documents using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so it is built in independent partitions.
Each window of ``window`` bytes has an *anchor* (minimizer): the substring of about half its length
with the lowest hash. Identical windows have identical anchors. Consecutive windows that share an
anchor form a *fragment*.

1. Document blocks emit their anchors and receive those that occur in multiple documents.
2. The fragments of those anchors are shuffled to shards. Identical fragments are deduplicated to
   the earliest one, first per block and then per shard. A suffix array over each anchor's distinct
   fragments makes identical windows adjacent.
3. The duplicate spans are shuffled back to their blocks and removed.

Hashes are only used for partitioning. Every removal is verified byte by byte, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from aerolake.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    chain,
    lookup_sorted,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from aerolake.llm.parcels import (
    BLOCK_BYTES,
    DocumentBlocks,
    RecordShuffler,
    build_records,
    unpack_messages,
)
from aerolake.llm.suffix_sort import build_suffix_arrays
from aerolake.llm.text import TextBuffer

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

# An anchor with more than _MAX_VARIANTS distinct fragments is extended to the full window to keep
# suffix arrays small. Its shard does this after deduplication. If the anchor is also frequent
# enough to skew the shard (a hot key), the blocks extend it instead, spreading it over all shards.
_MAX_VARIANTS = 64
_MOST_SIGHTINGS = 8192

# Batch sizes for hashing bytes and sorting suffixes, both chosen to fit CPU caches.
_SCAN_BYTES = 1 << 15
_SORT_BYTES = 1 << 18

_OCCURRENCE_DTYPE = np.dtype([("anchor", "u4"), ("variant", "u1"), ("block", "i4")])
_RESPONSE_DTYPE = np.dtype([("anchor", "u8"), ("crowded", "?")])
_SPAN_DTYPE = np.dtype([("start", "u4"), ("length", "u4"), ("block", "i4")])
_FRAGMENTS, _SPANS = 0, 1


def remove_repeated_substrings(
    documents: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed
    ``spans`` (end-exclusive) and the ``kept`` bytes, as binary since removal may split a character.

    Windows are matched against the original input and never cross documents. Nothing is removed
    from null, empty or short texts, or for repetition within one text. Rows with the same id are
    each returned and are not deduplicated against each other. Each text is processed by a single
    task, regardless of length. Empty input yields empty output. Rows with a null id are dropped,
    and other columns are ignored.
    """
    if window < 1:
        raise ValueError("the window must be at least one byte long")
    blocks = DocumentBlocks.of(documents, block_bytes)
    search = _SubstringSearch(window, blocks.postal)
    shuffle = blocks.postal.deliver
    responses = shuffle(blocks.visit(search.report_anchors), search.answer_sightings)
    spans = shuffle(blocks.visit(search.send_fragments, responses), search.find_repeats)
    return blocks.visit(_remove_spans, spans, _RESULT_SCHEMA)


class _Fragments(NamedTuple):
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


@dataclass(frozen=True)
class _SubstringSearch:
    """Search stages for one window size. An anchor key is a shard id followed by a 32-bit hash."""

    window: int
    postal: RecordShuffler

    @property
    def shards(self) -> int:
        return min(self.postal.receivers, 1 << 24)

    @property
    def anchor_bytes(self) -> int:
        return self.window // 16 * 8 or (self.window + 1) // 2

    @property
    def width(self) -> int:
        """Maximum fragment length, rounded up to a multiple of 8 bytes."""
        return (2 * self.window - self.anchor_bytes + 7) // 8 * 8

    @property
    def layout(self) -> np.dtype:
        text_field = ("text", "u8", (self.width // 8,))
        return np.dtype(
            [("anchor", "u4"), *_SPAN_DTYPE.descr, ("doc_id", "i8"), text_field]
        )

    def report_anchors(self, block: int, rows: pa.Table) -> pa.Table:
        """Emit each (anchor, fragment variant) pair once, or twice if multiple texts contain it."""
        texts = TextBuffer(rows["text"], padding=self.width)
        starts, lengths, anchors = self._fragments(texts)
        keys = anchors << 8 | _hash_rows(self._contents(texts, starts, lengths)) >> 56
        order = keys.argsort()
        keys = keys[order]
        row_idx = texts.rows_at(starts)[order]
        is_shared = (keys[1:] == keys[:-1]) & (row_idx[1:] != row_idx[:-1])
        shared_keys = keys[1:][is_shared]
        keys = np.concatenate([keys[runs(keys)[0]], shared_keys[runs(shared_keys)[0]]])
        return self.postal.post(
            build_records(_OCCURRENCE_DTYPE, keys >> 8, keys, block), keys >> 40
        )

    def answer_sightings(self, mail: pa.Table) -> pa.Table:
        """Return anchors reported more than once to their source blocks, flagging hot keys."""
        occurrences = unpack_messages(mail, _OCCURRENCE_DTYPE)
        keys = occurrences["anchor"].astype(np.uint64) << 8 | occurrences["variant"]
        order = keys.argsort()
        keys = keys[order]
        _, counts = runs(keys >> 8)
        _, variant_counts = runs(keys[runs(keys)[0]] >> 8)
        is_shared = np.repeat(counts > 1, counts)
        is_hot = np.repeat(
            (variant_counts > _MAX_VARIANTS) & (counts > _MOST_SIGHTINGS), counts
        )
        anchors = mail["address"][0].as_py() << 32 | keys[is_shared] >> 8
        responses = build_records(_RESPONSE_DTYPE, anchors, is_hot[is_shared])
        return self.postal.post(responses, occurrences["block"][order[is_shared]])

    def send_fragments(self, block: int, rows: pa.Table, mail: pa.Table) -> pa.Table:
        """Emit the fragments of shared anchors, or only spans for duplicates within the block."""
        texts = TextBuffer(rows["text"], padding=self.width)
        starts, lengths, anchors = self._shared_fragments(texts, mail)
        doc_ids = rows["doc_id"].to_numpy()[texts.rows_at(starts)]
        contents = self._contents(texts, starts, lengths)
        fragments = build_records(
            self.layout, anchors, starts, lengths, block, doc_ids, contents
        )
        _, min_doc_ids, group_ids = _deduplicate_fragments(fragments)
        is_dup = doc_ids > min_doc_ids[group_ids]
        span_starts, span_ends = _merge_spans(starts[is_dup], lengths[is_dup])
        spans = build_records(_SPAN_DTYPE, span_starts, span_ends - span_starts, block)
        fragment_msgs = self.postal.post(
            fragments.compress(~is_dup), anchors[~is_dup] >> 32, _FRAGMENTS
        )
        span_msgs = self.postal.post(spans, np.full(len(spans), block), _SPANS)
        return pa.concat_tables([fragment_msgs, span_msgs])

    def find_repeats(self, mail: pa.Table) -> pa.Table:
        """Send each block the spans of its fragments that also occur in an earlier document."""
        fragments = unpack_messages(mail, self.layout, _FRAGMENTS)
        offsets, lengths = self._repeated_parts(fragments)
        starts = fragments["start"] + offsets
        spans = build_records(
            _SPAN_DTYPE, starts, lengths, fragments["block"]
        ).compress(lengths > 0)
        spans = np.concatenate([spans, unpack_messages(mail, _SPAN_DTYPE, _SPANS)])
        return self.postal.post(spans, spans["block"])

    def _fragments(self, texts: TextBuffer) -> _Fragments:
        """Group consecutive windows that share an anchor into fragments."""
        anchor_pos = np.empty(len(texts.data), np.int32)
        for offset in range(0, len(anchor_pos), _SCAN_BYTES):
            chunk = anchor_pos[offset : offset + _SCAN_BYTES]
            chunk[:] = (
                self._lowest_stretches(texts.octets[offset:], len(chunk)) + offset
            )
        tail_lengths = np.minimum(texts.lengths + 1, self.window)
        anchor_pos[concat_ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = -1
        starts, window_counts = runs(anchor_pos)
        is_valid = anchor_pos[starts] >= 0
        starts = starts[is_valid]
        lengths = window_counts[is_valid] + self.window - 1
        return _Fragments(
            starts, lengths, self._anchors(texts, anchor_pos[starts], self.anchor_bytes)
        )

    def _lowest_stretches(self, packed: np.ndarray, num_windows: int) -> np.ndarray:
        """Return the anchor positions of the first ``num_windows`` windows, leftmost on ties."""
        num_candidates = self.window - self.anchor_bytes + 1
        count = num_windows + num_candidates - 1
        packed = packed[: count + self.anchor_bytes].copy()
        hashes = np.zeros(count, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes ^= packed[offset : offset + count] & _low_bytes_mask(
                self.anchor_bytes - offset
            )
            hashes *= GOLDEN_GAMMA
        hashes = hashes >> 32 << 32 | np.arange(count, dtype=np.uint64)
        covered = 1
        while step := min(covered, num_candidates - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes.astype(np.int32)

    def _anchors(
        self, texts: TextBuffer, starts: np.ndarray, length: int
    ) -> np.ndarray:
        parts = (
            texts.octets[starts + offset] & _low_bytes_mask(length - offset)
            for offset in range(0, length, 8)
        )
        hashes = chain(np.ones(len(starts), np.uint64), *parts)
        return (hashes >> 32) % self.shards << 32 | hashes & _low_bytes_mask(4)

    def _shared_fragments(self, texts: TextBuffer, mail: pa.Table) -> _Fragments:
        """Return the fragments of shared anchors, splitting those of hot anchors into windows."""
        responses = unpack_messages(mail, _RESPONSE_DTYPE)
        order = responses["anchor"].argsort()
        fragments = self._fragments(texts)
        matched, positions = lookup_sorted(
            responses["anchor"][order], fragments.anchors
        )
        is_hot = responses["crowded"][order[positions]]
        counts = np.where(is_hot, fragments.lengths[matched] - self.window + 1, 1)
        starts = concat_ranges(fragments.starts[matched], counts)
        is_hot = is_hot.repeat(counts)
        _, lengths, anchors = (column[matched].repeat(counts) for column in fragments)
        lengths[is_hot] = self.window
        anchors[is_hot] = self._anchors(texts, starts[is_hot], self.window)
        return _Fragments(starts, lengths, anchors)

    def _contents(
        self, texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each fragment's bytes as a zero-padded row of uint64 values."""
        masks = np.tri(self.width + 1, self.width, -1, np.uint8) * 255
        contents = sliding_window_view(texts.padded, self.width)[starts]
        contents &= masks.take(lengths, axis=0)
        return contents.view(np.uint64)

    def _repeated_parts(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and length of each fragment's span that a smaller doc id also contains.

        All windows of a fragment overlap at the anchor, so the span is always contiguous.
        """
        distinct_idx, min_doc_ids, group_ids = _deduplicate_fragments(fragments)
        distinct = fragments.take(distinct_idx)
        distinct["doc_id"] = min_doc_ids
        starts = np.full(len(distinct), self.width)
        ends = np.zeros(len(distinct), np.int64)
        for fragment_idx, offsets in self._search_anchors(distinct):
            np.minimum.at(starts, fragment_idx, offsets)
            np.maximum.at(ends, fragment_idx, offsets + self.window)
        is_dup = fragments["doc_id"] > min_doc_ids[group_ids]
        lengths = np.where(
            is_dup, fragments["length"], np.maximum(ends - starts, 0)[group_ids]
        )
        return np.where(is_dup, 0, starts[group_ids]), lengths

    def _search_anchors(
        self, distinct: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the fragment indices and offsets of duplicate windows.

        Anchors with a single fragment cannot have duplicates and are skipped.
        """
        run_starts, sizes = runs(distinct["anchor"])
        is_splittable = (
            np.maximum.reduceat(distinct["length"], run_starts) > self.window
        )
        needs_split = (sizes > _MAX_VARIANTS) & is_splittable
        if needs_split.any():
            members = concat_ranges(run_starts[needs_split], sizes[needs_split])
            windows, fragment_idx, offsets = self._single_windows(
                distinct.take(members)
            )
            is_dup = self._repeated_parts(windows)[1] > 0
            yield members[fragment_idx[is_dup]], offsets[is_dup]

        # Batch strings of similar length so that their suffix sorts finish together.
        candidates = np.flatnonzero((sizes > 1) & ~needs_split)
        candidates = candidates[sizes[candidates].argsort()]
        for start, count in zip(
            *runs(np.cumsum(sizes[candidates]) * self.width // _SORT_BYTES)
        ):
            batch = candidates[start : start + count]
            members = concat_ranges(run_starts[batch], sizes[batch])
            fragment_idx, offsets = self._repeated_windows(
                distinct.take(members), sizes[batch]
            )
            yield members[fragment_idx], offsets

    def _single_windows(
        self, fragments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Explode fragments into one record per window, using the full window as the anchor.

        Also returns each window's source fragment index and its offset within that fragment.
        """
        counts = fragments["length"].astype(np.int64) - self.window + 1
        fragment_idx = np.arange(len(fragments)).repeat(counts)
        offsets = concat_ranges(0, counts)
        widths = np.full(len(fragments), self.width // 8)
        texts = TextBuffer(
            to_binary_array(fragments["text"].ravel(), widths), padding=self.width
        )
        starts = texts.bounds[fragment_idx] + offsets
        windows = fragments.take(fragment_idx)
        windows["length"] = self.window
        windows["anchor"] = self._anchors(texts, starts, self.window)
        windows["text"] = self._contents(texts, starts, windows["length"])
        return windows, fragment_idx, offsets

    def _repeated_windows(
        self, fragments: np.ndarray, group_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fragment index and offset of each duplicate window.

        ``group_sizes`` gives the number of consecutive fragments in each suffix array.
        """
        lengths = fragments["length"].astype(np.int64)
        last_in_group = np.cumsum(group_sizes) - 1
        padded_lengths = lengths.copy()
        padded_lengths[last_in_group] += 1
        starts = lengths_to_offsets(padded_lengths)
        bounds = starts[lengths_to_offsets(group_sizes)]
        rows = np.pad(fragments["text"].copy().view(np.uint8), ((0, 0), (0, 1)))
        data = rows[np.arange(self.width + 1) < padded_lengths[:, None]]
        symbols = data.astype(np.uint16) + 1
        symbols[bounds[1:] - 1] = 0

        counts = lengths - self.window + 1
        fragment_idx = np.full(len(data), -1)
        fragment_idx[concat_ranges(starts[:-1], counts)] = np.arange(
            len(fragments)
        ).repeat(counts)
        suffixes = build_suffix_arrays(symbols, bounds)
        suffixes = suffixes[fragment_idx[suffixes] >= 0]
        fragment_idx = fragment_idx[suffixes]

        prefixes = sliding_window_view(data, self.window)[suffixes]
        run_starts, run_lengths = runs(prefixes.view(f"S{self.window}").ravel())
        doc_ids = fragments["doc_id"][fragment_idx]
        is_dup = doc_ids > np.minimum.reduceat(doc_ids, run_starts).repeat(run_lengths)
        return fragment_idx[is_dup], (suffixes - starts[fragment_idx])[is_dup]


def _remove_spans(block: int, rows: pa.Table, mail: pa.Table) -> pa.Table:
    texts = TextBuffer(rows["text"])
    spans = unpack_messages(mail, _SPAN_DTYPE)
    starts, ends = _merge_spans(spans["start"].astype(np.int64), spans["length"])
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = keep_mask[
        texts.bounds[1:] - 1
    ] = False
    row_idx = texts.rows_at(starts)
    removed_bytes = np.bincount(row_idx, ends - starts, len(rows)).astype(np.int64)
    row_starts = texts.bounds[row_idx]
    pairs = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": texts.lengths,
            "spans": to_list_array(pairs, np.bincount(row_idx, minlength=len(rows))),
            "kept": to_binary_array(
                texts.data[keep_mask], texts.lengths - removed_bytes
            ),
        }
    )


def _deduplicate_fragments(
    fragments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group identical fragments, ordering the groups by anchor.

    Returns a representative index and the minimum doc id per group, and each fragment's group id.
    """
    contents = fragments["text"].copy()
    order = np.argsort(
        fragments["anchor"].astype(np.uint64) << 32 | _hash_rows(contents) >> 32
    )
    contents = contents.view(f"S{8 * contents.shape[1]}").ravel()
    starts, counts = runs(
        *(c[order] for c in (contents, fragments["length"], fragments["anchor"]))
    )
    group_ids = np.empty_like(order)
    group_ids[order] = np.arange(len(starts)).repeat(counts)
    return (
        order[starts],
        np.minimum.reduceat(fragments["doc_id"][order], starts),
        group_ids,
    )


def _merge_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their starts and ends."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def _hash_rows(contents: np.ndarray) -> np.ndarray:
    """Compute a fast hash of each row of uint64 values. Only the high bits are well mixed."""
    return contents @ np.cumprod(np.full(contents.shape[1], GOLDEN_GAMMA))


def _low_bytes_mask(num_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * min(num_bytes, 8)) - 1)
