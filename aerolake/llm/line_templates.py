"""Remove templated lines that recur across documents, using a log-parsing approach.

Each line is routed through a fixed-depth parse tree: first by token count, then by each of its
leading tokens. Within a leaf, a *field* is a (position, token) pair. Fields that are much rarer
than most of their line are treated as variables, and masking them gives the line's template.

Unlike a parser that merges lines sequentially, this relies only on counts. The result is therefore
independent of line order, and no task has to hold an entire leaf, however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolake.llm.arrays import (
    to_binary_array,
    chain,
    lookup_sorted,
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
from aerolake.llm.text import TextBuffer

_RESULT_SCHEMA = "doc_id long, text binary, n_lines long, n_removed long"

_COUNT_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("documents", "i8"),
        ("first", "i8"),
        ("original", "i8"),
        ("block", "i4"),
    ]
)
_WILDCARD = np.uint64(0)
_NO_DOC_ID = np.iinfo(np.int64).max

# A field is a variable if its line's support is at least this many times the field's frequency.
_RARITY_FACTOR = 2


def remove_template_lines(
    documents: DataFrame,
    min_documents: int = 10,
    depth: int = 2,
    similarity: float = 0.7,
    keep_first: bool = True,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
    short_tokens: int = 50,
    copy_column: str | None = None,
) -> DataFrame:
    """Drop each line whose template occurs in at least ``min_documents`` documents.

    A line with more than ``short_tokens`` tokens is a *passage*. Passages do not repeat by chance,
    so their threshold is two documents.

    ``depth`` is the number of leading tokens used to select a leaf. Tokens containing a digit are
    masked up front. A template retains at least the fraction ``similarity`` of a line's tokens, and
    half that fraction must be literals. A line with fewer literals must match on every token,
    including those with digits. With ``keep_first``, the document with the smallest id keeps its
    lines, so one copy of a heavily duplicated article is retained.

    ``copy_column`` flags near-duplicates that will be discarded later. They have the lowest priority
    when choosing which document keeps a line. If one loses a passage, all its lines are dropped,
    because the remaining text would no longer be detected as a duplicate.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and the ``carry`` columns
    for each row. Lines are split on line feeds and may be any length. Blank lines never count as
    repeats, and null or empty text yields an empty string. Rows that share an id count as one
    document, but each produces an output row. Empty input returns an empty result.
    Rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 < similarity <= 1 or min_documents < 2:
        raise ValueError("similarity must be in (0, 1], and min_documents at least 2")
    is_duplicate = (
        col(copy_column).eqNullSafe(True) if copy_column else lit(False)
    ).alias("copy")
    blocks = DocumentBlocks.of(
        documents, block_bytes, struct("doc_id", *carry).alias("carried"), is_duplicate
    )
    schema = (
        StructType.fromDDL(_RESULT_SCHEMA)
        .add(blocks.rows.schema["carried"])
        .toNullable()
    )
    tree = _TemplateTree(
        depth, similarity, min_documents, short_tokens, keep_first, blocks.postal
    )
    shuffle = blocks.postal.deliver
    arrow_schema = to_arrow_schema(schema)
    leaf_counts = shuffle(blocks.visit(tree.count_leaves), tree.repeated)
    field_counts = shuffle(blocks.visit(tree.count_fields, leaf_counts), tree.repeated)
    template_counts = shuffle(
        blocks.visit(tree.count_templates, field_counts), tree.repeated
    )
    totals = field_counts.unionByName(template_counts)
    cleaned = blocks.visit(
        lambda *args: tree.drop_lines(*args).cast(arrow_schema), totals, schema
    )
    carry_cols = [col("carried")[name].alias(name) for name in carry]
    return cleaned.select(
        "doc_id", col("text").cast("string"), "n_lines", "n_removed", *carry_cols
    )


class _TokenizedLines(NamedTuple):
    """A block's lines. Each has ``sizes`` hashes in ``tokens``, starting at offset ``firsts``.

    ``unmasked`` holds the same hashes before tokens containing a digit are replaced by wildcards.
    """

    texts: TextBuffer
    ends: np.ndarray
    ids: np.ndarray
    in_copy: np.ndarray
    tokens: np.ndarray
    unmasked: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    leaves: np.ndarray

    def fields(self, line_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and token hash of each field in the given lines."""
        sizes = self.sizes[line_indices]
        tokens = self.tokens[concat_ranges(self.firsts[line_indices], sizes)]
        positions = concat_ranges(0, sizes).view(np.uint64)
        return chain(self.leaves[line_indices].repeat(sizes), positions, tokens), tokens

    def wordings(self, line_indices: np.ndarray) -> np.ndarray:
        """Return an exact-match key for each given line, hashed from its unmasked tokens."""
        sizes = self.sizes[line_indices]
        tokens = self.unmasked[concat_ranges(self.firsts[line_indices], sizes)]
        positional_hashes = chain(tokens, concat_ranges(0, sizes).view(np.uint64))
        return chain(
            self.leaves[line_indices],
            np.add.reduceat(positional_hashes, lengths_to_offsets(sizes)[:-1]),
        )


class _GlobalCounts:
    """Lookup table for the corpus-wide counts sent to a block."""

    def __init__(self, messages: pa.Table):
        counts = unpack_messages(messages, _COUNT_DTYPE)
        self._tallies = counts.take(counts["key"].argsort())
        self._keys = self._tallies["key"].copy()

    def of(self, keys: np.ndarray, field: str = "documents") -> np.ndarray:
        """Look up ``field`` for each key, defaulting to 0 for missing keys."""
        found, indices = lookup_sorted(self._keys, keys)
        values = np.zeros(len(keys), np.int64)
        values[found] = self._tallies[field][indices]
        return values


@dataclass(frozen=True)
class _TemplateTree:
    depth: int
    similarity: float
    min_documents: int
    short_tokens: int
    keep_first: bool
    postal: RecordShuffler

    def count_leaves(self, block_id: int, rows: pa.Table) -> pa.Table:
        """Count leaves to prune most lines cheaply: a template can recur only if its leaf does."""
        lines = self._parse(rows)
        non_blank = lines.sizes > 0
        return self._post_counts(
            block_id, lines.leaves[non_blank], lines.ids[non_blank]
        )

    def count_fields(
        self, block_id: int, rows: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Count the fields of recurring leaves, and recount those leaves for later passes."""
        lines = self._parse(rows)
        candidates = np.flatnonzero(
            _GlobalCounts(messages).of(lines.leaves) >= self._needed(lines.sizes)
        )
        keys = np.concatenate([lines.leaves[candidates], lines.fields(candidates)[0]])
        doc_ids = np.concatenate(
            [
                lines.ids[candidates],
                lines.ids[candidates].repeat(lines.sizes[candidates]),
            ]
        )
        return self._post_counts(block_id, keys, doc_ids)

    def count_templates(
        self, block_id: int, rows: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Count templates, tracking the first document and first non-duplicate for each."""
        lines = self._parse(rows)
        candidates, templates = self._generalise(lines, _GlobalCounts(messages))
        return self._post_counts(
            block_id, templates, lines.ids[candidates], lines.in_copy[candidates]
        )

    def drop_lines(self, block_id: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Rebuild each text from the lines whose template does not recur."""
        lines = self._parse(rows)
        totals = _GlobalCounts(messages)
        candidates, templates = self._generalise(lines, totals)
        drop_mask = np.zeros(len(lines.ends), bool)
        drop_mask[candidates] = totals.of(templates) >= self._needed(
            lines.sizes[candidates]
        )
        if self.keep_first:
            first_ids = totals.of(templates, "first")
            original_ids = totals.of(templates, "original")
            drop_mask[candidates] &= (
                np.where(original_ids == _NO_DOC_ID, first_ids, original_ids)
                != lines.ids[candidates]
            )

        row_indices = lines.texts.rows_at(lines.ends)
        lengths = np.diff(lines.ends, prepend=-1)
        rows_to_clear = row_indices[
            drop_mask & lines.in_copy & (lines.sizes > self.short_tokens)
        ]
        drop_mask |= np.isin(row_indices, rows_to_clear)
        byte_mask = np.repeat(~drop_mask, lengths)
        retained_lines = np.flatnonzero(~drop_mask)
        starts, counts = runs(row_indices[retained_lines])
        last_lines = retained_lines[starts + counts - 1]
        byte_mask[lines.ends[last_lines]] = False
        lengths[last_lines] -= 1
        sizes = np.bincount(
            row_indices[retained_lines], lengths[retained_lines], len(rows)
        ).astype(np.int64)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "text": to_binary_array(lines.texts.data[byte_mask], sizes),
                "n_lines": np.bincount(row_indices),
                "n_removed": np.bincount(row_indices[drop_mask], minlength=len(rows)),
                "carried": rows["carried"],
            }
        )

    def repeated(self, messages: pa.Table) -> pa.Table:
        """Merge partial counts and send back the totals of keys found in multiple documents."""
        counts = unpack_messages(messages, _COUNT_DTYPE)
        counts = counts.take(counts["key"].argsort())
        starts, blocks_per_key = runs(counts["key"])
        for field, reducer in (
            ("documents", np.add),
            ("first", np.minimum),
            ("original", np.minimum),
        ):
            counts[field] = reducer.reduceat(counts[field], starts).repeat(
                blocks_per_key
            )
        recurring = counts.compress(counts["documents"] > 1)
        return self.postal.post(recurring, recurring["block"])

    def _needed(self, token_counts: np.ndarray) -> np.ndarray:
        """Return the minimum document frequency at which lines of each length are dropped."""
        return np.where(token_counts > self.short_tokens, 2, self.min_documents)

    def _parse(self, rows: pa.Table) -> _TokenizedLines:
        texts = TextBuffer(rows["text"])
        words = texts.words()
        unmasked = texts.hashes(words.starts, words.lengths)
        tokens = unmasked.copy()
        digit_positions = np.flatnonzero(texts.data - ord("0") < 10)
        tokens[words.starts.searchsorted(digit_positions, "right") - 1] = _WILDCARD
        ends = np.flatnonzero(texts.data == ord("\n"))
        sizes = np.diff(words.starts.searchsorted(ends), prepend=0)
        offsets = lengths_to_offsets(sizes)[:-1]
        leaves = sizes.astype(np.uint64)
        for level in range(self.depth):
            has_token = sizes > level
            leaves[has_token] = chain(
                leaves[has_token], tokens[offsets[has_token] + level]
            )
        row_indices = texts.rows_at(ends)
        doc_ids = rows["doc_id"].to_numpy()[row_indices]
        is_duplicate = rows["copy"].to_numpy()[row_indices]
        return _TokenizedLines(
            texts, ends, doc_ids, is_duplicate, tokens, unmasked, offsets, sizes, leaves
        )

    def _generalise(
        self, lines: _TokenizedLines, totals: _GlobalCounts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and template keys of lines whose template might recur."""
        candidates = np.flatnonzero(
            totals.of(lines.leaves) >= self._needed(lines.sizes)
        )
        sizes = lines.sizes[candidates]
        offsets = lengths_to_offsets(sizes)[:-1]
        fields, tokens = lines.fields(candidates)
        frequency = np.maximum(totals.of(fields), 1)
        line_keys = np.arange(len(candidates)) * (frequency.max(initial=0) + 1)
        sorted_keys = np.sort(line_keys.repeat(sizes) - frequency)
        min_tokens = np.ceil(np.round(self.similarity * sizes, 9)).astype(np.int64)
        support = line_keys - sorted_keys[offsets + min_tokens - 1]
        is_literal = (frequency * _RARITY_FACTOR > support.repeat(sizes)) & (
            tokens != _WILDCARD
        )
        templates = chain(
            lines.leaves[candidates], np.add.reduceat(fields * is_literal, offsets)
        )
        has_enough_literals = (
            2 * np.add.reduceat(is_literal, offsets, dtype=np.int64)
            >= self.similarity * sizes
        )
        templates[~has_enough_literals] = lines.wordings(
            candidates[~has_enough_literals]
        )
        has_min_support = support >= self._needed(sizes)
        return candidates[has_min_support], templates[has_min_support]

    def _post_counts(
        self,
        block_id: int,
        keys: np.ndarray,
        doc_ids: np.ndarray,
        is_duplicate: np.ndarray | None = None,
    ) -> pa.Table:
        """Emit the distinct document count per key. ``doc_ids`` must be ascending within a key."""
        order = np.argsort(keys, kind="stable")
        order = order[runs(keys[order], doc_ids[order])[0]]
        starts, doc_counts = runs(keys[order])
        first_ids = original_ids = 0
        if is_duplicate is not None:
            first_ids = doc_ids[order[starts]]
            original_ids = np.minimum.reduceat(
                np.where(is_duplicate, _NO_DOC_ID, doc_ids)[order], starts
            )
        records = build_records(
            _COUNT_DTYPE,
            keys[order[starts]],
            doc_counts,
            first_ids,
            original_ids,
            block_id,
        )
        return self.postal.post(records, records["key"] % self.postal.receivers)
