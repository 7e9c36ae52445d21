"""Pack document pieces into fixed-length training sequences with little padding."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from aerolake.llm.arrays import lengths_to_offsets, concat_ranges, runs
from aerolake.llm.bin_completion import pack_bins
from aerolake.llm.steps import store

_MIN_SEARCH_STEPS = 100_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    lot_pieces: int = 16_384,
    steps_per_piece: int = 40,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into groups of about ``lot_pieces`` rows, so each group has roughly
    the overall length distribution. Each group is packed by bin completion, with a search budget
    that grows by ``steps_per_piece`` for each piece. Every piece is always placed: a search that
    exhausts its budget returns the best packing found so far.

    Other columns pass through the shuffle, so drop unneeded wide columns first. Pieces of equal
    length are placed in ``doc_id`` and ``piece`` order. Duplicate rows are placed after the other
    pieces of the same length, so they rarely share a sequence. Empty input yields empty output.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    num_groups = max(math.ceil(pieces.count() / lot_pieces), 1)
    group_id = pmod(xxhash64("doc_id", "piece"), lit(num_groups))
    keyed_df = pieces.select(group_id.alias("lot"), struct("*").alias("row"))
    schema = (
        keyed_df.schema.toNullable().add("sequence_id", "long").add("offset", "long")
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.take(_placement_order(table["row"]))
        lengths = pc.struct_field(table["row"], "length").to_pylist()
        if not 0 < lengths[0] <= lengths[-1] <= capacity:
            raise ValueError(f"lengths must be from 1 to {capacity}")
        bins = pack_bins(
            lengths, capacity, _MIN_SEARCH_STEPS + steps_per_piece * len(lengths)
        )
        packed_lengths = np.array(
            [length for bin_lengths in bins for length in bin_lengths]
        )
        counts = np.array([len(bin_lengths) for bin_lengths in bins])
        starts = lengths_to_offsets(packed_lengths)[:-1]
        offsets = starts - starts[lengths_to_offsets(counts)[:-1]].repeat(counts)
        sequence_ids = (
            np.arange(len(bins)).repeat(counts) * num_groups + table["lot"][0].as_py()
        )
        order = np.argsort(packed_lengths, kind="stable")
        table = table.append_column("sequence_id", pa.array(sequence_ids[order]))
        return table.append_column("offset", pa.array(offsets[order]))

    packed_df = keyed_df.groupBy("lot").applyInArrow(
        lambda table: pack_group(table).cast(arrow_schema), schema
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def _placement_order(pieces: pa.ChunkedArray) -> np.ndarray:
    """Return indices that sort pieces by length, then first occurrences before duplicates."""
    lengths, doc_ids, piece_numbers = (
        pc.struct_field(pieces, name).to_numpy()
        for name in ("length", "doc_id", "piece")
    )
    order = np.lexsort((piece_numbers, doc_ids, lengths))
    _, occurrence_counts = runs(lengths[order], doc_ids[order], piece_numbers[order])
    return order[np.lexsort((concat_ranges(0, occurrence_counts), lengths[order]))]


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return ``sequence_id``, concatenated ``ids`` and the ``offsets`` where attention resets."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", token_ids.alias("ids"), offsets)
