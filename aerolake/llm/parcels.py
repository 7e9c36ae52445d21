"""Shuffle small fixed-width records, batched into one message (parcel) per sender and receiver.

Row headers would dominate the shuffle for an operator that emits a record every few bytes of text.
Instead, documents are partitioned into *blocks* of bounded size. Each block pre-aggregates its
records and sends them to *shards* by key hash, so a key that occurs in every document reaches its
shard only once per block. Shards can reply to blocks in the same way.

With very many receivers, messages would shrink to single records. Each sender therefore targets at
most :data:`FAN_OUT` address ranges, and relay stages merge and split messages until each has a
single address.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod
from pyspark.sql.types import StructType

from aerolake.llm.arrays import lengths_to_offsets, runs
from aerolake.llm.text import select_id_and_text

MESSAGE_SCHEMA = (
    "address int, kind int, records long, routes binary, numbers binary, arrays binary"
)

FAN_OUT = 1024
BLOCK_BYTES = 4 << 20

# Per-row overhead on top of the text, so that blocks of empty texts are also bounded in size.
_ROW_BYTES = 32


@dataclass(frozen=True)
class RecordShuffler:
    """Shuffles records to ``receivers`` addresses, numbered from 0."""

    receivers: int

    def post(
        self, records: np.ndarray, addresses: np.ndarray, kind: int = 0
    ) -> pa.Table:
        """Pack records into messages. Records of one ``kind`` in a shuffle must share a dtype.

        Numeric fields are compressed by byte plane, so their high bytes take almost no space.
        A trailing array field, such as text or word hashes, is compressed without transposing.
        """
        raw = np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize)
        last_dtype = records.dtype[-1] if records.dtype.names else records.dtype
        numeric_width = records.itemsize - (
            last_dtype.itemsize if last_dtype.shape else 0
        )
        return _pack_messages(
            raw, numeric_width, addresses.astype(np.int32), kind, self._spans[0]
        )

    def route(self, parcels: DataFrame) -> DataFrame:
        """Relay messages until each has one address. A range uses as many relays as addresses."""
        for span, next_span in pairwise(self._spans):
            salt = pmod(F.hash("routes", "numbers", "arrays"), lit(span))
            relay_groups = parcels.withColumn("lane", salt).groupBy(
                "address", "kind", "lane"
            )
            parcels = _apply_handler(relay_groups, partial(_relay_messages, next_span))
        return parcels

    def deliver(
        self,
        parcels: DataFrame,
        handler: Callable[[pa.Table], pa.Table],
        required_addresses: range = range(0),
    ) -> DataFrame:
        """Call ``handler`` with each address's messages and return the messages it emits.

        The handler also runs for ``required_addresses`` that receive no records.
        """
        parcels = self.route(parcels)
        if required_addresses:
            ids = parcels.sparkSession.range(
                required_addresses.start, required_addresses.stop, 1, 1
            )
            empty_fields = map(lit, (0, 0, b"", b"", b""))
            parcels = parcels.union(ids.select(col("id").cast("int"), *empty_fields))
        return _apply_handler(parcels.groupBy("address"), handler)

    @property
    def _spans(self) -> list[int]:
        """The number of addresses a message covers at each routing stage."""
        spans = [1]
        while spans[0] * FAN_OUT < self.receivers:
            spans.insert(0, spans[0] * FAN_OUT)
        return spans


def unpack_messages(parcels: pa.Table, dtype: np.dtype, kind: int = 0) -> np.ndarray:
    """Return the records from all messages of the given ``kind``."""
    mask = (parcels["kind"].to_numpy() == kind) & (parcels["records"].to_numpy() > 0)
    if not mask.any():
        return np.empty(0, dtype)
    return _decode_messages(parcels.filter(pa.array(mask)))[0].ravel().view(dtype)


def _pack_messages(
    raw: np.ndarray, numeric_width: int, addresses: np.ndarray, kind: int, span: int
) -> pa.Table:
    """Pack rows of bytes into one message per range of ``span`` addresses.

    The first ``numeric_width`` bytes of each row hold its numeric fields.
    """
    range_ids = addresses // span
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    raw, addresses, range_ids = (
        raw.take(order, axis=0),
        addresses[order],
        range_ids[order],
    )
    run_starts, counts = runs(range_ids)
    parts = [slice(*bounds) for bounds in pairwise(lengths_to_offsets(counts).tolist())]
    compress = zstandard.ZstdCompressor(3).compress
    payloads = {
        "routes": [
            compress(addresses[part].tobytes()) if span > 1 else b"" for part in parts
        ],
        "numbers": [compress(raw[part, :numeric_width].T.tobytes()) for part in parts],
        "arrays": [compress(raw[part, numeric_width:].tobytes()) for part in parts],
    }
    headers = {
        "address": range_ids[run_starts],
        "kind": np.full(len(parts), kind, np.int32),
    }
    payload_arrays = {
        name: pa.array(column, pa.binary()) for name, column in payloads.items()
    }
    return pa.table({**headers, "records": counts, **payload_arrays})


def _decode_messages(parcels: pa.Table) -> tuple[np.ndarray, int]:
    """Decode non-empty messages into rows of bytes and the byte width of their numeric fields."""
    counts = parcels["records"].to_pylist()
    planes = np.hstack(
        [
            b.reshape(-1, n)
            for b, n in zip(_decompress_column(parcels["numbers"]), counts)
        ]
    )
    arrays = np.vstack(
        [
            b.reshape(n, -1)
            for b, n in zip(_decompress_column(parcels["arrays"]), counts)
        ]
    )
    raw = np.empty((len(arrays), len(planes) + arrays.shape[1]), np.uint8)
    raw[:, : len(planes)], raw[:, len(planes) :] = planes.T, arrays
    return raw, len(planes)


def _decompress_column(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [
        np.frombuffer(decompress(payload), np.uint8) for payload in column.to_pylist()
    ]


def _relay_messages(span: int, parcels: pa.Table) -> pa.Table:
    addresses = np.concatenate(_decompress_column(parcels["routes"])).view(np.int32)
    return _pack_messages(
        *_decode_messages(parcels), addresses, parcels["kind"][0].as_py(), span
    )


def _apply_handler(
    groups: GroupedData, handler: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return groups.applyInArrow(lambda parcels: handler(parcels), MESSAGE_SCHEMA)


def build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns in field order. Any but the first may be a scalar."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into ``count`` blocks. Passes within a query reuse one shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, documents: DataFrame, block_bytes: int, *extra_cols: Column
    ) -> DocumentBlocks:
        """Hash-partition id, text and ``extra_cols`` by id into blocks of about ``block_bytes``."""
        df = select_id_and_text(documents, *extra_cols)
        num_blocks = compute_block_count(df, block_bytes)
        return cls(
            df.withColumn("block", pmod(F.hash("doc_id"), lit(num_blocks))), num_blocks
        )

    @property
    def postal(self) -> RecordShuffler:
        """A shuffler that targets these blocks, or the same number of shards."""
        return RecordShuffler(self.count)

    def visit(
        self,
        func: Callable[..., pa.Table],
        messages: DataFrame | None = None,
        schema: StructType | str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Call ``func(block, rows)`` for each block, also passing its ``messages`` if provided.

        Rows are sorted by id and text, so row positions are stable across passes and retries.
        """

        def process_block(key: tuple, rows: pa.Table, *parcels: pa.Table) -> pa.Table:
            sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            return func(key[0].as_py(), sorted_rows, *parcels)

        grouped = self.rows.groupBy("block")
        if messages is None:
            return grouped.applyInArrow(
                lambda key, rows: process_block(key, rows), schema
            )
        cogrouped = grouped.cogroup(self.postal.route(messages).groupBy("address"))
        return cogrouped.applyInArrow(
            lambda key, rows, parcels: process_block(key, rows, parcels), schema
        )


def compute_block_count(df: DataFrame, block_bytes: int) -> int:
    """Return the number of ``block_bytes``-sized blocks needed for ``text`` (at least one)."""
    total_bytes = df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0]
    return math.ceil((total_bytes or 1) / block_bytes)
