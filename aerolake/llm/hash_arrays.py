"""Count tables stored as files of sorted 64-bit hashes and memory-mapped by workers.

A table is sharded by hash range. Each shard holds a header, its keys in ascending order, and a row
of one-byte counts per key. The few rows that overflow a byte are also stored at full width.
Processes on the same node share one copy of the pages they access.
"""

from __future__ import annotations

import math
import os
import uuid
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from aerolake.llm.arrays import lookup_sorted, runs

_HEADER_DTYPE = np.dtype([("rows", "<i8"), ("large_rows", "<i8")])
_OVERFLOW_MARKER = 255

# The OS limits the number of memory mappings per process.
_MAX_MAPPED_SHARDS = 4096


def distribute_to_workers(spark: SparkSession, folder: str) -> None:
    """Distribute a fully written folder to every node, unless it is mounted and can be mapped in place."""
    if not _is_local_path(folder):
        spark.sparkContext.addFile(folder, recursive=True)


@dataclass(frozen=True)
class ShardedHashTable:
    """The layout of the sharded count table ``name`` stored in ``folder``."""

    folder: str
    name: str
    shards: int
    columns: int

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key. The mapping is monotonically non-decreasing."""
        return (keys >> 32) * self.shards >> 32

    def write(self, shard_id: int, keys: np.ndarray, *counts: np.ndarray) -> None:
        """Write sorted keys and their counts to a shard. The write is atomic, so task retries are safe."""
        rows = np.stack(counts, axis=1)
        overflow_idx = np.flatnonzero((rows >= _OVERFLOW_MARKER).any(axis=1))
        small_counts = rows.astype(np.uint8)
        small_counts[overflow_idx] = _OVERFLOW_MARKER
        header = np.array([(len(keys), len(overflow_idx))], _HEADER_DTYPE)
        file_system, folder = _resolve_file_system(self.folder)
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            for section in (
                header,
                keys,
                overflow_idx,
                rows[overflow_idx],
                small_counts,
            ):
                stream.write(section.tobytes())
        file_system.move(temp_path, f"{folder}/{self.name}-{shard_id}")


class Shard(NamedTuple):
    """The arrays of one memory-mapped shard file."""

    keys: np.ndarray
    large_places: np.ndarray
    large_counts: np.ndarray
    small_counts: np.ndarray

    @classmethod
    def open(cls, path: str, num_columns: int) -> Shard:
        """Memory-map a shard file. The mapping stays valid while its arrays are referenced."""
        with pa.memory_map(path) as file:

            def read_array(dtype: np.dtype | type, *shape: int) -> np.ndarray:
                data = file.read_buffer(np.dtype(dtype).itemsize * math.prod(shape))
                return np.frombuffer(data, dtype).reshape(shape)

            num_rows, num_overflow = read_array(_HEADER_DTYPE, 1).item()
            keys = read_array(np.uint64, num_rows)
            overflow_idx = read_array(np.int64, num_overflow)
            large_counts = read_array(np.int64, num_overflow, num_columns)
            return cls(
                keys,
                overflow_idx,
                large_counts,
                read_array(np.uint8, num_rows, num_columns),
            )

    def counts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the count rows for the keys at ``positions``."""
        counts = self.small_counts.take(positions, axis=0).astype(np.int64)
        overflow_idx = np.flatnonzero(counts[:, 0] == _OVERFLOW_MARKER)
        counts[overflow_idx] = self.large_counts[
            self.large_places.searchsorted(positions[overflow_idx])
        ]
        return counts


class MappedTableReader:
    """Worker-side table reader that memory-maps each shard lazily."""

    def __init__(self, table: ShardedHashTable):
        self.table, self._mapped = table, {}
        path = urlsplit(table.folder).path
        self._folder = (
            path
            if _is_local_path(table.folder)
            else SparkFiles.get(os.path.basename(path))
        )

    def shard(self, shard_id: int) -> Shard:
        """Return a shard, memory-mapping it if it is not cached."""
        if shard_id not in self._mapped:
            if len(self._mapped) >= _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            path = f"{self._folder}/{self.table.name}-{shard_id}"
            self._mapped[shard_id] = Shard.open(path, self.table.columns)
        return self._mapped[shard_id]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return a row of counts for each key, with zeros for missing keys.

        Keys are deduplicated and looked up in ascending order, so each shard is read sequentially.
        """
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.zeros((len(unique_keys), self.table.columns), np.int64)
        shard_ids = self.table.shard_of(unique_keys)
        for start, length in zip(*(column.tolist() for column in runs(shard_ids))):
            shard = self.shard(int(shard_ids[start]))
            matched, positions = lookup_sorted(
                shard.keys, unique_keys[start : start + length]
            )
            counts[start + matched] = shard.counts_at(positions)
        return counts.take(inverse, axis=0)


def _is_local_path(folder: str) -> bool:
    return urlsplit(folder).scheme in ("", "file")


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if _is_local_path(folder):
        return fs.LocalFileSystem(), urlsplit(folder).path
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
