"""Versioned Parquet tables that are updated by batch merges."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from aerolake.operators.joins import null_safe_join
from aerolake.operators.ranking import top_per_key
from aerolake.schemas import STRING, struct
from aerolake.scratch import checkpoint
from aerolake.sources import files
from aerolake.sources.tables import (
    empty_dataframe,
    rebalance_for_write,
    build_date_filter,
)

# A keyed table is compacted once readers would have to open this many snapshots.
MAX_LIVE_SNAPSHOTS = 16

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def merge_aggregates(**measures: Callable[[str], Column]) -> MergeFunction:
    """Return a merge function that re-aggregates each measure, grouped by the other columns."""

    def merge_fn(existing: DataFrame, changes: DataFrame) -> DataFrame:
        keys = changes.drop(*measures).columns
        combined = existing.select(*changes.columns).unionByName(changes)
        return combined.groupBy(*keys).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in measures.items()]
        )

    return merge_fn


def upsert(*keys: str) -> MergeFunction:
    """Return a merge function that upserts the changed rows on ``keys``."""

    def merge_fn(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return null_safe_join(
            existing, changes.select(*keys), keys, "anti"
        ).unionByName(changes)

    return merge_fn


@dataclass(frozen=True)
class _Manifest:
    """A table version: the batch that created it and its directories, relative to the table root."""

    number: int = 0
    batch_id: str | None = None
    folders: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table into which each batch is merged exactly once.

    Updating Parquet in place risks data loss on a crash, so a merge writes its changes to a new
    ``snapshot=`` directory and then commits a manifest of the live directories. Nothing is
    overwritten, uncommitted merges are invisible to readers, and replayed batches are skipped.

    With a ``date_column``, a snapshot holds the changed date partitions. With a ``key``, it holds
    the changed rows, and readers select the latest row per key (merge-on-read). With neither, it
    holds the full table.
    """

    path: str
    schema: StructType
    date_column: str | None = None
    key: Sequence[str] = ()

    def __post_init__(self) -> None:
        files.require_paths(table=self.path)
        if self.date_column and self.key:
            raise ValueError("a table is merged either by date or by key")

    def live_folders(self, spark: SparkSession) -> list[str]:
        """Return the directories of the current version."""
        root = files.qualify_path(spark, self.path)
        return [f"{root}/{directory}" for directory in self._manifest(spark).folders]

    def expired_folders(self, spark: SparkSession) -> list[str]:
        """Return the directories of old versions, which can be deleted once no query reads them."""
        pattern = (
            f"snapshot=*/{self.date_column}=*" if self.date_column else "snapshot=*"
        )
        manifest = self._manifest(spark)
        root = files.qualify_path(spark, self.path)
        uncommitted_prefix = f"{root}/snapshot={manifest.number + 1:010d}"
        live_dirs = {f"{root}/{directory}" for directory in manifest.folders}
        return [
            d
            for d in files.glob_paths(spark, root, pattern)
            if d < uncommitted_prefix and d not in live_dirs
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current version (empty before the first merge). Later merges do not affect it."""
        return self._newest(self._scan(spark, self._manifest(spark)))

    def merge(self, changes: DataFrame, batch_id: str, merge_fn: MergeFunction) -> None:
        """Replace the affected rows with ``merge_fn(existing, changes)``.

        A row is affected if its date occurs in ``changes``, or if it matches a change on the key
        columns present in ``changes``. ``merge_fn`` must return rows for every affected date or
        key, and no others.
        """
        spark = changes.sparkSession
        manifest = self._manifest(spark)
        if self._has_applied(spark, manifest, batch_id):
            return
        existing = all_rows = self._scan(spark, manifest)
        if manifest.folders and self.date_column:
            changes = checkpoint(changes)
            existing = existing.filter(build_date_filter(changes, self.date_column))
        elif manifest.folders and self.key:
            changes, join_keys = checkpoint(changes), [
                c for c in self.key if c in changes.columns
            ]
            existing = null_safe_join(
                existing, changes.select(*join_keys).distinct(), join_keys, "semi"
            )
        existing = self._newest(existing)
        merged = merge_fn(existing, changes).select(*self.schema.names)

        retained_dirs = []
        if self.key and len(manifest.folders) >= MAX_LIVE_SNAPSHOTS:
            merged = upsert(*self.key)(self._newest(all_rows), merged)
        elif self.key and manifest.folders:
            merged = null_safe_join(merged, existing, merged.columns, "anti")
            retained_dirs = manifest.folders
        new_dirs = self._write_snapshot(merged, manifest.number + 1)
        if self.date_column:
            changed_dates = {d.partition("/")[2] for d in new_dirs}
            retained_dirs = [
                d for d in manifest.folders if d.partition("/")[2] not in changed_dates
            ]
        # The latest manifest records its own batch id; earlier batches are tracked by marker files.
        if manifest.batch_id and not files.exists(
            spark, self._receipt_path(manifest.batch_id)
        ):
            files.create_marker(spark, self._receipt_path(manifest.batch_id))
        new_manifest = _Manifest(
            manifest.number + 1, batch_id, retained_dirs + new_dirs
        )
        files.write_text(
            spark,
            self._manifest_path(new_manifest.number),
            json.dumps(asdict(new_manifest)),
        )

    def has_applied(self, spark: SparkSession, batch_id: str) -> bool:
        """Return whether the batch has already been merged."""
        return self._has_applied(spark, self._manifest(spark), batch_id)

    def _has_applied(
        self, spark: SparkSession, manifest: _Manifest, batch_id: str
    ) -> bool:
        if not re.fullmatch(r"[\w.-]+", batch_id):
            raise ValueError(
                f"a batch id must be usable as a file name, unlike {batch_id!r}"
            )
        return batch_id == manifest.batch_id or files.exists(
            spark, self._receipt_path(batch_id)
        )

    def _write_snapshot(self, df: DataFrame, version: int) -> list[str]:
        snapshot = f"snapshot={version:010d}-{uuid.uuid4().hex[:8]}"
        snapshot_path = f"{self.path}/{snapshot}"
        partition_by = list(filter(None, [self.date_column]))
        rebalance_for_write(df, partition_by).write.partitionBy(*partition_by).parquet(
            snapshot_path
        )
        if not partition_by:
            return [snapshot]
        date_dirs = files.glob_paths(
            df.sparkSession, snapshot_path, f"{self.date_column}=*"
        )
        return [f"{snapshot}/{date_dir.rpartition('/')[2]}" for date_dir in date_dirs]

    def _scan(self, spark: SparkSession, manifest: _Manifest) -> DataFrame:
        schema = struct(self.schema, snapshot=STRING)
        if not manifest.folders:
            return empty_dataframe(spark, schema)
        paths = [
            files.escape_glob(f"{self.path}/{directory}")
            for directory in manifest.folders
        ]
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_rows = top_per_key(df, self.key, [desc("snapshot")]) if self.key else df
        return latest_rows.select(*self.schema.names)

    def _manifest(self, spark: SparkSession) -> _Manifest:
        """Return the latest manifest, using binary search on versions to avoid a directory listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not latest_version:
            return _Manifest()
        return _Manifest(
            **json.loads(files.read_text(spark, self._manifest_path(latest_version)))
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"

    def _receipt_path(self, batch_id: str) -> str:
        return f"{self.path}/_batches/batch-{batch_id}"
