"""Tables whose hourly update cost does not grow with the size of their history."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds

from aerolake.functions.clock import DAY
from aerolake.sources import catalog, files
from aerolake.sources.tables import (
    LOAD_ID,
    AppendTable,
    empty_dataframe,
    rebalance_for_write,
    build_run_filter,
    collect_distinct_runs,
)


@dataclass(frozen=True)
class RunTable(AppendTable):
    """An :class:`AppendTable` that supports reading and replacing individual runs.

    A *journal* is stored alongside the table, with one directory per day. After writing its rows,
    each load records the runs it changed there. Jobs look up runs in the journal and read it as a
    stream, so they never list the whole table. If the table is registered in the catalog as
    ``name``, each load registers its own partitions. Concurrent writers are not supported.
    """

    name: str | None = None

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df``, keeping any existing rows for the same runs."""
        spark = df.sparkSession
        super().append(df, load_id)
        self._commit(
            spark,
            collect_distinct_runs(self._read(spark, self._folders(spark, [load_id]))),
            load_id,
        )

    def replace_runs(self, df: DataFrame, runs: Collection[int], load_id: str) -> None:
        """Replace all rows of ``runs`` with ``df``, which may be derived from this table.

        New runs are written to this load. Existing runs are rewritten in the load containing them.
        """
        spark = df.sparkSession
        if previous_load_ids := self._loads(spark, runs) - {load_id}:
            self._rewrite(df, runs, load_id, previous_load_ids)
        else:
            super().append(df, load_id)
        self._commit(spark, runs, load_id)

    def read_runs(
        self, spark: SparkSession, runs: Collection[int], without: str | None = None
    ) -> DataFrame:
        """Read the rows of ``runs``, excluding those of the load being retried (``without``)."""
        directories = self._folders(spark, self._loads(spark, runs) - {without})
        return (
            self._read(spark, directories).filter(build_run_filter(runs)).drop(LOAD_ID)
        )

    def stream_changed_runs(self, spark: SparkSession) -> DataFrame:
        """Return a stream that emits a ``run_at`` whenever a load changes that run."""
        files.make_folder(spark, self._beside("journal"))
        lines = spark.readStream.text(self._beside("journal"), recursiveFileLookup=True)
        return lines.select(
            timestamp_seconds(col("value").cast("long")).alias("run_at")
        )

    def _rewrite(
        self,
        df: DataFrame,
        runs: Collection[int],
        load_id: str,
        previous_load_ids: Collection[str],
    ) -> None:
        """Overwrite previous loads from a staged copy, so that a retry can resume from it."""
        spark = df.sparkSession
        staging_path = f"{self._beside('staged')}/{load_id}"
        directories = self._folders(spark, previous_load_ids)
        if not files.exists(spark, f"{staging_path}/_complete"):
            existing = self._read(spark, directories)
            run_load_ids = (
                existing.filter(build_run_filter(runs))
                .groupBy("run_at")
                .agg(F.min(LOAD_ID).alias(LOAD_ID))
            )
            updates = df.select(*self.schema.names).join(run_load_ids, "run_at", "left")
            merged = existing.filter(~build_run_filter(runs)).unionByName(
                updates.fillna(load_id, [LOAD_ID])
            )
            merged.write.mode("overwrite").parquet(staging_path)
            files.create_marker(spark, f"{staging_path}/_complete")
        previous_files = {
            directory: files.glob_paths(spark, directory, "*")
            for directory in directories
        }
        staged = spark.read.schema(self.stored_schema).parquet(staging_path)
        self._overwrite_loads(
            rebalance_for_write(staged, [*self.partition_by, LOAD_ID])
        )
        # Dynamic partition overwrite skips partitions with no remaining rows, so clear them here.
        for directory in directories:
            if files.glob_paths(spark, directory, "*") == previous_files[directory]:
                empty_df = empty_dataframe(spark, self.schema).drop(*self.partition_by)
                empty_df.write.mode("overwrite").parquet(directory)

    def _commit(self, spark: SparkSession, runs: Collection[int], load_id: str) -> None:
        for day, day_runs in groupby(sorted(runs), lambda run: run // DAY):
            entry_path = f"{self._beside('journal')}/{day}/{load_id}"
            if not files.exists(spark, entry_path):
                files.write_text(spark, entry_path, "\n".join(map(str, day_runs)))
        if self.name and spark.catalog.tableExists(self.name):
            changed_dirs = self._folders(spark, self._loads(spark, runs))
            catalog.add_partitions(
                spark, self.name, changed_dirs, len(self.partition_by) + 1
            )

    def _loads(self, spark: SparkSession, runs: Collection[int]) -> set[str]:
        requested_runs = set(map(str, runs))
        return {
            entry_path.rpartition("/")[2]
            for day in {run // DAY for run in runs}
            for entry_path in files.glob_paths(
                spark, f"{self._beside('journal')}/{day}", "[!.]*"
            )
            if not requested_runs.isdisjoint(files.read_text(spark, entry_path).split())
        }

    def _folders(self, spark: SparkSession, load_ids: Iterable[str]) -> list[str]:
        partition_glob = "".join(f"{column}=*/" for column in self.partition_by)
        patterns = (
            f"{partition_glob}{LOAD_ID}={load_id}" for load_id in sorted(load_ids)
        )
        return [
            directory
            for pattern in patterns
            for directory in files.glob_paths(spark, self.path, pattern)
        ]

    def _read(self, spark: SparkSession, directories: Collection[str]) -> DataFrame:
        if not directories:
            return empty_dataframe(spark, self.stored_schema)
        reader = spark.read.schema(self.stored_schema).option("basePath", self.path)
        return reader.parquet(*map(files.escape_glob, directories)).select(
            *self.stored_schema.names
        )

    def _beside(self, suffix: str) -> str:
        return f"{self.path.rstrip('/')}_{suffix}"
