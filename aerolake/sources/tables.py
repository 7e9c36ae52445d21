"""Partitioned, append-only Parquet tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_date, unix_seconds
from pyspark.sql.types import StructType

from aerolake.operators.joins import SMALL_INPUT_ROWS
from aerolake.schemas import STRING, struct
from aerolake.sources import files

LOAD_ID = "load_id"

# History has a long retention period, and zstd compresses better than Spark's default codec.
COMPRESSION = "zstd"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def rebalance_for_write(
    df: DataFrame, partition_by: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Shuffle ``df`` so that a write produces a few large files per partition.

    Rebalancing coalesces small partitions and splits skewed ones across tasks. If ``row_count`` is
    known to be small, opening files dominates the cost, so partitions are spread across all cores.
    """
    if not partition_by:
        return df
    if row_count is not None and row_count <= SMALL_INPUT_ROWS:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    return df.hint("rebalance", *partition_by)


def sort_for_write(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Sort each file's rows by ``sort_by``, reusing the sort that a partitioned write requires."""
    return df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to a Parquet directory. For idempotent retries, use :class:`AppendTable`."""
    files.require_paths(path=path)
    df.write.mode("append").partitionBy(*partition_by).parquet(
        path, compression=COMPRESSION
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory with its partition columns typed and ordered as in ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def build_date_filter(df: DataFrame, column: str) -> Column:
    """Build a partition-pruning filter for the dates in ``df``, including null.

    Only distinct dates are collected to the driver, so the result is bounded by the date range.
    """
    days = [day for (day,) in df.select(unix_date(column)).distinct().collect()]
    date_filter = unix_date(column).isin([day for day in days if day is not None])
    return date_filter | col(column).isNull() if None in days else date_filter


def collect_distinct_runs(df: DataFrame) -> list[int]:
    """Collect the distinct runs as epoch seconds: at most one per hour, regardless of row count."""
    return sorted(
        run for (run,) in df.select(unix_seconds("run_at")).distinct().collect()
    )


def build_run_filter(runs: Collection[int]) -> Column:
    """Build a filter for ``runs`` (epoch seconds), with bounds for Parquet predicate pushdown."""
    if not runs:
        return lit(False)
    bounds = [
        datetime.fromtimestamp(bound_fn(runs), timezone.utc) for bound_fn in (min, max)
    ]
    in_runs = expr(f"unix_seconds(run_at) IN ({', '.join(f'{run}L' for run in runs)})")
    return col("run_at").between(*bounds) & in_runs


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table to which each load appends its rows exactly once.

    Each load writes to its own ``load_id`` subpartition under the table's partitions. Retrying a
    load after a crash overwrites only that subpartition. Each file is sorted by ``file_order``,
    if set.
    """

    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    file_order: Sequence[str] = field(default=(), kw_only=True)

    def __post_init__(self) -> None:
        files.require_paths(table=self.path)

    @property
    def stored_schema(self) -> StructType:
        """The table's columns followed by the load id."""
        return struct(self.schema, **{LOAD_ID: STRING})

    def append(self, df: DataFrame, load_id: str) -> None:
        """Write ``df`` as the load ``load_id``, without a shuffle.

        If the load spans many partitions, call :func:`rebalance_for_write` first.
        """
        self._overwrite_loads(
            df.select(*self.schema.names, lit(load_id).alias(LOAD_ID))
        )

    def _overwrite_loads(self, df: DataFrame) -> None:
        partition_columns = [*self.partition_by, LOAD_ID]
        (
            sort_for_write(df, partition_columns, self.file_order)
            .write.partitionBy(*partition_columns)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, compression=COMPRESSION)
        )

    def read_loads(self, spark: SparkSession) -> DataFrame:
        """Read all rows with their load id. The result is empty before the first load."""
        if not files.exists(spark, self.path):
            return empty_dataframe(spark, self.stored_schema)
        return read_parquet(spark, self.path, self.stored_schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows. The result is empty before the first load."""
        return self.read_loads(spark).drop(LOAD_ID)

    def read_runs(self, spark: SparkSession, runs: Collection[int]) -> DataFrame:
        """Read the rows of ``runs`` across all loads."""
        return self.read(spark).filter(build_run_filter(runs))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the table as a stream that processes each file once. Also supports plain Parquet."""
        path = self.path
        if files.is_file(spark, path):
            # The file stream source accepts directories and globs, but not a plain file path.
            directory, separator, filename = path.rpartition("/")
            path = f"{files.escape_glob(directory)}{separator}{{{filename}}}"
        return (
            spark.readStream.schema(self.stored_schema)
            .parquet(path)
            .select(*self.schema.names)
        )

    def stream_changed_runs(self, spark: SparkSession) -> DataFrame:
        """Return a stream that emits a ``run_at`` whenever that run receives new rows."""
        return self.stream(spark).select("run_at")
