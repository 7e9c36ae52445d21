"""Register and publish external Parquet tables in the Spark catalog."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolake.scratch import checkpoint
from aerolake.sources import files
from aerolake.sources.tables import (
    COMPRESSION,
    LOAD_ID,
    AppendTable,
    rebalance_for_write,
)

_log = logging.getLogger(__name__)

_VERSION_MARKER = "_edition_"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({_quote_sql_literal(name)}) LOCATION {_quote_sql_literal(folder)}"
    )


def register_folder(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a Parquet folder as an external table without copying its data.

    Call again after an append to make new files and partitions visible. Raises ``ValueError`` if
    the name is already registered at a different location.
    """
    files.require_paths(path=path)
    if spark.catalog.tableExists(name):
        _require_location(spark, name, path)
    elif not files.exists(spark, path):
        raise FileNotFoundError(path)
    else:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE IDENTIFIER({_quote_sql_literal(name)}) ({schema.toNullable().toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {_quote_sql_literal(files.qualify_path(spark, path))}"
        )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def register_table(spark: SparkSession, name: str, table: AppendTable) -> None:
    """Register an ``AppendTable`` with :func:`register_folder`, even before its first load."""
    files.make_folder(spark, table.path)
    register_folder(
        spark, name, table.path, table.stored_schema, [*table.partition_by, LOAD_ID]
    )


def add_partitions(
    spark: SparkSession, name: str, folders: Sequence[str], depth: int
) -> None:
    """Register ``folders`` as partitions without listing the rest of the table.

    Each path must end in ``depth`` segments of the form ``column=value``.
    """

    def build_partition_clause(folder: str) -> str:
        partition_values = (
            segment.split("=", 1) for segment in folder.split("/")[-depth:]
        )
        partition_spec = ", ".join(
            f"`{column}` = {_quote_sql_literal(unquote(value))}"
            for column, value in partition_values
        )
        return f"PARTITION ({partition_spec}) LOCATION {_quote_sql_literal(folder)}"

    if folders:
        clauses = " ".join(map(build_partition_clause, folders))
        spark.sql(
            f"ALTER TABLE IDENTIFIER({_quote_sql_literal(name)}) ADD IF NOT EXISTS {clauses}"
        )


def publish(
    df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()
) -> int:
    """Fully overwrite the table ``name`` under ``path`` and return its row count.

    Versions alternate between two folders, and the catalog entry is switched only once the new
    version is complete, so a failed write raises and leaves the table unchanged. Partitions absent
    from ``df`` are dropped.
    """
    files.require_paths(path=path)
    spark = df.sparkSession
    table_exists = spark.catalog.tableExists(name)
    version = _get_latest_version(spark, path) + 1
    if table_exists:
        active_folder = _require_location(
            spark, name, *(_version_folder(path, n) for n in (0, 1))
        )
        version += active_folder == _version_folder(path, version)
    folder = _version_folder(path, version)
    row_count = None
    if partition_by:
        # Counting first avoids listing every partition afterwards and helps size the write.
        df = checkpoint(df)
        row_count = df.count()
    writer = rebalance_for_write(df, partition_by, row_count).write.partitionBy(
        *partition_by
    )
    writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", compression=COMPRESSION)
    files.create_marker(spark, f"{folder}/{_VERSION_MARKER}{version}")
    if table_exists:
        spark.sql(f"DROP TABLE IDENTIFIER({_quote_sql_literal(name)})")
    register_folder(spark, name, folder, df.schema, partition_by)
    if row_count is None:
        row_count = spark.table(name).count()
    _log.info("published %s with %d rows", name, row_count)
    return row_count


def get_published_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest complete version of the table published under ``path``."""
    return _version_folder(path, _get_latest_version(spark, path))


def _version_folder(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{'odd' if version % 2 else 'even'}"


def _get_latest_version(spark: SparkSession, path: str) -> int:
    markers = files.glob_paths(spark, path, f"*/{_VERSION_MARKER}*")
    return max(
        (int(marker.rpartition(_VERSION_MARKER)[2]) for marker in markers), default=0
    )


def _require_location(spark: SparkSession, name: str, *paths: str) -> str:
    """Return the path matching the table's location, or raise ``ValueError`` if none does."""
    details = spark.sql(
        f"DESCRIBE TABLE EXTENDED IDENTIFIER({_quote_sql_literal(name)})"
    )
    location_row = details.filter("col_name = 'Location'").first()
    location = location_row["data_type"].rstrip("/") if location_row else "a view"
    for path in paths:
        if files.qualify_path(spark, path) in (location, unquote(location)):
            return path
    raise ValueError(
        f"the name {name} already stands for {location}, not for {paths[0]}"
    )
