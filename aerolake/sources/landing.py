"""Bronze landing zone: raw JSON documents, stored unchanged and partitioned by run timestamp.

A file may contain a single document, as written by a simple fetcher, or many. Documents can span
lines, so they are delimited by a line feed and the ASCII record separator, much as in JSON text
sequences (RFC 7464). Each task therefore writes one splittable file per run timestamp.

A malformed body that this framing would split or trim is escaped and prefixed with an escape
character on write, then restored on read. Valid JSON never needs escaping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    substr,
    when,
)

from aerolake.functions.clock import hour_start, parse_run_stamp, format_run_stamp
from aerolake.sources.files import require_paths

RECORD_SEPARATOR = "\n\x1e"

_ESCAPE, _BYTE_ORDER_MARK = "\x1b", "\ufeff"
_ESCAPES = [(_ESCAPE, f"{_ESCAPE}e"), (RECORD_SEPARATOR, f"{_ESCAPE}s")]

_PATH_TIMESTAMP_PATTERN = r".*(?<!\d)(\d{8}_\d{6})(?!\d)"
_READ_OPTIONS = {"lineSep": RECORD_SEPARATOR, "recursiveFileLookup": "true"}


def land(documents: DataFrame, folder: str) -> None:
    """Append each ``body``, valid JSON or not, to ``folder``, partitioned by its ``run_at``.

    Existing files are preserved, even those with the same run timestamp. Raises if the write fails.
    """
    require_paths(folder=folder)
    (
        documents.select(
            format_run_stamp("run_at").alias("stamp"),
            _escape_body(col("body")).alias("body"),
        )
        .write.mode("append")
        .partitionBy("stamp")
        .text(folder, lineSep=RECORD_SEPARATOR)
    )


def read_landing_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the documents under ``folder`` as ``run_at`` and ``body`` columns.

    ``run_at`` is the last ``yyyyMMdd_HHmmss`` timestamp in the file path, falling back to the file
    modification time, truncated to the hour. Both are stable across load retries.
    """
    return _to_documents(spark.read.options(**_READ_OPTIONS).text(folder))


def stream_landing_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the same documents as :func:`read_landing_zone`, processing each file once."""
    return _to_documents(spark.readStream.options(**_READ_OPTIONS).text(folder))


def _to_documents(raw_df: DataFrame) -> DataFrame:
    path_timestamp = parse_run_stamp(
        regexp_extract("_metadata.file_path", _PATH_TIMESTAMP_PATTERN, 1)
    )
    run_at = hour_start(coalesce(path_timestamp, "_metadata.file_modification_time"))
    return raw_df.select(
        run_at.alias("run_at"), _unescape_body(col("value")).alias("body")
    )


def _escape_body(body: Column) -> Column:
    has_reserved_prefix = body.startswith(_BYTE_ORDER_MARK) | body.startswith(_ESCAPE)
    needs_escaping = has_reserved_prefix | body.contains(RECORD_SEPARATOR)
    escaped = body
    for literal, escape_sequence in _ESCAPES:
        escaped = replace(escaped, lit(literal), lit(escape_sequence))
    return when(needs_escaping, concat(lit(_ESCAPE), escaped)).otherwise(body)


def _unescape_body(stored_body: Column) -> Column:
    unescaped = substr(stored_body, lit(2))
    for literal, escape_sequence in reversed(_ESCAPES):
        unescaped = replace(unescaped, lit(escape_sequence), lit(literal))
    return when(stored_body.startswith(_ESCAPE), unescaped).otherwise(stored_body)
