"""Helpers for replaying an archive through the jobs in its original arrival order.

A replay rebuilds tables from history, stopping and resuming the jobs as the hourly schedule does.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_date, unix_seconds

from aerolake.functions.clock import DAY, utc_date
from aerolake.layers.enriched import find_nearest_matches, select_position_columns
from aerolake.layers.lake import Lake
from aerolake.scratch import new_scratch_path
from aerolake.sources.archive import Archive
from aerolake.sources.landing import land, read_landing_zone
from aerolake.sources.tables import AppendTable, append_parquet
from aerolake.streaming.job import IncrementalJob

# Default as-of timestamp, fixed so that replays are deterministic.
REPLAY_CLOCK = datetime(2026, 1, 31, 19, tzinfo=timezone.utc)


def make_unique_name(prefix: str) -> str:
    """Return a view or database name that will not collide with other plans in the session."""
    return f"{prefix}_{uuid.uuid4().hex}"


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake with its own database under the shared scratch directory."""
    return Lake.open(
        spark, new_scratch_path(spark, "replay"), make_unique_name("replay")
    )


def build_archive_matches(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] | None = None
) -> DataFrame:
    """Match an archive's aircraft states to their nearest weather readings.

    Keeps all state columns by default, or only the position columns and ``extra_columns`` if given.
    """
    archive = Archive(spark, data_dir)
    states_df = (
        archive.states
        if extra_columns is None
        else select_position_columns(archive.states, *extra_columns)
    )
    return find_nearest_matches(states_df, archive.readings)


def midpoint_split_filters(df: DataFrame) -> tuple[Column, Column]:
    """Return filters for the first and second halves of the ``run_at`` range of ``df``."""
    run_seconds = unix_seconds("run_at")
    first_run, last_run = df.agg(F.min(run_seconds), F.max(run_seconds)).first()
    in_first_half = col("run_at") <= timestamp_seconds(
        lit(((first_run or 0) + (last_run or 0)) // 2)
    )
    return in_first_half, ~in_first_half


def daily_batches(df: DataFrame) -> Iterator[tuple[str, Column]]:
    """Yield each UTC run date in ``df``, oldest first, with a filter for that date's runs."""
    run_date = utc_date("run_at")
    dates_df = df.select(unix_date(run_date), run_date.cast("string")).distinct()
    for epoch_day, date_str in sorted(dates_df.collect()):
        start, end = (
            timestamp_seconds(lit(n * DAY)) for n in (epoch_day, epoch_day + 1)
        )
        yield date_str, (col("run_at") >= start) & (col("run_at") < end)


def land_and_read_documents(documents_df: DataFrame) -> DataFrame:
    """Write archived documents to a new bronze landing zone and read them back."""
    landing_path = new_scratch_path(documents_df.sparkSession, "landing")
    land(documents_df, landing_path)
    return read_landing_zone(documents_df.sparkSession, landing_path)


def write_city_list_file(archive: Archive) -> str:
    """Write the archived city list as text and return its path."""
    path = new_scratch_path(archive.spark, "cities")
    archive.city_lines.select("line_text").write.text(path)
    return path


def deliver(df: DataFrame, path: str) -> AppendTable:
    """Append ``df`` to a job's Parquet source directory and return the source table."""
    append_parquet(df, path)
    return AppendTable(path, df.schema)


def stream_with_restart(
    df: DataFrame, job_factory: Callable[[DataFrame, str, str], IncrementalJob]
) -> str:
    """Stream ``df`` through ``job_factory(stream, target, checkpoint)``, restarting halfway.

    Returns the target path.
    """
    spark = df.sparkSession
    base_path = new_scratch_path(spark, "replay")
    for batch_filter in midpoint_split_filters(df):
        source_table = deliver(df.filter(batch_filter), f"{base_path}/feed")
        job_factory(
            source_table.stream(spark), f"{base_path}/result", f"{base_path}/progress"
        ).run()
    return f"{base_path}/result"
