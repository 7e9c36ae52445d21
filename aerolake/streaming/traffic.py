"""Streaming jobs over aircraft states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    timestamp_seconds,
    unix_seconds,
)

from aerolake.analytics.traffic import MAX_GAP_SECONDS, airborne
from aerolake.functions.clock import DAY, epoch_date, utc_date
from aerolake.functions.columns import present
from aerolake.operators.sequences import sessionize
from aerolake.operators.spatial import POINT_COLUMNS
from aerolake.schemas import DATE, DOUBLE, FLOAT, TIMESTAMP, INT, LONG, STRING, struct
from aerolake.scratch import checkpoint
from aerolake.sources.tables import LOAD_ID, AppendTable, build_date_filter
from aerolake.sources.versioned import VersionedTable, upsert
from aerolake.streaming.job import IncrementalJob

# Hourly totals are pre-aggregated before the shuffle, so even a large feed needs few state partitions.
_HOURLY_STATE_PARTITIONS = 4

_POSITION_SCHEMA = struct(
    icao24=STRING, time_position=INT, latitude=FLOAT, longitude=FLOAT
)


def _hourly_table(path: str) -> VersionedTable:
    key_schema = struct(date=DATE, window_start=TIMESTAMP, origin_country=STRING)
    measure_schema = struct(
        states=LONG, airborne=LONG, mean_velocity=DOUBLE, max_altitude=FLOAT
    )
    return VersionedTable(path, struct(key_schema, measure_schema), "date")


def hourly_traffic_job(states: DataFrame, target: str, progress: str) -> IncrementalJob:
    """Build a job that aggregates traffic by position hour and registration country into ``target``.

    The aggregation has no watermark, so late data is never dropped. The state stays small because
    it holds one row per hour and country, regardless of the number of aircraft.
    """
    table = _hourly_table(target)
    hour_window = F.window(timestamp_seconds("time_position"), "1 hour")
    totals = (
        states.groupBy(hour_window["start"].alias("window_start"), "origin_country")
        .agg(
            count("*").alias("states"),
            count_if(airborne()).alias("airborne"),
            avg("velocity").alias("mean_velocity"),
            F.max("baro_altitude").alias("max_altitude"),
        )
        .withColumn("date", utc_date("window_start"))
    )

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        # Spark commits state while computing the batch, so even a replayed batch must be computed.
        table.merge(
            checkpoint(batch_df), load_id, upsert("window_start", "origin_country")
        )

    return IncrementalJob(
        totals, upsert_batch, progress, "update", _HOURLY_STATE_PARTITIONS
    )


def read_hourly_traffic(spark: SparkSession, target: str) -> DataFrame:
    """Read the current output of :func:`hourly_traffic_job`."""
    return _hourly_table(target).read(spark).drop("date")


def positions_table(path: str) -> AppendTable:
    """Return the table of distinct positions and their first run, partitioned by position date."""
    return AppendTable(
        path, struct(_POSITION_SCHEMA, first_run=TIMESTAMP, fix_date=DATE), ["fix_date"]
    )


def new_positions_job(
    states: DataFrame, target: str, progress: str, too_late: str, max_delay: int = DAY
) -> IncrementalJob:
    """Build a job that deduplicates positions and appends each to ``target`` on first arrival.

    Rows arriving more than ``max_delay`` seconds after their position time are routed unchanged to
    the table at ``too_late``, so each batch is deduplicated against only a few recent dates.
    """
    target_table = positions_table(target)
    late_table = AppendTable(too_late, states.schema)
    is_late = unix_seconds("run_at") - col("time_position") > max_delay

    def append_new_positions(batch_df: DataFrame, load_id: str) -> None:
        incoming = checkpoint(
            batch_df.filter(~is_late)
            .groupBy(*_POSITION_SCHEMA.names)
            .agg(F.min("run_at").alias("first_run"))
            .withColumn("fix_date", epoch_date("time_position"))
        )
        history_filter = build_date_filter(incoming, "fix_date") & (
            col(LOAD_ID) != load_id
        )
        existing = target_table.read_loads(batch_df.sparkSession).filter(history_filter)
        target_table.append(
            incoming.join(existing, _POSITION_SCHEMA.names, "anti"), load_id
        )
        late_table.append(batch_df.filter(is_late), load_id)

    return IncrementalJob(
        states.filter(present("time_position", *POINT_COLUMNS)),
        append_new_positions,
        progress,
    )


def _contacts_table(path: str) -> VersionedTable:
    session_schema = struct(
        session_start=INT, session_end=INT, states=LONG, airborne=LONG
    )
    return VersionedTable(
        path, struct(struct(date=DATE, icao24=STRING), session_schema), "date"
    )


def contacts_job(
    states: DataFrame, target: str, progress: str, max_gap: int = MAX_GAP_SECONDS
) -> IncrementalJob:
    """Build a job that maintains each aircraft's contact sessions at ``target``.

    A gap of more than ``max_gap`` seconds ends a session. Stored sessions are split at midnight, so
    a late row, which may extend a session or merge two, rewrites only its own date partition. Rows
    are pre-aggregated into buckets of ``max_gap`` seconds, which cannot contain a session break.
    This leaves only a few rows per day, even for an ICAO address shared by many aircraft.
    """
    table = _contacts_table(target)

    def merge_daily_sessions(existing: DataFrame, sessions: DataFrame) -> DataFrame:
        return _merge_sessions(
            existing.unionByName(sessions), ["icao24", "date"], max_gap
        )

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        time_bucket = floor(col("last_contact") / max_gap).alias("slot")
        sessions = batch_df.groupBy(
            "icao24", epoch_date("last_contact").alias("date"), time_bucket
        ).agg(
            F.min("last_contact").alias("session_start"),
            F.max("last_contact").alias("session_end"),
            count("*").alias("states"),
            count_if(airborne()).alias("airborne"),
        )
        table.merge(sessions.drop("slot"), load_id, merge_daily_sessions)

    source = states.filter(present("last_contact")).select(
        "icao24", "last_contact", "on_ground"
    )
    return IncrementalJob(source, merge_batch, progress)


def read_contacts(
    spark: SparkSession, target: str, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Read the sessions from :func:`contacts_job`, including open ones, merged across midnight."""
    return _merge_sessions(_contacts_table(target).read(spark), ["icao24"], max_gap)


def _merge_sessions(
    sessions: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge sessions that overlap or are at most ``max_gap`` seconds apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    gap = col("session_start").cast("long") - F.max("session_end").over(
        preceding_window
    )
    return (
        sessionize(sessions, window, gap <= max_gap)
        .groupBy(*keys, "chain")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("states").alias("states"),
            F.sum("airborne").alias("airborne"),
        )
        .drop("chain")
    )
