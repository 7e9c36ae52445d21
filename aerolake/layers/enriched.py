"""Enriched silver table: aircraft joined to their nearest weather station, per run."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    month,
    nullif,
    sequence,
    substr,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from aerolake import schemas
from aerolake.functions.clock import HOUR, LOCAL_ZONE, local_time, utc_date
from aerolake.functions.columns import present
from aerolake.functions.geo import SEARCH_DEGREES
from aerolake.layers.lake import MONTH_PARTITION_COLUMNS
from aerolake.layers.silver import with_processing_stamp
from aerolake.operators.joins import LOT, has_hot_key, assign_balanced_partitions
from aerolake.operators.nearest import nearest_join
from aerolake.operators.ranking import top_per_key
from aerolake.operators.search import SpatialStats, SearchSpec
from aerolake.operators.spatial import POINT_COLUMNS, SITE_COLUMNS
from aerolake.schemas import DATE, DOUBLE, BOOLEAN, TIMESTAMP, INT, LONG, struct
from aerolake.scratch import checkpoint, materialize
from aerolake.sources.files import require_paths
from aerolake.sources.runs import RunTable
from aerolake.sources.tables import AppendTable, collect_distinct_runs
from aerolake.streaming.job import IncrementalJob

_log = logging.getLogger(__name__)

BACKFILL_HOURS = 3

# Sorting by this key clusters matches that share a reading, which reduces file size.
READING_KEY = ("run_at", *SITE_COLUMNS)

# Tie-breakers for equidistant pairs when no row IDs were assigned at load time.
_STATION_ORDER = ("country", "city", "description")
_STATE_ORDER = ("time_position", "last_contact", "latitude", "longitude")


def find_nearest_matches(
    states: DataFrame, readings: DataFrame, degrees: float = SEARCH_DEGREES
) -> DataFrame:
    """Return one *match* per run and aircraft: the nearest state-reading pair within that run.

    An aircraft with several positions in a run keeps only the one nearest to a station. Aircraft
    with no station within ``degrees`` are dropped. The output has the columns of both inputs plus
    ``distance_km``. Ties are broken by the lowest ``reading_id``, then ``state_id``, if present.
    """
    return _join_nearest_readings(
        states, readings, "icao24", SearchSpec(by=["run_at"], degrees=degrees)
    )


def _join_nearest_readings(
    states: DataFrame,
    readings: DataFrame,
    address_column: str,
    search: SearchSpec,
    stats: SpatialStats | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    return nearest_join(
        states,
        readings,
        key=[address_column],
        search=search,
        site_order=(
            ["reading_id"] if "reading_id" in readings.columns else _STATION_ORDER
        ),
        point_order=["state_id"] if "state_id" in states.columns else _STATE_ORDER,
        load=stats,
        lots=num_partitions,
    )


def select_position_columns(states: DataFrame, *extra_columns: str) -> DataFrame:
    """Prune states to their ID and position columns plus ``extra_columns`` to shrink shuffles."""
    return states.select("run_at", "icao24", "state_id", *POINT_COLUMNS, *extra_columns)


def enriched_schema(input_columns: Sequence[str] = ()) -> StructType:
    """Return the enriched schema, with ``state_id`` and ``reading_id`` if the inputs have them."""

    def optional_id_field(name: str) -> StructType:
        return struct(**{name: LONG}) if name in input_columns else struct()

    return struct(
        schemas.RUN,
        optional_id_field("state_id"),
        schemas.AIRCRAFT_STATE,
        schemas.PROCESSING_STAMP,
        struct(processing_date=DATE),
        optional_id_field("reading_id"),
        schemas.FLAT_WEATHER,
        timestamp_sil=TIMESTAMP,
        distance_km=DOUBLE,
        rank=INT,
    )


def enriched_table(
    path: str, input_columns: Sequence[str] = (), name: str | None = None
) -> RunTable:
    """Return the enriched table, partitioned by the UTC month of the run."""
    return RunTable(
        path,
        enriched_schema(input_columns),
        MONTH_PARTITION_COLUMNS,
        name,
        file_order=READING_KEY,
    )


def run_log_table(target: str) -> RunTable:
    """Return the log of enrichment runs processed for ``target``, including skipped runs."""
    schema = struct(schemas.RUN, plane_rows=LONG, weather_rows=LONG, skipped=BOOLEAN)
    return RunTable(f"{target.rstrip('/')}_runs", schema)


def _match_with_late_materialization(
    states: DataFrame, readings: DataFrame, degrees: float
) -> DataFrame:
    """Match as in :func:`find_nearest_matches`, joining the other state columns back afterwards.

    States are co-partitioned with their aircraft's match to avoid reshuffling the matches. Dense
    inputs use explicitly assigned partitions, because hash partitioning would scatter each
    reading's matches across all tasks. Both sides are partitioned by state instead only when an
    ICAO address is a hot key, with too many states for one task.
    """
    match_columns = (
        ["state_id", *POINT_COLUMNS] if "state_id" in states.columns else _STATE_ORDER
    )
    join_key, match_columns = ["_address", "run_at"], [
        "_address",
        "run_at",
        *match_columns,
    ]
    # Encode a null address as a sentinel string, since a null-safe join would add a shuffle.
    address = coalesce(concat(lit("+"), "icao24"), lit(""))
    points = (
        states.filter(present(*POINT_COLUMNS))
        .withColumn("_address", address)
        .drop("icao24")
    )
    search = SearchSpec(by=["run_at"], degrees=degrees, carry_sites=True)
    stats = SpatialStats.measure(
        points, readings.filter(present(*SITE_COLUMNS)), search
    )
    is_skewed = has_hot_key(points, join_key)
    num_partitions = None
    if stats.is_dense(search) and not is_skewed:
        points, num_partitions = assign_balanced_partitions(
            points, "run_at", "_address", stats.points
        )
        join_key, match_columns = [*join_key, LOT], [*match_columns, LOT]
    matches = _join_nearest_readings(
        points.select(*match_columns),
        readings,
        "_address",
        search,
        stats,
        num_partitions,
    )
    if is_skewed:
        join_key, state_hash = ["_hash"], xxhash64(*match_columns)
        points, matches = (
            df.withColumn("_hash", state_hash) for df in (points, matches)
        )
    if num_partitions:
        points = points.repartitionById(num_partitions, LOT)
    elif not (is_skewed and stats.has_hot_position):
        # Without many duplicates to remove, sorting whole input files first would only spill.
        points = points.repartition(*join_key)
    state_columns = [name for name in match_columns if name not in join_key]
    deduplicated = top_per_key(
        points,
        [*join_key, *state_columns],
        points.drop(*join_key, *state_columns).columns,
    )
    # Unlike scalar comparison, struct comparison treats null fields as equal.
    state = F.struct(*state_columns)
    matches = matches.withColumn("_state", state).drop(*state_columns)
    # An equality predicate would become part of the join key and add a shuffle.
    is_matched_state = state.between(col("_state"), col("_state"))
    return (
        deduplicated.join(matches.hint("merge"), join_key)
        .filter(is_matched_state)
        .withColumn("icao24", substr(nullif("_address", lit("")), lit(2)))
        .drop("_address", "_hash", "_state", LOT)
    )


def enrich(
    states: DataFrame,
    readings: DataFrame,
    degrees: float = SEARCH_DEGREES,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return the nearest matches (see :func:`find_nearest_matches`) in the enriched schema.

    Missing silver timestamp columns are derived from the run time. ``year`` and ``month`` use the
    run's UTC date while ``day`` stays local, so they can disagree at a month boundary.
    """
    output_columns = enriched_schema(readings.columns).names
    weather = readings.select(
        *(name for name in readings.columns if name in output_columns)
    )
    matches = _match_with_late_materialization(states, weather, degrees)
    if "processed_timestamp" not in states.columns:
        matches = with_processing_stamp(matches, zone)
    if "timestamp_sil" not in readings.columns:
        matches = matches.withColumn("timestamp_sil", local_time("run_at", zone))
    date = utc_date("run_at")
    date_columns = {"processing_date": date, "year": year(date), "month": month(date)}
    return matches.withColumns(date_columns).select(
        *enriched_schema(matches.columns).names
    )


def enrichment_job(
    spark: SparkSession,
    planes: AppendTable,
    weather: AppendTable,
    target: str,
    progress: str,
    degrees: float = SEARCH_DEGREES,
    name: str | None = None,
) -> IncrementalJob:
    """Build a job that enriches runs with new ``planes`` or ``weather`` rows into ``target``.

    Both inputs are read as one stream, so they share a checkpoint. A run that receives late rows
    is recomputed in full. However, if either input is empty when a run is first seen, the run is
    marked as skipped in :func:`run_log_table` and left for :func:`backfill`.
    New partitions are added to the catalog if the table is registered as ``name``.
    """
    require_paths(target=target, progress=progress)
    table = enriched_table(target, planes.schema.names + weather.schema.names, name)
    run_log = run_log_table(target)

    def enrich_runs(changes: DataFrame, load_id: str) -> None:
        session = changes.sparkSession
        runs = set(collect_distinct_runs(changes))
        if skipped_runs := collect_distinct_runs(
            run_log.read_runs(session, runs, without=load_id).filter("skipped")
        ):
            _log.warning(
                "%d runs that were skipped before have new rows", len(skipped_runs)
            )
        if pending_runs := runs.difference(skipped_runs):
            states = planes.read_runs(session, pending_runs)
            readings = weather.read_runs(session, pending_runs)
            table.replace_runs(enrich(states, readings, degrees), pending_runs, load_id)
            run_log.replace_runs(
                _count_input_rows(states, readings), pending_runs, load_id
            )

    changes = planes.stream_changed_runs(spark).union(
        weather.stream_changed_runs(spark)
    )
    return IncrementalJob(changes, enrich_runs, progress)


def _count_input_rows(states: DataFrame, readings: DataFrame) -> DataFrame:
    is_plane = col("is_plane")
    return (
        states.select("run_at", lit(True).alias("is_plane"))
        .union(readings.select("run_at", lit(False)))
        .groupBy("run_at")
        .agg(
            count_if(is_plane).alias("plane_rows"),
            count_if(~is_plane).alias("weather_rows"),
        )
        .withColumn("skipped", least("plane_rows", "weather_rows") == 0)
    )


def build_run_report(spark: SparkSession, target: str) -> DataFrame:
    """Return input and output row counts, total distance and skip status per processed run."""
    per_run = enriched_table(target).read(spark).groupBy("run_at")
    output_stats = per_run.agg(
        count("*").alias("enriched_rows"), F.sum("distance_km").alias("total_km")
    )
    processed_runs = run_log_table(target).read(spark)
    return (
        processed_runs.join(output_stats, "run_at", "left")
        .fillna(0, ["enriched_rows"])
        .select(
            "run_at",
            "plane_rows",
            "weather_rows",
            "enriched_rows",
            "total_km",
            "skipped",
        )
    )


def backfill(
    states: DataFrame,
    readings: DataFrame,
    target: str,
    max_hours: int = BACKFILL_HOURS,
    zone: str = LOCAL_ZONE,
    name: str | None = None,
) -> DataFrame:
    """Enrich runs that have no weather using the latest weather run up to ``max_hours`` earlier.

    Runs already in the table at ``target`` are excluded, so the backfill is idempotent. Returns
    the added rows with their source ``weather_run``. In the table, ``timestamp_sil`` holds that
    weather run's timestamp.
    """
    spark = states.sparkSession
    table = enriched_table(target, states.columns + readings.columns, name)
    weather_runs = readings.select("run_at").distinct()
    covered_runs = weather_runs.unionByName(
        table.read(spark).select("run_at").distinct()
    )
    skipped_runs = (
        states.select("run_at").distinct().join(covered_runs, "run_at", "anti")
    )

    seconds = unix_seconds("run_at")
    later_seconds = explode(
        sequence(seconds + HOUR, seconds + max_hours * HOUR, lit(HOUR))
    )
    candidates = weather_runs.select(
        col("run_at").alias("weather_run"), later_seconds.alias("later")
    )
    candidates = candidates.select(
        "weather_run", timestamp_seconds("later").alias("run_at")
    )
    latest = F.max("weather_run").alias("weather_run")
    run_mapping = materialize(
        skipped_runs.join(candidates, "run_at").groupBy("run_at").agg(latest)
    )

    timestamped = readings.withColumn("timestamp_sil", local_time("run_at", zone))
    fallback_readings = timestamped.withColumnRenamed("run_at", "weather_run").join(
        run_mapping, "weather_run"
    )
    pending_states = states.join(run_mapping, "run_at", "semi")
    table.append(
        enrich(pending_states, checkpoint(fallback_readings), zone=zone),
        f"backfill-{uuid.uuid4()}",
    )
    return table.read_runs(spark, collect_distinct_runs(run_mapping)).join(
        run_mapping, "run_at"
    )
