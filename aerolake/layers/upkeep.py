"""Tables maintained incrementally by merging batches instead of rebuilding from full history.

A batch is any set of complete runs, identified by a batch id. Merges are idempotent per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, lit, when

from aerolake.analytics.readings import get_latest_hourly_readings
from aerolake.functions.clock import epoch_date
from aerolake.layers.gold import aggregate_storm_counts
from aerolake.operators.joins import null_safe_join
from aerolake.operators.ranking import top_per_key
from aerolake.operators.sequences import sessionize
from aerolake.schemas import (
    AIRCRAFT_STATE,
    DATE,
    DOUBLE,
    BOOLEAN,
    FLOAT,
    TIMESTAMP,
    INT,
    LONG,
    PLANE_STATES,
    STRING,
    struct,
)
from aerolake.sources.versioned import VersionedTable, merge_aggregates

_LATEST_STATE_SCHEMA = struct(
    state_id=LONG,
    callsign=STRING,
    last_contact=INT,
    latitude=FLOAT,
    longitude=FLOAT,
    on_ground=BOOLEAN,
)
_CITY_SCHEMA = struct(city=STRING, country=STRING, lat=DOUBLE, lon=DOUBLE)


def latest_aircraft_table(path: str) -> VersionedTable:
    """Return the table of each aircraft's latest state, first and last run, and state count."""
    stats_schema = struct(first_run=TIMESTAMP, last_run=TIMESTAMP, states=LONG)
    schema = struct(struct(icao24=STRING), _LATEST_STATE_SCHEMA, stats_schema)
    return VersionedTable(path, schema, key=["icao24"])


def merge_latest_aircraft(
    table: VersionedTable, states: DataFrame, batch_id: str
) -> None:
    """Upsert the latest state of each aircraft. An older state never overwrites a newer one."""
    # Structs compare field by field with nulls first, so the max is the latest state.
    order_cols = ["last_contact", "state_id"]
    latest_state = F.max(
        F.struct(
            *order_cols, *[n for n in _LATEST_STATE_SCHEMA.names if n not in order_cols]
        )
    )

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy("icao24")
            .agg(
                latest_state.alias("newest"),
                F.min("first_run").alias("first_run"),
                F.max("last_run").alias("last_run"),
                F.sum("states").alias("states"),
            )
            .select("*", "newest.*")
        )

    distinct_states = states.select(
        "icao24", "run_at", *_LATEST_STATE_SCHEMA.names
    ).distinct()
    initial_stats = {
        "first_run": col("run_at"),
        "last_run": col("run_at"),
        "states": lit(1),
    }
    table.merge(
        distinct_states.withColumns(initial_stats).drop("run_at"), batch_id, upsert
    )


def city_dimension_table(path: str) -> VersionedTable:
    """Return the SCD Type 2 city dimension. Each city's current version has a null ``valid_to``."""
    validity_schema = struct(valid_from=TIMESTAMP, valid_to=TIMESTAMP)
    schema = struct(struct(city_id=LONG, version=INT), _CITY_SCHEMA, validity_schema)
    return VersionedTable(path, schema, key=["city_id", "version"])


def merge_city_dimension(
    table: VersionedTable, readings: DataFrame, batch_id: str
) -> None:
    """Close a city's current version and insert a new one whenever its attributes change.

    Merge batches oldest first: readings that predate a city's current version are ignored.
    """
    attributes = F.struct(*_CITY_SCHEMA.names)
    city_window = Window.partitionBy("city_id")
    ordered_window = city_window.orderBy("valid_from")
    is_existing = col("version").isNotNull()

    def apply_scd2(existing: DataFrame, updates: DataFrame) -> DataFrame:
        is_current = col("valid_to").isNull()
        timeline = (
            existing.filter(is_current)
            .unionByName(updates, allowMissingColumns=True)
            .withColumn(
                "opened", F.max(when(is_existing, col("valid_from"))).over(city_window)
            )
            .withColumn(
                "open_version", coalesce(F.max("version").over(city_window), lit(1))
            )
            .filter(
                is_existing | ~(col("valid_from") <= col("opened")).eqNullSafe(True)
            )
        )
        versions = (
            sessionize(
                timeline,
                ordered_window,
                lag(attributes).over(ordered_window) == attributes,
            )
            .filter("starts_chain")
            .withColumn("version", (col("open_version") + col("chain") - 1).cast("int"))
            .withColumn("valid_to", lead("valid_from").over(ordered_window))
        )
        return existing.filter(~is_current).unionByName(
            versions.select(*existing.columns)
        )

    updates = get_latest_hourly_readings(readings, "city", "lat", "lon").select(
        "city_id", *_CITY_SCHEMA.names, col("run_at").alias("valid_from")
    )
    table.merge(updates, batch_id, apply_scd2)


def impact_table(path: str) -> VersionedTable:
    """Return the table of daily storm counts per city, with the latest contributing run."""
    metrics_schema = struct(count=LONG, flights_in_storm=LONG, last_run=TIMESTAMP)
    return VersionedTable(
        path,
        struct(struct(date=DATE, country=STRING, city=STRING), metrics_schema),
        "date",
    )


def merge_impact(table: VersionedTable, matches: DataFrame, batch_id: str) -> None:
    """Add matches, including late arrivals, to their daily counts. Other partitions are untouched."""
    updates = aggregate_storm_counts(matches, F.max("run_at").alias("last_run"))
    table.merge(
        updates,
        batch_id,
        merge_aggregates(count=F.sum, flights_in_storm=F.sum, last_run=F.max),
    )


def compacted_table(path: str) -> VersionedTable:
    """Return the aircraft history table, with one row per observation, partitioned by date."""
    return VersionedTable(path, struct(PLANE_STATES, fix_date=DATE), "fix_date")


def compact_states(table: VersionedTable, states: DataFrame, batch_id: str) -> None:
    """Merge ``states`` and deduplicate on all 17 state columns, keeping the earliest row.

    Neither ``states`` nor the table's current files are modified, and readers switch to the new
    files only after all of them are written.
    """

    def deduplicate(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return top_per_key(
            existing.unionByName(updates), AIRCRAFT_STATE.names, ["run_at", "state_id"]
        )

    table.merge(
        states.withColumn("fix_date", epoch_date("time_position")),
        batch_id,
        deduplicate,
    )


def build_compaction_report(states: DataFrame, compacted: DataFrame) -> DataFrame:
    """Return row counts per date before and after compaction, with the latest retained run."""
    states_by_date = states.groupBy(epoch_date("time_position").alias("fix_date"))
    compacted_counts = compacted.groupBy("fix_date").agg(
        count("*").alias("rows_after"), F.max("run_at").alias("last_run")
    )
    return null_safe_join(
        states_by_date.agg(count("*").alias("rows_before")),
        compacted_counts,
        ["fix_date"],
    )
