"""Traffic density, flight legs and hotspots, derived from aircraft positions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from aerolake.functions.clock import epoch_date
from aerolake.functions.columns import floor_to, present
from aerolake.functions.geo import haversine_km
from aerolake.operators.graph import connected_components
from aerolake.operators.joins import with_group_size
from aerolake.operators.sequences import SLICE_COLUMN, sessionize, assign_ordered_slices
from aerolake.operators.spatial import POINT_COLUMNS
from aerolake.scratch import checkpoint

# A longer gap between positions means the aircraft was missing from an hourly run.
MAX_GAP_SECONDS = 5400
LOW_LEVEL_METRES = 1000


def map_cell(degrees: int = 1) -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon``, the south-west corner of a position's grid cell."""
    names = ("cell_lat", "cell_lon")
    return [
        floor_to(axis, degrees).cast("int").alias(name)
        for axis, name in zip(POINT_COLUMNS, names)
    ]


def airborne() -> Column:
    """Return true for states that are known to be airborne."""
    return ~col("on_ground")


def build_density_grid(states: DataFrame) -> DataFrame:
    """Compute state and aircraft counts and mean altitude per position date and one-degree cell."""
    input_cols = [
        "state_id",
        "icao24",
        "time_position",
        "on_ground",
        "baro_altitude",
        *POINT_COLUMNS,
    ]
    return (
        states.filter(present(*POINT_COLUMNS))
        .select(*input_cols)
        .distinct()
        .groupBy(epoch_date("time_position").alias("date"), *map_cell())
        .agg(
            count("*").alias("states"),
            count_distinct("icao24").alias("aircraft"),
            count_if("on_ground").alias("grounded"),
            avg("baro_altitude").alias("mean_altitude"),
        )
    )


def legs(states: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Split each aircraft's airborne track into legs and compute their length and path efficiency.

    Many aircraft may share one ICAO address, so a full track is never shuffled to one partition.
    Position fixes are first merged into segments within slices of bounded size, and only those
    segments are merged across slices.
    """
    flight_keys = ["icao24", "callsign"]
    order_cols = ["time_position", "state_id"]
    fixes = states.filter(airborne() & present("time_position", *POINT_COLUMNS))
    fix = struct(*order_cols, *POINT_COLUMNS)
    point_segments = assign_ordered_slices(
        fixes.select(*flight_keys, *order_cols, *POINT_COLUMNS).distinct(),
        flight_keys,
        order_cols,
    )
    point_segments = point_segments.withColumns(
        {"first": fix, "last": fix, "fixes": lit(1), "path_km": lit(0.0)}
    )
    segments = _merge_track_segments(
        point_segments, [*flight_keys, SLICE_COLUMN], max_gap_seconds
    )
    direct_km = _distance_km(col("first"), col("last"))
    return (
        _merge_track_segments(segments, flight_keys, max_gap_seconds)
        .filter(col("fixes") >= 2)
        .select(
            *flight_keys,
            col("first.time_position").alias("start_time"),
            col("last.time_position").alias("end_time"),
            "fixes",
            "path_km",
            direct_km.alias("direct_km"),
            try_divide(direct_km, "path_km").alias("efficiency"),
        )
    )


def _distance_km(start: Column, end: Column) -> Column:
    return haversine_km(
        start["latitude"], start["longitude"], end["latitude"], end["longitude"]
    )


def _merge_track_segments(
    segments: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Merge consecutive segments (``first`` to ``last`` fix) at most ``max_gap_seconds`` apart."""
    window = Window.partitionBy(*keys).orderBy("first")
    segments = segments.withColumn("before", lag("last").over(window))
    gap_seconds = col("first.time_position").cast("long") - col("before.time_position")
    sessionized = sessionize(segments, window, gap_seconds <= max_gap_seconds)
    gap_km = when(~col("starts_chain"), _distance_km(col("before"), col("first")))
    return sessionized.groupBy(*keys, "chain").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("fixes").alias("fixes"),
        F.sum(col("path_km") + gap_km.otherwise(0.0)).alias("path_km"),
    )


def find_hotspots(
    states: DataFrame, cells_per_degree: int = 4, min_aircraft: int = 3
) -> DataFrame:
    """Find airfield areas by clustering adjacent dense grid cells.

    A cell is dense if it has at least ``min_aircraft`` aircraft on the ground or at low altitude.
    Returns the dense cells, each with its cluster's lowest-numbered cell and cell count.
    """
    is_low_altitude = col("on_ground") | (col("baro_altitude") < LOW_LEVEL_METRES)
    cell_y, cell_x = (
        floor(col(axis).cast("double") * cells_per_degree) for axis in POINT_COLUMNS
    )
    # Cell IDs are row-major, with a padded stride so that adjacency never wraps between rows.
    row_stride = 1000 * cells_per_degree
    dense_cells = checkpoint(
        states.filter(present(*POINT_COLUMNS) & is_low_altitude)
        .groupBy(cell_y.cast("int").alias("cell_y"), cell_x.cast("int").alias("cell_x"))
        .agg(count_distinct("icao24").alias("aircraft"))
        .filter(col("aircraft") >= min_aircraft)
        .withColumn("node", col("cell_y").cast("long") * row_stride + col("cell_x"))
    )
    forward_neighbours = array(
        *[
            col("node") + offset
            for offset in (1, row_stride - 1, row_stride, row_stride + 1)
        ]
    )
    edges = dense_cells.select(
        col("node").alias("src"), explode(forward_neighbours).alias("dst")
    ).join(dense_cells.select(col("node").alias("dst")), "dst")
    labelled_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("hotspot", coalesce("component", "node"))
    hotspot_y = F.round(col("hotspot") / row_stride)
    return with_group_size(labelled_cells, ["hotspot"], "hotspot_cells").select(
        "cell_y",
        "cell_x",
        "aircraft",
        hotspot_y.cast("int").alias("hotspot_y"),
        (col("hotspot") - hotspot_y * row_stride).cast("int").alias("hotspot_x"),
        "hotspot_cells",
    )
