"""Detect per-city storm episodes and storm systems that span multiple cities and hours."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lag,
    max_by,
    min_by,
)

from aerolake.analytics.readings import get_latest_hourly_readings
from aerolake.functions.clock import epoch_hour
from aerolake.functions.columns import all_of
from aerolake.functions.geo import (
    chord_length,
    haversine_km,
    vector_to_lat_lon,
    unit_vector,
)
from aerolake.functions.weather import is_storm, storm_severity
from aerolake.operators.graph import connected_components
from aerolake.operators.joins import assign_salted_blocks
from aerolake.operators.sequences import sessionize
from aerolake.operators.spatial import (
    PADDING_FACTOR,
    SITE_COLUMNS,
    pair_distance_km,
    radius_join,
)
from aerolake.scratch import checkpoint

LINK_KM = 100.0


def find_storm_episodes(readings: DataFrame) -> DataFrame:
    """Group each city's consecutive storm hours into episodes.

    Each episode includes its maximum wind speed, minimum pressure and most severe description.
    """
    storm_readings = get_latest_hourly_readings(readings).filter(is_storm())
    hour = epoch_hour("run_at")
    city_window = Window.partitionBy("city_id").orderBy("run_at")
    return (
        sessionize(storm_readings, city_window, lag(hour).over(city_window) == hour - 1)
        .groupBy("city_id", "chain")
        .agg(
            F.min("run_at").alias("first_run"),
            F.max("run_at").alias("last_run"),
            count("*").alias("storm_hours"),
            F.max("wind_speed").alias("max_wind"),
            F.min("pressure").alias("min_pressure"),
            max_by("description", storm_severity()).alias("worst"),
        )
        .drop("chain")
    )


def summarize_storm_systems(members: DataFrame) -> DataFrame:
    """Return the time span, size and peak wind of each system from :func:`assign_storm_systems`."""
    return members.groupBy("system_id").agg(
        F.min("run_at").alias("first_run"),
        F.max("run_at").alias("last_run"),
        count("*").alias("readings"),
        count_distinct("city_id").alias("cities"),
        F.max("wind_speed").alias("max_wind"),
    )


def compute_system_tracks(members: DataFrame) -> DataFrame:
    """Compute each storm system's hourly centroid and its distance from the previous one."""
    lat, lon = vector_to_lat_lon(*map(F.sum, unit_vector(*SITE_COLUMNS)))
    prev_centroid = [
        lag(c).over(Window.partitionBy("system_id").orderBy("run_at"))
        for c in SITE_COLUMNS
    ]
    return (
        members.groupBy("system_id", "run_at")
        .agg(count("*").alias("cities"), lat.alias("lat"), lon.alias("lon"))
        .withColumn("moved_km", haversine_km(*prev_centroid, *SITE_COLUMNS))
    )


def assign_storm_systems(readings: DataFrame, link_km: float = LINK_KM) -> DataFrame:
    """Assign each hourly storm reading a ``system_id``, the minimum reading ID in its system.

    A system is a connected component whose edges link readings at most ``link_km`` and one hour
    apart.

    Dense areas have too many edges to enumerate, so each hour's readings are clustered into grid
    cells (the ``patch`` column) small enough that all readings in a cell are connected. Only edges
    between clusters are computed, and each cluster has a bounded number of neighbours regardless
    of its station count.
    """
    cell_size = chord_length(link_km) / math.sqrt(3) / PADDING_FACTOR
    cell_cols = [
        floor(axis / cell_size).alias(name)
        for name, axis in zip("xyz", unit_vector(*SITE_COLUMNS))
    ]
    hour = epoch_hour("run_at").alias("hour")
    storm_readings = get_latest_hourly_readings(readings, *SITE_COLUMNS).filter(
        is_storm()
    )
    storm_readings = storm_readings.select(
        "reading_id", "city_id", "run_at", "wind_speed", *SITE_COLUMNS, hour, *cell_cols
    )
    # The reading with the minimum ID provides the cluster's ID and anchor position.
    anchors = storm_readings.groupBy("hour", *"xyz").agg(
        F.min("reading_id").alias("patch"),
        *[min_by(axis, "reading_id").alias(f"anchor_{axis}") for axis in SITE_COLUMNS],
    )
    members = checkpoint(storm_readings.join(anchors, ["hour", *"xyz"]).drop(*"xyz"))
    components = connected_components(_find_cluster_edges(members, link_km))
    labelled_members = members.join(
        components.withColumnRenamed("node", "patch"), "patch", "left"
    )
    system_id = coalesce("component", "patch").alias("system_id")
    return labelled_members.select(
        system_id, "reading_id", "city_id", "run_at", "wind_speed", *SITE_COLUMNS
    )


def _find_cluster_edges(members: DataFrame, link_km: float) -> DataFrame:
    """Return cluster pairs that have members within ``link_km`` and one hour of each other."""
    anchor_distance = haversine_km(*SITE_COLUMNS, "anchor_lat", "anchor_lon")
    clusters = members.groupBy("hour", "patch", "anchor_lat", "anchor_lon").agg(
        F.max(anchor_distance)
    )
    src_clusters = clusters.toDF(
        "src_hour", "src", "latitude", "longitude", "src_radius"
    ).withColumn("hour", explode(array("src_hour", col("src_hour") + 1)))
    dst_clusters = clusters.toDF("hour", "dst", "lat", "lon", "dst_radius")
    padded_link_km = link_km * PADDING_FACTOR
    distance = col("distance_km")
    candidate_edges = checkpoint(
        radius_join(src_clusters, dst_clusters, 3 * padded_link_km, ["hour"])
        .filter((col("src_hour") < col("hour")) | (col("src") < col("dst")))
        .filter(distance <= padded_link_km + col("src_radius") + col("dst_radius"))
        .select("src", "dst", *SITE_COLUMNS, "dst_radius", distance)
    )

    # If the anchors are too far apart, compare source members near the destination cluster with
    # its members. The semi join stops at the first match, and large clusters are salted for skew.
    positions = members.select("patch", *SITE_COLUMNS).distinct()
    src_members = (
        candidate_edges.filter(distance > link_km)
        .join(positions.toDF("src", "latitude", "longitude"), "src")
        .filter(pair_distance_km() <= padded_link_km + col("dst_radius"))
        .drop(*SITE_COLUMNS)
    )
    dst_members = checkpoint(positions.withColumnRenamed("patch", "dst"))
    src_members, dst_members, join_keys = assign_salted_blocks(
        checkpoint(src_members), dst_members, ["dst"]
    )
    dst_members = dst_members.withColumnsRenamed(
        {name: f"own_{name}" for name in join_keys}
    )
    keys_match = all_of(col(name) == col(f"own_{name}") for name in join_keys)
    join_condition = keys_match & (pair_distance_km() <= link_km)
    member_edges = src_members.join(
        dst_members.hint("merge"), join_condition, "semi"
    ).select("src", "dst")
    return (
        candidate_edges.filter(distance <= link_km)
        .select("src", "dst")
        .unionByName(member_edges)
    )
