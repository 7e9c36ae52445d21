"""Routes, aircraft movements and the city graph derived from consecutive matches.

Each ICAO address has at most one match per hour, even if several aircraft share it, so
per-aircraft window partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from aerolake.functions.clock import epoch_hour, utc_date
from aerolake.functions.weather import is_storm, storm_severity
from aerolake.operators.graph import hop_counts, page_rank
from aerolake.operators.sequences import sessionize
from aerolake.scratch import checkpoint

FLIGHT_KEY = ("icao24", "chain")


def aircraft_window() -> WindowSpec:
    """Return a window partitioned by aircraft and ordered by run time."""
    return Window.partitionBy("icao24").orderBy("run_at")


def with_flight_key(matches: DataFrame) -> DataFrame:
    """Sessionize matches into flights, identified by :data:`FLIGHT_KEY`.

    A flight consists of an aircraft's consecutive hourly matches with the same callsign.
    """
    hour = epoch_hour("run_at")
    callsign = col("callsign")
    previous_hour, previous_callsign = (
        lag(column).over(aircraft_window()) for column in (hour, callsign)
    )
    is_same_flight = (previous_hour == hour - 1) & previous_callsign.eqNullSafe(
        callsign
    )
    return sessionize(matches, aircraft_window(), is_same_flight)


def routes(matches: DataFrame) -> DataFrame:
    """Aggregate flight counts, storm exposure and mean durations by first and last matched city."""
    hours, stormy = col("hours"), col("stormy")
    return (
        with_flight_key(matches)
        .groupBy(*FLIGHT_KEY)
        .agg(
            min_by("city_id", "run_at").alias("from_city_id"),
            max_by("city_id", "run_at").alias("to_city_id"),
            (count("*") - 1).alias("hours"),
            bool_or(is_storm()).alias("stormy"),
        )
        .filter(hours > 0)
        .groupBy("from_city_id", "to_city_id")
        .agg(
            count("*").alias("flights"),
            count_if(stormy).alias("storm_flights"),
            avg(when(stormy, hours)).alias("storm_mean_hours"),
            avg(when(~stormy, hours)).alias("calm_mean_hours"),
        )
    )


def _with_movements(matches: DataFrame) -> DataFrame:
    """Flag on-ground matches as takeoffs (airborne next hour) or landings (airborne previous hour)."""
    hour = epoch_hour("run_at")
    on_ground = col("on_ground")
    airborne_hour = when(~on_ground, hour)
    return matches.withColumns(
        {
            "takeoff": on_ground
            & (lead(airborne_hour).over(aircraft_window()) == hour + 1),
            "landing": on_ground
            & (lag(airborne_hour).over(aircraft_window()) == hour - 1),
        }
    )


def count_movements(matches: DataFrame) -> DataFrame:
    """Count takeoffs and landings, overall and in storms, by the on-ground match's city and date."""
    takeoff = col("takeoff")
    landing = col("landing")
    return (
        _with_movements(matches)
        .filter(takeoff | landing)
        .groupBy("city_id", utc_date("run_at").alias("date"))
        .agg(
            count_if(takeoff).alias("takeoffs"),
            count_if(landing).alias("landings"),
            count_if(takeoff & is_storm()).alias("storm_takeoffs"),
            count_if(landing & is_storm()).alias("storm_landings"),
        )
    )


def compute_ground_times(matches: DataFrame) -> DataFrame:
    """Compute mean ground time per city after landings in stormy and in calm weather.

    Only complete stays are included: those observed every hour, with an airborne match immediately
    before and after. A stay is attributed to the city of its first hour. The storm flag also uses
    only the first hour, since longer stays are more likely to overlap a storm by chance.
    """
    hour = epoch_hour("run_at")
    on_ground = col("on_ground")
    was_on_ground = lag(when(on_ground, hour)).over(aircraft_window()) == hour - 1
    hours, stormy = col("hours"), col("stormy")
    return (
        sessionize(_with_movements(matches), aircraft_window(), was_on_ground)
        .filter(on_ground)
        .groupBy("icao24", "chain")
        .agg(
            min_by("city_id", "run_at").alias("city_id"),
            min_by(is_storm(), "run_at").alias("stormy"),
            count("*").alias("hours"),
            (bool_or("landing") & bool_or("takeoff")).alias("whole"),
        )
        .filter("whole")
        .groupBy("city_id")
        .agg(
            count("*").alias("stays"),
            count_if(stormy).alias("storm_stays"),
            avg(when(stormy, hours)).alias("storm_mean_hours"),
            avg(when(~stormy, hours)).alias("calm_mean_hours"),
        )
    )


def find_storm_encounters(matches: DataFrame) -> DataFrame:
    """Summarize the duration, minimum altitude and peak severity of each storm encounter.

    An encounter consists of an aircraft's consecutive airborne hours near storms.
    """
    hour = epoch_hour("run_at")
    storm_matches = matches.filter(~col("on_ground") & is_storm())
    return (
        sessionize(
            storm_matches,
            aircraft_window(),
            lag(hour).over(aircraft_window()) == hour - 1,
        )
        .groupBy("icao24", "chain")
        .agg(
            F.min("run_at").alias("first_run"),
            count("*").alias("storm_hours"),
            min_by("city_id", "run_at").alias("first_city_id"),
            F.min("baro_altitude").alias("min_altitude"),
            F.max("wind_speed").alias("max_wind"),
            max_by("description", storm_severity()).alias("worst"),
        )
        .drop("chain")
    )


def _count_city_transitions(matches: DataFrame) -> DataFrame:
    """Count matches by current city (``src``) and the aircraft's next matched city (``dst``)."""
    is_calm = ~is_storm() & ~lead(is_storm()).over(aircraft_window())
    return (
        matches.select(
            col("city_id").alias("src"),
            lead("city_id").over(aircraft_window()).alias("dst"),
            is_calm.alias("calm"),
        )
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"), bool_or("calm").alias("ever_calm"))
    )


def compute_city_pagerank(matches: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each city's inbound and outbound transition counts and PageRank in the traffic graph."""
    edges = (
        _count_city_transitions(matches)
        .filter(col("src") != col("dst"))
        .drop("ever_calm")
    )
    return page_rank(edges, iterations).toDF(
        "city_id", "moves_in", "moves_out", "score"
    )


def compute_hops_from_hub(matches: DataFrame) -> DataFrame:
    """Compute shortest-path hop counts from the busiest city, over all edges and storm-free edges."""
    transitions = checkpoint(_count_city_transitions(matches))
    city_traffic = transitions.groupBy("src").agg(F.sum("weight").alias("matches"))
    hub = city_traffic.orderBy(desc("matches"), "src").limit(1)
    source_nodes = hub.select(
        col("src").alias("node"), explode(lit([False, True])).alias("calm")
    )
    edges = transitions.filter(col("src") != col("dst"))
    graphs = edges.withColumn("calm", lit(False)).unionByName(
        edges.filter("ever_calm").withColumn("calm", lit(True))
    )
    return (
        hop_counts(graphs, source_nodes, by=["calm"])
        .groupBy(col("node").alias("city_id"))
        .agg(
            F.min("hops").alias("hops"),
            F.min(when(col("calm"), col("hops"))).alias("calm_hops"),
        )
    )
