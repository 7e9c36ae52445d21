"""Alternatives to the hourly enrichment for matching aircraft to weather stations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lead,
    least,
    lit,
    sequence,
    when,
)

from aerolake.analytics.readings import get_latest_hourly_readings
from aerolake.analytics.traffic import map_cell
from aerolake.functions.clock import HOUR
from aerolake.functions.columns import present
from aerolake.functions.geo import within_box
from aerolake.functions.weather import is_storm
from aerolake.layers.bronze import parse_raw_records, typed_states
from aerolake.layers.enriched import find_nearest_matches, select_position_columns
from aerolake.layers.silver import flatten_weather
from aerolake.operators.counting import box_counts
from aerolake.operators.nearest import nearest_join
from aerolake.operators.ranking import top_per_key
from aerolake.operators.search import SearchSpec
from aerolake.operators.spatial import POINT_COLUMNS, SITE_COLUMNS
from aerolake.scratch import checkpoint, materialize

SAME_RUN_SEARCH = SearchSpec(by=["run_at"])
FIX_TIME_SEARCH = SearchSpec(by=["fix_hour"], valid_at="time_position")
MAX_WEATHER_AGE = 2 * HOUR


def match_nearest_reading(
    states: DataFrame,
    readings: DataFrame,
    search: SearchSpec = SAME_RUN_SEARCH,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join each distinct state to its nearest reading, breaking ties by lowest ``reading_id``."""
    return nearest_join(
        states,
        readings,
        ["state_id"],
        search,
        ["reading_id"],
        ["state_id"],
        keep_unmatched,
    )


def match_nearest_station(states: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each position to the nearest station in its bounding box, with nulls if unmatched."""
    return match_nearest_reading(
        select_position_columns(states), readings, keep_unmatched=True
    ).select(
        "state_id",
        "run_at",
        "icao24",
        "reading_id",
        "city",
        "description",
        "wind_speed",
        "distance_km",
    )


def match_nearest_station_globally(states: DataFrame, readings: DataFrame) -> DataFrame:
    """Find each position's nearest station worldwide and flag whether it is in the bounding box."""
    nearest = match_nearest_reading(
        select_position_columns(states),
        readings,
        replace(SAME_RUN_SEARCH, degrees=None),
    )
    in_box = within_box(*POINT_COLUMNS, *SITE_COLUMNS).alias("in_box")
    return nearest.select("state_id", "reading_id", "city_id", "distance_km", in_box)


def match_approx_nearest_station(
    states: DataFrame,
    readings: DataFrame,
    tolerance_ratio: float = 0.099,
    tolerance_km: float = 9.9,
) -> DataFrame:
    """Join each position to an approximate nearest station in its bounding box.

    By default, the match is less than 10% and 10 km farther than the true nearest station.
    Regardless of station density, the search prunes tiles that cannot improve on a known candidate
    by more than the tolerance.
    """
    search = replace(
        SAME_RUN_SEARCH, spare_ratio=tolerance_ratio, spare_km=tolerance_km
    )
    nearest = match_nearest_reading(select_position_columns(states), readings, search)
    return nearest.select("state_id", "icao24", "reading_id", "distance_km")


def find_alternate_cities(
    states: DataFrame, readings: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` nearest cities per aircraft and run, by closest state-reading pair."""
    search = replace(SAME_RUN_SEARCH, count=top_n, identity="city_id", carry_sites=True)
    positions = select_position_columns(states)
    cities = readings.select(
        "run_at", "reading_id", "city_id", "description", *SITE_COLUMNS
    )
    ranked = nearest_join(
        positions, cities, ["icao24"], search, ["reading_id"], ["state_id"]
    )
    match_columns = ["state_id", "reading_id", "city_id", "description", "distance_km"]
    return ranked.select("run_at", "icao24", "rank", *match_columns)


def find_calm_alternates(states: DataFrame, readings: DataFrame) -> DataFrame:
    """Find the nearest known storm-free city in the bounding box of each airborne storm match.

    The alternate's columns are null if there is none, indicating no nearby diversion option.
    """
    matches = find_nearest_matches(
        select_position_columns(states, "on_ground"), readings
    )
    storm_matches = matches.filter(~col("on_ground") & is_storm())
    storm_matches = storm_matches.select(
        "run_at", "icao24", *POINT_COLUMNS, col("city_id").alias("storm_city_id")
    )
    # Exclude cities with any storm reading in the run, even if their other readings are calm.
    storm_cities = readings.filter(is_storm()).select("city_id", "run_at").distinct()
    calm_cities = get_latest_hourly_readings(
        readings, "description", *SITE_COLUMNS
    ).join(storm_cities, storm_cities.columns, "anti")
    calm_cities = calm_cities.select("run_at", "city_id", "description", *SITE_COLUMNS)
    nearest = nearest_join(
        checkpoint(storm_matches),
        checkpoint(calm_cities),
        ["icao24"],
        SAME_RUN_SEARCH,
        ["city_id"],
        keep_unmatched=True,
    )
    alternate_columns = ["city_id", "description", "distance_km"]
    return nearest.select("run_at", "icao24", "storm_city_id", *alternate_columns)


def find_coverage_gaps(
    states: DataFrame, readings: DataFrame, cell_degrees: int = 2
) -> DataFrame:
    """Count positions with no station in their bounding box, by grid cell.

    Runs without weather data are excluded. When cells are half the width of the bounding box,
    adding any city in a cell would cover all of that cell's positions.
    """
    positions = select_position_columns(states).filter(present(*POINT_COLUMNS))
    unmatched = match_nearest_reading(positions, readings, keep_unmatched=True).filter(
        "reading_id IS NULL"
    )
    return (
        unmatched.join(
            materialize(readings.select("run_at").distinct()), "run_at", "semi"
        )
        .groupBy(*map_cell(cell_degrees))
        .agg(count("*").alias("states"), count_distinct("icao24").alias("aircraft"))
    )


def with_fix_hour(states: DataFrame) -> DataFrame:
    """Drop states with a null ``time_position`` and add its epoch hour as ``fix_hour``."""
    hour = floor(col("time_position") / HOUR)
    return states.filter(present("time_position")).withColumn("fix_hour", hour)


def build_observation_intervals(
    readings: DataFrame, max_age: int = MAX_WEATHER_AGE
) -> DataFrame:
    """Build a validity interval, ``valid_from`` to ``valid_to``, for each observation.

    An observation is valid until the next one at the same location, for at most ``max_age``
    seconds. Each interval is exploded into one row per ``fix_hour`` so that time range lookups
    can use an equi-join.
    """
    dt = col("dt")
    valid_readings = readings.filter(
        present(*SITE_COLUMNS) & dt.between(-(2**32), 2**32)
    )
    deduplicated = top_per_key(valid_readings, [*SITE_COLUMNS, "dt"], ["reading_id"])
    hours = sequence(floor(dt / HOUR), floor((dt + max_age) / HOUR))
    next_dt = lead(dt).over(Window.partitionBy(*SITE_COLUMNS, "fix_hour").orderBy(dt))
    return (
        deduplicated.select("reading_id", "city_id", "description", *SITE_COLUMNS, dt)
        .withColumn("fix_hour", explode(hours))
        .withColumn("valid_to", least(dt + max_age, next_dt - 1))
        .filter(col("valid_to") >= col("fix_hour") * HOUR)
        .withColumnRenamed("dt", "valid_from")
    )


def match_station_at_fix_time(
    states: DataFrame, readings: DataFrame, max_age: int = MAX_WEATHER_AGE
) -> DataFrame:
    """As-of join each position to the nearest observation from the preceding ``max_age`` seconds.

    The join uses event time instead of run time, so late and stale positions match the weather at
    their own timestamp. Distance ties are broken by the most recent observation.
    """
    intervals = checkpoint(build_observation_intervals(readings, max_age))
    age = (col("time_position") - col("valid_from")).alias("age_seconds")
    newest_first = [desc("valid_from"), "reading_id"]
    fixes = with_fix_hour(states.select("state_id", "time_position", *POINT_COLUMNS))
    nearest = nearest_join(
        fixes, intervals, ["state_id"], FIX_TIME_SEARCH, newest_first
    )
    return nearest.select(
        "state_id", "reading_id", "city_id", "description", age, "distance_km"
    )


def summarize_match_outcomes(states: DataFrame, readings: DataFrame) -> DataFrame:
    """Count aircraft per run by enrichment outcome: matched, or the reason they were dropped."""
    positions = states.select(
        "run_at", "icao24", *POINT_COLUMNS, present(*POINT_COLUMNS).alias("located")
    )
    stations = readings.select("run_at", *SITE_COLUMNS)
    search = replace(SAME_RUN_SEARCH, carry_sites=True)
    aircraft = nearest_join(
        positions,
        stations,
        ["icao24"],
        search,
        SITE_COLUMNS,
        [desc("located")],
        keep_unmatched=True,
    )
    outcome = (
        when(col("had_weather").isNull(), "no_weather")
        .when(~col("located"), "no_position")
        .when(~col("matched"), "no_station")
        .otherwise("matched")
    )
    weather_runs = readings.select("run_at", lit(True).alias("had_weather")).distinct()
    run_total = F.sum("aircraft").over(Window.partitionBy("run_at"))
    return (
        aircraft.groupBy("run_at", "located", present("distance_km").alias("matched"))
        .count()
        .join(weather_runs, "run_at", "left")
        .groupBy("run_at", outcome.alias("outcome"))
        .agg(F.sum("count").alias("aircraft"))
        .withColumn("share", col("aircraft") / run_total)
    )


def match_nearest_from_documents(
    raw_aircraft: DataFrame, raw_weather: DataFrame
) -> tuple[DataFrame, int]:
    """Return each aircraft's nearest reading and the bounding box pair count from raw documents.

    Intended for exploring new files: records are neither filtered nor deduplicated.
    """
    positions = checkpoint(
        typed_states(raw_aircraft).select("run_at", "icao24", *POINT_COLUMNS)
    )
    readings = flatten_weather(parse_raw_records(raw_weather))
    stations = checkpoint(readings.drop("weather", "temp", "humidity"))
    nearest = nearest_join(
        positions, stations, ["icao24"], SAME_RUN_SEARCH, stations.columns
    )
    columns = [*positions.columns, *stations.drop("run_at").columns, "distance_km"]
    nearest = nearest.select(*columns).withColumnsRenamed(
        {c: f"weather_{c}" for c in SITE_COLUMNS}
    )
    return nearest, count_box_pairs(positions, stations)


def count_box_pairs(states: DataFrame, readings: DataFrame) -> int:
    """Count state-reading pairs from the same run that fall within the search bounding box."""
    positions = states.groupBy("run_at", *POINT_COLUMNS).agg(count("*").alias("states"))
    stations = (
        readings.groupBy("run_at", *SITE_COLUMNS).count().withColumn("band", lit(0))
    )
    candidate_counts = box_counts(positions, stations, ["run_at"])
    return candidate_counts.agg(F.sum(col("states") * col("count"))).first()[0] or 0
