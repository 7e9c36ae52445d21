"""Plans that join aircraft positions to nearby weather stations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from aerolake.analytics import matching, surroundings
from aerolake.layers.enriched import backfill
from aerolake.plans import sql
from aerolake.scratch import new_scratch_path
from aerolake.sources.archive import Archive

_log = logging.getLogger(__name__)


def nearest_weather_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each aircraft to its nearest weather from the raw feeds, without writing tables."""
    archive = Archive(spark, data_dir)
    nearest_df, pair_count = matching.match_nearest_from_documents(
        archive.aircraft_files, archive.weather_files
    )
    _log.info("%d pairs of aircraft and stations lie in the search box", pair_count)
    return nearest_df


NEAREST_WEATHER_FROM_FILES_SQL = f"""WITH {sql.RAW_STATES}, {sql.RAW_WEATHER}
SELECT run_at, icao24, latitude, longitude, city, country, lat AS weather_lat,
       lon AS weather_lon, description, wind_speed, {sql.PAIR_DISTANCE_KM} AS distance_km
FROM typed_states JOIN flat USING (run_at) WHERE {sql.IN_BOX}
QUALIFY row_number() OVER (
    PARTITION BY run_at, icao24
    ORDER BY distance_km, city, country, lat, lon, description, wind_speed,
             latitude, longitude) = 1
"""


def box_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traffic in each city's bounding box per run."""
    archive = Archive(spark, data_dir)
    return surroundings.summarize_traffic_around_cities(
        archive.states, archive.readings
    )


BOX_JOIN_COUNTS_SQL = f"""WITH {sql.PAIRS}
SELECT run_at, city_id, count(*) AS pairs, count(DISTINCT icao24) AS aircraft,
       min(distance_km) AS nearest_km, avg(distance_km) AS mean_km
FROM pairs GROUP BY ALL
"""


def rank_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three nearest cities for each aircraft and run."""
    archive = Archive(spark, data_dir)
    return matching.find_alternate_cities(archive.states, archive.readings)


RANK_BY_DISTANCE_SQL = f"""WITH {sql.PAIRS},
per_city AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (
        PARTITION BY run_at, icao24, city_id ORDER BY distance_km, reading_id, state_id) = 1)
SELECT run_at, icao24, row_number() OVER (
           PARTITION BY run_at, icao24 ORDER BY distance_km, reading_id)::INT AS rank,
       state_id, reading_id, city_id, description, distance_km
FROM per_city QUALIFY rank <= 3
"""


def nearest_per_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every position to its nearest station, keeping unmatched positions."""
    archive = Archive(spark, data_dir)
    return matching.match_nearest_station(archive.states, archive.readings)


NEAREST_PER_POSITION_SQL = f"""WITH {sql.NEAREST_PER_STATE}
SELECT s.*, reading_id, city, description, wind_speed, distance_km
FROM (SELECT DISTINCT state_id, run_at, icao24 FROM states) s LEFT JOIN closest USING (state_id)
"""


def nearest_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each position's nearest station, with no distance limit."""
    archive = Archive(spark, data_dir)
    return matching.match_nearest_station_globally(archive.states, archive.readings)


NEAREST_WORLDWIDE_SQL = f"""WITH {sql.HISTORY}
SELECT state_id, reading_id, city_id, {sql.PAIR_DISTANCE_KM} AS distance_km, {sql.IN_BOX} AS in_box
FROM states JOIN readings USING (run_at) WHERE latitude + longitude + lat + lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY distance_km, reading_id) = 1
"""


def approx_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each position to its approximate nearest station, for very dense station networks."""
    archive = Archive(spark, data_dir)
    return matching.match_approx_nearest_station(archive.states, archive.readings)


def enrich_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill runs that have no weather data using the latest preceding weather run."""
    archive = Archive(spark, data_dir)
    return backfill(
        archive.states, archive.readings, new_scratch_path(spark, "enriched")
    ).select(
        "run_at",
        "icao24",
        "weather_run",
        "state_id",
        "reading_id",
        "city",
        "description",
        "distance_km",
    )


ENRICH_BACKFILL_SQL = f"""WITH {sql.HISTORY},
loans AS (
    SELECT s.run_at, max(w.run_at) AS weather_run
    FROM (SELECT run_at FROM states EXCEPT SELECT run_at FROM readings) s
    JOIN readings w ON w.run_at BETWEEN s.run_at - INTERVAL 3 HOUR AND s.run_at
    GROUP BY ALL)
SELECT states.run_at, icao24, weather_run, state_id, reading_id, city, description,
       {sql.PAIR_DISTANCE_KM} AS distance_km
FROM states JOIN loans USING (run_at) JOIN readings ON readings.run_at = weather_run
WHERE {sql.IN_BOX}
QUALIFY row_number() OVER (
    PARTITION BY states.run_at, icao24 ORDER BY distance_km, reading_id, state_id) = 1
"""


def weather_at_fix_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each position to the nearest weather reading as of its fix time."""
    archive = Archive(spark, data_dir)
    return matching.match_station_at_fix_time(archive.states, archive.readings)


WEATHER_AT_FIX_TIME_SQL = f"""
SELECT state_id, reading_id, city_id, description, time_position - dt AS age_seconds,
       {sql.PAIR_DISTANCE_KM} AS distance_km
FROM plane_states JOIN weather_readings ON time_position BETWEEN dt AND dt + 7200
WHERE {sql.IN_BOX}
QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY distance_km, dt DESC, reading_id) = 1
"""


def interpolated_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the surface weather under each aircraft from all stations in its bounding box."""
    archive = Archive(spark, data_dir)
    return surroundings.interpolate_surface_weather(archive.states, archive.readings)


INTERPOLATED_WEATHER_SQL = f"""WITH {sql.HISTORY},
weighted AS (
    SELECT *, 1 / greatest({sql.PAIR_DISTANCE_KM}, 1) ** 2 AS w
    FROM (SELECT DISTINCT * FROM states) JOIN {sql.latest_hourly_readings()} USING (run_at) WHERE {sql.IN_BOX})
SELECT state_id, count(*) AS stations,
       sum(w * temp) / sum(w) FILTER (temp IS NOT NULL) AS temp,
       sum(w * humidity) / sum(w) FILTER (humidity IS NOT NULL) AS humidity,
       sum(w * wind_speed) / sum(w) FILTER (wind_speed IS NOT NULL) AS wind_speed,
       sum(w * stormy::INT) / sum(w) AS storm_share
FROM weighted GROUP BY state_id
"""


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many aircraft the enrichment drops in each run, and why."""
    archive = Archive(spark, data_dir)
    return matching.summarize_match_outcomes(archive.states, archive.readings)


MATCH_COVERAGE_SQL = f"""WITH {sql.MATCHES},
seen AS (SELECT run_at, icao24, count(latitude + longitude) AS positions FROM states GROUP BY ALL),
counted AS (
    SELECT run_at,
           CASE WHEN run_at NOT IN (SELECT run_at FROM readings) THEN 'no_weather'
                WHEN positions = 0 THEN 'no_position'
                WHEN reading_id IS NULL THEN 'no_station' ELSE 'matched' END AS outcome,
           count(*) AS aircraft
    FROM seen LEFT JOIN matches USING (run_at, icao24) GROUP BY 1, 2)
SELECT *, aircraft / sum(aircraft) OVER (PARTITION BY run_at) AS share FROM counted
"""


def emergency_squawk_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """List emergency transponder codes with the nearest weather and nearby storms."""
    archive = Archive(spark, data_dir)
    return surroundings.find_emergencies(archive.states, archive.readings)


EMERGENCY_SQUAWK_WEATHER_SQL = f"""WITH {sql.NEAREST_PER_STATE}
SELECT s.*, city, description, distance_km,
       (SELECT count(DISTINCT city_id) FROM pairs p WHERE p.state_id = s.state_id AND p.stormy)
           AS stormy_cities
FROM (SELECT DISTINCT state_id, run_at, icao24, squawk FROM states) s
LEFT JOIN closest USING (state_id)
WHERE s.squawk IN ('7500', '7600', '7700')
"""


def storm_free_alternates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest storm-free city in the bounding box of each airborne aircraft in a storm."""
    archive = Archive(spark, data_dir)
    return matching.find_calm_alternates(archive.states, archive.readings)


STORM_FREE_ALTERNATES_SQL = f"""WITH {sql.MATCHES},
caught AS (
    SELECT run_at, icao24, city_id AS storm_city_id, latitude, longitude
    FROM matches WHERE stormy AND NOT on_ground),
calm AS (
    SELECT * FROM {sql.latest_hourly_readings("description IS NOT NULL AND lat + lon IS NOT NULL")}
    WHERE (city_id, run_at) NOT IN (SELECT (city_id, run_at) FROM readings WHERE stormy))
SELECT caught.run_at, icao24, storm_city_id, city_id, description,
       if(city_id IS NULL, NULL, {sql.PAIR_DISTANCE_KM}) AS distance_km
FROM caught LEFT JOIN calm ON calm.run_at = caught.run_at AND {sql.IN_BOX}
QUALIFY row_number() OVER (PARTITION BY caught.run_at, icao24 ORDER BY distance_km, city_id) = 1
"""


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells where traffic has no nearby station, to guide additions to the city list."""
    archive = Archive(spark, data_dir)
    return matching.find_coverage_gaps(archive.states, archive.readings)


STATION_COVERAGE_GAPS_SQL = f"""WITH {sql.PAIRS}
SELECT floor(latitude / 2)::INT * 2 AS cell_lat, floor(longitude / 2)::INT * 2 AS cell_lon,
       count(DISTINCT state_id) AS states, count(DISTINCT icao24) AS aircraft
FROM states ANTI JOIN pairs USING (state_id)
WHERE latitude + longitude IS NOT NULL AND run_at IN (SELECT run_at FROM readings)
GROUP BY ALL
"""
