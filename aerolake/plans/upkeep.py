"""Plans that maintain stored tables incrementally, in daily batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.layers import upkeep
from aerolake.layers.enriched import find_nearest_matches, select_position_columns
from aerolake.layers.flights import FlightStatusTable
from aerolake.plans import sql
from aerolake.plans.replay import daily_batches
from aerolake.scratch import new_scratch_path
from aerolake.sources.archive import Archive


def aircraft_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each aircraft, handling late-arriving rows."""
    states = Archive(spark, data_dir).states
    table = upkeep.latest_aircraft_table(new_scratch_path(spark, "latest"))
    for day, batch_filter in daily_batches(states):
        upkeep.merge_latest_aircraft(table, states.filter(batch_filter), day)
    return table.read(spark)


AIRCRAFT_LATEST_UPSERT_SQL = f"""WITH {sql.HISTORY}
SELECT icao24, state_id, callsign, last_contact, latitude, longitude, on_ground,
       min(run_at) OVER aircraft AS first_run, max(run_at) OVER aircraft AS last_run,
       count(*) OVER aircraft AS states
FROM (SELECT DISTINCT * FROM states)
WINDOW aircraft AS (PARTITION BY icao24)
QUALIFY row_number() OVER (aircraft ORDER BY last_contact DESC NULLS LAST, state_id DESC) = 1
"""


def city_registry_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 dimension of each city's name, country and coordinates."""
    readings = Archive(spark, data_dir).readings
    table = upkeep.city_dimension_table(new_scratch_path(spark, "register"))
    for day, batch_filter in daily_batches(readings):
        upkeep.merge_city_dimension(table, readings.filter(batch_filter), day)
    return table.read(spark)


CITY_REGISTRY_VERSIONS_SQL = f"""WITH {sql.HISTORY},
changes AS (
    SELECT * FROM {sql.latest_hourly_readings("city IS NOT NULL AND lat + lon IS NOT NULL")}
    QUALIFY row(city, country, lat, lon) IS DISTINCT FROM
        lag(row(city, country, lat, lon)) OVER (PARTITION BY city_id ORDER BY run_at))
SELECT city_id, (row_number() OVER history)::INT AS version, city, country, lat, lon,
       run_at AS valid_from, lead(run_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY city_id ORDER BY run_at)
"""


def weather_impact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily storm counts by merging in each day's runs."""
    archive = Archive(spark, data_dir)
    states = select_position_columns(archive.states, "time_position")
    readings = archive.readings
    table = upkeep.impact_table(new_scratch_path(spark, "impact"))
    for day, batch_filter in daily_batches(readings):
        upkeep.merge_impact(
            table,
            find_nearest_matches(
                states.filter(batch_filter), readings.filter(batch_filter)
            ),
            day,
        )
    return table.read(spark)


WEATHER_IMPACT_MERGE_SQL = f"""WITH {sql.MATCHES}
SELECT {sql.date_of("time_position")} AS date, country, city, count(*) AS count,
       count(*) FILTER (stormy) AS flights_in_storm, max(run_at) AS last_run
FROM matches GROUP BY ALL
"""


def silver_planes_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the aircraft history by position date, removing duplicates caused by retries."""
    states = Archive(spark, data_dir).states
    table = upkeep.compacted_table(new_scratch_path(spark, "compacted"))
    upkeep.compact_states(table, states, "history")
    return upkeep.build_compaction_report(states, table.read(spark))


SILVER_PLANES_COMPACTION_SQL = f"""WITH {sql.HISTORY}
SELECT {sql.date_of("time_position")} AS fix_date, sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after, max(first_run) AS last_run
FROM (SELECT {sql.STATE_COLUMNS}, count(*) AS copies, min(run_at) AS first_run
      FROM states GROUP BY ALL)
GROUP BY ALL
"""


def flight_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of flight outcomes, such as arrived, late, diverted or not flown."""
    archive = Archive(spark, data_dir)
    status_table = FlightStatusTable(new_scratch_path(spark, "flights"))
    status_table.add_plans(archive.flight_plans, archive.readings, "plans")
    tracks = archive.flight_tracks
    for day, batch_filter in daily_batches(tracks):
        status_table.add_reports(tracks.filter(batch_filter), day)
    return status_table.outcomes(spark)


FLIGHT_DISRUPTIONS_SQL = f"""WITH reports AS (
    SELECT *, max(time_position) FILTER (NOT on_ground) OVER (PARTITION BY flight_id) AS airborne
    FROM flight_tracks
    WHERE COLUMNS('^(flight_id|time_position|on_ground|latitude|longitude)$') IS NOT NULL),
landings AS (
    SELECT flight_id, time_position, latitude, longitude FROM reports
    WHERE on_ground AND time_position > airborne
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY time_position, fix_id) = 1),
filed AS (
    SELECT flight_id, to_city_id, planned_arrival,
           [w FOR w IN waypoints IF w.lat + w.lon IS NOT NULL][-1] AS goal,
           (SELECT description FROM weather_readings
            WHERE city_id = to_city_id AND dt BETWEEN planned_arrival - 7200 AND planned_arrival
            ORDER BY dt DESC, reading_id DESC LIMIT 1) AS destination_weather
    FROM flight_plans)
SELECT flight_id,
       CASE WHEN to_city_id IS NULL THEN 'unplanned' WHEN airborne IS NULL THEN 'not_flown'
            WHEN time_position IS NULL THEN 'open'
            WHEN goal IS NOT NULL AND {sql.km("latitude", "longitude", "goal.lat", "goal.lon")} > 30
            THEN 'diverted'
            WHEN time_position - planned_arrival > 900 THEN 'late' ELSE 'arrived' END AS outcome,
       time_position - planned_arrival AS delay_seconds, destination_weather
FROM filed FULL JOIN (SELECT DISTINCT flight_id, airborne FROM reports) USING (flight_id)
LEFT JOIN landings USING (flight_id)
"""
