"""Plans that report on flights' weather exposure and its operational impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.analytics import disruption, exposure, manoeuvres, network
from aerolake.plans import sql
from aerolake.plans.replay import build_archive_matches
from aerolake.quality.states import is_valid
from aerolake.sources.archive import Archive


def density_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the number of aircraft near a city with its weather, per country."""
    archive = Archive(spark, data_dir)
    matches = build_archive_matches(spark, data_dir, [])
    runs = archive.states.select("run_at").distinct()
    return exposure.correlate_traffic_with_weather(matches, archive.readings, runs)


DENSITY_WEATHER_CORRELATION_SQL = f"""WITH {sql.MATCHES},
loads AS (
    SELECT *, coalesce(matched, 0) AS traffic
    FROM {sql.latest_hourly_readings("run_at IN (SELECT run_at FROM states)")}
    LEFT JOIN (SELECT city_id, run_at, count(*) AS matched FROM matches GROUP BY ALL)
    USING (city_id, run_at))
SELECT country, count(*) AS city_hours, nullif(corr(traffic, wind_speed), 'NaN') AS wind_corr,
       nullif(corr(traffic, visibility), 'NaN') AS visibility_corr,
       nullif(corr(traffic, stormy::INT), 'NaN') AS storm_corr
FROM loads GROUP BY country
"""


def top_storm_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities per country by number of aircraft exposed to storms."""
    return exposure.rank_cities_by_storm_exposure(
        build_archive_matches(spark, data_dir, [])
    )


TOP_STORM_CITIES_SQL = f"""WITH {sql.MATCHES}
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY storm_aircraft DESC, city_id)::INT AS rank,
       * EXCLUDE (country),
       storm_matches / sum(storm_matches) OVER (PARTITION BY country) AS country_share
FROM (SELECT country, city_id, count(*) AS matches, count(*) FILTER (stormy) AS storm_matches,
             count(DISTINCT icao24) FILTER (stormy) AS storm_aircraft
      FROM matches GROUP BY ALL HAVING bool_or(stormy))
QUALIFY rank <= 3
"""


def operator_storm_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the storm exposure of airborne aircraft by country of registration and airline."""
    matches = build_archive_matches(
        spark, data_dir, ["on_ground", "callsign", "origin_country"]
    )
    return exposure.compute_exposure_by_operator(matches)


OPERATOR_STORM_EXPOSURE_SQL = f"""WITH {sql.MATCHES}
SELECT origin_country,
       CASE WHEN regexp_matches(callsign, '^[A-Za-z]{{3}}[0-9]') THEN upper(callsign[:3]) END
           AS operator_code,
       count(*) AS matches, count(*) FILTER (stormy) AS storm_matches,
       count(DISTINCT icao24) AS aircraft, count(DISTINCT icao24) FILTER (stormy) AS storm_aircraft,
       avg(stormy::INT) AS storm_share
FROM matches WHERE NOT on_ground GROUP BY ALL
"""


def route_storm_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive routes from consecutive matches and count the storm-exposed flights on each."""
    return network.routes(build_archive_matches(spark, data_dir, ["callsign"]))


ROUTE_STORM_IMPACT_SQL = f"""WITH {sql.MATCHES},
trips AS (
    SELECT arg_min(city_id, run_at) AS from_city_id, arg_max(city_id, run_at) AS to_city_id,
           date_diff('hour', min(run_at), max(run_at)) AS duration, bool_or(stormy) AS met_storm
    FROM (SELECT *, epoch(run_at) / 3600
                    - rank() OVER (PARTITION BY icao24, callsign ORDER BY run_at) AS trip
          FROM matches)
    GROUP BY icao24, callsign, trip HAVING count(*) >= 2)
SELECT from_city_id, to_city_id, count(*) AS flights, count(*) FILTER (met_storm) AS storm_flights,
       avg(duration) FILTER (met_storm) AS storm_mean_hours,
       avg(duration) FILTER (NOT met_storm) AS calm_mean_hours
FROM trips GROUP BY ALL
"""


def flight_profile_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speed and climb rate in stormy and non-stormy weather, by altitude band."""
    state_cols = ["on_ground", "geo_altitude", "velocity", "vertical_rate"]
    return exposure.compute_flight_profile_by_weather(
        build_archive_matches(spark, data_dir, state_cols)
    )


FLIGHT_PROFILE_BY_WEATHER_SQL = f"""WITH {sql.MATCHES}
SELECT floor(geo_altitude::DOUBLE / 1000)::BIGINT * 1000 AS altitude_band, weather, stormy,
       count(*) AS matches, avg(velocity) AS mean_velocity,
       list_sort(list(velocity))[(count(velocity) + 1) // 2] AS median_velocity,
       avg(abs(vertical_rate)) AS mean_abs_climb
FROM matches WHERE NOT on_ground AND geo_altitude IS NOT NULL GROUP BY ALL
"""


def low_level_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize crosswind, tailwind and low visibility for low-altitude aircraft near each city."""
    matches = build_archive_matches(
        spark, data_dir, ["on_ground", "baro_altitude", "true_track"]
    )
    return exposure.summarize_low_altitude_wind(matches)


LOW_LEVEL_WIND_SQL = f"""WITH {sql.MATCHES}
SELECT city_id, count(*) AS matches, round(avg(wind_speed * abs(sin(angle))), 6) AS mean_crosswind,
       round(max(wind_speed * abs(sin(angle))), 6) AS max_crosswind,
       round(max(-wind_speed * cos(angle)), 6) AS max_tailwind,
       count(*) FILTER (visibility < 5000) AS low_visibility
FROM (SELECT *, radians(wind_deg - true_track::DOUBLE) AS angle FROM matches)
WHERE NOT on_ground AND baro_altitude < 1000 AND distance_km <= 30 AND wind_speed >= 0
  AND angle IS NOT NULL
GROUP BY city_id
"""


def ground_time_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare aircraft ground time after stormy and calm landings, per city."""
    return network.compute_ground_times(
        build_archive_matches(spark, data_dir, ["on_ground"])
    )


GROUND_TIME_BY_WEATHER_SQL = f"""WITH {sql.MATCHES},
stays AS (
    SELECT icao24, min(run_at) AS arrived, max(run_at) AS last_seen, count(*) AS length,
           arg_min(city_id, run_at) AS place, arg_min(stormy, run_at) AS wet
    FROM (SELECT *, epoch(run_at) / 3600 - rank() OVER (PARTITION BY icao24 ORDER BY run_at) AS stay
          FROM matches WHERE on_ground)
    GROUP BY icao24, stay)
SELECT place AS city_id, count(*) AS stays, count(*) FILTER (wet) AS storm_stays,
       avg(length) FILTER (wet) AS storm_mean_hours, avg(length) FILTER (NOT wet) AS calm_mean_hours
FROM stays JOIN matches inbound USING (icao24) JOIN matches outbound USING (icao24)
WHERE NOT inbound.on_ground AND inbound.run_at = arrived - INTERVAL 1 HOUR
  AND NOT outbound.on_ground AND outbound.run_at = last_seen + INTERVAL 1 HOUR
GROUP BY place
"""


def aircraft_storm_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each aircraft's continuous periods of flight near storms to identify inspection candidates."""
    matches = build_archive_matches(spark, data_dir, ["on_ground", "baro_altitude"])
    return network.find_storm_encounters(matches)


AIRCRAFT_STORM_ENCOUNTERS_SQL = f"""WITH {sql.MATCHES}
SELECT icao24, min(run_at) AS first_run, count(*) AS storm_hours,
       arg_min(city_id, run_at) AS first_city_id, min(baro_altitude) AS min_altitude,
       max(wind_speed) AS max_wind, {sql.WORST_RAIN} AS worst
FROM (SELECT *, epoch(run_at) / 3600 - rank() OVER (PARTITION BY icao24 ORDER BY run_at) AS spell
      FROM matches WHERE stormy AND NOT on_ground)
GROUP BY icao24, spell
"""


def storm_avoidance_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect storm avoidance detours and holds, and report the extra distance flown."""
    archive = Archive(spark, data_dir)
    positions = archive.states.filter(is_valid("bad_address")).withColumnRenamed(
        "state_id", "fix_id"
    )
    # Include the callsign in the key to distinguish aircraft that share an ICAO address.
    detours = manoeuvres.detect_storm_avoidance(
        positions, archive.readings, ["icao24", "callsign"]
    )
    return detours.withColumnRenamed("fix_id", "state_id")


def scheduled_flight_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect storm avoidance detours and holds in the higher-resolution tracks of scheduled flights."""
    archive = Archive(spark, data_dir)
    positions = archive.flight_tracks.filter("flight_id IS NOT NULL")
    return manoeuvres.detect_storm_avoidance(positions, archive.readings, ["flight_id"])


def weather_delay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate storm-related delay in minutes, per route and per city."""
    return disruption.estimate_storm_delays(build_archive_matches(spark, data_dir))
