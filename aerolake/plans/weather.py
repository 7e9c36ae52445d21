"""Plans that report on the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.analytics import climate, storms
from aerolake.plans import sql
from aerolake.sources.archive import Archive


def city_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather per city, including the previous day's mean temperature."""
    return climate.aggregate_daily_weather(Archive(spark, data_dir).readings)


_OBSERVATIONS_CTE = """
observed AS (
    SELECT * FROM weather_readings WHERE dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY reading_id DESC) = 1)
"""

CITY_DAILY_WEATHER_SQL = f"""WITH {_OBSERVATIONS_CTE},
daily AS (
    SELECT city_id, {sql.date_of("dt")} AS date, count(*) AS observations, min(temp) AS min_temp,
           max(temp) AS max_temp, avg(temp) AS mean_temp, avg(humidity) AS mean_humidity,
           max(wind_speed) AS max_wind
    FROM observed GROUP BY ALL)
SELECT today.*, eve.mean_temp AS previous_mean_temp
FROM daily today LEFT JOIN daily eve ON eve.city_id = today.city_id AND eve.date = today.date - 1
"""


def city_weather_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear temperature and humidity trends per city over the full history."""
    return climate.compute_weather_trends(Archive(spark, data_dir).readings)


CITY_WEATHER_TRENDS_SQL = f"""WITH {_OBSERVATIONS_CTE}
SELECT city_id, count(*) AS observations, min(dt) AS first_dt, max(dt) AS last_dt,
       CASE WHEN count(temp) > 1 THEN regr_slope(temp, elapsed) END AS temp_per_day,
       CASE WHEN count(humidity) > 1 THEN regr_slope(humidity, elapsed) END AS humidity_per_day
FROM (SELECT *, (dt - min(dt) OVER (PARTITION BY city_id)) / 86400 AS elapsed FROM observed)
GROUP BY city_id
"""


def regional_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by country and day, with subtotals for each and a grand total."""
    return climate.summarize_regional_weather(Archive(spark, data_dir).readings)


REGIONAL_WEATHER_ROLLUP_SQL = f"""WITH {sql.HISTORY}
SELECT ['country_date', 'country', 'date', 'all'][grouping(country, date) + 1] AS level,
       country, date, count(*) AS readings, count(DISTINCT city_id) AS cities,
       avg(temp) AS mean_temp, stddev_samp(temp) AS sd_temp, avg(stormy::INT) AS storm_share
FROM (SELECT *, run_at::DATE AS date FROM readings)
GROUP BY CUBE (country, date) HAVING count(*) > 0
"""


def global_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean temperature per latitude band, with a 24-hour moving average."""
    return climate.aggregate_temperature_by_latitude(Archive(spark, data_dir).readings)


GLOBAL_TEMPERATURE_TREND_SQL = f"""WITH {sql.HISTORY}
SELECT *, avg(mean_temp) OVER recent AS moving_mean, count(*) OVER recent AS hours_covered
FROM (SELECT (floor(lat / 10) * 10)::INT AS band, run_at, count(*) AS cities, avg(temp) AS mean_temp
      FROM {sql.latest_hourly_readings("lat + temp IS NOT NULL")} GROUP BY ALL)
WINDOW recent AS (PARTITION BY band ORDER BY run_at RANGE INTERVAL 23 HOUR PRECEDING)
"""


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature outliers by z-score against each city's previous 24 hours."""
    return climate.detect_temperature_anomalies(Archive(spark, data_dir).readings)


TEMPERATURE_ANOMALIES_SQL = f"""WITH {sql.HISTORY}, kept AS {sql.latest_hourly_readings("temp IS NOT NULL")}
SELECT city_id, own.run_at, own.temp, count(*) AS history_count, avg(earlier.temp) AS history_mean,
       (own.temp - history_mean) / stddev_samp(earlier.temp) AS z_score
FROM kept own JOIN kept earlier USING (city_id)
WHERE date_diff('hour', earlier.run_at, own.run_at) BETWEEN 1 AND 24
GROUP BY 1, 2, 3
HAVING history_count >= 12 AND min(earlier.temp) < max(earlier.temp) AND abs(z_score) > 3
"""


def condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot weather condition counts by country and include the most common description."""
    return climate.pivot_conditions_by_country(Archive(spark, data_dir).readings)


CONDITION_MIX_SQL = """
SELECT country, count(*) FILTER (weather = 'Clear') AS clear,
       count(*) FILTER (weather = 'Clouds') AS clouds,
       count(*) FILTER (weather = 'Drizzle') AS drizzle, count(*) FILTER (weather = 'Rain') AS rain,
       count(*) FILTER (weather = 'Thunderstorm') AS thunderstorm,
       count(*) FILTER (weather = 'Snow') AS snow,
       count(*) - clear - clouds - drizzle - rain - thunderstorm - snow AS other,
       first(description ORDER BY uses DESC, description) AS top_description
FROM (SELECT country, weather, description,
             count(description) OVER (PARTITION BY country, description) AS uses
      FROM weather_readings)
GROUP BY country
"""


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly transition probabilities between weather conditions, per country."""
    return climate.compute_hourly_transitions(Archive(spark, data_dir).readings)


CONDITION_TRANSITIONS_SQL = f"""WITH {sql.HISTORY}, kept AS {sql.latest_hourly_readings("weather IS NOT NULL")}
SELECT *, transitions / sum(transitions) OVER (PARTITION BY country, from_weather) AS probability
FROM (SELECT a.country, a.weather AS from_weather, b.weather AS to_weather, count(*) AS transitions
      FROM kept a JOIN kept b ON a.city_id = b.city_id AND b.run_at = a.run_at + INTERVAL 1 HOUR
      GROUP BY ALL)
"""


def storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's storm episodes, with their start, end, peak wind and heaviest rain."""
    return storms.find_storm_episodes(Archive(spark, data_dir).readings)


STORM_EPISODES_SQL = f"""WITH {sql.HISTORY}
SELECT city_id, min(run_at) AS first_run, max(run_at) AS last_run, count(*) AS storm_hours,
       max(wind_speed) AS max_wind, min(pressure) AS min_pressure,
       {sql.WORST_RAIN} AS worst
FROM (SELECT *, epoch(run_at) / 3600 - rank() OVER (PARTITION BY city_id ORDER BY run_at) AS episode
      FROM {sql.latest_hourly_readings()} WHERE stormy)
GROUP BY city_id, episode
"""


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster storm readings into systems that are connected in space and time."""
    return storms.summarize_storm_systems(
        storms.assign_storm_systems(Archive(spark, data_dir).readings)
    )


_STORM_MEMBERS_CTE = f"""RECURSIVE {sql.HISTORY},
storms AS (SELECT * FROM {sql.latest_hourly_readings("lat + lon IS NOT NULL")} WHERE stormy),
links AS MATERIALIZED (
    SELECT a.reading_id AS src, b.reading_id AS dst
    FROM storms a
    JOIN storms b ON b.run_at BETWEEN a.run_at - INTERVAL 1 HOUR AND a.run_at + INTERVAL 1 HOUR
    WHERE {sql.km("a.lat", "a.lon", "b.lat", "b.lon")} <= 100),
reached(reading_id, origin) AS (
    SELECT src, src FROM links GROUP BY src HAVING min(dst) = src
    UNION SELECT dst, origin FROM reached JOIN links ON src = reading_id WHERE dst > origin),
members AS (
    SELECT * FROM (SELECT reading_id, min(origin) AS system_id FROM reached GROUP BY ALL)
    JOIN storms USING (reading_id))
"""

STORM_SYSTEMS_SQL = f"""WITH {_STORM_MEMBERS_CTE}
SELECT system_id, min(run_at) AS first_run, max(run_at) AS last_run, count(*) AS readings,
       count(DISTINCT city_id) AS cities, max(wind_speed) AS max_wind
FROM members GROUP BY ALL
"""


def storm_system_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the hourly centroid of each storm system."""
    return storms.compute_system_tracks(
        storms.assign_storm_systems(Archive(spark, data_dir).readings)
    )


STORM_SYSTEM_TRACKS_SQL = f"""WITH {_STORM_MEMBERS_CTE},
centres AS (
    SELECT system_id, run_at, cities, degrees(atan2(z, sqrt(x * x + y * y))) AS lat,
           degrees(atan2(if(abs(y) < 1e-12 * abs(x), 0, y), x)) AS lon
    FROM (SELECT system_id, run_at, count(*) AS cities, sum(sin(radians(lat))) AS z,
                 sum(cos(radians(lat)) * cos(radians(lon))) AS x,
                 sum(cos(radians(lat)) * sin(radians(lon))) AS y
          FROM members GROUP BY ALL))
SELECT b.*, if(a.lat IS NULL, NULL, {sql.km("a.lat", "a.lon", "b.lat", "b.lon")}) AS moved_km
FROM centres b
LEFT JOIN centres a ON a.system_id = b.system_id AND a.run_at = b.run_at - INTERVAL 1 HOUR
"""
