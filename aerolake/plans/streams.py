"""Plans that replay the archive through the streaming jobs, restarting each job halfway."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans import sql
from aerolake.plans.replay import deliver, stream_with_restart, midpoint_split_filters
from aerolake.scratch import new_scratch_path
from aerolake.sources.archive import Archive
from aerolake.streaming import alerts, traffic, weather


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming traffic by hourly event-time window and country of registration."""
    output_path = stream_with_restart(
        Archive(spark, data_dir).states, traffic.hourly_traffic_job
    )
    return traffic.read_hourly_traffic(spark, output_path)


STREAM_TRAFFIC_WINDOWS_SQL = """
SELECT make_timestamp(floor(time_position / 3600)::BIGINT * 3600000000) AS window_start,
       origin_country, count(*) AS states, count(*) FILTER (NOT on_ground) AS airborne,
       avg(velocity) AS mean_velocity, max(baro_altitude) AS max_altitude
FROM plane_states WHERE time_position IS NOT NULL GROUP BY ALL
"""


def stream_state_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming positions and quarantine those that arrive more than a day late."""
    job = partial(
        traffic.new_positions_job, too_late=new_scratch_path(spark, "too-late")
    )
    output_path = stream_with_restart(Archive(spark, data_dir).states, job)
    return traffic.positions_table(output_path).read(spark).drop("fix_date")


STREAM_STATE_DEDUP_SQL = f"""WITH {sql.HISTORY}
SELECT icao24, time_position, latitude, longitude, min(run_at) AS first_run
FROM states WHERE latitude + longitude IS NOT NULL AND epoch(run_at) - time_position <= 86400
GROUP BY ALL
"""


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's streaming states into periods of continuous contact."""
    output_path = stream_with_restart(
        Archive(spark, data_dir).states, traffic.contacts_job
    )
    return traffic.read_contacts(spark, output_path)


STREAM_CONTACT_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, last_contact::BIGINT - lag(last_contact) OVER (
        PARTITION BY icao24 ORDER BY last_contact) AS gap
    FROM plane_states WHERE last_contact IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 5400) OVER (PARTITION BY icao24 ORDER BY last_contact) AS spell
    FROM gaps)
SELECT icao24, min(last_contact) AS session_start, max(last_contact) AS session_end,
       count(*) AS states, count(*) FILTER (NOT on_ground) AS airborne
FROM numbered GROUP BY icao24, spell
"""


def stream_city_sliding_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming weather readings per city over six-hour sliding windows."""
    output_path = stream_with_restart(
        Archive(spark, data_dir).readings, weather.sliding_weather_job
    )
    return weather.read_sliding_weather(spark, output_path)


STREAM_CITY_SLIDING_WEATHER_SQL = f"""WITH {sql.HISTORY}
SELECT city_id, make_timestamp((floor(dt / 7200)::BIGINT - back) * 7200000000) AS window_start,
       count(*) AS readings, count(*) FILTER (stormy) AS stormy_readings,
       avg(temp) AS mean_temp, max(wind_speed) AS max_wind
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM readings) WHERE dt IS NOT NULL GROUP BY ALL
"""


def stream_storm_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event from the weather stream when a storm begins or ends in a city."""
    output_path = stream_with_restart(
        Archive(spark, data_dir).readings, weather.storm_events_job
    )
    return weather.storm_events_table(output_path).read(spark)


STREAM_STORM_CHANGES_SQL = f"""WITH {sql.HISTORY},
changes AS (
    SELECT * FROM {sql.latest_hourly_readings("description IS NOT NULL")}
    QUALIFY stormy <> lag(stormy, 1, false) OVER (PARTITION BY city_id ORDER BY run_at))
SELECT city_id, run_at, CASE WHEN stormy THEN 'begin' ELSE 'end' END AS event, description,
       CASE WHEN NOT stormy THEN date_diff(
           'hour', lag(run_at) OVER (PARTITION BY city_id ORDER BY run_at), run_at)::INT
       END AS storm_hours
FROM changes
"""


def stream_storm_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both streams to alert on aircraft within 50 km of a storm; weather arrives first."""
    archive = Archive(spark, data_dir)
    replay_dir = new_scratch_path(spark, "replay")
    readings = deliver(archive.readings, f"{replay_dir}/readings").stream(spark)
    for batch_filter in midpoint_split_filters(archive.readings):
        states = deliver(
            archive.states.filter(batch_filter), f"{replay_dir}/states"
        ).stream(spark)
        alerts.storm_alerts_job(
            states, readings, f"{replay_dir}/alerts", f"{replay_dir}/progress"
        ).run()
    return alerts.alerts_table(f"{replay_dir}/alerts").read(spark)


STREAM_STORM_ALERTS_SQL = f"""WITH {sql.HISTORY}
SELECT DISTINCT state_id, reading_id, run_at, icao24, city, description,
       {sql.PAIR_DISTANCE_KM} AS distance_km
FROM states JOIN readings USING (run_at) WHERE NOT on_ground AND stormy AND distance_km <= 50
"""
