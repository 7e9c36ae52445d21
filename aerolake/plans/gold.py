"""Plans that publish the gold tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from aerolake.layers import gold
from aerolake.layers.enriched import READING_KEY, enrich
from aerolake.layers.lake import (
    AIRCRAFT_FEED,
    MONTH_PARTITION_COLUMNS,
    CITY_HISTORY,
    COUNTED_HISTORY,
    ENRICHED,
    FLIGHT_WEATHER,
    IMPACT,
    WEATHER,
    WEATHER_FEED,
    Lake,
)
from aerolake.layers.refresh import refresh, refresh_weather
from aerolake.plans import sql
from aerolake.plans.replay import (
    REPLAY_CLOCK,
    build_archive_matches,
    write_city_list_file,
    create_empty_lake,
    make_unique_name,
)
from aerolake.schemas import WEATHER_READINGS
from aerolake.sources.archive import Archive
from aerolake.sources.catalog import register_folder
from aerolake.sources.landing import land
from aerolake.sources.lookup import RecordedWeatherService
from aerolake.sources.tables import (
    append_parquet,
    sort_for_write,
    collect_distinct_runs,
)


def _build_enriched_lake(spark: SparkSession, data_dir: str) -> Lake:
    archive = Archive(spark, data_dir)
    lake = create_empty_lake(spark)
    df = enrich(archive.states, archive.readings)
    append_parquet(
        sort_for_write(df, MONTH_PARTITION_COLUMNS, READING_KEY),
        lake.silver(ENRICHED),
        MONTH_PARTITION_COLUMNS,
    )
    register_folder(
        spark,
        lake.name(ENRICHED),
        lake.silver(ENRICHED),
        df.schema,
        MONTH_PARTITION_COLUMNS,
    )
    return lake


def gold_weather_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = REPLAY_CLOCK
) -> DataFrame:
    """Publish daily counts of all aircraft and of aircraft in storms for each city."""
    lake = _build_enriched_lake(spark, data_dir)
    gold.publish_weather_impact(lake, as_of)
    return lake.read(IMPACT)


GOLD_WEATHER_IMPACT_SQL = f"""WITH {sql.MATCHES}
SELECT {sql.date_of("time_position")} AS date, country, city, count(*) AS count,
       count(*) FILTER (stormy) AS flights_in_storm, TIMESTAMP '2026-02-01 00:30:00' AS timestamp
FROM matches GROUP BY ALL
"""


def gold_flight_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = REPLAY_CLOCK
) -> DataFrame:
    """Publish every matched aircraft with the weather of its nearest city."""
    lake = _build_enriched_lake(spark, data_dir)
    gold.publish_flight_weather(lake, as_of)
    return lake.read(FLIGHT_WEATHER)


GOLD_FLIGHT_WEATHER_SQL = f"""WITH {sql.MATCHES}
SELECT icao24, origin_country, time_position, latitude, longitude, geo_altitude, velocity,
       city AS weather_nearest_city, weather, description, temp, humidity, wind_speed, distance_km,
       '2026-02-01 00:30:00' AS timestamp_ist
FROM matches
"""


def gold_city_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each city's mean temperature, mean humidity and maximum wind speed, by country."""
    archive = Archive(spark, data_dir)
    lake = create_empty_lake(spark)
    register_folder(
        spark, lake.name(WEATHER), archive.path("weather_readings"), WEATHER_READINGS
    )
    gold.publish_city_weather_history(lake)
    history_df = lake.read(CITY_HISTORY)
    return history_df.select("country", *history_df.drop("country").columns)


GOLD_CITY_WEATHER_HISTORY_SQL = """
SELECT nullif(country, '') AS country, city, lat, lon,
       round(avg(temp)::DECIMAL(38, 10), 2)::DOUBLE AS average_temp, max(wind_speed) AS max_wind,
       round(avg(humidity)::DECIMAL(38, 10), 2)::DOUBLE AS average_humidity
FROM weather_readings GROUP BY ALL
"""


def storm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dates and cities with aircraft in storms, using Spark SQL."""
    view_name = make_unique_name(ENRICHED)
    build_archive_matches(spark, data_dir, ["time_position"]).createTempView(view_name)
    return gold.storm_report(spark, view_name)


STORM_REPORT_SQL = f"""WITH {sql.MATCHES}
SELECT {sql.date_of("time_position")} AS normal_date, country, city, count(*) AS total_flights,
       count(*) FILTER (stormy) AS storm
FROM matches GROUP BY ALL HAVING bool_or(stormy)
"""


def refresh_layers(
    spark: SparkSession, data_dir: str, as_of: datetime = REPLAY_CLOCK
) -> DataFrame:
    """Land both feeds, refresh all six tables, and return the impact table."""
    archive = Archive(spark, data_dir)
    lake = create_empty_lake(spark)
    land(archive.aircraft_files, lake.bronze(AIRCRAFT_FEED))
    land(archive.weather_files, lake.bronze(WEATHER_FEED))
    refresh(lake, as_of)
    return lake.read(IMPACT).drop("timestamp")


REFRESH_LAYERS_SQL = f"""WITH {sql.RAW_STATES}, {sql.RAW_WEATHER},
matches AS (
    SELECT * FROM typed_states JOIN survivors USING (run_at) WHERE {sql.IN_BOX}
    QUALIFY row_number() OVER (
        PARTITION BY run_at, icao24
        ORDER BY {sql.PAIR_DISTANCE_KM}, country, city, description, time_position) = 1)
SELECT {sql.date_of("time_position")} AS date, country, city, count(*) AS count,
       count(*) FILTER ({sql.IS_STORMY}) AS flights_in_storm
FROM matches GROUP BY ALL
"""


def weather_fetch_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly weather pipeline on recorded API responses and return the city history."""
    archive = Archive(spark, data_dir)
    lake = create_empty_lake(spark)
    cities_path = write_city_list_file(archive)
    service = RecordedWeatherService(archive.replies)
    run_times = [
        datetime.fromtimestamp(run, timezone.utc)
        for run in collect_distinct_runs(archive.replies)
    ]
    for as_of in run_times or [REPLAY_CLOCK]:
        refresh_weather(lake, cities_path, service, as_of)
    history_df = lake.read(COUNTED_HISTORY)
    return history_df.select("country", *history_df.drop("country").columns)


WEATHER_FETCH_TO_HISTORY_SQL = f"""WITH {sql.CALLS},
weather_files AS (
    SELECT line_id AS file_id, timezone('UTC', run_at) AS run_at, '[' || payload || ']' AS body
    FROM calls WHERE payload IS NOT NULL),
{sql.RAW_WEATHER}
SELECT country, city, lat, lon, count(*) AS readings,
       round(avg(temp)::DECIMAL(38, 10), 2)::DOUBLE AS average_temp, max(wind_speed) AS max_wind,
       round(avg(humidity)::DECIMAL(38, 10), 2)::DOUBLE AS average_humidity
FROM survivors GROUP BY ALL
"""
