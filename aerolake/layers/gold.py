"""Gold layer: the three published tables and the storm report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, lit, nullif

from aerolake.functions.clock import (
    LOCAL_ZONE,
    epoch_date,
    job_timestamp,
    local_time,
    format_utc_timestamp,
)
from aerolake.functions.weather import STORM_DESCRIPTIONS, is_storm
from aerolake.layers.lake import (
    COUNTRY_PARTITION_COLUMNS,
    CITY_HISTORY,
    COUNTED_HISTORY,
    ENRICHED,
    FLIGHT_WEATHER,
    IMPACT,
    WEATHER,
    Lake,
)
from aerolake.sources.catalog import publish

# Columns of the flight weather table in published order, excluding the trailing timestamp.
_FLIGHT_WEATHER_COLUMNS = (
    "icao24",
    "origin_country",
    "time_position",
    "latitude",
    "longitude",
    "geo_altitude",
    "velocity",
    "weather_nearest_city",
    "weather",
    "description",
    "temp",
    "humidity",
    "wind_speed",
    "distance_km",
)

_STORM_REPORT_SQL = """
    SELECT date_from_unix_date(int(floor(time_position / 86400))) AS normal_date,
           country,
           city,
           count(*) AS total_flights,
           count_if(array_contains(:storms, description)) AS storm
    FROM IDENTIFIER(:enriched)
    GROUP BY ALL
    HAVING storm > 0
"""


def aggregate_storm_counts(
    matches: DataFrame, *extra_aggs: Column, storms: Sequence[str] = STORM_DESCRIPTIONS
) -> DataFrame:
    """Compute total and storm match counts plus ``extra_aggs`` by position date and nearest city.

    Counts are of observations rather than flights, and include aircraft on the ground.
    """
    return matches.groupBy(
        epoch_date("time_position").alias("date"), "country", "city"
    ).agg(
        count("*").alias("count"),
        count_if(is_storm(storms=storms)).alias("flights_in_storm"),
        *extra_aggs,
    )


def compute_weather_impact(
    enriched: DataFrame, as_of: datetime | None = None, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the :func:`aggregate_storm_counts` output with the job timestamp in local time."""
    return aggregate_storm_counts(enriched).withColumn(
        "timestamp", local_time(job_timestamp(as_of), zone)
    )


def flight_weather(
    enriched: DataFrame, as_of: datetime | None = None, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return all historical matches, each with the weather of its nearest city."""
    timestamp = format_utc_timestamp(local_time(job_timestamp(as_of), zone)).alias(
        "timestamp_ist"
    )
    renamed = enriched.withColumnRenamed("city", "weather_nearest_city")
    return renamed.select(*_FLIGHT_WEATHER_COLUMNS, timestamp)


def rounded_mean(column: str, scale: int = 2) -> Column:
    """Return the mean rounded half up, pre-rounding so floating-point error cannot affect ties."""
    return F.round(F.round(avg(column), scale + 8), scale)


def city_weather_history(weather: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``extra_aggs``, mean temperature, max wind speed and mean humidity per location."""
    country = nullif("country", lit("")).alias("country")
    return weather.groupBy(country, "city", "lat", "lon").agg(
        *extra_aggs,
        rounded_mean("temp").alias("average_temp"),
        F.max("wind_speed").alias("max_wind"),
        rounded_mean("humidity").alias("average_humidity"),
    )


def storm_report(
    spark: SparkSession, table_name: str, storms: Sequence[str] = STORM_DESCRIPTIONS
) -> DataFrame:
    """Query an enriched table or view for the dates and cities with aircraft in a storm."""
    return spark.sql(
        _STORM_REPORT_SQL, {"enriched": table_name, "storms": lit(list(storms))}
    )


def publish_weather_impact(lake: Lake, as_of: datetime | None = None) -> int:
    """Rebuild the daily impact table from the enriched table and return its row count."""
    df = compute_weather_impact(lake.read(ENRICHED), as_of, lake.zone)
    return publish(df, lake.name(IMPACT), lake.gold(IMPACT))


def publish_flight_weather(lake: Lake, as_of: datetime | None = None) -> int:
    """Rebuild the flight weather table from the enriched table and return its row count."""
    df = flight_weather(lake.read(ENRICHED), as_of, lake.zone)
    return publish(df, lake.name(FLIGHT_WEATHER), lake.gold(FLIGHT_WEATHER))


def publish_city_weather_history(lake: Lake) -> int:
    """Rebuild the city history table from the weather table and return its row count."""
    df = city_weather_history(lake.read(WEATHER))
    return publish(
        df, lake.name(CITY_HISTORY), lake.gold(CITY_HISTORY), COUNTRY_PARTITION_COLUMNS
    )


def publish_counted_history(lake: Lake) -> int:
    """Rebuild the city history table that has a ``readings`` count and return its row count."""
    df = city_weather_history(lake.read(WEATHER), count("*").alias("readings"))
    return publish(
        df,
        lake.name(COUNTED_HISTORY),
        lake.gold(COUNTED_HISTORY),
        COUNTRY_PARTITION_COLUMNS,
    )
