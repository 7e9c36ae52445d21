"""Plans that train a model on the archive and run inference with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.models import flights, weather
from aerolake.models.training import held_out
from aerolake.plans.replay import build_archive_matches
from aerolake.sources.archive import Archive


def storm_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each city's next-hour storm probability for the last day."""
    return weather.storm_chances(Archive(spark, data_dir).readings)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and forecast temperatures three hours ahead for the last day."""
    return weather.temperature_outlook(Archive(spark, data_dir).readings)


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into six clusters by climate."""
    return weather.cluster_cities_by_climate(Archive(spark, data_dir).readings)


def ground_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict aircraft ground speed for the last day."""
    holdout = held_out(Archive(spark, data_dir).states)
    extra_columns = [
        "on_ground",
        "baro_altitude",
        "velocity",
        "true_track",
        "vertical_rate",
    ]
    return flights.predict_ground_speed(
        build_archive_matches(spark, data_dir, extra_columns), holdout
    )


def unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's anomaly score relative to others in the same location and weather."""
    extra_columns = [
        "callsign",
        "on_ground",
        "baro_altitude",
        "velocity",
        "vertical_rate",
    ]
    return flights.score_flight_anomalies(
        build_archive_matches(spark, data_dir, extra_columns)
    )
