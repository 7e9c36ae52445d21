"""Temperature, humidity and weather conditions over time, by city, country and latitude."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lead,
    lit,
    regr_slope,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from aerolake.analytics.readings import get_latest_hourly_readings, observations
from aerolake.functions.clock import DAY, epoch_date, epoch_hour, utc_date
from aerolake.functions.columns import floor_to, present, total
from aerolake.functions.weather import is_storm
from aerolake.operators.joins import null_safe_join

# Condition groups that are pivoted into separate columns.
MAIN_CONDITIONS = ("Clear", "Clouds", "Drizzle", "Rain", "Thunderstorm", "Snow")


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate weather by city and observation date, adding the prior day's mean temperature."""
    previous_day_window = (
        Window.partitionBy("city_id").orderBy(unix_date("date")).rangeBetween(-1, -1)
    )
    return (
        observations(readings)
        .groupBy("city_id", epoch_date("dt").alias("date"))
        .agg(
            count("*").alias("observations"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            avg("temp").alias("mean_temp"),
            avg("humidity").alias("mean_humidity"),
            F.max("wind_speed").alias("max_wind"),
        )
        .withColumn("previous_mean_temp", F.max("mean_temp").over(previous_day_window))
    )


def summarize_regional_weather(readings: DataFrame) -> DataFrame:
    """Aggregate temperature and storm metrics over a cube of country and run date."""
    level_names = lit(["country_date", "country", "date", "all"])
    level = get(level_names, grouping_id().cast("int")).alias("level")
    dated_readings = readings.withColumn("date", utc_date("run_at"))
    metrics = dated_readings.cube("country", "date").agg(
        level,
        count("*").alias("readings"),
        avg("temp").alias("mean_temp"),
        stddev_samp("temp").alias("sd_temp"),
        (count_if(is_storm()) / count("*")).alias("storm_share"),
    )
    # Count distinct cities in a separate cube to avoid shuffling every reading's city once per level.
    city_cube = (
        dated_readings.select("country", "date", "city_id")
        .distinct()
        .cube("country", "date")
    )
    city_counts = city_cube.agg(level, count_distinct("city_id").alias("cities"))
    join_keys = ["level", "country", "date"]
    return null_safe_join(metrics, city_counts, join_keys).select(
        *join_keys, "readings", "cities", "mean_temp", "sd_temp", "storm_share"
    )


def compute_weather_trends(readings: DataFrame) -> DataFrame:
    """Compute each city's least-squares temperature and humidity slopes, in units per day."""
    return (
        observations(readings)
        .groupBy("city_id")
        .agg(
            count("*").alias("observations"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            (regr_slope("temp", "dt") * DAY).alias("temp_per_day"),
            (regr_slope("humidity", "dt") * DAY).alias("humidity_per_day"),
        )
    )


def aggregate_temperature_by_latitude(
    readings: DataFrame, band_degrees: int = 10, window_hours: int = 24
) -> DataFrame:
    """Average temperature by latitude band and run, with a moving average over ``window_hours``."""
    rolling_window = (
        Window.partitionBy("band")
        .orderBy(epoch_hour("run_at"))
        .rangeBetween(1 - window_hours, 0)
    )
    return (
        get_latest_hourly_readings(readings, "lat", "temp")
        .groupBy(floor_to("lat", band_degrees).cast("int").alias("band"), "run_at")
        .agg(count("*").alias("cities"), avg("temp").alias("mean_temp"))
        .withColumn("moving_mean", avg("mean_temp").over(rolling_window))
        .withColumn("hours_covered", count("*").over(rolling_window))
    )


def detect_temperature_anomalies(
    readings: DataFrame,
    window_hours: int = 24,
    min_history: int = 12,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return readings whose absolute temperature z-score exceeds ``z_threshold``.

    The baseline is the same city's readings over the preceding ``window_hours``.
    """
    history_window = (
        Window.partitionBy("city_id").orderBy("hour").rangeBetween(-window_hours, -1)
    )
    mean = avg("temp").over(history_window)
    stddev = stddev_samp("temp").over(history_window)
    return (
        get_latest_hourly_readings(readings, "temp")
        .withColumn("hour", epoch_hour("run_at"))
        .select(
            "city_id",
            "run_at",
            "temp",
            count("*").over(history_window).alias("history_count"),
            mean.alias("history_mean"),
            try_divide(col("temp") - mean, stddev).alias("z_score"),
        )
        .filter(
            (col("history_count") >= min_history) & (F.abs("z_score") > z_threshold)
        )
    )


def pivot_conditions_by_country(readings: DataFrame) -> DataFrame:
    """Pivot each country's reading counts by condition group and add its most common description."""
    condition_columns = [condition.lower() for condition in MAIN_CONDITIONS]
    description_counts = readings.groupBy("country", "description").agg(
        count("*").alias("rows"),
        *[count_if(col("weather") == c).alias(c.lower()) for c in MAIN_CONDITIONS],
    )
    frequency_sort_key = when(
        present("description"), struct(-col("rows"), "description")
    )
    return description_counts.groupBy("country").agg(
        *[F.sum(name).alias(name) for name in condition_columns],
        F.sum(col("rows") - total(map(col, condition_columns))).alias("other"),
        F.min(frequency_sort_key)["description"].alias("top_description"),
    )


def compute_hourly_transitions(readings: DataFrame) -> DataFrame:
    """Compute hour-to-hour weather transition counts and probabilities for each country."""
    city_window = Window.partitionBy("city_id").orderBy("run_at")
    hour = epoch_hour("run_at")
    next_weather = when(
        lead(hour).over(city_window) == hour + 1, lead("weather").over(city_window)
    )
    total_transitions = F.sum("transitions").over(
        Window.partitionBy("country", "from_weather")
    )
    return (
        get_latest_hourly_readings(readings, "weather")
        .select(
            "country",
            col("weather").alias("from_weather"),
            next_weather.alias("to_weather"),
        )
        .filter(present("to_weather"))
        .groupBy("country", "from_weather", "to_weather")
        .agg(count("*").alias("transitions"))
        .withColumn("probability", col("transitions") / total_transitions)
    )
