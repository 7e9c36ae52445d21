"""Aircraft weather exposure reports, built on the output of ``find_nearest_matches``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    covar_pop,
    desc,
    radians,
    sin,
    stddev_pop,
    substring,
    try_divide,
    upper,
    when,
)

from aerolake.analytics.readings import get_latest_hourly_readings
from aerolake.analytics.traffic import LOW_LEVEL_METRES, airborne
from aerolake.functions.columns import floor_to, present
from aerolake.functions.weather import is_storm
from aerolake.operators.joins import null_safe_join
from aerolake.operators.quantiles import exact_percentiles
from aerolake.operators.ranking import top_per_key
from aerolake.scratch import checkpoint

POOR_VISIBILITY_METRES = 5000

_AIRLINE_CALLSIGN = "^[A-Za-z]{3}[0-9]"


def _count_storm_aircraft() -> Column:
    return count_if(col("storm_matches") > 0).alias("storm_aircraft")


def _aggregate_per_aircraft(matches: DataFrame, *group_keys: str) -> DataFrame:
    """Pre-aggregate matches by aircraft so downstream aggregations can avoid distinct counts."""
    return matches.groupBy(*group_keys, "icao24").agg(
        count("*").alias("matches"), count_if(is_storm()).alias("storm_matches")
    )


def rank_cities_by_storm_exposure(matches: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` cities in each country by number of aircraft exposed to storms."""
    city_stats = checkpoint(
        _aggregate_per_aircraft(matches, "country", "city_id")
        .groupBy("country", "city_id")
        .agg(
            F.sum("matches").alias("matches"),
            F.sum("storm_matches").alias("storm_matches"),
            _count_storm_aircraft(),
        )
        .filter(col("storm_matches") > 0)
    )
    country_totals = city_stats.groupBy("country").agg(
        F.sum("storm_matches").alias("country_total")
    )
    top_cities = top_per_key(
        city_stats, ["country"], [desc("storm_aircraft"), "city_id"], top_n, "rank"
    )
    share = (col("storm_matches") / col("country_total")).alias("country_share")
    return null_safe_join(top_cities, country_totals, ["country"]).select(
        "country",
        "rank",
        "city_id",
        "matches",
        "storm_matches",
        "storm_aircraft",
        share,
    )


def compute_exposure_by_operator(matches: DataFrame) -> DataFrame:
    """Compute storm exposure of airborne aircraft by country of registration and airline."""
    callsign = col("callsign")
    operator_code = when(
        callsign.rlike(_AIRLINE_CALLSIGN), upper(substring(callsign, 1, 3))
    )
    airborne_matches = matches.filter(airborne()).withColumn(
        "operator_code", operator_code
    )
    return (
        _aggregate_per_aircraft(airborne_matches, "origin_country", "operator_code")
        .groupBy("origin_country", "operator_code")
        .agg(
            F.sum("matches").alias("matches"),
            F.sum("storm_matches").alias("storm_matches"),
            count("*").alias("aircraft"),
            _count_storm_aircraft(),
        )
        .withColumn("storm_share", col("storm_matches") / col("matches"))
    )


def compute_flight_profile_by_weather(
    matches: DataFrame, band_metres: int = 1000
) -> DataFrame:
    """Aggregate airborne speed and vertical rate by altitude band, condition and storm flag."""
    group_keys = ["altitude_band", "weather", "stormy"]
    airborne_matches = checkpoint(
        matches.filter(airborne() & present("geo_altitude"))
        .withColumns(
            {
                "altitude_band": floor_to("geo_altitude", band_metres),
                "stormy": is_storm(),
            }
        )
        .select(*group_keys, "velocity", "vertical_rate")
    )
    means = airborne_matches.groupBy(*group_keys).agg(
        count("*").alias("matches"),
        avg("velocity").alias("mean_velocity"),
        avg(F.abs("vertical_rate")).alias("mean_abs_climb"),
    )
    medians = exact_percentiles(
        airborne_matches, group_keys, "velocity", {"median_velocity": 50}
    )
    return null_safe_join(means, medians, group_keys, "left").select(
        *group_keys, "matches", "mean_velocity", "median_velocity", "mean_abs_climb"
    )


def wind_components() -> tuple[Column, Column]:
    """Return the surface crosswind and tailwind components in m/s, relative to the aircraft's track."""
    angle = radians(col("wind_deg") - col("true_track").cast("double"))
    return col("wind_speed") * F.abs(sin(angle)), -col("wind_speed") * cos(angle)


def summarize_low_altitude_wind(matches: DataFrame, max_km: float = 30.0) -> DataFrame:
    """Summarize wind and poor visibility for low-altitude aircraft within ``max_km`` of each city."""
    crosswind, tailwind = wind_components()
    return (
        matches.filter(airborne() & (col("baro_altitude") < LOW_LEVEL_METRES))
        .filter(col("distance_km") <= max_km)
        .filter((col("wind_speed") >= 0) & present("wind_deg", "true_track"))
        .groupBy("city_id")
        .agg(
            count("*").alias("matches"),
            F.round(avg(crosswind), 6).alias("mean_crosswind"),
            F.round(F.max(crosswind), 6).alias("max_crosswind"),
            F.round(F.max(tailwind), 6).alias("max_tailwind"),
            count_if(col("visibility") < POOR_VISIBILITY_METRES).alias(
                "low_visibility"
            ),
        )
    )


def correlate_traffic_with_weather(
    matches: DataFrame, readings: DataFrame, runs: DataFrame
) -> DataFrame:
    """Correlate hourly city match counts with wind, visibility and storms, for each country.

    Only ``runs``, the runs with aircraft data, are included. Within those, hours without a match
    count as zero traffic.
    """
    traffic = matches.groupBy("city_id", "run_at").agg(count("*").alias("traffic"))
    return (
        get_latest_hourly_readings(readings)
        .join(traffic, ["city_id", "run_at"], "left")
        .join(runs, "run_at", "semi")
        .fillna(0, ["traffic"])
        .groupBy("country")
        .agg(
            count("*").alias("city_hours"),
            _traffic_correlation(col("wind_speed")).alias("wind_corr"),
            _traffic_correlation(col("visibility")).alias("visibility_corr"),
            _traffic_correlation(is_storm().cast("int")).alias("storm_corr"),
        )
    )


def _traffic_correlation(metric: Column) -> Column:
    """Return the Pearson correlation between traffic and ``metric``, or null if either is constant.

    The built-in ``corr`` fails or returns numerical noise on constant input.
    """
    traffic = when(metric.isNotNull(), col("traffic"))
    has_variance = (F.min(metric) < F.max(metric)) & (F.min(traffic) < F.max(traffic))
    stddev_product = stddev_pop(traffic) * stddev_pop(metric)
    return when(has_variance, try_divide(covar_pop(traffic, metric), stddev_product))
