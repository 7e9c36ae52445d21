"""Estimate storm-related flight delays.

The aircraft feed has no schedules, so each aircraft's own calm-weather pace is the baseline.
The results show correlation between storms and delays, but do not establish causation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    percentile,
    sqrt,
    stddev,
    struct,
    try_divide,
    when,
)

from aerolake.analytics.network import FLIGHT_KEY, aircraft_window, with_flight_key
from aerolake.analytics.traffic import MAX_GAP_SECONDS, airborne
from aerolake.functions.columns import present
from aerolake.functions.geo import haversine_km
from aerolake.functions.weather import is_storm
from aerolake.operators.spatial import POINT_COLUMNS
from aerolake.quality.states import MAX_SPEED, is_valid


def _is_plausible_segment(elapsed_seconds: Column, distance_km: Column) -> Column:
    """Check that the time gap and implied speed are plausible for consecutive fixes of a flight."""
    return elapsed_seconds.between(1, MAX_GAP_SECONDS) & (
        distance_km * 1000 <= MAX_SPEED * elapsed_seconds
    )


def estimate_storm_delays(matches: DataFrame, min_calm_hours: int = 2) -> DataFrame:
    """Estimate the mean storm delay per flight in minutes, by route and by storm-affected city.

    Each airborne hour that starts or ends near a stormy city is compared with the same aircraft's
    median calm-weather pace, so slow aircraft types are not mistaken for delayed flights. The
    delay is the actual duration minus the expected duration at that pace. Negative delays are kept
    so that noise cancels out; ``standard_error`` gives the uncertainty of each mean.

    Only valid states are used, since an ICAO address shared by many aircraft has no meaningful
    baseline. ``unestimated_flights`` counts flights that encountered a storm but whose aircraft
    has fewer than ``min_calm_hours`` of baseline data.
    """
    flight_window = Window.partitionBy(*FLIGHT_KEY)

    def get_previous(column: Column | str) -> Column:
        return lag(column).over(aircraft_window())

    storm_city_id = when(is_storm(), col("city_id"))
    segments = (
        with_flight_key(matches.filter(is_valid()))
        .select(
            *FLIGHT_KEY,
            (~col("starts_chain") & airborne() & get_previous(airborne())).alias(
                "flying"
            ),
            (col("time_position").cast("long") - get_previous("time_position")).alias(
                "seconds"
            ),
            haversine_km(*map(get_previous, POINT_COLUMNS), *POINT_COLUMNS).alias("km"),
            coalesce(storm_city_id, get_previous(storm_city_id)).alias("storm_city_id"),
            min_by("city_id", "run_at").over(flight_window).alias("from_city_id"),
            max_by("city_id", "run_at").over(flight_window).alias("to_city_id"),
        )
        .filter(col("flying") & _is_plausible_segment(col("seconds"), col("km")))
    )
    calm_pace = when(col("storm_city_id").isNull(), try_divide("seconds", "km"))
    baseline_window = Window.partitionBy("icao24")
    baseline_pace = when(col("calm_hours") >= min_calm_hours, col("pace"))
    null_city_id = lit(None).cast("long")
    group_keys = array(
        _grouping_key("route", col("from_city_id"), col("to_city_id"), null_city_id),
        _grouping_key("city", null_city_id, null_city_id, col("storm_city_id")),
    )
    return (
        segments.withColumn("pace", percentile(calm_pace, 0.5).over(baseline_window))
        .withColumn("calm_hours", count(calm_pace).over(baseline_window))
        .filter(present("storm_city_id"))
        .withColumn("subject", explode(group_keys))
        .groupBy(*FLIGHT_KEY, "subject")
        .agg(F.sum((col("seconds") - col("km") * baseline_pace) / 60).alias("minutes"))
        .groupBy("subject")
        .agg(
            count("minutes").alias("storm_flights"),
            avg("minutes").alias("delay_minutes"),
            try_divide(stddev("minutes"), sqrt(count("minutes"))).alias(
                "standard_error"
            ),
            count_if(col("minutes").isNull()).alias("unestimated_flights"),
        )
        .select("subject.*", "*")
        .drop("subject")
    )


def _grouping_key(
    level: str, origin: Column, destination: Column, city: Column
) -> Column:
    return struct(
        lit(level).alias("level"),
        origin.alias("from_city_id"),
        destination.alias("to_city_id"),
        city.alias("city_id"),
    )
