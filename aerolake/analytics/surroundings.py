"""Reports that use all stations around an aircraft, not only the nearest.

Aircraft-station pairs are partially aggregated in the join task, before any shuffle.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from aerolake.analytics.matching import match_nearest_reading
from aerolake.analytics.readings import get_latest_hourly_readings
from aerolake.functions.columns import all_of, present
from aerolake.functions.geo import within_box
from aerolake.functions.weather import is_storm
from aerolake.operators.ranking import top_per_key
from aerolake.operators.spatial import (
    POINT_COLUMNS,
    SITE_COLUMNS,
    box_join,
    pair_distance_km,
)
from aerolake.scratch import checkpoint, materialize

# The transponder codes for unlawful interference, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")

_INTERPOLATED_COLUMNS = ("temp", "humidity", "wind_speed")

# Maximum number of other positions (e.g. from retried fetches) tracked per aircraft or city per run.
_OTHER_POSITION_SLOTS = {"icao24": 3, "city_id": 1}

# Placeholder for unused slots. NaN fails every bounding box check, even against itself.
_MISSING_COORDINATE = float("nan")


def _other_position_columns(position_cols: tuple[str, str], slot: int) -> list[str]:
    return [f"{axis}_{slot}" for axis in position_cols]


def _get_distinct_positions(
    df: DataFrame, id_col: str, position_cols: tuple[str, str]
) -> DataFrame:
    """Deduplicate positions per ``id_col`` and run, adding that ID's other positions as columns.

    ``<id_col>_rows`` counts the rows at the position, ``<id_col>_others`` the other positions, and
    ``<id_col>_before`` those that sort before it. Positions are counted only until the slots
    overflow.
    """
    keys = [id_col, "run_at"]
    position = struct(*position_cols)
    num_slots = _OTHER_POSITION_SLOTS[id_col]
    grouped_by_position = df.filter(present(*position_cols)).groupBy(
        *keys, *position_cols
    )
    positions = checkpoint(grouped_by_position.agg(count("*").alias(f"{id_col}_rows")))
    top_positions = top_per_key(positions, keys, position_cols, num_slots + 2).groupBy(
        *keys
    )
    multi_position_ids = top_positions.agg(
        sort_array(collect_list(position)).alias("all")
    ).filter("size(all) > 1")
    columns = {
        name: coalesce(
            get(array_remove("all", position), slot)[axis], lit(_MISSING_COORDINATE)
        )
        for slot in range(num_slots)
        for name, axis in zip(
            _other_position_columns(position_cols, slot), position_cols
        )
    }
    columns[f"{id_col}_others"] = zeroifnull(array_size("all") - 1)
    columns[f"{id_col}_before"] = zeroifnull(array_position("all", position) - 1)
    return (
        positions.join(materialize(multi_position_ids), keys, "left")
        .withColumns(columns)
        .drop("all")
    )


def _is_first_matching_pair() -> Column:
    """Return true if no earlier position pair, in sort order, matches this aircraft and city."""
    points = [
        _other_position_columns(POINT_COLUMNS, slot)
        for slot in range(_OTHER_POSITION_SLOTS["icao24"])
    ]
    sites = [
        _other_position_columns(SITE_COLUMNS, slot)
        for slot in range(_OTHER_POSITION_SLOTS["city_id"])
    ]
    earlier_matches = [
        (col("icao24_before") > slot) & within_box(*point, *site)
        for (slot, point), site in product(enumerate(points), [SITE_COLUMNS, *sites])
    ]
    earlier_matches += [
        (col("city_id_before") > slot) & within_box(*POINT_COLUMNS, *site)
        for slot, site in enumerate(sites)
    ]
    return all_of(~is_match for is_match in earlier_matches)


def summarize_traffic_around_cities(
    states: DataFrame, readings: DataFrame
) -> DataFrame:
    """Aggregate the traffic in each city's bounding box per run.

    Returns the pair count, distinct aircraft count, and minimum and mean distance.
    """
    aircraft = _get_distinct_positions(states, "icao24", POINT_COLUMNS)
    cities = _get_distinct_positions(readings, "city_id", SITE_COLUMNS)
    weight = col("icao24_rows") * col("city_id_rows")
    distance = col("distance_km")
    # Count an aircraft at its first match with a city to avoid shuffling addresses. Only the few
    # that overflow the position slots, such as shared addresses, are kept and deduplicated later.
    fits_in_slots = all_of(
        col(f"{id_col}_others") <= num_slots
        for id_col, num_slots in _OTHER_POSITION_SLOTS.items()
    )
    dedup_key = when(~fits_in_slots, col("icao24"))
    aircraft_count = when(col("recurring").isNull(), col("meetings")).otherwise(1)
    return (
        box_join(aircraft, cities, ["run_at"])
        .withColumn("distance_km", pair_distance_km())
        .groupBy("run_at", "city_id", dedup_key.alias("recurring"))
        .agg(
            count_if(_is_first_matching_pair()).alias("meetings"),
            F.sum(weight).alias("pairs"),
            F.min(distance).alias("nearest_km"),
            F.sum(weight * distance).alias("total_km"),
        )
        .groupBy("run_at", "city_id")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum(aircraft_count).alias("aircraft"),
            F.min("nearest_km").alias("nearest_km"),
            (F.sum("total_km") / F.sum("pairs")).alias("mean_km"),
        )
    )


def interpolate_surface_weather(states: DataFrame, readings: DataFrame) -> DataFrame:
    """Interpolate surface weather at each position using inverse distance weighting.

    Stations in the bounding box are weighted by 1 / distance squared. Distances are clamped to a
    minimum of 1 km so that no single station takes all of the weight.
    """
    stations = (
        get_latest_hourly_readings(readings)
        .groupBy("run_at", *SITE_COLUMNS)
        .agg(
            count("*").alias("stations"),
            count_if(is_storm()).alias("stormy"),
            *[
                F.sum(col(name).cast("double")).alias(f"{name}_sum")
                for name in _INTERPOLATED_COLUMNS
            ],
            *[count(name).alias(f"{name}_count") for name in _INTERPOLATED_COLUMNS],
        )
    )
    positions = states.select("state_id", "run_at", *POINT_COLUMNS).distinct()
    ratios = {name: (f"{name}_sum", f"{name}_count") for name in _INTERPOLATED_COLUMNS}
    ratios["storm_share"] = ("stormy", "stations")
    weight = col("weight")
    return (
        box_join(checkpoint(positions), checkpoint(stations), ["run_at"])
        .withColumn("weight", 1 / greatest(pair_distance_km(), lit(1.0)) ** 2)
        .groupBy("state_id")
        .agg(
            F.sum("stations").alias("stations"),
            *[
                try_divide(
                    F.sum(weight * col(numerator)), F.sum(weight * col(denominator))
                ).alias(name)
                for name, (numerator, denominator) in ratios.items()
            ],
        )
    )


def find_emergencies(states: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the states that have an emergency squawk code.

    Each row includes the nearest weather and the count of cities with a storm in its bounding box.
    """
    emergencies = states.filter(col("squawk").isin(*EMERGENCY_SQUAWKS))
    position_keys = ["run_at", *POINT_COLUMNS]
    emergencies = checkpoint(
        emergencies.select("state_id", "icao24", "squawk", *position_keys).distinct()
    )
    storms = _get_distinct_positions(
        readings.filter(is_storm()), "city_id", SITE_COLUMNS
    )
    # Only cities with multiple positions can match more than once and need a distinct count.
    dedup_key = when(col("city_id_others") > 0, col("city_id"))
    storm_counts = (
        box_join(emergencies.select(*position_keys).distinct(), storms, ["run_at"])
        .groupBy(*position_keys)
        .agg(
            (count_if(dedup_key.isNull()) + count_distinct(dedup_key)).alias(
                "stormy_cities"
            )
        )
    )
    return (
        match_nearest_reading(emergencies, readings, keep_unmatched=True)
        .join(storm_counts, position_keys, "left")
        .select(
            "state_id",
            "run_at",
            "icao24",
            "squawk",
            "city",
            "description",
            "distance_km",
            coalesce("stormy_cities", lit(0)).alias("stormy_cities"),
        )
    )
