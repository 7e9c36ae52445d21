"""Detect detours and holding patterns near storms, regardless of the track's sampling rate.

Each position fix is compared with the chord between the fixes about an hour before and after it.
The same manoeuvres are counted in calm weather as a baseline for how many would coincide with a
storm by chance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from aerolake.analytics.matching import (
    FIX_TIME_SEARCH,
    build_observation_intervals,
    with_fix_hour,
)
from aerolake.analytics.traffic import MAX_GAP_SECONDS
from aerolake.functions.clock import HOUR
from aerolake.functions.columns import present
from aerolake.functions.geo import haversine_km, vector_to_lat_lon, unit_vector
from aerolake.functions.weather import is_storm
from aerolake.operators.nearest import nearest_join
from aerolake.operators.ranking import top_per_key
from aerolake.operators.sequences import sessionize
from aerolake.operators.spatial import POINT_COLUMNS, SITE_COLUMNS
from aerolake.quality.states import MAX_SPEED
from aerolake.scratch import checkpoint, materialize

_MANOEUVRE_TYPES = ("detour", "hold")


@dataclass(frozen=True)
class ManoeuvreCriteria:
    """Thresholds for detecting manoeuvres and storms along a flight's course.

    Attributes:
        storm_km: Maximum distance between the flight's course and a stormy city.
        min_extra_km: Minimum extra distance flown to qualify as a manoeuvre.
        chord_seconds: Time spanned by the reference chord on each side of a fix.
        hold_seconds: Duration of the window used to measure progress.
        hold_progress: Ratio of displacement to distance flown below which an aircraft is holding.
        step_seconds: Downsampling interval. Only the first fix in each interval is kept.
    """

    storm_km: float = 100.0
    min_extra_km: float = 10.0
    chord_seconds: int = HOUR
    hold_seconds: int = 900
    hold_progress: float = 0.4
    step_seconds: int = 60


def detect_storm_avoidance(
    fixes: DataFrame,
    readings: DataFrame,
    flight_keys: Sequence[str],
    criteria: ManoeuvreCriteria = ManoeuvreCriteria(),
) -> DataFrame:
    """Return one row per episode in which a flight detoured around a storm or held before it.

    ``fixes`` must contain the ``flight_keys`` columns, ``fix_id``, ``time_position``, coordinates,
    ``velocity`` and ``on_ground``. In a ``detour``, the direct path passes near a storm but the
    aircraft stayed farther away. In a ``hold``, the aircraft made little net progress and then
    continued toward a storm.

    ``clearance_km`` is the aircraft's distance from the stormy city. ``storm_rate`` is the fraction
    of all flight hours with a storm on course that contain this manoeuvre type, and ``calm_rate``
    is the same fraction for the remaining hours. Similar rates mean the detections are coincidental.
    """
    flight_keys = list(flight_keys)
    classified_fixes = materialize(
        _classify_manoeuvres(
            _split_into_legs(fixes, flight_keys, criteria), flight_keys, criteria
        )
    )
    storms = checkpoint(build_observation_intervals(readings).filter(is_storm()))
    intended_positions = with_fix_hour(
        classified_fixes.select("fix_id", "time_position", *POINT_COLUMNS)
    )
    storm_matches = nearest_join(
        intended_positions, storms, ["fix_id"], FIX_TIME_SEARCH, ["reading_id"]
    )
    storm_matches = storm_matches.filter(col("distance_km") <= criteria.storm_km)
    storm_matches = storm_matches.select(
        "fix_id", "city_id", "description", "distance_km", *SITE_COLUMNS
    )
    enriched_fixes = materialize(classified_fixes.join(storm_matches, "fix_id", "left"))

    clearance = haversine_km("actual.latitude", "actual.longitude", *SITE_COLUMNS)
    avoidance_fixes = enriched_fixes.withColumn("clearance_km", clearance).filter(
        present("manoeuvre") & (col("clearance_km") > col("distance_km") + 1)
    )
    order_by = [col("distance_km") - col("clearance_km"), "fix_id"]
    return (
        top_per_key(avoidance_fixes, [*flight_keys, "leg", "episode"], order_by)
        .join(_compute_manoeuvre_rates(enriched_fixes, flight_keys), "manoeuvre")
        .select(
            *flight_keys,
            *(
                "time_position",
                "fix_id",
                "manoeuvre",
                "city_id",
                "description",
                "clearance_km",
            ),
            *("extra_km", "storm_rate", "calm_rate"),
        )
    )


def _split_into_legs(
    fixes: DataFrame, flight_keys: list[str], criteria: ManoeuvreCriteria
) -> DataFrame:
    """Drop outliers and sessionize airborne fixes into legs, splitting at landings and gaps.

    Downsampling to one fix per step bounds a flight's row count by its duration, regardless of
    how often it transmits.
    """
    flight_window = Window.partitionBy(*flight_keys).orderBy("time_position")

    def is_reachable(offset: int) -> Column:
        elapsed_seconds = F.abs(col("time") - lead("time", offset).over(flight_window))
        distance_km = haversine_km(
            *POINT_COLUMNS,
            *[lead(axis, offset).over(flight_window) for axis in POINT_COLUMNS],
        )
        return (elapsed_seconds <= MAX_GAP_SECONDS) & (
            distance_km * 1000 <= MAX_SPEED * elapsed_seconds
        )

    time = col("time_position").cast("long")
    valid_fixes = fixes.filter(present("time_position", "on_ground", *POINT_COLUMNS))
    valid_fixes = valid_fixes.select(
        *flight_keys, "fix_id", "time_position", *POINT_COLUMNS, "velocity", "on_ground"
    )
    valid_fixes = valid_fixes.withColumns(
        {"time": time, "step": floor(time / criteria.step_seconds)}
    )
    downsampled_fixes = top_per_key(
        valid_fixes, ["step", *flight_keys], ["time", "fix_id"]
    )
    plausible_fixes = downsampled_fixes.withColumn(
        "fits", is_reachable(-1) | is_reachable(1)
    ).filter("fits")
    is_same_leg = is_reachable(-1) & ~lag("on_ground").over(flight_window)
    legs = sessionize(plausible_fixes, flight_window, is_same_leg).withColumnRenamed(
        "chain", "leg"
    )
    return legs.filter(~col("on_ground"))


def _classify_manoeuvres(
    legs: DataFrame, flight_keys: list[str], criteria: ManoeuvreCriteria
) -> DataFrame:
    """Label each fix with its manoeuvre type, if any, and estimate its intended position.

    The intended position, which the aircraft may have avoided, replaces the fix's coordinates.
    The reported position is kept in ``actual``.
    """
    leg_window = Window.partitionBy(*flight_keys, "leg").orderBy("time")
    speed = when(col("velocity").between(0, MAX_SPEED), col("velocity"))
    step_km = haversine_km(
        *[lag(axis).over(leg_window) for axis in POINT_COLUMNS], *POINT_COLUMNS
    )
    elapsed_seconds = col("time") - lag("time").over(leg_window)
    step_flown_km = coalesce(
        (speed + lag(speed).over(leg_window)) / 2000 * elapsed_seconds, step_km
    )
    running_totals = [
        coalesce(F.sum(c).over(leg_window), lit(0.0)).alias(c)
        for c in ("path", "flown")
    ]
    current, start, end, earlier, later = map(
        col, ("actual", "start", "end", "earlier", "later")
    )
    windowed_fixes = (
        legs.withColumns({"path": step_km, "flown": step_flown_km})
        .withColumn("actual", struct(*running_totals, *POINT_COLUMNS))
        .withColumns(
            {
                "start": _fix_at_offset(-criteria.chord_seconds, leg_window),
                "end": _fix_at_offset(criteria.chord_seconds, leg_window),
                "earlier": _fix_at_offset(-criteria.hold_seconds, leg_window),
                "later": _fix_at_offset(criteria.hold_seconds, leg_window),
            }
        )
    )

    flown_km = current["flown"] - earlier["flown"]
    excess_km = flown_km - _fix_distance_km(earlier, current)
    is_holding = (excess_km > (1 - criteria.hold_progress) * flown_km) & (
        excess_km >= criteria.min_extra_km
    )
    windowed_fixes = windowed_fixes.withColumns(
        {
            "holding": is_holding,
            "dogleg": end["path"] - start["path"] - _fix_distance_km(start, end),
        }
    )
    is_manoeuvre = col("holding") | (col("dogleg") >= criteria.min_extra_km)
    episodes = sessionize(
        windowed_fixes, leg_window, is_manoeuvre == lag(is_manoeuvre).over(leg_window)
    )

    episode_window = Window.partitionBy(*flight_keys, "leg", "chain")
    hold_start = F.min(when(col("holding"), earlier)).over(episode_window)
    hold_end = F.max(when(col("holding"), current)).over(episode_window)
    hold_extra_km = (
        hold_end["flown"] - hold_start["flown"] - _fix_distance_km(hold_start, hold_end)
    )
    fraction = zeroifnull(
        try_divide(current["path"] - start["path"], end["path"] - start["path"])
    )
    endpoint_vectors = (
        unit_vector(*[fix[axis] for axis in POINT_COLUMNS]) for fix in (start, end)
    )
    chord_position = vector_to_lat_lon(
        *[a * (1 - fraction) + b * fraction for a, b in zip(*endpoint_vectors)]
    )
    return episodes.select(
        *flight_keys,
        *("leg", col("chain").alias("episode"), "fix_id", "time_position", current),
        when(hold_start.isNotNull(), "hold")
        .when(is_manoeuvre, "detour")
        .alias("manoeuvre"),
        coalesce(hold_extra_km, F.max("dogleg").over(episode_window)).alias("extra_km"),
        *[
            when(col("holding"), later[axis]).otherwise(chord_coordinate).alias(axis)
            for axis, chord_coordinate in zip(POINT_COLUMNS, chord_position)
        ],
    )


def _fix_at_offset(offset_seconds: int, leg_window: WindowSpec) -> Column:
    """Return the fix farthest in time within ``offset_seconds``, falling back to the adjacent fix.

    A negative offset looks backward.
    """
    if offset_seconds < 0:
        boundary_fix = first("actual").over(leg_window.rangeBetween(offset_seconds, 0))
        return least(boundary_fix, lag("actual").over(leg_window))
    boundary_fix = last("actual").over(leg_window.rangeBetween(0, offset_seconds))
    return greatest(boundary_fix, lead("actual").over(leg_window))


def _fix_distance_km(start: Column, end: Column) -> Column:
    return haversine_km(*[fix[axis] for fix in (start, end) for axis in POINT_COLUMNS])


def _compute_manoeuvre_rates(
    enriched_fixes: DataFrame, flight_keys: list[str]
) -> DataFrame:
    """Compute the fraction of flight hours with each manoeuvre, with and without a storm on course."""
    flight_hours = enriched_fixes.groupBy(
        *flight_keys, floor(col("time_position") / HOUR)
    ).agg(
        bool_or(present("city_id")).alias("stormy"),
        collect_set("manoeuvre").alias("made"),
    )
    has_manoeuvre = array_contains("made", col("manoeuvre")).cast("int")
    stormy = col("stormy")
    by_manoeuvre = flight_hours.withColumn(
        "manoeuvre", explode(lit(list(_MANOEUVRE_TYPES)))
    ).groupBy("manoeuvre")
    return by_manoeuvre.agg(
        avg(when(stormy, has_manoeuvre)).alias("storm_rate"),
        avg(when(~stormy, has_manoeuvre)).alias("calm_rate"),
    )
