"""Data quality checks for weather readings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lag,
    lead,
    least,
    lit,
    when,
)

from aerolake.analytics.readings import get_latest_hourly_readings
from aerolake.functions.clock import utc_date
from aerolake.functions.columns import all_of, present
from aerolake.functions.weather import is_storm
from aerolake.operators.counting import box_counts
from aerolake.operators.joins import ROWS_PER_TASK
from aerolake.operators.quantiles import running_count
from aerolake.operators.ranking import top_per_key
from aerolake.operators.spatial import POINT_COLUMNS, SITE_COLUMNS, box_join
from aerolake.scratch import checkpoint

REQUIRED_FIELDS = (
    "city",
    "country",
    "lat",
    "lon",
    "description",
    "temp",
    "humidity",
    "wind_speed",
)
# Inclusive (min, max) bounds, in kelvin, percent and m/s respectively.
PLAUSIBLE_RANGES = {"temp": (180, 335), "humidity": (0, 100), "wind_speed": (0, 115)}

_LOCATION_RUN_KEYS = [*POINT_COLUMNS, "run_at"]
# Above this many stations in one band of a bounding box, aggregate by temperature before sorting.
_CROWD = 256


def compute_quality_scores(readings: DataFrame) -> DataFrame:
    """Compute the fraction of complete, in-range, non-duplicate rows per run date and country.

    A reading is redelivered if an earlier one has the same city and observation time.
    """
    in_range = all_of(
        col(name).isNull() | col(name).between(*bounds)
        for name, bounds in PLAUSIBLE_RANGES.items()
    )
    distinct_readings = readings.groupBy(
        "reading_id",
        "run_at",
        "city_id",
        "dt",
        "country",
        present(*REQUIRED_FIELDS).alias("complete"),
        in_range.alias("plausible"),
    ).count()
    originals = top_per_key(readings, ["city_id", "dt"], ["run_at", "reading_id"])
    originals = originals.select(
        "city_id", "dt", col("reading_id").alias("original_id")
    )
    is_complete = col("complete")
    is_plausible = col("plausible")
    is_original = coalesce("original_id", "reading_id") == col("reading_id")
    return (
        distinct_readings.join(originals, ["city_id", "dt"], "left")
        .groupBy(utc_date("run_at").alias("run_date"), "country")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("readings"),
            count_if(~is_complete).alias("incomplete"),
            count_if(~is_plausible).alias("out_of_range"),
            count_if(~is_original).alias("redelivered"),
            (count_if(is_complete & is_plausible & is_original) / F.sum("count")).alias(
                "quality_score"
            ),
        )
    )


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find ranges of consecutive runs in which a city is missing after its first appearance.

    Hours in which the whole feed failed neither count towards a gap nor split it. Gaps are derived
    from a city's consecutive appearances, which avoids generating a row for each missed run.
    """
    city_runs = checkpoint(readings.select("city_id", "run_at").distinct())
    # The feed has at most one run per hour, so a single-partition window is safe.
    run_window = Window.orderBy("run_at")
    runs = city_runs.select("run_at").distinct()
    runs = runs.select(
        "run_at",
        lag("run_at").over(run_window).alias("run_before"),
        lead("run_at").over(run_window).alias("run_after"),
        count("*").over(Window.orderBy(desc("run_at"))).alias("runs_left"),
        F.max("run_at").over(Window.partitionBy()).alias("last_run"),
    )

    def lead_by_city(column: str) -> Column:
        return lead(column).over(Window.partitionBy("city_id").orderBy("run_at"))

    missed_runs = col("runs_left") - coalesce(lead_by_city("runs_left"), lit(0)) - 1
    return (
        city_runs.join(runs, "run_at")
        .select(
            "city_id",
            col("run_after").alias("first_missed"),
            coalesce(lead_by_city("run_before"), "last_run").alias("last_missed"),
            missed_runs.alias("missed_runs"),
            lead_by_city("run_at").isNull().alias("still_open"),
        )
        .filter(col("missed_runs") > 0)
    )


def audit_deduplication_losses(readings: DataFrame) -> DataFrame:
    """Report the groups that silver's weather deduplication collapses and what each may lose.

    ``places`` above one indicates distinct cities with the same name. ``storm_at_stake`` means
    that the city's storm status depends on which row is retained.
    """
    return (
        readings.groupBy("run_at", "city", "country", "weather")
        .agg(
            (count("*") - 1).alias("dropped_rows"),
            count_distinct("city_id").alias("places"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            (bool_or(is_storm()) & bool_or(~is_storm())).alias("storm_at_stake"),
        )
        .filter(col("dropped_rows") > 0)
    )


def compute_neighbour_medians(readings: DataFrame) -> DataFrame:
    """Return each station's temperature and the median of its bounding-box neighbours, per run.

    Computes the exact lower median without shuffling station pairs. A histogram of one-kelvin
    bands around each location, built without enumerating pairs, identifies the median's band. A
    join restricted to that band then emits only the two middle temperatures.

    Stations at the same location share this computation, so the counts include the station itself.
    Excluding it moves the median up one rank if its own temperature is at or below the median.
    """
    stations = get_latest_hourly_readings(readings, *SITE_COLUMNS, "temp").select(
        "city_id", "run_at", *SITE_COLUMNS, "temp"
    )
    stations = checkpoint(stations)
    temp_counts = stations.groupBy(
        "run_at", *SITE_COLUMNS, "temp", floor("temp").alias("band")
    ).count()
    temp_counts = checkpoint(temp_counts)
    points = stations.withColumnsRenamed(dict(zip(SITE_COLUMNS, POINT_COLUMNS)))
    bands = checkpoint(
        _find_median_bands(
            checkpoint(points.select(*_LOCATION_RUN_KEYS).distinct()), temp_counts
        )
    )

    rank = col("place")
    location_window = Window.partitionBy(*_LOCATION_RUN_KEYS)
    middle_values = (
        _find_median_candidates(bands, temp_counts)
        .withColumn(
            "place",
            F.min("before").over(location_window)
            + running_count(_LOCATION_RUN_KEYS, "temp"),
        )
        .select(
            *_LOCATION_RUN_KEYS,
            "total",
            F.min(when(rank >= _median_rank(), col("temp")))
            .over(location_window)
            .alias("at_middle"),
            F.min(when(rank > _median_rank(), col("temp")))
            .over(location_window)
            .alias("after_middle"),
            (rank == F.min(rank).over(location_window)).alias("first"),
        )
        .filter("first")
    )
    is_above_median = col("temp") > col("at_middle")
    return points.join(middle_values, _LOCATION_RUN_KEYS).select(
        "city_id",
        "run_at",
        "temp",
        (col("total") - 1).alias("neighbours"),
        when(is_above_median, col("at_middle"))
        .otherwise(col("after_middle"))
        .alias("median_temp"),
    )


def _median_rank() -> Column:
    return floor(col("total") / 2)


def _contains_median() -> Column:
    """Check whether the range (``before``, ``through``] contains the median rank or the next."""
    return _median_rank().between(col("before"), col("through"))


def _find_median_bands(locations: DataFrame, temp_counts: DataFrame) -> DataFrame:
    """Find the one or two median bands among the ``total`` temperatures around each location."""
    location_window = Window.partitionBy(*_LOCATION_RUN_KEYS)
    cumulative_window = location_window.orderBy("band")
    return (
        box_counts(locations, temp_counts, ["run_at"])
        .select(
            *_LOCATION_RUN_KEYS,
            "band",
            (running_count(_LOCATION_RUN_KEYS, "band") - col("count")).alias("before"),
            F.sum("count").over(cumulative_window).alias("through"),
            # A band may have several rows; the first covers the band's whole rank range.
            lag("band").over(cumulative_window).eqNullSafe(col("band")).alias("repeat"),
            F.sum("count").over(location_window).alias("total"),
        )
        .filter(~col("repeat") & (_median_rank() > 0) & _contains_median())
        # NaN is counted in band 0 but sorts last, which shifts the ranks of the next band.
        .withColumn("may_shift", F.min("band").over(location_window) == 0)
        .drop("repeat")
    )


def _find_median_candidates(bands: DataFrame, temp_counts: DataFrame) -> DataFrame:
    """Find each location's candidate median temperatures, filtering within the join task."""
    band_size = col("through") - col("before")
    stats = bands.agg(F.sum(least(band_size, lit(_CROWD))), F.max(band_size)).first()
    estimated_rows, max_band_size = (stat or 0 for stat in stats)
    num_tasks = max(
        bands.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimated_rows / ROWS_PER_TASK),
    )
    pairs = box_join(
        bands.drop("through"), temp_counts, ["run_at", "band"], boxes=2, tasks=num_tasks
    )
    band_keys = [
        *POINT_COLUMNS,
        *pairs.drop(*POINT_COLUMNS, *SITE_COLUMNS, "temp", "count").columns,
    ]
    if max_band_size > _CROWD:
        pairs = pairs.groupBy(*band_keys, "temp").agg(F.sum("count").alias("count"))
    return (
        pairs.withColumn("through", col("before") + running_count(band_keys, "temp"))
        .withColumn("before", col("through") - col("count"))
        .filter(_contains_median() | col("may_shift"))
        .select(*_LOCATION_RUN_KEYS, "total", "before", "count", "temp")
    )


def is_suspect(min_neighbours: int = 3, max_kelvin: float = 10.0) -> Column:
    """Flag temperature outliers in :func:`compute_neighbour_medians`, given enough neighbours."""
    deviation = F.abs(col("temp") - col("median_temp"))
    return (col("neighbours") >= min_neighbours) & (deviation > max_kelvin)
