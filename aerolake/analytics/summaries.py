"""Traffic statistics from sketches and aggregates whose size does not grow with the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from aerolake.analytics.traffic import airborne, map_cell
from aerolake.functions.clock import utc_date
from aerolake.functions.columns import present
from aerolake.operators.spatial import POINT_COLUMNS
from aerolake.schemas import DATE, INT, LONG, struct
from aerolake.scratch import checkpoint
from aerolake.sources.tables import AppendTable

# A sketch has at most 2**13 one-byte registers, giving a standard error of about 1.2%.
_SKETCH_BITS = 13
_FLIGHT_MEASURES = ("baro_altitude", "velocity", "vertical_rate")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sketch_table(path: str) -> AppendTable:
    """Return the table that stores :func:`aircraft_sketches`. Separate loads are merged on read."""
    schema = struct(
        cell_lat=INT, cell_lon=INT, date=DATE, states=LONG, sketch=BinaryType()
    )
    return AppendTable(path, schema)


def aircraft_sketches(states: DataFrame, degrees: int = 10) -> DataFrame:
    """Build a HyperLogLog sketch of ICAO addresses per grid cell and run date."""
    # Hash the address first because sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("icao24"), _SKETCH_BITS)
    return (
        states.filter(present(*POINT_COLUMNS))
        .groupBy(*map_cell(degrees), utc_date("run_at").alias("date"))
        .agg(count("*").alias("states"), sketch.alias("sketch"))
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per cell and date. Rows with a null date roll up all dates."""
    cell_cols = ["cell_lat", "cell_lon"]
    merged_sketch = hll_union_agg("sketch")
    # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
    # itself makes the estimate depend only on the set of addresses.
    estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return sketches.groupingSets(
        [[*cell_cols, "date"], cell_cols], *cell_cols, "date"
    ).agg(F.sum("states").alias("states"), estimate.alias("aircraft"))


def estimate_flight_quantiles(states: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of altitude, speed and vertical rate per country of registration.

    Each quantile is an observed value with a relative rank error of at most about ``1 / accuracy``.
    """
    probabilities = list(_QUANTILES.values())

    def summarize_measure(measure: str) -> Column:
        return F.struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            percentile_approx(
                col(measure).cast("double"), probabilities, accuracy
            ).alias("quantiles"),
        )

    return (
        states.filter(airborne())
        .groupBy("origin_country")
        .agg(array(*map(summarize_measure, _FLIGHT_MEASURES)).alias("summaries"))
        .select("origin_country", inline("summaries"))
        .filter(col("value_count") > 0)
        .withColumns({name: get("quantiles", i) for i, name in enumerate(_QUANTILES)})
        .drop("quantiles")
    )


def find_busy_cells(states: DataFrame, min_share: float = 0.0003) -> DataFrame:
    """Return the one-degree cells that contain at least ``min_share`` of all positions.

    There are only 65,341 such cells, so exact counts take no more memory than a frequent-items
    sketch of this precision would.
    """
    grouped_by_cell = states.filter(present(*POINT_COLUMNS)).groupBy(*map_cell())
    counts = checkpoint(grouped_by_cell.agg(count("*").alias("states")))
    return counts.filter(
        col("states") >= min_share * counts.agg(F.sum("states")).scalar()
    )
