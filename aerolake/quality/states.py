"""Data quality checks for aircraft states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from aerolake.functions.clock import HOUR
from aerolake.functions.columns import all_of, present
from aerolake.functions.geo import haversine_km
from aerolake.operators.sequences import with_previous
from aerolake.operators.spatial import POINT_COLUMNS
from aerolake.sources.files import require_paths
from aerolake.sources.tables import AppendTable

# Default address of an unconfigured transponder, so many aircraft share it.
UNSET_ADDRESS = "000000"
# Upper bound on the ground speed of civil aircraft, in m/s.
MAX_SPEED = 500


def _violation_conditions() -> dict[str, Column]:
    address = col("icao24")
    fix_age = col("last_contact").cast("long") - col("time_position")
    return {
        "bad_address": ~address.rlike(r"\A[0-9a-f]{6}\z") | (address == UNSET_ADDRESS),
        "no_position": ~present(*POINT_COLUMNS),
        "zero_position": (col("latitude") == 0) & (col("longitude") == 0),
        "no_time": fix_age.isNull(),
        "future_fix": fix_age < 0,
        "stale_fix": fix_age > HOUR,
        "bad_speed": ~col("velocity").between(0, MAX_SPEED),
    }


def violated_rules() -> Column:
    """Return the names of the rules a state violates. A null condition is not a violation."""
    return array_compact(
        array(
            *[
                when(condition, name)
                for name, condition in _violation_conditions().items()
            ]
        )
    )


def is_valid(*ignored_rules: str) -> Column:
    """Check whether a state passes all validation rules, skipping ``ignored_rules``."""
    return all_of(
        ~condition.eqNullSafe(True)
        for name, condition in _violation_conditions().items()
        if name not in ignored_rules
    )


def quarantine_invalid_states(
    states: DataFrame, clean_path: str, quarantine_path: str, load_id: str
) -> tuple[AppendTable, AppendTable]:
    """Append distinct valid states to the clean table and quarantine the rest with ``reasons``."""
    require_paths(clean_path=clean_path, quarantine_path=quarantine_path)
    invalid_states = (
        states.filter(~is_valid()).distinct().withColumn("reasons", violated_rules())
    )
    clean_table = AppendTable(clean_path, states.schema)
    quarantine_table = AppendTable(quarantine_path, invalid_states.schema)
    clean_table.append(states.filter(is_valid()).distinct(), load_id)
    quarantine_table.append(invalid_states, load_id)
    return clean_table, quarantine_table


def find_impossible_jumps(states: DataFrame, tolerance_km: float = 10.0) -> DataFrame:
    """Find states too far from the address's previous position to be reached at ``MAX_SPEED``."""
    order_by = ["time_position", "state_id"]
    fixes = states.filter(present("time_position", *POINT_COLUMNS)).select(
        "icao24", *order_by, *POINT_COLUMNS
    )
    gap_seconds = col("time_position").cast("long") - col("previous.time_position")
    return (
        with_previous(fixes.distinct(), ["icao24"], order_by)
        .select(
            "state_id",
            "icao24",
            col("previous.state_id").alias("previous_state_id"),
            gap_seconds.alias("gap_seconds"),
            haversine_km(
                "previous.latitude", "previous.longitude", *POINT_COLUMNS
            ).alias("distance_km"),
        )
        .filter(
            col("distance_km") > tolerance_km + col("gap_seconds") * (MAX_SPEED / 1000)
        )
    )


def get_latest_states(states: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest ``limit`` distinct states by contact time, with the table's row count.

    The first pass counts rows per ``last_contact`` second to get the total and a cutoff. The second
    pass pushes the cutoff down to the scan, so only the most recent rows are deduplicated.
    """
    last_contact = col("last_contact")
    newest_first = desc_nulls_last("last_contact")
    counts_per_second = states.groupBy(last_contact).count()
    total_rows = counts_per_second.agg(F.sum("count")).scalar()
    latest_contacts = (
        counts_per_second.select(last_contact, total_rows)
        .orderBy(newest_first)
        .take(limit)
    )
    cutoff, row_count = latest_contacts[-1] if latest_contacts else (None, 0)
    recent_states = states if cutoff is None else states.filter(last_contact >= cutoff)

    output_columns = ["state_id", "icao24", "callsign", "last_contact", *POINT_COLUMNS]
    order_by = [newest_first, asc("state_id")]
    latest_states = (
        recent_states.select(*output_columns).distinct().orderBy(*order_by).limit(limit)
    )
    row_no = row_number().over(Window.orderBy(*order_by)).alias("row_no")
    return latest_states.select(
        row_no, *output_columns, lit(row_count).cast("long").alias("total_rows")
    )
