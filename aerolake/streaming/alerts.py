"""Streaming alerts from joining aircraft states with weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col

from aerolake.analytics.traffic import airborne
from aerolake.functions.clock import utc_date
from aerolake.functions.columns import present
from aerolake.functions.weather import is_storm
from aerolake.operators.spatial import POINT_COLUMNS, SITE_COLUMNS, radius_join
from aerolake.schemas import DOUBLE, TIMESTAMP, LONG, STRING, struct
from aerolake.scratch import checkpoint, materialize
from aerolake.sources.tables import LOAD_ID, AppendTable, build_date_filter
from aerolake.streaming.job import IncrementalJob

ALERT_RADIUS_KM = 50.0

_AIRCRAFT_COLUMNS = ("state_id", "icao24", *POINT_COLUMNS)
_STORM_COLUMNS = ("reading_id", "city", "description", *SITE_COLUMNS)


def alerts_table(path: str) -> AppendTable:
    """Return the alerts table, with one row per airborne state and nearby storm reading."""
    id_schema = struct(state_id=LONG, reading_id=LONG, run_at=TIMESTAMP, icao24=STRING)
    return AppendTable(
        path, struct(id_schema, city=STRING, description=STRING, distance_km=DOUBLE)
    )


def storm_alerts_job(
    states: DataFrame,
    readings: DataFrame,
    target: str,
    progress: str,
    radius_km: float = ALERT_RADIUS_KM,
) -> IncrementalJob:
    """Build a job that appends an alert for each airborne state within ``radius_km`` of a storm.

    Rows are matched within the same run. Each alert is emitted once, by the batch containing the
    later of its two rows, so either feed may lag by any amount. Rows are buffered in a state table
    alongside ``target``, from which each batch reads only the affected dates.

    Spark's stream-stream join would also work, but it can neither split a skewed grid cell across
    tasks nor deduplicate before the shuffle, and it needs a state store lookup for every pair.
    """
    airborne_states = states.filter(airborne() & present(*POINT_COLUMNS)).select(
        "run_at", *_AIRCRAFT_COLUMNS
    )
    storms = readings.filter(is_storm() & present(*SITE_COLUMNS)).select(
        "run_at", *_STORM_COLUMNS
    )
    combined = airborne_states.unionByName(storms, allowMissingColumns=True)
    combined = combined.withColumn("run_date", utc_date("run_at"))
    target_table = alerts_table(target)
    buffer_table = AppendTable(
        f"{target.rstrip('/')}_waiting", combined.schema, ["run_date"]
    )

    def write_alerts(batch_df: DataFrame, load_id: str) -> None:
        buffer_table.append(batch_df.distinct(), load_id)
        buffered = buffer_table.read_loads(batch_df.sparkSession)
        is_new = col(LOAD_ID) == load_id
        affected_runs = materialize(
            buffered.filter(is_new).select("run_date", "run_at").distinct()
        )
        candidates = checkpoint(
            buffered.filter(build_date_filter(affected_runs, "run_date"))
            .join(affected_runs, "run_at", "semi")
            .groupBy(*combined.columns)
            .agg(bool_and(is_new).alias("new"))
        )
        pairs = radius_join(
            candidates.select(
                "run_at", *_AIRCRAFT_COLUMNS, col("new").alias("new_aircraft")
            ),
            candidates.select("run_at", *_STORM_COLUMNS, col("new").alias("new_storm")),
            radius_km,
            by=["run_at"],
        )
        target_table.append(pairs.filter("new_aircraft OR new_storm"), load_id)

    return IncrementalJob(combined, write_alerts, progress)
