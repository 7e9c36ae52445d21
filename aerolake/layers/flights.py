"""Status of each scheduled flight, updated incrementally as position reports arrive.

Each row holds a flight's plan and the time of its latest airborne report. The few ground reports
are logged in a separate table, because a late airborne report can change which one is the landing.
Each batch updates only the flights it references, and batches can be applied in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    lit,
    try_element_at,
    try_subtract,
    when,
)

from aerolake.analytics.readings import observations
from aerolake.functions.clock import HOUR
from aerolake.functions.columns import present
from aerolake.operators.joins import balanced_join
from aerolake.operators.ranking import top_per_key
from aerolake.operators.spatial import POINT_COLUMNS, SITE_COLUMNS, pair_distance_km
from aerolake.schemas import DOUBLE, BOOLEAN, FLOAT, INT, LONG, STRING, struct
from aerolake.scratch import checkpoint
from aerolake.sources.tables import AppendTable
from aerolake.sources.versioned import VersionedTable

_FLIGHT_KEY_SCHEMA = struct(flight_id=LONG)
_FACTS_SCHEMA = struct(
    planned=BOOLEAN,
    planned_arrival=LONG,
    lat=DOUBLE,
    lon=DOUBLE,
    destination_weather=STRING,
    last_airborne=INT,
)
_GROUND_REPORT_SCHEMA = struct(
    _FLIGHT_KEY_SCHEMA, time_position=INT, fix_id=LONG, latitude=FLOAT, longitude=FLOAT
)


@dataclass(frozen=True)
class FlightStatusTable:
    """Flight status table at ``path``, with thresholds for diverted and late landings."""

    path: str
    diverted_km: float = 30.0
    late_seconds: int = 900
    max_weather_age: int = 2 * HOUR

    def add_plans(self, plans: DataFrame, readings: DataFrame, batch_id: str) -> None:
        """Upsert flights that have no plan yet, with their destination and its weather."""
        valid_waypoints = F.filter(
            "waypoints",
            lambda point: point["lat"].isNotNull() & point["lon"].isNotNull(),
        )
        destination = try_element_at(valid_waypoints, lit(-1))
        planned_flights = plans.select(
            "flight_id",
            lit(True).alias("planned"),
            "planned_arrival",
            *[destination[axis].alias(axis) for axis in SITE_COLUMNS],
        )
        changes = planned_flights.join(
            self._destination_weather(plans, readings), "flight_id", "left"
        )
        self._flights.merge(changes, batch_id, self._revise)

    def add_reports(self, tracks: DataFrame, batch_id: str) -> None:
        """Upsert the flights reported in ``tracks``. Replaying a batch is a no-op."""
        if self._flights.has_applied(tracks.sparkSession, batch_id):
            return
        reports = tracks.filter(
            present("flight_id", "time_position", "on_ground", *POINT_COLUMNS)
        )
        self._ground_reports.append(reports.filter("on_ground"), batch_id)
        last_airborne = F.max(when(~col("on_ground"), col("time_position")))
        changes = reports.groupBy("flight_id").agg(last_airborne.alias("last_airborne"))
        self._flights.merge(changes, batch_id, self._revise)

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Return each flight's ``outcome``, ``delay_seconds`` and ``destination_weather``."""
        columns = ["flight_id", "outcome", "delay_seconds", "destination_weather"]
        return self._flights.read(spark).select(*columns)

    @property
    def _flights(self) -> VersionedTable:
        schema = struct(
            _FLIGHT_KEY_SCHEMA, _FACTS_SCHEMA, outcome=STRING, delay_seconds=LONG
        )
        return VersionedTable(self.path, schema, key=_FLIGHT_KEY_SCHEMA.names)

    @property
    def _ground_reports(self) -> AppendTable:
        return AppendTable(f"{self.path.rstrip('/')}_ground", _GROUND_REPORT_SCHEMA)

    def _revise(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        """Recompute outcomes; a landing is the first ground report after the last airborne one."""
        grouped = existing.unionByName(changes, allowMissingColumns=True).groupBy(
            "flight_id"
        )
        flights = checkpoint(
            grouped.agg(*[F.max(name).alias(name) for name in _FACTS_SCHEMA.names])
        )
        ground_reports = self._ground_reports.read(changes.sparkSession)
        ground_reports = ground_reports.join(
            flights.select("flight_id", "last_airborne"), "flight_id"
        )
        landing_candidates = ground_reports.filter(
            col("time_position") > col("last_airborne")
        )
        landings = top_per_key(
            landing_candidates, ["flight_id"], ["time_position", "fix_id"]
        )
        delay = try_subtract(col("time_position").cast("long"), "planned_arrival")
        outcome = (
            when(col("planned").isNull(), "unplanned")
            .when(col("last_airborne").isNull(), "not_flown")
            .when(col("time_position").isNull(), "open")
            .when(pair_distance_km() > self.diverted_km, "diverted")
            .when(delay > self.late_seconds, "late")
            .otherwise("arrived")
        )
        with_landings = flights.join(
            landings.drop("last_airborne"), "flight_id", "left"
        )
        return with_landings.withColumns({"outcome": outcome, "delay_seconds": delay})

    def _destination_weather(self, plans: DataFrame, readings: DataFrame) -> DataFrame:
        """Find the weather as of each planned arrival, in its time bucket or the previous one."""
        bucket_seconds = self.max_weather_age
        weather = observations(readings).select("city_id", "dt", "description")
        weather = checkpoint(
            weather.withColumn("period", floor(col("dt") / bucket_seconds))
        )
        arrival_bucket = floor(col("planned_arrival") / bucket_seconds)
        arrivals = plans.filter(present("planned_arrival")).select(
            "flight_id",
            "planned_arrival",
            col("to_city_id").alias("city_id"),
            explode(array(arrival_bucket - 1, arrival_bucket)).alias("period"),
        )
        pairs = balanced_join(arrivals, weather, ["city_id", "period"])
        recent = pairs.filter(
            (col("planned_arrival") - col("dt")).between(0, bucket_seconds)
        )
        latest = top_per_key(recent, ["flight_id"], [desc("dt")])
        return latest.select(
            "flight_id", col("description").alias("destination_weather")
        )
