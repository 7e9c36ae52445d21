"""Streaming jobs over weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    timestamp_seconds,
    try_divide,
    when,
)

from aerolake.analytics.readings import get_latest_hourly_readings
from aerolake.functions.clock import epoch_hour, utc_date
from aerolake.functions.weather import is_storm
from aerolake.operators.ranking import top_per_key
from aerolake.schemas import DATE, DOUBLE, TIMESTAMP, INT, LONG, STRING, struct
from aerolake.scratch import checkpoint
from aerolake.sources.tables import AppendTable
from aerolake.sources.versioned import VersionedTable, merge_aggregates
from aerolake.streaming.job import IncrementalJob


def _sliding_table(path: str) -> VersionedTable:
    key_schema = struct(date=DATE, city_id=LONG, window_start=TIMESTAMP)
    measure_schema = struct(
        readings=LONG, stormy_readings=LONG, temps=LONG, temp_sum=DOUBLE
    )
    return VersionedTable(
        path, struct(key_schema, measure_schema, max_wind=DOUBLE), "date"
    )


def sliding_weather_job(
    readings: DataFrame,
    target: str,
    progress: str,
    length: str = "6 hours",
    step: str = "2 hours",
) -> IncrementalJob:
    """Build a job that aggregates weather by city and sliding event-time window into ``target``."""
    table = _sliding_table(target)
    merge_fn = merge_aggregates(
        readings=F.sum,
        stormy_readings=F.sum,
        temps=F.sum,
        temp_sum=F.sum,
        max_wind=F.max,
    )

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        window = F.window(timestamp_seconds("dt"), length, step)
        totals = batch_df.groupBy("city_id", window["start"].alias("window_start")).agg(
            count("*").alias("readings"),
            count_if(is_storm()).alias("stormy_readings"),
            count("temp").alias("temps"),
            F.sum("temp").alias("temp_sum"),
            F.max("wind_speed").alias("max_wind"),
        )
        table.merge(
            totals.withColumn("date", utc_date("window_start")), load_id, merge_fn
        )

    source = readings.select("city_id", "dt", "description", "temp", "wind_speed")
    return IncrementalJob(source, merge_batch, progress)


def read_sliding_weather(spark: SparkSession, target: str) -> DataFrame:
    """Read the current output of :func:`sliding_weather_job`."""
    mean_temp = try_divide("temp_sum", "temps").alias("mean_temp")
    totals = _sliding_table(target).read(spark)
    return totals.select(
        "city_id", "window_start", "readings", "stormy_readings", mean_temp, "max_wind"
    )


def storm_events_table(path: str) -> AppendTable:
    """Return the table of storm ``begin`` and ``end`` events per city."""
    schema = struct(
        city_id=LONG,
        run_at=TIMESTAMP,
        event=STRING,
        description=STRING,
        storm_hours=INT,
    )
    return AppendTable(path, schema)


def storm_events_job(readings: DataFrame, target: str, progress: str) -> IncrementalJob:
    """Build a job that appends an event to ``target`` whenever a storm begins or ends in a city.

    Runs must arrive complete and in order. The only state is the set of active storms, which is
    stored in a table alongside ``target``; cities without an active storm have no row in it.
    """
    target_table = storm_events_table(target)
    state_table = VersionedTable(
        f"{target.rstrip('/')}_ongoing", struct(city_id=LONG, run_at=TIMESTAMP)
    )

    def update_active_storms(active_storms: DataFrame, events: DataFrame) -> DataFrame:
        begin_events = active_storms.withColumn("event", lit("begin"))
        history = events.unionByName(begin_events, allowMissingColumns=True)
        return top_per_key(history, ["city_id"], [desc("run_at")]).filter(
            "event = 'begin'"
        )

    def write_events(batch_df: DataFrame, load_id: str) -> None:
        spark = batch_df.sparkSession
        # State is committed last, so a retry either starts from the same state or is a no-op.
        if not state_table.has_applied(spark, load_id):
            events = checkpoint(_detect_storm_events(batch_df, state_table.read(spark)))
            target_table.append(events, load_id)
            state_table.merge(events, load_id, update_active_storms)

    source = readings.select("reading_id", "city_id", "run_at", "dt", "description")
    return IncrementalJob(source, write_events, progress)


def _detect_storm_events(readings: DataFrame, active_storms: DataFrame) -> DataFrame:
    """Detect storm events in ``readings``, given the city and start run of already active storms."""
    window = Window.partitionBy("city_id").orderBy("run_at")
    is_stormy = col("stormy")
    hour = epoch_hour("run_at")
    hourly_readings = get_latest_hourly_readings(readings, "description").select(
        "city_id", "run_at", "description", is_storm().alias("stormy")
    )
    return (
        hourly_readings.unionByName(
            active_storms.withColumn("stormy", lit(True)), allowMissingColumns=True
        )
        .withColumn("was_stormy", lag(is_stormy, 1, False).over(window))
        .filter(is_stormy != col("was_stormy"))
        .select(
            "city_id",
            "run_at",
            when(is_stormy, "begin").otherwise("end").alias("event"),
            "description",
            when(~is_stormy, hour - lag(hour).over(window))
            .cast("int")
            .alias("storm_hours"),
        )
        # Drop begin events emitted by earlier batches; only those have a null description.
        .filter(col("description").isNotNull())
    )
