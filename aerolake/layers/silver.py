"""Silver layer: load both feeds into typed, partitioned tables, processing each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, lit, nullif, unix_seconds

from aerolake.functions.clock import LOCAL_ZONE, date_parts, local_time
from aerolake.functions.columns import present
from aerolake.layers.bronze import parse_raw_records, typed_states
from aerolake.layers.lake import COUNTRY_PARTITION_COLUMNS, MONTH_PARTITION_COLUMNS
from aerolake.operators.ranking import top_per_key
from aerolake.operators.reshape import resolve_types
from aerolake.schemas import FLAT_WEATHER, SILVER_PLANES, SILVER_WEATHER
from aerolake.scratch import checkpoint
from aerolake.sources.files import require_paths
from aerolake.sources.landing import stream_landing_zone
from aerolake.sources.runs import RunTable
from aerolake.sources.tables import rebalance_for_write
from aerolake.streaming.job import IncrementalJob

# Maps each weather table column to its source expression in a raw record.
_FIELDS = {
    "city": "name",
    "country": "sys.country",
    "lat": "coord.lat",
    "lon": "coord.lon",
    "weather": "get(weather, 0).main",
    "description": "get(weather, 0).description",
    "temp": "main.temp",
    "humidity": "main.humidity",
    "wind_speed": "wind.speed",
}

# Weather records are deduplicated by this key, keeping the first in ascending SURVIVOR_ORDER.
WEATHER_KEY = ("city", "country", "weather", "run_at")
SURVIVOR_ORDER = ("lat", "lon", "description", "temp", "humidity", "wind_speed")


def planes_table(path: str, name: str | None = None) -> RunTable:
    """Return the aircraft states table, partitioned by processing month."""
    return RunTable(path, SILVER_PLANES, MONTH_PARTITION_COLUMNS, name)


def weather_table(path: str, name: str | None = None) -> RunTable:
    """Return the weather records table, partitioned by country."""
    return RunTable(path, SILVER_WEATHER, COUNTRY_PARTITION_COLUMNS, name)


def with_processing_stamp(states: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add the run's local timestamp and its year, month and day to each row."""
    timestamp = local_time("run_at", zone)
    return states.withColumns(
        {"processed_timestamp": timestamp, **date_parts(timestamp)}
    )


def plane_rows(documents: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert aircraft documents to silver rows without filtering, deduplicating or shuffling."""
    return with_processing_stamp(typed_states(documents), zone).select(
        *SILVER_PLANES.names
    )


def flatten_weather(records: DataFrame) -> DataFrame:
    """Flatten raw records into typed silver columns, using only the first weather condition."""
    flattened = records.selectExpr(
        "run_at", *[f"{path} AS {name}" for name, path in _FIELDS.items()]
    )
    return resolve_types(flattened, FLAT_WEATHER)


def weather_rows(documents: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert weather documents to deduplicated silver rows, dropping records without measures."""
    flattened = flatten_weather(parse_raw_records(documents).filter(present("main")))
    # Partition paths cannot distinguish an empty country from null.
    flattened = flattened.withColumn("country", nullif("country", lit("")))
    deduplicated = top_per_key(flattened, WEATHER_KEY, SURVIVOR_ORDER)
    return deduplicated.withColumn("timestamp_sil", local_time("run_at", zone))


def planes_job(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    zone: str = LOCAL_ZONE,
    name: str | None = None,
) -> IncrementalJob:
    """Build a job that appends states from new aircraft files under ``source`` to ``target``.

    New partitions are added to the catalog if the table is registered as ``name``.
    """
    require_paths(source=source, target=target, progress=progress)
    states = plane_rows(stream_landing_zone(spark, source), zone)
    return IncrementalJob(states, planes_table(target, name).append, progress)


def weather_job(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    zone: str = LOCAL_ZONE,
    name: str | None = None,
) -> IncrementalJob:
    """Build a job that merges records from new weather files under ``source`` into ``target``.

    The result is the same whether a run's files arrive in one load or several. New partitions are
    added to the catalog if the table is registered as ``name``.
    """
    require_paths(source=source, target=target, progress=progress)
    table = weather_table(target, name)

    def merge_runs(documents: DataFrame, load_id: str) -> None:
        df = checkpoint(weather_rows(documents, zone))
        row_count, runs = df.agg(
            count("*"), collect_set(unix_seconds("run_at"))
        ).first()
        if not runs:
            return
        existing = table.read_runs(df.sparkSession, runs, without=load_id)
        if existing.inputFiles():
            df = top_per_key(df.unionByName(existing), WEATHER_KEY, SURVIVOR_ORDER)
        table.replace_runs(
            rebalance_for_write(df, table.partition_by, row_count), runs, load_id
        )

    return IncrementalJob(stream_landing_zone(spark, source), merge_runs, progress)
