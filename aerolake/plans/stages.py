"""Plans that expose individual pipeline stages, for tracing where a row was changed or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from aerolake.layers import bronze, silver
from aerolake.layers.enriched import find_nearest_matches
from aerolake.plans import sql
from aerolake.plans.replay import (
    build_archive_matches,
    write_city_list_file,
    land_and_read_documents,
)
from aerolake.quality.stages import (
    count_rows_by_stage,
    audit_storm_descriptions,
    count_cast_failures,
)
from aerolake.schemas import AIRCRAFT_STATE
from aerolake.scratch import checkpoint, new_scratch_path
from aerolake.sources.archive import Archive
from aerolake.sources.files import make_folder
from aerolake.sources.landing import read_landing_zone
from aerolake.sources.lookup import RecordedWeatherService, read_city_list


def scan_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cities to fetch from the city list text file."""
    return read_city_list(spark, write_city_list_file(Archive(spark, data_dir)))


SCAN_KEY_LIST_SQL = f"WITH {sql.CITIES} SELECT city FROM cities"


def sink_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest weather for the listed cities and return the raw documents written to bronze."""
    archive = Archive(spark, data_dir)
    landing_path = new_scratch_path(spark, "landing")
    make_folder(spark, landing_path)
    bronze.ingest_weather(
        spark,
        write_city_list_file(archive),
        landing_path,
        RecordedWeatherService(archive.replies),
    )
    return read_landing_zone(spark, landing_path)


SINK_RAW_JSON_SQL = f"""WITH {sql.CALLS}
SELECT run_at, '[' || payload || ']' AS body FROM calls WHERE error IS NULL
"""


def scan_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot time and state count of each aircraft document in the landing zone."""
    snapshots = bronze.parse_snapshots(
        land_and_read_documents(Archive(spark, data_dir).aircraft_files)
    )
    return snapshots.select("run_at", "time", array_size("states").alias("states"))


SCAN_JSON_DOCUMENTS_SQL = f"""
SELECT timezone('UTC', run_at) AS run_at, {sql.try_cast("document ->> '$.time'", "bigint")} AS time,
       CASE WHEN json_type(document, '$.states') = 'ARRAY'
            THEN json_array_length(document, '$.states')::INT END AS states
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM aircraft_files)
"""


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather record in the landing zone with its position in the JSON array."""
    records = bronze.parse_weather_records(
        land_and_read_documents(Archive(spark, data_dir).weather_files)
    )
    return records.select("run_at", "record_no", "id", "name", "dt", "timezone")


SCAN_JSON_ARRAY_SQL = f"""WITH {sql.RAW_WEATHER}
SELECT run_at, record_no, {sql.try_cast("record ->> '$.id'", "bigint")} AS id,
       record ->> '$.name' AS name, {sql.try_cast("record ->> '$.dt'", "bigint")} AS dt,
       {sql.try_cast("record ->> '$.timezone'", "bigint")} AS timezone
FROM records
"""


def array_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each aircraft state into typed columns, keeping a reference to its source file."""
    return bronze.typed_states(
        Archive(spark, data_dir).aircraft_files.drop("fetched_at")
    )


ARRAY_TO_COLUMNS_SQL = f"WITH {sql.RAW_STATES} SELECT * FROM typed_states"


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null raw values and cast failures for each state column."""
    return count_cast_failures(
        bronze.raw_states(Archive(spark, data_dir).aircraft_files)
    )


LENIENT_CAST_SQL = f"WITH {sql.RAW_STATES} " + " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, count(given) AS sent,
               sent - count({sql.try_cast("given", field.dataType.simpleString())}) AS unreadable
        FROM (SELECT state ->> '$[{index}]' AS given FROM raw_states)"""
    for index, field in enumerate(AIRCRAFT_STATE)
)


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened weather records, before silver filtering and deduplication."""
    return silver.flatten_weather(
        bronze.parse_raw_records(Archive(spark, data_dir).weather_files)
    )


FLATTEN_WEATHER_SQL = f"WITH {sql.RAW_WEATHER} SELECT * EXCLUDE (main) FROM flat"


def is_storm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag storm descriptions, and near misses that differ only in case or whitespace."""
    return audit_storm_descriptions(Archive(spark, data_dir).readings)


IS_STORM_SQL = f"""WITH {sql.HISTORY}
SELECT description, count(*) AS readings, stormy,
       NOT stormy AND {sql.IS_STORMY.replace("description", "lower(trim(description))")} AS near_miss
FROM readings GROUP BY description, stormy
"""


def nearest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and reading IDs of each nearest-neighbour match, without writing a table."""
    matches = build_archive_matches(spark, data_dir, [])
    return matches.select("run_at", "icao24", "state_id", "reading_id", "distance_km")


NEAREST_JOIN_SQL = f"""WITH {sql.MATCHES}
SELECT run_at, icao24, state_id, reading_id, distance_km FROM matches
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage, from the raw files to the matches."""
    archive = Archive(spark, data_dir)
    planes = checkpoint(silver.plane_rows(archive.aircraft_files))
    weather = checkpoint(silver.weather_rows(archive.weather_files))
    return count_rows_by_stage(
        {
            "aircraft files": archive.aircraft_files,
            "aircraft states": planes,
            "weather files": archive.weather_files,
            "weather records": bronze.parse_raw_records(archive.weather_files),
            "weather rows": weather,
            "matches": find_nearest_matches(planes, weather),
        }
    )


ROW_COUNT_SQL = f"""WITH {sql.RAW_STATES}, {sql.RAW_WEATHER}
SELECT 'aircraft files' AS stage, count(*) AS row_count FROM aircraft_files
UNION ALL SELECT 'aircraft states', count(*) FROM typed_states
UNION ALL SELECT 'weather files', count(*) FROM weather_files
UNION ALL SELECT 'weather records', count(*) FROM records
UNION ALL SELECT 'weather rows', count(*) FROM survivors
UNION ALL SELECT 'matches', count(DISTINCT (run_at, icao24))
FROM typed_states JOIN survivors USING (run_at) WHERE {sql.IN_BOX}
"""
