"""Bronze layer plans that fetch, land and read raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.layers import bronze
from aerolake.operators.reshape import array_to_columns
from aerolake.plans import sql
from aerolake.plans.replay import (
    write_city_list_file,
    make_unique_name,
    land_and_read_documents,
)
from aerolake.schemas import AIRCRAFT_STATE
from aerolake.scratch import new_scratch_path
from aerolake.sources.archive import Archive
from aerolake.sources.lookup import RecordedWeatherService, parse_city_lines


def bronze_aircraft_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land aircraft snapshots unchanged and report document counts and sizes per run timestamp."""
    return bronze.summarize_landed_documents(
        land_and_read_documents(Archive(spark, data_dir).aircraft_files)
    )


BRONZE_AIRCRAFT_LANDING_SQL = """
SELECT strftime(timezone('UTC', run_at), '%Y%m%d_%H%M%S') AS landed_stamp, count(*) AS documents,
       sum(strlen(body))::BIGINT AS body_bytes, max(strlen(body)) AS largest_bytes
FROM aircraft_files GROUP BY ALL
"""


def bronze_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch weather for the listed cities per recorded run, land successful responses and count calls."""
    archive = Archive(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    service = RecordedWeatherService(archive.replies)
    return bronze.ingest_weather(
        spark, write_city_list_file(archive), landing_dir, service
    )


BRONZE_WEATHER_INGEST_SQL = f"""WITH {sql.CALLS}
SELECT run_at, count(payload) AS successful_calls, count(error) AS failed_calls,
       CASE WHEN count(payload) > 0 THEN {sql.RUN_STAMP} END AS landed_stamp
FROM runs LEFT JOIN calls USING (run_at) GROUP BY run_at
"""


def weather_lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each call's payload or error type so that failed lookups can be retried."""
    archive = Archive(spark, data_dir)
    output_dir = new_scratch_path(spark, "lookup")
    cities = parse_city_lines(archive.city_lines, "line_text")
    results = RecordedWeatherService(archive.replies).look_up(cities)
    successes, failures = bronze.store_lookup_results(
        results, f"{output_dir}/successes", f"{output_dir}/failures", "replay"
    )
    return successes.read(spark).unionByName(
        failures.read(spark), allowMissingColumns=True
    )


WEATHER_LOOKUP_RESULTS_SQL = f"WITH {sql.CALLS} SELECT * FROM calls"


def bronze_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register raw weather records as a view and extract the fields that the silver layer drops."""
    view_name = make_unique_name("raw_weather")
    bronze.register_weather_records(Archive(spark, data_dir).weather_files, view_name)
    return bronze.extract_weather_details(spark.table(view_name))


BRONZE_WEATHER_TABLE_SQL = f"""WITH {sql.RAW_WEATHER},
details AS (
    SELECT file_id, record_no, {sql.try_cast("record ->> '$.id'", "bigint")} AS city_id,
           record ->> '$.name' AS city,
           CASE WHEN json_type(record, '$.weather') = 'ARRAY' THEN list_transform(
               json_extract(record, '$.weather[*]'), lambda entry: entry ->> '$.description')
           END AS conditions,
           {sql.try_cast("measures ->> '$.feels_like'", "double")} AS feels_like,
           {sql.try_cast("measures ->> '$.pressure'", "bigint")} AS pressure,
           {sql.try_cast("record ->> '$.wind.gust'", "double")} AS wind_gust,
           {sql.try_cast("record ->> '$.clouds.all'", "bigint")} AS clouds,
           {sql.try_cast("record ->> '$.rain.1h'", "double")} AS rain_1h,
           {sql.try_cast("record ->> '$.visibility'", "bigint")} AS visibility,
           {sql.try_cast("record ->> '$.dt'", "bigint")} AS dt,
           {sql.try_cast("record ->> '$.sys.sunrise'", "bigint")} AS sunrise,
           {sql.try_cast("record ->> '$.sys.sunset'", "bigint")} AS sunset
    FROM records)
SELECT * EXCLUDE (sunrise, sunset),
       CASE WHEN sunrise IS NOT NULL AND sunset IS NOT NULL
            THEN sunrise <= dt AND dt < sunset END AS daylight
FROM details
"""


def unwrap_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert aircraft states from choice structs (one field per type) to typed columns."""
    tagged_states = Archive(spark, data_dir).tagged_states.select(
        "record_id", "state_data"
    )
    return array_to_columns(tagged_states, "state_data", AIRCRAFT_STATE)


UNWRAP_CHOICE_SQL = f"""
SELECT record_id, {sql.cast_state_columns(lambda index: f"texts[{index + 1}]")}
FROM (SELECT record_id, list_transform(state_data, lambda v: coalesce(
          v['string'], v['int']::VARCHAR, v['double']::VARCHAR, v['boolean']::VARCHAR)) AS texts
      FROM tagged_states)
"""
