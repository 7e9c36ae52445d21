"""Plans that load the three silver tables, including across job restarts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from aerolake.functions.clock import date_parts, local_time
from aerolake.layers import enriched, silver
from aerolake.layers.lake import (
    COUNTRY_PARTITION_COLUMNS,
    MONTH_PARTITION_COLUMNS,
    PLANES,
    WEATHER,
)
from aerolake.plans import sql
from aerolake.plans.replay import deliver, create_empty_lake, midpoint_split_filters
from aerolake.schemas import PLANE_STATES, WEATHER_READINGS
from aerolake.scratch import new_scratch_path
from aerolake.sources.archive import Archive
from aerolake.sources.catalog import register_folder
from aerolake.sources.landing import land
from aerolake.sources.tables import AppendTable, append_parquet, rebalance_for_write

_RESTART_AT = datetime(2025, 12, 31, 20, tzinfo=timezone.utc)


def _job_folders(spark: SparkSession) -> tuple[str, str, str]:
    base_path = new_scratch_path(spark, "replay")
    return f"{base_path}/source", f"{base_path}/target", f"{base_path}/progress"


def silver_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed aircraft files into the typed states table."""
    source, target, checkpoint = _job_folders(spark)
    land(Archive(spark, data_dir).aircraft_files, source)
    silver.planes_job(spark, source, target, checkpoint).run()
    return silver.planes_table(target).read(spark).drop("run_at")


SILVER_PLANES_SQL = f"""WITH {sql.RAW_STATES}
SELECT {sql.STATE_COLUMNS}, {sql.LOCAL_RUN_TIME} AS processed_timestamp,
       year(processed_timestamp)::INT AS year, month(processed_timestamp)::INT AS month,
       day(processed_timestamp)::INT AS day
FROM typed_states
"""


def silver_planes_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = _RESTART_AT
) -> DataFrame:
    """Load aircraft files across a restart and a run with no new data, and count stored rows."""
    source, target, checkpoint = _job_folders(spark)
    documents_df = Archive(spark, data_dir).aircraft_files
    before_restart = col("run_at") < restart_at
    land(documents_df.filter(before_restart), source)
    job = silver.planes_job(spark, source, target, checkpoint)
    job.run()
    land(documents_df.filter(~before_restart), source)
    job.run()
    job.run()
    grouped = silver.planes_table(target).read(spark).groupBy("run_at", "year", "month")
    return grouped.agg(
        count("*").alias("states"), count_distinct("icao24").alias("aircraft")
    )


SILVER_PLANES_RESTART_SQL = f"""WITH {sql.RAW_STATES}
SELECT run_at, year({sql.LOCAL_RUN_TIME})::INT AS year, month({sql.LOCAL_RUN_TIME})::INT AS month,
       count(*) AS states, count(DISTINCT icao24) AS aircraft
FROM typed_states GROUP BY ALL
"""


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed weather files into the flattened, deduplicated weather table."""
    source, target, checkpoint = _job_folders(spark)
    land(Archive(spark, data_dir).weather_files, source)
    silver.weather_job(spark, source, target, checkpoint).run()
    return silver.weather_table(target).read(spark).drop("run_at")


SILVER_WEATHER_SQL = f"""WITH {sql.RAW_WEATHER}
SELECT * EXCLUDE (run_at), {sql.LOCAL_RUN_TIME} AS timestamp_sil FROM survivors
"""


def silver_weather_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run's first weather file, restart to load the rest, and return the stored keys."""
    source, target, checkpoint = _job_folders(spark)
    documents_df = Archive(spark, data_dir).weather_files
    first_files_df = documents_df.groupBy("run_at").agg(
        F.min("file_id").alias("file_id")
    )
    for join_type in ("semi", "anti"):
        land(documents_df.join(first_files_df, "file_id", join_type), source)
        silver.weather_job(spark, source, target, checkpoint).run()
    return (
        silver.weather_table(target)
        .read(spark)
        .select("run_at", "city", "country", "weather")
    )


SILVER_WEATHER_RESTART_SQL = f"""WITH {sql.RAW_WEATHER}
SELECT run_at, city, country, weather FROM survivors
"""


def silver_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per aircraft and run, enriched with its nearest weather station."""
    archive = Archive(spark, data_dir)
    _, target, checkpoint = _job_folders(spark)
    planes_table = AppendTable(archive.path("plane_states"), PLANE_STATES)
    weather_table = AppendTable(archive.path("weather_readings"), WEATHER_READINGS)
    enriched.enrichment_job(
        spark, planes_table, weather_table, target, checkpoint
    ).run()
    return enriched.enriched_table(
        target, PLANE_STATES.names + WEATHER_READINGS.names
    ).read(spark)


SILVER_ENRICHED_SQL = f"""WITH {sql.MATCHES}
SELECT run_at, state_id, {sql.STATE_COLUMNS}, {sql.LOCAL_RUN_TIME} AS processed_timestamp,
       year(run_at)::INT AS year, month(run_at)::INT AS month, day({sql.LOCAL_RUN_TIME})::INT AS day,
       run_at::DATE AS processing_date, reading_id, city, country, lat, lon, weather, description,
       temp, humidity, wind_speed, {sql.LOCAL_RUN_TIME} AS timestamp_sil, distance_km, 1 AS rank
FROM matches
"""


def incremental_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich runs incrementally across a job restart and return a per-run report."""
    archive = Archive(spark, data_dir)
    source, target, checkpoint = _job_folders(spark)
    for batch_filter in midpoint_split_filters(archive.readings):
        planes_table = deliver(archive.states.filter(batch_filter), f"{source}/planes")
        weather_table = deliver(
            archive.readings.filter(batch_filter), f"{source}/weather"
        )
        enriched.enrichment_job(
            spark, planes_table, weather_table, target, checkpoint
        ).run()
    return enriched.build_run_report(spark, target)


INCREMENTAL_ENRICH_SQL = f"""WITH {sql.MATCHES}
SELECT run_at, count(state_id) AS plane_rows, count(reading_id) AS weather_rows,
       count(distance_km) AS enriched_rows, sum(distance_km) AS total_km,
       plane_rows = 0 OR weather_rows = 0 AS skipped
FROM (SELECT run_at, state_id FROM states
      UNION ALL BY NAME SELECT run_at, reading_id FROM readings
      UNION ALL BY NAME SELECT run_at, distance_km FROM matches)
GROUP BY run_at
"""


def register_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds as partitioned Parquet, register the tables, and list their partitions."""
    archive = Archive(spark, data_dir)
    lake = create_empty_lake(spark)

    def publish_and_summarize(
        name: str, df: DataFrame, partition_by: tuple[str, ...]
    ) -> DataFrame:
        append_parquet(df, lake.silver(name), partition_by)
        register_folder(
            spark, lake.name(name), lake.silver(name), df.schema, partition_by
        )
        return (
            lake.read(name)
            .groupBy(lit(name).alias("table_name"), *partition_by)
            .agg(
                count("*").alias("row_count"),
                F.min("run_at").alias("first_run"),
                F.max("run_at").alias("last_run"),
            )
        )

    states_df = archive.states.withColumns(date_parts(local_time("run_at")))
    readings_df = rebalance_for_write(archive.readings, COUNTRY_PARTITION_COLUMNS)
    return (
        publish_and_summarize(PLANES, states_df, MONTH_PARTITION_COLUMNS)
        .unionByName(
            publish_and_summarize(WEATHER, readings_df, COUNTRY_PARTITION_COLUMNS),
            allowMissingColumns=True,
        )
        .select(
            "table_name",
            "year",
            "month",
            "country",
            "row_count",
            "first_run",
            "last_run",
        )
    )


REGISTER_SILVER_TABLES_SQL = f"""WITH {sql.HISTORY}
SELECT table_name, year, month, country, count(*) AS row_count,
       min(run_at) AS first_run, max(run_at) AS last_run
FROM (SELECT 'planes_data' AS table_name, run_at,
             year({sql.LOCAL_RUN_TIME})::INT AS year, month({sql.LOCAL_RUN_TIME})::INT AS month
      FROM states
      UNION ALL BY NAME
      SELECT 'weather_data' AS table_name, run_at, nullif(country, '') AS country FROM readings)
GROUP BY ALL
"""
