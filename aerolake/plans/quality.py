"""Plans that run data quality checks on the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans import sql
from aerolake.quality import documents, drift, feeds, readings, states
from aerolake.scratch import new_scratch_path
from aerolake.sources.archive import Archive
from aerolake.sources.lookup import RecordedWeatherService


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every file in both feeds and quarantine invalid and duplicate files."""
    archive = Archive(spark, data_dir)
    files_df = documents.union_feeds(archive.aircraft_files, archive.weather_files)
    return documents.quarantine_files(
        files_df, new_scratch_path(spark, "quarantine"), "replay"
    )


BRONZE_QUARANTINE_SQL = """
WITH files AS (
    SELECT 'aircraft' AS feed, *, (CASE WHEN json_valid(body) THEN body END) -> '$.states' AS listed
    FROM aircraft_files
    UNION ALL
    SELECT 'weather', *, (CASE WHEN json_valid(body) THEN body END) -> '$' FROM weather_files),
counted AS (
    SELECT *, CASE WHEN json_type(listed) = 'ARRAY' THEN json_array_length(listed) END AS entries,
           row_number() OVER (PARTITION BY feed, body ORDER BY run_at, file_id) AS arrival
    FROM files)
SELECT feed, file_id,
       CASE WHEN NOT json_valid(body) THEN 'malformed' WHEN entries IS NULL THEN 'no_list'
            WHEN entries = 0 THEN 'empty' WHEN arrival > 1 THEN 'repeat' ELSE 'ok' END AS status,
       entries::BIGINT AS entries, epoch(run_at) - epoch(fetched_at) > 3600 AS late
FROM counted
"""


def weather_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the raw weather files."""
    return drift.profile_fields(Archive(spark, data_dir).weather_files)


WEATHER_SCHEMA_DRIFT_SQL = rf"""WITH {sql.RAW_WEATHER}
SELECT replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS field_path,
       CASE WHEN node.type = 'VARCHAR' THEN 'string' WHEN node.type LIKE '%INT' THEN 'integer'
            ELSE lower(node.type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT file_id) AS files,
       min(run_at) AS first_run, max(run_at) AS last_run
FROM records, LATERAL json_tree(record) node
WHERE json_type(record) = 'OBJECT' AND node.fullkey <> '$'
GROUP BY ALL
"""


def state_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split aircraft states into clean and quarantine tables, and return the quarantined rows."""
    base_path = new_scratch_path(spark, "validation")
    _, quarantine_table = states.quarantine_invalid_states(
        Archive(spark, data_dir).states,
        f"{base_path}/clean",
        f"{base_path}/quarantine",
        "replay",
    )
    return quarantine_table.read(spark).select(
        "state_id", "run_at", "icao24", "reasons"
    )


STATE_VALIDATION_SQL = f"""WITH {sql.HISTORY}
SELECT DISTINCT state_id, run_at, icao24, list_filter([
    CASE WHEN icao24 NOT SIMILAR TO '[0-9a-f]{{6}}' OR icao24 = '000000' THEN 'bad_address' END,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position' END,
    CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_position' END,
    CASE WHEN time_position IS NULL OR last_contact IS NULL THEN 'no_time' END,
    CASE WHEN time_position > last_contact THEN 'future_fix' END,
    CASE WHEN time_position::BIGINT + 3600 < last_contact THEN 'stale_fix' END,
    CASE WHEN velocity < 0 OR velocity > 500 THEN 'bad_speed' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM states WHERE len(reasons) > 0
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impossible jumps in aircraft tracks."""
    return states.find_impossible_jumps(Archive(spark, data_dir).states)


POSITION_JUMPS_SQL = f"""
WITH steps AS (
    SELECT *, lag(state_id) OVER track AS previous_state_id,
           time_position::BIGINT - lag(time_position) OVER track AS gap_seconds,
           lag(latitude) OVER track AS lat, lag(longitude) OVER track AS lon
    FROM (SELECT DISTINCT * FROM plane_states)
    WHERE time_position + latitude + longitude IS NOT NULL
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position, state_id))
SELECT state_id, icao24, previous_state_id, gap_seconds, {sql.PAIR_DISTANCE_KM} AS distance_km
FROM steps WHERE distance_km > 10 + gap_seconds / 2
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest aircraft states with the table's row count."""
    return states.get_latest_states(Archive(spark, data_dir).states)


PREVIEW_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY last_contact DESC NULLS LAST, state_id)::INT AS row_no,
       state_id, icao24, callsign, last_contact, latitude, longitude,
       (SELECT count(*) FROM plane_states) AS total_rows
FROM (SELECT DISTINCT * FROM plane_states) QUALIFY row_no <= 20
"""


def weather_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the weather feed's completeness, validity and uniqueness per day and country."""
    return readings.compute_quality_scores(Archive(spark, data_dir).readings)


WEATHER_QUALITY_SCORE_SQL = f"""WITH {sql.HISTORY},
faults AS (
    SELECT run_at, country, copies,
           city || country || description IS NULL
               OR lat + lon + temp + humidity + wind_speed IS NULL AS lacking,
           coalesce(temp NOT BETWEEN 180 AND 335 OR humidity NOT BETWEEN 0 AND 100
                    OR wind_speed NOT BETWEEN 0 AND 115, false) AS absurd,
           dt IS NOT NULL AND row_number() OVER (
               PARTITION BY city_id, dt ORDER BY run_at, reading_id) > 1 AS again
    FROM (SELECT *, count(*) AS copies FROM readings GROUP BY ALL))
SELECT run_at::DATE AS run_date, country, sum(copies)::BIGINT AS row_count, count(*) AS readings,
       count(*) FILTER (lacking) AS incomplete, count(*) FILTER (absurd) AS out_of_range,
       count(*) FILTER (again) AS redelivered,
       count(*) FILTER (NOT (lacking OR absurd OR again)) / sum(copies) AS quality_score
FROM faults GROUP BY ALL
"""


def city_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a city was missing from the weather feed."""
    return readings.find_reporting_gaps(Archive(spark, data_dir).readings)


CITY_REPORTING_GAPS_SQL = f"""WITH {sql.HISTORY},
runs AS (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS run_no FROM readings GROUP BY run_at),
missed AS (
    SELECT city_id, run_at,
           run_no - row_number() OVER (PARTITION BY city_id ORDER BY run_at) AS stretch
    FROM (SELECT city_id, min(run_at) AS first_run FROM readings GROUP BY ALL)
    JOIN runs ON run_at >= first_run
    ANTI JOIN readings USING (city_id, run_at))
SELECT city_id, min(run_at) AS first_missed, max(run_at) AS last_missed, count(*) AS missed_runs,
       max(run_at) = (SELECT max(run_at) FROM runs) AS still_open
FROM missed GROUP BY city_id, stretch
"""


def dedup_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost when weather readings are deduplicated by city name."""
    return readings.audit_deduplication_losses(Archive(spark, data_dir).readings)


DEDUP_LOSS_AUDIT_SQL = f"""WITH {sql.HISTORY}
SELECT run_at, city, country, weather, count(*) - 1 AS dropped_rows,
       count(DISTINCT city_id) AS places, min(temp) AS min_temp, max(temp) AS max_temp,
       count(DISTINCT stormy) = 2 AS storm_at_stake
FROM readings GROUP BY ALL HAVING count(*) > 1
"""


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's temperature with the median of neighbouring stations."""
    medians_df = readings.compute_neighbour_medians(Archive(spark, data_dir).readings)
    return medians_df.withColumn("suspect", readings.is_suspect())


NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""WITH {sql.HISTORY},
kept AS {sql.latest_hourly_readings("lat + lon + temp IS NOT NULL")}
SELECT own.city_id, run_at, own.temp, count(*) AS neighbours,
       list_sort(list(other.temp))[(count(*) + 1) // 2] AS median_temp,
       neighbours >= 3 AND abs(own.temp - median_temp) > 10 AS suspect
FROM kept own JOIN kept other USING (run_at)
WHERE own.city_id <> other.city_id
  AND abs(own.lat - other.lat) <= 2 AND abs(own.lon - other.lon) <= 2
GROUP BY own.city_id, run_at, own.temp
"""


def suspect_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings that deviate by over 10 kelvin from the median of three or more neighbours."""
    return (
        neighbour_temperature_check(spark, data_dir).filter("suspect").drop("suspect")
    )


SUSPECT_STATIONS_SQL = f"""
SELECT * EXCLUDE (suspect) FROM ({NEIGHBOUR_TEMPERATURE_CHECK_SQL}) WHERE suspect
"""


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly lag of both feeds against a freshness target of under one hour."""
    archive = Archive(spark, data_dir)
    return feeds.compute_freshness(archive.states, archive.readings)


FEED_FRESHNESS_SQL = f"""WITH {sql.HISTORY},
lags AS (
    SELECT 'aircraft' AS feed, run_at, epoch(run_at)::BIGINT - last_contact AS age FROM states
    UNION ALL SELECT 'weather', run_at, epoch(run_at)::BIGINT - dt FROM readings),
slots AS (
    SELECT unnest(['aircraft', 'weather']) AS feed, run_at
    FROM (SELECT unnest(generate_series(min(run_at), max(run_at), INTERVAL 1 HOUR)) AS run_at
          FROM lags))
SELECT feed, run_at, count(lags.feed) AS row_count, count(lags.feed) - count(age) AS unknown_rows,
       count(*) FILTER (age >= 3600) AS stale_rows,
       list_sort(list(age))[(count(age) + 1) // 2] AS median_lag,
       list_sort(list(age))[(99 * count(age) + 99) // 100] AS p99_lag, max(age) AS max_lag
FROM slots LEFT JOIN lags USING (feed, run_at) GROUP BY ALL
"""


def lookup_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weather lookup success rate for each city name."""
    return feeds.compute_lookup_reliability(
        RecordedWeatherService(Archive(spark, data_dir).replies).outcomes()
    )


LOOKUP_SUCCESS_RATES_SQL = f"""WITH {sql.OUTCOMES}
SELECT city AS city_query, count(*) AS calls, count(*) - count(error) AS successes,
       successes / calls AS success_rate, max(run_at) FILTER (error IS NULL) AS last_success,
       len(list_max(string_split(
           string_agg(CASE WHEN error IS NULL THEN '+' ELSE 'x' END, '' ORDER BY run_at), '+'
       ))) AS longest_failure
FROM outcomes GROUP BY city
"""
