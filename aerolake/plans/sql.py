"""Shared SQL fragments for the plans' DuckDB queries. They expect a view per archive table."""

from __future__ import annotations

from collections.abc import Callable

from aerolake.schemas import AIRCRAFT_STATE

IS_STORMY = "coalesce(description IN ('moderate rain', 'heavy intensity rain', 'very heavy rain'), false)"
WORST_RAIN = """CASE WHEN bool_or(description = 'very heavy rain') THEN 'very heavy rain'
    WHEN bool_or(description = 'heavy intensity rain') THEN 'heavy intensity rain'
    ELSE 'moderate rain' END"""
IN_BOX = "abs(lat - latitude::DOUBLE) <= 2 AND abs(lon - longitude::DOUBLE) <= 2"
LOCAL_RUN_TIME = "(run_at + INTERVAL 330 MINUTE)"
RUN_STAMP = "strftime(run_at, '%Y%m%d_%H%M%S')"
STATE_COLUMNS = ", ".join(AIRCRAFT_STATE.names)


def km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the great-circle (haversine) distance in kilometres."""
    return f"""(12742 * asin(sqrt(least(1,
        sin(radians({lat2}::DOUBLE - {lat1}::DOUBLE) / 2) ** 2
        + cos(radians({lat1}::DOUBLE)) * cos(radians({lat2}::DOUBLE))
        * sin(radians({lon2}::DOUBLE - {lon1}::DOUBLE) / 2) ** 2))))"""


def date_of(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + floor({epoch_seconds} / 86400)::INT)"


def latest_hourly_readings(condition: str = "true") -> str:
    """Return a subquery for the latest reading that meets ``condition``, per city and run."""
    return f"""(SELECT * FROM readings WHERE {condition} QUALIFY row_number() OVER (
        PARTITION BY city_id, run_at ORDER BY dt DESC NULLS LAST, reading_id DESC) = 1)"""


def try_cast(expr: str, data_type: str) -> str:
    """Return SQL that casts string ``expr`` to Spark type ``data_type``, or to null if invalid."""
    if data_type == "string":
        return f"({expr})"
    if data_type == "boolean":
        return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type in ("int", "bigint"):
        return f"try_cast(trunc(try_cast({expr} AS DECIMAL(38, 15))) AS {data_type})"
    return f"CASE WHEN isfinite(try_cast({expr} AS {data_type})) THEN try_cast({expr} AS {data_type}) END"


def cast_state_columns(expr_at: Callable[[int], str]) -> str:
    """Return SQL that casts the 17 state columns, given the string expression for each index."""
    return ",\n".join(
        f"{try_cast(expr_at(index), field.dataType.simpleString())} AS {field.name}"
        for index, field in enumerate(AIRCRAFT_STATE)
    )


PAIR_DISTANCE_KM = km("latitude", "longitude", "lat", "lon")

# CTEs for the typed history tables, with run_at as a timezone-naive UTC timestamp.
HISTORY = f"""
states AS (SELECT * REPLACE (timezone('UTC', run_at) AS run_at) FROM plane_states),
readings AS (
    SELECT * REPLACE (timezone('UTC', run_at) AS run_at), {IS_STORMY} AS stormy FROM weather_readings)
"""

PAIRS = f"""{HISTORY},
pairs AS (
    SELECT *, {PAIR_DISTANCE_KM} AS distance_km FROM states JOIN readings USING (run_at) WHERE {IN_BOX})
"""

MATCHES = f"""{PAIRS},
matches AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (
        PARTITION BY run_at, icao24 ORDER BY distance_km, reading_id, state_id) = 1)
"""

NEAREST_PER_STATE = f"""{PAIRS},
closest AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY distance_km, reading_id) = 1)
"""

RAW_STATES = f"""
raw_states AS (
    SELECT file_id, timezone('UTC', run_at) AS run_at,
           unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.states[*]')) AS state
    FROM aircraft_files),
typed_states AS (
    SELECT file_id, run_at, {cast_state_columns(lambda index: f"state ->> '$[{index}]'")} FROM raw_states)
"""

RAW_WEATHER = f"""
lists AS (
    SELECT file_id, timezone('UTC', run_at) AS run_at,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS entries
    FROM weather_files),
records AS (
    SELECT *, record ->> '$.main' AS main,
           CASE WHEN json_valid(main) THEN main::JSON END AS measures
    FROM (SELECT file_id, run_at, unnest(entries) AS record,
                 (generate_subscripts(entries, 1) - 1)::INT AS record_no
          FROM lists)),
flat AS (
    SELECT run_at, record ->> '$.name' AS city, record ->> '$.sys.country' AS country,
           {try_cast("record ->> '$.coord.lat'", "double")} AS lat,
           {try_cast("record ->> '$.coord.lon'", "double")} AS lon,
           record ->> '$.weather[0].main' AS weather,
           record ->> '$.weather[0].description' AS description,
           {try_cast("measures ->> '$.temp'", "double")} AS temp,
           {try_cast("measures ->> '$.humidity'", "bigint")} AS humidity,
           {try_cast("record ->> '$.wind.speed'", "double")} AS wind_speed,
           main
    FROM records),
survivors AS (
    SELECT * EXCLUDE (main) FROM (SELECT * REPLACE (nullif(country, '') AS country) FROM flat)
    WHERE main IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_at, city, country, weather
        ORDER BY lat, lon, description, temp, humidity, wind_speed) = 1)
"""

OUTCOMES = """
outcomes AS (
    SELECT timezone('UTC', run_at) AS run_at, city_query AS city, body, reply_id,
           CASE WHEN http_status IS NULL OR elapsed_ms IS NULL THEN 'no_reply'
                WHEN elapsed_ms > 10000 THEN 'timeout'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
                WHEN list_contains(json_keys(document), 'error') THEN 'service_error' END AS error
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM weather_replies)
    QUALIFY row_number() OVER (PARTITION BY run_at, city_query ORDER BY reply_id) = 1)
"""

CITIES = r"""
cities AS (
    SELECT line_id,
           regexp_replace(line_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS city
    FROM city_lines WHERE city <> '')
"""

CALLS = f"""{OUTCOMES}, {CITIES},
runs AS (SELECT DISTINCT run_at FROM outcomes),
calls AS (
    SELECT run_at, line_id, city, CASE WHEN outcomes.error IS NULL THEN body END AS payload,
           CASE WHEN reply_id IS NULL THEN 'no_reply' ELSE outcomes.error END AS error
    FROM (SELECT *, unnest((SELECT list(run_at) FROM runs)) AS run_at FROM cities)
    LEFT JOIN outcomes USING (run_at, city))
"""
