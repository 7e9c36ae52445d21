"""Helpers for building test rows. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolake.schemas import DOCUMENTS, PLANE_STATES, WEATHER_READINGS

# Month boundary: local time is already in the next month, and UTC rolls over four runs later.
FIRST_RUN = datetime(2025, 8, 31, 20, tzinfo=timezone.utc)
STORM_DESCRIPTION = "moderate rain"


def run(hour: int) -> datetime:
    return FIRST_RUN + timedelta(hours=hour)


def epoch(hour: float) -> int:
    return int(FIRST_RUN.timestamp() + hour * 3600)


def state(state_id: int, hour: int = 0, at: tuple = (10.0, 10.0), **overrides) -> dict:
    """Build a valid airborne state reported one minute before its run."""
    return {
        "state_id": state_id,
        "run_at": run(hour),
        "icao24": "abc123",
        "callsign": "TST1    ",
        "origin_country": "Testland",
        "time_position": epoch(hour) - 60,
        "last_contact": epoch(hour) - 60,
        "latitude": at[0],
        "longitude": at[1],
        "baro_altitude": 9000.0,
        "on_ground": False,
        "velocity": 200.0,
        "vertical_rate": 0.0,
    } | overrides


def make_reading(
    reading_id: int, hour: int = 0, at: tuple = (10.0, 10.5), **overrides
) -> dict:
    """Build a complete calm-weather reading observed ten minutes before its run."""
    return {
        "reading_id": reading_id,
        "run_at": run(hour),
        "city_id": 1,
        "city": "Alpha",
        "country": "AA",
        "lat": at[0],
        "lon": at[1],
        "weather": "Clear",
        "description": "clear sky",
        "temp": 280.0,
        "humidity": 50,
        "wind_speed": 3.0,
        "dt": epoch(hour) - 600,
    } | overrides


def snapshot(*addresses: str, at: tuple = (10.0, 10.0), hour: int = 0) -> str:
    """Build an aircraft JSON document with one state per ICAO address."""
    reported_at = epoch(hour) - 60
    states = [
        [address, "TST1    ", "Testland", reported_at, reported_at, at[1], at[0]]
        for address in addresses
    ]
    return json.dumps({"time": reported_at, "states": states})


def record(name: str = "Alpha", description: str = "clear sky", **overrides) -> dict:
    """Build a weather record in the API response format."""
    return {
        "name": name,
        "sys": {"country": "AA"},
        "coord": {"lat": 10, "lon": 10.5},
        "weather": [{"main": "Rain", "description": description}],
        "main": {"temp": 280.5, "humidity": 50},
        "wind": {"speed": 3},
    } | overrides


def records_to_json(*records: object) -> str:
    return json.dumps(records, indent=4)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(row_dicts, schema), schema)


def states(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, rows, PLANE_STATES)


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, rows, WEATHER_READINGS)


def documents(spark: SparkSession, *bodies: str, hour: int = 0) -> DataFrame:
    return make_dataframe(
        spark, [(n, run(hour), run(hour), b) for n, b in enumerate(bodies)], DOCUMENTS
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls last. Timestamps are in UTC."""

    def normalize_timestamp(value: object) -> object:
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    rows = [
        tuple(map(normalize_timestamp, row))
        for row in df.select(*columns or "*").collect()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]
