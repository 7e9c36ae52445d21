"""Explicit schemas for the feeds and the silver tables. No job infers a schema from JSON."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by the named ``fields``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Aircraft state fields, in the order in which the feed lists them.
AIRCRAFT_STATE = struct(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=INT,
    last_contact=INT,
    longitude=FLOAT,
    latitude=FLOAT,
    baro_altitude=FLOAT,
    on_ground=BOOLEAN,
    velocity=FLOAT,
    true_track=FLOAT,
    vertical_rate=FLOAT,
    sensors=STRING,
    geo_altitude=FLOAT,
    squawk=STRING,
    spi=BOOLEAN,
    position_source=INT,
)

# The `main` field of a weather record, which arrives as an object or a JSON-encoded string.
WEATHER_MEASURES = struct(
    temp=DOUBLE,
    feels_like=DOUBLE,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    pressure=LONG,
    humidity=LONG,
    sea_level=LONG,
    grnd_level=LONG,
)

_PRECIPITATION = StructType([StructField("1h", DOUBLE)])

# One city's record in the weather feed, with `main` still unparsed.
WEATHER_RECORD = struct(
    coord=struct(lon=DOUBLE, lat=DOUBLE),
    weather=ArrayType(struct(id=LONG, main=STRING, description=STRING, icon=STRING)),
    base=STRING,
    main=STRING,
    visibility=LONG,
    wind=struct(speed=DOUBLE, deg=LONG, gust=DOUBLE),
    rain=_PRECIPITATION,
    snow=_PRECIPITATION,
    clouds=struct(all=LONG),
    dt=LONG,
    sys=struct(country=STRING, sunrise=LONG, sunset=LONG),
    timezone=LONG,
    id=LONG,
    name=STRING,
    cod=LONG,
)

# The flattened weather fields retained in silver.
FLAT_WEATHER = struct(
    city=STRING,
    country=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    weather=STRING,
    description=STRING,
    temp=DOUBLE,
    humidity=LONG,
    wind_speed=DOUBLE,
)

RUN = struct(run_at=TIMESTAMP)
PROCESSING_STAMP = struct(processed_timestamp=TIMESTAMP, year=INT, month=INT, day=INT)

SILVER_PLANES = struct(RUN, AIRCRAFT_STATE, PROCESSING_STAMP)
SILVER_WEATHER = struct(RUN, FLAT_WEATHER, timestamp_sil=TIMESTAMP)

# Typed history with row IDs assigned at load time. Rows with the same ID are duplicates.
PLANE_STATES = struct(struct(state_id=LONG), RUN, AIRCRAFT_STATE)
WEATHER_READINGS = struct(
    struct(reading_id=LONG, run_at=TIMESTAMP, city_id=LONG),
    FLAT_WEATHER,
    wind_deg=LONG,
    pressure=LONG,
    clouds=LONG,
    visibility=LONG,
    dt=LONG,
)

# Filed flight plans and their position reports. Times are epoch seconds.
FLIGHT_PLANS = struct(
    flight_id=LONG,
    from_city_id=LONG,
    to_city_id=LONG,
    planned_departure=LONG,
    planned_arrival=LONG,
    cruise_speed=DOUBLE,
    cruise_altitude=DOUBLE,
    waypoints=ArrayType(struct(lat=DOUBLE, lon=DOUBLE)),
)
FLIGHT_TRACKS = struct(
    fix_id=LONG,
    run_at=TIMESTAMP,
    flight_id=LONG,
    time_position=INT,
    longitude=FLOAT,
    latitude=FLOAT,
    baro_altitude=FLOAT,
    on_ground=BOOLEAN,
    velocity=FLOAT,
    true_track=FLOAT,
    vertical_rate=FLOAT,
)

# Raw ingestion data, as stored in the archive.
DOCUMENTS = struct(file_id=LONG, run_at=TIMESTAMP, fetched_at=TIMESTAMP, body=STRING)
CITY_LINES = struct(line_id=LONG, line_text=STRING)
WEATHER_REPLIES = struct(
    reply_id=LONG,
    run_at=TIMESTAMP,
    city_query=STRING,
    http_status=INT,
    elapsed_ms=INT,
    body=STRING,
)
