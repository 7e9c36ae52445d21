"""Bronze layer: ingest weather into the landing zone and parse raw documents from both feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    octet_length,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from aerolake.functions.clock import format_run_stamp
from aerolake.functions.parsing import (
    parse_json_document,
    parse_json_array,
    parse_json_element,
)
from aerolake.operators.reshape import array_to_columns, resolve_types
from aerolake.schemas import (
    AIRCRAFT_STATE,
    LONG,
    STRING,
    WEATHER_MEASURES,
    WEATHER_RECORD,
    struct,
)
from aerolake.scratch import checkpoint
from aerolake.sources.files import require_paths
from aerolake.sources.landing import land
from aerolake.sources.lookup import WeatherService, read_city_list, split_errors
from aerolake.sources.tables import AppendTable


def ingest_weather(
    spark: SparkSession, city_list_path: str, target: str, service: WeatherService
) -> DataFrame:
    """Fetch weather for each city in the text file ``city_list_path`` and land it in ``target``.

    Each successful response is written as a single-element JSON array, the format silver expects.
    Failed calls are counted and do not stop the others. Returns the :func:`summarize_calls` output.
    """
    require_paths(city_list=city_list_path, target=target)
    results = checkpoint(service.look_up(read_city_list(spark, city_list_path)))
    successes, _ = split_errors(results)
    if not successes.isEmpty():
        land(
            successes.withColumn("body", concat(lit("["), "payload", lit("]"))), target
        )
    return summarize_calls(results, service.runs(spark))


def summarize_calls(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Count successful and failed calls per run, adding the run stamp if any call succeeded."""
    return (
        results.unionByName(runs, allowMissingColumns=True)
        .groupBy("run_at")
        .agg(
            count("payload").alias("successful_calls"),
            count("error").alias("failed_calls"),
        )
        .withColumn(
            "landed_stamp",
            when(col("successful_calls") > 0, format_run_stamp("run_at")),
        )
    )


def store_lookup_results(
    results: DataFrame, successes_path: str, failures_path: str, load_id: str
) -> tuple[AppendTable, AppendTable]:
    """Append successful and failed calls to separate tables so failed cities can be retried."""
    require_paths(successes_path=successes_path, failures_path=failures_path)
    successes, failures = split_errors(checkpoint(results))
    successes_table = AppendTable(successes_path, successes.schema)
    failures_table = AppendTable(failures_path, failures.schema)
    successes_table.append(successes, load_id)
    failures_table.append(failures, load_id)
    return successes_table, failures_table


def summarize_landed_documents(documents: DataFrame) -> DataFrame:
    """Return the document count and the total and maximum body size in bytes per run stamp."""
    size = octet_length("body").cast("long")
    return documents.groupBy(format_run_stamp("run_at").alias("landed_stamp")).agg(
        count("*").alias("documents"),
        F.sum(size).alias("body_bytes"),
        F.max(size).alias("largest_bytes"),
    )


def extract_state_array(body_column: str = "body") -> Column:
    """Extract aircraft states as JSON strings; null if the array is missing or malformed."""
    return parse_json_array(body_column, "states")


def extract_record_array(body_column: str = "body") -> Column:
    """Extract weather records as JSON strings; null if the document is not a valid JSON array."""
    return parse_json_array(body_column)


def parse_snapshots(documents: DataFrame) -> DataFrame:
    """Parse ``time`` and ``states`` from each aircraft document; malformed values become null."""
    fields = {
        "time": parse_json_document("body", struct(time=STRING))["time"],
        "states": extract_state_array(),
    }
    return resolve_types(documents.withColumns(fields).drop("body"), struct(time=LONG))


def raw_states(documents: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row per state, with its values as strings in ``state``."""
    exploded = documents.withColumn("state", explode(extract_state_array())).drop(
        "body"
    )
    return exploded.withColumn("state", parse_json_element("state", ArrayType(STRING)))


def typed_states(documents: DataFrame) -> DataFrame:
    """Return one row per aircraft state with its 17 values as typed columns, dropping no states."""
    return array_to_columns(raw_states(documents), "state", AIRCRAFT_STATE)


def parse_raw_records(documents: DataFrame) -> DataFrame:
    """Explode each JSON array ``body`` into one row per record, with scalar values as strings.

    ``record_no`` is the record's array index. ``main`` is null only if it was missing or null;
    if it is present but is neither an object nor a JSON-encoded object, it is a struct of nulls.
    """
    passthrough_columns = [*documents.drop("body").columns, "record_no"]
    fields = [
        parse_json_element(col("record")[f.name], f.dataType).alias(f.name)
        for f in WEATHER_RECORD
    ]
    string_schema = struct(**dict.fromkeys(WEATHER_MEASURES.names, STRING))
    null_measures = F.struct(
        *[lit(None).cast(STRING).alias(name) for name in string_schema.names]
    )
    measures = coalesce(parse_json_document("main", string_schema), null_measures)
    return (
        documents.select(
            "*", posexplode(extract_record_array()).alias("record_no", "record")
        )
        .select(
            *passthrough_columns,
            parse_json_element("record", WEATHER_RECORD).alias("record"),
        )
        # Exploding a single-element array stops downstream filters from re-parsing the record.
        .select(*passthrough_columns, explode(array("record")).alias("record"))
        .select(*passthrough_columns, *fields)
        .withColumn("main", when(col("main").isNotNull(), measures))
    )


def parse_weather_records(documents: DataFrame) -> DataFrame:
    """Parse records with :func:`parse_raw_records` and cast all fields to their schema types."""
    other_fields = StructType(
        [field for field in WEATHER_RECORD if field.name != "main"]
    )
    return resolve_types(
        parse_raw_records(documents), struct(other_fields, main=WEATHER_MEASURES)
    )


def register_weather_records(documents: DataFrame, view_name: str) -> None:
    """Register the :func:`parse_weather_records` output as a temp view, without copying data."""
    parse_weather_records(documents).createOrReplaceTempView(view_name)


def extract_weather_details(records: DataFrame) -> DataFrame:
    """Extract details that silver drops, such as extra conditions, gusts, rain and daylight."""
    sunrise = col("sys.sunrise")
    sunset = col("sys.sunset")
    observed_at = col("dt")
    has_sun_times = sunrise.isNotNull() & sunset.isNotNull()
    return records.select(
        "file_id",
        "record_no",
        col("id").alias("city_id"),
        col("name").alias("city"),
        col("weather.description").alias("conditions"),
        "main.feels_like",
        "main.pressure",
        col("wind.gust").alias("wind_gust"),
        col("clouds.all").alias("clouds"),
        col("rain.1h").alias("rain_1h"),
        "visibility",
        "dt",
        when(has_sun_times, (sunrise <= observed_at) & (observed_at < sunset)).alias(
            "daylight"
        ),
    )
