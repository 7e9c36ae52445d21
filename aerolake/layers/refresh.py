"""Orchestrate the hourly refresh from landed files to published tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from aerolake.layers import gold, silver
from aerolake.layers.bronze import ingest_weather
from aerolake.layers.enriched import (
    backfill,
    enriched_table,
    enrichment_job,
    run_log_table,
)
from aerolake.layers.lake import (
    AIRCRAFT_FEED,
    COUNTRY_PARTITION_COLUMNS,
    CITY_HISTORY,
    ENRICHED,
    FLIGHT_WEATHER,
    IMPACT,
    PLANES,
    WEATHER,
    WEATHER_FEED,
    Lake,
)
from aerolake.sources.catalog import (
    get_published_folder,
    register_folder,
    register_table,
)
from aerolake.sources.files import exists, make_folder, read_text, write_text
from aerolake.sources.lookup import WeatherService
from aerolake.sources.runs import RunTable
from aerolake.sources.tables import collect_distinct_runs
from aerolake.streaming.job import IncrementalJob

_log = logging.getLogger(__name__)


def silver_tables(lake: Lake) -> dict[str, RunTable]:
    """Return the lake's three silver tables, keyed by name."""
    return {
        PLANES: silver.planes_table(lake.silver(PLANES)),
        WEATHER: silver.weather_table(lake.silver(WEATHER)),
        ENRICHED: enriched_table(lake.silver(ENRICHED)),
    }


def _sync_silver_catalog(lake: Lake, *names: str) -> None:
    """Make new loads visible in the catalog. Only unregistered tables need a file listing."""
    for name in names:
        if lake.spark.catalog.tableExists(lake.name(name)):
            lake.spark.catalog.refreshTable(lake.name(name))
        else:
            register_table(lake.spark, lake.name(name), silver_tables(lake)[name])


def _load_silver(
    lake: Lake, job_factory: Callable[..., IncrementalJob], feed: str, name: str
) -> None:
    source = lake.bronze(feed)
    target = lake.silver(name)
    make_folder(lake.spark, source)
    job_factory(
        lake.spark, source, target, lake.progress(name), lake.zone, lake.name(name)
    ).run()


def register_layers(lake: Lake) -> None:
    """Register all six tables in a new catalog without rewriting their data."""
    spark = lake.spark
    for name, table in silver_tables(lake).items():
        register_table(spark, lake.name(name), table)
    layouts = {
        IMPACT: (gold.compute_weather_impact(lake.read(ENRICHED)), ()),
        FLIGHT_WEATHER: (gold.flight_weather(lake.read(ENRICHED)), ()),
        CITY_HISTORY: (
            gold.city_weather_history(lake.read(WEATHER)),
            COUNTRY_PARTITION_COLUMNS,
        ),
    }
    for name, (df, partition_by) in layouts.items():
        folder = get_published_folder(spark, lake.gold(name))
        make_folder(spark, folder)
        register_folder(spark, lake.name(name), folder, df.schema, partition_by)


def refresh(lake: Lake, as_of: datetime | None = None) -> dict[str, int]:
    """Bring silver and gold up to date with bronze, and return each table's row count.

    Call this after both feeds of a run have landed. It processes all runs that are new or have new
    files. A failed step raises and stops downstream steps; the next refresh resumes from there
    without losing or duplicating rows. ``as_of`` sets the job timestamp in the gold tables.
    """
    as_of = as_of or datetime.now(timezone.utc)
    spark, tables = lake.spark, silver_tables(lake)
    _run_concurrently(
        spark,
        {
            PLANES: lambda: _load_silver(
                lake, silver.planes_job, AIRCRAFT_FEED, PLANES
            ),
            WEATHER: lambda: _load_silver(
                lake, silver.weather_job, WEATHER_FEED, WEATHER
            ),
        },
    )
    target = lake.silver(ENRICHED)
    progress = lake.progress(ENRICHED)
    inputs = tables[PLANES], tables[WEATHER]
    enrichment_job(spark, *inputs, target, progress, name=lake.name(ENRICHED)).run()
    _sync_silver_catalog(lake, *tables)
    row_counts = _run_concurrently(
        spark,
        {
            **{name: lake.read(name).count for name in tables},
            IMPACT: lambda: gold.publish_weather_impact(lake, as_of),
            FLIGHT_WEATHER: lambda: gold.publish_flight_weather(lake, as_of),
            CITY_HISTORY: lambda: gold.publish_city_weather_history(lake),
        },
    )
    _log.info("refreshed %s: %s", lake.root, row_counts)
    return row_counts


def refresh_weather(
    lake: Lake,
    city_list_path: str,
    service: WeatherService,
    as_of: datetime | None = None,
) -> dict[str, int]:
    """Ingest weather for the hour of ``as_of``, load it into silver and publish the history.

    Returns the run's successful and failed call counts and the history row count. A failed step
    raises. A retry resumes without repeating API calls for a run that has already landed.
    """
    spark = lake.spark
    service = service.at(as_of or datetime.now(timezone.utc))
    call_counts = {"successful_calls": 0, "failed_calls": 0}
    for run in collect_distinct_runs(service.runs(spark)):
        marker_path = f"{lake.progress(WEATHER_FEED)}/{run}.json"
        if not exists(spark, marker_path):
            summary = ingest_weather(
                spark, city_list_path, lake.bronze(WEATHER_FEED), service
            )
            write_text(
                spark,
                marker_path,
                json.dumps(summary.select(*call_counts).first().asDict()),
            )
        call_counts = json.loads(read_text(spark, marker_path))
    _load_silver(lake, silver.weather_job, WEATHER_FEED, WEATHER)
    _sync_silver_catalog(lake, WEATHER)
    report = call_counts | {"history_rows": gold.publish_counted_history(lake)}
    _log.info("refreshed the weather of %s: %s", lake.root, report)
    return report


def backfill_skipped_runs(lake: Lake) -> int:
    """Backfill skipped runs using earlier weather and return the number of rows added.

    The next refresh propagates these rows to gold.
    """
    spark = lake.spark
    tables = silver_tables(lake)
    target = lake.silver(ENRICHED)
    states = tables[PLANES].read_runs(
        spark,
        collect_distinct_runs(run_log_table(target).read(spark).filter("skipped")),
    )
    readings = tables[WEATHER].read(spark)
    return backfill(
        states, readings, target, zone=lake.zone, name=lake.name(ENRICHED)
    ).count()


def _run_concurrently[T](
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark steps concurrently, raising any failure after all have finished."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
