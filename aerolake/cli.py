"""The command line, which a scheduler calls each hour: land, fetch, then refresh."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.clock import LOCAL_ZONE, hour_start, job_timestamp
from aerolake.layers.bronze import ingest_weather
from aerolake.layers.lake import AIRCRAFT_FEED, DEFAULT_DATABASE, WEATHER_FEED, Lake
from aerolake.layers.refresh import (
    backfill_skipped_runs,
    refresh,
    refresh_weather,
    register_layers,
)
from aerolake.plans import all_plans
from aerolake.session import build_session
from aerolake.sources.http import HttpGet
from aerolake.sources.landing import land, read_landing_zone
from aerolake.sources.lookup import URL_CONFIG_KEY, LiveWeatherService


def _open_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake.open(spark, options.root, options.database, options.zone)


def _land(options: argparse.Namespace) -> None:
    spark = build_session()
    raw_files = read_landing_zone(spark, options.source)
    timestamped_files = raw_files.withColumn(
        "run_at", hour_start(job_timestamp(options.as_of))
    )
    land(timestamped_files, _open_lake(spark, options).bronze(options.feed))


def _build_live_service(
    spark: SparkSession, options: argparse.Namespace
) -> LiveWeatherService:
    url = spark.conf.get(URL_CONFIG_KEY, None)
    if not url:
        raise SystemExit(f"set {URL_CONFIG_KEY} to the weather service's address")
    return LiveWeatherService(HttpGet(url), options.as_of)


def _fetch_weather(options: argparse.Namespace) -> None:
    spark = build_session()
    start_time = time.monotonic()
    service = _build_live_service(spark, options)
    target_path = _open_lake(spark, options).bronze(WEATHER_FEED)
    request_stats = ingest_weather(spark, options.cities, target_path, service)
    summary = request_stats.drop("run_at").first().asDict()
    summary |= {
        "folder": target_path,
        "seconds": round(time.monotonic() - start_time, 2),
    }
    print(json.dumps(summary))


def _refresh(options: argparse.Namespace) -> None:
    print(json.dumps(refresh(_open_lake(build_session(), options), options.as_of)))


def _refresh_weather(options: argparse.Namespace) -> None:
    spark = build_session()
    service = _build_live_service(spark, options)
    lake = _open_lake(spark, options)
    print(json.dumps(refresh_weather(lake, options.cities, service, options.as_of)))


def _backfill(options: argparse.Namespace) -> None:
    print(
        json.dumps(
            {"added_rows": backfill_skipped_runs(_open_lake(build_session(), options))}
        )
    )


def _sql(options: argparse.Namespace) -> None:
    lake = _open_lake(build_session(), options)
    register_layers(lake)
    lake.spark.catalog.setCurrentDatabase(lake.database)
    _write_or_show(lake.spark.sql(options.statement), options)


def _run_plan(options: argparse.Namespace) -> None:
    plan = all_plans()[options.plan]
    plan_kwargs = (
        {"as_of": options.as_of}
        if "as_of" in inspect.signature(plan).parameters
        else {}
    )
    _write_or_show(plan(build_session(), options.archive, **plan_kwargs), options)


def _list_plans(_: argparse.Namespace) -> None:
    for name, plan in all_plans().items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    as_of_parser = argparse.ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the job's clock as an ISO time, in UTC unless it has an offset (default: now)",
    )
    lake_parser = argparse.ArgumentParser(add_help=False, parents=[as_of_parser])
    lake_parser.add_argument("--root", required=True, help="the lake's root folder")
    lake_parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="where its tables are named"
    )
    lake_parser.add_argument(
        "--zone", default=LOCAL_ZONE, help="the time zone of its stamps"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new Parquet folder (default: show the first rows)"
    )

    parser = argparse.ArgumentParser(prog="aerolake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    land_parser = add_command(
        "land", _land, "copy fetched JSON files into bronze", lake_parser
    )
    land_parser.add_argument("feed", choices=[AIRCRAFT_FEED, WEATHER_FEED])
    land_parser.add_argument("source", help="a fetched file, or a folder of them")
    fetch_weather_parser = add_command(
        "fetch-weather", _fetch_weather, "look up the listed cities", lake_parser
    )
    refresh_weather_parser = add_command(
        "refresh-weather",
        _refresh_weather,
        "fetch, load and publish weather",
        lake_parser,
    )
    for weather_parser in (fetch_weather_parser, refresh_weather_parser):
        weather_parser.add_argument("cities", help="a text file with one city per line")
    add_command("refresh", _refresh, "bring silver and gold up to date", lake_parser)
    add_command(
        "backfill", _backfill, "enrich the runs that lacked weather", lake_parser
    )
    add_command(
        "sql", _sql, "query the lake's tables by name", lake_parser, output_parser
    ).add_argument("statement")
    add_command("plans", _list_plans, "list the named queries")
    run_parser = add_command(
        "run",
        _run_plan,
        "run a named query over an archive",
        output_parser,
        as_of_parser,
    )
    run_parser.add_argument("plan", choices=list(all_plans()), metavar="plan")
    run_parser.add_argument("archive", help="the folder with the archive's tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Any failure ends the process with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("aerolake").setLevel(logging.INFO)
    options.run(options)
