"""Weather lookups for a list of cities, using a live API or recorded responses.

Both return one row per request: the city's columns, ``run_at``, and exactly one of ``payload`` and
``error``. ``error`` holds only an error type, such as ``timeout``. The error message is never
stored, because it may contain the request URL and its embedded credential.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_contains_key,
    regexp_replace,
    when,
)
from pyspark.sql.types import MapType

from aerolake.functions.clock import hour_start, job_timestamp
from aerolake.functions.parsing import parse_json_document
from aerolake.operators.ranking import top_per_key
from aerolake.schemas import STRING
from aerolake.sources.http import Fetch, fetch_each

# Concurrency limit and per-request timeout for the weather API.
MAX_CONCURRENT_REQUESTS = 50
TIMEOUT_SECONDS = 10

# Spark config key for the live API's URL template, where `{key}` is the city placeholder. Spark
# redacts the value of any config with "secret" in its name from logs.
URL_CONFIG_KEY = "spark.aerolake.weather.secretUrl"

_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def parse_city_lines(lines: DataFrame, column: str) -> DataFrame:
    """Parse lines into a trimmed ``city`` column, dropping blanks and keeping duplicates."""
    city = regexp_replace(column, _TRIM_PATTERN, "")
    return lines.select(*lines.drop(column).columns, city.alias("city")).filter(
        col("city") != ""
    )


def read_city_list(spark: SparkSession, path: str) -> DataFrame:
    """Read city names, one per line, from a UTF-8 text file or a directory of such files."""
    return parse_city_lines(spark.read.text(path, lineSep="\n"), "value")


class WeatherService(Protocol):
    """Interface for looking up the weather per city and run."""

    def at(self, as_of: datetime) -> WeatherService:
        """Return a copy of the service restricted to the run containing ``as_of``."""

    def runs(self, spark: SparkSession) -> DataFrame:
        """Return the ``run_at`` values for which requests are made."""

    def look_up(self, cities: DataFrame) -> DataFrame:
        """Return one row per row of ``cities`` and run, with ``payload`` or ``error``."""


@dataclass(frozen=True)
class LiveWeatherService:
    """Calls the live API once per city for the run containing ``as_of``."""

    fetch: Fetch
    as_of: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    concurrency: int = MAX_CONCURRENT_REQUESTS
    timeout: float = TIMEOUT_SECONDS

    def _run_at(self) -> Column:
        return hour_start(job_timestamp(self.as_of)).alias("run_at")

    def at(self, as_of: datetime) -> LiveWeatherService:
        """Return a copy of the service with the given ``as_of`` time."""
        return replace(self, as_of=as_of)

    def runs(self, spark: SparkSession) -> DataFrame:
        """Return a single row with this lookup's ``run_at``."""
        return spark.range(1).select(self._run_at())

    def look_up(self, cities: DataFrame) -> DataFrame:
        """Eagerly fetch the weather for each city."""
        responses = fetch_each(
            cities, "city", self.fetch, self.concurrency, self.timeout
        )
        timed_out = col("timed_out")
        results = _with_error_and_payload(
            responses, col("http_status").isNull() & ~timed_out, timed_out
        )
        return results.select(self._run_at(), *cities.columns, "payload", "error")


@dataclass(frozen=True)
class RecordedWeatherService:
    """Replays the recorded responses in ``replies`` for every run in that table."""

    replies: DataFrame
    timeout: float = TIMEOUT_SECONDS

    def at(self, as_of: datetime) -> RecordedWeatherService:
        """Return a copy of the service restricted to the run containing ``as_of``."""
        run_filter = col("run_at") == hour_start(job_timestamp(as_of))
        return replace(self, replies=self.replies.filter(run_filter))

    def runs(self, spark: SparkSession) -> DataFrame:
        """Return the distinct recorded ``run_at`` values."""
        return self.replies.select("run_at").distinct()

    def outcomes(self) -> DataFrame:
        """Return ``payload`` or ``error`` from the first response per ``run_at`` and ``city``."""
        first_responses = top_per_key(
            self.replies, ["city_query", "run_at"], ["reply_id"]
        )
        no_response = col("http_status").isNull() | col("elapsed_ms").isNull()
        results = _with_error_and_payload(
            first_responses, no_response, col("elapsed_ms") > self.timeout * 1000
        )
        return results.select(
            "run_at", col("city_query").alias("city"), "payload", "error"
        )

    def look_up(self, cities: DataFrame) -> DataFrame:
        """Replay the requests. A city with no response in a run gets a ``no_reply`` error."""
        # There is at most one run per hour, so the array stays small regardless of table size.
        runs = self.replies.agg(collect_set("run_at")).scalar()
        requests = cities.withColumn("_runs", runs).withColumn(
            "run_at", explode("_runs")
        )
        error = when(col("payload").isNull(), coalesce("error", lit("no_reply")))
        return requests.join(
            self.outcomes().hint("merge"), ["city", "run_at"], "left"
        ).select("run_at", *cities.columns, "payload", error.alias("error"))


def _with_error_and_payload(
    responses: DataFrame, no_response: Column, timed_out: Column
) -> DataFrame:
    # Null unless the body is a JSON object.
    has_error_key = map_contains_key(
        parse_json_document("body", MapType(STRING, STRING)), "error"
    )
    error = (
        when(no_response, "no_reply")
        .when(timed_out, "timeout")
        .when(col("http_status") >= 400, "http_error")
        .when(col("_reports_error").isNull(), "bad_body")
        .when(col("_reports_error"), "service_error")
    )
    return (
        responses.withColumn("_reports_error", has_error_key)
        .withColumn("error", error)
        .withColumn("payload", when(col("error").isNull(), col("body")))
    )


def split_errors(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lookup results into successful and failed requests."""
    has_error = col("error").isNotNull()
    return results.filter(~has_error).drop("error"), results.filter(has_error).drop(
        "payload"
    )
