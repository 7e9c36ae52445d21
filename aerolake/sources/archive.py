"""Reader for the archive, which stores the history of both feeds, one Parquet table per dataset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolake.schemas import (
    CITY_LINES,
    DOCUMENTS,
    FLIGHT_PLANS,
    FLIGHT_TRACKS,
    PLANE_STATES,
    WEATHER_READINGS,
    WEATHER_REPLIES,
)
from aerolake.sources.files import require_paths


@dataclass(frozen=True)
class Archive:
    """Reads ``<folder>/<table>.parquet``, which may be a file or a folder of files.

    In every table, ``run_at`` is the time of the run that ingested the row, truncated to the UTC
    hour.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        require_paths(archive=self.folder)

    def path(self, table: str) -> str:
        """Return the path of an archive table."""
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @property
    def aircraft_files(self) -> DataFrame:
        """Raw aircraft snapshots, one JSON document per row."""
        return self._read("aircraft_files", DOCUMENTS)

    @property
    def weather_files(self) -> DataFrame:
        """Raw weather documents, one JSON array of city records per row."""
        return self._read("weather_files", DOCUMENTS)

    @property
    def states(self) -> DataFrame:
        """Typed aircraft states."""
        return self._read("plane_states", PLANE_STATES)

    @property
    def readings(self) -> DataFrame:
        """Flattened weather records, not deduplicated."""
        return self._read("weather_readings", WEATHER_READINGS)

    @property
    def flight_plans(self) -> DataFrame:
        """Scheduled flights with their planned times and routes."""
        return self._read("flight_plans", FLIGHT_PLANS)

    @property
    def flight_tracks(self) -> DataFrame:
        """Position reports of scheduled flights."""
        return self._read("flight_tracks", FLIGHT_TRACKS)

    @property
    def tagged_states(self) -> DataFrame:
        """Aircraft states with tagged-union values: structs with one field per observed type."""
        return self.spark.read.parquet(self.path("tagged_states"))

    @property
    def city_lines(self) -> DataFrame:
        """Numbered lines from the list of cities to fetch."""
        return self._read("city_lines", CITY_LINES)

    @property
    def replies(self) -> DataFrame:
        """Recorded weather API responses."""
        return self._read("weather_replies", WEATHER_REPLIES)
