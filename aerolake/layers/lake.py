"""Directory layout and table names for the data lake layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.clock import LOCAL_ZONE
from aerolake.sources import catalog, files

# Names of the bronze feeds, silver tables and gold tables.
AIRCRAFT_FEED = "aircraft"
WEATHER_FEED = "weather"

PLANES = "planes_data"
WEATHER = "weather_data"
ENRICHED = "plane_weather_enriched"

IMPACT = "weather_impact_flights"
FLIGHT_WEATHER = "flight_weather"
CITY_HISTORY = "city_weather_history"
COUNTED_HISTORY = "city_weather_history_counted"

# Table partitioning schemes.
MONTH_PARTITION_COLUMNS = ("year", "month")
COUNTRY_PARTITION_COLUMNS = ("country",)

DEFAULT_DATABASE = "aerolake"


@dataclass(frozen=True)
class Lake:
    """A data lake's root path, catalog database and time zone for timestamps."""

    spark: SparkSession
    root: str
    database: str
    zone: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        database: str = DEFAULT_DATABASE,
        zone: str = LOCAL_ZONE,
    ) -> Lake:
        """Open the lake at ``root``, creating its database if it does not exist."""
        files.require_paths(root=root)
        root = files.qualify_path(spark, root)
        catalog.create_database(spark, database, f"{root}/warehouse")
        return cls(spark, root, database, zone)

    def bronze(self, feed: str) -> str:
        """Return the landing zone path of a feed."""
        return f"{self.root}/bronze/{feed}"

    def silver(self, table: str) -> str:
        """Return the path of a silver table."""
        return f"{self.root}/silver/{table}"

    def gold(self, table: str) -> str:
        """Return the path of a gold table."""
        return f"{self.root}/gold/{table}"

    def progress(self, table: str) -> str:
        """Return the checkpoint location of the job that loads a silver table."""
        return f"{self.root}/progress/{table}"

    def name(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{table}"

    def read(self, table: str) -> DataFrame:
        """Read a table from the catalog by name."""
        return self.spark.table(self.name(table))
