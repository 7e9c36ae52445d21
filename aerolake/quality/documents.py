"""Which landed files silver cannot use, or has already seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, sha2, unix_micros, when

from aerolake.functions.clock import HOUR
from aerolake.functions.parsing import is_json
from aerolake.layers.bronze import extract_record_array, extract_state_array
from aerolake.layers.lake import AIRCRAFT_FEED, WEATHER_FEED
from aerolake.schemas import TIMESTAMP, LONG, STRING, struct
from aerolake.scratch import checkpoint, materialize
from aerolake.sources.tables import AppendTable

QUARANTINE_STATUSES = ("malformed", "no_list", "repeat")


def quarantine_table(path: str) -> AppendTable:
    """The files that were set aside, whole, with the reason."""
    schema = struct(
        feed=STRING,
        file_id=LONG,
        run_at=TIMESTAMP,
        fetched_at=TIMESTAMP,
        status=STRING,
        body=STRING,
    )
    return AppendTable(path, schema, ["feed"])


def union_feeds(aircraft_files: DataFrame, weather_files: DataFrame) -> DataFrame:
    """The files of both feeds in one table, told apart by ``feed``."""
    aircraft = aircraft_files.withColumn("feed", lit(AIRCRAFT_FEED))
    return aircraft.unionByName(weather_files.withColumn("feed", lit(WEATHER_FEED)))


def classify_files(files: DataFrame) -> DataFrame:
    """Each file's status, its number of entries, and whether it came over an hour late.

    The status is the first that applies of ``malformed``, ``no_list``, ``empty``, ``repeat`` (an
    earlier file of the feed has the same body) and ``ok``. Bodies are compared by their SHA-256
    digests, so they are never shuffled.
    """
    entries = col("entries")
    listed = when(col("feed") == AIRCRAFT_FEED, extract_state_array()).otherwise(
        extract_record_array()
    )
    waited = unix_micros("run_at") - unix_micros("fetched_at")
    facts = checkpoint(
        files.withColumn("entries", array_size(listed).cast("long")).select(
            "feed",
            "file_id",
            F.struct("run_at", "file_id").alias("arrival"),
            sha2("body", 256).alias("digest"),
            (entries.isNull() & ~is_json("body")).alias("malformed"),
            entries,
            (waited > HOUR * 1_000_000).alias("late"),
        )
    )
    originals = facts.groupBy("digest", "feed").agg(
        F.min("arrival").alias("first_arrival")
    )
    status = (
        when(col("malformed"), "malformed")
        .when(entries.isNull(), "no_list")
        .when(entries == 0, "empty")
        .when(col("arrival") != col("first_arrival"), "repeat")
        .otherwise("ok")
    )
    return facts.join(originals, ["digest", "feed"]).select(
        "feed", "file_id", status.alias("status"), "entries", "late"
    )


def quarantine_files(files: DataFrame, target: str, load_id: str) -> DataFrame:
    """Copy unusable and repeated files to the quarantine, and return all :func:`file_statuses`."""
    table = quarantine_table(target)
    statuses = classify_files(files)
    rejected = statuses.filter(col("status").isin(*QUARANTINE_STATUSES))
    # Once stored, the short list of rejects has a known size and can be sent to the bodies.
    table.append(files.join(materialize(rejected), ["file_id", "feed"]), load_id)
    return statuses
