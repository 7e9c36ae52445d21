"""Deduplicate repeated or redelivered weather readings by run or by observation time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last

from aerolake.functions.columns import present
from aerolake.operators.ranking import top_per_key


def get_latest_hourly_readings(
    readings: DataFrame, *required_columns: str
) -> DataFrame:
    """Return the latest reading per city and run among rows with non-null ``required_columns``.

    This leaves at most one row per city and hour, so per-city window partitions stay small
    regardless of how many readings the feed contains.
    """
    newest_first = [desc_nulls_last("dt"), desc("reading_id")]
    return top_per_key(
        readings.filter(present(*required_columns)), ["city_id", "run_at"], newest_first
    )


def observations(readings: DataFrame) -> DataFrame:
    """Deduplicate readings across runs by city and observation time, keeping the latest delivery."""
    return top_per_key(
        readings.filter(present("dt")), ["city_id", "dt"], [desc("reading_id")]
    )
