"""Row counts and data loss audits for the stages between bronze and silver."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    lower,
    struct,
    trim,
)

from aerolake.functions.weather import is_storm
from aerolake.operators.reshape import array_to_columns
from aerolake.schemas import AIRCRAFT_STATE


def count_rows_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named stage."""
    counts = [
        df.agg(lit(name).alias("stage"), count("*").alias("row_count"))
        for name, df in stages.items()
    ]
    return reduce(DataFrame.union, counts)


def count_cast_failures(raw_states: DataFrame) -> DataFrame:
    """Count the non-null raw values in each state column and how many became null when cast."""
    typed_states = array_to_columns(
        raw_states.withColumn("sent", col("state")), "state", AIRCRAFT_STATE
    )
    column_counts = [
        struct(
            lit(name).alias("column_name"),
            count(get("sent", index)).alias("sent"),
            (count(get("sent", index)) - count(name)).alias("unreadable"),
        )
        for index, name in enumerate(AIRCRAFT_STATE.names)
    ]
    return typed_states.agg(array(*column_counts).alias("tallies")).select(
        inline("tallies")
    )


def audit_storm_descriptions(readings: DataFrame) -> DataFrame:
    """Count readings per description, flagging storms and those that match only if normalized."""
    normalized = lower(trim("description"))
    return (
        readings.groupBy("description")
        .agg(count("*").alias("readings"))
        .withColumns(
            {"stormy": is_storm(), "near_miss": is_storm(normalized) & ~is_storm()}
        )
    )
