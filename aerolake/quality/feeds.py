"""Freshness and reliability metrics for the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from aerolake.functions.clock import HOUR
from aerolake.layers.lake import AIRCRAFT_FEED, WEATHER_FEED
from aerolake.operators.quantiles import exact_percentiles
from aerolake.scratch import checkpoint


def compute_freshness(
    states: DataFrame, readings: DataFrame, slo_seconds: int = HOUR
) -> DataFrame:
    """Compute ingestion lag (run time minus event time) statistics per feed and hour.

    Every hour from the first run to the last is included, so a missing run has ``row_count`` 0.
    """
    keys = ["feed", "run_at"]
    lag = col("lag")
    row_count = col("count")

    def compute_lags(df: DataFrame, feed: str, event_time_col: str) -> DataFrame:
        lag_seconds = unix_seconds("run_at") - col(event_time_col)
        return df.select(lit(feed).alias("feed"), "run_at", lag_seconds.alias("lag"))

    feed_lags = compute_lags(states, AIRCRAFT_FEED, "last_contact").union(
        compute_lags(readings, WEATHER_FEED, "dt")
    )
    histogram = checkpoint(feed_lags.groupBy(*keys, lag).count())
    count_conditions = {"row_count": lit(True), "unknown_rows": lag.isNull()}
    count_conditions["stale_rows"] = lag >= slo_seconds
    counts = histogram.groupBy(*keys).agg(
        *[
            F.sum(when(condition, row_count)).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    percentiles = {"median_lag": 50, "p99_lag": 99, "max_lag": 100}
    lag_quantiles = exact_percentiles(
        histogram, keys, "lag", percentiles, weight="count"
    )

    run_epoch = unix_seconds("run_at")
    hourly_spine = (
        histogram.agg(
            sequence(F.min(run_epoch), F.max(run_epoch), lit(HOUR)).alias("all_hours")
        )
        .select(explode("all_hours").alias("hour"))
        .select(
            explode(lit([AIRCRAFT_FEED, WEATHER_FEED])).alias("feed"),
            timestamp_seconds("hour").alias("run_at"),
        )
    )
    return (
        hourly_spine.join(counts, keys, "left")
        .join(lag_quantiles, keys, "left")
        .fillna(0, list(count_conditions))
    )


def compute_lookup_reliability(calls: DataFrame) -> DataFrame:
    """Compute call counts, success rate, last success and longest failure streak per city name.

    ``calls`` has one row per ``city`` and run, with a null ``error`` on success.
    """
    is_success = col("error").isNull()
    # Each success starts a new streak ID, shared by the consecutive failures that follow it.
    streak_id = count_if(is_success).over(Window.partitionBy("city").orderBy("run_at"))
    return (
        calls.withColumn("streak", streak_id)
        .groupBy("city", "streak")
        .agg(
            count("*").alias("length"),
            count("error").alias("failures"),
            F.max(when(is_success, col("run_at"))).alias("succeeded_at"),
        )
        .groupBy(col("city").alias("city_query"))
        .agg(
            F.sum("length").alias("calls"),
            count("succeeded_at").alias("successes"),
            (count("succeeded_at") / F.sum("length")).alias("success_rate"),
            F.max("succeeded_at").alias("last_success"),
            F.max("failures").alias("longest_failure"),
        )
    )
