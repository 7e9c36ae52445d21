"""Exact quantiles for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log1p, signum, when

from aerolake.operators.joins import null_safe_join

_BANDS_PER_LOG_UNIT = 256


def running_count(keys: Sequence[str], order_by: str) -> Column:
    """Return the cumulative sum of the ``count`` column per key, including the current row."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    return F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per key with a non-null value, and one column per entry in ``percentiles``.

    For n non-null values in ascending order, percentile p is the one at rank ``ceil(p * n / 100)``.
    If a ``weight`` column is given, each row counts as that many values.

    Spark's exact percentile holds a group's values in memory. This instead builds a histogram with
    buckets 0.4% wide, uses the counts to find the bucket containing each target rank, and sorts
    only the distinct values in that bucket.
    """
    value = col(value_col).cast("double")
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or lit(1)).alias("count"))
        .withColumn("_band", bucket)
    )

    def reaches_percentile(rank: Column, percentile: int) -> Column:
        return rank * 100 >= greatest(col("_total") * percentile, lit(1))

    start = col("_before")
    end = col("_before") + col("count")
    conditions = (
        reaches_percentile(end, p) & ~reaches_percentile(start, p)
        for p in percentiles.values()
    )
    target_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("count"))
        .withColumn("_before", running_count(keys, "_band") - col("count"))
        .withColumn("_total", F.sum("count").over(Window.partitionBy(*keys)))
        .filter(reduce(or_, conditions))
        .drop("count")
    )
    ranked = null_safe_join(value_counts, target_buckets, [*keys, "_band"]).withColumn(
        "_place", start + running_count([*keys, "_band"], value_col)
    )
    return ranked.groupBy(*keys).agg(
        *[
            F.min(
                when(reaches_percentile(col("_place"), percentile), col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ]
    )
