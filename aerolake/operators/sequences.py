"""Order-dependent operations on skewed keys that may be too large for one task.

A window shuffles all rows of a key to one task. That is fine for a series with one row per hour,
but not for raw positions, where one aircraft address can account for a large share of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from aerolake.scratch import checkpoint

SLICE_COLUMN = "_slice"


def assign_ordered_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows by ``keys`` and ``order_by`` into slices of similar size.

    :data:`SLICE_COLUMN` holds the partition ID, which follows the sort order. A hot key can span
    multiple slices as long as its rows differ in ``order_by``. Range boundaries are sampled, so
    the result is checkpointed to keep them stable for downstream steps.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return checkpoint(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the key's preceding row, or null for its first row.

    This is a skew-safe ``lag``. The last row of each slice is copied into the next, so slices can
    be processed independently. ``order_by`` must be unique within a key.
    """
    value_cols = [*order_by, *df.drop(*keys, *order_by).columns]
    sliced = assign_ordered_slices(df, keys, order_by)
    # Every range boundary comes from an actual row, so only the last slice can be empty.
    boundary_rows = (
        sliced.groupBy(SLICE_COLUMN)
        .agg(F.max(struct(*keys, *value_cols)).alias("last"))
        .select(
            "last.*",
            (col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN),
            lit(True).alias("_borrowed"),
        )
    )
    window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    return (
        sliced.withColumn("_borrowed", lit(False))
        .unionByName(boundary_rows)
        .withColumn("previous", lag(struct(*value_cols)).over(window))
        .filter(~col("_borrowed"))
        .drop(SLICE_COLUMN, "_borrowed")
    )


def sessionize(
    df: DataFrame, window: WindowSpec, continues_session: Column
) -> DataFrame:
    """Add a session number, ``chain``, and a session start flag, ``starts_chain``.

    ``continues_session`` is true for a row in the same session as the preceding row of the ordered
    ``window``. Rows that tie in that order share a session. Each window partition runs in one task,
    so use this only where rows per key are bounded, such as hourly rows or a single slice.
    """
    flagged = df.withColumn("starts_chain", ~coalesce(continues_session, lit(False)))
    return flagged.withColumn("chain", count_if("starts_chain").over(window))
