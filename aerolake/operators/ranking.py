"""Top-N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from aerolake.functions.columns import ColumnOrName


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``count`` rows per key, numbered from 1 in the ``rank`` column if given.

    Column names in ``order_by`` sort ascending with nulls last. Spark plans the filter as a window
    group limit on both sides of the shuffle, so even a hot key sends only ``count`` rows from each
    input task. Put the highest-cardinality key first: the sort compares a prefix of that key alone
    before comparing whole rows.
    """
    sort_cols = [
        asc_nulls_last(col) if isinstance(col, str) else col for col in order_by
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    top_rows = df.withColumn("_place", row_number).filter(F.col("_place") <= count)
    return (
        top_rows.withColumnRenamed("_place", rank) if rank else top_rows.drop("_place")
    )
