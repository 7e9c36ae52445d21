"""Helpers for multi-stage jobs: materializing intermediate results and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from aerolake.scratch import materialize

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum number of hot keys to salt. Any less frequent key holds at most 1 / HOT_KEYS of the rows.
HOT_KEYS = 20_000

_ROWS_PER_SALT = 128
_MAX_SALTS = 8192


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory with shuffle file cleanup enabled.

    Otherwise the shuffle files would fill the executors' disks until garbage collection runs.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    size: str,
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys to mitigate skew.

    ``lookup_df`` should be materialized and have one row per key, with that key's row count in the
    ``size`` column. Rows with a hot key are spread by a hash of their ``salt`` column, and the
    matching lookup row is replicated for each salt value.
    """
    join_keys = list(join_keys)
    salts_per_key = least(ceil(col(size) / _ROWS_PER_SALT), lit(_MAX_SALTS))
    hot_keys = (
        lookup_df.filter(col(size) > _ROWS_PER_SALT)
        .orderBy(desc(size), *join_keys)
        .limit(HOT_KEYS)
    )
    salt_counts = broadcast(hot_keys.select(*join_keys, salts_per_key.alias("_salts")))
    num_salts = coalesce("_salts", lit(1))
    df = df.join(salt_counts, join_keys, "left").withColumn(
        "_salt", pmod(xxhash64(salt), num_salts)
    )
    lookup_df = lookup_df.join(salt_counts, join_keys, "left")
    lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("_salts")
    return (
        df.drop("_salts")
        .join(lookup_df.hint("merge"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
