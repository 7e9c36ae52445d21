"""Equi-joins that handle null and skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from aerolake.functions.columns import all_of
from aerolake.scratch import checkpoint

# Maximum row count for broadcasting a table with a few fixed-width columns.
BROADCAST_ROWS = 250_000

# Up to this many rows, an extra shuffle costs less than leaving cores idle.
SMALL_INPUT_ROWS = 500_000

# Maximum number of pairs one key may produce in a many-to-many join before it is salted.
PAIRS_PER_BLOCK = 4_000_000

# Maximum number of rows per key to sort in a single task.
ROWS_PER_KEY = 1_000_000

# Target number of wide rows per partition, sized for one task to sort in memory.
ROWS_PER_LOT = 300_000

# Target number of narrow rows for a task that joins, groups and sorts them in one stage.
ROWS_PER_TASK = 100_000

LOT = "_lot"

_KEY_BUCKETS = 4096


def with_join_hint(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` if ``max_rows`` allows it, else a merge join hint.

    Spark's own size estimate is unreliable after a checkpoint or an ``explode``.
    """
    return df.hint("broadcast" if max_rows <= BROADCAST_ROWS else "merge")


def repartition_small_input(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition a small input across all cores, as Spark reads it in only one or two tasks."""
    if row_count > SMALL_INPUT_ROWS:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a key may have too many rows for one task, based on hash bucket counts."""
    bucket_sizes = df.groupBy(pmod(xxhash64(*keys), lit(_KEY_BUCKETS))).count()
    excess = F.max("count") - F.sum("count") / _KEY_BUCKETS
    return (bucket_sizes.agg(excess).first()[0] or 0) > ROWS_PER_KEY


def assign_balanced_partitions(
    df: DataFrame, run: str, key: str, row_count: int
) -> tuple[DataFrame, int]:
    """Return ``df`` with a :data:`LOT` column for ``repartitionById``, and the partition count.

    Partitions are roughly equal in size and never split a ``key`` within a ``run``. Unlike a hash
    partition, each holds consecutive runs or part of one, so its rows compress much better.
    Only one count per run is collected and broadcast. Rows with a null run are dropped.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(row_count / ROWS_PER_LOT))
    run_sizes = df.groupBy(run).agg(count("*").alias("_size"))
    run_offset = F.sum("_size").over(Window.orderBy(run)) - col("_size")
    with_offsets = df.join(
        broadcast(checkpoint(run_sizes.withColumn("_start", run_offset))), run
    )
    position = col("_start") + pmod(xxhash64(key), "_size")
    partition_id = floor(position / (row_count // num_partitions + 1)).cast("int")
    return (
        with_offsets.withColumn(LOT, partition_id).drop("_start", "_size"),
        num_partitions,
    )


def require_disjoint_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``ValueError`` if a join on ``keys`` would produce duplicate column names."""
    shared_cols = set(left.columns) & set(right.columns) - set(keys)
    if shared_cols:
        raise ValueError(
            f"both sides of the join have the columns {sorted(shared_cols)}"
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal, like ``groupBy``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_group_size(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add each group's row count, avoiding a window that would move the whole group to one task."""
    return null_safe_join(df, df.groupBy(*keys).agg(count("*").alias(name)), keys)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, max_rows: int, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a narrow ``lookup`` table with one row per key.

    ``max_rows`` bounds the row count of ``lookup``. If too large to broadcast, hot keys are salted.
    """
    if max_rows <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, how)
    sides = map(checkpoint, (df, lookup))
    df, lookup, block_keys = assign_salted_blocks(
        *sides, [key], rows_per_block=BROADCAST_ROWS
    )
    return df.join(lookup.hint("merge"), block_keys, how).drop(*block_keys[1:])


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_block: int = PAIRS_PER_BLOCK,
    salt_cols: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to about ``pairs_per_block`` pairs a task.

    Adaptive query execution splits partitions by input size, so it misses keys with modest input
    and very large output. This join counts both sides first. Each side of a hot key is split into
    salt buckets, and each combination of a left and a right bucket is joined as a separate block.

    The salt is a hash of the row, so task retries are deterministic. Duplicate rows get the same
    salt, so aggregate them into one weighted row first. To allow column pruning, list the columns
    that distinguish rows on both sides in ``salt_cols``.

    If ``tasks`` is set, only the left side is split and the block key columns are retained. A
    group or window over those keys and a left row then sees all of its pairs without a shuffle.
    Each task holds its left rows in memory, so derive ``tasks`` from a row count.
    """
    if tasks:
        left, right, block_keys = assign_salted_blocks(
            left,
            right,
            keys,
            pairs_per_block,
            salt_cols,
            ROWS_PER_TASK,
            cut_right=False,
        )
        left, right = (side.repartition(tasks, *block_keys) for side in (left, right))
        return left.hint("shuffle_hash").join(right, block_keys)
    left, right, block_keys = assign_salted_blocks(
        left, right, keys, pairs_per_block, salt_cols
    )
    return left.join(right.hint("merge"), block_keys).drop(*block_keys[len(keys) :])


def assign_salted_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_block: int = PAIRS_PER_BLOCK,
    salt_cols: Sequence[str] | None = None,
    rows_per_block: int = PAIRS_PER_BLOCK,
    cut_right: bool = True,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys as in :func:`balanced_join` and return both sides and the block key columns."""
    key_counts = (
        left.select(*keys, lit(True).alias("_left"))
        .unionByName(right.select(*keys, lit(False).alias("_left")))
        .groupBy(*keys)
        .agg(
            count_if("_left").alias("_lefts"), count_if(~col("_left")).alias("_rights")
        )
    )
    num_blocks = ceil(col("_lefts") / pairs_per_block * col("_rights"))
    right_parts = least(num_blocks, ceil(col("_rights") / math.sqrt(pairs_per_block)))
    right_parts = greatest(right_parts, ceil(col("_rights") / rows_per_block), lit(1))
    right_parts = right_parts if cut_right else lit(1).cast("long")
    left_parts = greatest(
        num_blocks / right_parts, col("_lefts") / rows_per_block, lit(1)
    )
    hot_keys = key_counts.select(
        *keys, ceil(left_parts).alias("_left_parts"), right_parts.alias("_right_parts")
    ).filter("_left_parts > 1 OR _right_parts > 1")
    hot_keys = checkpoint(hot_keys)
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return left, right, list(keys)

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_parts, other_parts = (
            coalesce(f"{side}_parts", lit(1)) for side in (this_side, other_side)
        )
        salt = xxhash64(
            *[name for name in df.columns if not salt_cols or name in salt_cols]
        )
        return (
            df.join(with_join_hint(hot_keys, hot_key_count), list(keys), "left")
            .withColumn(f"{this_side}_part", pmod(salt, num_parts))
            .withColumn(
                f"{other_side}_part", explode(sequence(lit(0), other_parts - 1))
            )
            .drop("_left_parts", "_right_parts")
        )

    block_keys = [*keys, "_left_part", "_right_part"]
    return (
        add_salt(left, "_left", "_right"),
        add_salt(right, "_right", "_left"),
        block_keys,
    )
