"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Of all sampling rates ``r`` that give each source its target word count, the mix uses those closest
to sampling every document once, as measured by ``sum(r log r - r)``. The dual problem has one
Lagrange multiplier per source, and the rates are ``min(cap, exp(multiplier * size))``.
Newton's method minimises the dual, with one Spark aggregation per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    exp,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from aerolake.llm.steps import store
from aerolake.llm.text import TextBuffer, select_id_and_text, slice_batches

# Sources are part of the mix configuration, and each adds a row to a broadcast table.
MAX_SOURCES = 250_000

_TOLERANCE = 1e-9
_MAX_STEPS = 200

type Source = str | None


def count_words(documents: DataFrame) -> DataFrame:
    """Return a materialised table of each row's ``doc_id``, ``source`` and ``size`` (word count)."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            word_counts = TextBuffer(batch["text"]).words().counts
            yield batch.drop_columns("text").append_column(
                "size", pa.array(word_counts)
            )

    texts = select_id_and_text(documents, col("source").cast("string"))
    return store(
        texts.mapInArrow(count_batch_words, "doc_id long, source string, size long")
    )


def collect_source_totals(word_counts: DataFrame) -> dict[Source, tuple[int, int]]:
    """Collect word and row counts per source, sorted by code point with nulls last."""
    totals = word_counts.groupBy("source").agg(F.sum("size"), count("*"))
    rows = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return {source: (word_count, doc_count) for source, word_count, doc_count in rows}


def mix_sources(
    word_counts: DataFrame,
    weights: Mapping[Source, float],
    max_copies: int = 3,
    lot_rows: int = 10_000,
) -> DataFrame:
    """Assign a copy count to each row of :func:`count_words`, preserving the total word count.

    The total is allocated to sources by weight, capped at ``max_copies`` times each source's size.
    Adds ``source_size``, ``target``, the sampling ``rate``, integer ``copies`` and ``taken`` (words
    sampled). Rates are rounded deterministically in per-source buckets of about ``lot_rows`` rows.

    Null is a valid source, and sources without a weight are not sampled. Rows with no words get
    zero copies. Long documents are never split. Ties in size are broken by a hash of the id.
    Duplicate rows are treated as separate documents, each with its own output row. Empty input
    returns an empty result. Columns other than ``doc_id``, ``source`` and ``size`` are ignored.
    """
    word_counts = word_counts.select("doc_id", "source", "size")
    totals = collect_source_totals(word_counts)
    sources = list(totals)
    source_sizes, doc_counts = (
        np.array(list(totals.values()), np.int64).reshape(-1, 2).T
    )
    targets = compute_capped_targets(
        source_sizes, np.array([weights.get(s, 0) for s in sources]), max_copies
    )
    source_lookup = _build_source_lookup(
        word_counts.sparkSession,
        sources,
        source_size=source_sizes,
        target=targets,
        multiplier=_solve_dual(word_counts, sources, source_sizes, targets, max_copies),
        lots=-(-doc_counts // lot_rows),
    )
    with_rates = _join_source_lookup(word_counts, source_lookup).withColumns(
        {"rate": _sampling_rate(max_copies), "draw": xxhash64("doc_id")}
    )
    with_rates = with_rates.withColumn("lot", pmod("draw", "lots")).drop(
        "multiplier", "lots", "index"
    )
    schema = with_rates.withColumn("copies", lit(None).cast("int")).schema
    buckets = with_rates.groupBy("source", "lot")
    with_copies = buckets.applyInArrow(
        lambda bucket: _round_bucket_copies(bucket, max_copies), schema
    )
    return with_copies.drop("draw", "lot").withColumn(
        "taken", col("copies") * col("size")
    )


def compute_capped_targets(
    source_sizes: np.ndarray, weights: np.ndarray, max_copies: int
) -> np.ndarray:
    """Allocate all words by weight, redistributing any excess until no source exceeds its cap."""
    caps = max_copies * source_sizes.astype(float)
    targets = np.zeros(len(source_sizes))
    active = weights > 0
    while active.any():
        remaining = source_sizes.sum() - targets[~active].sum()
        targets[active] = remaining * weights[active] / weights[active].sum()
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap], active = caps[over_cap], active & ~over_cap
    return targets


def _solve_dual(
    word_counts: DataFrame,
    sources: list[Source],
    source_sizes: np.ndarray,
    targets: np.ndarray,
    cap: int,
) -> np.ndarray:
    """Solve for the multipliers at which the dual's gradient (expected minus target words) is zero.

    Sources are disjoint, so the Hessian is diagonal. The cap makes the gradient non-smooth, so the
    solver falls back to bisection when a Newton step would leave the interval bracketing the root.
    """
    histogram = store(word_counts.groupBy("source", "size").count().hint("rebalance"))
    multipliers = np.select(
        [targets <= 0, targets >= cap * source_sizes], [-np.inf, math.log(cap)], 0.0
    )
    unconverged = (targets > 0) & (targets < cap * source_sizes)
    low = np.zeros(len(source_sizes))
    high = np.full(len(source_sizes), math.log(cap))
    low[unconverged] = (
        np.minimum(np.log(targets[unconverged] / source_sizes[unconverged]), 0) - 1
    )

    expected = col("count") * col("size") * _sampling_rate(cap)
    curvature = when(_sampling_rate(cap) < cap, expected * col("size")).otherwise(0.0)
    for _ in range(_MAX_STEPS):
        if not unconverged.any():
            return multipliers
        source_lookup = _build_source_lookup(
            word_counts.sparkSession, sources, multiplier=multipliers
        )
        by_source = _join_source_lookup(histogram, source_lookup).groupBy("index")
        sums = by_source.agg(F.sum(expected), F.sum(curvature)).collect()
        _, expected_totals, hessian = np.array(sorted(sums)).T
        gradient = expected_totals - targets
        unconverged &= np.abs(gradient) > _TOLERANCE * targets
        low = np.where(gradient < 0, multipliers, low)
        high = np.where(gradient > 0, multipliers, high)
        with np.errstate(divide="ignore", invalid="ignore"):
            updated = multipliers - gradient / hessian
            updated = np.where(
                (updated > low) & (updated < high), updated, (low + high) / 2
            )
        multipliers = np.where(unconverged, updated, multipliers)
    raise ArithmeticError(f"the multipliers did not settle in {_MAX_STEPS} steps")


def _sampling_rate(cap: int) -> Column:
    capped_rate = least(exp(col("multiplier") * col("size")), lit(float(cap)))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _build_source_lookup(
    spark: SparkSession, sources: list[Source], **columns: np.ndarray
) -> DataFrame:
    key_columns = {
        "name": pa.array(sources, pa.string()),
        "index": np.arange(len(sources)),
    }
    return spark.createDataFrame(pa.table(key_columns | columns))


def _join_source_lookup(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    return df.join(
        broadcast(source_lookup), col("source").eqNullSafe(col("name"))
    ).drop("name")


def _round_bucket_copies(bucket: pa.Table, cap: int) -> pa.Table:
    """Round rates to copy counts, longest document first, carrying the rounding error forward.

    Errors do not accumulate, so a bucket is within about one short document of its expected words.
    """
    bucket = bucket.sort_by([("size", "descending"), ("draw", "ascending")])
    # Round off floating-point noise so the result does not depend on Spark's summation order.
    rates = bucket["rate"].to_numpy().round(6)
    copies, residual = [], 0.0
    for size, rate in zip(bucket["size"].to_pylist(), rates.tolist()):
        residual += rate * size
        copies.append(min(max(round(residual / size), 0), cap) if size else 0)
        residual -= copies[-1] * size
    return bucket.append_column("copies", pa.array(copies, pa.int32()))
