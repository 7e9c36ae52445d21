"""Nearest-neighbour search over dense sites, without generating every pair in a search box.

The map is partitioned into cells that span many tiles. Each point is assigned to one cell, and each
site is replicated to every cell its box overlaps. Both sides are counted, and oversized cells are
salted into blocks so that no hotspot overloads a task. The points and sites of each block are then
cogrouped in one shuffle, and a k-d tree finds the nearest sites for each point. The remaining site
columns are joined back afterwards, unless ``carry_sites`` is set.

A point is therefore shuffled once for the search and once per joined site, regardless of site
density. It is replicated only when its cell's sites span multiple blocks. All point columns pass
through the search and Spark cannot prune them, so select only the required columns first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from aerolake.functions.columns import ColumnOrName, present
from aerolake.operators.joins import (
    BROADCAST_ROWS,
    PAIRS_PER_BLOCK,
    assign_salted_blocks,
)
from aerolake.operators.kd_tree import filter_nearest_per_key, find_nearest_rows
from aerolake.operators.ranking import top_per_key
from aerolake.operators.search import SpatialStats, SearchSpec
from aerolake.operators.spatial import (
    CELL_COLUMN,
    POINT_COLUMNS,
    assign_box_cells,
    cell_id_sql,
)
from aerolake.scratch import materialize

# Approximate number of sites compared per point, used to convert a pair limit into a row limit.
_PAIRS_PER_POINT = 16

_SITE_ID = "_site"


def tiled_pairs(
    points: DataFrame,
    keys: Sequence[str],
    sites: DataFrame,
    site_order: Sequence[ColumnOrName],
    spec: SearchSpec,
    stats: SpatialStats,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join each point to its nearest eligible ``sites``, including ties.

    Point columns used by the search must not contain nulls. With ``keep_unmatched``, a point with
    no match in a block is kept with null site columns. When searching for multiple sites, points
    with the same ``keys`` are ranked together within a block, and only their best pairs are returned.
    """
    sites = sites.filter(present(*spec.by, *spec.place_columns))
    rows_per_block = PAIRS_PER_BLOCK // _PAIRS_PER_POINT
    if not spec.carry_sites:
        sites = deduplicate_colocated_sites(sites, spec, site_order)
        # Materialize the IDs so that the search and the join see the same values even after a retry.
        sites = materialize(sites.withColumn(_SITE_ID, monotonically_increasing_id()))
    elif stats.fullest_tile > rows_per_block:
        # Colocated sites share a block, so deduplicate them first to avoid an oversized block.
        sites = materialize(deduplicate_colocated_sites(sites, spec, site_order))

    sides = _assign_cells(points, keys, sites, spec, stats, rows_per_block)
    salt_cols = [*POINT_COLUMNS, *keys, *spec.place_columns]
    points, salted_sites, block_keys = assign_salted_blocks(
        *sides, [CELL_COLUMN, *spec.by], rows_per_block**2, salt_cols, rows_per_block
    )
    temp_cols = [name for name in block_keys if name not in spec.by]
    if spec.carry_sites:
        candidates = deduplicate_colocated_sites(
            salted_sites.repartition(*block_keys), spec, site_order, block_keys
        )
        site_cols = salted_sites.drop(*block_keys).columns
        pairs = _search_blocks(
            points, keys, candidates, block_keys, site_cols, spec, keep_unmatched
        )
        return pairs.drop(*temp_cols)

    search_cols = [
        *block_keys,
        _SITE_ID,
        *spec.place_columns,
        *filter(None, [spec.identity]),
    ]
    candidates = salted_sites.select(*dict.fromkeys(search_cols))
    matches = _search_blocks(
        points, keys, candidates, block_keys, [_SITE_ID], spec, keep_unmatched
    )
    if keep_unmatched or stats.has_hub(_PAIRS_PER_POINT):
        # Include the block in the join key to avoid skew from hot or null site IDs.
        how = "left" if keep_unmatched else "inner"
        pairs = matches.join(salted_sites.hint("merge"), [_SITE_ID, *block_keys], how)
    else:
        pairs = matches.join(sites.drop(*spec.by).hint("merge"), _SITE_ID)
    return pairs.drop(_SITE_ID, *temp_cols)


def deduplicate_colocated_sites(
    sites: DataFrame,
    spec: SearchSpec,
    site_order: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the first ``spec.count`` sites per location by ``site_order``, as they always tie on distance."""
    location_keys = list(dict.fromkeys([*partition_by, *spec.place_columns, *spec.by]))
    if spec.identity:
        sites = top_per_key(sites, [*location_keys, spec.identity], site_order)
    return top_per_key(sites, location_keys, site_order, spec.count)


def _search_blocks(
    points: DataFrame,
    keys: Sequence[str],
    sites: DataFrame,
    block_keys: Sequence[str],
    site_cols: Sequence[str],
    spec: SearchSpec,
    keep_unmatched: bool,
) -> DataFrame:
    """Find each point's nearest sites per block and append their ``site_cols``."""
    null_cols = {
        name: lit(None).cast(sites.schema[name].dataType) for name in site_cols
    }
    empty_result = points.withColumns(null_cols).limit(0)
    # The UDF receives timestamps in the session time zone but must return them in UTC.
    arrow_schema = empty_result.toArrow().schema

    def match_block(block_points: pa.Table, block_sites: pa.Table) -> pa.Table:
        matches = find_nearest_rows(block_points, block_sites, spec)
        # Keep repeated points or sites adjacent so that they compress well in the shuffle.
        if spec.count > 1 and matches.size:
            point_indices, site_indices = filter_nearest_per_key(
                matches, block_points, keys, block_sites, spec
            )
        else:
            point_indices, site_indices = matches[
                :, np.argsort(matches[1], kind="stable")
            ]
        result = block_points.take(point_indices)
        for name in site_cols:
            result = result.append_column(name, block_sites[name].take(site_indices))
        if keep_unmatched:
            unmatched = block_points.filter(
                np.bincount(point_indices, minlength=len(block_points)) == 0
            )
            result = pa.concat_tables([result, unmatched], promote_options="default")
        return result.cast(arrow_schema)

    return (
        points.groupBy(*block_keys)
        .cogroup(sites.groupBy(*block_keys))
        .applyInArrow(match_block, empty_result.schema)
    )


def _assign_cells(
    points: DataFrame,
    keys: Sequence[str],
    sites: DataFrame,
    spec: SearchSpec,
    stats: SpatialStats,
    rows_per_block: int,
) -> tuple[DataFrame, DataFrame]:
    """Add :data:`CELL_COLUMN` to both sides so that each point shares a cell with all eligible sites."""
    if spec.degrees is not None and stats.sites > BROADCAST_ROWS:
        # Wider cells replicate fewer sites to neighbouring cells. A search box covers four tiles.
        boxes = max(1, math.isqrt(int(rows_per_block / (4 * stats.typical_tile))))
        return assign_box_cells(points, sites, spec.by, spec.degrees, boxes)
    # Otherwise replicate all sites to one bucket per core, capped so replicas do not outnumber points.
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(1, min(parallelism, stats.points // max(stats.sites, 1)))
    point_cell = cell_id_sql(
        spec.by, [f"pmod(hash({', '.join([*POINT_COLUMNS, *keys])}), {num_buckets})"]
    )
    all_cells = ", ".join(
        cell_id_sql(spec.by, [str(bucket)]) for bucket in range(num_buckets)
    )
    return (
        points.withColumn(CELL_COLUMN, expr(point_cell)),
        sites.withColumn(CELL_COLUMN, expr(f"explode(array({all_cells}))")),
    )
