"""Nearest-neighbour joins whose cost per point barely grows with site density.

Joining each point to every site in its box costs O(points * sites) when both are dense, so that
strategy is used only when counts show there are few pairs. Otherwise, and for global searches,
:mod:`aerolake.operators.tiles` prunes the candidate sites first. Both strategies are exact.
Approximate searches always use :mod:`aerolake.operators.witnesses`, so their results do not depend
on those counts or on how the work is split into blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from aerolake.functions.columns import ColumnOrName, present
from aerolake.operators.joins import (
    LOT,
    PAIRS_PER_BLOCK,
    balanced_join,
    require_disjoint_columns,
)
from aerolake.operators.ranking import top_per_key
from aerolake.operators.search import SpatialStats, SearchSpec
from aerolake.operators.spatial import (
    CELL_COLUMN,
    POINT_COLUMNS,
    SITE_COLUMNS,
    assign_box_cells,
    pair_distance_km,
)
from aerolake.operators.tiles import deduplicate_colocated_sites, tiled_pairs
from aerolake.operators.witnesses import find_approx_candidate_pairs

# Number of tiles in the square that contains all candidate sites for a cell.
_TILES_AROUND_CELL = 16


def nearest_join(
    points: DataFrame,
    sites: DataFrame,
    key: Sequence[str],
    search: SearchSpec = SearchSpec(),
    site_order: Sequence[ColumnOrName] = SITE_COLUMNS,
    point_order: Sequence[ColumnOrName] = POINT_COLUMNS,
    keep_unmatched: bool = False,
    load: SpatialStats | None = None,
    lots: int | None = None,
) -> DataFrame:
    """Return the nearest point-site pair for each value of ``key`` and ``search.by``.

    Points have ``latitude`` and ``longitude``; sites have ``lat`` and ``lon``. The result has the
    columns of both plus ``distance_km`` and ``rank``. Ties are broken by ``site_order``, then by
    ``point_order``. Keys with no site in range are dropped, unless ``keep_unmatched`` is set, in
    which case they get one row with null site columns.

    Statistics are computed on both sides before the join, so checkpoint expensive inputs or pass
    precomputed statistics as ``load``. For points from
    :func:`~aerolake.operators.joins.assign_balanced_partitions`, pass the partition count as
    ``lots`` to partition the output by the assigned IDs.
    """
    if keep_unmatched and search.count > 1:
        raise ValueError("unmatched points can only be kept in a search for one site")
    load = load or _compute_spatial_stats(points, sites, search)
    pairs = find_candidate_pairs(
        points, sites, key, search, site_order, point_order, keep_unmatched, load
    )
    pairs = pairs.withColumn("distance_km", pair_distance_km())
    group_keys = [*key, *search.by]
    order_by = ["distance_km", *site_order, *point_order]
    if lots:
        pairs = pairs.repartitionById(lots, LOT)
        group_keys = [*group_keys, LOT]
    elif search.count > 1 and _needs_tiles(search, load):
        # Blocks emit only the top pairs, even for a hot key, so both rankings can share a shuffle.
        pairs = pairs.repartition(*group_keys)
    if search.identity:
        pairs = top_per_key(pairs, [*group_keys, search.identity], order_by)
    return top_per_key(pairs, group_keys, order_by, search.count, rank="rank")


def find_candidate_pairs(
    points: DataFrame,
    sites: DataFrame,
    key: Sequence[str],
    search: SearchSpec = SearchSpec(),
    site_order: Sequence[ColumnOrName] = SITE_COLUMNS,
    point_order: Sequence[ColumnOrName] = POINT_COLUMNS,
    keep_unmatched: bool = False,
    load: SpatialStats | None = None,
) -> DataFrame:
    """Return a few eligible pairs per point, a superset of those :func:`nearest_join` returns.

    With ``keep_unmatched``, unmatched points (and possibly others) get a row with null site columns.
    """
    require_disjoint_columns(points, sites, search.by)
    load = load or _compute_spatial_stats(points, sites, search)
    can_match = _can_match(search)
    valid_points = points.filter(can_match)
    sites = sites.filter(present(*SITE_COLUMNS))
    if load.has_hot_position:
        valid_points = top_per_key(
            valid_points, [*key, *search.by, *POINT_COLUMNS], point_order
        )
    if not search.is_exact:
        deduped_sites = deduplicate_colocated_sites(sites, search, site_order)
        pairs = find_approx_candidate_pairs(
            valid_points, key, sites, deduped_sites, search, load
        )
        unpaired = points
    elif _needs_tiles(search, load):
        pairs = tiled_pairs(
            valid_points, key, sites, site_order, search, load, keep_unmatched
        )
        unpaired = points.filter(~can_match)
    else:
        pairs = _box_pairs(valid_points, key, sites, search, load)
        unpaired = points
    return (
        pairs.unionByName(unpaired, allowMissingColumns=True)
        if keep_unmatched
        else pairs
    )


def _can_match(search: SearchSpec) -> Column:
    return present(*POINT_COLUMNS, *search.by, *filter(None, [search.valid_at]))


def _compute_spatial_stats(
    points: DataFrame, sites: DataFrame, search: SearchSpec
) -> SpatialStats:
    return SpatialStats.measure(
        points.filter(_can_match(search)), sites.filter(present(*SITE_COLUMNS)), search
    )


def _needs_tiles(search: SearchSpec, load: SpatialStats) -> bool:
    return search.degrees is None or load.is_dense(search)


def _box_pairs(
    points: DataFrame,
    key: Sequence[str],
    sites: DataFrame,
    search: SearchSpec,
    load: SpatialStats,
) -> DataFrame:
    """Join each point to every eligible site in its search box."""
    points, sites = assign_box_cells(points, sites, search.by, search.degrees)
    join_keys = [CELL_COLUMN, *search.by]
    if load.has_hub(_TILES_AROUND_CELL * load.fullest_tile):
        pairs = balanced_join(
            points,
            sites,
            join_keys,
            PAIRS_PER_BLOCK,
            [*key, *POINT_COLUMNS, *SITE_COLUMNS],
        )
    else:
        pairs = points.join(
            sites if load.may_broadcast(4) else sites.hint("merge"), join_keys
        )
    return pairs.filter(search.allows()).drop(CELL_COLUMN)
