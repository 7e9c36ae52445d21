"""Branch-and-bound candidate pruning for approximate nearest-neighbour search over dense sites.

Sites are grouped into tiles, and dense tiles are recursively split into subtiles. Points then
traverse this hierarchy with one equi-join per level:

* each tile's most central site is its representative, or *witness*, and the nearest witness seen
  so far gives an upper bound on the distance to a point's nearest site;
* a point descends only into tiles whose bounding box is within that distance;
* in deep hierarchies, a point's branches share their bounds to limit fan-out.

A tile is pruned only if none of its sites can be nearer by more than the distance tolerance. Each
row holds the subtile summaries of at most one tile, and each join does bounded work per point.
If the statistics show a hotspot, the points in hot tiles are salted in every non-broadcast join.

Sites are compared by cosine similarity (the dot product of unit vectors), which is higher for
nearer sites and needs no trigonometry per pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode_outer, expr, lit, nvl2

from aerolake.functions.geo import EARTH_RADIUS_KM, unit_vector
from aerolake.operators.joins import (
    BROADCAST_ROWS,
    PAIRS_PER_BLOCK,
    assign_salted_blocks,
    with_join_hint,
    repartition_small_input,
)
from aerolake.operators.search import SpatialStats, SearchSpec
from aerolake.operators.spatial import (
    PADDING_FACTOR,
    POINT_COLUMNS,
    SITE_COLUMNS,
    cell_id_sql,
)
from aerolake.scratch import checkpoint

_SUBTILES_PER_AXIS = 4
# Up to this many levels, following all of a point's branches is cheaper than another shuffle.
_LEVELS_WITHOUT_BOUND_SHARING = 2
_MIN_TILE_DEGREES = 1e-6
# Well above the rounding error of a cosine similarity, so that equidistant sites are all kept.
_SIMILARITY_TOLERANCE = 1e-14
# Sentinel below any possible cosine similarity.
_NO_BOUND = -2.0

_POINT_VECTOR = ("_px", "_py", "_pz")
_SITE_VECTOR = ("_x", "_y", "_z")


def find_approx_candidate_pairs(
    points: DataFrame,
    keys: Sequence[str],
    sites: DataFrame,
    candidates: DataFrame,
    spec: SearchSpec,
    stats: SpatialStats,
) -> DataFrame:
    """Join each point to a few ``candidates``, including one within tolerance of the nearest.

    The tile hierarchy is built from ``sites``, which must have the same locations as ``candidates``
    but may contain duplicates.
    """
    levels, candidates = _build_levels(sites, candidates, spec, stats)
    root_coords = spec.top_places(POINT_COLUMNS) if spec.degrees else []
    frontier = (
        repartition_small_input(points, stats.points)
        .withColumns(dict(zip(_POINT_VECTOR, unit_vector(*POINT_COLUMNS))))
        .withColumn("_tile", expr(cell_id_sql(spec.by, root_coords)))
        .withColumns({"_bound": lit(_NO_BOUND), "_best": lit(1.0)})
    )
    pairs_per_point = 2 * spec.tile_sites

    def join_on_tile(
        left: DataFrame, right: DataFrame, how: str, pairs_per_block: int
    ) -> DataFrame:
        tile_keys = join_keys = ["_tile", *spec.by]
        if stats.has_hub(pairs_per_point):
            sides = map(checkpoint, (left, right))
            salt_cols = [*tile_keys, *keys, *POINT_COLUMNS, *SITE_COLUMNS]
            left, right, join_keys = assign_salted_blocks(
                *sides, tile_keys, pairs_per_block, salt_cols
            )
        return left.join(right.hint("merge"), join_keys, how).drop(
            *join_keys[len(tile_keys) :]
        )

    for depth, level in enumerate(levels):
        parents = _group_by_parent_tile(level, spec)
        if level.at_most <= BROADCAST_ROWS:
            frontier = frontier.join(broadcast(parents), ["_tile", *spec.by], level.how)
        else:
            frontier = join_on_tile(
                frontier, parents, level.how, PAIRS_PER_BLOCK // pairs_per_point
            )
        frontier = _descend(frontier, spec)
        if depth > 0 and len(levels) > _LEVELS_WITHOUT_BOUND_SHARING:
            frontier = _share_bounds(frontier, keys, spec)
    if stats.may_broadcast() and not stats.has_hub(pairs_per_point):
        pairs = frontier.join(candidates, ["_tile", *spec.by])
    else:
        pairs = join_on_tile(frontier, candidates, "inner", PAIRS_PER_BLOCK)
    temp_cols = [
        "_tile",
        "_parent",
        "_offset",
        "_bound",
        "_best",
        *_POINT_VECTOR,
        *_SITE_VECTOR,
    ]
    return pairs.filter(
        f"{_cosine_similarity_sql()} >= _bound AND {spec.allows()}"
    ).drop(*temp_cols)


class _TileLevel(NamedTuple):
    """One level of the hierarchy: tile summaries, each with the ``_parent`` it is reached from."""

    parts: DataFrame
    at_most: int
    # Join type: points with no subtiles are dropped ("inner") or kept in their current tile ("left").
    how: str


def _build_levels(
    sites: DataFrame, candidates: DataFrame, spec: SearchSpec, stats: SpatialStats
) -> tuple[list[_TileLevel], DataFrame]:
    """Return the tile levels from coarse to fine, and ``candidates`` assigned to their leaf tiles."""
    position_exprs = dict(zip(_SITE_VECTOR, unit_vector(*SITE_COLUMNS)))
    position_exprs |= _tile_position_columns(spec.by, spec.top_places(SITE_COLUMNS))
    remaining_sites = sites.select(*spec.by, *spec.place_columns).withColumns(
        position_exprs
    )
    candidates = candidates.withColumns(position_exprs)

    tiles = checkpoint(_summarize_tiles(remaining_sites, ["_tile"], spec))
    levels = [_build_top_level(tiles, stats.tiles, spec)]
    while True:
        dense_tiles = _find_dense_tiles(tiles, spec)
        dense_tile_count, max_sites = dense_tiles.selectExpr(
            "count(*)", "max(_sites)"
        ).first()
        # Each level adds a join over all points, so slightly oversized tiles do not justify another.
        if (max_sites or 0) <= 2 * spec.tile_sites:
            return levels, candidates
        dense_tiles = with_join_hint(dense_tiles.drop("_sites"), dense_tile_count)
        candidates = _split_dense_tiles(candidates, dense_tiles, spec, "left")
        remaining_sites = _split_dense_tiles(
            remaining_sites, dense_tiles, spec, "inner"
        )
        if dense_tile_count > BROADCAST_ROWS:
            # Checkpoint so that the next level does not recompute the shuffle join.
            remaining_sites = checkpoint(remaining_sites)
        tiles = checkpoint(
            _summarize_tiles(remaining_sites, ["_tile", "_parent"], spec)
        )
        levels.append(
            _TileLevel(tiles, dense_tile_count * _SUBTILES_PER_AXIS**2, "left")
        )


def _tile_position_columns(
    keys: Sequence[str], grid_coords: Sequence[str]
) -> dict[str, Column]:
    """Return columns for a site's tile ID and its squared distance from the tile centre."""
    offset = " + ".join(f"pow(pmod({coord}, 1) - 0.5D, 2)" for coord in grid_coords)
    return {"_tile": expr(cell_id_sql(keys, grid_coords)), "_offset": expr(offset)}


def _summarize_tiles(
    sites: DataFrame, tile_keys: Sequence[str], spec: SearchSpec
) -> DataFrame:
    """Compute the site count, bounding box and witness of each tile."""
    agg_exprs = ["count(*) AS _sites"]
    agg_exprs += [
        f"{agg_func}(double({axis})) AS _{agg_func}_{axis}"
        for axis in [*SITE_COLUMNS, *_SITE_VECTOR]
        for agg_func in ("min", "max")
    ]
    agg_exprs += [
        f"min_by({name}, _offset) AS _witness_{name}"
        for name in [*spec.place_columns, *_SITE_VECTOR]
    ]
    return sites.groupBy(*tile_keys, *spec.by).agg(*map(expr, agg_exprs))


def _build_top_level(tiles: DataFrame, tile_count: int, spec: SearchSpec) -> _TileLevel:
    """Link each top-level tile to its 3x3 neighbourhood, or to one root if there is no search box."""
    row, column = spec.top_places(["_min_lat", "_min_lon"])
    offsets = product((-1, 0, 1), repeat=2)
    neighbours = [
        (f"floor({row}) + {dy}", f"floor({column}) + {dx}") for dy, dx in offsets
    ]
    parent_ids = [
        cell_id_sql(spec.by, coords)
        for coords in (neighbours if spec.degrees else [()])
    ]
    replicated_tiles = tiles.selectExpr(
        "*", f"explode(array({', '.join(parent_ids)})) AS _parent"
    )
    return _TileLevel(replicated_tiles, len(parent_ids) * tile_count, "inner")


def _find_dense_tiles(tiles: DataFrame, spec: SearchSpec) -> DataFrame:
    """Return the tiles to split, each with its bounding box origin and subtile width."""
    extent = "greatest(_max_lat - _min_lat, _max_lon - _min_lon)"
    width = f"{extent} * {PADDING_FACTOR / _SUBTILES_PER_AXIS}D AS _width"
    splittable = tiles.filter(
        f"_sites > {spec.tile_sites} AND {extent} > {_MIN_TILE_DEGREES}"
    )
    return splittable.selectExpr(
        "_tile", *spec.by, "_sites", "_min_lat", "_min_lon", width
    )


def _split_dense_tiles(
    sites: DataFrame, dense_tiles: DataFrame, spec: SearchSpec, how: str
) -> DataFrame:
    """Reassign the sites in dense tiles to subtiles."""
    subtile_exprs = _tile_position_columns(
        ["_tile"], [f"({axis} - _min_{axis}) / _width" for axis in SITE_COLUMNS]
    )
    subtile_exprs |= {
        "_parent": col("_tile"),
        "_tile": nvl2("_width", subtile_exprs["_tile"], "_tile"),
    }
    joined = sites.join(dense_tiles, ["_tile", *spec.by], how)
    return joined.withColumns(subtile_exprs).drop("_min_lat", "_min_lon", "_width")


def _group_by_parent_tile(level: _TileLevel, spec: SearchSpec) -> DataFrame:
    """Collect each parent tile's subtile summaries into a ``_parts`` array."""
    summary_fields = ", ".join(level.parts.drop("_parent", "_sites", *spec.by).columns)
    return level.parts.groupBy(expr("_parent AS _tile"), *spec.by).agg(
        expr(f"collect_list(struct({summary_fields})) AS _parts")
    )


def _descend(frontier: DataFrame, spec: SearchSpec) -> DataFrame:
    """Explode each point into the subtiles in ``_parts``, update its bounds and prune branches."""
    return (
        frontier.withColumn(
            "_witnessed", expr(f"{_witnessed(spec)} - {_SIMILARITY_TOLERANCE}")
        )
        .withColumn("_part", explode_outer("_parts"))
        .withColumn("_bound", expr("greatest(_bound, _witnessed)"))
        .withColumn(
            "_best", expr(f"if(_part IS NULL, _best, {_similarity_upper_bound_sql()})")
        )
        .filter(f"_part IS NULL OR {_is_candidate_tile_sql(spec)}")
        .withColumn("_tile", expr("coalesce(_part._tile, _tile)"))
        .drop("_parts", "_part", "_witnessed")
    )


def _share_bounds(
    frontier: DataFrame, keys: Sequence[str], spec: SearchSpec
) -> DataFrame:
    """Apply each point's tightest bound to all of its branches and prune those that cannot meet it."""
    point_keys = [*POINT_COLUMNS, *keys, *spec.by, *filter(None, [spec.valid_at])]
    tightest_bound = F.max("_bound").over(Window.partitionBy(*point_keys))
    return frontier.withColumn("_bound", tightest_bound).filter("_best >= _bound")


def _cosine_similarity_sql(prefix: str = "") -> str:
    return " + ".join(
        f"{point_col} * {prefix}{site_col}"
        for point_col, site_col in zip(_POINT_VECTOR, _SITE_VECTOR)
    )


def _witnessed(spec: SearchSpec) -> str:
    """Return SQL for the highest similarity of an eligible witness, or ``_NO_BOUND`` if none exists."""
    prefix = "part._witness_"
    similarity = f"if({spec.allows(prefix)}, {_cosine_similarity_sql(prefix)}, null)"
    return f"least(1D, coalesce(array_max(transform(_parts, part -> {similarity})), {_NO_BOUND}D))"


def _similarity_upper_bound_sql() -> str:
    """Return SQL for an upper bound on the cosine similarity of any site in ``_part``."""
    squared_distance = " + ".join(
        f"pow(greatest(_part._min_{site_col} - {point_col}, {point_col} - _part._max_{site_col}, 0D), 2)"
        for point_col, site_col in zip(_POINT_VECTOR, _SITE_VECTOR)
    )
    return f"1 - ({squared_distance}) / 2"


def _is_candidate_tile_sql(spec: SearchSpec) -> str:
    """Return a SQL predicate for whether ``_part`` may contain a candidate site for the point."""
    conditions = []
    if spec.degrees is not None:
        max_degrees = spec.degrees * PADDING_FACTOR
        conditions += [
            f"greatest(_part._min_{site_col} - {point_col}, {point_col} - _part._max_{site_col}) <= {max_degrees}D"
            for point_col, site_col in zip(POINT_COLUMNS, SITE_COLUMNS)
        ]
    conditions.append("_best >= _bound")
    # If a witness of these subtiles sets the bound, keep its subtile. Keep the others only if they
    # could improve on it by more than the distance tolerance.
    max_acceptable_angle = (
        f"acos(greatest(_best, -1D)) * {1 + spec.spare_ratio}D"
        f" + {spec.spare_km / EARTH_RADIUS_KM}D"
    )
    conditions.append(
        f"(_witnessed < _bound OR {_cosine_similarity_sql('_part._witness_')} >= _bound"
        f" OR acos(_bound) > {max_acceptable_angle})"
    )
    return " AND ".join(conditions)
