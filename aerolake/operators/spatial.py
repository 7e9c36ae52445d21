"""Range joins between points and sites, rewritten as equi-joins on grid cells.

Points have ``latitude`` and ``longitude``; sites have ``lat`` and ``lon``. Each point is assigned to
one cell, and each site is replicated to every cell its range overlaps, so each pair is produced
exactly once. The exact predicate is evaluated only within a cell. Null coordinates never match.

Use these joins when every pair in range is needed, and aggregate immediately afterwards to avoid
shuffling the pairs. To find the nearest site, use :mod:`aerolake.operators.nearest` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from aerolake.functions.columns import present
from aerolake.functions.geo import (
    SEARCH_DEGREES,
    chord_length,
    haversine_km,
    unit_vector,
    within_box,
)
from aerolake.operators.joins import (
    PAIRS_PER_BLOCK,
    balanced_join,
    require_disjoint_columns,
)

POINT_COLUMNS = ("latitude", "longitude")
SITE_COLUMNS = ("lat", "lon")
CELL_COLUMN = "_cell"

# Ranges are padded by this factor so that rounding errors cannot drop a pair on the boundary.
PADDING_FACTOR = 1 + 1e-9


def pair_distance_km() -> Column:
    """Return the haversine distance between the point and the site of a joined row."""
    return haversine_km(*POINT_COLUMNS, *SITE_COLUMNS)


def cell_id_sql(keys: Sequence[str], grid_coords: Sequence[str]) -> str:
    """Return SQL that hashes ``keys`` and coordinates in cell units into a cell ID.

    A single hashed key sorts fastest. Collisions only cost extra evaluations of the exact predicate.
    """
    hash_args = [*keys, *(f"floor({coord})" for coord in grid_coords)]
    return f"xxhash64({', '.join(hash_args) or 0})"


def assign_box_cells(
    points: DataFrame,
    sites: DataFrame,
    by: Sequence[str],
    degrees: float,
    boxes: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Add :data:`CELL_COLUMN` so that pairs within ``degrees`` share a cell ``boxes`` search boxes wide."""
    return _with_cells(
        points, sites, by, lambda *axes: list(map(col, axes)), degrees, boxes
    )


def assign_radius_cells(
    points: DataFrame, sites: DataFrame, by: Sequence[str], radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Add :data:`CELL_COLUMN` to both sides so that pairs within ``radius_km`` share a cell.

    Cells are cubes in 3D Cartesian space, so they also work at the poles and across the antimeridian.
    """
    return _with_cells(points, sites, by, unit_vector, chord_length(radius_km))


def _with_cells(
    points: DataFrame,
    sites: DataFrame,
    by: Sequence[str],
    to_axes: Callable[[str, str], list[Column]],
    max_distance: float,
    ranges_per_cell: int = 1,
) -> tuple[DataFrame, DataFrame]:
    if not max_distance > 0:
        raise ValueError("the range of a spatial join must be positive")
    require_disjoint_columns(points, sites, by)

    def add_cell_column(
        df: DataFrame, coord_cols: Sequence[str], replicate: bool
    ) -> DataFrame:
        axes = {f"_axis{i}": axis for i, axis in enumerate(to_axes(*coord_cols))}
        grid_coords = [
            f"{axis} / {2 * max_distance * PADDING_FACTOR * ranges_per_cell}D"
            for axis in axes
        ]
        cell_expr = cell_id_sql(by, grid_coords)
        if replicate:
            # A site's range is at most one cell wide, so it overlaps one or two cells per axis.
            half_range = f"{0.5 / ranges_per_cell}D"
            lower_bounds = [f"floor({coord} - {half_range})" for coord in grid_coords]
            bounds = [
                (low, f"least({low} + 1, {coord} + {half_range})")
                for low, coord in zip(lower_bounds, grid_coords)
            ]
            cell_ids = ", ".join(cell_id_sql(by, corner) for corner in product(*bounds))
            cell_expr = f"explode(array_distinct(array({cell_ids})))"
        with_axes = df.filter(present(*coord_cols)).withColumns(axes)
        return with_axes.withColumn(CELL_COLUMN, expr(cell_expr)).drop(*axes)

    return add_cell_column(points, POINT_COLUMNS, replicate=False), add_cell_column(
        sites, SITE_COLUMNS, replicate=True
    )


def box_join(
    points: DataFrame,
    sites: DataFrame,
    by: Sequence[str] = (),
    degrees: float = SEARCH_DEGREES,
    pairs_per_block: int = PAIRS_PER_BLOCK,
    boxes: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Join each point to all sites with the same ``by`` keys within ``degrees`` on both axes.

    A larger ``boxes`` widens the cells, which replicates fewer sites but compares more pairs. If
    ``tasks`` is set, all pairs for a point stay in one task and the block key columns are kept; see
    :func:`~aerolake.operators.joins.balanced_join`.
    """
    points, sites = assign_box_cells(points, sites, by, degrees, boxes)
    pairs = balanced_join(
        points, sites, [CELL_COLUMN, *by], pairs_per_block, tasks=tasks
    )
    pairs = pairs.filter(within_box(*POINT_COLUMNS, *SITE_COLUMNS, degrees))
    return pairs if tasks else pairs.drop(CELL_COLUMN)


def radius_join(
    points: DataFrame, sites: DataFrame, radius_km: float, by: Sequence[str] = ()
) -> DataFrame:
    """Join each point to all sites with the same ``by`` keys within ``radius_km``.

    Adds ``distance_km``.
    """
    points, sites = assign_radius_cells(points, sites, by, radius_km)
    pairs = balanced_join(points, sites, [CELL_COLUMN, *by]).withColumn(
        "distance_km", pair_distance_km()
    )
    return pairs.filter(col("distance_km") <= radius_km).drop(CELL_COLUMN)
