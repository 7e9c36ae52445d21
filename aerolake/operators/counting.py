"""Count the sites in each point's search box without enumerating point-site pairs.

Spark cogroups each cell's points and sites into blocks of bounded size. Within a block, a box maps
to a range of latitude ranks and a range of longitude ranks, and a wavelet matrix (Claude and
Navarro, 2012) answers that 2D range query in logarithmic time. The counts are exact.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from aerolake.functions.geo import SEARCH_DEGREES
from aerolake.operators.joins import assign_salted_blocks
from aerolake.operators.spatial import (
    CELL_COLUMN,
    POINT_COLUMNS,
    SITE_COLUMNS,
    assign_box_cells,
)
from aerolake.schemas import LONG, struct

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cells span several boxes, which reduces site replication for only a few more steps per point.
_CELL_WIDTH_BOXES = 8


def box_counts(
    points: DataFrame,
    sites: DataFrame,
    by: Sequence[str] = (),
    degrees: float = SEARCH_DEGREES,
    rows_per_block: int = 100_000,
) -> DataFrame:
    """Sum ``count`` by ``band`` over the sites in each point's search box.

    ``sites`` must have integer ``band`` and ``count`` columns. A point may get several rows for
    one band, each holding a partial sum. Bands with no sites in the box produce no row.
    """
    schema = struct(points.schema, band=LONG, count=LONG)
    sites = sites.select(
        *by, *SITE_COLUMNS, col("band").cast("long"), col("count").cast("long")
    )
    points, sites = assign_box_cells(points, sites, by, degrees, _CELL_WIDTH_BOXES)
    points, sites, block_keys = assign_salted_blocks(
        points,
        sites,
        [CELL_COLUMN, *by],
        rows_per_block**2,
        rows_per_block=rows_per_block,
    )
    # Rename the keys to avoid ambiguous column references when both sides derive from one table.
    sites = sites.withColumnsRenamed({name: f"_site{name}" for name in block_keys})
    cogrouped = points.groupBy(*block_keys).cogroup(
        sites.groupBy(*[f"_site{name}" for name in block_keys])
    )
    point_cols = schema.names[:-2]
    arrow_schema = to_arrow_schema(schema)
    return cogrouped.applyInArrow(
        lambda left, right: _count_block(left.select(point_cols), right, degrees).cast(
            arrow_schema
        ),
        schema,
    )


def _count_block(points: pa.Table, sites: pa.Table, degrees: float) -> pa.Table:
    point_lat, point_lon = (
        points[axis].to_numpy().astype(float) for axis in POINT_COLUMNS
    )
    sites = sites.sort_by([("band", "ascending"), ("lat", "ascending")])
    site_lat, site_lon = (sites[axis].to_numpy().astype(float) for axis in SITE_COLUMNS)
    bands, band_ranks = np.unique(sites["band"].to_numpy(), return_inverse=True)
    lats, lat_ranks = np.unique(site_lat, return_inverse=True)
    lons, lon_ranks = np.unique(site_lon, return_inverse=True)

    point_idx, band_idx = np.divmod(
        np.arange(len(points) * len(bands)), max(len(bands), 1)
    )
    sort_keys = band_ranks * len(lats) + lat_ranks
    lat_range = _find_index_ranges(lats, point_lat, degrees)
    starts, ends = (
        sort_keys.searchsorted(band_idx * len(lats) + rank[point_idx])
        for rank in lat_range
    )
    west_sum, east_sum = (
        _sum_weights_below(
            lon_ranks, sites["count"].to_numpy(), starts, ends, rank[point_idx]
        )
        for rank in _find_index_ranges(lons, point_lon, degrees)
    )
    has_sites = east_sum > west_sum
    result = points.take(point_idx[has_sites]).append_column(
        "band", pa.array(bands[band_idx[has_sites]])
    )
    return result.append_column("count", pa.array((east_sum - west_sum)[has_sites]))


def _find_index_ranges(
    values: np.ndarray, centres: np.ndarray, degrees: float
) -> list[np.ndarray]:
    """Return the index range of the sorted ``values`` within ``degrees`` of each centre.

    Compares differences to match the box predicate, as ``centre + degrees`` may round differently.
    """

    def binary_search(predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        count = np.zeros(len(centres), np.int64)
        for bit in reversed(range(len(values).bit_length())):
            candidate = np.minimum(count + (1 << bit), len(values))
            count = np.where(
                predicate(values[candidate - 1] - centres), candidate, count
            )
        return count

    return [
        binary_search(lambda diff: diff < -degrees),
        binary_search(lambda diff: diff <= degrees),
    ]


def _sum_weights_below(
    ranks: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """For each index range, sum the weights of the items whose rank is below the range's limit.

    Each step stably partitions the items on one bit, zeros first, and remaps the ranges to match.
    """
    totals = np.zeros(len(limits), np.int64)
    for bit in reversed(range(len(ranks).bit_length())):
        is_zero, limit_bit = ranks >> bit & 1 == 0, limits >> bit & 1 == 1
        zeros, zero_weights = (
            np.concatenate([[0], np.cumsum(v)]) for v in (is_zero, weights * is_zero)
        )
        totals += (zero_weights[ends] - zero_weights[starts]) * limit_bit
        starts, ends = (
            np.where(limit_bit, zeros[-1] + i - zeros[i], zeros[i])
            for i in (starts, ends)
        )
        order = np.argsort(~is_zero, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return totals
