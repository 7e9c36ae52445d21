"""Nearest-neighbour search within one block, using a k-d tree.

Distances in this module are squared Euclidean distances between unit vectors. A subtree is pruned
only if it contains no eligible site, or none within a point's distance bound.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from aerolake.operators.search import SearchSpec
from aerolake.operators.spatial import POINT_COLUMNS, SITE_COLUMNS

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Well above the rounding error of a squared distance, so that all tied sites are retained.
_DISTANCE_TOLERANCE = 2e-14
# Batch size for tree traversal, which bounds the memory used per step.
_POINTS_PER_TRAVERSAL = 16_384

# The columns x, y, z, latitude and longitude, followed by any time columns the search uses.
Features = list[np.ndarray]


def find_nearest_rows(
    points: pa.Table, sites: pa.Table, search: SearchSpec
) -> np.ndarray:
    """Return a 2 x N array of row indices of ``points`` and their nearest ``sites``, with ties."""
    matches = [np.empty((2, 0), np.int64)]
    if len(points) and len(sites):
        tree = _KDTree(sites, search)
        features = _extract_features(
            points, [*POINT_COLUMNS, *filter(None, [search.valid_at])]
        )
        for start in range(0, len(points), _POINTS_PER_TRAVERSAL):
            point, site = tree.walk(
                [feature[start : start + _POINTS_PER_TRAVERSAL] for feature in features]
            )
            matches.append(np.stack([start + point, site]))
    return np.hstack(matches)


def filter_nearest_per_key(
    matches: np.ndarray,
    points: pa.Table,
    key: Sequence[str],
    sites: pa.Table,
    search: SearchSpec,
) -> np.ndarray:
    """Filter the output of :func:`find_nearest_rows` to the top candidates for each ``key``.

    Keeps the closest match for each of the ``search.count`` nearest identities, including ties.
    """
    point, site = matches
    point_coords = _extract_features(points, list(POINT_COLUMNS))
    site_coords = _extract_features(sites, list(SITE_COLUMNS))
    dists = sum(
        (point_coords[axis][point] - site_coords[axis][site]) ** 2 for axis in range(3)
    )
    group_ids = np.zeros(len(points), np.int64)
    for name in key:
        group_ids, _ = pd.factorize(group_ids * len(points) + _factorize(points[name]))
    identities = _factorize(sites[search.identity])
    pairs = pd.DataFrame(
        {"owner": group_ids[point], "identity": identities[site], "gap": dists}
    )
    min_dists = pairs.groupby(["owner", "identity"])["gap"].transform("min")
    closest_pairs = pairs.sort_values("gap").drop_duplicates(["owner", "identity"])
    bounds = (
        closest_pairs.groupby("owner").head(search.count).groupby("owner")["gap"].max()
    )
    return matches[
        :,
        dists < np.minimum(min_dists, pairs["owner"].map(bounds)) + _DISTANCE_TOLERANCE,
    ]


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode each distinct value, including null, as an integer starting from 1."""
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)


def _extract_features(table: pa.Table, columns: list[str]) -> Features:
    lat, lon, *times = (table[name].to_numpy() for name in columns)
    lat = lat.astype(np.float64)
    lon = lon.astype(np.float64)
    phi, lam = np.radians(lat), np.radians(lon)
    return [
        np.cos(phi) * np.cos(lam),
        np.cos(phi) * np.sin(lam),
        np.sin(phi),
        lat,
        lon,
        *times,
    ]


class _KDTree:
    """A balanced k-d tree. The root is node 1, and node n has children 2n and 2n + 1."""

    def __init__(self, sites: pa.Table, search: SearchSpec) -> None:
        self.search, self.size = search, len(sites)
        self.depth = max(0, math.ceil(math.log2(self.size / search.tile_sites)))
        self.first_leaf = 2**self.depth
        features = _extract_features(sites, search.place_columns)
        vectors = np.stack(features[:3])
        # Pad with a few duplicate sites so that all leaves are the same size.
        rows = (
            np.arange(math.ceil(self.size / self.first_leaf) * self.first_leaf)
            % self.size
        )
        self.axis, self.cut = np.zeros(self.first_leaf, np.int64), np.zeros(
            self.first_leaf
        )
        for num_nodes in (2**level for level in range(self.depth)):
            rows, mid = rows.reshape(num_nodes, -1), rows.size // num_nodes // 2
            axis = np.argmax(
                [np.ptp(vector[rows], axis=1) for vector in vectors], axis=0
            )
            axis_values = vectors[axis[:, None], rows]
            order = np.argpartition(axis_values, mid, axis=1)
            rows = np.take_along_axis(rows, order, axis=1)
            self.axis[num_nodes : 2 * num_nodes] = axis
            self.cut[num_nodes : 2 * num_nodes] = axis_values[
                np.arange(num_nodes), order[:, mid]
            ]
        self.rows = rows = rows.reshape(self.first_leaf, -1)
        self.leaves = [feature[rows] for feature in features]
        self.lows, self.highs = (
            [_reduce_per_node(reducer, leaves) for leaves in self.leaves]
            for reducer in (np.fmin, np.fmax)
        )
        self.identities = np.zeros_like(rows)
        if search.identity:
            self.identities = _factorize(sites[search.identity])[rows]

    def walk(self, points: Features) -> tuple[np.ndarray, np.ndarray]:
        """Search depth-first, nearer child first, visiting one node per point in each step."""
        num_points = len(points[0])
        vectors = np.stack(points[:3])
        # Track each point's nearest distinct identities so far and their distances.
        best_dists = np.full((num_points, self.search.count), np.inf)
        best_ids = np.full(best_dists.shape, -1)
        bound = np.full(num_points, np.inf)
        stack = np.ones((num_points, self.depth + 1), np.int64)
        stack_size = np.ones(num_points, np.int64)
        active, candidates = np.arange(num_points), []
        while len(active):
            stack_size[active] -= 1
            node = stack[active, stack_size[active]]
            dists = self._gaps(
                [feature[active] for feature in points], self.lows, self.highs, node
            )
            in_range = dists < bound[active]
            is_leaf = node >= self.first_leaf

            point, parent = active[in_range & ~is_leaf], node[in_range & ~is_leaf]
            near_child = 2 * parent + (
                vectors[self.axis[parent], point] >= self.cut[parent]
            )
            top = stack_size[point]
            stack[point, top], stack[point, top + 1], stack_size[point] = (
                near_child ^ 1,
                near_child,
                top + 2,
            )

            point, leaf = (
                active[in_range & is_leaf],
                node[in_range & is_leaf] - self.first_leaf,
            )
            queries = [feature[point, None] for feature in points]
            dists = self._gaps(queries, self.leaves, self.leaves, leaf)
            ids = self.identities[leaf]
            best_dists[point], best_ids[point] = _merge_nearest(
                best_dists[point], best_ids[point], dists, ids
            )
            bound[point] = best_dists[point, -1] + _DISTANCE_TOLERANCE
            row, column = np.nonzero(dists < bound[point, None])
            site = self.rows[leaf[row], column]
            candidates.append((point[row], site, dists[row, column], ids[row, column]))
            active = active[stack_size[active] > 0]

        point, site, dists, ids = map(np.concatenate, zip(*candidates))
        thresholds = np.where(
            best_ids[point] == ids[:, None], best_dists[point], best_dists[point, -1:]
        )
        is_nearest = dists < thresholds.min(axis=1) + _DISTANCE_TOLERANCE
        pairs = np.sort(point[is_nearest] * self.size + site[is_nearest])
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], self.size)

    def _gaps(
        self, points: Features, lows: Features, highs: Features, idx: np.ndarray
    ) -> np.ndarray:
        """Return the minimum distance to each bounding box, or infinity if the search excludes it."""

        def axis_distance(axis: int) -> np.ndarray:
            return np.maximum(
                lows[axis][idx] - points[axis], points[axis] - highs[axis][idx]
            )

        dists = sum(np.maximum(axis_distance(axis), 0) ** 2 for axis in range(3))
        is_eligible = np.isfinite(dists)
        if self.search.degrees is not None:
            is_eligible &= (
                np.maximum(axis_distance(3), axis_distance(4)) <= self.search.degrees
            )
        if self.search.valid_at:
            is_eligible &= (lows[-2][idx] <= points[-1]) & (
                highs[-1][idx] >= points[-1]
            )
        return np.where(is_eligible, dists, np.inf)


def _reduce_per_node(reducer: np.ufunc, leaves: np.ndarray) -> np.ndarray:
    """Reduce the values in each subtree with ``reducer``, returning an array indexed by node."""
    levels = [reducer.reduce(leaves, axis=1)]
    while len(levels[-1]) > 1:
        levels.append(reducer(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([levels[-1], *reversed(levels)])


def _merge_nearest(
    best_dists: np.ndarray, best_ids: np.ndarray, dists: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each row's k nearest neighbours, deduplicating by identity."""
    dists = np.hstack([best_dists, dists])
    ids = np.hstack([best_ids, ids])
    rows = np.arange(len(best_dists))
    best_dists = np.empty_like(best_dists)
    best_ids = np.empty_like(best_ids)
    for rank in range(best_dists.shape[1]):
        nearest = dists.argmin(axis=1)
        best_dists[:, rank], best_ids[:, rank] = (
            dists[rows, nearest],
            ids[rows, nearest],
        )
        dists[ids == best_ids[:, rank, None]] = np.inf
    return best_dists, best_ids
