"""Nearest-site search parameters and the input statistics used to choose a join strategy."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from aerolake.functions.geo import SEARCH_DEGREES
from aerolake.operators.joins import BROADCAST_ROWS, PAIRS_PER_BLOCK
from aerolake.operators.spatial import (
    PADDING_FACTOR,
    POINT_COLUMNS,
    SITE_COLUMNS,
    cell_id_sql,
)

# Pickle by value: SearchSpec is sent to executors, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POSITION_BUCKETS = 4096
_MAX_REPLICATED_ROWS = 2000
# Maximum of (points * sites in the largest tile) for which sorting all pairs in a box is cheaper.
_SMALL_JOIN_MAX_PAIRS = 10_000_000
# Tile width used when the search has no bounding box.
_WORLDWIDE_TILE_DEGREES = 30


@dataclass(frozen=True)
class SearchSpec:
    """Match criteria and tuning options for a nearest-site search.

    Attributes:
        by: Equi-join keys shared by points and sites, such as the run.
        degrees: Half the width of the search box, or None to search the whole globe.
        valid_at: Point column that must be between a site's ``valid_from`` and ``valid_to``,
            inclusive.
        count: Number of nearest sites to find.
        identity: Column that must be distinct across the matched sites when ``count`` exceeds one.
        spare_ratio: Extra distance allowed, as a fraction of the distance to the nearest site.
        spare_km: Extra kilometres allowed on top of that. The search is exact if both are zero.
        tile_sites: Maximum number of sites to compare by brute force. Does not affect exact results.
        carry_sites: Pass all site columns through a dense search instead of joining them back
            afterwards. Saves a join but prevents column pruning. Does not affect results.
    """

    by: Sequence[str] = ()
    degrees: float | None = SEARCH_DEGREES
    valid_at: str | None = None
    count: int = 1
    identity: str | None = None
    spare_ratio: float = 0.0
    spare_km: float = 0.0
    tile_sites: int = 24
    carry_sites: bool = False

    def __post_init__(self) -> None:
        if self.degrees is not None and not self.degrees > 0:
            raise ValueError("degrees must be positive, or None for the whole globe")
        if self.count > 1 and not self.identity:
            raise ValueError(
                "a search for several sites needs the column that tells them apart"
            )
        if self.count > 1 and not self.is_exact:
            raise ValueError("only a search for one site can be approximate")

    @property
    def is_exact(self) -> bool:
        """Whether both distance tolerances are zero."""
        return not (self.spare_ratio or self.spare_km)

    @property
    def place_columns(self) -> list[str]:
        """The site coordinate columns, plus the validity interval if ``valid_at`` is set."""
        return (
            [*SITE_COLUMNS, "valid_from", "valid_to"]
            if self.valid_at
            else list(SITE_COLUMNS)
        )

    def allows(self, prefix: str = "") -> str:
        """Return the SQL predicate for the box and validity checks, with ``prefix`` on site columns."""
        conditions = ["true"]
        if self.degrees is not None:
            conditions += [
                f"abs(double({prefix}{site_col}) - double({point_col})) <= {self.degrees}D"
                for point_col, site_col in zip(POINT_COLUMNS, SITE_COLUMNS)
            ]
        if self.valid_at:
            conditions += [
                f"{prefix}valid_from <= {self.valid_at}",
                f"{prefix}valid_to >= {self.valid_at}",
            ]
        return " AND ".join(conditions)

    def top_places(self, coord_cols: Sequence[str]) -> list[str]:
        """Return SQL that scales coordinates to top-level tiles, each half a search box wide."""
        tile_width = (self.degrees or _WORLDWIDE_TILE_DEGREES) * PADDING_FACTOR
        return [f"{axis} / {tile_width}D" for axis in coord_cols]


@dataclass(frozen=True)
class SpatialStats:
    """Row counts and skew statistics for points and sites.

    Both sides are counted per tile, and points also per hash bucket of their coordinates.
    ``typical_tile`` is the mean number of sites per tile, weighted by site count.
    """

    points: int
    fullest_bucket: int
    busiest_tile: int
    sites: int
    tiles: int
    fullest_tile: int
    typical_tile: float

    @classmethod
    def measure(
        cls, points: DataFrame, sites: DataFrame, spec: SearchSpec
    ) -> SpatialStats:
        """Compute statistics for both sides in one job that reads only coordinates and join keys."""
        bucket = f"pmod(xxhash64({', '.join([*spec.by, *POINT_COLUMNS])}), {_POSITION_BUCKETS})"
        point_tile, site_tile = (
            cell_id_sql(spec.by, spec.top_places(cols))
            for cols in (POINT_COLUMNS, SITE_COLUMNS)
        )
        stats_df = (
            points.selectExpr(
                f"posexplode(array({bucket}, {point_tile})) AS (kind, slot)"
            )
            .union(sites.selectExpr("2", site_tile))
            .groupBy("kind", "slot")
            .count()
            .selectExpr(*[f"if(kind = {kind}, count, null)" for kind in range(3)])
            .toDF("bucket", "points", "sites")
            .selectExpr(
                *["sum(bucket)", "max(bucket)", "max(points)"],
                *[
                    "sum(sites)",
                    "count(sites)",
                    "max(sites)",
                    "sum(pow(sites, 2)) / sum(sites)",
                ],
            )
        )
        return cls(*(value or 0 for value in stats_df.first()))

    @property
    def has_hot_position(self) -> bool:
        """Whether enough points share a position that deduplicating them is worth a shuffle.

        Duplicates compress so well that adaptive query execution would not detect the skew.
        """
        return (
            self.fullest_bucket
            > 2 * self.points / _POSITION_BUCKETS + _MAX_REPLICATED_ROWS
        )

    def has_hub(self, pairs_per_point: int) -> bool:
        """Whether a hot cell (four tiles) may contain too many points for one task."""
        return 4 * self.busiest_tile * pairs_per_point > PAIRS_PER_BLOCK

    def is_dense(self, spec: SearchSpec) -> bool:
        """Whether boxes contain enough pairs that pruning is cheaper than sorting them all."""
        limit = spec.tile_sites
        has_dense_tiles = self.typical_tile > limit / 2 or self.fullest_tile > 8 * limit
        return (
            has_dense_tiles or self.points * self.fullest_tile > _SMALL_JOIN_MAX_PAIRS
        )

    def may_broadcast(self, rows_per_site: int = 1) -> bool:
        """Whether the sites are few enough to broadcast, avoiding a much larger shuffle of points.

        If so, the join strategy is left to Spark, which also checks their size in bytes.
        """
        return self.sites * rows_per_site <= min(BROADCAST_ROWS, self.points / 10)
