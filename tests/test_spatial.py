"""Tests comparing range and nearest-neighbor joins with brute-force results."""

from __future__ import annotations

import random
from collections import Counter, namedtuple
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, rand, sequence, spark_partition_id

from aerolake.layers.enriched import find_nearest_matches
from aerolake.operators.counting import box_counts
from aerolake.operators.nearest import find_candidate_pairs, nearest_join
from aerolake.operators.search import SearchSpec
from aerolake.operators.spatial import box_join, radius_join
from tests.building import (
    make_dataframe,
    make_reading,
    readings,
    collect_rows,
    state,
    states,
    collect_values,
)
from tests.geometry import in_box, km

Point = namedtuple("Point", "id run at time")
Site = namedtuple("Site", "id run at city start")

PER_RUN_SEARCH = SearchSpec(by=["run"], tile_sites=3)
_CLUSTERS = [
    (0, 0, 2.5),
    (45, 7, 0.01),
    (45.5, 8, 0.6),
    (-20, 180, 1.5),
    (88.5, 30, 1.4),
]


def _random_position(rng: random.Random) -> tuple:
    lat, lon, max_offset = rng.choice(_CLUSTERS)
    lat = lat + rng.uniform(-max_offset, max_offset)
    lon = lon + rng.uniform(-max_offset, max_offset)
    return lat, (lon + 180) % 360 - 180


def _make_dataframes(spark, points, sites):
    point_rows = [(p.id, p.run, *p.at, p.time) for p in points] + [
        (-1, 0, None, 0.0, 0)
    ]
    site_rows = [(s.id, s.run, *s.at, s.city, s.start, s.start + 4) for s in sites]
    return (
        make_dataframe(
            spark,
            point_rows,
            "point int, run int, latitude double, longitude double, time int",
        ),
        make_dataframe(
            spark,
            site_rows + site_rows[:5] + [(-1, 0, 0.0, None, 0, 0, 9)],
            "site int, run int, lat double, lon double, city int, valid_from int, valid_to int",
        ),
    )


@pytest.fixture(scope="module")
def world():
    """Return points and sites in clusters of varying density, plus co-located sites and outlier points."""
    rng = random.Random(1)
    site_coords = [_random_position(rng) for _ in range(400)] + [(1.0, 1.0)] * 40
    sites = [
        Site(i, i % 2, position, rng.randrange(60), rng.randrange(9))
        for i, position in enumerate(site_coords)
    ]
    point_coords = [_random_position(rng) for _ in range(150)] + [
        (1.0, 1.0),
        (3.0, 3.0),
        (-45.0, -173.0),
    ]
    point_coords += [
        (lat - rng.uniform(0, 3), lon * 0.99) for lat, lon in point_coords[:100]
    ]
    return [
        Point(i, i % 3, position, rng.randrange(12))
        for i, position in enumerate(point_coords)
    ], sites


def _rank_sites(point, sites, search):
    """Return up to `search.count` eligible sites ordered by distance, keeping the nearest per city."""
    eligible_sites = [
        s
        for s in sites
        if s.run == point.run
        and in_box(point.at, s.at, search.degrees)
        and (not search.valid_at or s.start <= point.time <= s.start + 4)
    ]
    nearest_by_city = {}
    for site in sorted(eligible_sites, key=lambda s: (km(point.at, s.at), s.id)):
        nearest_by_city.setdefault(site.city, site)
    return list(nearest_by_city.values())[: search.count]


@pytest.mark.parametrize(
    "search",
    [
        replace(PER_RUN_SEARCH, tile_sites=1000),
        PER_RUN_SEARCH,
        replace(PER_RUN_SEARCH, degrees=0.3),
        replace(PER_RUN_SEARCH, degrees=None),
        replace(PER_RUN_SEARCH, count=3, identity="city"),
        replace(PER_RUN_SEARCH, valid_at="time"),
    ],
    ids=["sparse", "tiled", "small box", "worldwide", "three cities", "valid in time"],
)
def test_nearest_join_matches_brute_force(spark, world, search):
    points, sites = world
    result_df = nearest_join(
        *_make_dataframes(spark, points, sites), ["point"], search, ["site"]
    )
    expected = [
        (point.id, rank, site.id)
        for point in points
        for rank, site in enumerate(_rank_sites(point, sites, search), 1)
    ]
    assert collect_rows(result_df, "point", "rank", "site") == expected


def test_tiled_search_runs_without_broadcast(spark, world, monkeypatch, capsys):
    for module in ("joins", "search", "tiles"):
        monkeypatch.setattr(f"aerolake.operators.{module}.BROADCAST_ROWS", 0)
    points, sites = world
    search = replace(PER_RUN_SEARCH, tile_sites=12)
    result_df = nearest_join(
        *_make_dataframes(spark, points, sites), ["point"], search, ["site"]
    )
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    expected = [
        (point.id, site.id)
        for point in points
        for site in _rank_sites(point, sites, search)
    ]
    assert collect_rows(result_df, "point", "site") == expected


def test_skewed_points_are_distributed_across_partitions(
    spark, uncoalesced, monkeypatch
):
    monkeypatch.setattr("aerolake.operators.search.BROADCAST_ROWS", 0)
    monkeypatch.setattr("aerolake.operators.search.PAIRS_PER_BLOCK", 20)
    monkeypatch.setattr("aerolake.operators.nearest.PAIRS_PER_BLOCK", 20)
    skewed_df = states(spark, *[state(state_id) for state_id in range(1000)])
    readings_df = readings(spark, make_reading(1), make_reading(2, at=(11.0, 11.0)))
    pairs_df = find_candidate_pairs(
        skewed_df, readings_df, ["state_id"], SearchSpec(by=["run_at"])
    )
    partition_sizes = collect_values(
        pairs_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 500


def test_approximate_search_stays_within_tolerance_and_drops_no_points(spark, world):
    points, sites = world
    search = replace(PER_RUN_SEARCH, spare_ratio=0.1, spare_km=10)
    result_df = nearest_join(
        *_make_dataframes(spark, points, sites), ["point"], search, ["site"]
    )
    site_by_point = dict(collect_rows(result_df, "point", "site"))
    min_km_by_point = {
        p.id: km(p.at, s.at) for p in points for s in _rank_sites(p, sites, search)
    }
    assert site_by_point.keys() == min_km_by_point.keys()
    for point_id, site_id in site_by_point.items():
        assert in_box(points[point_id].at, sites[site_id].at)
        assert (
            km(points[point_id].at, sites[site_id].at)
            <= min_km_by_point[point_id] * 1.1 + 10
        )


def _generate_uniform_positions(spark, row_count, seed, *column_names):
    """Generate positions with sequential IDs, uniformly distributed over one square degree."""
    return (
        spark.range(0, row_count, 1, 2)
        .select("id", rand(seed), rand(seed + 9))
        .toDF(*column_names)
    )


@pytest.mark.parametrize("sites_in_box", [20_000, 300_000])
def test_candidates_per_point_are_bounded_regardless_of_site_density(
    spark, sites_in_box
):
    points_df = _generate_uniform_positions(
        spark, 500, 1, "point", "latitude", "longitude"
    )
    sites_df = _generate_uniform_positions(
        spark, sites_in_box, 50, "site", "lat", "lon"
    )
    assert 1 <= find_candidate_pairs(points_df, sites_df, ["point"]).count() / 500 < 10


def test_candidates_are_pruned_to_nearest_for_many_points_at_moderate_site_density(
    spark,
):
    points_df = _generate_uniform_positions(
        spark, 100_000, 1, "point", "latitude", "longitude"
    )
    distant_sites_df = spark.range(3000).selectExpr(
        "-1 - id", "id % 30 * 2 + 11", "id div 30 * 2 - 99"
    )
    sites_df = _generate_uniform_positions(spark, 150, 50, "site", "lat", "lon").union(
        distant_sites_df
    )
    pairs_df = find_candidate_pairs(
        points_df, sites_df, ["point"], SearchSpec(count=3, identity="site")
    )
    assert 300_000 <= pairs_df.count() < 300_100


@pytest.mark.parametrize("degrees", [0.3, 2.0, None])
def test_cell_and_block_partitioning_drops_no_sites(spark, world, monkeypatch, degrees):
    monkeypatch.setattr("aerolake.operators.tiles.BROADCAST_ROWS", 0)
    monkeypatch.setattr("aerolake.operators.tiles.PAIRS_PER_BLOCK", 400)
    points, sites = world
    search = replace(
        PER_RUN_SEARCH, degrees=degrees, count=3, identity="city", valid_at="time"
    )
    result_df = nearest_join(
        *_make_dataframes(spark, points, sites), ["point"], search, ["site"]
    )
    assert collect_rows(result_df, "point", "rank", "site") == [
        (point.id, rank, site.id)
        for point in points
        for rank, site in enumerate(_rank_sites(point, sites, search), 1)
    ]


@pytest.mark.parametrize(
    "pairs_per_block", [10**6, 400], ids=["whole cells", "split cells"]
)
@pytest.mark.parametrize(
    "search",
    [
        PER_RUN_SEARCH,
        replace(PER_RUN_SEARCH, count=3, identity="city", valid_at="time"),
    ],
    ids=["one site", "three cities in time"],
)
def test_nearest_join_with_carry_sites_matches_brute_force(
    spark, world, monkeypatch, search, pairs_per_block
):
    monkeypatch.setattr("aerolake.operators.tiles.BROADCAST_ROWS", 0)
    monkeypatch.setattr("aerolake.operators.tiles.PAIRS_PER_BLOCK", pairs_per_block)
    points, sites = world
    carry_sites_search = replace(search, carry_sites=True)
    result_df = nearest_join(
        *_make_dataframes(spark, points, sites), ["point"], carry_sites_search, ["site"]
    )
    assert collect_rows(result_df, "point", "rank", "site", "city") == [
        (point.id, rank, site.id, site.city)
        for point in points
        for rank, site in enumerate(_rank_sites(point, sites, search), 1)
    ]


def test_keep_unmatched_adds_null_rows_only_for_unmatched_points(spark, world):
    points, sites = world
    input_dfs = _make_dataframes(spark, points, sites)
    pairs_df = find_candidate_pairs(
        *input_dfs, ["point"], PER_RUN_SEARCH, ["site"], keep_unmatched=True
    )
    unmatched_ids = [
        point.id for point in points if not _rank_sites(point, sites, PER_RUN_SEARCH)
    ]
    assert sorted(collect_values(pairs_df.filter("site IS NULL"), "point")) == [
        -1,
        *unmatched_ids,
    ]


def test_aqe_splits_skewed_tile(spark, uncoalesced, configure, capsys):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    points_df = _generate_uniform_positions(spark, 5000, 1, "point", "y", "x")
    skewed_df = points_df.selectExpr(
        "point", "y / 1000 AS latitude", "x / 1000 AS longitude"
    )
    result_df = nearest_join(
        skewed_df,
        _generate_uniform_positions(spark, 600, 50, "site", "lat", "lon"),
        ["point"],
    )
    assert len(result_df.collect()) == 5000
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_skewed_tile_is_split_with_aqe_skew_join_disabled(
    spark, uncoalesced, configure, monkeypatch
):
    configure("spark.sql.adaptive.skewJoin.enabled", "false")
    monkeypatch.setattr("aerolake.operators.tiles.BROADCAST_ROWS", 0)
    for module in ("search", "tiles"):
        monkeypatch.setattr(f"aerolake.operators.{module}.PAIRS_PER_BLOCK", 960)
    points_df = _generate_uniform_positions(spark, 5000, 1, "point", "y", "x")
    skewed_df = points_df.selectExpr(
        "point", "y / 1000 AS latitude", "x / 1000 AS longitude"
    )
    pairs_df = find_candidate_pairs(
        skewed_df,
        _generate_uniform_positions(spark, 400, 50, "site", "lat", "lon"),
        ["point"],
    )
    point_partitions = collect_rows(pairs_df.select("point", spark_partition_id()))
    assert len({point_id for point_id, _ in point_partitions}) == 5000
    assert (
        max(Counter(partition_id for _, partition_id in point_partitions).values())
        < len(point_partitions) / 4
    )


@pytest.mark.parametrize(
    "rows_per_block", [10**5, 20], ids=["whole cells", "split cells"]
)
def test_box_counts_match_brute_force(spark, rows_per_block):
    rng = random.Random(2)
    point_coords, site_coords = (
        [
            (rng.randrange(-40, 40) / 10, rng.randrange(280, 360) / 10)
            for _ in range(300)
        ]
        for _ in range(2)
    )
    sites = [
        (*position, rng.randrange(3), rng.randrange(1, 4))
        for position in [*site_coords, (80.0, 0.0)]
    ]
    expected = Counter()
    for point in {*point_coords}:
        for *position, band, count in sites:
            expected[*point, band] += count * in_box(point, position)
    counts_df = box_counts(
        make_dataframe(
            spark, {*point_coords, (-80.0, 0.0)}, "latitude double, longitude double"
        ),
        make_dataframe(spark, sites, "lat double, lon double, band int, count int"),
        rows_per_block=rows_per_block,
    )
    totals = collect_rows(
        counts_df.groupBy("latitude", "longitude", "band").sum("count")
    )
    assert {row[:3]: row[3] for row in totals} == +expected


def test_duplicate_points_are_matched_once(spark):
    duplicates_df = states(spark, state(1)).withColumn(
        "n", explode(sequence(lit(1), lit(5000)))
    )
    readings_df = readings(spark, make_reading(1), make_reading(2, at=(11.0, 11.0)))
    assert (
        find_candidate_pairs(
            duplicates_df, readings_df, ["icao24"], SearchSpec(by=["run_at"])
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    "pairs_per_block", [10**9, 50], ids=["whole keys", "split keys"]
)
def test_box_join_matches_brute_force(spark, world, pairs_per_block):
    points, sites = world
    pairs_df = box_join(
        *_make_dataframes(spark, points, sites),
        ["run"],
        pairs_per_block=pairs_per_block,
    )
    same_run_pairs = [
        (p, s) for p in points for s in sites + sites[:5] if p.run == s.run
    ]
    assert collect_rows(pairs_df, "point", "site") == sorted(
        (p.id, s.id) for p, s in same_run_pairs if in_box(p.at, s.at)
    )


def test_radius_join_matches_across_pole_and_antimeridian(spark, world):
    points, sites = world
    pairs_df = radius_join(*_make_dataframes(spark, points, sites), 80, ["run"])
    same_run_pairs = [
        (p, s) for p in points for s in sites + sites[:5] if p.run == s.run
    ]
    assert collect_rows(pairs_df, "point", "site") == sorted(
        (p.id, s.id) for p, s in same_run_pairs if km(p.at, s.at) <= 80
    )


_COORDINATE = st.integers(-60, 60).map(lambda n: n / 10) | st.floats(-6, 6)
_POSITIONS = st.lists(st.tuples(_COORDINATE, _COORDINATE), min_size=20, max_size=40)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(spots=_POSITIONS, places=_POSITIONS, degrees=st.sampled_from([0.1, 0.7, 2.0]))
def test_box_join_keeps_pairs_on_cell_boundaries(spark, spots, places, degrees):
    points_df = make_dataframe(spark, spots, "latitude double, longitude double")
    sites_df = make_dataframe(spark, places, "lat double, lon double")
    expected = sum(in_box(point, site, degrees) for point in spots for site in places)
    assert box_join(points_df, sites_df, degrees=degrees).count() == expected


def test_find_nearest_matches_handles_edge_cases(spark):
    cases = {
        "bounds are included": ([(0, 0)], [(2, 2)], (0, 0, 314.475)),
        "near but outside the box": ([(0, 0)], [(0, 2.25)], None),
        "the box decides before distance": (
            [(70, 0)],
            [(70, 3), (71.5, 0)],
            (0, 1, 166.792),
        ),
        "no wrap at 180": ([(0, 179.5)], [(0, -179.5)], None),
        "ties go to the first reading": (
            [(0, 0)],
            [(0, 0.5), (0, -0.5)],
            (0, 0, 55.597),
        ),
        "one row per aircraft and run": ([(0, 1), (0, 0.5)], [(0, 0)], (1, 0, 55.597)),
        "no position": ([(None, 0)], [(0, 0)], None),
    }
    state_rows, reading_rows = [], []
    for hour, (state_coords, reading_coords, _) in enumerate(cases.values()):
        state_rows += [
            state(10 * hour + i, hour, position)
            for i, position in enumerate(state_coords)
        ]
        reading_rows += [
            make_reading(10 * hour + i, hour, position)
            for i, position in enumerate(reading_coords)
        ]
    matches_df = find_nearest_matches(
        states(spark, *state_rows), readings(spark, *reading_rows)
    )
    rows = collect_rows(matches_df, "state_id", "reading_id", "distance_km")
    actual = [(list(cases)[s // 10], (s % 10, r % 10, round(d, 3))) for s, r, d in rows]
    assert actual == [(name, match) for name, (_, _, match) in cases.items() if match]


def test_invalid_arguments_raise_value_error(spark):
    states_df = states(spark, state(1))
    readings_df = readings(spark, make_reading(1))
    with pytest.raises(ValueError, match="run_at"):
        box_join(states_df, readings_df)
    with pytest.raises(ValueError, match="positive"):
        SearchSpec(degrees=0)
    with pytest.raises(ValueError, match="apart"):
        SearchSpec(count=2)
