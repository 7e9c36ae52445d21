"""Test neighbour medians against a brute-force reference and check that they shuffle few rows."""

from __future__ import annotations

import math
import random
import re
from functools import partial
from statistics import median_low

import pytest
from pyspark.sql.functions import spark_partition_id

from aerolake.operators.counting import box_counts
from aerolake.operators.spatial import box_join
from aerolake.quality.readings import compute_neighbour_medians
from tests.building import make_dataframe, make_reading, readings, collect_rows
from tests.geometry import in_box


def _make_stations(positions, temperatures):
    return [
        make_reading(n, at=position, city_id=n, temp=temp)
        for n, (position, temp) in enumerate(zip(positions, temperatures))
    ]


@pytest.mark.parametrize("crowded", [False, True], ids=["whole cells", "crowded cells"])
def test_medians_are_computed_without_shuffling_joined_pairs(
    spark, uncoalesced, monkeypatch, capsys, crowded
):
    if crowded:
        module = "aerolake.quality.readings"
        monkeypatch.setattr(f"{module}._CROWD", 3)
        monkeypatch.setattr(
            f"{module}.box_counts", partial(box_counts, rows_per_block=40)
        )
        monkeypatch.setattr(
            f"{module}.box_join", partial(box_join, pairs_per_block=100)
        )
    rng = random.Random(3)
    positions = [
        (rng.randrange(-20, 20) / 4, rng.randrange(20, 44) / 4) for _ in range(200)
    ]
    positions += [(0.0, 8.0)] * 30 + [
        (-0.0, 8.0),
        (50.0, 50.0),
        (52.0, 52.0),
        (-50.0, 0.0),
    ]
    temperatures = [rng.randrange(2780, 2830) / 10 for _ in positions]
    stations = _make_stations(positions, temperatures)
    invalid_readings = [
        make_reading(900, at=(0.0, 8.0), city_id=900, temp=None),
        make_reading(901, at=(None, 8.0), city_id=901),
        make_reading(902, at=(0.0, 8.0), city_id=0, temp=1.0, dt=None),
    ]
    medians_df = compute_neighbour_medians(
        readings(spark, *stations, *stations[:20], *invalid_readings)
    )

    medians_df.explain()
    post_join_plan = capsys.readouterr().out.partition("Join [_cell")[0]
    operators = re.findall(
        r"- (Exchange|Filter|Window)", post_join_plan.rpartition("Scan")[2]
    )
    assert operators.count("Exchange") == 1 and operators[-3:] == [
        "Exchange",
        "Filter",
        "Window",
    ]

    expected = []
    for city_id, centre in enumerate(positions):
        neighbour_temps = [
            temperatures[n]
            for n, position in enumerate(positions)
            if n != city_id and in_box(centre, position)
        ]
        if neighbour_temps:
            expected.append(
                (city_id, len(neighbour_temps), median_low(neighbour_temps))
            )
    assert collect_rows(medians_df, "city_id", "neighbours", "median_temp") == expected


def test_nan_temperature_sorts_last(spark):
    stations = _make_stations([(1.0, 1.0)] * 4, [280.1, 280.2, math.nan, math.nan])
    actual = collect_rows(
        compute_neighbour_medians(readings(spark, *stations)), "city_id", "median_temp"
    )
    expected = [math.nan, math.nan, 280.2, 280.2]
    assert [median for _, median in actual] == pytest.approx(expected, nan_ok=True)


def test_empty_input_returns_no_medians(spark):
    assert compute_neighbour_medians(readings(spark)).collect() == []


def test_box_join_splits_skewed_cell_but_keeps_each_point_in_one_partition(spark):
    rows = [(n, 1 + n / 1000, 1.0) for n in range(200)]
    points_df = make_dataframe(
        spark, rows, "point int, latitude double, longitude double"
    )
    sites_df = make_dataframe(spark, rows, "site int, lat double, lon double")
    pairs_df = box_join(points_df, sites_df, pairs_per_block=1000, tasks=8)
    pair_counts = collect_rows(pairs_df.groupBy("point", spark_partition_id()).count())
    assert [(point, count) for point, _, count in pair_counts] == [
        (n, 200) for n in range(200)
    ]
    assert len({partition for _, partition, _ in pair_counts}) > 4
