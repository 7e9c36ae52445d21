"""Plans return the same results on the dense-feed path, with candidate pairs and columns pruned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, size

from aerolake.operators.search import SpatialStats
from aerolake.operators.spatial import POINT_COLUMNS, pair_distance_km
from aerolake.operators.tiles import tiled_pairs
from aerolake.plans import all_plans, sql_statements
from tests.comparing import assert_tables_equal, run_sql

PLANS, STATEMENTS = all_plans(), sql_statements()

STATIONS_PER_POSITION = {
    "rank_by_distance": 3,
    "gold_weather_impact": 1,
    "silver_enriched": 1,
    "gold_flight_weather": 1,
    "incremental_enrich": 1,
    "storm_report": 1,
    "nearest_per_position": 1,
    "weather_impact_merge": 1,
    "aircraft_storm_encounters": 1,
    "low_level_wind": 1,
    "ground_speed_model": 1,
    "match_coverage": 1,
    "top_storm_cities": 1,
    "route_storm_impact": 1,
    "unusual_flights": 1,
    "ground_time_by_weather": 1,
    "city_movements": 1,
    "flight_profile_by_weather": 1,
    "station_coverage_gaps": 1,
    "operator_storm_exposure": 1,
    "hub_reach": 1,
}


@pytest.mark.parametrize("name", STATIONS_PER_POSITION)
def test_only_the_nearest_stations_are_paired(
    spark, awkward_archive, monkeypatch, name
):
    if name in STATEMENTS:
        expected = run_sql(STATEMENTS[name], awkward_archive)
    else:
        expected = PLANS[name](spark, awkward_archive).toArrow()
    captured_pairs = []

    def spy_tiled_pairs(*args):
        captured_pairs.append(tiled_pairs(*args))
        return captured_pairs[-1]

    monkeypatch.setattr(SpatialStats, "is_dense", lambda stats, search: True)
    monkeypatch.setattr("aerolake.operators.nearest.tiled_pairs", spy_tiled_pairs)
    assert_tables_equal(PLANS[name](spark, awkward_archive).toArrow(), expected)

    assert captured_pairs and not any(
        "sensors" in pairs.columns for pairs in captured_pairs
    )
    distance_count = size(collect_set(F.round(pair_distance_km(), 3))).alias(
        "distances"
    )
    per_position = (
        captured_pairs[0].groupBy("run_at", *POINT_COLUMNS).agg(distance_count)
    )
    assert (
        per_position.agg(F.max("distances")).first()[0] == STATIONS_PER_POSITION[name]
    )
