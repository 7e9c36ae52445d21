"""Test that matching dense feeds minimizes shuffles, even with null or skewed ICAO addresses."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit

from aerolake.analytics.matching import find_alternate_cities
from aerolake.layers.enriched import enrich
from aerolake.operators.nearest import find_candidate_pairs
from aerolake.operators.search import SpatialStats, SearchSpec
from aerolake.plans import gold, matching, silver
from tests.building import make_reading, readings, collect_rows, state, states
from tests.comparing import assert_tables_equal, run_sql


@pytest.fixture(autouse=True)
def dense(monkeypatch):
    monkeypatch.setattr(SpatialStats, "is_dense", lambda self, search: True)


@pytest.fixture
def shuffles(capsys):
    """Return a function that counts how often a DataFrame's plan shuffles each given column."""

    def count_shuffles(df, *columns):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", capsys.readouterr().out
        )
        return [
            sum(f"{column}#" in line for line in exchange_inputs) for column in columns
        ]

    return count_shuffles


@pytest.fixture
def enrichments(monkeypatch):
    """Capture the enriched DataFrame for each batch that a plan writes."""
    batches = []

    def enrich_spy(*args):
        batches.append(enrich(*args))
        return batches[-1]

    for module in ("layers.enriched", "plans.gold"):
        monkeypatch.setattr(f"aerolake.{module}.enrich", enrich_spy)
    return batches


@pytest.mark.parametrize("numbered", [True, False], ids=["numbered", "unnumbered"])
@pytest.mark.parametrize("rows_per_key", [10**6, 5], ids=["by aircraft", "by state"])
def test_enrich_matches_null_empty_and_skewed_icao_addresses(
    spark, uncoalesced, monkeypatch, shuffles, rows_per_key, numbered
):
    monkeypatch.setattr("aerolake.operators.joins.ROWS_PER_KEY", rows_per_key)
    addresses = ["", "+", "000000", None]
    state_rows = [
        state(
            10 * n + step,
            at=(10.0, 10 + step / 16),
            icao24=address,
            velocity=float(step),
        )
        for n, address in enumerate(addresses)
        for step in range(8)
    ]
    states_df = states(spark, *state_rows, *state_rows).withColumn(
        "time_position", lit(None).cast("int")
    )
    readings_df = readings(
        spark, make_reading(2, city="Beta"), make_reading(1), make_reading(1)
    )
    matches_df = enrich(
        states_df if numbered else states_df.drop("state_id"), readings_df
    )
    assert shuffles(matches_df, "_hash") == [2 if rows_per_key == 5 else 0]
    expected = [(address, 7.0, "Alpha") for address in addresses]
    assert collect_rows(matches_df, "icao24", "velocity", "city") == expected


def test_silver_matches_are_shuffled_once(
    spark, awkward_archive, enrichments, shuffles
):
    silver.silver_enriched(spark, awkward_archive)
    (batch_df,) = enrichments
    assert shuffles(batch_df, "distance_km", "sensors", "humidity") == [1, 1, 2]


def test_gold_matches_are_shuffled_once(spark, awkward_archive, enrichments, shuffles):
    gold.gold_flight_weather(spark, awkward_archive)
    (batch_df,) = enrichments
    assert shuffles(batch_df, "distance_km", "sensors", "visibility") == [1, 1, 0]


def test_matches_are_shuffled_once_after_a_restart(
    spark, awkward_archive, enrichments, shuffles
):
    silver.incremental_enrich(spark, awkward_archive)
    assert [
        shuffles(batch_df, "distance_km", "sensors") for batch_df in enrichments
    ] == [[1, 1], [1, 1]]


def test_coverage_shuffles_readings_only_for_spatial_search(
    spark, awkward_archive, shuffles
):
    coverage_df = matching.match_coverage(spark, awkward_archive)
    assert shuffles(coverage_df, "_cell", "icao24") == [2, 2]
    assert_tables_equal(
        coverage_df.toArrow(), run_sql(matching.MATCH_COVERAGE_SQL, awkward_archive)
    )


def test_ranked_cities_are_shuffled_once(spark, awkward_archive, shuffles):
    ranked_df = matching.rank_by_distance(spark, awkward_archive)
    assert shuffles(ranked_df, "distance_km", "state_id", "description") == [1, 2, 2]
    assert_tables_equal(
        ranked_df.toArrow(), run_sql(matching.RANK_BY_DISTANCE_SQL, awkward_archive)
    )


def test_candidate_search_returns_only_nearest_pairs_for_hot_key(spark):
    states_df = states(spark, *[state(n, at=(10.0, 10 + n / 256)) for n in range(200)])
    reading_rows = [
        make_reading(n, at=(10.5 + n / 256, 10.25), city_id=n // 2) for n in range(200)
    ]
    search = SearchSpec(by=["run_at"], count=3, identity="city_id")
    pairs_df = find_candidate_pairs(
        states_df, readings(spark, *reading_rows), ["icao24"], search, ["reading_id"]
    )
    assert collect_rows(pairs_df, "state_id", "reading_id") == [
        (64, 0),
        (64, 2),
        (64, 4),
    ]


def test_city_ranking_handles_ties_duplicates_and_null_keys(spark, uncoalesced):
    addresses = ["", "000000", None]
    state_rows = [
        state(10 * n + step, at=position, icao24=address)
        for n, address in enumerate(addresses)
        for step, position in enumerate(
            [(None, 10.0), (10.0, 11.0), (10.0, 10.0), (10.0, 10.0)]
        )
    ]
    reading_rows = [
        make_reading(1, at=(10.0, 10.5), city_id=1),
        make_reading(2, at=(10.0, 10.5), city_id=2),
        make_reading(3, at=(10.0, 10.0), city_id=None, description=None),
        make_reading(4, at=(10.0, 11.125), city_id=None),
        make_reading(5, at=(10.0, 11.25), city_id=3),
        make_reading(6, at=(10.0, None), city_id=4),
    ]
    states_df = states(spark, *state_rows, *state_rows)
    readings_df = readings(spark, *reading_rows, *reading_rows)
    ranked_df = find_alternate_cities(states_df, readings_df)
    assert collect_rows(ranked_df, "icao24", "rank", "state_id", "reading_id") == [
        (address, rank, 10 * n + step, reading_id)
        for n, address in enumerate(addresses)
        for rank, step, reading_id in [(1, 2, 3), (2, 1, 5), (3, 1, 1)]
    ]
    assert find_alternate_cities(states_df, readings_df.limit(0)).collect() == []
