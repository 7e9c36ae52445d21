"""Check the jobs' physical plans for the optimizations they rely on at scale."""

from __future__ import annotations

import re

import pytest

from aerolake.layers import enriched, silver
from aerolake.plans import gold, quality, traffic
from aerolake.sources.archive import Archive
from tests.comparing import assert_tables_equal, run_sql


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_storm_report_uses_equi_join_and_pruned_scans(spark, sample_archive, explain):
    plan = explain(gold.storm_report(spark, sample_archive))
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert re.search(r"PushedFilters: .*IsNotNull\(latitude\)", plan)
    assert "sensors" not in plan and "humidity" not in plan


def test_aircraft_documents_are_parsed_once_without_a_shuffle(
    spark, sample_archive, explain
):
    plan = explain(silver.plane_rows(Archive(spark, sample_archive).aircraft_files))
    assert not re.search("Exchange|Python", plan)
    assert plan.count("regexp_replace(body") == 1


def test_weather_documents_are_shuffled_once(spark, sample_archive, explain):
    plan = explain(silver.weather_rows(Archive(spark, sample_archive).weather_files))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert plan.count("regexp_replace(body") == 1


def test_candidate_pairs_are_sorted_without_state_payload(
    spark, sample_archive, explain
):
    archive = Archive(spark, sample_archive)
    plan = explain(enriched.enrich(archive.states, archive.readings))
    sort_inputs = re.findall(r"\) Sort.*\nInput (.*)", plan)
    pair_sort_inputs = [columns for columns in sort_inputs if "distance_km" in columns]
    assert pair_sort_inputs and not any(
        "sensors" in columns for columns in pair_sort_inputs
    )


def test_state_payload_is_sorted_only_once(spark, sample_archive, explain):
    archive = Archive(spark, sample_archive)
    plan = explain(enriched.enrich(archive.states, archive.readings))
    sort_inputs = re.findall(r"\) Sort.*\nInput (.*)", plan)
    assert sum("sensors" in columns for columns in sort_inputs) == 1


def test_preview_pushes_down_lower_bound_filter(spark, sample_archive, explain):
    plan = explain(quality.preview_rows(spark, sample_archive))
    assert "GreaterThanOrEqual(last_contact" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (traffic.flight_legs, traffic.FLIGHT_LEGS_SQL),
        (quality.position_jumps, quality.POSITION_JUMPS_SQL),
    ],
    ids=["legs", "jumps"],
)
def test_tracks_split_across_partitions_match_reference_sql(
    spark, uncoalesced, awkward_archive, plan, statement
):
    assert_tables_equal(
        plan(spark, awkward_archive).toArrow(), run_sql(statement, awkward_archive)
    )
