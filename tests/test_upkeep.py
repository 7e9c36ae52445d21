"""Tests for tables maintained by incremental batch merges."""

from __future__ import annotations

from datetime import date

from aerolake.layers import upkeep
from aerolake.layers.enriched import find_nearest_matches
from aerolake.layers.flights import FlightStatusTable
from aerolake.schemas import FLIGHT_PLANS, FLIGHT_TRACKS
from tests.building import (
    STORM_DESCRIPTION,
    epoch,
    make_dataframe,
    make_reading,
    readings,
    collect_rows,
    run,
    state,
    states,
)


def test_latest_aircraft_handles_out_of_order_batches_duplicates_and_late_rows(
    spark, tmp_path
):
    table = upkeep.latest_aircraft_table(str(tmp_path))
    batches = {
        "late": [state(9, 30, last_contact=epoch(-5)), state(8, 30, last_contact=None)],
        "newest": [state(2, 1, callsign=None), state(2, 1, callsign=None), state(1)],
    }
    for batch_id in ("newest", "late", "newest"):
        upkeep.merge_latest_aircraft(table, states(spark, *batches[batch_id]), batch_id)
    actual = collect_rows(
        table.read(spark), "state_id", "callsign", "first_run", "last_run", "states"
    )
    assert actual == [(2, None, run(0), run(30), 4)]


def test_city_dimension_closes_scd2_versions_and_is_idempotent(spark, tmp_path):
    table = upkeep.city_dimension_table(str(tmp_path))
    first_df = readings(
        spark, make_reading(1, country=None), make_reading(2, 1, country=None)
    )
    second_df = readings(
        spark, make_reading(3, 5, city="ALPHA"), make_reading(4, 9, country=None)
    )
    for batch_id, batch_df in [
        ("a", first_df),
        ("b", second_df),
        ("b", second_df),
        ("b-again", second_df),
    ]:
        upkeep.merge_city_dimension(table, batch_df, batch_id)
    assert collect_rows(
        table.read(spark), "version", "city", "valid_from", "valid_to"
    ) == [
        (1, "Alpha", run(0), run(5)),
        (2, "ALPHA", run(5), run(9)),
        (3, "Alpha", run(9), None),
    ]


def test_late_match_updates_its_event_date_exactly_once(spark, tmp_path):
    table = upkeep.impact_table(str(tmp_path))
    for hour in (0, 30, 30):
        matches_df = find_nearest_matches(
            states(spark, state(hour, hour, time_position=epoch(0))),
            readings(
                spark,
                make_reading(
                    hour, hour, description=STORM_DESCRIPTION if hour else None
                ),
            ),
        )
        upkeep.merge_impact(table, matches_df, str(hour))
    assert collect_rows(table.read(spark)) == [
        (date(2025, 8, 31), "AA", "Alpha", 2, 1, run(30))
    ]


def test_late_reports_update_flight_outcome(spark, tmp_path):
    table = FlightStatusTable(str(tmp_path / "flights"))
    waypoints = [{"lat": 0.0, "lon": 0.0}, {"lat": 9.0}]
    plan = {
        "flight_id": 1,
        "to_city_id": 1,
        "planned_arrival": 10_000,
        "waypoints": waypoints,
    }
    readings_df = readings(
        spark,
        make_reading(1, dt=2800, description=STORM_DESCRIPTION),
        make_reading(2, dt=10_001),
    )
    table.add_plans(make_dataframe(spark, [plan], FLIGHT_PLANS), readings_df, "plans")

    def merge_and_collect_outcomes(batch_id, *reports):
        rows = [
            dict(
                fix_id=ts,
                flight_id=1,
                time_position=ts,
                latitude=lat,
                longitude=0,
                on_ground=on_ground,
            )
            for ts, lat, on_ground in reports
        ]
        table.add_reports(make_dataframe(spark, rows, FLIGHT_TRACKS), batch_id)
        return collect_rows(table.outcomes(spark))

    initial_reports = (5000, 5, False), (9000, 1, True), (10_901, 0, True)
    assert merge_and_collect_outcomes("first", *initial_reports) == [
        (1, "diverted", -1000, STORM_DESCRIPTION)
    ]
    assert merge_and_collect_outcomes("late", (9000, 1, False)) == [
        (1, "late", 901, STORM_DESCRIPTION)
    ]
    assert merge_and_collect_outcomes("later", (10_900, 0.25, True)) == [
        (1, "arrived", 900, STORM_DESCRIPTION)
    ]
    assert merge_and_collect_outcomes("first", *initial_reports) == [
        (1, "arrived", 900, STORM_DESCRIPTION)
    ]


def test_compaction_is_idempotent(spark, tmp_path):
    table = upkeep.compacted_table(str(tmp_path))
    redelivered_row = state(5) | {"state_id": 1, "run_at": run(3)}
    history_df = states(
        spark, state(5), state(5), redelivered_row, state(6, time_position=None)
    )
    for batch_id in ("first", "again"):
        upkeep.compact_states(table, history_df.repartition(3), batch_id)
        result_df = table.read(spark)
        assert collect_rows(result_df, "state_id", "fix_date") == [
            (5, date(2025, 8, 31)),
            (6, None),
        ]
        assert len(result_df.inputFiles()) == 2
