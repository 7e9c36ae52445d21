"""Tests for the streaming jobs, with a restart between batches and a simulated crash in the last batch."""

from __future__ import annotations

from functools import partial

import pytest

from aerolake.plans.replay import deliver
from aerolake.streaming import alerts, traffic, weather
from tests.building import (
    STORM_DESCRIPTION,
    epoch,
    make_reading,
    readings,
    collect_rows,
    run,
    state,
    states,
    collect_values,
)
from tests.crashing import run_with_crash


@pytest.fixture
def play(spark, tmp_path):
    """Provide a function that runs batches through a streaming job and returns the output path."""

    def run_batches(make_job, *batches):
        for batch_df in batches:
            stream_df = deliver(batch_df, str(tmp_path / "feed")).stream(spark)
            job = make_job(
                stream_df, str(tmp_path / "result"), str(tmp_path / "progress")
            )
            if batch_df is batches[-1]:
                run_with_crash(job)
            job.run()
        return str(tmp_path / "result")

    return run_batches


def test_hourly_traffic_counts_very_late_row_exactly_once(spark, play):
    late_row = state(2, 900, time_position=epoch(0) - 1, velocity=100.0, on_ground=None)
    first_batch_df = states(spark, state(1), state(3, time_position=None))
    output_path = play(
        traffic.hourly_traffic_job, first_batch_df, states(spark, late_row)
    )
    actual = collect_rows(traffic.read_hourly_traffic(spark, output_path))
    assert actual == [(run(-1), "Testland", 2, 1, 150.0, 9000.0)]


def test_positions_are_deduplicated_and_late_rows_are_quarantined(
    spark, play, tmp_path
):
    def make_duplicate_position(state_id, hour):
        return state(state_id, hour, time_position=epoch(0))

    output_path = play(
        partial(traffic.new_positions_job, too_late=str(tmp_path / "late")),
        states(spark, make_duplicate_position(1, 2), make_duplicate_position(2, 1)),
        states(
            spark,
            make_duplicate_position(3, 24),
            make_duplicate_position(4, 25),
            state(5, 25),
        ),
    )
    assert collect_values(
        traffic.positions_table(output_path).read(spark), "first_run"
    ) == [run(1), run(25)]
    assert collect_values(spark.read.parquet(str(tmp_path / "late")), "state_id") == [4]


def test_late_row_merges_two_sessions_across_midnight(spark, play):
    start = epoch(3)
    initial_rows = [
        state(i, 9, last_contact=start + offset)
        for i, offset in enumerate([0, 10_800, 16_201])
    ]
    late_row = state(9, 40, last_contact=start + 5400, on_ground=True)
    output_path = play(
        traffic.contacts_job,
        states(spark, *initial_rows),
        states(spark, late_row, late_row),
    )
    assert collect_rows(traffic.read_contacts(spark, output_path)) == [
        ("abc123", start, start + 10_800, 4, 2),
        ("abc123", start + 16_201, start + 16_201, 1, 1),
    ]


def test_reading_is_counted_in_three_sliding_windows(spark, play):
    late_row = make_reading(
        2, 50, dt=epoch(0), temp=290.0, description=STORM_DESCRIPTION
    )
    first_batch_df = readings(spark, make_reading(1), make_reading(3, dt=None))
    output_path = play(
        weather.sliding_weather_job, first_batch_df, readings(spark, late_row)
    )
    result_df = weather.read_sliding_weather(spark, output_path)
    assert collect_rows(
        result_df, "window_start", "readings", "stormy_readings", "mean_temp"
    ) == [
        (run(-6), 1, 0, 280.0),
        (run(-4), 2, 1, 285.0),
        (run(-2), 2, 1, 285.0),
        (run(0), 1, 1, 290.0),
    ]


def test_storm_state_persists_across_restart(spark, play):
    def make_batch(descriptions_by_hour):
        return readings(
            spark,
            *[
                make_reading(h, h, description=d)
                for h, d in descriptions_by_hour.items()
            ],
        )

    first = {0: "mist", 1: STORM_DESCRIPTION, 2: None}
    second = {5: STORM_DESCRIPTION, 7: "mist", 8: STORM_DESCRIPTION}
    output_path = play(weather.storm_events_job, make_batch(first), make_batch(second))
    result_df = weather.storm_events_table(output_path).read(spark)
    events = collect_rows(result_df, "run_at", "event", "storm_hours")
    assert events == [
        (run(1), "begin", None),
        (run(7), "end", 6),
        (run(8), "begin", None),
    ]


def test_alerts_wait_for_lagging_stream_and_are_emitted_exactly_once(
    spark, play, tmp_path
):
    airborne_states = [state(hour, hour, (0.0, 179.9)) for hour in (0, 0, 1, 50)]
    on_ground_state = state(99, 0, (0.0, 179.9), on_ground=True)
    states_stream_df = deliver(
        states(spark, *airborne_states, on_ground_state), str(tmp_path / "states")
    ).stream(spark)

    def make_storm_reading(reading_id, hour):
        return make_reading(
            reading_id, hour, (0.0, -179.9), description=STORM_DESCRIPTION
        )

    output_path = play(
        partial(alerts.storm_alerts_job, states_stream_df),
        readings(spark, make_storm_reading(1, 0)),
        readings(
            spark,
            make_storm_reading(1, 0),
            make_storm_reading(2, 0),
            make_storm_reading(3, 50),
            make_reading(4, 1, (0.0, 179.9)),
        ),
    )
    actual = collect_rows(
        alerts.alerts_table(output_path).read(spark), "state_id", "reading_id"
    )
    assert actual == [(0, 1), (0, 2), (50, 3)]
