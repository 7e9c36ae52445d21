"""Reports with no SQL equivalent, checked against exact results or synthetic events."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from aerolake.analytics import summaries
from aerolake.plans import exposure, matching, traffic
from tests.awkward import write_archive
from tests.building import (
    STORM_DESCRIPTION,
    epoch,
    make_reading,
    collect_rows,
    state,
    collect_values,
)
from tests.comparing import run_sql
from tests.geometry import km


@pytest.fixture(params=["sample_archive", "awkward_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def query_exact_values(statement, archive):
    """Run a SQL statement and return its last column, keyed by a tuple of the other columns."""
    rows = [tuple(row.values()) for row in run_sql(statement, archive).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def test_approx_distinct_aircraft_is_within_five_percent(spark, archive):
    expected = query_exact_values(
        """SELECT y, x, day, count(*), count(DISTINCT icao24)
           FROM (SELECT *, floor(latitude / 10) * 10 AS y, floor(longitude / 10) * 10 AS x,
                        timezone('UTC', run_at)::DATE AS day FROM plane_states)
           WHERE y + x IS NOT NULL GROUP BY y, x, ROLLUP (day)""",
        archive,
    )
    actual = {
        row[:-1]: row[-1]
        for row in collect_rows(traffic.approx_distinct_aircraft(spark, archive))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


@pytest.fixture
def fleet(spark):
    """Return 60,000 distinct aircraft in one grid cell."""
    return spark.range(60_000).selectExpr(
        "hex(id) AS icao24",
        "1f AS latitude",
        "1f AS longitude",
        "timestamp_seconds(0) AS run_at",
    )


def test_estimates_are_independent_of_row_order_and_duplicates(fleet):
    layouts = [fleet.coalesce(1), fleet.sort("icao24").coalesce(1), fleet.union(fleet)]
    sketches = map(summaries.aircraft_sketches, layouts)
    estimates = {
        n
        for s in sketches
        for n in collect_values(summaries.estimate_distinct_aircraft(s), "aircraft")
    }
    assert len(estimates) == 1


def test_sketches_have_bounded_size_and_merge_across_loads(spark, fleet, tmp_path):
    table = summaries.sketch_table(str(tmp_path))
    for load_id in ("first", "same-aircraft-again"):
        table.append(summaries.aircraft_sketches(fleet), load_id)
    register_bytes, header_bytes = 2**13, 40
    assert (
        max(map(len, collect_values(table.read(spark), "sketch")))
        <= register_bytes + header_bytes
    )
    estimates = collect_rows(
        summaries.estimate_distinct_aircraft(table.read(spark)), "states", "aircraft"
    )
    assert estimates == [(120_000, pytest.approx(60_000, rel=0.05))] * 2


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, archive):
    expected = query_exact_values(
        """SELECT origin_country, measure, list(v::DOUBLE ORDER BY v)
           FROM plane_states UNPIVOT (v FOR measure IN (baro_altitude, velocity, vertical_rate))
           WHERE NOT on_ground GROUP BY ALL""",
        archive,
    )
    actual = collect_rows(traffic.approx_flight_quantiles(spark, archive))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(vs) for key, vs in expected.items()
    }
    for country, measure, count, *quantiles in actual:
        values = expected[country, measure]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert bisect_left(values, estimate) <= (probability + 0.005) * count
            assert bisect_right(values, estimate) >= (probability - 0.005) * count


@pytest.fixture
def dense_archive(tmp_path):
    """Write an archive with thousands of stations in each search box."""
    rng = random.Random(1)
    positions = [(rng.uniform(0, 4), rng.uniform(0, 4)) for _ in range(6500)]
    write_archive(
        tmp_path,
        plane_states=[state(n, at=point) for n, point in enumerate(positions[:500])],
        weather_readings=[
            make_reading(n, at=point) for n, point in enumerate(positions[500:])
        ],
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "archive", ["sample_archive", "awkward_archive", "dense_archive"], indirect=True
)
def test_approx_nearest_station_is_within_distance_tolerance(spark, archive):
    exact = query_exact_values(
        f"SELECT state_id, distance_km FROM ({matching.NEAREST_PER_POSITION_SQL}) "
        "WHERE reading_id IS NOT NULL",
        archive,
    )
    actual = collect_rows(
        matching.approx_nearest_station(spark, archive), "state_id", "distance_km"
    )
    assert [(state_id,) for state_id, _ in actual] == sorted(exact)
    assert all(
        exact[key,] - 1e-9 <= distance <= exact[key,] * 1.1 + 10
        for key, distance in actual
    )


def make_track(aircraft_id, *positions):
    """Build state rows for one aircraft, with one position per consecutive hourly run."""
    return [
        state(100 * aircraft_id + hour, hour, position, icao24=f"a0000{aircraft_id}")
        for hour, position in enumerate(positions)
    ]


def test_detects_injected_detours_and_holds_and_ignores_normal_flights(spark, tmp_path):
    detour = [(0, 174), (2, 180), (0, -174)]
    flights = [
        *make_track(1, *detour) * 2,
        *[
            row | {"icao24": "000000"}
            for row in make_track(2, (0, 175), (0, 175.5), (0, 179.9))
        ],
        state(8, 1, (50, 50), icao24="000000", callsign="OTHER"),
        *make_track(3, (0, 174), (0, 180), (0, -174)),
        *make_track(4, (40, 0), (42, 6), (40, 12)),
        *make_track(5, (0, 174), (60, 180), (0, -174)),
        *make_track(6, (0, 174), (None, 180), (0, -174)),
        *make_track(7, (0.8, 174), (0.1, 180), (0.8, -174)),
    ]
    weather = [
        make_reading(hour, hour, (0.0, 179.8), description=STORM_DESCRIPTION)
        for hour in range(3)
    ]
    weather += [
        make_reading(10 + hour, hour, (40.0, 6.0), city_id=2) for hour in range(3)
    ]
    write_archive(tmp_path, plane_states=flights, weather_readings=weather)
    result_df = exposure.storm_avoidance_detours(spark, str(tmp_path))
    extra_km = 2 * km(detour[0], detour[1]) - km(detour[0], detour[2])
    assert collect_rows(result_df, "state_id", "manoeuvre", "city_id", "extra_km") == [
        (101, "detour", 1, pytest.approx(extra_km)),
        (201, "hold", 1, pytest.approx(720 - km((0, 175), (0, 175.5)))),
    ]


def test_detects_detour_at_any_sampling_rate_and_reports_calm_baseline(spark, tmp_path):
    routes = {"AROUND": (10, 2), "THROUGH": (10, 0), "CALM": (60, 0), "CALM2": (90, 2)}
    flights = [
        state(
            1_000_000 * route_index + 1000 * interval + minute,
            at=(
                np.interp(minute, [0, 60, 120], [0, peak_lat, 0]),
                start_lon + minute / 10,
            ),
            time_position=epoch(minute / 60),
            last_contact=epoch(minute / 60),
            icao24=f"{interval:06d}",
            callsign=callsign,
        )
        for route_index, (callsign, (start_lon, peak_lat)) in enumerate(routes.items())
        for interval in (60, 15, 5, 1)
        for minute in range(0, 121, interval)
    ]
    weather = [
        make_reading(hour, hour, (0.0, 16.0), description=STORM_DESCRIPTION)
        for hour in range(3)
    ]
    write_archive(tmp_path, plane_states=flights, weather_readings=weather)
    result_df = exposure.storm_avoidance_detours(spark, str(tmp_path))
    extra_km = pytest.approx(2 * km((0, 10), (2, 16)) - km((0, 10), (0, 22)), rel=0.01)
    assert collect_rows(result_df, "icao24", "callsign", "manoeuvre", "extra_km") == [
        (f"{interval:06d}", "AROUND", "detour", extra_km) for interval in (1, 5, 15, 60)
    ]
    (storm_rate, calm_rate), *_ = collect_rows(result_df, "storm_rate", "calm_rate")
    assert storm_rate == 0.5 and 0.2 < calm_rate < 0.5


def test_scheduled_flights_have_higher_manoeuvre_rate_near_storms(
    spark, sample_archive
):
    result_df = exposure.scheduled_flight_detours(spark, sample_archive)
    rates = set(collect_rows(result_df, "manoeuvre", "storm_rate", "calm_rate"))
    assert rates and all(
        storm_rate > 2 * calm_rate for _, storm_rate, calm_rate in rates
    )


def test_estimates_injected_delays_regardless_of_aircraft_speed(spark, tmp_path):
    fast = [0, 6, 12, 15]
    slow = [9.5, 11.5, 13.5, 15]
    no_baseline = [12, 15]
    flights = [
        row
        for aircraft_id, longitudes in enumerate([fast, slow, no_baseline])
        for row in make_track(aircraft_id, *[(1, lon) for lon in longitudes]) * 2
    ]
    weather = [
        make_reading(100 * hour + lon, hour, (1, lon), city_id=lon, description=text)
        for hour in range(4)
        for lon, text in [
            (0, "mist"),
            (6, None),
            (9, "mist"),
            (13, "mist"),
            (15, STORM_DESCRIPTION),
        ]
    ]
    write_archive(tmp_path, plane_states=flights, weather_readings=weather)
    assert collect_rows(exposure.weather_delay_estimate(spark, str(tmp_path))) == [
        (
            "city",
            None,
            None,
            15,
            2,
            pytest.approx(22.5, 1e-3),
            pytest.approx(7.5, 1e-3),
            1,
        ),
        ("route", 0, 15, None, 1, pytest.approx(30, 1e-3), None, 0),
        ("route", 9, 15, None, 1, pytest.approx(15, 1e-3), None, 0),
        ("route", 13, 15, None, 0, None, None, 1),
    ]


def test_edge_case_rows_are_not_flagged_as_manoeuvres(spark, awkward_archive):
    assert exposure.storm_avoidance_detours(spark, awkward_archive).isEmpty()
