"""Test report plans against hand-calculated results, covering ties, nulls and boundary values."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from aerolake.plans import all_plans
from tests.awkward import write_archive
from tests.building import (
    STORM_DESCRIPTION,
    epoch,
    make_reading,
    collect_rows,
    run,
    state,
)

KM_PER_DEGREE = math.pi * 6371 / 180
DAY_1 = date(2025, 8, 31)
DAY_2 = date(2025, 9, 1)
DAY_4 = date(2025, 9, 3)
CASES: dict[str, tuple[dict, list[tuple]]] = {}


def register_case(name, expected, states=(), readings=(), **tables):
    CASES[name] = {
        "plane_states": states,
        "weather_readings": readings,
        **tables,
    }, expected


def make_station(city_id, position, hour=0, **overrides):
    return make_reading(
        city_id + 100 * hour, hour, position, city_id=city_id, **overrides
    )


def aircraft(state_id, **overrides):
    return state(state_id, icao24=f"a0000{state_id}", **overrides)


def make_journeys(*routes, storms=()):
    """Build aircraft states and weather readings from one route per aircraft.

    Each route lists a city ID per hour: positive if the aircraft is airborne over that city,
    negative if it is on the ground there, or 0 if it was not observed.
    """
    states = [
        state(
            100 * n + hour,
            hour,
            (5 * abs(city), 0),
            icao24=f"a0000{n}",
            on_ground=city < 0,
        )
        for n, route in enumerate(routes)
        for hour, city in enumerate(route)
        if city
    ]
    readings = [
        make_station(city, (5 * city, 0), hour, wind_speed=city)
        | ({"description": STORM_DESCRIPTION} if (city, hour) in storms else {})
        for city in range(1, 5)
        for hour in range(6)
    ]
    return {"states": states + states[:1], "readings": readings}


register_case(
    "city_daily_weather",
    [
        (1, DAY_1, 2, 280, 290, 285, 50, 3, None),
        (1, DAY_2, 1, None, None, None, 50, 3, 285),
        (1, DAY_4, 1, 280, 280, 280, 50, 3, None),
    ],
    readings=[
        make_reading(1, temp=270.0),
        make_reading(2, 30, dt=epoch(0) - 600),
        make_reading(3, dt=epoch(4) - 1, temp=290.0, wind_speed=None),
        make_reading(4, dt=epoch(4), temp=None),
        make_reading(5, 54),
        make_reading(6, dt=None),
    ],
)
register_case(
    "city_weather_trends",
    [(1, 2, 0, 43_200, 6.0, None)],
    readings=[
        make_reading(1, dt=0, humidity=None),
        make_reading(2, dt=43_200, temp=999.0),
        make_reading(3, dt=43_200, temp=283.0),
    ],
)
register_case(
    "regional_weather_rollup",
    [
        ("all", None, None, 3, 2, 282, math.sqrt(12), 1 / 3),
        ("country", "AA", None, 2, 1, 280, 0, 0),
        ("country", None, None, 1, 1, 286, None, 1),
        ("country_date", "AA", DAY_1, 2, 1, 280, 0, 0),
        ("country_date", None, DAY_1, 1, 1, 286, None, 1),
        ("date", None, DAY_1, 3, 2, 282, math.sqrt(12), 1 / 3),
    ],
    readings=[
        *[make_reading(1)] * 2,
        make_reading(
            2, city_id=2, country=None, temp=286.0, description=STORM_DESCRIPTION
        ),
    ],
)
register_case(
    "global_temperature_trend",
    [
        (-10, run(0), 1, 280, 280, 1),
        (-10, run(23), 1, 290, 285, 2),
        (-10, run(24), 1, 300, 295, 2),
    ],
    readings=[
        make_reading(n, hour, (-0.5, None), temp=temp)
        for n, (hour, temp) in enumerate(
            [(0, 1), (0, 280), (23, 290), (24, 300), (24, None)]
        )
    ],
)
register_case(
    "temperature_anomalies",
    [(1, run(24), 290, 12, 280, 10 / math.sqrt(12 / 11))],
    readings=[
        make_station(
            city,
            (0, 0),
            hour,
            temp=290.0 if hour > 11 else 280.0 + amplitude * (-1) ** hour,
        )
        for city, amplitude, spike_hour in [(1, 1, 24), (2, 0, 24), (3, 1, 25)]
        for hour in [*range(12), spike_hour]
    ],
)
register_case(
    "condition_mix",
    [("AA", 0, 0, 0, 2, 0, 0, 2, "Z"), (None, 0, 0, 0, 0, 0, 0, 1, None)],
    readings=[
        *[make_reading(1, weather="Rain", description="a")] * 2,
        *[make_reading(2, weather="rain", description="Z")] * 2,
        make_reading(3, country=None, weather=None, description=None),
    ],
)
register_case(
    "condition_transitions",
    [("AA", "Clear", "Clear", 1, 0.5), ("AA", "Clear", "Rain", 1, 0.5)],
    readings=[
        make_reading(1, 0),
        make_reading(2, 1),
        make_reading(3, 1, weather=None),
        make_reading(4, 2, weather="Rain", country=None),
        make_reading(5, 4, weather="Snow"),
    ],
)
register_case(
    "storm_episodes",
    [
        (1, run(0), run(1), 2, 9, 990, "very heavy rain"),
        (1, run(3), run(3), 1, None, None, STORM_DESCRIPTION),
    ],
    readings=[
        make_reading(1, 0, description=STORM_DESCRIPTION, pressure=990),
        make_reading(2, 1, description="very heavy rain", wind_speed=9.0),
        make_reading(3, 3, description=STORM_DESCRIPTION, wind_speed=None),
        make_reading(4, 4, description=STORM_DESCRIPTION),
        make_reading(5, 4),
    ],
)
_STORM_FRONT_READINGS = [
    make_reading(
        n,
        hour,
        (0.0, [179.6, -179.6, -178.7][city - 1]),
        city_id=city,
        description=STORM_DESCRIPTION,
    )
    for n, hour, city in [(1, 0, 1), (2, 1, 2), (3, 1, 3), (4, 3, 2)]
]
register_case(
    "storm_systems",
    [
        (1, run(0), run(1), 2, 2, 3),
        (3, run(1), run(1), 1, 1, 3),
        (4, run(3), run(3), 1, 1, 3),
    ],
    readings=_STORM_FRONT_READINGS,
)
register_case(
    "storm_system_tracks",
    [
        (1, run(0), 1, 0, 179.6, None),
        (1, run(1), 1, 0, -179.6, 0.8 * KM_PER_DEGREE),
        (3, run(1), 1, 0, -178.7, None),
        (4, run(3), 1, 0, -179.6, None),
    ],
    readings=_STORM_FRONT_READINGS,
)
register_case(
    "traffic_density_grid",
    [(DAY_1, -1, 0, 2, 1, 1, 9000), (None, 10, 10, 1, 1, 0, 9000)],
    [
        *[state(1, at=(-0.5, 0.5))] * 2,
        state(2, at=(-1, 0), on_ground=True, baro_altitude=None),
        state(3, time_position=None, on_ground=None),
        state(4, at=(None, 0)),
    ],
)
register_case(
    "flight_legs",
    [("abc123", None, 0, 5400, 3, 3 * KM_PER_DEGREE, KM_PER_DEGREE, 1 / 3)],
    [
        state(n, at=(0, lon), time_position=time, callsign=None)
        for n, time, lon in [
            (1, 0, 0),
            (2, 5400, 2),
            (3, 5400, 1),
            (3, 5400, 1),
            (4, 10_801, 9),
        ]
    ],
)
register_case(
    "traffic_hotspots",
    [(0, 0, 3, 0, 0, 2), (1, 1, 3, 0, 0, 2), (1, 3, 3, 1, 3, 1)],
    [
        state(
            10 * x + n,
            at=(y / 4, x / 4),
            icao24=str(n),
            baro_altitude=999 + (x == n == 2),
        )
        for y, x in [(0, 0), (1, 1), (1, 2), (1, 3)]
        for n in range(3)
    ],
)
_TRIPS = make_journeys([-1, 1, -2, -2, 3], [1, 0, 2, 4], storms={(2, 2)})
register_case(
    "city_movements", [(1, DAY_1, 1, 0, 0, 0), (2, DAY_1, 1, 1, 0, 1)], **_TRIPS
)
register_case("ground_time_by_weather", [(2, 1, 1, 2, None)], **_TRIPS)
register_case(
    "hub_reach", [(1, 0, 0), (2, 1, None), (3, 2, None), (4, 2, None)], **_TRIPS
)
register_case(
    "route_storm_impact", [(1, 3, 1, 1, 4, None), (2, 4, 1, 1, 1, None)], **_TRIPS
)
register_case(
    "aircraft_storm_encounters",
    [("a00001", run(2), 1, 2, 9000, 2, STORM_DESCRIPTION)],
    **_TRIPS,
)
register_case(
    "city_traffic_rank",
    [(1, 0, 1, 20 / 57), (2, 1, 0, 37 / 57)],
    **make_journeys([1, 1, 0, 2], [3]),
)
register_case(
    "top_storm_cities",
    [
        ("AA", 1, 4, 2, 2, 2, 0.4),
        ("AA", 2, 1, 2, 1, 1, 0.2),
        ("AA", 3, 2, 1, 1, 1, 0.2),
    ],
    **make_journeys(
        [1, 1], [2], [3], [4], [4], storms={(city, 0) for city in range(1, 5)}
    ),
)
register_case(
    "density_weather_correlation",
    [("AA", 4, -1.0, None, math.sqrt(0.6))],
    **make_journeys([1], [1], [1], [2], [2], [3], storms={(1, 0)}),
)
register_case(
    "operator_storm_exposure",
    [("Testland", "TST", 2, 2, 2, 2, 1), ("Testland", None, 2, 1, 2, 1, 0.5)],
    [
        aircraft(1),
        aircraft(2, callsign="tst9"),
        aircraft(3, callsign="TSTA1"),
        aircraft(4, callsign=None, hour=1),
        aircraft(5, on_ground=None),
    ],
    [make_reading(1, description=STORM_DESCRIPTION), make_reading(2, 1)],
)
register_case(
    "flight_profile_by_weather",
    [
        (-1000, "Clear", False, 3, 150, 100, 3),
        (1000, "Clear", False, 1, None, None, None),
    ],
    [
        aircraft(n, geo_altitude=altitude, velocity=speed, vertical_rate=vertical_rate)
        for n, (altitude, speed, vertical_rate) in enumerate(
            [
                (-5, 100, -4),
                (-1000, 200, 2),
                (-1, None, None),
                (1000, None, None),
                (None, 1, 1),
            ]
        )
    ],
    [make_reading(1)],
)
register_case(
    "low_level_wind",
    [(1, 2, 2.5, 5, -8.660254, 0)],
    [
        aircraft(n, baro_altitude=altitude, true_track=track, at=(10, lon))
        for n, (altitude, track, lon) in enumerate(
            [
                (999, 90, 10.5),
                (0, 120, 10.25),
                (1000, 0, 10.5),
                (0, None, 10.5),
                (0, 0, 10),
            ]
        )
    ],
    [make_reading(1, wind_speed=10.0, wind_deg=90, visibility=5000)],
)
register_case(
    "box_join_counts",
    [(run(0), 1, 6, 2, 0, KM_PER_DEGREE), (run(0), 2, 7, 1, 0, 3 / 7 * KM_PER_DEGREE)],
    [
        *[
            state(1, at=(0, 0)),
            state(2, at=(0, 2)),
            state(3, at=(0, 2.5)),
            aircraft(4, at=(1, 0)),
        ],
        *[
            state(10 + n, at=(0, 50 + offset / 4), icao24="000000")
            for n, offset in enumerate(range(-3, 4))
        ],
    ],
    [
        make_station(1, (0, 0)),
        make_station(1, (0, 0)),
        make_station(2, (0, 50)),
        make_station(3, (None, 0)),
    ],
)
register_case(
    "interpolated_weather",
    [(1, 2, 282.0, 50.0, None, 0.2)],
    [state(1, at=(0, 0))] * 2 + [state(2, at=(50, 50))],
    [
        make_station(1, (0, 1), wind_speed=None),
        make_station(
            2,
            (2, 0),
            temp=290.0,
            humidity=None,
            wind_speed=None,
            description=STORM_DESCRIPTION,
        ),
        make_station(3, (0, 2.25)),
    ],
)
register_case(
    "emergency_squawk_weather",
    [
        (1, run(0), "abc123", "7700", "Alpha", "clear sky", KM_PER_DEGREE, 1),
        (2, run(0), "abc123", "7500", None, None, None, 0),
    ],
    [
        state(1, at=(0, 0), squawk="7700"),
        state(2, at=(None, 0), squawk="7500"),
        state(3),
    ],
    [make_reading(1, 0, (0, 1))]
    + [
        make_reading(n, 0, (0, 1 - n), city_id=2, description=STORM_DESCRIPTION)
        for n in (2, 3)
    ],
)
_SURROUNDING_STATIONS = [
    make_station(1, (0, 1)),
    make_station(2, (0, -1)),
    make_station(3, (2, 0)),
    make_station(4, (-2, 0)),
]
register_case(
    "rank_by_distance",
    [
        (run(0), "abc123", rank, 1, rank, rank, "clear sky", degrees * KM_PER_DEGREE)
        for rank, degrees in [(1, 1), (2, 1), (3, 2)]
    ],
    [state(1, at=(0, 0)), state(2, at=(0, 0))],
    [*_SURROUNDING_STATIONS, make_reading(9, at=(0, 1.5))],
)
register_case(
    "nearest_per_position",
    [
        (1, run(0), "abc123", 1, "Alpha", "clear sky", 3, KM_PER_DEGREE),
        (2, run(0), "abc123", 3, "Alpha", "clear sky", 3, 2 * KM_PER_DEGREE),
        *[(n, run(0), "abc123", None, None, None, None, None) for n in (3, 4)],
    ],
    [
        state(n, at=position)
        for n, position in enumerate([(0, 0), (4, 0), (4.25, 0), (None, 0)], 1)
    ]
    * 2,
    _SURROUNDING_STATIONS,
)
register_case(
    "nearest_worldwide",
    [
        (1, 1, 1, KM_PER_DEGREE, True),
        (2, 5, 5, KM_PER_DEGREE, False),
        (3, 3, 3, 88 * KM_PER_DEGREE, False),
    ],
    [state(1, at=(0, 0)), state(2, at=(0, 179.5)), state(3, at=(90, 0)), state(4, 1)],
    [*_SURROUNDING_STATIONS, make_station(5, (0, -179.5))],
)
register_case(
    "weather_at_fix_time",
    [
        (1, 2, 1, "clear sky", 0, KM_PER_DEGREE),
        (2, 2, 1, "clear sky", 7200, KM_PER_DEGREE),
    ],
    [
        state(n, at=(0, 0), time_position=t)
        for n, t in enumerate([100, 7300, 7301, 49, None], 1)
    ],
    [
        make_reading(1, 5, (0, 1), dt=50),
        make_reading(2, 9, (0, -1), dt=100),
        make_reading(3, 0, (0, -1), dt=100),
    ],
)
_PARTIAL_COVERAGE_STATES = [
    *[
        aircraft(1),
        aircraft(1, at=(None, 0)) | {"state_id": 9},
        aircraft(2, at=(12, 10)),
    ],
    *[aircraft(3, at=(None, 0)), aircraft(4, at=(-0.5, 3)), aircraft(5, hour=1)],
]
register_case(
    "match_coverage",
    [
        (run(0), "matched", 2, 0.5),
        (run(0), "no_position", 1, 0.25),
        (run(0), "no_station", 1, 0.25),
        (run(1), "no_weather", 1, 1),
    ],
    _PARTIAL_COVERAGE_STATES,
    [make_reading(1)],
)
register_case(
    "station_coverage_gaps",
    [(-2, 2, 1, 1)],
    _PARTIAL_COVERAGE_STATES,
    [make_reading(1)],
)
register_case(
    "storm_free_alternates",
    [
        (run(0), "a00001", 1, 3, "clear sky", 2 * KM_PER_DEGREE),
        (run(0), "a00002", 1, None, None, None),
    ],
    [
        aircraft(1, at=(0, 0)),
        aircraft(2, at=(-1, 0)),
        aircraft(3, at=(0, 0), on_ground=True),
    ],
    [
        make_station(n + 1, (n, 0), description=description)
        for n, description in enumerate([STORM_DESCRIPTION, None, "clear sky"])
    ],
)
register_case(
    "state_validation",
    [
        (2, run(0), "ABC123", ["bad_address", "zero_position", "stale_fix"]),
        (3, run(0), "abc123", ["no_position", "no_time", "bad_speed"]),
        (4, run(0), "abc123", ["future_fix"]),
    ],
    [
        state(1, time_position=0, last_contact=3600, velocity=500),
        *[state(2, at=(0, 0), icao24="ABC123", time_position=0, last_contact=3601)] * 2,
        state(3, at=(0, None), last_contact=None, velocity=-1),
        state(4, time_position=1, last_contact=0, velocity=None),
    ],
)
register_case(
    "position_jumps",
    [(3, "abc123", 2, 202, KM_PER_DEGREE), (4, "abc123", 3, 0, KM_PER_DEGREE)],
    [
        state(n, at=(0, n), time_position=t)
        for n, t in enumerate([0, 203, 405, 405, None], 1)
    ]
    * 2,
)
register_case(
    "preview_rows",
    [
        (rank, n, "abc123", "TST1    ", last_contact, 10, 10, 4)
        for rank, (n, last_contact) in enumerate([(2, 7), (3, 7), (1, None)], 1)
    ],
    [state(1, last_contact=None), *[state(n, last_contact=7) for n in (3, 2, 2)]],
)
register_case(
    "weather_quality_score",
    [(DAY_1, "AA", 4, 3, 1, 1, 0, 0.25), (DAY_2, None, 1, 1, 1, 0, 1, 0)],
    readings=[
        *[make_reading(5, temp=335.0, humidity=0)] * 2,
        make_reading(6, dt=None, humidity=101),
        make_reading(7, dt=None, temp=None),
        make_reading(1, 4, dt=epoch(0) - 600, country=None),
    ],
)
register_case(
    "city_reporting_gaps",
    [(1, run(1), run(3), 2, False), (2, run(4), run(4), 1, True)],
    readings=[
        make_station(n, (0, 0), hour)
        for n, hour in [(1, 0), (2, 1), (2, 3), (1, 4), (1, 4)]
    ],
)
register_case(
    "dedup_loss_audit",
    [(run(0), "Alpha", None, "Clear", 2, 2, 280, 280, True)],
    readings=[
        *[make_reading(1, country=None, description=None)] * 2,
        make_reading(
            2, country=None, city_id=2, temp=None, description=STORM_DESCRIPTION
        ),
        make_reading(3, country=None, city="alpha"),
    ],
)
_NEIGHBOUR_STATIONS = [
    make_station(city, position, temp=temp)
    for city, (position, temp) in enumerate(
        [
            ((0, 0), 270.0),
            ((0, 0), 280.0),
            ((2, 2), 280.0),
            ((1, 1), 290.5),
            ((9, 9), 1.0),
        ],
        1,
    )
]
register_case(
    "neighbour_temperature_check",
    [
        (n, run(0), temp, 3, 280, temp > 290)
        for n, temp in enumerate([270, 280, 280, 290.5], 1)
    ],
    readings=[*_NEIGHBOUR_STATIONS, make_station(6, (0, 0), temp=None)],
)
register_case(
    "suspect_stations", [(4, run(0), 290.5, 3, 280)], readings=_NEIGHBOUR_STATIONS * 2
)
register_case(
    "feed_freshness",
    [
        ("aircraft", run(0), 5, 1, 1, 0, 3600, 3600),
        *[("aircraft", run(hour), 0, 0, 0, None, None, None) for hour in (1, 2)],
        *[("weather", run(hour), 0, 0, 0, None, None, None) for hour in (0, 1)],
        ("weather", run(2), 1, 0, 0, 600, 600, 600),
    ],
    [state(n, last_contact=epoch(0) - lag) for n, lag in enumerate([-5, 0, 3599, 3600])]
    + [state(9, last_contact=None)],
    [make_reading(1, 2)],
)
register_case(
    "lookup_success_rates",
    [("Alpha", 5, 2, 0.4, run(3), 2)],
    weather_replies=[
        dict(
            reply_id=n,
            run_at=run(hour),
            city_query="Alpha",
            http_status=status,
            elapsed_ms=ms,
            body="{}",
        )
        for n, (hour, status, ms) in enumerate(
            [(0, 399, 1), (1, 400, 1), (1, 200, 1), (2, 200, None)]
            + [(3, 200, 10_000), (7, 200, 10_001)]
        )
    ],
)


def _make_file_rows(*bodies):
    return [
        dict(
            file_id=n,
            run_at=run(0),
            fetched_at=run(-1) - timedelta(seconds=n),
            body=body,
        )
        for n, body in enumerate(bodies)
    ]


register_case(
    "bronze_quarantine",
    [
        ("aircraft", 0, "no_list", None, False),
        ("aircraft", 1, "ok", 2, True),
        ("weather", 0, "ok", 1, False),
        ("weather", 1, "repeat", 1, True),
        ("weather", 2, "empty", 0, True),
        ("weather", 3, "malformed", None, True),
        ("weather", 4, "no_list", None, True),
    ],
    aircraft_files=_make_file_rows('{"states": "[[]]"}', '{"states": [null, []]}'),
    weather_files=_make_file_rows(
        '[{"a": 1, "a": 1}]', '[{"a": 1, "a": 1}]', "[]", "[1", '"[1]"'
    ),
)
register_case(
    "weather_schema_drift",
    [
        (path, json_type, occurrences, file_count, run(0), run(0))
        for path, json_type, occurrences, file_count in [
            ("a", "double", 1, 1),
            ("a", "integer", 3, 2),
            ("b", "array", 1, 1),
            ("b[]", "object", 1, 1),
            ("b[].A", "null", 1, 1),
        ]
    ],
    weather_files=_make_file_rows(
        '[{"a":1}, {"a":1.0}, {"a":2}]', '[{"a":1, "b":[{"A":null}]}]', "[{"
    ),
)


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""

    def run_case(name, data_dir):
        write_archive(data_dir, **CASES[name][0])
        return collect_rows(all_plans()[name](spark, str(data_dir)))

    selected_items = [
        item for item in request.session.items if "answers" in item.fixturenames
    ]
    case_names = [item.callspec.params["name"] for item in selected_items]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp("example"))
        for name in case_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_plan_returns_expected_rows(answers, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in CASES[name][1]
    ]
    assert answers[name].result() == expected
