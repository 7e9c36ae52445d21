"""Generate an archive of edge-case test data. All data, including corrupted text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType

from aerolake import schemas
from aerolake.schemas import DOUBLE, BOOLEAN, TIMESTAMP, INT, LONG, STRING, struct
from tests.building import (
    make_arrow_table,
    epoch,
    make_reading,
    record,
    records_to_json,
    run,
    snapshot,
    state,
)

_UNION_SCHEMA = struct(
    string=STRING,
    int=INT,
    double=DOUBLE,
    boolean=BOOLEAN,
    long=LONG,
    array=ArrayType(INT),
)
SCHEMAS = {
    "aircraft_files": schemas.DOCUMENTS,
    "weather_files": schemas.DOCUMENTS,
    "plane_states": schemas.PLANE_STATES,
    "weather_readings": schemas.WEATHER_READINGS,
    "tagged_states": struct(
        record_id=LONG, run_at=TIMESTAMP, state_data=ArrayType(_UNION_SCHEMA)
    ),
    "city_lines": schemas.CITY_LINES,
    "weather_replies": schemas.WEATHER_REPLIES,
    "flight_plans": schemas.FLIGHT_PLANS,
    "flight_tracks": schemas.FLIGHT_TRACKS,
}

# The origin, both sides of the antimeridian, a polar location, and a typical location.
_AREAS = [(0, 0), (-20, 179.75), (-20, -179.75), (88, 40), (45, 7)]
_CONDITIONS = [
    ("Clear", "clear sky"),
    ("Rain", "moderate rain"),
    ("Rain", "heavy intensity rain"),
    ("Rain", "very heavy rain"),
    ("Rain", "Moderate Rain"),
    ("Thunderstorm", "thunderstorm"),
    ("Mist", "mist"),
]
_NON_NULLABLE_COLUMNS = {"state_id", "reading_id", "run_at", "icao24", "city_id"}
_MALFORMED_BODIES = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    "<p>",
    "{'a': 1}",
    "[1, 2",
    "[1] x",
    "1,2",
]


def _random_position_near(rng: random.Random, area: tuple, max_steps: int) -> tuple:
    """Pick a position on a quarter-degree grid, so that ties and boundary values are common."""
    lat, lon = (centre + rng.randint(-max_steps, max_steps) / 4 for centre in area)
    return min(lat, 89.75), max(-179.75, min(lon, 180))


def _inject_nulls_and_duplicates(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    """Add random nulls, exact duplicates, and late-arriving duplicates with new ids."""
    rows = [
        {
            k: None if k not in _NON_NULLABLE_COLUMNS and rng.random() < 0.04 else v
            for k, v in row.items()
        }
        for row in rows
    ]
    last_run = max(row["run_at"] for row in rows)
    late_rows = [
        row | {id_column: -row[id_column], "run_at": last_run}
        for row in rng.sample(rows, 20)
    ]
    return rows + late_rows + rng.sample(rows, 20) + [rows[0]] * 30


def _generate_states(rng: random.Random) -> list[dict]:
    rows = []
    icao_addresses = (
        ["000000"] * 6 + ["ABC123", "", "abc123\n"] + [f"a0000{n}" for n in range(9)]
    )
    for hour in sorted(set(range(34)) - {5}):
        for address in rng.sample(icao_addresses, 16):
            position_time = epoch(hour) - rng.choice(
                [0, 60, 60, 60, 1800, 3600, 86_400, 86_401]
            )
            rows.append(
                state(
                    2**40 + len(rows),
                    hour,
                    _random_position_near(rng, rng.choice(_AREAS), rng.choice([1, 12])),
                    icao24=address,
                    callsign=rng.choice(["TST1    "] * 6 + ["tst2", "", "ÄBC1"]),
                    origin_country=rng.choice(["Testland", "testland", ""]),
                    time_position=position_time,
                    last_contact=position_time + rng.choice([0, 0, 0, -1, 3600, 3601]),
                    on_ground=rng.random() < 0.3,
                    baro_altitude=rng.choice([-20.0, 999.5, 1000.0, 11_000.0]),
                    geo_altitude=rng.choice([-5.0, 0.0, 1000.0, 11_200.0]),
                    velocity=rng.choice([-1.0, 0.0, 120.5, 240.25, 500.0, 501.0]),
                    true_track=rng.uniform(0, 360),
                    vertical_rate=rng.uniform(-10, 10),
                    squawk=rng.choice(["0421"] * 5 + ["7500", "7700", "7700 "]),
                )
            )
    boundary_rows = [
        state(1, at=(-90.0, -180.0), time_position=-(2**31), last_contact=2**31 - 1),
        state(2, at=(-60.0, 100.0), time_position=2**31 - 1, last_contact=-1),
        state(3, at=(-0.0, -0.0), icao24="ffffff", time_position=-1),
    ]
    return _inject_nulls_and_duplicates(rng, rows, "state_id") + boundary_rows


def _generate_readings(rng: random.Random) -> list[dict]:
    locations = [
        _random_position_near(rng, _AREAS[n % len(_AREAS)], 3) for n in range(24)
    ]
    locations += locations[:2]
    rows = []
    for hour in sorted(set(range(1, 34)) - {8, 9, 10, 11, 20}):
        for index, location in enumerate(locations * (2 if hour == 3 else 1)):
            if rng.random() < 0.1:
                continue
            city_index = index % len(locations)
            weather, description = rng.choice(_CONDITIONS)
            rows.append(
                make_reading(
                    2**41 + len(rows),
                    hour,
                    (
                        _random_position_near(rng, location, 1)
                        if rng.random() < 0.1
                        else location
                    ),
                    city_id=2**35 + city_index,
                    city=["Alpha", "alpha", "Åre", "Åre", "東", ""][city_index % 6],
                    country=["AA", "AA", "NA", "", "01", "a/b=c%", "aa"][
                        city_index % 7
                    ],
                    weather=weather,
                    description=description,
                    temp=rng.choice([279.5, 280.0, 280.25, 281.0] * 8 + [335.0, 400.0]),
                    humidity=rng.choice([0, 55, 100, 255]),
                    wind_speed=(
                        2.5
                        if city_index % 7 == 2
                        else rng.choice([-1.0, 0.0, 7.5, 115.0])
                    ),
                    wind_deg=rng.randrange(360),
                    pressure=rng.randrange(980, 1030),
                    visibility=rng.choice([4999, 5000, 10_000]),
                    dt=epoch(hour) - rng.choice([0, 60, 600, 3600, 7260]),
                )
            )
    return _inject_nulls_and_duplicates(rng, rows, "reading_id")


def _generate_file_rows(bodies: list[str]) -> list[dict]:
    """Emit each body in the first run and in one of three later runs, some with stale fetch times."""
    hour_body_pairs = [(0, body) for body in bodies] + [
        (3 + n % 3, body) for n, body in enumerate(bodies)
    ]
    return [
        {
            "file_id": 1000 - n,
            "run_at": run(hour),
            "fetched_at": run(hour) - timedelta(seconds=3599 + n % 3),
            "body": body,
        }
        for n, (hour, body) in enumerate(hour_body_pairs)
    ]


def _generate_aircraft_bodies() -> list[str]:
    valid_state = [
        "00a1b2",
        "FL1  ",
        "Å",
        epoch(0),
        1,
        10.25,
        10,
        1e3,
        False,
        1,
        2,
        3,
        [1, 22],
        4,
        "0421",
    ]
    mistyped_state = [
        421,
        True,
        {"a": [1]},
        "12.9",
        2**31,
        "10.5",
        "1e1",
        "",
        "TRUE",
        "n/a",
        "NaN",
        1e39,
    ]
    edge_cases = [
        valid_state,
        valid_state + ["False", -1.9, "extra"],
        mistyped_state,
        [None, *valid_state[1:]],
        [],
        None,
        5,
        "[1]",
    ]
    valid_body = snapshot("abc123", "abc124")
    return [
        valid_body,
        snapshot("abc123", at=(10.0, 10.25)),
        json.dumps({"states": edge_cases}, indent=1) + "\r\n",
        valid_body[:-9],
        valid_body + "}",
        f"[{valid_body}]",
        *[
            json.dumps({"time": 1, "states": value})
            for value in (None, [], "[[1]]", {"a": 1})
        ],
        *_MALFORMED_BODIES,
    ]


def _generate_weather_bodies() -> list[str]:
    sys_fields = {"country": "NA", "sunrise": 10, "sunset": 20}
    valid_body = records_to_json(
        record(), record("Alpha", "moderate rain", coord={"lat": 9.5, "lon": 10})
    )
    edge_case_body = records_to_json(
        record(
            "Quoted",
            coord={"lat": "10.5", "lon": "10"},
            wind={"speed": "4.5", "gust": "x"},
        ),
        record(
            "Text",
            main='{"temp": 281, "humidity": 60, "pressure": 1000}',
            sys={"country": ""},
        ),
        record(
            "Words", main="unavailable", weather=[], id=2**62 + 1, rain={"1h": 0.25}
        ),
        record(
            "Empty",
            main={},
            weather=None,
            dt=10,
            sys=sys_fields,
            extra={"A": [[1.0], {"a": None}]},
        ),
        record("Dropped", main=None, dt=20, sys=sys_fields),
        record(
            "Odd",
            coord=5,
            wind=[1],
            weather=[3, {"description": "mist"}],
            sys={"sunset": 1},
        ),
        record("Åre", "very heavy rain", main={"temp": "warm", "humidity": 70}, dt=5),
        {"main": {}},
        None,
        7,
    )
    return [
        valid_body,
        edge_case_body,
        valid_body[:-20],
        valid_body + "]",
        json.dumps(record("Alone")),
        *_MALFORMED_BODIES,
    ]


def _generate_tagged_states(rng: random.Random) -> list[dict]:
    values = [None, {}, {"long": 2**40}, {"array": [1]}, {"int": 0}, {"double": -12.5}]
    values += [{"boolean": False}, {"string": "", "int": 4}, {"int": 7, "double": 1.5}]
    values += [
        {"string": text} for text in ("0421", "tRuE", "yes", "2147483648", "Infinity")
    ]
    state_arrays = [None] + [
        rng.choices(values, k=rng.choice([0, 7, 17, 18])) for _ in range(80)
    ]
    rows = [
        {"record_id": n, "run_at": run(0), "state_data": v}
        for n, v in enumerate(state_arrays)
    ]
    return rows + rows[:3]


def _generate_replies(rng: random.Random) -> list[dict]:
    bodies = [json.dumps(record(), indent=1)] * 12 + [None, *_MALFORMED_BODIES]
    bodies += ['{"error": null}', '{"Error": 1}', '{"main": {"error": 1}}']
    return [
        {
            "reply_id": 500 - n,
            "run_at": run(n % 24),
            "city_query": rng.choice(
                ["Alpha", "alpha", "Åre", "New  Town", "Unlisted"]
            ),
            "http_status": (
                401 if n % 24 == 2 else rng.choice([200] * 8 + [399, 400, None])
            ),
            "elapsed_ms": rng.choice([5] * 8 + [10_000, 10_001, None]),
            "body": rng.choice(bodies),
        }
        for n in range(300)
    ]


def _generate_flight_plans(rng: random.Random) -> list[dict]:
    destination = {"lat": -20.0, "lon": 179.9}
    return [
        {
            "flight_id": n,
            "from_city_id": 0,
            "to_city_id": rng.randrange(12),
            "planned_departure": 0,
            "planned_arrival": rng.choice([None, *(epoch(hour) for hour in range(4))]),
            "waypoints": rng.choice(
                [
                    None,
                    [],
                    [destination],
                    [destination, {"lat": 1.0}, None],
                    [destination],
                ]
            ),
        }
        for n in range(120)
    ]


def _generate_flight_tracks(rng: random.Random) -> list[dict]:
    rows = [
        {
            "fix_id": n,
            "run_at": run(rng.choice([0, 5])),
            "flight_id": rng.choice([None, *range(10, 130)]),
            "time_position": rng.choice(
                [None, *(epoch(quarter / 4) for quarter in range(12))]
            ),
            "latitude": rng.choice([None, *[-20.0] * 9]),
            "longitude": rng.choice([179.0, 179.9, -179.9]),
            "on_ground": rng.choice([None, *[True, False] * 5]),
        }
        for n in range(700)
    ]
    return rows + rows[:9]


def write_archive(folder: Path, **tables: list[dict]) -> None:
    """Write every archive table as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )


def write_edge_case_archive(folder: Path, seed: int = 5) -> None:
    rng = random.Random(seed)
    lines = ["Alpha", "\tAlpha\r", "", " 　", "alpha", " Åre ", "New  Town", "Nil"]
    write_archive(
        folder,
        aircraft_files=_generate_file_rows(_generate_aircraft_bodies()),
        weather_files=_generate_file_rows(_generate_weather_bodies()),
        plane_states=_generate_states(rng),
        weather_readings=_generate_readings(rng),
        tagged_states=_generate_tagged_states(rng),
        city_lines=[{"line_id": n, "line_text": text} for n, text in enumerate(lines)],
        weather_replies=_generate_replies(rng),
        flight_plans=_generate_flight_plans(rng),
        flight_tracks=_generate_flight_tracks(rng),
    )
