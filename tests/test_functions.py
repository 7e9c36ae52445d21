"""Tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from aerolake.functions import clock
from aerolake.functions.columns import floor_to
from aerolake.functions.geo import haversine_km, within_box
from aerolake.functions.parsing import choice_to_string, is_json, lenient_cast
from aerolake.functions.weather import is_storm, storm_severity
from aerolake.operators.reshape import array_to_columns, resolve_types
from aerolake.schemas import BOOLEAN, FLOAT, INT, LONG, STRING, struct
from tests.building import make_dataframe, collect_rows


def evaluate(spark, *columns):
    (row,) = collect_rows(
        spark.range(1).select(*[c.alias(f"c{n}") for n, c in enumerate(columns)])
    )
    return row if len(row) > 1 else row[0]


@pytest.mark.parametrize(
    ("positions", "km"),
    [
        ((0, 0, 0, 1), 111.195),
        ((0, 0, 0, 180), 20015.087),
        ((-12.0, -94.0, 12.0, 86.0), 20015.087),
        ((0, 179.5, 0, -179.5), 111.195),
        ((90, 0, 90, 120), 0),
        ((5, 5, 5, 5), 0),
        ((0, 0, None, 1), None),
    ],
)
def test_haversine(spark, positions, km):
    assert evaluate(spark, haversine_km(*map(lit, positions))) == pytest.approx(
        km, abs=1e-3
    )


@pytest.mark.parametrize(
    ("positions", "inside"),
    [((0, 0, 2, -2), True), ((0, 0, 0, 2.0001), False), ((0, 179.5, 0, -179.5), False)],
)
def test_within_box_is_inclusive_and_does_not_wrap_at_antimeridian(
    spark, positions, inside
):
    assert evaluate(spark, within_box(*map(lit, positions))) is inside


def test_floor_to_rounds_negative_values_down(spark):
    values = [
        floor_to(lit(value), 10) for value in (-0.5, -10.0, 9.999999999999998, -1e-300)
    ]
    assert evaluate(spark, *values) == (-10, -10, 0, -10)


def test_storm_classification_requires_exact_description_match(spark):
    texts = ["very heavy rain", "Moderate Rain", "moderate rain ", "thunderstorm", None]
    assert evaluate(spark, *[is_storm(lit(t)) for t in texts]) == (True, *[False] * 4)
    assert evaluate(spark, is_storm(lit("thunderstorm"), ["thunderstorm"]))
    assert evaluate(spark, storm_severity(lit("very heavy rain"))) == 3
    assert evaluate(spark, storm_severity(lit(None).cast("string"))) == 0


def test_local_time_can_roll_over_to_next_month(spark):
    local_ts = clock.local_time(clock.job_timestamp(datetime(2025, 8, 31, 19)))
    parts = clock.date_parts(local_ts).values()
    assert evaluate(spark, clock.format_utc_timestamp(local_ts), *parts) == (
        "2025-09-01 00:30:00",
        2025,
        9,
        1,
    )


def test_run_stamp_round_trips_in_session_timezone_dst_gap(spark):
    run_at = datetime(2025, 3, 9, 4, 30, 5, tzinfo=timezone(timedelta(hours=2)))
    run_stamp = clock.format_run_stamp(clock.job_timestamp(run_at))
    assert evaluate(spark, run_stamp, clock.parse_run_stamp(run_stamp)) == (
        "20250309_023005",
        run_at,
    )
    assert evaluate(spark, clock.parse_run_stamp(lit("20251399_000000"))) is None


def test_epoch_date_is_the_utc_date(spark):
    dates = [clock.epoch_date(lit(seconds)) for seconds in (-1, 0, 86_399)]
    assert evaluate(spark, *dates) == (
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
    )


@pytest.mark.parametrize(
    ("target", "cases"),
    [
        (
            INT,
            {
                "12.9": 12,
                "-12.9": -12,
                "1e3": 1000,
                "2147483648": None,
                "abc": None,
                "": None,
            },
        ),
        (LONG, {"9007199254740993": 9007199254740993, "1e30": None}),
        (
            FLOAT,
            {"1.5": 1.5} | dict.fromkeys(["NaN", "Infinity", "1e39", "1f", "0x1p3"]),
        ),
        (BOOLEAN, {"TRUE": True, "false": False, "yes": None, "1": None}),
        (STRING, {"0421 ": "0421 "}),
    ],
    ids=["int", "long", "float", "boolean", "text"],
)
def test_lenient_cast(spark, target, cases):
    df = make_dataframe(spark, [(text,) for text in cases], "text string")
    assert (
        dict(collect_rows(df.withColumn("value", lenient_cast("text", target))))
        == cases
    )


def test_is_json_accepts_only_complete_valid_values(spark):
    # The malformed inputs are synthetic.
    valid = ["{}", " [1]\n", "null", '"a"']
    invalid = ["", "[1", "[1]]", "[1] x", "1,2", "{'a': 1}", "[NaN]", "{}{}"]
    invalid += ['{},"end"] junk', '1],"x":[2', '{"a": [oops], "b": 1}', "[01]", '"\t"']
    df = make_dataframe(spark, [(text,) for text in valid + invalid], "text string")
    assert collect_rows(df.filter(is_json("text"))) == sorted((t,) for t in valid)


def test_choice_to_string_uses_first_non_null_supported_field(spark):
    values = [
        {"int": 0},
        {"boolean": False},
        {"long": 5},
        {"string": "", "int": 1},
        None,
    ]
    schema = "n int, v struct<long:bigint, boolean:boolean, int:int, string:string>"
    df = make_dataframe(spark, list(enumerate(values)), schema)
    unwrapped_df = df.withColumn("v", choice_to_string("v", df.schema["v"].dataType))
    assert [text for _, text in collect_rows(unwrapped_df)] == [
        "0",
        "false",
        None,
        "",
        None,
    ]


def test_array_to_columns_keeps_rows_with_short_long_or_null_arrays(spark):
    df = make_dataframe(
        spark, [(["a"],), (["b", "2", "x"],), (None,)], "values array<string>"
    )
    typed_df = array_to_columns(df, "values", struct(name=STRING, size=INT))
    assert collect_rows(typed_df) == [("a", None), ("b", 2), (None, None)]


def test_types_are_resolved_at_any_depth(spark):
    df = make_dataframe(
        spark,
        [({"lat": {"int": 60}}, {"temp": 1.5}, ["4", "x"], 3, "kept")],
        "coord struct<lat:struct<int:int, double:double>>, main struct<temp:double>, "
        "speeds array<string>, sys int, other string",
    )
    target_schema = StructType.fromDDL(
        "coord struct<lat:double, lon:double>, main string, speeds array<double>, sys struct<a:int>"
    )
    (row,) = collect_rows(resolve_types(df, target_schema))
    assert row == ((60.0, None), '{"temp":1.5}', [4.0, None], None, "kept")
