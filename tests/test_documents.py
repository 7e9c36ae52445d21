"""Raw documents of unusual size and structure. All test data is synthetic."""

from __future__ import annotations

from pyspark.sql.functions import col, concat, lit, repeat, rtrim

from aerolake.analytics.matching import match_nearest_from_documents
from aerolake.layers import bronze, silver
from aerolake.quality.documents import union_feeds, quarantine_files, quarantine_table
from tests.building import (
    documents,
    record,
    records_to_json,
    collect_rows,
    snapshot,
    collect_values,
)


def test_150_mb_document_yields_all_rows_unless_truncated(spark):
    state = f'["abc123","{"x" * 1490}"],'
    body = concat(lit('{"states":['), repeat(lit(state), col("id")), lit('["last"]]}'))
    df = spark.range(100_000, 100_001, numPartitions=1).selectExpr("int(id) AS id")
    assert bronze.typed_states(df.select(body.alias("body"))).count() == 100_001
    assert (
        bronze.typed_states(df.select(rtrim(body, lit("}")).alias("body"))).count() == 0
    )


def test_duplicate_json_keys_use_last_value(spark):
    records = (
        '[{"name": "A", "name": "B", "main": {"temp": 1, "temp": 2}}, {"main": {}}]'
    )
    weather_df = silver.weather_rows(documents(spark, records))
    assert collect_rows(weather_df, "city", "temp") == [("B", 2.0), (None, None)]
    states = '{"time": 1, "time": 2, "states": [["a"]], "states": [["b"]]}'
    assert collect_values(bronze.typed_states(documents(spark, states)), "icao24") == [
        "b"
    ]


def test_string_columns_keep_non_strings_as_json_and_malformed_documents_are_dropped(
    spark,
):
    bodies = ['{"states": [[12.0, [1.5, 2.0], {"a": true}]]}']
    bodies += [
        '{"states": [["a"]]},"end of document"] junk',
        '{"time": [oops], "states": [["a"]]}',
    ]
    states_df = bronze.typed_states(documents(spark, *bodies))
    assert collect_rows(states_df, "icao24", "callsign", "origin_country") == [
        ("12.0", "[1.5,2.0]", '{"a":true}')
    ]


def test_quarantines_invalid_and_duplicate_files_with_full_body(spark, tmp_path):
    files_df = union_feeds(
        documents(spark, "{", "{}"), documents(spark, "[1]", "[1]", "[]")
    )
    quarantine_files(files_df, str(tmp_path / "aside"), "load")
    quarantined_df = quarantine_table(str(tmp_path / "aside")).read(spark)
    assert collect_rows(quarantined_df, "feed", "file_id", "status", "body") == [
        ("aircraft", 0, "malformed", "{"),
        ("aircraft", 1, "no_list", "{}"),
        ("weather", 1, "repeat", "[1]"),
    ]


def test_raw_document_matching_counts_all_pairs_in_bounding_box(spark):
    aircraft_df = documents(
        spark, snapshot("a", "a", "b"), snapshot("c", at=(12.25, 10))
    )
    corner = {"lat": 8, "lon": 8}
    records = records_to_json(
        record(), record(), record(coord=corner), record(coord=None)
    )
    nearest_df, pair_count = match_nearest_from_documents(
        aircraft_df, documents(spark, records)
    )
    assert (collect_values(nearest_df, "icao24"), pair_count) == (["a", "b"], 9)
