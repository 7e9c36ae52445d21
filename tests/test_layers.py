"""Test the layer jobs across no-op runs, restarts and crashes."""

from __future__ import annotations

import json
import uuid
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from aerolake.cli import main
from aerolake.layers import enriched, gold, silver
from aerolake.layers.lake import (
    AIRCRAFT_FEED,
    CITY_HISTORY,
    ENRICHED,
    FLIGHT_WEATHER,
    IMPACT,
    PLANES,
    WEATHER,
    WEATHER_FEED,
    Lake,
)
from aerolake.layers.refresh import refresh, refresh_weather
from aerolake.plans.replay import deliver
from aerolake.quality.states import quarantine_invalid_states
from aerolake.sources.landing import land, read_landing_zone
from aerolake.sources.lookup import LiveWeatherService
from aerolake.sources.runs import RunTable
from tests.building import (
    STORM_DESCRIPTION,
    documents,
    make_reading,
    readings,
    record,
    records_to_json,
    collect_rows,
    run,
    snapshot,
    state,
    states,
    collect_values,
)
from tests.crashing import run_with_crash


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("source", "target", "progress")]


def data_files(directory):
    return sorted(directory.rglob("*.parquet"))


@pytest.mark.parametrize("job", [silver.planes_job, silver.weather_job])
def test_jobs_require_source_and_target_paths(spark, job):
    with pytest.raises(ValueError, match="source, target"):
        job(spark, "", "", "progress")


def test_planes_load_exactly_once_and_noop_run_writes_nothing(spark, tmp_path, folders):
    source, target, checkpoint = folders
    land(documents(spark, snapshot("a", "b")), source)
    run_with_crash(silver.planes_job(spark, *folders))
    silver.planes_job(spark, *folders).run()
    written_files = data_files(tmp_path)
    silver.planes_job(spark, *folders).run()
    assert data_files(tmp_path) == written_files
    assert all("year=2025/month=9" in str(path) for path in written_files)

    land(documents(spark, snapshot("c")), f"{source}2")
    silver.planes_job(spark, f"{source}2", target, f"{checkpoint}2").run()
    assert collect_values(silver.planes_table(target).read(spark), "icao24") == [
        "a",
        "b",
        "c",
    ]


def test_streaming_job_picks_up_new_files(spark, folders):
    source, target, _ = folders
    land(documents(spark, snapshot("a")), source)
    query = silver.planes_job(spark, *folders).follow("100 milliseconds")
    try:
        query.processAllAvailable()
        land(documents(spark, snapshot("b"), hour=1), source)
        # The first call may return based on a file listing that started before the new file landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(silver.planes_table(target).read(spark), "icao24") == [
        "a",
        "b",
    ]


def test_weather_keys_stay_unique_after_split_run_and_crash(spark, tmp_path, folders):
    source, target, _ = folders
    land(documents(spark, records_to_json(record("A"), record(None, sys=None))), source)
    job = silver.weather_job(spark, *folders)
    job.run()
    land(
        documents(
            spark, records_to_json(record("A"), record("B"), record(None, sys=None))
        ),
        source,
    )
    land(documents(spark, records_to_json(record("A")), hour=1), source)
    run_with_crash(job)
    job.run()
    stored_rows = collect_rows(
        silver.weather_table(target).read(spark), "run_at", "city"
    )
    assert stored_rows == [(run(0), "A"), (run(0), "B"), (run(0), None), (run(1), "A")]
    assert (tmp_path / "target" / "country=AA").is_dir()


def test_skipped_run_is_not_retried_but_can_be_backfilled(
    spark, tmp_path, folders, caplog
):
    source, target, checkpoint = folders
    states_df = states(spark, state(1), state(2, hour=1), state(3, hour=5))
    planes = deliver(states_df, f"{source}/planes")
    weather = deliver(readings(spark, make_reading(1)), f"{source}/weather")
    job = enriched.enrichment_job(spark, planes, weather, target, checkpoint)
    run_with_crash(job)
    job.run()
    deliver(states_df, planes.path)
    deliver(readings(spark, make_reading(1), make_reading(2, hour=1)), weather.path)
    job.run()
    assert "skipped before" in caplog.text
    report = collect_rows(
        enriched.build_run_report(spark, target), "run_at", "enriched_rows", "skipped"
    )
    assert report == [(run(0), 1, False), (run(1), 0, True), (run(5), 0, True)]

    files_before = data_files(tmp_path / "target")
    backfilled_df = enriched.backfill(
        states_df, readings(spark, make_reading(1)), target
    )
    assert collect_rows(backfilled_df, "run_at", "weather_run") == [(run(1), run(0))]
    assert enriched.backfill(
        states_df, readings(spark, make_reading(1)), target
    ).isEmpty()
    assert collect_values(enriched.enriched_table(target).read(spark), "run_at") == [
        run(0),
        run(1),
    ]
    assert set(files_before) < set(data_files(tmp_path / "target"))


def test_refresh_stops_at_failed_step_and_resumes(spark, tmp_path, monkeypatch):
    lake = Lake.open(spark, str(tmp_path), f"lake_{uuid.uuid4().hex}")
    land(documents(spark, snapshot("a", "b")), lake.bronze(AIRCRAFT_FEED))
    land(
        documents(spark, records_to_json(record("Alpha", STORM_DESCRIPTION))),
        lake.bronze(WEATHER_FEED),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(silver, "weather_rows")
        refresh(lake)
    assert (
        not (tmp_path / "silver" / ENRICHED).exists()
        and not (tmp_path / "gold").exists()
    )

    expected_counts = {
        PLANES: 2,
        WEATHER: 1,
        ENRICHED: 2,
        IMPACT: 1,
        FLIGHT_WEATHER: 2,
        CITY_HISTORY: 1,
    }
    assert refresh(lake) == expected_counts
    assert refresh(lake, run(1)) == expected_counts
    assert (
        collect_values(lake.read(FLIGHT_WEATHER), "timestamp_ist")
        == ["2025-09-01 02:30:00"] * 2
    )
    report_df = gold.storm_report(spark, lake.name(ENRICHED))
    assert collect_rows(report_df) == [(date(2025, 8, 31), "AA", "Alpha", 2, 2)]
    assert gold.storm_report(spark, lake.name(ENRICHED), ["thunderstorm"]).isEmpty()

    land(documents(spark, snapshot("a"), hour=1), lake.bronze(AIRCRAFT_FEED))
    land(
        documents(spark, records_to_json(record("Alpha")), hour=1),
        lake.bronze(WEATHER_FEED),
    )
    assert refresh(lake) == expected_counts | {
        PLANES: 3,
        WEATHER: 2,
        ENRICHED: 3,
        FLIGHT_WEATHER: 3,
    }
    assert collect_rows(lake.read(IMPACT), "count", "flights_in_storm") == [(3, 2)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_run_split_across_batches_matches_single_batch_result(
    spark, tmp_path, monkeypatch, order
):
    lake = Lake.open(spark, str(tmp_path), f"lake_{uuid.uuid4().hex}")
    distant_record = record("Alpha", coord={"lat": 50, "lon": 10.5})
    batches = [
        (
            [snapshot("a"), snapshot("lost", at=(50, 10))],
            records_to_json(distant_record, record("Beta")),
        ),
        ([snapshot("b")], records_to_json(record("Alpha", STORM_DESCRIPTION))),
    ]
    original_commit = RunTable._commit
    failed_paths = set()

    def fail_once_per_table(table, *args):
        if table.path not in failed_paths:
            failed_paths.add(table.path)
            raise OSError("power lost")
        original_commit(table, *args)

    for batch_index in order:
        land(documents(spark, *batches[batch_index][0]), lake.bronze(AIRCRAFT_FEED))
        land(documents(spark, batches[batch_index][1]), lake.bronze(WEATHER_FEED))
        if order == (0, batch_index):
            monkeypatch.setattr(RunTable, "_commit", fail_once_per_table)
            for _ in range(3):
                with pytest.raises(StreamingQueryException, match="power lost"):
                    refresh(lake)
        counts = refresh(lake)
    silver_counts = {PLANES: 3, WEATHER: 2, ENRICHED: 2}
    assert counts == silver_counts | {IMPACT: 1, FLIGHT_WEATHER: 2, CITY_HISTORY: 2}
    assert collect_rows(lake.read(WEATHER), "city", "lat") == [
        ("Alpha", 10),
        ("Beta", 10),
    ]
    assert collect_rows(lake.read(ENRICHED), "icao24", "city") == [
        ("a", "Alpha"),
        ("b", "Alpha"),
    ]
    assert collect_rows(lake.read(IMPACT), "city", "count", "flights_in_storm") == [
        ("Alpha", 2, 2)
    ]


def test_weather_refresh_resumes_without_repeating_api_calls(
    spark, tmp_path, monkeypatch
):
    lake = Lake.open(spark, str(tmp_path / "lake"), f"lake_{uuid.uuid4().hex}")
    cities_path = tmp_path / "cities.txt"
    response_body = json.dumps(record())
    cities_path.write_text("Alpha\nAlpha\nNowhere\n")
    service = LiveWeatherService(
        lambda city, timeout: (200 if city == "Alpha" else 404, response_body)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(silver, "weather_rows")
        refresh_weather(lake, str(cities_path), service, run(0))
    assert not (tmp_path / "lake" / "gold").exists()
    report = refresh_weather(lake, str(cities_path), service, run(0))
    assert report == {"successful_calls": 2, "failed_calls": 1, "history_rows": 1}
    assert read_landing_zone(spark, lake.bronze(WEATHER_FEED)).count() == 2


def test_every_state_is_either_valid_or_quarantined(spark, tmp_path):
    states_df = states(spark, *[state(1), state(2, velocity=-1.0)] * 2)
    valid_table, quarantine_table = quarantine_invalid_states(
        states_df, str(tmp_path / "clean"), str(tmp_path / "aside"), "load"
    )
    assert collect_rows(valid_table.read(spark)) == collect_rows(
        states(spark, state(1))
    )
    assert collect_rows(quarantine_table.read(spark), "state_id", "reasons") == [
        (2, ["bad_speed"])
    ]


def test_city_history_rounds_half_up_and_ignores_nulls(spark):
    temps = [280.01, 280.02, None]
    rows = [
        make_reading(n, temp=temp, humidity=None, country="")
        for n, temp in enumerate(temps)
    ]
    history_df = gold.city_weather_history(readings(spark, *rows))
    assert collect_rows(history_df) == [(None, "Alpha", 10.0, 10.5, 280.02, 3.0, None)]


def test_cli_end_to_end_from_fetch_to_sql(spark, tmp_path, capsys):
    (tmp_path / "fetched.json").write_text(snapshot("a"))
    (tmp_path / "Alpha.json").write_text(json.dumps(record("Alpha", STORM_DESCRIPTION)))
    (tmp_path / "cities.txt").write_text("Alpha\nNowhere\n")
    spark.conf.set(
        "spark.aerolake.weather.secretUrl", tmp_path.as_uri() + "/{key}.json"
    )
    lake_args = ["--root", str(tmp_path / "lake"), "--as-of", "2025-08-31T20:03:00"]

    main(["land", "aircraft", str(tmp_path / "fetched.json"), *lake_args])
    main(
        [
            "land",
            "aircraft",
            str(tmp_path / "fetched.json"),
            *lake_args,
            "--as-of",
            str(run(1)),
        ]
    )
    main(["fetch-weather", str(tmp_path / "cities.txt"), *lake_args])
    spark.conf.unset("spark.aerolake.weather.secretUrl")
    main(["refresh", *lake_args])
    main(["backfill", *lake_args])
    fetch_report, refresh_counts, backfill_report = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert (fetch_report["successful_calls"], fetch_report["failed_calls"]) == (1, 1)
    assert refresh_counts.pop(PLANES) == 2 and set(refresh_counts.values()) == {1}
    assert backfill_report == {"added_rows": 1}

    query = (
        f"SELECT city, flights_in_storm FROM {IMPACT} JOIN {CITY_HISTORY} USING (city)"
    )
    main(
        [
            "sql",
            query,
            *lake_args,
            "--database",
            "unseen",
            "--output",
            str(tmp_path / "answer"),
        ]
    )
    spark.catalog.setCurrentDatabase("default")
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [("Alpha", 1)]


def test_cli_lists_and_runs_plans(spark, awkward_archive, capsys):
    main(["plans"])
    main(["run", "is_storm", awkward_archive])
    main(["run", "gold_flight_weather", awkward_archive, "--as-of", "2030-01-01T00:00"])
    output = capsys.readouterr().out
    assert "2030-01-01 05:30:00" in output
    assert "storm_report: " in output and "very heavy rain" in output
