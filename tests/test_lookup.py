"""Test weather fetching. All services, URLs and credentials are fake."""

from __future__ import annotations

import io
import json
import time
import uuid
from itertools import accumulate

import pytest

from aerolake.layers.bronze import ingest_weather
from aerolake.layers.silver import weather_rows
from aerolake.schemas import WEATHER_REPLIES
from aerolake.sources.http import HttpGet
from aerolake.sources.landing import read_landing_zone
from aerolake.sources.lookup import (
    LiveWeatherService,
    RecordedWeatherService,
    read_city_list,
)
from tests.building import make_dataframe, record, collect_rows, run, collect_values


def cities(spark, *names):
    return make_dataframe(spark, [(name,) for name in names], "city string")


def test_city_list_strips_whitespace_and_keeps_duplicates(spark, tmp_path):
    (tmp_path / "cities.txt").write_text(" Åre\t\r\n\n　\nÅre \nNew  Town", "utf-8")
    cities_df = read_city_list(spark, str(tmp_path / "cities.txt"))
    assert collect_values(cities_df, "city") == ["New  Town", "Åre", "Åre"]


def test_failures_become_error_rows_without_leaking_messages(spark):
    def fetch(city, timeout):
        if city == "dropped":
            raise ConnectionError("https://weather.invalid/?token=made-up")
        if city == "stalled":
            raise TimeoutError
        if city == "slow":
            time.sleep(600)
        responses = {
            "refused": (404, "{}"),
            "html": (200, "<p>"),
            "sorry": (200, '{"error": null}'),
        }
        return responses.get(city, (200, "{}"))

    expected_errors = {
        "fine": None,
        "dropped": "no_reply",
        "stalled": "timeout",
        "slow": "timeout",
        "refused": "http_error",
        "html": "bad_body",
        "sorry": "service_error",
    }
    results_df = LiveWeatherService(fetch, run(0), timeout=1).look_up(
        cities(spark, *expected_errors)
    )
    assert collect_rows(results_df) == [
        (run(0), city, None if error else "{}", error)
        for city, error in sorted(expected_errors.items())
    ]


def test_requests_are_sent_once_within_concurrency_limit(spark, tmp_path):
    def fetch(city, timeout):
        start_time = time.time()
        time.sleep(0.05)
        (tmp_path / uuid.uuid4().hex).write_text(
            json.dumps([[start_time, 1], [time.time(), -1]])
        )
        return 200, "{}"

    results_df = LiveWeatherService(fetch, concurrency=6).look_up(
        cities(spark, *map(str, range(60)))
    )
    assert results_df.count() == len(results_df.collect()) == 60
    events = sorted(
        event
        for call_log in tmp_path.iterdir()
        for event in json.loads(call_log.read_text())
    )
    assert len(events) == 2 * 60
    assert 1 < max(accumulate(delta for _, delta in events)) <= 6


def test_fetched_weather_reaches_silver(spark, tmp_path):
    (tmp_path / "Åre & Co.json").write_text(json.dumps(record("Åre & Co"), indent=2))
    (tmp_path / "cities.txt").write_text("Åre & Co\nNowhere\nÅre & Co\n", "utf-8")
    service = LiveWeatherService(HttpGet(tmp_path.as_uri() + "/{key}.json"), run(0))
    summary_df = ingest_weather(
        spark, str(tmp_path / "cities.txt"), str(tmp_path / "out"), service
    )
    assert collect_rows(summary_df) == [(run(0), 2, 1, "20250831_200000")]
    weather_df = weather_rows(read_landing_zone(spark, str(tmp_path / "out")))
    assert collect_rows(weather_df, "run_at", "city", "temp") == [
        (run(0), "Åre & Co", 280.5)
    ]


@pytest.mark.parametrize(("listed", "failed"), [("\n \n", 0), ("Alpha\nBeta\n", 2)])
def test_ingest_writes_nothing_when_no_request_succeeds(
    spark, tmp_path, listed, failed
):
    (tmp_path / "cities.txt").write_text(listed)
    service = RecordedWeatherService(
        make_dataframe(spark, [(1, run(0), "Alpha", 401, 5, "{}")], WEATHER_REPLIES)
    )
    summary_df = ingest_weather(
        spark, str(tmp_path / "cities.txt"), str(tmp_path / "out"), service
    )
    assert collect_rows(summary_df) == [(run(0), 0, failed, None)]
    assert not (tmp_path / "out").exists()


def test_ingest_requires_city_list_and_target_paths(spark):
    with pytest.raises(ValueError, match="city_list, target"):
        ingest_weather(
            spark,
            "",
            None,
            RecordedWeatherService(make_dataframe(spark, [], WEATHER_REPLIES)),
        )


class FakeSlowSocket(io.RawIOBase):
    """Fake socket that returns its response one byte at a time, sleeping before each read."""

    def __init__(self, response, pause):
        self.answer = io.BytesIO(response)
        self.pause = pause
        self.sendall = self.setsockopt = self.settimeout = self.close = (
            lambda *args: None
        )

    def makefile(self, mode):
        return io.BufferedReader(self)

    def readable(self):
        return True

    def readinto(self, buffer):
        time.sleep(self.pause)
        return self.answer.readinto(memoryview(buffer)[:1])


def test_http_client_enforces_total_timeout_and_redacts_url(monkeypatch):
    def mock_response(response, pause=0):
        monkeypatch.setattr(
            "socket.create_connection", lambda *_: FakeSlowSocket(response, pause)
        )

    fetch = HttpGet("http://weather.invalid/?q={key}&token=made-up")
    assert "token" not in repr(fetch)
    mock_response(b"HTTP/1.1 200 OK\r\n\r\n{}")
    assert fetch("near", 5) == (200, "{}")
    mock_response(b"HTTP/1.1 429 Busy\r\n\r\n")
    assert fetch("busy", 5) == (429, None)

    mock_response(b"HTTP/1.1 200 OK\r\nPadding: " + b"x" * 2000, pause=0.01)
    start_time = time.monotonic()
    with pytest.raises(TimeoutError):
        fetch("trickling", 0.3)
    assert time.monotonic() - start_time < 5
