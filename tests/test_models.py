"""Test the ML models for holdout accuracy, future data leakage and dropped examples."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, unix_seconds, when

from aerolake.models import weather
from aerolake.models.training import held_out
from aerolake.plans import learning, sql
from aerolake.sources.archive import Archive
from tests.awkward import write_archive
from tests.building import (
    STORM_DESCRIPTION,
    make_reading,
    readings,
    collect_rows,
    state,
    collect_values,
)
from tests.comparing import run_sql


def hourly_examples_sql(condition: str, horizon_hours: int, label: str) -> str:
    return f"""WITH {sql.HISTORY}, kept AS {sql.latest_hourly_readings(condition)}
        SELECT city_id AS subject, epoch(own.run_at) AS run, own.{label}::DOUBLE AS label,
               own.run_at > (SELECT max(run_at) - INTERVAL 1 DAY FROM readings) AS held_out
        FROM kept own JOIN kept earlier USING (city_id)
        WHERE earlier.run_at = own.run_at - INTERVAL {horizon_hours} HOUR"""


EXAMPLE_QUERIES = {
    learning.storm_next_hour: hourly_examples_sql("true", 1, "stormy"),
    learning.temperature_forecast: hourly_examples_sql("temp IS NOT NULL", 3, "temp"),
    learning.ground_speed_model: f"""WITH {sql.MATCHES}
        SELECT icao24 AS subject, epoch(run_at) AS run, velocity::DOUBLE AS label,
               run_at > (SELECT max(run_at) - INTERVAL 1 DAY FROM states) AS held_out
        FROM matches
        WHERE NOT on_ground AND baro_altitude IS NOT NULL AND velocity BETWEEN 0 AND 500""",
}


def collect_predictions(spark, plan, archive):
    """Return a plan's predictions and the mean of its training labels.

    Also assert that every holdout example has a finite prediction.
    """
    predictions = (
        plan(spark, archive).withColumn("run_at", unix_seconds("run_at")).toPandas()
    )
    examples = run_sql(EXAMPLE_QUERIES[plan], archive).to_pandas()
    holdout = examples[examples.held_out]
    entity_ids = predictions.city_id if "city_id" in predictions else predictions.icao24
    assert sorted(zip(entity_ids, predictions.run_at)) == sorted(
        zip(holdout.subject, holdout.run)
    )
    assert np.isfinite(predictions.iloc[:, -1]).all()
    return predictions, examples.label[~examples.held_out].mean()


def test_storm_probabilities_beat_base_rate(spark, sample_archive):
    predictions, base_rate = collect_predictions(
        spark, learning.storm_next_hour, sample_archive
    )
    assert predictions.probability.between(0, 1).all()
    model_brier, baseline_brier = (
        ((p - predictions.stormy) ** 2).mean()
        for p in (predictions.probability, base_rate)
    )
    assert model_brier < 0.6 * baseline_brier


def test_temperature_forecast_beats_persistence_baseline(spark, sample_archive):
    predictions, _ = collect_predictions(
        spark, learning.temperature_forecast, sample_archive
    )
    forecasts = (predictions.predicted_temp, predictions.earlier_temp)
    model_mae, baseline_mae = (
        (forecast - predictions.temp).abs().mean() for forecast in forecasts
    )
    assert model_mae < 0.5 * baseline_mae


def test_ground_speed_model_beats_mean_baseline(spark, sample_archive):
    predictions, train_mean = collect_predictions(
        spark, learning.ground_speed_model, sample_archive
    )
    model_mae, baseline_mae = (
        (p - predictions.velocity).abs().mean()
        for p in (predictions.predicted_velocity, train_mean)
    )
    assert model_mae < 0.3 * baseline_mae


@pytest.mark.parametrize("plan", EXAMPLE_QUERIES)
def test_examples_with_missing_values_are_not_dropped(spark, awkward_archive, plan):
    predictions, _ = collect_predictions(spark, plan, awkward_archive)
    assert len(predictions) > 0


@pytest.mark.parametrize(
    ("model", "hours", "column"),
    [
        (weather.storm_chances, 1, "probability"),
        (weather.temperature_outlook, 3, "predicted_temp"),
    ],
)
def test_forecasts_have_no_future_data_leakage(
    spark, sample_archive, model, hours, column
):
    history_df = Archive(spark, sample_archive).readings
    is_recent = held_out(history_df, hours)
    overrides = {
        name: col(name) / 2
        for name in ("temp", "lon", "pressure", "humidity", "clouds")
    }
    overrides |= {"description": lit(STORM_DESCRIPTION), "weather": lit("Rain")}
    perturbed_df = history_df.withColumns(
        {
            name: when(is_recent, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    assert collect_values(model(perturbed_df), column) == pytest.approx(
        collect_values(model(history_df), column)
    )


def test_forecasts_fall_back_to_persistence_without_training_data(spark):
    short_history_df = readings(
        spark,
        *[make_reading(hour, hour, description=STORM_DESCRIPTION) for hour in range(4)],
    )
    assert (
        collect_values(weather.storm_chances(short_history_df), "probability")
        == [1.0] * 3
    )
    assert collect_values(
        weather.temperature_outlook(short_history_df), "predicted_temp"
    ) == [280.0]


def test_models_fit_constant_weather(spark):
    constant_df = readings(
        spark, *[make_reading(hour, hour, lon=None) for hour in range(30)]
    )
    assert set(collect_values(weather.storm_chances(constant_df), "probability")) == {
        0.0
    }
    assert set(
        collect_values(weather.temperature_outlook(constant_df), "predicted_temp")
    ) == {280.0}


def test_climate_clusters_are_compact_and_non_empty(spark, sample_archive):
    clusters = learning.city_climate_clusters(spark, sample_archive).toPandas()
    features = clusters[["mean_temp", "mean_humidity", "mean_wind"]].to_numpy()
    points = (features - features.mean(0)) / features.std(0)
    labels = clusters.cluster_id.to_numpy()
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == cluster_id].mean(0) for cluster_id in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.5 * (points**2).sum()
    )
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95


def test_climate_clustering_groups_identical_cities_and_drops_incomplete_ones(spark):
    rows = [
        make_reading(1),
        make_reading(2, city_id=2),
        make_reading(3, city_id=3, temp=None),
    ]
    clusters_df = weather.cluster_cities_by_climate(readings(spark, *rows))
    assert collect_rows(clusters_df) == [
        (1, 280.0, 50.0, 3.0, 0),
        (2, 280.0, 50.0, 3.0, 0),
    ]


def test_storm_probability_is_never_null(spark):
    fallback_df = weather.storm_chances(
        readings(spark, make_reading(1, description=None), make_reading(2, 1))
    )
    assert collect_values(fallback_df, "probability") == [0]


def test_unusual_flights_flags_only_injected_anomalies(spark, tmp_path):
    rng = random.Random(4)

    def make_flight(state_id, altitude, **overrides):
        defaults = {
            "velocity": rng.gauss(80 + altitude / 60, 5),
            "vertical_rate": rng.gauss(0, 2),
        }
        return state(
            state_id,
            icao24=f"{state_id:06x}",
            baro_altitude=altitude,
            **defaults | overrides,
        )

    normal_flights = [
        make_flight(state_id, rng.uniform(300, 11_000)) for state_id in range(10, 400)
    ]
    injected_flights = [
        make_flight(1, 400, velocity=250.0),
        make_flight(2, 9000, vertical_rate=-90.0),
        make_flight(3, 9000, velocity=None, vertical_rate=None),
    ]
    write_archive(
        tmp_path,
        plane_states=normal_flights + injected_flights,
        weather_readings=[make_reading(1)],
    )
    scored_df = learning.unusual_flights(spark, str(tmp_path))
    assert scored_df.count() == len(normal_flights) + len(injected_flights)
    anomalies = collect_rows(scored_df.where("unusual"), "icao24", "reason")
    assert anomalies == [("000001", "velocity"), ("000002", "vertical_rate")]
